"""End-to-end pipeline from raw CSV lines to reports and evaluated models."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from matinee.analytics import reports
from matinee.functions.numbers import is_finite
from matinee.ingest.layouts import LAYOUTS
from matinee.ingest.loading import PublishedTables
from matinee.models.experiment import Experiment, read_quality
from matinee.models.ridge import Setting
from matinee.models.tuning import GRID
from matinee.operators.joins import union_all
from matinee.operators.sampling import sample_to_size
from matinee.sources.commits import CommitLog
from matinee.sources.tables import read_base_tables
from matinee.sources.warehouse import AvroFolder, register_warehouse, write_warehouse
from matinee.workspace import prepare_overwrite

log = logging.getLogger(__name__)

DATABASE = "matinee"

_OVERVIEW_SCHEMA = "stage string, output_name string, row_count bigint, mean_ap double, mean_ndcg double"


def run_pipeline(
    lines: DataFrame,
    folder: str,
    database: str = DATABASE,
    grid: Sequence[Setting] = GRID,
    sample_size: int | None = None,
) -> DataFrame:
    """Run every stage on the latest valid delivery and return an overview of the outputs.

    The stages write `load`, `warehouse`, `reports`, `models` and `summaries` under `folder`, and
    each reads the output of upstream stages. A rerun skips stages already completed for the same
    data and settings and overwrites the rest. With `sample_size`, the models are trained on a
    sample of about that many ratings. If no delivery passes validation, the overview is empty,
    existing outputs are left unchanged, and `load/findings` lists the errors.
    """
    spark = lines.sparkSession
    folder = folder.rstrip("/")
    published = PublishedTables(spark, f"{folder}/load")
    validation_results = published.load(lines)
    prepare_overwrite(validation_results, f"{folder}/load/findings", "json").save()
    if validation_results.filter("published").isEmpty():
        return spark.createDataFrame([], _OVERVIEW_SCHEMA)
    run_stage = partial(_write_stage_if_needed, spark, folder, published.log.latest())

    base_tables = read_base_tables(spark, published.data_dir())
    warehouse_dir = run_stage("warehouse", partial(write_warehouse, spark, base_tables))
    avro_folders = {
        name: AvroFolder.open(spark, f"{warehouse_dir}/{name}") for name in base_tables
    }
    tables = register_warehouse(spark, database, avro_folders)

    ratings = tables["ratings"]
    movies = tables["movies"]
    model_input = (
        ratings if sample_size is None else sample_to_size(ratings, sample_size)
    )
    reports_dir = run_stage("reports", partial(reports.export_all, ratings, movies))
    models_dir = run_stage(
        "models", partial(_train, model_input, movies, grid), (*grid, sample_size)
    )
    run_stage("summaries", partial(_summarize, spark, reports_dir))
    return _build_overview(tables, reports_dir, model_input, models_dir)


def _write_stage_if_needed(
    spark: SparkSession,
    folder: str,
    load: int,
    stage: str,
    write: Callable[[str], object],
    settings: tuple = (),
) -> str:
    """Write a stage unless it is up to date for this load version and settings; return its path."""
    commit_log = CommitLog(spark, f"{folder}/done/{stage}")
    output = f"{folder}/{stage}"
    version = commit_log.next_version()
    inputs = {"load": load, "settings": repr(settings)}
    if version and commit_log.read(version - 1) == inputs:
        log.info("%s is up to date", output)
        return output
    log.info("writing %s", output)
    # Invalidate the previous completion marker first, since its output is about to be overwritten.
    commit_log.commit(version, {})
    write(output)
    commit_log.commit(version + 1, inputs)
    return output


def _train(
    ratings: DataFrame, movies: DataFrame, grid: Sequence[Setting], output: str
) -> None:
    experiment = Experiment.tune(ratings, grid)
    experiment.run_als(output)
    experiment.run_hybrid(movies, output)


def _summarize(spark: SparkSession, exported: str, output: str) -> None:
    prepare_overwrite(reports.summarize_all(spark, exported), output).save()


def _build_overview(
    tables: Mapping[str, DataFrame],
    exported: str,
    model_input: DataFrame,
    models_dir: str,
) -> DataFrame:
    spark = model_input.sparkSession
    outputs = [
        _count_output_rows("load", layout.kind, tables[layout.table])
        for layout in LAYOUTS
    ]
    for report in reports.REPORTS:
        outputs.append(
            _count_output_rows("reports", report.name, report.read(spark, exported))
        )
    for model in ("als", "hybrid"):
        metrics_df = read_quality(spark, models_dir, model)
        metrics = {
            name: metrics_df.select(name).scalar() for name in ("mean_ap", "mean_ndcg")
        }
        valid_ratings = model_input.filter(is_finite("rating"))
        outputs.append(
            _count_output_rows("models", model, valid_ratings).withColumns(metrics)
        )
    return union_all(outputs)


def _count_output_rows(stage: str, output: str, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(stage).alias("stage"),
        lit(output).alias("output_name"),
        count("*").alias("row_count"),
    )
