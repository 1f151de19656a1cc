"""The command line: run jobs or the whole pipeline, read its predictions, or read a database."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from matinee.ingest.files import read_delivery
from matinee.ingest.importing import import_database
from matinee.ingest.layouts import LAYOUTS
from matinee.ingest.loading import load_folder
from matinee.models.experiment import PREDICTION_FILES, read_predictions
from matinee.models.review import evaluate_run
from matinee.operators.labels import collect_distinct_labels
from matinee.pipeline import DATABASE, run_pipeline
from matinee.plans.registry import discover_jobs
from matinee.session import build_session, prepare_session
from matinee.sources.database import Database


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from `spark-submit` or `spark-defaults.conf`."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job)}")
        return
    if options.command == "run" and options.out and not _writes_files(options.job):
        parser.error(
            f"{options.job} writes no files of its own; use --save to keep its result"
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("matinee").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    prepare_session(spark)
    result = options.action(spark, options)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    output_parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="matinee", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job on a folder of tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--out", metavar="DIR", help="where the job keeps the files that it writes"
    )
    run_parser.set_defaults(action=_run_job)

    pipeline_parser = subparsers.add_parser(
        "pipeline", parents=[output_parser], help="from CSV files to models"
    )
    pipeline_parser.add_argument("csv_dir")
    pipeline_parser.add_argument("out_dir")
    pipeline_parser.add_argument(
        "--database", default=DATABASE, help="the catalog database to rebuild"
    )
    pipeline_parser.add_argument(
        "--sample-size", type=int, help="train on about this many ratings"
    )
    pipeline_parser.set_defaults(action=_run_pipeline)

    predictions_parser = subparsers.add_parser(
        "predictions", parents=[output_parser], help="a pipeline's predictions"
    )
    predictions_parser.add_argument(
        "out_dir", help="the folder that the pipeline wrote"
    )
    predictions_parser.add_argument("model", choices=PREDICTION_FILES)
    predictions_parser.set_defaults(action=_read_predictions)

    review_parser = subparsers.add_parser(
        "review", parents=[output_parser], help="a pipeline's mAP and NDCG"
    )
    review_parser.add_argument("out_dir", help="the folder that the pipeline wrote")
    review_parser.set_defaults(
        action=lambda spark, options: evaluate_run(spark, options.out_dir).quality
    )

    load_parser = subparsers.add_parser(
        "load", parents=[output_parser], help="load CSV files with a quarantine"
    )
    load_parser.add_argument("csv_dir")
    load_parser.add_argument("out_dir")
    load_parser.set_defaults(action=_load_folder)

    _add_database_commands(subparsers, output_parser)
    return parser


def _add_database_commands(subparsers, output_parser: argparse.ArgumentParser) -> None:
    jdbc_parser = argparse.ArgumentParser(add_help=False, parents=[output_parser])
    jdbc_parser.add_argument("url", help="a JDBC URL")
    jdbc_parser.add_argument("--schema", default="public")
    jdbc_parser.add_argument(
        "--connections", type=int, default=8, help="parallel reads per table"
    )
    jdbc_parser.add_argument("--user")
    jdbc_parser.add_argument(
        "--password-file", type=Path, help="a local file that holds the password"
    )
    jdbc_parser.add_argument(
        "--property",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="any other connection property; may be repeated",
    )

    tables_parser = subparsers.add_parser(
        "tables", parents=[jdbc_parser], help="list a database's tables"
    )
    tables_parser.set_defaults(action=_list_tables)

    query_parser = subparsers.add_parser(
        "query", parents=[jdbc_parser], help="let a database answer a query"
    )
    query_parser.add_argument("sql")
    query_parser.set_defaults(
        action=lambda spark, options: _database_from_options(spark, options).query(
            options.sql
        )
    )

    import_parser = subparsers.add_parser(
        "import", parents=[jdbc_parser], help="copy a database to Avro"
    )
    import_parser.add_argument("out_dir")
    import_parser.set_defaults(action=_import_database)


def _writes_files(job_name: str) -> bool:
    return "out_dir" in inspect.signature(discover_jobs()[job_name]).parameters


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    dir_args = [options.data_dir, options.out] if options.out else [options.data_dir]
    return discover_jobs()[options.job](spark, *dir_args)


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lines = read_delivery(spark, options.csv_dir)
    missing_kinds = {layout.kind for layout in LAYOUTS} - set(
        collect_distinct_labels(lines, "file_kind")
    )
    if missing_kinds:
        raise SystemExit(
            f"{options.csv_dir} has no file for: {', '.join(sorted(missing_kinds))}"
        )
    summary = run_pipeline(
        lines, options.out_dir, options.database, sample_size=options.sample_size
    )
    if summary.isEmpty():
        raise SystemExit(
            f"the files were rejected; see {options.out_dir}/load/findings"
        )
    return summary


def _read_predictions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_predictions(spark, f"{options.out_dir}/models", options.model)


def _load_folder(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return load_folder(spark, options.csv_dir, options.out_dir)


def _database_from_options(
    spark: SparkSession, options: argparse.Namespace
) -> Database:
    properties = dict(options.property)
    if options.user:
        properties["user"] = options.user
    if options.password_file:
        properties["password"] = options.password_file.read_text("utf-8").rstrip("\r\n")
    return Database(spark, options.url, options.schema, properties, options.connections)


def _list_tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    names = _database_from_options(spark, options).table_names()
    return spark.createDataFrame([(name,) for name in names], "table_name string")


def _import_database(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return import_database(_database_from_options(spark, options), options.out_dir)
