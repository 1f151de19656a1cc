import math
import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list
from matinee.plans import evaluation, loading
from matinee.session import session_settings
from matinee.sources.tables import BASE_TABLES
from matinee.workspace import resolve_output_dir
from tests.helpers import assert_same_rows, frame, collect_rows, sql, write_tables


def test_predictions_are_exported_with_row_ids_per_model(
    spark, awkward_dir, like_a_cluster
):
    exported_df = evaluation.predictions_export(spark, awkward_dir)
    expected_sql = """
        SELECT DISTINCT model_name, userid, movieid, if(isnan(rating), NULL, rating), ts,
               if(isnan(prediction), NULL, prediction)
        FROM model_scores JOIN holdout_ratings USING (userid, movieid)"""
    assert_same_rows(
        exported_df.drop("row_id"), sql(awkward_dir, expected_sql).fetchall()
    )
    for _, row_ids in collect_rows(
        exported_df.groupBy("model_name").agg(collect_list("row_id"))
    ):
        assert sorted(row_ids) == list(range(len(row_ids)))


@pytest.mark.parametrize(
    "names", [[], ["", "007", "1.50", "2020-01-01", "a=b/c", "null"]]
)
def test_model_names_round_trip_as_partition_values(spark, tmp_path, names):
    scores = [(1, 1, name, 3.0) for name in names]
    write_tables(tmp_path, model_scores=scores, holdout_ratings=[(1, 1, 4.0, None)])
    exported_df = evaluation.predictions_export(spark, str(tmp_path))
    assert_same_rows(exported_df, [(name, 0, 1, 1, 4.0, None, 3.0) for name in names])


def test_avro_table_is_lossless_and_replaced_on_rerun(
    spark, awkward_dir, tmp_path, like_a_cluster
):
    loading.avro_table_scan(spark, awkward_dir, str(tmp_path))
    result = loading.avro_table_scan(spark, awkward_dir, str(tmp_path))
    assert_same_rows(result, sql(awkward_dir, "FROM movie_tags").fetchall())
    assert b"avro.codec\x0csnappy" in next(tmp_path.rglob("*.avro")).read_bytes()


def test_registered_warehouse_tables_match_source_rows(spark, awkward_dir):
    counts_df = loading.warehouse_register(spark, awkward_dir)
    expected = []
    for name in BASE_TABLES:
        source = sql(awkward_dir, f"FROM {name}")
        columns, rows = [column[0] for column in source.description], source.fetchall()
        assert_same_rows(spark.table(f"matinee.{name}"), rows)
        expected.append(
            (name, ",".join(columns), len(rows), sum(None not in row for row in rows))
        )
    assert_same_rows(counts_df, expected)


def test_default_output_dir_is_under_session_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert Path(resolve_output_dir(spark)).parent == tmp_path
    assert resolve_output_dir(spark) != resolve_output_dir(spark)
    assert resolve_output_dir(spark, "elsewhere") == "elsewhere"
