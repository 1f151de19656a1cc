"""Helpers for comparing results and reading the test tables without Spark."""

import math
import uuid
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from matinee.session import MAX_GROUP_ROWS_KEY
from matinee.sources.tables import SCHEMAS, table_path

# Force small tables through the large-table code paths, in a time zone with daylight saving time.
CLUSTER_LIKE_SETTINGS = {
    MAX_GROUP_ROWS_KEY: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}

USABLE_RATINGS_SQL = (
    "SELECT DISTINCT userid, movieid, rating FROM ratings WHERE isfinite(rating)"
)
TRAINING_RATINGS_SQL = (
    f"FROM ({USABLE_RATINGS_SQL}) ANTI JOIN holdout_ratings USING (userid, movieid)"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table([list(column) for column in columns], schema=pa.schema(fields))


def frame(spark, schema, rows):
    """Create a DataFrame from tuples; `schema` is a table name or a DDL string."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_ratings_df(spark, rows):
    return frame(spark, "userid bigint, movieid bigint, rating double", rows)


def generate_ratings(spark, users, each, movies):
    """Generate random ratings for `each` randomly chosen movies per user."""
    rng = np.random.default_rng(0)
    movies_by_user = [
        rng.choice(movies, each, replace=False).tolist() for _ in range(users)
    ]
    return make_ratings_df(
        spark,
        [
            (u, m, float(rng.integers(1, 6)))
            for u, movie_ids in enumerate(movies_by_user)
            for m in movie_ids
        ],
    )


def write_tables(data_dir, **tables):
    """Write every table as Parquet; tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )


def sql(data_dir, statement):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.execute(statement)


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(result, expected, tolerance=1e-9):
    """Assert multiset equality of rows. Floats match within `tolerance`; NaN equals only NaN."""
    actual = result if isinstance(result, list) else collect_rows(result)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    record_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield record_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    record_counts += [
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    ]
    assert record_counts


def root_mean_square(errors):
    errors = np.asarray(errors, dtype=float)
    return math.sqrt(np.mean(errors[np.isfinite(errors)] ** 2))


def _sort_key(row):
    return [
        f"{value + 0.0:.5g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
