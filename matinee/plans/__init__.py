"""Built-in jobs that run on a dataset.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Jobs that
write files also take `out_dir`; a rerun with the same directory overwrites or resumes their output.
If it is omitted, they write to a new directory under `spark.checkpoint.dir`.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from matinee.session import prepare_session


def job(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to configure its session first, so that hot keys are split in any session."""

    @wraps(run)
    def wrapper(spark: SparkSession, *args: str, **kwargs: str) -> DataFrame:
        prepare_session(spark)
        return run(spark, *args, **kwargs)

    return wrapper
