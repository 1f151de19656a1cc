"""Evaluate a completed pipeline run's predictions without its input data or retraining."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matinee.evaluation.ranking import evaluate_ranking
from matinee.evaluation.scores import HYBRID_COLUMNS
from matinee.models.experiment import PREDICTION_FILES, read_predictions
from matinee.operators.joins import union_all
from matinee.ratings import PAIR_KEY
from matinee.sources.delimited import ROW_ID
from matinee.workspace import materialize_columnar


class RunEvaluation(NamedTuple):
    """Both models' exported predictions (`records`) and their mAP and NDCG metrics (`quality`)."""

    records: DataFrame
    quality: DataFrame


def evaluate_run(spark: SparkSession, run_dir: str) -> RunEvaluation:
    """Load and evaluate the plain and hybrid predictions in a pipeline's output directory.

    Only the hybrid model's records have a title and genres. Each model's own records serve as its
    ground truth, so it is not penalized for test pairs that it could not score.
    """
    records = materialize_columnar(
        union_all(
            read_predictions(spark, f"{run_dir}/models", name).withColumn(
                "model_name", lit(name)
            )
            for name in PREDICTION_FILES
        ).select("model_name", ROW_ID, *HYBRID_COLUMNS)
    )

    def evaluate_model(model_name: str) -> DataFrame:
        model_records = records.filter(col("model_name") == model_name)
        scores = model_records.select("model_name", *PAIR_KEY, "prediction")
        return evaluate_ranking(scores, model_records.select(*PAIR_KEY, "rating", "ts"))

    return RunEvaluation(records, union_all(map(evaluate_model, PREDICTION_FILES)))
