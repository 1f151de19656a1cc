"""Jobs that evaluate the scores of any number of models against the holdout ratings."""

from pyspark.sql import DataFrame, SparkSession

from matinee.evaluation import audits, baselines, comparison, errors, ranking, truth
from matinee.evaluation.scores import deduplicate_scores, build_hybrid_table
from matinee.plans import job
from matinee.ratings import PAIR_KEY, deduplicate_pairs
from matinee.sources.delimited import read_indexed, write_indexed
from matinee.sources.tables import SCHEMAS, read_table, read_tables
from matinee.workspace import resolve_output_dir


@job
def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the collaborative and content scores with equal weights, keeping only complete rows."""
    return build_hybrid_table(
        *read_tables(spark, data_dir, "model_scores", "holdout_ratings", "movies")
    )


@job
def predictions_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each model's test predictions as CSV with a leading row index, and read them back."""
    path = f"{resolve_output_dir(spark, out_dir)}/predictions"
    scores, holdout = _read_scores_and_holdout(spark, data_dir)
    columns = [*holdout.columns, "prediction"]
    predictions = scores.join(deduplicate_pairs(holdout), PAIR_KEY).select(
        "model_name", *columns
    )
    write_indexed(predictions, path, per="model_name")
    schema = f"{SCHEMAS['holdout_ratings']}, prediction double"
    exported_df = read_indexed(spark, path, schema, per="model_name")
    return exported_df.select("model_name", "row_id", *columns)


@job
def ground_truth_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's holdout movies and ratings as two aligned lists."""
    return truth.collect_truth_lists(read_table(spark, data_dir, "holdout_ratings"))


@job
def ground_truth_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground truth lists in pages of 1,000 movies to bound row size for active users."""
    return truth.paginate_truth_lists(read_table(spark, data_dir, "holdout_ratings"))


@job
def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's root mean squared error."""
    return errors.rmse_by_model(*_read_scores_and_holdout(spark, data_dir))


@job
def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's error by user and movie rating history."""
    ratings = read_table(spark, data_dir, "ratings")
    return errors.errors_by_history(*_read_scores_and_holdout(spark, data_dir), ratings)


@job
def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predictions with the actual ratings at each prediction level."""
    return errors.calibration(*_read_scores_and_holdout(spark, data_dir))


@job
def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each model's scores and errors."""
    return errors.score_quantiles(*_read_scores_and_holdout(spark, data_dir))


@job
def baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of four mean-rating baselines that a trained model should outperform."""
    tables = read_tables(spark, data_dir, "ratings", "holdout_ratings", "movies")
    return baselines.evaluate_mean_baselines(*tables)


@job
def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest by year how well historical movie means predict new ratings."""
    return baselines.backtest_by_year(read_table(spark, data_dir, "ratings"))


@job
def top_k_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-scored movies per user and model."""
    return ranking.get_top_k(
        deduplicate_scores(read_table(spark, data_dir, "model_scores"))
    )


@job
def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hits, precision and recall at each position of every user's ranked list."""
    return ranking.compute_precision_recall(*_read_scores_and_holdout(spark, data_dir))


@job
def judged_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and ideal rank of every labelled prediction, and its gain at each."""
    return ranking.rank_judged_rows(*_read_scores_and_holdout(spark, data_dir))


@job
def user_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute double-normalised and standard average precision per holdout user and model."""
    return ranking.average_precision_by_user(*_read_scores_and_holdout(spark, data_dir))


@job
def mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's double-normalised and standard mean average precision."""
    return ranking.average_precision_by_model(
        *_read_scores_and_holdout(spark, data_dir)
    )


@job
def user_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DCG, ideal DCG and NDCG at 3 per holdout user and model."""
    return ranking.ndcg_by_user(*_read_scores_and_holdout(spark, data_dir))


@job
def mean_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean NDCG at 3 over all users and over those whose ranking can vary."""
    return ranking.ndcg_by_model(*_read_scores_and_holdout(spark, data_dir))


@job
def linear_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear-gain DCG and NDCG at 3 for each user's ranked list."""
    return ranking.linear_ndcg_by_user(*_read_scores_and_holdout(spark, data_dir))


@job
def ranking_metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, hit rate and reciprocal rank at 1, 3, 5 and 10."""
    return ranking.compute_metrics_at_k(*_read_scores_and_holdout(spark, data_dir))


@job
def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the collaborative model with the blended hybrid on mAP and NDCG at 3."""
    tables = read_tables(spark, data_dir, "model_scores", "holdout_ratings")
    return comparison.compare_collaborative_to_hybrid(*tables)


@job
def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and NDCG for each of five hybrid blend weights."""
    return comparison.sweep_blend_weights(
        *read_tables(spark, data_dir, "model_scores", "holdout_ratings")
    )


@job
def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise per user to assess whether NDCG differences are significant."""
    return comparison.compare_models_pairwise(
        *_read_scores_and_holdout(spark, data_dir)
    )


@job
def holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout pairs that leaked into the training data, and the cold-start pairs."""
    return audits.audit_holdout(
        *read_tables(spark, data_dir, "ratings", "holdout_ratings")
    )


@job
def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the catalogue coverage of each model's top-three recommendations."""
    scores, movies, ratings = read_tables(
        spark, data_dir, "model_scores", "movies", "ratings"
    )
    return audits.compute_catalogue_coverage(
        deduplicate_scores(scores), movies, ratings
    )


def _read_scores_and_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores, holdout = read_tables(spark, data_dir, "model_scores", "holdout_ratings")
    return deduplicate_scores(scores), holdout
