"""Jobs for sampling, feature engineering and training rating prediction models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, get, lit, unwrap_udt

from matinee.functions.numbers import is_finite
from matinee.ingest.upsert import (
    current_ratings,
    event_versions,
    latest_version,
    loaded_versions,
)
from matinee.models import als, genome, genres, tuning
from matinee.models.bias import fit_biases
from matinee.models.experiment import Experiment
from matinee.models.fold_in import fold_in
from matinee.models.history import build_history_features, predict_from_history
from matinee.models.hybrid import predict_with_fallback
from matinee.models.promotion import ModelVersions, Predictor
from matinee.operators import sampling
from matinee.operators.joins import lookup_join, union_all
from matinee.plans import job
from matinee.ratings import (
    PAIR_KEY,
    repartition_by_pair,
    deduplicate_pairs,
    mark_latest_ratings,
    get_training_ratings,
    usable_ratings,
    join_movies,
)
from matinee.sources.tables import read_table, read_tables
from matinee.workspace import (
    materialize_columnar,
    resolve_output_dir,
    prepare_overwrite,
)


@job
def sample_to_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw samples of about 100,000 and about 1,000 ratings for quick model experiments."""
    ratings = read_table(spark, data_dir, "ratings")
    return union_all(
        sampling.sample_to_size(ratings, size).select(
            lit(size).alias("target_size"), "*"
        )
        for size in (100_000, 1_000)
    )


@job
def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark a random 30% of the rated (user, movie) pairs as test rows."""
    return sampling.mark_test_rows(
        deduplicate_pairs(read_table(spark, data_dir, "ratings")), PAIR_KEY
    )


@job
def latest_rating_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each user's latest 30% of ratings as test rows, for a temporal train/test split."""
    return mark_latest_ratings(read_table(spark, data_dir, "ratings"))


@job
def genre_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the catalogue's genre combinations by descending frequency."""
    return genres.index_genres(read_table(spark, data_dir, "movies"))


@job
def genre_one_hot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the one-hot genre encoding and movie vectors, and return a summary of each vector."""
    output_dir = resolve_output_dir(spark, out_dir)
    movies = read_table(spark, data_dir, "movies")
    genres.GenreEncoding.fit(movies).save(output_dir)
    encoded = genres.GenreEncoding.load(spark, output_dir).transform(movies)
    features = encoded.select("movieid", "genres_index", "genres_vector")
    prepare_overwrite(features, f"{output_dir}/movie_features").save()

    vector = unwrap_udt("genres_vector")
    return spark.read.parquet(f"{output_dir}/movie_features").select(
        "movieid",
        "genres_index",
        vector["size"].alias("vector_size"),
        get(vector["indices"], 0).alias("hot_position"),
        array_size(vector["values"]).alias("ones"),
    )


@job
def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ALS on all usable ratings and return the user and movie latent factors."""
    return als.fit(_read_usable_ratings(spark, data_dir)).factors()


@job
def als_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and reload an ALS model, then score holdout pairs of known users and movies."""
    model_dir = f"{resolve_output_dir(spark, out_dir)}/als_model"
    als.fit(_read_training_ratings(spark, data_dir)).save(model_dir)
    return als.FactorModel.load(spark, model_dir).predict(
        _read_holdout_ratings(spark, data_dir)
    )


@job
def als_cross_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare nine ALS configurations by 4-fold cross-validation, then refit and save the best."""
    cv_result = tuning.cross_validate(_read_usable_ratings(spark, data_dir))
    cv_result.model.save(f"{resolve_output_dir(spark, out_dir)}/tuned_model")
    return spark.createDataFrame(
        [
            (s.rank, s.reg, rmse, s == cv_result.best)
            for s, rmse in cv_result.mean_rmse.items()
        ],
        "rank int, reg_param double, mean_rmse double, is_best boolean",
    )


@job
def als_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and holdout error by number of ALS iterations."""
    test_df = usable_ratings(read_table(spark, data_dir, "holdout_ratings"))
    return tuning.learning_curve(_read_training_ratings(spark, data_dir), test_df)


@job
def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for users who joined after training, without refitting the movie factors."""
    model = als.fit(_read_usable_ratings(spark, data_dir))
    events = read_table(spark, data_dir, "rating_events")
    ratings = current_ratings(latest_version(event_versions(events))).filter(
        is_finite("rating")
    )
    new_user_ratings = lookup_join(
        ratings, model.users.select("userid"), "userid", "left_anti"
    )
    new_user_factors = fold_in(
        new_user_ratings, "userid", model.movies, als.DEFAULT_SETTING
    )
    return als.FactorModel(new_user_factors, model.movies).factors()


@job
def als_train_evaluate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the ratings, tune and train ALS, and export its test predictions, mAP and NDCG."""
    experiment = Experiment.tune(read_table(spark, data_dir, "ratings"))
    return experiment.run_als(resolve_output_dir(spark, out_dir))


@job
def hybrid_train_evaluate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Blend tuned ALS with a genre random forest on one split; export predictions, mAP and NDCG."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return Experiment.tune(ratings).run_hybrid(
        movies, resolve_output_dir(spark, out_dir)
    )


@job
def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain ALS with the rating events applied, and promote it if it beats the live model."""
    registry = ModelVersions(
        spark, f"{resolve_output_dir(spark, out_dir)}/model_versions"
    )
    ratings, events, holdout = repartition_by_pair(
        *read_tables(spark, data_dir, "ratings", "rating_events", "holdout_ratings")
    )
    test_df = materialize_columnar(usable_ratings(holdout).select(*PAIR_KEY, "rating"))
    holdout = holdout.hint("shuffle_hash")
    if registry.live_version() is None:
        registry.submit(Predictor.fit(get_training_ratings(ratings, holdout)), test_df)
    old_model = registry.live()

    latest_df = latest_version(
        union_all([loaded_versions(ratings), event_versions(events)])
    )
    new_model = Predictor.fit(get_training_ratings(current_ratings(latest_df), holdout))
    promoted = registry.submit(new_model, test_df)
    scored = new_model.predict(
        old_model.predict(test_df, "prediction_old"), "prediction_new"
    )
    return registry.live().predict(
        scored.withColumn("promoted", lit(promoted)), "prediction_live"
    )


@job
def genre_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings using the movie's genre combination as the only feature."""
    movies = read_table(spark, data_dir, "movies").dropna(subset="genres")
    movie_scores = genres.forest_scores(_read_training_ratings(spark, data_dir), movies)
    return join_movies(_read_holdout_ratings(spark, data_dir), movie_scores).select(
        *PAIR_KEY, "genres", "rating", col("prediction_features").alias("prediction")
    )


@job
def hybrid_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every holdout pair with ALS, falling back on genres for cold-start users and movies."""
    movies = read_table(spark, data_dir, "movies")
    return predict_with_fallback(
        _read_training_ratings(spark, data_dir),
        movies,
        _read_holdout_ratings(spark, data_dir),
    )


@job
def genome_content_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings from tag relevance scores, which also cover unrated movies."""
    profiles = genome.build_tag_profiles(
        *read_tables(spark, data_dir, "genome_scores", "genome_tags")
    )
    movie_scores = genome.predict_from_profiles(
        _read_training_ratings(spark, data_dir), profiles
    )
    return join_movies(_read_holdout_ratings(spark, data_dir), movie_scores)


@job
def history_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout ratings from user, movie and genre rating history."""
    holdout, movies = read_tables(spark, data_dir, "holdout_ratings", "movies")
    features = build_history_features(
        _read_training_ratings(spark, data_dir), usable_ratings(holdout), movies
    )
    return predict_from_history(features)


@job
def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline model with regularized user and movie biases."""
    return fit_biases(_read_usable_ratings(spark, data_dir))


def _read_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_ratings(*repartition_by_pair(read_table(spark, data_dir, "ratings")))


def _read_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, holdout = repartition_by_pair(
        *read_tables(spark, data_dir, "ratings", "holdout_ratings")
    )
    return get_training_ratings(ratings, holdout.hint("shuffle_hash"))


def _read_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_pairs(read_table(spark, data_dir, "holdout_ratings")).select(
        *PAIR_KEY, "rating"
    )
