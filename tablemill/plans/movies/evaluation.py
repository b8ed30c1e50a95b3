"""Offline evaluation of the recommenders against the movies users liked next."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.numbers import finite_or_null
from tablemill.operators.ordering import consecutive_pairs
from tablemill.operators.relational import lookup
from tablemill.plans.movies.features import STOP_WORDS
from tablemill.plans.movies.recommend import (
    MODE_BLOCKS,
    RECOMMENDATIONS_PER_MOVIE,
    Recommender,
)
from tablemill.sources.tables import from_rows, read_tables
from tablemill.workspace import materialize_with_metrics, run_concurrently

MIN_LIKE_RATING = 4.0


def recommender_evaluation(
    spark: SparkSession,
    data_dir: str,
    min_like_rating: float = MIN_LIKE_RATING,
    n: int = RECOMMENDATIONS_PER_MOVIE,
    stop_words: tuple[str, ...] = STOP_WORDS,
) -> DataFrame:
    """Compare the three recommenders by hit rate, mean reciprocal rank and catalogue coverage.

    Each pair of movies a user liked consecutively is a trial. It is a hit if the second movie is among the
    recommendations for the first. ``coverage`` is the fraction of the catalogue recommended at least once.
    """
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    recommender, (trials, metrics), movie_count = run_concurrently(
        spark,
        lambda: Recommender.from_folder(spark, data_dir, n, stop_words=stop_words),
        lambda: materialize_with_metrics(
            count_like_transitions(ratings, movies, min_like_rating),
            trials="coalesce(sum(times), 0)",
        ),
        movies.count,
    )
    recommendations = recommender.recommend_all().join(
        trials, ["movie_id", "recommended_id"], "left"
    )
    mode_stats = recommendations.groupBy("search_mode").agg(
        F.expr("sum(times) AS hits"),
        F.expr("sum(times / place) AS reciprocal_ranks"),
        F.expr("count(DISTINCT recommended_id) AS movies_shown"),
    )
    modes = from_rows(
        spark,
        [(mode, metrics["trials"]) for mode in MODE_BLOCKS],
        "search_mode string, trials bigint",
    )
    return (
        modes.join(mode_stats, "search_mode", "left")
        .fillna(0)
        .selectExpr(
            "search_mode",
            "trials",
            "hits",
            "try_divide(hits, trials) AS hit_rate",
            "try_divide(reciprocal_ranks, trials) AS mean_reciprocal_rank",
            "movies_shown",
            f"try_divide(movies_shown, {movie_count}L) AS coverage",
        )
    )


def count_like_transitions(
    ratings: DataFrame, movies: DataFrame, min_like_rating: float
) -> DataFrame:
    """Count transitions from ``movie_id`` to ``recommended_id``, using each user's first like of each movie."""
    likes = ratings.dropna(subset=["user_id", "rated_at"]).filter(
        finite_or_null("rating") >= min_like_rating
    )
    first_likes = likes.groupBy("user_id", "movie_id").agg(
        F.min("rated_at").alias("liked_at")
    )
    matched_likes = lookup(
        first_likes, movies.select("movie_id"), "movie_id", "left_semi"
    )
    pairs = consecutive_pairs(
        matched_likes, ["user_id"], ["liked_at", "movie_id"], "movie_id"
    )
    return (
        pairs.groupBy("earlier", "later")
        .count()
        .toDF("movie_id", "recommended_id", "times")
    )
