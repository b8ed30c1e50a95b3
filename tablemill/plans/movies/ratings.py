"""Weighted movie ratings and per-genre rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.numbers import RANKING_DECIMALS
from tablemill.functions.text import split_literal
from tablemill.operators.ordering import top_k_per_group
from tablemill.operators.ratings import PRIOR_QUANTILE, rating_stats, weighted_ratings
from tablemill.sources.tables import read_table


def bayesian_rating(
    spark: SparkSession, data_dir: str, quantile: float = PRIOR_QUANTILE
) -> DataFrame:
    """Compute each movie's Bayesian average rating, which shrinks toward the global mean when ratings are few."""
    return weighted_ratings(
        rating_stats(read_table(spark, data_dir, "ratings"), "movie_id"), quantile
    )


def top_rated_per_genre(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` movies in each genre by weighted rating."""
    ratings = bayesian_rating(spark, data_dir).filter("rating_count > 0")
    movies = read_table(spark, data_dir, "movies").join(ratings, "movie_id")
    by_genre = movies.withColumn(
        "genre", F.explode(F.array_distinct(split_literal("genres", "|")))
    )
    order_by = [F.round("weighted_rating", RANKING_DECIMALS).desc(), "movie_id"]
    top_movies = top_k_per_group(by_genre, ["genre"], order_by, n)
    return top_movies.select(
        "genre", "place", "movie_id", "title", "rating_count", "weighted_rating"
    )
