"""Per-item rating statistics, and a Bayesian average that shrinks items with few votes towards the prior mean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.functions.numbers import finite_or_null
from tablemill.workspace import materialize_with_metrics

PRIOR_QUANTILE = 0.9


def rating_stats(
    ratings_df: DataFrame, key: str, rating_col: str = "rating"
) -> DataFrame:
    """Compute ``rating_count`` and ``mean_rating`` of finite ratings per non-null key, for batch or streaming input."""
    rating = finite_or_null(rating_col)
    grouped = ratings_df.filter(column(key).isNotNull()).groupBy(column(key))
    return grouped.agg(
        F.count(rating).alias("rating_count"), F.avg(rating).alias("mean_rating")
    )


def weighted_ratings(
    stats_df: DataFrame, quantile: float = PRIOR_QUANTILE
) -> DataFrame:
    """Add ``weighted_rating``: each item's mean, smoothed with ``prior_count`` additional votes of ``prior_mean``.

    ``prior_mean`` is the mean of the item means, and ``prior_count`` is an exact quantile of the rating counts.
    That quantile is cheap at any scale, since n ratings yield at most about sqrt(2n) distinct counts.
    """
    stats_df, prior = materialize_with_metrics(
        stats_df,
        prior_mean="avg(mean_rating)",
        prior_count=f"percentile(rating_count, {float(quantile)!r}D)",
    )
    total_votes_sql = "(rating_count + prior_count)"
    weighted_sql = f"rating_count / {total_votes_sql} * mean_rating + prior_count / {total_votes_sql} * prior_mean"
    prior_cols = {name: F.lit(value).cast("double") for name, value in prior.items()}
    return stats_df.withColumns(prior_cols).selectExpr(
        "*", f"if(rating_count > 0, {weighted_sql}, NULL) AS weighted_rating"
    )
