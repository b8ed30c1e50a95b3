"""Pearson correlation coefficients and p-values for every ordered pair of columns."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import quoted
from tablemill.functions.distributions import t_two_sided_p_value
from tablemill.operators.regression.moments import design_moments
from tablemill.sources.tables import from_matrices

MIN_ROWS = 3
MIN_DEVIATION = 1e-8

# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
_CANCELLATION_TOLERANCE = 1e-6
_PARTIAL_MOMENTS_SCHEMA = "a bigint, b bigint, n double, mean_a double, mean_b double, squares double, products double"


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n, r, p_value)`` for each column pair, using the rows where both are finite.

    Each pair uses different rows, so built-in aggregates would need six accumulators per pair. Instead, each
    task reduces its partition with a few matrix products, and Spark merges the partial results by pair.
    """
    values_df = df.selectExpr(
        *[f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns)]
    )
    pooled_mean = (
        "sum(n * {0}) OVER (PARTITION BY a, b) / sum(n) OVER (PARTITION BY a, b)"
    )
    pooled_df = (
        values_df.mapInArrow(_partition_moments, _PARTIAL_MOMENTS_SCHEMA)
        .filter("n > 0")
        .selectExpr(
            "*",
            *[
                f"{mean} - {pooled_mean.format(mean)} AS {mean}_off"
                for mean in ("mean_a", "mean_b")
            ],
        )
        .groupBy("a", "b")
        .agg(
            F.expr("bigint(sum(n))"),
            F.expr("sum(squares + n * mean_a_off * mean_a_off)"),
            F.expr("sum(products + n * mean_a_off * mean_b_off)"),
        )
    )
    counts, squares, products = np.zeros((3, len(columns), len(columns)))
    for a, b, *sums in pooled_df.collect():
        counts[a, b], squares[a, b], products[a, b] = sums
    r, p_values = _correlate(counts, squares, products)
    return from_matrices(
        df.sparkSession,
        "column",
        columns,
        n=counts.astype(np.int64),
        r=r,
        p_value=p_values,
    )


def pearson_design(
    df: DataFrame, features: Sequence[str], label: str, intercept: bool = True
) -> DataFrame:
    """Return ``(term_a, term_b, r, p_value)`` for a model's terms, including dummies, over its complete rows."""
    design, moments, _ = design_moments(df, features, label, intercept)
    products = np.pad(moments.scatter[:-1, :-1], (int(intercept), 0))
    squares = np.broadcast_to(np.diag(products)[:, None], products.shape)
    r, p_values = _correlate(
        np.full(products.shape, float(moments.n)), squares, products
    )
    return from_matrices(df.sparkSession, "term", design.terms, r=r, p_value=p_values)


def _correlate(
    counts: np.ndarray, squares: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the correlation and p-value matrices, with NaN for undefined entries.

    ``squares[a, b]`` is the centred sum of squares of column a over the rows where both a and b are finite.
    """
    varies = np.minimum(squares, squares.T) > (counts - 1) * MIN_DEVIATION**2
    a, b = np.nonzero(np.triu((counts >= MIN_ROWS) & varies, 1))
    corr = products[a, b] / (np.sqrt(squares[a, b]) * np.sqrt(squares[b, a]))
    corr = np.where(np.abs(corr) > 1 - 1e-15, np.sign(corr), corr)
    dof = counts[a, b] - 2
    r, p_values = np.full((2, *counts.shape), np.nan)
    np.fill_diagonal(r, 1)
    r[a, b] = r[b, a] = corr
    with np.errstate(divide="ignore"):
        p_values[a, b] = p_values[b, a] = t_two_sided_p_value(
            corr * np.sqrt(dof / (1 - corr * corr)), dof
        )
    return r, p_values


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the moments of one partition's batches using the update formulas of Chan, Golub and LeVeque."""
    n = means = squares = products = np.zeros((1, 1))
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        batch_n, batch_means, batch_squares, batch_products = _pairwise_moments(values)
        delta = batch_means - means
        weight = batch_n / np.maximum(n + batch_n, 1)
        squares = squares + batch_squares + n * weight * delta * delta
        products = products + batch_products + n * weight * delta * delta.T
        n, means = n + batch_n, means + weight * delta
    fields = (*np.indices(n.shape), n, means, means.T, squares, products)
    names = [field.split()[0] for field in _PARTIAL_MOMENTS_SCHEMA.split(",")]
    yield pa.record_batch([field.ravel() for field in fields], names=names)


def _pairwise_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute pairwise counts, means, and centred sums of squares and cross-products.

    Entry [a, b] uses the rows where both a and b are finite.
    """
    is_finite = np.isfinite(values)
    values = np.where(is_finite, values, 0)
    origin = values[is_finite.argmax(axis=0), np.arange(values.shape[1])]
    mask = is_finite.astype(np.float64)
    shifted = (values - origin) * mask
    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted * shifted).T @ mask
    offsets = sums / np.maximum(n, 1)
    means = origin[:, None] + offsets
    squares = raw_squares - sums * offsets
    products = shifted.T @ shifted - sums * offsets.T
    for a, b in np.argwhere(squares < _CANCELLATION_TOLERANCE * raw_squares):
        pair = values[is_finite[:, a] & is_finite[:, b]][:, [a, b]]
        deviations = pair - pair.mean(axis=0)
        means[a, b] = pair[:, 0].mean()
        squares[a, b], products[a, b] = deviations[:, 0] @ deviations
        products[b, a] = products[a, b]
    return n, means, squares, products
