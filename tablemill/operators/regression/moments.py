"""Sufficient statistics for least squares: means and centered cross-products."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import quoted
from tablemill.operators.regression.design import Design, is_complete


@dataclass(frozen=True)
class Moments:
    """The column means and scatter matrix (sums of centered cross-products) of ``n`` rows."""

    n: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def unpack(
        cls, n: int, means: Sequence[float], covariances: Sequence[float]
    ) -> "Moments":
        """Build ``Moments`` from the output of ``moment_aggregates``."""
        size = len(means)
        if n == 0:
            return cls(0, np.zeros(size), np.zeros((size, size)))
        upper = np.zeros((size, size))
        upper[np.triu_indices(size)] = covariances
        return cls(n, np.array(means), n * (upper + np.triu(upper, 1).T))


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build the ``n``, ``means`` and ``covariances`` aggregates for complete rows, in batch or streaming."""
    exprs = [f"double({quoted(name)})" for name in columns]
    means = ", ".join(f"avg({expr})" for expr in exprs)
    covariances = ", ".join(
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(exprs, 2)
    )
    return list(
        map(
            F.expr,
            [
                "count(*) AS n",
                f"array({means}) AS means",
                f"array({covariances}) AS covariances",
            ],
        )
    )


def design_moments(
    df: DataFrame, features: Sequence[str], label: str, intercept: bool = True
) -> tuple[Design, Moments, int]:
    """Compute the design, its moments (terms first, label last) and the incomplete row count in one pass.

    Dummy columns are never materialized. Their moments are derived from per-level numeric moments and level
    co-occurrence counts, so the data collected to the driver is bounded by the size of the model's own matrix.
    """
    is_complete_row = is_complete(df, [*features, label])
    dtypes = dict(df.dtypes)
    factors = [name for name in features if dtypes[name] == "string"]
    numeric_cols = [name for name in features if name not in factors] + [label]
    groupings = [*combinations(factors, 1), *combinations(factors, 2)] or [()]
    cells, removed_rows = _aggregate_cells(df, groupings, numeric_cols, is_complete_row)

    design = Design(
        list(features),
        {name: sorted(cells[name,]["first"].to_pylist()) for name in factors},
        intercept,
    )
    sources = [*design.sources, (label, None)]
    numeric_idx = [index for index, (_, level) in enumerate(sources) if level is None]
    pooled = _pool_moments(cells[groupings[0]], len(numeric_cols))

    # Each factor's reference (first) level has no term. Its entries go to an extra row and column, dropped on return.
    index_by_source = {source: index for index, source in enumerate(sources)}
    means = np.zeros(len(sources) + 1)
    scatter = np.zeros((len(sources) + 1,) * 2)

    def get_term_indices(name: str, levels: pa.ChunkedArray) -> np.ndarray:
        known_levels = design.levels[name]
        level_idx = pc.index_in(levels, pa.array(known_levels, pa.string())).to_numpy()
        return np.array(
            [index_by_source.get((name, level), -1) for level in known_levels], int
        )[level_idx]

    for grouping in filter(None, groupings):
        counts = cells[grouping]["n"].to_numpy()
        first_idx = get_term_indices(grouping[0], cells[grouping]["first"])
        second_idx = (
            get_term_indices(grouping[1], cells[grouping]["second"])
            if grouping[1:]
            else first_idx
        )
        scatter[first_idx, second_idx] = scatter[second_idx, first_idx] = counts
        if not grouping[1:]:
            means[first_idx] = counts / max(pooled.n, 1)
            products = counts[:, None] * (
                _to_matrix(cells[grouping]["means"], len(numeric_cols)) - pooled.means
            )
            (
                scatter[np.ix_(first_idx, numeric_idx)],
                scatter[np.ix_(numeric_idx, first_idx)],
            ) = (products, products.T)
    scatter -= pooled.n * np.outer(means, means)
    means[numeric_idx], scatter[np.ix_(numeric_idx, numeric_idx)] = (
        pooled.means,
        pooled.scatter,
    )
    return design, Moments(pooled.n, means[:-1], scatter[:-1, :-1]), removed_rows


def _to_matrix(list_array: pa.ChunkedArray, num_cols: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, num_cols)


def _pool_moments(cells: pa.Table, num_cols: int) -> Moments:
    """Combine the ``moment_aggregates`` of disjoint groups into the moments of all their rows."""
    counts = cells["n"].to_numpy()
    cell_means = _to_matrix(cells["means"], num_cols)
    weights = counts / max(counts.sum(), 1)
    covariances = weights @ _to_matrix(
        cells["covariances"], num_cols * (num_cols + 1) // 2
    )
    within = Moments.unpack(int(counts.sum()), weights @ cell_means, covariances)
    deviations = cell_means - within.means
    return Moments(
        within.n,
        within.means,
        within.scatter + deviations.T @ (counts[:, None] * deviations),
    )


def _aggregate_cells(
    df: DataFrame,
    groupings: Sequence[tuple[str, ...]],
    numeric_cols: Sequence[str],
    is_complete_row: Column,
) -> tuple[dict[tuple[str, ...], pa.Table], int]:
    """Return the aggregates for each grouping set of up to two factors, and the incomplete row count."""
    key_exprs = []
    for i, grouping in enumerate(groupings):
        levels = [f"if(_complete, {quoted(name)}, NULL)" for name in grouping] + [
            "string(NULL)"
        ] * (2 - len(grouping))
        key_exprs.append(", ".join([str(i), *levels]))
    stacked_df = df.withColumn("_complete", is_complete_row).selectExpr(
        "*",
        f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS (_grouping, _first, _second)",
    )
    agg_df = stacked_df.groupBy("_complete", "_grouping", "_first", "_second").agg(
        *moment_aggregates(numeric_cols)
    )
    exprs = [
        f"if(_second IS NULL, {name}, NULL) AS {name}"
        for name in ("means", "covariances")
    ]
    cells = agg_df.selectExpr(
        "_complete", "_grouping", "_first AS first", "_second AS second", "n", *exprs
    ).toArrow()
    complete = cells.filter(cells["_complete"])
    incomplete = cells.filter(pc.invert(cells["_complete"]))
    by_grouping = {
        grouping: complete.filter(pc.equal(complete["_grouping"], i))
        for i, grouping in enumerate(groupings)
    }
    return by_grouping, max(incomplete["n"].to_pylist(), default=0)
