"""Exact quantiles and the summary statistics built on them.

The data is scanned once to count each distinct value; everything else is derived from those counts.
Null, NaN and infinite values are excluded throughout.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablemill.functions.columns import quoted
from tablemill.functions.numbers import finite_sql, is_finite_sql
from tablemill.operators.ordering import running_total
from tablemill.operators.relational import lookup
from tablemill.sources.tables import from_rows
from tablemill.workspace import materialize_with_metrics

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

# Spark's percentile buffers a group's distinct values in one task's memory, so it is only used up to this limit.
MAX_BUFFERED_VALUES = 500_000
SKETCH_MERGE_GROUPS = 512

_FENCE_DISTANCE = f"({WHISKER_IQR_MULTIPLIER}D * (q3 - q1) + {FENCE_TOLERANCE}D)"
_WITHIN_FENCES = (
    f"(value >= q1 - {_FENCE_DISTANCE} AND value <= q3 + {_FENCE_DISTANCE})"
)


@dataclass(frozen=True)
class ValueCounts:
    """A frequency table ``(group, value, count)`` with ``size`` rows and approximately ``groups`` groups."""

    rows: DataFrame
    size: int
    groups: int

    @classmethod
    def of(cls, values_df: DataFrame, keys: Sequence[str]) -> "ValueCounts":
        """Count occurrences of each ``value``, grouped by ``keys``, which are packed into the ``group`` struct."""
        keys = list(map(quoted, keys))
        counts_df = (
            values_df.groupBy(*keys, "value")
            .count()
            .select(F.struct(*keys).alias("group"), "value", "count")
        )
        rows, metrics = materialize_with_metrics(
            counts_df, size="count(*)", groups="approx_count_distinct(group)"
        )
        return cls(rows, **metrics)

    def quantiles(
        self, levels: Mapping[str, float], max_buffered: int = MAX_BUFFERED_VALUES
    ) -> DataFrame:
        """Compute ``n``, ``mean`` and the requested quantiles for each ``group``.

        Quantile q is the value at sorted position ``q * (n - 1)``, with linear interpolation between values.
        """
        base_aggs = [
            F.expr("sum(count) AS n"),
            F.expr("sum(value * count) / sum(count) AS mean"),
        ]
        if self.size <= max_buffered:
            levels_sql = ", ".join(f"{level!r}D" for level in levels.values())
            percentiles = F.expr(f"percentile(value, array({levels_sql}), count)")
            quantile_aggs = [
                percentiles[position].alias(name)
                for position, name in enumerate(levels)
            ]
            return self.rows.groupBy("group").agg(*base_aggs, *quantile_aggs)

        group_sizes_df = self.rows.groupBy("group").agg(F.sum("count").alias("size"))
        cumulative_df = running_total(self.rows, "count", ["value"], "upto", ["group"])
        cumulative_df = lookup(
            cumulative_df, group_sizes_df, "group", table_rows=self.groups
        )
        quantile_aggs = []
        for name, level in levels.items():
            position = f"({level!r}D * (size - 1))"
            lower = f"min(value) FILTER (WHERE upto > floor({position}))"
            upper = f"min(value) FILTER (WHERE upto > ceil({position}))"
            quantile_aggs.append(
                F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)").alias(
                    name
                )
            )
        return cumulative_df.groupBy("group").agg(*base_aggs, *quantile_aggs)


def unpivot_numeric(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into one ``(*id_cols, column_name, value)`` row per finite value."""
    id_cols = list(map(quoted, id_cols))
    value_cols = list(map(quoted, columns))
    doubles_df = rows.selectExpr(
        *id_cols, *[f"double({name}) AS {name}" for name in value_cols]
    )
    return doubles_df.unpivot(id_cols, value_cols, "column_name", "value").filter(
        is_finite_sql("value")
    )


def quantiles(
    rows: DataFrame, columns: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and the exact quantile at each named level, per ``column_name``."""
    counts = ValueCounts.of(unpivot_numeric(rows, columns), ["column_name"])
    return counts.quantiles(levels).select("group.*", "n", *map(quoted, levels))


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    percent_levels: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's quantiles to within ``rank_error * n`` of the exact rank.

    Only fixed-size KLL sketches are shuffled, regardless of cardinality, and they are merged in
    two stages. The sketches are randomised, and sized so that this bound is about seven standard errors.
    """
    sketch_size = math.ceil(8 / rank_error)
    sketches = F.array(
        *[
            F.expr(f"kll_sketch_agg_double({finite_sql(name)}, {sketch_size})")
            for name in columns
        ]
    )
    merged_df = (
        rows.withColumn("_merger", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("_merger")
        .agg(F.map_from_arrays(F.lit(list(columns)), sketches).alias("sketches"))
        .selectExpr("explode(sketches) AS (column_name, sketch)")
        .groupBy("column_name")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch"))
    )
    estimates = [
        f"{level}, kll_sketch_get_quantile_double(sketch, {level / 100}D)"
        for level in percent_levels
    ]
    return (
        merged_df.selectExpr("*", "kll_sketch_get_n_double(sketch) AS n")
        .filter("n > 0")
        .select("column_name", "n", F.expr(f"explode(map({', '.join(estimates)}))"))
        .selectExpr("column_name", "key AS percent_level", "n", "value AS estimate")
    )


def describe(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles of the given or all numeric columns."""
    if columns is None:
        columns = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, NumericType)
        ]
    stats_df = _aggregate_with_quartiles(
        unpivot_numeric(rows, columns),
        ["column_name"],
        "sqrt(try_divide(sum(count * pow(value - mean, 2)), n - 1)) AS std",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    column_names_df = from_rows(
        rows.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names_df.join(stats_df, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n, 0) AS n",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def box_stats(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute box plot statistics for ``value``, grouped by ``keys``.

    Each whisker ends at the farthest value within 1.5 * IQR of the box, but never inside the box. Values
    beyond these fences are outliers.
    """
    return _aggregate_with_quartiles(
        values_df,
        keys,
        f"least(q1, min(value) FILTER (WHERE {_WITHIN_FENCES})) AS whisker_low",
        f"greatest(q3, max(value) FILTER (WHERE {_WITHIN_FENCES})) AS whisker_high",
        f"sum(if({_WITHIN_FENCES}, 0, count)) AS outliers",
    ).drop("mean")


def find_outliers(
    rows: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return ``(*id_cols, column_name, value, side)`` for each value outside its column's IQR fences."""
    quartiles_df = quantiles(rows, columns, QUARTILES).select("column_name", "q1", "q3")
    df = lookup(
        unpivot_numeric(rows, columns, id_cols),
        quartiles_df,
        "column_name",
        "inner",
        table_rows=len(columns),
    )
    return df.filter(f"NOT {_WITHIN_FENCES}").selectExpr(
        "* EXCEPT (q1, q3)", "if(value < q1, 'low', 'high') AS side"
    )


def _aggregate_with_quartiles(
    values_df: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Evaluate SQL aggregates over each group's value counts, with its size, mean and quartiles in scope."""
    counts = ValueCounts.of(values_df, keys)
    summary_df = counts.quantiles(QUARTILES)
    grouped = lookup(
        counts.rows, summary_df, "group", table_rows=counts.groups
    ).groupBy(*summary_df.columns)
    return grouped.agg(*map(F.expr, aggregates)).selectExpr(
        "group.*", "* EXCEPT (group)"
    )
