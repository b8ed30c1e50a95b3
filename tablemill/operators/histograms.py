"""Value counts and equal-width histograms. Nulls are excluded, and histograms also skip NaN and infinite values."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column, quoted
from tablemill.functions.numbers import finite_sql, is_finite_sql
from tablemill.sources.tables import from_rows

DEFAULT_BINS = 10


@dataclass(frozen=True)
class Bins:
    """Equal-width bins. Each bin includes its lower edge, and the last bin also includes ``high``."""

    low: float
    high: float
    count: int

    @classmethod
    def covering(cls, values: Sequence[float], num_bins: int) -> "Bins":
        """Create bins spanning the range of ``values``, padded by 0.5 on each side if all values are equal."""
        low, high = min(values), max(values)
        return (
            cls(low, high, num_bins)
            if low < high
            else cls(low - 0.5, high + 0.5, num_bins)
        )

    def edge(self, index: int) -> float:
        """Return the lower edge of a bin."""
        return self.low + index * (self.high - self.low) / self.count

    def index_of(self, col_name: str) -> str:
        """Return SQL for a column's bin index. Multiplying before dividing keeps it exact for 32-bit integers."""
        scaled_sql = f"({quoted(col_name)} - {self.low!r}D) * {self.count} / {self.high - self.low!r}D"
        return f"if({is_finite_sql(col_name)}, least(int({scaled_sql}), {self.count - 1}), NULL)"


def value_counts(
    rows: DataFrame, col_name: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Return the row count ``n`` per non-null value. If given, report exactly ``levels``, including zero counts."""
    counts_df = (
        rows.filter(column(col_name).isNotNull())
        .groupBy(column(col_name))
        .agg(F.count("*").alias("n"))
    )
    if levels is None:
        return counts_df
    levels_df = from_rows(
        rows.sparkSession, [(level,) for level in levels], f"{quoted(col_name)} string"
    )
    return levels_df.join(counts_df, col_name, "left").fillna({"n": 0})


def histograms(rows: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute a histogram for each column using its own range and bin count, including empty bins."""
    return _count_in_bins(
        rows, {col_name: ([col_name], num_bins) for col_name, num_bins in bins.items()}
    ).drop("comparison")


def shared_histograms(
    rows: DataFrame, comparisons: Mapping[str, Sequence[str]], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute histograms for the columns of each named comparison, using shared bins over their combined range."""
    return _count_in_bins(
        rows, {name: (columns, bins) for name, columns in comparisons.items()}
    )


def pair_density(
    rows: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a 2D histogram for every ordered pair of columns (a binned scatter matrix), omitting empty bins.

    Rows are pre-aggregated by their bin indexes across all columns, so only the counts are exploded into pairs.
    """
    min_max = _column_min_max(rows, columns)
    bin_exprs = [
        (
            Bins.covering(min_max[col_name], bins).index_of(col_name)
            if min_max[col_name]
            else "int(NULL)"
        )
        for col_name in columns
    ]
    counts_df = rows.groupBy(
        *[
            F.expr(f"{bin_expr} AS bin_{axis}")
            for axis, bin_expr in enumerate(bin_exprs)
        ]
    ).count()
    bin_by_column = F.map_from_arrays(
        F.lit(list(columns)), F.array(*counts_df.columns[:-1])
    )
    return (
        counts_df.select("*", F.explode(bin_by_column).alias("x_column", "x_bin"))
        .select("*", F.explode(bin_by_column).alias("y_column", "y_bin"))
        .filter("x_bin IS NOT NULL AND y_bin IS NOT NULL")
        .groupBy("x_column", "y_column", "x_bin", "y_bin")
        .agg(F.sum("count").alias("n"))
    )


def _count_in_bins(
    rows: DataFrame, comparisons: Mapping[str, tuple[Sequence[str], int]]
) -> DataFrame:
    """Compute all histograms in two scans: one for the ranges and one for the counts."""
    min_max = _column_min_max(
        rows, chain.from_iterable(columns for columns, _ in comparisons.values())
    )
    series = [
        (comparison, col_name, Bins.covering(bounds, num_bins))
        for comparison, (columns, num_bins) in comparisons.items()
        if (bounds := [value for col_name in columns for value in min_max[col_name]])
        for col_name in columns
    ]
    all_bins_df = from_rows(
        rows.sparkSession,
        [
            (
                series_id,
                comparison,
                col_name,
                index,
                bins.edge(index),
                bins.edge(index + 1),
            )
            for series_id, (comparison, col_name, bins) in enumerate(series)
            for index in range(bins.count)
        ],
        "series int, comparison string, column_name string, bin int, lower_edge double, upper_edge double",
    )
    bin_indexes_sql = ", ".join(bins.index_of(col_name) for _, col_name, bins in series)
    binned_df = rows.selectExpr(
        f"posexplode(CAST(array({bin_indexes_sql}) AS array<int>)) AS (series, bin)"
    )
    counts_df = binned_df.groupBy("series", "bin").count()
    return all_bins_df.join(counts_df, ["series", "bin"], "left").selectExpr(
        *all_bins_df.columns[1:], "coalesce(count, 0) AS n"
    )


def _column_min_max(rows: DataFrame, columns: Iterable[str]) -> dict[str, list[float]]:
    """Return ``[min, max]`` of each column's finite values, or an empty list if it has none."""
    col_names = list(dict.fromkeys(columns))
    min_max_exprs = [
        f"array_compact(array(min({value_sql}), max({value_sql})))"
        for value_sql in map(finite_sql, col_names)
    ]
    (min_max_row,) = rows.selectExpr(*min_max_exprs).collect()
    return dict(zip(col_names, min_max_row))
