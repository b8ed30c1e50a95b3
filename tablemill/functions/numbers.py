"""Numeric parsing, binning, distance and formatting helpers."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, column, quoted

# A plain cast also accepts 'NaN', 'Infinity', '1d' and hexadecimal, so text is matched against these first.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Scores are compared at this many decimal places so that floating-point error does not affect rankings.
RANKING_DECIMALS = 9


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    number = column(value).cast("double")
    # inf - inf is NaN. Unlike a CASE, this lets Spark evaluate an expensive expression only once.
    return F.nanvl(number - (number - number), F.lit(None))


def is_finite_sql(name: str) -> str:
    """Build an SQL predicate that checks whether the named column is finite. Spark sorts NaN above infinity."""
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_sql(name: str) -> str:
    """Build the SQL equivalent of ``finite_or_null`` for the named column."""
    return f"if({is_finite_sql(name)}, double({quoted(name)}), NULL)"


def parse_number(text: ColumnOrName, data_type: str, padding: str = " ") -> Column:
    """Parse text as a finite ``double`` or an integer type, returning null if it is malformed or out of range.

    The whitespace characters in ``padding`` may surround the number.
    """
    pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    number = F.regexp_extract(
        column(text), rf"\A[{padding}]*+({pattern})[{padding}]*+\z", 1
    ).try_cast(data_type)
    return finite_or_null(number) if data_type == "double" else number


def cut(value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bin ``(edges[i], edges[i + 1]]`` containing the value, or null if there is none."""
    value = column(value)
    bins = zip(pairwise(edges), labels, strict=True)
    return F.coalesce(
        *[F.when((value > low) & (value <= high), label) for (low, high), label in bins]
    )


def percent_of(value: ColumnOrName, total: float, digits: int | None = None) -> Column:
    """Return the value as a percentage of ``total``, optionally rounded half to even."""
    percent = F.try_divide(column(value), F.lit(float(total))) * 100
    return percent if digits is None else F.bround(percent, digits)


def euclidean_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Compute the Euclidean distance between two numeric arrays of equal length, in double precision."""
    diffs = F.zip_with(
        column(a), column(b), lambda p, q: p.cast("double") - q.cast("double")
    )
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))


def above_line_indicator(
    x: ColumnOrName, y: ColumnOrName, slope: float, intercept: float
) -> Column:
    """Return 1 for a point strictly above the line ``y = slope * x + intercept``, otherwise 0."""
    return ((column(y) - float(intercept)) - float(slope) * column(x) > 0).cast("int")


def format_fixed_point(value: ColumnOrName, digits: int) -> Column:
    """Format a finite double's exact value in fixed-point notation with 1 or 2 decimals, rounding half to even.

    ``format_number`` rounds correctly but uses only the 15 to 17 significant digits that identify a double.
    The rare values that need more digits fall back to the exact decimal expansion.
    """
    if digits not in (1, 2):
        raise ValueError(f"digits must be 1 or 2, not {digits}")
    value = column(value)
    decimals = "." + "0" * digits
    expansion = F.reflect(F.lit("scala.math.BigDecimal"), F.lit("exact"), value)
    return (
        F.when(
            F.abs(value) < 1e12,
            F.call_function("format_number", value, F.lit("0" + decimals)),
        )
        .when(
            F.abs(value) < 2.0**53,
            F.bround(expansion.cast("decimal(38,20)"), digits).cast("string"),
        )
        .when(value.isNotNull(), F.concat(expansion, F.lit(decimals)))
    )
