"""Data quality checks for table constraints. Each check returns the violations instead of raising an error."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column, quoted


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. ``test`` is true for invalid values; a null result counts as valid."""

    column_name: str
    problem: str
    test: Callable[[Column], Column]

    def broken(self, record: Column | None = None) -> Column:
        """Return whether the current row, or the struct ``record``, violates the rule. The result is never null."""
        value = column(self.column_name) if record is None else record[self.column_name]
        return self.test(value).eqNullSafe(True)


def not_null(*col_names: str) -> list[Rule]:
    """Build rules requiring each column to be non-null."""
    return [Rule(col_name, "missing", F.isnull) for col_name in col_names]


def not_negative(*col_names: str) -> list[Rule]:
    """Build rules requiring each column to be non-negative."""
    return [
        Rule(col_name, "negative", lambda value: value < 0) for col_name in col_names
    ]


def max_length(limit: int, *col_names: str) -> list[Rule]:
    """Build rules limiting each column to ``limit`` characters, ignoring trailing spaces."""
    return [
        Rule(col_name, "length", lambda text: F.length(F.rtrim(text)) > limit)
        for col_name in col_names
    ]


def exact_length(length: int, *col_names: str) -> list[Rule]:
    """Build rules requiring each column to have exactly ``length`` characters, ignoring trailing spaces."""
    return [
        Rule(col_name, "length", lambda text: F.length(F.rtrim(text)) != length)
        for col_name in col_names
    ]


def violates_any(rules: Sequence[Rule], record: Column | None = None) -> Column:
    """Return whether the current row, or the struct ``record``, violates at least one rule."""
    has_violation = F.lit(False)
    for rule in rules:
        has_violation |= rule.broken(record)
    return has_violation


def check_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each invalid row once per violated rule, adding the rule's ``column_name`` and ``problem``."""
    violations = [
        F.when(
            rule.broken(),
            F.struct(
                F.lit(rule.column_name).alias("column_name"),
                F.lit(rule.problem).alias("problem"),
            ),
        )
        for rule in rules
    ]
    invalid_df = df.filter(F.coalesce(*violations).isNotNull())
    return invalid_df.select("*", F.inline(F.array(*violations))).filter(
        "problem IS NOT NULL"
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null ('null_key') or are not unique ('duplicate'), with their ``row_count``."""
    keys = list(map(quoted, keys))
    null_key_sql = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(f"{null_key_sql} OR row_count > 1")
        .selectExpr(
            *keys,
            f"if({null_key_sql}, 'null_key', 'duplicate') AS problem",
            "row_count",
        )
    )


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that have no matching parent row, with their ``row_count``.

    Child rows are aggregated by key first, so hot keys cannot skew the join.
    """
    key_counts_df = (
        child_df.filter(column(key).isNotNull())
        .groupBy(column(key))
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts_df.join(
        parent_df.select(column(key)).distinct(), key, "left_anti"
    )


def explode_with_duplicate_flag(
    df: DataFrame, array_col: str, key_fn: Callable[[Column], Column]
) -> DataFrame:
    """Explode an array column, replacing it with ``line_no`` (1-based), ``element`` and ``is_repeat``.

    An element is a duplicate if an earlier one in the array has the same non-null ``key_fn`` value. Sorting each
    array by key makes duplicates adjacent, so they can be detected without a shuffle.
    """

    def build_entry(element: Column, position: Column) -> Column:
        return F.struct(
            key_fn(element).alias("key"),
            (position + 1).alias("line_no"),
            element.alias("element"),
        )

    entries_df = df.withColumn(
        "_sorted", F.sort_array(F.transform(column(array_col), build_entry))
    ).drop(array_col)
    return entries_df.selectExpr(
        "*", "posexplode(_sorted) AS (_rank, _entry)"
    ).selectExpr(
        "* EXCEPT (_sorted, _rank, _entry)",
        "_entry.line_no",
        "_entry.element",
        "coalesce(get(_sorted, _rank - 1).key = _entry.key, false) AS is_repeat",
    )
