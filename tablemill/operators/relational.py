"""Skew-tolerant joins and other small DataFrame transformations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import column, quoted

MAX_BROADCAST_ROWS = 1_000_000


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with at most a few rows per key.

    Spark broadcasts the lookup table if it is small enough; otherwise adaptive query execution (AQE) splits skewed
    partitions across tasks. AQE skips the split when an adjacent aggregate or join reuses the shuffle, so the
    key's hash is added to the join keys to force a dedicated shuffle.

    Getting size statistics for a computed table requires shuffling both sides. If the table is narrow and its
    row count is known, pass ``table_rows`` to broadcast it directly when it is small enough.
    """
    if table_rows is not None and table_rows <= MAX_BROADCAST_ROWS:
        lookup_df = F.broadcast(lookup_df)
    keys = [on] if isinstance(on, str) else list(on)
    # Cast keys to the same type on both sides, since an int and an equal bigint hash differently.
    key_hash = F.hash(
        *[column(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    joined = rows.withColumn("_spread", key_hash).join(
        lookup_df.withColumn("_spread", key_hash), [*keys, "_spread"], how
    )
    added_cols = [
        name for name in joined.columns if name not in (*rows.columns, "_spread")
    ]
    return joined.selectExpr(*map(quoted, [*rows.columns, *added_cols]))


def flag_known_keys(
    rows: DataFrame, key: str, known_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking whether ``key`` is in ``known_keys``, a single column of distinct values."""
    flagged_keys = known_keys.toDF(key).withColumn(flag_col, F.lit(True))
    return lookup(rows, flagged_keys, key).withColumn(
        flag_col, column(flag_col).isNotNull()
    )


def lookup_or_default(
    rows: DataFrame, lookup_df: DataFrame, on: str, value_col: str, default: object
) -> DataFrame:
    """Add ``value_col`` from ``lookup_df``, using ``default`` for unmatched rows. Matched nulls are preserved."""
    entries = lookup_df.select(column(on), F.struct(column(value_col)).alias("_entry"))
    value_or_default = F.when(F.col("_entry").isNull(), default).otherwise(
        F.col("_entry")[value_col]
    )
    return (
        lookup(rows, entries, on).withColumn(value_col, value_or_default).drop("_entry")
    )


def count_linked_members(
    items: DataFrame, links: DataFrame, item: str, group: str, member: str
) -> DataFrame:
    """Count each group's distinct members through a many-to-many bridge table, as ``(group, members, links)``.

    ``items`` maps each item to a group (e.g. territory to region), and ``links`` maps items to members
    (e.g. employees). Links are deduplicated, and those with a null key or an unmatched item are ignored.
    """
    pairs = links.select(column(item), column(member)).dropna().distinct()
    grouped = lookup(
        pairs, items.select(column(item), column(group)).dropna(), item, "inner"
    ).groupBy(column(group))
    return grouped.agg(
        F.count_distinct(column(member)).alias("members"), F.count("*").alias("links")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def key_presence(key: str, **tables: DataFrame) -> DataFrame:
    """Return one row per distinct non-null key, with a boolean column per table marking whether it has the key.

    This costs one shuffle, and any intersection or difference of the key sets is then a filter on the result.
    """
    keys_df = union_all(
        df.select(column(key), F.lit(True).alias(name)) for name, df in tables.items()
    )
    flags = [F.expr(f"count({name}) > 0 AS {name}") for name in tables]
    return keys_df.filter(column(key).isNotNull()).groupBy(column(key)).agg(*flags)


def with_columns_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but does not
    inline the output of a generator.
    """
    struct_df = rows.withColumn(
        "_once", F.struct(*[expr.alias(name) for name, expr in columns.items()])
    )
    return struct_df.selectExpr("* EXCEPT (_once)", "inline(array(_once))")
