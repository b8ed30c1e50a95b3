"""Row numbering, running totals and top-k selection without moving a whole table or hot key into one task.

An unpartitioned window, or a window over a heavily skewed key, runs in a single task. These operators split the
rows into blocks instead, apply the window within each block, and carry one row from each block to the next.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, column, quoted
from tablemill.operators.relational import union_all
from tablemill.operators.skew import find_hot_keys
from tablemill.sources.tables import from_rows
from tablemill.workspace import materialize_with_metrics

BLOCK_ROWS = 50_000

# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
_COUNTER_BITS = 33


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Return the first row for each key by ``order``, which must be unique and non-null within a key."""
    aggs = [
        F.min_by(column(name), column(order)).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return (
        rows.groupBy(*map(quoted, keys)).agg(*aggs).select(*map(quoted, rows.columns))
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1. Spark applies the group limit before the shuffle."""
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*map(column, order))
    return rows.withColumn(place, F.row_number().over(window)).filter(
        column(place) <= k
    )


def top_k(
    rows: DataFrame, order: Sequence[ColumnOrName], k: int, place: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order``, ranked from 1."""
    return _take_ordered(rows, order, k, place, first=True)


def bottom_k(
    rows: DataFrame, order: Sequence[ColumnOrName], k: int, place: str = "place"
) -> DataFrame:
    """Return the last ``k`` rows in ascending ``order``, ranked from 1 in that same order."""
    return _take_ordered(rows, order, k, place, first=False)


def drop_last(rows: DataFrame, keys: Sequence[str], order: str, k: int) -> DataFrame:
    """Drop the last ``k`` rows of each key, or of the whole table if ``keys`` is empty."""
    join_keys = list(map(quoted, [*keys, order]))
    keys_df = rows.select(*join_keys)
    last_df = (
        top_k_per_group(keys_df, keys, [column(order).desc()], k)
        if keys
        else bottom_k(keys_df, [order], k)
    )
    dropped_df = last_df.select(F.struct(*join_keys).alias("_dropped"))
    return rows.join(dropped_df, F.struct(*join_keys) == F.col("_dropped"), "left_anti")


def row_index(
    rows: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Add a consecutive row index beginning at ``start``. ``order`` must include a unique tiebreaker."""
    local_idx = F.col("_serial") % (1 << _COUNTER_BITS)
    df = _with_partition_offsets(rows, order, F.lit(1)).withColumn(
        output_col, F.col("_offset") + local_idx + start
    )
    return df.drop("_range", "_serial", "_offset")


def running_total(
    rows: DataFrame,
    value_col: str,
    order: Sequence[ColumnOrName],
    output_col: str,
    keys: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, including the current row. Nulls count as 0."""
    amount = F.coalesce(column(value_col), F.lit(0))
    if keys:
        return _running_sum_across_blocks(
            assign_blocks(rows, keys, order, block_rows),
            keys,
            order,
            amount,
            output_col,
        )
    window = (
        Window.partitionBy("_range")
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = _with_partition_offsets(rows, order, amount)
    return df.withColumn(
        output_col, F.col("_offset") + F.sum(amount).over(window)
    ).drop("_range", "_serial", "_offset")


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: ColumnOrName,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Number the rows of each key from 1 by ``order``, which must be unique within a key."""
    return _running_sum_across_blocks(
        assign_blocks(rows, keys, [order], block_rows),
        keys,
        [order],
        F.lit(1),
        output_col,
    )


def consecutive_pairs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(*keys, earlier, later)`` for each pair of consecutive values. ``order`` must be unique within a key."""
    rows, metrics = materialize_with_metrics(rows, count="count(*)")
    blocks_df = assign_blocks(rows, keys, order, block_rows, metrics["count"])
    keys = list(map(quoted, keys))
    sort_key = F.struct(*map(column, order))
    entry = F.struct(column(value_col).alias("value"))
    entries_df = blocks_df.select(
        *keys, "_block", sort_key.alias("_place"), entry.alias("_entry")
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_place")
    in_block_df = entries_df.select(
        *keys, F.lag("_entry").over(block_window).alias("_before"), "_entry"
    )
    bounds = entries_df.filter("_block > 0").groupBy(*keys, "_block")
    bounds = bounds.agg(
        F.min_by("_entry", "_place").alias("_first"),
        F.max_by("_entry", "_place").alias("_last"),
    )
    cross_block_df = bounds.select(
        *keys,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block")),
        "_first",
    )
    pairs_df = in_block_df.union(cross_block_df).filter("_before IS NOT NULL")
    return pairs_df.selectExpr(
        *keys, "_before.value AS earlier", "_entry.value AS later"
    )


def assign_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block_rows: int = BLOCK_ROWS,
    row_count: int | None = None,
) -> DataFrame:
    """Add a ``_block`` ID that splits each key's ordered rows into blocks of at most ``block_rows``.

    The ID is 0 for keys that need no splitting. The blocks of a hot key have ascending positive IDs.
    ``row_count`` is the total number of rows, if already known.
    """
    default_block = F.lit(0).cast("bigint")
    hot_keys = find_hot_keys(rows, keys, block_rows, row_count)
    if hot_keys is None:
        # Partition by key alone so that both per-block and downstream per-key steps can reuse the shuffle.
        return rows.repartition(*map(quoted, keys)).withColumn("_block", default_block)
    hot_df, non_hot_df = hot_keys.split(rows, keys)
    partitioned_df, _ = _range_partition(hot_df, [*keys, *order])
    hot_blocks_df = partitioned_df.selectExpr(
        "* EXCEPT (_serial, _range)", f"1 + _serial div {block_rows} AS _block"
    )
    return non_hot_df.withColumn("_block", default_block).unionByName(hot_blocks_df)


def _take_ordered(
    rows: DataFrame, order: Sequence[ColumnOrName], k: int, place: str, first: bool
) -> DataFrame:
    keyed_df = rows.select(
        F.struct(*map(column, order)).alias("key"), F.struct("*").alias("row")
    )
    limited_df = keyed_df.orderBy("key", ascending=first).limit(k)
    ranked_df = limited_df.selectExpr(
        "posexplode(sort_array(collect_list(struct(key, row)))) AS (position, entry)"
    )
    return ranked_df.selectExpr("entry.row.*", f"position + 1 AS {quoted(place)}")


def _range_partition(
    rows: DataFrame, order: Sequence[ColumnOrName]
) -> tuple[DataFrame, int]:
    """Range-partition and sort the rows, and return them with the partition count.

    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    sorted_df = rows.repartitionByRange(*map(column, order)).sortWithinPartitions(
        *map(column, order)
    )
    indexed_df = sorted_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS _serial",
        "spark_partition_id() AS _range",
    )
    partitioned_df, metrics = materialize_with_metrics(
        indexed_df, ranges="coalesce(max(_range), 0) + 1"
    )
    return partitioned_df, metrics["ranges"]


def _with_partition_offsets(
    rows: DataFrame, order: Sequence[ColumnOrName], amount: Column
) -> DataFrame:
    """Range-partition the rows and add ``_offset``, the sum of ``amount`` over all preceding partitions.

    Only one total per shuffle partition is collected to the driver.
    """
    partitioned_df, num_partitions = _range_partition(rows, order)
    if num_partitions == 1:
        return partitioned_df.withColumn("_offset", F.lit(0))
    sums_df = partitioned_df.groupBy("_range").agg(F.sum(amount).alias("_offset"))
    sums = dict(sorted(sums_df.collect()))
    offsets_df = from_rows(
        partitioned_df.sparkSession,
        zip(sums, accumulate(sums.values(), initial=0)),
        sums_df.schema,
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range")


def _running_sum_across_blocks(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add a running sum per key. Each later block of a hot key starts with a row holding the preceding blocks' sum."""
    keys = list(map(quoted, keys))
    blocks_df = blocks_df.withColumn("_amount", amount)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocks_df.filter("_block > 0")
        .groupBy(*keys, "_block")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumns(
            {
                "_amount": F.sum("_amount").over(preceding_window),
                "_carried": F.lit(True),
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_last("_carried"), *map(column, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed_df = union_all([blocks_df, offsets_df]).withColumn(
        output_col, F.sum("_amount").over(running_window)
    )
    return summed_df.filter("_carried IS NULL").drop("_block", "_carried", "_amount")
