"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards; there is no hash ring or lookup table to store.
Scaling from n to m shards moves a fraction 1 - n/m of the rows, and moves them only to the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, column
from tablemill.llm.texts import pack, unpack
from tablemill.operators.ordering import row_index
from tablemill.operators.relational import lookup

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key. Vectorized over all keys, with about ln(num_shards) jumps per key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _MULTIPLIER + 1
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((state >> 33) + 1)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_of(key: ColumnOrName, num_shards: int) -> Column:
    """Return the zero-based shard id for a key of any type. Null is hashed like any other key."""
    if not 0 < num_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def compute_shard_ids(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    return compute_shard_ids(_stable_key(key))


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column, the consecutive zero-based row index within each shard.

    Slots are ordered by key hash, which gives each shard a deterministic pseudorandom order. Rows with equal keys,
    including null, get the same shard and adjacent slots, ordered by a hash of the whole row. Row indices are
    computed over range partitions, so no task has to hold an entire shard.

    Text length does not affect shard assignment, and empty input returns an empty DataFrame. Existing ``shard``
    and ``slot`` columns are replaced; all other columns are unchanged.
    """
    keyed = pack(df, shard=shard_of(key, num_shards), key=_stable_key(key))
    keyed = keyed.withColumn("tie", F.xxhash64(F.col("row").cast("string")))
    indexed = row_index(keyed, ["shard", "key", "tie"], "position")
    shard_offsets = indexed.groupBy("shard").agg(F.min("position").alias("opening"))
    with_offsets = lookup(
        indexed, shard_offsets, "shard", "inner", table_rows=num_shards
    )
    return unpack(
        with_offsets, shard=F.col("shard"), slot=F.col("position") - F.col("opening")
    )


def rows_to_move(sharded: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Return the rows from ``assign_shards`` that move when resharding to ``num_shards``, adding ``new_shard``."""
    return sharded.withColumn("new_shard", shard_of(key, num_shards)).filter(
        "new_shard != shard"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _stable_key(key: ColumnOrName) -> Column:
    """Hash the key as a string, so the result is stable if the column's type changes."""
    return F.xxhash64(column(key).cast("string"))
