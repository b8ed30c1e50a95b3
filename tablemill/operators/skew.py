"""Detect and isolate hot keys with too many rows for one task, so the other keys need no skew handling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, column
from tablemill.operators.relational import lookup
from tablemill.workspace import materialize_with_metrics


def key_hash(keys: Sequence[ColumnOrName]) -> Column:
    """Return the hash that identifies a key in a ``KeySet``. Null keys also get a hash."""
    return F.xxhash64(*map(column, keys)).alias("_key_hash")


@dataclass(frozen=True)
class KeySet:
    """A set of at most ``size`` distinct ``key_hash`` values.

    Hash collisions cause false positives, so membership may select an execution path but must not affect results.
    """

    hashes: DataFrame
    size: int

    def split(
        self, df: DataFrame, keys: Sequence[ColumnOrName]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows whose keys are in the set and the remaining rows."""
        hashed_df = df.select("*", key_hash(keys))
        matched, unmatched = (
            lookup(hashed_df, self.hashes, "_key_hash", how, self.size)
            for how in ("semi", "anti")
        )
        return matched.drop("_key_hash"), unmatched.drop("_key_hash")


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    limit: int,
    row_count: int | None = None,
) -> KeySet | None:
    """Return the keys with more than ``limit`` rows, or None. Skip the scan if ``row_count`` is within the limit."""
    if row_count is not None and row_count <= limit:
        return None
    hot_keys = (
        df.groupBy(key_hash(keys)).count().filter(F.col("count") > limit).drop("count")
    )
    hashes, metrics = materialize_with_metrics(hot_keys, size="count(*)")
    return KeySet(hashes, metrics["size"]) if metrics["size"] else None
