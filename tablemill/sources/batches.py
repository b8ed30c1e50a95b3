"""Tables partitioned by batch ID, for jobs that must be safe to restart.

Each batch is a Parquet directory ``batch=N`` and is committed only once Spark writes its ``_SUCCESS`` marker.
Readers therefore never see a partial batch, and retrying a batch after a restart creates no duplicates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import column
from tablemill.operators.ordering import first_per_key
from tablemill.operators.relational import lookup
from tablemill.sources.tables import find_paths, from_rows

BUCKETS = 1024


@dataclass(frozen=True)
class _BatchPartitionedTable:
    spark: SparkSession
    path: str
    schema: str

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = find_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = (
            int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
            for marker in markers
        )
        return sorted(batch for batch in batch_ids if before is None or batch < before)

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 for a new table."""
        return max(self.batches(), default=-1) + 1

    def folder(self, batch: int) -> str:
        """Return the partition directory of a batch."""
        return f"{self.path}/batch={batch}"

    def write(self, batch: int, rows: DataFrame, **options: int | str) -> None:
        """Write ``rows`` as the given batch, overwriting any previous attempt."""
        rows.write.options(**options).parquet(self.folder(batch), mode="overwrite")

    def _load(self, batch_ids: Sequence[int], *extra_fields: str) -> DataFrame:
        schema = ", ".join([self.schema, *extra_fields, "batch bigint"])
        if not batch_ids:
            return from_rows(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))


class AppendTable(_BatchPartitionedTable):
    """A table in which each batch appends rows."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._load(self.batches(before)).drop("batch")

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows appended by a single batch."""
        return self._load([batch]).drop("batch")


class SnapshotTable(_BatchPartitionedTable):
    """A table in which each batch is a full snapshot that supersedes the previous one."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._load(self.batches(before)[-1:]).drop("batch")


@dataclass(frozen=True)
class UpsertTable(_BatchPartitionedTable):
    """A merge-on-read table: each batch stores only changed rows, and reads return the latest row per key.

    Every ``compact_every``-th batch is a full snapshot, so a read merges at most that many batches. If
    ``bucket_by`` names one of the key columns, each file is sorted by a hash bucket of that column. Lookups
    on it can then use Parquet statistics to skip the pages of all other buckets.
    """

    keys: Sequence[str]
    compact_every: int = 16
    bucket_by: str | None = None

    def write(self, batch: int, rows: DataFrame, **options: int | str) -> None:
        if batch and batch % self.compact_every == 0:
            changes = rows.selectExpr("*", f"{batch}L AS batch")
            rows = self._newest(self._load(self._live(batch)).unionByName(changes))
        if self.bucket_by:
            rows = rows.withColumn("_bucket", self._bucket()).sortWithinPartitions(
                "_bucket"
            )
        super().write(batch, rows, **options)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        batch_ids = self._live(before)
        return (
            self._newest(self._load(batch_ids))
            if len(batch_ids) > 1
            else self._load(batch_ids).drop("batch")
        )

    def read_for(
        self, lookup_df: DataFrame, join_key: str, before: int | None = None
    ) -> DataFrame:
        """Return the latest rows joined to ``lookup_df`` on one key column. Only matching rows are merged."""
        return self._newest(
            lookup(self.versions_near(lookup_df, before), lookup_df, join_key, "inner")
        )

    def versions_near(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Read unmerged row versions with their ``batch``, pruned to the buckets that ``lookup_df`` hashes to."""
        batch_ids = self._live(before)
        if not (self.bucket_by and batch_ids):
            return self._load(batch_ids)
        buckets = lookup_df.agg(F.collect_set(self._bucket())).first()[0]
        bucket_filter = (
            f"_bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
        )
        return (
            self._load(batch_ids, "_bucket bigint")
            .filter(bucket_filter)
            .drop("_bucket")
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(column(self.bucket_by)), BUCKETS)

    def _live(self, before: int | None) -> list[int]:
        batch_ids = self.batches(before)
        last_compaction = max(
            (batch for batch in batch_ids if batch % self.compact_every == 0), default=0
        )
        return [batch for batch in batch_ids if batch >= last_compaction]

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.keys, -rows["batch"]).drop("batch")
