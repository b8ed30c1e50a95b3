"""Append-only batches stored as a Spark bucketed table, so that grouping by key avoids a shuffle."""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import quoted
from tablemill.sources.batches import AppendTable
from tablemill.sources.tables import find_paths

# Part of the storage layout: a table must be read with the same value it was written with.
TOTALS_EVERY = 16


@dataclass(frozen=True)
class BucketedTable(AppendTable):
    """A table in which each batch appends numeric deltas, hashed by ``keys`` into a fixed number of ``buckets``.

    Every ``TOTALS_EVERY``-th batch stores cumulative totals instead, so a read sums at most that many batches.
    """

    keys: Sequence[str]
    buckets: int

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> "BucketedTable":
        """Open the table at ``path``. A new table's bucket count is fixed at the number of shuffle partitions."""
        default_dir = f"{path}/buckets-{spark.conf.get('spark.sql.shuffle.partitions')}"
        table_dir = min(find_paths(spark, f"{path}/buckets-*"), default=default_dir)
        return cls(spark, table_dir, schema, keys, int(table_dir.rpartition("-")[2]))

    def write(self, batch: int, rows: DataFrame, **options: int | str) -> None:
        # bucketBy requires saveAsTable. The table is external, so dropping it leaves the data files in place.
        name = f"tablemill_{uuid.uuid4().hex}"
        bucketed_df = rows.repartition(self.buckets, *map(quoted, self.keys))
        writer = bucketed_df.write.options(**options).bucketBy(self.buckets, *self.keys)
        writer.saveAsTable(name, "parquet", "overwrite", path=self.folder(batch))
        self.spark.sql(f"DROP TABLE {name}")

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, starting at the latest totals batch."""
        committed = super().batches(before)
        return [
            batch
            for batch in committed
            if batch // TOTALS_EVERY == committed[-1] // TOTALS_EVERY
        ]

    def begin_batch(self) -> int:
        """Return the ID of the next delta batch, first writing a totals batch if one is due."""
        batch = self.next_batch()
        if batch == 0 or batch % TOTALS_EVERY:
            return batch
        entries = self.by_bucket().drop("batch")
        sums = [
            F.sum(quoted(name)).alias(name)
            for name in entries.columns
            if name not in self.keys
        ]
        self.write(batch, entries.groupBy(*map(quoted, self.keys)).agg(*sums))
        return batch + 1

    def by_bucket(self) -> DataFrame:
        """Read the rows of ``batches()``, with their ``batch``, through a bucketed table in the session catalog."""
        name = f"tablemill_{hashlib.sha256(self.path.encode()).hexdigest()[:32]}"
        batch_ids = self.batches()
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema}, batch bigint) USING parquet PARTITIONED BY (batch) "
            f"CLUSTERED BY ({', '.join(map(quoted, self.keys))}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        if partitions := " ".join(f"PARTITION (batch={batch})" for batch in batch_ids):
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name).filter(F.col("batch").isin(batch_ids))
