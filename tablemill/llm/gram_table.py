"""Sharded n-gram tables too large for a single task, and the shuffles that build and query them from corpus parts.

Entries are the columns of an integer matrix whose first n rows hold the n-gram and whose other rows hold its values.
A table is sharded by n-gram hash. Each part, such as a block of texts, pre-aggregates its entries on the map side, so
even the most frequent n-gram costs one entry per part, and emits one packed row per shard. Each shard streams these
rows, so its memory use does not grow with the number of parts. Shards are processed in a few passes, so only a
fraction of all entries is on disk at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.llm.arrays import (
    GOLDEN,
    to_binary_array,
    from_binary_array,
    run_start_mask,
    sort_with_indices,
)
from tablemill.operators.relational import union_all

NGRAMS_PER_SHARD = 500_000

# One row of a parts DataFrame, uniquely identified by its ``part`` number.
Part = dict

_SHARD_SCHEMA = "part bigint, size bigint, records binary"
_RESPONSE_SCHEMA = "part bigint, shard bigint, records binary"


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialize and compress an integer matrix. Bytes are grouped by significance so small values compress well."""
    planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(*matrix.shape, matrix.itemsize)
        .transpose(0, 2, 1)
    )
    # In byte-shuffled data, short matches cost more to encode than they save.
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=8)
    body = zstandard.ZstdCompressor(compression_params=params).compress(
        np.ascontiguousarray(planes).reshape(-1)
    )
    return bytes([len(matrix), matrix.itemsize]) + body


def unpack_matrix(packed: bytes) -> np.ndarray:
    """Deserialize a matrix produced by ``pack_matrix``."""
    row_count, itemsize = packed[:2]
    planes = np.frombuffer(
        zstandard.decompress(memoryview(packed)[2:]), np.uint8
    ).reshape(row_count, itemsize, -1)
    return np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(f"<i{itemsize}")[
        :, :, 0
    ]


def decode_shard(shard: Part) -> np.ndarray:
    """Decode the entries of a shard. They are stored sorted, with the first matrix row delta-encoded."""
    entries = unpack_matrix(shard["records"])
    np.cumsum(entries[0], dtype=entries.dtype, out=entries[0])
    return entries


def extend_keys(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute 64-bit n-gram hashes from their prefix hashes and last tokens. The empty n-gram hashes to 0."""
    mixed = keys >> 29
    mixed ^= keys
    np.add(mixed, tokens, out=mixed, dtype=np.uint64, casting="unsafe")
    mixed *= GOLDEN
    return mixed


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram."""
    return reduce(
        extend_keys,
        ngrams[1:],
        np.multiply(ngrams[0], GOLDEN, dtype=np.uint64, casting="unsafe"),
    )


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and the inverse indices of all keys."""
    sorted_keys, order = sort_with_indices(keys)
    is_run_start = run_start_mask(sorted_keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return order.compress(is_run_start), inverse


def iter_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Part]:
    """Iterate over the rows of all batches, converting one at a time to a dict."""
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def store(dfs: Iterable[DataFrame], path: str, compression: str = "none") -> DataFrame:
    """Write DataFrames with the same schema sequentially to a new Parquet directory and read them back as one."""
    for i, df in enumerate(dfs):
        df.write.parquet(
            path, mode="append" if i else "errorifexists", compression=compression
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Layout:
    """The number of ``shards`` in a table and the number of ``passes`` used to shuffle them."""

    shards: int
    passes: int

    @classmethod
    def fitting(
        cls,
        spark: SparkSession,
        max_ngrams: int,
        passes: int,
        ngrams_per_shard: int = NGRAMS_PER_SHARD,
    ) -> "Layout":
        """Size a layout for ``max_ngrams``. Shards may shrink to 1/50 of full size to use all shuffle partitions."""
        min_shards = math.ceil(max_ngrams / ngrams_per_shard)
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            max(1, min_shards, min(partitions, 50 * max_ngrams // ngrams_per_shard)),
            max(1, min(passes, min_shards // 8)),
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key, using range partitioning."""
        return ((keys >> 32) * self.shards >> 32).view(np.int64)

    def covered(self, pass_index: int) -> range:
        """Return the shard ids processed in the given pass."""
        return range(
            pass_index * self.shards // self.passes,
            (pass_index + 1) * self.shards // self.passes,
        )

    def in_pass(self, keys: np.ndarray, pass_index: int) -> np.ndarray:
        """Return the indices of the keys whose shards are processed in the given pass."""
        shard_ids = self.shard_of(keys)
        shard_range = self.covered(pass_index)
        return np.flatnonzero(
            (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
        )

    def deal(self, keys: np.ndarray, records: np.ndarray) -> dict[str, pa.Array]:
        """Partition key-sorted records into Arrow columns with one row of packed ``records`` per ``shard``."""
        shard_ids = self.shard_of(keys)
        shard_starts = np.flatnonzero(run_start_mask(shard_ids))
        return {
            "shard": pa.array(shard_ids[shard_starts]),
            "records": to_binary_array(records, np.append(shard_starts, len(keys))),
        }


@dataclass(frozen=True)
class GramTable:
    """A persisted table of ``n``-grams with ``width`` values each. ``rows`` has one row per non-empty shard."""

    rows: DataFrame
    n: int
    width: int
    dtype: str
    layout: Layout

    @classmethod
    def tally(
        cls,
        sources: Sequence[tuple[DataFrame, Callable[[Part], np.ndarray]]],
        path: str,
        n: int,
        width: int,
        dtype: str,
        layout: Layout,
        min_count: int = 1,
    ) -> "GramTable":
        """Build a table by summing, per n-gram, the entries that each source's function extracts from its parts.

        An n-gram is dropped if the sum of its first value is below ``min_count``.
        """

        def map_source(
            parts: DataFrame,
            extract_entries: Callable[[Part], np.ndarray],
            pass_index: int,
        ) -> DataFrame:
            def combine_and_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for entries in map(extract_entries, iter_parts(batches)):
                    keys = hash_ngrams(entries[:n])
                    indices = layout.in_pass(keys, pass_index)
                    records = np.stack(
                        [row.take(indices) for row in entries], axis=1, dtype=dtype
                    )
                    yield pa.record_batch(
                        layout.deal(*_sum_by_key(keys.take(indices), records, n))
                    )

            return parts.mapInArrow(
                combine_and_partition, "shard bigint, records binary"
            )

        def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id, chunks in _group_by_shard(batches):
                totals = np.empty((0, n + width), dtype)
                for chunk in chunks:
                    totals = np.vstack(
                        [
                            totals,
                            from_binary_array(chunk["records"], dtype).reshape(
                                -1, n + width
                            ),
                        ]
                    )
                    _, totals = _sum_by_key(hash_ngrams(totals.T[:n]), totals, n)
                yield _encode_shard(
                    shard_id, totals.compress(totals[:, n] >= min_count, axis=0), n
                )

        map_outputs = (
            union_all(map_source(*source, pass_index) for source in sources)
            for pass_index in range(layout.passes)
        )
        pass_results = (
            df.repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(merge, _SHARD_SCHEMA)
            for df in map_outputs
        )
        return cls(store(pass_results, path), n, width, dtype, layout)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, n: int, width: int, dtype: str, shards: int
    ) -> "GramTable":
        """Load a table written by ``tally``."""
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(path),
            n,
            width,
            dtype,
            Layout(shards, 1),
        )

    def in_passes(self, passes: int) -> "GramTable":
        """Return a copy of this table that is processed in the given number of passes."""
        return replace(self, layout=replace(self.layout, passes=passes))

    def fetch(
        self, parts: DataFrame, extract_ngrams: Callable[[Part], np.ndarray], path: str
    ) -> DataFrame:
        """Look up the n-grams extracted from each part and store their values for ``map_with_responses``."""
        n, layout = self.n, self.layout
        default_values = np.zeros((self.width, 1), self.dtype)

        def fetch_pass(pass_index: int) -> DataFrame:
            def build_requests(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for part in iter_parts(batches):
                    keys = hash_ngrams(extract_ngrams(part))
                    keys = np.sort(keys[layout.in_pass(keys, pass_index)])
                    keys = keys[run_start_mask(keys)]
                    columns = layout.deal(keys, keys)
                    yield pa.record_batch(
                        {
                            "part": np.full(len(columns["shard"]), part["part"]),
                            **columns,
                        }
                    )

            is_in_pass = F.col("part").between(
                layout.covered(pass_index).start, layout.covered(pass_index).stop - 1
            )
            shard_rows = self.rows.filter(is_in_pass).selectExpr(
                "part AS shard", "records"
            )
            colocated = union_all(
                [parts.mapInArrow(build_requests, _RESPONSE_SCHEMA), shard_rows]
            ).repartition("shard")
            return colocated.sortWithinPartitions(
                "shard", F.asc_nulls_first("part")
            ).mapInArrow(build_responses, _RESPONSE_SCHEMA)

        def build_responses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, chunks in _group_by_shard(batches):
                keys = np.zeros(1, np.uint64)
                values = default_values.T
                for chunk in chunks:
                    if not chunk["part"][0].is_valid:
                        entries = decode_shard(next(iter_parts([chunk])))
                        chunk = chunk.slice(1)
                        keys, order = sort_with_indices(
                            np.append(np.uint64(0), hash_ngrams(entries[:n]))
                        )
                        values = np.hstack([default_values, entries[n:]]).T.take(
                            order, axis=0
                        )
                    requested_keys = from_binary_array(chunk["records"], np.uint64)
                    indices = np.searchsorted(keys, requested_keys, "right") - 1
                    results = values.take(
                        np.where(keys[indices] == requested_keys, indices, 0), axis=0
                    )
                    offsets = np.append(
                        0,
                        np.cumsum(
                            pc.binary_length(chunk["records"]).to_numpy()
                            // requested_keys.itemsize
                        ),
                    )
                    yield chunk.drop_columns("records").append_column(
                        "records", to_binary_array(results, offsets)
                    )

        responses = store(map(fetch_pass, range(layout.passes)), path, "zstd")
        return responses.withColumns(
            {"n": F.lit(n), "width": F.lit(self.width), "dtype": F.lit(self.dtype)}
        )


def map_with_responses(
    parts: DataFrame,
    responses: Sequence[DataFrame],
    func: Callable[..., pa.Table],
    schema: str,
    passes: int,
) -> Iterator[DataFrame]:
    """Apply ``func(part, *values)`` to each part, passed as a single-row table, and yield one DataFrame per pass.

    ``values`` holds one matrix per queried table, in ascending n-gram order. Each matrix has a column for each of
    the part's ``distinct_keys``, with zeros for n-grams missing from the table.
    """

    def process_part(part: pa.Table, part_responses: pa.Table) -> pa.Table:
        part_responses = part_responses.sort_by("shard")
        values = []
        for n in sorted(part_responses["n"].unique().to_pylist()):
            rows = part_responses.filter(pc.equal(part_responses["n"], n))
            values.append(
                from_binary_array(rows["records"], rows["dtype"][0].as_py())
                .reshape(-1, rows["width"][0].as_py())
                .T
            )
        return func(part, *values)

    for pass_index in range(passes):
        # Part ids may be assigned per partition, in which case the partition id is stored above the low 33 bits.
        is_in_pass = (
            F.pmod(F.col("part") % (1 << 33) + F.shiftright("part", 33), passes)
            == pass_index
        )
        grouped = [
            df.filter(is_in_pass).groupBy("part")
            for df in (parts, union_all(responses))
        ]
        yield grouped[0].cogroup(grouped[1]).applyInArrow(process_part, schema)


def _sum_by_key(
    keys: np.ndarray, records: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and one record of summed values per key. ``records`` has one entry per row."""
    keys, order = sort_with_indices(keys)
    is_run_start = run_start_mask(keys)
    sums = records.take(order.compress(is_run_start), axis=0)
    duplicate_indices = np.flatnonzero(~is_run_start)
    group_indices = duplicate_indices - np.arange(1, len(duplicate_indices) + 1)
    duplicates = records.take(order[duplicate_indices], axis=0)
    for column_index in range(n, records.shape[1]):
        np.add.at(sums[:, column_index], group_indices, duplicates[:, column_index])
    return keys.compress(is_run_start), sums


def _encode_shard(shard_id: int, records: np.ndarray, n: int) -> pa.RecordBatch:
    """Encode a shard as one table row. Entries are sorted by their first two tokens, only to improve compression."""
    sort_keys = records[:, 0].astype(np.uint64)
    if n > 1:
        sort_keys = sort_keys << int(
            records[:, 1].max(initial=0)
        ).bit_length() | records[:, 1].astype(np.uint64)
    _, order = sort_with_indices(
        sort_keys << 64 - int(sort_keys.max(initial=1)).bit_length()
    )
    entries = records.take(order, axis=0).T.copy()
    entries[0, 1:] = np.diff(entries[0])
    row = pa.record_batch(
        {
            "part": [shard_id],
            "size": [entries.shape[1]],
            "records": [pack_matrix(entries)],
        }
    )
    return row if entries.size else row.slice(0, 0)


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a shard-sorted stream into (shard id, chunks) pairs, where no chunk is larger than a batch."""

    def iter_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(shard_ids)), len(batch)]
            ):
                yield int(shard_ids[start]), batch.slice(start, stop - start)

    return (
        (shard_id, map(itemgetter(1), group))
        for shard_id, group in groupby(iter_chunks(), itemgetter(0))
    )
