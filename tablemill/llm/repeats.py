"""Exact substring deduplication using suffix arrays built in parallel.

A single suffix array would be eight times the size of the corpus, so the suffixes are partitioned first:

1. Assign each 100-byte window an *anchor* (minimizer): the minimum hash of its 32-byte substrings. Equal windows
   have equal anchors, and adjacent windows usually share one, giving about one run of windows per 35 bytes.
2. Count the anchors. A window whose anchor occurs once cannot be a duplicate, which prunes most of the corpus.
3. Extract the remaining runs as excerpts and shuffle them by anchor. Each task sorts the suffixes of its excerpts
   by bucket-pointer refinement, and every window except the earliest in its bucket is a duplicate.
4. Join the duplicate spans back to their documents.

To limit skew, no task receives all copies of the same content. Duplicate documents are detected by digest, and
each task deduplicates its excerpts before the shuffle. If an anchor still has too much data for one task, for
example at the boundaries of a passage quoted by a third of all documents, its excerpts are split into individual
windows and shuffled by a 128-bit hash.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablemill.functions.columns import column
from tablemill.llm.arrays import (
    GOLDEN,
    LOW_BYTE_MASKS,
    to_binary_array,
    sizes_to_offsets,
    byte_8grams,
    ranges,
    run_start_mask,
    split_batches,
)
from tablemill.llm.byte_windows import (
    first_occurrence_mask,
    widen_windows,
    window_hashes,
)
from tablemill.llm.scratch import freeing_shuffles
from tablemill.llm.suffix_array import repeated_spans
from tablemill.llm.texts import digest, null_to_empty
from tablemill.operators.relational import lookup
from tablemill.workspace import materialize

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
BUCKET_BYTES = 1 << 19

_BLOCK_BYTES = 1 << 15
_BATCH_BYTES = 1 << 20
_MAX_CACHED_EXCERPTS = 100_000
_MAX_RANK = (1 << 63) - 1

# A document is identified by its rank in the corpus, with a hash of its text as a tiebreaker.
_DOCUMENT_KEYS = ["rank", "tie"]
_SPAN_SCHEMA = pa.schema(
    {"rank": pa.int64(), "tie": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
)
_RUN_SCHEMA = pa.schema([*_SPAN_SCHEMA, ("anchor", pa.int64()), ("recurs", pa.bool_())])
_EXCERPT_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        ("bucket", pa.int64()),
        ("content", pa.binary()),
        ("hashed", pa.bool_()),
    ]
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a lower integer id, or at a lower offset in the same document. Substrings
    never cross documents, may overlap, and are matched against the original input. Returns the id, ``n_bytes``,
    the maximal removed ``spans`` as UTF-8 offsets, and the ``kept`` bytes. Removing a span can split a multi-byte
    character; use ``make_valid_utf8`` to get valid text back.

    Null text is treated as empty, and text shorter than ``window`` is unchanged. Null ids sort last. Different
    texts with the same id are ordered by hash. Duplicate rows count as one document and all get the same result.

    Each text is loaded in full by one task, regardless of length. Empty input returns an empty DataFrame. No
    other columns are read or returned.
    """
    body = null_to_empty(text_column).cast("binary")
    texts = docs.select(
        column(id_column).alias("id"),
        F.coalesce(column(id_column).cast("bigint"), F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64(body).alias("tie"),
        body.alias("body"),
    )
    with freeing_shuffles(docs.sparkSession):
        candidates = materialize(
            _find_candidate_runs(
                texts.where(F.length("body") >= window).drop("id"), window, bucket_bytes
            )
        )

    # Both joins select the same columns from texts, so Spark shuffles it only once.
    excerpts = (
        texts.join(candidates, _DOCUMENT_KEYS)
        .sortWithinPartitions(*_DOCUMENT_KEYS)
        .mapInArrow(
            partial(_extract_excerpts, window=window),
            from_arrow_schema(_EXCERPT_SCHEMA),
        )
    )
    spans = (
        excerpts.repartition("bucket")
        .sortWithinPartitions("bucket", "content", *_DOCUMENT_KEYS, "start")
        .mapInArrow(
            partial(_find_repeats, window=window), from_arrow_schema(_SPAN_SCHEMA)
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )
    with_spans = texts.join(spans, _DOCUMENT_KEYS, "left").selectExpr(
        "id", "bigint(length(body)) AS n", "spans", "body"
    )
    return with_spans.mapInArrow(_remove_spans, with_spans.schema).toDF(
        id_column, "n_bytes", "spans", "kept"
    )


def _find_candidate_runs(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the candidate ``runs`` of each document that may contain a duplicate or its first occurrence.

    ``runs`` is null if the entire document is a duplicate.
    """
    runs = texts.mapInArrow(
        partial(_anchor_runs, window=window), from_arrow_schema(_RUN_SCHEMA)
    )
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.expr("sum(if(recurs, 2, 1)) AS times"),
            F.expr("sum(stop - start) AS bytes"),
        )
        .where("times > 1")
        .select("anchor", (F.col("bytes") > bucket_bytes).alias("crowded"))
    )
    candidates = lookup(runs.drop("recurs"), repeated_anchors, "anchor", "inner")
    runs_by_doc = candidates.groupBy(*_DOCUMENT_KEYS).agg(
        F.expr("collect_set(struct(start, stop, anchor, crowded)) AS runs")
    )

    digests = texts.select(
        *_DOCUMENT_KEYS, digest(F.col("body").cast("string")).alias("digest")
    )
    originals = digests.groupBy("digest").agg(F.min("rank").alias("original"))
    duplicate_docs = (
        lookup(digests, originals, "digest", "inner")
        .where("rank > original")
        .drop("digest")
        .distinct()
    )
    return runs_by_doc.join(duplicate_docs, _DOCUMENT_KEYS, "left").select(
        *_DOCUMENT_KEYS,
        F.when(F.isnull("original"), F.sort_array("runs")).alias("runs"),
    )


def _block_runs(chunks: list[bytes], window: int) -> list[np.ndarray]:
    """Find the runs of consecutive windows that share an anchor.

    Returns arrays of each run's chunk index, start, stop, anchor, and whether the anchor recurs within the run.
    """
    gram_size = max(1, min(ANCHOR_BYTES, window // 3))
    offsets = sizes_to_offsets([len(chunk) for chunk in chunks])
    start_limits = offsets[1:] - window + 1
    grams = byte_8grams(b"".join(chunks)) & LOW_BYTE_MASKS[min(gram_size, 8)]
    grams *= GOLDEN
    grams = widen_windows(
        grams, 8, gram_size, lambda left, right: (left ^ (left >> 29)) * GOLDEN + right
    )
    anchors = widen_windows(grams, 1, window - gram_size + 1, np.minimum)[
        : start_limits[-1]
    ]

    is_run_start = run_start_mask(anchors)
    is_run_start[offsets[:-1]] = is_run_start[start_limits[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    stops = np.append(starts[1:], len(anchors)) + window - 1
    # An anchor recurs within a run if the run continues past the window that begins with that anchor.
    recurring_positions = np.flatnonzero(
        (grams[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
    )
    recurs = np.zeros(len(starts), bool)
    recurs[np.searchsorted(starts, recurring_positions, "right") - 1] = True

    chunk_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[chunk_ids]
    run_columns = (
        chunk_ids,
        starts - offsets[chunk_ids],
        stops - offsets[chunk_ids],
        anchors[starts].view(np.int64),
        recurs,
    )
    return [values[in_bounds] for values in run_columns]


def _anchor_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor runs of each text, using overlapping chunks so the working arrays fit in the CPU cache."""
    for batch in split_batches(batches, "body", _BATCH_BYTES):
        bodies = batch["body"].to_pylist()
        chunk_starts = [
            (row, pos)
            for row, body in enumerate(bodies)
            for pos in range(0, len(body) - window + 1, _BLOCK_BYTES)
        ]
        chunks = [
            bodies[row][pos : pos + _BLOCK_BYTES + window - 1]
            for row, pos in chunk_starts
        ]
        block_ids = (
            sizes_to_offsets([len(chunk) for chunk in chunks])[:-1] // _BLOCK_BYTES
        )
        block_results = []
        for first, end in pairwise(
            [*np.flatnonzero(run_start_mask(block_ids)), len(chunks)]
        ):
            chunk_ids, *rest = _block_runs(chunks[first:end], window)
            block_results.append([chunk_ids + first, *rest])
        chunk_ids, starts, stops, anchors, recurs = map(
            np.concatenate, zip(*block_results)
        )
        rows, offsets = np.array(chunk_starts)[chunk_ids].T
        key_columns = batch.select(_DOCUMENT_KEYS).take(rows).columns
        yield pa.record_batch(
            [*key_columns, starts + offsets, stops + offsets, anchors, recurs],
            _RUN_SCHEMA,
        )


class _ExcerptExtractor:
    """Extracts excerpts and deduplicates them with a bounded cache. Documents must arrive in corpus order."""

    def __init__(self, window: int):
        self._window, self._seen = window, set()

    def cut(
        self, rank: int, tiebreaker: int, body: bytes, runs: pa.ListScalar
    ) -> Iterator[tuple]:
        """Yield ``_EXCERPT_SCHEMA`` rows for one document. Null content marks a known duplicate span."""
        duplicate_spans = []
        if not runs.is_valid:
            duplicate_spans.append([0, len(body)])
        else:
            fields = [
                field.to_numpy(zero_copy_only=False).tolist()
                for field in runs.values.flatten()
            ]
            for start, stop, anchor, is_skewed in zip(*fields):
                if self._is_new(anchor, content := body[start:stop]):
                    yield rank, tiebreaker, start, stop, anchor, content, is_skewed
                else:
                    _add_span(duplicate_spans, start, stop)
        for start, stop in duplicate_spans:
            yield rank, tiebreaker, start, stop, rank ^ tiebreaker, None, False

    def _is_new(self, bucket: int, content: bytes) -> bool:
        cache_key = (bucket, xxhash.xxh3_128_intdigest(content))
        if cache_key in self._seen:
            return False
        if len(self._seen) == _MAX_CACHED_EXCERPTS:
            self._seen.clear()
        self._seen.add(cache_key)
        return True


class _SkewedExcerptSplitter:
    """Splits the excerpts of skewed anchors into hashed windows, caching the previous batch's hashes.

    Excerpts must arrive in corpus order.
    """

    def __init__(self, window: int):
        self._window = window
        self._latest = np.empty((2, 0), np.uint64)

    def scatter(self, excerpts: pa.RecordBatch) -> pa.RecordBatch:
        """Return an ``_EXCERPT_SCHEMA`` row per unseen window, and a null-content row per run of duplicate windows."""
        sizes = pc.binary_length(excerpts["content"]).to_numpy()
        counts = sizes - self._window + 1
        data = b"".join(excerpts["content"].to_pylist())
        hashes = window_hashes(
            data, self._window, ranges(sizes_to_offsets(sizes)[:-1], counts)
        )
        is_new, self._latest = first_occurrence_mask(hashes, self._latest), hashes

        excerpt_ids = np.repeat(np.arange(len(excerpts)), counts)
        starts = ranges(excerpts["start"].to_numpy(), counts)
        first_indices = np.flatnonzero(
            is_new | run_start_mask(is_new) | run_start_mask(excerpt_ids)
        )
        stops = starts[np.append(first_indices[1:], len(is_new)) - 1] + self._window
        ranks, tiebreakers = (
            excerpts[name].to_numpy()[excerpt_ids[first_indices]]
            for name in _DOCUMENT_KEYS
        )
        buckets = np.where(
            is_new[first_indices],
            hashes[0, first_indices].view(np.int64),
            ranks ^ tiebreakers,
        )
        hash_suffixes = to_binary_array(
            hashes[1, first_indices], np.arange(len(first_indices) + 1)
        )
        contents = pc.if_else(
            is_new[first_indices], hash_suffixes, pa.scalar(None, pa.binary())
        )
        return pa.record_batch(
            [
                ranks,
                tiebreakers,
                starts[first_indices],
                stops,
                buckets,
                contents,
                is_new[first_indices],
            ],
            _EXCERPT_SCHEMA,
        )


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    extractor = _ExcerptExtractor(window)
    splitter = _SkewedExcerptSplitter(window)
    previous_key = None
    for batch in split_batches(batches, "body", _BATCH_BYTES):
        rows = []
        for rank, tiebreaker, body, runs in zip(
            *[batch[name].to_pylist() for name in (*_DOCUMENT_KEYS, "body")],
            batch["runs"],
        ):
            if (rank, tiebreaker) != previous_key:
                rows += extractor.cut(rank, tiebreaker, body, runs)
            previous_key = (rank, tiebreaker)
        if rows:
            excerpts = pa.record_batch(list(zip(*rows)), _EXCERPT_SCHEMA)
            skewed_excerpts = excerpts.filter(excerpts["hashed"])
            yield excerpts.filter(pc.invert(excerpts["hashed"]))
            yield from map(
                splitter.scatter,
                split_batches([skewed_excerpts], "content", _BATCH_BYTES),
            )


def _find_repeats(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in excerpts, which must be sorted by bucket, content and corpus position."""
    pending = _EXCERPT_SCHEMA.empty_table()
    for batch in batches:
        rows = pa.concat_tables(
            [pending, pa.table(batch).cast(_EXCERPT_SCHEMA)]
        ).combine_chunks()
        buckets = rows["bucket"].to_numpy()
        contents = rows["content"]
        same_content = np.append(
            False, pc.equal(contents[1:], contents[:-1]).fill_null(False).to_numpy()
        )
        matches_previous = same_content & ~run_start_mask(buckets)
        known_duplicate = contents.is_null().to_numpy()
        # Duplicate input rows can emit the same excerpt twice, which does not count as a duplicate in the corpus.
        position_differs = np.any(
            [
                run_start_mask(rows[name].to_numpy())
                for name in (*_DOCUMENT_KEYS, "start")
            ],
            axis=0,
        )
        yield from rows.select(_SPAN_SCHEMA.names).filter(
            matches_previous & position_differs | known_duplicate
        ).to_batches()
        yield from _find_repeats_by_suffix_array(
            rows.filter(
                ~(matches_previous | known_duplicate) & (buckets != buckets[-1])
            ),
            window,
        )
        pending = rows.filter(
            ~(matches_previous | known_duplicate) & (buckets == buckets[-1])
        )
    yield from _find_repeats_by_suffix_array(pending, window)


def _find_repeats_by_suffix_array(
    excerpts: pa.Table, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in complete buckets of excerpts, building one suffix array per block of buckets."""
    excerpts = excerpts.filter(pc.invert(excerpts["hashed"]))
    if not len(excerpts):
        return
    contents = excerpts["content"].to_pylist()
    ranks, tiebreakers, offsets, buckets = (
        excerpts[name].to_numpy() for name in (*_DOCUMENT_KEYS, "start", "bucket")
    )
    bucket_starts = np.flatnonzero(run_start_mask(buckets))
    block_ids = (
        sizes_to_offsets([len(content) for content in contents])[bucket_starts]
        // _BLOCK_BYTES
    )
    block_results = []
    for first, end in pairwise(
        [*bucket_starts[run_start_mask(block_ids)], len(contents)]
    ):
        corpus_order = first + np.lexsort(
            (offsets[first:end], tiebreakers[first:end], ranks[first:end])
        )
        excerpt_ids, starts, stops = repeated_spans(
            [contents[row] for row in corpus_order], window
        )
        block_results.append((corpus_order[excerpt_ids], starts, stops))
    rows, starts, stops = map(np.concatenate, zip(*block_results))
    yield pa.record_batch(
        [ranks[rows], tiebreakers[rows], starts + offsets[rows], stops + offsets[rows]],
        _SPAN_SCHEMA,
    )


def _add_span(spans: list[list[int]], start: int, stop: int) -> None:
    """Append a span, or merge it into the last one if they overlap or are adjacent. Spans must arrive in start order."""
    if spans and start <= spans[-1][1]:
        spans[-1][1] = max(spans[-1][1], stop)
    else:
        spans.append([start, stop])


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "body", _BATCH_BYTES):
        removed_spans, deduplicated_bodies = [], []
        for body, spans in zip(batch["body"].to_pylist(), batch["spans"].to_pylist()):
            merged = []
            for span in spans or ():
                _add_span(merged, span["start"], span["stop"])
            boundaries = [0, *(offset for span in merged for offset in span), len(body)]
            removed_spans.append([tuple(span) for span in merged])
            deduplicated_bodies.append(
                b"".join(
                    body[start:stop]
                    for start, stop in zip(boundaries[::2], boundaries[1::2])
                )
            )
        yield pa.record_batch(
            [batch["id"], batch["n"], removed_spans, deduplicated_bodies], batch.schema
        )
