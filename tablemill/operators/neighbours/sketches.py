"""Fixed-size postings that give an upper bound on the cosine of two sparse vectors without storing either.

A posting holds a vector's id, its weight for the feature, and a sketch of all subsequent features: these are hashed into
buckets, and each bucket's norm is quantized to one byte, rounding up. By the Cauchy-Schwarz inequality, a bucket
contributes at most the product of the two bucket norms, and zero if either vector has no feature in it. Most pairs in a
posting list have little other overlap, so the dot product of two postings prunes all but a few candidates per query.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablemill.operators.neighbours.shortlist import PIECE_ENTRIES, runs

BUCKETS = 256

# Memory footprint of a posting, measured in tile entries (weights).
POSTING_SIZE = BUCKETS // 16

_MAX_QUANTIZED_VALUE = 255
# Bounds are computed in single precision and relaxed by this tolerance to cover rounding error.
BOUND_TOLERANCE = 1e-4


def postings(
    vectors: DataFrame, prefix_length_expr: str, *passthrough_cols: str
) -> DataFrame:
    """Emit a posting per feature in each vector's prefix, with a sketch and the suffix norm (``length``)."""
    source_df = vectors.selectExpr(
        *passthrough_cols, f"{prefix_length_expr} AS heads", "features", "weights"
    )
    schema = f"{source_df.select(*passthrough_cols).schema.toNullable().toDDL()}, region bigint, weight double, length double"

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["features"].value_lengths()) * BUCKETS // PIECE_ENTRIES
            )
            starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                yield _build_sketches(batch.slice(start, stop - start))

    postings_df = source_df.mapInArrow(build_postings, f"{schema}, sketch binary")
    return postings_df.selectExpr("*", "length AS scale", f"{POSTING_SIZE} AS size")


def find_candidates(
    index: pa.Table, probes: pa.Table, k: int, max_candidates: int
) -> pa.Table:
    """Return the candidate ids that may meet each probe's threshold in one feature's tile, omitting probes with none.

    A probe with more than ``max_candidates`` gets null instead, so that ties and loose thresholds cannot inflate the output.
    """
    counts = np.zeros(len(probes), np.int64)
    pair_chunks = [np.empty((2, 0), np.int64)]
    if len(index) and len(probes):
        index = index.sort_by([("scale", "descending")])
        index_matrix = _upper_bound_matrix(index)
        probe_matrix = _upper_bound_matrix(probes)
        weights = np.sort(index["weight"].to_numpy())
        # Regardless of other shared features, k vectors score at least the probe's weight times the k-th largest index weight.
        lower_bounds = probes["weight"].to_numpy() * (
            weights[-k] if len(weights) >= k else 0
        )
        thresholds = (
            np.maximum(-probes["limit"].to_numpy(), lower_bounds) - BOUND_TOLERANCE
        )
        depths = np.searchsorted(
            -index["scale"].to_numpy(),
            -thresholds / probes["scale"].to_numpy(),
            side="right",
        )
        depth_order = np.argsort(-depths)[: np.count_nonzero(depths)]
        for chunk in np.split(
            depth_order,
            np.flatnonzero(np.diff(np.cumsum(depths[depth_order]) // PIECE_ENTRIES))
            + 1,
        ):
            is_candidate = (
                probe_matrix[chunk] @ index_matrix[: depths[chunk].max(initial=0)].T
                >= thresholds[chunk, None]
            )
            counts[chunk] = is_candidate.sum(axis=1)
            rows, columns = np.nonzero(
                is_candidate & (counts[chunk, None] <= max_candidates)
            )
            pair_chunks.append(np.stack([chunk[rows], columns]))
    rows, columns = np.hstack(pair_chunks)
    offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=len(probes))))
    ids = index["id"].take(columns[np.argsort(rows, kind="stable")]).combine_chunks()
    candidates = pa.ListArray.from_arrays(
        offsets, ids, mask=pa.array(counts > max_candidates)
    )
    return (
        probes.select(["key", "feature"])
        .append_column("candidates", [candidates])
        .filter(pa.array(counts > 0))
    )


def _build_sketches(vectors: pa.RecordBatch) -> pa.RecordBatch:
    features, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("features", "weights")
    )
    sizes = vectors["features"].value_lengths().to_numpy()
    prefix_lengths = vectors["heads"].to_numpy()
    parent_rows = np.repeat(np.arange(len(vectors)), prefix_lengths)
    ends = np.cumsum(sizes)
    positions = runs(ends - sizes, prefix_lengths)

    squared_weights = np.zeros((len(features), BUCKETS))
    squared_weights[np.arange(len(features)), features % BUCKETS] = weights**2
    prefix_sums = np.cumsum(squared_weights, axis=0)
    suffix_sums = prefix_sums[ends[parent_rows] - 1] - prefix_sums[positions]
    norms = np.hypot(weights[positions], np.sqrt(suffix_sums.sum(axis=1)))
    codes = (
        np.ceil(np.sqrt(suffix_sums) / norms[:, None] * _MAX_QUANTIZED_VALUE)
        .clip(max=_MAX_QUANTIZED_VALUE)
        .astype(np.uint8)
    )
    sketches = pa.Array.from_buffers(
        pa.binary(BUCKETS), len(codes), [None, pa.py_buffer(codes)]
    ).cast(pa.binary())
    passthrough = vectors.drop_columns(["heads", "features", "weights"]).take(
        parent_rows
    )
    posting_cols = {
        "region": features[positions],
        "weight": weights[positions],
        "length": norms,
        "sketch": sketches,
    }
    return pa.record_batch(
        dict(zip(passthrough.column_names, passthrough.columns)) | posting_cols
    )


def _upper_bound_matrix(table: pa.Table) -> np.ndarray:
    """Build a matrix with one row per posting, where the dot product of two rows is at least that of their suffixes."""
    codes = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(
        -1, BUCKETS
    )
    quantization_steps = (table["scale"].to_numpy() / _MAX_QUANTIZED_VALUE).astype(
        np.float32
    )
    return np.hstack(
        [codes * quantization_steps[:, None], table["weight"].to_numpy()[:, None]],
        dtype=np.float32,
    )
