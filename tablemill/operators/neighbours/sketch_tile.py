"""Search a large tile of sparse vectors using task-local sketches that are never shuffled.

Uses the same upper bound as ``sketches``. Features are processed in ascending frequency order, and each vector's sketch
always covers its remaining features. A pair is counted only at its first shared feature, and is scored exactly if its
upper bound there reaches the probe's threshold. The bound is loose when both vectors fill many buckets, so such pairs
are scored by brute force.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemill.operators.neighbours.shortlist import (
    PIECE_ENTRIES,
    TIE_MARGIN,
    Shortlist,
    runs,
)
from tablemill.operators.neighbours.sketches import BOUND_TOLERANCE
from tablemill.operators.neighbours.sparse_tile import (
    Entries,
    offer_most_similar,
    read_entries,
)

BUCKETS = 127
# Memory footprint of a sketch, measured in tile entries (weights).
SKETCH_SIZE = 8
# Vectors with more features than this fill many buckets, which loosens the bound.
MANY_FEATURES_THRESHOLD = 32
# Number of candidate pairs to buffer before scoring them and tightening the thresholds.
BATCH_PAIRS = 1 << 15


def offer_by_sketches(shortlist: Shortlist, index: pa.Table, probes: pa.Table) -> None:
    """Add index rows that can meet a probe's threshold to ``shortlist``, using the negative dot product as the cost."""
    *sides, width = read_entries(index, probes)
    pair_counts = np.prod(
        [np.bincount(side.features, minlength=width) for side in sides], axis=0
    )
    num_shared_features = np.count_nonzero(pair_counts)
    feature_ranks = np.argsort(np.argsort(pair_counts)) - (width - num_shared_features)
    index_postings, probe_postings = (
        _Postings(sides.pop(0), feature_ranks, num_shared_features) for _ in range(2)
    )

    # Regardless of other shared features, k vectors score at least the probe's weight times the k-th largest index weight.
    for feature in np.flatnonzero(np.diff(index_postings.starts) >= shortlist.k):
        positions = probe_postings.of(feature)
        lower_bounds = (
            probe_postings.weights[positions]
            * np.partition(
                index_postings.weights[index_postings.of(feature)], -shortlist.k
            )[-shortlist.k]
        )
        np.minimum.at(
            shortlist.limits, probe_postings.rows[positions], TIE_MARGIN - lower_bounds
        )

    _offer_brute_force(
        shortlist,
        index,
        probes,
        *(
            np.flatnonzero(side.sizes > MANY_FEATURES_THRESHOLD)
            for side in (index_postings, probe_postings)
        )
    )
    for pairs in _batch_candidates(
        _candidates(shortlist, index_postings, probe_postings, num_shared_features)
    ):
        pairs = pairs[
            :,
            np.minimum(probe_postings.sizes[pairs[0]], index_postings.sizes[pairs[1]])
            <= MANY_FEATURES_THRESHOLD,
        ]
        probe_is_smaller = (
            probe_postings.sizes[pairs[0]] <= index_postings.sizes[pairs[1]]
        )
        rows, columns, products = probe_postings.products(
            index_postings, *pairs[:, probe_is_smaller]
        )
        _offer_within_limits(shortlist, rows, columns, -products)
        columns, rows, products = index_postings.products(
            probe_postings, *pairs[[1, 0, 2]][:, ~probe_is_smaller]
        )
        _offer_within_limits(shortlist, rows, columns, -products)


class _Postings:
    """Postings for one side of a tile, restricted to features on both sides and numbered by ascending frequency."""

    def __init__(self, entries: Entries, feature_ranks: np.ndarray, width: int):
        features = feature_ranks[entries.features]
        flat_indices = entries.rows * width + features
        shared_positions = np.flatnonzero(features >= 0)
        shared_positions = shared_positions[
            np.argsort(flat_indices[shared_positions], kind="stable")
        ]
        self.width = width
        self.slots = flat_indices[shared_positions]
        self.weights = entries.weights[shared_positions]
        self.rows = entries.rows[shared_positions].astype(np.int32)
        features = features[shared_positions]
        self.sizes = np.bincount(self.rows, minlength=entries.count)
        self.starts = np.append(0, np.cumsum(np.bincount(features, minlength=width)))
        self._by_feature = np.argsort(
            features.astype(np.min_scalar_type(width)), kind="stable"
        )

        # The last sketch column holds the weight of the current feature.
        self.sketches = np.zeros((entries.count, BUCKETS + 1), np.float32)
        self._later, self._lengths = np.zeros((2, len(shared_positions)), np.float32)
        squared_norms = np.zeros(entries.count)
        for feature in reversed(range(width)):
            positions = self.of(feature)
            bucket = self.sketches[:, feature % BUCKETS]
            rows = self.rows[positions]
            weights = self.weights[positions]
            self._later[positions] = remaining_norms = bucket[rows]
            bucket[rows] = np.sqrt(remaining_norms**2 + weights**2)
            squared_norms[rows] += weights**2
            self._lengths[positions] = np.sqrt(squared_norms[rows])

    def of(self, feature: int) -> np.ndarray:
        """Return the positions of a feature's weights."""
        return self._by_feature[self.starts[feature] : self.starts[feature + 1]]

    def visit(self, feature: int) -> tuple[np.ndarray, np.ndarray]:
        """Advance the sketches to the next feature, and return the rows that contain it and their suffix norms."""
        positions = self.of(feature)
        rows = self.rows[positions]
        self.sketches[rows, feature % BUCKETS], self.sketches[rows, -1] = (
            self._later[positions],
            self.weights[positions],
        )
        return rows, self._lengths[positions]

    def products(
        self,
        other: "_Postings",
        rows: np.ndarray,
        other_rows: np.ndarray,
        matched_features: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both row indices and the dot product of each pair that was matched on its first shared feature."""
        products = np.zeros(len(rows))
        first_shared = np.zeros(len(rows), np.int64)
        row_offsets = np.cumsum(self.sizes) - self.sizes
        order = np.argsort(other_rows)
        for chunk in _split_by_size(order, self.sizes[rows[order]], PIECE_ENTRIES // 8):
            sizes = self.sizes[rows[chunk]]
            positions = runs(row_offsets[rows[chunk]], sizes)
            starts = np.cumsum(sizes) - sizes
            features = self.slots[positions] % self.width
            lookup_keys = np.repeat(other_rows[chunk] * self.width, sizes) + features
            other_positions = np.searchsorted(other.slots, lookup_keys).clip(
                max=len(other.slots) - 1
            )
            matches = other.slots[other_positions] == lookup_keys
            products[chunk] = np.add.reduceat(
                self.weights[positions] * other.weights[other_positions] * matches,
                starts,
            )
            first_shared[chunk] = np.minimum.reduceat(
                np.where(matches, features, self.width), starts
            )
        is_first_match = first_shared == matched_features
        return (
            rows[is_first_match],
            other_rows[is_first_match],
            products[is_first_match],
        )


def _candidates(
    shortlist: Shortlist,
    index_postings: _Postings,
    probe_postings: _Postings,
    width: int,
) -> Iterator[np.ndarray]:
    """Yield arrays with one column per (probe, index row, feature) whose upper bound reaches the probe's threshold."""
    for feature in range(width):
        (columns, index_norms), (rows, probe_norms) = index_postings.visit(
            feature
        ), probe_postings.visit(feature)
        norm_order = np.argsort(-index_norms)
        thresholds = (-shortlist.limits[rows] - BOUND_TOLERANCE).astype(np.float32)
        depths = np.searchsorted(
            -index_norms[norm_order],
            -thresholds / (probe_norms + BOUND_TOLERANCE),
            side="right",
        )
        depth_order = np.argsort(-depths)[: np.count_nonzero(depths)]
        columns = columns[norm_order[: depths.max()]]
        sketches = index_postings.sketches[columns]
        for chunk in _split_by_size(
            depth_order, depths[depth_order], PIECE_ENTRIES // 8
        ):
            depth = depths[chunk[0]]
            for subchunk in np.array_split(
                chunk, len(chunk) * depth // PIECE_ENTRIES + 1
            ):
                hits = np.flatnonzero(
                    probe_postings.sketches[rows[subchunk]] @ sketches[:depth].T
                    >= thresholds[subchunk, None]
                )
                yield np.stack(
                    [
                        rows[subchunk[hits // depth]],
                        columns[hits % depth],
                        np.full(len(hits), feature),
                    ]
                )


def _split_by_size(
    items: np.ndarray, sizes: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Split ``items`` into contiguous chunks whose sizes sum to about ``capacity``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // capacity, prepend=-1))
    return [items[start:stop] for start, stop in zip(starts, [*starts[1:], len(items)])]


def _batch_candidates(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    pending, count = [], 0
    for pairs in candidates:
        pending.append(pairs)
        count += pairs.shape[1]
        if count >= BATCH_PAIRS:
            yield np.hstack(pending)
            pending, count = [], 0
    if count:
        yield np.hstack(pending)


def _offer_brute_force(
    shortlist: Shortlist,
    index: pa.Table,
    probes: pa.Table,
    columns: np.ndarray,
    rows: np.ndarray,
) -> None:
    """Add the top matches among all pairs of the given index rows and probes to ``shortlist``."""
    if len(columns) and len(rows):
        index = index.take(columns)
        top_k = Shortlist(
            index["id"], pa.chunked_array([shortlist.limits[rows]]), shortlist.k
        )
        offer_most_similar(top_k, index, probes.take(rows))
        results = top_k.found()
        _, ids, costs = results.flatten().flatten()
        shortlist.offer(
            rows[pc.list_parent_indices(results)],
            columns[pc.index_in(ids, index["id"])],
            costs.to_numpy(),
        )
        shortlist.settle()


def _offer_within_limits(
    shortlist: Shortlist, rows: np.ndarray, columns: np.ndarray, costs: np.ndarray
) -> None:
    within_limit = costs < np.minimum(shortlist.limits[rows], 0)
    shortlist.offer(rows[within_limit], columns[within_limit], costs[within_limit])
