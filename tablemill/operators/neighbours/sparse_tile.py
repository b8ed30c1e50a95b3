"""Score one tile of sparse vectors within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablemill.operators.neighbours.shortlist import (
    PIECE_ENTRIES,
    TIE_MARGIN,
    Shortlist,
    runs,
)

# A feature shared by more than this fraction of a tile's pairs is cheaper to multiply as a dense column.
DENSITY_THRESHOLD = 0.004
MAX_DENSE_ENTRIES = 1 << 23


def offer_most_similar(shortlist: Shortlist, index: pa.Table, probes: pa.Table) -> None:
    """Add each probe's most similar index rows to ``shortlist``, using the negative dot product as the cost.

    Common features use dense matrix multiplication and the rest use posting lists. Index rows are sorted by norm,
    so that each chunk of probes is scored only against rows whose norm is large enough to meet a threshold.
    """
    index_entries, probe_entries, dense_column_map = _read_sides(index, probes)
    index_norms = index_entries.lengths()
    norm_order = np.argsort(-index_norms)
    depths = np.searchsorted(
        -index_norms[norm_order],
        shortlist.limits / probe_entries.lengths(),
        side="right",
    )
    depth_order = np.argsort(-depths)[: np.count_nonzero(depths)]
    index_dense, index_entries = index_entries.split(norm_order, dense_column_map)
    probe_dense, probe_entries = probe_entries.split(
        np.argsort(-depths), dense_column_map
    )
    index_entries = index_entries.sorted_by(
        index_entries.features * index_entries.count + index_entries.rows
    )
    probe_entries = probe_entries.sorted_by(probe_entries.rows)
    flat_indices = index_entries.features * index_entries.count + index_entries.rows
    feature_offsets = np.searchsorted(
        flat_indices, np.arange(len(dense_column_map) + 1) * index_entries.count
    )

    work_per_probe = (
        depths[depth_order]
        + np.bincount(
            probe_entries.rows,
            np.diff(feature_offsets)[probe_entries.features],
            probe_entries.count,
        )[: len(depth_order)]
    )
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(work_per_probe) // PIECE_ENTRIES, prepend=-1)
    )
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(depth_order)]):
        chunk = depth_order[start:stop]
        depth = depths[depth_order[start]]
        costs = -probe_dense[start:stop] @ index_dense[:depth].T
        chunk_slice = slice(*np.searchsorted(probe_entries.rows, [start, stop]))
        posting_starts = feature_offsets[probe_entries.features[chunk_slice]]
        counts = (
            np.searchsorted(
                flat_indices,
                probe_entries.features[chunk_slice] * index_entries.count + depth,
            )
            - posting_starts
        )
        postings = runs(posting_starts, counts)
        cost_indices = (
            np.repeat((probe_entries.rows[chunk_slice] - start) * depth, counts)
            + index_entries.rows[postings]
        )
        np.subtract.at(
            costs.reshape(-1),
            cost_indices,
            np.repeat(probe_entries.weights[chunk_slice], counts)
            * index_entries.weights[postings],
        )

        cutoff = np.minimum(
            shortlist.limits[chunk], shortlist.ceiling(costs) + TIE_MARGIN
        )
        hits = np.flatnonzero(costs < np.minimum(cutoff, 0)[:, None])
        shortlist.offer(
            chunk[hits // depth], norm_order[hits % depth], costs.reshape(-1)[hits]
        )


@dataclass(frozen=True)
class Entries:
    """One side of a tile in coordinate (COO) format: parallel arrays with one element per non-zero weight."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.weights**2, self.count))

    def split(
        self, order: np.ndarray, dense_column_map: np.ndarray
    ) -> tuple[np.ndarray, "Entries"]:
        """Renumber rows by ``order``, and return a matrix of the dense features and the remaining sparse entries."""
        rows = np.argsort(order)[self.rows]
        columns = dense_column_map[self.features]
        dense = np.zeros((self.count, dense_column_map.max() + 1))
        is_sparse = columns < 0
        dense[rows[~is_sparse], columns[~is_sparse]] = self.weights[~is_sparse]
        return dense, Entries(
            self.count,
            rows[is_sparse],
            self.features[is_sparse],
            self.weights[is_sparse],
        )

    def sorted_by(self, keys: np.ndarray) -> "Entries":
        order = np.argsort(keys)
        return Entries(
            self.count, self.rows[order], self.features[order], self.weights[order]
        )


def read_entries(index: pa.Table, probes: pa.Table) -> tuple[Entries, Entries, int]:
    """Return the index and probe entries encoded with a shared feature dictionary, and the dictionary size."""
    feature_lists = [table["features"].combine_chunks() for table in (index, probes)]
    encoded = pa.concat_arrays(
        [features.flatten() for features in feature_lists]
    ).dictionary_encode()
    feature_ids = np.split(
        encoded.indices.to_numpy().astype(np.int64), [len(feature_lists[0].flatten())]
    )
    index_entries, probe_entries = [
        Entries(
            len(table),
            np.asarray(pc.list_parent_indices(features)),
            ids,
            np.asarray(pc.list_flatten(table["weights"])),
        )
        for table, features, ids in zip((index, probes), feature_lists, feature_ids)
    ]
    return index_entries, probe_entries, len(encoded.dictionary)


def _read_sides(
    index: pa.Table, probes: pa.Table
) -> tuple[Entries, Entries, np.ndarray]:
    """Return the index and probe entries with shared feature ids, and each feature's dense column (-1 if sparse)."""
    index_entries, probe_entries, num_features = read_entries(index, probes)
    densities = np.prod(
        [
            np.bincount(side.features, minlength=num_features) / side.count
            for side in (index_entries, probe_entries)
        ],
        axis=0,
    )
    dense_features = np.argsort(-densities)[
        : MAX_DENSE_ENTRIES // max(index_entries.count, probe_entries.count)
    ]
    dense_features = dense_features[densities[dense_features] > DENSITY_THRESHOLD]
    dense_column_map = np.full(num_features, -1)
    dense_column_map[dense_features] = np.arange(len(dense_features))
    return index_entries, probe_entries, dense_column_map
