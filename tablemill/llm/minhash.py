"""Shingle sets and MinHash signatures, and the two tests that a pair of documents must pass to be linked."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemill.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    extend_hash,
    ranges,
    run_start_mask,
    split_batches,
    word_hashes,
)

_BATCH_BYTES = 1 << 18

# A pair at the threshold fails the signature test only if it falls this many standard deviations short.
_SIGNATURE_TOLERANCE = 5


@dataclass(frozen=True)
class MinHash:
    """Link texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` or more.

    The signature has ``bands`` times ``rows`` minima. With the defaults, a pair right at the threshold shares no
    band once in 50,000 times, and a pair at 80% once in 8 million. Shingles are known by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of all texts in a row, and the bounds between texts.

        A text with fewer words than a shingle has its whole sequence as one, and a text without words has none.
        """
        words, counts = word_hashes(texts)
        shingles = np.zeros(len(words), np.uint64)
        padded = np.append(words, np.zeros(self.shingle_words, np.uint64))
        bounds = sizes_to_offsets(counts)
        for step in range(self.shingle_words):
            ended = bounds[:-1][(0 < counts) & (counts <= step)]
            whole_texts = shingles[ended]
            shingles = extend_hash(shingles, padded[step : step + len(words)])
            shingles[ended] = whole_texts
        sets = []
        for start, stop in pairwise(bounds.tolist()):
            ordered = np.sort(
                shingles[
                    start : min(stop, max(start + 1, stop - self.shingle_words + 1))
                ]
            )
            sets.append(ordered[run_start_mask(ordered)])
        return np.concatenate(sets), sizes_to_offsets(
            [len(members) for members in sets]
        )

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The minimum of each set under each function of a multiply-add-shift universal family; 0 for an empty set."""
        numbers = np.arange(2 * self.bands * self.rows, dtype=np.uint64)
        coefficients = extend_hash(
            np.full_like(numbers, self.seed + 1), numbers
        ).reshape(-1, 2)
        filled = np.diff(bounds) > 0
        starts = bounds[:-1][filled]
        hashed = np.empty_like(shingles)
        minima = np.empty((len(coefficients), len(starts)), np.uint64)
        for (factor, addend), row in zip(coefficients, minima):
            np.multiply(shingles, factor | 1, out=hashed)
            hashed += addend
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(filled), len(coefficients)), np.uint32)
        signatures[filled] = minima.T >> 32
        return signatures.view(np.int32)

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the column ``body`` with ``size``, the number of shingles, and ``signature``."""
        for batch in split_batches(batches, "body", _BATCH_BYTES):
            shingles, bounds = self.shingle_sets(batch["body"].to_pylist())
            signatures = self.signatures(shingles, bounds)
            lists = to_list_array(
                signatures.ravel(), np.arange(len(bounds)) * signatures.shape[1]
            )
            sized = batch.drop_columns("body").append_column(
                "size", pa.array(np.diff(bounds))
            )
            yield sized.append_column("signature", lists)

    def expand(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the column ``body`` with ``shingles``."""
        for batch in split_batches(batches, "body", _BATCH_BYTES):
            shingles, bounds = self.shingle_sets(batch["body"].to_pylist())
            yield batch.drop_columns("body").append_column(
                "shingles", to_list_array(shingles.view(np.int64), bounds)
            )

    def band_keys(self, signature: Column) -> Column:
        """The bucket of a signature in each band."""
        starts = range(1, self.bands * self.rows + 1, self.rows)
        return F.array(
            *[
                F.xxhash64(F.lit(start), F.slice(signature, start, self.rows))
                for start in starts
            ]
        )

    @property
    def min_agreement(self) -> int:
        """The number of equal minima that earns a pair a comparison of its full sets."""
        minima = self.bands * self.rows
        share = self.percent / 100
        return math.floor(
            minima * share
            - _SIGNATURE_TOLERANCE * math.sqrt(minima * share * (1 - share))
        )

    def similar(self, overlap, total):
        """Whether sets with this overlap and sum of sizes are linked, for columns and arrays alike."""
        return overlap * (100 + self.percent) >= total * self.percent

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Compare a tile's probes with its other rows, and return just enough links to join their components."""
        signatures = (
            tile["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
        )
        sizes = tile["size"].to_numpy()
        roots = tile["root"].to_numpy().copy()
        is_probe = tile["probe"].to_numpy()
        encoded = tile["shingles"].combine_chunks().flatten().dictionary_encode()
        shingles = encoded.indices.to_numpy()
        bounds = sizes_to_offsets(sizes)
        holder = np.full(len(encoded.dictionary), -1, np.int32)
        links = []
        for probe in np.flatnonzero(is_probe):
            others = np.flatnonzero(~is_probe & (roots != roots[probe]))
            others = others[
                np.count_nonzero(signatures[others] == signatures[probe], axis=1)
                >= self.min_agreement
            ]
            if not len(others):
                continue
            holder[shingles[bounds[probe] : bounds[probe + 1]]] = probe
            shared = holder[shingles[ranges(bounds[others], sizes[others])]] == probe
            overlaps = np.add.reduceat(
                shared, sizes_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            joined = np.unique(
                roots[others[self.similar(overlaps, sizes[others] + sizes[probe])]]
            )
            links += [(roots[probe], root) for root in joined]
            roots[np.isin(roots, joined)] = roots[probe]
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "root"]
        )
