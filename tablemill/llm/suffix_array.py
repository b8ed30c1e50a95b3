"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) for a task-local block of text."""

from collections.abc import Sequence

import numpy as np

from tablemill.llm.arrays import sizes_to_offsets, byte_8grams, ranges, run_start_mask


def bucket_pointers(text: bytes, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted by the first ``depth`` bytes.

    Two suffixes of at least that length share a bucket if and only if their first ``depth`` bytes are equal.

    Suffixes are initially bucketed by their leading q-gram. A bucket whose members share a k-byte prefix is then
    sorted by the bucket pointers of the suffixes k bytes later. Each level reads the pointers updated by the previous
    level, so it doubles the depth without comparing text. Singleton buckets are never revisited.
    """
    size, q = len(text), min(8, depth)
    pointers = np.full(size + depth, -1, np.int64)

    def refine_buckets(
        suffixes: np.ndarray, positions: np.ndarray, keys: np.ndarray, sorted_depth: int
    ) -> None:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start)
        tied_indices = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        if sorted_depth < depth and len(tied_indices):
            offset = min(sorted_depth, depth - sorted_depth)
            suffixes = suffixes[tied_indices]
            composite_keys = (
                pointers[suffixes] * (size + 1) + pointers[suffixes + offset]
            )
            refine_buckets(
                suffixes, positions[tied_indices], composite_keys, sorted_depth + offset
            )

    q_grams = byte_8grams(text, ">u8").astype(np.uint64) >> 8 * (8 - q)
    refine_buckets(np.arange(size), np.arange(size), q_grams, q)
    return pointers[:size]


def repeated_spans(
    texts: Sequence[bytes], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find spans covered by ``window``-byte substrings that also start earlier in the same or a preceding text.

    Every text must have at least ``window`` bytes. Returns each span's text index, start offset and stop offset.
    """
    bounds = sizes_to_offsets([len(text) for text in texts])
    starts = ranges(bounds[:-1], np.diff(bounds) - window + 1)
    buckets = bucket_pointers(b"".join(texts), window)[starts]
    first_occurrences = np.full(bounds[-1], bounds[-1])
    np.minimum.at(first_occurrences, buckets, starts)
    repeats = starts[starts > first_occurrences[buckets]]

    text_indices = np.searchsorted(bounds, repeats, "right") - 1
    run_starts = np.flatnonzero(
        run_start_mask(repeats - np.arange(len(repeats))) | run_start_mask(text_indices)
    )
    span_starts = repeats[run_starts] - bounds[text_indices[run_starts]]
    return (
        text_indices[run_starts],
        span_starts,
        span_starts + np.diff(run_starts, append=len(repeats)) + window - 1,
    )
