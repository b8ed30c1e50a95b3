"""Vectorized sliding-window aggregates and hashes over byte strings."""

from collections.abc import Callable

import numpy as np

from tablemill.llm.arrays import (
    LOW_BYTE_MASKS,
    byte_8grams,
    extend_hash,
    run_start_mask,
)


def widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def window_hashes(data: bytes, window: int, starts: np.ndarray) -> np.ndarray:
    """Return the 128-bit hashes of the windows at ``starts``, as two rows of separately seeded 64-bit halves."""
    ngrams = byte_8grams(data) & LOW_BYTE_MASKS[min(window, 8)]
    return np.stack(
        [
            widen_windows(extend_hash(ngrams, np.uint64(seed)), 8, window, extend_hash)[
                starts
            ]
            for seed in (1, 2)
        ]
    )


def first_occurrence_mask(hashes: np.ndarray, seen_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each hash from ``window_hashes``, excluding any in ``seen_hashes``."""
    all_hashes = np.hstack([seen_hashes, hashes])
    order = np.lexsort(all_hashes)
    is_first = np.empty(len(order), bool)
    is_first[order] = run_start_mask(all_hashes[0, order]) | run_start_mask(
        all_hashes[1, order]
    )
    return is_first[seen_hashes.shape[1] :]
