"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd constants of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def extend_hash(prefix: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next item's hash to get the 64-bit hash of the extended sequence."""
    mixed = prefix * GOLDEN + item
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def byte_8grams(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window at each offset as one integer, zero-padded past the end."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes for all texts, and the word count of each text.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    windows = byte_8grams(joined)
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    hashes = extend_hash(
        lengths.view(np.uint64),
        windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"),
    )
    over_8_idx = np.flatnonzero(lengths > 8)
    tails = windows[starts[over_8_idx] + 8] & LOW_BYTE_MASKS.take(
        lengths[over_8_idx] - 8, mode="clip"
    )
    hashes[over_8_idx] = extend_hash(hashes[over_8_idx], tails)
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    spans = zip(starts[over_16_idx].tolist(), lengths[over_16_idx].tolist())
    hashes[over_16_idx] = np.array(
        [xxhash.xxh3_64_intdigest(joined[i : i + size]) for i, size in spans], np.uint64
    )

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unsigned hashes and their stable sort indices, in a third of the time of ``np.argsort``.

    Each index is packed into the low bits of its hash before a plain sort. This occasionally misorders hashes,
    which a second, stable sort corrects.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    presorted = hashes.take(order)
    correction = (
        np.argsort(presorted, kind="stable")
        if (presorted[1:] < presorted[:-1]).any()
        else slice(None)
    )
    return presorted[correction], order[correction]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes into a flat array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack fixed-size records into binary values, split at ``offsets``. Spark shuffles these far faster than rows."""
    records = np.ascontiguousarray(records)
    byte_offsets = (offsets * (records.nbytes // max(len(records), 1))).astype(np.int32)
    data = pa.py_buffer(records.reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(byte_offsets), data]
    )


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Unpack binary values into a flat array of records."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def split_batches(
    batches: Iterable[pa.RecordBatch], column_name: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column_name`` holds at most ``limit`` bytes plus one value per batch."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch[column_name]).to_numpy()
        )[:-1]
        split_points = np.flatnonzero(run_start_mask(byte_offsets // limit)).tolist()
        for start, stop in pairwise([*split_points, len(batch)]):
            yield batch.slice(start, stop - start)
