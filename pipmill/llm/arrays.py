"""NumPy utilities for ragged arrays: variable-length sequences concatenated in one flat array."""

from collections.abc import Iterator

import numpy as np

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at index 0 and wherever any column changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose weight, excluding the last element, is below ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` 64-bit symbols in O(log width) passes."""
    if len(symbols) < width:
        return symbols[:0]
    hashes, current_width = symbols, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        combined *= HASH_MULTIPLIER
        hashes = combined
        current_width = current_width + step
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per group. Group ids must be small and non-negative."""
    base = group_ids.astype(np.int64) << 32
    start_keys = np.sort(base + starts)
    end_keys = np.sort(base + ends)
    is_first = np.ones(len(start_keys), bool)
    is_first[1:] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_first]
    end_keys = end_keys[np.roll(is_first, -1)]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by spans, which must be sorted and non-overlapping."""
    boundaries = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )
