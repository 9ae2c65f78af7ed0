"""An open-addressing hash table in NumPy that maps equal byte strings to the same slot.

Linear probing is vectorized: all strings in a batch advance one probe at a time. Strings are keyed
by their XXH64 hash. A string shares an occupied slot only if its bytes match those of the slot's
owner, so hash collisions never merge distinct strings.
"""

from typing import NamedTuple

import numpy as np
import xxhash

from pipmill.llm.arrays import sliding_uint64, owners, concat_ranges

# The five primes of the XXH64 specification.
_PRIME_1, _PRIME_2, _PRIME_3, _PRIME_4, _PRIME_5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

EMPTY_SLOT = -1


class StringSlices(NamedTuple):
    """String ``i`` is ``text[starts[i] : starts[i] + lengths[i]]``. Strings may overlap."""

    text: bytes
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> list[bytes]:
        """Return the strings at ``indices`` as Python ``bytes`` objects."""
        starts = self.starts[indices]
        ends = self.starts[indices] + self.lengths[indices]
        return list(
            map(self.text.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        )


class InternTable(NamedTuple):
    """Each slot's ``owner`` (a string index or ``EMPTY_SLOT``) and each string's ``slot``."""

    owner: np.ndarray
    slot: np.ndarray


def xxhash64(strings: StringSlices) -> np.ndarray:
    """Compute XXH64 with seed 0, vectorized for strings shorter than a stripe (most n-grams)."""
    lanes = _read_lanes(strings)
    lengths = strings.lengths
    hashes = lengths.astype(np.uint64) + _PRIME_5
    is_short = lengths < _STRIPE_BYTES
    short_lengths = np.where(is_short, lengths, 0)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        idx = np.flatnonzero(short_lengths >= offset + 8)
        lane = (
            _rotate_left(lanes[strings.starts[idx] + offset] * _PRIME_2, 31) * _PRIME_1
        )
        hashes[idx] = _rotate_left(hashes[idx] ^ lane, 27) * _PRIME_1 + _PRIME_4

    tail = lanes[strings.starts + (short_lengths & ~7)]
    idx = np.flatnonzero(short_lengths & 4)
    half_lane = (tail[idx] & _LOW_BYTE_MASKS[4]) * _PRIME_1
    hashes[idx] = _rotate_left(hashes[idx] ^ half_lane, 23) * _PRIME_2 + _PRIME_3
    tail[idx] >>= 32
    for offset in range(3):
        idx = np.flatnonzero(short_lengths & 3 > offset)
        byte = (tail[idx] >> 8 * offset & _LOW_BYTE_MASKS[1]) * _PRIME_5
        hashes[idx] = _rotate_left(hashes[idx] ^ byte, 11) * _PRIME_1

    hashes = (hashes ^ hashes >> 33) * _PRIME_2
    hashes = (hashes ^ hashes >> 29) * _PRIME_3
    hashes ^= hashes >> 32
    long_idx = np.flatnonzero(~is_short)
    hashes[long_idx] = np.fromiter(
        map(xxhash.xxh64_intdigest, strings.take(long_idx)), np.uint64
    )
    return hashes


def intern(strings: StringSlices, keys: np.ndarray) -> InternTable:
    """Insert all strings by their hash ``keys`` into a new table with load factor at most 0.5."""
    lanes = _read_lanes(strings)
    slot_mask = (2 << len(keys).bit_length()) - 1
    table = InternTable(
        np.full(slot_mask + 1, EMPTY_SLOT), keys.view(np.int64) & slot_mask
    )
    pending = np.arange(len(keys))
    while len(pending):
        slot = table.slot[pending]
        is_empty = table.owner[slot] == EMPTY_SLOT
        # If several strings probe one empty slot, one write wins and the rest compare against it.
        table.owner[slot[is_empty]] = pending[is_empty]
        owner = table.owner[slot]
        is_resolved = owner == pending
        key_matches = np.flatnonzero(~is_resolved & (keys[owner] == keys[pending]))
        is_resolved[key_matches] = _bytes_equal(
            strings, lanes, pending[key_matches], owner[key_matches]
        )
        pending = pending[~is_resolved]
        table.slot[pending] = table.slot[pending] + 1 & slot_mask
    return table


def _read_lanes(strings: StringSlices) -> np.ndarray:
    return sliding_uint64(np.frombuffer(strings.text + b"\0", np.uint8))


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _bytes_equal(
    strings: StringSlices, lanes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compare the strings at indices ``a`` and ``b`` pairwise, eight bytes at a time."""
    lengths = strings.lengths[a]
    is_equal = lengths == strings.lengths[b]
    n_lanes = np.where(is_equal, lengths + 7 >> 3, 0)
    pair = owners(n_lanes)
    offset = 8 * concat_ranges(0, n_lanes)
    diff_bits = (
        lanes[strings.starts[a][pair] + offset]
        ^ lanes[strings.starts[b][pair] + offset]
    )
    is_equal[
        pair[diff_bits & _LOW_BYTE_MASKS[np.minimum(lengths[pair] - offset, 8)] != 0]
    ] = False
    return is_equal
