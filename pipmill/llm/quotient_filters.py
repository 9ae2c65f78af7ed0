"""Lossless counting quotient filters for n-grams of word ids.

The ids of an n-gram are packed into a key and mixed with an invertible hash, which distributes the
keys uniformly. The leading bits of a key form its quotient, which is stored implicitly as a
position, and all other bits are stored as its remainder. Distinct n-grams therefore never collide.

The layout follows Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count"
(2017): one bit per quotient marks whether it has a run of remainders, and one bit per slot marks
the end of a run. These filters are bulk-built and immutable, so they need no empty slots.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pipmill.llm.arrays import mix64, run_start_mask

# The multipliers of SplitMix64's finalizer. They are odd, so invertible modulo any power of two.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_MIN_HEAD_BITS = 32


class KeyCounts(NamedTuple):
    """Distinct ``keys`` in ascending order, shaped ``(n_limbs, n_keys)``, and their ``counts``."""

    keys: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class KeyPacker:
    """Packs ``n_words`` ids of ``id_bits`` bits each into a key of one or more 64-bit limbs.

    Only the first limb (the head) is hashed, but its value depends on all ids.
    """

    n_words: int
    id_bits: int

    @property
    def limb_bits(self) -> list[int]:
        """The width of each limb in bits."""
        ids_per_limb = 64 // self.id_bits
        sizes = [
            min(ids_per_limb, self.n_words - start)
            for start in range(0, self.n_words, ids_per_limb)
        ]
        head_bits, *tail_bits = (size * self.id_bits for size in sizes)
        return [max(head_bits, _MIN_HEAD_BITS), *tail_bits]

    def pack(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Encode the n-grams at offsets ``starts`` in a sequence of unsigned ids as keys."""
        keys = np.zeros((len(self.limb_bits), len(starts)), np.uint64)
        for word_index, (limb, shift) in enumerate(self._places()):
            keys[limb] |= ids[starts + word_index] << shift
        bits = self.limb_bits[0]
        head = keys[0] ^ self._salt(keys)
        for multiplier in _MULTIPLIERS:
            head = (head ^ head >> (bits + 1) // 2) * np.uint64(
                multiplier
            ) & _low_bit_mask(bits)
        keys[0] = head
        return keys

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        """Decode ``keys`` into word ids, one n-gram per row."""
        head, bits = keys[0], self.limb_bits[0]
        for multiplier in reversed(_MULTIPLIERS):
            head = head * np.uint64(pow(multiplier, -1, 1 << 64)) & _low_bit_mask(bits)
            head ^= head >> (bits + 1) // 2
        limbs = [head ^ self._salt(keys), *keys[1:]]
        ids = [
            limbs[limb] >> shift & _low_bit_mask(self.id_bits)
            for limb, shift in self._places()
        ]
        return np.column_stack(ids)

    def _places(self) -> list[tuple[int, int]]:
        positions = (
            divmod(word_index, 64 // self.id_bits) for word_index in range(self.n_words)
        )
        return [(limb, position * self.id_bits) for limb, position in positions]

    def _salt(self, keys: np.ndarray) -> np.ndarray:
        salt = np.zeros(keys.shape[1], np.uint64)
        for tail in keys[1:]:
            salt = mix64(salt + tail)
        return salt & _low_bit_mask(self.limb_bits[0])


class QuotientFilter(NamedTuple):
    """Counting quotient filter for ``size`` keys whose first ``depth`` bits equal ``prefix``.

    Slots not marked as ``repeated`` have an implicit count of 1. The other counts are stored in
    ``counters``, at the width required by the largest count.
    """

    depth: int
    prefix: int
    size: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def of(
        cls, key_counts: KeyCounts, packer: KeyPacker, depth: int = 0
    ) -> "QuotientFilter":
        """Build a filter from one or more keys, which must all share their first ``depth`` bits."""
        (head, *tails), counts = key_counts
        quotient_bits, widths = _layout(packer, depth, len(counts))
        quotients = (head >> widths[0] & _low_bit_mask(quotient_bits)).view(np.int64)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        return cls(
            depth,
            prefix=int(head[0]) >> packer.limb_bits[0] - depth,
            size=len(counts),
            occupied=np.packbits(occupied).tobytes(),
            run_ends=np.packbits(
                np.append(quotients[1:] != quotients[:-1], True)
            ).tobytes(),
            remainders=b"".join(
                map(_pack_integers, [head & _low_bit_mask(widths[0]), *tails], widths)
            ),
            repeated=np.packbits(counts > 1).tobytes(),
            counters=_pack_integers(counts[counts > 1], int(counts.max()).bit_length()),
        )

    def content(self, packer: KeyPacker) -> KeyCounts:
        """Decode the filter into the exact keys and counts it was built from."""
        quotient_bits, widths = _layout(packer, self.depth, self.size)
        offsets = np.cumsum([0, *(self.size * -(-bits // 8) for bits in widths)])
        limbs = [self.remainders[start:end] for start, end in pairwise(offsets)]
        keys = np.stack([_unpack_integers(limb, self.size) for limb in limbs])
        # Rank/select: a slot preceded by n run ends belongs to the n-th occupied quotient (0-based).
        run_ends = _unpack_bits(self.run_ends, self.size)
        quotients = np.flatnonzero(_unpack_bits(self.occupied, 1 << quotient_bits))[
            run_ends.cumsum() - run_ends
        ]
        keys[0] |= (quotients.view(np.uint64) | self.prefix << quotient_bits) << widths[
            0
        ]
        counts = np.ones(self.size, np.int64)
        repeated = _unpack_bits(self.repeated, self.size)
        counts[repeated] = _unpack_integers(self.counters, np.count_nonzero(repeated))
        return KeyCounts(keys, counts)


def count_keys(keys: np.ndarray) -> KeyCounts:
    """Count the occurrences of each distinct key. The input need not be sorted."""
    return _sum_counts_by_key(
        keys, np.ones(keys.shape[1], np.int64), np.argsort(keys[0])
    )


def merge_filters(filters: Iterable[QuotientFilter], packer: KeyPacker) -> KeyCounts:
    """Sum counts by key across filters. Each is sorted, so a merge sort only has to merge the runs."""
    keys, counts = zip(*(qf.content(packer) for qf in filters), strict=True)
    keys = np.concatenate(keys, axis=1)
    return _sum_counts_by_key(
        keys, np.concatenate(counts), np.argsort(keys[0], kind="stable")
    )


def shard_by_prefix(
    key_counts: KeyCounts, packer: KeyPacker, depth: int
) -> Iterator[QuotientFilter]:
    """Yield one filter for each distinct key prefix of ``depth`` bits."""
    shard_starts = np.flatnonzero(
        run_start_mask(key_counts.keys[0] >> packer.limb_bits[0] - depth)
    )
    for start, end in pairwise([*shard_starts, len(key_counts.counts)]):
        shard = KeyCounts(key_counts.keys[:, start:end], key_counts.counts[start:end])
        yield QuotientFilter.of(shard, packer, depth)


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray, head_order: np.ndarray
) -> KeyCounts:
    keys = keys.take(head_order, axis=1)
    counts = counts[head_order]
    is_run_start = run_start_mask(*keys)
    # Head collisions are rare, and only the colliding keys also need sorting by their other limbs.
    colliding_heads = keys[0][is_run_start & ~run_start_mask(keys[0])]
    if len(colliding_heads):
        collisions = np.flatnonzero(np.isin(keys[0], colliding_heads))
        order = collisions[np.lexsort(keys[::-1, collisions])]
        keys[:, collisions], counts[collisions] = keys[:, order], counts[order]
        is_run_start = run_start_mask(*keys)
    run_starts = np.flatnonzero(is_run_start)
    return KeyCounts(keys.take(run_starts, axis=1), np.add.reduceat(counts, run_starts))


def _layout(packer: KeyPacker, depth: int, size: int) -> tuple[int, list[int]]:
    """Return the bit widths of the quotient (sized for one per slot) and of each remainder limb."""
    head_bits, *tail_bits = packer.limb_bits
    quotient_bits = min(size.bit_length(), head_bits - depth)
    return quotient_bits, [head_bits - depth - quotient_bits, *tail_bits]


def _low_bit_mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _unpack_bits(packed: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=size).view(bool)


def _pack_integers(values: np.ndarray, bits: int) -> bytes:
    """Serialize ``values`` as little-endian integers of ``bits`` bits, rounded up to whole bytes."""
    return (
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()
    )


def _unpack_integers(data: bytes, size: int) -> np.ndarray:
    width = len(data) // max(size, 1)
    padded = np.zeros((size, 8), np.uint8)
    padded[:, :width] = np.frombuffer(data, np.uint8).reshape(size, width)
    return padded.view("<u8").ravel()
