"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in 16 bits per bucket.

Each register encodes its bucket's minimum hash as a 6-bit leading-zero count and a 10-bit mantissa
(the bits that follow the first set bit).
"""

import numpy as np

from pipmill.llm.arrays import HASH_MULTIPLIER, mix64

NUM_BUCKETS = 256
_MANTISSA_BITS = 10
_VALUE_BITS = 48
_EMPTY_REGISTER = np.iinfo(np.uint64).max
_HASH_BATCH_SIZE = 1 << 18


def build_sketches(hashes: np.ndarray, set_idx: np.ndarray, n_sets: int) -> np.ndarray:
    """Return the registers of each set, given the hash and set index of every element.

    The elements of a small set are rehashed with new seeds until every bucket is filled, with
    earlier rounds taking precedence (Dahlgaard et al., 2017). Corresponding registers of two sets
    therefore match with probability equal to their Jaccard similarity, regardless of set size.
    """
    min_hashes = np.full((n_sets, NUM_BUCKETS), _EMPTY_REGISTER)
    value_mask = np.uint64((1 << _VALUE_BITS) - 1)
    next_round = 0
    while len(hashes):
        n_rounds = max(min(next_round, _HASH_BATCH_SIZE // len(hashes)), 1)
        rounds = np.arange(next_round, next_round + n_rounds, dtype=np.uint64)[:, None]
        rehashed = mix64(hashes + rounds * HASH_MULTIPLIER)
        bucket_idx = (
            set_idx * NUM_BUCKETS
            + (rehashed >> np.uint64(_VALUE_BITS)).view(np.int64) % NUM_BUCKETS
        )
        values = rounds << np.uint64(_VALUE_BITS) | rehashed & value_mask
        np.minimum.at(min_hashes.reshape(-1), bucket_idx.ravel(), values.ravel())
        has_empty_bucket = (min_hashes.max(axis=1) == _EMPTY_REGISTER)[set_idx]
        hashes = hashes[has_empty_bucket]
        set_idx = set_idx[has_empty_bucket]
        next_round = next_round + n_rounds
    fraction, bit_length = np.frexp(
        (min_hashes & value_mask | np.uint64(1)).astype(np.float64)
    )
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.uint16)
    return (_VALUE_BITS - bit_length).astype(np.uint16) << _MANTISSA_BITS | mantissa


class JaccardEstimator:
    """Estimates Jaccard similarity from the sketches of non-empty sets of known cardinality."""

    def __init__(self, registers: np.ndarray, cardinalities: np.ndarray):
        self._registers = registers
        # Probability of each leading-zero count, assuming Poisson-distributed bucket sizes.
        cdf = -np.expm1(-cardinalities[:, None] / NUM_BUCKETS * 0.5 ** np.arange(33))
        self._zero_counts = (-np.diff(cdf) / cdf[:, :1]).astype(np.float32)

    def estimate(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the fraction of matching registers, corrected for random collisions."""
        packed_matches = (self._registers[a] == self._registers[b]).view(np.uint64)
        match_rate = np.bitwise_count(packed_matches).sum(axis=1) / NUM_BUCKETS
        p_same_zeros = np.einsum("ij,ij->i", self._zero_counts[a], self._zero_counts[b])
        p_collision = p_same_zeros / (1 << _MANTISSA_BITS)
        return (match_rate - p_collision) / (1 - p_collision)
