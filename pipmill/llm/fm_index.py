"""An FM-index over one shard of passages, with vectorized batch queries.

Backward search is from Ferragina and Manzini (2000). The Burrows-Wheeler transform is stored in a
wavelet tree, laid out level by level as the wavelet matrix of Claude and Navarro (2012).
"""

import numpy as np

from pipmill.llm.arrays import lengths_to_offsets, owners, concat_ranges, run_start_mask

_SEARCH_BATCH_SIZE = 1 << 14


class WaveletTree:
    """A sequence stored as one packed bit vector per symbol bit, with ranks every 64 bits."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            word_ranks = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append((words, word_ranks, len(bits) - int(word_ranks[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus equal ones before the position.

        Levels run from the least to the most significant bit, so the leaves are in sorted order and
        the result is the position at which the traversal ends.
        """
        for level, (words, word_ranks, n_zeros) in enumerate(self._levels):
            word_idx = positions >> 6
            prefix_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
            rank = word_ranks.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & prefix_mask
            )
            positions = np.where(
                (symbols >> level & 1).astype(bool), n_zeros + rank, positions - rank
            )
        return positions


class RangeMinimum:
    """Segment tree for range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``values[low:high]`` contains a value less than ``limit``."""
        found = np.zeros(len(low), bool)
        query_idx = np.arange(len(low))
        for values in self._levels:
            pending = np.flatnonzero((low < high) & ~found[query_idx])
            if not len(pending):
                break
            query_idx = query_idx[pending]
            low = low[pending]
            high = high[pending]
            found[query_idx] = (
                np.minimum(values[low], values[high - 1]) < limit[query_idx]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least their first ``depth`` symbols."""
    ranks, prefix_length = text, 1
    while True:
        rank_pairs = ranks << 32
        rank_pairs[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(rank_pairs)
        prefix_length *= 2
        if prefix_length >= depth:
            return order
        ranks = np.empty_like(text)
        ranks[order] = np.cumsum(run_start_mask(rank_pairs[order]))


class FMIndex:
    """FM-index over passages of non-negative ``symbols``, each tagged with a document id."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray):
        # End each passage with a zero sentinel. Patterns never contain it, so sorting can stop there.
        text = np.insert(symbols + 1, lengths_to_offsets(lengths)[1:], 0)
        suffix_array = build_suffix_array(text, lengths.max() + 1)
        self._size, self._alphabet = len(text), text.max()
        self._transform = WaveletTree(text[suffix_array - 1].astype(np.int32))
        self._documents = RangeMinimum(np.repeat(doc_ids, lengths + 1)[suffix_array])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        doc_ids: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the longest match length ending at each symbol, against documents with lower ids.

        Lengths below ``min_length`` are reported as 0, so searches that cannot reach it are skipped.
        """
        passage_idx = owners(lengths)
        match_lengths = concat_ranges(1, lengths)
        passage_ends = lengths_to_offsets(lengths)[1:] - 1
        # If a passage matches as a whole, so does each of its prefixes.
        is_full_match = self._search(symbols, passage_ends, lengths, doc_ids) == lengths
        ends = np.flatnonzero(
            ~is_full_match[passage_idx] & (match_lengths >= min_length)
        )
        match_lengths[ends] = self._search(
            symbols, ends, match_lengths[ends], doc_ids[passage_idx[ends]]
        )
        return np.where(match_lengths >= min_length, match_lengths, 0)

    def _search(
        self,
        symbols: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        doc_limits: np.ndarray,
    ) -> np.ndarray:
        """Search backward from each end and return its match length in documents below its limit."""
        match_lengths = np.zeros(len(ends), np.int64)
        for batch_offset in range(0, len(ends), _SEARCH_BATCH_SIZE):
            active = batch_offset + np.flatnonzero(
                max_lengths[batch_offset : batch_offset + _SEARCH_BATCH_SIZE]
            )
            interval = np.repeat([[0], [self._size]], len(active), axis=1)
            length = 0
            while len(active):
                symbol = symbols[ends[active] - length] + 1
                interval = self._transform.sorted_place(symbol, interval)
                found = self._documents.any_below(*interval, doc_limits[active])
                found &= symbol <= self._alphabet
                length += 1
                match_lengths[active[found]] = length
                can_extend = found & (max_lengths[active] > length)
                active = active[can_extend]
                interval = interval.compress(can_extend, axis=1)
        return match_lengths
