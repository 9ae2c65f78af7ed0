"""Vectorized word tokenization, hashing and encoding, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pipmill.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from pipmill.llm.batches import build_binary_array, factorize, flatten_bytes

# Inclusive code point ranges for Latin-1, general, CJK and full-width punctuation.
_PUNCTUATION_RANGES = (
    *((0x0080, 0x00BF), (0x2000, 0x207F), (0x3000, 0x303F), (0xFE30, 0xFE4F)),
    *((0xFF00, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)),
)
# Inclusive ranges for scripts written without spaces: Thai to Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    *((0x0E00, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x2FFF), (0x3040, 0x9FFF)),
    *((0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)),
)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` begins with word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray | None = None
) -> Words:
    """Split each text into maximal runs of ``word_mask`` bytes, or on ASCII whitespace by default."""
    if word_mask is None:
        word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize valid texts in any script into lowercase words, dropping punctuation.

    In scripts written without spaces, each character is treated as a word.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    word_mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    starts = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[starts] >= 0xE0).astype(np.int64) + (data[starts] >= 0xF0)
    code_points = data[starts] & 0x7F >> sizes
    for byte_idx in range(1, 4):
        has_byte = sizes > byte_idx
        code_points[has_byte] = (
            code_points[has_byte] << 6 | data[starts[has_byte] + byte_idx] & 0x3F
        )

    def in_ranges(ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
        return (
            np.searchsorted((np.array(ranges) + [0, 1]).ravel(), code_points, "right")
            % 2
            == 1
        )

    is_punctuation = in_ranges(_PUNCTUATION_RANGES)
    is_unspaced = in_ranges(_UNSPACED_SCRIPT_RANGES)
    word_mask[concat_ranges(starts[is_punctuation], sizes[is_punctuation])] = False
    boundaries = np.concatenate(
        [offsets, starts[is_unspaced], (starts + sizes)[is_unspaced]]
    )
    words = split_words(data, boundaries, word_mask)
    return words._replace(offsets=words.offsets[: len(offsets)])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data | (((data >= ord("A")) & (data <= ord("Z"))).view(np.uint8) << 5)


def word_hashes(words: Words) -> np.ndarray:
    """Compute a 64-bit hash per word, reading words of any length in eight-byte chunks."""
    lengths = words.ends - words.starts
    n_chunks = (lengths + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    chunk_idx = concat_ranges(0, n_chunks)
    chunks = sliding_uint64(words.data)[
        np.repeat(words.starts, n_chunks) + 8 * chunk_idx
    ]
    chunks[chunk_offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    sums = np.add.reduceat(
        mix64(chunks + chunk_idx.view(np.uint64) * HASH_MULTIPLIER), chunk_offsets[:-1]
    )
    return mix64(sums + lengths.view(np.uint64))


def word_numbers(words: Words) -> np.ndarray:
    """Dictionary-encode words as zero-based IDs. Unlike hashes, the IDs are collision-free."""
    boundaries = np.column_stack([words.starts, words.ends]).ravel()
    gaps_and_words = build_binary_array(words.data, np.diff(boundaries, prepend=0))
    return factorize(gaps_and_words.take(np.arange(1, len(boundaries), 2)))


def hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles and the shingle count per text."""
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    hashes = rolling_hashes(word_hashes(words), width)
    return mix64(hashes[concat_ranges(words.offsets[:-1], counts)]), counts
