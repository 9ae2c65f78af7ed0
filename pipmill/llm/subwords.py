"""Represent texts as bags of words, and words as bags of hashed character n-grams.

Follows Bojanowski et al., "Enriching Word Vectors with Subword Information" (2017). A misspelled
or inflected word keeps most of its n-grams, so its representation stays similar.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pipmill.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from pipmill.llm.batches import build_binary_array, flatten_bytes
from pipmill.llm.words import split_words

# Character n-gram lengths. The boundary marker at each end of a word counts as one character.
NGRAM_SIZES = (3, 4, 5, 6)
_WORD_END = 0x110000


class WordBags(NamedTuple):
    """Sparse bags of words: ``share[i]`` is the relative frequency of ``words[word[i]]`` in ``text[i]``."""

    words: pa.Array
    text: np.ndarray
    word: np.ndarray
    share: np.ndarray


def build_word_bags(texts: pa.Array) -> WordBags:
    """Tokenize each text into a bag of lowercase runs of letters, marks and digits, in UTF-32."""
    lowered = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        flatten_bytes(lowered)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    tokens = split_words(
        code_points,
        lengths_to_offsets(pc.utf8_length(lowered).to_numpy()),
        _is_word_char(code_points),
    )
    boundaries = np.column_stack([tokens.starts, tokens.ends]).ravel()
    gaps_and_words = build_binary_array(code_points, 4 * np.diff(boundaries, prepend=0))
    encoded = pc.dictionary_encode(
        gaps_and_words.take(np.arange(1, len(boundaries), 2))
    )
    n_words = np.diff(tokens.offsets)
    pairs = owners(n_words) << 32 | encoded.indices.to_numpy()
    entries, counts = np.unique(pairs, return_counts=True)
    text_idx = entries >> 32
    return WordBags(
        encoded.dictionary, text_idx, entries & 0xFFFFFFFF, counts / n_words[text_idx]
    )


def hash_subwords(words: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its n-grams, in word order, and the count per word."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets) // 4 + 2
    starts = lengths_to_offsets(lengths)[:-1]
    code_points = np.full(lengths.sum(), _WORD_END, np.uint64)
    code_points[concat_ranges(starts + 1, lengths - 2)] = np.frombuffer(
        data.tobytes(), "<u4"
    )
    char_hashes = mix64(code_points)

    ngram_counts = {size: np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES}
    subword_counts = 1 + sum(ngram_counts.values())
    hashes = np.empty(subword_counts.sum(), np.uint64)
    write_pos = lengths_to_offsets(subword_counts)[:-1]
    positional_hashes = mix64(char_hashes + concat_ranges(0, lengths).view(np.uint64))
    hashes[write_pos] = np.add.reduceat(positional_hashes, starts)
    rolling, write_pos = char_hashes, write_pos + 1
    for size in range(2, max(NGRAM_SIZES) + 1):
        rolling = rolling[:-1] * HASH_MULTIPLIER + char_hashes[size - 1 :]
        if size in ngram_counts:
            hashes[concat_ranges(write_pos, ngram_counts[size])] = rolling[
                concat_ranges(starts, ngram_counts[size])
            ]
            write_pos += ngram_counts[size]
    return (mix64(hashes) % np.uint64(n_buckets)).astype(np.int32), subword_counts


def _is_word_char(code_points: np.ndarray) -> np.ndarray:
    lookup = np.bincount(code_points) > 0
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [
        unicodedata.category(chr(code))[0] in "LMN" for code in distinct_codes.tolist()
    ]
    return lookup[code_points]
