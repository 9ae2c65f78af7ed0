"""Divide-and-conquer byte-level BPE: encode each half of a text, then re-encode the boundary.

Only short leaves and boundary windows go through the BPE merge loop, which uses ``tiktoken``. Two
halves are combined by re-encoding a window of tokens around their boundary. The window expands
until two conditions guarantee that no token outside it can change:

1. Both edges are safe split points: splitting the text there preserves all matches of the split
   pattern, except that the match spanning the split point is divided in two.
2. The first and last tokens of the window are unchanged. A token sequence is the encoding of a
   match if and only if every adjacent pair is the encoding of its own bytes, and each such pair
   then lies within the left half, the window or the right half.

This requires a vocabulary in which merging a token's bytes yields that token, as BPE training
ensures.
"""

import base64
import re
from functools import cached_property
from itertools import cycle

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.folders import Folder
from pipmill.llm.batches import (
    Kernel,
    build_list_array,
    apply_chunked_kernel,
    text_or_empty,
)

# Pre-tokenization pattern: each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCAB_SIZE = 1_000_000

# Characters with the Unicode White_Space property, which is what \s matches in SPLIT_PATTERN.
_WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WHITESPACE_END = re.compile(f"[{_WHITESPACE}][^{_WHITESPACE}]")
_LONG_MATCH_LENGTH = 1024
_LONG_WHITESPACE_RUN = re.compile(
    f"([{_WHITESPACE}]{{{_LONG_MATCH_LENGTH},}}(?![^{_WHITESPACE}]))"
)
_CONTRACTION = re.compile(rb"'[stmdrvl]")

Ranks = dict[bytes, int]


def read_ranks(spark: SparkSession, path: str) -> Ranks:
    """Read a vocabulary with one base64 token and its rank per line, from any Hadoop file system.

    Executors receive the vocabulary by broadcast and do not need access to the file.
    """
    directory, _, filename = path.rpartition("/")
    lines = Folder(spark, directory or ".").read_text(filename).splitlines()
    entries = (line.split() for line in lines if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, ranks: Ranks, leaf_size: int = 256) -> DataFrame:
    """Tokenize each row's full ``text`` into a ``token_ids`` column, without special tokens.

    Null or empty text yields no tokens. ``leaf_size`` is in bytes and does not affect the result.
    """

    def encode_chunk(codec: TreeCodec, texts: pa.Array) -> pa.Array:
        encoded = [codec.encode(text) for text in texts.to_pylist()]
        return build_list_array(
            np.concatenate(encoded).view(np.int32), [len(ids) for ids in encoded]
        )

    texts = text_or_empty().cast("binary")
    return docs.withColumn(
        "token_ids",
        _apply_codec(docs, ranks, leaf_size, encode_chunk, "array<int>", texts),
    )


def decode(docs: DataFrame, ranks: Ranks, leaf_size: int = 256) -> DataFrame:
    """Decode each row's ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """

    def decode_chunk(codec: TreeCodec, token_ids: pa.Array) -> pa.Array:
        decoded = [
            None if ids is None or ids.null_count else codec.decode(ids.to_numpy())
            for ids in (row.values for row in token_ids)
        ]
        return pa.array(decoded, pa.binary())

    token_ids = F.col("token_ids")
    return docs.withColumn(
        "decoded",
        _apply_codec(docs, ranks, leaf_size, decode_chunk, "binary", token_ids),
    )


def _apply_codec(
    docs: DataFrame,
    ranks: Ranks,
    leaf_size: int,
    kernel: Kernel,
    result_type: str,
    values: Column,
) -> Column:
    if len(ranks) > MAX_VOCAB_SIZE:
        raise ValueError(
            f"A vocabulary of more than {MAX_VOCAB_SIZE} tokens is not broadcast."
        )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def make_kernel() -> Kernel:
        codec = TreeCodec(broadcast_ranks.value, leaf_size)
        return lambda chunk: kernel(codec, chunk)

    return apply_chunked_kernel(make_kernel, result_type, values)


class TreeCodec:
    """BPE codec that encodes and decodes a single text by balanced tree reduction."""

    def __init__(self, ranks: Ranks, leaf_size: int):
        if leaf_size < 8:
            raise ValueError(
                "A leaf must have room for two characters, that is 8 bytes."
            )
        self._ranks, self._leaf_size = ranks, leaf_size
        self._merger = _merger(ranks, SPLIT_PATTERN)
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: bytes) -> np.ndarray:
        """Encode valid UTF-8 bytes as token ids."""
        if len(text) <= self._leaf_size:
            return self._merge(text)
        boundary = len(text) // 2
        while _is_continuation_byte(text[boundary]):
            boundary -= 1
        return self._join(
            text, boundary, self.encode(text[:boundary]), self.encode(text[boundary:])
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is out of vocabulary."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self._lengths)):
            return None
        return self._concatenate(ids) if self._lengths[ids].all() else None

    def _concatenate(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf_size:
            return self._merger.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self._concatenate(ids[:middle]) + self._concatenate(ids[middle:])

    def _merge(self, text: bytes) -> np.ndarray:
        if len(text) < _LONG_MATCH_LENGTH:
            return np.array(self._merger.encode_ordinary(text.decode()), np.uint32)
        # A window can span enough whitespace to overflow the regex stack, so split out long runs.
        parts = zip(
            cycle([self._merger, self._space_merger]),
            _LONG_WHITESPACE_RUN.split(text.decode()),
        )
        ids = [
            token for encoder, part in parts for token in encoder.encode_ordinary(part)
        ]
        return np.array(ids, np.uint32)

    @cached_property
    def _space_merger(self) -> tiktoken.Encoding:
        return _merger(self._ranks, r"\s+")

    def _join(
        self, text: bytes, boundary: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Combine the token ids before and after ``boundary`` into the encoding of ``text``."""
        left_idx = len(left)
        start = boundary
        right_idx = 0
        end = boundary
        radius = 4
        while True:
            while left_idx > 0 and (
                len(left) - left_idx < radius or not _is_safe_split(text, start)
            ):
                left_idx -= 1
                start -= self._lengths[left[left_idx]]
            while right_idx < len(right) and (
                right_idx < radius or not _is_safe_split(text, end)
            ):
                end += self._lengths[right[right_idx]]
                right_idx += 1
            window = self._merge(text[start:end])
            left_stable = left_idx == 0 or window[0] == left[left_idx]
            right_stable = right_idx == len(right) or window[-1] == right[right_idx - 1]
            if left_stable and right_stable:
                return np.concatenate([left[:left_idx], window, right[right_idx:]])
            radius *= 2


def _merger(ranks: Ranks, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "merger", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _is_safe_split(text: bytes, offset: int) -> bool:
    """Return whether the two sides of ``offset`` can be pre-tokenized independently.

    The split pattern needs the other side only within a contraction or at the end of a whitespace run.
    """
    if _is_continuation_byte(text[offset]) or _CONTRACTION.search(
        text, max(offset - 2, 0), offset + 2
    ):
        return False
    prev_char = text[max(offset - 4, 0) : offset].decode(errors="ignore")[-1]
    next_char = text[offset : offset + 4].decode(errors="ignore")[0]
    return not _WHITESPACE_END.match(prev_char + next_char)
