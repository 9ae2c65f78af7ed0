"""Select documents that resemble a target corpus, using importance resampling on hashed n-grams.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
n-grams of both corpora are hashed into buckets, and a document's weight is the mean log-likelihood
ratio of its n-grams. Taking the top k by weight plus Gumbel noise samples without replacement.

The corpus is scanned twice, to count features and to compute weights, and neither scan shuffles
text. Both intern each batch's n-grams in a hash table to compute one bucket per distinct n-gram.
"""

import zlib
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.llm.arrays import lengths_to_offsets, owners
from pipmill.llm.batches import (
    flatten_bytes,
    iter_chunk_slices,
    build_struct_array,
    text_or_empty,
    with_kernel_columns,
)
from pipmill.llm.interning import EMPTY_SLOT, StringSlices, intern, xxhash64
from pipmill.llm.tables import ROW_NO, stage_with_row_ids
from pipmill.llm.words import Words, lower_ascii, split_words
from pipmill.plans.scans import with_row_number

# Log ratios, weights and scores are fixed-point (1/1000 nat), so sums are exact in any order.
_UNITS_PER_NAT = 1000
_WORDS_PER_TABLE = 1 << 16


class HashedNgramFeatures(NamedTuple):
    """Feature config: space-joined n-grams of 1 to ``max_words`` words, bucketed by CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
    """

    max_words: int = 2
    n_buckets: int = 10_000


class LogLikelihoodRatios(NamedTuple):
    """The target-to-corpus log-likelihood ratio for each bucket of ``features``."""

    features: HashedNgramFeatures
    of_bucket: np.ndarray


class _InternedNgrams(NamedTuple):
    """``bucket`` and ``count`` per slot; ``slot`` and ``text`` index per n-gram occurrence."""

    bucket: np.ndarray
    count: np.ndarray
    slot: np.ndarray
    text: np.ndarray


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7
) -> DataFrame:
    """Sample ``percent`` of ``docs``, favouring documents that resemble ``target``.

    Adds the columns from ``compute_importance_weights`` and ``sample_gumbel_top_k``.
    """
    weighted_df = compute_importance_weights(docs, fit_log_ratios(docs, target))
    return sample_gumbel_top_k(weighted_df, percent, seed=seed).filter(
        F.col("rank").isNotNull()
    )


def fit_log_ratios(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
) -> LogLikelihoodRatios:
    """Fit per-bucket log ratios on the full ``text`` of both tables, with add-one smoothing.

    Null and empty texts have no features, and duplicate rows are all counted. An empty table gives
    a uniform distribution over buckets. Only the bucket totals are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.n_buckets, np.int64)
        for texts in (batch["text"] for batch in batches):
            for chunk in iter_chunk_slices(texts):
                for table in _intern_ngrams(
                    _space_delimited_words(texts[chunk]), features
                ):
                    occupied = np.flatnonzero(table.count)
                    np.add.at(totals, table.bucket[occupied], table.count[occupied])
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    def count_buckets(df: DataFrame, side: int) -> DataFrame:
        texts = df.select(text_or_empty().alias("text"))
        return texts.mapInArrow(count_partition, "bucket long, n long").withColumn(
            "side", F.lit(side)
        )

    sums = (
        count_buckets(docs, 0)
        .union(count_buckets(target, 1))
        .groupBy("side", "bucket")
        .sum("n")
        .toArrow()
    )
    side, bucket, n = (column.to_numpy() for column in sums.columns)
    smoothed = np.ones((2, features.n_buckets), np.int64)
    smoothed[side, bucket] += n
    (corpus_counts, target_counts), (corpus_size, target_size) = (
        1.0 * smoothed,
        smoothed.sum(axis=1),
    )
    ratios = target_counts * corpus_size / (corpus_counts * target_size)
    return LogLikelihoodRatios(
        features, np.array([floor(_UNITS_PER_NAT * log(ratio)) for ratio in ratios])
    )


def compute_importance_weights(
    docs: DataFrame, log_ratios: LogLikelihoodRatios
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the full text's mean log ratio rounded down.

    Null texts and texts without words get weight 0. Rows are processed independently, and long
    texts are interned in multiple hash tables of bounded size.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        words = _space_delimited_words(texts)
        n_features, total = np.zeros((2, len(texts)), np.int64)
        for table in _intern_ngrams(words, log_ratios.features):
            n_features += np.bincount(table.text, minlength=len(texts))
            np.add.at(total, table.text, log_ratios.of_bucket[table.bucket[table.slot]])
        weight = total // np.maximum(n_features, 1)
        return build_struct_array(
            n_words=np.diff(words.offsets), n_features=n_features, weight=weight
        )

    types = dict.fromkeys(("n_words", "n_features", "weight"), "long")
    return with_kernel_columns(docs, kernel, types, text_or_empty())


def sample_gumbel_top_k(
    weighted_df: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """Add ``score`` and a 1-based ``rank``, which is null for rows that are not sampled.

    Expects the output of ``compute_importance_weights``. Among rows with at least ``min_words``
    words, the top ``percent`` by score are sampled, rounding the sample size down. Ties are broken
    by ascending ``doc_id``, nulls first, and duplicate rows get distinct ranks. The noise depends
    only on ``seed`` and ``doc_id``, so the sample is reproducible.

    All columns are materialized once, and the sampled rows go through a distributed sort. Drop the
    text column beforehand if only the ids are needed.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must be from 0 to 100, not {percent}")
    score = F.col("score")
    scored_df = stage_with_row_ids(
        weighted_df.drop("rank").withColumn(
            "score", F.col("weight") + _gumbel_noise(seed)
        )
    )
    is_eligible = F.col("n_words") >= min_words

    # Safe to collect: scores are fixed-point logs of 64-bit counts, so under 120,000 are distinct.
    histogram = scored_df.filter(is_eligible).groupBy("score").count().toArrow()
    scores, counts = (
        c.to_numpy() for c in histogram.sort_by([("score", "descending")]).columns
    )
    sample_size = percent * int(counts.sum()) // 100
    is_candidate = F.lit(False)
    if sample_size:
        is_candidate = is_eligible & (
            score >= int(scores[np.searchsorted(counts.cumsum(), sample_size)])
        )

    candidates_df = scored_df.filter(is_candidate).withColumns(
        {"_pool": F.lit(0), "_falling": -score}
    )
    ranked_df = with_row_number(
        candidates_df, ["_pool"], ["_falling", "doc_id", ROW_NO], "rank", start=1
    )
    sampled_df = ranked_df.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    unranked_df = scored_df.filter(~is_candidate).withColumn(
        "rank", F.lit(None).cast("long")
    )
    return sampled_df.drop("_pool", "_falling").union(unranked_df).drop(ROW_NO)


def _gumbel_noise(seed: int) -> Column:
    """Derive standard Gumbel noise from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    hash_input = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    bits = F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-_UNITS_PER_NAT * F.log(-F.log((bits + 0.5) / 2**32)))


def _space_delimited_words(texts: pa.Array) -> Words:
    """Tokenize into one buffer with a space after each word, so every n-gram is a slice of it."""
    data, offsets = flatten_bytes(texts)
    data = lower_ascii(data)
    in_word = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    words = split_words(data, offsets, in_word)
    lengths = words.ends - words.starts
    delimited = np.insert(data[in_word], np.cumsum(lengths), ord(" "))
    starts = lengths_to_offsets(lengths + 1)[:-1]
    return Words(delimited, starts, starts + lengths, words.offsets)


def _intern_ngrams(
    words: Words, features: HashedNgramFeatures
) -> Iterator[_InternedNgrams]:
    """Yield a table of the n-grams that start in each batch of ``_space_delimited_words``."""
    text_idx = owners(np.diff(words.offsets))
    for batch_start in range(0, len(text_idx), _WORDS_PER_TABLE):
        batch = np.arange(
            batch_start, min(batch_start + _WORDS_PER_TABLE, len(text_idx))
        )
        words_remaining = words.offsets[text_idx[batch] + 1] - batch
        first_words_by_size = [
            batch[words_remaining > offset] for offset in range(features.max_words)
        ]
        first_word = np.concatenate(first_words_by_size)
        last_word = np.concatenate(
            [idx + offset for offset, idx in enumerate(first_words_by_size)]
        )
        starts = words.starts[first_word]
        ends = words.ends[last_word]
        base = words.starts[batch_start]
        ngrams = StringSlices(
            words.data[base : ends.max()].tobytes(), starts - base, ends - starts
        )

        table = intern(ngrams, xxhash64(ngrams))
        occupied = np.flatnonzero(table.owner != EMPTY_SLOT)
        checksums = np.fromiter(
            map(zlib.crc32, ngrams.take(table.owner[occupied])), np.int64, len(occupied)
        )
        bucket = np.zeros(len(table.owner), np.int32)
        bucket[occupied] = checksums % features.n_buckets
        count = np.bincount(table.slot, minlength=len(bucket))
        yield _InternedNgrams(bucket, count, table.slot, text_idx[first_word])
