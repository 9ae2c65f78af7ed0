import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipmill.llm import queries
from pipmill.llm.collocations import mine_collocations, score_weakest_splits
from pipmill.llm.phrase_counts import FrequencyTables, SizingConfig
from pipmill.llm.quotient_filters import (
    KeyPacker,
    QuotientFilter,
    count_keys,
    merge_filters,
    shard_by_prefix,
)
from tests.llm import brute_force

# Force many blocks, a three-stage filter merge, and a bitmap prefilter that prunes few candidates.
TINY_SIZING = SizingConfig(block_bytes=3000, task_slots=2000, fan_bits=3, sieve_bits=7)


@pytest.fixture
def in_languages(make_docs):
    def build(rows: list[tuple[str | None, str | None]]):
        languages = F.array(*[F.lit(lang).cast("string") for lang, _ in rows])
        docs = make_docs([(None, text) for _, text in rows])
        docs = docs.withColumns(
            {name: F.lit(1) for name in ("a", "block", "phrase", "rank")}
        )
        return docs.withColumn("lang", F.get(languages, F.col("place").cast("int")))

    return build


@settings(deadline=None)
@given(st.integers(1, 6), st.integers(1, 40), st.integers(0, 9), st.integers(0, 2**32))
def test_merged_filters_preserve_ngram_counts(n_words, id_bits, depth, seed):
    rng = np.random.default_rng(seed)
    packer = KeyPacker(n_words, id_bits)
    vocabulary = np.append(rng.integers(0, 1 << id_bits, 3), (1 << id_bits) - 1)
    ids = rng.choice(vocabulary, 300 + n_words).astype(np.uint64)
    filters = [
        shard
        for starts in np.split(np.arange(300), [1, 120])
        for shard in shard_by_prefix(
            count_keys(packer.pack(ids, starts)), packer, depth
        )
    ]
    keys, counts = merge_filters(filters, packer)
    actual = sorted(
        zip(map(tuple, packer.unpack(keys).tolist()), counts.tolist(), strict=True)
    )
    ngrams = brute_force.sliding_windows(tuple(ids[:-1].tolist()), n_words)
    assert actual == sorted(Counter(ngrams).items())


def test_keys_with_same_prefix_are_counted_separately():
    packer = KeyPacker(4, 20)
    keys = np.array([[5, 9, 5, 5, 5, 2], [7, 1, 3, 7, 3, 7]], np.uint64)
    key_counts = count_keys(keys)
    scaled_filter = QuotientFilter.of(
        key_counts._replace(counts=key_counts.counts << 40), packer
    )
    merged = merge_filters(
        [QuotientFilter.of(key_counts, packer), scaled_filter], packer
    )
    assert merged.keys.tolist() == [[2, 5, 5, 9], [7, 3, 7, 1]]
    assert merged.counts.tolist() == [n * (1 + 2**40) for n in (1, 2, 2, 1)]


def test_shards_are_compact_and_balanced_for_sequential_ids():
    packer = KeyPacker(2, 16)
    ids = np.arange(1 << 16, dtype=np.uint64)
    shards = list(
        shard_by_prefix(
            count_keys(packer.pack(ids, np.arange(len(ids) - 1))), packer, 4
        )
    )
    assert all(3800 < shard.size < 4400 for shard in shards)
    assert sum(len(part) for shard in shards for part in shard[3:]) < 2.6 * len(ids)


def test_sample_corpus_matches_brute_force(spark, sample_archive):
    table = pq.read_table(f"{sample_archive}/documents.parquet")
    docs = list(zip(table["lang"].to_pylist(), table["text"].to_pylist(), strict=True))
    result = queries.top_collocations(spark, sample_archive)
    assert result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {dtype for _, dtype in result.drop("lang", "phrase").dtypes} == {"bigint"}
    assert sorted(map(tuple, result.collect())) == brute_force.find_collocations(
        docs, 30
    )


@pytest.mark.parametrize(("max_words", "top"), [(4, 2000), (5, 7)])
def test_edge_case_rows_match_brute_force(
    in_languages, prose, as_if_huge, max_words, top
):
    rng = random.Random(3)
    words = [
        "a",
        "a\x01",
        "B",
        "b",
        "é",
        "É",
        "￮",
        "\U0001f600",
        "x-y",
        *prose(6).split(),
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r", "\x0b", "?!", " "]

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        )

    rows = [
        (rng.choice(["en", "EN", "", None, "und"]), generate_text(200))
        for _ in range(40)
    ]
    rows += [
        ("en", None),
        ("xx", ""),
        ("yy", "..."),
        ("en", generate_text(60_000)),
        ("zz", "la " * 9000),
    ]
    rows += [("de", "New York City Hall Park")] * 8 + [("de", "new york")] * 2
    rows += [("ties", f"{word} {word}{word}") for word in words] * 3

    result = mine_collocations(
        in_languages(rows), 3, max_words, top=top, sizing=TINY_SIZING
    )

    assert sorted(map(tuple, result.collect())) == brute_force.find_collocations(
        rows, 3, max_words, top
    )


@pytest.mark.parametrize("rows", [[], [("en", "one two"), (None, None)]])
def test_returns_no_rows_without_frequent_phrases(in_languages, rows):
    assert mine_collocations(in_languages(rows)).collect() == []


def test_scores_and_subphrase_pruning_are_exact_beyond_64_bits(spark):
    large_count = 5 * 10**18
    words = [(1, "en", large_count), (2, "en", large_count + 1), (3, "en", large_count)]
    phrases = [
        ([1, 2], large_count),
        ([2, 3], large_count - 5),
        ([1, 2, 3], 4 * 10**18 - 4),
    ]
    frequencies = FrequencyTables(
        spark.createDataFrame(words, "id long, lang string, count long"),
        spark.createDataFrame(phrases, "ids array<long>, count long"),
        totals=None,
    )
    scores = {
        tuple(row.ids): (row.score, row.l)
        for row in score_weakest_splits(frequencies, 80).collect()
    }
    assert scores == {(1, 2): (999_999, large_count), (1, 2, 3): (799_999, large_count)}
