from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipmill.llm import queries
from pipmill.llm.arrays import lengths_to_offsets
from pipmill.llm.importance import (
    HashedNgramFeatures,
    sample_gumbel_top_k,
    fit_log_ratios,
    resample,
    compute_importance_weights,
)
from pipmill.llm.interning import EMPTY_SLOT, StringSlices, intern, xxhash64
from tests.llm import brute_force

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def pack_strings(values: list[bytes]) -> StringSlices:
    lengths = np.array(list(map(len, values)), np.int64)
    return StringSlices(b"".join(values), lengths_to_offsets(lengths)[:-1], lengths)


def as_tuples(rows: list[dict]) -> list[tuple]:
    return [tuple(row[name] for name in COLUMNS) for row in rows]


@settings(deadline=None)
@given(st.lists(st.binary(max_size=70)))
def test_xxhash64_matches_reference_library(values):
    values += [bytes(range(200, 200 + size)) for size in range(40)]
    assert xxhash64(pack_strings(values)).tolist() == list(
        map(xxhash.xxh64_intdigest, values)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=19).map(str.encode)),
    st.sampled_from([0, 3, 2**64 - 1]),
)
def test_only_equal_strings_share_a_slot_despite_hash_collisions(values, hash_mask):
    strings = pack_strings(values + values[::2])
    table = intern(strings, xxhash64(strings) & np.uint64(hash_mask))
    assert strings.take(table.owner[table.slot]) == values + values[::2]
    assert np.count_nonzero(table.owner != EMPTY_SLOT) == len(set(values))


def test_importance_sample_matches_brute_force(spark, small_archive, sample_docs):
    target_texts = pq.read_table(f"{small_archive}/benchmark.parquet")[
        "text"
    ].to_pylist()
    sampled_df = queries.benchmark_importance_sample(spark, small_archive)
    assert sampled_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert sorted(map(tuple, sampled_df.collect())) == brute_force.importance_sample(
        sample_docs, target_texts
    )


@pytest.mark.parametrize(("max_words", "percent"), [(2, 25), (3, 100)])
def test_edge_case_rows_match_brute_force(
    make_docs, in_order, prose, as_if_huge, max_words, percent
):
    target_texts = [prose(30), None, "", "Don't-STOP éÉ 7up_x"]
    rows = [(n, prose(10 + n)) for n in range(30)]
    rows += [(30, None), (31, ""), (32, " ?!\x00"), (33, "É é 日本語 Don't-stop " * 9)]
    rows += [
        (34, prose(150_000)),
        (35, "x" * 300_000),
        (None, target_texts[0]),
        (-5, target_texts[0].upper()),
    ]
    rows += [(36, target_texts[0])] * 20
    docs = make_docs(rows)
    target_df = make_docs([(None, text) for text in target_texts])
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("rank", "weight", "n_words")}
    )

    sampled_df = sample_gumbel_top_k(
        compute_importance_weights(
            docs, fit_log_ratios(docs, target_df, HashedNgramFeatures(max_words))
        ),
        percent,
    )

    expected = brute_force.importance_sample(rows, target_texts, max_words, percent)
    assert Counter(as_tuples(in_order(sampled_df))) == Counter(expected)


def test_score_ties_are_broken_by_smallest_doc_id(spark):
    docs = spark.range(40).select(
        F.col("id").alias("doc_id"), F.lit(20).alias("n_words")
    )
    noise_df = sample_gumbel_top_k(docs.withColumn("weight", F.lit(0)), percent=0)
    assert noise_df.filter("rank IS NOT NULL").isEmpty()
    tied_df = sample_gumbel_top_k(
        noise_df.withColumn("weight", -F.col("score"))
    ).filter("rank IS NOT NULL")
    assert sorted((row.doc_id, row.rank) for row in tied_df.collect()) == [
        (doc_id, doc_id + 1) for doc_id in range(10)
    ]


def test_resampling_favours_target_and_preserves_text(make_docs, prose):
    target_text, other_text = prose(40), prose(40)
    docs = make_docs([(n, target_text if n < 50 else other_text) for n in range(200)])
    sampled_rows = resample(docs, make_docs([(0, target_text)] * 200)).collect()
    assert sorted(row.rank for row in sampled_rows) == list(range(1, 51))
    assert sum(row.text == target_text for row in sampled_rows) >= 45


def test_empty_tables(make_docs, in_order, prose):
    rows = [(n, prose(25)) for n in range(4)]
    empty_df = make_docs([])
    assert (
        in_order(
            sample_gumbel_top_k(
                compute_importance_weights(empty_df, fit_log_ratios(empty_df, empty_df))
            )
        )
        == []
    )
    sampled_df = sample_gumbel_top_k(
        compute_importance_weights(
            make_docs(rows), fit_log_ratios(make_docs(rows), empty_df)
        )
    )
    assert as_tuples(in_order(sampled_df)) == brute_force.importance_sample(rows, [])
