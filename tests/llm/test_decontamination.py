"""All benchmark items in this file are synthetic test data."""

import os
import re

import numpy as np
import pytest

from pipmill.llm import queries
from pipmill.llm.decontamination import (
    BitPrefixSums,
    HammingIndex,
    ItemIndex,
    MatchSettings,
    find_leaks,
)
from tests.llm.brute_force import max_similarities

ITEM_SCHEMA = "item_id long, text string"


def get_leaked_item_ids(rows: list[dict]) -> list[list[int]]:
    return [[leak["item_id"] for leak in row["leaks"]] for row in rows]


@pytest.mark.parametrize("size", [1, 12, 255, 300])
def test_sliding_simhashes_match_naive_majority_vote(size):
    hashes = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    hashes[400:800] = hashes[0]
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    votes = np.array(
        [bits[start : start + size].sum(axis=0) for start in range(901 - size)]
    )
    expected = np.packbits(2 * votes > size).view(np.uint64)
    assert (BitPrefixSums(hashes, size).simhashes(size) == expected).all()


@pytest.mark.parametrize("radius", [0, 5, 11, 14])
def test_hamming_index_radius_search_is_exact(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=150, dtype=np.uint64).repeat(2)
    bit_flips = np.packbits(rng.random((3000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    probes = np.tile(fingerprints, 10) ^ bit_flips
    matches = np.zeros((3000, 300), bool)
    for pairs in HammingIndex(fingerprints, radius).within_radius(probes):
        matches[pairs] = True
    assert (
        matches == (np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    ).all()


def test_detects_items_of_any_length_at_any_position(spark, make_docs, in_order, prose):
    items = [prose(n_words) for n_words in (*range(3, 70), 400)]
    texts = [
        f"{prose(n % 3 * 40)} {item} {prose(n % 2 * 40)}"
        for n, item in enumerate(items)
    ]
    docs = make_docs(list(enumerate(texts)))
    items_df = spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
    rows = in_order(find_leaks(docs, items_df))
    assert [row["leaks"] for row in rows] == [
        [
            {
                "item_id": n,
                "similarity": 1.0,
                "first_word": n % 3 * 40,
                "n_words": len(item.split()),
            }
        ]
        for n, item in enumerate(items)
    ]
    sharded_rows = in_order(find_leaks(docs, items_df, index_bytes=9000))
    assert [row["leaks"] for row in sharded_rows] == [row["leaks"] for row in rows]


def test_detects_reformatted_and_edited_items_without_false_positives(
    spark, make_docs, in_order, prose
):
    items = [prose(50).split() for _ in range(100)]
    items_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )

    def detection_rate(transform, settings=MatchSettings()) -> float:
        docs = make_docs(
            [(n, " ".join(transform(item))) for n, item in enumerate(items)]
        )
        leaked_ids = get_leaked_item_ids(in_order(find_leaks(docs, items_df, settings)))
        assert all(ids in ([], [n]) for n, ids in enumerate(leaked_ids))
        return sum(map(len, leaked_ids)) / len(items)

    def edit_and_pad(item: list[str]) -> list[str]:
        return [prose(20), *item[:25], "changed", *item[26:], prose(20)]

    assert detection_rate(lambda item: [f"«{word.upper()}»,\n—" for word in item]) == 1
    assert detection_rate(edit_and_pad) >= 0.95
    assert detection_rate(edit_and_pad, MatchSettings(min_similarity=0.9)) == 0
    assert detection_rate(lambda item: item[4:-4]) >= 0.95
    assert detection_rate(lambda item: [*item[:15], prose(35)]) == 0
    assert detection_rate(reversed) == 0


@pytest.mark.parametrize(("n_words", "changed"), [(17, [8]), (40, [8, 19, 30])])
def test_detects_items_just_above_similarity_threshold(
    spark, make_docs, in_order, prose, n_words, changed
):
    items = [prose(n_words).split() for _ in range(200)]
    items_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    edited = [
        [prose(1) if n in changed else word for n, word in enumerate(item)]
        for item in items
    ]
    docs = make_docs(
        [(None, " ".join([prose(30), *words, prose(30)])) for words in edited]
    )
    leaks = [
        leak for row in in_order(find_leaks(docs, items_df)) for leak in row["leaks"]
    ]
    n_shingles = n_words - 2
    n_changed = 3 * len(changed)
    assert {leak["similarity"] for leak in leaks} == {
        (n_shingles - n_changed) / (n_shingles + n_changed)
    }
    assert len(leaks) >= 0.9 * len(items)


@pytest.mark.parametrize("n_words", [20, 50, 100, 400])
def test_recall_near_threshold_against_brute_force(
    spark, make_docs, in_order, prose, n_words
):
    template, items, texts = prose(3), [], []
    for n in range(100):
        words = f"{template * (n < 10)} {prose(n_words)}".split()[:n_words]
        items.append(" ".join(words))
        # Alter a quarter of the shingles, the limit for a match, plus one more in every tenth text.
        n_changed, n_truncated = divmod((n_words - 2) // 4 + (n % 10 == 9), 3)
        for i in range(n_changed):
            words[4 + i * (n_words - 8) // n_changed] = prose(1)
        texts.append(" ".join([prose(20), *words[: n_words - n_truncated], prose(20)]))
    items_df = spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
    rows = in_order(find_leaks(make_docs(list(enumerate(texts))), items_df))
    actual = {
        (row["doc_id"], leak["item_id"]): leak for row in rows for leak in row["leaks"]
    }
    expected = {
        pair: s for pair, s in max_similarities(texts, items).items() if s >= 0.6
    }
    assert 80 <= len(expected) < 100 and max(expected.values()) < 0.65
    assert actual.keys() <= expected.keys() and len(actual) >= 0.97 * len(expected)
    assert all(
        leak["similarity"] <= expected[pair] + 1e-12 for pair, leak in actual.items()
    )


@pytest.mark.parametrize("index_bytes", [1 << 19, 150])
def test_handles_short_items_and_scripts_without_spaces(
    spark, make_docs, in_order, prose, index_bytes
):
    question = "小明有三个苹果。他又买了五个，送给妹妹两个。请问他现在还有多少个苹果？"
    items = ["Quux9", "blue walrus", question, "猫", "ภาษาไทยไม่มีช่องว่าง", "?!"]
    texts = [
        *items,
        f"{prose(9)} (QUUX9) a Blue, walrus {prose(9)}",
        "quux99 walrus blue",
    ]
    texts += [
        f"今天的作业是：{question.replace('五', '六').replace('，', ', ')}答案见下页",
        "他有三个苹果",
    ]
    items_df = spark.createDataFrame(enumerate(items), ITEM_SCHEMA)
    docs = make_docs(list(enumerate(texts)))
    rows = in_order(find_leaks(docs, items_df, index_bytes=index_bytes))
    assert get_leaked_item_ids(rows) == [
        [0],
        [1],
        [2],
        [3],
        [4],
        [],
        [0, 1],
        [],
        [2],
        [],
    ]
    assert [(leak["first_word"], leak["n_words"]) for leak in rows[6]["leaks"]] == [
        (9, 1),
        (11, 2),
    ]


def test_shared_template_is_not_flagged_as_leak(spark, make_docs, in_order, prose):
    template = prose(60)
    questions = [prose(8) for _ in range(200)]
    items_df = spark.createDataFrame(
        [(n, f"{template} {q}") for n, q in enumerate(questions)], ITEM_SCHEMA
    )
    docs = make_docs([(0, f"{template} {prose(8)}"), (1, f"{template} {questions[5]}")])
    assert get_leaked_item_ids(in_order(find_leaks(docs, items_df))) == [[], [5]]


def test_detects_question_with_missing_or_different_template(
    spark, make_docs, in_order, prose
):
    templates = prose(60), prose(60)
    questions = [prose(20) for _ in range(500)] + [prose(40) for _ in range(500)]
    rows = [
        (n, f"{templates[n % 2]} {question}") for n, question in enumerate(questions)
    ]
    texts = questions[:50] + [
        f"{templates[1 - n % 2]} {questions[n]}" for n in range(500, 550)
    ]
    docs = make_docs(list(enumerate(texts)))
    items_df = spark.createDataFrame(rows, ITEM_SCHEMA)
    leaked_ids = get_leaked_item_ids(in_order(find_leaks(docs, items_df)))
    assert sum(map(len, leaked_ids)) == 100
    assert leaked_ids == [[n] for n in (*range(50), *range(500, 550))]


def test_large_benchmark_is_indexed_only_on_executors(
    spark, make_docs, in_order, prose, monkeypatch
):
    template = prose(30)
    questions = [prose(30) for _ in range(60)]
    rows = [
        (n or None, f"{template} {question}") for n, question in enumerate(questions)
    ]
    items_df = spark.createDataFrame([*rows, (70, None), (71, "so short")], ITEM_SCHEMA)
    edited = [text.replace(text.split()[45], "changed") for _, text in rows]
    docs = make_docs(
        [(None, text) for text in (None, "", prose(99), *questions, *edited)]
    )
    expected = [row["leaks"] for row in in_order(find_leaks(docs, items_df))]
    assert sum(map(len, expected)) == 120
    original_init = ItemIndex.__init__
    driver_pid = os.getpid()

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("indexed outside a task")
        original_init(*args)

    monkeypatch.setattr(ItemIndex, "__init__", init_on_executor_only)
    assert [
        row["leaks"] for row in in_order(find_leaks(docs, items_df, index_bytes=5000))
    ] == expected


def test_embedded_excerpt_must_cover_three_quarters_of_item(
    spark, make_docs, in_order, prose
):
    items = [prose(59).split() for _ in range(50)]
    items_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )

    def get_similarities(n_words: int) -> set[float]:
        texts = [" ".join([prose(60), *item[:n_words], prose(60)]) for item in items]
        rows = in_order(find_leaks(make_docs(list(enumerate(texts))), items_df))
        return {leak["similarity"] for row in rows for leak in row["leaks"]}

    assert get_similarities(45) == {43 / 71}
    assert get_similarities(44) == set()


def test_handles_edge_case_documents_and_items(spark, make_docs, in_order, prose):
    item, null_id_item = prose(30), prose(30)
    rows = [
        (1, item),
        (1, item),
        (2, item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, "so short"),
    ]
    items_df = spark.createDataFrame(rows, ITEM_SCHEMA)
    halves = (item[:90], item[90:])
    texts = [
        None,
        "",
        "so short",
        *halves,
        null_id_item,
        f"{prose(32_760)} {item} {prose(70_000)}",
    ]
    docs = make_docs([(None, text) for text in texts])
    assert get_leaked_item_ids(in_order(find_leaks(docs, items_df))) == [
        [],
        [],
        [5],
        [],
        [],
        [None],
        [1, 2],
    ]
    assert get_leaked_item_ids(in_order(find_leaks(docs, items_df.limit(0)))) == [
        []
    ] * len(texts)
    assert in_order(find_leaks(make_docs([]), items_df)) == []


def test_report_flags_exactly_the_documents_containing_an_item(spark, sample_archive):
    def read_normalized_texts(table: str) -> dict[int, str]:
        rows = queries.read_table(spark, sample_archive, table).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected_ids = {
        n
        for n, text in read_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged = (
        queries.benchmark_leaks(spark, sample_archive).filter("contaminated").collect()
    )
    assert expected_ids and {row.doc_id for row in flagged} == expected_ids
