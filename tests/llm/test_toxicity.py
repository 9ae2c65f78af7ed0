import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pipmill.llm import queries, toxicity
from pipmill.llm.subwords import hash_subwords
from pipmill.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)

# Insults made up for these tests.
INSULTS = ("blockheaded", "gribbleworm", "snotgoblin")


def get_subword_buckets(word: str) -> list[int]:
    return hash_subwords(pa.array([word.encode("utf-32-le")]), toxicity.N_BUCKETS)[
        0
    ].tolist()


def reference_score(model: ToxicityModel, text: str | None) -> float:
    """Score a text by embedding each word separately, averaging the vectors and applying softmax."""
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings, strict=True))
    zero_vector = np.zeros(model.output.shape[0])
    word_vectors = [
        np.mean(
            [
                embeddings.get(bucket, zero_vector)
                for bucket in get_subword_buckets(word)
            ],
            axis=0,
        )
        for word in re.findall(r"[^\W_]+", (text or "").lower())
    ]
    logits = np.mean(word_vectors or [zero_vector], axis=0) @ model.output + model.bias
    exp_logits = np.exp(logits - logits.max())
    return exp_logits[1] / exp_logits.sum()


@pytest.fixture
def make_labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture
def examples(prose) -> list[tuple[int, str, int]]:
    clean_words = prose(300).split()
    rng = np.random.default_rng(1)
    return [
        (
            n,
            " ".join([*rng.choice(clean_words, 40), *[INSULTS[n % 3]] * (n < 30)]),
            int(n < 30),
        )
        for n in range(150)
    ]


@pytest.fixture
def fit(make_docs, make_labels):
    def fit_model(
        examples: list[tuple], config: TrainingConfig = TrainingConfig()
    ) -> ToxicityModel:
        docs = make_docs([(doc_id, text) for doc_id, text, _ in examples])
        labels = make_labels([(doc_id, label) for doc_id, _, label in examples])
        return fit_toxicity_model(docs, labels, config)

    return fit_model


def test_subwords_include_whole_word_and_3_to_6_char_ngrams():
    assert [len(get_subword_buckets(word)) for word in ("a", "日本", "where")] == [
        2,
        4,
        15,
    ]
    # The shared n-grams are <wh, whe, her, <whe, wher and <wher.
    assert (
        len(set(get_subword_buckets("where")) & set(get_subword_buckets("wherry"))) == 6
    )


def test_held_out_recall_and_false_positive_rate(spark, sample_archive):
    labels = queries.read_table(spark, sample_archive, "labels")
    scores = queries.toxicity_scores(spark, sample_archive)
    assert [dtype for _, dtype in scores.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = scores.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.05


def test_held_out_labels_do_not_affect_scores(spark, small_archive, tmp_path):
    docs, labels = (
        queries.read_table(spark, small_archive, name)
        for name in ("documents", "labels")
    )
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        [
            row.score
            for row in sorted(queries.toxicity_scores(spark, data_dir).collect())
        ]
        for data_dir in (small_archive, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_scores_match_reference_and_are_robust_to_misspellings(
    fit, examples, make_docs, in_order
):
    model = ToxicityModel.from_bytes(fit(examples).to_bytes())
    clean_text = examples[-1][1]
    misspellings = ("BLOCKHEADDED", "gribb1eworm", "snotgoblins")
    toxic = [f"{word}, {clean_text} {word}!" for word in (*INSULTS, *misspellings)]
    non_toxic = [clean_text, None, "", " ?! ", "日本語 é \U0001f600", "x" * 5000]
    rows = in_order(
        score_toxicity(make_docs([(None, text) for text in toxic + non_toxic]), model)
    )

    assert [row["predicted"] for row in rows] == [1] * len(toxic) + [0] * len(non_toxic)
    expected = [reference_score(model, text) for text in toxic + non_toxic]
    assert [row["score"] for row in rows] == pytest.approx(expected)

    long_rows = [
        (1, f"{toxic[0]} " * 5000),
        (1, f"{clean_text} " * 5000 + "snotgoblin " * 9000),
    ]
    repeated_row, toxic_suffix_row = in_order(
        score_toxicity(make_docs(long_rows), model)
    )
    assert (
        repeated_row["score"] == pytest.approx(expected[0])
        and toxic_suffix_row["predicted"] == 1
    )
    assert in_order(score_toxicity(make_docs([]), model)) == []


def test_fit_ignores_invalid_conflicting_and_duplicate_labels(
    fit, examples, as_if_huge
):
    noisy_examples = [
        (None, "snotgoblin", 0),
        (900, "snotgoblin", None),
        (901, "snotgoblin", 2),
    ]
    noisy_examples += [(902, "snotgoblin", 0), (902, "snotgoblin", 1), *examples[:10]]
    assert fit(examples + noisy_examples).embeddings == pytest.approx(
        fit(examples).embeddings
    )


@pytest.mark.parametrize(
    ("examples", "predicted"),
    [([], 0), ([(1, "some words", 0), (2, None, 0)], 0), ([(1, "some words", 1)], 1)],
)
def test_scores_are_constant_when_a_class_is_missing(
    fit, make_docs, examples, predicted
):
    rows = score_toxicity(
        make_docs([(1, "some words"), (2, None)]), fit(examples)
    ).collect()
    assert len({row.score for row in rows}) == 1 and rows[0].predicted == predicted


def test_fit_respects_configured_size_limits(fit, examples, monkeypatch):
    train_inputs, train = [], toxicity.train
    monkeypatch.setattr(
        toxicity, "train", lambda *args: train_inputs.append(args[0]) or train(*args)
    )
    model = fit(
        [*examples, (999, None, 1)], TrainingConfig(100, n_subwords=60, max_entries=200)
    )
    assert model.embeddings.shape == (60, 8)
    assert (
        0 < len(train_inputs[0].labels) < 100
        and 140 < len(train_inputs[0].share) <= 200
    )
