"""Score toxicity with a linear softmax classifier over a text's average subword embedding.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017): a word
vector is the mean of its character n-gram vectors, a text vector is the mean of its word vectors,
and the embeddings and softmax are trained jointly. A misspelling unseen in training still shares
most of its n-grams with the intended word, so it gets a similar vector.

Spark selects the subword features and encodes a bounded sample of examples as sparse rows, on
which NumPy fits the model. Scoring a corpus takes one scan and no shuffle.
"""

import io
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.llm.arrays import lengths_to_offsets, concat_ranges
from pipmill.llm.batches import (
    Kernel,
    flatten_struct_lists,
    build_list_array,
    iter_chunk_slices,
    apply_chunked_kernel,
    build_struct_array,
    text_or_empty,
    with_expensive_columns,
)
from pipmill.llm.subwords import WordBags, hash_subwords, build_word_bags
from pipmill.llm.tables import scratch_tables

N_BUCKETS = 1 << 20

# The 95% quantile of the chi-squared distribution with one degree of freedom.
_G_TEST_CRITICAL_VALUE = 3.84
# Each subword has a small weight in its text's average, so embeddings are scaled up by this factor.
_EMBEDDING_SCALE = 50


class TrainingConfig(NamedTuple):
    """Size limits and hyperparameters for training.

    At most ``max_examples`` labelled documents are read, sampled by a hash of their id. The
    ``n_subwords`` most discriminative subwords get an embedding of size ``dimensions``. Complete
    examples are collected up to a total of ``max_entries`` subword entries, which bounds training
    memory regardless of text length.
    """

    max_examples: int = 20_000
    n_subwords: int = 1 << 14
    max_entries: int = 1 << 22
    dimensions: int = 8
    n_steps: int = 80
    step_size: float = 0.5
    penalty: float = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` of the selected subword ``buckets``, and a clean/toxic softmax layer.

    Any other subword has a zero vector, which still counts toward its text's average.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the model to a NumPy archive that ``from_bytes`` can read."""
        archive = io.BytesIO()
        np.savez(archive, **asdict(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "ToxicityModel":
        """Deserialize a model from the output of ``to_bytes``."""
        return cls(**np.load(io.BytesIO(archive)))


class SparseExamples(NamedTuple):
    """Training data in COO format: ``share[i]`` is the weight of ``subword[i]`` in ``example[i]``."""

    example: np.ndarray
    subword: np.ndarray
    share: np.ndarray
    labels: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` 0 or 1), using only the full texts as input.

    Classes are weighted equally, regardless of imbalance. Labels that are null or neither 0 nor 1
    are ignored, as are null ids and ids with conflicting labels. Duplicate rows count once, and a
    null text is treated as empty. If either class is missing, all texts get the same score, which
    reaches 0.5 only if there were toxic examples.
    """
    with scratch_tables(docs.sparkSession) as scratch:
        texts = scratch.save(
            _sample_labelled_texts(docs, labels, training.max_examples)
        )
        buckets, salience = _select_subwords(
            scratch.save(_count_document_frequencies(texts)), training.n_subwords
        )
        features = scratch.save(
            texts.select(
                "key", "label", _encode_sparse_features(buckets).alias("entries")
            )
        )
        examples = _collect_examples(features, training)
    return ToxicityModel(buckets, *train(examples, salience, training))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 if ``score >= threshold``.

    Texts that are null, empty or contain no words are scored by the bias alone. Rows are
    independent, and repeating a text does not change its score.
    """
    # Averaging and the output layer are both linear, so one scalar per bucket is enough.
    log_odds = _logit_difference(model.embeddings @ model.output)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.buckets, log_odds)
    )
    bias = _logit_difference(model.bias)

    def make_kernel() -> Kernel:
        bucket_logits = np.bincount(*broadcast_weights.value, N_BUCKETS)

        def kernel(texts: pa.Array) -> pa.Array:
            bags = build_word_bags(texts)
            word_logits = np.zeros(len(bags.words))
            for chunk in iter_chunk_slices(bags.words, 1 << 22):
                buckets, sizes = hash_subwords(bags.words[chunk], N_BUCKETS)
                word_logits[chunk] = (
                    np.add.reduceat(
                        bucket_logits[buckets], lengths_to_offsets(sizes)[:-1]
                    )
                    / sizes
                )
            text_logits = np.bincount(
                bags.text, word_logits[bags.word] * bags.share, len(texts)
            )
            return pa.array(_binary_softmax(text_logits + bias))

        return kernel

    scored = with_expensive_columns(
        docs, score=apply_chunked_kernel(make_kernel, "double", text_or_empty())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train(
    examples: SparseExamples, salience: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, softmax weights and biases by minimizing class-balanced cross-entropy.

    Embeddings with higher ``salience`` learn faster and are regularized less. Updates use momentum
    and are normalized per matrix rather than per element, so that a rare subword cannot overfit
    the few examples that contain it.
    """
    example_idx, subword_idx, weights, labels = examples
    n_clean, n_toxic = class_counts = np.bincount(labels, minlength=2)
    vectors = np.zeros((len(salience), training.dimensions))
    bias = np.zeros(2)
    output = np.random.default_rng(0).normal(0, 0.5, (training.dimensions, 2))
    if not class_counts.all():
        return vectors, output, np.log([n_clean + 1, n_toxic + 0.5])

    scale = _EMBEDDING_SCALE * salience[:, None]
    sample_weights = 0.5 / class_counts[labels]
    parameters = (vectors, output, bias)
    momenta = [np.zeros_like(param) for param in parameters]
    second_moments = np.zeros(3)
    for step in range(1, training.n_steps + 1):
        embeddings = scale * vectors
        subword_logits = _logit_difference(embeddings @ output)
        text_logits = np.bincount(
            example_idx, subword_logits[subword_idx] * weights, len(labels)
        )
        errors = (
            _binary_softmax(text_logits + _logit_difference(bias)) - labels
        ) * sample_weights
        logit_grads = np.outer(
            np.bincount(subword_idx, errors[example_idx] * weights, len(salience)),
            [-1, 1],
        )
        gradients = (
            scale * (logit_grads @ output.T) + training.penalty * vectors,
            embeddings.T @ logit_grads + training.penalty * output,
            errors.sum() * np.array([-1, 1]),
        )
        learning_rate = (
            training.step_size * (1 - step / (training.n_steps + 1)) / (1 - 0.9**step)
        )
        second_moments += 0.05 * (
            np.array([np.sum(gradient**2) for gradient in gradients]) - second_moments
        )
        norms = np.sqrt(second_moments / (1 - 0.95**step)) + 1e-12
        for param, momentum, gradient, norm in zip(
            parameters, momenta, gradients, norms
        ):
            momentum += 0.1 * (gradient - momentum)
            param -= learning_rate * momentum / norm
    return scale * vectors, output, bias


def _logit_difference(logits: np.ndarray) -> np.ndarray:
    """Return the toxic logit minus the clean logit, which determines a two-class softmax."""
    return logits[..., 1] - logits[..., 0]


def _binary_softmax(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for the sampled ids, with a ``key`` for pseudorandom ordering."""
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sort_key = F.xxhash64("doc_id", "text").alias("key")
    return texts.distinct().select(sort_key, F.col("label").cast("int"), "text")


def _extract_subword_features(
    bags: WordBags,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and averaging weight for each subword of each word in ``bags``."""
    buckets, sizes = hash_subwords(bags.words, N_BUCKETS)
    counts = sizes[bags.word]
    indices = concat_ranges(lengths_to_offsets(sizes)[bags.word], counts)
    return (
        np.repeat(bags.text, counts),
        buckets[indices],
        np.repeat(bags.share / counts, counts),
    )


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts that contain each ``bucket``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, N_BUCKETS), np.int32)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                text_idx, buckets, _ = _extract_subword_features(
                    build_word_bags(batch["text"][chunk])
                )
                labels = batch["label"][chunk].to_numpy()
                buckets_per_text = np.split(
                    buckets, np.searchsorted(text_idx, np.arange(1, len(labels)))
                )
                for label, text_buckets in zip(labels, buckets_per_text, strict=True):
                    # NumPy increments a duplicate index only once, so a bucket counts once per text.
                    counts[label, text_buckets] += 1
        nonzero = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "clean": counts[0, nonzero],
                "toxic": counts[1, nonzero],
            }
        )

    partial_counts = texts.select("text", "label").mapInArrow(
        count_partition, "bucket long, clean int, toxic int"
    )
    return partial_counts.groupBy("bucket").agg(
        *[F.sum(name).alias(name) for name in ("clean", "toxic")]
    )


def _select_subwords(
    doc_freqs: DataFrame, n_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by G-test association with a class, in bucket order, and their salience.

    Salience is the effect size (an absolute smoothed log odds ratio) times the test's z-score.
    """
    totals = doc_freqs.agg(F.sum("clean"), F.sum("toxic")).first()
    priors = [(1 + (total or 0)) / (2 + sum(filter(None, totals))) for total in totals]
    clean, toxic = F.col("clean"), F.col("toxic")

    def g_test_term(count: Column, prior: float) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (clean + toxic) / prior)
        ).otherwise(0)

    odds_ratio = (toxic / priors[1] + 2) / (clean / priors[0] + 2)
    selected = (
        doc_freqs.withColumn(
            "g", g_test_term(clean, priors[0]) + g_test_term(toxic, priors[1])
        )
        .filter((F.col("g") > _G_TEST_CRITICAL_VALUE) & (clean + toxic > 1))
        .orderBy(F.desc("g"), "bucket")
        .limit(n_subwords)
        .select("bucket", (F.abs(F.log(odds_ratio)) * F.sqrt("g")).alias("salience"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["salience"].to_numpy()


def _encode_sparse_features(buckets: np.ndarray) -> Column:
    """Encode each text as pairs of ``subword`` (index into ``buckets``) and ``share`` (averaging weight)."""

    def make_kernel() -> Kernel:
        bucket_to_idx = np.full(N_BUCKETS, -1, np.int32)
        bucket_to_idx[buckets] = np.arange(len(buckets))

        def kernel(texts: pa.Array) -> pa.Array:
            text_idx, bucket, weights = _extract_subword_features(
                build_word_bags(texts)
            )
            in_vocab = np.flatnonzero(bucket_to_idx[bucket] >= 0)
            pairs = text_idx[in_vocab] << 32 | bucket_to_idx[bucket[in_vocab]]
            entries, inverse = np.unique(pairs, return_inverse=True)
            entry_weights = np.bincount(inverse, weights[in_vocab]).astype(np.float32)
            fields = build_struct_array(
                subword=entries.astype(np.int32), share=entry_weights
            )
            return build_list_array(
                fields, np.bincount(entries >> 32, minlength=len(texts))
            )

        return kernel

    return apply_chunked_kernel(
        make_kernel, "array<struct<subword: int, share: float>>", F.col("text")
    )


def _collect_examples(features: DataFrame, training: TrainingConfig) -> SparseExamples:
    """Collect sparse rows to the driver in ``key`` order, up to the limits in ``training``."""
    candidates = (
        features.select("key", F.size("entries"))
        .orderBy("key")
        .limit(training.max_examples)
    )
    keys, sizes = (column.to_numpy() for column in candidates.toArrow().columns)
    selected_keys = keys[sizes.cumsum() <= training.max_entries].tolist()
    is_selected = F.col("key") <= selected_keys[-1] if selected_keys else F.lit(False)
    sample = features.filter(is_selected).toArrow().sort_by("key")
    return SparseExamples(
        *flatten_struct_lists(sample["entries"].combine_chunks()),
        sample["label"].to_numpy(),
    )
