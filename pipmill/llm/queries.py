"""Queries that run each operator on a full table, as functions of ``(spark, data_dir)``.

The results are reports with counts and digests. Call the operators directly to get the texts, spans
and token ids.
"""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.llm import bpe, importance, quality, toxicity
from pipmill.llm.batches import apply_chunked_kernel
from pipmill.llm.chat import rotate_perspectives
from pipmill.llm.collocations import mine_collocations
from pipmill.llm.decontamination import find_leaks
from pipmill.llm.embedding_dedup import find_similar_vectors
from pipmill.llm.licenses import scan_licenses
from pipmill.llm.near_dedup import find_near_duplicates
from pipmill.llm.secret_scan import find_secrets
from pipmill.llm.substring_dedup import remove_repeated_words
from pipmill.llm.suffix_dedup import remove_repeated_bytes

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_multilingual_ranks(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.Ranks:
    """Read the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    uri = (
        tokenizer_dir
        if "://" in tokenizer_dir
        else f"file://{Path(tokenizer_dir).resolve()}"
    )
    return bpe.read_ranks(spark, f"{uri}/{VOCABULARY_FILE}")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels must be held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit a quality model to ``docs`` using the labels in ``data_dir`` that are not held out."""
    labels = read_table(spark, data_dir, "labels")
    return quality.fit_quality_model(docs, labels.filter(~is_held_out()))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = read_multilingual_ranks(spark)
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        apply_chunked_kernel(
            lambda: _hash_token_ids, "string", F.col("token_ids")
        ).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with the spans to train on."""
    perspectives = rotate_perspectives(read_table(spark, data_dir, "conversations"))
    n_turns = F.size("messages").cast("long").alias("n_turns")
    mask = _format_structs(F.col("mask"), "start", "end").alias("mask")
    return perspectives.select("conv_id", "perspective", n_turns, "text", mask)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document contains or declares, and the most restrictive category."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("licenses", F.array_join("licenses", ","))


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and component within its label (cosine threshold 0.93)."""
    grouped = find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept", "audited_recall")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with matched items and the highest similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        _format_structs(F.col("leaks"), "item_id", "first_word", "n_words").alias(
            "matches"
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets; spans include encoded ones."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["decodings"]) == 0
    )

    def count_secrets(kind: str) -> Column:
        return F.size(
            F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind)
        ).cast("long")

    return scanned.select(
        "doc_id",
        *[
            count_secrets(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        F.sha2(_format_structs(plaintext_secrets, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(F.col("secrets"), "kind", "start", "end").alias("spans"),
        (F.size("secrets") - F.size(plaintext_secrets)).cast("long").alias("n_hidden"),
        F.size("unread").cast("long").alias("n_unread"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def word_ngram_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document and report counts and a digest."""
    deduplicated = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    kept_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_digest)


def exact_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and report counts and a digest."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85."""
    grouped = find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return grouped.select("doc_id", "n_shingles", "component_id", is_representative)


def benchmark_importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark importance weight, and its rank if it is in the 25% sample."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    weighted = importance.compute_importance_weights(
        docs.select("doc_id", "text"), importance.fit_log_ratios(docs, benchmark)
    )
    sampled = importance.sample_gumbel_top_k(
        weighted.drop("text"), percent=25, min_words=20, seed=7
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases that occur at least 30 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string, with colons between fields."""
    entries = F.transform(
        structs, lambda entry: F.concat_ws(":", *[entry[f] for f in fields])
    )
    return F.array_join(entries, ",")


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    packed = (row.values.to_numpy().astype("<u4") for row in lists)
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string())
