"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, regardless of name, including their nulls. Stages never truncate text, and return an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.llm.bpe import encode
from pipmill.llm.decontamination import find_leaks
from pipmill.llm.near_dedup import find_near_duplicates
from pipmill.llm.quality import score_quality
from pipmill.llm.queries import read_multilingual_ranks, train_quality_model, read_table
from pipmill.llm.secret_scan import scrub_secrets
from pipmill.llm.tables import saved, scratch_tables
from pipmill.plans.staging import scratch_scope
from pipmill.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; keep all rows if there are no training labels.

    Null text is scored as an empty string, using the same rules as any other text. The threshold
    is inclusive, and duplicate rows are either all kept or all dropped.
    """
    scored = score_quality(
        _pack_passthrough_columns(docs), train_quality_model(spark, docs, sf_dir)
    )
    return scored.filter(F.col("predicted") == 1).select(
        *_unpack_passthrough_columns(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    Each cluster keeps the row with the smallest ``doc_id`` (nulls last, ties broken arbitrarily).
    Rows with no words, including null and empty text, are not clustered and are always kept.
    """
    clustered = find_near_duplicates(
        _pack_passthrough_columns(docs), threshold=0.8, shingle_words=5
    )
    return clustered.filter("kept").select(*_unpack_passthrough_columns(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept.

    The match threshold is inclusive, and duplicate rows are either all kept or all dropped.
    """
    scanned = find_leaks(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return scanned.filter(F.size("leaks") == 0).select(
        *_unpack_passthrough_columns(docs)
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` for the affected rows. No rows are dropped.

    Only detected secrets are replaced. All other text, including null or empty text and unreadable
    payloads, is left unchanged.
    """
    redacted = scrub_secrets(_pack_passthrough_columns(docs))
    if "n_chars" in docs.columns:
        length = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        redacted = redacted.withColumn(
            "others", F.col("others").withField("n_chars", length)
        )
    return redacted.select(*_unpack_passthrough_columns(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``.

    Existing columns with those names are overwritten. Null or empty text produces no tokens, and
    no rows are dropped.
    """
    encoded = encode(docs, read_multilingual_ranks(spark)).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", remove_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Only the final table, which backs the returned DataFrame, remains in the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, final_stage) = STAGES
    with scratch_tables(spark) as scratch:
        for _, stage in filters:
            with scratch_scope(spark):
                docs = scratch.save(stage(spark, docs, sf_dir))
        return saved(final_stage(spark, docs, sf_dir))


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into a struct so that operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )


def _unpack_passthrough_columns(docs: DataFrame) -> list[Column]:
    packed = F.col("others")
    return [
        F.col(name) if name == "text" else packed[name].alias(name)
        for name in docs.columns
    ]


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--save", required=True, help="new Parquet folder for the token ids"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.save)
