import os
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pipmill.llm import bpe, queries
from pipmill.llm.tables import saved, scratch_tables
from pipmill.plans.staging import run_concurrently, get_shared_dir


@pytest.fixture
def corpus(spark, tmp_path, prose) -> tuple[str, dict[int, str]]:
    """Write a synthetic corpus that exercises every stage; return its path and expected texts."""
    clean = {n: prose(60 + n) for n in range(60)}
    low_quality = {n: prose(n - 40).replace(" ", " ### ") for n in range(100, 140)}
    benchmark_text, prefix = prose(30), prose(90)
    # The token is a fake credential.
    injected = {
        200: f"{clean[7]} more",
        201: f"{prose(50)} {benchmark_text}",
        202: f"{prefix} token:madeup12",
    }
    rows = [*(clean | low_quality | injected).items(), (3, clean[3]), (None, clean[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"n_chars": F.length("text").cast("long")}
        | {
            name: F.lit("mine")
            for name in ("score", "kept", "leaks", "secrets", "others", "a.b")
        }
    )
    labels = [(n, int(n in clean)) for n in (*clean, *low_quality)]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, rows, schema in (
        ("labels", labels, "doc_id long, quality int"),
        ("benchmark", [(1, benchmark_text)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path), clean | {202: f"{prefix} <redacted>"}


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, corpus):
    data_dir, expected = corpus
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    existing_entries = set(os.listdir(shared_dir))
    encoded_df = corpus_pipeline.run(spark, data_dir)
    [output_dir] = set(os.listdir(shared_dir)) - existing_entries
    assert all(f"/{output_dir}/" in file for file in encoded_df.inputFiles())
    rows = bpe.decode(encoded_df, queries.read_multilingual_ranks(spark)).collect()
    assert sorted((row.doc_id, row.decoded.decode()) for row in rows) == sorted(
        expected.items()
    )
    assert all(row.n_chars == len(expected[row.doc_id]) for row in rows)
    assert {
        row[name] for row in rows for name in ("score", "kept", "leaks", "a.b")
    } == {"mine"}


@pytest.mark.parametrize("n_rows", [0, 3])
def test_stages_preserve_schema_of_empty_and_all_null_tables(spark, corpus, n_rows):
    data_dir, _ = corpus
    schema = queries.read_table(spark, data_dir, "documents").schema
    docs = spark.createDataFrame([[None] * len(schema)] * n_rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert (result.dtypes, result.collect()) == (docs.dtypes, docs.collect())
    assert [
        row.n_tokens
        for row in corpus_pipeline.tokenize(spark, docs, data_dir).collect()
    ] == [0] * n_rows


def test_stages_handle_empty_and_long_texts_and_column_name_collisions(
    spark, corpus, prose
):
    data_dir, _ = corpus
    long_text = f"{prose(150_000)} %{'25' * 11}41 &{'amp;' * 11}lt; {prose(150_000)}"
    # The token is a fake credential.
    rows = [
        (900, ""),
        (900, ""),
        (901, f"{long_text} token:madeup12"),
        (902, f"{long_text} again"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("n_tokens", "token_ids", "unread")}
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, data_dir))
    actual = bpe.decode(docs, queries.read_multilingual_ranks(spark)).collect()
    expected = [(900, ""), (900, ""), (901, f"{long_text} <redacted>")]
    assert sorted((row.doc_id, row.decoded.decode()) for row in actual) == expected
    assert all(
        row.n_tokens == len(row.token_ids) and row.unread == "mine" for row in actual
    )


def test_text_streaming_stages_use_one_python_worker_per_task(spark, small_archive):
    docs = queries.read_table(spark, small_archive, "documents")
    for name, stage in corpus_pipeline.STAGES[2:]:
        plan = (
            stage(spark, docs, small_archive)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert plan.count("EvalPython") == 1, name


def test_concurrent_writes_leave_spark_conf_unchanged(spark):
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    run_concurrently(spark, *[partial(saved, spark.range(10**n)) for n in range(6)])
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == before
    )


def test_scratch_tables_are_deleted_on_failure_and_saved_results_remain(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as scratch:
        scratch_df = scratch.save(spark.range(5))
        files = scratch_df.inputFiles()
        result = saved(scratch_df)
        raise ZeroDivisionError
    assert not any(os.path.exists(file.removeprefix("file:")) for file in files)
    assert result.count() == 5
