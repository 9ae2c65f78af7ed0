"""Test job output, reruns and crash recovery using folders of synthetic files."""

from base64 import b64decode
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from pipmill import cli
from pipmill.folders import Folder
from pipmill.jobs import upserts
from pipmill.jobs.archive_load import load_backtests
from pipmill.jobs.packing import pack_reports
from pipmill.sinks.store import ResultStore
from pipmill.sources import reports
from pipmill.sources.set_files import get_swept_names
from pipmill.sources.tables import read_table
from tests.support import builders
from tests.support.builders import (
    backtest_html,
    backtest_path,
    make_experiment,
    sweep_html,
    sweep_path,
    write_files,
)
from tests.support.compare import assert_rows_equal, collect_rows

FEBRUARY = date(2021, 2, 3)
MARCH = date(2021, 3, 6)


@pytest.fixture
def inputs(tmp_path) -> Path:
    return tmp_path / "inputs"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def read_saved_csv(table: str, output: str) -> pd.DataFrame:
    folder = f"{output}-{table}"
    cli.main(["show", table, "--output", output, "--save", folder, "--format", "csv"])
    return pd.concat(map(pd.read_csv, sorted(Path(folder).glob("*.csv"))))


@pytest.mark.parametrize("packed", [False, True])
def test_rerun_with_empty_report_clears_run_results(spark, inputs, output, packed):
    archive = f"{inputs}.parquet" if packed else str(inputs)
    for mtime, body in ((1000, backtest_html([5])), (2000, "")):
        write_files(inputs, {backtest_path("A"): body}, mtime)
        if packed:
            pack_reports(spark, str(inputs), archive)
        store = load_backtests(spark, archive, output)
        assert store.read("y").count() == bool(body)
    assert_rows_equal(store.read("finished").select("status"), [("empty",)])


def test_load_reads_only_files_in_processed_batches(spark, inputs, output, monkeypatch):
    archive = write_files(
        inputs, {backtest_path(f"S{n}"): backtest_html([n]) for n in range(8)}
    )
    original_fetch = reports.fetch_loose
    fetched_paths = []

    def spy_fetch(listing_df, folder):
        fetched_paths.extend(collect_rows(listing_df.select("file_path")))
        return original_fetch(listing_df, folder)

    monkeypatch.setattr(reports, "fetch_loose", spy_fetch)
    store = load_backtests(spark, archive, output, n_portions=4, stop_after=1)
    assert 0 < len(fetched_paths) < 8
    assert_rows_equal(store.read("finished").select("file_path"), fetched_paths)


def test_load_resumes_after_crash_without_reprocessing(
    spark, inputs, output, monkeypatch
):
    files = {backtest_path(f"S{n}"): backtest_html([100 * n]) for n in range(1, 9)}
    files |= {backtest_path("Cut"): "<table>", backtest_path("Idle"): backtest_html([])}
    archive = write_files(inputs, files, modified=1000)

    store = load_backtests(spark, archive, output, n_portions=2, stop_after=1)
    partial_rows = collect_rows(store.read("y"))
    assert 0 < len(partial_rows) < 8

    def fail_publish(*_):
        raise OSError("stopped after writing, before publishing")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "publish_text", fail_publish)
        load_backtests(spark, archive, output, n_portions=1)
    assert_rows_equal(store.read("y"), partial_rows)

    load_backtests(spark, archive, output, n_portions=1)
    assert_rows_equal(store.read("y").select("pips_sum"), [(n,) for n in range(1, 9)])
    batches = store.live_batches()
    finished_df = spark.read.parquet(
        *[f"{output}/finished/batch={batch}" for batch in batches]
    )
    assert_rows_equal(finished_df.select("file_path"), [(path,) for path in files])
    assert load_backtests(spark, archive, output).live_batches() == batches

    write_files(inputs, {backtest_path("S8"): "<table>"}, modified=2000)
    assert load_backtests(spark, archive, output).read("y").count() == 7


def test_period_upsert_is_idempotent_and_reindexes_only_affected_sweep(
    spark, inputs, output
):
    store = upserts.open_store(spark, output)
    set_files = [("S.set", "a,F=1"), ("T.set", "a,F=1")]
    names_df = get_swept_names(builders.make_df(spark, "set_files", set_files))
    passes = [
        builders.make_sweep_pass(0, 1, "a=9", 10),
        builders.make_sweep_pass(1, 1, "a=5", 20),
        builders.make_sweep_pass(0, 1, "a=5", 30, strategy="T"),
    ]
    upserts.seed_passes(
        store, builders.make_df(spark, "sweep_passes", passes), names_df
    )
    archive = write_files(
        inputs, {sweep_path("S", FEBRUARY): sweep_html([("a=1", 1), ("a=5", 2)])}
    )
    for _ in range(2):
        upserts.merge_sweep_reports(store, archive, names_df)
    summary_df = store.read("summary").select(
        "strategy", "idx", "param_values", "profit_sum"
    )
    assert_rows_equal(
        summary_df, [("S", 0, [1], 1), ("S", 1, [5], 22), ("T", 0, [5], 30)]
    )
    assert store.read("passes").count() == 4
    assert len(store.live_batches()) == 2
    with pytest.raises(FileExistsError):
        upserts.seed_passes(
            store, builders.make_df(spark, "sweep_passes", passes), names_df
        )


def test_cli_runs_job_with_custom_dates_and_shows_results(
    spark, inputs, output, capsys
):
    files = {
        "backtests.ini": "[A]\ntestmodel = '0'\nTerms = ['H1']\nSymbols = ['USDJPY']\n",
        backtest_path("A", day=MARCH): backtest_html([12345]),
    }
    folder = write_files(inputs, files)
    path_args = [
        "--settings",
        f"{folder}/backtests.ini",
        "--archive",
        folder,
        "--output",
        output,
    ]
    cli.main(
        ["backtest", *path_args, "--date-from", "2021.01.04", "--date-to", "2021.03.06"]
    )
    cli.main(["show", "ym", "--output", output, "--where", "n_wins = 1"])
    assert "123.45" in capsys.readouterr().out


def test_cli_serializes_arrays_as_json_in_csv(spark, inputs, output):
    archive = builders.write_archive(
        inputs, tracker_ticks=builders.make_path_ticks(1, 1, [5.0])
    )
    cli.main(
        [
            "query",
            "cohort_domain",
            "--data",
            archive,
            "--save",
            output,
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(output, header=True).first().entry_years == "[2021]"


def test_cli_saves_query_results(spark, odd_archive, output):
    cli.main(["query", "swept_parameters", "--data", odd_archive, "--save", output])
    assert spark.read.parquet(output).where("strategy = 'Plain'").count() == 2


def test_cli_writes_rerun_list_to_keep_path(spark, inputs, output):
    bodies = {"Ready": backtest_html([1]), "Cut": "<table>", "Stray": "<table>"}
    archive = builders.write_archive(
        inputs,
        experiments=[
            make_experiment("backtest", name)
            for name in ("Loaded", "Ready", "Cut", "Absent")
        ],
        test_runs=[builders.make_run(1, "Loaded")],
        report_files=[
            builders.make_delivery(n, backtest_path(name), bodies[name])
            for n, name in enumerate(bodies)
        ],
    )
    cli.main(["query", "run_coverage", "--data", archive, "--keep", output])
    reruns_df = (
        ResultStore.open(spark, output).read("rerun_list").select("strategy", "status")
    )
    assert_rows_equal(reruns_df, [("Cut", "rejected"), ("Absent", "missing")])
