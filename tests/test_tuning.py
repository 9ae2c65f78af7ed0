"""Tests for generating confirmation backtest parameter files from sample and synthetic sweeps."""

import re
from decimal import Decimal
from pathlib import Path

from pipmill import cli
from pipmill.jobs.tuning import read_tuned_files, run_tuning_job
from pipmill.sinks.store import ResultStore
from tests.support.builders import make_df, make_sweep_pass, write_files
from tests.support.compare import assert_rows_equal, select


def tune_reference(body: str, values: dict[str, float]) -> str:
    lines = []
    for line in re.split(r"\r?\n", re.sub(r"\r?\n\Z", "", body)):
        if line.rstrip().endswith(",F=1"):
            name = line.partition(",")[0]
            lines += [f"{name}={Decimal(repr(values[name] + 0)).normalize():f}"]
            lines += [line.rstrip()[:-1] + "0"]
        elif not line.startswith(tuple(f"{name}=" for name in values)):
            lines.append(line)
    return "".join(f"{line}\r\n" for line in lines)


def make_stable_passes(strategy: str, params: str) -> list[tuple]:
    return [
        make_sweep_pass(period, 1, params, 10 + period, strategy) for period in range(2)
    ]


def test_tuning_handles_formatting_encodings_and_partial_reruns(spark, tmp_path):
    source_body = "; 朝\n\n期間=1\r\n期間,F=1 \t\n期間,1=4\n期間2=7\nb,F=1\nc,F=1\nc=3\n期間,F=1\nd,F=0"
    expected_body = "; 朝||期間=0|期間,F=0|期間,1=4|期間2=7|b=0.00000025|b,F=0|c=-2000000000000000000000|"
    expected_body = (expected_body + "c,F=0|期間=0|期間,F=0|d,F=0|").replace(
        "|", "\r\n"
    )
    sources = {
        "朝 A": source_body.encode("cp932"),
        "Euro": "; €\na,F=1\n",
        "Flat": "a,F=1",
    }
    sources |= {"Fixed": "a=1", "Damaged": b"\x81"}
    source_dir = write_files(
        tmp_path / "sets", {f"{name}.set": body for name, body in sources.items()}
    )
    rows = make_stable_passes("朝 A", "期間=-0.0; b=2.5e-7; c=-2e21") + [
        make_sweep_pass(0, 1, "a=1", 5, "Flat")
    ]
    rows += [
        row
        for name in ("Euro", "Fixed", "Damaged", "Lost")
        for row in make_stable_passes(name, "a=15.0")
    ]
    passes_path = f"{tmp_path}/passes.parquet"
    output_dir = str(tmp_path / "tuned")
    make_df(spark, "sweep_passes", rows).write.parquet(passes_path)

    cli.main(
        [
            "tune",
            "--passes",
            passes_path,
            "--parameter-files",
            source_dir,
            "--output",
            output_dir,
        ]
    )
    store = ResultStore.open(spark, output_dir)
    tuned_df = read_tuned_files(store).select("strategy", "body")
    assert_rows_equal(
        tuned_df, [("朝 A", expected_body), ("Euro", "; €\r\na=15\r\na,F=0\r\n")]
    )

    run_tuning_job(
        spark.read.parquet(passes_path), source_dir, output_dir, ["朝 A"], "cp932"
    )
    assert_rows_equal(read_tuned_files(store).select("strategy", "body"), tuned_df)
    path = store.read("files").filter("charset_name = 'cp932'").first().path
    assert path.endswith("/symbol=USDJPY/timeframe=H1/朝 A.set")
    assert Path(output_dir, path).read_bytes() == expected_body.encode("cp932")
    assert Path(source_dir, "朝 A.set").read_bytes() == sources["朝 A"]

    run_tuning_job(
        spark.read.parquet(passes_path), source_dir, output_dir, ["Euro"], "cp932"
    )
    assert_rows_equal(store.read("files").select("strategy"), [("朝 A",)])
    assert_rows_equal(
        store.read("skipped").select("strategy", "reason"),
        [
            ("Euro", "unencodable"),
            ("Flat", "no_steady_set"),
            ("Fixed", "nothing_swept"),
            ("Damaged", "undecodable_parameter_file"),
            ("Lost", "no_parameter_file"),
        ],
    )
