"""Test declared parameter ranges and grid coverage using synthetic parameter files and passes."""

from pipmill.queries.parameters import sweep_grid_coverage
from pipmill.sources import set_files
from pipmill.sources.tables import read_table
from tests.support.builders import (
    make_experiment,
    make_df,
    make_sweep_pass,
    write_archive,
    write_files,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal


def make_range_block(name: str, start: object, step: object, stop: object) -> str:
    return f"{name},F=1\r\n{name},1={start}\r\n{name},2={step}\r\n{name},3={stop}\r\n"


def test_ranges_match_reference_sql(spark, data_dir):
    ranges_df = set_files.parameter_ranges(read_table(spark, data_dir, "set_files"))
    assert_matches_sql(ranges_df, data_dir, "parameter_ranges")


def test_utf8_and_cp932_files_produce_same_ranges(spark, tmp_path):
    cases = {
        ("期間", 0, "0.1　", 0.3): (0.0, 0.1, 0.3, 4),
        ("down", 9, -2, 4): (9.0, -2.0, 4.0, 3),
        ("own", 5, 1, 4): (5.0, 1.0, 4.0, None),
        ("still", 1, 0, 1): (1.0, 0.0, 1.0, None),
        ("vast", 0, "1e-30", 1): (0.0, 1e-30, 1.0, None),
        ("word", "one", 1, ""): (None, 1.0, None, None),
    }
    text = "word,1=1\n" + "".join(make_range_block(*case) for case in cases) * 2
    files = {f"{charset}.set": text.encode(charset) for charset in ("utf-8", "cp932")}
    folder = write_files(tmp_path, files)
    ranges_df = set_files.parameter_ranges(set_files.read_set_files(spark, folder))
    expected = [
        (position, case[0], *cases[case]) for position, case in enumerate(cases)
    ]
    assert_rows_equal(ranges_df.drop("strategy"), expected * 2)


def test_explicit_charset_resolves_ambiguous_encoding(spark, tmp_path):
    folder = write_files(tmp_path, {"S.set": "ﾃｽ".encode("cp932")})
    assert set_files.read_set_files(spark, folder).first().body == "ý"
    assert set_files.read_set_files(spark, folder, "cp932").first().body == "ﾃｽ"


def test_coverage_counts_distinct_sets_and_selects_best_on_grid(ask):
    grid = (
        make_range_block("a", 10, -2, 4)
        + make_range_block("b", 0, 0.1, 0.2)
        + make_range_block("fixed", 1, 1, 1)
    )
    results = [
        ("a=4; b=0.1", 7),
        ("a=4.00; b=0.10000009", 1),
        ("a=8; b=0", 7),
        ("a=8; b=0.1000002", 99),
        ("a=12; b=0", 99),
        ("a=six; b=0", 99),
    ]
    passes = [
        make_sweep_pass(0, n, f"{text}; fixed=1", profit)
        for n, (text, profit) in enumerate(results)
    ]
    passes += [
        make_sweep_pass(1, 1, "a=5", 3),
        make_sweep_pass(0, 1, "a=4", 3, "open-ended"),
    ]
    files = [("S.set", grid), ("open-ended.set", "a,F=1\na,1=4")]
    coverage_df = ask(sweep_grid_coverage, sweep_passes=passes * 2, set_files=files)
    assert_rows_equal(
        coverage_df.drop("symbol", "timeframe", "period_end"),
        [
            ("S", 6, 3, 2, 2 / 12, ["a"]),
            ("S", 1, 1, 0, 0.0, None),
            ("open-ended", 1, None, None, None, None),
        ],
    )
