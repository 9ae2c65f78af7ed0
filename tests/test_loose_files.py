"""Test that reading raw tester files from a directory matches reading the packed table."""

from datetime import date

import pytest

from pipmill.jobs.packing import pack_reports
from pipmill.sources import reports, set_files
from pipmill.sources.settings import read_experiments
from pipmill.sources.tables import table_path
from tests.support import builders
from tests.support.builders import backtest_html, backtest_path, write_files
from tests.support.compare import assert_rows_equal


@pytest.fixture
def unpack(tmp_path):
    def unpack_table(data_dir: str, table: str) -> tuple[str, str]:
        files = {
            f["file_path"]: f["body"] or b""
            for f in builders.read_latest_files(data_dir, table)
        }
        return write_files(tmp_path / "loose 書庫+1", files), table_path(
            data_dir, table
        )

    return unpack_table


def test_loose_reports_match_packed_table(spark, data_dir, unpack):
    loose_df, packed_df = (
        reports.read_reports(spark, path) for path in unpack(data_dir, "report_files")
    )
    assert_rows_equal(reports.scan_rows(loose_df), reports.scan_rows(packed_df))


def test_loose_parameter_files_match_packed_table(spark, odd_archive, tmp_path):
    bodies = {
        f["file_name"]: f["body"] or "" for f in builders.load(odd_archive, "set_files")
    }
    paths = write_files(tmp_path, bodies), table_path(odd_archive, "set_files")
    loose_df, packed_df = (set_files.read_set_files(spark, path) for path in paths)
    assert_rows_equal(
        set_files.swept_parameters(loose_df), set_files.swept_parameters(packed_df)
    )


def test_reads_parameter_files_with_mixed_charsets_and_hidden_names(spark, tmp_path):
    charsets = {"_a": "cp932", ".b": "utf-8", "c": "utf-8-sig"}
    files = {
        f"{name}.set": "期間,F=1\r\n".encode(charset)
        for name, charset in charsets.items()
    }
    folder = write_files(tmp_path, files)
    actual_df = set_files.swept_parameters(set_files.read_set_files(spark, folder))
    assert_rows_equal(actual_df, [(name, 0, "期間") for name in charsets])


@pytest.mark.parametrize("charset", ["cp932", "utf-8"])
def test_undecodable_bytes_become_replacement_characters(spark, tmp_path, charset):
    # Synthetic report with one deliberately corrupted byte.
    html = f'<meta charset="{charset}"><table><tr><td>試作① ? x</td></tr></table>'
    write_files(
        tmp_path, {backtest_path("S"): html.encode(charset).replace(b"?", b"\x81")}
    )
    rows_df = reports.scan_rows(reports.read_reports(spark, str(tmp_path)))
    assert rows_df.first().cells == ["試作① \ufffd x"]
    assert spark.conf.get("spark.sql.legacy.codingErrorAction") == "false"


def test_packing_adds_each_version_once(spark, tmp_path):
    folder = tmp_path / "loose"
    table = str(tmp_path / "reports.parquet")
    for mtime, profit in ((1000, 1), (1000, 1), (2000, 2)):
        write_files(folder, {backtest_path("S"): backtest_html([profit])}, mtime)
        pack_reports(spark, str(folder), table)
    events_df = reports.order_events(
        reports.parse_reports(reports.read_reports(spark, table))
    )
    assert spark.read.parquet(table).count() == 2
    assert_rows_equal(events_df.select("profit").dropna(), [(2,)])


def test_parses_ini_settings_without_executing_code(spark, tmp_path):
    text = """
[朝凪]
testmodel = '1' # control points
Terms = ['M15', 'H1']
Symbols = ('USDJPY',)
Time_STR = "2021.01.04"
Time_END = "2022.03.01"
TestPeriod_month = 2

[Broken]
testmodel = 0
Terms = open('x')
Symbols = 'USDJPY'
Time_STR = "2021.02.30"
Time_END = "2022.3.1"
"""
    write_files(tmp_path, {"sweeps.ini": text})
    end = date(2022, 3, 1)
    expected = [
        (0, "sweep", "朝凪", "1", ["M15", "H1"], ["USDJPY"], date(2021, 1, 4), end, 2),
        (1, "sweep", "Broken", "0", None, None, None, end, None),
    ]
    assert_rows_equal(
        read_experiments(spark, str(tmp_path / "sweeps.ini"), "sweep"), expected
    )
