"""Parse the tester's HTML reports into typed order events and sweep passes.

A report is validated as a whole, so it stays in one row until it has a verdict and is exploded only
afterwards. No step from bytes to typed rows needs a shuffle or a Python worker.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.functions import markup
from pipmill.functions.text import (
    ascii_lower,
    full_match,
    null_if_empty,
    trim_whitespace,
)
from pipmill.functions.times import printed_date, printed_time
from pipmill.keys import RUN_KEYS, Keys, Strategies
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import with_columns_evaluated_once
from pipmill.session import scoped_settings
from pipmill.sources.files import (
    LENIENT_DECODING_SETTINGS,
    VERSION_COLUMNS,
    fetch_loose,
    fetch_packed,
    is_packed,
    list_packed,
    filter_by_strategies,
    make_strategy_folder_filter,
    build_version_index,
)
from pipmill.sources.listing import list_loose_files
from pipmill.sources.tables import read_with_schema

# BKT_<strategy>/RESULT-<symbol>-<date>-<timeframe>.html for a backtest, and
# OPT_<strategy>/RESULT-OPT-<symbol>-<date>-<timeframe>.html for one period of a sweep.
_REPORT_PATH_PATTERN = (
    r"\A(?:BKT_([^/]+)/RESULT|OPT_([^/]+)/RESULT-OPT)"
    r"-([^/]+)-([0-9]{4}\.[0-9]{2}\.[0-9]{2})-([A-Za-z0-9]+)\.html\z"
)

# Position and type of the numeric cells of a detail row.
_EVENT_CELLS = {
    "order_no": (3, "bigint"),
    "lots": (4, "double"),
    "price": (5, "double"),
    "stop_loss": (6, "double"),
    "take_profit": (7, "double"),
}
_EVENT_RESULT_CELLS = {"profit": (8, "double"), "balance": (9, "double")}
_PASS_CELLS = {
    "pass_no": (0, "bigint"),
    "profit": (1, "double"),
    "total_trades": (2, "bigint"),
    "profit_factor": (3, "double"),
    "expected_payoff": (4, "double"),
    "drawdown": (5, "double"),
    "drawdown_pct": (6, "double"),
}
_CELL_PATTERNS = {"bigint": r"-?[0-9]{1,18}", "double": r"-?[0-9]{1,18}(?:\.[0-9]+)?"}

_JAPANESE_CHARSETS = ("cp932", "ms932", "shift_jis", "sjis", "windows-31j")

CellLayout = dict[str, tuple[int, str]]


def read_reports(
    spark: SparkSession,
    location: str,
    strategies: Strategies = None,
    charset: str | None = None,
) -> DataFrame:
    """Read the latest version of every file in a report archive, with its job kind and run keys.

    ``charset`` applies to loose files; by default each file is decoded with its declared charset.
    """
    listed = list_reports(spark, location, strategies)
    return filter_by_strategies(fetch_reports(listed, location, charset), strategies)


def list_reports(
    spark: SparkSession, location: str, strategies: Strategies = None
) -> DataFrame:
    """List the files that ``read_reports`` returns, without reading their bodies."""
    if is_packed(location):
        files = list_packed(read_with_schema(spark, location, "report_files"))
    else:
        files = list_loose_files(
            spark, location, make_strategy_folder_filter(strategies, "BKT_", "OPT_")
        )
    return filter_by_strategies(with_run_keys(files), strategies)


def fetch_reports(
    listed: DataFrame, location: str, charset: str | None = None
) -> DataFrame:
    """Fetch the bodies for rows from ``list_reports``.

    Downstream filters on the path or its run keys are still pushed down to a packed table's scan.
    """
    versions = listed.select(*VERSION_COLUMNS)
    if is_packed(location):
        files = fetch_packed(
            versions, read_with_schema(listed.sparkSession, location, "report_files")
        )
    else:
        files = with_charset(fetch_loose(versions, location), charset)
    return with_run_keys(files)


def get_redelivered_reports(versions: DataFrame, job_kind: str) -> DataFrame:
    """Return every version of the packed reports delivered more than once, with run keys.

    The paths are selected from metadata, so no other report is parsed.
    """
    listed = filter_by_job_kind(
        with_run_keys(versions.select(*VERSION_COLUMNS)), job_kind
    )
    redelivered_paths = (
        build_version_index(listed).filter(F.col("n_versions") > 1).select("file_path")
    )
    selected = lookup_join(
        listed.select(*VERSION_COLUMNS), redelivered_paths, ["file_path"], "left_semi"
    )
    return filter_by_job_kind(with_run_keys(fetch_packed(selected, versions)), job_kind)


def with_charset(loose_files: DataFrame, charset: str | None = None) -> DataFrame:
    """Convert loose files to the packed archive schema, adding each file's declared charset.

    ``charset`` overrides the declared charset for all files. A charset named in a file's ``note``,
    if one was fetched, takes precedence over both.
    """
    override = F.lit(charset)
    if "note" in loose_files.columns:
        override = F.coalesce(
            null_if_empty(trim_whitespace(F.col("note").cast("string"))), override
        )
    meta_tag = r"""(?i)<meta[^>]*charset\s*=\s*["']?([\w-]+)"""
    declared = null_if_empty(
        F.regexp_extract(F.decode("body", "ISO-8859-1"), meta_tag, 1)
    )
    inferred = F.when(F.is_valid_utf8(F.col("body").cast("string")), "utf-8").otherwise(
        "cp932"
    )
    charset_name = ascii_lower(F.coalesce(override, declared, inferred))
    return loose_files.select(
        *VERSION_COLUMNS, charset_name.alias("charset_name"), "body"
    )


def with_run_keys(files: DataFrame) -> DataFrame:
    """Parse ``job_kind`` and the run keys from ``file_path``; non-report paths are ``other``."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract("file_path", _REPORT_PATH_PATTERN, group)

    is_report = F.col("period_end").isNotNull()
    job_kind = F.when(F.col("file_path").startswith("OPT_"), "sweep").otherwise(
        "backtest"
    )
    return files.withColumn("period_end", printed_date(extract_group(4))).select(
        *files.columns,
        F.when(is_report, job_kind).otherwise("other").alias("job_kind"),
        F.when(is_report, F.concat(extract_group(1), extract_group(2))).alias(
            "strategy"
        ),
        F.when(is_report, extract_group(3)).alias("symbol"),
        F.when(is_report, extract_group(5)).alias("timeframe"),
        "period_end",
    )


def filter_by_job_kind(files: DataFrame, *job_kinds: str) -> DataFrame:
    """Filter to the given job kinds."""
    return files.filter(F.col("job_kind").isin(*job_kinds))


def scan_rows(files: DataFrame) -> DataFrame:
    """Return one row per ``tr`` in each report's closed tables, with its cell texts and title."""
    tables = _with_tables(filter_by_job_kind(files, "backtest", "sweep")).select(
        "file_path", F.posexplode("tables").alias("table_no", "table")
    )
    rows = tables.select(
        "file_path",
        "table_no",
        F.posexplode(markup.extract_table_rows(F.col("table"))).alias("row_no", "row"),
    )
    return rows.withColumns(
        {
            "cells": markup.cell_texts(F.col("row")),
            "title": markup.first_cell_title(F.col("row")),
        }
    ).drop("row")


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse each file's body into a ``header`` table, ``detail`` rows, ``verdict`` and ``n_rows``.

    The verdict is the first match among ``not_report``, ``empty``, ``incomplete`` (fewer than two
    closed tables), ``no_passes``, ``bad_row`` and ``ok``. ``n_rows`` is 0 for rejected files.
    """
    decoded = _with_tables(
        files.withColumn("is_empty", F.zeroifnull(F.length("body")) == 0)
    )
    parsed = with_columns_evaluated_once(
        decoded,
        header=F.get("tables", 0),
        detail=_parse_detail_rows(),
        n_tables=F.size("tables"),
    )
    n_rows = (
        F.when(F.col("verdict") == "ok", F.size("detail")).otherwise(0).cast("bigint")
    )
    validated = with_columns_evaluated_once(
        parsed, verdict=_validation_verdict()
    ).withColumn("n_rows", n_rows)
    return validated.drop("tables", "n_tables", "is_empty")


def filter_valid_reports(parsed: DataFrame, job_kind: str) -> DataFrame:
    """Return the parsed reports of the given job kind that passed validation."""
    return filter_by_job_kind(parsed, job_kind).filter(F.col("verdict") == "ok")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the reason in ``verdict``."""
    invalid = parsed.filter(F.col("verdict") != "ok")
    return invalid.select("file_path", "file_id", "job_kind", *RUN_KEYS, "verdict")


def order_events(parsed: DataFrame, keys: Keys = RUN_KEYS) -> DataFrame:
    """Return the detail rows of valid backtest reports; ``event_no`` is the 1-based position."""
    cells = F.col("row.cells")
    results = _cast_numeric_cells(cells, _EVENT_RESULT_CELLS)
    return _explode_detail_rows(parsed, "backtest", keys).select(
        *keys,
        (F.col("index") + 1).cast("bigint").alias("event_no"),
        printed_time(F.get(cells, 1)).alias("event_time"),
        F.get(cells, 2).alias("event_type"),
        *[
            column.alias(name)
            for name, column in _cast_numeric_cells(cells, _EVENT_CELLS).items()
        ],
        *[
            F.when(_has_result(cells), column).alias(name)
            for name, column in results.items()
        ],
    )


def sweep_passes(parsed: DataFrame, keys: Keys = RUN_KEYS) -> DataFrame:
    """Return the detail rows of valid sweep reports; ``row_no`` is the 1-based position."""
    pass_no, *metrics = (
        column.alias(name)
        for name, column in _cast_numeric_cells(F.col("row.cells"), _PASS_CELLS).items()
    )
    return _explode_detail_rows(parsed, "sweep", keys).select(
        *keys,
        (F.col("index") + 1).alias("row_no"),
        pass_no,
        F.col("row.title").alias("params"),
        *metrics,
    )


def _with_tables(files: DataFrame) -> DataFrame:
    is_japanese = ascii_lower(F.col("charset_name")).isin(*_JAPANESE_CHARSETS)
    html = F.when(is_japanese, F.decode("body", "windows-31j")).otherwise(
        F.decode("body", "UTF-8")
    )
    tables = F.when(F.col("job_kind") != "other", markup.closed_tables(html))
    with scoped_settings(files.sparkSession, LENIENT_DECODING_SETTINGS):
        return with_columns_evaluated_once(files, tables=tables).drop(
            "body", "charset_name"
        )


# The two large expressions are cached because a stream would otherwise rebuild them every batch.
@cache
def _parse_detail_rows() -> Column:
    def parse_row(row: Column) -> Column:
        title = F.when(F.col("job_kind") == "sweep", markup.first_cell_title(row))
        return F.struct(markup.cell_texts(row).alias("cells"), title.alias("title"))

    rows = markup.extract_table_rows(F.get("tables", 1))
    return F.transform(F.filter(rows, lambda _, index: index > 0), parse_row)


@cache
def _validation_verdict() -> Column:
    is_sweep = F.col("job_kind") == "sweep"

    def is_valid_row(row: Column) -> Column:
        return (
            F.when(is_sweep, _is_pass(row)).otherwise(_is_event(row)).eqNullSafe(True)
        )

    return (
        F.when(F.col("job_kind") == "other", "not_report")
        .when(F.col("is_empty"), "empty")
        .when(F.col("n_tables") < 2, "incomplete")
        .when(is_sweep & (F.size("detail") == 0), "no_passes")
        .when(~F.forall("detail", is_valid_row), "bad_row")
        .otherwise("ok")
    )


def _explode_detail_rows(parsed: DataFrame, job_kind: str, keys: Keys) -> DataFrame:
    return filter_valid_reports(parsed, job_kind).select(
        *keys, F.posexplode("detail").alias("index", "row")
    )


def _cast_numeric_cells(cells: Column, layout: CellLayout) -> dict[str, Column]:
    return {
        name: F.get(cells, index).try_cast(dtype)
        for name, (index, dtype) in layout.items()
    }


def _matches_layout(cells: Column, layout: CellLayout) -> Column:
    """Validate all cells of a layout with a single regex match; null if any cell is missing."""
    parts = [
        part
        for index, _ in layout.values()
        for part in (F.get(cells, index), F.lit(";"))
    ]
    pattern = "".join(f"{_CELL_PATTERNS[dtype]};" for _, dtype in layout.values())
    return full_match(F.concat(*parts), pattern)


def _has_result(cells: Column) -> Column:
    return F.size(cells) > 9


def _is_event(row: Column) -> Column:
    cells = row["cells"]
    return (
        printed_time(F.get(cells, 1)).isNotNull()
        & _matches_layout(cells, _EVENT_CELLS)
        & (~_has_result(cells) | _matches_layout(cells, _EVENT_RESULT_CELLS))
    )


def _is_pass(row: Column) -> Column:
    return row["title"].isNotNull() & _matches_layout(row["cells"], _PASS_CELLS)
