"""Builders for small test inputs. All strategies, prices and reports are synthetic."""

import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pipmill.sources.tables import SCHEMAS, table_path

START = datetime(2021, 1, 4, 9)
END = date(2022, 3, 1)


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_archive(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every archive table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def read_latest_files(data_dir: str, name: str) -> list[dict]:
    versions = sorted(
        load(data_dir, name), key=lambda row: (row["modified_at"], row["file_id"])
    )
    return list({row["file_path"]: row for row in versions}.values())


def write_files(
    folder: Path, files: dict[str, str | bytes], modified: int | None = None
) -> str:
    for name, body in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode() if isinstance(body, str) else body)
        if modified is not None:
            os.utime(path, (modified, modified))
    return str(folder)


def make_event(
    event_no: int,
    order_no: int,
    kind: str,
    profit: float | None = None,
    balance: float | None = None,
    *,
    run_id: int = 1,
    time: datetime | None = None,
    lots: float = 0.1,
) -> tuple:
    time = time or START + timedelta(hours=event_no)
    return (
        run_id,
        event_no,
        time,
        kind,
        order_no,
        lots,
        100.0,
        99.0,
        102.0,
        profit,
        balance,
    )


def make_close_events(profits: Iterable[float], run_id: int = 1) -> list[tuple]:
    """Build one close event per profit, in input order."""
    return [
        make_event(n, n, "close", float(p), run_id=run_id)
        for n, p in enumerate(profits, start=1)
    ]


def make_path_ticks(
    run_id: int,
    order_no: int,
    profits: Iterable[float | None],
    entry_ts: int = 1609750800,
) -> list[tuple]:
    """Build hourly ticks with shifts numbered from 1, starting at ``entry_ts`` (epoch seconds)."""
    return [
        (run_id, order_no, n + 1, entry_ts + 3600 * n, pl)
        for n, pl in enumerate(profits)
    ]


def make_sweep_pass(
    period: int, pass_no: int, params: str, profit: float, strategy: str = "S"
) -> tuple:
    day = date(2021, 2, 3) + timedelta(days=31 * period)
    return (
        strategy,
        "USDJPY",
        "H1",
        day,
        pass_no,
        params,
        float(profit),
        4,
        1.5,
        2.0,
        30.0,
        0.3,
    )


def make_run(
    run_id: int, strategy: str = "S", symbol: str = "USDJPY", timeframe: str = "H1"
) -> tuple:
    return (run_id, "backtest", strategy, symbol, timeframe, END, None)


def make_experiment(
    kind: str, strategy: str, symbols: Sequence[str] = ("USDJPY",), **overrides
) -> tuple:
    defaults = {
        "experiment_id": 1,
        "job_kind": kind,
        "strategy": strategy,
        "test_model": "0",
        "timeframes": ["H1"],
        "symbols": list(symbols),
        "date_from": START.date(),
        "date_to": END,
        "period_months": 1 if kind == "sweep" else None,
    }
    return tuple({**defaults, **overrides}.values())


def table_html(rows: Iterable[Sequence[object] | str]) -> str:
    """Render an HTML table. Each row is a sequence of cell values or a raw HTML string."""
    cells = (
        row if isinstance(row, str) else "".join(f"<td>{c}</td>" for c in row)
        for row in rows
    )
    return "<table>\n" + "".join(f"<tr>{row}</tr>\n" for row in cells) + "</table>"


def report_html(
    detail_rows: Iterable[Sequence[object] | str], header_rows: Iterable[Sequence] = ()
) -> str:
    return f"<html><body>{table_html(header_rows)}<br>{table_html([['#'], *detail_rows])}</body></html>"


def backtest_html(profits: Iterable[float]) -> str:
    """Render a backtest report with one opened and closed order per profit."""
    rows = []
    for order_no, profit in enumerate(profits, start=1):
        order_cells = [order_no, "0.10", "115.00", "114.50", "116.00"]
        rows.append([0, "2021.05.10 09:00", "buy", *order_cells, ""])
        rows.append(
            [0, "2021.05.10 15:00", "close", *order_cells, f"{profit:.2f}", "100000.00"]
        )
    return report_html(rows)


def sweep_html(passes: Iterable[tuple[str, float]]) -> str:
    """Render a parameter sweep report with one pass per (params, profit) pair."""
    metric_cells = "<td>4</td><td>1.50</td><td>2.00</td><td>30.00</td><td>0.30</td>"
    return report_html(
        f'<td title="{params}">{pass_no}</td><td>{profit:.2f}</td>{metric_cells}'
        for pass_no, (params, profit) in enumerate(passes, start=1)
    )


def backtest_path(strategy: str, symbol: str = "USDJPY", day: date = END) -> str:
    return f"BKT_{strategy}/RESULT-{symbol}-{day:%Y.%m.%d}-H1.html"


def sweep_path(strategy: str, day: date, symbol: str = "USDJPY") -> str:
    return f"OPT_{strategy}/RESULT-OPT-{symbol}-{day:%Y.%m.%d}-H1.html"


def log_path(strategy: str, name: str = "ticks", symbol: str = "USDJPY") -> str:
    return (
        f"strategy={strategy}/symbol={symbol}/timeframe=H1/period_end={END}/{name}.csv"
    )


def make_delivery(
    file_id: int,
    path: str,
    body: str | bytes | None,
    hour: int = 0,
    charset: str = "utf-8",
) -> tuple:
    content = body.encode(charset) if isinstance(body, str) else body
    return (file_id, path, START + timedelta(hours=hour), charset, content)
