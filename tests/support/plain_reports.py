"""Reference report parser built on Python's ``html.parser``, used to verify Spark's output."""

import re
from dataclasses import dataclass
from datetime import datetime
from functools import cache
from html.parser import HTMLParser

from tests.support.builders import read_latest_files

INTEGER_PATTERN = re.compile(r"-?[0-9]{1,18}")
DECIMAL_PATTERN = re.compile(r"-?[0-9]{1,18}(\.[0-9]+)?")


@dataclass
class Row:
    cells: list[str]
    title: str | None = None


class TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables: list[list[Row]] = []
        self.rows: list[Row] = []
        self.in_cell = False

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.rows = []
        elif tag == "tr":
            self.rows.append(Row([]))
        elif tag == "td":
            row = self.rows[-1]
            row.title = row.title if row.cells else dict(attrs).get("title")
            row.cells.append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        if tag == "td":
            self.in_cell = False
            self.rows[-1].cells[-1] = self.rows[-1].cells[-1].strip()
        elif tag == "table":
            self.tables.append(self.rows)

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1].cells[-1] += data


class Report:
    """A file's latest version, parsed into run key, tables, status and typed detail ``rows``."""

    def __init__(self, file: dict):
        self.path = file["file_path"]
        self.file_id = file["file_id"]
        self.kind, self.run = _parse_report_path(self.path)
        parser = TableParser()
        if self.run:
            parser.feed((file["body"] or b"").decode(file["charset_name"], "replace"))
        self.tables = parser.tables
        self.rows: list[tuple] = []
        self.verdict = self._judge(file["body"])

    def _judge(self, body: bytes | None) -> str:
        if not self.run:
            return "not_report"
        if not body:
            return "empty"
        if len(self.tables) < 2:
            return "incomplete"
        detail_rows = self.tables[1][1:]
        if self.kind == "sweep" and not detail_rows:
            return "no_passes"
        parse_row = _parse_pass if self.kind == "sweep" else _parse_event
        try:
            self.rows = [
                (row_no, *parse_row(row))
                for row_no, row in enumerate(detail_rows, start=1)
            ]
        except (IndexError, ValueError):
            return "bad_row"
        return "ok"

    def text(self, row: int, cell: int) -> str | None:
        try:
            return self.tables[0][row].cells[cell] or None
        except IndexError:
            return None

    def number(self, row: int, cell: int) -> float:
        return _parse_number_lenient(self.text(row, cell) or "")

    def pair(self, row: int, cell: int) -> tuple[float, float]:
        prefix, _, rest = (self.text(row, cell) or "").partition("(")
        return _parse_number_lenient(prefix), _parse_number_lenient(
            rest.partition(")")[0].replace("%", "")
        )

    def backtest_header(self) -> dict:
        _, open_paren, rest = (self.text(1, 1) or "").partition("(")
        timeframe, close_paren, rest = rest.partition(")")
        start, dash, rest = rest.partition("-")
        text_fields = {
            "symbol_text": self.text(0, 1),
            "period_text": self.text(1, 1),
            "report_timeframe": (
                timeframe.strip() if open_paren and close_paren else None
            ),
            "time_start": start.strip() if dash else None,
            "time_end": rest[1:17].strip() or None,
            "model": self.text(2, 1),
            "parameters": self.text(3, 1),
            "model_quality": self.text(5, 5),
            "spread": self.text(8, 5),
        }
        counts = {
            "bars": self.number(5, 1),
            "ticks_modelled": self.number(5, 3),
            "chart_errors": self.number(6, 1),
            "total_trades": self.number(13, 1),
            "short_trades": self.pair(13, 3)[0],
            "long_trades": self.pair(13, 5)[0],
            "n_wins": self.pair(14, 2)[0],
            "n_losses": self.pair(14, 4)[0],
            "max_win_streak": self.pair(17, 2)[0],
            "max_loss_streak": self.pair(17, 4)[0],
            "avg_win_streak": self.number(19, 2),
            "avg_loss_streak": self.number(19, 4),
        }
        amounts = {
            "initial_deposit": self.number(8, 1),
            "net_profit": self.number(9, 1),
            "gross_profit": self.number(9, 3),
            "gross_loss": self.number(9, 5),
            "profit_factor": self.number(10, 1),
            "expected_payoff": self.number(10, 3),
            "abs_drawdown": self.number(11, 1),
            "max_drawdown": self.pair(11, 3)[0],
            "max_drawdown_ratio": self.pair(11, 3)[1] / 100,
            "short_win_rate": self.pair(13, 3)[1] / 100,
            "long_win_rate": self.pair(13, 5)[1] / 100,
            "win_rate": self.pair(14, 2)[1] / 100,
            "largest_win": self.number(15, 2),
            "largest_loss": self.number(15, 4),
            "avg_win": self.number(16, 2),
            "avg_loss": self.number(16, 4),
            "max_win_streak_amount": self.pair(17, 2)[1],
            "max_loss_streak_amount": self.pair(17, 4)[1],
        }
        return (
            text_fields | {name: int(count) for name, count in counts.items()} | amounts
        )


@cache
def read_archive(data_dir: str) -> list[Report]:
    return [Report(file) for file in read_latest_files(data_dir, "report_files")]


def read_valid_reports(data_dir: str, kind: str) -> list[Report]:
    return [r for r in read_archive(data_dir) if r.kind == kind and r.verdict == "ok"]


def _parse_report_path(path: str) -> tuple[str, tuple | None]:
    for kind, dir_prefix, file_prefix in (
        ("backtest", "BKT_", "RESULT-"),
        ("sweep", "OPT_", "RESULT-OPT-"),
    ):
        pattern = rf"{dir_prefix}([^/]+)/{file_prefix}([^/]+)-(\d{{4}}\.\d\d\.\d\d)-([^\W_]+)\.html"
        if match := re.fullmatch(pattern, path, re.ASCII):
            strategy, symbol, date_text, timeframe = match.groups()
            try:
                period_end = datetime.strptime(date_text, "%Y.%m.%d").date()
                return kind, (strategy, symbol, timeframe, period_end)
            except ValueError:
                break
    return "other", None


def _parse_number_lenient(text: str) -> float:
    cleaned = text.replace(",", "").strip()
    return float(cleaned) if DECIMAL_PATTERN.fullmatch(cleaned) else 0.0


def _parse_number_strict(text: str, dtype: type) -> int | float:
    if not (INTEGER_PATTERN if dtype is int else DECIMAL_PATTERN).fullmatch(text):
        raise ValueError(text)
    return dtype(text)


def _parse_event(row: Row) -> tuple:
    cells = row.cells
    event_time = datetime.strptime(cells[1], "%Y.%m.%d %H:%M")
    if len(cells[1]) != 16:
        raise ValueError(cells[1])
    lots_and_prices = [
        _parse_number_strict(cells[index], float) for index in range(4, 8)
    ]
    profit_and_balance = (
        [_parse_number_strict(cell, float) for cell in cells[8:10]]
        if len(cells) > 9
        else [None, None]
    )
    return (
        event_time,
        cells[2],
        _parse_number_strict(cells[3], int),
        *lots_and_prices,
        *profit_and_balance,
    )


def _parse_pass(row: Row) -> tuple:
    if row.title is None:
        raise ValueError("no title")
    dtypes = (int, float, int, float, float, float, float)
    pass_no, *metrics = (
        _parse_number_strict(row.cells[index], dtype)
        for index, dtype in enumerate(dtypes)
    )
    return (pass_no, row.title, *metrics)
