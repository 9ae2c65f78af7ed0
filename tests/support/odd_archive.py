"""A small synthetic archive of edge cases: ties, gaps, duplicates, nulls and corrupt files.

The data is skewed: one run, one order and one sweep each hold a large share of their table.
"""

import itertools
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import builders
from tests.support.builders import (
    END,
    START,
    backtest_path,
    make_delivery,
    log_path,
    sweep_path,
)

STRATEGIES = ("Plain", "plain", "朝凪 v1.2-b", "OPT_x+y%20", "*")
SYMBOLS = ("USDJPY", "usdjpy#", "OPT-EUR-2020.01.01-M5")
PERIOD_ENDS = [START.date() + timedelta(days=30 + 31 * k) for k in range(9)]
EVENT_TYPES = (
    *(
        "buy",
        "sell",
        "buy limit",
        "sell stop",
        "Buy",
        "modify",
        "modify",
        "delete",
        "Delete",
    ),
    *("close", "close", "s/l", "t/p", 'close, "by hand"', ""),
)


def write_edge_case_archive(folder: Path, seed: int = 1) -> str:
    rng = Random(seed)
    return builders.write_archive(
        folder,
        instruments=[
            ("USDJPY", "USD", "JPY", 3, 0.01, 1250.0),
            ("usdjpy#", "USD", "JPY", 3, 0.01, None),
            ("OPT-EUR-2020.01.01-M5", "EUR", "USD", 5, 0.0001, 0.0),
        ],
        experiments=_make_experiments(),
        set_files=_make_set_files(),
        test_runs=_make_runs(rng),
        order_events=_add_duplicates(rng, _make_events(rng)),
        sweep_passes=_add_duplicates(rng, _make_passes(rng)),
        tracker_ticks=_add_duplicates(rng, _make_ticks(rng)),
        tracker_logs=_make_logs(rng),
        report_files=_make_reports(rng),
    )


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 200
    rng.shuffle(rows)
    return rows


def _make_experiments() -> list[tuple]:
    valid = [
        builders.make_experiment(
            kind, strategy, [*SYMBOLS * 2, None], timeframes=["H1", "H1", "h1"]
        )
        for kind in ("backtest", "sweep", "validation")
        for strategy in STRATEGIES[:4]
    ]
    invalid_overrides = [
        {"test_model": None},
        {"date_to": None},
        {"timeframes": None},
        {"timeframes": [None]},
        {"timeframes": [], "date_from": date(2030, 1, 1)},
        {"period_months": None},
        {"period_months": 0},
        {"period_months": -3},
        {"date_to": START.date()},
        {"period_months": 600},
    ]
    invalid = [
        builders.make_experiment(kind, f"Flawed{index}", **overrides)
        for kind in ("backtest", "sweep")
        for index, overrides in enumerate(invalid_overrides)
    ]
    without_swept_params = [
        builders.make_experiment("sweep", name) for name in ("Unswept", "NullBody")
    ]
    return [
        (7 * index, *row[1:])
        for index, row in enumerate(valid + invalid + without_swept_params)
    ]


def _make_set_files() -> list[tuple]:
    return [
        ("Plain.set", "b=1\r\nb,F=1 \r\nHTF=1\r\na,F=1\t\r\nb,F=1\r\nc,F=0\r\nc,F=10"),
        ("plain.set", "a,F=1"),
        ("朝凪 v1.2-b.set", "profit,F=1\n本数.x,F=1\u3000\na,extra,F=1\n"),
        ("OPT_x+y%20.set", "a,F=1\n; b,F=1\n"),
        ("*.set", "a=1,F=1\n"),
        ("Unswept.set", "COEF=10\n"),
        ("NullBody.set", None),
        ("Plain.set.bak", "z,F=1"),
        ("Twice.set.set", ",F=1\n"),
    ]


def _make_runs(rng: Random) -> list[tuple]:
    run_keys = list(itertools.product(STRATEGIES[::2], SYMBOLS, (END, PERIOD_ENDS[0])))
    deposits = (None, 0.0, -50.0, 1000.0, 1000.0)
    return [
        (
            first_id + offset,
            kind,
            strategy,
            symbol,
            "H1",
            period_end,
            rng.choice(deposits),
        )
        for kind, first_id in (("backtest", -2), ("validation", 100))
        for offset, (strategy, symbol, period_end) in enumerate(run_keys)
    ]


def _make_events(rng: Random) -> list[tuple]:
    rows = []
    for run_id in [*range(-3, 14), 2**40]:
        n_events = 900 if run_id == 1 else rng.choice((1, 2, 8, 60, 90, 90))
        # 2021-03-14 02:30 falls in the DST gap of the test session's time zone.
        event_time = datetime(2021, 3, 14, 2, 30) + timedelta(
            days=rng.choice((0, 0, 200))
        )
        event_no, balance = rng.randint(-20, 5), 1000.0
        profits = rng.choice(
            [(-200, -100, 0, 100, 200)] * 4 + [(0,), (50.25,), (-12.5, 0)]
        )
        for index in range(n_events):
            profit = float(rng.choice(profits)) if rng.random() < 0.5 else None
            balance += (profit or 0) + rng.choice([0] * 9 + [7])
            rows.append(
                (
                    run_id,
                    event_no,
                    event_time,
                    rng.choice(EVENT_TYPES),
                    5 if rng.random() < 0.25 else 3 * (index // 2) + rng.randint(-6, 3),
                    rng.choice((0.0, 0.25, 0.5, 2.0)),
                    *(rng.choice((0.0, 99.5, 100.0, 101.0)) for _ in range(3)),
                    profit,
                    (
                        balance
                        if rng.random() < (0.9 if profit is not None else 0.1)
                        else None
                    ),
                )
            )
            event_no += rng.choice((1, 1, 1, 2, 30, 10**12))
            event_time += timedelta(minutes=rng.choice((0, 0, -61, 45, 1440, 50_000)))
    return rows


def _make_passes(rng: Random) -> list[tuple]:
    def format_param_value(value: float) -> str:
        invalid_values = ("", "auto", "NaN", "1e999", "1,000", "1=2", "0x1", "1d", "５")
        valid_values = (f"{value:g}", f"{value:.2f}", f" {value:+e} ")
        return rng.choice(invalid_values if rng.random() < 0.02 else valid_values)

    noise_tokens = ("a=2", "A=7", " a=9", "junk", "=3", "ba=4", "n=a=5;b=6")
    rows = []
    for strategy, symbol in itertools.product((*STRATEGIES, "NoFile"), SYMBOLS[:2]):
        is_hot_key = (strategy, symbol) == ("Plain", "USDJPY")
        period_ends = (
            PERIOD_ENDS
            if is_hot_key
            else rng.sample(PERIOD_ENDS, rng.choice((1, 4, 7)))
        )
        for period_end in period_ends:
            for pass_no in rng.sample(range(500), 70 if is_hot_key else 12):
                values = {
                    "a": rng.choice((-10, -2, 0.0, 0.5, 2, 10, 11)),
                    "b": rng.choice((1, 2, 3, 20, 100)),
                    "profit": rng.choice((5, 50)),
                    "本数.x": rng.choice((0.1, 0.2)),
                }
                tokens = [
                    f"{name}={format_param_value(value)}"
                    for name, value in values.items()
                ]
                tokens += rng.sample(noise_tokens, 2)
                rng.shuffle(tokens)
                params = "; ".join(tokens) + rng.choice(("", "; "))
                profit = 60.0 * rng.randint(-2, 2)
                drawdown = 10.0 * rng.randint(0, 9)
                metrics = (profit, rng.randint(0, 9), 0.0, profit / 4, drawdown, 0.5)
                rows.append(
                    (strategy, symbol, "H1", period_end, pass_no, params, *metrics)
                )
    return rows


def _make_ticks(rng: Random) -> list[tuple]:
    # Entry times span a year boundary and the DST gap of the test session's time zone.
    entry_times = [
        start + 1740 * k for start in (1640988000, 1615687200) for k in range(20)
    ]
    rows = []
    for run_id in range(99, 118):
        n_orders = 40 if run_id == 100 else rng.choice((1, 2, 3, 6, 6, 6))
        offset = 0 if run_id == 100 else rng.choice((0, 0, 1, 2, 3))
        mixed_pl_values = (-400, -60, -50, 0, 0, 50, 120.5, 400, None)
        pl_values = rng.choice([mixed_pl_values] * 4 + [(0, 10), (None,)])
        for order_no, entry_time in enumerate(entry_times[offset : offset + n_orders]):
            shifts = range(
                rng.choice((-1, 0, 1, 1)), rng.choice((3, 13, 13, 13, 14, 30))
            )
            for shift in shifts:
                for _ in range(
                    1 if shift == shifts[0] else rng.choice((0, *[1] * 12, 2, 3))
                ):
                    delay = (
                        0
                        if shift == shifts[0]
                        else rng.choice((1, 60, 3600 * abs(shift)))
                    )
                    pl = rng.choice(pl_values)
                    rows.append((run_id, order_no * 700, shift, entry_time + delay, pl))
    return rows


def _make_logs(rng: Random) -> list[tuple]:
    malformed_lines = (
        *(
            "order,shift,time,pl",
            "",
            "1,2,3",
            "1,2,3,4,5",
            " 1,2,3,4",
            '"1",2,3,4',
            "1,2,3,1.#INF",
        ),
        *(
            "-1,2,3,4",
            "1,2,3,1e3",
            "1,2,3,.5",
            "1,1234567890,3,4",
            "１,2,3,4",
            "1,2,3,4\r5,6,7,8",
        ),
    )

    def make_body() -> str:
        ticks = [
            f"{rng.randint(1, 6):03d},{rng.choice((1, 2, 3, 7))},"
            f"{1640988000 + 1800 * rng.randint(0, 9)},"
            f"{rng.choice(('-20', '0', '10.50', '20', '', 'nan', 'NaN'))}"
            for _ in range(25)
        ]
        lines = ticks + rng.sample(malformed_lines, 5)
        rng.shuffle(lines)
        return rng.choice(("\n", "\r\n")).join([*lines, ""])

    paths = [
        log_path(strategy, name, symbol)
        for strategy in STRATEGIES[1:]
        for symbol in SYMBOLS[:2]
        for name in ("t-10", "t-2")
    ]
    files = [(path, make_body()) for path in paths + paths[::3]] + [
        (log_path("Plain"), "log reopened\n"),
        (log_path("Plain", symbol=SYMBOLS[1]), None),
        (log_path("Plain", symbol=SYMBOLS[2]), ""),
        (log_path("Plain") + ".bak", make_body()),
        ("old/" + log_path("Plain"), make_body()),
        (log_path("Plain").replace(str(END), "2022-02-30"), make_body()),
    ]
    return [
        (3 * index, path, START + timedelta(hours=rng.randint(0, 1)), body)
        for index, (path, body) in enumerate(files)
    ]


def _make_header(rng: Random) -> list[list[str]]:
    cells = (
        *(
            "12",
            "-3.75",
            "1,234,567.80",
            "n/a",
            "",
            "1e5",
            "+5",
            "1.2.3",
            "&nbsp;7 ",
            "<b>8</b>",
        ),
        *(
            "12 (50.00%)",
            "12(50%)",
            "3 (-1,450.00)",
            "(4)",
            "9.9 ( 2 % )",
            "試作① &lt;x&gt;",
        ),
    )
    periods = (
        "1 Hour (H1)  2021.01.04 00:00 - 2021.12.30 23:00    (2021.01.04 - 2021.12.31)",
        "60-min ( H1 ) 2021.01.04 00:00 - 2021.12.30 23:00",
        "no parentheses",
        "(H1) no dash",
        "",
    )
    n_rows = rng.choice((3, 20, 20, 20))
    rows = [rng.choices(cells, k=rng.choice((0, 2, 6, 6, 6, 6))) for _ in range(n_rows)]
    rows[1] = ["期間", rng.choice(periods)]
    return rows


def _make_reports(rng: Random) -> list[tuple]:
    def make_event_row(index: int) -> list[object]:
        event_time = datetime(2021, 3, 14, 2, 30) + timedelta(days=40 * index)
        result_cells = rng.choice(
            ([], [""], ["-150.50", "900"], ["0", "900.00"], ["300", "1", "x"])
        )
        lots = rng.choice(("0.00", "0.25", "<b>1</b>&nbsp;"))
        event_type = rng.choice(EVENT_TYPES)
        order_no = rng.randint(-1, 5)
        return [
            "x",
            f"{event_time:%Y.%m.%d %H:%M}",
            event_type,
            order_no,
            lots,
            100,
            0,
            0,
            *result_cells,
        ]

    def make_pass_row(index: int) -> str:
        value = rng.choice((1, "1.0", 2, "auto"))
        profit = 60 * rng.randint(-2, 2)
        params = f"a={value}; b=3; profit=5; 本数.x=0.1; t=&quot;<&amp;>"
        metric_cells = "".join(f"<td>{cell}</td>" for cell in (profit, 3, 0, 1, 2, 3))
        return f'<td class=n\nTITLE="{params}">{index % 4}</td>{metric_cells}'

    def make_body(make_row) -> bytes | str | None:
        n_rows = rng.choice((0, 9, 9, 9))
        html = builders.report_html(map(make_row, range(n_rows)), _make_header(rng))
        corrupt_bodies = (
            None,
            b"",
            html[: len(html) - 40],
            html.replace("</table>", "", 1),
            html.replace("<td>0</td>", "<td>1e3</td>"),
            html.replace("2021.04.23", "2021.04.31").replace("TITLE", "data-title", 1),
        )
        mixed_case_html = html.replace("<td>", "\r\n<TD nowrap>").replace(
            "</table>", "</TABLE >"
        )
        return rng.choice(
            corrupt_bodies if rng.random() < 0.3 else (html, mixed_case_html)
        )

    backtest_paths = [
        backtest_path(*run_key) for run_key in itertools.product(STRATEGIES, SYMBOLS)
    ]
    period_ends = (*PERIOD_ENDS[:2], date(2019, 1, 1))
    sweep_paths = [
        sweep_path(*run_key)
        for run_key in itertools.product(STRATEGIES[:4], period_ends, SYMBOLS[:2])
    ]
    invalid_paths = [
        "old/" + backtest_paths[0],
        backtest_paths[0].replace(".html", " (2).html"),
        backtest_paths[0].replace(".html", ".HTML"),
        backtest_paths[0].replace("03.01", "02.29"),
        sweep_paths[0].replace("RESULT-OPT", "RESULT"),
    ]
    files = [
        (path, make_body(make_event_row))
        for path in backtest_paths + backtest_paths[::2] + invalid_paths
    ]
    files += [
        (path, make_body(make_pass_row)) for path in sweep_paths + sweep_paths[::3]
    ]
    return [
        make_delivery(
            5 * index, path, body, rng.randint(0, 1), rng.choice(("cp932", "utf-8"))
        )
        for index, (path, body) in enumerate(files)
    ]
