"""Tests for column expressions, using hand-picked strings and timestamps."""

import html
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pipmill.functions import markup, parameters, text, times


@pytest.fixture(scope="module")
def check(spark):
    def assert_cases(column_fn, cases: dict, dtype: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {dtype}"
        ).coalesce(1)
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_cases


def test_printed_number_accepts_plain_decimals_and_thousands_separators(check):
    invalid_cases = dict.fromkeys(
        [None, "", "n/a", "1e5", "+5", "1.2.3", ".5", "5.", "NaN", "５"], 0
    )
    check(
        text.printed_number,
        {"-12.50": -12.5, "1,234.5": 1234.5, " 7\u00a0": 7, **invalid_cases},
    )


def test_printed_number_truncates_to_bigint_without_precision_loss(check):
    cases = {"12.9": 12, "-0.5": 0, "9007199254740993": 9007199254740993, "9" * 30: 0}
    check(lambda cell: text.printed_number(cell, "bigint"), cases)


def test_parenthesized_pair_is_split_with_or_without_space(check):
    def parse_pair(cell):
        parts = text.before_parentheses(cell), text.inside_parentheses(cell)
        return F.array(*map(text.printed_number, parts))

    check(
        parse_pair,
        {
            "12 (50.00%)": [12, 50],
            "12(50%)": [12, 50],
            "3 (-450)": [3, -450],
            "4": [4, 0],
        },
    )


def test_split_period_extracts_timeframe_start_and_end(check):
    cases = {
        "1 Hour (H1)  2021.01.04 00:00 - 2021.12.30 23:00  (2021.01.04 - 2021.12.31)": [
            "H1",
            "2021.01.04 00:00",
            "2021.12.30 23:00",
        ],
        "(M5)": ["M5", None, None],
        "a - b": [None, None, None],
    }
    check(lambda cell: F.array(*text.split_period(cell).values()), cases)


def test_finite_number_accepts_signs_exponents_and_spaces(check):
    valid_cases = {"5": 5, "5.00": 5, " +5e-1 ": 0.5, ".5": 0.5, "5.": 5}
    invalid_inputs = [
        "",
        "true",
        "NaN",
        "Infinity",
        "1,000",
        "1e999",
        "5d",
        "0x10",
        "5\n",
        "- 5",
    ]
    cases = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    check(text.finite_number, cases)
    check(lambda value: text.finite_numbers(F.array(F.lit("1"), value))[1], cases)


def test_duplicate_parameter_keeps_last_value(check):
    cases = {
        "Fast=5; Slow=20; ": {"Fast": "5", "Slow": "20"},
        "Slow=20; Fast=4; Fast=5": {"Fast": "5", "Slow": "20"},
        "junk; =1; m=a=b;c; e=;  x=1": {"m": "a=b;c", "e": "", " x": "1"},
        "": {},
    }
    check(lambda params: F.map_from_entries(parameters.parse_parameters(params)), cases)


def test_parameters_are_matched_by_exact_name(check):
    markers = F.transform(F.lit(["a", "a=1"]), parameters.parameter_marker)
    cases = {
        "a=1=2": ["1=2", None],
        "ba=1; A=2": ["", None],
        "a=1; x=a=3; a=2; ": ["2", None],
    }
    check(lambda params: parameters.extract_parameter_values(params, markers), cases)


def test_cell_texts_strips_tags_then_decodes_entities_then_trims(check):
    cases = {
        "<td>a</td><TD\nclass=x>&nbsp;<b>b</b> c\u3000</TD><td colspan=2></td>": [
            "a",
            "b c",
            "",
        ],
        '<td title="1 > 0">&lt;b&gt;</td><th>skipped</th>': ["<b>"],
        "<td>unclosed<td>1 < 2": ["unclosed", "1 < 2"],
        "": [],
    }
    check(markup.cell_texts, cases)


def test_title_is_read_from_first_cell_only_in_any_quote_style(check):
    cases = {
        '<td TITLE="a=&quot;1&quot;; ">': 'a="1"; ',
        "<td class=n title = 'say \"x\"'>": 'say "x"',
        "<td title=a=1 nowrap>": "a=1",
        '<td title="">': "",
        '<td data-title="x" alt=" title=y">': None,
        '<td></td><td title="second">': None,
    }
    check(markup.first_cell_title, cases)


def test_unclosed_and_commented_out_tables_are_ignored(check):
    cases = {
        "<table>a</table><TABLE border=0>b</TABLE >": ["a", "b"],
        "<table>a<table>b</table><table>c": ["b"],
        "<!-- <table>a</table> -->": [],
    }
    check(markup.closed_tables, cases)


def test_large_report_does_not_cause_stack_overflow(check):
    report_html = "<table>" + "<tr><td><b>1</b></td></tr>" * 100_000 + "</table>"
    check(
        lambda body: F.size(markup.extract_table_rows(markup.closed_tables(body)[0])),
        {report_html: 100_000},
    )


@settings(max_examples=3, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "&amp; &lt; lt; &#39; &#x1F600; &yen; &unknown; 円 R&D".split()
            )
        ),
        min_size=20,
    )
)
def test_entities_are_decoded_once_like_html_unescape(check, token_lists):
    check(
        markup.decode_entities,
        {"".join(tokens): html.unescape("".join(tokens)) for tokens in token_lists},
    )


def test_named_entity_lookup_is_constant_folded(spark):
    df = spark.range(1).selectExpr("string(id) AS cell")
    df = df.select(markup.decode_entities(df.cell).alias("text"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "nbsp" in plan and "json" not in plan.lower()


def test_only_ascii_letters_are_lower_cased(check):
    check(text.ascii_lower, {"Shift_JIS": "shift_jis", "ÄB-31J": "Äb-31j", "": ""})


def test_duration_label_rounds_down(check):
    check(
        times.duration_label,
        {347400: "4D/0H/30M", -60: "-1D/23H/59M", 59: "0D/0H/0M"},
        "long",
    )


def test_wall_clock_uses_given_time_zone(check):
    check(times.wall_clock, {1615689000: datetime(2021, 3, 14, 2, 30)}, "long")
    tokyo_cases = {1609750800: datetime(2021, 1, 4, 18)}
    check(lambda epoch: times.wall_clock(epoch, "Asia/Tokyo"), tokyo_cases, "long")


def test_invalid_times_and_dates_parse_to_null(check):
    invalid_inputs = [
        "2021.02.30 10:00",
        "2021.02.03 24:00",
        "2021.2.3 10:00",
        "2021.02.03 10:00:00",
    ]
    dst_gap_cases = {"2021.03.14 02:30": datetime(2021, 3, 14, 2, 30)}
    check(times.printed_time, {**dst_gap_cases, **dict.fromkeys(invalid_inputs)})
    check(
        times.printed_date,
        {"2020.02.29": date(2020, 2, 29), "2021-02-29": None, "": None},
    )
