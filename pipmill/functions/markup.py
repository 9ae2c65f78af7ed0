"""Extract tables, rows and cells from flat, machine-generated HTML.

The patterns use possessive quantifiers, so matching needs neither backtracking nor stack
space, regardless of report length.
"""

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipmill.functions.text import WHITESPACE, evaluate_once, trim_whitespace

_QUOTED_VALUE = r"""(?:"[^"]*+"|'[^']*+')"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_QUOTED_VALUE}?+)*+"
_ANY_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}>"
_FIRST_CELL_TITLE = (
    r"(?i)\A(?:[^<]++|<(?!td\b))*+<td"
    rf"(?:(?!\stitle\s*=)(?:[^>=]|=\s*+{_QUOTED_VALUE}?+))*+"
    rf"\stitle\s*(=\s*+(?:{_QUOTED_VALUE}|[^\s>]*+))"
)
_NAMED_ENTITIES = json.dumps({**name2codepoint, "apos": ord("'")})


def _element_pattern(tag: str, boundary_tag: str) -> str:
    return rf"(?i)<{tag}\b{_ATTRIBUTES}>((?:[^<]++|<(?!/?{boundary_tag}\b))*+)"


def closed_tables(page: Column) -> Column:
    """Extract the inner HTML of each table that has a closing tag, in document order."""

    def strip_comments(html: Column) -> Column:
        without_comments = F.regexp_replace(html, r"(?s)<!--.*?-->", "")
        return F.when(html.contains("<!--"), without_comments).otherwise(html)

    pattern = _element_pattern("table", "table") + r"</table\s*>"
    return F.regexp_extract_all(evaluate_once(page, strip_comments), F.lit(pattern))


def extract_table_rows(table: Column) -> Column:
    """Extract the inner HTML of each ``tr`` in a table, including spacer rows."""
    return F.regexp_extract_all(table, F.lit(_element_pattern("tr", "tr")))


def cell_texts(row: Column) -> Column:
    """Extract the trimmed text of each ``td`` in a row, stripping tags and decoding entities."""

    def clean_cell(cell: Column) -> Column:
        cleaned = trim_whitespace(decode_entities(F.regexp_replace(cell, _ANY_TAG, "")))
        is_plain = cell.rlike(rf"\A(?!{WHITESPACE})[^<&]*+(?<!{WHITESPACE})\z")
        return F.when(is_plain, cell).otherwise(cleaned)

    return F.transform(
        F.regexp_extract_all(row, F.lit(_element_pattern("td", "t[dh]"))), clean_cell
    )


def first_cell_title(row: Column) -> Column:
    """Return the entity-decoded ``title`` attribute of a row's first cell, or null if absent."""

    def parse_value(assignment: Column) -> Column:
        unquoted = F.regexp_extract(assignment, r"""(?s)\A=\s*(["']?)(.*)\1\z""", 2)
        return F.when(assignment != "", decode_entities(unquoted))

    return evaluate_once(F.regexp_extract(row, _FIRST_CELL_TITLE, 1), parse_value)


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hexadecimal entities in one pass; leave unknown ones unchanged."""

    def decode_segment(segment: Column) -> Column:
        def replace(name: Column) -> Column:
            suffix = F.substr(segment, F.length(name) + 3)
            return F.when(
                name != "",
                F.concat(
                    evaluate_once(_entity_code_point(name), _code_point_to_char), suffix
                ),
            )

        return F.coalesce(
            evaluate_once(F.regexp_extract(segment, r"\A&(#?\w+);", 1), replace),
            segment,
        )

    def decode_all(encoded: Column) -> Column:
        segments = F.transform(F.split(encoded, "(?=&)"), decode_segment)
        return F.when(encoded.contains("&"), F.array_join(segments, "")).otherwise(
            encoded
        )

    return evaluate_once(text, decode_all)


def _entity_code_point(name: Column) -> Column:
    # Unlike str_to_map, from_json avoids initializing the Unicode case tables in each JVM.
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string, string>")
    digits = (
        F.when(
            name.rlike(r"\A#[xX]\p{XDigit}{1,8}\z"), F.conv(name.substr(3, 8), 16, 10)
        )
        .when(name.startswith("#"), F.substr(name, F.lit(2)))
        .otherwise(F.try_element_at(entity_map, name))
    )
    return digits.try_cast("int")


def _code_point_to_char(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(is_valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
