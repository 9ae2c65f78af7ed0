"""Text cleaning and number parsing for reports, logs and parameter strings."""

import math
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including no-break and ideographic spaces.
WHITESPACE = r"\p{IsWhite_Space}"

PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
SCIENTIFIC_DECIMAL = r" *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern, or null for null input."""
    return text.rlike(rf"\A(?:{pattern})\z")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(
        text, rf"\A{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase.

    Avoids Spark's ``lower``, which takes seconds per JVM to initialize its Unicode case tables.
    """
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def printed_number(text: Column, data_type: str = "double") -> Column:
    """Parse a number from a report, allowing comma thousands separators; return 0 if invalid.

    The fractional part is truncated when ``data_type`` is ``bigint``.
    """
    pattern = rf"\A{WHITESPACE}*(-?[0-9]+)(?:\.[0-9]+)?{WHITESPACE}*\z"
    if data_type == "double":
        pattern = rf"\A{WHITESPACE}*({PLAIN_DECIMAL}){WHITESPACE}*\z"
    digits = F.regexp_extract(F.translate(text, ",", ""), pattern, 1)
    return F.zeroifnull(digits.try_cast(data_type))


def before_parentheses(text: Column) -> Column:
    """Extract ``a`` from ``a (b)``, or return the whole string if it has no parentheses."""
    return F.substring_index(text, "(", 1)


def inside_parentheses(text: Column) -> Column:
    """Extract ``b`` from ``a (b)`` or ``a (b%)``, or return an empty string if absent."""
    return F.translate(F.regexp_extract(text, r"\(([^)]*)\)", 1), "%", "")


def split_period(text: Column) -> dict[str, Column]:
    """The three texts within ``1 Hour (H1)  2021.01.04 00:00 - 2021.12.30 23:00``."""
    pattern = r"(?s)\A[^(]*\(([^)]*)\)(?:([^-]*)-(?: (.{0,16}))?)?"
    names = ("report_timeframe", "time_start", "time_end")
    return {
        name: null_if_empty(trim_whitespace(F.regexp_extract(text, pattern, group)))
        for group, name in enumerate(names, start=1)
    }


def finite_number(text: Column) -> Column:
    """Parse a finite number with optional sign, fraction and exponent; return null if invalid."""
    number = text.try_cast("double")
    return F.when(
        full_match(text, SCIENTIFIC_DECIMAL) & (F.abs(number) < math.inf), number
    )


def finite_numbers(texts: Column) -> Column:
    """Parse a non-empty string array; return null unless every element is a ``finite_number``."""
    numbers = texts.try_cast("array<double>")
    well_formed = F.forall(texts, lambda text: full_match(text, SCIENTIFIC_DECIMAL))
    return F.when(
        well_formed,
        evaluate_once(numbers, lambda values: F.when(_all_finite(values), values)),
    )


def _all_finite(numbers: Column) -> Column:
    return (F.array_min(numbers) > -math.inf) & (F.array_max(numbers) < math.inf)
