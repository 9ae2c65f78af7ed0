"""Date and time arithmetic, parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels used in the result tables, Monday to Sunday.
WEEKDAY_LABELS = ("1:月", "2:火", "3:水", "4:木", "5:金", "6:土", "7:日")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _zero_pad(number: Column, width: int) -> Column:
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def pad_two_digits(number: Column) -> Column:
    """Zero-pad a month, day or hour to two digits."""
    return F.lpad(number.cast("string"), 2, "0")


def year_label(timestamp: Column) -> Column:
    """Format a date or wall-clock timestamp as ``yyyy``."""
    return _zero_pad(F.year(timestamp), 4)


def month_label(timestamp: Column) -> Column:
    """Format a date or wall-clock timestamp as ``yyyy-MM``."""
    return F.concat(
        year_label(timestamp), F.lit("-"), pad_two_digits(F.month(timestamp))
    )


def day_label(date: Column) -> Column:
    """Format a date as ``yyyy.MM.dd``, the tester's date format."""
    dot = F.lit(".")
    return F.concat(
        year_label(date),
        dot,
        pad_two_digits(F.month(date)),
        dot,
        pad_two_digits(F.day(date)),
    )


def weekday_label(timestamp: Column) -> Column:
    """Return the weekday label. Labels sort from Monday to Sunday."""
    return F.get(F.lit(list(WEEKDAY_LABELS)), F.weekday(timestamp))


def month_index(timestamp: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a given ``month_index``."""
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two wall-clock timestamps."""
    return (end - start).cast("bigint")


def duration_label(seconds: Column) -> Column:
    """Format seconds as days, hours and minutes, rounded down: 347400 becomes ``4D/0H/30M``."""
    return F.format_string(
        "%dD/%dH/%dM",
        F.floor(seconds / 86400),
        F.floor(F.pmod(seconds, 86400) / 3600),
        F.floor(F.pmod(seconds, 3600) / 60),
    )


def wall_clock(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """Convert Unix epoch seconds to a ``timestamp_ntz`` holding the local time in ``zone``."""
    utc = F.expr(_EPOCH) + epoch_seconds.cast("interval second")
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def printed_time(text: Column) -> Column:
    """Parse ``yyyy.MM.dd HH:mm`` as a ``timestamp_ntz``; return null if invalid."""
    well_formed = text.rlike(
        r"\A(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2} [0-9]{2}:[0-9]{2}\z"
    )
    return F.when(
        well_formed, F.replace(text, F.lit("."), F.lit("-")).try_cast("timestamp_ntz")
    )


def printed_date(text: Column) -> Column:
    """Parse ``yyyy.MM.dd`` or ``yyyy-MM-dd`` as a date; return null if invalid."""
    date = F.replace(text, F.lit("."), F.lit("-")).try_cast("date")
    return F.when(~text.startswith("0000"), date)
