"""Read and parse parameter files, one ``<strategy>.set`` per strategy."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipmill.functions.text import WHITESPACE, evaluate_once, finite_number
from pipmill.plans.staging import with_columns_evaluated_once
from pipmill.session import scoped_settings
from pipmill.sources.files import LENIENT_DECODING_SETTINGS, fetch_loose, is_packed
from pipmill.sources.listing import list_loose_files
from pipmill.sources.tables import read_with_schema

SUFFIX = ".set"

# A line "Name,F=1" flags a parameter for optimization.
_SWEPT_FLAG_PATTERN = rf",F=1{WHITESPACE}*\z"

# Markers that follow the parameter name in the lines defining its range.
_RANGE_MARKERS = {"range_start": ",1=", "range_step": ",2=", "range_stop": ",3="}


def read_set_files(
    spark: SparkSession, location: str, charset: Literal["utf-8", "cp932"] | None = None
) -> DataFrame:
    """Read the ``file_name`` and ``body`` of the parameter files in a folder or a packed table.

    Without a ``charset``, a loose file is decoded as UTF-8 if valid, falling back to Windows-31J.
    A file that cannot be decoded is flagged as ``undecodable`` and has a null body.
    """
    if is_packed(location):
        return read_with_schema(spark, location, "set_files").withColumn(
            "undecodable", F.lit(False)
        )
    loose_files = fetch_loose(
        list_loose_files(spark, location, lambda name: name.endswith(SUFFIX)), location
    )
    utf8 = F.col("body").cast("string")
    cp932 = F.decode("body", "windows-31j")
    text_by_charset = {
        "utf-8": F.when(F.is_valid_utf8(utf8), F.regexp_replace(utf8, "\\A\ufeff", "")),
        "cp932": F.when(~cp932.contains("\ufffd"), cp932),
    }
    text = (
        text_by_charset[charset] if charset else F.coalesce(*text_by_charset.values())
    )
    with scoped_settings(spark, LENIENT_DECODING_SETTINGS):
        decoded = loose_files.select(
            F.col("file_path").alias("file_name"), text.alias("body")
        )
        return decoded.withColumn("undecodable", F.isnull("body"))


def find_undecodable_strategies(set_files: DataFrame) -> DataFrame:
    """Return each ``strategy`` whose file ``read_set_files`` could not decode."""
    return set_files.filter("undecodable").select(_strategy_from_file_name())


def extract_swept_names(body: Column) -> Column:
    """Extract the distinct parameter names flagged as swept, in the order first flagged."""
    flag_lines = F.filter(
        F.split(body, "\n"), lambda line: line.rlike(_SWEPT_FLAG_PATTERN)
    )
    return F.array_distinct(
        F.transform(flag_lines, lambda line: F.substring_index(line, ",", 1))
    )


def get_swept_names(set_files: DataFrame) -> DataFrame:
    """Return the swept ``names`` array, possibly empty, for each strategy with a parameter file."""
    return _filter_readable(set_files).select(
        _strategy_from_file_name(), extract_swept_names(F.col("body")).alias("names")
    )


def key_by_strategy(set_files: DataFrame) -> DataFrame:
    """Key the rows from ``read_set_files`` by ``strategy`` and add their swept ``names``."""
    matching_files = set_files.filter(F.col("file_name").endswith(SUFFIX))
    names = extract_swept_names(F.col("body")).alias("names")
    return matching_files.select(
        _strategy_from_file_name(), "body", "undecodable", names
    )


def substitute_swept_values(body: Column, values: Column) -> Column:
    """Return the file text with each swept parameter set to its string in the ``values`` map.

    The parameter's old value lines are removed, and each of its sweep flags is disabled and
    preceded by the new value. Other lines are kept. Every line ends in CRLF, matching the tester.
    """

    def rewrite_line(line: Column) -> Column:
        name = F.substring_index(line, ",", 1)
        assignment = F.concat(name, F.lit("="), F.try_element_at(values, name))
        replacement = F.concat(
            assignment,
            F.lit("\r\n"),
            F.regexp_replace(line, _SWEPT_FLAG_PATTERN, ",F=0"),
        )
        is_old_value = F.exists(
            F.map_keys(values), lambda n: line.startswith(F.concat(n, F.lit("=")))
        )
        output_line = F.when(line.rlike(_SWEPT_FLAG_PATTERN), replacement).otherwise(
            line
        )
        return F.when(~is_old_value, F.concat(output_line, F.lit("\r\n")))

    lines = F.split(F.regexp_replace(body, r"\r?\n\z", ""), r"\r?\n")
    return F.array_join(F.transform(lines, rewrite_line), "")


def swept_parameters(set_files: DataFrame) -> DataFrame:
    """Return one row per strategy and swept ``name``, with its 0-based ``position``."""
    exploded_names = F.posexplode("names").alias("position", "name")
    return get_swept_names(set_files).select("strategy", exploded_names)


def get_ranges_by_strategy(set_files: DataFrame) -> DataFrame:
    """Return a ``ranges`` array per strategy with a parameter file; see ``parameter_ranges``."""

    def extract_ranges(text: Column) -> Column:
        return F.transform(
            extract_swept_names(text), lambda name: _extract_range(name, text)
        )

    ranges = evaluate_once(F.concat(F.lit("\n"), "body"), extract_ranges)
    return with_columns_evaluated_once(
        _filter_readable(set_files), ranges=ranges
    ).select(_strategy_from_file_name(), "ranges")


def parameter_ranges(set_files: DataFrame) -> DataFrame:
    """Return ``swept_parameters`` rows with each range's start, step, stop and ``n_values``.

    If a line is repeated, the last occurrence is used. Missing or malformed numbers are null.
    ``n_values`` is null unless the step moves from the start towards the stop.
    """
    exploded_ranges = F.posexplode("ranges").alias("position", "range")
    ranges = get_ranges_by_strategy(set_files).select("strategy", exploded_ranges)
    return ranges.select("strategy", "position", "range.*")


def _filter_readable(set_files: DataFrame) -> DataFrame:
    return set_files.filter(
        F.col("file_name").endswith(SUFFIX) & F.col("body").isNotNull()
    )


def _strategy_from_file_name() -> Column:
    return F.left("file_name", F.length("file_name") - len(SUFFIX)).alias("strategy")


def _extract_range(name: Column, text: Column) -> Column:
    """Extract one parameter's range. Every line in ``text`` must be preceded by a newline."""

    def extract_number(marker: str) -> Column:
        # If no line matches, substring_index returns the whole text, whose first line is empty.
        prefix = F.concat(F.lit("\n"), name, F.lit(marker))
        remainder = F.call_function("substring_index", text, prefix, F.lit(-1))
        raw_value = F.regexp_replace(
            F.substring_index(remainder, "\n", 1),
            rf"(?<!{WHITESPACE}){WHITESPACE}++\z",
            "",
        )
        return evaluate_once(raw_value, finite_number)

    def with_value_count(bounds: Column) -> Column:
        # The epsilon keeps floating-point error from excluding the stop (e.g. 0.3 with step 0.1).
        steps = (
            F.try_divide(
                bounds["range_stop"] - bounds["range_start"], bounds["range_step"]
            )
            + 1e-6
        )
        n_values = F.when((steps >= 0) & (steps < 2.0**63), F.floor(steps) + 1)
        return bounds.withField("n_values", n_values)

    range_fields = [
        extract_number(marker).alias(field) for field, marker in _RANGE_MARKERS.items()
    ]
    return evaluate_once(F.struct(name.alias("name"), *range_fields), with_value_count)
