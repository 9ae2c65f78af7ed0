"""Parse parameter strings like ``FastBars=4; Lots=0.1; ``. Duplicate names use the last value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pipmill.functions.text import evaluate_once

SEPARATOR = "; "


def parse_parameters(params: Column) -> Column:
    """Parse a parameter string into an array of ``(name, text_value)``, deduplicated by name."""
    tokens = F.filter(F.split(params, SEPARATOR), lambda token: F.instr(token, "=") > 1)

    def deduplicate_by_name(reversed_tokens: Column) -> Column:
        def build_entries(names: Column) -> Column:
            def build_entry(name: Column) -> Column:
                token = F.element_at(
                    reversed_tokens, F.array_position(names, name).cast("int")
                )
                value = F.substr(token, F.length(name) + 2)
                return F.struct(name.alias("name"), value.alias("text_value"))

            return F.transform(F.array_distinct(names), build_entry)

        names = F.transform(
            reversed_tokens, lambda token: F.substring_index(token, "=", 1)
        )
        return evaluate_once(names, build_entries)

    return evaluate_once(F.reverse(tokens), deduplicate_by_name)


def parameter_marker(name: Column) -> Column:
    """Return the ``; name=`` marker that precedes a value, or null if the name is invalid."""
    is_valid_name = (name != "") & ~name.contains("=") & ~name.contains(SEPARATOR)
    return F.when(is_valid_name, F.concat(F.lit(SEPARATOR), name, F.lit("=")))


def extract_parameter_values(params: Column, markers: Column) -> Column:
    """Extract the value after each marker (empty if absent) without parsing other parameters."""

    def extract_values(prefixed_params: Column) -> Column:
        def extract_value(marker: Column) -> Column:
            # If the marker is absent, this returns the whole string, which starts with a separator.
            suffix = F.call_function(
                "substring_index", prefixed_params, marker, F.lit(-1)
            )
            return F.substring_index(suffix, SEPARATOR, 1)

        return F.transform(markers, extract_value)

    return evaluate_once(F.concat(F.lit(SEPARATOR), params), extract_values)
