"""Prune a large group of similar sets to the candidates that can meet a Jaccard threshold.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
The elements of every set are sorted in one global order, rarest first. The overlap of two sets is
limited to the elements from their first common element onward. This bounds the size of a matching
set at each position, and beyond a short prefix no match is possible.

Pages that share a template but differ too much are therefore pruned without any pairwise
comparison: their unique elements sort first, and too few elements remain to meet the threshold.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.llm.tables import ScratchTables
from pipmill.plans.joins import lookup_join


def build_candidate_groups(
    sets: DataFrame, threshold: Fraction, scratch: ScratchTables
) -> DataFrame:
    """Return new candidate groups as ``group`` and ``node`` rows.

    ``sets`` has ``group``, a unique ``node``, its distinct ``elements`` and a ``stray`` flag. Any two
    nodes of an input group that meet the threshold share an output group if at least one is flagged.
    """
    elements = scratch.save(
        sets.select(
            "node",
            F.col("stray").eqNullSafe(True).alias("stray"),
            F.size("elements").cast("long").alias("size"),
            F.explode(F.transform("elements", lambda x: F.xxhash64("group", x))).alias(
                "group"
            ),
        )
    )
    frequencies = elements.groupBy("group").agg(
        F.count("*").alias("n"), F.bool_or("stray").alias("wanted")
    )
    frequencies = scratch.save(
        frequencies.filter((F.col("n") > 1) & F.col("wanted")).drop("wanted")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "group")))["group"].alias(
        "groups"
    )
    sorted_sets = (
        lookup_join(elements, frequencies, ["group"])
        .groupBy("node", "stray", "size")
        .agg(rarest_first)
    )

    size = F.col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    n_remaining = F.col("n_shared") - F.col("place")
    max_match_size = (
        F.call_function(
            "div", n_remaining * (numerator + denominator), F.lit(numerator)
        )
        - size
    )
    prefixes = scratch.save(
        sorted_sets.withColumn("n_shared", F.size("groups").cast("long"))
        .select(
            "node",
            "stray",
            "size",
            "n_shared",
            F.posexplode("groups").alias("place", "group"),
        )
        .filter(n_remaining * denominator >= size * numerator)
        .select("group", "node", "stray", "size", max_match_size.alias("reach"))
    )
    return deduplicate_groups(scratch.save(_apply_size_filter(prefixes))).select(
        "group", "node"
    )


def deduplicate_groups(members: DataFrame) -> DataFrame:
    """Deduplicate groups with identical members, drop singletons, and add each group's ``size``."""
    distinct_groups = (
        members.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    return lookup_join(members, distinct_groups.select("group", "size"), ["group"])


def _apply_size_filter(prefixes: DataFrame) -> DataFrame:
    """Keep a set if some candidate is small enough to match it and some candidate allows its size."""

    def aggregate_bounds(condition: Column) -> Column:
        size, max_match_size = (
            F.when(condition, F.col(name)) for name in ("size", "reach")
        )
        return F.struct(F.min(size).alias("size"), F.max(max_match_size).alias("reach"))

    is_flagged = F.col("stray")
    bounds = prefixes.groupBy("group").agg(
        aggregate_bounds(F.lit(True)).alias("anyone"),
        aggregate_bounds(is_flagged).alias("strays"),
    )
    candidate_bounds = F.when(is_flagged, F.col("anyone")).otherwise(F.col("strays"))
    in_bounds = (candidate_bounds["size"] <= F.col("reach")) & (
        F.col("size") <= candidate_bounds["reach"]
    )
    return (
        lookup_join(prefixes, bounds, ["group"])
        .filter(in_bounds)
        .select("group", "node")
    )
