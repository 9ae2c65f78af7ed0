"""Detect near-duplicate signals: runs on the same market with nearly the same entry minutes.

The similarity join is exact but avoids an all-pairs comparison within a market:

1. Runs with identical signals are deduplicated to one representative, their ``leader``.
2. Prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
   pairs two representatives only if they share one of their less frequent minutes. The most
   frequent minutes fall outside the prefix and generate no candidate pairs.
3. The shared minutes of each candidate pair are counted, one time segment at a time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.keys import MARKET_KEYS, RUN_ID_KEYS
from pipmill.plans import scans
from pipmill.plans.components import label_components
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import repartition_fixed, materialize

_MINUTE_KEY = (*MARKET_KEYS, "minute")

# Prevents floating-point error from pushing a bound such as 2/3 * 3 above an integer.
_TOLERANCE = 1e-6

# Approximate number of runs per tile (salt bucket) when pairing runs that share an entry minute.
_RUNS_PER_TILE = 128

# Signals are compared in segments of about three months to bound array sizes.
_SEGMENT_MINUTES = 2**17


def find_overlapping_pairs(
    entries: DataFrame, runs: DataFrame, min_overlap: float = 0.5
) -> DataFrame:
    """Find all run pairs whose entry minutes have a Jaccard similarity of at least ``min_overlap``."""
    members, edges = _build_overlap_graph(entries, runs, min_overlap)
    self_edges = members.filter(F.col("run_id") == F.col("leader")).select(
        F.col("leader").alias("a"),
        F.col("leader").alias("b"),
        F.col("size").alias("n_shared"),
        F.lit(1.0).alias("overlap"),
    )
    with_tile_counts = members.withColumn(
        "n_tiles", F.ceil(F.col("n_copies") / _RUNS_PER_TILE)
    )
    representatives = with_tile_counts.filter(F.col("run_id") == F.col("leader"))
    tiles = with_tile_counts.groupBy(
        "leader", F.pmod(F.xxhash64("run_id"), F.col("n_tiles"))
    ).agg(F.collect_list("run_id"))
    # Expand duplicates one pair of tiles at a time, so no single task generates all of a group's pairs.
    pairs = edges.unionByName(self_edges)
    for side, extra_columns in (("a", MARKET_KEYS), ("b", ())):
        tile_counts = representatives.select(
            F.col("leader").alias(side), "n_tiles", *extra_columns
        )
        tile = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
        tiled_pairs = (
            lookup_join(pairs, tile_counts, [side])
            .withColumn(f"tile_{side}", tile)
            .drop("n_tiles")
        )
        side_tiles = tiles.toDF(side, f"tile_{side}", f"runs_{side}")
        pairs = lookup_join(tiled_pairs, side_tiles, [side, f"tile_{side}"])
    return (
        repartition_fixed(pairs, ["a", "b", "tile_a", "tile_b"])
        .withColumn("one", F.explode("runs_a"))
        .withColumn("other", F.explode("runs_b"))
        .filter((F.col("a") != F.col("b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("run_a"),
            F.greatest("one", "other").alias("run_b"),
            *MARKET_KEYS,
            "n_shared",
            "overlap",
        )
    )


def cluster_runs(
    entries: DataFrame, runs: DataFrame, min_overlap: float = 0.5
) -> DataFrame:
    """Cluster runs into the connected components of the overlap graph.

    Runs with identical signals are counted rather than expanded into pairs.
    """
    members, edges = _build_overlap_graph(entries, runs, min_overlap)
    representatives = members.filter(F.col("run_id") == F.col("leader")).select(
        "leader", "n_copies"
    )
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("near", "leader")
    )
    neighbour_counts = (
        lookup_join(symmetric_edges, representatives, ["leader"])
        .groupBy(F.col("near").alias("leader"))
        .agg(F.sum("n_copies").alias("n_linked"))
    )
    labelled = label_components(members, "leader", edges, "family_id")
    cluster_sizes = labelled.groupBy("family_id").agg(F.count("*").alias("family_size"))
    degree = F.col("n_copies") - 1 + F.zeroifnull("n_linked")
    with_sizes = lookup_join(labelled, cluster_sizes, ["family_id"])
    return lookup_join(with_sizes, neighbour_counts, ["leader"], "left").select(
        "run_id", "family_id", "family_size", degree.alias("n_links")
    )


def _build_overlap_graph(
    entries: DataFrame, runs: DataFrame, min_overlap: float
) -> tuple[DataFrame, DataFrame]:
    if not 0 < min_overlap <= 1:
        raise ValueError(
            f"min_overlap must be above 0 and at most 1, not {min_overlap}"
        )
    entry_minutes = entries.select(
        "run_id", F.floor(F.col("entry_epoch") / 60).alias("minute")
    )
    signals = materialize(
        lookup_join(
            entry_minutes.distinct(), runs.select("run_id", *MARKET_KEYS), RUN_ID_KEYS
        )
    )
    members = materialize(_deduplicate_signals(signals))
    representatives = members.filter(F.col("run_id") == F.col("leader")).select(
        "run_id", "size"
    )
    return members, materialize(
        _find_similar_pairs(
            lookup_join(signals, representatives, RUN_ID_KEYS), min_overlap
        )
    )


def _deduplicate_signals(signals: DataFrame) -> DataFrame:
    """Return each run's signal ``size`` and the ``leader`` and ``n_copies`` of its duplicate group.

    Signals are identified by their size and an order-independent 128-bit fingerprint.
    """
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "minute")) for seed in (0, 1)]
    fingerprints = signals.groupBy("run_id", *MARKET_KEYS).agg(
        F.count("*").alias("size"), F.array(*hashes).alias("fingerprint")
    )
    dedup_keys = [*MARKET_KEYS, "size", "fingerprint"]
    duplicate_groups = fingerprints.groupBy(*dedup_keys).agg(
        F.min("run_id").alias("leader"), F.count("*").alias("n_copies")
    )
    return fingerprints.join(duplicate_groups, dedup_keys).drop("fingerprint")


def _find_similar_pairs(signals: DataFrame, min_overlap: float) -> DataFrame:
    """Find the pairs ``a``, ``b`` of deduplicated signals whose similarity meets ``min_overlap``."""
    minute_counts = (
        signals.groupBy(*_MINUTE_KEY)
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    shared_minutes = lookup_join(signals, minute_counts, _MINUTE_KEY).withColumn(
        "rarity", -F.col("crowd")
    )
    ranked_minutes = scans.with_row_number(
        shared_minutes, RUN_ID_KEYS, ["rarity", "minute"], "rank", start=1
    )
    segments = ranked_minutes.groupBy(
        "run_id", F.floor(F.col("minute") / _SEGMENT_MINUTES).alias("stretch")
    ).agg(F.collect_list("minute").alias("minutes"))

    def alias_segments(side: str) -> DataFrame:
        return segments.withColumnsRenamed(
            {"run_id": side, "minutes": f"minutes_{side}"}
        )

    with_segments_a = lookup_join(
        _candidates(ranked_minutes, min_overlap), alias_segments("a"), ["a"]
    )
    jaccard = F.col("n_shared") / (F.col("both_sizes") - F.col("n_shared"))
    return (
        lookup_join(with_segments_a, alias_segments("b"), ["b", "stretch"])
        .groupBy("a", "b", "both_sizes")
        .agg(
            F.sum(F.size(F.array_intersect("minutes_a", "minutes_b"))).alias("n_shared")
        )
        .select("a", "b", "n_shared", jaccard.alias("overlap"))
        .filter(F.col("overlap") >= min_overlap)
    )


def _candidates(ranked_minutes: DataFrame, min_overlap: float) -> DataFrame:
    """Generate candidate pairs of a smaller signal ``a`` and a larger ``b`` by prefix filtering.

    Two signals that share k minutes must share one outside the k - 1 most frequent of either.
    Meeting the threshold implies k >= t * size for the larger signal and k >= 2t / (1 + t) * size
    for the smaller, where t is ``min_overlap``.
    """
    join_keys = [*_MINUTE_KEY, "tile"]
    n_tiles = F.ceil(F.col("crowd") / _RUNS_PER_TILE)

    def select_prefix(side: str, min_shared_fraction: float, tile: Column) -> DataFrame:
        prefix = ranked_minutes.filter(
            F.col("rank") + _TOLERANCE >= F.col("size") * min_shared_fraction
        )
        tiled = prefix.withColumn("tile", tile)
        return tiled.selectExpr(*join_keys, f"run_id AS {side}", f"size AS size_{side}")

    hashed_tile = F.pmod(F.xxhash64("run_id"), n_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1))
    smaller_prefixes = select_prefix(
        "a", 2 * min_overlap / (1 + min_overlap), hashed_tile
    )
    larger_prefixes = select_prefix("b", min_overlap, all_tiles)
    size_a, size_b = F.col("size_a"), F.col("size_b")
    pairs = (
        repartition_fixed(smaller_prefixes, join_keys)
        .join(repartition_fixed(larger_prefixes, join_keys), join_keys)
        .filter((size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b"))))
        .filter(size_a + _TOLERANCE >= size_b * min_overlap)
        .select("a", "b", (size_a + size_b).alias("both_sizes"))
    )
    return repartition_fixed(pairs.distinct(), ["b", "a"])
