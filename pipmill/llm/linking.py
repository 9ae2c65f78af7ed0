"""Find connected components within groups from a pairwise predicate, without materializing pairs.

Within a task, a member is only compared with unvisited members, so a group of duplicates needs one
comparison per member. A group too large for one task is salted into blocks, with the same leader
replicated to each. Members connected to the leader already share a component. Only the unmatched
members (flagged ``stray``) must be compared with the other blocks, in tiles of two blocks each.
This is quadratic when many members are unmatched, so callers can supply a fallback for such groups.
Every pair that could merge two components is compared.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.llm.arrays import run_start_mask
from pipmill.llm.tables import ScratchTables, compute_shard_count
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import repartition_fixed

# Small blocks spread a skewed group at no cost in the first pass; only tiles benefit from large ones.
_SALT_REFINEMENT_FACTOR = 8

# Maps pivot and member row indices to a mask of linked pairs. Each group has one pivot at a time.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the predicate for one task's rows, given each row's zero-based group index.
TestFactory = Callable[[pa.Table, np.ndarray], PairPredicate]


def connect_groups(
    members: DataFrame,
    make_predicate: TestFactory,
    block_weight: int,
    scratch: ScratchTables,
    skew_fallback: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``a``, ``b`` that form the same components as all linked pairs within groups.

    ``members`` is a materialized table of ``group``, ``node``, ``weight``, ``centrality`` and any
    columns the predicate reads. The most central member is the leader of an oversized group; this
    choice only affects performance. ``skew_fallback`` replaces tiling for groups whose unmatched
    members exceed one first-pass block. It receives all members of those groups, with the unmatched
    ones flagged ``stray``, and returns their edges.
    """
    spark = members.sparkSession
    columns = members.columns

    def count_blocks(weight: Column) -> Column:
        return F.ceil(F.zeroifnull(weight) / block_weight)

    def compute_edges(df: DataFrame, total_weight: int) -> DataFrame:
        shard = F.pmod(
            F.xxhash64("group", "tile"),
            compute_shard_count(spark, total_weight, block_weight),
        )
        by_shard = repartition_fixed(df.withColumn("shard", shard), ["shard"]).groupBy(
            "shard"
        )
        schema = "group long, a long, b long, stray boolean"
        return scratch.save(
            by_shard.applyInArrow(
                lambda rows: _build_spanning_edges(rows, make_predicate), schema
            )
        )

    oversized_groups = (
        members.groupBy("group")
        .agg(
            count_blocks(F.sum("weight") * _SALT_REFINEMENT_FACTOR).alias("n_blocks"),
            F.max_by("node", F.struct("centrality", F.xxhash64("node", "group"))).alias(
                "leader"
            ),
        )
        .filter(F.col("n_blocks") > 1)
    )
    is_leader = F.col("node") == F.col("leader")
    hashed_block = F.array(F.pmod(F.xxhash64("node"), F.coalesce("n_blocks", F.lit(1))))
    blocks = F.when(is_leader, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        hashed_block
    )
    salted = lookup_join(members, oversized_groups, ["group"], "left").select(
        *columns,
        F.explode(blocks).alias("tile"),
        F.coalesce(is_leader, F.lit(False)).alias("leads")
    )
    initial_edges = compute_edges(salted, members.agg(F.sum("weight")).first()[0] or 0)
    unmatched = initial_edges.filter("stray").select(
        "group", F.col("a").alias("node"), "stray"
    )
    if unmatched.isEmpty():
        return initial_edges.select("a", "b")

    pending = lookup_join(
        members, unmatched.select("group").distinct(), ["group"], "left_semi"
    )
    pending = scratch.save(pending.join(unmatched, ["group", "node"], "left"))
    edges = initial_edges.select("a", "b")
    if skew_fallback is not None:
        unmatched_weights = (
            pending.filter("stray")
            .groupBy("group")
            .agg(F.sum("weight").alias("burden"))
        )
        skewed = unmatched_weights.filter(
            F.col("burden") * _SALT_REFINEMENT_FACTOR > block_weight
        ).select("group")
        if not skewed.isEmpty():
            edges = edges.union(
                skew_fallback(lookup_join(pending, skewed, ["group"], "left_semi"))
            )
            pending = scratch.save(lookup_join(pending, skewed, ["group"], "left_anti"))
            if pending.isEmpty():
                return edges
    block_counts = pending.groupBy("group").agg(
        count_blocks(F.sum(F.when(F.col("stray"), F.col("weight")))).alias("n_stray"),
        count_blocks(F.sum(F.when(F.isnull("stray"), F.col("weight")))).alias("n_led"),
    )
    # Unmatched members fill a group's first blocks, and every tile includes at least one such block.
    n_unmatched_blocks = F.col("n_stray")
    n_blocks = F.col("n_stray") + F.col("n_led")
    salt = F.xxhash64("node")
    block = F.when(F.col("stray"), F.pmod(salt, n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + F.pmod(salt, "n_led")
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(F.col("stray"), n_blocks).otherwise(n_unmatched_blocks) - 1
    )
    tiles = F.transform(
        F.array_remove(other_blocks, block),
        lambda other: F.least(block, other) * n_blocks + F.greatest(block, other),
    )
    tiled = lookup_join(pending, block_counts, ["group"]).select(
        *columns, F.explode(tiles).alias("tile"), F.lit(False).alias("leads")
    )
    n_tiles = block_counts.agg(F.sum(n_unmatched_blocks * n_blocks)).first()[0]
    return edges.union(compute_edges(tiled, n_tiles * block_weight).select("a", "b"))


def find_component_roots(group: np.ndarray, is_linked: PairPredicate) -> np.ndarray:
    """Return the first row index of each row's component, by breadth-first search of all groups at once."""
    root = np.arange(len(group))
    unvisited, frontier = root.copy(), root[:0]
    pivot_by_group = np.zeros(len(group), np.int64)
    while len(unvisited):
        candidates = np.concatenate([frontier, unvisited])
        groups, first_indices = np.unique(group[candidates], return_index=True)
        pivot_by_group[groups] = candidates[first_indices]
        frontier = frontier[pivot_by_group[group[frontier]] != frontier]
        unvisited = unvisited[pivot_by_group[group[unvisited]] != unvisited]
        pivots = pivot_by_group[group[unvisited]]
        linked = is_linked(pivots, unvisited)
        root[unvisited[linked]] = root[pivots[linked]]
        frontier = np.concatenate([frontier, unvisited[linked]])
        unvisited = unvisited[~linked]
    return root


def _build_spanning_edges(rows: pa.Table, make_predicate: TestFactory) -> pa.Table:
    """Link each member to its component's smallest node, and flag those not connected to the leader."""
    rows = rows.sort_by(
        [("group", "ascending"), ("tile", "ascending"), ("leads", "descending")]
    )
    group, tile, node, is_leader = (
        rows[c].to_numpy() for c in ("group", "tile", "node", "leads")
    )
    is_tile_start = run_start_mask(group, tile)
    tile_idx = np.cumsum(is_tile_start) - 1
    root = find_component_roots(tile_idx, make_predicate(rows, tile_idx))
    min_node = node.copy()
    np.minimum.at(min_node, root, node)
    tile_start = np.flatnonzero(is_tile_start)[tile_idx]
    is_unmatched = is_leader[tile_start] & (root != tile_start)
    edges = pa.table(
        {"group": group, "a": node, "b": min_node[root], "stray": is_unmatched}
    )
    return edges.filter(is_unmatched | (node != min_node[root]))
