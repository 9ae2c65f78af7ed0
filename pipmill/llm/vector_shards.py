"""Partition vectors into overlapping shards and run exact blockwise comparisons of vector sets."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.llm.arrays import mix64, concat_ranges
from pipmill.llm.batches import build_list_array
from pipmill.llm.tables import ScratchTables
from pipmill.llm.vamana import fit_centroids
from pipmill.plans.joins import lookup_join
from pipmill.plans.scans import scan_sorted, total

_MAX_CHILDREN = 256
_BLOCK_VECTORS = 2048
# Tiling replicates each side once per block of the other, so use it only if one side has few blocks.
_MAX_REPLICAS = 2
_LOT_NUMBERS = 1 << 22

BlockComparator = Callable[[pa.Table, pa.Table], pa.Table]


def sort_by_node(table: pa.Table) -> pa.Table:
    """Sort by a hash of ``node``, giving a pseudorandom order that is stable across task retries."""
    return table.take(np.argsort(mix64(table["node"].to_numpy().view(np.uint64))))


def to_unit_vectors(table: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column to a float64 matrix with L2-normalized rows."""
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = flat.reshape(len(table), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_overlapping_shards(
    nodes: DataFrame,
    max_shard_size: int,
    overlap: int,
    sample_size: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``shard``, ``node`` and ``vector`` rows, with at most ``max_shard_size`` per shard.

    Each ``scope`` starts as one cell. An oversized cell is clustered on a sample of about
    ``sample_size`` vectors, and each of its vectors is assigned to the ``overlap`` nearest clusters
    with spare capacity, so even a dense region is split.
    """
    if max_shard_size < 16 * overlap:
        raise ValueError(
            "A shard must hold at least 16 times as many vectors as the overlap."
        )
    cells = nodes.select(F.col("scope").alias("shard"), "node", "vector")
    shards = []

    def fit_cell_centroids(sample: pa.Table) -> pa.Table:
        target_k = int(2.2 * overlap * sample["count"][0].as_py() / max_shard_size) + 1
        k = max(min(target_k, _MAX_CHILDREN), 4 * overlap)
        centroids = fit_centroids(to_unit_vectors(sort_by_node(sample)), k)
        cell = sample.select(["shard", "count"]).slice(0, 1)
        return cell.append_column(
            "centres", build_list_array(centroids.ravel(), [centroids.size])
        )

    def assign_shards(partition: pa.Table, fitted: pa.Table) -> pa.Table:
        if not len(partition):
            return partition.select(["shard", "node", "vector"])
        partition = sort_by_node(partition)
        vectors = to_unit_vectors(partition)
        centroids = fitted["centres"][0].values.to_numpy().reshape(-1, vectors.shape[1])
        row, child = _assign_with_capacity(vectors @ centroids.T, overlap)
        shard = mix64(
            mix64(partition["shard"].to_numpy().view(np.uint64))[row]
            + child.view(np.uint64)
        )
        members = partition.select(["node", "vector"]).take(row)
        return members.add_column(0, "shard", [shard.view(np.int64)])

    while True:
        oversized = scratch.save(
            cells.groupBy("shard").count().filter(F.col("count") > max_shard_size)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, shards, cells)
        shards.append(lookup_join(cells, oversized, ["shard"], "left_anti"))
        n_partitions = F.ceil(F.col("count") / sample_size)
        partition_id = F.pmod(F.xxhash64("node", "shard"), n_partitions)
        partitioned = lookup_join(cells, oversized, ["shard"]).withColumn(
            "part", partition_id
        )
        fitted = scratch.save(
            partitioned.filter(F.col("part") == 0)
            .groupBy("shard")
            .applyInArrow(
                fit_cell_centroids, "shard long, count long, centres array<double>"
            )
        ).withColumn("part", F.explode(F.sequence(F.lit(0), n_partitions - 1)))
        cogrouped = partitioned.groupBy("shard", "part").cogroup(
            fitted.groupBy("shard", "part")
        )
        cells = scratch.save(cogrouped.applyInArrow(assign_shards, cells.schema))


def _assign_with_capacity(
    scores: np.ndarray, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each row to its ``overlap`` highest-scoring columns with spare capacity.

    Each column is capped at twice the average load and accepts its highest-scoring rows first.
    """
    n, k = scores.shape
    capacity = np.full(k, -(-2 * overlap * n // k))
    remaining = np.full(n, overlap)
    rows = []
    columns = []
    while len(row := np.flatnonzero(remaining)):
        column = np.where(capacity > 0, scores[row], -np.inf).argmax(axis=1)
        order = np.lexsort([-scores[row, column], column])
        row, column = row[order], column[order]
        accepted = concat_ranges(0, np.bincount(column)) < capacity[column]
        row, column = row[accepted], column[accepted]
        scores[row, column] = -np.inf
        remaining[row] -= 1
        capacity -= np.bincount(column, minlength=k)
        rows.append(row)
        columns.append(column)
    return np.concatenate(rows), np.concatenate(columns)


def count_links_exactly(
    queries: DataFrame, targets: DataFrame, threshold: float, scratch: ScratchTables
) -> DataFrame:
    """Sum the ``copies`` of matching targets as ``n_links`` per query ``scope`` and ``node``.

    Queries are compared blockwise with the targets in the same ``scope``. A match is any other
    node with a cosine similarity of at least ``threshold``. Queries without links are omitted.
    """

    def count_links(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        linked = (
            to_unit_vectors(query_block) @ to_unit_vectors(target_block).T >= threshold
        )
        linked &= (
            query_block["node"].to_numpy()[:, None] != target_block["node"].to_numpy()
        )
        n_links = linked @ target_block["copies"].to_numpy()
        counts = pa.table(
            {"scope": query_block["scope"], "node": query_block["node"], "n": n_links}
        )
        return counts.filter(n_links > 0)

    sides = (
        side.select("scope", "node", "vector", "copies") for side in (queries, targets)
    )
    counts = _compare_blocks(
        *sides, count_links, "scope long, node long, n long", scratch
    )
    return counts.groupBy("scope", "node").agg(F.sum("n").alias("n_links"))


def find_nodes_in_radius(
    centres: DataFrame, nodes: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Pair each ``centre`` with every ``node`` in its ``scope`` within angular radius ``reach``."""

    def find_pairs(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        radius = query_block["reach"].to_numpy()[:, None]
        min_cosine = np.where(radius < np.pi, np.cos(radius), -np.inf)
        centre, node = np.nonzero(
            to_unit_vectors(query_block) @ to_unit_vectors(target_block).T >= min_cosine
        )
        return pa.table(
            {
                "centre": query_block["node"].take(centre),
                "node": target_block["node"].take(node),
            }
        )

    centres = centres.select("scope", F.col("centre").alias("node"), "vector", "reach")
    nodes = nodes.select("scope", "node", F.col("vector").cast("array<double>"))
    return _compare_blocks(
        centres, nodes, find_pairs, "centre long, node long", scratch
    )


def _compare_blocks(
    queries: DataFrame,
    targets: DataFrame,
    compare: BlockComparator,
    schema: str,
    scratch: ScratchTables,
) -> DataFrame:
    """Apply ``compare`` to every pair of query and target blocks in the same ``scope``.

    Shuffle volume stays linear in the size of the scope.
    """
    sides = queries.withColumn("asks", F.lit(True)).unionByName(
        targets.withColumn("asks", F.lit(False)), allowMissingColumns=True
    )
    n_blocks = F.least("n_asking", "n_asked")
    layout = sides.groupBy("scope").agg(
        F.ceil(F.count_if("asks") / _BLOCK_VECTORS).alias("n_asking"),
        F.ceil(F.count_if(~F.col("asks")) / _BLOCK_VECTORS).alias("n_asked"),
    )
    layout = scratch.save(layout.filter(n_blocks > 0))
    results = [
        _in_tiles(sides, layout.filter(n_blocks <= _MAX_REPLICAS), compare, schema)
    ]
    if not (large_scopes := layout.filter(n_blocks > _MAX_REPLICAS)).isEmpty():
        for batch in _iter_query_batches(
            lookup_join(queries, large_scopes, ["scope"], "left_semi"), scratch
        ):
            results.append(_in_place(batch, targets, compare, schema, scratch))
    return reduce(DataFrame.union, results)


def _iter_query_batches(
    queries: DataFrame, scratch: ScratchTables
) -> Iterator[pa.Table]:
    """Yield queries in scope order, in batches of about ``_LOT_NUMBERS`` vector components."""
    single_group = queries.withColumn("pool", F.lit(0))
    size = F.size("vector")
    cumulative = scan_sorted(
        single_group, ["pool"], ["scope", "node"], reached=total(size)
    )
    batch_col = F.floor((F.col("reached") - size) / _LOT_NUMBERS).alias("lot")
    batched = scratch.save(cumulative.select(*queries.columns, batch_col))
    for batch_id in range(batched.agg(F.max("lot")).first()[0] + 1):
        yield batched.filter(F.col("lot") == batch_id).toArrow()


def _in_place(
    lot: pa.Table,
    targets: DataFrame,
    compare: BlockComparator,
    schema: str,
    scratch: ScratchTables,
) -> DataFrame:
    """Broadcast a query batch and compare it with the targets in its scopes without a shuffle."""
    broadcast = targets.sparkSession.sparkContext.broadcast(lot)

    def split_blocks(table: pa.Table, scope: int) -> list[pa.Table]:
        in_scope = table.filter(table["scope"].to_numpy() == scope)
        return [
            in_scope.slice(start, _BLOCK_VECTORS)
            for start in range(0, len(in_scope), _BLOCK_VECTORS)
        ]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            for scope in table["scope"].unique().to_pylist():
                for query_block, target_block in product(
                    split_blocks(broadcast.value, scope), split_blocks(table, scope)
                ):
                    yield from compare(query_block, target_block).to_batches()

    scoped_targets = targets.filter(
        F.col("scope").isin(lot["scope"].unique().to_pylist())
    )
    result = scratch.save(scoped_targets.mapInArrow(compare_partition, schema))
    broadcast.unpersist()
    return result


def _in_tiles(
    sides: DataFrame, layout: DataFrame, compare: BlockComparator, schema: str
) -> DataFrame:
    """Shuffle each pair of query and target blocks in a scope into one tile and compare them."""
    is_query = F.col("asks")
    n_query_blocks = F.col("n_asking")
    n_target_blocks = F.col("n_asked")
    block = F.pmod(
        F.xxhash64("node", "asks"),
        F.when(is_query, n_query_blocks).otherwise(n_target_blocks),
    )
    tile_ids = F.transform(
        F.sequence(
            F.lit(0), F.when(is_query, n_target_blocks).otherwise(n_query_blocks) - 1
        ),
        lambda other: F.when(is_query, block * n_target_blocks + other).otherwise(
            other * n_target_blocks + block
        ),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        query_mask = tile["asks"].to_numpy()
        return compare(tile.filter(query_mask), tile.filter(~query_mask))

    tiled = lookup_join(sides, layout, ["scope"]).withColumn(
        "tile", F.explode(tile_ids)
    )
    return tiled.groupBy("scope", "tile").applyInArrow(compare_tile, schema)
