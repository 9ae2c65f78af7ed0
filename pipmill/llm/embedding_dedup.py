"""Group near-duplicate embeddings by cosine similarity, using a robust-pruned flat (Vamana) graph.

1. Identical vectors are deduplicated into nodes, which are assigned to overlapping cluster shards.
2. Each shard builds its own graph, and each node's adjacency lists are merged across shards.
3. Each shard is extended with the close neighbours added by the merge. Every node then runs a
   greedy search from the medoids, which expands for as long as it finds vectors in range.
4. Candidate pairs are verified in double precision.
5. Recall is audited against brute force, and a wider search is run if it is too low.

Pairs within a dense cluster of near-duplicates (``crowd`` in column names) are never materialized.
The search only connects the cluster, and its links are then counted exactly: in bulk where the
triangle inequality guarantees them, and by blockwise comparison otherwise. This includes links to
every outside vector that the cluster's centroid and radius cannot rule out.
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipmill.llm.arrays import owners, concat_ranges
from pipmill.llm.batches import build_list_array
from pipmill.llm.tables import ScratchTables, saved, scratch_tables
from pipmill.llm.vamana import build_graph, cosine_similarities, range_search
from pipmill.llm.vector_shards import (
    count_links_exactly,
    sort_by_node,
    build_overlapping_shards,
    to_unit_vectors,
    find_nodes_in_radius,
)
from pipmill.plans.components import label_components
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import repartition_fixed

# The search runs in single precision and must not miss a pair because of rounding error.
_FLOAT_TOLERANCE = 1e-4
_MAX_ATTEMPTS = 3
_AUDIT_SAMPLE_DIVISOR = 20


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for building and searching the graph index.

    A node belongs to a dense cluster if, in any one shard, it has at least ``crowd_links`` links or
    at least ``degree / 2`` graph edges that meet the similarity threshold.
    """

    shard_vectors: int = 2048
    overlap: int = 2
    degree: int = 20
    beam: int = 24
    crowd_links: int = 64
    sample_vectors: int = 8192


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
    min_recall: float = 0.9,
    audit_vectors: int = 4096,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) within each label by cosine similarity.

    Adds ``n_links``, the number of other rows with similarity of at least ``threshold``;
    ``component_id``, the smallest ``vec_id`` in the connected component; ``kept``, whether that is
    the row's own id; and ``audited_recall`` for the whole run. There are no false positive links.

    The audit samples 5% of the distinct vectors, but at least about ``audit_vectors``, and queries
    them against all rows. Recall is averaged over the queries that have true links; if none do, it
    is null, or 1 if all vectors were audited. Vectors inside dense clusters, linked to them and
    unrelated to them must each reach ``min_recall``. A RuntimeError is raised if recall is still
    too low after three progressively wider searches.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link. Each row counts as a vector, so
    duplicate rows link to each other. Null ids are ignored when choosing the smallest.
    """
    vector = F.col("embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists(vector, lambda x: x != 0)
    )
    scoped_embeddings = embeddings.withColumn(
        "_scope", F.when(is_valid, F.xxhash64("label", F.size(vector)))
    )
    with scratch_tables(embeddings.sparkSession) as scratch:
        nodes = scratch.save(
            scoped_embeddings.filter(F.col("_scope").isNotNull())
            .groupBy(F.col("_scope").alias("scope"), vector.alias("vector"))
            .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .sortWithinPartitions("first_id", "scope", "vector")
            .withColumn("node", F.monotonically_increasing_id())
        )
        for _ in range(_MAX_ATTEMPTS):
            linked_nodes = scratch.save(_link(nodes, threshold, settings, scratch))
            recall, worst_recall = _estimate_recall(
                linked_nodes, threshold, audit_vectors, scratch
            )
            if worst_recall >= min_recall:
                break
            settings = replace(
                settings, overlap=settings.overlap + 1, beam=2 * settings.beam
            )
        else:
            raise RuntimeError(
                f"The audited recall is only {worst_recall:.3f}; try larger shards."
            )
        component_ids = linked_nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        node_results = saved(
            lookup_join(linked_nodes, component_ids, ["component"]).select(
                F.col("scope").alias("_scope"),
                F.col("vector").alias("embedding"),
                (F.col("n_links") + F.col("copies") - 1).alias("n_links"),
                "component_id",
            )
        )
    annotated = lookup_join(
        scoped_embeddings.drop("n_links", "component_id"),
        node_results,
        ["_scope", "embedding"],
        "left",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return annotated.drop("_scope").withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
            "audited_recall": F.lit(recall).cast("double"),
        }
    )


def _link(
    nodes: DataFrame, threshold: float, settings: GraphSettings, scratch: ScratchTables
) -> DataFrame:
    """Add each node's ``component`` and ``n_links``, counting every copy of its linked nodes.

    ``in_crowd`` flags dense cluster members, and ``at_crowd`` flags both endpoints of their links.
    """
    search_results = scratch.save(
        repartition_fixed(
            _merge_shard_graphs(nodes, threshold, settings, scratch), ["shard"]
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, threshold, settings),
            "a long, b long, in_crowd boolean",
        )
    )
    dense_nodes = (
        search_results.filter("in_crowd")
        .select(F.col("a").alias("node"), "in_crowd")
        .distinct()
    )
    labelled_nodes = label_components(
        nodes, "node", search_results.select("a", "b").distinct(), "component"
    )
    labelled_nodes = scratch.save(
        labelled_nodes.join(dense_nodes, "node", "left").fillna({"in_crowd": False})
    )

    pairs = search_results.filter(~F.col("in_crowd"))
    symmetric_edges = (
        pairs.select("a", "b")
        .union(pairs.select("b", "a"))
        .toDF("node", "other")
        .distinct()
    )
    sparse_nodes = labelled_nodes.filter(~F.col("in_crowd"))
    neighbours = sparse_nodes.selectExpr("node AS other", "copies AS n_links")
    sparse_edges = lookup_join(
        lookup_join(symmetric_edges, neighbours, ["other"]),
        sparse_nodes.select("node"),
        ["node"],
    )
    link_counts = sparse_edges.select("node", "n_links", F.lit(False).alias("at_crowd"))
    if not labelled_nodes.filter("in_crowd").isEmpty():
        exact = scratch.save(
            _count_dense_cluster_links(labelled_nodes, threshold, scratch)
        )
        link_counts = link_counts.unionByName(
            exact.select("node", "n_links", F.lit(True).alias("at_crowd"))
        )
        labelled_nodes = _merge_dense_clusters(labelled_nodes, exact, scratch)
    link_totals = link_counts.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.bool_or("at_crowd").alias("at_crowd")
    )
    return labelled_nodes.join(link_totals, "node", "left").fillna(
        {"n_links": 0, "at_crowd": False}
    )


def _merge_dense_clusters(
    labelled_nodes: DataFrame, exact: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Merge each node's ``component`` with that of every dense cluster (``crowd``) it links to."""
    component_edges = scratch.save(
        lookup_join(exact, labelled_nodes.select("node", "component"), ["node"])
        .filter(F.col("component") != F.col("crowd"))
        .selectExpr("component AS a", "crowd AS b")
        .distinct()
    )
    if component_edges.isEmpty():
        return labelled_nodes
    merged = label_components(labelled_nodes, "component", component_edges, "united")
    return merged.drop("component").withColumnRenamed("united", "component")


def _merge_shard_graphs(
    nodes: DataFrame, threshold: float, settings: GraphSettings, scratch: ScratchTables
) -> DataFrame:
    """Build a graph per shard and return each shard's nodes with edges merged across shards.

    Close neighbours from other shards are included as halo nodes, flagged by ``is_guest``.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = sort_by_node(shard)
        vectors = to_unit_vectors(shard).astype(np.float32)
        node_ids = shard["node"].to_numpy()
        graph = build_graph(vectors, settings.degree, settings.beam)
        src, slot = np.nonzero(graph >= 0)
        dst = graph[src, slot]
        is_close = (
            cosine_similarities(vectors, src, dst) >= threshold - _FLOAT_TOLERANCE
        )
        # A dense node's halo would bloat the shards. Its links are counted exactly with its cluster.
        is_dense = 2 * np.bincount(src, is_close, len(node_ids)) >= settings.degree
        is_close &= ~is_dense[src]
        adjacency_lists = {
            name: build_list_array(
                node_ids[dst[mask]], np.bincount(src[mask], minlength=len(node_ids))
            )
            for name, mask in (("edges", slice(None)), ("close", is_close))
        }
        return pa.table(
            {"shard": shard["shard"], "node": node_ids, "is_dense": is_dense}
            | adjacency_lists
        )

    def union_arrays(column_name: str) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(column_name))).alias(
            column_name
        )

    shards = build_overlapping_shards(
        nodes,
        settings.shard_vectors,
        settings.overlap,
        settings.sample_vectors,
        scratch,
    )
    graph = scratch.save(
        repartition_fixed(shards, ["shard"])
        .groupBy("shard")
        .applyInArrow(
            build_shard_graph,
            "shard long, node long, is_dense boolean, edges array<long>, close array<long>",
        )
        .groupBy("node")
        .agg(
            F.collect_list("shard").alias("shards"),
            F.bool_or("is_dense").alias("is_dense"),
            union_arrays("edges"),
            union_arrays("close"),
        )
    )
    shard_assignments = (
        graph.withColumn("shard", F.explode("shards"))
        .select(
            "shard",
            F.posexplode(F.array_prepend("close", F.col("node"))).alias("nth", "node"),
        )
        .groupBy("shard", "node")
        .agg((F.min("nth") > 0).alias("is_guest"))
    )
    node_attributes = nodes.select("node", "vector").join(
        graph.select("node", "edges", "is_dense"), "node"
    )
    return lookup_join(shard_assignments, node_attributes, ["node"])


def _search_shard(
    shard: pa.Table, threshold: float, settings: GraphSettings
) -> pa.Table:
    """Return the verified pairs in a shard.

    Pairs within a dense cluster are replaced by one row per member, linking it to the cluster root.
    """
    shard = sort_by_node(shard).sort_by("is_guest")
    vectors = to_unit_vectors(shard)
    node_ids = shard["node"].to_numpy()
    degrees = pc.list_value_length(shard["edges"]).to_numpy()
    graph = np.full((len(shard), degrees.max()), -1, np.int32)
    local_idx = pc.index_in(pc.list_flatten(shard["edges"]), shard["node"]).fill_null(
        -1
    )
    graph[owners(degrees), concat_ranges(0, degrees)] = local_idx.to_numpy()
    a, b = range_search(
        vectors.astype(np.float32),
        graph,
        n_queries=len(shard) - pc.sum(shard["is_guest"]).as_py(),
        least=threshold - _FLOAT_TOLERANCE,
        beam=settings.beam,
        enough=settings.crowd_links,
    )
    n_candidates = np.maximum(
        *(np.bincount(endpoints, minlength=len(shard)) for endpoints in (a, b))
    )
    is_dense = (n_candidates >= settings.crowd_links) | shard["is_dense"].to_numpy()
    is_verified = cosine_similarities(vectors, a, b) >= threshold
    both_dense = is_dense[a] & is_dense[b]
    roots = _connected_components(
        len(shard), a[is_verified & both_dense], b[is_verified & both_dense]
    )
    a, b = a[is_verified & ~both_dense], b[is_verified & ~both_dense]
    return pa.table(
        {
            "a": np.append(np.maximum(node_ids[a], node_ids[b]), node_ids[is_dense]),
            "b": np.append(
                np.minimum(node_ids[a], node_ids[b]), node_ids[roots[is_dense]]
            ),
            "in_crowd": np.repeat([False, True], [len(a), is_dense.sum()]),
        }
    )


def _connected_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    roots = np.arange(n, dtype=a.dtype)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _count_dense_cluster_links(
    labelled_nodes: DataFrame, threshold: float, scratch: ScratchTables
) -> DataFrame:
    """Count dense cluster links at both endpoints, as rows of ``crowd``, ``node`` and ``n_links``.

    A dense cluster consists of the dense nodes of one component. Any two nodes within half the
    threshold angle of its centroid are linked, so this core is counted without comparisons. Border
    nodes outside the core are compared with the whole cluster, as are external candidates: other
    nodes within the cluster's radius plus the threshold angle.
    """
    threshold_angle = float(np.arccos(np.clip(threshold, -1, 1)))
    members = labelled_nodes.filter("in_crowd").withColumnRenamed("component", "crowd")
    centroids = scratch.save(_compute_centroids(members))
    columns = ["crowd", "node", "vector", "copies"]
    centroid_angle = _angle_between(F.col("vector"), F.col("centre")).alias("offset")
    members = scratch.save(
        lookup_join(members, centroids, ["scope", "crowd"]).select(
            *columns, centroid_angle
        )
    )

    search_radii = members.groupBy("crowd").agg(
        (F.max("offset") + threshold_angle + _FLOAT_TOLERANCE).alias("reach")
    )
    radius_queries = centroids.join(search_radii, "crowd").selectExpr(
        "scope", "crowd AS centre", "centre AS vector", "reach"
    )
    nearby_nodes = find_nodes_in_radius(
        radius_queries, labelled_nodes, scratch
    ).withColumnRenamed("centre", "crowd")
    cluster_id = F.col("crowd")
    # Two linked clusters fall within each other's search radius, but must be compared only once.
    is_candidate = ~F.col("in_crowd") | (F.col("component") > cluster_id)
    candidates = scratch.save(
        lookup_join(nearby_nodes, labelled_nodes, ["node"])
        .filter(is_candidate)
        .select(columns)
    )

    in_core = F.col("offset") <= threshold_angle / 2 - _FLOAT_TOLERANCE
    core = members.filter(in_core)
    border = members.filter(~in_core)
    core_sizes = core.groupBy("crowd").agg(F.sum("copies").alias("size"))
    link_counts = lookup_join(core, core_sizes, ["crowd"]).select(
        "crowd", "node", (F.col("size") - F.col("copies")).alias("n_links")
    )

    def union_with_scopes(*dfs: DataFrame) -> DataFrame:
        scoped_dfs = (
            df.select(*columns, (3 * cluster_id + i).alias("scope"))
            for i, df in enumerate(dfs)
        )
        return reduce(DataFrame.union, scoped_dfs)

    if not (non_core := border.select(columns).union(candidates)).isEmpty():
        queries = union_with_scopes(non_core, core, border)
        targets = union_with_scopes(members, non_core, candidates)
        pairwise_counts = count_links_exactly(queries, targets, threshold, scratch)
        link_counts = link_counts.union(
            pairwise_counts.selectExpr("scope DIV 3", "node", "n_links")
        )
    return link_counts.filter(F.col("n_links") > 0)


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return each cluster's mean vector as ``centre``, or an arbitrary direction if it is zero."""
    mean = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    centroid = F.when(F.exists(mean, lambda x: x != 0), mean)
    return (
        members.select("scope", "crowd", F.posexplode("vector").alias("axis", "value"))
        .groupBy("scope", "crowd", "axis")
        .agg(F.avg("value").alias("value"))
        .groupBy("scope", "crowd")
        .agg(
            centroid.otherwise(F.array_repeat(F.lit(1.0), F.size(mean))).alias("centre")
        )
    )


def _angle_between(a: Column, b: Column) -> Column:
    """Return the angle between two vectors in radians, or pi if it is undefined."""

    def dot(a: Column, b: Column) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)

    cosine = F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b)))
    safe_cosine = F.coalesce(F.nanvl(cosine, F.lit(-1.0)), F.lit(-1.0))
    return F.acos(F.greatest(F.least(safe_cosine, F.lit(1.0)), F.lit(-1.0)))


def _estimate_recall(
    linked_nodes: DataFrame,
    threshold: float,
    audit_vectors: int,
    scratch: ScratchTables,
) -> tuple[float | None, float]:
    """Return the mean recall over a sample of nodes, and the lowest mean recall of any stratum.

    Nodes are stratified by ``in_crowd`` and ``at_crowd``. Dense cluster links are exact, so an
    overall mean alone would hide links that the search misses elsewhere.
    """
    n_nodes = max(linked_nodes.count(), 1)
    sample_size = max(audit_vectors, n_nodes / _AUDIT_SAMPLE_DIVISOR)
    sample = linked_nodes.filter(F.pmod(F.xxhash64("vector"), n_nodes) < sample_size)
    ground_truth = count_links_exactly(sample, linked_nodes, threshold, scratch).filter(
        F.col("n_links") > 0
    )
    strata = (
        sample.join(ground_truth.selectExpr("node", "n_links AS n_true"), "node")
        .groupBy("in_crowd", "at_crowd")
        .agg(
            F.sum(F.col("n_links") / F.col("n_true")).alias("found"),
            F.count("*").alias("n"),
        )
        .collect()
    )
    if not strata:
        return 1.0 if sample_size >= n_nodes else None, 1.0
    recall = sum(stratum.found for stratum in strata) / sum(
        stratum.n for stratum in strata
    )
    return recall, min(stratum.found / stratum.n for stratum in strata)
