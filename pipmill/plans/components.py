"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long
chains converge in a roughly logarithmic number of steps, and a node's neighbours are only
aggregated and joined, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.keys import Keys
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import materialize


def label_components(
    nodes: DataFrame,
    node_column: str,
    input_edges: DataFrame,
    label_column: str,
    group_keys: Keys = (),
) -> DataFrame:
    """Add ``label_column`` with the minimum node ID in each node's connected component.

    ``input_edges`` has the columns ``a`` and ``b``. Node IDs are scoped to ``group_keys``.
    """
    edges = materialize(
        input_edges.filter(F.col("a") != F.col("b")).select(
            *group_keys,
            F.greatest("a", "b").alias("high"),
            F.least("a", "b").alias("low")
        )
    )
    while not _is_star_forest(edges, group_keys):
        # Two large-star steps per checkpoint roughly halve the checkpoints a long chain needs.
        large_star_edges = _large_star(_large_star(edges, group_keys), group_keys)
        edges = materialize(_small_star(large_star_edges, group_keys))
    roots = edges.select(
        *group_keys, F.col("high").alias(node_column), F.col("low").alias(label_column)
    )
    return lookup_join(nodes, roots, [*group_keys, node_column], "left").withColumn(
        label_column, F.coalesce(label_column, node_column)
    )


def _min_neighbours(edges: DataFrame, group_keys: Keys) -> DataFrame:
    return edges.groupBy(*group_keys, "high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, group_keys: Keys) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if lower."""
    min_neighbours = _min_neighbours(edges, group_keys).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, [*group_keys, "low"], "left")
    return joined.select(*group_keys, "high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, group_keys: Keys) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _min_neighbours(edges, group_keys), [*group_keys, "high"])
        .select(*group_keys, new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, group_keys: Keys) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        *group_keys, F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy(*group_keys, "node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()
