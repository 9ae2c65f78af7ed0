import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pipmill.llm import embedding_dedup, queries, vector_shards
from pipmill.llm.embedding_dedup import GraphSettings, find_similar_vectors
from pipmill.llm.tables import scratch_tables
from pipmill.llm.vamana import build_graph, range_search, robust_prune
from pipmill.llm.vector_shards import build_overlapping_shards
from tests.llm.brute_force import cosine_links, connected_components

NO_DIFFERENCE = {"link_ends": 0, "components": 0}


def normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def sample_at_cosine(centres: np.ndarray, cosine: float, rng) -> np.ndarray:
    """Sample one unit vector per centre with exactly the given cosine similarity to it."""
    noise = rng.normal(size=centres.shape)
    orthogonal = normalize(noise - np.vecdot(noise, centres)[:, None] * centres)
    return normalize(cosine * centres + (1 - cosine**2) ** 0.5 * orthogonal)


@pytest.fixture(scope="module")
def planted() -> np.ndarray:
    """Random vectors plus pairs either side of cosine 0.93, duplicates, a chain and three clusters."""
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(1500, 32)))
    chain = [base[500:501]]
    for _ in range(30):
        chain.append(sample_at_cosine(chain[-1], 0.95, rng))
    nearby_centre = sample_at_cosine(base[600:601], 0.95, rng)
    clusters = [
        (base[600:601], 700, 0.995),
        (nearby_centre, 150, 0.995),
        (base[700:701], 200, 0.965),
    ]
    parts = [
        base,
        sample_at_cosine(base[:200], 0.935, rng),
        sample_at_cosine(base[200:400], 0.925, rng),
    ]
    parts += [base[400:420].repeat(3, axis=0), *chain[1:]]
    parts += [
        sample_at_cosine(centre.repeat(n, axis=0), cosine, rng)
        for centre, n, cosine in clusters
    ]
    return rng.permutation(np.vstack(parts))


def make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": list(vectors),
        "label": labels,
    }
    return spark.createDataFrame(pa.table(columns))


def test_robust_prune_drops_occluded_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.3])
    vectors = normalize(np.column_stack([np.cos(angles), np.sin(angles)]))
    neighbours = robust_prune(
        vectors, np.tile([3, 2, 1, 1, 0, -1], (4, 1)), degree=3, alpha=1.2
    )
    assert neighbours[0].tolist() == [1, 3, -1]


def test_range_search_finds_similar_pairs_within_shard(planted):
    vectors = planted[:1200]
    adjacency = np.zeros((1200, 1200), bool)
    adjacency[
        range_search(vectors, build_graph(vectors, 20, 24), 1200, 0.93, 24, 1200)
    ] = True
    assert not (adjacency & ~cosine_links(vectors, np.zeros(1200), 0.9299)).any()
    assert adjacency[cosine_links(vectors, np.zeros(1200), 0.93)].mean() > 0.99


def test_dense_cluster_is_split_into_overlapping_shards(spark, planted):
    nodes = make_embeddings_df(spark, planted, np.zeros(len(planted), int)).toDF(
        "node", "vector", "scope"
    )
    with scratch_tables(spark) as scratch:
        shards = (
            build_overlapping_shards(nodes, 32, 2, 1000, scratch)
            .select("shard", "node")
            .toPandas()
        )
    assert shards.groupby("shard").size().max() <= 32
    assert (shards.groupby("node").shard.nunique() >= 2).sum() == len(planted)


@pytest.mark.usefixtures("as_if_huge")
def test_exact_link_counts_do_not_replicate_targets_of_large_scopes(spark, monkeypatch):
    monkeypatch.setattr(vector_shards, "_BLOCK_VECTORS", 16)
    monkeypatch.setattr(vector_shards, "_LOT_NUMBERS", 500)
    tiled_rows, batches = [], []
    in_tiles = vector_shards._in_tiles
    in_place = vector_shards._in_place
    monkeypatch.setattr(
        vector_shards,
        "_in_tiles",
        lambda *args: tiled_rows.extend(args[1].collect()) or in_tiles(*args),
    )
    monkeypatch.setattr(
        vector_shards,
        "_in_place",
        lambda *args: batches.append(args[0]) or in_place(*args),
    )
    vectors = np.random.default_rng(0).normal(size=(1000, 3))
    node_ids = np.arange(1000)
    scopes = np.repeat([0, 1, 2], [600, 340, 60])
    columns = {
        "scope": scopes,
        "node": node_ids,
        "vector": list(vectors),
        "copies": node_ids % 3 + 1,
    }
    targets_df = spark.createDataFrame(pa.table(columns))

    with scratch_tables(spark) as scratch:
        query_df = targets_df.where("node % 3 = 0")
        actual = vector_shards.count_links_exactly(
            query_df, targets_df, 0.9, scratch
        ).collect()

    counts = cosine_links(vectors, scopes, 0.9) @ columns["copies"]
    assert sorted(actual) == [
        (scopes[n], n, counts[n]) for n in node_ids[::3] if counts[n]
    ]
    assert [row.scope for row in tiled_rows] == [2] and list(map(len, batches)) == [
        167,
        147,
    ]


def test_links_have_no_false_positives_and_high_recall(spark, planted):
    labels = (np.arange(len(planted)) % 7 == 0).astype(np.int32)
    true_links = cosine_links(planted, labels, 0.93)
    result = find_similar_vectors(
        make_embeddings_df(spark, planted, labels), 0.93, GraphSettings(512)
    )
    actual = result.orderBy("vec_id").toPandas()
    n_true = true_links.sum(axis=1)
    recall = (actual.n_links[n_true > 0] / n_true[n_true > 0]).mean()
    assert (actual.n_links <= n_true).all()
    assert recall > 0.97 and actual.audited_recall[0] == pytest.approx(recall, abs=0.01)
    assert actual.n_links[n_true == 1].mean() > 0.9
    true_components = connected_components(true_links)
    assert (true_components[actual.component_id] == true_components).all()
    assert (actual.component_id == true_components).mean() > 0.97
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def count_differences(
    spark, vectors: np.ndarray, settings: GraphSettings
) -> dict[str, int]:
    """Count link endpoints and component IDs that differ from brute force, without widening the search."""
    labels = np.zeros(len(vectors), np.int32)
    true_links = cosine_links(vectors, labels, 0.93)
    result = find_similar_vectors(
        make_embeddings_df(spark, vectors, labels), 0.93, settings, min_recall=0
    )
    actual = result.orderBy("vec_id").toPandas()
    return {
        "link_ends": int((actual.n_links - true_links.sum(axis=1)).abs().sum()),
        "components": int(
            (actual.component_id != connected_components(true_links)).sum()
        ),
    }


def test_two_clusters_are_connected_by_their_closest_pair(spark):
    rng = np.random.default_rng(2)
    clusters = []
    for centre in normalize(rng.normal(size=(3, 64)))[:, None]:
        centroids = centre, sample_at_cosine(centre, 0.915, rng)
        left, right = (
            sample_at_cosine(centroid.repeat(400, axis=0), 0.99, rng)
            for centroid in centroids
        )
        while (left @ right.T).max() < 0.9301:
            right = normalize(right + 0.001 * centre)
        clusters += [left, right]
    assert (
        count_differences(spark, np.vstack(clusters), GraphSettings(256))
        == NO_DIFFERENCE
    )


def test_finds_all_links_for_boundary_vectors_of_multi_shard_cluster(spark):
    rng = np.random.default_rng(3)
    centre = normalize(rng.normal(size=(1, 64)))
    rings = [(2000, 0.99), (20, 0.925), (20, 0.918)]
    vectors = np.vstack(
        [sample_at_cosine(centre.repeat(n, axis=0), cos, rng) for n, cos in rings]
    )
    assert count_differences(spark, vectors, GraphSettings(256)) == NO_DIFFERENCE


def test_dense_cluster_does_not_mask_missed_pairs_in_recall_audit(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = normalize(rng.normal(size=(11, 64)))
    cluster = sample_at_cosine(base[:1].repeat(300, axis=0), 0.995, rng)
    vectors = np.vstack([cluster, base[1:], sample_at_cosine(base[1:], 0.95, rng)])

    def link_cluster_only(nodes, *_):
        in_cluster = F.col("first_id") < len(cluster)
        n_links = F.when(in_cluster, len(cluster) - 1).otherwise(0)
        flags = dict.fromkeys(["in_crowd", "at_crowd"], in_cluster)
        return nodes.withColumns(
            flags | {"component": F.col("node"), "n_links": n_links}
        )

    monkeypatch.setattr(embedding_dedup, "_link", link_cluster_only)
    with pytest.raises(RuntimeError, match="audited recall is only 0.000"):
        find_similar_vectors(make_embeddings_df(spark, vectors, np.zeros(len(vectors))))


def test_audit_sample_scales_with_table_and_recall_is_null_without_true_links(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    base = normalize(rng.normal(size=(400, 64)))
    pairs = np.vstack([base, sample_at_cosine(base, 0.95, rng)])

    def link_nothing(nodes, *_):
        flags = dict.fromkeys(["in_crowd", "at_crowd"], F.lit(False))
        return nodes.withColumns(
            flags | {"component": F.col("node"), "n_links": F.lit(0)}
        )

    def get_audited_recall(vectors: np.ndarray) -> float | None:
        df = make_embeddings_df(spark, vectors, np.zeros(len(vectors)))
        return (
            find_similar_vectors(df, min_recall=0, audit_vectors=0)
            .first()
            .audited_recall
        )

    monkeypatch.setattr(embedding_dedup, "_link", link_nothing)
    assert (get_audited_recall(pairs), get_audited_recall(base)) == (0, None)


def test_unreachable_min_recall_raises(spark, planted):
    with pytest.raises(RuntimeError, match="audited recall"):
        find_similar_vectors(
            make_embeddings_df(spark, planted[:9], np.zeros(9)), min_recall=1.1
        )


def test_invalid_and_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    unlinked_rows = [
        (10 + n, vector, 1)
        for n, vector in enumerate(invalid_vectors + invalid_vectors)
    ]
    unlinked_rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0], 2),
        (4, [1.0], 1),
    ]
    linked_rows = [
        (7, [1.0, 0.0], 1),
        (7, [1.0, 0.0], 1),
        (None, [1e30, -0.0], 1),
        (8, [3.0, 0.1], 1),
    ]
    schema = "vec_id long, embedding array<float>, label int"
    df = spark.createDataFrame(unlinked_rows + linked_rows, schema).withColumns(
        {name: F.lit("mine") for name in ("node", "vector", "n_links", "kept")}
    )
    result = find_similar_vectors(df).where("node = 'mine' AND vector = 'mine'")
    expected = [(row[0], 0, row[0], True) for row in unlinked_rows]
    expected += [(row[0], 3, 7, row[0] == 7) for row in linked_rows]
    actual = result.select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert find_similar_vectors(df.limit(0)).count() == 0


def test_report_matches_brute_force(spark, small_archive):
    embeddings = (
        queries.read_table(spark, small_archive, "embeddings")
        .orderBy("vec_id")
        .toPandas()
    )
    true_links = cosine_links(
        np.stack(embeddings.embedding), embeddings.label.to_numpy(), 0.93
    )
    report = (
        queries.similar_vector_groups(spark, small_archive).orderBy("vec_id").toPandas()
    )
    assert report.n_links.tolist() == true_links.sum(axis=1).tolist()
    assert (
        report.component_id.tolist()
        == embeddings.vec_id[connected_components(true_links)].tolist()
    )
