"""A flat proximity graph over one shard of unit vectors, with vectorized build and search.

Robust pruning and greedy search follow the Vamana algorithm (Subramanya et al., "DiskANN", 2019).
A graph is stored as a matrix with one adjacency list per vector, padded with -1.
"""

import numpy as np

from pipmill.llm.arrays import concat_ranges, run_start_mask

_QUERY_BATCH_SIZE = 512
_MAX_BATCH_ELEMENTS = 1 << 17
_N_MEDOIDS = 8
# Random edges that are never pruned, so a search can leave dense clusters that fill all other slots.
N_ESCAPES = 4


def cosine_similarities(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity for each pair of row indices in ``a`` and ``b``."""
    similarities = np.empty(len(a), vectors.dtype)
    batch_size = max(_MAX_BATCH_ELEMENTS // vectors.shape[1], 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(a), batch_size)
    ):
        similarities[batch] = np.vecdot(
            vectors.take(a[batch], axis=0), vectors.take(b[batch], axis=0)
        )
    return similarities


def fit_centroids(vectors: np.ndarray, k: int) -> np.ndarray:
    """Fit centroids with a few spherical k-means iterations, seeded from evenly spaced rows."""
    centroids = vectors[np.arange(k) * len(vectors) // k]
    for _ in range(5):
        labels = (vectors @ centroids.T).argmax(axis=1)
        sums = (labels == np.arange(k)[:, None]).astype(vectors.dtype) @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the search entry points: the indices of the rows nearest to a few centroids."""
    return np.unique((vectors @ fit_centroids(vectors, _N_MEDOIDS).T).argmax(axis=0))


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, final_alpha: float = 1.2
) -> np.ndarray:
    """Refine a random graph with two passes of search, pruning and reverse-edge insertion."""
    n = len(vectors)
    random_edges = np.random.default_rng(0).integers(n, size=(n, degree))
    # Fixed offsets around a ring of the arbitrarily ordered rows keep every vector reachable.
    escape_edges = (np.arange(n)[:, None] + 7 ** np.arange(N_ESCAPES)) % n
    edges = random_edges
    entry_points = find_medoids(vectors)
    for alpha in (1.0, final_alpha):
        graph = np.hstack([edges, escape_edges])
        candidates = [
            _greedy_search(vectors, graph, entry_points, rows, beam)[0]
            for rows in _split_batches(n)
        ]
        edges = robust_prune(
            vectors, np.hstack([np.vstack(candidates), edges]), degree, alpha
        )
        edges = robust_prune(
            vectors, np.hstack([edges, _reverse_edges(edges)]), degree, alpha
        )
    return np.hstack([edges, escape_edges])


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Prune each row's candidates to at most ``degree`` neighbours.

    Repeatedly select the nearest candidate and drop those ``alpha`` times closer to it than to
    the row.
    """
    neighbours = np.full((len(vectors), degree), -1)
    batch_size = max(
        4 * _MAX_BATCH_ELEMENTS // (vectors.shape[1] * candidates.shape[1]), 1
    )
    for rows in _split_batches(len(vectors), batch_size):
        candidate_ids = _deduplicate_neighbours(candidates[rows])
        idx = np.arange(len(rows))
        candidate_vectors = vectors[candidate_ids]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distances = 1 - np.vecdot(candidate_vectors, vectors[rows, None])
        distances[(candidate_ids < 0) | (candidate_ids == rows[:, None])] = np.inf
        pairwise_distances = 1 - candidate_vectors @ candidate_vectors.transpose(
            0, 2, 1
        )
        for slot in range(degree):
            best = distances.argmin(axis=1)
            neighbours[rows, slot] = np.where(
                np.isfinite(distances[idx, best]), candidate_ids[idx, best], -1
            )
            distances[alpha**2 * pairwise_distances[idx, best] <= distances] = np.inf
            distances[idx, best] = np.inf
    return neighbours


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    n_queries: int,
    least: float,
    beam: int,
    enough: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair the first ``n_queries`` rows with other rows at cosine similarity ``least`` or above.

    A greedy search from the medoids finds the initial matches. The search then expands
    breadth-first from them until it finds no new ones or a query has more than ``enough``.
    """
    entry_points, pairs = find_medoids(vectors), []
    for rows in _split_batches(n_queries):
        nearest, scores, visited = _greedy_search(
            vectors, graph, entry_points, rows, beam
        )
        query, slot = np.nonzero(scores >= least)
        # The beam may have evicted matches, so reset the visited set and restart from the beam.
        frontier = np.append(nearest[query, slot], rows)
        query = np.append(query, np.arange(len(rows)))
        visited[:, :-1] = False
        n_matches = np.zeros(len(rows), np.int64)
        while len(query):
            prev_visited = visited.copy()
            visited[query, frontier] = True
            query, frontier = np.nonzero(visited & ~prev_visited)
            in_range = cosine_similarities(vectors, rows[query], frontier) >= least
            query = query[in_range]
            frontier = frontier[in_range]
            pairs.append(np.stack([rows[query], frontier]).astype(np.int32))
            n_matches += np.bincount(query, minlength=len(rows))
            is_active = n_matches[query] <= enough
            query = query[is_active, None]
            frontier = graph[frontier[is_active]]
    a, b = np.hstack(pairs)
    return a[a != b], b[a != b]


def _greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    rows: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand each query's best unexpanded candidate until its top ``beam`` are all expanded."""
    nearest = np.full((len(rows), beam), -1)
    scores = np.full(nearest.shape, -np.inf, vectors.dtype)
    unexpanded = scores.copy()
    # The extra column is indexed by the -1 padding value.
    visited = np.zeros((len(rows), len(vectors) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(rows))
    candidates = np.tile(entry_points, (len(rows), 1))
    while len(active):
        query, slot = np.nonzero(~visited[active[:, None], candidates])
        visited[active[query], candidates[query, slot]] = True
        new_scores = np.full(candidates.shape, -np.inf, vectors.dtype)
        new_scores[query, slot] = cosine_similarities(
            vectors, rows[active[query]], candidates[query, slot]
        )
        top_k = np.argpartition(np.hstack([scores[active], new_scores]), -beam, axis=1)[
            :, -beam:
        ]
        for state, updates in (
            (nearest, candidates),
            (scores, new_scores),
            (unexpanded, new_scores),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], updates]), top_k, axis=1
            )
        active = active[unexpanded[active].max(axis=1) > -np.inf]
        next_slot = unexpanded[active].argmax(axis=1)
        unexpanded[active, next_slot] = -np.inf
        candidates = _deduplicate_neighbours(graph[nearest[active, next_slot]])
    return nearest, scores, visited


def _split_batches(n: int, batch_size: int = _QUERY_BATCH_SIZE) -> list[np.ndarray]:
    return np.split(np.arange(n), range(batch_size, n, batch_size))


def _deduplicate_neighbours(neighbours: np.ndarray) -> np.ndarray:
    neighbours = np.sort(neighbours, axis=1)
    neighbours[:, 1:][neighbours[:, 1:] == neighbours[:, :-1]] = -1
    return neighbours


def _reverse_edges(edges: np.ndarray) -> np.ndarray:
    """Return each vector's incoming neighbours, preferring those that rank it highest."""
    slot, source = np.nonzero(edges.T >= 0)
    order = np.argsort(edges[source, slot], kind="stable")
    source, target = source[order], edges[source, slot][order]
    rank = concat_ranges(
        0, np.diff(np.flatnonzero(run_start_mask(target)), append=len(target))
    )
    within_degree = rank < edges.shape[1]
    incoming = np.full_like(edges, -1)
    incoming[target[within_degree], rank[within_degree]] = source[within_degree]
    return incoming
