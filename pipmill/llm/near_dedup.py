"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a HyperMinHash sketch for each text and deduplicate exact copies.
2. Assign sketches that match on a full band of registers to the same LSH bucket.
3. Within buckets, link texts into candidate clusters by the collision-corrected Jaccard estimate.
4. Within clusters, verify links on the full shingle sets. Each text is shuffled to one cluster only.

Pairwise comparison is skipped for large buckets or clusters whose members are similar but not
linked to the leader. Such a bucket is merged into a cluster as a whole, and such a cluster is
narrowed to candidate matches by a prefix filter.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipmill.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
)
from pipmill.llm.batches import (
    build_binary_array,
    factorize,
    flatten_bytes,
    build_list_array,
    apply_chunked_kernel,
    build_struct_array,
    text_bytes,
    with_expensive_columns,
    with_kernel_columns,
)
from pipmill.llm.hyperminhash import NUM_BUCKETS, JaccardEstimator, build_sketches
from pipmill.llm.linking import PairPredicate, connect_groups
from pipmill.llm.prefix_filter import deduplicate_groups, build_candidate_groups
from pipmill.llm.tables import (
    ROW_NO,
    ScratchTables,
    join_on_row_id,
    stage_with_row_ids,
    saved,
    scratch_tables,
)
from pipmill.llm.words import Words, lower_ascii, split_words, word_hashes, word_numbers
from pipmill.plans.components import label_components
from pipmill.plans.joins import lookup_join

_MIN_MEMBER_WEIGHT = 1024


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    false_negative_rate: float = 1e-5,
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``threshold`` and label the components.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text shorter than a shingle counts
    as one shingle; null or blank text has no shingles and matches nothing. Adds ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``.

    Exactly one row per component is ``kept``: the one with the smallest id, with nulls last and
    ties broken arbitrarily. There are no false positives. LSH banding and the Jaccard estimate each
    miss a pair exactly at the threshold with probability at most ``false_negative_rate``.
    ``block_bytes`` bounds memory use per task.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    corpus = stage_with_row_ids(docs)
    with scratch_tables(docs.sparkSession) as scratch:
        sketches = scratch.save(_compute_sketches(corpus, shingle_words))
        texts = scratch.save(_deduplicate_texts(sketches))
        buckets = scratch.save(
            _build_lsh_buckets(texts, choose_band_width(threshold, false_negative_rate))
        )
        estimate_factory = partial(
            _make_estimate_predicate,
            min_jaccard_estimate(threshold, false_negative_rate),
        )
        candidate_edges = connect_groups(
            buckets, estimate_factory, block_bytes, scratch, _connect_whole_buckets
        )
        clusters = scratch.save(
            _build_candidate_clusters(corpus, buckets, candidate_edges)
        )
        exact_threshold = Fraction(threshold).limit_denominator()
        exact_factory = partial(_make_exact_predicate, exact_threshold, shingle_words)

        def connect_with_prefix_filter(crowds: DataFrame) -> DataFrame:
            candidate_groups = scratch.save(
                _regroup_by_prefix_filter(
                    crowds, exact_threshold, shingle_words, scratch
                )
            )
            return connect_groups(candidate_groups, exact_factory, block_bytes, scratch)

        verified_edges = connect_groups(
            clusters, exact_factory, block_bytes, scratch, connect_with_prefix_filter
        )
        results = saved(_build_dedup_results(sketches, texts, verified_edges))
    base_df = corpus.drop("n_shingles", "component_id", "kept")
    return join_on_row_id(base_df, results).drop(ROW_NO)


def choose_band_width(threshold: float, false_negative_rate: float) -> int:
    """Return the widest LSH band, in registers, that meets ``false_negative_rate`` at the threshold."""
    widths = range(1, NUM_BUCKETS + 1)
    valid_widths = [
        w
        for w in widths
        if (1 - threshold**w) ** (NUM_BUCKETS // w) <= false_negative_rate
    ]
    return max(valid_widths, default=1)


def min_jaccard_estimate(threshold: float, false_negative_rate: float) -> float:
    """Return the Jaccard estimate cutoff that meets ``false_negative_rate`` at the threshold."""
    tail_probability = 0.0
    for n_equal in range(NUM_BUCKETS + 1):
        tail_probability += (
            comb(NUM_BUCKETS, n_equal)
            * threshold**n_equal
            * (1 - threshold) ** (NUM_BUCKETS - n_equal)
        )
        if tail_probability > false_negative_rate:
            break
    return (n_equal - 0.5) / NUM_BUCKETS


def _tokenize_for_shingling(
    bodies: pa.Array, width: int, encode_words: Callable[[Words], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token ids, padding short texts to one shingle, and each shingle's start and text index."""
    data, offsets = flatten_bytes(bodies)
    words = split_words(lower_ascii(data), offsets)
    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    token_ids = np.insert(
        encode_words(words) + 1, np.repeat(words.offsets[1:], padding), 0
    )
    counts = np.maximum(n_words + padding - width + 1, 0)
    return (
        token_ids,
        concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts),
        owners(counts),
    )


def _distinct_shingles(bodies: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each text's distinct shingles, in arbitrary order."""
    token_ids, starts, text_idx = _tokenize_for_shingling(bodies, width, word_hashes)
    hashes = rolling_hashes(token_ids, width)[starts]
    dedup_keys = hashes + mix64(text_idx.view(np.uint64) * HASH_MULTIPLIER)
    order = np.argsort(dedup_keys)
    distinct = order[run_start_mask(dedup_keys[order])]
    return hashes[distinct], text_idx[distinct]


def _compute_sketches(corpus: DataFrame, width: int) -> DataFrame:
    def kernel(bodies: pa.Array) -> pa.Array:
        hashes, text_idx = _distinct_shingles(bodies, width)
        registers = build_sketches(hashes, text_idx, len(bodies))
        return build_struct_array(
            n_shingles=np.bincount(text_idx, minlength=len(bodies)),
            registers=build_binary_array(
                registers, np.full(len(bodies), 2 * NUM_BUCKETS)
            ),
        )

    texts = corpus.select(ROW_NO, "doc_id", text_bytes().alias("body"))
    fields = {"n_shingles": "long", "registers": "binary"}
    sketches = with_kernel_columns(texts, kernel, fields, F.col("body"))
    return sketches.withColumn("digest", F.unhex(F.sha2("body", 256))).drop("body")


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-blank text; the row with the lowest ``precedence`` is kept."""
    precedence = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW_NO)
    return (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min(precedence).alias("precedence"),
            F.first("registers").alias("registers"),
        )
        .withColumn("node", F.col("precedence")[ROW_NO])
    )


def _build_lsh_buckets(texts: DataFrame, width: int) -> DataFrame:
    """Return the members of LSH buckets with multiple texts, deduplicating identical buckets."""
    band = F.substring("registers", F.col("band") * 2 * width + 1, 2 * width)
    banded = texts.select(
        "*", F.explode(F.lit(list(range(NUM_BUCKETS // width)))).alias("band")
    )
    keyed = banded.select("node", F.xxhash64("band", band).alias("group"))
    members = deduplicate_groups(keyed)
    # The original of many edited copies is in all of their large buckets, so it scores highest.
    centrality = F.sum("size").over(Window.partitionBy("node")).alias("centrality")
    weight = F.lit(_MIN_MEMBER_WEIGHT).alias("weight")
    sketches = texts.select("node", "n_shingles", "registers").hint("merge")
    return members.select("group", "node", weight, centrality).join(sketches, "node")


def _make_estimate_predicate(
    lowest: float, rows: pa.Table, group: np.ndarray
) -> PairPredicate:
    registers = flatten_bytes(rows["registers"].combine_chunks())[0].view(np.uint16)
    estimator = JaccardEstimator(
        registers.reshape(-1, NUM_BUCKETS), rows["n_shingles"].to_numpy()
    )
    return lambda pivots, members: estimator.estimate(pivots, members) >= lowest


def _connect_whole_buckets(crowds: DataFrame) -> DataFrame:
    """Link all members of each skewed bucket, deferring comparison to the exact verification step."""
    min_nodes = crowds.groupBy("group").agg(F.min("node").alias("b"))
    return lookup_join(crowds, min_nodes, ["group"]).select(
        F.col("node").alias("a"), "b"
    )


def _regroup_by_prefix_filter(
    crowds: DataFrame, threshold: Fraction, width: int, scratch: ScratchTables
) -> DataFrame:
    """Regroup the members of skewed clusters into candidate groups that share a rare shingle."""

    def kernel(bodies: pa.Array) -> pa.Array:
        hashes, text_idx = _distinct_shingles(bodies, width)
        sizes = np.bincount(text_idx, minlength=len(bodies))
        return build_list_array(hashes[np.argsort(text_idx)].view(np.int64), sizes)

    shingle_sets = with_expensive_columns(
        crowds,
        elements=apply_chunked_kernel(lambda: kernel, "array<long>", F.col("body")),
    )
    # Among pages built from one template, the shortest is the most similar to all others.
    texts = crowds.select(
        "node", "weight", "body", (-F.octet_length("body")).alias("centrality")
    )
    return build_candidate_groups(shingle_sets, threshold, scratch).join(
        texts.hint("merge"), "node"
    )


def _build_candidate_clusters(
    corpus: DataFrame, buckets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the texts linked by ``edges``, with their connected component as the ``group``."""
    edges = edges.filter(F.col("a") != F.col("b")).distinct()
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    centralities = buckets.groupBy("node").agg(F.max("centrality").alias("centrality"))
    nodes = endpoints.join(centralities, "node")
    labelled = label_components(nodes, "node", edges, "group").withColumn(
        ROW_NO, F.col("node")
    )
    members = join_on_row_id(
        corpus.select(ROW_NO, text_bytes().alias("body")), labelled
    ).drop(ROW_NO)
    return members.withColumn(
        "weight", F.greatest(F.octet_length("body"), F.lit(_MIN_MEMBER_WEIGHT))
    )


def _build_shingle_sets(
    rows: pa.Table, group: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and id of each row's distinct shingles.

    Shingle ids are collision-free, specific to one group, and increase with the group index.
    """
    ngram_ids, starts, row = _tokenize_for_shingling(
        rows["body"].combine_chunks(), width, word_numbers
    )
    length = 1
    while length < width:
        step = min(length, width - length)
        ngram_ids = factorize(ngram_ids[:-step] << 32 | ngram_ids[step:])
        length = length + step
    packed = np.sort(row << 32 | factorize(group[row] << 32 | ngram_ids[starts]))
    packed = packed[run_start_mask(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def _diff_from_majority(
    row: np.ndarray, shingle: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's symmetric difference from its group's majority shingle set.

    This preserves the symmetric difference between any two rows of a group.
    """
    doc_freq = np.bincount(shingle)
    group_by_shingle = np.zeros(len(doc_freq), np.int64)
    group_by_shingle[shingle] = group[row]
    is_majority = 2 * doc_freq > np.bincount(group)[group_by_shingle]

    # For each row, mark all of its group's majority shingles as missing, then clear those it contains.
    majority = np.flatnonzero(is_majority)
    majority_idx = np.cumsum(is_majority) - 1
    n_majority = np.bincount(group_by_shingle[majority], minlength=group[-1] + 1)
    n_expected = n_majority[group]
    group_start = lengths_to_offsets(n_majority)[group]
    is_missing = np.ones(n_expected.sum(), bool)
    in_majority = is_majority[shingle]
    is_missing[
        (lengths_to_offsets(n_expected)[:-1] - group_start)[row[in_majority]]
        + majority_idx[shingle[in_majority]]
    ] = False

    missing = (
        owners(n_expected)[is_missing] << 32
        | majority[concat_ranges(group_start, n_expected)[is_missing]]
    )
    diffs = np.sort(
        np.concatenate([missing, row[~in_majority] << 32 | shingle[~in_majority]])
    )
    return diffs >> 32, diffs & 0xFFFFFFFF


def _make_exact_predicate(
    threshold: Fraction, width: int, rows: pa.Table, group: np.ndarray
) -> PairPredicate:
    """Build an exact Jaccard predicate using diffs from the majority set, which are small for near-duplicates."""
    row, shingle = _build_shingle_sets(rows, group, width)
    sizes = np.bincount(row)
    in_pivot = np.zeros(shingle.max() + 1, bool)
    row, shingle = _diff_from_majority(row, shingle, group)
    counts = np.bincount(row, minlength=len(group))
    starts = lengths_to_offsets(counts)

    def is_linked(pivots: np.ndarray, members: np.ndarray) -> np.ndarray:
        distinct_pivots = pivots[run_start_mask(pivots)]
        pivot_diffs = shingle[
            concat_ranges(starts[distinct_pivots], counts[distinct_pivots])
        ]
        in_pivot[pivot_diffs] = True
        cumulative_hits = lengths_to_offsets(
            in_pivot[shingle[concat_ranges(starts[members], counts[members])]]
        )
        in_pivot[pivot_diffs] = False
        n_shared_diffs = np.diff(cumulative_hits[lengths_to_offsets(counts[members])])
        sym_diff_size = counts[pivots] + counts[members] - 2 * n_shared_diffs
        intersection_size = (sizes[pivots] + sizes[members] - sym_diff_size) // 2
        return (
            intersection_size * threshold.denominator
            >= (intersection_size + sym_diff_size) * threshold.numerator
        )

    return is_linked


def _build_dedup_results(
    sketches: DataFrame, texts: DataFrame, edges: DataFrame
) -> DataFrame:
    nodes = texts.select("node", "digest", "precedence")
    labelled = label_components(nodes, "node", edges.distinct(), "component")
    representatives = labelled.groupBy("component").agg(
        F.min("precedence").alias("keeper")
    )
    representative_by_digest = lookup_join(
        labelled, representatives, ["component"]
    ).select("digest", "keeper")
    representative = F.col("keeper")
    return lookup_join(
        sketches.drop("registers"), representative_by_digest, ["digest"], "left"
    ).select(
        ROW_NO,
        "n_shingles",
        F.coalesce(representative["doc_id"], "doc_id").alias("component_id"),
        (representative.isNull() | (representative[ROW_NO] == F.col(ROW_NO))).alias(
            "kept"
        ),
    )
