"""Detect benchmark contamination: verbatim or lightly edited benchmark items inside documents.

Each item-sized document window is fingerprinted with 64-bit SimHashes of its word shingles. A
multi-index over the item fingerprints (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012) returns all candidates within the Hamming radius, which are then
verified by the exact weighted Jaccard similarity of the shingle sets.

A few edits often push a single fingerprint outside the radius, so each window gets as many
independent fingerprints as the target recall requires. A window is pruned only if a bound proves
that it would fail verification.

Fingerprints are unreliable when the text is shorter than the item, or when the item's shingles
differ in weight. These cases are also looked up by the item's key shingles (prefix filtering):
every match contains at least one of them.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import acos, ceil, comb, fsum, log, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pipmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    owners,
    portions,
    concat_ranges,
)
from pipmill.llm.batches import (
    build_list_array,
    iter_chunk_slices,
    apply_chunked_kernel,
    build_struct_array,
    text_or_empty,
    with_expensive_columns,
    with_kernel_columns,
)
from pipmill.llm.tables import (
    ROW_NO,
    join_on_row_id,
    stage_with_row_ids,
    collect_per_row,
    saved,
    scratch_tables,
)
from pipmill.llm.words import Words, tokenize_words, hash_shingles
from pipmill.plans.joins import lookup_join
from pipmill.plans.staging import repartition_fixed

_FINGERPRINT_BLOCKS = 4
_WINDOW_BATCH_SIZE = 1 << 10
_PAIR_BATCH_SIZE = 1 << 18
_SLOT_MASK = (1 << 22) - 1
_MAX_FILTER_WORDS = 1 << 21
_MAX_TEMPLATE_SHINGLES = 1 << 20
_TEXT_BATCH_BYTES = 1 << 23
_FLOAT_TOLERANCE = 1e-9
_LEAKS_TYPE = (
    "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"
)
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": "int64",
        "similarity": "float64",
        "first_word": "int64",
        "n_words": "int64",
    }
)


class MatchSettings(NamedTuple):
    """Criteria for matching a document window to a benchmark item.

    One of the window's ``n_fingerprints`` must be within ``radius`` bits of the item's, and the
    weighted Jaccard similarity of their ``shingle_words``-word shingles must reach
    ``min_similarity``. For an excerpt surrounded by other text, 0.6 requires three quarters of the
    item's shingles; shorter excerpts are not reported as leaks.
    """

    shingle_words: int = 3
    radius: int = 15
    min_similarity: float = 0.6
    recall: float = 0.99

    @property
    def n_fingerprints(self) -> int:
        """Fingerprints needed to find a window at ``min_similarity`` with probability ``recall``.

        Each bit of two SimHashes differs with probability (angle between their sets) / pi.
        """
        p_flip = acos(2 * self.min_similarity / (1 + self.min_similarity)) / pi
        miss_distances = range(self.radius + 1, 65)
        p_miss = fsum(
            comb(64, d) * p_flip**d * (1 - p_flip) ** (64 - d) for d in miss_distances
        )
        return max(ceil(log(1 - self.recall) / log(p_miss)), 1) if p_miss else 1


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: MatchSettings = MatchSettings(),
    index_bytes: int = 1 << 19,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``items`` (``item_id``, ``text``) found in each ``text``.

    The full text is searched. Leaks are sorted by ``item_id``, and each reports its highest
    ``similarity`` and the earliest window with that score (zero-based ``first_word``, ``n_words``).
    Case and punctuation are ignored, and in scripts without spaces each character is a word. An
    item with fewer words than a shingle is treated as a single shingle and matches wherever those
    words appear consecutively. Shingles are weighted by inverse item frequency, so a template
    shared by many items contributes little.

    A benchmark with up to ``index_bytes`` of text is indexed once and broadcast. A larger one is
    split into shards of that size, which are indexed on the executors and joined to their candidate
    documents; sharding does not affect the result. Null texts and texts without words match
    nothing. Items are deduplicated, and an item without an id is reported with a null ``item_id``.
    Documents are processed independently.
    """
    spark = docs.sparkSession
    items = items.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_items, n_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + 64)
    ).first()
    n_shards = ceil((n_bytes or 1) / index_bytes)
    shingled_items = _with_shingles(items, settings.shingle_words)
    weights = _compute_template_weights(shingled_items, n_items)

    if n_shards == 1:
        pickled_index = cloudpickle.dumps(
            BenchmarkShard(shingled_items.toArrow(), weights, settings)
        )
        index_bc = spark.sparkContext.broadcast(pickled_index)
        leaks = apply_chunked_kernel(
            lambda: cloudpickle.loads(index_bc.value).search,
            _LEAKS_TYPE,
            text_or_empty(),
        )
        return with_expensive_columns(docs, leaks=F.sort_array(leaks))

    def search_shard(doc_batch: pa.Table, shard: pa.Table) -> pa.Table:
        index = BenchmarkShard(shard, weights, settings)
        texts = doc_batch["text"].combine_chunks()
        leaks = pa.chunked_array(
            [index.search(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )
        return pa.table({ROW_NO: doc_batch[ROW_NO], "leaks": leaks})

    corpus = stage_with_row_ids(docs)
    shard_id = F.pmod(F.xxhash64("item_id", "shingles"), n_shards)
    texts = corpus.select(ROW_NO, text_or_empty().alias("text"))
    with scratch_tables(spark) as scratch:
        id_columns = {"lot": shard_id, "item": F.monotonically_increasing_id()}
        shingled_items = scratch.save(shingled_items.withColumns(id_columns))
        # A match covers at least min_similarity of the item's weight, half of that in these keys.
        min_share = settings.min_similarity / 2
        keys = scratch.save(
            shingled_items.select(
                "lot", "item", F.inline(_build_key_shingle_lists(weights, min_share))
            )
        )
        widths = [
            width for (width,) in shingled_items.select("width").distinct().collect()
        ]
        routes = scratch.save(_route_to_shards(texts, keys, widths, min_share))
        routed_texts = scratch.save(join_on_row_id(texts, routes))
        n_partitions = F.ceil(F.sum(F.octet_length("text") + 64) / _TEXT_BATCH_BYTES)
        partition_counts = scratch.save(
            routed_texts.groupBy("lot").agg(n_partitions.alias("n_parts"))
        )

        def group_by_salted_shard(df: DataFrame, salt: Column) -> GroupedData:
            salted = (
                lookup_join(df, partition_counts, ["lot"])
                .withColumn("part", salt)
                .drop("n_parts")
            )
            return repartition_fixed(salted, ["lot", "part"]).groupBy("lot", "part")

        cogrouped = group_by_salted_shard(
            routed_texts, F.pmod(F.xxhash64(ROW_NO), "n_parts")
        ).cogroup(
            group_by_salted_shard(
                shingled_items, F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
            )
        )
        matches = cogrouped.applyInArrow(
            search_shard, f"{ROW_NO} long, leaks {_LEAKS_TYPE}"
        )
        leaks_by_row = saved(
            collect_per_row(matches.select(ROW_NO, F.inline("leaks")), "leaks")
        )
    annotated_docs = join_on_row_id(corpus.drop("leaks"), leaks_by_row, "left").drop(
        ROW_NO
    )
    return annotated_docs.withColumn(
        "leaks", F.sort_array(F.coalesce("leaks", F.array()))
    )


def _build_key_shingle_lists(
    weights: dict[int, float], max_excluded_share: float
) -> Column:
    def kernel(shingle_lists: pa.Array) -> pa.Array:
        items = [row.values.to_numpy() for row in shingle_lists]
        positions, shares = zip(
            *(
                _select_key_shingles(item, weights, max_excluded_share)
                for item in items
            ),
            strict=True,
        )
        shingles = np.concatenate(list(map(np.take, items, positions)))
        keys = build_struct_array(shingle=shingles, share=np.concatenate(shares))
        return build_list_array(keys, list(map(len, positions)))

    keys_type = "array<struct<shingle: long, share: double>>"
    return apply_chunked_kernel(lambda: kernel, keys_type, F.col("shingles"))


def _route_to_shards(
    texts: DataFrame, keys: DataFrame, widths: list[int], min_share: float
) -> DataFrame:
    """Pair each text's row id with every shard (``lot``) that has a candidate item for it.

    An item is a candidate if the text contains key shingles worth at least ``min_share`` of its
    weight. A size-bounded Bloom filter drops most non-key shingles before the join.
    """
    bitset = np.zeros(min(keys.count() + 1, _MAX_FILTER_WORDS), np.int64)
    word_idx = F.pmod(F.shiftright("shingle", 6), len(bitset)).alias("word")
    bitset_words = (
        keys.groupBy(word_idx)
        .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
        .toArrow()
    )
    bitset[bitset_words[0].to_numpy()] = bitset_words[1].to_numpy()
    bitset_bc = texts.sparkSession.sparkContext.broadcast(bitset)

    def kernel(chunk: pa.Array) -> pa.Array:
        hashes, text_idx, _ = _shingles(tokenize_words(chunk), widths)
        in_filter = (
            bitset_bc.value[(hashes >> 6) % len(bitset_bc.value)] >> (hashes & 63) & 1
            == 1
        )
        return build_list_array(
            hashes[in_filter], np.bincount(text_idx[in_filter], minlength=len(chunk))
        )

    candidate_keys = F.array_distinct(
        apply_chunked_kernel(lambda: kernel, "array<long>", F.col("text"))
    )
    return (
        lookup_join(
            texts.select(ROW_NO, F.explode(candidate_keys).alias("shingle")),
            keys,
            ["shingle"],
        )
        .groupBy(ROW_NO, "lot", "item")
        .agg(F.sum("share").alias("share"))
        .filter(F.col("share") >= min_share - _FLOAT_TOLERANCE)
        .select(ROW_NO, "lot")
        .distinct()
    )


def _shingles(
    words: Words, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and width of each shingle of the given widths, sorted by text."""
    hashes, counts = zip(
        *(hash_shingles(words, width) for width in widths), strict=True
    )
    text_idx = np.concatenate(list(map(owners, counts)))
    shingle_widths = np.repeat(widths, np.sum(counts, 1))
    order = np.argsort(text_idx, kind="stable")
    return (
        np.concatenate(hashes).view(np.int64)[order],
        text_idx[order],
        shingle_widths[order],
    )


def _with_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with ``shingles`` and their ``width``, capped at the item's word count."""

    def kernel(texts: pa.Array) -> pa.Array:
        words = tokenize_words(texts)
        item_widths = np.diff(words.offsets)
        item_widths[(item_widths == 0) | (item_widths > shingle_words)] = shingle_words
        hashes, text_idx, shingle_widths = _shingles(words, np.unique(item_widths))
        matches_width = shingle_widths == item_widths[text_idx]
        shingle_lists = build_list_array(
            hashes[matches_width],
            np.bincount(text_idx[matches_width], minlength=len(texts)),
        )
        return build_struct_array(shingles=shingle_lists, width=item_widths)

    column_types = {"shingles": "array<long>", "width": "long"}
    return with_kernel_columns(items, kernel, column_types, F.col("text")).drop("text")


def _compute_template_weights(
    shingled_items: DataFrame, n_items: int
) -> dict[int, float]:
    """Return IDF weights, scaled to below 1, for shingles that occur in many items.

    A shingle that occurs in at most 0.1% of the items, or in only one, keeps the default weight of
    1. The result therefore has at most 1,000 times as many entries as an average item has shingles.
    Every task needs the full mapping, so a benchmark that would produce too many entries (such as
    one made of books) raises a ValueError.
    """
    frequent_shingles = (
        shingled_items.select(F.explode(F.array_distinct("shingles")).alias("shingle"))
        .groupBy("shingle")
        .count()
        .filter(F.col("count") > max(1, n_items / 1000))
        .take(_MAX_TEMPLATE_SHINGLES + 1)
    )
    if len(frequent_shingles) > _MAX_TEMPLATE_SHINGLES:
        raise ValueError(
            "The items share too much text; search for fewer of them at a time."
        )
    max_idf = log(1 + min(n_items, 1000))
    return {
        shingle: log(1 + n_items / count) / max_idf
        for shingle, count in frequent_shingles
    }


def _select_key_shingles(
    shingles: np.ndarray, weights: dict[int, float], max_excluded_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and weight shares of an item's highest-weighted distinct shingles.

    The excluded shingles together make up less than ``max_excluded_share`` of the item's weight.
    """
    distinct, positions = np.unique(shingles, return_index=True)
    shingle_weights = np.array(
        [weights.get(shingle, 1.0) for shingle in distinct.tolist()]
    )
    order = np.argsort(shingle_weights, kind="stable")
    shares = shingle_weights[order] / shingle_weights.sum()
    is_key = np.cumsum(shares) >= max_excluded_share - _FLOAT_TOLERANCE
    return positions[order][is_key], shares[is_key]


def window_size(n_shingles: int) -> int:
    """Round an item's shingle count down to a size bucket; buckets grow by about 25% each.

    Every window of that size within the item is indexed, so a few sizes cover items of all lengths
    and a verbatim copy still has fingerprints at distance 0.
    """
    size = 1
    while (next_size := size + max(size // 4, 1)) <= n_shingles:
        size = next_size
    return size


class BitPrefixSums:
    """Per-bit prefix sums of hashes, for SimHashes over windows of up to ``max_window_size``."""

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self._lane = np.min_scalar_type(max_window_size)
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._lane, copy=False)
        )
        # Pack several counters per machine word. Carries cancel when prefix sums are subtracted.
        lanes = bits.view(np.uint64)
        self._sums = np.zeros((len(hashes) + 1, lanes.shape[1]), np.uint64)
        np.cumsum(lanes, axis=0, out=self._sums[1:])

    def simhashes(self, size: int) -> np.ndarray:
        """Return the bitwise majority of each sliding window of ``size`` hashes."""
        bit_counts = (self._sums[size:] - self._sums[:-size]).view(self._lane)
        return np.packbits(bit_counts > size // 2).view(np.uint64)


def compute_simhashes(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Return the SimHash of each window of ``size`` hashes, independently for each ``seed``."""
    return BitPrefixSums(
        mix64(hashes.view(np.uint64) + np.uint64(seed)), size
    ).simhashes(size)


class HammingIndex:
    """Multi-index hash table that finds all fingerprints within a Hamming radius.

    In any match, at least one of the four blocks is within a quarter of the radius. Half of those
    bit flips are enumerated at index time and half at query time, which limits both the table size
    and the number of probes.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius, self._prints = radius, fingerprints
        block_radius = radius // _FINGERPRINT_BLOCKS
        self._probe_flips = _bit_flip_masks(block_radius // 2)
        keys = _block_keys(
            fingerprints, _bit_flip_masks(block_radius - block_radius // 2)
        )
        entries = np.argsort(keys, axis=None) // keys.shape[1]
        self._entries = entries.astype(np.min_scalar_type(len(fingerprints)))
        bucket_sizes = np.bincount(keys.ravel(), minlength=_FINGERPRINT_BLOCKS << 16)
        self._bounds = lengths_to_offsets(bucket_sizes).astype(
            np.min_scalar_type(keys.size)
        )

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) indices within the radius. Pairs may repeat."""
        keys = _block_keys(queries, self._probe_flips)
        starts = self._bounds.take(keys.ravel())
        ends = self._bounds[1:].take(keys.ravel())
        probe_idx = np.flatnonzero(starts < ends)
        starts = starts[probe_idx].astype(np.int64)
        bucket_sizes = ends[probe_idx] - starts
        for batch in portions(bucket_sizes, _PAIR_BATCH_SIZE):
            query_idx = np.repeat(
                probe_idx[batch] // keys.shape[1], bucket_sizes[batch]
            )
            entry_idx = self._entries.take(
                concat_ranges(starts[batch], bucket_sizes[batch])
            )
            in_radius = (
                np.bitwise_count(queries.take(query_idx) ^ self._prints.take(entry_idx))
                <= self._radius
            )
            yield query_idx[in_radius], entry_idx[in_radius]


def _bit_flip_masks(max_bits: int) -> np.ndarray:
    """Return all masks that flip at most ``max_bits`` bits of a block."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << 16)) <= max_bits)


def _block_keys(fingerprints: np.ndarray, flip_masks: np.ndarray) -> np.ndarray:
    """Return each fingerprint's bucket keys: the block number, then the block XOR each mask."""
    blocks = (
        fingerprints.view(np.uint16).reshape(-1, _FINGERPRINT_BLOCKS)
        | np.arange(_FINGERPRINT_BLOCKS) << 16
    )
    return (blocks[:, :, None] ^ flip_masks).reshape(len(fingerprints), -1)


class WindowIndex:
    """Index of all item windows of one ``size``, with one Hamming index per fingerprint seed."""

    def __init__(
        self, items: dict[int, np.ndarray], size: int, settings: MatchSettings
    ):
        self.largest_shift = max(map(len, items.values())) - size
        window_offsets = [
            np.unique(compute_simhashes(item, size, 0), True)[1]
            for item in items.values()
        ]
        self._item = np.repeat(list(items), list(map(len, window_offsets)))
        self._shift = np.concatenate(window_offsets)
        self._indexes = []
        for seed in range(settings.n_fingerprints):
            fingerprints = (
                compute_simhashes(item, size, seed) for item in items.values()
            )
            distinct = np.concatenate(list(map(np.take, fingerprints, window_offsets)))
            self._indexes.append(HammingIndex(distinct, settings.radius))

    def near(
        self, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (start, item index, offset in item) for windows within the radius.

        ``starts`` must be sorted in ascending order.
        """
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            steps = np.minimum(
                np.diff(batch_starts, append=batch_starts[-1] + length), length
            )
            batch_hashes = hashes[concat_ranges(batch_starts, steps)]
            positions = lengths_to_offsets(steps)[:-1]
            in_radius = np.zeros((len(batch_starts), len(self._item)), bool)
            for seed, index in enumerate(self._indexes):
                for pairs in index.within_radius(
                    compute_simhashes(batch_hashes, length, seed)[positions]
                ):
                    in_radius[pairs] = True
            query_idx, entry_idx = np.divmod(np.flatnonzero(in_radius), len(self._item))
            yield batch_starts[query_idx], self._item[entry_idx], self._shift[entry_idx]


class KeyShingleIndex:
    """Inverted index of key shingles. A window must contain one of an item's keys to match it."""

    def __init__(
        self, items: list[np.ndarray], weights: dict[int, float], min_similarity: float
    ):
        key_offsets = [
            _select_key_shingles(item, weights, min_similarity)[0] for item in items
        ]
        empty = np.zeros(0, np.int64)
        keys = np.concatenate([empty, *map(np.take, items, key_offsets)])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._shift = np.concatenate([empty, *key_offsets])[order]
        self._item = owners(np.fromiter(map(len, key_offsets), np.int64))[order]

    def hits(
        self, hashes: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (position, item index, offset in item) for keys at ``positions``."""
        queries = hashes.view(np.int64)[positions]
        starts = np.searchsorted(self._keys, queries)
        hit_counts = np.searchsorted(self._keys, queries, "right") - starts
        for batch in portions(hit_counts, _PAIR_BATCH_SIZE):
            entry_idx = concat_ranges(starts[batch], hit_counts[batch])
            yield np.repeat(positions[batch], hit_counts[batch]), self._item[
                entry_idx
            ], self._shift[entry_idx]


class BenchmarkShard:
    """Search index over one shard of the benchmark items."""

    def __init__(
        self, items: pa.Table, weights: dict[int, float], settings: MatchSettings
    ):
        widths = items["width"].to_numpy()
        self._indexes = [
            ItemIndex(
                items.filter(widths == width),
                weights,
                settings._replace(shingle_words=width),
            )
            for width in np.unique(widths).tolist()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        words = tokenize_words(texts)
        leaks = [[] for _ in range(len(texts))]
        for index in self._indexes:
            for text_idx, leak in index.leaks(words):
                leaks[text_idx].append(leak)
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


class ItemIndex:
    """Index over the items in a shard that have the same shingle width."""

    def __init__(
        self, items: pa.Table, weights: dict[int, float], settings: MatchSettings
    ):
        self._matching, self._weights = settings, weights
        self._ids = items["item_id"].to_pylist()
        self._shingles = [row.values.to_numpy() for row in items["shingles"]]
        self._in_any_item = np.zeros(_SLOT_MASK + 1, bool)
        items_by_size = defaultdict(dict)
        for item_idx, shingles in enumerate(self._shingles):
            if len(shingles):
                items_by_size[window_size(len(shingles))][item_idx] = shingles
                self._in_any_item[shingles & _SLOT_MASK] = True
        shingle_sets = [set(shingles.tolist()) for shingles in self._shingles]
        # Weights are at most 1, so a match shares at least this many shingles with its item.
        min_overlap = [
            max(int(settings.min_similarity * self._weight(item)), 1)
            for item in shingle_sets
        ]
        self._least_shared = np.array(min_overlap, np.int64)
        self._lengths = np.fromiter(map(len, self._shingles), np.int64)
        self._is_templated = np.array(
            [not weights.keys().isdisjoint(item) for item in shingle_sets], bool
        )
        self._keys = KeyShingleIndex(self._shingles, weights, settings.min_similarity)
        self._by_size = {
            size: (
                WindowIndex(members, size, settings),
                min(min_overlap[item_idx] for item_idx in members),
            )
            for size, members in items_by_size.items()
        }

    def leaks(self, words: Words) -> Iterator[tuple[int, tuple]]:
        """Yield (text index, leak) for each leak in the tokenized texts."""
        hashes, counts = hash_shingles(words, self._matching.shingle_words)
        offsets = lengths_to_offsets(counts)
        best_matches = {}
        for text_idx, item_idx, start in sorted(
            set(self._candidates(hashes, counts, offsets))
        ):
            shingles = hashes[offsets[text_idx] : offsets[text_idx + 1]].view(np.int64)
            window = shingles[max(start, 0) : start + len(self._shingles[item_idx])]
            similarity = self._similarity(window, self._shingles[item_idx])
            if similarity > best_matches.get((text_idx, item_idx), (0,))[0]:
                n_words = len(window) + self._matching.shingle_words - 1
                best_matches[text_idx, item_idx] = similarity, max(start, 0), n_words
        for (text_idx, item_idx), best_match in best_matches.items():
            if best_match[0] >= self._matching.min_similarity:
                yield text_idx, (self._ids[item_idx], *best_match)

    def _candidates(
        self, hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield candidates as (text index, item index, item's shingle offset in the text)."""
        shingle_to_text = owners(counts)
        in_filter = self._in_any_item[hashes.view(np.int64) & _SLOT_MASK]
        cumulative_hits = lengths_to_offsets(in_filter)
        for size, (index, min_overlap) in self._by_size.items():
            # Extending a window by this margin covers the whole item, whatever its offset in it.
            margin = index.largest_shift
            padded = np.pad(cumulative_hits, (margin, size + margin - 1), "edge")
            hit_counts = padded[size + 2 * margin :] - padded[: len(hashes)]
            starts = np.flatnonzero(hit_counts >= min_overlap)
            starts = starts[starts + size <= offsets[shingle_to_text[starts] + 1]]
            for start, item_idx, window_offset in index.near(hashes, starts, size):
                text_idx = shingle_to_text[start]
                item_starts = start - offsets[text_idx] - window_offset
                yield from zip(
                    text_idx.tolist(),
                    item_idx.tolist(),
                    item_starts.tolist(),
                    strict=True,
                )
        for position, item_idx, key_offset in self._keys.hits(
            hashes, np.flatnonzero(in_filter)
        ):
            text_idx = shingle_to_text[position]
            item_length = self._lengths[item_idx]
            # A text that is shorter than the item is compared as a whole.
            is_short = counts[text_idx] < item_length
            item_starts = np.where(
                is_short, 0, position - offsets[text_idx] - key_offset
            )
            span_start, span_end = offsets[text_idx] + np.clip(
                [item_starts, item_starts + item_length], 0, counts[text_idx]
            )
            is_candidate = (
                cumulative_hits[span_end] - cumulative_hits[span_start]
                >= self._least_shared[item_idx]
            )
            is_candidate &= is_short | self._is_templated[item_idx]
            yield from map(
                tuple,
                np.column_stack([text_idx, item_idx, item_starts])[
                    is_candidate
                ].tolist(),
            )

    def _weight(self, shingles: set[int]) -> float:
        return fsum(self._weights.get(shingle, 1.0) for shingle in shingles)

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        window_set = set(window.tolist())
        item_set = set(item.tolist())
        return self._weight(window_set & item_set) / self._weight(window_set | item_set)
