"""Remove long byte strings that occur more than once, using distributed prefix doubling.

Ranking every byte would take many times the size of the corpus in each pass, so the suffix array is
sparse. Text that winnowing proves unique is skipped, and the rest is split into phrases by
content-defined chunking. Spark ranks the phrases. It then pairs each suffix's rank with the rank at
the offset where its ranked prefix ends, which doubles that offset, and sorts and re-ranks the pairs
until every suffix is unique or reaches the threshold. Equal ranks always imply equal bytes.

This covers the interior of repeats. Windows at their boundaries start or end within a phrase and
need byte-level ranks. Spark shards the passages containing them by content, and the same prefix
doubling then runs on byte ranks within each shard. The result matches that of a full suffix array.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.llm.arrays import (
    spans_to_mask,
    sliding_uint64,
    merge_spans,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    rolling_min,
)
from pipmill.llm.batches import (
    SPANS_TYPE,
    build_binary_array,
    factorize,
    flatten_bytes,
    flatten_struct_lists,
    iter_chunk_slices,
    build_span_array,
    build_struct_array,
    text_bytes,
    with_kernel_columns,
)
from pipmill.llm.passages import (
    MATCH_SCHEMA,
    assign_shards,
    find_shared_passages,
    build_match_rows,
    winnow,
)
from pipmill.llm.tables import (
    ROW_NO,
    ScratchTables,
    join_on_row_id,
    stage_with_row_ids,
    collect_per_row,
    saved,
    scratch_tables,
)
from pipmill.plans.joins import lookup_join

_RESULT_FIELDS = {
    "n_bytes": "long",
    "n_removed": "long",
    "removed": SPANS_TYPE,
    "kept_bytes": "binary",
}
UNIQUE_RANK = -1


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_passages: int = 1 << 13
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those within one text; matches never
    cross text boundaries. Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal byte spans) and
    ``kept_bytes``, which may start or end mid-character. ``shard_passages`` bounds task memory and
    does not affect the result.

    A null text is treated as empty. Ids are ignored, so duplicate rows match each other.
    """
    corpus = stage_with_row_ids(docs)
    with scratch_tables(docs.sparkSession) as scratch:
        shared = scratch.save(
            find_shared_passages(corpus, partial(winnow, window=min_bytes))
        )
        with scratch_tables(docs.sparkSession) as rank_scratch:
            phrases = rank_scratch.save(
                _split_phrases(corpus, shared, max(min_bytes // 8, 1))
            )
            repeats = scratch.save(
                find_repeated_prefixes(phrases, min_bytes, rank_scratch)
            )
        boundary_keys = _get_boundary_keys(shared, repeats)
        boundary_passages = scratch.save(
            lookup_join(shared, boundary_keys, ["key"], "left_semi")
        )
        sharded = scratch.save(assign_shards(corpus, boundary_passages, shard_passages))
        spans = repeats.unionByName(_find_repeated_windows(sharded, min_bytes, scratch))
        removals = saved(collect_per_row(spans, "removed"))
    with_removals = join_on_row_id(corpus.drop("removed"), removals, "left")
    return with_kernel_columns(
        with_removals, _drop_bytes, _RESULT_FIELDS, text_bytes(), F.col("removed")
    ).drop(ROW_NO)


def find_repeated_prefixes(
    phrases: DataFrame, min_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Return spans of at least ``min_bytes`` whose phrase sequence occurs more than once.

    ``phrases`` has the columns ``ROW_NO``, ``start`` and ``phrase`` (binary).
    """
    span_columns = [ROW_NO, "start", "end"]
    is_short = F.col("end") - F.col("start") < min_bytes
    phrase_spans = phrases.withColumn("end", F.col("start") + F.octet_length("phrase"))
    level = 0
    ranked = scratch.save(_rank_suffixes(phrase_spans, ["phrase"], level))
    finished = ranked.filter(~is_short)
    while not (pending := ranked.filter(is_short)).isEmpty():
        level += 1
        successors = pending.unionByName(finished).toDF(
            ROW_NO, "end", "next_end", "next_rank"
        )
        pairs = pending.join(successors.hint("merge"), [ROW_NO, "end"])
        doubled = pairs.withColumn("end", F.col("next_end"))
        ranked = scratch.save(_rank_suffixes(doubled, ["rank", "next_rank"], level))
        finished = finished.unionByName(ranked.filter(~is_short))
    return finished.select(*span_columns)


def _rank_suffixes(suffixes: DataFrame, keys: list[str], level: int) -> DataFrame:
    """Re-rank the suffixes by ``keys`` and drop those that have become unique.

    A rank is the key's position in its sorted partition, which is stable across task retries, tagged
    with the ``level``. Keys are counted before the shuffle, so a hot key is sorted only once.
    """
    ranks = (
        suffixes.groupBy(*keys)
        .count()
        .filter(F.col("count") > 1)
        .sortWithinPartitions(*keys)
        .select(*keys, (F.monotonically_increasing_id() * 32 + level).alias("new_rank"))
    )
    rank_column = F.col("new_rank").alias("rank")
    return lookup_join(suffixes, ranks, keys).select(
        ROW_NO, "start", "end", rank_column
    )


def _split_phrases(corpus: DataFrame, shared: DataFrame, radius: int) -> DataFrame:
    """Split the shared text wherever a hash is the strict minimum within ``radius`` bytes."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["body"])
        ):
            data, offsets = flatten_bytes(rows["body"])
            text_idx, start, end = merge_spans(*flatten_struct_lists(rows["spans"]))
            data = data[
                spans_to_mask(
                    len(data), offsets[text_idx] + start, offsets[text_idx] + end
                )
            ]
            region_offsets = lengths_to_offsets(end - start)
            split_points = np.union1d(
                region_offsets[:-1], _find_local_minima(data, region_offsets, radius)
            )
            region_idx = np.searchsorted(region_offsets, split_points, "right") - 1
            yield pa.record_batch(
                {
                    ROW_NO: rows[ROW_NO].take(text_idx[region_idx]),
                    "start": start[region_idx]
                    + split_points
                    - region_offsets[region_idx],
                    "phrase": build_binary_array(
                        data, np.diff(split_points, append=len(data))
                    ),
                }
            )

    spans_per_row = collect_per_row(shared.drop("key"), "spans")
    texts = join_on_row_id(
        corpus.select(ROW_NO, text_bytes().alias("body")), spans_per_row
    )
    return texts.mapInArrow(split_batches, f"{ROW_NO} long, start long, phrase binary")


def _find_local_minima(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    hashes = mix64(sliding_uint64(data)).astype(np.uint32)
    window_min = rolling_min(hashes, radius)
    neighbor_min = np.minimum(window_min[: -radius - 1], window_min[radius + 1 :])
    minima = (
        np.flatnonzero(hashes[radius : radius + len(neighbor_min)] < neighbor_min)
        + radius
    )
    region_idx = np.searchsorted(offsets, minima, "right") - 1
    return minima[
        (minima - radius >= offsets[region_idx])
        & (minima + radius + 8 <= offsets[region_idx + 1])
    ]


def _get_boundary_keys(shared: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return the keys of passages that are not fully covered by ``repeats``."""

    def find_uncovered_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_idx, key, start, end = flatten_struct_lists(batch["passages"])
            repeat_text_idx, repeat_start, repeat_end = merge_spans(
                *flatten_struct_lists(batch["repeats"])
            )
            n_preceding = np.searchsorted(
                (repeat_text_idx << 32) + repeat_start,
                (text_idx << 32) + start,
                "right",
            )
            covered_end = np.append(-1, (repeat_text_idx << 32) + repeat_end)[
                n_preceding
            ]
            yield pa.record_batch({"key": key[covered_end < (text_idx << 32) + end]})

    passages_per_row = collect_per_row(
        shared.select(ROW_NO, "key", "start", "end"), "passages"
    )
    joined = passages_per_row.join(collect_per_row(repeats, "repeats"), ROW_NO, "left")
    return joined.mapInArrow(find_uncovered_keys, "key long").distinct()


def _find_repeated_windows(
    sharded: DataFrame, width: int, scratch: ScratchTables
) -> DataFrame:
    """Return the spans of all passage windows that are duplicated within or across shards."""
    matches = scratch.save(
        sharded.groupBy("shard").applyInArrow(
            lambda shard: _compare_shard(shard, width), MATCH_SCHEMA
        )
    )
    undecided = matches.filter(F.col("digest").isNotNull())
    duplicate_digests = undecided.groupBy("digest").count().filter(F.col("count") > 1)
    cross_shard_matches = lookup_join(
        undecided, duplicate_digests, ["digest"], "left_semi"
    )
    spans = matches.filter(F.col("digest").isNull()).unionByName(cross_shard_matches)
    return spans.select(ROW_NO, "start", "end")


def _compare_shard(shard: pa.Table, width: int) -> pa.Table:
    """Return the repeated spans, plus one undecided row per distinct window of a split key."""
    # Identical passages are compared once and share the resulting spans.
    encoded = shard["passage"].combine_chunks().dictionary_encode()
    dict_idx = encoded.indices.to_numpy()
    _, first_row, counts = np.unique(dict_idx, return_index=True, return_counts=True)
    data, offsets = flatten_bytes(encoded.dictionary)
    n_windows = np.diff(offsets) - width + 1
    passage_idx = owners(n_windows)
    start = concat_ranges(0, n_windows)
    rank = rank_byte_windows(data, offsets, width)[offsets[passage_idx] + start]
    first_window = np.arange(len(passage_idx))
    shared_idx = np.flatnonzero(rank != UNIQUE_RANK)
    _, first_idx, inverse = np.unique(
        rank[shared_idx], return_index=True, return_inverse=True
    )
    first_window[shared_idx] = shared_idx[first_idx][inverse]
    repeated = np.bincount(first_window, counts[passage_idx])[first_window] > 1

    span_passage_idx, span_start, span_end = merge_spans(
        passage_idx[repeated], start[repeated], start[repeated] + width
    )
    n_spans = np.bincount(span_passage_idx, minlength=len(counts))
    span_idx = concat_ranges(lengths_to_offsets(n_spans)[dict_idx], n_spans[dict_idx])
    is_undecided = (first_window == np.arange(len(first_window))) & shard[
        "split"
    ].to_numpy()[first_row[passage_idx]]
    return pa.concat_tables(
        [
            build_match_rows(
                shard,
                owners(n_spans[dict_idx]),
                span_start[span_idx],
                span_end[span_idx],
            ),
            build_match_rows(
                shard,
                first_row[passage_idx[is_undecided]],
                start[is_undecided],
                start[is_undecided] + width,
                undecided=True,
            ),
        ]
    )


def rank_byte_windows(data: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Rank the ``width``-byte window at each position of the passages, using prefix doubling.

    A position gets ``UNIQUE_RANK`` and is excluded from later rounds as soon as its prefix is
    unique or would extend past the end of its passage.
    """
    bytes_left = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ).astype(np.int32)
    prefix_length = min(8, width)
    active = np.flatnonzero(bytes_left >= prefix_length)
    keys = sliding_uint64(data)[active] << 64 - 8 * prefix_length
    while True:
        codes = factorize(keys)
        is_shared = (np.bincount(codes) > 1)[codes]
        active = active[is_shared]
        rank = np.full(len(data), UNIQUE_RANK)
        rank[active] = codes[is_shared]
        if prefix_length == width:
            return rank
        offset = min(prefix_length, width - prefix_length)
        prefix_length += offset
        active = active[bytes_left[active] >= prefix_length]
        active = active[rank[active + offset] != UNIQUE_RANK]
        keys = rank[active] << 32 | rank[active + offset]


def _drop_bytes(bodies: pa.Array, removals: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(bodies)
    text_idx, start, end = merge_spans(*flatten_struct_lists(removals))
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(text_idx, end - start, len(bodies)).astype(np.int64)
    kept_bytes = data[
        ~spans_to_mask(len(data), offsets[text_idx] + start, offsets[text_idx] + end)
    ]
    return build_struct_array(
        n_bytes=n_bytes,
        n_removed=n_removed,
        removed=build_span_array(text_idx, start, end, len(bodies)),
        kept_bytes=build_binary_array(kept_bytes, n_bytes - n_removed),
    )
