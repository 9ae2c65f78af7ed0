"""Co-locate identical text windows across a corpus without shuffling unique text.

Each window is keyed by winnowing (Schleimer et al., 2003): its key is the minimum hash of its
k-grams, where k is half the window size. Identical windows have the same key. Consecutive windows
with the same key form a passage, and a passage with a unique key contains no duplicate windows.
These hashes are only used for partitioning, never to confirm a match.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pipmill.llm.arrays import run_start_mask, rolling_hashes, rolling_min
from pipmill.llm.batches import (
    build_binary_array,
    flatten_bytes,
    flatten_struct_lists,
    iter_chunk_slices,
    text_bytes,
)
from pipmill.llm.tables import (
    ROW_NO,
    join_on_row_id,
    collect_per_row,
    compute_shard_count,
)
from pipmill.plans.joins import lookup_join

_WINDOW_BATCH_SIZE = 1 << 15
_PASSAGE_BATCH_SIZE = 1 << 15

# Parallel arrays holding each passage's text index, key, start position and end position.
Passages = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# Per-shard output: spans to remove (null digest) and windows that may recur in other shards (with digest).
MATCH_SCHEMA = f"{ROW_NO} long, doc_id long, start long, end long, digest binary"


def winnow(symbols: np.ndarray, offsets: np.ndarray, window: int) -> Passages:
    """Split the texts starting at ``offsets`` into passages, with positions indexing ``symbols``.

    Each window of a text belongs to exactly one passage. Identical windows only share a passage if
    another passage has the same key.
    """
    kgrams_per_window = window - (window + 1) // 2 + 1
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.concatenate([offsets, stops])
    n_windows = max(len(symbols) - window + 1, 0)
    starts = [np.zeros(0, np.int64)]
    keys = [np.zeros(0, np.uint64)]
    for base in range(0, n_windows, _WINDOW_BATCH_SIZE):
        block = symbols[base : base + _WINDOW_BATCH_SIZE + window - 1].astype(np.uint64)
        hashes = rolling_hashes(block, window - kgrams_per_window + 1)
        min_hashes = rolling_min(hashes, kgrams_per_window)
        is_start = run_start_mask(min_hashes)
        is_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(min_hashes))]
            - base
        ] = True
        # A key only persists after its k-gram leaves the window if the text is periodic. Split such
        # a run at least once, and then about as often as ordinary text.
        repeats = (
            np.flatnonzero(
                (hashes[: len(min_hashes) - 1] == min_hashes[1:]) & ~is_start[1:]
            )
            + 1
        )
        run_idx = np.searchsorted(np.flatnonzero(is_start), repeats)
        is_start[repeats[run_start_mask(run_idx, repeats // kgrams_per_window)]] = True
        starts.append(np.flatnonzero(is_start) + base)
        keys.append(min_hashes[is_start])
    start = np.concatenate(starts)
    key = np.concatenate(keys).view(np.int64)
    end = np.append(start, n_windows)[1:] + window - 1
    text_idx = np.searchsorted(offsets, start, "right") - 1
    in_bounds = start < stops[text_idx]
    return text_idx[in_bounds], key[in_bounds], start[in_bounds], end[in_bounds]


def find_shared_passages(
    corpus: DataFrame, find_passages: Callable[[np.ndarray, np.ndarray], Passages]
) -> DataFrame:
    """Return ``key``, ``ROW_NO`` and byte range ``start`` to ``end`` for passages with duplicate keys.

    ``find_passages`` maps the bytes and offsets of a batch of texts to passages in byte positions.
    """

    def emit_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunk_results = []
            for chunk in iter_chunk_slices(batch["body"]):
                data, offsets = flatten_bytes(batch["body"][chunk])
                text_idx, key, start, end = find_passages(data, offsets)
                row_no = batch[ROW_NO][chunk].to_numpy()[text_idx]
                span = [
                    (position - offsets[text_idx]).astype(np.int32)
                    for position in (start, end)
                ]
                chunk_results.append((key, row_no, *span))
            key, *location = map(np.concatenate, zip(*chunk_results, strict=True))
            # Pre-aggregate each key's count onto one row per batch, so hot keys do not skew a partition.
            _, first_indices, counts = np.unique(
                key, return_index=True, return_counts=True
            )
            partial_counts = np.zeros(len(key), np.int32)
            partial_counts[first_indices] = counts
            yield pa.record_batch(
                [key, *location, partial_counts],
                ["key", ROW_NO, "start", "end", "votes"],
            )

    passages = corpus.select(ROW_NO, text_bytes().alias("body")).mapInArrow(
        emit_passages, f"key long, {ROW_NO} long, start int, end int, votes int"
    )
    salt = F.when(F.col("votes") == 0, F.xxhash64(ROW_NO, "start"))
    total_count = F.sum("votes").over(Window.partitionBy("key", salt))
    return (
        passages.withColumn("votes", total_count)
        .filter(F.col("votes") != 1)
        .drop("votes")
    )


def assign_shards(
    corpus: DataFrame, shared_passages: DataFrame, passages_per_shard: int
) -> DataFrame:
    """Extract each of the ``shared_passages`` from its text and assign it a ``shard``.

    Each shard gets about ``passages_per_shard`` passages, partitioned by key. A hot key that would
    exceed that size is salted across several shards, and its passages are flagged ``split``.
    """
    n_shards = compute_shard_count(
        corpus.sparkSession, shared_passages.count(), passages_per_shard
    )
    hot_keys = (
        shared_passages.groupBy("key")
        .count()
        .filter(F.col("count") > passages_per_shard)
    )
    salt = F.pmod(
        F.xxhash64(ROW_NO, "start"), F.ceil(F.col("count") / passages_per_shard)
    )
    assignments = lookup_join(shared_passages, hot_keys, ["key"], "left").select(
        ROW_NO,
        "start",
        "end",
        F.pmod(F.xxhash64("key", salt), n_shards).alias("shard"),
        F.col("count").isNotNull().alias("split"),
    )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["body"])
            text_idx, start, end, shard, is_split = flatten_struct_lists(
                batch["passages"]
            )
            for chunk_start in range(0, len(text_idx), _PASSAGE_BATCH_SIZE):
                chunk = slice(chunk_start, chunk_start + _PASSAGE_BATCH_SIZE)
                base = offsets[text_idx[chunk]]
                yield pa.record_batch(
                    {
                        "shard": shard[chunk],
                        "split": is_split[chunk],
                        ROW_NO: batch[ROW_NO].take(text_idx[chunk]),
                        "doc_id": batch["doc_id"].take(text_idx[chunk]),
                        "start": start[chunk],
                        "passage": extract_slices(
                            data, base + start[chunk], base + end[chunk]
                        ),
                    }
                )

    texts = corpus.select(
        ROW_NO, F.col("doc_id").cast("long"), text_bytes().alias("body")
    )
    return join_on_row_id(texts, collect_per_row(assignments, "passages")).mapInArrow(
        extract_passages,
        f"shard long, split boolean, {ROW_NO} long, doc_id long, start int, passage binary",
    )


def extract_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return the given slices of ``data`` as a binary array. Slices may overlap."""
    view = memoryview(data)
    joined = b"".join(
        [view[span] for span in map(slice, starts.tolist(), ends.tolist())]
    )
    return build_binary_array(np.frombuffer(joined, np.uint8), ends - starts)


def build_match_rows(
    shard: pa.Table,
    passage_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    *,
    undecided: bool = False,
) -> pa.Table:
    """Build ``MATCH_SCHEMA`` rows from spans given relative to the passages of a ``shard``."""
    digests = pa.nulls(len(passage_idx), pa.binary())
    if undecided:
        data, offsets = flatten_bytes(shard["passage"].combine_chunks())
        view, digest_bytes = memoryview(data), bytearray()
        for span in map(
            slice, offsets[passage_idx] + start, offsets[passage_idx] + end
        ):
            digest_bytes += blake2b(view[span], digest_size=16).digest()
        digests = build_binary_array(
            np.frombuffer(digest_bytes, np.uint8), np.full(len(passage_idx), 16)
        )
    base = shard["start"].to_numpy()[passage_idx].astype(np.int64)
    id_columns = {name: shard[name].take(passage_idx) for name in (ROW_NO, "doc_id")}
    return pa.table(
        id_columns | {"start": base + start, "end": base + end, "digest": digests}
    )
