"""Compute exact counts of all frequent words and phrases in a corpus, per language.

1. Texts are scanned once and split into dictionary-encoded blocks. The per-block word counts are
   aggregated into the vocabulary, and a join maps each block's words to their global ids, so the
   vocabulary never has to fit in a single task.
2. For each phrase length, tasks count the n-grams of their blocks in quotient filters, sharded by
   key prefix. Filters with the same prefix are merged and resharded until one task holds all counts
   for its keys. A phrase takes one slot per filter regardless of its frequency, so there are no hot
   keys.
3. A phrase is at most as frequent as any of its subphrases. An n-gram is therefore pruned if it has
   a rare word, or if a bounded-size bit filter proves that one of its (n-1)-grams is rare.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.llm.arrays import run_start_mask
from pipmill.llm.batches import (
    build_binary_array,
    factorize,
    flatten_bytes,
    build_list_array,
    iter_chunk_slices,
    text_or_empty,
)
from pipmill.llm.quotient_filters import (
    KeyCounts,
    KeyPacker,
    QuotientFilter,
    count_keys,
    merge_filters,
    shard_by_prefix,
)
from pipmill.llm.tables import ScratchTables
from pipmill.llm.words import lower_ascii, split_words
from pipmill.plans.joins import lookup_join
from pipmill.plans.scans import with_row_number

# Segment delimiters, which a phrase cannot span, and the remaining word delimiters.
PIECE_ENDS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
UNDETERMINED_LANG = "und"

_BLOCK_SCHEMA = "lang string, words array<string>, counts array<long>, tokens binary"
_FILTER_SCHEMA = (
    "depth long, prefix long, size long, occupied binary, run_ends binary, remainders binary,"
    " repeated binary, counters binary, origin long"
)
_BITS_PER_PHRASE = 16


class SizingConfig(NamedTuple):
    """Tuning parameters for partitioning the work. They do not affect the results.

    A block holds about ``block_bytes`` of text. A task sorts about ``task_slots`` keys at a time and
    shards them into up to ``2**fan_bits`` filters. The bit filter has up to ``2**sieve_bits`` bits.
    """

    block_bytes: int = 1 << 23
    task_slots: int = 1 << 21
    fan_bits: int = 9
    sieve_bits: int = 27


class FrequencyTables(NamedTuple):
    """Result tables: ``words`` (``id``, ``lang``, ``word``, ``count``), ``phrases`` (``ids``,
    ``count``) and ``totals`` (``lang``, ``n``), the total word count including rare words.
    """

    words: DataFrame
    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    scratch: ScratchTables,
    sizing: SizingConfig = SizingConfig(),
) -> FrequencyTables:
    """Count the words and phrases of up to ``max_words`` that occur at least ``min_count`` times.

    The returned DataFrames are backed by ``scratch`` tables.
    """
    blocks = scratch.save(
        _build_token_blocks(docs, sizing.block_bytes), large_rows=True
    )
    block_words = blocks.select(
        "block",
        "lang",
        F.posexplode(F.arrays_zip("words", "counts")).alias("number", "entry"),
    ).select(
        "block", "lang", "number", F.col("entry.words").alias("word"), "entry.counts"
    )
    word_counts = block_words.groupBy("lang", "word").agg(
        F.sum("counts").alias("count")
    )
    frequent_words = scratch.save(
        word_counts.filter(F.col("count") >= min_count).withColumn("all", F.lit(0))
    )
    vocab = scratch.save(
        with_row_number(frequent_words, ["all"], ["lang", "word"], "id", start=1).drop(
            "all"
        )
    )
    vocab_size, n_tokens = vocab.agg(F.count("*"), F.sum("count")).first()
    id_dtype = np.dtype("<u4" if vocab_size < 2**32 else "<u8")
    sequences = scratch.save(
        _build_id_sequences(blocks, block_words, vocab, id_dtype), large_rows=True
    )

    phrases, bit_filter = None, None
    for n_words in range(2, max_words + 1):
        packer = KeyPacker(n_words, max(vocab_size.bit_length(), 1))
        ngrams = _count_frequent_phrases(
            sequences, id_dtype, packer, bit_filter, n_tokens or 0, min_count, sizing
        )
        ngrams = scratch.save(ngrams)
        phrases = ngrams if phrases is None else phrases.union(ngrams)
        if n_words < max_words:
            bit_filter = _broadcast_bit_filter(ngrams, sizing.sieve_bits)

    block_total = F.aggregate(
        "counts", F.lit(0).cast("long"), lambda total, count: total + count
    )
    totals = blocks.groupBy("lang").agg(F.sum(block_total).alias("n"))
    return FrequencyTables(vocab, phrases.drop("head"), totals)


def _build_token_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize texts into single-language blocks.

    ``tokens`` holds 1-based indices into ``words``, with 0 separating segments.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = factorize(batch["lang"])
            order = np.argsort(languages, kind="stable")
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(languages[order])), len(order)]
            ):
                rows = batch.take(order[start:end])
                for chunk in iter_chunk_slices(rows["text"], block_bytes):
                    yield pa.record_batch(
                        {"lang": rows["lang"][:1], **_encode_block(rows["text"][chunk])}
                    )

    lang = F.when(F.col("lang").isNull(), UNDETERMINED_LANG).otherwise(
        text_or_empty("lang")
    )
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_batches, _BLOCK_SCHEMA).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _encode_block(texts: pa.Array) -> dict[str, pa.Array]:
    data, offsets = flatten_bytes(texts)
    class_table = np.zeros(256, np.uint8)
    class_table[list(SPACES)], class_table[list(PIECE_ENDS)] = 1, 2
    byte_classes = np.frombuffer(
        data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    word_spans = split_words(data, offsets, byte_classes == 0)
    boundaries = np.column_stack([word_spans.starts, word_spans.ends]).ravel()
    gaps_and_words = build_binary_array(
        lower_ascii(data), np.diff(boundaries, prepend=0)
    )
    encoded = pc.dictionary_encode(
        gaps_and_words.take(np.arange(1, len(boundaries), 2))
    )
    local_ids = encoded.indices.to_numpy()

    is_segment_start = np.zeros(len(local_ids) + 1, bool)
    is_segment_start[word_spans.offsets] = True
    is_segment_start[
        np.searchsorted(word_spans.starts, np.flatnonzero(byte_classes == 2))
    ] = True
    tokens = np.insert(local_ids + 1, np.flatnonzero(is_segment_start), 0).astype("<u4")
    return {
        "words": build_list_array(
            encoded.dictionary.cast(pa.string()), [len(encoded.dictionary)]
        ),
        "counts": build_list_array(np.bincount(local_ids), [len(encoded.dictionary)]),
        "tokens": pa.array([tokens.tobytes()]),
    }


def _build_id_sequences(
    blocks: DataFrame, block_words: DataFrame, vocab: DataFrame, id_dtype: np.dtype
) -> DataFrame:
    """Map each block's tokens to vocabulary ``ids``, using 0 for separators and rare words."""

    def map_to_vocab_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, tokens, mapping in zip(*batch.columns, strict=True):
                tokens = np.frombuffer(tokens.as_buffer(), "<u4")
                local_ids, vocab_ids = (
                    field.to_numpy() for field in mapping.values.flatten()
                )
                id_lookup = np.zeros(tokens.max() + 1, id_dtype)
                id_lookup[local_ids + 1] = vocab_ids
                yield pa.record_batch(
                    {"block": [block_id.as_py()], "ids": [id_lookup[tokens].tobytes()]}
                )

    id_mappings = (
        lookup_join(block_words.drop("counts"), vocab.drop("count"), ["lang", "word"])
        .groupBy("block")
        .agg(F.collect_list(F.struct("number", "id")).alias("known"))
    )
    joined = blocks.select("block", "tokens").join(id_mappings.hint("merge"), "block")
    return joined.mapInArrow(map_to_vocab_ids, "block long, ids binary")


def _count_frequent_phrases(
    sequences: DataFrame,
    id_dtype: np.dtype,
    packer: KeyPacker,
    bit_filter: Broadcast | None,
    n_tokens: int,
    min_count: int,
    sizing: SizingConfig,
) -> DataFrame:
    """Return the ``ids``, ``count`` and key ``head`` of each frequent phrase of a given length."""
    parallelism = sequences.sparkSession.sparkContext.defaultParallelism
    final_depth = max(n_tokens // sizing.task_slots, 2 * parallelism - 1).bit_length()
    depths = [*range(sizing.fan_bits, final_depth, sizing.fan_bits), final_depth]
    n_partitions = max(parallelism, (1 << final_depth) // 4)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (
                block_id.as_py(),
                np.frombuffer(ids.as_buffer(), id_dtype).astype(np.uint64),
            )
            for batch in batches
            for block_id, ids in zip(batch["block"], batch["ids"], strict=True)
        )
        bitmap = None if bit_filter is None else bit_filter.value
        block_keys = (
            (block_id, _keys(ids, packer, bitmap)) for block_id, ids in blocks
        )
        for origin, keys in _batch_keys(block_keys, sizing.task_slots):
            yield from _serialize_filters(
                count_keys(keys), packer, depths[0], origin
            ).to_batches()

    def make_reshard_fn(depth: int):
        def merge_and_reshard(group: pa.Table) -> pa.Table:
            origin = pc.min(group["origin"]).as_py()
            return _serialize_filters(
                merge_filters(_deserialize_filters(group), packer),
                packer,
                depth,
                origin,
            )

        return merge_and_reshard

    def finalize_counts(group: pa.Table) -> pa.Table:
        keys, counts = merge_filters(_deserialize_filters(group), packer)
        keys = keys[:, counts >= min_count]
        counts = counts[counts >= min_count]
        ids = packer.unpack(keys).view(np.int64)
        id_lists = build_list_array(ids.ravel(), np.full(len(ids), packer.n_words))
        return pa.table(
            {"ids": id_lists, "count": counts, "head": keys[0].view(np.int64)}
        )

    filters = sequences.mapInArrow(build_filters, _FILTER_SCHEMA)
    for depth, next_depth in pairwise(depths):
        # A prefix at this depth still covers too many keys for one task, so salt it by origin block.
        salt = F.pmod(F.xxhash64("origin", "depth"), 1 << final_depth - depth)
        salted = filters.withColumn("lane", salt).repartition(
            n_partitions, "prefix", "lane"
        )
        filters = salted.groupBy("prefix", "lane").applyInArrow(
            make_reshard_fn(next_depth), _FILTER_SCHEMA
        )
    shards = filters.repartition(n_partitions, "prefix").groupBy("prefix")
    return shards.applyInArrow(
        finalize_counts, "ids array<long>, count long, head long"
    )


def _keys(ids: np.ndarray, packer: KeyPacker, bitmap: np.ndarray | None) -> np.ndarray:
    """Return the keys of a block's n-grams whose two (n-1)-grams may both be frequent."""
    subphrase_packer = KeyPacker(packer.n_words - 1, packer.id_bits)
    is_candidate = ids != 0
    for _ in range(subphrase_packer.n_words - 1):
        is_candidate = is_candidate[:-1] & is_candidate[1:]
    if bitmap is not None:
        starts = np.flatnonzero(is_candidate)
        heads = subphrase_packer.pack(ids, starts)[0].view(np.int64)
        is_candidate[starts] = bitmap[heads >> 6 & len(bitmap) - 1] >> (heads & 63) & 1
    return packer.pack(ids, np.flatnonzero(is_candidate[:-1] & is_candidate[1:]))


def _batch_keys(
    block_keys: Iterable[tuple[int, np.ndarray]], max_keys: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Concatenate the keys of consecutive blocks into batches, each tagged with its last block id.

    A batch holds at most ``max_keys`` keys, unless a single block exceeds that limit.
    """
    origin, buffer, n_buffered = 0, [], 0
    for block_id, keys in block_keys:
        if n_buffered and n_buffered + keys.shape[1] > max_keys:
            yield origin, np.concatenate(buffer, axis=1)
            buffer, n_buffered = [], 0
        buffer.append(keys)
        origin = block_id
        n_buffered = n_buffered + keys.shape[1]
    if n_buffered:
        yield origin, np.concatenate(buffer, axis=1)


def _serialize_filters(
    key_counts: KeyCounts, packer: KeyPacker, depth: int, origin: int
) -> pa.Table:
    shards = shard_by_prefix(key_counts, packer, depth)
    return pa.Table.from_pylist(
        [{**shard._asdict(), "origin": origin} for shard in shards]
    )


def _deserialize_filters(table: pa.Table) -> Iterator[QuotientFilter]:
    return (
        QuotientFilter(**row)
        for row in table.select(QuotientFilter._fields).to_pylist()
    )


def _broadcast_bit_filter(phrases: DataFrame, max_index_bits: int) -> Broadcast:
    """Broadcast a bitmap of 64-bit words, setting the bit indexed by each ``head``'s low bits."""
    index_bits = min((_BITS_PER_PHRASE * phrases.count()).bit_length(), max_index_bits)
    bitmap = np.zeros(1 << max(index_bits - 6, 0), np.int64)
    bitmap_index = F.shiftright("head", 6).bitwiseAND(len(bitmap) - 1).alias("place")
    masks = (
        phrases.groupBy(bitmap_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(head & 63)))"))
        .toArrow()
    )
    bitmap[masks[0].to_numpy()] = masks[1].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bitmap)
