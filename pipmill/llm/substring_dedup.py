"""Remove word sequences that appear in an earlier document, keeping the first occurrence.

Passages are sharded by content, so identical windows are co-located and no document has to be
queried against every index. Each shard builds an FM-index of its distinct passages, queries it with
all its passages, and emits the spans whose matching statistics reach the threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipmill.llm.arrays import (
    spans_to_mask,
    merge_spans,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from pipmill.llm.batches import (
    SPANS_TYPE,
    build_binary_array,
    flatten_bytes,
    flatten_struct_lists,
    build_span_array,
    build_struct_array,
    text_bytes,
    with_kernel_columns,
)
from pipmill.llm.fm_index import FMIndex
from pipmill.llm.passages import (
    MATCH_SCHEMA,
    Passages,
    assign_shards,
    find_shared_passages,
    build_match_rows,
    winnow,
)
from pipmill.llm.tables import (
    ROW_NO,
    join_on_row_id,
    stage_with_row_ids,
    collect_per_row,
    saved,
    scratch_tables,
)
from pipmill.llm.words import split_words, word_hashes, word_numbers
from pipmill.plans.joins import lookup_join

_RESULT_FIELDS = {
    "n_words": "long",
    "n_removed": "long",
    "removed": SPANS_TYPE,
    "kept_text": "string",
}


def remove_repeated_words(
    docs: DataFrame, min_words: int = 13, shard_passages: int = 1 << 15
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Adds ``n_words``, ``n_removed``, ``removed`` (byte spans of the text) and ``kept_text``, the
    remaining words joined by single spaces. ``shard_passages`` bounds task memory and does not
    affect the result.

    A null text has no words. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching entirely.
    """
    corpus = stage_with_row_ids(docs)
    docs_with_id = corpus.filter(F.col("doc_id").isNotNull())
    with scratch_tables(docs.sparkSession) as scratch:
        shared = scratch.save(
            find_shared_passages(docs_with_id, partial(_winnow_words, min_words))
        )
        sharded = scratch.save(assign_shards(docs_with_id, shared, shard_passages))
        matches = scratch.save(
            sharded.groupBy("shard").applyInArrow(
                lambda shard: _match_shard(shard, min_words), MATCH_SCHEMA
            )
        )
        # If a key was split across shards, another shard may have an earlier copy of the window.
        undecided = matches.filter(F.col("digest").isNotNull())
        first_ids = undecided.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        duplicates = lookup_join(undecided, first_ids, ["digest"]).filter(
            F.col("first_id") < F.col("doc_id")
        )
        spans = matches.filter(F.col("digest").isNull()).unionByName(
            duplicates.drop("first_id")
        )
        removals = saved(
            collect_per_row(spans.select(ROW_NO, "start", "end"), "removed")
        )
    with_removals = join_on_row_id(corpus.drop("removed"), removals, "left")
    return with_kernel_columns(
        with_removals, _drop_words, _RESULT_FIELDS, text_bytes(), F.col("removed")
    ).drop(ROW_NO)


def _winnow_words(window: int, data: np.ndarray, offsets: np.ndarray) -> Passages:
    words = split_words(data, offsets)
    text_idx, key, start, end = winnow(word_hashes(words), words.offsets, window)
    return text_idx, key, words.starts[start], words.ends[end - 1]


def _match_shard(shard: pa.Table, min_words: int) -> pa.Table:
    """Return spans found in an earlier document, plus the undecided windows of split keys."""
    encoded = shard["passage"].combine_chunks().dictionary_encode()
    dict_idx = encoded.indices.to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    data, offsets = flatten_bytes(encoded.dictionary)
    words = split_words(data, offsets)
    symbols = word_numbers(words)
    lengths = np.diff(words.offsets)
    min_doc_ids = np.full(len(lengths), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, dict_idx, doc_ids)
    index = FMIndex(symbols, lengths, min_doc_ids)

    # All later copies of a passage get the same result, so query the index once for all of them.
    query_keys = 2 * dict_idx + (doc_ids > min_doc_ids[dict_idx])
    _, query_rows, inverse = np.unique(
        query_keys, return_index=True, return_inverse=True
    )
    first_word = words.offsets[dict_idx]
    word_counts = lengths[dict_idx]
    query_symbols = symbols[
        concat_ranges(first_word[query_rows], word_counts[query_rows])
    ]
    query_results = index.matching_statistics(
        query_symbols, word_counts[query_rows], doc_ids[query_rows], min_words
    )
    match_lengths = query_results[
        concat_ranges(lengths_to_offsets(word_counts[query_rows])[inverse], word_counts)
    ]
    passage_idx = owners(word_counts)
    word_idx = concat_ranges(first_word, word_counts)

    def to_byte_spans(
        end_mask: np.ndarray, n_words: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        base = offsets[dict_idx[passage_idx[end_mask]]]
        last_word = word_idx[end_mask]
        return (
            passage_idx[end_mask],
            words.starts[last_word - n_words + 1] - base,
            words.ends[last_word] - base,
        )

    is_match = match_lengths >= min_words
    is_undecided = (
        shard["split"].to_numpy()[passage_idx]
        & ~is_match
        & (concat_ranges(1, word_counts) >= min_words)
    )
    return pa.concat_tables(
        [
            build_match_rows(
                shard, *merge_spans(*to_byte_spans(is_match, match_lengths[is_match]))
            ),
            build_match_rows(
                shard, *to_byte_spans(is_undecided, min_words), undecided=True
            ),
        ]
    )


def _drop_words(bodies: pa.Array, removals: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(bodies)
    text_idx, start, end = merge_spans(*flatten_struct_lists(removals))
    words = split_words(data, offsets)
    n_words = np.diff(words.offsets)
    keep_mask = ~spans_to_mask(
        len(data), offsets[text_idx] + start, offsets[text_idx] + end
    )[words.starts]
    word_text_idx = owners(n_words)[keep_mask]
    starts = words.starts[keep_mask]
    # Extend each kept word, except the first in its text, one byte left to hold the separator.
    needs_space = ~run_start_mask(word_text_idx)
    starts = starts - needs_space
    ends = words.ends[keep_mask]
    data = data.copy()
    data[starts[needs_space]] = ord(" ")
    sizes = np.bincount(word_text_idx, ends - starts, len(bodies)).astype(np.int64)
    return build_struct_array(
        n_words=n_words,
        n_removed=n_words - np.bincount(word_text_idx, minlength=len(bodies)),
        removed=build_span_array(text_idx, start, end, len(bodies)),
        kept_text=build_binary_array(
            data[spans_to_mask(len(data), starts, ends)], sizes
        ).view(pa.string()),
    )
