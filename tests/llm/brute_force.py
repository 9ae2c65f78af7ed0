"""Brute-force reference implementations of the operators, intended for small inputs."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor, log

import numpy as np

Doc = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def deduplicate_word_spans(docs: list[Doc], width: int) -> list[list[str]]:
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for window in sliding_windows(words, width):
            first_doc_ids.setdefault(window, doc_id)
    deduplicated = []
    for doc_id, words in tokenized_docs:
        duplicate_positions = set()
        for start, window in enumerate(sliding_windows(words, width)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                duplicate_positions.update(range(start, start + width))
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def find_repeated_spans(docs: list[Doc], width: int) -> list[list[tuple[int, int]]]:
    bodies = [(text or "").encode() for _, text in docs]
    counts = Counter(
        window for body in bodies for window in sliding_windows(body, width)
    )
    spans = []
    for body in bodies:
        mask = bytearray(len(body))
        for start, window in enumerate(sliding_windows(body, width)):
            if counts[window] > 1:
                mask[start : start + width] = b"x" * width
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def remove_spans(body: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(body)]
    return b"".join(
        body[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )


def shingle_set(text: str | None, width: int = 5) -> set:
    words = tuple(word.encode().lower() for word in split_words(text))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]


def jaccard_components(texts: list[str | None], threshold: str) -> np.ndarray:
    shingle_sets = [shingle_set(text) for text in texts]
    min_similarity = Fraction(threshold)
    adjacency = np.zeros((len(shingle_sets), len(shingle_sets)), bool)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if overlap := len(a & b):
                adjacency[i, j] = adjacency[j, i] = overlap >= min_similarity * (
                    len(a) + len(b) - overlap
                )
    return connected_components(adjacency)


def cosine_links(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> np.ndarray:
    unit_vectors = vectors.astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def importance_sample(
    docs: list[Doc], target: list[str | None], max_words: int = 2, percent: int = 25
) -> list[tuple]:
    """Return ``(doc_id, n_features, weight, score, rank)`` for each document."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    def hash_ngrams(text: str | None) -> list[int]:
        ngrams = (
            ngram
            for n in range(max_words)
            for ngram in sliding_windows(tokenize(text), n + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]

    features = [hash_ngrams(text) for _, text in docs]
    source_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = [
        floor(
            1000
            * log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in range(10_000)
    ]
    rows = []
    for (doc_id, _), doc_features in zip(docs, features, strict=True):
        weight = sum(log_ratios[bucket] for bucket in doc_features) // max(
            len(doc_features), 1
        )
        hash_key = f"7:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        gumbel_noise = floor(-1000 * log(-log((hash_value + 0.5) / 2**32)))
        rows.append((doc_id, len(doc_features), weight, weight + gumbel_noise))
    eligible = [i for i, (_, text) in enumerate(docs) if len(tokenize(text)) >= 20]
    eligible.sort(key=lambda i: (-rows[i][3], rows[i][0] is not None, rows[i][0]))
    sampled = eligible[: percent * len(eligible) // 100]
    ranks = {i: rank for rank, i in enumerate(sampled, 1)}
    return [(*row, ranks.get(i)) for i, row in enumerate(rows)]


def find_collocations(
    docs: list[tuple[str | None, str | None]],
    min_count: int,
    max_words: int = 4,
    top: int = 2000,
) -> list[tuple]:
    """Return ``(lang, rank, phrase, a, l, r, n, score)`` for each language's top collocations."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    sliding_windows(words, size)
                )
    rows = []
    for lang, freqs in sorted(counts.items()):
        n = sum(count for phrase, count in freqs.items() if len(phrase) == 1)
        candidates = {
            phrase for phrase, a in freqs.items() if len(phrase) > 1 and a >= min_count
        }
        subsumed = {
            subphrase
            for candidate in candidates
            for size in range(2, len(candidate))
            for subphrase in sliding_windows(candidate, size)
            if 100 * freqs[candidate] >= 80 * freqs[subphrase]
        }
        scored = []
        for phrase in candidates - subsumed:
            a, splits = freqs[phrase], [
                (freqs[phrase[:k]], freqs[phrase[k:]]) for k in range(1, len(phrase))
            ]
            score, _, split_counts = min(
                (2_000_000 * a // sum(c), k, c) for k, c in enumerate(splits)
            )
            scored.append((" ".join(phrase), a, *split_counts, n, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return rows


def max_similarities(
    texts: list[str], items: list[str]
) -> dict[tuple[int, int], float]:
    """Return the maximum weighted Jaccard similarity for each overlapping (text, item) pair.

    The maximum is taken over all item-sized windows of the text.
    """
    shingles_by_item = [sliding_windows(tuple(item.split()), 3) for item in items]
    item_freqs = Counter(
        shingle for shingles in shingles_by_item for shingle in set(shingles)
    )

    def sum_idf(shingles: set) -> float:
        return sum(
            log(1 + len(items) / max(item_freqs[shingle], 1)) for shingle in shingles
        )

    similarities = {}
    for text_idx, text in enumerate(texts):
        shingles = sliding_windows(tuple(text.split()), 3)
        for item_idx, item_set in enumerate(map(set, shingles_by_item)):
            if not item_set.isdisjoint(shingles):
                windows = map(
                    set, sliding_windows(shingles, len(shingles_by_item[item_idx]))
                )
                similarities[text_idx, item_idx] = max(
                    sum_idf(w & item_set) / sum_idf(w | item_set) for w in windows
                )
    return similarities
