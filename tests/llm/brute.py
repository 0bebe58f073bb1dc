"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def build_shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + width]) for i in range(len(words) - width + 1))


def find_near_duplicate_groups(
    docs: Sequence[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    """Cluster (doc_id, text) pairs by Jaccard similarity.

    Return each document's ID, shingle count, component ID and component size.
    """
    shingle_sets = [build_shingle_set(text, width) for _, text in docs]
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    components = [{row} for row in range(len(docs))]
    for left, right in {
        pair
        for rows in set(map(tuple, inverted_index.values()))
        for pair in combinations(rows, 2)
    }:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    component_ids = [
        min((docs[row][0] for row in rows if docs[row][0] is not None), default=None)
        for rows in components
    ]
    return [
        (docs[row][0], len(shingle_sets[row]), component_ids[row], len(components[row]))
        for row in range(len(docs))
    ]


def find_repeated_spans(docs: Sequence[tuple], length: int) -> list[tuple]:
    """Return the ID, repeated byte spans and remaining bytes for each (doc_id, text) pair."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts, strict=True):
        is_repeated = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                is_repeated[i : i + length] = True
        spans = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                doc_id,
                list(map(tuple, spans.tolist())),
                np.frombuffer(text, np.uint8)[~is_repeated].tobytes(),
            )
        )
    return results


def remove_spans(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """Remove every character whose UTF-8 bytes overlap a span."""
    remaining_chars, offset = [], 0
    for character in text:
        end = offset + len(character.encode())
        if not any(start < end and offset < stop for start, stop in spans):
            remaining_chars.append(character)
        offset = end
    return "".join(remaining_chars)


def build_repeated_span_report(docs: Sequence[tuple], length: int = 200) -> list[tuple]:
    sizes = [len((text or "").encode()) for _, text in docs]
    return [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for size, (doc_id, spans, remaining) in zip(
            sizes, find_repeated_spans(docs, length), strict=True
        )
    ]


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, code points in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def edit_distance(left: str, right: str) -> int:
    """Return the optimal string alignment (restricted Damerau-Levenshtein) distance.

    Counts insertions, deletions, substitutions and adjacent transpositions, with no character edited twice.
    """
    dp = [[i + j for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i in range(1, len(left) + 1):
        for j in range(1, len(right) + 1):
            substitution_cost = dp[i - 1][j - 1] + (left[i - 1] != right[j - 1])
            dp[i][j] = min(dp[i - 1][j] + 1, dp[i][j - 1] + 1, substitution_cost)
            if i > 1 and j > 1 and left[i - 2 : i] == right[j - 2 : j][::-1]:
                dp[i][j] = min(dp[i][j], dp[i - 2][j - 2] + 1)
    return dp[-1][-1]


def find_top_k_by_inner_product(
    vectors: dict[int, Sequence[float]], query_ids: Sequence[int], k: int
) -> dict[int, list[int]]:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vec_id] for vec_id in ids], np.float64)
    top_k = {}
    for query_id in query_ids:
        ranked = ids[
            np.argsort(
                -(matrix * np.array(vectors[query_id], np.float64)).sum(axis=1),
                kind="stable",
            )
        ]
        top_k[query_id] = ranked[ranked != query_id][:k].tolist()
    return top_k
