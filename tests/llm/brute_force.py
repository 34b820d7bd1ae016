"""Brute-force reference implementations of the operators, over texts keyed by document id."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations, groupby

Texts = Mapping[int, str | None]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def ngrams(items: Sequence, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def quality_measures(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    repeat_starts = (
        start for start, ngram in enumerate(ngrams(tokens, 3)) if counts[ngram] > 1
    )
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def dedup_word_ngrams(
    texts: Texts, length: int = 13
) -> dict[int, tuple[int, int, str]]:
    """Return each document's word count, removed word count and hash of the remaining text."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens = words(text)
        windows = list(map(b" ".join, ngrams(tokens, length)))
        repeat_starts = (
            start for start, window in enumerate(windows) if window in seen
        )
        removed = {
            pos for start in repeat_starts for pos in range(start, start + length)
        }
        deduped = b" ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        result[doc_id] = len(tokens), len(removed), hashlib.sha256(deduped).hexdigest()
        seen.update(windows)
    return result


def dedup_byte_ngrams(texts: Texts, length: int = 100) -> dict[int, tuple]:
    """Return each document's size, removed byte and span counts, and hash of remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(window)
        deduped = bytes(byte for byte, is_removed in zip(data, mask) if not is_removed)
        num_spans = sum(is_removed for is_removed, _ in groupby(mask))
        result[doc_id] = (
            len(data),
            sum(mask),
            num_spans,
            hashlib.sha256(deduped).hexdigest(),
        )
    return result


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_groups(texts: Texts) -> dict[int, tuple[int, int, bool]]:
    """Return each document's shingle count, component id and whether it is kept."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        tokens = [word.lower() for word in words(text)]
        shingles[doc_id] = set(ngrams(tokens, min(5, len(tokens)))) if tokens else set()
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = (
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    )
    components = connected_components(shingles, edges)
    return {n: (len(shingles[n]), components[n], components[n] == n) for n in shingles}


def edit_distance(source: Sequence, target: Sequence) -> int:
    costs = list(range(len(target) + 1))
    for i, source_item in enumerate(source, 1):
        prev, costs = costs, [i]
        for j, target_item in enumerate(target):
            costs.append(
                min(
                    prev[j] + (source_item != target_item),
                    prev[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def best_fit_fills(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the sequence fill levels after best-fit decreasing packing, in ascending order."""
    fills = []
    for length in sorted(lengths, reverse=True):
        if candidates := [fill for fill in fills if fill + length <= capacity]:
            fills[fills.index(max(candidates))] += length
        else:
            fills.append(length)
    return sorted(fills)
