"""Brute-force reference implementations of the operators, over texts keyed by document id."""

import re
from collections.abc import Mapping, Sequence
from itertools import groupby

import xxhash

Corpus = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def repeated_word_masks(corpus: Corpus, window: int) -> dict[int, list[bool]]:
    """Return a mask per document of the words covered by a previously seen n-gram."""
    seen, masks = set(), {}
    for doc_id in sorted(corpus):
        words = split_words(corpus[doc_id])
        masks[doc_id] = mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                mask[start : start + window] = [True] * window
            seen.add(ngram)
    return masks


def repeated_byte_masks(corpus: Corpus, window: int) -> dict[int, list[bool]]:
    """Return a mask per document of the bytes covered by a window seen in an earlier document."""
    first_seen, masks = {}, {}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        masks[doc_id] = mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if first_seen.setdefault(data[start : start + window], doc_id) < doc_id:
                mask[start : start + window] = [True] * window
    return masks


def drop_masked(symbols: Sequence, mask: Sequence[bool]) -> list:
    return [symbol for symbol, masked in zip(symbols, mask) if not masked]


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for masked, run in groupby(range(len(mask)), mask.__getitem__)
        if masked
    )
    return [(run[0], run[-1] + 1) for run in runs]


def make_shingles(words: Sequence[str], length: int) -> list[str]:
    count = max(len(words) - length + 1, 1) if words else 0
    return [" ".join(words[start : start + length]) for start in range(count)]


def reference_simhash(text: str | None) -> int:
    shingles = make_shingles(split_words(text), 3)
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode().lower(), 42) for shingle in shingles
    ]
    bit_cols = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_cols) or "0", 2
    )


def reference_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the smallest id in its component, linking fingerprints by Hamming distance."""
    roots: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [] if root in roots else [root]
        while stack:
            current = fingerprints[stack.pop()]
            for node, other in fingerprints.items():
                if (
                    node not in roots
                    and ((current ^ other) % 2**64).bit_count() <= max_distance
                ):
                    roots[node] = root
                    stack.append(node)
    return roots


def reference_top_k(
    queries: Mapping[int, Sequence[int]], vectors: Mapping[int, Sequence[int]], k: int
) -> list[tuple[int, int, int, int]]:
    """Return (query_id, rank, vec_id, score) for each query's top `k`, excluding self-matches."""
    matches = []
    for query_id, query in sorted(queries.items()):
        scores = {
            vec_id: sum(x * y for x, y in zip(query, vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top, 1)
        ]
    return matches
