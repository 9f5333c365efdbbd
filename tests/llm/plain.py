"""Brute-force reference implementations of the text operators."""

from __future__ import annotations

import re
import string
from collections import Counter

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = split_lowercase_words(text)
    shingles = [
        tokens[start : start + shingle_size]
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: set[int], max_distance: int
) -> set[frozenset[int]]:
    components = []
    for fingerprint in fingerprints:
        adjacent = [
            component
            for component in components
            if any(
                ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
                for other in component
            )
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset({fingerprint}).union(*adjacent)]
    return set(components)


def compute_line_stats(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens),
    }
