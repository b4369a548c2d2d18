"""Brute-force reference implementation of spelling groups that enumerates every single-character edit of each word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable


def tokenize_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def brute_force_spelling_groups(
    tokens: Iterable[str], min_length: int = 5, min_occurrences: int = 3
) -> Counter:
    counts = {
        word: n
        for word, n in Counter(tokens).items()
        if len(word) >= min_length and n >= min_occurrences
    }
    alphabet = {"", *"".join(counts)}
    neighbours, corrections = {}, {}
    for word, n in counts.items():
        splits = (
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        )
        edits = (
            prefix + letter + suffix for prefix, suffix in splits for letter in alphabet
        )
        neighbours[word] = {candidate for candidate in edits if candidate in counts} - {
            word
        }
        most_frequent = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        corrections[word] = most_frequent if counts[most_frequent] >= 2 * n else None

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return Counter(
        (
            w,
            corrections[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    )
