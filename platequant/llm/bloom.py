"""A size-limited Bloom filter over 64-bit hashes, built with Spark and probed in bulk by Python tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from platequant.functions.columns import alias_columns

# A key's low bits select a word of the filter. The six bits at each of these offsets select a bit in that word.
_HASH_BIT_SHIFTS = (40, 46, 52, 58)
_WORDS_PER_KEY = 2


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. It has no false negatives, and its false positive rate rises as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, max_bytes: int) -> BloomFilter:
        """Build a filter for about ``n_keys`` distinct values of the ``key`` column, collecting only its bit array."""
        n_words = (
            1 << max(1, min(_WORDS_PER_KEY * n_keys, max_bytes // 8)).bit_length() - 1
        )
        mask_expr = " | ".join(
            f"(1L << int(key >>> {shift} & 63))" for shift in _HASH_BIT_SHIFTS
        )
        word_masks = (
            keys.groupBy(*alias_columns(word=f"int(key & {n_words - 1})"))
            .agg(*alias_columns(bits=f"bit_or({mask_expr})"))
            .toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"]
        return cls(words.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be present. Each bit is tested only for the remaining candidates."""
        words = self.words.take((keys & len(self.words) - 1).view(np.int64))
        indices = np.arange(len(keys))
        for shift in _HASH_BIT_SHIFTS:
            is_set = (words >> (keys >> shift & 63) & 1).astype(bool)
            keys = keys[is_set]
            words = words[is_set]
            indices = indices[is_set]
        return indices
