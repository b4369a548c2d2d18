"""Count and locate code points, words or lines in UTF-8 text, eight bytes at a time and without decoding.

The bytes are viewed as 64-bit words, and SWAR (SIMD within a register) arithmetic sets the high bit of each byte
that ends a unit. A prefix sum of the popcounts locates the word in which a given unit ends, and a single
multiplication finds the byte within it (Vigna, "Broadword Implementation of Rank/Select Queries", 2008).
"""

from __future__ import annotations

import numpy as np

from platequant.llm.blocks import RaggedArray, lengths_to_offsets

_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = np.uint64(0x8080808080808080)


def _at_most(words: np.ndarray, limit: int) -> np.ndarray:
    """Return a high-bit mask of the bytes that are at most the ASCII ``limit``. Carries never cross bytes."""
    return ~((words & ~_TOP_BITS) + _EACH_BYTE * (0x7F - limit) | words) & _TOP_BITS


def _code_point_ends(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mark code point ends: bytes that are not followed by a continuation byte (``10xxxxxx``)."""
    return (~following | following << 1) & _TOP_BITS


def _word_ends(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mark word ends: the last byte of each run of spaces and control characters."""
    return _at_most(words, ord(" ")) & ~_at_most(following, ord(" "))


def _line_ends(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Mark line ends: each line feed."""
    return _at_most(words ^ _EACH_BYTE * ord("\n"), 0)


UNITS = {"code_point": _code_point_ends, "word": _word_ends, "line": _line_ends}


class UnitIndex:
    """Rank/select index over the unit boundaries in a batch of texts. A text's last byte always ends a unit.

    Attributes:
        counts: The number of units in each text.
    """

    def __init__(self, texts: RaggedArray, unit: str) -> None:
        n_words = len(texts.values) // 8 + 1
        padded = np.pad(texts.values, (0, 8 * n_words + 1 - len(texts.values)))
        self._marks = UNITS[unit](
            padded[:-1].view("<u8"), padded[1:].view("<u8")
        ).astype("<u8", copy=False)
        self._marks.view(np.uint8)[texts.bounds[1:][texts.lengths > 0] - 1] = 0x80
        self._before_word = lengths_to_offsets(np.bitwise_count(self._marks))
        self._starts, self._before_text = texts.bounds[:-1], self._rank(texts.bounds)
        self.counts = np.diff(self._before_text)

    def position_after(self, n_units: np.ndarray) -> np.ndarray:
        """Return the offset in the shared byte buffer just past the first ``n_units`` of each text."""
        positions = self._starts.copy()
        rows = np.flatnonzero(n_units)
        positions[rows] = self._select(self._before_text[rows] + n_units[rows] - 1) + 1
        return positions

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the marked bytes before each byte position."""
        word_indices, byte_offsets = np.divmod(positions, 8)
        low_bytes_mask = (np.uint64(1) << 8 * byte_offsets.astype(np.uint64)) - 1
        return self._before_word[word_indices] + np.bitwise_count(
            self._marks[word_indices] & low_bytes_mask
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the marked byte with each zero-based rank."""
        word_indices = np.searchsorted(self._before_word, ranks, "right") - 1
        rank_in_word = (ranks - self._before_word[word_indices]).astype(np.uint64)
        prefix_counts = (self._marks[word_indices] >> 7) * _EACH_BYTE
        before_target_mask = (
            (rank_in_word * _EACH_BYTE | _TOP_BITS) - prefix_counts
        ) & _TOP_BITS
        return 8 * word_indices + np.bitwise_count(before_target_mask)
