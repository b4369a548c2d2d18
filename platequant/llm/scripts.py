"""Tokenize text into words, where a word is a run of letters in a single Unicode script."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from platequant.llm.blocks import RaggedArray, lengths_to_offsets

# Unicode blocks of each script, as inclusive code point ranges. Only letters and marks are assigned to the script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
NO_SCRIPT, OTHER_SCRIPT = 0, 1
N_SCRIPTS = len(SCRIPT_RANGES) + 2
_CODE_POINTS_WITH_LETTERS = 0x40000


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        used: For each text, the indices of its words in ``distinct``.
        starts: The code point offset of each word within its text.
        distinct: The lowercase code points of each distinct word.
        scripts: The script of each distinct word.
    """

    used: RaggedArray
    starts: np.ndarray
    distinct: RaggedArray
    scripts: np.ndarray


class Alphabet:
    """Lookup tables for each code point's script, its lowercase form and whether it is a letter rather than a mark."""

    def __init__(self) -> None:
        characters = list(map(chr, range(_CODE_POINTS_WITH_LETTERS + 1)))
        categories = np.array(
            [unicodedata.category(character)[0] for character in characters]
        )
        self._is_letter = categories == "L"
        self._lower = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint32
        )
        self._scripts = np.where(self._is_letter, OTHER_SCRIPT, NO_SCRIPT).astype(
            np.uint8
        )
        for script, blocks in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
            for first, last in blocks:
                self._scripts[first : last + 1][
                    np.isin(categories[first : last + 1], ["L", "M"])
                ] = script

    def words(self, texts: pa.Array) -> Words:
        """Split texts into single-script runs that contain at least one letter."""
        decoded = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        text_offsets = lengths_to_offsets([len(text) for text in decoded])
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        scripts = np.pad(self._scripts.take(code_points, mode="clip"), 1)
        is_boundary = scripts[1:] != scripts[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        has_script = scripts[boundaries[:-1] + 1] != NO_SCRIPT

        runs = RaggedArray.of_lengths(
            code_points[scripts[1:-1] != NO_SCRIPT], np.diff(boundaries)[has_script]
        )
        encoded = runs.to_binary().dictionary_encode()
        distinct = RaggedArray.of_bytes(encoded.dictionary, "<u4")
        is_word = (distinct.sums(self._is_letter[distinct.values]) > 0)[encoded.indices]
        starts = boundaries[:-1][has_script][is_word]
        word_ids = RaggedArray(
            encoded.indices.to_numpy()[is_word], np.searchsorted(starts, text_offsets)
        )
        return Words(
            word_ids,
            starts - np.repeat(text_offsets[:-1], word_ids.lengths),
            RaggedArray(self._lower[distinct.values], distinct.bounds),
            self._scripts[distinct.values[distinct.bounds[:-1]]],
        )
