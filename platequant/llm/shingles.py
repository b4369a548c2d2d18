"""Compute 64-bit word shingle hashes for batches of texts."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platequant.llm.blocks import RaggedArray, read_uint64_windows, concat_ranges, mix64

SHINGLE_WORDS = 5
WHITESPACE = b" \t\n\v\f\r"

_ASCII_BETWEEN_WORDS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Soft hyphens, joiners, direction marks and variation selectors are invisible and are not word boundaries.
_INVISIBLE = r"[\x{AD}\x{200C}-\x{200F}\x{2060}\x{FE00}-\x{FE0F}\x{FEFF}]"
_BETWEEN_WORDS = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
_HASH_STEP = 0x9E3779B97F4A7C15
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def word_hashes(texts: pa.Array, separators: bytes = WHITESPACE) -> RaggedArray:
    """Split each text on ``separators`` and hash its words in order, lowercasing ASCII letters only."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    padded = RaggedArray.of_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    data = np.frombuffer(padded.values.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    chunks = read_uint64_windows(data)
    hashes = (chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    ) * _HASH_STEP
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    extra_chunks = (
        chunks[starts[word_indices] + offsets]
        & _PREFIX_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
    )
    np.add.at(
        hashes, word_indices, mix64(extra_chunks + offsets.view(np.uint64) * _HASH_STEP)
    )
    return RaggedArray(mix64(hashes), np.searchsorted(starts, padded.bounds))


def unicode_word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash each run of Unicode letters, marks and digits after NFKC normalization and case folding.

    In scripts written without spaces between words, each character is treated as a word.
    """
    decoded = (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    normalized = pa.array(
        [unicodedata.normalize("NFKC", text).casefold() for text in decoded],
        pa.string(),
    )
    for pattern, replacement in (
        (_INVISIBLE, ""),
        (_BETWEEN_WORDS, " "),
        (_UNSPACED, r" \0 "),
    ):
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return word_hashes(normalized, _ASCII_BETWEEN_WORDS)


def shingle_hashes(texts: pa.Array, n_words: int = SHINGLE_WORDS) -> RaggedArray:
    """Tokenize each text on ASCII whitespace and return its shingle hashes."""
    return shingles_from_words(word_hashes(texts), n_words)


def shingles_from_words(words: RaggedArray, n_words: int) -> RaggedArray:
    """Hash every window of ``n_words`` consecutive words in each text, preserving order and duplicates.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """
    padding = np.where(words.lengths > 0, np.maximum(n_words - words.lengths, 0), 0)
    words = RaggedArray.of_lengths(
        np.insert(words.values, np.repeat(words.bounds[1:], padding), 0),
        words.lengths + padding,
    )
    hashes = np.zeros(max(0, len(words.values) - n_words + 1), np.uint64)
    for offset in range(n_words):
        hashes *= _HASH_STEP
        hashes += words.values[offset : offset + len(hashes)]
    n_shingles = np.maximum(words.lengths - n_words + 1, 0)
    return RaggedArray.of_lengths(
        mix64(hashes[concat_ranges(words.bounds[:-1], n_shingles)]), n_shingles
    )
