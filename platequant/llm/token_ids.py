"""Encode documents with a byte-level BPE tokenizer and split the token ids into pieces that fit a training window."""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from platequant.llm.blocks import (
    Batches,
    RaggedArray,
    select_id_and_text,
    concat_ranges,
    split_text_batches,
)
from platequant.llm.broadcasts import broadcast

WINDOW = 2048
END_ID = 1
ID_TYPE = np.dtype("<u4")
CACHED_BYTES = 24 << 20

_BLOCK_BYTES = 4 << 20
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# Byte classes. The lead bytes C2 and E1 to E3 are ambiguous because they can start Unicode whitespace.
_DOUBTFUL, _SPACE, _BREAK, _LETTER, _SIGN, _WIDE = range(6)
_KINDS = {
    _SPACE: b" ",
    _BREAK: b"\t\n\r",
    _LETTER: string.ascii_letters.encode(),
    _SIGN: (string.digits + string.punctuation).encode(),
    _WIDE: bytes(byte for byte in range(0xC3, 0xF5) if byte not in b"\xe1\xe2\xe3"),
}

# The pre-tokenizer regex treats Latin letters with an optional leading space as a single word.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps bytes with no visible character to code points starting at 256.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_CHARACTERS = [
    256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory given by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass the path of a tokenizer, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the ids into full windows plus any remainder.

    Returns one row per piece: ``doc_id``, ``start`` (its token offset), ``length``, ``doc_tokens`` and ``ids`` as
    little-endian 32-bit integers. An empty text yields one piece with one id. Duplicate rows and rows with a null id
    are tokenized normally. Special token strings in the input are treated as plain text. ``tokenizer_path`` is a
    ``tokenizers`` file, which only needs to exist on the driver.
    """
    tokenizer_json = Path(
        tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    ).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = broadcast(docs.sparkSession, CachingEncoder(tokenizer_json))
    return select_id_and_text(docs).mapInArrow(
        partial(_pieces, encoder, window, end_id), _PIECES_SCHEMA
    )


class WordCache:
    """LRU cache from words to packed token ids, limited to roughly ``max_bytes``.

    Stored as two Arrow columns, which use a quarter of the memory of a dict and allow vectorized lookups.
    """

    def __init__(self, max_bytes: int = CACHED_BYTES) -> None:
        self._max_bytes = max_bytes
        self._known = pa.record_batch(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[bytes]], Iterator[bytes]]
    ) -> pa.Array:
        """Return the token ids of ``words``, which must be distinct. Only cache misses are passed to ``encode``."""
        word_indices = pc.index_in(self._known["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = pa.array(encode(words.take(misses).to_pylist()), pa.binary())
        ids = pa.concat_arrays(
            [self._known["ids"].filter(word_indices.is_valid()), new_ids]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))

        self._known = self._known.filter(word_indices.is_null())
        entries = pa.concat_batches(
            [pa.record_batch({"word": words, "ids": ids}), self._known]
        )
        self._known = entries[
            : len(entries) * self._max_bytes // max(entries.nbytes, self._max_bytes)
        ]
        return ids


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches them to avoid re-encoding repeated words.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, so texts are split wherever the
    surrounding bytes guarantee a boundary. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._may_cut = (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("add_prefix_space"),
                pre_tokenizer.get("use_regex", True),
            )
            == ("ByteLevel", False, True)
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", ()))
        )
        self._tokenizer: Tokenizer | None = None
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        data = RaggedArray.of_bytes(texts)
        is_boundary = np.zeros(len(data.values) + 1, bool)
        if self._may_cut:
            is_boundary[:-1] = _safe_split_boundaries(data)
        is_boundary[data.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        words = RaggedArray(data.values, offsets).to_binary().dictionary_encode()
        ids = RaggedArray.of_bytes(
            self._cache.ids_of(words.dictionary, self._encode_words).take(
                words.indices
            ),
            ID_TYPE,
        )
        return RaggedArray(
            ids.values, ids.bounds[np.searchsorted(offsets, data.bounds)]
        )

    def _load_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield each word's packed ids. Plain words skip pre-tokenization, which costs more than the BPE merges."""
        if self._tokenizer is None:
            self._tokenizer = self._load_tokenizer()
        model = self._tokenizer.model
        for word in words:
            text = word.decode(errors="replace")
            if self._may_cut and _PLAIN_WORD.fullmatch(text):
                ids = [
                    token.id
                    for token in model.tokenize(
                        word.decode("latin-1").translate(_BYTE_CHARACTERS)
                    )
                ]
            else:
                ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            yield struct.pack(f"<{len(ids)}I", *ids)


def _safe_split_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return a mask of the bytes before which a text can be split without changing its pre-tokenization."""
    class_table = np.full(256, _DOUBTFUL, np.uint8)
    for byte_class, byte_values in _KINDS.items():
        class_table[list(byte_values)] = byte_class
    byte_classes = np.pad(
        np.frombuffer(
            texts.values.tobytes().translate(class_table.tobytes()), np.uint8
        ),
        1,
    )
    previous = byte_classes[:-2]
    current = byte_classes[1:-1]
    following = byte_classes[2:]
    # The last whitespace before a visible character is split from its run. Only a space attaches to the next word.
    is_last_whitespace = ((current == _SPACE) | (current == _BREAK)) & (
        following >= _LETTER
    )
    is_last_whitespace[texts.bounds[1:][texts.lengths > 0] - 1] = False
    return (
        is_last_whitespace
        | ((previous == _BREAK) & (current >= _LETTER))
        | ((previous == _LETTER) & (current == _SIGN))
    )


def _pieces(encoder: Broadcast, window: int, end_id: int, batches: Batches) -> Batches:
    for block in split_text_batches(batches, _BLOCK_BYTES):
        encoded = encoder.value.encode(block["text"])
        ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
        doc_tokens = encoded.lengths + 1
        n_pieces = -(-doc_tokens // window)
        rows = np.repeat(np.arange(len(block)), n_pieces)
        starts = window * concat_ranges(0, n_pieces)
        lengths = np.minimum(doc_tokens[rows] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
                "ids": RaggedArray.of_lengths(ids, lengths).to_binary(),
            }
        )
