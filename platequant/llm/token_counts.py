"""Count document tokens with a unigram model.

Each block of texts is split into pre-tokens, which are deduplicated and scored in a shared trie. Each text is
prefixed with one space. A pre-token starts at each run of spaces, and each line feed is a separate
pre-token.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from platequant.llm.blocks import (
    Batches,
    RaggedArray,
    select_id_and_text,
    split_text_batches,
)
from platequant.llm.broadcasts import broadcast
from platequant.llm.token_ids import tokenizer_file
from platequant.llm.unigram_trie import UnigramModel

BLOCK_BYTES = 8 << 20


def read_unigram_scores(model_path: str | None = None) -> dict[str, float]:
    """Read each piece's log probability from a SentencePiece model, replacing the word boundary marker with a space.

    Unigram models store log probabilities. BPE models store only ranks, which are converted using Zipf's law.
    """
    model = SentencePieceProcessor(
        model_file=model_path or tokenizer_file("piece_bpe_32k.model")
    )
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum()).tolist()
    return {
        model.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in zip(ids, scores, strict=True)
    }


def count_tokens(
    docs: DataFrame, scores: Mapping[str, float], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_pretokens``, ``n_tokens`` and the total ``log_probability`` of its tokens.

    Null or empty texts have no tokens, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows with a
    null id are processed normally. Ties between segmentations go to the one with the longest final piece.
    ``block_bytes`` limits how much text shares one trie and does not affect the result.
    """
    model = broadcast(docs.sparkSession, UnigramModel(scores))
    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    schema = (
        "doc_id bigint, n_pretokens bigint, n_tokens bigint, log_probability double"
    )
    return texts.mapInArrow(partial(_count_batch_tokens, model, block_bytes), schema)


def _count_batch_tokens(
    model: Broadcast, block_bytes: int, batches: Batches
) -> Batches:
    for block in split_text_batches(batches, block_bytes):
        unique_pretokens, pretoken_indices = _pretokenize(block["text"])
        segmentations = model.value.best_cuts(unique_pretokens)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_pretokens": pretoken_indices.lengths,
                "n_tokens": pretoken_indices.sums(
                    segmentations.counts[pretoken_indices.values]
                ),
                "log_probability": pretoken_indices.sums(
                    segmentations.scores[pretoken_indices.values]
                ),
            }
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts into pre-tokens and return the distinct pre-tokens and each text's indices into them."""
    data = RaggedArray.of_bytes(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )
    is_space, is_line_feed = (
        np.pad(data.values == ord(character), 1) for character in " \n"
    )
    is_boundary = (is_space[1:] & ~is_space[:-1]) | is_line_feed[1:] | is_line_feed[:-1]
    is_boundary[data.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    pretokens = RaggedArray(data.values, offsets).to_binary().dictionary_encode()
    return pretokens.dictionary, RaggedArray(
        pretokens.indices.to_numpy(), np.searchsorted(offsets, data.bounds)
    )
