"""Fill-in-the-middle (FIM) transformation for training autoregressive models to infill (Bavarian et al., 2022).

Each text is split at two points and its middle is moved to the end. All random choices derive from a hash of the
seed and the document id, so the output is deterministic across task retries and clusters. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platequant.functions.columns import Expression, as_column, alias_columns
from platequant.llm.blocks import (
    Batches,
    RaggedArray,
    select_id_and_text,
    split_text_batches,
)
from platequant.llm.swar import UNITS, UnitIndex
from platequant.sources.files import to_spark_schema

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("form", pa.string()),
        ("n_units", pa.int64()),
        ("prefix_units", pa.int64()),
        ("middle_units", pa.int64()),
        ("text", pa.binary()),
    ]
)


@dataclass(frozen=True)
class FimConfig:
    """Configuration for splitting and formatting FIM documents.

    Attributes:
        unit: Split granularity: ``code_point``, ``word`` or ``line``.
        seed: Hash seed. Vary it, for example by epoch, to get different split points.
        percent: Percentage of documents to transform.
        suffix_first_percent: Percentage of transformed documents whose suffix precedes the prefix.
        sentinels: Tokens that mark the start of the prefix, suffix and middle.
    """

    unit: str = "code_point"
    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"the unit must be one of {', '.join(UNITS)}")
        has_nested_sentinel = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if has_nested_sentinel or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                "sentinels must not be able to overlap, or the parts could not be told apart again"
            )


def fill_in_middle(docs: DataFrame, infilling: FimConfig = FimConfig()) -> DataFrame:
    """Apply FIM, returning ``doc_id``, ``form``, ``n_units``, ``prefix_units``, ``middle_units`` and ``text`` per row.

    The form is ``psm`` or ``spm``, giving the order of prefix, suffix and middle, any of which may be empty. A
    ``plain`` text is unchanged and has null prefix and middle lengths. Null or empty texts, texts containing a
    sentinel and rows with a null id are always plain. Duplicate rows are transformed identically.
    """
    digest = F.sha2(
        F.concat(F.lit(f"{infilling.seed}:"), F.col("doc_id").cast("string")), 256
    )
    draws = [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]
    has_sentinel = F.greatest(
        *(F.col("text").contains(sentinel) for sentinel in infilling.sentinels)
    )
    use_fim = (
        (F.col("text") != "") & ~has_sentinel & (draws[2] % 100 < infilling.percent)
    )
    fim_form = F.when(
        draws[3] % 100 < infilling.suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    fim_cols = alias_columns(
        form=F.when(use_fim, fim_form).otherwise(PLAIN),
        one_cut=draws[0],
        other_cut=draws[1],
    )
    input_df = select_id_and_text(docs).select("doc_id", "text", *fim_cols)
    transformed_df = input_df.mapInArrow(
        partial(_apply_fim_to_batches, infilling), to_spark_schema(_RESULT_SCHEMA)
    )
    return transformed_df.withColumn("text", F.col("text").cast("string"))


def restore_original_text(
    text: Expression = "text",
    form: Expression = "form",
    infilling: FimConfig = FimConfig(),
) -> Column:
    """Reconstruct the original text using only the ``text`` and ``form`` returned by ``fill_in_middle``."""
    text, form = as_column(text), as_column(form)
    prefix_token, suffix_token, middle_token = infilling.sentinels

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        prefix = F.substring_index(
            F.substring_index(text, prefix_token, -1), prefix_end, 1
        )
        suffix = F.substring_index(
            F.substring_index(text, suffix_token, -1), suffix_end, 1
        )
        return F.concat(prefix, F.substring_index(text, middle_token, -1), suffix)

    return (
        F.when(
            form == PREFIX_FIRST,
            reassemble(prefix_end=suffix_token, suffix_end=middle_token),
        )
        .when(
            form == SUFFIX_FIRST,
            reassemble(prefix_end=middle_token, suffix_end=prefix_token),
        )
        .otherwise(text)
    )


def _apply_fim_to_batches(infilling: FimConfig, batches: Batches) -> Batches:
    prefix_token, suffix_token, middle_token = (
        sentinel.encode() for sentinel in infilling.sentinels
    )
    for batch in split_text_batches(batches):
        texts = RaggedArray.of_bytes(batch["text"])
        units = UnitIndex(texts, infilling.unit)
        draws = np.array(
            [batch[name].fill_null(0) for name in ("one_cut", "other_cut")]
        )
        middle_start, middle_end = np.sort(draws % (units.counts + 1), axis=0)

        starts = np.column_stack(
            [
                texts.bounds[:-1],
                units.position_after(middle_start),
                units.position_after(middle_end),
            ]
        )
        parts = RaggedArray(
            texts.values, np.append(starts, texts.bounds[-1])
        ).to_binary()
        prefix = parts[0::3]
        middle = parts[1::3]
        suffix = parts[2::3]
        prefix = _concat(prefix_token, prefix)
        suffix = _concat(suffix_token, suffix)
        context = pc.if_else(
            pc.equal(batch["form"], SUFFIX_FIRST),
            _concat(suffix, prefix),
            _concat(prefix, suffix),
        )

        is_plain = pc.equal(batch["form"], PLAIN)
        output = pc.if_else(
            is_plain, texts.to_binary(), _concat(context, middle_token, middle)
        )
        lengths = [
            pc.if_else(is_plain, None, n_units)
            for n_units in (middle_start, middle_end - middle_start)
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["form"], units.counts, *lengths, output],
            _RESULT_SCHEMA,
        )


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")
