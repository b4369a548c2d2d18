"""Group rare spellings under a frequent word at edit distance 1, using an index of trie node pairs.

Splitting a word gives a prefix node in the forward trie and a suffix node in the reverse trie (Brodal and
Gasieniec, CPM 1996). Each word is indexed by the node pair of every split and of every single-character deletion.
Words with a deletion at the same pair differ by a substitution, and the one word split there lacks that character.
Node ids are exact, so matches need no verification. Each pair has at most one word per letter of the alphabet,
plus one, and is aggregated without enumerating word pairs.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platequant.functions.columns import alias_columns
from platequant.llm.word_tries import trie_paths
from platequant.plans.keys import salted_lookup
from platequant.plans.workspace import scratch_table, shuffles_released

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_OCCURRENCES = 3
DOMINANCE = 2


def word_occurrences(docs: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for every match of ``pattern``, after lowercasing ASCII letters."""
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_occurrences: int = MIN_OCCURRENCES,
    dominance: float = DOMINANCE,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each ``word`` that meets both minimums.

    ``n`` is the word's row count, including duplicates; null words are dropped. ``n_near`` counts its neighbours:
    words that differ by one inserted, deleted or substituted code point. ``form`` is the most frequent neighbour
    (the first in code point order on a tie), provided it is at least ``dominance`` times as frequent as the word;
    otherwise it and its count ``form_n`` are null. ``root`` is the end of the chain of ``form`` links, or the word
    itself if it has no form. There is no maximum word length.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    counts = (
        occurrences.where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(*alias_columns(n="count(*)"))
    )
    frequent_words = counts.where(F.col("n") >= min_occurrences)
    with shuffles_released(occurrences.sparkSession):
        # Materialize so that the generated word ids are stable.
        words = scratch_table(
            frequent_words.withColumn("word_id", F.monotonically_increasing_id())
        )
        neighbour_stats = _summarise_neighbours(
            _node_pairs(words.join(trie_paths(words), "word_id"))
        )
        form = F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best"))
        form_columns = alias_columns(
            n_near="coalesce(n_near, 0)", form_id=form["word_id"], form_n=form["n"]
        )
        with_forms = scratch_table(
            words.join(neighbour_stats, "word_id", "left").select(
                "word", "n", *form_columns
            )
        )

    form_lookup = words.selectExpr("word_id AS form_id", "word AS form")
    variants = _resolve_roots(
        with_forms.join(form_lookup, "form_id").select("word", "form")
    )
    return with_forms.join(variants, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _node_pairs(words: DataFrame) -> DataFrame:
    """Return each word's index entries whose prefix and suffix nodes are both shared with other words.

    Deleting any letter in a run of equal letters gives the same word, so ``starts_run`` is true only for the first.
    """
    repeats_expr = "zip_with(split(word, ''), array_prepend(split(word, ''), ''), (own, before) -> own <=> before)"
    return (
        words.selectExpr("*", "length(word) AS n_letters", f"{repeats_expr} AS repeats")
        .selectExpr("*", "posexplode(prefixes) AS (n_before, prefix_node)")
        .selectExpr("*", "explode(array(false, true)) AS skips")
        .withColumn("n_after", F.expr("n_letters - n_before - int(skips)"))
        .selectExpr(
            "prefix_node",
            "get(suffixes, n_after) AS suffix_node",
            "skips",
            "skips AND NOT repeats[n_before] AS starts_run",
            "word_id",
            "place",
            "n",
        )
        .where("suffix_node IS NOT NULL")
    )


def _summarise_neighbours(pairs: DataFrame) -> DataFrame:
    """Return each word's neighbour count ``n_near`` and ``best``, the most frequent of the word and its neighbours."""
    pair_window = Window.partitionBy("prefix_node", "suffix_node")
    is_deletion = F.col("skips")
    is_run_start = F.col("starts_run")
    n_same_length, n_shorter, n_longer = (
        F.count_if(cond).over(pair_window)
        for cond in (is_deletion, ~is_deletion, is_run_start)
    )
    n_neighbours = F.when(
        is_deletion, n_same_length - 1 + is_run_start.cast("int") * n_shorter
    ).otherwise(n_longer)
    best = F.max(F.struct("n", -F.col("place"), "word_id")).over(pair_window)
    matches = pairs.select(
        "word_id", *alias_columns(n_near=n_neighbours, best=best)
    ).where("n_near > 0")
    return matches.groupBy("word_id").agg(
        *alias_columns(n_near="sum(n_near)", best="max(best)")
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, doubling the hops on every iteration."""
    current = scratch_table(
        variants.selectExpr("word", "form", "form AS root", "true AS moved")
    )
    resolved = current.limit(0)
    while not (pending := current.where("moved")).isEmpty():
        root_lookup = pending.unionByName(resolved).selectExpr(
            "word AS root", "root AS further"
        )
        joined = salted_lookup(pending, root_lookup, "root", "word", "left")
        updated_columns = alias_columns(
            root="coalesce(further, root)", moved="further IS NOT NULL"
        )
        current = scratch_table(joined.select("word", "form", *updated_columns))
        resolved = resolved.unionByName(current.where("NOT moved"))
    return resolved.drop("moved")
