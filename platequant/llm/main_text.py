"""Main text extraction from web pages using two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block independently. Prose is long, with high stop word density and low link density,
and boilerplate is the opposite. Short blocks are ambiguous, so in the second pass they inherit the label of the
nearest classified block on either side. If the two disagree, the one closer in the DOM tree takes precedence.

Semantic markup is used when available. Blocks marked as menus, adverts or similar, and blocks outside a marked
article, are boilerplate regardless of their text. Within an article, low stop word density does not indicate
boilerplate, since tables and formulas are content too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum
from itertools import accumulate, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from platequant.llm.blocks import limit_arrow_batch_size
from platequant.llm.comment_threads import find_unmarked_comments
from platequant.llm.html_blocks import (
    HEADING_TAGS,
    SENTENCE_TERMINATORS,
    Block,
    split_blocks,
)
from platequant.llm.html_marks import ContentSignal

# The most common function words in each language.
STOP_WORDS = {
    "en": """a an and are as at be been but by can for from had has have he her his i if in is it its not of on or
        she so that the their there they this to was we were which will with would you""",
    "de": """aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in ist mit
        nach nicht oder sich sie sind und von war wie wir wird zu""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous on ou par pas plus pour
        que qui sa se son sont sur un une vous""",
    "es": "a al como con de del el en es esta este ha la las le lo los más no o para pero por que se su sus un una y",
}

_PROSE_TAGS = HEADING_TAGS | {"blockquote", "p", "pre"}
_INDENTED_TAGS = {"blockquote", "dd", "dt", "li", "pre"}
_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_BLOCKS_BELOW_HEADLINE = 2
_WORD_RE = re.compile(r"[^\W\d_]+")
_NOTICE_RE = re.compile(r"©|\buses? cookies\b", re.IGNORECASE)
_COOKIE_NOTICE_RE = re.compile(
    r"(we|(this|our) (web)?site) uses? cookies\b", re.IGNORECASE
)
_ADVERT_LABEL_RE = re.compile(
    r"\W*(advertisement|sponsored( content| links)?)\s*(:|$)", re.IGNORECASE
)
_COMMENTS_TITLE_RE = re.compile(
    r"[\W\d]*(reader )?(comments?|replies|leave a (comment|reply)|kommentare|commentaires|comentarios)[\W\d]*"
    r"|(\d+|one) (comments?|repl(y|ies)|responses?|thoughts?)( (on|to) [\"“].*)?",
    re.IGNORECASE,
)
_BOX_TITLE = re.compile(
    r"(about the authors?|(related|recent|popular) (articles|posts|stories)|most (read|popular)"
    r"|you (may|might) also like|share this( article| post| story)?)\W*",
    re.IGNORECASE,
)
_BLOCKS = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "tag": pa.string(),
            "link_density": pa.float64(),
            "stop_word_density": pa.float64(),
            "first_label": pa.string(),
            "is_main": pa.bool_(),
        }
    )
)


class Label(Enum):
    """First-pass classification of a block. ``LIKELY`` and ``UNCLEAR`` are resolved in the second pass."""

    MAIN = "main"
    LIKELY = "likely"
    UNCLEAR = "unclear"
    BOILERPLATE = "boilerplate"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification.

    Attributes:
        stop_words: Lowercase stop words. Defaults to English, German, French and Spanish.
        short_chars: Blocks with fewer code points are ``UNCLEAR``.
        long_chars: Blocks with fewer code points are at most ``LIKELY``.
        few_stop_words: Minimum stop word density for a block to count as prose.
        many_stop_words: Blocks with a lower stop word density are at most ``LIKELY``.
        max_link_density: Blocks with a higher fraction of code points inside links are boilerplate.
        max_paragraph_link_density: Separate limit for paragraphs, since a sentence may also be mostly links.
        min_article_share: Fraction of the prose at which a marked article without a headline is accepted.
    """

    stop_words: frozenset[str] = frozenset(" ".join(STOP_WORDS.values()).split())
    short_chars: int = 70
    long_chars: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.5
    max_paragraph_link_density: float = 0.75
    min_article_share: float = 0.25

    def is_mostly_links(self, block: Block) -> bool:
        """Check if a block exceeds the link density limit. Headlines are exempt, as they may link to their own page."""
        limit = (
            self.max_paragraph_link_density
            if block.element.block == "p"
            else self.max_link_density
        )
        return block.link_density > limit and block.element.block != "h1"

    def stop_word_density(self, text: str) -> float:
        """Return the fraction of words in the text that are stop words."""
        words = _WORD_RE.findall(text.lower())
        return sum(map(self.stop_words.__contains__, words)) / max(1, len(words))


def label_blocks(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url``, and all ``blocks`` of the ``html`` in document order for each row of ``pages``.

    Each block has its ``text``, ``tag``, ``link_density``, ``stop_word_density``, the first-pass ``first_label``,
    and the final ``is_main`` flag.
    """

    @F.arrow_udf(from_arrow_type(_BLOCKS))
    def classify_pages(html: pa.Array) -> pa.Array:
        sources = (
            (page.as_py() or b"").decode("utf-8-sig", "replace")
            for page in html.cast(pa.large_binary())
        )
        return pa.array(
            [_classify_page_blocks(source, rules) for source in sources], _BLOCKS
        )

    return limit_arrow_batch_size(pages).select(
        "page_id", "url", classify_pages("html").alias("blocks")
    )


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), separator: str = " "
) -> DataFrame:
    """Return ``page_id``, ``url``, the main blocks joined as ``text``, and ``n_chars`` for each row of ``pages``.

    The text is empty if ``html`` is null, empty or all boilerplate. Malformed and truncated pages are parsed
    best-effort in linear time. Duplicate rows and null ids or URLs pass through. No shuffle is required.
    """
    text = F.array_join(
        F.filter("blocks", lambda block: block["is_main"])["text"], separator
    )
    extracted = label_blocks(pages, rules).select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _classify_page_blocks(html: str, rules: BlockRules) -> list[tuple]:
    blocks = split_blocks(html)
    eligible = _exclude_secondary_articles(
        blocks, list(_non_boilerplate_indices(blocks, rules))
    )
    region = _find_article_region([blocks[i] for i in eligible], rules)
    eligible = [i for i in eligible if blocks[i].element.region >= region]
    in_article = region > ContentSignal.UNMARKED

    densities = [rules.stop_word_density(block.text) for block in blocks]
    labels = [Label.BOILERPLATE] * len(blocks)
    for i in eligible:
        labels[i] = _classify_block(blocks[i], densities[i], rules, in_article)
    # An advert in the middle of the article must not affect the labels of adjacent blocks.
    body = range(len(blocks)) if in_article else _promote_longest_text(blocks, labels)
    context_indices = {*eligible, *range(body.start), *range(body.stop, len(blocks))}
    main_indices = _include_headline(
        blocks,
        set(
            _select_main_by_context(
                blocks, {i: labels[i] for i in context_indices}, in_article
            )
        ),
    )
    return [
        (
            block.text,
            block.element.block,
            block.link_density,
            densities[i],
            labels[i].value,
            i in main_indices,
        )
        for i, block in enumerate(blocks)
    ]


def _non_boilerplate_indices(blocks: list[Block], rules: BlockRules) -> Iterator[int]:
    """Yield block indices, skipping marked boilerplate, comment threads and sections under a boilerplate heading."""
    comment_indices = find_unmarked_comments(blocks, rules.short_chars)
    skip_depth = None
    follows_prose = False
    for i, block in enumerate(blocks):
        if skip_depth is not None and block.shared_depth < skip_depth:
            skip_depth = None
        if skip_depth is None and not block.is_furniture and i not in comment_indices:
            is_short = len(block.text) < rules.short_chars
            if is_short and _is_boilerplate_title(block, follows_prose):
                skip_depth = block.element.block_depth - 1
            else:
                follows_prose |= not is_short and not rules.is_mostly_links(block)
                yield i


def _is_boilerplate_title(block: Block, follows_prose: bool) -> bool:
    """Check if a block is the heading of a boilerplate section.

    A heading like "3 comments" ends an article. One like "Related posts" counts only if it starts its own container.
    """
    if block.element.block not in _SUBHEADING_TAGS or block.link_density:
        return False
    starts_container = (
        follows_prose and block.shared_depth < block.element.block_depth - 1
    )
    return bool(
        _COMMENTS_TITLE_RE.fullmatch(block.text)
        or (starts_container and _BOX_TITLE.fullmatch(block.text))
    )


def _exclude_secondary_articles(blocks: list[Block], eligible: list[int]) -> list[int]:
    """If any article has both a headline and a paragraph, drop the articles missing either as teasers or comments."""
    article_tags = {
        (blocks[i].element.article, blocks[i].element.block) for i in eligible
    }
    primary = {
        article
        for article, tag in article_tags
        if article and tag == "h1" and (article, "p") in article_tags
    }
    secondary = (
        {article for article, _ in article_tags if article} - primary
        if primary
        else set()
    )
    return [i for i in eligible if blocks[i].element.article not in secondary]


def _find_article_region(blocks: list[Block], rules: BlockRules) -> ContentSignal:
    """Return the strongest reliable content signal. Teasers for other pages are often marked as articles too.

    A region is reliable if it is an article with the headline, holds enough of the prose, or has paragraphs and
    there is no long block or headline outside it.
    """
    prose = [block for block in blocks if not rules.is_mostly_links(block)]
    min_chars = rules.min_article_share * sum(len(block.text) for block in prose)
    for region in (ContentSignal.ARTICLE, ContentSignal.POST, ContentSignal.CONTENT):
        chars_by_tag = Counter()
        has_outside_content = False
        for block in prose:
            if block.element.region >= region:
                chars_by_tag[block.element.block] += len(block.text)
            else:
                has_outside_content |= (
                    len(block.text) >= rules.long_chars or block.element.block == "h1"
                )
        has_headline = chars_by_tag.pop("h1", 0) and region == ContentSignal.ARTICLE
        if (
            has_headline
            or chars_by_tag.total() > min_chars
            or (chars_by_tag["p"] and not has_outside_content)
        ):
            return region
    return ContentSignal.UNMARKED


def _classify_block(
    block: Block, stop_word_density: float, rules: BlockRules, in_article: bool
) -> Label:
    is_long = len(block.text) >= rules.long_chars
    is_notice = block.element.region < ContentSignal.POST and (
        _COOKIE_NOTICE_RE.match if is_long else _NOTICE_RE.search
    )(block.text)
    if is_notice or _ADVERT_LABEL_RE.match(block.text) or rules.is_mostly_links(block):
        return Label.BOILERPLATE
    if len(block.text) < rules.short_chars:
        return Label.UNCLEAR
    if stop_word_density < rules.few_stop_words:
        is_formatted_as_prose = (
            in_article
            or block.element.block in _PROSE_TAGS
            or block.text.endswith(SENTENCE_TERMINATORS)
        )
        return Label.UNCLEAR if is_formatted_as_prose else Label.BOILERPLATE
    return (
        Label.MAIN
        if in_article or (is_long and stop_word_density >= rules.many_stop_words)
        else Label.LIKELY
    )


def _is_prose(block: Block, label: Label) -> bool:
    return label in (Label.MAIN, Label.LIKELY) or (
        label == Label.UNCLEAR and block.element.block == "p"
    )


def _promote_longest_text(blocks: list[Block], labels: list[Label]) -> range:
    """On a page without a marked article, promote the longest prose block of the parent with the most prose to ``MAIN``.

    Updates ``labels`` in place and returns that parent's block range, or an empty range if it spans the whole page.
    If a headline precedes it, prose outside their common ancestor, such as a long comment, is demoted to ``LIKELY``.
    """
    prose_indices = [i for i, label in enumerate(labels) if _is_prose(blocks[i], label)]
    prose_indices = prose_indices or [
        i for i, label in enumerate(labels) if _is_sentence(blocks[i], label)
    ]
    if not prose_indices:
        return range(0)
    chars_by_parent = Counter()
    for i in prose_indices:
        chars_by_parent[blocks[i].element.parent] += len(blocks[i].text)
    best_index = max(
        prose_indices,
        key=lambda i: (chars_by_parent[blocks[i].element.parent], len(blocks[i].text)),
    )
    labels[best_index] = Label.MAIN

    if headlines := [
        i
        for i in range(best_index)
        if blocks[i].element.block == "h1" and not blocks[i].is_furniture
    ]:
        article_range = _ancestor_block_range(
            blocks,
            best_index,
            min(
                block.shared_depth
                for block in blocks[headlines[-1] + 1 : best_index + 1]
            ),
        )
        for i in prose_indices:
            if labels[i] == Label.MAIN and i not in article_range:
                labels[i] = Label.LIKELY
    body = _ancestor_block_range(
        blocks, best_index, blocks[best_index].element.block_depth - 1
    )
    return body if len(body) < len(blocks) else range(0)


def _is_sentence(block: Block, label: Label) -> bool:
    return label == Label.UNCLEAR and block.text.endswith(SENTENCE_TERMINATORS)


def _ancestor_block_range(blocks: list[Block], index: int, depth: int) -> range:
    """Return the index range of a block's ancestor at ``depth``, plus following siblings that start with an ``h2``."""
    start = next((i for i in range(index, 0, -1) if blocks[i].shared_depth < depth), 0)
    following = takewhile(
        lambda block: block.shared_depth >= depth - (block.element.block == "h2"),
        blocks[index + 1 :],
    )
    return range(start, index + 1 + len(list(following)))


def _select_main_by_context(
    blocks: list[Block], labels: dict[int, Label], in_article: bool
) -> Iterator[int]:
    """Yield the indices of main text blocks. Article boundaries count as main text, but page boundaries do not.

    When its neighbours disagree, a block in an article is kept unless it is the heading of the boilerplate.
    Elsewhere the closer neighbour decides. On a tie, a sibling of the main block is kept if it is prose, a list or
    listing below that block, or the heading of a kept block. If no block has a definite label, all are kept.
    """
    resolved = {
        i: label == Label.MAIN
        for i, label in labels.items()
        if label in (Label.MAIN, Label.BOILERPLATE)
    }
    yield from (i for i, is_main in resolved.items() if is_main)

    inner_depths = [block.shared_depth for block in blocks[1:]]
    page_depth = min(inner_depths, default=0)
    shared_depths = [page_depth, *inner_depths, page_depth]
    sentinels = dict.fromkeys([-1, len(blocks)], in_article or not resolved)
    for (start, above_is_main), (stop, below_is_main) in pairwise(
        sorted((resolved | sentinels).items())
    ):
        depths_above = list(accumulate(shared_depths[start + 1 : stop], min))
        depths_below = accumulate(reversed(shared_depths[start + 2 : stop + 1]), min)
        # Iterate in reverse, so ``keep`` holds the decision for the following block until it is reassigned.
        keep = below_is_main
        for i, depth_above, depth_below in zip(
            range(stop - 1, start, -1), reversed(depths_above), depths_below
        ):
            if i not in labels:
                continue
            tag = blocks[i].element.block
            if above_is_main == below_is_main:
                keep = above_is_main
            elif in_article:
                keep = keep or tag not in _SUBHEADING_TAGS
            elif depth_above != depth_below:
                keep = above_is_main if depth_above > depth_below else below_is_main
            elif (
                depth_above
                < blocks[start if above_is_main else stop].element.block_depth - 1
            ):
                keep = False
            elif tag not in HEADING_TAGS:
                keep = _is_prose(blocks[i], labels[i]) or (
                    above_is_main and tag in _INDENTED_TAGS
                )
            if keep:
                yield i


def _include_headline(blocks: list[Block], main_indices: set[int]) -> set[int]:
    """Add the headline to the main blocks if a byline or the article boundary separated it from them.

    A heading that is a link, or is separated from the text by a menu, is treated as the site name and excluded.
    """
    if main_indices and blocks[min(main_indices)].element.block not in HEADING_TAGS:
        preceding = range(min(main_indices))[::-1][: _BLOCKS_BELOW_HEADLINE + 1]
        for i in takewhile(lambda i: not blocks[i].is_furniture, preceding):
            if blocks[i].element.block == "h1" and not blocks[i].link_density:
                return main_indices | {i}
    return main_indices
