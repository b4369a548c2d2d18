"""Detect user comments from page structure when no markup or heading identifies them.

Comments resemble body text, so density heuristics miss them. However, they form threads: runs of sibling elements
with the same tag and depth, each starting with a short byline or ending with a reply prompt. Interviews and FAQs
share that structure, so a thread qualifies only if it follows prose and is either separate from it in the DOM or
signed (every entry has an author attribution or a reply prompt). A single comment qualifies only if it has both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

from platequant.llm.html_blocks import HEADING_TAGS, SENTENCE_TERMINATORS, Block
from platequant.llm.html_marks import ContentSignal

_BYLINE_TAGS = {"address", "div", "header", "li", "p", "section"}
# Author attributions and reply prompts used by forums in English, German, French and Spanish.
_ATTRIBUTION_RE = re.compile(
    r"\b(says|wrote|sagt|schrieb|a écrit|escribió)\b[^:]*:", re.IGNORECASE
)
_REPLY_PROMPT_RE = re.compile(
    r"\W*(reply|antworten|répondre|responder)\W*", re.IGNORECASE
)


class _CommentThread(NamedTuple):
    stop: int
    is_signed: bool


def find_unmarked_comments(blocks: list[Block], min_prose_chars: int) -> set[int]:
    """Return the indices of the blocks that belong to comment threads.

    Bylines are shorter than ``min_prose_chars``, and prose is at least that long. A thread with no prose between
    it and the headline is treated as the page's main content and is not flagged.
    """
    threads = _find_threads(blocks, min_prose_chars)
    comment_indices = set()
    follows_prose = False
    content_depth = 0
    shared_depth = 0
    for index, block in enumerate(blocks):
        shared_depth = min(shared_depth, block.shared_depth)
        if index in comment_indices or block.is_furniture:
            continue
        is_outside_content = (
            shared_depth < content_depth - 1
            and block.element.region < ContentSignal.POST
        )
        is_prose = len(block.text) >= min_prose_chars and block.link_density < 0.5
        if (
            index in threads
            and follows_prose
            and (is_outside_content or threads[index].is_signed)
        ):
            comment_indices.update(range(index, threads[index].stop))
        elif is_prose or block.element.block in HEADING_TAGS:
            follows_prose = (follows_prose or is_prose) and block.element.block != "h1"
            content_depth = shared_depth = block.element.block_depth
    return comment_indices


def _find_threads(
    blocks: list[Block], min_prose_chars: int
) -> dict[int, _CommentThread]:
    """Return candidate threads keyed by the index of their first block.

    A thread is signed if every entry has an author attribution or ends with a reply prompt.
    """

    def has_byline(entry: range) -> bool:
        text, _, element, _ = blocks[entry.start]
        is_label = len(text) < min_prose_chars and not text.endswith(
            SENTENCE_TERMINATORS
        )
        return is_label and element.block in _BYLINE_TAGS

    def has_attribution(entry: range) -> bool:
        return has_byline(entry) and bool(
            _ATTRIBUTION_RE.search(blocks[entry.start].text)
        )

    def has_reply_prompt(entry: range) -> bool:
        return len(text := blocks[entry[-1]].text) < min_prose_chars and bool(
            _REPLY_PROMPT_RE.fullmatch(text)
        )

    def is_entry(entry: range) -> bool:
        return len(entry) > 1 and (has_byline(entry) or has_reply_prompt(entry))

    def is_signed(entry: range) -> bool:
        return has_attribution(entry) or has_reply_prompt(entry)

    threads, thread_starts = {}, {}
    for prev, curr in iter_sibling_pairs(blocks):
        prev_element = blocks[prev.start].element
        curr_element = blocks[curr.start].element
        same_shape = (
            prev_element.block == curr_element.block
            and prev_element.block_depth == curr_element.block_depth
        )
        if same_shape and is_entry(prev) and is_entry(curr):
            start = thread_starts[curr] = thread_starts.get(prev, prev.start)
            all_signed = (
                threads[start].is_signed if prev in thread_starts else is_signed(prev)
            )
            threads[start] = _CommentThread(curr.stop, all_signed and is_signed(curr))
        elif len(curr) > 1 and has_reply_prompt(curr) and has_attribution(curr):
            threads.setdefault(curr.start, _CommentThread(curr.stop, is_signed=True))
    return threads


def iter_sibling_pairs(blocks: list[Block]) -> Iterator[tuple[range, range]]:
    """Yield the block ranges of each pair of adjacent sibling elements when the second element ends."""
    stack: list[range] = []
    for index, depth in enumerate(
        [*(block.shared_depth for block in blocks[1:]), -1], 1
    ):
        while stack and blocks[stack[-1].stop].shared_depth > depth:
            yield (prev := stack.pop()), range(prev.stop, index)
        start = stack[-1].stop if stack else 0
        if stack and blocks[start].shared_depth == depth:
            yield stack.pop(), range(start, index)
        stack.append(range(start, index))
