"""Split an HTML page into text blocks annotated with markup metadata. Accepts any input, including malformed HTML."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import count
from typing import NamedTuple

from platequant.llm.html_marks import TagHints, ContentSignal, read_marks

# Standard HTML tag names, grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BLOCK_TAGS = HEADING_TAGS.union(
    BOILERPLATE_TAGS,
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure form header
    hgroup hr legend li main ol p pre section summary table tbody td tfoot th thead tr ul""".split(),
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block element also closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

SENTENCE_TERMINATORS = tuple(".!?。！？")

_MARKUP_RE = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|noembed|noframes|iframe)(?=[\s>])[^>]*(?<![\s"']/)>
        .*?(?:</(?P=raw)\b[^>]*>?|\Z)
      | <(?P<ends>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_FORM_CHARS = 300


@dataclass
class BoilerplateElement:
    """An element flagged as boilerplate, such as a menu or ad. A low-confidence match may be a page wrapper."""

    outer: BoilerplateElement | None
    is_doubtful: bool
    n_chars: int = 0
    has_headline: bool = False
    has_furniture: bool = False
    is_frame: bool = False


class Element(NamedTuple):
    """An open element and the state inherited from its ancestors.

    Attributes:
        block: Tag of the innermost block element, at stack depth ``block_depth``.
        number: Id of that block element, unique within the page. ``parent`` is the id of its enclosing block.
        article: Id of the innermost ``article``, or 0 if there is none.
    """

    tag: str = ""
    block: str = ""
    block_depth: int = 0
    number: int = 0
    parent: int = 0
    article: int = 0
    region: ContentSignal = ContentSignal.UNMARKED
    furniture: BoilerplateElement | None = None
    is_link: bool = False
    is_hidden: bool = False


class Block(NamedTuple):
    """The text between two block tags. ``shared_depth`` counts the ancestors shared with the previous block."""

    text: str
    link_density: float
    element: Element
    shared_depth: int

    @property
    def is_furniture(self) -> bool:
        """Whether the block is in boilerplate markup: a menu, header, footer, sidebar, notice, ad, form or comment."""
        return (
            self.element.furniture is not None and not self.element.furniture.is_frame
        )


def split_blocks(page: str) -> list[Block]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed."""
    splitter, position = _BlockSplitter(), 0
    for markup in _MARKUP_RE.finditer(page):
        splitter.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["ends"]:
            splitter.close(markup["tag"].lower())
        elif markup["tag"]:
            splitter.open(markup["tag"].lower(), markup["attributes"])
    splitter.add_text(page[position:])
    return splitter.finish()


class _BlockSplitter:
    """Tracks the stack of open elements. Like a browser, it infers missing end tags and ignores unmatched ones."""

    def __init__(self) -> None:
        self._stack, self._numbers = [Element()], count(1)
        self._open_at: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[Block] = []
        self._furniture: list[BoilerplateElement] = []
        self._around_fields: set[int] = set()
        self._marks_of = cache(read_marks)
        self._pieces: list[str] = []
        self._n_link_chars = self._shared_depth = 0
        self._in_sentence = False

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_hidden:
            # Python rejects integers with thousands of digits. Truncate to eight, which still exceeds the Unicode range.
            text = html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", raw_text))
            self._pieces.append(text)
            if stripped := text.rstrip():
                self._in_sentence = not stripped.endswith(SENTENCE_TERMINATORS)
            if self._stack[-1].is_link:
                self._n_link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        # Heading ids repeat the heading text, and in code blocks a class like ``comment`` is only syntax highlighting.
        ignore_names = (
            tag in HEADING_TAGS or tag in ("html", "body") or self._in_listing()
        )
        hints = self._marks_of(tag, attributes, not ignore_names)
        is_custom_block = (
            "-" in tag
            and not self._in_sentence
            and (hints.is_furniture or hints.region)
        )
        if is_block := tag in BLOCK_TAGS or is_custom_block:
            self._end_block()
            while (
                current := self._stack[-1]
            ).block == "p" or current.block in IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(current.block_depth)
        elif tag == "br":
            self.add_text(" ")
        elif tag == self._stack[-1].tag == "a":
            self.close(tag)
        elif hints.is_field and self._stack[-1].number:
            self._around_fields.add(self._stack[-1].number)
        if tag in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        self._stack.append(
            self._block_element(tag, hints)
            if is_block
            else self._inline_element(tag, hints)
        )
        self._open_at[tag].append(len(self._stack) - 1)

    def close(self, tag: str) -> None:
        if depths := self._open_at[tag]:
            element = self._stack[depths[-1]]
            # An inline formatting end tag, such as a misnested ``</span>``, must not close blocks opened inside it.
            can_close_blocks = (
                element.block == tag or element.is_link or element.is_hidden
            )
            if element.number == self._stack[-1].number or can_close_blocks:
                self._close_from(depths[-1])
        elif tag in BLOCK_TAGS or tag == "br":
            self.add_text(" ")

    def finish(self) -> list[Block]:
        """Finalize boilerplate classification and return the blocks.

        A low-confidence match is a page wrapper if it contains the headline and most of the text, or other
        boilerplate and all of the text.
        """
        self._end_block()
        total_chars = sum(len(block.text) for block in self._blocks)
        for child in reversed(self._furniture):
            if child.outer:
                child.outer.n_chars += child.n_chars
                child.outer.has_headline |= child.has_headline
                child.outer.has_furniture |= (
                    child.has_furniture or not child.is_doubtful
                )
        for element in self._furniture:
            min_chars = total_chars / 2 if element.has_headline else total_chars
            wraps_page = (
                element.has_headline or element.has_furniture
            ) and element.n_chars >= min_chars
            element.is_frame = (
                element.is_doubtful
                and wraps_page
                and (element.outer is None or element.outer.is_frame)
            )
        self._free_lone_article()
        self._mark_bare_forms()
        return self._blocks

    def _free_lone_article(self) -> None:
        """Reclassify low-confidence boilerplate around the first article with a heading as page wrappers.

        Applies only when removing boilerplate would leave no paragraphs and little other text.
        """
        content_blocks = [block for block in self._blocks if not block.is_furniture]
        if any(block.element.block == "p" for block in content_blocks):
            return
        headings = (
            block.element
            for block in self._blocks
            if block.element.article and block.element.block in HEADING_TAGS
        )
        wrapper = next(
            (
                heading.furniture
                for heading in headings
                if not heading.furniture or heading.furniture.is_doubtful
            ),
            None,
        )
        if wrapper and wrapper.n_chars > sum(
            len(block.text) for block in content_blocks
        ):
            while wrapper:
                wrapper.is_frame = True
                wrapper = wrapper.outer

    def _mark_bare_forms(self) -> None:
        """Flag short text next to a text input as a form, even with no ``form`` tag, unless it is most of the page."""
        container_ids, char_counts = {}, Counter()
        for i, block in enumerate(self._blocks if self._around_fields else ()):
            if not block.is_furniture:
                container_ids[i] = max(
                    self._around_fields & {block.element.number, block.element.parent},
                    default=0,
                )
                char_counts[container_ids[i]] += len(block.text)
        max_chars = min(_FORM_CHARS, char_counts.total() / 2)
        form = BoilerplateElement(None, is_doubtful=False)
        h1_containers = {
            container_id
            for i, container_id in container_ids.items()
            if self._blocks[i].element.block == "h1"
        }
        for i, container_id in container_ids.items():
            if (
                container_id
                and container_id not in h1_containers
                and char_counts[container_id] < max_chars
            ):
                block = self._blocks[i]
                self._blocks[i] = block._replace(
                    element=block.element._replace(furniture=form)
                )

    def _inline_element(self, tag: str, hints: TagHints) -> Element:
        parent = self._stack[-1]
        # Mid-sentence, a class like ``related-link`` or ``search-hit`` wraps words that belong to the sentence.
        is_boilerplate = hints.is_advert if self._in_sentence else hints.is_furniture
        is_hidden = (
            parent.is_hidden
            or hints.is_hidden
            or is_boilerplate
            or tag in NON_PROSE_TAGS
        )
        return parent._replace(
            tag=tag, is_link=parent.is_link or hints.is_link, is_hidden=is_hidden
        )

    def _block_element(self, tag: str, hints: TagHints) -> Element:
        parent = self._stack[-1]
        boilerplate = None if hints.is_main else parent.furniture
        # Page headers are boilerplate, but article headers are not. A nested article is treated as a comment.
        is_certain = tag in BOILERPLATE_TAGS or (
            parent.region == ContentSignal.UNMARKED and hints.is_header
        )
        is_candidate = (
            hints.is_furniture
            or tag == "form"
            or (tag == "article" and bool(self._open_at[tag]))
        )
        if not hints.is_main and (is_certain or is_candidate):
            self._furniture.append(
                boilerplate := BoilerplateElement(
                    boilerplate, is_doubtful=not is_certain
                )
            )
        region = max(parent.region, hints.region)
        element_id = next(self._numbers)
        tree_position = (
            len(self._stack),
            element_id,
            parent.number,
            element_id if tag == "article" else parent.article,
        )
        return Element(
            tag,
            tag,
            *tree_position,
            region,
            boilerplate,
            parent.is_link,
            parent.is_hidden or hints.is_hidden,
        )

    def _in_listing(self) -> bool:
        return bool(self._open_at["pre"] or self._open_at["code"])

    def _close_from(self, depth: int) -> None:
        if self._stack[-1].block_depth >= depth:
            self._end_block()
            self._shared_depth = min(self._shared_depth, depth - 1)
        while len(self._stack) > depth:
            self._open_at[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            self._blocks.append(
                Block(text, self._n_link_chars / len(text), element, self._shared_depth)
            )
            self._shared_depth = element.block_depth
            if element.furniture:
                element.furniture.n_chars += len(text)
                element.furniture.has_headline |= element.block == "h1"
        self._pieces, self._n_link_chars, self._in_sentence = [], 0, False
