"""Tests for main text extraction. All pages, reader comments and notices here are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import count, pairwise
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from platequant.llm.comment_threads import iter_sibling_pairs
from platequant.llm.html_blocks import split_blocks
from platequant.llm.main_text import extract_main_text, label_blocks
from platequant.llm.queries import main_texts
from tests.llm.corpora import collect_multiset, make_documents_df, read_stored_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LONG_PARAGRAPH = " ".join(
    [
        "The river rose in the night, and by the morning it had reached the steps of the old mill."
    ]
    * 3
)
MEDIUM_PARAGRAPH = (
    "It was not the first time that the miller had to carry his sacks up to the loft."
)
COMMENT_TEXT = " ".join(
    [
        "I have to say that this is the best piece that I have read on the site in a long time."
    ]
    * 3
)
KEYWORDS = "flood river mill weather rain storm news local county insurance sandbags pumps boats forecast"
LINKS = "<ul><li><a href=/a>Home</a><li><a href='/b'>World news</a><li><a href=\"/c?x=>\">Sport</a></ul>"
BODY = f"<h1>High water</h1><p>By the weir.</p><p>{LONG_PARAGRAPH}</p><h2>Later</h2><p>{MEDIUM_PARAGRAPH}</p><ul><li>Two sacks</ul>"
EXPECTED_TEXT = (
    f"High water By the weir. {LONG_PARAGRAPH} Later {MEDIUM_PARAGRAPH} Two sacks"
)

LAYOUTS = [
    f"""<header><h1>The Bugle</h1><p>{MEDIUM_PARAGRAPH}</header><nav>{LINKS}</nav><main><article>{BODY}<footer>Filed</footer>
        </article><section id=comments><article><p>{COMMENT_TEXT}</article></section></main><aside>{COMMENT_TEXT}</aside>""",
    f"""<body class="menu-open"><div class="cookieBanner">{COMMENT_TEXT}</div><div id="site-header">The Bugle</div>
        <div class="post has-sidebar">{BODY}<div class="share">Share this</div></div><div class=ad>{MEDIUM_PARAGRAPH}</div>""",
    f"<div>{LINKS}<div>Log in</div></div><div>{BODY}</div><div><h3>More</h3>{LINKS}</div><div>© The Bugle</div>",
    f"<table><tr><td>{LINKS}<td>{BODY}<td>{KEYWORDS}<tr><td>This site uses cookies, as do all of the others.</table>",
    f"<form><div class=sidebar-layout><nav>{LINKS}</nav><div>{BODY}</div></div><label>Name</label><input></form>",
    f"<div>{BODY}</div><div><h3>2 comments</h3><div><b>Kim</b><p>{COMMENT_TEXT}</div><div><p>{COMMENT_TEXT}</div></div>",
    f"<nav>{LINKS}<main>{BODY}<h3>Read on</h3>{LINKS}<form><p>{MEDIUM_PARAGRAPH}<button>Send</button></form></main>",
    f"<div>{BODY}</div><div>{LINKS}<article><p>Other news</p><a href=/d>Read all about the other news</a></article>",
    f"""<div class=main-header>{MEDIUM_PARAGRAPH}</div><div id=main><div>{MEDIUM_PARAGRAPH}</div><div class="entry c4ad7f">{BODY}</div>""",
    f"<article>{BODY}<section><article><p>{COMMENT_TEXT}</article></section></article>",
    BODY.replace("</h1>", "</h1><div><a href=/kim>Kim</a></div><article>"),
    "<h1>The Bugle</h1><article>"
    + BODY.replace("High water", "<a href=/news/>High water</a>")
    + "<p>Advertisement",
    f"<form action=/page/><nav>{LINKS}</nav><div>{BODY.replace('h1', 'h2')}</div><footer>{MEDIUM_PARAGRAPH}</footer></form>",
    f"<div>{COMMENT_TEXT}</div>{LINKS}<div>{BODY}</div><div><div><i>Kim</i><p>{COMMENT_TEXT}</div><div><p>{COMMENT_TEXT}</div></div>",
    f"{LINKS}<div><section>{BODY.replace('<h2>', '</section><section><h2>')}</section></div>",
    f"<span><div>{MEDIUM_PARAGRAPH}</div><article>{BODY.replace('<h2>', '</span><h2>')}</article><div>{COMMENT_TEXT}</div>",
    f"{LINKS}<div>{BODY.replace('</p>', '</p><aside>Buy now</aside>')}</div><div>Contact</div>",
    BODY,
    f"<nav>{LINKS}</nav><article class='post comments-open'>{BODY.replace('h1', 'h2')}</article><footer>End</footer>",
    f"<div class=content-sidebar-wrap><article>{BODY.replace('h1', 'h2')}</article><aside>{COMMENT_TEXT}</aside></div>End",
    f"<div class=sidebar-right><article>{BODY}</article></div><div id=comments><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div>",
    f"<div class=cookie>{MEDIUM_PARAGRAPH}</div><form><nav>{LINKS}</nav><article>{BODY.replace('h1', 'h2')}</article></form>",
    f"<article class=page><nav>{LINKS}</nav><article>{BODY.replace('h1', 'h2')}</article></article>",
    f"<div>{BODY}</div><div id=comments><article><h4>Kim</h4><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</article></div>",
    f"<main><article>{BODY}</article><h2>More</h2><article><h3><a href=/d>Other</a></h3><p>{MEDIUM_PARAGRAPH}</article></main>",
    f"<article>{BODY}</article><section><article><p>{COMMENT_TEXT}</article><article><p>{COMMENT_TEXT}</article></section>",
    f"<main>{BODY}<h3>2 thoughts on “High water”</h3><p>{COMMENT_TEXT}</p></main>",
    f"<app-sidebar-layout><nav>{LINKS}</nav><blog-post>{BODY}</blog-post><div>{MEDIUM_PARAGRAPH}</div></app-sidebar-layout>",
    f"<div><p>We use cookies. {COMMENT_TEXT}</p><button>Accept</button></div><div>{BODY.replace('h1', 'h2')}</div>",
    f"<ARTICLE>{BODY}<DIV hidden>{LONG_PARAGRAPH}</DIV><p style='display: none'>Hidden<svg><text>7</text></svg><script>cut <p>",
]


def _extract_texts(spark, sources):
    pages = make_documents_df(
        spark,
        [(page_id, None, source) for page_id, source in enumerate(sources)],
        PAGES_SCHEMA,
    )
    return [row.text for row in extract_main_text(pages).orderBy("page_id").collect()]


def test_extracts_same_article_from_every_layout(spark):
    assert _extract_texts(spark, LAYOUTS) == [EXPECTED_TEXT] * len(LAYOUTS)


def test_removes_boilerplate_inside_article_across_markup_variants(spark):
    reply_link = "<a href=#>Reply</a>"
    snippets = [
        f"<div class=author-bio><p>{COMMENT_TEXT}</div>",
        f"<div><h4>About the author</h4><p>{COMMENT_TEXT}</div>",
        f"<div><h3>Related articles</h3><p><a href=/d>Other</a> {MEDIUM_PARAGRAPH}</div>",
        f"<div itemscope itemtype='https://schema.org/Comment'><p>{COMMENT_TEXT}</div>",
        f"<section aria-label=Comments><p>{COMMENT_TEXT}</section>",
        f"<div data-ad-slot=3><p>{MEDIUM_PARAGRAPH}</div><div data-testid=comment-list><p>{COMMENT_TEXT}</div>",
        f"<amp-ad><p>{MEDIUM_PARAGRAPH}</amp-ad><comment-list><p>{COMMENT_TEXT}</comment-list>",
        f"<div class=commentbox><p>{COMMENT_TEXT}</div><div class=adbox>{MEDIUM_PARAGRAPH}</div><div id=rightsidebar>{MEDIUM_PARAGRAPH}</div>",
        "<div><p>Sign up, and have the news of the day in your inbox.</p><input type=email><button>Go</button></div>",
        f"<div><p>Kim wrote on 3 May:<p>{COMMENT_TEXT}</p>{reply_link}</div>",
        f"<div><div><p>{COMMENT_TEXT}</p>{reply_link}</div><div><p>{COMMENT_TEXT}</p>{reply_link}</div></div>",
    ]
    pages = [
        f"<article>{BODY.replace('<h2>', snippet + '<h2>')}</article>"
        for snippet in snippets
    ]
    pages += [
        f"<{tag}>{BODY}{snippet}</{tag}>"
        for snippet in snippets
        for tag in ("main", "div")
    ]
    assert _extract_texts(spark, pages) == [EXPECTED_TEXT] * len(pages)


def test_keeps_content_that_resembles_boilerplate(spark):
    cases = {
        f"<section id=discussion aria-label='Search for life'><p>{MEDIUM_PARAGRAPH}</section>": MEDIUM_PARAGRAPH,
        f"<div class='commentary address authority'><p>{MEDIUM_PARAGRAPH}</div>": MEDIUM_PARAGRAPH,
        f"<h3>Related stories</h3><p>{MEDIUM_PARAGRAPH}": f"Related stories {MEDIUM_PARAGRAPH}",
        f"<div><p>The miller wrote:<p>{MEDIUM_PARAGRAPH}</div>": f"The miller wrote: {MEDIUM_PARAGRAPH}",
        "<ul><li><input type=checkbox> Buy sacks</ul>": "Buy sacks",
        "<p>A <search-hit>mill</search-hit> race.": "A mill race.",
        "<input type=search>": "",
    }
    pages = [f"<article>{BODY}{snippet}</article>" for snippet in cases]
    assert _extract_texts(spark, pages) == [
        f"{EXPECTED_TEXT} {text}".strip() for text in cases.values()
    ]


def _make_comment_thread(template, names=("Kim", "Lee", "Sam")):
    return "".join(template.format(name=name, text=COMMENT_TEXT) for name in names)


def test_detects_unmarked_comments_by_structure(spark):
    story = f"<p>{LONG_PARAGRAPH}</p><p>{MEDIUM_PARAGRAPH}</p>"
    flat_thread = _make_comment_thread("<div><b>{name}</b><p>{text}</p></div>")
    nested_thread = _make_comment_thread(
        "<li><div>{name}, 3 May</div><p>{text}<p>Thanks!<ul><li><div>Jo</div><p>{text}</ul></li>"
    )
    pages = [
        f"{LINKS}<div>{story}</div><div>{flat_thread}</div>",
        f"<main><div>{story}</div>{flat_thread}</main>",
        f"<div><h2>High water</h2>{story}</div><ol>{nested_thread}</ol>",
        f"<article>{story}{_make_comment_thread('<div><p>{name} wrote on 3 May:<p>{text}</div>')}</article>",
        f"<div>{story}{_make_comment_thread('<div>{name}<p>{text}</p><a href=#>Reply</a></div>', ['Kim', 'Lee'])}</div>",
    ]
    assert [
        text.removeprefix("High water ") for text in _extract_texts(spark, pages)
    ] == [f"{LONG_PARAGRAPH} {MEDIUM_PARAGRAPH}"] * len(pages)


def test_interviews_tables_and_forum_pages_are_not_classified_as_comments(spark):
    thread_html = _make_comment_thread("<div><b>{name}</b><p>{text}</p></div>")
    thread_text = _make_comment_thread("{name} {text} ").strip()
    cases = {
        f"{LINKS}<div><p>{LONG_PARAGRAPH}</p><div>{thread_html}</div></div>": f"{LONG_PARAGRAPH} {thread_text}",
        f"<article><div><p>{LONG_PARAGRAPH}</p></div><div>{thread_html}</div></article>": f"{LONG_PARAGRAPH} {thread_text}",
        f"<div><section><p>{LONG_PARAGRAPH}</section><section><h2>Voices</h2>{thread_html}</section></div>": f"{LONG_PARAGRAPH} Voices {thread_text}",
        f"<main><div><p>{LONG_PARAGRAPH}</div><table>{_make_comment_thread('<tr><td>{name}<td>{text}')}</table></main>": f"{LONG_PARAGRAPH} {thread_text}",
        f"<main><h1>Who saw it?</h1><div>{thread_html}</div></main>": f"Who saw it? {thread_text}",
    }
    assert _extract_texts(spark, cases) == list(cases.values())


@given(
    st.recursive(
        st.none(),
        lambda children: st.lists(children, min_size=1, max_size=4),
        max_leaves=30,
    )
)
def test_sibling_pairs_match_element_tree(tree):
    expected, block_indices = [], count()

    def render(node):
        if node is None:
            return "<div>text</div>", range(index := next(block_indices), index + 1)
        sources, spans = zip(*map(render, node))
        expected.extend(pairwise(spans))
        return f"<div>{''.join(sources)}</div>", range(spans[0].start, spans[-1].stop)

    page, _ = render(tree)
    assert Counter(iter_sibling_pairs(split_blocks(page))) == Counter(expected)


def test_two_pass_labelling_without_semantic_markup(spark):
    link = "<a href=/>Home</a>"
    blocks = [
        ("Welcome", "unclear", False),
        (link, "boilerplate", False),
        (MEDIUM_PARAGRAPH, "likely", False),
        (KEYWORDS, "boilerplate", False),
        ("Print", "unclear", False),
        (LONG_PARAGRAPH, "main", True),
        ("So it goes.", "unclear", True),
        (f"{LONG_PARAGRAPH} {link}", "main", True),
        (MEDIUM_PARAGRAPH, "likely", True),
        ("Top", "unclear", False),
        (f"<a href=/>{LONG_PARAGRAPH}</a>", "boilerplate", False),
    ]
    page = "".join(f"<div>{text}</div>" for text, _, _ in blocks)
    (labelled,) = label_blocks(
        make_documents_df(spark, [(1, None, page)], PAGES_SCHEMA)
    ).collect()
    assert [(block.first_label, block.is_main) for block in labelled.blocks] == [
        block[1:] for block in blocks
    ]


def test_short_block_labels_match_brute_force_neighbour_search(spark):
    rng = Random(4)
    pages = [
        [
            LONG_PARAGRAPH,
            *rng.choices([LONG_PARAGRAPH, KEYWORDS, "Short", "Brief"], k=12),
        ]
        for _ in range(100)
    ]

    def is_main(texts, index):
        sides = (texts[index::-1], texts[index:])
        return all(
            next((text for text in side if len(text) > 5), None) == LONG_PARAGRAPH
            for side in sides
        )

    expected = [
        " ".join(text for index, text in enumerate(texts) if is_main(texts, index))
        for texts in pages
    ]
    assert (
        _extract_texts(
            spark, ["".join(f"<div>{text}</div>" for text in texts) for texts in pages]
        )
        == expected
    )


def test_keeps_non_prose_content_inside_article(spark):
    cases = {
        f"<header><h1>Tags</h1></header><div>{KEYWORDS}</div>": f"Tags {KEYWORDS}",
        "<div class=ad>Buy</div><p>Yes.<div class=ad>Sell</div>": "Yes.",
        "<pre>x = 1\n  <span class=comment># one</span></pre><table><tr><td>1<td>2</table>": "x = 1 # one 1 2",
        "<p>in<b>line</b><br>a &lt;b&gt;&nbsp;&amp;amp; &#x1F642;&eacute &am 1 < 2": "inline a <b> &amp; 🙂é &am 1 < 2",
        "<p>a<!-- <p>b --><script>'</p>'</script><style>p{}</style>c</i></div>": "ac",
        "<p>See <a class=related-link href=/>it</a><i class=ad>Buy</i> now. <b class=share>Share</b>": "See it now.",
        "<p>a<noembed>No plugin</noembed><script src=/a/>b()</script><script src='/c'/>d": "ad",
        f"<p>&#{'0' * 5000}65;&#{'9' * 5000};": "A�",
    }
    assert _extract_texts(
        spark, [f"<article>{inner_html}</article>" for inner_html in cases]
    ) == list(cases.values())


def test_handles_edge_case_rows(spark):
    deeply_nested_html = f"<article>{'<div><b>word ' * 50_000}"
    cases = [
        (None, ""),
        ("", ""),
        (" Just\n this ", "Just this"),
        (LINKS, ""),
        ("<a " * 100_000, ""),
    ]
    cases += [
        ("<!--" * 100_000, ""),
        (LONG_PARAGRAPH, LONG_PARAGRAPH),
        (LONG_PARAGRAPH, LONG_PARAGRAPH),
        (deeply_nested_html, " ".join(["word"] * 50_000)),
    ]
    ids = [None, *range(6), 5, 9]
    pages = make_documents_df(
        spark,
        [(page_id, None, source) for page_id, (source, _) in zip(ids, cases)],
        PAGES_SCHEMA,
    )
    expected = Counter(
        (page_id, None, text, len(text)) for page_id, (_, text) in zip(ids, cases)
    )
    assert (
        collect_multiset(
            extract_main_text(
                pages.selectExpr("*", "1 AS text", "2 AS blocks", "3 AS n_chars")
            )
        )
        == expected
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &#;a1",
                *"<p <li> </a> <td> </div> <!-- <nav>".split(),
                "<a href=",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_blocks(fragments):
    for block in split_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )


def _extract_article_text(source):
    article = re.search("(?s)<article>(.*)</article>", source)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_sample_page_text_matches_article_element(spark, data_dir):
    pages = read_stored_rows(data_dir, "pages", "page_id", "url", "html")
    expected = Counter(
        (*page, text := _extract_article_text(source), len(text))
        for *page, source in pages
    )
    assert collect_multiset(main_texts(spark, data_dir)) == expected


def test_heuristics_extract_article_without_semantic_markup(spark, data_dir):
    sources = [source for (source,) in read_stored_rows(data_dir, "pages", "html")]
    stripped_sources = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", source)
        for source in sources
    ]
    n_exact = sum(
        text == _extract_article_text(source)
        for text, source in zip(_extract_texts(spark, stripped_sources), sources)
    )
    assert n_exact > 0.97 * len(sources)
