"""Test main text extraction on synthetic pages in several layouts, with and without descriptive tags and classes."""

import random
from itertools import count

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm.main_text import extract_main_text, get_main_text
from hearthbook.sources.literals import create_local_df
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import sorted_rows

SEMANTIC_TAGS = {
    "header": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}


def page(layout, seed):
    """Return the HTML of a synthetic page and the expected text blocks of its article."""
    rng, class_ids = random.Random(seed), count()
    class_aliases = {}

    def render_section(role, content):
        if layout == "semantic" and role in SEMANTIC_TAGS:
            return f"<{SEMANTIC_TAGS[role]}>{content}</{SEMANTIC_TAGS[role]}>"
        if layout == "table" and role in ("story", "sidebar", "comments"):
            return f"<td>{content}</td>"
        if layout == "table" and role == "columns":
            return f"<table><tr>{content}</tr></table>"
        if layout in ("bare", "table"):
            return f"<div>{content}</div>"
        class_name = (
            class_aliases.setdefault(role, f"c{next(class_ids)}")
            if layout == "obscure"
            else role
        )
        return f'<div class="{class_name}">{content}</div>'

    def make_text(min_words, max_words):
        return random_text(rng, rng.randint(min_words, max_words))

    def render_links():
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{n}">{make_text(1, 6)}</a>'
                for n in range(rng.randint(3, 9))
            )
            + "</ul>"
        )

    headline = make_text(4, 9)
    heading = make_text(2, 4)
    quote = make_text(8, 20)
    items = [make_text(1, 5) for _ in range(3)]
    opening_blocks, closing_blocks = (
        [make_text(15, 90) for _ in range(rng.randint(1, 4))] for _ in range(2)
    )
    article_html = (
        f"<h1>{headline}</h1>{''.join(f'<p>{block}</p>' for block in opening_blocks)}"
        + render_section(
            "advert", f'{make_text(5, 12)} <a href="/buy">{make_text(1, 2)}</a>'
        )
        + f"<h2>{heading}</h2><ul>{''.join(f'<li>{item}' for item in items)}</ul>"
        + f"<blockquote><p>{quote}</p></blockquote>{''.join(f'<p>{block}' for block in closing_blocks)}<p>Yes."
        + render_section("share", render_links())
    )
    comments = [
        render_section(
            "comment", f'<a href="/u">{make_text(1, 2)}</a><p>{make_text(10, 90)}</p>'
        )
        for _ in range(rng.randint(1, 12))
    ]
    body = (
        render_section("cookie", f"<p>{make_text(20, 40)}</p><button>OK</button>")
        + render_section(
            "header",
            f'<a href="/">Site</a><p>{make_text(3, 8)}</p>{render_section("menu", render_links())}',
        )
        + render_section(
            "columns",
            render_section("story", article_html)
            + render_section("comments", "".join(comments))
            + render_section("sidebar", f"<p>{make_text(20, 50)}</p>{render_links()}"),
        )
        + f"<form><p>{make_text(10, 20)}</p><input></form>"
        + render_section("footer", f"<p>{make_text(15, 40)}</p>")
    )
    head = f"<title>{headline} | Site</title><style>p {{ margin: 0 }}</style><script>var end = '</p><p>x';</script>"
    expected_blocks = [
        headline,
        *opening_blocks,
        heading,
        *items,
        quote,
        *closing_blocks,
        "Yes.",
    ]
    return (
        f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>",
        expected_blocks,
    )


@pytest.mark.parametrize("layout", ["semantic", "named", "obscure", "bare", "table"])
def test_extracts_article_without_boilerplate(layout):
    pages = [page(layout, seed) for seed in range(100)]
    assert [
        seed
        for seed, (html, blocks) in enumerate(pages)
        if get_main_text(html) != "\n\n".join(blocks)
    ] == []


LONG_PARAGRAPH = "A sentence, long enough to be the body of an article, goes here. " * 4


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>Fish &amp; chips,&nbsp;&#8364;5\n\t&lt;b&gt; un<b>broken</b><br>line<!-- no --></p>",
            ["Fish & chips, €5 <b> unbroken line"],
        ),
        ("<div>one<br> <br>two<hr>three</div>", ["one", "two", "three"]),
        (
            "<p><b>unclosed<br><p>next <a href=x>link</a> here",
            ["unclosed", "next link here"],
        ),
        (
            '<p>seen<span hidden>a</span><span style="display: none">b</span></p><p aria-hidden="true">c</p>',
            ["seen"],
        ),
        (
            f'<form><div class="has-sidebar"><h1>Head</h1><p>{LONG_PARAGRAPH}</p><div class="sidebar">side</div></div></form>',
            ["Head", LONG_PARAGRAPH],
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h1>Head</h1></header><div><p>{LONG_PARAGRAPH}</div></article>",
            ["Head", LONG_PARAGRAPH],
        ),
        (
            f"<article><section><p>{LONG_PARAGRAPH}</section><section><h2>Two</h2><p>Short.</section></article>",
            [LONG_PARAGRAPH, "Two", "Short."],
        ),
        (
            f'<div class="part"><p>{LONG_PARAGRAPH}</div><div>Buy now</div><div class="part"><p>Short.</div>',
            [LONG_PARAGRAPH, "Short."],
        ),
        (
            f"<div><div>{LONG_PARAGRAPH}</div><div>Short.</div><div>{LONG_PARAGRAPH}</div></div><div>Imprint</div>",
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        (
            f"<div><p>{LONG_PARAGRAPH}<table><tr><th>a<td>1<tr><th>b<td>2</table></div>",
            [LONG_PARAGRAPH, "a", "1", "b", "2"],
        ),
        (
            '<nav><a href="/">Home</a></nav><ul><li><a href="/a">Link</a></ul><footer>Imprint, terms.</footer>',
            [],
        ),
        ("no markup at all", ["no markup at all"]),
    ],
)
def test_extracts_expected_blocks_from_html_snippets(html, blocks):
    assert get_main_text(html) == "\n\n".join(block.strip() for block in blocks)


FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> <tr> <a\thref=x> </a> <h1> </h1> <title> <script> "
    "<!-- --> <![ & &#1 < text, </b> <b> <br>"
)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS.split(" "))).map("".join))
def test_malformed_html_does_not_raise(html):
    assert get_main_text(html) == get_main_text(html).strip()


def test_edge_case_pages_and_empty_input(spark):
    long_html = "<p>Some text, again.</p>" * 20_000
    nested_html = "<div><b>" * 20_000 + "deep"
    rows = [
        (1, None),
        (2, ""),
        (3, long_html),
        (4, nested_html),
        (5, "<p>twice"),
        (5, "<p>twice"),
        (None, f"&#{'9' * 5000};"),
    ]
    schema = "page_id long, html string, text string"
    pages_df = with_conflicting_columns(
        create_local_df(spark, [(*row, "old") for row in rows], schema)
    )
    expected_texts = [
        "",
        "",
        "\n\n".join(["Some text, again."] * 20_000),
        "deep",
        "twice",
        "twice",
        "\N{REPLACEMENT CHARACTER}",
    ]
    assert sorted_rows(extract_main_text(pages_df), "page_id", "text") == [
        (row[0], text) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
