import html
import itertools
import random
import re

import pytest

from tallyworks.llm import queries
from tallyworks.llm.html_extraction import TextExtractor, decode
from tallyworks.llm.html_tree import PageTrees
from tallyworks.llm.starters.pages import labelled_pages
from tallyworks.llm.tables import PAGES
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Handwritten page templates. {main} marks an article block and {other} marks boilerplate.
LAYOUTS = [
    """<header><a href="/">Site</a><nav><a href="/a">News</a> <a href="/b">Sport</a></nav></header>
    <div id="cookie-banner"><p>{other}</p><button>Accept</button></div><main><article><header><h1>{main}</h1></header>
    <p>{main}<div class="adSlot">{other}</div><h2>{main}</h2><p>{main}</p><ol><li>{main}<li>{main}</ol></article>
    <section id="comments"><h2>Comments</h2><article><p>{other}</p></article><article><p>{other}</p></article></section>
    </main><aside><p>{other}</p></aside><footer><p>{other}</p></footer>""",
    """<div id="wrap"><div class="topbar"><ul><li><a href=/>Home</a><li><a href=/x>About</a></ul></div>
    <div class="post"><h1>{main}</h1><div class="entry-content"><p>{main}</p><blockquote><p>{main}</p></blockquote>
    <p>{main}</p></div><div class="share"><a href="#">Share</a></div></div>
    <div class="comment-list"><div class="comment"><p>{other}</p></div><div class="comment"><p>{other}</p></div></div>
    <form><p>{other}</p><textarea>Write</textarea></form><div id="footer">{other}</div></div>""",
    """<table><tr><td><a href="/">Home</a><br><a href="/b">Links</a></td>
    <td><h1>{main}</h1><p>{main}<p>{main}<p>{main}</td></tr></table><div><a href="/c">Contact</a></div>""",
    """<div class="x1"><a href="/">One</a> <a href="/2">Two</a></div>
    <div class="x2"><h1>{main}</h1><p>{main}</p><p>{main}</p><p>{main}</p></div>
    <div class="x3"><ul><li><a href="/r">{other}</a></li><li><a href="/s">{other}</a></li></ul></div>""",
    "<h1>{main}</h1><p>{main}</p><p>{main}</p>",
    "<p>{main}</p>",
    "{main}",
    "<nav><a href='/'>Home</a></nav><footer>{other}</footer>",
]


@pytest.fixture(scope="module")
def extractor(spark) -> TextExtractor:
    return TextExtractor.train(labelled_pages(spark))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<br>e</p>tail", ["a bc d e", "tail"]),
        ("<p>&lt;b&gt; &amp;amp; &eacute;&#x41;&#66;&nbsp;!", ["<b> &amp; éAB !"]),
        (
            "<script>x='</p><p>'</SCRIPT><style>p{}</style><!-- <p>no --><title>t</title>yes",
            ["yes"],
        ),
        (
            '<p title="a>b" hidden>no</p><p style="DISPLAY: none">no<p class=hidden-xs>1 < 2',
            ["1 < 2"],
        ),
        (
            "<p>a<svg><path/><text>no</text></svg><button>no</button> b<hr>c</div></b>d",
            ["a b", "cd"],
        ),
        ("<b><p>a</b> b</p><h1>c</h2>d<p>cut <a href='", ["a b", "c", "d", "cut"]),
        ("&#" + "9" * 5000 + ";<!-- open", ["�"]),
    ],
)
def test_parsed_blocks_match_browser_visible_text(markup, blocks):
    assert [text for text in PageTrees([markup]).texts if text] == blocks


def test_decode_finds_minimum_cost_consistent_labels():
    rng = random.Random(0)
    parents = [-1, 0, 1, 1, 0, 4, 4]

    def is_consistent(labels):
        matches_parents = all(
            parent < 0 or labels[parent] in (None, label)
            for label, parent in zip(labels, parents)
        )
        return matches_parents and all(
            label is not None or node in parents for node, label in enumerate(labels)
        )

    def compute_cost(labels, log_odds):
        return sum(
            0.5 if label is None else abs(x) * (label != (x > 0))
            for label, x in zip(labels, log_odds)
        )

    candidates = list(
        filter(
            is_consistent, itertools.product([True, False, None], repeat=len(parents))
        )
    )
    for _ in range(50):
        log_odds = [rng.gauss(0, 1) for _ in parents]
        labels = decode(parents, log_odds, split_price=0.5)
        assert is_consistent(labels) and compute_cost(
            labels, log_odds
        ) == pytest.approx(min(compute_cost(c, log_odds) for c in candidates))


def test_extraction_is_accurate_on_held_out_pages(spark, extractor):
    rows = extractor.extract(
        labelled_pages(spark, 300, seed=1).withColumnRenamed("text", "expected")
    ).collect()
    pairs = [
        (set(row.text.splitlines()), set(row.expected.splitlines())) for row in rows
    ]
    assert (
        sum(len(actual & expected) for actual, expected in pairs)
        / sum(len(actual | expected) for actual, expected in pairs)
        > 0.95
    )


@pytest.mark.parametrize("layout", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extraction_generalizes_to_unseen_layouts(extractor, layout):
    rng, expected = random.Random(0), []

    def fill_placeholder(match):
        text = generate_text(rng, rng.randint(8, 40))
        expected.extend([text] * (match[1] == "main"))
        return text

    page = re.sub("{(main|other)}", fill_placeholder, layout)
    assert (
        extractor.main_texts([page, f"<html><body>{page}</body></html>"])
        == ["\n".join(expected)] * 2
    )


def test_handles_empty_malformed_and_large_pages(spark, extractor):
    paragraphs = [generate_text(random.Random(n), 20) for n in range(5000)]
    long_page = "<article>" + "".join(f"<p>{text}" for text in paragraphs)
    pages = [
        None,
        "",
        "  ",
        "<",
        "<div>" * 20_000,
        "<a " * 20_000,
        long_page,
        long_page,
    ]
    rows = collect_sorted_by_id(
        extractor.extract(
            with_conflicting_columns(documents(spark, pages)), html="text"
        )
    )
    assert [row.text.strip("<") for row in rows] == [""] * 6 + [
        "\n".join(paragraphs)
    ] * 2
    assert_conflicting_columns_preserved(rows)
    assert extractor.extract(documents(spark, []), html="text").isEmpty()


def test_main_texts_query_extracts_sample_articles(spark, sample_tables):
    def extract_article(markup):
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page.page_id: extract_article(page.html)
        for page in PAGES.read(spark, sample_tables).collect()
    }
    rows = queries.main_texts(spark, sample_tables).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
