"""Tests for main-text extraction on synthetic HTML pages, with the min-cut solver checked against brute force."""

import html
import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.llm.html_extraction import BlockClassifier, extract_main_text
from farelens.llm.min_cut import min_cut_source_side
from farelens.llm.queries import main_texts
from farelens.llm.tables import read_table
from tests.llm.corpus import to_multiset, generate_text, table

FIRST, SECOND, CHATTER = (
    generate_text(random.Random(seed), 50) + "." for seed in range(3)
)
BODY = f"<h1>A title</h1><p>{FIRST}<p>Yes<p>{SECOND}</p>"
EXPECTED_TEXT = f"A title {FIRST} Yes {SECOND}"
MENU = "<ul>" + "<li><a href='/'>Section</a>" * 5 + "</ul>"
LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head>
        <header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>
        <section id="comments"><article><p>{CHATTER}</p></article></section></main>
        <aside><p>{CHATTER}</p></aside><form><p>{CHATTER}</p></form><footer>{CHATTER}</footer>""",
    "named divs": f"""<div class="cookieNotice"><p>{CHATTER}</p></div><div id="top-menu">{MENU}</div>
        <div class="page with-sidebar"><div class="post">{BODY}</div>
        <div class="sidebar"><p>About us.</p></div></div>""",
    "no names": f"<div>{MENU}</div><div><div>{BODY}</div></div><div><div>{MENU}</div><div>All rights kept</div></div>",
    "table": f"<form><table><tr><td>{MENU}<td>{BODY}<tr><td><a href='/'>Home</a></table></form>",
    "interrupted": f"""<article><header><h1>A title</h1></header><p>{FIRST}</p><div class="ad">{CHATTER}</div>
        <p>Yes</p><p hidden>{CHATTER}</p><!-- {CHATTER} --><p>{SECOND}</p>{MENU}</article>""",
    "nested comments": f"<article>{BODY}<article><p>{CHATTER}</p></article></article>",
    "named spans": f"""<main><h1>A <span class="comment">title</span></h1><p>{FIRST}<span class="ad">Buy</span><p>Yes
        <p>{SECOND}</main>""",
    "tagged article, long discussion": f"""<article class="post has-comments">{BODY}</article>
        <div id="comments">{f"<p>{CHATTER}</p>" * 9}</div>""",
    "wrapper, long footer": f"""<div class="has-sidebar"><div>{BODY}</div></div><footer>{CHATTER * 9}</footer>""",
    "unnamed neighbours": f"""<div><p>{CHATTER}</p></div><div><div>{BODY}</div>
        <div><h3>About</h3><p>{CHATTER}</p></div></div><div>{f"<div><b>Ann</b><p>{CHATTER}</p></div>" * 3}</div>""",
    "other articles": f"<main><article>{BODY}</article><div>{f'<article><p>{CHATTER}</p></article>' * 3}</div></main>",
    "only teasers are articles": f"<div>{BODY}</div><div><article><h3>Next</h3><p>{CHATTER}</p></article></div>",
    "headed discussion": f"<main>{BODY}<section><h2>9 Comments</h2>{f'<p>{CHATTER}</p>' * 9}</section></main>",
    "title in a section": f"""<article><section><h1>A title</h1><p>{FIRST}<p>Yes</section>
        <section><p>{SECOND}</p></section></article>""",
    "title above the body": f"{MENU}<div><div><h1>A title</h1></div><div><p>{FIRST}<p>Yes<p>{SECOND}</div></div>",
    "title above a named body": f"""{MENU}<div><h1>A title</h1>
        <div itemprop="articleBody"><p>{FIRST}<p>Yes<p>{SECOND}</div></div>""",
    "site name as a title": f"<div><h1>Site</h1></div>{MENU}<article>{BODY.replace('h1', 'h2')}</article>",
}
FRAGMENTS = "< > </ <! <![ <!-- <? &# & ; = ' x 9 p li <p> </p> <a> </a> <td> </div> <div>".split()


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        terminals = [rng.randint(-6, 6) for _ in range(rng.randint(0, 7))]
        edges = [
            (a, b, rng.randint(0, 4))
            for a, b in combinations(range(len(terminals)), 2)
            if rng.random() < 0.4
        ]

        def cut_cost(sides):
            cut_capacity = sum(
                capacity for a, b, capacity in edges if sides[a] != sides[b]
            )
            return cut_capacity - sum(
                terminal for terminal, side in zip(terminals, sides) if side
            ), sum(sides)

        assert tuple(min_cut_source_side(terminals, edges)) == min(
            product([False, True], repeat=len(terminals)), key=cut_cost
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert BlockClassifier().main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_keeps_link_between_content_blocks_and_drops_isolated_link():
    link = "<p><a href='/'>the source</a></p>"
    assert (
        BlockClassifier().main_text(
            f"<article><p>{FIRST}</p><div>{link}</div></article>"
        )
        == FIRST
    )
    assert "the source" in BlockClassifier().main_text(
        f"<article><p>{FIRST}</p>{link}<p>{SECOND}</p></article>"
    )


def test_keeps_article_section_whose_heading_mentions_comments():
    page = f"<article>{BODY}<section><h2>Comments on the method</h2><p>{CHATTER}</p></section></article>"
    assert (
        BlockClassifier().main_text(page)
        == f"{EXPECTED_TEXT} Comments on the method {CHATTER}"
    )


def test_handles_html_entities_inline_markup_and_whitespace():
    page = "<article><p> Fish &amp;amp;\n\tchi<b>ps</b> &#8364;5<br>&lt;b&gt;</p><![odd]><ul><li>one<li>two"
    assert BlockClassifier().main_text(page) == "Fish &amp; chips €5 <b> one two"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_tolerates_malformed_html(fragments):
    text = BlockClassifier().main_text("<article>" + "".join(fragments))
    assert text == " ".join(text.split())


def test_classifier_fitted_on_semantic_markup_generalizes_to_plain_pages(spark):
    verse = "<div>" + "<div>short verse</div>" * 4 + "</div>"
    semantic_page = f"<article>{verse}</article><footer><p>{CHATTER}</p></footer>"
    plain_page = f"<div>{verse}</div><div><p>{CHATTER}</p></div>"
    fitted_classifier = BlockClassifier.fit(
        pages(spark, [(page_id, "", semantic_page) for page_id in range(200)])
    )
    assert (
        fitted_classifier.main_text(plain_page)
        == " ".join(["short verse"] * 4)
        != BlockClassifier().main_text(plain_page)
    )


def test_handles_edge_case_long_and_deeply_nested_pages(spark):
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", MENU, ""),
        (3, "u", LAYOUTS["semantic"], EXPECTED_TEXT),
        (3, "u", LAYOUTS["semantic"], EXPECTED_TEXT),
        (
            4,
            "u",
            f"<article>{'<p>word' * 30_000}</article>{MENU}",
            " ".join(["word"] * 30_000),
        ),
        (5, "u", f"<article>{'<div>' * 20_000}deep", "deep"),
        (6, "u", f"<article>&#{'9' * 5000}; &#{'0' * 5000}65;", "� A"),
    ]
    pages_df = pages(spark, [case[:3] for case in cases])
    extracted_df = extract_main_text(pages_df, BlockClassifier.fit(pages_df))
    assert to_multiset(extracted_df) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_default_classifier_and_no_rows(spark):
    assert BlockClassifier.fit(pages(spark, [])) == BlockClassifier()
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_job_extracts_articles_from_sample_pages(spark, small):
    expected = Counter()
    for page in read_table(spark, small, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page.page_id, page.url, text, len(text)] += 1
    assert to_multiset(main_texts(spark, small)) == expected
