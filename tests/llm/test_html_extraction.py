"""Test the minimum cut against brute force, and main text extraction on synthetic pages with varied layouts."""

import html
import random
import re
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featurekiln.llm import jobs
from featurekiln.llm.block_features import extract_page_features
from featurekiln.llm.html_blocks import parse_page
from featurekiln.llm.html_extraction import (
    DEFAULT_WEIGHTS,
    ZERO_WEIGHTS,
    extract_content_blocks,
    extract_main_text,
    fit_block_weights,
)
from featurekiln.llm.min_cut import minimum_cut
from tests.comparison import assert_same_rows, load_table
from tests.llm.composed_pages import composed_page
from tests.llm.samples import create_df

HEADLINE = "Otters return to the river"
FIRST_PARAGRAPH = "After forty years the first otters have been seen below the old mill, where the water runs clear again."
SHORT_PARAGRAPH = "Nobody expected it"
LAST_PARAGRAPH = "Wardens ask walkers to keep their dogs on a lead until the cubs have left the holt in late summer."
ARTICLE = [HEADLINE, FIRST_PARAGRAPH, SHORT_PARAGRAPH, LAST_PARAGRAPH]
HEAD_HTML = f"<head><title>{HEADLINE} | Daily</title><style>p{{}}</style><script>var s='</p><p>no';</script></head>"
PARAGRAPHS_HTML = (
    f"<p>{FIRST_PARAGRAPH}</p><p>{SHORT_PARAGRAPH}</p><p>{LAST_PARAGRAPH}</p>"
)
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
COMMENT_TEXT = (
    "I walked there every day as a child and never saw one, so I find this rather hard to believe. "
    * 3
)
H1 = f"<h1>{HEADLINE}</h1>"
TALK = f"<p>{COMMENT_TEXT}</p>"
COMMENTS_HTML = f"<div><b>Sam</b>{TALK}</div>" * 6

LAYOUTS = {
    "semantic": f"""
        <header><h1>Daily</h1><nav>{MENU_HTML}</nav></header>
        <main><article><header>{H1}</header>{PARAGRAPHS_HTML}<footer>Filed under nature.</footer></article>
        <aside>{TALK}</aside></main><footer>{COMMENT_TEXT}</footer>""",
    "named divs": f"""
        <div id="top-bar" class="mainMenu">{MENU_HTML}</div><div class="cookie_note">{COMMENT_TEXT}</div>
        <div class="wrap has-sidebar"><div class="post">{H1}<div class="post-body">{PARAGRAPHS_HTML}</div></div>
        <div id="sidebar"><p>{COMMENT_TEXT}<p>{COMMENT_TEXT}</div></div>""",
    "meaningless names": f'<div class="a1">{MENU_HTML}</div><div class="b2">{H1}{PARAGRAPHS_HTML}</div><div class="c3">{TALK}</div>',
    "long loose notices": f"""
        <div class="a1">{TALK}</div><div class="a2">{TALK}</div><div class="b2"><h2>{HEADLINE}</h2>{PARAGRAPHS_HTML}</div>
        <div class="c3">{COMMENT_TEXT}</div>""",
    "unnamed comments": f"<div>{H1}{PARAGRAPHS_HTML}</div><div>{COMMENTS_HTML}</div>",
    "unnamed comments inside": f"<nav>{MENU_HTML}</nav><article>{H1}{PARAGRAPHS_HTML}<div>{COMMENTS_HTML}</div></article>",
    "unnamed box in main": f"<main><div>{H1}{PARAGRAPHS_HTML}</div><div>{TALK}{TALK}</div></main>",
    "comments inside": f'<article>{H1}{PARAGRAPHS_HTML}<section id="comments">'
    + f"<article>{TALK}</article>" * 9,
    "comments under a heading": f"<article>{H1}{PARAGRAPHS_HTML}<h3>2 comments</h3>{TALK}{TALK}</article>",
    "insets": f"""
        <article>{H1}<p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{COMMENT_TEXT}</div><p>{SHORT_PARAGRAPH}</p><div class="x7">Buy boots.</div>
        <form>{TALK}<button>Go</button></form><p>{LAST_PARAGRAPH}</p><p hidden>Secret</p>{MENU_HTML}</article>""",
    "table": f"""
        <table><tr><td>{MENU_HTML}<td><h2>{HEADLINE}</h2>{FIRST_PARAGRAPH}<br><br>{SHORT_PARAGRAPH}<br>{LAST_PARAGRAPH}<tr><td>&copy; Daily</table>""",
    "flat": f"{MENU_HTML}{H1}{PARAGRAPHS_HTML}<p>&copy; 2020 Daily. All rights reserved.</p>",
    "divs as paragraphs": f"<div>{MENU_HTML}</div><div>{H1}<div>{FIRST_PARAGRAPH}</div><div>{SHORT_PARAGRAPH}</div><div>{LAST_PARAGRAPH}</div></div>",
    "one big form": f'<form id="page"><div class="nav">{MENU_HTML}</div><div>{H1}{PARAGRAPHS_HTML}</div></form>',
    "misnamed wrapper": f'<div class="sidebar-left"><article><h2>{HEADLINE}</h2>{PARAGRAPHS_HTML}</article>{MENU_HTML}</div>',
    "split body": f"""
        <nav>{MENU_HTML}</nav>{H1}<div class="part"><p>{FIRST_PARAGRAPH}<p>{SHORT_PARAGRAPH}</div><div class="promo">{COMMENT_TEXT}</div>
        <div class="part"><p>{LAST_PARAGRAPH}</div>""",
    "sections": f"""
        <article>{H1}<section id="social-life"><p>{FIRST_PARAGRAPH}<p>{SHORT_PARAGRAPH}</section><section><p>{LAST_PARAGRAPH}</section></article>""",
    "list and table": f"""
        <div>{MENU_HTML}</div><div>{H1}<blockquote><p>{FIRST_PARAGRAPH}</blockquote><ul><li>Nobody</ul>
        <table><tr><td>expected<td>it</table><pre>{LAST_PARAGRAPH}</pre></div>""",
    "linked line": f'<article>{H1}<P>{FIRST_PARAGRAPH}<P><a href="/x">{SHORT_PARAGRAPH}</a><P><b>{LAST_PARAGRAPH}</article><div>{MENU_HTML}</div>',
    "bare comments": f'<div class="a">{H1}{PARAGRAPHS_HTML}</div><div class="b">{f"<div class=c>{TALK}</div>" * 8}</div>',
    "comments as lines": f"<div>{H1}{PARAGRAPHS_HTML}</div><div>{f'<p><b>Sam</b>: {COMMENT_TEXT}<a href=#r>Reply</a>' * 8}</div>",
    "comments as articles": f"<div>{MENU_HTML}</div><div>{H1}{PARAGRAPHS_HTML}</div><div>{f'<article>{TALK}</article>' * 4}</div>",
    "long replies in main": f"<main><article>{H1}{PARAGRAPHS_HTML}</article>{f'<article>{TALK * 5}</article>' * 2}</main>",
    "linked site name": f"""
        <div><h1><a href="/">Daily</a></h1>{MENU_HTML}</div><div><h2>{HEADLINE}</h2>{PARAGRAPHS_HTML}</div>
        <div><h3>About</h3>{TALK}{TALK}</div>""",
    "inline adverts": f"""
        <article>{H1}<p>{FIRST_PARAGRAPH}<span class="advert">Buy boots.</span></p><ins class="ad-unit">Buy hats.</ins>
        <p>{SHORT_PARAGRAPH}</p><div aria-label="Advertisement">{TALK}</div><p>{LAST_PARAGRAPH}</p></article>""",
    "custom elements": f"""
        <site-header>{MENU_HTML}</site-header><cookie-banner>{TALK}</cookie-banner>{H1}<p>{FIRST_PARAGRAPH}
        <p>Nobody <x-word>expected</x-word> it<p>{LAST_PARAGRAPH}</p><site-footer>{TALK}</site-footer>""",
    "names in German": f"""
        <div id="kopf">{MENU_HTML}</div><div id="inhalt">{H1}{PARAGRAPHS_HTML}<div class="werbung">{TALK}</div></div>
        <div id="kommentare">{TALK * 5}</div>""",
    "body with a sharing class": f'<nav>{MENU_HTML}</nav><article>{H1}<div class="post-body share-enabled">{PARAGRAPHS_HTML}</div>',
    "body with a legal class": f'<nav>{MENU_HTML}</nav><div>{H1}<div class="legal-text">{PARAGRAPHS_HTML}</div></div>',
    "side by side": f'<article>{H1}<p>{FIRST_PARAGRAPH}</p><div class="side-by-side"><p>{SHORT_PARAGRAPH}<p>{LAST_PARAGRAPH}</div></article>',
    "lead in the header": f"<article><header>{H1}<p>{FIRST_PARAGRAPH}</p></header><p>{SHORT_PARAGRAPH}<p>{LAST_PARAGRAPH}</article>",
    "notice inside": f"<article>{H1}<p>{FIRST_PARAGRAPH}<p>We use cookies to improve this site.<p>{SHORT_PARAGRAPH}<p>{LAST_PARAGRAPH}</article>",
    "one unnamed comment": f"<article>{H1}{PARAGRAPHS_HTML}<div><b>Sam</b>{TALK}</div></article>",
}
# Article bodies that must be extracted in full, even though parts of them resemble user comments.
WHOLE_ARTICLES = {
    "short sections": f"<section><h4>Diet</h4><p>{FIRST_PARAGRAPH}</p></section><section><h4>Range</h4><p>{LAST_PARAGRAPH}</p></section>",
    "steps": "<ol>"
    + "".join(
        f"<li><h4>Step {step}</h4><p>{LAST_PARAGRAPH}</p></li>" for step in range(4)
    )
    + "</ol>",
    "interview": f"<div><b>Kim</b><p>{FIRST_PARAGRAPH}</p></div><div><b>Noor</b><p>{LAST_PARAGRAPH}</p></div>"
    * 3,
    "responses": f"<h2>Responses</h2><p>{FIRST_PARAGRAPH}</p><h2>Outlook</h2><p>{LAST_PARAGRAPH}</p>",
    "comments": f"<h2>Comments</h2><p>{FIRST_PARAGRAPH}</p><h2>Outlook</h2><p>{LAST_PARAGRAPH}</p>",
    "closing discussion": f"<h2>Discussion</h2><p>{FIRST_PARAGRAPH}</p><p>{LAST_PARAGRAPH}</p>",
}


def brute_force_labels(
    gains: list[int], edges: list[tuple[int, int, int]]
) -> list[bool]:
    def score_labels(labels):
        cut_cost = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return sum(
            gain for gain, label in zip(gains, labels) if label
        ) - cut_cost, -sum(labels)

    return list(max(product([False, True], repeat=len(gains)), key=score_labels))


@pytest.mark.parametrize("seed", range(40))
def test_minimum_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    gains = [rng.randint(-9, 9) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 5)) for _ in range(14)]
    assert minimum_cut(gains, edges) == brute_force_labels(gains, edges)


def test_extracted_blocks_match_brute_force_labels():
    small_pages = [
        page
        for page in [*LAYOUTS.values(), *dict(map(composed_page, range(300)))]
        if len(parse_page(page).blocks) < 12
    ]
    assert len(small_pages) > 30
    for page in small_pages:
        labels = brute_force_labels(
            *DEFAULT_WEIGHTS.graph(extract_page_features(parse_page(page)))
        )
        assert extract_content_blocks(page) == [
            block.text
            for block, is_content in zip(parse_page(page).blocks, labels)
            if is_content
        ]


def test_default_weights_match_fit_on_synthetic_pages(spark):
    pages_df = create_df(
        spark,
        [(seed, *composed_page(seed)) for seed in range(1000)],
        "page_id int, html string, main string",
    )
    fitted_weights = fit_block_weights(pages_df, "main", prior=ZERO_WEIGHTS)
    assert [*fitted_weights.features, *fitted_weights.ties] == pytest.approx(
        [*DEFAULT_WEIGHTS.features, *DEFAULT_WEIGHTS.ties], abs=0.01
    )


def test_edge_weights_reduce_classification_errors():
    def count_incorrect_pages(weights) -> int:
        holdout_pages = map(composed_page, range(1000, 2000))
        return sum(
            " ".join(extract_content_blocks(page, weights)) != main_text
            for page, main_text in holdout_pages
        )

    assert count_incorrect_pages(DEFAULT_WEIGHTS) < min(
        150,
        0.75 * count_incorrect_pages(DEFAULT_WEIGHTS._replace(ties=ZERO_WEIGHTS.ties)),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert " ".join(
        extract_content_blocks(f"<html>{HEAD_HTML}<body>{LAYOUTS[layout]}")
    ) == " ".join(ARTICLE)


@pytest.mark.parametrize(
    "introduction", ["", PARAGRAPHS_HTML], ids=["bare", "introduced"]
)
@pytest.mark.parametrize("body", WHOLE_ARTICLES)
def test_article_content_is_not_misclassified_as_comments(introduction, body):
    article = f"<article>{H1}{introduction}{WHOLE_ARTICLES[body]}</article>"
    expected = [block.text for block in parse_page(article).blocks]
    assert (
        extract_content_blocks(
            f"<nav>{MENU_HTML}</nav>{article}<footer>{TALK}</footer>"
        )
        == expected
    )


@pytest.mark.parametrize(
    "body",
    ['<div class="story-body">{}</div>', "<article>{}</article>", "<main>{}</main>"],
)
def test_extracts_body_after_long_introduction(body):
    page = f"<nav>{MENU_HTML}</nav><div><div>{H1}{PARAGRAPHS_HTML}</div>{body.format(TALK * 6)}</div>"
    assert extract_content_blocks(page) == [*ARTICLE, *[COMMENT_TEXT.strip()] * 6]


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<article><p>\n a&amp;b &lt;i&gt; caf&eacute;&#x21; &amp;amp;\t un<em>broken</em><!-- c -->.<br>next </p>"
    assert extract_content_blocks(page + "<pre>x\n  y</pre>") == [
        "a&b <i> café! &amp; unbroken. next",
        "x y",
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall(
                    r"<[^>]*>|[^<]{1,9}", HEAD_HTML + "".join(LAYOUTS.values())
                ),
                "<![x",
                "&#",
                "<",
                "\x00",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(parts):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_content_blocks("".join(parts))
    )


def test_large_and_deeply_nested_pages_are_not_truncated():
    start_time = time.process_time()
    assert (
        len(extract_content_blocks(f"<article>{PARAGRAPHS_HTML * 10_000}</article>"))
        == 30_000
    )
    assert (
        extract_content_blocks(
            "<div><span>" * 20_000 + PARAGRAPHS_HTML + "</i>" * 20_000
        )
        == ARTICLE[1:]
    )
    assert extract_content_blocks(f"<p>a &#{'9' * 5000}; b</p>") == ["a � b"]
    assert time.process_time() - start_time < 20


def test_handles_edge_case_rows_and_empty_inputs(cramped):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        *[(LAYOUTS["semantic"], " ".join(ARTICLE))] * 2,
    ]
    schema = "page_id bigint, html string, text int"
    pages_df = create_df(cramped, [(None, page, 7) for page, _ in cases], schema)
    assert_same_rows(extract_main_text(pages_df).select("html", "text"), cases)
    assert fit_block_weights(create_df(cramped, [], schema), "text") == DEFAULT_WEIGHTS
    assert extract_main_text(create_df(cramped, [], schema)).collect() == []


def test_job_extracts_exact_article_text(spark, medium_dir):
    expected = []
    for page in load_table(medium_dir, "pages").itertuples():
        article_html = re.search("(?s)<article>(.*)</article>", page.html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(jobs.main_texts(spark, medium_dir).drop("n_blocks"), expected)
