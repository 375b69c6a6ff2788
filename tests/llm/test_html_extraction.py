"""Tests for main-text extraction from synthetic HTML pages, some deliberately malformed."""

import html
import random
import re

import pytest

from telltale.llm.html_extraction import (
    extract_main_text,
    extract_main_blocks,
    score_tree,
)
from telltale.llm.html_tree import PageTree
from telltale.llm.queries import main_texts, read_table
from telltale.plans.pinned import create_local_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import make_prose, with_placeholder_columns

ARTICLE_PARAGRAPHS = [
    make_prose(seed, 60).replace(" the", ", the") for seed in range(4)
]
FIRST, SECOND = (
    "".join(f"<p>{text}</p>" for text in half)
    for half in (ARTICLE_PARAGRAPHS[:2], ARTICLE_PARAGRAPHS[2:])
)
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{make_prose(i, 8)}</a>' for i in range(30))
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{make_prose(9, 200)}, and, more,</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{MENU_HTML}</div><div><div>{FIRST}{SECOND}</div></div><div><p>All rights reserved.</p></div>",
        f"<header><h1>Site</h1></header><article>{FIRST}<aside>{BOILERPLATE_HTML}</aside>{SECOND}{MENU_HTML}</article><p>Bye</p>",
        f'<main>{FIRST}<div class="adSlot">{BOILERPLATE_HTML}</div>{SECOND}<div id="comments"><article>{BOILERPLATE_HTML * 5}</div>',
        f'<div class="part">{FIRST}</div><div class="cookie-notice">{BOILERPLATE_HTML}</div><div class="part">{SECOND}</div>',
        f'<div class="content-sidebar-wrap"><div>{FIRST}{SECOND}</div><h2>More</h2>{MENU_HTML}</div>',
        f'<body class="has-sidebar"><form><nav>{MENU_HTML}</nav><main>{FIRST}{SECOND}</main></form><footer>{BOILERPLATE_HTML}',
        f"<table><tr><td>{MENU_HTML}<td>{FIRST}<form>{BOILERPLATE_HTML}</form><div hidden>{BOILERPLATE_HTML}</div>{SECOND}</table>",
        f'<article><section>{FIRST}</section><script>"</p><p>no"</script><section>{SECOND}</section></arti',
    ],
    ids=[
        "unmarked",
        "semantic",
        "comments",
        "siblings",
        "wrapper",
        "page-wide form",
        "table",
        "sections",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_blocks(page) == ARTICLE_PARAGRAPHS


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f'<div>{FIRST}{SECOND}</div><div class="text-muted">Photo credit</div>',
            ARTICLE_PARAGRAPHS,
        ),
        (
            f'<h1>Title</h1><article class="post comments-open">{FIRST}{SECOND}</article>',
            ["Title", *ARTICLE_PARAGRAPHS],
        ),
        (
            f'<article><section id="related-work">{FIRST}</section><section id="discussion">{SECOND}</section>',
            ARTICLE_PARAGRAPHS,
        ),
        (
            f'<article>{FIRST}<section id="advertising">{SECOND}</section><p class="share">Share this</p>',
            ARTICLE_PARAGRAPHS,
        ),
        (
            f'<article><h2 class="section-header">Part</h2>{FIRST}{SECOND}</article>',
            ["Part", *ARTICLE_PARAGRAPHS],
        ),
        (
            f"<article><header><h1>Title</h1><p>Lead</p></header>{FIRST}{SECOND}</article>",
            ["Title", "Lead", *ARTICLE_PARAGRAPHS],
        ),
        (
            f'{FIRST}<p>The <a class="related ad" href=x>Treaty</a> was signed',
            [*ARTICLE_PARAGRAPHS[:2], "The Treaty was signed"],
        ),
        (
            f"<div>{FIRST}{SECOND}</div><div><h3>3 Comments</h3>{BOILERPLATE_HTML * 9}</div>",
            ARTICLE_PARAGRAPHS,
        ),
        (
            f"<article>{FIRST}{SECOND}<h2>Leave a Reply</h2>{BOILERPLATE_HTML}</article>",
            ARTICLE_PARAGRAPHS,
        ),
        (
            f"<article>{FIRST}<h2>Comments</h2>{SECOND}</article>",
            [*ARTICLE_PARAGRAPHS[:2], "Comments", *ARTICLE_PARAGRAPHS[2:]],
        ),
        (
            f'<div class="sponsored">{FIRST}{SECOND}</div><nav>{MENU_HTML}</nav>',
            ARTICLE_PARAGRAPHS,
        ),
        (
            f"<div>{FIRST}{SECOND}</div><div><h3>Comments</h3>{BOILERPLATE_HTML * 3}</div>",
            ARTICLE_PARAGRAPHS,
        ),
        (
            f"<div><p>Intro:</p><ul><li>{'<li>'.join(ARTICLE_PARAGRAPHS)}</ul><p>End.</p></div>{MENU_HTML}",
            ["Intro:", *ARTICLE_PARAGRAPHS, "End."],
        ),
        (
            f"<div><h2>A</h2>{FIRST}{SECOND}</div><div><h2>B</h2><p>End.</p></div>{MENU_HTML}",
            ["A", *ARTICLE_PARAGRAPHS, "B", "End."],
        ),
        (
            f'<article>{FIRST}<pre><div class="comment">// note</div></pre></article>',
            [*ARTICLE_PARAGRAPHS[:2], "// note"],
        ),
    ],
    ids=range(15),
)
def test_extracts_article_despite_misleading_or_missing_classes_and_ids(page, blocks):
    assert extract_main_blocks(page) == blocks


@pytest.mark.parametrize("seed", range(25))
def test_scores_match_recursive_reference(seed):
    rng = random.Random(seed)
    weights = {"": 1, "plain": 1, "story": 2, "related": 0.5, "advert": 0.02}
    expected = []

    def build_subtree(depth, ancestor_damping):
        """Return a random element's markup, text length, link text length and points propagated at each distance."""
        class_name = rng.choice(list(weights))
        damping = min(weights[class_name], 1)
        if depth and rng.random() < 0.2 * depth:
            text = "x" * rng.randint(1, 500) + "," * rng.randrange(4)
            link = "y" * rng.choice([0, 0, 40])
            length = len(text + link)
            points = min(length / 25, 1) + text.count(",") + min(length // 100, 3)
            return (
                f"<p>{text}<a href=z>{link}</a></p>",
                length,
                len(link),
                [(0, points, 1)],
            )
        index = len(expected)
        expected.append(None)
        children = [
            build_subtree(depth + 1, min(ancestor_damping, damping))
            for _ in range(rng.randint(1, 3))
        ]
        inner_html, lengths, link_lengths, child_contributions = zip(*children)
        contributions = [
            entry
            for entries in child_contributions
            for entry in entries
            if entry[0] < 5
        ]
        points = sum(
            value * factor / (1, 2, 6, 9, 12)[distance]
            for distance, value, factor in contributions
        )
        expected[index] = (
            points
            * weights[class_name]
            * ancestor_damping
            * (1 - sum(link_lengths) / sum(lengths))
        )
        propagated = [
            (distance + 1, value, min(factor, damping))
            for distance, value, factor in contributions
        ]
        return (
            f'<div class="{class_name}">{"".join(inner_html)}</div>',
            sum(lengths),
            sum(link_lengths),
            propagated,
        )

    element_stats, _ = score_tree(PageTree(build_subtree(0, 1)[0]))
    assert [
        stats.score for element, stats in element_stats.items() if element.tag == "div"
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<h1>A&amp;&#233;</h1><p><b>x\n y<br>z<p>un<i>cut</i> <a href=x>link</a>",
            ["A&é", "x y z", "uncut link"],
        ),
        (f"<nav>{MENU_HTML}</nav><footer>Only furniture.</footer>", []),
        (MENU_HTML, []),
        ("bare text", ["bare text"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "<p>a<![if x]><!-- b --> &#" + "9" * 5000 + ";</x></p></p></html>",
            ["a \N{REPLACEMENT CHARACTER}"],
        ),
        ("<div><article>tie</article></div><div><article>eit</article></div>", ["tie"]),
    ],
    ids=[
        "inline markup",
        "no article",
        "links only",
        "no markup",
        "deep",
        "hostile",
        "tie",
    ],
)
def test_handles_edge_case_pages(page, blocks):
    assert extract_main_blocks(page) == blocks


@pytest.mark.parametrize("count", [0, 5])
def test_handles_null_duplicate_and_long_pages_with_column_name_collision(spark, count):
    pages = [
        (None, ""),
        ("", ""),
        *[("<p>a<p>b", "a\nb")] * 2,
        (FIRST * 2000, "\n".join(ARTICLE_PARAGRAPHS[:2] * 2000)),
    ]
    pages_df = with_placeholder_columns(
        create_local_table(spark, [row[:1] for row in pages[:count]], "html string"),
        "text",
    )
    assert_same_rows(extract_main_text(pages_df), pages[:count])


def test_query_returns_article_text_for_each_page(spark, data_dir):
    def extract_article(page):
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = collect_rows(read_table(spark, f"{data_dir}/sf0.1", "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_same_rows(main_texts(spark, f"{data_dir}/sf0.1"), expected)
