"""Extract the main text of web pages by scoring their element trees.

Paragraphs are scored by length and comma count, and their points propagate to their ancestors. Tag and
attribute hints only weight these points. They never remove content on their own, and do not apply to
inline elements or headings.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from telltale.llm.batches import map_texts
from telltale.llm.columns import with_generated_column
from telltale.llm.html_hints import (
    CONTENT_TAGS,
    FURNITURE,
    NEUTRAL,
    is_comments_heading,
    get_hint_weight,
    may_wrap_article,
)
from telltale.llm.html_tree import HEADING_TAGS, Element, PageTree

FULL_PARAGRAPH_CHARS = 25
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.4
MENU_LINK_DENSITY = 0.75
# Minimum mean paragraph score, adjusted for weight and link density, to keep a down-weighted element in an article.
STRONG_SCORE_THRESHOLD = 0.5
# Score that boilerplate must exceed to be selected as the article when the page has no better candidate.
MIN_SCORE = 0.1
# Elements that are always part of a larger text.
INNER_TAGS = set("blockquote dd dl figure li ol pre ul".split())


@dataclass
class Paragraph:
    owner: Element
    text: str
    points: float


@dataclass
class ElementStats:
    """Scoring statistics for an element. Counts, ``prose_points`` and ``has_`` flags cover its whole subtree.

    ``context`` is the lowest weight among its ancestors, and ``opening`` is its first paragraph.
    """

    in_link: bool
    has_main: bool
    has_title: bool
    has_blocks: bool = False
    opening: Paragraph | None = None
    in_article: bool = False
    in_code: bool = False
    weight: float = NEUTRAL
    context: float = NEUTRAL
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    n_prose: int = 0
    prose_points: float = 0.0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def score(self) -> float:
        return self.points * self.weight * self.context * (1 - self.link_density)


def extract_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Add ``text``: the article blocks of each full ``html`` page, joined by ``separator`` in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space. Malformed,
    deeply nested or truncated markup is parsed on a best-effort basis. A null or empty page, or one without
    an article, yields an empty string. Ties go to the first container. Rows are processed independently,
    without a shuffle. Other columns pass through, and an existing ``text`` column is replaced.
    """
    texts = map_texts(
        col("html"),
        pa.string(),
        lambda batch: [separator.join(extract_main_blocks(html)) for html in batch],
    )
    return with_generated_column(pages, "text", texts)


def extract_main_blocks(html: str) -> list[str]:
    """Return the text blocks of the highest-scoring container and the siblings that continue it."""
    stats_by_element, paragraphs = score_tree(PageTree(html))
    best = _find_best_container(stats_by_element)
    if best is None:
        return []
    selected = _expand_to_siblings(best, stats_by_element)
    for element, stats in stats_by_element.items():
        if (
            element.parent in selected
            and not _is_menu(element, stats)
            and not _is_boilerplate(stats)
        ):
            selected.add(element)
    return [paragraph.text for paragraph in paragraphs if paragraph.owner in selected]


def score_tree(tree: PageTree) -> tuple[dict[Element, ElementStats], list[Paragraph]]:
    """Return per-element statistics and the scored paragraphs, both in document order."""
    stats_by_element: dict[Element, ElementStats] = {}
    for element in tree.elements:
        is_link = element.tag == "a" and "href" in element.attributes
        is_main = element.tag == "main" or element.attributes.get("role") == "main"
        in_link = is_link or bool(
            element.parent and stats_by_element[element.parent].in_link
        )
        stats_by_element[element] = ElementStats(
            in_link, has_main=is_main, has_title=element.tag == "h1"
        )
    paragraphs = _collect_paragraphs(tree, stats_by_element)
    _aggregate_subtree_stats(tree, stats_by_element)
    _assign_weights(tree, stats_by_element)
    for paragraph in paragraphs:
        _propagate_score(paragraph, stats_by_element)
    return stats_by_element, paragraphs


def _collect_paragraphs(
    tree: PageTree, stats_by_element: dict[Element, ElementStats]
) -> list[Paragraph]:
    paragraphs = []
    for block in tree.blocks:
        text = " ".join("".join(fragment for _, fragment in block.pieces).split())
        if not text:
            continue
        points = (
            min(len(text) / FULL_PARAGRAPH_CHARS, 1)
            + text.count(",")
            + min(len(text) // 100, 3)
        )
        paragraphs.append(Paragraph(block.owner, text, points))
        link_lengths = [
            len(fragment.strip())
            for parent, fragment in block.pieces
            if stats_by_element[parent].in_link
        ]
        stats = stats_by_element[block.owner]
        stats.chars += len(text)
        stats.link_chars += min(sum(link_lengths), len(text))
        stats.links += len(link_lengths)
        if block.owner.tag not in HEADING_TAGS:
            stats.n_prose += 1
            stats.prose_points += points
        ancestor = block.owner
        while ancestor and not stats_by_element[ancestor].opening:
            stats_by_element[ancestor].opening, ancestor = (
                paragraphs[-1],
                ancestor.parent,
            )
    return paragraphs


def _aggregate_subtree_stats(
    tree: PageTree, stats_by_element: dict[Element, ElementStats]
) -> None:
    for element in reversed(tree.elements[1:]):
        stats = stats_by_element[element]
        parent_stats = stats_by_element[element.parent]
        stats.has_main |= element.tag == "article" and stats.has_title
        parent_stats.has_main |= stats.has_main
        parent_stats.has_title |= stats.has_title
        parent_stats.has_blocks |= stats.has_blocks or element.block is element
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.links += stats.links
        parent_stats.n_prose += stats.n_prose
        parent_stats.prose_points += stats.prose_points


def _assign_weights(
    tree: PageTree, stats_by_element: dict[Element, ElementStats]
) -> None:
    """Assign each element its hint weight.

    A heading such as "3 Comments" marks all following siblings as boilerplate. Negative hints are ignored
    on wrappers that contain most of the prose.
    """
    page_points = stats_by_element[tree.elements[0]].prose_points
    comment_containers = set()
    for element in tree.elements[1:]:
        stats = stats_by_element[element]
        parent_stats = stats_by_element[element.parent]
        stats.context = min(parent_stats.context, parent_stats.weight)
        stats.in_article = parent_stats.in_article or element.parent.tag in CONTENT_TAGS
        stats.in_code = parent_stats.in_code or element.tag in ("code", "pre")
        is_heading = element.tag in HEADING_TAGS
        if is_heading and stats.opening and not stats.has_title:
            if is_comments_heading(
                stats.opening.text,
                parent_stats.opening is stats.opening and not stats.in_article,
            ):
                comment_containers.add(element.parent)
        if element.parent in comment_containers:
            stats.weight = FURNITURE
        elif (stats.has_blocks or element.block is element) and not (
            is_heading or stats.in_code
        ):
            stats.weight = get_hint_weight(element, stats.in_article)
        if stats.weight < NEUTRAL and 3 * stats.prose_points > page_points:
            if (
                stats.has_main
                or 2 * stats.prose_points > page_points
                and may_wrap_article(element, stats.has_title)
            ):
                stats.weight = NEUTRAL


def _propagate_score(
    paragraph: Paragraph, stats_by_element: dict[Element, ElementStats]
) -> None:
    ancestor = paragraph.owner
    stats = stats_by_element[paragraph.owner]
    path_weight = NEUTRAL
    if not (
        stats.has_blocks
        or stats.weight > NEUTRAL
        or ancestor.tag in ("body", "html", "td")
    ):
        ancestor = ancestor.parent.block
        path_weight = stats.weight
    for level_weight in ANCESTOR_SCORE_WEIGHTS:
        if ancestor:
            stats_by_element[ancestor].points += (
                level_weight * path_weight * paragraph.points
            )
            ancestor, path_weight = ancestor.parent, min(
                path_weight, stats_by_element[ancestor].weight
            )


def _find_best_container(
    stats_by_element: dict[Element, ElementStats],
) -> Element | None:
    def is_candidate(element: Element, stats: ElementStats) -> bool:
        min_score = MIN_SCORE if FURNITURE in (stats.weight, stats.context) else 0
        return stats.score > min_score and not _is_menu(element, stats)

    candidates = [
        element
        for element, stats in stats_by_element.items()
        if is_candidate(element, stats)
    ]
    if not candidates:
        return None
    best = ancestor = max(
        candidates, key=lambda element: stats_by_element[element].score
    )
    while (
        ancestor.parent
        and ancestor.tag != "article"
        and not _is_boilerplate(stats_by_element[ancestor])
    ):
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        return ancestor
    while best.tag in INNER_TAGS:
        best = best.parent
    # Move up through wrappers that add no text, since they may have siblings that continue the article.
    while (
        best.parent
        and stats_by_element[best.parent].chars == stats_by_element[best].chars
        and stats_by_element[best].weight >= NEUTRAL
    ):
        best = best.parent
    return best


def _expand_to_siblings(
    best: Element, stats_by_element: dict[Element, ElementStats]
) -> set[Element]:
    """Return the container, the siblings that continue it, and the headings directly preceding any of them."""
    selected, next_sibling = {best}, None
    for sibling in reversed(
        [
            element
            for element, stats in stats_by_element.items()
            if element.parent is best.parent and stats.chars
        ]
    ):
        is_section_heading = (
            sibling.tag in HEADING_TAGS
            and next_sibling in selected
            and not stats_by_element[next_sibling].has_title
        )
        if is_section_heading or _is_continuation(sibling, best, stats_by_element):
            selected.add(sibling)
        next_sibling = sibling
    return selected


def _is_continuation(
    sibling: Element, best: Element, stats_by_element: dict[Element, ElementStats]
) -> bool:
    stats = stats_by_element[sibling]
    if stats.link_density >= 0.25 or _is_boilerplate(stats):
        return False
    has_high_score = stats.score >= SIBLING_SCORE_RATIO * stats_by_element[best].score
    if best.tag in CONTENT_TAGS:
        return has_high_score and sibling.tag == best.tag
    same_class = sibling.attributes.get("class", "") == best.attributes.get("class")
    same_heading_level = (
        stats.opening.owner.tag
        == stats_by_element[best].opening.owner.tag
        in HEADING_TAGS - {"h1"}
    )
    is_similar = sibling.tag == best.tag and (same_class or same_heading_level)
    return has_high_score or is_similar or sibling.tag == "p" and stats.chars > 80


def _is_menu(element: Element, stats: ElementStats) -> bool:
    return (
        element.tag != "p"
        and stats.links > 1
        and stats.link_density >= MENU_LINK_DENSITY
    )


def _is_boilerplate(stats: ElementStats) -> bool:
    """Return whether a down-weighted element's points and link density confirm that it is boilerplate.

    An ambiguous element is kept if it contains the title or only headings.
    """
    if (
        stats.weight >= NEUTRAL
        or stats.weight > FURNITURE
        and (stats.has_title or not stats.n_prose)
    ):
        return False
    return stats.prose_points * stats.weight * (
        1 - stats.link_density
    ) < STRONG_SCORE_THRESHOLD * max(stats.n_prose, 1)
