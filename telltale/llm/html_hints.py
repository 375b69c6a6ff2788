"""Heuristics that infer an element's role from tags, attributes and headings, and weight its score accordingly."""

import re

from telltale.llm.html_tree import Element

FURNITURE = 0.02
DOUBTFUL = 0.5
NEUTRAL = 1.0
CONTENT = 2.0

# Tags, and words in class, id and role attributes, that indicate boilerplate or article content.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
COMMENT_WORDS = set("comment comments replies reply".split())
BOILERPLATE_WORDS = COMMENT_WORDS | set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog disclaimer footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo sidebar signup sponsor sponsored subscribe toolbar topbar
    """.split()
)
# Words that label article content as often as boilerplate.
AMBIGUOUS_WORDS = set(
    "discussion header recommended related share sharing social widget".split()
)
CONTENT_TAGS = {"article", "main"}
CONTENT_WORDS = set("article body content entry main post story text".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "comments-open" describe an element's context, topic or state, not its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_]\S+|\bcomments?[-_](?:closed|open)\b"
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(\d+|no|one|readers?'?|user) (comments?|repl(y|ies)|responses?|thoughts)( (on|to) .*)?\W*"
    r"|(comments|replies|responses) ?\(\d+\)|(add|leave|post) a (comment|reply)\W*"
)


def get_hint_weight(element: Element, in_article: bool) -> float:
    """Return one of the four hint weights. A header inside an article is treated as part of that article."""
    if element.tag in ("body", "html"):
        return NEUTRAL
    if element.tag == "main":
        return CONTENT
    words = _extract_name_words(element, "class", "id", "role")
    # A section's id is usually derived from its title, which could legitimately be "Advertising".
    title_words = (
        _extract_name_words(element, "id") - COMMENT_WORDS
        if element.tag == "section"
        else set()
    )
    if element.tag == "header" and in_article and words.isdisjoint(BOILERPLATE_WORDS):
        return NEUTRAL
    if element.tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
        words - title_words
    ):
        return FURNITURE
    if not (words.isdisjoint(AMBIGUOUS_WORDS) and words.isdisjoint(BOILERPLATE_WORDS)):
        return DOUBTFUL
    return (
        CONTENT
        if element.tag in CONTENT_TAGS or not words.isdisjoint(CONTENT_WORDS)
        else NEUTRAL
    )


def is_comments_heading(heading: str, starts_standalone_container: bool) -> bool:
    """Return whether a heading introduces a comment section.

    A bare "Comments" may be an article subheading, so it only counts at the start of a container outside an article.
    """
    return (
        bool(COMMENTS_HEADING_PATTERN.fullmatch(heading))
        or starts_standalone_container
        and heading.lower().rstrip(":") in COMMENT_WORDS
    )


def may_wrap_article(element: Element, has_title: bool) -> bool:
    """Return whether apparent boilerplate could be a layout wrapper, e.g. a page-wide form or "content-sidebar-wrap"."""
    words = _extract_name_words(element, "class", "id", "role")
    has_content_hint = words.isdisjoint(COMMENT_WORDS) and not words.isdisjoint(
        CONTENT_WORDS
    )
    return element.tag in ("div", "form") and (has_title or has_content_hint)


def _extract_name_words(element: Element, *attributes: str) -> set[str]:
    attr_text = " ".join(
        value for name, value in element.attributes.items() if name in attributes
    )
    return (
        {
            word.lower()
            for word in NAME_WORD_PATTERN.findall(
                MODIFIER_CLASS_PATTERN.sub("", attr_text)
            )
        }
        if attr_text
        else set()
    )
