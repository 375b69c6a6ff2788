"""A lenient HTML parser that builds an element tree and groups the page's text into blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by their role in text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
UNFINISHED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. ``block`` is the element itself if block-level, otherwise its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    block: "Element | None" = None
    depth: int = 0
    invisible: bool = False


@dataclass
class TextBlock:
    """Text between two block boundaries, stored as (parent element, text fragment) pairs."""

    owner: Element
    pieces: list[tuple[Element, str]]


class PageTree(HTMLParser):
    """A page's ``elements`` and visible text ``blocks``, both in document order. Any input produces a tree."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        root = Element("html", {})
        root.block = root
        self.elements = [root]
        self.blocks: list[TextBlock] = []
        self._open = [root]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._at_boundary = True
        self.feed(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
        # Flush the remaining buffer as text, unless the page was truncated inside a tag or comment.
        if not UNFINISHED_MARKUP_PATTERN.match(self.rawdata):
            self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The standard parser rejects all but a few forms."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in BLOCK_TAGS:
            self._at_boundary = True
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if (
                    self._open[-1].block.tag == implied_tag
                    and not self._inside_invisible_inline()
                ):
                    self._close(self._open[-1].block)
        parent = self._open[-1]
        element = Element(
            tag,
            {name: value or "" for name, value in attrs},
            parent,
            parent.block,
            len(self._open),
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.invisible = (
            parent.invisible or tag in INVISIBLE_TAGS or _is_hidden(element.attributes)
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_by_tag[tag].append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("br", "p"):
            self.handle_data(" ")
        if self._open_by_tag[tag]:
            element = self._open_by_tag[tag][-1]
            # A misnested formatting end tag doesn't close the blocks that were opened inside it.
            if element.block is self._open[-1].block or tag not in (
                "b",
                "em",
                "font",
                "i",
                "span",
                "strong",
                "u",
            ):
                self._close(element)

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if parent.invisible or self._at_boundary and data.isspace():
            return
        if self._at_boundary:
            self.blocks.append(TextBlock(parent.block, []))
            self._at_boundary = False
        self.blocks[-1].pieces.append((parent, data))

    def _inside_invisible_inline(self) -> bool:
        return self._open[-1].invisible and not self._open[-1].block.invisible

    def _close(self, element: Element) -> None:
        while len(self._open) > element.depth:
            closed = self._open.pop()
            self._open_by_tag[closed.tag].pop()
            self._at_boundary |= closed.block is closed


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
