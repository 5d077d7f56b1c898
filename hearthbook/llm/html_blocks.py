"""Parse HTML into blocks of visible text, each attached to its node in the tree of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements that structure running text, and those that lay out the page.
FLOW_TAGS = HEADINGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup header details summary "
    "table caption thead tbody tfoot tr td th".split()
)
LAYOUT_TAGS = frozenset(
    "main article section div center nav aside footer form fieldset address menu dialog".split()
)
_BLOCK_TAGS = FLOW_TAGS | LAYOUT_TAGS
# Elements whose text is not page content, and void or document-level tags that are never pushed onto the stack.
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template svg iframe object canvas video audio button select textarea label".split()
)
_EMPTY_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements with optional end tags that it implicitly closes, innermost first.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Elements reached by the same tags and classes from the root share a ``path`` id."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    path: int


class TextBlock(NamedTuple):
    """Text between two block boundaries, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page. Elements and blocks are in document order, so parents precede their children."""

    title: str
    elements: list[Element]
    blocks: list[TextBlock]


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    is_unseen: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.elements = [Element("body", {}, None, 0)]
        self.blocks = []
        self._open = [_OpenTag("body", self.elements[0], False, False)]
        self._open_counts = Counter()
        self._paths = {}
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(
                    self._open[-1].element, text, min(self._link_chars, len(text))
                )
            )
        self._pieces, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        while True:
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        self.end_block()
        while (
            enclosing_tag := self._open[-1].element.tag
        ) == "p" or enclosing_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._close(enclosing_tag)
        parent = self._open[-1].element
        element_id = attributes.get("id") or ""
        path_key = (
            parent.path,
            tag,
            attributes.get("class"),
            element_id.rstrip("0123456789"),
        )
        self.elements.append(
            Element(
                tag,
                attributes,
                parent,
                self._paths.setdefault(path_key, len(self._paths) + 1),
            )
        )
        return self.elements[-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _EMPTY_TAGS:
            if tag == "hr" or tag == "br" and self._after_break:
                self.end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
            return
        attributes = dict(attrs)
        element = (
            self._new_element(tag, attributes)
            if tag in _BLOCK_TAGS
            else self._open[-1].element
        )
        is_hidden = attrs and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        parent_entry = self._open[-1]
        in_link = parent_entry.in_link or tag == "a" and "href" in attributes
        self._open.append(
            _OpenTag(
                tag,
                element,
                in_link,
                parent_entry.is_unseen or tag in _NON_CONTENT_TAGS or bool(is_hidden),
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_counts[tag]:
            current_element = self._open[-1].element
            matching_entry = next(
                entry for entry in reversed(self._open) if entry.tag == tag
            )
            if tag in _BLOCK_TAGS or matching_entry.element is not current_element:
                self.end_block()
            self._close(tag)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![ ... >`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        current_entry = self._open[-1]
        if current_entry.tag == "title":
            self.title = self.title or " ".join(data.split())
        elif not current_entry.is_unseen:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if current_entry.in_link:
                self._link_chars += len(data.strip())


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. A single ``<br>`` is whitespace; two in a row end a block."""
    parser = _BlockParser()
    # Character references with thousands of digits are invalid and exceed Python's integer conversion limit.
    parser.feed(
        re.sub(
            r"&#[0-9]{1000,};?",
            "\N{REPLACEMENT CHARACTER}",
            html.removeprefix("\N{BYTE ORDER MARK}"),
        )
    )
    parser.close()
    parser.end_block()
    return Page(parser.title, parser.elements, parser.blocks)
