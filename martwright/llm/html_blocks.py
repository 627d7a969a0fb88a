"""Parse an HTML page into visible text blocks, each with its tag path."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags grouped by their role in the HTML standard.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_LINE_BREAKS = {"br", "hr"}
_UNTRACKED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block-level element. ``names`` holds the words in its class, id and role attributes."""

    parent: "Element | None"
    tag: str
    names: frozenset[str]
    # The id of its tag path: the tags and classes of the block elements from the root down.
    path: int


@dataclass(frozen=True)
class Block:
    """Whitespace-normalized text between block boundaries, with its link character count."""

    element: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the block elements (synthetic root first) and non-empty blocks in document order."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element(None, "", frozenset(), -1)]
        self.blocks = []
        # Stack of (open tag, innermost block element, whether its text is hidden).
        self._open = [("", self.elements[0], False)]
        self._open_tags, self._paths = Counter(), {}
        self._texts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_implied(tag)
        _, element, hidden = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hidden = hidden or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if not hidden and (tag in _BLOCKS or tag in _LINE_BREAKS):
            self.end_block()
        if tag not in _UNTRACKED_TAGS and tag not in _LINE_BREAKS:
            element = (
                self._new_element(element, tag, attributes)
                if tag in _BLOCKS
                else element
            )
            self._open.append((tag, element, hidden))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            innermost, _, hidden = self._open[-1]
            if innermost in _BLOCKS and not hidden:
                if tag not in _BLOCKS:
                    return
                self.end_block()
            self._open.pop()
            self._open_tags[innermost] -= 1
            if innermost == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._texts.append(data)
            self._link_chars += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip <![...]> as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._texts, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        if not self._open[-1][2] or self._open[-1][0] == "p":
            self.handle_endtag("p")
        while (innermost := self._open[-1][1].tag) in _IMPLIED_END_TAGS.get(
            tag, ()
        ) or (innermost in _HEADINGS and tag != "div"):
            self.handle_endtag(innermost)

    def _new_element(
        self, parent: Element, tag: str, attributes: dict[str, str]
    ) -> Element:
        raw_names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        names = frozenset(map(str.lower, _NAME_PART.findall(raw_names)))
        path_id = self._paths.setdefault(
            (parent.path, tag, attributes.get("class")), len(self._paths)
        )
        self.elements.append(Element(parent, tag, names, path_id))
        return self.elements[-1]


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
