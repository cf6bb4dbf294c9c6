"""Parse HTML into leaf blocks: runs of text not split by a block-level tag or line break."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, void elements (no end tag), and elements whose text is ignored.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]{2,20}|[A-Z]{2,20}|Ad")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element, numbered in document order.

    ``words`` holds its class, id and role tokens. Its descendants are numbered up to ``last``.
    """

    tag: str
    words: tuple[str, ...]
    parent: "Element | None"
    number: int
    in_link: bool = False
    unread: bool = False
    last: float = float("inf")

    def __post_init__(self) -> None:
        self._outer_block = None if self.tag in BLOCK_TAGS else self.parent.block

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self._outer_block or self

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.last


@dataclass
class Block:
    """A leaf text block. ``element`` is the innermost element containing all of its text."""

    text: str
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements and blocks in document order, tolerating malformed markup.

    Block text has character references decoded and whitespace collapsed to single spaces.
    """
    parser = _BlockParser()
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    # The newline flushes trailing text. Anything still buffered is an unterminated tag or comment.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html) + "\n")
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("html", (), None, 0)
        self.elements = [self._current]
        self.blocks: list[Block] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._current.unread:
            self.end_block()
        if tag in BLOCK_TAGS and tag != "br":
            tags_to_close = _IMPLICITLY_CLOSED_TAGS.get(tag, ())
            while (
                block := self._current.block
            ).tag == "p" or block.tag in tags_to_close:
                if self._current.unread and not block.unread:
                    break
                self._close(block.tag)
        if tag in VOID_TAGS:
            return
        parent = self._current
        attr_map = {name: value or "" for name, value in attrs}
        names = " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
        is_hidden = "hidden" in attr_map or _HIDDEN_STYLE_PATTERN.search(
            attr_map.get("style", "")
        )
        self._current = Element(
            tag,
            tuple(token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)),
            parent,
            len(self.elements),
            in_link=parent.in_link or (tag == "a" and "href" in attr_map),
            unread=parent.unread or tag in IGNORED_TAGS or bool(is_hidden),
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        was_visible = not self._current.unread
        if self._open_tags[tag]:
            self._close(tag)
        if tag in BLOCK_TAGS and (was_visible or not self._current.unread):
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._pieces.append((data, self._current))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if visible := [(text, parent) for text, parent in self._pieces if text.strip()]:
            element = visible[-1][1]
            while not element.holds(visible[0][1]):
                element = element.parent
            link_chars = sum(
                len(text.strip()) for text, parent in visible if parent.in_link
            )
            words = "".join(text for text, _ in self._pieces).split()
            self.blocks.append(Block(" ".join(words), link_chars, element))
        self._pieces = []

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while True:
            closed, self._current = self._current, self._current.parent
            closed.last = len(self.elements) - 1
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return
