"""Extract features for each leaf block of a page from its ancestors, text and location."""

from bisect import bisect
from collections import Counter
from typing import NamedTuple

from ledgerwatch.llm.html_blocks import BLOCK_TAGS, Block, Element, parse_page

# Keywords that commonly identify boilerplate sections in tags, classes, ids and roles.
BOILERPLATE_KEYWORDS = {
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar topnav",
    "header": "banner header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adv advert advertisement advertising adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "sharing": "share sharing social",
    "comments": "comment commentlist comments discussion replies reply respond responses",
}
CONTENT_KEYWORDS = "article content entry main post story"

# Content markup levels, from weakest to strongest signal: none, a keyword, <main>, <article>.
UNMARKED, NAMED, IN_MAIN, IN_ARTICLE = range(4)

_SECTION_BY_KEYWORD = {
    word: section
    for section, words in BOILERPLATE_KEYWORDS.items()
    for word in words.split()
}
_CONTENT_KEYWORD_SET = frozenset(CONTENT_KEYWORDS.split())
_LEVEL_OF_TAG = {"main": IN_MAIN, "article": IN_ARTICLE}


class Ancestry(NamedTuple):
    """Context inherited from ancestors: block tags, boilerplate sections and markup level."""

    tags: frozenset[str] = frozenset()
    parts: frozenset[str] = frozenset()
    level: int = UNMARKED
    words: tuple[str, ...] = ()
    article: Element | None = None


class Page:
    """A parsed page, with the ``ancestry`` of each of its ``blocks``."""

    def __init__(self, html: str):
        elements, self.blocks = parse_page(html)
        wrappers = _find_wrappers(elements, self.blocks)
        element_ancestries = [Ancestry()]
        for element in elements[1:]:
            parent_ancestry = element_ancestries[element.parent.number]
            element_ancestries.append(
                _extend_ancestry(parent_ancestry, element, element in wrappers)
            )
        block_ancestries = [
            element_ancestries[block.element.number] for block in self.blocks
        ]
        # Teasers and comments often have their own <article> elements.
        allowed_articles = (None, _find_main_article(self.blocks, block_ancestries))
        self.ancestry = [
            (
                ancestry
                if ancestry.article in allowed_articles
                else ancestry._replace(parts=ancestry.parts | {"further article"})
            )
            for ancestry in block_ancestries
        ]

    def features(self) -> list[list[str]]:
        """Return the feature names for each block."""
        candidates = [
            pair for pair in zip(self.blocks, self.ancestry) if not pair[1].parts
        ]
        max_level = max(
            (ancestry.level for _, ancestry in candidates), default=UNMARKED
        )
        densest = _find_densest_element(
            [block for block, ancestry in candidates if ancestry.level == max_level]
        )
        return [
            _extract_block_features(
                block,
                ancestry,
                max_level,
                bool(densest and densest.holds(block.element)),
            )
            for block, ancestry in zip(self.blocks, self.ancestry)
        ]


def _extract_block_features(
    block: Block, ancestry: Ancestry, max_level: int, in_densest: bool
) -> list[str]:
    tag = block.element.block.tag
    length_bin = bisect((10, 25, 60, 150, 400), len(block.text))
    link_density_bin = bisect((0.01, 0.4, 0.7), block.link_chars / len(block.text))
    ends_sentence = block.text[-1] in '.!?。！？"”'
    region = (
        "named part" if ancestry.parts else "densest" if in_densest else "elsewhere"
    )
    return [
        "bias",
        f"in {region}",
        f"in {region}, marked {ancestry.level} of {max_level}",
        f"in {region}, tag {tag}",
        f"in {region}, length {length_bin}",
        f"in {region}, links {link_density_bin}",
        f"in {region}, sentence {ends_sentence}",
        f"in {region}, tag {tag}, links {link_density_bin}",
        f"marked {ancestry.level}, copyright sign {'©' in block.text}",
        *(f"under {name}" for name in ancestry.tags),
        *(f"part {name}" for name in ancestry.parts),
        *(f"named {word}" for word in ancestry.words),
    ]


def _extend_ancestry(parent: Ancestry, element: Element, is_wrapper: bool) -> Ancestry:
    tag, words = element.tag, element.words
    if tag not in BLOCK_TAGS and not words:
        return parent
    names = [tag] if tag in ("html", "body", "main") else [tag, *words]
    sections = {
        _SECTION_BY_KEYWORD[name] for name in names if name in _SECTION_BY_KEYWORD
    }
    if is_wrapper and tag not in ("aside", "footer", "header", "nav"):
        sections = set()
    has_content_keyword = not _CONTENT_KEYWORD_SET.isdisjoint(names)
    if parent.level >= IN_MAIN or (has_content_keyword and "main" not in names):
        # Inside an article, a header contains the title, whereas a banner is an advert.
        sections = sections - {"header"} | ({"advert"} if "banner" in names else set())
    level = _LEVEL_OF_TAG.get(
        tag, NAMED if has_content_keyword and not sections else UNMARKED
    )
    tags = parent.tags | {tag} if tag in BLOCK_TAGS else parent.tags
    article = element if tag == "article" else parent.article
    level = max(parent.level, level)
    words = words[:4] or parent.words
    return Ancestry(tags, parent.parts | sections, level, words, article)


def _find_main_article(
    blocks: list[Block], ancestries: list[Ancestry]
) -> Element | None:
    """Return the <article> with the most non-link text, preferring those with an <h1>."""
    text_lengths, with_headline = Counter(), set()
    for block, ancestry in zip(blocks, ancestries):
        if ancestry.article and not ancestry.parts:
            text_lengths[ancestry.article] += len(block.text) - block.link_chars
            if block.element.block.tag == "h1":
                with_headline.add(ancestry.article)
    return max(
        text_lengths,
        key=lambda article: (article in with_headline, text_lengths[article]),
        default=None,
    )


def _find_wrappers(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Return elements containing an <h1> or <main> and most non-link text, regardless of name."""
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.element] += len(block.text) - block.link_chars
    candidates = {element for element in elements if element.tag in ("h1", "main")}
    for element in reversed(elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        if element in candidates:
            candidates.add(element.parent)
    return {
        element
        for element in candidates
        if 2 * text_lengths[element] > text_lengths[elements[0]]
    }


def _find_densest_element(blocks: list[Block]) -> Element | None:
    """Return the element with the most depth-weighted non-link text, boosting those with an <h1>."""
    scores, with_headline = Counter(), set()
    for block in blocks:
        element = block.element.block
        is_headline = element.tag == "h1" and not block.link_chars
        for depth_weight in (0.9, 1.0, 0.7, 0.4):
            scores[element] += depth_weight * (len(block.text) - block.link_chars)
            if is_headline and depth_weight > 0.8:
                with_headline.add(element)
            if element.parent is None:
                break
            element = element.parent.block
    return max(
        scores,
        key=lambda candidate: scores[candidate]
        * (4 if candidate in with_headline else 1),
        default=None,
    )
