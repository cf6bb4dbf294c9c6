"""Generate synthetic training pages with known main text in common site layouts.

Pages labelled from their markup all use semantic tags, so they don't represent the many sites
without them. Synthetic pages cover that gap. Their text is random filler, since no feature depends
on its vocabulary.
"""

import random

from ledgerwatch.llm.html_features import CONTENT_KEYWORDS, BOILERPLATE_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_LAYOUT_TEMPLATES = ["{}{}{}{}", "{}<div>{}{}</div>{}"] * 3 + [
    "<table><tr><td>{}<tr><td>{}<td>{}<tr><td>{}"
]
_DISPLAY_BLOCK_TAGS = [
    ("blockquote", "<p>"),
    ("blockquote", ""),
    ("pre", ""),
    ("figure", "<figcaption>"),
]
_SITE_NAME_TEMPLATES = [
    "<h1><a href=x>{}</a></h1>",
    "<div>{}</div>",
    "<a href=x>{}</a>",
]
_IN_ARTICLE_SECTIONS = [
    "advert",
    *(section for section in BOILERPLATE_KEYWORDS if section != "header"),
]


def compose_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_text)


class _PageGenerator:
    def __init__(self, seed: int):
        self._draw = random.Random(seed)
        self._style = self._draw.choice(
            ["semantic", "semantic", "named", "named", "plain"]
        )
        self._in_article = False
        self.main_text: list[str] = []

    def page(self) -> str:
        top = self._some({"notice": 0.3, "header": 0.7, "menu": 0.9, "advert": 0.4})
        before_article = self._some({"menu": 0.2, "advert": 0.15, "notice": 0.1})
        column = (
            before_article
            + self._article()
            + self._some({"sidebar": 0.2, "comments": 0.4})
        )
        if "<article>" in column and "<h1>" in column and self._chance(0.3):
            extra_articles = (
                self._filling(self._draw.choice(["sidebar", "comments"]))
                for _ in range(2)
            )
            column += "".join(
                f"<article>{inner_html}</article>" for inner_html in extra_articles
            )
        if self._chance(0.4):
            column = (
                f"<main>{column}</main>"
                if self._style == "semantic"
                else self._box(column)
            )
        columns = [column, self._some({"sidebar": 0.6, "form": 0.2})]
        self._draw.shuffle(columns)
        bottom = self._some({"advert": 0.2, "form": 0.2, "footer": 0.9, "notice": 0.2})
        body = self._draw.choice(_LAYOUT_TEMPLATES).format(top, *columns, bottom)
        return f"<html><body>{body}</body></html>"

    def _article(self) -> str:
        self._in_article = True
        title = f"<h1>{self._kept(2, 12)}</h1>" if self._chance(0.85) else ""
        if self._style == "semantic" and self._chance(0.3):
            title = f"<header>{title}</header>"
        paragraph_template = self._draw.choice(
            ["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br>"]
        )
        section_template = self._draw.choice(
            ["{}", "{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        )
        sections = (
            "".join(
                self._passage(paragraph_template)
                for _ in range(self._draw.randint(1, 6))
            )
            for _ in range(self._draw.choice([1, 1, 2, 3]))
        )
        body = "".join(map(section_template.format, sections))
        inner_html = title + (self._box(body) if self._chance(0.2) else body)
        if self._style != "plain":
            inner_html += self._some({"sharing": 0.2, "footer": 0.1, "comments": 0.15})
        self._in_article = False
        if self._style == "semantic":
            tag = self._draw.choice(["article", "article", "article", "main"])
            return f"<{tag}>{inner_html}</{tag}>"
        return self._box(inner_html)

    def _passage(self, paragraph_template: str) -> str:
        kind = self._draw.randrange(24)
        item_range = range(self._draw.randint(2, 4))
        if kind < 2:
            return "<{0}>{1}</{0}>".format(
                self._draw.choice(["h2", "h3", "h4"]), self._kept(1, 8)
            )
        if kind < 4:
            items = "".join(f"<li>{self._kept(1, 20)}</li>" for _ in item_range)
            return "<{0}>{1}</{0}>".format(self._draw.choice(["ul", "ol"]), items)
        if kind < 6:
            outer_tag, inner_tag = self._draw.choice(_DISPLAY_BLOCK_TAGS)
            return f"<{outer_tag}>{inner_tag}{self._kept(2, 40)}</{outer_tag}>"
        if kind == 6:
            tags = self._draw.choice(
                [("table><tr", "th", "td", "table"), ("dl", "dt", "dd", "dl")]
            )
            cells = (
                f"<{tag}>{self._kept(1, 5)}" for _ in item_range for tag in tags[1:3]
            )
            return f"<{tags[0]}>{''.join(cells)}</{tags[3]}>"
        boilerplate = ""
        if kind < 10 and self._style != "plain":
            boilerplate = self._part(self._draw.choice(_IN_ARTICLE_SECTIONS))
        return boilerplate + paragraph_template.format(
            self._kept(1, self._draw.choice([8, 40, 120]))
        )

    def _kept(self, min_words: int, max_words: int) -> str:
        """Append a random line to ``main_text`` and return its HTML, occasionally with a link."""
        words = ["©"] * self._chance(0.02) + self._words(min_words, max_words).split()
        self.main_text.append(" ".join(words))
        if self._chance(0.2):
            start = self._draw.randrange(len(words))
            end = start + self._draw.randint(1, 4)
            words[start:end] = [f"<a href=x>{' '.join(words[start:end])}</a>"]
        return " ".join(words)

    def _some(self, section_probs: dict[str, float]) -> str:
        return "".join(
            self._part(section)
            for section, prob in section_probs.items()
            if self._chance(prob)
        )

    def _part(self, section: str) -> str:
        inner_html = self._filling(section)
        if section == "form" and self._chance(0.7):
            return f"<form>{inner_html}</form>"
        if (
            self._style == "semantic"
            and section in _SEMANTIC_TAGS
            and self._chance(0.8)
        ):
            return "<{0}>{1}</{0}>".format(_SEMANTIC_TAGS[section], inner_html)
        if self._style == "plain" or (not self._in_article and self._chance(0.15)):
            return (
                inner_html
                if section == "footer" and self._chance(0.5)
                else f"<div>{inner_html}</div>"
            )
        tag = self._draw.choice(["div", "div", "section"])
        return f"<{tag} class={self._draw.choice(BOILERPLATE_KEYWORDS[section].split())}>{inner_html}</{tag}>"

    def _filling(self, section: str) -> str:
        comment_range = range(self._draw.randint(1, 4))
        heading = f"<h3>{self._words(1, 3)}</h3>" if self._chance(0.6) else ""
        if self._in_article and self._chance(0.3):
            # Tags used in the main text can also appear in boilerplate sections.
            tag = self._draw.choice(["p", "h2", "blockquote", "li"])
            return f"<{tag}>{self._words(3, 90)}</{tag}>"
        if section in ("menu", "sharing"):
            return self._links(2)
        if section == "header":
            template = self._draw.choice(
                _SITE_NAME_TEMPLATES + ["<h1>{}</h1>"] * (self._style != "plain")
            )
            return template.format(self._words(1, 3)) + self._draw.choice(
                ["", self._prose(8)]
            )
        if section == "sidebar":
            return heading + self._draw.choice(
                [self._links(9), self._prose(50) + self._links(6)]
            )
        if section == "comments":
            tag = self._draw.choice(["div", "div", "li"])
            comments = (
                f"<{tag}>{self._words(1, 3)}{self._prose(70)}</{tag}>"
                for _ in comment_range
            )
            return heading + "".join(comments)
        if section == "footer":
            site_info = self._draw.choice(["", self._links(2), self._prose(30)])
            return f"{site_info}© {self._words(2, 14)}"
        return self._prose(30) + self._draw.choice(
            ["", f" <a href=x>{self._words(1, 3)}</a>"]
        )

    def _links(self, max_words: int) -> str:
        count = self._draw.randint(2, 6)
        links = [f"<a href=x>{self._words(1, max_words)}</a>" for _ in range(count)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _box(self, inner_html: str) -> str:
        use_keyword = self._style == "named" and self._chance(0.8)
        class_name = self._draw.choice(CONTENT_KEYWORDS.split()) if use_keyword else "x"
        return f"<div class={class_name}>{inner_html}</div>"

    def _prose(self, max_words: int) -> str:
        return self._draw.choice(["<p>{}</p>", "<div>{}</div>"]).format(
            self._words(3, max_words)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._draw.randint(min_words, max_words)
        filler = self._draw.randbytes(3 * count).hex(" ", 3)
        return filler + "." if self._chance(0.85 if max_words > 12 else 0.3) else filler

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
