"""Generate synthetic labelled pages to bootstrap an extraction model for crawls that have no labels yet.

The model relies on page structure far more than on vocabulary, so filler text in varied layouts is enough to train it.
A layout marks its elements with semantic tags, with class names, or not at all. It also includes the misleading cues
found on real sites: boilerplate-like class names on articles and their wrappers, and boilerplate-like section topics.
"""

import random
from collections.abc import Iterator
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.page_blocks import (
    LEADING_QUALIFIERS,
    NAME_HINTS,
    TOPIC_WORDS,
    TRAILING_QUALIFIERS,
)
from newsloom.session import ship_package

N_LAYOUTS = 1200

_LAYOUTS_PER_TASK = 150
_FILLER_WORDS = "a of the and river stone market window garden letter number season neighbourhood".split()
_BOILERPLATE_HINTS = [hint for hint in NAME_HINTS if hint != "content"]
_TAGS = {
    "menu": "nav",
    "top": "header",
    "bottom": "footer",
    "side": "aside",
    "form": "form",
}
_HINTS = {"top": "frame", "bottom": "frame", "form": "notice"}
# Sampling weights for each passage type in an article, and the (term, description) tags of definition-style passages.
_PASSAGE_WEIGHTS = {"text": 30, "heading": 3, "list": 2, "quote": 2}
_PASSAGE_WEIGHTS |= dict.fromkeys(
    ["code", "table", "figure", "note", "dl", "details"], 1
)
_TAG_PAIRS = {"dl": ("dt", "dd"), "details": ("summary", "p")}


class SyntheticPage:
    """A generated page, with its markup in ``html`` and its ground-truth article text in ``lines``."""

    def __init__(self, seed: int):
        self.random, self.lines = random.Random(seed), []
        self.by_tags, self.by_names = self.random.choice(
            [(1, 1), (1, 1), (1, 0.5), (0.5, 1), (0, 1), (0, 0.8), (0, 0)]
        )
        self.n_wrappers = self.random.choice([0] * 12 + [1, 2])
        kinds = ["top", "menu", "notice", "advert", "side", "form"]
        header = self._some(dict(zip(kinds, [0.7, 0.8, 0.3, 0.5, 0.25, 0.15])))
        main = self._article() + self._some(
            {"advert": 0.25, "side": 0.3, "comment": 0.45, "form": 0.2}
        )
        if self._chance(0.4):
            main = self._wrap(
                "main" if self._chance(self.by_tags) else "div",
                "content",
                main,
                may_mislead=True,
            )
        sidebar = self._some({"side": 0.4, "advert": 0.2})
        footer = self._some({"bottom": 0.85, "notice": 0.2})
        middle = (
            self._wrap("div", None, main + sidebar, may_mislead=True)
            if self._chance(0.3)
            else main + sidebar
        )
        body = header + middle + footer
        if self._chance(0.15):
            header, footer = (
                (self._phrase(1, 6), self._phrase(3, 30))
                if self._chance(0.5)
                else (header, footer)
            )
            body = f"<table><tr><td>{header}<tr><td>{main}<td>{sidebar}<tr><td>{footer}</table>"
        if self._chance(0.3):
            body = self._wrap(
                "div",
                self.random.choice(["content", None, None]),
                body,
                may_mislead=True,
            )
        if self._chance(0.03):
            body = self._wrap("form", None, body)
        elif self._chance(0.03):
            body = main
        self.html = f"<html><head><title>{self._phrase(2, 8)}</title></head><body>{body}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(self.random.choices(_FILLER_WORDS, k=n_words)) + str(
            self.random.randrange(1000)
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return escape(self._text(min_words, max_words)) + "." * self._chance(
            0.7 * (max_words > 8)
        )

    def _word_of(self, words: str) -> str:
        return self.random.choice(words.split())

    def _misleading_name(self) -> str:
        word = self._word_of(NAME_HINTS[self.random.choice(_BOILERPLATE_HINTS)])
        prefix = self._word_of(LEADING_QUALIFIERS)
        suffix = self._word_of(TRAILING_QUALIFIERS)
        return self.random.choice(
            [f"{prefix}-{word}", f"{word}-{suffix}", f"{word}-layout"]
        )

    def _wrap(
        self, tag: str, hint: str | None, inner: str, may_mislead: bool = False
    ) -> str:
        use_hint = hint and self._chance(
            self.by_names * (1 if tag in ("div", "section") else 0.3)
        )
        class_name = (
            self._word_of(NAME_HINTS[hint])
            if use_hint
            else f"c{self.random.randrange(99)}"
        )
        if may_mislead and self._chance(0.2):
            class_name += f" {self._misleading_name()}"
        return f'<{tag} class="{class_name}">{inner}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._phrase(1, max_words)}</a>'
            for _ in range(self.random.randint(2, 7))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else "<ul><li>" + "<li>".join(links) + "</ul>"
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        tag = self.random.choice(["p", "p", "div", "span"])
        return f"<{tag}>{self._phrase(min_words, max_words)}</{tag}>"

    def _clutter(self, kind: str) -> str:
        level = self.random.choice("1234" if kind == "top" else "234")
        heading = (
            "Comments"
            if kind == "comment" and self._chance(0.5)
            else self._phrase(1, 4)
        )
        inner = f"<h{level}>{heading}</h{level}>" * self._chance(
            0.1 if kind in ("menu", "advert") else 0.4
        )
        if kind == "comment":
            tag = self.random.choice(
                ["div", "div", "li", "article" if self.by_tags else "div"]
            )
            author = self.random.choice(
                ['<a href="/">{}</a>', "<b>{}</b>", "<p>{}</p>", ""]
            )
            kind = None if author and self._chance(0.4) else kind
            for _ in range(self.random.randint(1, 5)):
                inner += self._wrap(
                    tag,
                    kind,
                    f"{author.format(self._phrase(1, 2))}<p>{self._phrase(4, 90)}</p>",
                )
        elif kind == "top" and self._chance(0.15):
            inner = f"<h1>{self._phrase(1, 3)}</h1>"
        elif kind == "side" and self._chance(0.2):
            for _ in range(self.random.randint(2, 4)):
                teaser = (
                    f'<h3><a href="/">{self._phrase(3, 8)}</a></h3>{self._prose(8, 30)}'
                )
                inner += self._wrap("article" if self.by_tags else "div", None, teaser)
        elif kind in ("menu", "side"):
            has_prose = kind == "side" and self._chance(0.5)
            inner += self._prose(5, 60) * has_prose + self._links(
                3 if kind == "menu" else 9
            ) * self._chance(0.9)
        else:
            inner += "© " * (kind == "bottom" and self._chance(0.6)) + self._prose(
                2, 50
            )
            inner += self._links(3) * self._chance(0.3)
        tag = (
            _TAGS[kind]
            if kind in _TAGS and self._chance(self.by_tags)
            else self.random.choice(["div", "section"])
        )
        return self._wrap(tag, _HINTS.get(kind, kind), inner)

    def _some(self, probabilities: dict[str, float]) -> str:
        return "".join(
            self._clutter(kind)
            for kind, probability in probabilities.items()
            if self._chance(probability)
        )

    def _line(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        link = self._text(1, 3) if max_words > 12 and self._chance(0.15) else ""
        period = "." * self._chance(0.8 if max_words > 12 else 0.15)
        self.lines.append(f"{link} {text}{period}".strip())
        return (
            f'<{tag}><a href="/">{escape(link)}</a> {escape(text)}{period}</{tag}>'
            + "<br><br>" * (tag == "font")
        )

    def _wrapped(self, html: str) -> str:
        """Nest ``html`` in wrapper divs, as some site builders do for every element of an article."""
        return "<div>" * self.n_wrappers + html + "</div>" * self.n_wrappers

    def _passage(self, text_tag: str) -> str:
        (kind,) = self.random.choices(
            list(_PASSAGE_WEIGHTS), list(_PASSAGE_WEIGHTS.values())
        )
        if kind == "figure":
            return f"<figure><img>{self._line('figcaption', 2, 20)}</figure>"
        if kind == "note":
            return f"<div>{self._line('b', 1, 3)}{self._line('p', 8, 40)}</div>"
        if kind in _TAG_PAIRS:
            return f"<{kind}>{self._line(_TAG_PAIRS[kind][0], 1, 6)}{self._line(_TAG_PAIRS[kind][1], 3, 60)}</{kind}>"
        if kind == "heading":
            return self._line(self.random.choice(["h2", "h3", "h4"]), 1, 8)
        if kind == "list":
            items = "".join(
                self._line("li", 1, 25) for _ in range(self.random.randint(2, 5))
            )
            return self._wrap(self.random.choice(["ul", "ol"]), None, items)
        if kind == "table":
            rows = [
                "".join(self._line(cell, 1, 5) for _ in range(2))
                for cell in ("th", "td", "td")
            ]
            return "<table><tr>" + "<tr>".join(rows) + "</table>"
        if kind == "quote":
            return f"<blockquote>{self._line(self.random.choice(['p', 'span']), 3, 50)}</blockquote>"
        return self._line(
            "pre" if kind == "code" else text_tag,
            *self.random.choice([(1, 30), (10, 150), (20, 150)]),
        )

    def _topic(self) -> tuple[str, str]:
        """Return the id and heading of an article section whose topic resembles boilerplate."""
        if self._chance(0.6):
            return self._word_of(TOPIC_WORDS), self._line(
                self._word_of("h2 h2 h3"), 1, 3
            )
        words = self._word_of(
            NAME_HINTS[self.random.choice(_BOILERPLATE_HINTS)]
        ), self.random.choice(_FILLER_WORDS)
        self.lines.append(" ".join(words))
        return "-".join(words), f"<h2>{self.lines[-1]}</h2>"

    def _article(self) -> str:
        if self._chance(0.06):
            return self._some({"form": 0.5})
        tag = (
            self.random.choice(["article"] * 4 + ["main"])
            if self._chance(self.by_tags)
            else "div"
        )
        title = (
            self._line(self.random.choice(["h1"] * 3 + ["h2"]), 1, 12)
            if self._chance(0.85)
            else ""
        )
        if title:
            title = self._wrapped(
                title + (self._line("p", 2, 8) if self._chance(0.1) else "")
            )
            if self._chance(0.08 if tag == "div" else 0.25):
                title = (
                    f'<div class="header">{title}</div>'
                    if tag == "div"
                    else f"<header>{title}</header>"
                )
        text_tag, sections = self.random.choice(["p"] * 7 + ["div", "div", "font"]), []
        for _ in range(self.random.choice([1, 1, 1, 2, 3])):
            inset_probs = (
                {"advert": 0.08, "side": 0.03, "notice": 0.02, "form": 0.01}
                if self.by_names == 1
                else {}
            )
            n_passages = self.random.choice([1, 2, 3, 5, 8, 12])
            passages = (
                self._wrapped(self._passage(text_tag)) + self._some(inset_probs)
                for _ in range(n_passages)
            )
            sections.append("".join(passages))
        if self._chance(0.35):
            hint = self.random.choice(["content", None])
            sections = [
                self._wrap(self._word_of("div section"), hint, html, len(sections) == 1)
                for html in sections
            ]
        if (title or tag == "article") and self._chance(0.2):
            anchor, heading = self._topic()
            passages = "".join(
                self._passage("p") for _ in range(self.random.randint(1, 4))
            )
            sections.append(f'<section id="{anchor}">{heading}{passages}</section>')
        footer = (
            self._some({"bottom": 0.1, "menu": 0.1, "comment": 0.25})
            if self.by_names == 1
            else ""
        )
        banner = ""
        if (
            title.startswith("<h1")
            and tag == "div"
            and len(sections) == 1
            and self._chance(0.25)
        ):
            banner, title = self._wrap("div", None, title), ""
        return banner + self._wrap(
            tag, "content", title + "".join(sections) + footer, may_mislead=True
        )


def generate_synthetic_pages(
    spark: SparkSession, n_layouts: int = N_LAYOUTS
) -> DataFrame:
    """Return the ``html`` and ``main_text`` of one synthetic page for each seed in ``range(n_layouts)``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = map(SyntheticPage, batch["id"].to_pylist())
            yield pa.RecordBatch.from_pylist(
                [
                    {"html": page.html, "main_text": "\n".join(page.lines)}
                    for page in pages
                ]
            )

    ship_package(spark)
    seeds = spark.range(n_layouts, numPartitions=max(n_layouts // _LAYOUTS_PER_TASK, 1))
    return seeds.mapInArrow(generate_batches, "html string, main_text string")
