"""Generate synthetic labeled training pages from common web layout components.

The model only uses structure, text lengths and attribute names, so the text is filler. A page
marks its components with HTML5 tags, with classes and ids, or not at all, which forces the model
to learn from text density and position as well as from names.
"""

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from probelake.llm.main_text.dom import CUES

_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_WRAPPER_TAGS = [
    "div",
    "div",
    "section",
    'div class="content"',
    'div class="content-sidebar-wrap"',
    'form id="page"',
]


def generate_pages(
    spark: SparkSession, count: int = 1500, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``html`` and its main ``text``. Each page is deterministic for its seed."""

    def generate_batches(
        seed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in seed_batches:
            yield pa.RecordBatch.from_pylist(
                [_PageGenerator(seed).page() for seed in batch["id"].to_pylist()]
            )

    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_batches, "html string, text string"
    )


class _PageGenerator:
    """Generates one page and records its article's text blocks in document order."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._pick = self._random.choice
        self._tagged, self._named = self._pick(
            [(1, 1), (1, 1), (0.5, 1), (0, 1), (0, 1), (0.5, 0.6), (0, 0)]
        )
        self._clutter = self._pick([0.3, 1, 1, 1])
        self._blocks: list[str] = []

    def page(self) -> dict[str, str]:
        before = self._some({self._menu: 0.2, self._advert: 0.3})
        after = self._some(
            {
                self._teasers: 0.3,
                self._comments: 0.4,
                self._advert: 0.2,
                self._form: 0.15,
            }
        )
        main_column = (
            before
            + (self._article() if self._chance(0.93) or self._named < 1 else "")
            + after
        )
        if self._chance(0.4):
            main_column = _render_element(self._landmark("main"), main_column)
        middle = [main_column, self._sidebar() if self._chance(0.5) else ""]
        self._random.shuffle(middle)
        top = self._some(
            {self._notice: 0.25, self._header: 0.5, self._menu: 0.7, self._advert: 0.3}
        )
        bottom = self._some({self._footer: 0.85, self._notice: 0.15, self._form: 0.1})
        if self._chance(0.03 if self._named else 0.25):
            rows = (
                "".join(_render_element("td", cell) for cell in cells)
                for cells in ([top], middle, [bottom])
            )
            body = _render_element(
                "table", "".join(_render_element("tr", row) for row in rows)
            )
        else:
            body = top + self._framed("".join(middle)) + bottom
        return {"html": self._framed(body), "text": "\n\n".join(self._blocks)}

    def _article(self) -> str:
        header = (
            self._block(self._pick(["h1"] * 6 + ["h2"]), self._words(1, 12))
            if self._chance(0.9)
            else ""
        )
        if header and self._chance(0.25):
            header += self._block("p", self._words(3, 25))
        if header and self._chance(0.2):
            tag = (
                "header"
                if self._chance(self._tagged)
                else self._pick(["div", 'div class="entry-header"'])
            )
            header = _render_element(tag, header)
        paragraph_tag = self._pick(["p"] * 9 + ["div"])
        body = self._paragraph(paragraph_tag) + self._passages(
            paragraph_tag, self._pick([0, 0, 1, 2, 3, 5, 8, 14])
        )
        for _ in range(self._pick([0] * 8 + [1, 3])):
            section = self._block("h2", self._words(1, 8)) + self._passages(
                paragraph_tag, self._random.randint(1, 4)
            )
            body += _render_element(self._pick(["section", "div"]), section)
        if self._chance(0.3):
            body = _render_element("div" + self._name("content"), body)
        extras = (
            self._some({self._teasers: 0.15, self._footer: 0.1, self._comments: 0.15})
            if self._named == 1
            else ""
        )
        if self._chance(0.08):
            return header + body + extras
        return _render_element(
            self._landmark(self._pick(["article"] * 4 + ["main"])),
            header + body + extras,
        )

    def _passages(self, paragraph_tag: str, count: int) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return "".join(
                self._block(tag, self._words(1, max_words))
                for _ in range(self._random.randint(2, 4))
            )

        boilerplate = [
            self._advert,
            self._advert,
            self._form,
            self._teasers,
            self._sidebar,
            self._notice,
            self._menu,
        ]
        weights = {
            lambda: self._paragraph(paragraph_tag): 20,
            lambda: self._block(
                self._pick(["h2", "h3", "pre", "blockquote", "span"]),
                self._words(1, 12),
            )
            + "<hr>": 3,
            lambda: _render_element(
                self._pick(["blockquote", "figure", "div"]), self._paragraph("p")
            ): 2,
            lambda: _render_element("ul", render_items("li", 15)): 2,
            lambda: _render_element(
                "table",
                _render_element("tr", render_items("th", 2))
                + _render_element("tr", render_items("td", 4)),
            ): 1,
            lambda: self._pick(boilerplate)(): 3 * (self._named == 1),
        }
        return "".join(
            render()
            for render in self._random.choices(
                list(weights), list(weights.values()), k=count
            )
        )

    def _paragraph(self, tag: str) -> str:
        return self._block(
            tag,
            self._words(1, self._pick([4, 30, 60, 60, 150])) + "." * self._chance(0.75),
        )

    def _block(self, tag: str, text: str) -> str:
        """Record and render an article text block, occasionally turning its end into a link."""
        self._blocks.append(text)
        link_start = (
            max(0, len(text) - self._random.randint(1, 40))
            if self._chance(0.2)
            else len(text)
        )
        return _render_element(
            tag, text[:link_start] + _render_element("a", text[link_start:])
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _header(self) -> str:
        site_name = _render_element(
            self._pick(["h1", "div", "h2"]),
            _render_element(self._pick("aab"), self._words(1, 3)),
        )
        return self._part(
            "header",
            site_name + self._some({lambda: self._text(3, 12): 0.4, self._menu: 0.5}),
        )

    def _footer(self) -> str:
        text = self._text(1, self._pick([12, 60]))
        links = self._links(3)
        return self._part("footer", self._pick([text, text, text + links, links]))

    def _sidebar(self) -> str:
        widgets = self._some(
            {
                self._teasers: 0.4,
                lambda: self._text(10, 70): 0.6,
                self._advert: 0.2,
                self._form: 0.2,
            }
        )
        return self._part(
            "sidebar",
            _render_element("h3", self._words(1, 3))
            + widgets
            + self._links(4) * self._chance(0.7),
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._text(6, 50)
            + _render_element("a", self._words(1, 3)) * self._chance(0.5),
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            (
                self._text(1, 25)
                if self._chance(0.7)
                else _render_element("a", self._words(2, 15))
            ),
        )

    def _form(self) -> str:
        return self._part(
            "form", self._text(2, 25) + _render_element("label", self._words(1, 3))
        )

    def _teasers(self) -> str:
        cards = [
            _render_element("h3", _render_element("a", self._words(3, 9)))
            + self._text(5, 25)
            for _ in range(3)
        ]
        listing = (
            self._links(9)
            if self._chance(0.6)
            else "".join(_render_element(self._card(), card) for card in cards)
        )
        return self._part(
            "teasers",
            _render_element("h3", self._words(1, 3)) * self._chance(0.6) + listing,
        )

    def _comments(self) -> str:
        card_tag = self._card() + self._name("comments") * self._chance(0.7)
        text_tag = "div" + self._name("content") * self._chance(0.3)
        posts = (
            _render_element(
                card_tag,
                _render_element(self._pick("ab"), self._words(1, 3))
                + _render_element(text_tag, self._text(3, 80)),
            )
            for _ in range(self._random.randint(1, 5))
        )
        return self._part(
            "comments",
            _render_element("h3", self._words(1, 3)) * self._chance(0.7)
            + "".join(posts),
        )

    def _landmark(self, tag: str) -> str:
        return (
            tag
            if self._chance(self._tagged)
            else "div" + self._name("landmark", "content")
        )

    def _card(self) -> str:
        return "article" if self._chance(self._tagged / 2) else "div"

    def _part(self, cue: str, content: str) -> str:
        if cue in _TAGS and self._chance(self._tagged):
            return _render_element(_TAGS[cue], content)
        return _render_element(
            self._pick(["div", "div", "div", "section"]) + self._name(cue), content
        )

    def _framed(self, content: str) -> str:
        while self._chance(0.3):
            content = _render_element(
                self._pick(_WRAPPER_TAGS if self._named else ["div"]), content
            )
        return content

    def _name(self, *cues: str) -> str:
        if not self._chance(self._named):
            return ""
        prefix = self._pick([""] * 8 + ["site-", "main-", "post-", "article-"])
        return f' class="{prefix}{self._pick(CUES[self._pick(cues)].split())}"'

    def _links(self, max_words: int) -> str:
        links = [
            _render_element("a", self._words(1, max_words))
            for _ in range(self._random.randint(1, 6))
        ]
        list_html = _render_element(
            "ul", "".join(_render_element("li", link) for link in links)
        )
        return list_html if self._chance(0.6) else " | ".join(links)

    def _text(self, min_words: int, max_words: int) -> str:
        return _render_element(
            self._pick(["p", "span"]), self._words(min_words, max_words) + "."
        )

    def _words(self, min_words: int, max_words: int) -> str:
        words = [
            "a",
            "of",
            "the",
            "with",
            "plain",
            "filler",
            "wording",
            "sentences",
            "clause,",
            "end.",
        ]
        return " ".join(
            self._random.choices(
                words[: self._pick([8, 10, 10])],
                k=self._random.randint(min_words, max_words),
            )
        )

    def _some(self, probabilities: dict) -> str:
        return "".join(
            render()
            for render, prob in probabilities.items()
            if self._chance(prob * self._clutter)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _render_element(start_tag: str, content: str) -> str:
    return f"<{start_tag}>{content}</{start_tag.split()[0]}>" if content else ""
