"""Generate synthetic pages in common layouts, with known main text, for training when no labelled data is available.

Each page is randomly assembled from an article and the boilerplate found around and inside one. Each site identifies
its regions with semantic tags, class names, both or neither. The words are random filler, since the model only uses
structural features of the text.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from spokehouse.llm.html.marks import ATTRIBUTE_WORDS

SYLLABLES = "a an ble da en er gu in ko la mi nt o pre qui ro st th tion ve".split()
PARAGRAPH_STYLES = [
    *["<p>{}</p>"] * 8,
    *["{}<br>"] * 2,
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    '<div class="text"><p>{}</p></div>',
]
# Tags commonly used for each region type.
REGION_TAGS = {
    "content": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside", "aside", "section"],
    "notice": ["div", "dialog"],
    "advert": ["div", "div", "aside"],
    "form": ["form"],
    "comments": ["section", "div"],
    "extras": ["div", "footer"],
}


def example_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page from ``seed`` and return its HTML and main text."""
    site = _SyntheticSite(seed)
    return site.page(), "\n".join(site.main_lines)


class _SyntheticSite(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.main_lines: list[str] = []
        self._tagging, self._naming = self.choice(
            [(1, 0), (1, 0.5), (1, 1), (0.5, 0.9), (0, 1), (0, 0.8), (0, 0)]
        )
        self._paragraph_words = self.choice([6, 15, 30, 50, 80])
        self._endings = self.choice([".", ".", ".....!?:", ".  ", " "])

    def page(self) -> str:
        top = self._some(
            (0.35, self._notice),
            (0.7, self._header),
            (0.8, self._menu),
            (0.4, self._advert),
        )
        suffix = self._some(
            (0.2, self._extras),
            (0.25, self._teasers),
            (0.2, self._advert),
            (0.45, self._comments),
            (0.2, self._form),
        )
        is_suffix_nested = self._maybe(0.2)
        content = self._article(suffix * is_suffix_nested) + suffix * (
            not is_suffix_nested
        )
        columns = [
            self._some((0.2, self._sidebar)),
            self._wrapped(content),
            self._some((0.45, self._sidebar)),
        ]
        bottom = self._some(
            (0.2, self._advert), (0.9, self._footer), (0.15, self._notice)
        )
        if self._maybe(0.25 * (1 - self._tagging)):
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(columns)}<tr><td>{bottom}</table>"
        else:
            body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        return f"<html><body>{content if self._maybe(0.05) else body}</body></html>"

    def _article(self, suffix: str) -> str:
        """Generate the article followed by ``suffix``. A small fraction of pages have no article."""
        if self._maybe(0.02):
            return suffix
        title_tag = "h1" if self._maybe(0.85) else "h2"
        title = self._some(
            (0.75, lambda: self._element(title_tag, self._main(self._words(2, 12))))
        )
        header = title + self._some((0.2 * self._naming, self._byline))
        if title and self._maybe(0.2):
            header = self._region("header", header)
        paragraph_template, blocks = self.choice(PARAGRAPH_STYLES), []
        for _ in range(self.choice([1, 1, 2, 3, 4, 6, 9, 14, 24])):
            make_boilerplate = self.choice(
                [self._advert, self._extras, self._teasers, self._form]
            )
            blocks.append(
                ("<p>{}<br></p>" if self._maybe(0.1) else paragraph_template).format(
                    self._main_paragraph()
                )
            )
            blocks.append(self._some((0.15, self._insert)))
            blocks.append(self._some((0.08 * max(self._naming, 0.3), make_boilerplate)))
        if self._maybe(0.2):
            step = 3 * self.randint(1, 6)
            blocks = [
                self._element("section", "".join(blocks[i : i + step]))
                for i in range(0, len(blocks), step)
            ]
        body = (
            self._element("div", "".join(blocks), self._name("content"))
            if self._maybe(0.35)
            else "".join(blocks)
        )
        if self._maybe(0.08):
            return header + body + suffix
        if self._maybe(0.08):
            return header + self._region("content", body + suffix)
        article = self._region(
            "content", self._some((0.1, self._menu)) + header + body + suffix
        )
        return self._stray_text() + article + self._stray_text()

    def _stray_text(self) -> str:
        """Occasionally generate unmarked text beside the article.

        Limited to sites that always mark their article, where being outside it is enough to identify boilerplate.
        """
        is_marked = max(self._tagging, self._naming) == 1
        return self._some(
            (0.15 * is_marked, lambda: self._element("div", self._blurb(20)))
        )

    def _main(self, text: str) -> str:
        self.main_lines.append(text)
        return text

    def _main_paragraph(self) -> str:
        words = self._main(self._prose(self._paragraph_words)).split()
        if len(words) > 5 and self._maybe(0.25):
            start = self.randrange(len(words) - 3)
            words[start : start + 3] = [self._link(" ".join(words[start : start + 3]))]
        return " ".join(words)

    def _insert(self) -> str:
        """Generate a non-paragraph article block, such as a heading, list, table or figure."""

        def make_items(tag: str, max_words: int) -> str:
            return self._times(
                2, 5, lambda: self._element(tag, self._main(self._words(1, max_words)))
            )

        return self.choice(
            [
                lambda: self._element("h2", self._main(self._words(1, 9))),
                lambda: self._element("h3", self._main(self._words(1, 9))),
                lambda: self._element("ul", make_items("li", self.choice([4, 25]))),
                lambda: self._element(
                    "table",
                    self._times(1, 3, lambda: self._element("tr", make_items("td", 4))),
                ),
                lambda: self._element(
                    "blockquote", self._maybe_paragraph(self._main(self._prose(25)))
                ),
                lambda: self._element("pre", self._main(self._words(3, 40))),
                lambda: self._element(
                    "figure",
                    "<img>" + self._element("figcaption", self._main(self._prose(8))),
                ),
            ]
        )()

    def _links(self, max_words: int = 2) -> str:
        template = self.choice(
            ["<li>{}</li>", "<li>{}</li>", "{} ", "{} | ", "<div>{}</div>"]
        )
        items = self._times(
            1, 8, lambda: template.format(self._link(self._words(1, max_words)))
        )
        return self._element("ul", items) if template.startswith("<li>") else items

    def _menu(self) -> str:
        return self._region("menu", self._links())

    def _header(self) -> str:
        name = self._words(1, 3)
        brand = self._element(
            self.choice(["div", "div", "p", "h1"]),
            self._link(name) if self._maybe(0.6) else name,
        )
        extra_html = self._some(
            (0.4, lambda: self._blurb(7)), (0.4, self._menu), (0.2, self._form)
        )
        return self._region("header", brand + extra_html)

    def _footer(self) -> str:
        return self._region(
            "footer",
            self._some((0.5, self._links)) + self._times(1, 2, lambda: self._blurb(12)),
        )

    def _sidebar(self) -> str:
        def make_widget() -> str:
            html = (
                self._heading()
                + self.choice(
                    [lambda: self._links(7), lambda: self._blurb(25), self._advert]
                )()
            )
            return self._element("div", html) if self._maybe(0.5) else html

        return self._region("sidebar", self._times(1, 3, make_widget))

    def _teasers(self) -> str:
        def make_teaser() -> str:
            title = self._element("h3", self._link(self._words(3, 9)))
            return self._element(tag, title + self._blurb(15))

        tag = "article" if self._maybe(0.4 * self._tagging) else "div"
        teasers = self._links(9) if self._maybe(0.6) else self._times(2, 4, make_teaser)
        return self._region("sidebar", self._heading() + teasers)

    def _notice(self) -> str:
        action = self.choice(["", "<button>OK</button>", self._link(self._words(1, 2))])
        return self._region("notice", self._blurb(22) + action)

    def _advert(self) -> str:
        return self._region(
            "advert",
            self._link(self._prose(9)) if self._maybe(0.4) else self._blurb(10),
            naming=0.6,
        )

    def _form(self) -> str:
        fields = self._times(
            1,
            3,
            lambda: self._maybe_paragraph(f"<label>{self._words(1, 3)}</label><input>"),
        )
        intro = self._heading() + self._some((0.5, lambda: self._blurb(14)))
        return self._element("form", intro + fields, self._name("form"))

    def _extras(self) -> str:
        return self._region("extras", self._links())

    def _byline(self) -> str:
        return self._element(
            self.choice(["p", "div"]), self._words(2, 7), self._name("extras", 1)
        )

    def _comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article" if self._tagging else "div"])
        item_class = self._name("comments")
        text_class = self._name("content", -0.5)
        word_count = self.choice([12, 30, 60])
        author_template = self.choice(
            ["<div>{}</div>", "<div><a>{}</a></div>", "<h4>{}</h4>", "<b>{}</b>", ""]
        )
        reply = self.choice(["", "", "<a>Reply</a>"])

        def make_comment() -> str:
            text = self._times(
                1, 2, lambda: self._element("p", self._prose(word_count))
            )
            text = self._element("div", text, text_class) if text_class else text
            return self._element(
                tag,
                author_template.format(self._words(1, 4)) + text + reply,
                item_class,
            )

        comments = self._times(1, 8, make_comment)
        comments = self._element("ol", comments) if tag == "li" else comments
        return self._region(
            "comments",
            self._heading() + comments + self._some((0.3, self._form)),
            naming=0.3,
        )

    def _heading(self) -> str:
        return self._some(
            (
                0.6,
                lambda: self._element(
                    self.choice(["h2", "h3", "h4"]), self._words(1, 3)
                ),
            )
        )

    def _blurb(self, median_words: int) -> str:
        return self._maybe_paragraph(self._prose(median_words)) + " "

    def _maybe_paragraph(self, text: str) -> str:
        return self._element("p", text) if self._maybe(0.5) else text

    def _wrapped(self, html: str) -> str:
        """Wrap the HTML in zero or more layout containers, occasionally with a misleading tag or class name."""
        while self._maybe(0.35):
            tag = (
                "form"
                if self._maybe(0.02)
                else "main" if self._maybe(0.2 * self._tagging) else "div"
            )
            html = self._element(
                tag, html, self._name("content", -0.6) + self._misleading_name()
            )
        return html

    def _region(self, kind: str, html: str, naming: float = 0) -> str:
        tag = self.choice(REGION_TAGS[kind]) if self._maybe(self._tagging) else "div"
        class_name = self._name(kind, naming * self._tagging)
        return self._element(
            tag,
            html,
            class_name + self._misleading_name() if kind == "content" else class_name,
        )

    def _misleading_name(self) -> str:
        """Occasionally return a class like ``has-sidebar``, which describes adjacent content rather than the block."""
        return (
            f" has-{self._name(self.choice(['sidebar', 'advert', 'comments', 'extras']))}"
            * self._maybe(0.1)
        )

    def _name(self, kind: str, prob_offset: float = 0) -> str:
        return (
            self.choice(ATTRIBUTE_WORDS[f"named {kind}"].split())
            if self._maybe(self._naming + prob_offset)
            else ""
        )

    def _element(self, tag: str, html: str, class_name: str = "") -> str:
        return f'<{tag} class="{class_name}">{html}</{tag}>'

    def _link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _prose(self, median_words: int) -> str:
        count = max(round(median_words * self.lognormvariate(0, 0.8)), 1)
        return (self._words(count, count) + self.choice(self._endings)).strip()

    def _words(self, min_words: int, max_words: int) -> str:
        syllables = iter(
            self.choices(SYLLABLES, k=3 * self.randint(min_words, max_words))
        )
        return " ".join(map("".join, zip(syllables, syllables, syllables, strict=True)))

    def _times(self, min_count: int, max_count: int, factory: Callable[[], str]) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))

    def _some(self, *parts: tuple[float, Callable[[], str]]) -> str:
        return "".join(
            factory() for probability, factory in parts if self._maybe(probability)
        )

    def _maybe(self, probability: float) -> bool:
        return self.random() < probability
