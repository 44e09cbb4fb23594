"""Synthetic training pages for when no labelled data exists: placeholder text with known labels in varied layouts.

The features ignore word meaning, so placeholder text is as useful for training as real prose. A page identifies its
sections with semantic tags, with class names, or not at all, so the model learns not to rely on any single signal.
"""

from collections.abc import Callable
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.llm.extraction.dom import ATTRIBUTE_TOKENS


class SyntheticPage:
    """A randomly generated page. ``main`` holds its main-text blocks in document order."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._semantic, self._named = self._random.choice(
            [(1, 0), (1, 0.5), (0.6, 0.9), (0, 1), (0, 0.7), (0, 0)]
        )
        self._busy = self._random.uniform(0.1, 0.7)
        self.main: list[str] = []
        self.html = f"<html><body>{self._page()}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _count(self, max_count: int) -> int:
        """Sample an integer between 1 and ``max_count`` from a log-uniform distribution."""
        return round(max_count ** self._random.random())

    def _words(self, max_count: int, min_words: int = 1) -> str:
        """Generate placeholder text, starting with a random word to keep blocks distinct."""
        first_word = "".join(
            self._random.choices(ascii_lowercase, k=self._random.randint(4, 9))
        )
        return first_word + " lorem" * (min_words + self._count(max_count) - 2)

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._chance(self._busy)
        )

    def _box(
        self, content: str, category: str, tag: str = "div", recognisable: bool = False
    ) -> str:
        """Wrap content in this page's markup style. ``recognisable`` guarantees a semantic tag or class name."""
        tag = tag if self._chance(self._semantic) else "div"
        use_class_name = self._chance(self._named) or (
            recognisable and tag in ("div", "section")
        )
        class_name = (
            self._random.choice(ATTRIBUTE_TOKENS[category].split())
            if use_class_name
            else "x"
        )
        if self._chance(0.15):
            content = f'<div class="{"content" if self._chance(self._named / 2) else "x"}">{content}</div>'
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        links = [self._link(max_words) for _ in range(self._count(8))]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _blurb(self, max_count: int = 50) -> str:
        text = self._words(max_count, 2) + (
            f" {self._link()}" if self._chance(0.3) else ""
        )
        return f"<p>{text}</p>" if self._chance(0.5) else f"{text}<br>"

    def _heading(self) -> str:
        return f"<h3>{self._words(4)}</h3>" if self._chance(0.5) else ""

    def _menu(self) -> str:
        return self._box(self._links(), "menu", "nav")

    def _masthead(self) -> str:
        title = (
            f"<h1>{self._link() if self._chance(0.6) else self._words(3)}</h1>"
            if self._chance(0.25)
            else ""
        )
        return self._box(
            title + self._blurb(8) + self._some(self._menu),
            "masthead",
            "header",
            bool(title),
        )

    def _footer(self, in_article: bool = False) -> str:
        return self._box(
            self._blurb() + self._some(self._links, self._blurb),
            "colophon",
            "footer",
            in_article,
        )

    def _advert(self, in_article: bool = False) -> str:
        if self._chance(0.1):
            return f'<span class="ad">{self._words(20)}</span><br>'
        return self._box(
            self._blurb(),
            "advert",
            self._random.choice(["div", "div", "aside"]),
            in_article,
        )

    def _notice(self, in_article: bool = False) -> str:
        return self._box(self._blurb(80), "notice", recognisable=in_article)

    def _form(self) -> str:
        return self._box(
            self._heading() + self._blurb(30), "signup", "form", recognisable=True
        )

    def _related(self) -> str:
        return self._box(
            self._heading() + self._links(12),
            self._random.choice(["sidebar", "social"]),
            "aside",
        )

    def _sidebar(self, in_article: bool = False) -> str:
        content = (
            self._heading()
            + self._blurb(120)
            + self._some(self._related, self._advert, self._blurb, self._links)
        )
        return self._box(content, "sidebar", "aside", in_article)

    def _comments(self, in_article: bool = False) -> str:
        def build_comment() -> str:
            author = (
                f"<div>{self._link() if self._chance(0.5) else self._words(4)}</div>"
                if has_author
                else ""
            )
            paragraphs = "".join(
                f"<p>{self._words(120, 3)}</p>" for _ in range(self._count(2))
            )
            return (
                self._box(author + paragraphs, "comments", tag)
                if wrapped
                else paragraphs
            )

        has_author = self._chance(0.7)
        wrapped = self._chance(0.85)
        tag = self._random.choice(["div", "div", "article"])
        comments = [build_comment() for _ in range(self._count(7))]
        thread = (
            f"<ol><li>{'<li>'.join(comments)}</ol>"
            if self._chance(0.2)
            else "".join(comments)
        )
        return self._box(
            self._heading() + thread, "comments", "section", in_article or not wrapped
        )

    def _kept(self, tag: str, max_count: int, min_words: int = 1) -> str:
        text = markup = self._words(max_count, min_words)
        if len(text) > 25 and self._chance(0.2):
            link = self._words(8)
            text, markup = f"{text} {link}", f'{text} <a href="/">{link}</a>'
        self.main.append(text)
        return f"<br>{markup}<br>" if tag == "br" else f"<{tag}>{markup}</{tag}>"

    def _passage(self, paragraph_tag: str, min_words: int) -> str:
        kind = self._random.choices(
            ["text", "heading", "list", "table", "inset", "clutter"],
            [20, 2, 1, 1, 1, 3],
        )[0]
        match kind:
            case "heading":
                return self._kept("h2", 8)
            case "list":
                return f"<ul>{''.join(self._kept('li', 25) for _ in range(1 + self._count(4)))}</ul>"
            case "table":
                rows = (
                    self._kept("td", 6) + self._kept("td", 6)
                    for _ in range(self._count(3))
                )
                return f"<table><tr>{'<tr>'.join(rows)}</table>"
            case "inset":
                return f"<blockquote>{self._kept(self._random.choice(['p', 'br']), 60)}</blockquote>"
            case "clutter" if self._chance(self._busy + 0.2):
                return self._random.choice(
                    [self._advert, self._advert, self._notice, self._sidebar]
                )(in_article=True)
        return self._kept(
            paragraph_tag, 2_000 if self._chance(0.03) else 150, min_words
        )

    def _article(self) -> str:
        title = (
            self._kept("h1" if self._chance(0.9) else "h2", 14)
            if self._chance(0.9)
            else ""
        )
        if title.startswith("<h1>") and self._chance(0.15):
            title = self._box(title, "masthead", "header")
        style = self._random.choices(["p", "div", "br"], [10, 1, 1])[
            0
        ], self._random.choice([1, 1, 10, 30])
        sections = [
            "".join(self._passage(*style) for _ in range(self._count(14)))
            for _ in range(self._count(3))
        ]
        body = (
            f"<section>{'</section><section>'.join(sections)}</section>"
            if self._chance(0.2)
            else "".join(sections)
        )
        body = self._box(body, "content") if self._chance(0.3) else body
        extras = (
            self._related,
            self._form,
            self._menu,
            lambda: self._comments(True),
            lambda: self._footer(True),
        )
        body += self._some(*extras) if self._chance(0.4) else ""
        tag = "article" if self._chance(0.8) else "main"
        if self._chance(0.08):
            return self._box(title + self._box(body, "content", tag), "content", "main")
        return self._box(title + body, "content", tag)

    def _page(self) -> str:
        header = self._some(
            self._masthead, self._menu, self._menu, self._notice, self._advert
        )
        body = self._article() if self._chance(0.96) else ""
        body += self._some(self._comments, self._related, self._advert, self._form)
        body = self._box(body, "content", "main") if self._chance(0.4) else body
        columns = self._random.sample([body, self._some(self._sidebar, self._menu)], 2)
        body = (
            f"<table><tr><td>{'<td>'.join(columns)}</table>"
            if self._chance(0.1)
            else "".join(columns)
        )
        if self._chance(0.3):
            body = f'<div class="{"with-sidebar" if "<h1>" in body and self._chance(0.3) else "x"}">{body}</div>'
        page = (
            header
            + body
            + (self._footer() if self._chance(0.8) else "")
            + self._some(self._notice)
        )
        wrappers = [
            "{}",
            "<div>" * self._count(4) + "{}",
            "<form>{}</form>" if "<h1>" in body else "{}",
        ]
        return self._random.choices(wrappers, [14, 5, 1])[0].format(page)


def practice_pages(
    spark: SparkSession, n_pages: int = 1_600, seed: int = 0
) -> DataFrame:
    """Generate ``n_pages`` synthetic pages (``html``) with their main ``text``. Deterministic for a given seed."""

    @F.arrow_udf("html string, text string")
    def generate_pages(seeds: pa.Array) -> pa.Array:
        pages = [
            {"html": page.html, "text": "\n".join(page.main)}
            for page in map(SyntheticPage, seeds.to_pylist())
        ]
        return pa.array(pages, pa.struct({"html": pa.string(), "text": pa.string()}))

    return (
        spark.range(seed, seed + n_pages)
        .select(generate_pages("id").alias("page"))
        .select("page.*")
    )
