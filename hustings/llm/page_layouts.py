"""Generate labelled synthetic pages with common web layouts and random placeholder text.

A crawl's own markup can only label pages that are easy to extract without a model. These examples
add the hard cases: pages without semantic tags or descriptive class names, comments longer than the
article, boilerplate in the middle of the text, and content sections named like boilerplate.
"""

from random import Random


def generate_example_pages(count: int = 1_000, seed: int = 0) -> list[tuple[str, str]]:
    """Return ``(html, main_text)`` pairs, generated deterministically from ``seed``."""
    rng = Random(seed)
    return [_SyntheticPage(rng).page() for _ in range(count)]


class _SyntheticPage:
    """Builder for a random page that uses semantic tags, descriptive class names, both or neither."""

    def __init__(self, rng: Random):
        self._chance = rng
        self._semantic = rng.choice([0, 0, 0.5, 1])
        self._named = rng.choice([0, 0.7, 1])
        self._prefix = "brand-" * self._maybe(0.15)
        self._lines: list[str] = []

    def page(self) -> tuple[str, str]:
        main_column = self._article() + self._some(
            0.4, self._teasers, self._comments, self._form
        )
        if self._maybe(0.5):
            main_column = self._box(
                "main", "main content container column", main_column
            )
        columns = [main_column, self._some(0.6, self._sidebar)]
        self._chance.shuffle(columns)
        if self._maybe(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        elif self._maybe(0.4):
            columns = [self._box("div", "row content has-sidebar", "".join(columns))]
        header = self._some(
            0.65, self._notice, self._masthead, self._menu, self._advert
        )
        footer = self._some(0.3, self._advert, self._form) + self._some(
            0.9, self._footer
        )
        body = header + "".join(columns) + footer + self._some(0.2, self._notice)
        if self._maybe(0.3):
            body = self._box(
                self._pick("div div div form"), "page wrapper site-content", body
            )
        return f"<html><body>{body}</body></html>", "\n".join(self._lines)

    def _article(self) -> str:
        headline = (
            self._content(self._pick("h1 h1 h2"), 1, 12) if self._maybe(0.8) else ""
        )
        if headline and self._maybe(0.2):
            headline = self._box("header", "entry-header title", headline)
        style = self._pick("p p p p div br")
        sections = [
            self._paragraphs(style) for _ in range(self._chance.choice([1, 1, 2, 4]))
        ]
        if self._maybe(0.15):
            sections = [
                self._box("section", "part section", section) for section in sections
            ]
        elif self._maybe(0.2):
            sections = [
                self._misnamed(section) if self._maybe(0.6) else section
                for section in sections
            ]
        boilerplate_builders = (
            self._advert,
            self._sharing,
            self._form,
            self._sidebar,
            self._hidden,
        )
        body = "".join(
            section + self._some(0.12, *boilerplate_builders) for section in sections
        )
        if self._maybe(0.3):
            body = self._box("div", "entry-content article-body text", body)
        body += self._some(0.15, self._footer, self._teasers, self._comments)
        if self._maybe(0.1):
            return headline + self._box("article", "post story article", body)
        return self._box("article", "post story article content", headline + body)

    def _paragraphs(self, style: str) -> str:
        html = self._content(self._pick("h2 h3"), 1, 8) if self._maybe(0.25) else ""
        for _ in range(self._chance.randint(1, 5)):
            max_words = self._chance.choice([3, 15, 60, 150])
            paragraph = self._content("span" if style == "br" else style, 1, max_words)
            html += paragraph + "<br>" * (style == "br")
        for outer_tag, inner_tag in (
            ("ul", "li"),
            ("ol", "li"),
            ("blockquote", "p"),
            ("tr", "td"),
        ):
            if self._maybe(0.08):
                count = self._chance.randint(1, 4)
                items = "".join(self._content(inner_tag, 1, 25) for _ in range(count))
                element = f"<{outer_tag}>{items}</{outer_tag}>"
                html += (
                    f"<table><tbody>{element}</table>" if outer_tag == "tr" else element
                )
        if self._maybe(0.15):
            html += self._content(self._pick("blockquote pre"), 2, 60)
        return html

    def _misnamed(self, inner_html: str) -> str:
        tag = self._pick("section div")
        element_id = self._pick("market-share legal-status rail-history")
        return f'<{tag} id="{element_id}">{inner_html}</{tag}>'

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self._lines.append(" ".join(words))
        if self._maybe(0.2):
            start = self._chance.randrange(len(words))
            words[start : start + 3] = [
                f'<a href="/">{" ".join(words[start : start + 3])}</a>'
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _masthead(self) -> str:
        site_name = self._links(1) if self._maybe(0.5) else self._words(1, 3)
        tag = self._pick("h1 h1 div div p")
        inner_html = f"<{tag}>{site_name}</{tag}>" + self._some(
            0.5, self._remark, self._menu
        )
        return self._box("header", "masthead site-header header top", inner_html)

    def _menu(self) -> str:
        return self._box("nav", "menu navbar breadcrumbs", self._links(8))

    def _advert(self) -> str:
        inner_html = self._remark() + self._some(0.5, self._sharing)
        return self._box("div", "ad advert sponsored", inner_html)

    def _notice(self) -> str:
        return self._box("div", "cookie-notice banner", self._remark() + self._links(1))

    def _sharing(self) -> str:
        return self._box("div", "share social tags", self._links(3))

    def _hidden(self) -> str:
        return f"<div hidden>{self._remark()}</div>"

    def _form(self) -> str:
        return f"<form>{self._remark()}<input></form>"

    def _sidebar(self) -> str:
        inner_html = self._some(
            0.6, self._title, self._remark, self._advert
        ) + self._links(6)
        return self._box(
            "aside",
            "sidebar widget",
            inner_html if self._maybe(0.8) else self._remark(),
        )

    def _teasers(self) -> str:
        teasers = (
            self._box(
                "article",
                "teaser card post",
                self._links(1) + self._some(0.7, self._remark),
            )
            for _ in range(self._chance.randint(1, 4))
        )
        return self._box(
            "section", "related more", self._some(0.6, self._title) + "".join(teasers)
        )

    def _comments(self) -> str:
        html = self._some(0.6, self._title)
        for _ in range(self._chance.randint(1, 6)):
            author = self._box("div", "author meta", self._words(1, 3)) * self._maybe(
                0.7
            )
            body = self._remark(self._chance.choice([20, 120]))
            if self._maybe(0.4):
                body = self._box("div", "comment-body content text", body)
            html += self._box(self._pick("article div"), "comment reply", author + body)
        return (
            self._box("section", "comments responses", html)
            if self._maybe(0.9)
            else html
        )

    def _footer(self) -> str:
        inner_html = self._remark() + self._some(0.4, self._menu)
        return self._box("footer", "footer legal bottom", inner_html)

    def _title(self) -> str:
        tag = self._pick("h2 h3 h4")
        return f"<{tag}>{self._words(1, 3)}</{tag}>"

    def _remark(self, max_words: int = 30) -> str:
        words = self._words(1, max_words)
        return f"<p>{words}</p>" if self._maybe(0.5) else f"{words} "

    def _links(self, max_links: int) -> str:
        count = self._chance.randint((max_links + 1) // 2, max_links)
        links = [f'<a href="/">{self._words(1, 5)}</a> ' for _ in range(count)]
        if count > 1 and self._maybe(0.6):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return "".join(links)

    def _box(self, tag: str, class_names: str, inner_html: str) -> str:
        tag = tag if self._maybe(self._semantic) else "div"
        class_name = self._pick(class_names) if self._maybe(self._named) else "x"
        return f'<{tag} class="{self._prefix}{class_name}">{inner_html}</{tag}>'

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._maybe(probability))

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join(f"{self._chance.getrandbits(20):x}" for _ in range(count))

    def _pick(self, choices: str) -> str:
        return self._chance.choice(choices.split())

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
