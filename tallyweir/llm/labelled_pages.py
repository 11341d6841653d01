"""Synthetic labelled web pages, used as the default training set for the block classifier.

Each page randomly combines common page sections around an article of varying length. Sections are
marked up with semantic tags, with class names or not at all, and many pages give the article a
misleading boilerplate class name. The classifier does not use the words themselves, so all text is
placeholder text.
"""

import random

from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic tag and class name.
_SECTION_MARKUP = {
    "top": ("header", "header"),
    "menu": ("nav", "menu"),
    "notice": ("div", "cookie-notice"),
    "advert": ("div", "ad"),
    "blurb": ("div", ""),
    "links": ("div", "share"),
    "signup": ("form", "newsletter"),
    "sidebar": ("aside", "sidebar"),
    "teasers": ("aside", "related"),
    "comments": ("section", "comments"),
    "bottom": ("footer", "footer"),
}
_TEXT_HEAVY_SECTIONS = ("notice", "advert", "sidebar", "comments", "bottom")


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 2400, seed: int = 0
) -> DataFrame:
    """Generate rows of ``html`` and ``main_text``, the article's blocks joined by newlines.

    Returns ``n_pages`` full pages, plus one single-paragraph page for every 40 full pages.
    """
    rng = random.Random(seed)
    pages = [_PageBuilder(rng).render() for _ in range(n_pages)]
    pages += [_PageBuilder(rng).render_note() for _ in range(n_pages // 40)]
    return spark.createDataFrame(pages, "html string, main_text string").coalesce(4)


class _PageBuilder:
    """Builds one random page and records its article blocks in document order."""

    def __init__(self, rng: random.Random):
        self._chance = rng
        self._main = []
        self._written = 0
        self._has_tags, self._has_names = self._maybe(0.5), self._maybe(0.5)
        self._is_flat = not (self._has_tags or self._has_names) and self._maybe(0.2)
        self._wraps_paragraphs = self._maybe(0.08)
        self._paragraph_words = rng.choice([20, 30, 45, 70, 120])

    def render(self) -> tuple[str, str]:
        page = self._flat_page() if self._is_flat else self._nested_page()
        return f"<html><body>{page}</body></html>", "\n".join(self._main)

    def render_note(self) -> tuple[str, str]:
        """Render a single-paragraph page with no headline, optionally preceded by a menu."""
        paragraph = self._main_block("p", 1, self._chance.choice([5, 40]))
        return self._some(menu=0.3) + paragraph, self._main[0]

    def _flat_page(self) -> str:
        """Render a page without section containers, where only links delimit the article."""
        separators = [
            self._chance.choice([self._menu, self._links])() for _ in range(4)
        ]
        header = (
            self._top()
            + self._notice()
            + separators[0]
            + f"<p>{self._advert()}</p>"
            + separators[1]
        )
        article = self._main_block("h1", 1, 14) + self._paragraphs(3)
        return (
            header
            + article
            + separators[2]
            + self._notice()
            + separators[3]
            + self._bottom()
        )

    def _nested_page(self) -> str:
        header = (
            self._some(notice=0.3, top=0.6, menu=0.7, advert=0.4)
            if self._maybe(0.85)
            else ""
        )
        columns = [self._main_column(), self._some(sidebar=0.5)]
        self._chance.shuffle(columns)
        if self._maybe(0.08):
            content = f"<table><tr><td>{self._menu()}<td>{'<td>'.join(columns)}</table>"
        else:
            content = self._wrapped("div", "".join(columns), 0.3)
        page = (
            header + content + self._some(signup=0.1, menu=0.2, bottom=0.9, notice=0.1)
        )
        return self._wrapped(self._chance.choice(["div", "form"]), page, 0.25)

    def _main_column(self) -> str:
        is_short = self._maybe(0.25)
        heading_tag = "h1" if is_short or self._maybe(0.7) else "h2"
        headline = (
            self._main_block(heading_tag, 1, 14)
            if is_short or self._maybe(0.95)
            else ""
        )
        if is_short:
            n_paragraphs = self._chance.randint(0 if self._has_tags else 1, 4)
            max_lengths = self._chance.choices([3, 12, 40], k=n_paragraphs)
            before_article = ""
            article = headline + "".join(
                self._main_block("p", 1, n) for n in max_lengths
            )
        else:
            headline += (
                self._main_block("p", 8, 30) if headline and self._maybe(0.1) else ""
            )
            headline = self._wrapped(
                "header" if self._has_tags else "div", headline, 0.15
            )
            before_article, article = (
                (headline, "") if self._maybe(0.2) else ("", headline)
            )
            article += self._body()
        extra_sections = [
            self._some(links=0.25),
            self._some(comments=0.4),
            self._some(teasers=0.15),
        ]
        n_nested = self._chance.choice([0, 1, 1, 2, 3])
        tag = "article" if self._has_tags or self._maybe(0.25) else "div"
        article = self._wrapped(
            tag, article + "".join(extra_sections[:n_nested]), 1 if is_short else 0.95
        )
        after_article = self._some(blurb=0.3) + "".join(extra_sections[n_nested:])
        column = (
            self._some(blurb=0.1, links=0.1) + before_article + article + after_article
        )
        return self._wrapped("main" if self._has_tags else "div", column, 0.5)

    def _body(self) -> str:
        """Render runs of paragraphs, optionally in containers and separated by boilerplate."""
        n_runs = self._chance.choice([1, 1, 1, 2, 2, 3])
        tag = self._chance.choice(["div", "section"])
        use_containers = self._maybe(0.5)
        body, class_name = "", self._name()
        for idx in range(n_runs):
            # An unmarked advert is structurally indistinguishable from a wrapped paragraph.
            if idx and (self._has_names or not self._wraps_paragraphs):
                body += self._some(advert=0.6) or self._some(signup=0.15, teasers=0.15)
            paragraphs = self._paragraphs(2 if n_runs > 1 and self._maybe(0.5) else 3)
            has_container = use_containers and (
                idx or class_name != "post" or self._maybe(0.8)
            )
            body += (
                f"<{tag} class='{class_name}'>{paragraphs}</{tag}>"
                if has_container
                else paragraphs
            )
        return self._wrapped("div", body, 0.15)

    def _paragraphs(self, min_paragraphs: int) -> str:
        default_spec = "p", self._paragraph_words // 2, self._paragraph_words * 3 // 2
        other_specs = [
            ("p", 1, 6),
            ("p", 5, 30),
            ("h2", 1, 8),
            ("h3", 1, 8),
            ("li", 1, 15),
        ]
        extra_specs = self._chance.choices(
            [default_spec] * 4 + other_specs, k=self._chance.choice([0, 1, 2, 3, 4, 8])
        )
        specs = self._chance.sample(
            [default_spec] * min_paragraphs + extra_specs,
            min_paragraphs + len(extra_specs),
        )
        template = "<div>{}</div>" if self._wraps_paragraphs else "{}"
        return "".join(template.format(self._main_block(*spec)) for spec in specs)

    def _main_block(self, tag: str, min_words: int, max_words: int) -> str:
        self._main.append(self._words(min_words, max_words))
        words = self._main[-1].split()
        n_linked = (
            self._chance.randint(0, len(words) * 2 // 3) if self._maybe(0.2) else 0
        )
        html = (
            f"<a href='/'>{' '.join(words[:n_linked])}</a> {' '.join(words[n_linked:])}"
        )
        return f"<{tag}>{html}</{tag}>"

    def _wrapped(self, tag: str, html: str, probability: float) -> str:
        return (
            f"<{tag} class='{self._name()}'>{html}</{tag}>"
            if self._maybe(probability)
            else html
        )

    def _name(self) -> str:
        """Return a class name for an article wrapper, sometimes with a misleading keyword."""
        return "post social" if self._maybe(0.25) else "post"

    def _some(self, **probabilities: float) -> str:
        """Render each named section with its given probability, in this page's markup style."""
        html = ""
        for section in [
            section
            for section, probability in probabilities.items()
            if self._maybe(probability)
        ]:
            tag, class_name = _SECTION_MARKUP[section]
            tag = tag if self._has_tags else "div"
            class_name = class_name if self._has_names else ""
            content = getattr(self, f"_{section}")()
            # A section explicitly marked as boilerplate may contain as much text as an article.
            if (
                (class_name or tag in ("aside", "footer"))
                and section in _TEXT_HEAVY_SECTIONS
                and self._maybe(0.25)
            ):
                content += "".join(
                    f"<p>{self._words(15, 70)}</p>" for _ in self._times(1, 3)
                )
            html += f"<{tag} class='{class_name}'>{content}</{tag}>"
        return html

    def _top(self) -> str:
        tag = self._chance.choice(["p", "p", "h1"])
        brand = self._chance.choice([self._words, self._link])(1, 3)
        return f"<{tag}>{brand}</{tag}>{self._menu() if self._maybe(0.6) else ''}"

    def _menu(self) -> str:
        return f"<ul>{''.join(f'<li>{self._link(1, 3)}</li>' for _ in self._times(2, 4))}</ul>"

    def _links(self) -> str:
        return f"<p>{self._words(1, 2)} {' | '.join(self._link(1, 3) for _ in self._times(2, 5))}"

    def _notice(self) -> str:
        return f"<p>{self._words(3, 35)} {self._link(0, 2)}</p>"

    def _advert(self) -> str:
        return self._words(1, 25)

    def _blurb(self) -> str:
        return f"<p>{self._words(10, 50)}</p>"

    def _signup(self) -> str:
        return f"<p>{self._words(2, 20)}</p><input><button>{self._words(1, 2)}</button>"

    def _sidebar(self) -> str:
        parts = (
            f"<h3>{self._words(1, 3)}</h3>",
            f"<p>{self._words(5, 40)}</p>",
            self._menu(),
        )
        return "".join(part for part in parts if self._maybe(0.75))

    def _teasers(self) -> str:
        tag = "article" if self._has_tags else "div"
        teasers = (
            f"<h3>{self._link(2, 9)}</h3>{self._words(0, 35)}"
            for _ in self._times(2, 3)
        )
        return "".join(f"<{tag}>{teaser}</{tag}>" for teaser in teasers)

    def _comments(self) -> str:
        """Render comments with author names, each in its own container or as a plain paragraph.

        Unmarked plain paragraphs are kept shorter than the article's; otherwise they would be
        indistinguishable from article text.
        """
        render_author = self._chance.choice([self._link, self._words, self._byline])
        comment_tag, max_words = self._chance.choice(
            ["div", "li"]
        ), self._chance.choice([15, 25, 45, 80])
        template, comment_range = (
            f"<{comment_tag}><p>{{}}</p><p>{{}}</p></{comment_tag}>",
            self._times(2, 5),
        )
        if self._maybe(0.3) and (self._has_names or len(self._main) > 5):
            template, comment_range = "<p>{} {}</p>", self._times(1, 4)
            max_words = max_words if self._has_names else self._paragraph_words // 2
        comments = "".join(
            template.format(render_author(1, 3), self._words(2, max_words))
            for _ in comment_range
        )
        heading_tag = self._chance.choice(["h2", "h3", "h4"])
        return f"<{heading_tag}>{self._words(0, 3)}</{heading_tag}>{comments}"

    def _bottom(self) -> str:
        return f"{self._links() if self._maybe(0.3) else ''}<p>{self._words(2, 25)}</p>"

    def _byline(self, min_words: int, max_words: int) -> str:
        return f"{self._link(min_words, max_words)} {self._words(1, 3)}"

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self._words(min_words, max_words)}</a>"

    def _words(self, min_words: int, max_words: int) -> str:
        """Return placeholder text that is unique within this page."""
        self._written += 1
        return " ".join(
            [f"w{self._written:03d}"] * self._chance.randint(min_words, max_words)
        )

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._chance.randint(min_count, max_count))

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
