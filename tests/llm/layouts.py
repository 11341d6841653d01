"""Handwritten synthetic page layouts for tests, held out from model training."""

import random
import re

from tests.llm.corpus import generate_text

_MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)
_SEMANTIC_TEMPLATE = "<header><a href=/>Site</a><nav>{menu}</nav></header>%s<footer><p>{legal}</p></footer>"
_DIV_TEMPLATE = "<div id=top>{menu}</div>%s<div id=end>{legal}</div>"

# Each article has a {title} and six paragraphs: three in {first} and three in {second}.
LAYOUTS = {
    "category": _SEMANTIC_TEMPLATE
    % "<article class='post category-legal'><h2>{title}</h2>{all}</article>",
    "headline above": _SEMANTIC_TEMPLATE
    % "<h1>{title}</h1><article class='post tag-search'>{all}</article>",
    "shared body": _SEMANTIC_TEMPLATE
    % "<article><h1>{title}</h1><div class=share-on>{all}</div></article>",
    "widget body": _DIV_TEMPLATE
    % "<article><h1>{title}</h1><div class=widget>{all}</div></article>",
    "one form": f"<form>{_DIV_TEMPLATE % '<div><h2>{title}</h2>{all}</div>'}</form>",
    "two halves": _SEMANTIC_TEMPLATE
    % "<div><h1>{title}</h1>{first}</div><div class=ad>{advert}</div><div>{second}</div>",
    "halves under a headline": _DIV_TEMPLATE
    % "<main><h1>{title}</h1><div>{first}</div><div id=ad>{advert}</div><div>{second}</div></main>",
    "unnamed comments": _SEMANTIC_TEMPLATE
    % "<article><h1>{title}</h1>{all}<div>{comments}</div></article>",
    "foreign comments": _SEMANTIC_TEMPLATE
    % "<article><h1>{title}</h1>{all}<section id=kommentare><h3>Kommentare</h3>{remarks}</article>",
    "inline advert": _SEMANTIC_TEMPLATE
    % "<article><h1>{title}</h1>{first}<ins class=ads>{advert}</ins>{second}</article>",
    "long thread": _DIV_TEMPLATE
    % "<div><h1>{title}</h1>{all}</div><div id=comments>{comments}{comments}{comments}</div>",
    "wordy furniture": "<div>{menu}</div><article><h1>{title}</h1>{all}</article>"
    "<aside><h3>About</h3><p>{essay}</p></aside><footer><p>{essay}</p><p>{legal}</p></footer>",
    "columns": _DIV_TEMPLATE
    % "<div><div id=rail><h4>Us</h4><p>{advert}{menu}</div><div><h2>{title}</h2>{all}</div></div>",
}


def render_page(
    layout: str, seed: int, attribute_mode: str = "kept"
) -> tuple[str, str]:
    """Return a page's HTML and its expected article text.

    ``attribute_mode`` controls the class and id attributes: 'kept', 'stripped' or 'misleading'.
    """
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return " ".join(
            generate_text(rng.randint(min_words, max_words), rng.random()).split()
        )

    title = random_text(2, 9)
    paragraphs = [random_text(30, 70) for _ in range(6)]
    first_half, second_half = (
        "".join(f"<p>{text}</p>" for text in paragraphs[i : i + 3]) for i in (0, 3)
    )
    comments = (
        f"<div><p><a href=/u>Ada</a> wrote<p>{random_text(5, 35)}</div>"
        for _ in range(4)
    )
    html = LAYOUTS[layout].format(
        title=title,
        first=first_half,
        second=second_half,
        all=first_half + second_half,
        menu=_MENU,
        legal=random_text(4, 15),
        advert=random_text(3, 20),
        essay=random_text(60, 120),
        comments="".join(comments),
        remarks="".join(f"<p>{random_text(5, 25)}</p>" for _ in range(3)),
    )
    if attribute_mode != "kept":
        html = re.sub(r" (?:class|id)=(?:'[^']*'|[^>]*)", "", html)
    if attribute_mode == "misleading":
        html = re.sub("<(article|main|form)>", r"<\1 class='sidebar comments'>", html)
        html = f"<div class='cookie-banner'>{html}</div>"
    return html, "\n".join([title, *paragraphs])
