"""Labelled example pages for the main-text model, put together from common page layouts.

The pages are made up. Each combines one way to hold an article with boilerplate of all kinds
before, inside and after it; the words are random, so a model learns from markup and shape alone.
"""

from __future__ import annotations

import random

#: Elements that hold an article.
ARTICLES = (
    "article", "main", 'div class="content"', 'div id="content"', 'div class="post-body"', 'section class="entry-content"',
    'div class="article-text"', 'div role="main"', 'div class="story"', "section",
)
#: Boilerplate elements, and the kind of text they hold.
BOILERPLATE = (
    ("nav", "links"), ('ul class="menu"', "links"), ('div class="breadcrumb"', "links"), ("header", "short"), ('div class="header"', "short"),
    ("aside", "mixed"), ('div class="sidebar"', "mixed"), ('div class="ad"', "prose"), ('div class="advert banner"', "prose"),
    ('div class="sponsored promo"', "mixed"), ('div class="cookie-notice"', "prose"), ('div class="notice alert"', "prose"),
    ('form class="newsletter"', "form"), ("form", "form"), ('div class="related"', "links"), ('div class="share social"', "links"),
    ('section class="comments"', "prose"), ('div id="comments"', "prose"), ('div class="comment reply"', "prose"), ("footer", "legal"),
    ('div class="footer"', "legal"), ('div role="navigation"', "links"), ('div class="popup modal"', "prose"),
)


def _words(rng: random.Random, low: int, high: int, end: str = ".") -> str:
    return " ".join("".join(rng.choices("abdegilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))) + end


def _boilerplate(rng: random.Random, element: str, kind: str) -> str:
    tag = element.split()[0]
    if kind == "mixed":
        kind = rng.choice(["links", "prose", "short"])
    if kind == "links":
        inner = "".join(f'<li><a href="#">{_words(rng, 1, 4, "")}</a></li>' for _ in range(rng.randint(2, 7)))
        inner = inner if tag == "ul" else f"<ul>{inner}</ul>"
    elif kind == "form":
        inner = f"<label>{_words(rng, 1, 4, '')}</label><input><button>{_words(rng, 1, 2, '')}</button>"
    elif kind == "legal":
        inner = rng.choice(["&copy; ", ""]) + _words(rng, 2, 25, rng.choice([".", ""]))
    elif kind == "short":
        inner = _words(rng, 1, 6, "")
    else:
        inner = rng.choice(["{}", "<p>{}</p>", "<h3>x</h3><p>{}</p>"]).format(_words(rng, 3, 60))
    return f'<{element} data-main="0">{inner}</{tag}>'


def _article(rng: random.Random) -> str:
    element = rng.choice(ARTICLES)
    parts = [f"<h1>{_words(rng, 1, 12, rng.choice(['', '.']))}</h1>"] * (rng.random() < 0.9)
    for _ in range(rng.randint(1, 10)):
        kind = rng.choices(["p", "h2", "li", "blockquote", "pre", "td", "div"], [12, 2, 2, 1, 1, 1, 1])[0]
        text = _words(rng, 1, rng.choice([3, 20, 90]), rng.choice([".", ".", ""]))
        if rng.random() < 0.1:
            text += f' <a href="#">{_words(rng, 1, 3, "")}</a>'
        wrap = {"li": "<ul><li>{}</li></ul>", "td": "<table><tr><td>{}</td></tr></table>"}.get(kind, f"<{kind}>{{}}</{kind}>")
        parts.append(wrap.format(text))
        if rng.random() < 0.08:
            parts.append(_boilerplate(rng, *rng.choice(BOILERPLATE)))
    return f'<{element} data-main="1">{"".join(parts)}</{element.split()[0]}>'


def example_pages(count: int = 400, seed: int = 7) -> list[str]:
    """The same pages for the same count and seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before, after = (rng.sample(BOILERPLATE, rng.randint(0, 5)) for _ in range(2))
        article = _article(rng) if rng.random() < 0.95 else ""
        body = "".join([*(_boilerplate(rng, *b) for b in before), article, *(_boilerplate(rng, *b) for b in after)])
        pages.append(f"<html><body>{rng.choice(['{}', '<div>{}</div>', '<div class=page>{}</div>']).format(body)}</body></html>")
    return pages
