"""Generate labelled training pages without manual annotation by rendering page text in random layouts.

Real pages have few distinct layouts, and their tag, class and id names are so predictive that a model would
overfit to them. Synthetic pages often omit those names and vary the position of menus, notices and comments.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from tenorline.llm.html_tree import MAIN_CONTENT_ATTRIBUTE

# Opening tags commonly used for each type of page section.
_OPENING_TAGS = {
    "menu": (
        "nav",
        'div class="menu"',
        'div role="navigation"',
        'div id="breadcrumbs"',
        "div",
    ),
    "header": (
        "header",
        'div id="header"',
        'div class="masthead"',
        'div role="banner"',
    ),
    "footer": (
        "footer",
        'div id="footer"',
        'div class="site-footer"',
        'div class="copyright"',
    ),
    "sidebar": (
        "aside",
        'div class="sidebar"',
        'div class="related-posts"',
        'section class="widget"',
    ),
    "notice": (
        'div class="cookie-notice"',
        'div class="ad"',
        'p class="advert"',
        'div class="promo"',
        "div hidden",
    ),
    "form": ("form", 'form class="search"', 'div class="newsletter"'),
    "comments": (
        'section id="comments"',
        'div class="comments"',
        'ol class="comment-list"',
        'div id="replies"',
    ),
    "comment": (
        'div class="comment"',
        "article",
        "li",
        "div",
        'div class="comment-body"',
    ),
    "article": (
        "article",
        "article",
        "main",
        'div id="content"',
        'div class="post-body"',
        "div",
        "div",
        "section",
    ),
    "wrapper": (
        "div",
        'div class="row"',
        "main",
        'div class="has-sidebar"',
        'div class="comments-open"',
        "form",
    ),
}
_PLACEHOLDER_TEXT = "This sentence stands in for the text of a page that has none."


def generate_synthetic_page(blocks: Sequence[str], seed: int) -> str:
    """Generate an HTML page whose article is sampled from ``blocks`` and marked with ``MAIN_CONTENT_ATTRIBUTE``.

    A small fraction of pages have no article.
    """
    rng = Random(seed)
    blocks = [escape(block) for block in blocks] or [
        " ".join([_PLACEHOLDER_TEXT] * length) for length in (1, 2, 4, 9)
    ]
    words = " ".join(blocks).split()
    default_tag = rng.choice(["p", "p", "p", "div"])
    block_probability = rng.choice([0.1, 0.7, 0.7, 1.0])

    def phrase(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(
                words, k=round(min_words * (max_words / min_words) ** rng.random())
            )
        )

    def element(opening_tag: str, *content: str) -> str:
        return f"<{opening_tag}>{''.join(content)}</{opening_tag.split()[0]}>"

    def section(kind: str, *content: str) -> str:
        return element(rng.choice(_OPENING_TAGS[kind]), *content)

    def maybe(probability: float, html: str) -> str:
        return html if rng.random() < probability else ""

    def paragraph() -> str:
        return rng.choice(blocks) if rng.random() < block_probability else phrase(1, 60)

    def links(max_words: int) -> str:
        anchors = [
            element('a href="/"', phrase(1, max_words))
            for _ in range(rng.randint(2, 7))
        ]
        link_list = element("ul", *[element("li", anchor) for anchor in anchors])
        return link_list if rng.random() < 0.7 else " ".join(anchors)

    def notice() -> str:
        opening_tag = rng.choice(_OPENING_TAGS["notice"])
        is_plain = opening_tag.startswith("p") or rng.random() < 0.6
        return element(
            opening_tag, phrase(3, 40) if is_plain else element("p", paragraph())
        )

    def form() -> str:
        return section(
            "form",
            element("p", phrase(2, 20)),
            element("label", phrase(1, 3)),
            "<input>",
        )

    def sidebar() -> str:
        heading = maybe(0.6, element("h3", phrase(1, 4)))
        return section(
            "sidebar", heading, rng.choice([links(8), element("p", paragraph())])
        )

    def comment() -> str:
        return section(
            "comment",
            maybe(0.5, element("h4", phrase(1, 2))),
            element("p", paragraph()),
        )

    def comments() -> str:
        entries = [comment() for _ in range(rng.randint(1, 6))]
        return section("comments", maybe(0.6, element("h2", phrase(1, 3))), *entries)

    def main_block() -> str:
        tag = rng.choices(
            [default_tag, "div", "h2", "blockquote", "pre", "ul", "table"],
            [16, 1, 2, 1, 1, 1, 1],
        )[0]
        if tag in ("ul", "table"):
            cells = [
                element("li" if tag == "ul" else "td", phrase(1, 12))
                for _ in range(rng.randint(1, 4))
            ]
            return element(
                f"{tag} {MAIN_CONTENT_ATTRIBUTE}",
                *(cells if tag == "ul" else [element("tr", *cells)]),
            )
        inline_link = maybe(0.15, " " + element('a href="/"', phrase(1, 3)))
        return element(
            f"{tag} {MAIN_CONTENT_ATTRIBUTE}",
            phrase(1, 8) if tag == "h2" else paragraph() + inline_link,
        )

    body = [
        main_block()
        for _ in range(rng.choices([1, 2, 3, 5, 8, 14, 60], [6, 5, 4, 3, 2, 2, 1])[0])
    ]
    for make_boilerplate in (notice, sidebar, form, lambda: section("menu", links(2))):
        body.insert(rng.randint(0, len(body)), maybe(0.12, make_boilerplate()))
    title = maybe(0.85, element(f"h1 {MAIN_CONTENT_ATTRIBUTE}", phrase(1, 14)))
    title = element("header", title) if rng.random() < 0.2 else title
    is_fragment = rng.random() < 0.25
    has_article = rng.random() < 0.95
    while rng.random() < 0.25:
        body = [element(rng.choice(["div", "section"]), *body)]
    article = section(
        "article",
        title,
        *body,
        maybe(0.15, section("footer", phrase(2, 15))),
        maybe(0.15, comments()),
    )
    content_area = [
        maybe(0.2, sidebar()),
        article * has_article,
        maybe(0.35, comments()),
        maybe(0.4, sidebar()),
    ]
    site_name = element(rng.choice(["h1", "div", "p"]), phrase(1, 6))
    page = [
        maybe(0.3, notice()),
        maybe(0.5, section("header", site_name, maybe(0.5, links(2)))),
        maybe(0.8, section("menu", links(2))),
        maybe(0.4, notice()),
        maybe(0.15 * has_article, element("div", phrase(2, 8))),
        (
            section("wrapper", *content_area)
            if rng.random() < 0.5
            else "".join(content_area)
        ),
        maybe(0.25, form()),
        maybe(0.15 * has_article, element("div", phrase(2, 12))),
        maybe(0.85, section("footer", phrase(2, 30), maybe(0.4, links(2)))),
    ]
    return "".join(page) if is_fragment else element("html", element("body", *page))
