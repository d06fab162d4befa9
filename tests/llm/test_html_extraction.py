"""Test HTML parsing, tree decoding against brute force, and main text extraction on held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenorline.llm import html_extraction, queries
from tenorline.llm.html_tree import parse
from tenorline.llm.page_layouts import generate_synthetic_page
from tests.llm.samples import prose
from tests.support import table

PAGES_SCHEMA = "page_id long, url string, html string, text string"
A, B, C, D = (prose(seed, 40).capitalize() + "." for seed in range(4))
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"

# Synthetic pages as (HTML, expected main text) pairs.
LAYOUTS = [
    (
        f"<html><head><title>Site</title></head><body><header><h1>Site</h1><nav>{MENU}</nav></header>"
        f"<div id=cookie-banner>We use cookies. <button>OK</button></div><main><article><h1>Fish &amp; chips</h1>"
        f"<p>{A}<div class=ad-slot>Buy now, at half price.</div><p>Yes.<h2>More</h2><ul><li>One<li>Two</ul><p>{B}"
        f"</article><section class=comments><h3>Replies</h3><div><p>{C}</p><p>{D}</p></div></section></main>"
        f"<aside><p>{C}</p></aside><form><label>Mail</label><input></form><footer>&copy; Site</footer>",
        f"Fish & chips\n{A}\nYes.\nMore\nOne\nTwo\n{B}",
    ),
    (
        f"<div>{MENU}</div><div><div><h1>Plain</h1><div>{A}</div><div>{B} <a href=/x>See\n  this</a>.</div></div>"
        f"<div class=sideBar>{D}</div></div><div><a href=/imprint>Imprint</a> <a href=/terms>Terms</a></div>",
        f"Plain\n{A}\n{B} See this.",
    ),
    (
        f"<nav>{MENU}</nav><article><h1>Brief</h1><p>No.</p></article><div id=comments><p>{A}<p>{B}</div>",
        "Brief\nNo.",
    ),
    (
        f"<body class=has-comments><form><nav>{MENU}</nav><h1>Wrapped</h1><p>{A}</form>",
        f"Wrapped\n{A}",
    ),
    (f"<body><p>{A}</p><p>{B}</p></body>", f"{A}\n{B}"),
    (f"<nav>{MENU}</nav><footer>Nothing here.</footer>", ""),
    *[
        (f"{before}<article><h1>Title</h1><p>{A}</p></article>{after}", f"Title\n{A}")
        for before, after in [
            ("<nav><button>Menu</nav>", ""),
            ("<div><span hidden>x</div>", ""),
            (
                '<div class="has-sidebar">',
                f"</div><div id=comments><p>{B}<p>{C}<p>{D}</div>",
            ),
            (
                '<div class="sidebar-right">',
                f"</div><div id=comments><p>{B}<p>{C}<p>{D}</div>",
            ),
            (
                "<header><svg><g><path></header><main>",
                f"<section id=comments><h2>Comments</h2><p>{B}</section></main>",
            ),
            (f"<site-frame><site-menu class=menu>{MENU}</site-menu>", "</site-frame>"),
        ]
    ],
    *[
        (
            f"<nav>{MENU}</nav><article><h1>Title</h1><p>{A}</p>{extra_html}</article>",
            f"Title\n{A}\n{extra_text}",
        )
        for extra_html, extra_text in [
            (
                f'<section id="related-work"><h2>Related work</h2><p>{B}</p></section>'
                f'<section id="discussion"><h2>Discussion</h2><p>{C}</p></section>',
                f"Related work\n{B}\nDiscussion\n{C}",
            ),
            (
                f'<h2 id="side-effects">Side effects</h2><p>{B}</p>',
                f"Side effects\n{B}",
            ),
            (f'<div class="post tag-social"><p>{B}</p><p>{C}</p></div>', f"{B}\n{C}"),
            (f'<ins class="ad">Buy now, at half price.</ins><p>{B}</p>', B),
            (
                "<p>The <acronym>UN</acronym> met <x-when>today</x-when>, at last.</p>",
                "The UN met today, at last.",
            ),
            (
                f'<p>{B}</p><div id="related-posts"><h2>Related posts</h2>{MENU}</div>',
                B,
            ),
        ]
    ],
]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return html_extraction.train_extractor(queries.table(spark, data_dir, "pages"))


def extract_texts(spark, model, pages):
    pages_df = table(
        spark,
        [(page_id, None, page, "clashing") for page_id, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    extracted_rows = (
        html_extraction.extract_main_text(pages_df, model).orderBy("page_id").collect()
    )
    assert all(row.n_chars == len(row.text) for row in extracted_rows)
    return [row.text for row in extracted_rows]


def blocks(page):
    return [text for text in parse(page).texts if text]


def test_parse_decodes_entities_and_drops_hidden_content():
    page = (
        "<title>t</title><script>var x='</p><p>no';</script><style>p{}</style><!-- <p>no --><![if x]><![?]>"
        "<p> one\n\t<b>tw<i>o</i> &lt;3&#x1F642;<br>three<p>four<span hidden>no</span></div></p>five"
    )
    assert blocks(page) == ["one two <3🙂", "three", "four", "five"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "li",
                "td",
                "a ",
                "svg",
                "<!",
                "[",
                "--",
                "&",
                "#",
                "x",
                "=",
                '"',
            ]
        )
    )
)
def test_arbitrary_input_parses_to_valid_tree(parts):
    assert all(
        parent < node
        for node, parent in enumerate(parse("".join(parts)).parents)
        if node
    )


def test_decode_finds_highest_scoring_consistent_selection():
    for seed in range(30):
        rng = np.random.default_rng(seed)
        parents, scores = [
            0,
            *(int(rng.integers(node)) for node in range(1, 8)),
        ], rng.normal(size=8)
        masks = [(True, *rest) for rest in product([False, True], repeat=7)]
        valid_masks = [
            mask
            for mask in masks
            if all(mask[parent] for parent, selected in zip(parents, mask) if selected)
        ]
        assert tuple(html_extraction.decode(parents, scores)) == max(
            valid_masks, key=lambda mask: scores @ mask
        )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    assert extract_texts(spark, model, [page for page, _ in LAYOUTS]) == [
        text for _, text in LAYOUTS
    ]


def test_precision_and_recall_on_held_out_synthetic_layouts(spark, model):
    pages = [
        generate_synthetic_page([prose(seed + n, 5 + 13 * n) for n in range(6)], -seed)
        for seed in range(1, 201)
    ]
    n_correct = n_extracted = n_expected = 0
    for page, text in zip(pages, extract_texts(spark, model, pages)):
        tree = parse(page)
        expected = {
            block
            for block, is_main in zip(tree.texts, tree.marked)
            if is_main and block
        }
        actual = set(text.splitlines())
        n_correct = n_correct + len(expected & actual)
        n_extracted = n_extracted + len(actual)
        n_expected = n_expected + len(expected)
    assert n_correct >= 0.97 * n_extracted and n_correct >= 0.97 * n_expected


def test_edge_case_pages_and_empty_tables(spark):
    empty_df = table(spark, [], PAGES_SCHEMA)
    model = html_extraction.train_extractor(empty_df)
    long_page = "<article><h1>Long</h1>" + f"<p>{A}</p>" * 5000 + "</article>"
    nested_page = f"<article><h1>Deep</h1>{'<div>' * 5000}<p>{A}</p>"
    pages = [None, "", "<", long_page, long_page, nested_page]
    assert extract_texts(spark, model, pages)[3:] == [
        "\n".join(["Long", *[A] * 5000])
    ] * 2 + [f"Deep\n{A}"]
    assert extract_texts(spark, model, pages[:2]) == ["", ""]
    assert html_extraction.extract_main_text(empty_df, model).collect() == []


def test_extracts_article_text_from_pages_table(spark, data_dir):
    def extract_article_text(page):
        fragments = re.split(
            "</?p>|</?h1>|<br>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", fragment)).split())
                    for fragment in fragments
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in queries.table(spark, data_dir, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in queries.main_texts(spark, data_dir).collect()
    } == expected
