"""Extract the main text of web pages using boosted trees over DOM nodes and tree-constrained decoding.

The model scores each node on whether it contains main content. Decoding then selects the set of nodes
with the highest total score, subject to dropping all descendants of any dropped node.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import chain
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame

from tenorline.llm.documents import annotate, sample_by_id, join_texts
from tenorline.llm.html_tree import ANCHOR_NODE, TEXT_NODE, Tree, parse
from tenorline.llm.page_layouts import generate_synthetic_page
from tenorline.llm.trees import Forest, fit_forest
from tenorline.llm.words import offsets
from tenorline.runtime import ensure_parallelism

# Categories of tags and attribute tokens used as features. The model learns the importance of each category.
TAG_KINDS = {
    "text": TEXT_NODE,
    "article": "article",
    "main": "main",
    "chrome": "nav aside footer form dialog menu",
    "header": "header",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "prose": "p blockquote pre figcaption",
    "list": "ul ol li dl dt dd table tr td th",
}
TOKEN_KINDS = {
    "content": "article body content entry main post story text",
    "chrome": (
        "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
        "cookies copyright footer hidden login masthead menu modal nav navbar navigation newsletter notice pagination "
        "popup promo recommended related search share sharing side sidebar signup social sponsor sponsored subscribe "
        "toolbar widget"
    ),
    "header": "header topbar",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "anchor": ANCHOR_NODE,
    # These tokens identify a page region even when they match a heading's text.
    "plainly": "comment comments advertisement footer menu navigation newsletter posts replies sidebar subscribe",
}

_TAGS = {kind: frozenset(names.split()) for kind, names in TAG_KINDS.items()}
_TOKENS = {
    f"named_{kind}": frozenset(names.split()) for kind, names in TOKEN_KINDS.items()
}
_LAYOUTS_PER_PAGE = 3
_MIN_LAYOUTS = 600


def train_extractor(
    pages: DataFrame, sample_size: int = 200, nodes_per_page: int = 400
) -> Forest:
    """Train the model on up to ``sample_size`` rows of ``page_id`` and ``html``, without manual labels.

    Each page provides training examples from two sources: its original markup, if it marks its content
    with ``data-main`` or has exactly one ``article`` element, and synthetic layouts built from its text,
    whose main content is known. Small samples are padded with synthetic text, so even an empty DataFrame
    produces a usable model. At most ``nodes_per_page`` evenly spaced labelled nodes are collected per page.
    """
    sampled_ids = sample_by_id(
        pages.select("page_id").dropna().distinct(), "page_id", sample_size
    )

    def build_examples(htmls: list[str]) -> Mapping[str, Any]:
        return {
            "examples": [
                _sample_training_examples(html, nodes_per_page).tobytes()
                for html in htmls
            ]
        }

    examples_df = annotate(
        join_texts(sampled_ids, pages, "page_id", "html"),
        build_examples,
        "examples binary",
        ["page_id"],
        "html",
    )
    page_examples = [
        np.frombuffer(row.examples, np.float32) for row in sorted(examples_df.collect())
    ]
    synthetic_trees = [
        parse(generate_synthetic_page([], seed))
        for seed in range(max(_MIN_LAYOUTS - _LAYOUTS_PER_PAGE * len(page_examples), 1))
    ]
    synthetic_examples = _build_labelled_features(synthetic_trees)
    examples = np.concatenate([*page_examples, synthetic_examples.ravel()]).reshape(
        -1, synthetic_examples.shape[1]
    )
    return fit_forest(
        examples[:, 1:],
        examples[:, 0],
        trees=40,
        depth=6,
        learning_rate=0.3,
        min_leaf_weight=3.0,
    )


def extract_main_text(
    pages: DataFrame,
    model: Forest,
    keep_cols: Sequence[str | Column] = ("page_id", "url"),
) -> DataFrame:
    """Return ``keep_cols``, the main ``text`` of each row's ``html``, and its length in code points as ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with ``\\n`` in document order; a ``<br>`` ends a block. Null or empty HTML and pages without
    main text produce an empty string. Malformed markup is parsed on a best-effort basis, with no limit
    on page length or depth. Duplicate rows and rows with a null ID are processed normally; other columns
    are ignored. A subtree is dropped if keeping it would leave the total score unchanged. Empty input
    produces an empty result. No shuffle is performed.
    """

    def extract_batch(htmls: list[str]) -> Mapping[str, Any]:
        trees = [parse(html) for html in htmls]
        scores = np.split(
            model.margins(_NodeArrays(trees).features()),
            offsets([len(tree.tags) for tree in trees])[1:-1],
        )
        texts = [
            "\n".join(
                text
                for text, is_selected in zip(
                    tree.texts, decode(tree.parents, node_scores)
                )
                if is_selected and text
            )
            for tree, node_scores in zip(trees, scores)
        ]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return annotate(
        ensure_parallelism(pages),
        extract_batch,
        "text string, n_chars long",
        keep_cols,
        "html",
    )


def decode(parents: Sequence[int], scores: np.ndarray) -> list[bool]:
    """Return a mask of the highest-scoring node set that includes node 0 and the parent of every selected node.

    A node's subtree score is its own score plus the positive subtree scores of its children. A
    high-scoring child can therefore outweigh a slightly negative ancestor, while a strongly negative
    ancestor is dropped along with its descendants.
    """
    subtree_scores = scores.tolist()
    for node in range(len(subtree_scores) - 1, 0, -1):
        if subtree_scores[node] > 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    is_selected = [True] * len(subtree_scores)
    for node in range(1, len(subtree_scores)):
        is_selected[node] = is_selected[parents[node]] and subtree_scores[node] > 0
    return is_selected


class _NodeArrays:
    """Columnar representation of the DOM nodes of multiple pages, with subtree and ancestor aggregations."""

    def __init__(self, trees: Sequence[Tree]):
        sizes = [len(tree.tags) for tree in trees]
        self.texts = list(chain.from_iterable(tree.texts for tree in trees))
        self.roots = np.repeat(offsets(sizes)[:-1], sizes)
        self.parents = np.concatenate([tree.parents for tree in trees]) + self.roots
        self.is_root = self.roots == np.arange(len(self.roots))
        self.chars = np.array([len(text) for text in self.texts])
        self.link_chars = np.concatenate([tree.link_chars for tree in trees])
        self.marked = np.concatenate([tree.marked for tree in trees])
        kinds = np.array(
            [
                _match_node_kinds(*tag_and_tokens)
                for tree in trees
                for tag_and_tokens in zip(tree.tags, tree.tokens)
            ]
        )
        self.kinds = dict(zip([*_TAGS, *_TOKENS], kinds.T))
        # Nodes are in document order, so each subtree is a contiguous range from its root up to ``ends``.
        ends = list(range(1, len(self.roots) + 1))
        parents = self.parents.tolist()
        for node in range(len(ends) - 1, -1, -1):
            ends[parents[node]] = max(ends[parents[node]], ends[node])
        self.ends = np.array(ends)
        # Within content, an ID that matches a heading names a topic (e.g. "side effects"), not a page region.
        in_content = (
            self.above(
                self.kinds["article"] | self.kinds["main"] | self.kinds["named_content"]
            )
            > 0
        )
        in_content |= self.kinds["heading"]
        is_topic_anchor = (
            self.kinds.pop("named_anchor")
            & ~self.kinds.pop("named_plainly")
            & in_content
        )
        for kind in ("named_chrome", "named_header", "named_comments"):
            self.kinds[kind] &= ~is_topic_anchor

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])

    def in_boilerplate(self) -> np.ndarray:
        """Return a mask of nodes within elements that have boilerplate tags or tokens, ignoring article wrappers."""
        kinds, chars = self.kinds, self.below(self.chars)
        is_large = 2 * chars > chars[self.roots]
        has_title, has_article = (
            is_large & (self.below(kinds[kind]) > 0) for kind in ("title", "article")
        )
        # Any element that contains the article's title is a wrapper, regardless of article length.
        has_title |= (
            self.below(
                kinds["title"] & (self.above(kinds["article"] | kinds["main"]) > 0)
            )
            > 0
        )
        # A comment may itself be an ``article`` element, but it does not contain the page title.
        is_candidate = (kinds["chrome"] | kinds["named_chrome"]) & ~has_article | kinds[
            "named_comments"
        ]
        return self.above(is_candidate & ~has_title) > 0

    def features(self) -> np.ndarray:
        """Return one feature row per node. Sizes are capped or divided by the sibling mean to avoid article length bias."""
        nodes = np.arange(len(self.roots))
        parents = self.parents
        roots = self.roots
        chars = self.below(self.chars)
        link_chars = self.below(self.link_chars)
        block_counts = self.below(self.chars > 0)
        punctuation_counts = self.below(
            np.array([text.count(".") + text.count(",") for text in self.texts])
        )
        in_boilerplate = self.in_boilerplate()
        content_chars = self.below((self.chars - self.link_chars) * ~in_boilerplate)
        page_share = _share(content_chars, content_chars[roots])
        char_offsets = offsets(self.chars)[:-1]
        landmarks = [
            self.below(self.kinds[kind] & ~in_boilerplate) > 0
            for kind in ("title", "article")
        ]
        columns = [
            # Subtree text density, link density and boilerplate share.
            np.log1p(chars).clip(max=7),
            block_counts.clip(max=8),
            np.log1p(_share(chars, self.ends - nodes)),
            _share(punctuation_counts, chars),
            _share(link_chars, chars),
            _share(link_chars, chars)[parents],
            _share(content_chars, chars),
            in_boilerplate,
            # Relative size and position within the page.
            page_share.clip(min=0.05),
            page_share[parents],
            page_share[parents[parents]],
            self.above(~self.is_root).clip(max=8),
            _share(char_offsets - char_offsets[roots], chars[roots]),
            *[
                has_landmark[level]
                for has_landmark in landmarks
                for level in (nodes, parents, parents[parents], roots)
            ],
            *self._among_siblings(chars, content_chars),
            # Tag and attribute token categories of the node and its ancestors.
            *self.kinds.values(),
            *[
                self.above(is_kind) > 0
                for kind, is_kind in self.kinds.items()
                if kind != "text"
            ],
        ]
        return np.column_stack(columns).astype(np.float32)

    def _among_siblings(
        self, chars: np.ndarray, content_chars: np.ndarray
    ) -> list[np.ndarray]:
        """Return sibling features: count, relative rank and size, and content length of the previous and next siblings."""
        parents = self.parents
        order = np.argsort(self.parents, kind="stable")
        sibling_counts = np.bincount(parents[~self.is_root], minlength=len(parents))[
            parents
        ]
        rank, prev_chars, next_chars = (np.zeros(len(parents)) for _ in range(3))
        rank[order] = np.arange(len(parents)) - np.searchsorted(
            parents[order], parents[order]
        )
        has_same_parent = parents[order[1:]] == parents[order[:-1]]
        prev_chars[order[1:]] = content_chars[order[:-1]] * has_same_parent
        next_chars[order[:-1]] = content_chars[order[1:]] * has_same_parent
        relative_size = _share(chars * sibling_counts, chars[parents]).clip(max=8)
        return [
            sibling_counts.clip(max=12),
            _share(rank, sibling_counts),
            relative_size,
            *np.log1p([prev_chars, next_chars]).clip(max=7),
        ]


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


@lru_cache(maxsize=4096)
def _match_node_kinds(tag: str, tokens: tuple[str, ...]) -> tuple[bool, ...]:
    return *(tag in names for names in _TAGS.values()), *(
        not names.isdisjoint(tokens) for names in _TOKENS.values()
    )


def _build_labelled_features(trees: Sequence[Tree]) -> np.ndarray:
    """Return one row per non-root node: its label (whether it contains marked text) followed by its features."""
    nodes = _NodeArrays(trees)
    return np.column_stack(
        [nodes.below(nodes.marked & (nodes.chars > 0)) > 0, nodes.features()]
    )[~nodes.is_root]


def _sample_training_examples(html: str, limit: int) -> np.ndarray:
    tree = parse(html)
    nodes = _NodeArrays([tree])
    if not any(tree.marked) and nodes.kinds["article"].sum() == 1:
        tree.marked = list(
            (nodes.above(nodes.kinds["article"]) > 0) & ~nodes.in_boilerplate()
        )
    main_blocks = [
        text for text, is_main in zip(tree.texts, tree.marked) if text and is_main
    ]
    blocks = main_blocks or [
        text
        for text, link_chars in zip(tree.texts, tree.link_chars)
        if len(text) > 2 * link_chars
    ]
    synthetic_trees = [
        parse(
            generate_synthetic_page(blocks, len(html) * _LAYOUTS_PER_PAGE + layout_idx)
        )
        for layout_idx in range(_LAYOUTS_PER_PAGE)
    ]
    examples = _build_labelled_features(
        [tree, *synthetic_trees] if main_blocks else synthetic_trees
    )
    return examples[:: len(examples) // limit + 1]
