"""Lenient HTML parser that builds a flat tree of elements and text blocks in document order."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT_NODE = "#text"
ANCHOR_NODE = "#anchor"
# Training pages mark their main content with this attribute.
MAIN_CONTENT_ATTRIBUTE = "data-main"

# HTML elements grouped by parsing and rendering behavior.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNRENDERED_TAGS = frozenset(
    "script style title template noscript iframe svg object canvas select textarea button".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Attribute tokens that identify ads. Even inline elements with these are excluded from the surrounding text.
ADVERT_TOKENS = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored".split()
)
# Optional end tags: start tag -> (open elements it implicitly closes, ancestors that limit the scope).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier and taxonomy classes describe an element's features or category, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Tree:
    """Block elements and text blocks stored as parallel lists. Node 0 is the root; parents precede children.

    Inline elements have no nodes: their text is merged into the block, and link text counts toward ``link_chars``.
    ``tokens`` holds the words in an element's class, id, role and itemprop. An anchor id that only repeats
    the element's heading adds the ``ANCHOR_NODE`` token.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: [""])
    tokens: list[tuple[str, ...]] = field(default_factory=lambda: [()])
    texts: list[str] = field(default_factory=lambda: [""])
    link_chars: list[int] = field(default_factory=lambda: [0])
    marked: list[bool] = field(default_factory=lambda: [False])

    def add(
        self,
        parent: int,
        tag: str,
        tokens: tuple[str, ...] = (),
        text: str = "",
        link_chars: int = 0,
        marked: bool = False,
    ) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.tokens.append(tokens)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.marked.append(marked or self.marked[parent])
        return len(self.parents) - 1


def parse(html: str) -> Tree:
    """Parse any string into a tree, decoding character references and collapsing whitespace in each block."""
    builder = _TreeBuilder()
    # Browsers treat "<![" as the start of a comment regardless of what follows; HTMLParser may reject it.
    builder.feed(html.replace("<![", "<!?"))
    builder.close()
    builder.end_block()
    return builder.tree


def _tokenize_names(names: str) -> tuple[str, ...]:
    return tuple(part.lower() for part in _NAME_PART_PATTERN.findall(names))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tree = Tree()
        self._open = [0]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._named_by_id: list[int] = []
        # Root tag of the subtree being skipped, and open element counts by tag in that subtree, including the root.
        self._skipped: str | None = None
        self._skipped_open: dict[str, int] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipped:
            self._skipped_open[tag] = self._skipped_open.get(tag, 0) + 1
            return
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        tokens = (
            *_tokenize_names(_MODIFIER_CLASS_PATTERN.sub("", names)),
            *["hidden"] * is_hidden,
        )
        # Treat a custom element as a block unless it appears in inline text.
        if (
            tag in BLOCK_TAGS
            or "-" in tag
            and not self._pieces
            and self.tree.tags[self._open[-1]] != "p"
        ):
            self.end_block()
            if tag not in VOID_TAGS:
                self._end_implied(tag)
                self._depths.setdefault(tag, []).append(len(self._open))
                self._open.append(
                    self.tree.add(
                        self._open[-1],
                        tag,
                        tokens,
                        marked=MAIN_CONTENT_ATTRIBUTE in attributes,
                    )
                )
                if tokens and tokens == _tokenize_names(attributes.get("id") or ""):
                    self._named_by_id.append(self._open[-1])
        elif (
            tag in UNRENDERED_TAGS
            or tag not in VOID_TAGS
            and (is_hidden or not ADVERT_TOKENS.isdisjoint(tokens))
        ):
            self._skipped, self._skipped_open = tag, {tag: 1}
        else:
            self._in_link |= tag == "a" and "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._skipped and self._skipped_open.get(tag):
            self._skipped_open[tag] -= 1
            self._skipped = self._skipped if self._skipped_open[self._skipped] else None
        elif depth := self._depth_of(tag):
            # Closing an ancestor also closes an unclosed skipped element.
            self.end_block()
            self._close_to(depth)
            self._skipped, self._in_link = None, False
        elif tag in BLOCK_TAGS and not self._skipped:
            self.end_block()
        else:
            self._in_link &= tag != "a"

    def handle_data(self, data: str) -> None:
        if not self._skipped and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            self._link_chars += self._in_link * len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.tree.add(
                self._open[-1],
                TEXT_NODE,
                text=text,
                link_chars=min(self._link_chars, len(text)),
            )
            if self._named_by_id and self.tree.tags[self._open[-1]] in HEADING_TAGS:
                heading_tokens = _tokenize_names(text)
                for node in self._named_by_id:
                    self.tree.tokens[node] += (ANCHOR_NODE,) * (
                        self.tree.tokens[node] == heading_tokens
                    )
            self._named_by_id = []
        self._pieces, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        if self.tree.tags[self._open[-1]] in ("p", "head"):
            self._close_to(len(self._open) - 1)
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth_of, tags)) for tags in IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_to(close_depth)

    def _depth_of(self, tag: str) -> int:
        return depths[-1] if (depths := self._depths.get(tag)) else 0

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self.tree.tags[self._open.pop()]].pop()
