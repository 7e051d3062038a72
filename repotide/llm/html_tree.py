"""Lenient HTML parser that builds a tree of block elements with text runs as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from repotide.plans.shipping import ships_with_tasks

TEXT_RUN = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which start a new line.
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable prose.
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe label noframes noscript object script select style svg
    template textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}
# Tags and role, class or id keywords that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply search share
    sidebar social sponsor sponsored subscribe""".split()
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes like `has-comments` or `tag-social` describe an element's state or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects thousands of digits. Eight digits already exceed the highest code point.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Node:
    """A block element or a text run. Inline elements are counted in their run's `tags`."""

    tag: str
    parent: Node | None
    classes: str = ""
    furniture: bool = False
    children: list[Node] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    in_link: bool
    unread: bool


@ships_with_tasks
def parse_blocks(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Accepts any string."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None)]
        self._open = [_OpenElement("body", self.nodes[0], False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: Node | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].unread:
                self._run = None
            return
        if tag in _BLOCK_TAGS and self._depths["p"]:
            self._end(["p"], shields=_IGNORED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])

        _, block, in_link, is_ignored = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_link = tag == "a" and "href" in attributes
        is_boilerplate = self._is_furniture(tag, attributes)
        is_ignored = is_ignored or tag in _IGNORED_TAGS or _is_hidden(attributes)
        if is_ignored or (is_boilerplate and tag not in _BLOCK_TAGS):
            is_ignored = True
        elif tag in _BLOCK_TAGS:
            block = self._add(
                Node(tag, block, attributes.get("class", ""), is_boilerplate)
            )
            self._run = None
        else:
            run = self._current_run()
            run.tags += 1
            run.links += is_link
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, block, in_link or is_link, is_ignored))

    def handle_endtag(self, tag: str) -> None:
        self._end(HEADINGS if tag in HEADINGS else [tag])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unread or (self._run is None and data.isspace()):
            return
        run = self._current_run()
        run.pieces.append(data)
        char_count = len(" ".join(data.split()))
        run.chars += char_count
        run.link_chars += char_count if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        markers = {tag} & _BOILERPLATE_TAGS
        if (
            attributes
            and tag != "main"
            and not (self._depths["pre"] or self._depths["code"])
        ):
            # Ignore heading ids: they usually repeat the heading text and can contain any keyword.
            keys = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
            names = _MODIFIER_CLASS_PATTERN.sub(
                "", " ".join(attributes.get(key, "") for key in keys)
            )
            markers |= _BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
            )
        if self._depths["article"]:
            markers.discard("header")
        return bool(markers)

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node

    def _current_run(self) -> Node:
        if self._run is None:
            self._run = self._add(Node(TEXT_RUN, self._open[-1].block))
        return self._run

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _end(self, tags: Iterable[str], shields: Iterable[str] = ()) -> None:
        """Close the innermost open element matching `tags` and its unclosed descendants."""
        depth = self._innermost(tags)
        if not depth or (shields and self._innermost(shields) > depth):
            return
        block = self._open[-1].block
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        if self._open[-1].block is not block:
            self._run = None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
