"""Parse HTML pages into trees of block elements with text leaves, stored in flat arrays."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable
from functools import cached_property
from html.parser import HTMLParser
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Block-level tags and ARIA roles, grouped by their structural role in a page.
_TAGS_BY_ROLE = {
    "text": "",
    "page": "",
    "paragraph": "p blockquote pre dd dt caption figcaption summary",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li td th",
    "box": "div section center figure details hgroup",
    "article": "article",
    "main": "main",
    "menu": "nav menu navigation menubar",
    "header": "header banner",
    "footer": "footer address contentinfo",
    "aside": "aside dialog complementary alert alertdialog",
    "form": "form fieldset legend search",
}
ROLES = tuple(_TAGS_BY_ROLE)
_ROLE_INDEX_BY_TAG = {
    tag: idx for idx, tags in enumerate(_TAGS_BY_ROLE.values()) for tag in tags.split()
}

# Void elements (no end tag), elements without readable text, and form controls.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "script style title template noscript svg iframe select textarea button".split()
)
_FORM_CONTROL_TAGS = {"input", "select", "textarea", "button"}
_ROOT_TAGS = {"html", "body"}
_CONTAINER_TAGS = {"", "div", "section", "article", "main"}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class names and ids that suggest boilerplate or article content, respectively.
_BOILERPLATE_NAMES = re.compile(
    "comment(?!ary)|sidebar|advert|sponsor|cookie|consent|footer|masthead|breadcrumb|newsletter"
    "|menu|banner|promo|related|widget|social|subscri|copyright|disclaimer|popup|notice|recommend"
    "|(?<![a-z])(?:ad(?:s|sense|box|slot|unit)?|[a-z]*nav|nav(?:bar|igation)|header|top(?:bar)?"
    "|side|aside|rail|foot|bottom|share|sharing|repl(?:y|ies)|responses?|discussion|disqus|alert"
    "|modal|gdpr|legal|tags|meta|byline|pager|pagination|search|login|signup|teaser)(?![a-z])"
)
_ARTICLE_NAMES = re.compile(
    "article|content|story|(?<![a-z])(?:post|entry|main|body|text|prose)"
)
# Class names that describe an article's topic or a page's state rather than the element itself.
_MODIFIER_CLASSES = re.compile(r"(?<!\S)(?:tag|category|has|with|no)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Out-of-range numeric character references; Python's int conversion rejects very long ones.
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,}")
_TRUNCATED_MARKUP = re.compile("<[a-zA-Z/!?]")


class _OpenBlock(NamedTuple):
    """An open block element, with its node index and its position in the open-element stack."""

    tag: str
    node: int
    place: int


class _PageParser(HTMLParser):
    """Parses one page, appending its nodes to ``nodes`` in preorder and their text to ``texts``.

    Each node is ``[parent, depth, role, boilerplate name flag, article name flag,
    form control count, link character count, subtree end]``.
    """

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        self._open: list[tuple[str, bool]] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._blocks: list[_OpenBlock] = []
        self._pieces: list[str] = []
        self._linked = self._unread = self._breaks = 0
        self._blocks.append(_OpenBlock("", self._add(ROLES.index("page")), -1))

    def _add(self, role: int, names: str = "", text: str = "") -> int:
        names = names and _MODIFIER_CLASSES.sub("", names)
        has_boilerplate_name = bool(names and _BOILERPLATE_NAMES.search(names))
        has_article_name = bool(names and _ARTICLE_NAMES.search(names))
        parent = self._blocks[-1].node if self._blocks else -1
        node_idx = len(self._nodes)
        link_chars = min(self._linked, len(text))
        self._nodes.append(
            [
                parent,
                len(self._blocks),
                role,
                has_boilerplate_name,
                has_article_name,
                0,
                link_chars,
                node_idx + 1,
            ]
        )
        self._texts.append(text)
        return node_idx

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(0, text=text)
            self._pieces, self._linked = [], 0

    def _release(self, stack_idx: int) -> None:
        tag, is_skipped = self._open[stack_idx]
        if tag:
            self._open[stack_idx] = "", False
            self._places[tag].pop()
            self._unread -= is_skipped

    def _close_block(self) -> None:
        self._end_text()
        self._nodes[self._blocks.pop().node][-1] = len(self._nodes)

    def _role(self, tag: str, attr_map: dict[str, str], names: str) -> int | None:
        """Return the role index, or None for an inline element.

        An inline element between blocks is treated as a ``div`` if it has a boilerplate name.
        """
        if tag in _ROLE_INDEX_BY_TAG:
            return _ROLE_INDEX_BY_TAG.get(attr_map.get("role"), _ROLE_INDEX_BY_TAG[tag])
        is_standalone = self._blocks[-1].tag in _CONTAINER_TAGS and not self._pieces
        return (
            _ROLE_INDEX_BY_TAG["div"]
            if is_standalone and _BOILERPLATE_NAMES.search(names)
            else None
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while tag in _ROLE_INDEX_BY_TAG and not self._unread:
            open_tag = self._blocks[-1].tag
            if open_tag != "p" and open_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                break
            self.handle_endtag(open_tag)
        if tag in _FORM_CONTROL_TAGS:
            self._nodes[self._blocks[-1].node][5] += 1
        if tag in _VOID_TAGS:
            self._handle_void(tag)
            return
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = bool(attr_map) and (
            "hidden" in attr_map or _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        is_skipped = tag in _SKIPPED_TAGS or (bool(is_hidden) and tag not in _ROOT_TAGS)
        has_name = (
            "class" in attr_map or "id" in attr_map or "-" in tag
        ) and tag not in _ROOT_TAGS
        names = (
            f"{attr_map.get('class', '')} {attr_map.get('id', '')}".lower()
            if has_name
            else ""
        )
        names += f" {tag}" if "-" in tag else ""
        if not self._unread and (role := self._role(tag, attr_map, names)):
            self._end_text()
            self._blocks.append(
                _OpenBlock(tag, self._add(role, names), len(self._open))
            )
        self._places[tag].append(len(self._open))
        self._open.append((tag, is_skipped))
        self._unread += is_skipped

    def _handle_void(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace; ``<hr>`` or repeated ``<br>`` ends the text block."""
        if tag in ("br", "hr") and not self._unread:
            self.handle_data(" ")
            self._breaks += 1
            if tag == "hr" or self._breaks > 1:
                self._end_text()

    def handle_endtag(self, tag: str) -> None:
        if not self._places[tag]:
            if tag == "p" and not self._unread:
                self._end_text()
            return
        stack_idx = self._places[tag][-1]
        block_idx = bisect_left(self._blocks, stack_idx, key=attrgetter("place"))
        if block_idx < len(self._blocks) and self._blocks[block_idx].place > stack_idx:
            # As in browsers, closing an inline element does not close the blocks inside it.
            self._release(stack_idx)
            return
        while len(self._open) > stack_idx:
            self._release(len(self._open) - 1)
            self._open.pop()
        while len(self._blocks) > block_idx:
            self._close_block()

    def handle_data(self, data: str) -> None:
        is_blank = data.isspace()
        if not self._unread and (self._pieces or not is_blank):
            self._pieces.append(data)
            self._breaks *= is_blank
            if self._places["a"]:
                self._linked += len(data)

    def read(self, html: str) -> None:
        html = _OVERSIZED_CHAR_REF.sub("&#65533", html)
        # Browsers treat marked sections as comments, whereas HTMLParser rejects unknown ones.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            self.close()
        while self._blocks:
            self._close_block()


class DomForest:
    """DOM nodes of multiple pages in document order. Node ``i``'s subtree is ``[i, end[i])``."""

    def __init__(self, pages: Iterable[str | None]):
        nodes: list[list[int]] = []
        self.texts: list[str] = []
        for html in pages:
            _PageParser(nodes, self.texts).read(html or "")
        columns = np.array(nodes, np.int64).reshape(-1, 8).T.copy()
        self.parent, self.depth, self.role, self.bad_name, self.good_name = columns[:5]
        self.controls, self.linked, self.end = columns[5:]
        self.roots = np.flatnonzero(self.parent < 0)
        self.page = np.cumsum(self.parent < 0) - 1

    def has_role(self, *roles: str) -> np.ndarray:
        return np.isin(self.role, [ROLES.index(role) for role in roles])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is true for each node or any of its ancestors."""
        end_counts = np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        return np.cumsum(mask - end_counts) > 0

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by increasing depth, excluding the roots."""
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(self.depth[order])) + 1)[1:]
