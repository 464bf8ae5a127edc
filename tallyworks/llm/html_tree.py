"""Parse web pages into trees of block elements with text runs as leaves, and compute per-node features.

The parser tolerates malformed markup: missing end tags are inferred as in browsers, and unmatched ones are ignored.
Content that a browser would not render as text, such as scripts, styles, controls and hidden elements, is excluded.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import counts_to_offsets

# Block-level tags, grouped by kind.
BLOCK_KINDS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quotation": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "navigation": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend",
    "box": "div section center details summary hgroup body",
}

# Keywords in class, id and role attributes, grouped by the kind of element they indicate.
ATTRIBUTE_KINDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination skip tags toc toolbar",
    "edge": "banner bottom colophon contentinfo copyright foot footer head header legal logo masthead top topbar",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads advert adverts advertisement advertising promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "comment": "comment comments discussion feedback replies reply respond responses",
    "prompt": "byline login meta newsletter search share sharing signup social subscribe",
}

_TAG_TO_KIND = {
    tag: 1 << bit
    for bit, tags in enumerate(BLOCK_KINDS.values())
    for tag in tags.split()
}
_WORD_TO_KIND = {
    word: 1 << bit
    for bit, words in enumerate(ATTRIBUTE_KINDS.values(), len(BLOCK_KINDS))
    for word in words.split()
}
_KIND_BITS = {
    kind: 1 << bit for bit, kind in enumerate([*BLOCK_KINDS, *ATTRIBUTE_KINDS])
}
_CONTENT_MASK = sum(_KIND_BITS[kind] for kind in ("article", "main", "content"))
_BOILERPLATE_MASK = sum(
    _KIND_BITS[kind]
    for kind in [
        "navigation",
        "header",
        "footer",
        "aside",
        "form",
        *[*ATTRIBUTE_KINDS][1:],
    ]
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    [*_HEADING_TAGS, "p"], _HEADING_TAGS
)

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*+>?",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NUMERIC_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the bitmask of kinds indicated by an element's attributes, and whether the element is hidden."""
    kinds, hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(value):
                kinds |= _WORD_TO_KIND.get(word.lower(), 0)
        hidden = (
            hidden
            or name == "hidden"
            or name == "style"
            and bool(_HIDDEN_STYLE.search(value))
        )
    return kinds, hidden


class _OpenElement(NamedTuple):
    """An unclosed element. ``block`` is the stack position of the nearest block element, whose node it shares."""

    tag: str
    node: int
    block: int
    inline_kinds: int = 0
    linked: bool = False
    hidden: bool = False


class PageTrees:
    """The nodes of several pages in document order, so each subtree is a contiguous range. A root's parent is -1."""

    def __init__(self, pages: Iterable[str]):
        self.parents: list[int] = []
        self.ends: list[int] = []
        self.kinds: list[int] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        for page in pages:
            self._parse(page)

    def _add(self, parent: int, kinds: int, text: str = "", link_chars: int = 0) -> int:
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.kinds.append(kinds)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1

    def _parse(self, page: str) -> None:
        self._stack, self._unclosed, self._run = [], defaultdict(list), []
        self._push(_OpenElement("", self._add(-1, 0), 0))
        offset = 0
        while offset < len(page):
            markup = _MARKUP.search(page, offset)
            start, end = markup.span() if markup else (len(page), len(page))
            if start > offset and not self._stack[-1].hidden:
                self._run.append((page[offset:start], self._stack[-1]))
            offset = end
            if markup and markup[2]:
                tag = markup[2].lower()
                if markup[1]:
                    self._end_tag(tag)
                elif tag not in _RAW_TEXT_END_PATTERNS:
                    self._start_tag(tag, markup[3])
                elif not markup[3].endswith("/"):
                    offset = _RAW_TEXT_END_PATTERNS[tag].search(page, offset).start()
        self._close(0)

    def _start_tag(self, tag: str, attributes: str) -> None:
        kinds, hidden = (
            _parse_attributes(attributes)
            if attributes and tag != "body"
            else (0, False)
        )
        if tag in _TAG_TO_KIND:
            while (
                open_tag := self._stack[self._stack[-1].block].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1].block)
            self._end_run()
            parent = self._stack[-1]
            node = self._add(parent.node, _TAG_TO_KIND[tag] | kinds)
            self._push(
                _OpenElement(
                    tag,
                    node,
                    len(self._stack),
                    0,
                    parent.linked,
                    parent.hidden or hidden,
                )
            )
        elif tag in _VOID_TAGS or tag != "a" and attributes.endswith("/"):
            self._break_at(tag)
        elif tag not in ("html", "head"):
            parent = self._stack[-1]
            linked = parent.linked or tag == "a" and "href" in attributes.lower()
            hidden = hidden or parent.hidden or tag in _SKIPPED_TAGS
            self._push(
                _OpenElement(
                    tag,
                    parent.node,
                    parent.block,
                    parent.inline_kinds | kinds,
                    linked,
                    hidden,
                )
            )

    def _push(self, element: _OpenElement) -> None:
        self._unclosed[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _end_tag(self, tag: str) -> None:
        current = self._stack[-1]
        unclosed = self._unclosed[tag]
        if tag in _HEADING_TAGS and self._stack[current.block].tag in _HEADING_TAGS:
            self._close(current.block)
        elif not unclosed:
            self._break_at(tag)
        # An inline formatting element cannot close blocks that were opened inside it.
        elif (
            unclosed[-1] > current.block
            or tag in _TAG_TO_KIND
            or tag == "a"
            or self._stack[unclosed[-1]].hidden
        ):
            self._close(unclosed[-1])

    def _break_at(self, tag: str) -> None:
        if tag == "br":
            self._run.append((" ", self._stack[-1]))
        elif tag in ("hr", "p"):
            self._end_run()

    def _close(self, position: int) -> None:
        """Close the element at the given stack position and all elements nested inside it."""
        if self._stack[-1].block >= position:
            self._end_run()
        while len(self._stack) > position:
            element = self._stack.pop()
            self._unclosed[element.tag].pop()
            self.ends[element.node] = len(self.parents)

    def _end_run(self) -> None:
        """Flush the buffered text to a leaf node, which inherits the inline kinds that apply to the entire run."""
        if not self._run:
            return
        parts, kinds, link_chars = [], -1, 0
        for raw, element in self._run:
            parts.append(
                html.unescape(
                    _NUMERIC_CHAR_REF.sub(r"&#\1", raw) if "&#" in raw else raw
                )
            )
            if not parts[-1].isspace():
                kinds &= element.inline_kinds
                link_chars += element.linked * len(parts[-1])
        self._run = []
        if text := " ".join("".join(parts).split()):
            self._add(self._stack[-1].node, kinds, text, min(link_chars, len(text)))

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def features(self) -> np.ndarray:
        """Return a matrix with one row per feature and one column per node."""
        parents = np.array(self.parents)
        ends = np.array(self.ends)
        kinds = np.array(self.kinds)
        nodes = np.arange(len(parents))
        text_lengths = np.array([len(text) for text in self.texts])
        root = np.maximum.accumulate(nodes * (parents < 0))
        parent = np.where(parents < 0, nodes, parents)

        def sum_over_ancestors(values: np.ndarray) -> np.ndarray:
            return np.cumsum(values - np.bincount(ends, values, len(nodes) + 1)[:-1])

        def find_nearest_ancestor(mask: np.ndarray) -> np.ndarray:
            ancestor = np.where(mask, nodes, parent)
            while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
                ancestor = next_ancestor
            return ancestor

        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        def sum_preceding(values: np.ndarray) -> np.ndarray:
            prefix_sums = counts_to_offsets(values)
            return prefix_sums[:-1] - prefix_sums[root]

        depth = sum_over_ancestors(np.ones(len(nodes)))
        non_link_lengths = text_lengths - np.array(self.link_chars)
        chars, non_link_chars, num_leaves = (
            self.subtree_sums(values)
            for values in (text_lengths, non_link_lengths, text_lengths > 0)
        )
        boilerplate_root = find_nearest_ancestor(kinds & _BOILERPLATE_MASK > 0)
        content_root = find_nearest_ancestor(kinds & _CONTENT_MASK > 0)
        is_title = kinds & _KIND_BITS["title"] > 0
        in_paragraph = kinds[parent] & _KIND_BITS["paragraph"] > 0
        num_titles = self.subtree_sums(is_title)
        num_content_roots = self.subtree_sums(
            (content_root == nodes) & (boilerplate_root != nodes)
        )
        num_siblings = np.bincount(parent, (chars > 0) & (parents >= 0), len(nodes))[
            parent
        ]
        container = find_nearest_ancestor(num_leaves > 1)
        subtree_features = [
            chars,
            num_leaves,
            safe_divide(chars, ends - nodes),
            safe_divide(non_link_chars, chars),
            safe_divide(non_link_chars, non_link_chars[root]),
            safe_divide(self.subtree_sums(text_lengths * in_paragraph), chars),
            num_titles > 0,
            num_content_roots > 0,
        ]
        rows = [
            *(
                feature[context]
                for feature in subtree_features
                for context in (nodes, container, boilerplate_root)
            ),
            *(kinds & bit > 0 for bit in _KIND_BITS.values()),
            *(sum_over_ancestors(kinds & bit > 0) > 0 for bit in _KIND_BITS.values()),
            boilerplate_root != root,
            content_root != root,
            num_content_roots[root] > 0,
            np.sign(depth[content_root] - depth[boilerplate_root]),
            safe_divide(non_link_chars[content_root], non_link_chars[root]),
            num_titles[content_root] > 0,
            num_titles[parent[container]] > 0,
            num_titles[root] > 0,
            sum_preceding(is_title) > 0,
            safe_divide(sum_preceding(text_lengths), chars[root]),
            text_lengths > 0,
            depth,
            depth - depth[container],
            num_siblings,
            safe_divide(chars, chars[parent]),
            safe_divide(chars[parent] - chars, num_siblings - 1),
        ]
        return np.array(rows, np.float32)
