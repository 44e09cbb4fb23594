"""Parse possibly malformed HTML into trees of the block elements with visible text. The leaves are text blocks."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

# Block elements by category. All other elements are treated as inline.
BLOCK_TAGS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "inset": "blockquote pre figure figcaption details summary",
    "box": "div section center",
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
}
# Common tokens in class, id and role attributes, grouped by the page section they suggest.
ATTRIBUTE_TOKENS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip tabs toc toolbar topnav",
    "masthead": "banner brand branding hdr header logo masthead topbar",
    "colophon": "colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising adverts promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "signup": "form login newsletter search signup subscribe",
    "social": "follow share sharing social tags",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
}
# One bit flag per tag category and token category, plus one for text leaves.
NODE_FLAGS = {
    name: 1 << bit for bit, name in enumerate(["text", *BLOCK_TAGS, *ATTRIBUTE_TOKENS])
}

_TAG_FLAGS = {
    tag: NODE_FLAGS[category]
    for category, tags in BLOCK_TAGS.items()
    for tag in tags.split()
}
_TOKEN_FLAGS = {
    token: NODE_FLAGS[category]
    for category, tokens in ATTRIBUTE_TOKENS.items()
    for token in tokens.split()
}

# From the HTML standard: line breaks, void and document-level elements, elements whose content is not prose,
# and the open elements that each start tag implicitly closes.
_BREAK_TAGS = {"br", "hr"}
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dt", "dd"], {"p", "dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !(?=--) .*? (?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
        | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_TOKEN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the node flags derived from an element's attributes, and whether they hide the element."""
    flags, hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for token in _TOKEN.findall(value):
                flags |= _TOKEN_FLAGS.get(token.lower(), 0)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            hidden = True
    return flags, hidden


@dataclass
class _Element:
    """An open element. ``block`` is its nearest block ancestor, and ``node`` is its node index once it has text."""

    tag: str
    marks: int
    level: int
    is_block: bool
    block: "_Element | None"
    in_link: bool = False
    hidden: bool = False
    node: int | None = None


class DomForest:
    """The nodes of a batch of pages in document order, as parallel lists. A page's root is its own parent."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        self.roots: list[int] = []
        self.parents: list[int] = []
        self.marks: list[int] = []
        self.texts: list[str] = []
        self.link_chars: list[int] = []
        for html in pages:
            _PageParser(self).read(html or "")

    def add(self, parent: int, flags: int, text: str = "", link_chars: int = 0) -> int:
        self.parents.append(parent)
        self.marks.append(flags)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1


class _PageParser:
    """Parses one page into a forest in linear time, even if its tags are badly nested."""

    def __init__(self, forest: DomForest) -> None:
        forest.roots.append(forest.add(len(forest.parents), 0))
        self._forest = forest
        self._open = [_Element("", 0, 0, True, None, node=forest.roots[-1])]
        self._levels: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars, self._inline_marks = 0, -1

    def read(self, html: str) -> None:
        tokens = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._text(tokens[0])
        for slash, tag, attributes, text in zip(
            *(tokens[offset::5] for offset in range(2, 6))
        ):
            if tag:
                tag = tag.lower()
                if self._parts and (tag in _TAG_FLAGS or tag in _BREAK_TAGS):
                    self._end_block_of_text()
                if slash:
                    self._end(tag)
                elif tag not in _IGNORED_TAGS and tag not in _BREAK_TAGS:
                    self._start(tag, attributes)
            if text:
                self._text(text)
        self._end_block_of_text()

    def _block(self) -> _Element:
        innermost = self._open[-1]
        return innermost if innermost.is_block else innermost.block

    def _start(self, tag: str, attributes: str) -> None:
        flags, hidden = _parse_attributes(attributes) if attributes else (0, False)
        if is_block := tag in _TAG_FLAGS:
            while (block := self._block()).tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close_from(block.level)
            flags |= _TAG_FLAGS[tag]
        elif tag != "a" and attributes.endswith("/"):
            return
        parent, level = self._open[-1], len(self._open)
        if not parent.is_block:
            flags |= parent.marks
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        hidden = hidden or parent.hidden
        self._open.append(
            _Element(
                tag,
                flags,
                level,
                is_block,
                self._block(),
                in_link,
                hidden or tag in _NON_TEXT_TAGS,
            )
        )
        self._levels[tag].append(level)

    def _end(self, tag: str) -> None:
        levels = self._levels[tag]
        if levels and (
            tag in _TAG_FLAGS
            or tag in _NON_TEXT_TAGS
            or levels[-1] > self._block().level
        ):
            self._close_from(levels[-1])

    def _close_from(self, level: int) -> None:
        while len(self._open) > level:
            self._levels[self._open.pop().tag].pop()

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if element.hidden:
            return
        self._parts.append(text := unescape(text))
        if text and not text.isspace():
            self._link_chars += len(text) * element.in_link
            self._inline_marks &= 0 if element.is_block else element.marks

    def _end_block_of_text(self) -> None:
        """Flush buffered text to a leaf node, which inherits the flags of inline elements enclosing all of the text."""
        if text := " ".join("".join(self._parts).split()):
            flags = NODE_FLAGS["text"] | self._inline_marks
            self._forest.add(
                self._node(self._block()), flags, text, min(self._link_chars, len(text))
            )
        self._parts, self._link_chars, self._inline_marks = [], 0, -1

    def _node(self, block: _Element) -> int:
        pending, ancestor = [], block
        while ancestor.node is None:
            pending.append(ancestor)
            ancestor = ancestor.block
        for element in reversed(pending):
            element.node = self._forest.add(element.block.node, element.marks)
        return block.node
