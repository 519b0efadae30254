"""Parse HTML into trees of block elements with text runs as leaves, repairing malformed markup roughly as browsers do."""

import re
from html import unescape
from typing import NamedTuple

# Tag names, roles and class or id keywords that indicate an element's purpose.
CUES = {
    "landmark": "article main",
    "content": "blog body content entry hentry post prose story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip tabs toolbar topnav",
    "header": "banner branding hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert announcement consent cookie cookies gdpr modal notice notification overlay paywall popup dialog",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comments": "cmt comment commentlist comments discussion disqus replies reply respond responses thread",
    "teasers": "popular recommended related share sharing social tags teaser teasers trending",
    "headline": "h1",
}
CUE_BITS = {name: 1 << index for index, name in enumerate(CUES)}

# Block-level tags, grouped by kind. Kind 0 is a text node.
BLOCK_KINDS = [
    "",
    "p",
    "h1 h2 h3 h4 h5 h6",
    "ul ol dl menu",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th",
    "blockquote pre figure figcaption caption address details summary",
    "article aside center dialog div fieldset footer form header hgroup legend main nav search section",
]
_IGNORED_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Maps a start tag to the open tags it implicitly closes and the scope boundary tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
    "tr": (["tr"], ["table"]),
    "a": (["a"], []),
}

# Every alternative can terminate at the end of input, so malformed markup is never scanned twice.
_TOKEN_PATTERN = re.compile(
    r"""
      (?P<text>[^<]+|<(?![a-z!?/]))
    | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <!(?=--).*?(?:-->|\Z)
    | <[^>]*>?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(BLOCK_KINDS) for tag in tags.split()
}
_CUE_BIT_BY_WORD = {
    word: CUE_BITS[name] for name, words in CUES.items() for word in words.split()
}
_NAME_PARTS_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Ignore names that describe the page, such as "has-sidebar" or "tag-cookies", and generated names such as "x3ad9".
_IGNORED_NAME_PATTERN = re.compile(
    r"(?:has|no|with|without|tag|category)[-_]|.*\d[a-zA-Z]"
)


class Node(NamedTuple):
    """An element or text node. Nodes are numbered in document order, so a parent precedes its children."""

    parent: int
    depth: int
    kind: int
    cues: int
    chars: int
    link_chars: int
    stops: int


class Forest(NamedTuple):
    """The nodes of several pages and their texts. Each page begins with a root whose parent is -1."""

    nodes: list[Node]
    texts: list[str]


class _OpenElement(NamedTuple):
    """An open element, with its own or enclosing block node and the state that its content inherits."""

    tag: str
    node: int
    inline_cues: int = 0
    is_link: bool = False
    is_hidden: bool = False


def parse_pages(pages: list[bytes]) -> Forest:
    """Parse complete UTF-8 HTML pages, skipping text in scripts, styles, controls and hidden elements."""
    forest = Forest([], [])
    for page in pages:
        _TreeBuilder(forest).read(page.decode("utf-8-sig", errors="replace"))
    return forest


class _TreeBuilder:
    """Adds one page to a forest. Each tag takes constant time, regardless of nesting depth."""

    def __init__(self, forest: Forest):
        self._forest = forest
        self._open = [_OpenElement("", self._add(-1, _KIND_BY_TAG["div"], 0))]
        self._places: dict[str, list[int]] = {}
        self._run: list[tuple[str, _OpenElement]] = []

    def read(self, page: str) -> None:
        for text, _, end_slash, tag, attributes in _TOKEN_PATTERN.findall(
            _OVERLONG_REFERENCE_PATTERN.sub("&#0;", page)
        ):
            if end_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif text:
                self._write(unescape(text))
        self._end_run()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS or (tag in _NON_TEXT_TAGS and attributes.endswith("/")):
            if tag == "br":
                self._write(" ")
            elif tag == "hr":
                self._end_run()
            return
        if tag in _IMPLIED_END_TAGS:
            close_index, scope_index = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_index > scope_index:
                self._end(self._open[close_index].tag)
        kind = _KIND_BY_TAG.get(tag)
        if (
            kind
            and self._places.get("p")
            and self._open[-1].is_hidden == self._open[self._places["p"][-1]].is_hidden
        ):
            self._end("p")
        parent = self._open[-1]
        cues, is_hidden = _parse_attributes(attributes) if attributes else (0, False)
        if is_hidden or parent.is_hidden or tag in _NON_TEXT_TAGS:
            element = _OpenElement(tag, parent.node, is_hidden=True)
        elif kind:
            self._end_run()
            node = self._add(
                parent.node,
                kind,
                cues | _CUE_BIT_BY_WORD.get(tag, 0) | parent.inline_cues,
            )
            element = _OpenElement(tag, node, 0, parent.is_link)
        else:
            cues |= parent.inline_cues | (_extract_cues(tag) if "-" in tag else 0)
            element = _OpenElement(tag, parent.node, cues, parent.is_link or tag == "a")
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(element)

    def _end(self, tag: str) -> None:
        if not self._places.get(tag):
            if tag == "p":
                self._end_run()
            return
        stack_index = self._places[tag][-1]
        if self._open[stack_index - 1].node != self._open[-1].node:
            # A formatting element's end tag does not close a block that was opened inside it.
            if tag not in _KIND_BY_TAG and "-" not in tag:
                return
            self._end_run()
        while len(self._open) > stack_index:
            self._places[self._open.pop().tag].pop()

    def _write(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._run.append((text, self._open[-1]))

    def _innermost(self, tags: list[str]) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places.get(tag)), default=0
        )

    def _end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a leaf, with the cues shared by all its fragments."""
        fragments, self._run = self._run, []
        if not fragments or not (
            text := " ".join("".join([fragment for fragment, _ in fragments]).split())
        ):
            return
        cues, link_chars = -1, 0
        for fragment, element in fragments:
            if not fragment.isspace():
                cues &= element.inline_cues
                link_chars += len(fragment) if element.is_link else 0
        self._add(self._open[-1].node, 0, cues, text, min(link_chars, len(text)))

    def _add(
        self, parent: int, kind: int, cues: int, text: str = "", link_chars: int = 0
    ) -> int:
        nodes, texts = self._forest
        depth = nodes[parent].depth + 1 if parent >= 0 else 0
        nodes.append(
            Node(
                parent,
                depth,
                kind,
                cues,
                len(text),
                link_chars,
                text.count(".") + text.count(","),
            )
        )
        texts.append(text)
        return len(nodes) - 1


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's cue bitmask and whether it is hidden."""
    cues, is_hidden = 0, False
    for raw_name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = raw_name.lower()
        if name in ("class", "id", "role", "itemprop"):
            cues |= _extract_cues(value.strip("\"'"))
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return cues, is_hidden


def _extract_cues(names: str) -> int:
    parts = (
        part
        for name in names.split()
        if not _IGNORED_NAME_PATTERN.match(name)
        for part in _NAME_PARTS_PATTERN.findall(name)
    )
    return sum({_CUE_BIT_BY_WORD.get(part.lower(), 0) for part in parts})
