"""Parse possibly malformed HTML into blocks of visible text with their root-to-leaf tag paths."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python's int() rejects strings with thousands of digits, and no code point needs more than seven.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# HTML element categories: void (no content), raw text (content is not markup), inline, and
# non-content (never rendered as body text).
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}

# The open elements that each start tag implicitly closes. Any block element closes a paragraph.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}


@dataclass(eq=False)
class TagPath:
    """The path of block elements from the root to ``tag``. Each page has one instance per path.

    ``labels`` holds the element's class, id and role, so a labelled container does not share a path
    with the article. Only a ``div`` keeps digits, so numbered paragraphs or sections share a path.
    """

    parent: "TagPath | None"
    tag: str
    labels: str = ""
    children: dict[tuple[str, str], "TagPath"] = field(default_factory=dict, repr=False)

    def child(self, tag: str, labels: str) -> "TagPath":
        if (tag, labels) not in self.children:
            self.children[tag, labels] = TagPath(self, tag, labels)
        return self.children[tag, labels]

    def upwards(self) -> Iterator["TagPath"]:
        """Yield this path and its ancestors, up to the root."""
        path = self
        while path:
            yield path
            path = path.parent

    def downwards(self) -> list["TagPath"]:
        """Return this path and its descendants in breadth-first order."""
        paths = [self]
        for path in paths:
            paths.extend(path.children.values())
        return paths


class TextBlock(NamedTuple):
    """Unescaped text between two block tags, with whitespace collapsed.

    ``link_chars`` is the number of characters inside links.
    """

    path: TagPath
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    is_link: bool
    is_unseen: bool


def extract_text_blocks(page: str) -> list[TextBlock]:
    """Return a page's text blocks in order, in linear time even for unclosed or deep markup."""
    parser, pos = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page, pos):
        parser.text(page[pos : markup.start()])
        is_end_tag, tag, attributes = markup.groups()
        tag, pos = (tag or "").lower(), markup.end()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
            )
        elif tag not in ("", "html", "head", "body"):
            parser.start(tag, attributes)
    parser.text(page[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Tracks the stack of open elements and buffers the text seen since the last block tag."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._stack = [_Element("", TagPath(None, "body"), 0, False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_unseen:
            self._parts.append(
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            )
            if self._stack[-1].is_link:
                self._link_chars += len(self._parts[-1].strip())

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _VOID_TAGS or (
            tag in _NON_CONTENT_TAGS and raw_attributes.endswith("/")
        ):
            self.text("" if tag in _INLINE_TAGS else " ")
            return
        attributes = _parse_attributes(raw_attributes)
        is_block = tag not in _INLINE_TAGS and tag not in _NON_CONTENT_TAGS
        if is_block:
            self.end_block()
            self._end_implied(tag)
        parent = self._stack[-1]
        self._stack.append(
            _Element(
                tag,
                (
                    parent.path.child(tag, _extract_labels(tag, attributes))
                    if is_block
                    else parent.path
                ),
                (
                    len(self._stack)
                    if is_block or tag in _NON_CONTENT_TAGS
                    else parent.block_depth
                ),
                parent.is_link or (tag == "a" and "href" in attributes),
                parent.is_unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attributes),
            )
        )
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open[tag]:
            self.text("" if tag in _INLINE_TAGS else " ")
            return
        while True:
            innermost_tag = self._stack[-1].tag
            if innermost_tag not in _INLINE_TAGS:
                self.end_block()
            self._stack.pop()
            self._open[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._stack[-1].path, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        while True:
            block_tag = self._stack[self._stack[-1].block_depth].tag
            if block_tag != "p" and block_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self.end(block_tag)


def _parse_attributes(raw: str) -> dict[str, str]:
    return {
        name: "".join(value) for name, *value in _ATTRIBUTE_PATTERN.findall(raw.lower())
    }


def _extract_labels(tag: str, attributes: dict[str, str]) -> str:
    labels = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return labels if tag == "div" else re.sub(r"\d+", "", labels)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
