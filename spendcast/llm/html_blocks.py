"""Parse possibly malformed HTML into text blocks, each with its tag path from the root."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple, Self

# Standard HTML elements, grouped by layout and parsing rules. All other elements are treated as inline.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_CONTAINER_TAGS = frozenset(("div", "td"))
_BREAK_TAGS = frozenset(("br", "hr"))
_SKIPPED_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video".split()
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE) for name in _SKIPPED_TAGS
}
_SELECTOR_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_QUOTED_VALUE_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of block elements from the root. Siblings with the same tag and selector names share a path.

    The exception is unnamed outermost containers, which divide a page into regions and are distinguished by position.
    """

    parent: Self | None
    tag: str
    names: tuple[str, ...] = ()
    children: dict[tuple, Self] = field(default_factory=dict)


class TextBlock(NamedTuple):
    path: TagPath
    text: str
    link_length: int


def parse_blocks(page: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths, parents first, and its text blocks in document order.

    Character references are decoded and whitespace is collapsed to single spaces. A ``<br>`` or ``<hr>`` ends a block.
    """
    parser = _BlockParser()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag not in _END_TAG_PATTERNS:
            parser.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _END_TAG_PATTERNS[tag].search(page, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(page)
            else:
                unclosed_tags.add(tag)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.paths, parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.paths = [TagPath(None, "html")]
        self.blocks: list[TextBlock] = []
        self._path = self.paths[0]
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_length = 0
        self._is_in_link = False

    def add_text(self, text: str) -> None:
        self._texts.append(text := _decode_references(text))
        if self._is_in_link:
            self._link_length += len(" ".join(text.split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._path.tag, ()):
                self._leave()
            self._enter(tag, _parse_selector_names(attributes) if attributes else ())
        elif tag in _BREAK_TAGS:
            self.end_block()
        elif tag == "a":
            self._is_in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if tag == "a":
            self._is_in_link = False
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self.end_block()
            target_depth = max(self._open[tag] - 1, 0)
            while self._open[tag] > target_depth:
                self._leave()

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(TextBlock(self._path, text, self._link_length))
            self._texts, self._link_length = [], 0

    def _enter(self, tag: str, names: tuple[str, ...]) -> None:
        is_region = (
            tag in _CONTAINER_TAGS
            and not names
            and not any(self._open[container] for container in _CONTAINER_TAGS)
        )
        child_key = (tag, names, len(self.paths) if is_region else 0)
        if child_key not in self._path.children:
            self.paths.append(
                self._path.children.setdefault(
                    child_key, TagPath(self._path, tag, names)
                )
            )
        self._path = self._path.children[child_key]
        self._open[tag] += 1

    def _leave(self) -> None:
        self._open[self._path.tag] -= 1
        self._path, self._is_in_link = self._path.parent, False


def _parse_selector_names(attributes: str) -> tuple[str, ...]:
    """Return an element's classes, role and id (minus trailing digits) in kebab-case, plus ``hidden`` if it is hidden."""
    names = set()
    for attribute, values in _SELECTOR_ATTRIBUTE_PATTERN.findall(attributes):
        for value in (
            values.rstrip("\"'0123456789") if attribute.lower() == "id" else values
        ).split():
            names.add("-".join(_NAME_PART_PATTERN.findall(value)).lower())
    if (
        _HIDDEN_STYLE_PATTERN.search(attributes)
        or "hidden"
        in _QUOTED_VALUE_PATTERN.sub("", attributes).replace("=", " ").split()
    ):
        names.add("hidden")
    return tuple(sorted(names - {""}))


def _decode_references(text: str) -> str:
    """Decode HTML character references.

    Python rejects integer strings with thousands of digits, so overlong references beyond Unicode are replaced first.
    """
    if "&#" in text:
        text = re.sub(r"&#[0-9]{8,};?", "�", re.sub(r"&#0+(?=[0-9])", "&#", text))
    return html.unescape(text)
