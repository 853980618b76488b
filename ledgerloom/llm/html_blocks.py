"""Lenient HTML parser that splits a page, even a malformed one, into text blocks linked to their DOM elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed head hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as has-sidebar or tag-cookies don't describe the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element.

    `names` holds the tokens of its class, id, role and itemprop attributes, and `inline_names` those of the nearest
    named inline element. `silent` marks hidden and non-text elements, whose text is skipped.
    """

    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    depth: int = 0
    silent: bool = False
    in_link: bool = False
    container: "Element | None" = None
    inline_names: frozenset[str] = frozenset()


@dataclass(slots=True)
class Block:
    """A block of text. `inline_names` holds the inline name tokens that apply to the entire text."""

    text: str
    link_share: float
    element: Element
    inline_names: frozenset[str]


@dataclass
class _PageBuilder:
    open: list[Element]
    open_tags: Counter = field(default_factory=Counter)
    containers: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    link_characters: int = 0
    inline_names: frozenset[str] | None = None
    is_at_line_start: bool = False

    def add_text(self, text: str) -> None:
        element = self.open[-1]
        if element.silent:
            return
        self.pieces.append(text := unescape(text))
        if visible_length := len(text.strip()):
            self.is_at_line_start = False
            self.link_characters += visible_length * element.in_link
            is_first = self.inline_names is None
            self.inline_names = (
                element.inline_names
                if is_first
                else self.inline_names & element.inline_names
            )

    def break_line(self) -> None:
        if self.is_at_line_start:
            self.end_block()
        self.add_text(" ")
        self.is_at_line_start = True

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_density = min(self.link_characters / len(text), 1)
                self.blocks.append(
                    Block(
                        text, link_density, self.open[-1].container, self.inline_names
                    )
                )
            self.pieces, self.link_characters, self.inline_names = [], 0, None

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                container_tag := self.open[-1].container.tag
            ) == "p" or container_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(container_tag)
        elif tag == "br":
            self.break_line()
        elif tag == "a":
            self.end(tag)
        if tag in _VOID_TAGS or (
            tag in _NON_TEXT_TAGS and attribute_text.endswith("/")
        ):
            return
        parent, (names, is_hidden) = self.open[-1], _parse_attributes(attribute_text)
        skip_text = (
            parent.silent
            or tag in _NON_TEXT_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        in_link = parent.in_link or tag == "a"
        element = Element(
            tag, parent.container, names, parent.container.depth + 1, skip_text, in_link
        )
        element.container = element if tag in _BLOCK_TAGS else parent.container
        element.inline_names = parent.inline_names
        if tag in _BLOCK_TAGS:
            self.containers.append(element)
        elif names or "-" in tag:
            # Custom elements such as cookie-banner take name tokens from their tag.
            element.inline_names = names.union(tag.split("-"))
        self.open.append(element)
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag in HEADING_TAGS and self.open[-1].container.tag in HEADING_TAGS:
            tag = self.open[-1].container.tag
        if not self.open_tags[tag]:
            return
        if tag not in _BLOCK_TAGS and self.open[-1].tag in _BLOCK_TAGS:
            self.end_block()
        while (closed_tag := self.open.pop().tag) != tag:
            self.open_tags[closed_tag] -= 1
        self.open_tags[tag] -= 1


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse HTML into text blocks and block-level elements, both in document order (parents before children).

    Character references are decoded and whitespace is collapsed. A single <br> becomes a space; two end the block.
    """
    root = Element("")
    root.container = root
    builder = _PageBuilder([root], containers=[root])
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attribute_text = match.groups()
        if tag is None:
            continue
        if is_end_tag:
            builder.end(tag.lower())
        elif (tag := tag.lower()) not in _RAW_TEXT_TAGS:
            builder.start(tag, attribute_text)
        elif not attribute_text.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_block()
    return builder.blocks, builder.containers


def count_non_link_chars(blocks: list[Block], elements: list[Element]) -> Counter:
    """Count the non-link characters in each element, including its descendants."""
    char_counts: Counter = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
    return char_counts


def with_descendants(roots: list[Element], elements: list[Element]) -> set[Element]:
    """Return `roots` and all their descendants."""
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def with_ancestors(elements: list[Element]) -> set[Element]:
    """Return `elements` and all their ancestors."""
    result: set[Element] = set()
    for element in elements:
        while element is not None and element not in result:
            result.add(element)
            element = element.parent
    return result


def _parse_attributes(text: str) -> tuple[frozenset[str], bool]:
    """Return an element's name tokens and whether it is hidden."""
    if not text:
        return frozenset(), False
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(text)
    }
    name_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    return (
        frozenset(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", name_text)),
            )
        ),
        is_hidden,
    )
