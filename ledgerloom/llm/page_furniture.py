"""Detection of boilerplate (menus, adverts, notices, reader comments) from a page's markup and captions."""

import re
from collections.abc import Iterator

from ledgerloom.llm.html_blocks import (
    HEADING_TAGS,
    Block,
    Element,
    with_ancestors,
    count_non_link_chars,
    with_descendants,
)

# Tags, and words in class, id and role attributes, that mark an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_COMMENT_NAMES = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    """ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_NAMES = frozenset("banner header masthead".split())
_CONTENT_TAGS = frozenset("article main".split())
_CONTENT_NAMES = frozenset("article content entry main post story".split())

# Common captions of boilerplate sections. The pattern must match a block's entire text.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"""(?: (?:\d+\ )?(?:readers?\ |user\ )?comments(?:\ \(\d+\))? | \d+\ (?:comment|replies|responses)
        | leave\ a\ (?:comment|reply) | related\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like
        | most\ read | share\ this(?:\ \w+)? | advertisement | sponsored(?:\ content|\ links)? ):?""",
    re.IGNORECASE | re.VERBOSE,
)


def detect_boilerplate(blocks: list[Block], elements: list[Element]) -> list[bool]:
    """Return whether each block is marked as boilerplate by an enclosing element or a preceding caption."""
    boilerplate = _find_boilerplate_elements(blocks, elements)
    in_boilerplate = with_descendants(boilerplate, elements) - _titles_in_headers(
        boilerplate, elements
    )
    # Ignore inline markup that is open at the title: it either wraps the whole page or was never closed.
    wrapper_names = next(
        (block.inline_names for block in blocks if block.element.tag == "h1"),
        frozenset(),
    )
    return [
        is_captioned
        or block.element in in_boilerplate
        or bool(block.inline_names - wrapper_names & _BOILERPLATE_NAMES)
        for block, is_captioned in zip(
            blocks, _flag_captioned_blocks(blocks), strict=True
        )
    ]


def is_marked_as_content(element: Element) -> bool:
    return bool(
        element.tag in _CONTENT_TAGS or element.names & _CONTENT_NAMES
    ) and element.tag not in ("html", "body")


def _boilerplate_markers(element: Element) -> frozenset[str]:
    return element.names & _BOILERPLATE_NAMES | {element.tag} & _BOILERPLATE_TAGS


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element]
) -> list[Element]:
    """Those named like furniture, but for the article's wrappers and sections that are named after their heading."""
    exempt = _find_content_wrappers(blocks, elements)
    for block in blocks:
        if (
            block.element.tag in HEADING_TAGS
            and (words := set(block.text.lower().split())) - _BOILERPLATE_NAMES
        ):
            sections = [
                block.element,
                *[block.element.parent] * (block.element.parent.tag == "section"),
            ]
            exempt.update(section for section in sections if section.names == words)
    return [
        element
        for element in elements
        if _boilerplate_markers(element)
        and element.tag not in ("html", "body")
        and element not in exempt
    ]


def _find_content_wrappers(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return elements containing `<main>`, an `<article>` with a title or nearly all text, or a title and most text."""
    char_counts = count_non_link_chars(blocks, elements)
    total_chars = char_counts[elements[0]]
    secondary = [
        element
        for element in elements
        if element.tag == "aside" or element.names & _COMMENT_NAMES
    ]
    in_secondary = with_descendants(
        [element for element in secondary if not is_marked_as_content(element)],
        elements,
    )
    titles = [element for element in elements if element.tag == "h1"]
    title_ancestors = with_ancestors(
        [title for title in titles if title not in in_secondary] or titles
    )
    content_roots = [
        element
        for element in elements
        if element.tag == "main"
        or element.tag == "article"
        and (element in title_ancestors or 5 * char_counts[element] > 4 * total_chars)
    ]
    return with_ancestors(content_roots) | {
        element for element in title_ancestors if 2 * char_counts[element] > total_chars
    }


def _titles_in_headers(
    boilerplate: list[Element], elements: list[Element]
) -> set[Element]:
    """Return the headings in an article's header. Other content wrappers count only if the page has no other title."""
    in_boilerplate = with_descendants(boilerplate, elements)
    has_title = any(
        element.tag == "h1" and element not in in_boilerplate for element in elements
    )
    articles = [
        element
        for element in elements
        if element.tag == "article" or not has_title and is_marked_as_content(element)
    ]
    in_article = with_descendants(articles, elements)
    headers = {
        element
        for element in boilerplate
        if element.parent in in_article
        and _boilerplate_markers(element) <= _HEADER_NAMES
    }
    in_header = with_descendants(
        [element for element in headers if "header" in _boilerplate_markers(element)],
        elements,
    )
    headings = {
        element
        for element in in_boilerplate
        if element.tag == "h1" or element.tag in HEADING_TAGS and element in in_header
    }
    return headings - with_descendants(
        [element for element in boilerplate if element not in headers], elements
    )


def _flag_captioned_blocks(blocks: list[Block]) -> Iterator[bool]:
    """Flag boilerplate captions and any sections they head, up to the parent's end or an equal or higher heading."""
    last_indices = _last_block_indices(blocks)
    section_end = -1
    heading_level = ""
    for index, block in enumerate(blocks):
        tag = block.element.tag
        if tag in HEADING_TAGS and tag <= heading_level:
            section_end = -1
        is_caption = bool(_BOILERPLATE_CAPTION_PATTERN.fullmatch(block.text))
        if is_caption and tag in HEADING_TAGS and tag != "h1" and index > section_end:
            section_end = last_indices[block.element.parent]
            heading_level = tag
        yield is_caption or index <= section_end


def _last_block_indices(blocks: list[Block]) -> dict[Element, int]:
    """Map each element to the index of the last block it contains."""
    last_indices: dict[Element, int] = {}
    for index in reversed(range(len(blocks))):
        element = blocks[index].element
        while element is not None and element not in last_indices:
            last_indices[element], element = index, element.parent
    return last_indices
