"""Parse the visible text of an HTML page into blocks, annotated with features from the surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tag categories, based on the HTML standard.
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADING_TAGS | _word_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul"""
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _word_set(
    "audio button canvas iframe noscript object script select style svg template textarea title video"
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, and keywords in class, id and role attributes, that indicate boilerplate rather than main content.
_ASIDE_TAGS = _word_set("aside dialog footer menu nav")
_ADVERT_WORDS = _word_set("ad ads advert advertisement adverts promo sponsor sponsored")
_ASIDE_WORDS = _ADVERT_WORDS | _word_set(
    """alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer discussion foot footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup recommended related replies reply respond search share sharing side sidebar signup social
    subscribe teaser toolbar topbar widget"""
)
# Headings that start a boilerplate section.
_ASIDE_HEADING_PATTERN = re.compile(
    r"((\d+|no|one|reader|user) )?(comments?|replies)( \(\d+\))?:?|\d+ responses?|(leave|add|post) a (comment|reply)"
    r"|(related|recent|popular|more) (articles|posts|stories)|you (may|might) also like|advertisement|share this:?",
    re.IGNORECASE,
)
_HEADER_WORDS = _word_set("head header")
_CONTENT_WORDS = _word_set("article content entry post story")
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python raises when parsing integers with thousands of digits. Eight digits already exceed the maximum code point.
_LONG_CHARREF_PATTERN = re.compile(r"&#([0-9]{9,})")
# Landmark levels, in increasing order of confidence that an element contains the main content.
NO_LANDMARK, NAMED_CONTENT, MAIN, ARTICLE = range(4)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the properties inherited by its descendants."""

    tag: str
    parent: Element | None = field(default=None, repr=False)
    depth: int = 0
    landmark: int = NO_LANDMARK
    hidden: bool = False
    linked: bool = False
    aside: bool = False
    named_aside: bool = False
    holds_title: bool = False
    central: bool = False
    chars: int = 0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def read_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in document order. Malformed HTML is parsed best-effort and never raises."""
    parser = _BlockParser()
    parser.feed(
        _LONG_CHARREF_PATTERN.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], html)
    )
    parser.close()
    parser.end_block()

    root, *elements = parser.elements
    _mark_asides(root, elements)
    _find_content_root(
        [block for block in parser.blocks if not block.element.aside], root
    ).central = True
    for element in elements:
        element.central |= element.parent.central
    return parser.blocks


def count_chars_by_parent(blocks: list[Block]) -> Counter[Element | None]:
    """Count the non-link characters in ``blocks``, grouped by the parent of each block's element."""
    char_counts: Counter[Element | None] = Counter()
    for block in blocks:
        char_counts[block.element.parent] += len(block.text) * (1 - block.link_share)
    return char_counts


def _mark_asides(root: Element, elements: list[Element]) -> None:
    """Propagate ``aside`` to descendants, exempting wrappers such as <div class="with-sidebar"> or a page-wide form.

    An element is treated as a wrapper if it contains a title and most of the text outside other asides.
    """
    for element in reversed(elements):
        element.aside |= element.named_aside and not element.holds_title
        element.parent.chars += 0 if element.aside else element.chars
        element.parent.holds_title |= element.holds_title
    for element in elements:
        element.aside |= element.parent.aside or (
            element.named_aside and 2 * element.chars <= root.chars
        )


def _find_content_root(blocks: list[Block], root: Element) -> Element:
    """Return the lowest common ancestor of all titles and the largest text body, expanded to its enclosing landmark."""
    titles = [block.element for block in blocks if block.element.tag == "h1"]
    char_counts = count_chars_by_parent(
        [block for block in blocks if block.element.tag not in HEADING_TAGS]
    )
    if not titles or not char_counts:
        return root
    ancestor = max(char_counts, key=char_counts.get) or root
    for title in (titles[0], titles[-1]):
        while ancestor is not title:
            ancestor, title = (
                (ancestor.parent, title)
                if ancestor.depth >= title.depth
                else (ancestor, title.parent)
            )
    while (
        ancestor.landmark != NO_LANDMARK
        and ancestor.parent.landmark == ancestor.landmark
    ):
        ancestor = ancestor.parent
    return ancestor


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("")
        self.elements = [root]
        self.blocks: list[Block] = []
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open_blocks[-1].tag in tags_to_close:
                self.handle_endtag(self._open_blocks[-1].tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag not in _VOID_TAGS:
            element = _build_element(
                tag, dict(attrs), self._open[-1], self._open_blocks[-1]
            )
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(element)
                self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in _BLOCK_TAGS or tag == "br":
                self._pieces.append(" ")
            return
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self.end_block()
                self._open_blocks.pop()
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.hidden:
            self._pieces.append(data)
            if parent.linked:
                self._linked_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open_blocks[-1]
            element.chars += len(text)
            if (
                element.tag in HEADING_TAGS
                and self._opens_its_parent(element)
                and _ASIDE_HEADING_PATTERN.fullmatch(text)
            ):
                element.parent.named_aside = True
            self.blocks.append(
                Block(text, min(self._linked_chars / len(text), 1.0), element)
            )
        self._pieces.clear()
        self._linked_chars = 0

    def _opens_its_parent(self, element: Element) -> bool:
        return self.elements[-2] is element.parent and not element.parent.chars


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element, parent_block: Element
) -> Element:
    element = Element(
        tag,
        parent_block,
        parent_block.depth + 1,
        parent.landmark,
        parent.hidden or tag in _NON_TEXT_TAGS,
    )
    element.linked = parent.linked or (tag == "a" and "href" in attributes)
    keywords: set[str] = set()
    if attributes:
        element.hidden |= "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        keywords = {
            word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(attribute_text)
        }
    if tag in ("html", "body"):
        return element
    if tag not in _BLOCK_TAGS:
        element.hidden |= tag in ("span", "ins", "small") and not keywords.isdisjoint(
            _ADVERT_WORDS
        )
        return element

    is_page_header = parent.landmark == NO_LANDMARK and (
        tag == "header" or not keywords.isdisjoint(_HEADER_WORDS)
    )
    # The HTML standard uses nested <article> elements for comments on the outer article.
    is_comment = tag == "article" and parent.landmark == ARTICLE
    element.aside = tag in _ASIDE_TAGS
    element.named_aside = (
        is_page_header
        or is_comment
        or tag == "form"
        or not keywords.isdisjoint(_ASIDE_WORDS)
    )
    element.holds_title = tag in ("h1", "main")
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        element.landmark = ARTICLE
    elif tag == "main" or attributes.get("role") == "main":
        element.landmark = max(parent.landmark, MAIN)
    elif "main" in keywords or not keywords.isdisjoint(_CONTENT_WORDS):
        element.landmark = max(parent.landmark, NAMED_CONTENT)
    return element
