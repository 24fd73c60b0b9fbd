"""Parse a web page into blocks of visible text, each linked to its element in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# Tags grouped by their effect on text extraction. Any other start or end tag is a block boundary.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Open elements that each start tag implicitly closes. Any block-level tag also closes a paragraph.
_CELLS, _DEFINITIONS = {"td", "th"}, {"dd", "dt"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _DEFINITIONS,
    "dt": _DEFINITIONS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Common names for page sections in tags, roles, classes and ids.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_NAMES = re.compile(
    r"\b(?:ads?|adv|advert\w*|adsense|ad(?:box|slot|unit)|alert\w*|aside|banner|breadcrumbs?|byline|comments?|"
    r"comment(?:list|form)|complementary|consent|contentinfo|cookie\w*|copyright|dialog|discussion|disqus|foot|footer|"
    r"gdpr|login|masthead|menu|menubar|modal|nav|navbar|navigation|newsletter|notices?|overlay|pager|pagination|popup|"
    r"promo\w*|recommended|related|replies|reply|respond|search|share|sharing|side|sidebar|signup|skip|social|"
    r"sponsor\w*|subscribe|tags|toolbar|topbar|widgets?)\b"
)
_HEADER_NAMES = re.compile(r"\b(?:head|header)\b")
_ARTICLE_NAMES = re.compile(r"\b(?:article|entry|post|story)\b")
_MAIN_NAMES = re.compile(r"\b(?:content|main)\b")
# Modifier classes describe an element's features or topic rather than its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|category|tag)[-_]\S+")
_WORD_BREAK = re.compile(r"[\d_]+|(?<=[a-z])(?=[A-Z])")
_TAG_START = re.compile("<[!/?A-Za-z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Part(IntEnum):
    """The page section type inferred from an element's markup. ``FURNITURE`` means boilerplate."""

    FURNITURE = -2
    HEADER = -1
    UNKNOWN = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``box`` is the index of the nearest enclosing block-level element, possibly itself."""

    tag: str
    parent: int
    box: int
    part: Part
    is_unseen: bool
    is_link: bool


@dataclass(slots=True)
class TextBlock:
    """A run of whitespace-normalised text within one block-level element, and its link density (``link_share``)."""

    text: str
    box: int
    link_share: float


def _classify_element(tag: str, attributes: dict[str, str | None]) -> Part:
    if tag in _BOILERPLATE_TAGS:
        return Part.FURNITURE
    if tag in ("html", "body") or (
        not attributes and tag not in ("article", "header", "main")
    ):
        return Part.UNKNOWN
    # Ignore heading ids, which are usually generated from the heading text.
    attr_names = (
        ("class", "role", "itemprop")
        if tag[1:].isdigit()
        else ("class", "role", "itemprop", "id")
    )
    names = _MODIFIER_CLASS.sub(
        "", " ".join([tag, *(attributes.get(name) or "" for name in attr_names)])
    )
    names = _WORD_BREAK.sub(" ", names).lower()
    patterns = zip(
        Part, (_BOILERPLATE_NAMES, _HEADER_NAMES, None, _MAIN_NAMES, _ARTICLE_NAMES)
    )
    matches = [
        part for part, pattern in patterns if pattern and pattern.search(names)
    ] or [Part.UNKNOWN]
    return matches[0] if matches[0] < Part.UNKNOWN else matches[-1]


def _repair_html(html: str) -> str:
    """Fix marked sections and an unclosed trailing tag or comment, which the parser would emit as text or raise on."""
    unclosed_tag = _TAG_START.search(html, html.rfind(">") + 1)
    return (
        html[: unclosed_tag.start() if unclosed_tag else None].replace("<![", "<!-[")
        + "<!---->"
    )


class Page(HTMLParser):
    """A parsed page, with ``elements`` in start-tag order (root first) and ``blocks`` in document order.

    Tolerates malformed HTML like a browser: missing end tags are implied and unmatched ones are ignored.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", 0, 0, Part.UNKNOWN, False, False)]
        self.blocks: list[TextBlock] = []
        self._top, self._n_open = 0, Counter()
        self._pieces, self._n_linked = [], 0
        self.feed(_repair_html(html.removeprefix("\ufeff")))
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self.elements[self._top].is_unseen:
                self._pieces.append(" ")
            return
        is_block_level = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block_level and not self.elements[self._top].is_unseen:
            self._end_block()
        if is_block_level:
            self._imply_ends(tag)
        attributes = dict(attrs)
        parent = self.elements[self._top]
        index = len(self.elements)
        is_hidden = "hidden" in attributes or bool(
            attrs and _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        element = Element(
            tag,
            parent=self._top,
            box=index if is_block_level else parent.box,
            part=_classify_element(tag, attributes) if is_block_level else Part.UNKNOWN,
            is_unseen=parent.is_unseen or is_hidden or tag in _HIDDEN_TAGS,
            is_link=parent.is_link or (tag == "a" and "href" in attributes),
        )
        self.elements.append(element)
        self._top = index
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        element = self.elements[self._top]
        if not element.is_unseen:
            self._pieces.append(data)
            self._n_linked += len("".join(data.split())) if element.is_link else 0

    def _imply_ends(self, tag: str) -> None:
        while True:
            top = self.elements[self._top]
            box = self.elements[top.box]
            if top.is_unseen != box.is_unseen or (
                box.tag != "p" and box.tag not in _IMPLIED_END_TAGS.get(tag, ())
            ):
                return
            self.handle_endtag(box.tag)

    def _pop(self) -> str:
        element = self.elements[self._top]
        if element.box == self._top and not element.is_unseen:
            self._end_block()
        self._top = element.parent
        self._n_open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self.blocks.append(
                TextBlock(
                    text,
                    self.elements[self._top].box,
                    self._n_linked / (len(text) - len(words) + 1),
                )
            )
        self._pieces, self._n_linked = [], 0
