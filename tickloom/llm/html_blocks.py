"""Parse HTML into text blocks and compute shallow features for each block and its neighbours."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    # 1 inside content marked as article or main, and -1 in boilerplate or outside that content. Without
    # markup hints, the fraction of the page's non-link words that are in the same container.
    "standing",
    "is_paragraph",
    "is_heading",
)

# Tags grouped by layout behaviour.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset("p blockquote pre".split())
_BODY_TEXT_TAGS = (
    _HEADING_TAGS | _PARAGRAPH_TAGS | frozenset("ul ol dl li dt dd".split())
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Keywords indicating that a name describes a layout or topic (e.g. "has-sidebar") rather than the element itself.
_LAYOUT_KEYWORDS = frozenset("category has layout no tag with without".split())

# No alternative backtracks after a long partial match, so malformed markup is parsed in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    container: int = 0
    # 0 outside semantic content elements, 1 inside main, 2 inside an article.
    depth: int = 0
    furniture: bool = False
    unseen: bool = False
    link: bool = False
    block_tag: str = ""


@dataclass
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


def extract_text_blocks(html: str) -> list[tuple[str, list[float]]]:
    """Split a page's visible text at non-inline tags and return each block's text and ``FEATURES``.

    Character references are decoded, and whitespace and line breaks are collapsed to single spaces.
    """
    blocks = _BlockParser().read(html)
    max_depth = max(
        (block.element.depth for block in blocks if not block.element.furniture),
        default=0,
    )

    def get_markup_hint(element: _Element) -> int:
        return (
            -1 if element.furniture or element.depth < max_depth else min(max_depth, 1)
        )

    non_link_words = Counter()
    for block in blocks:
        if get_markup_hint(block.element) == 0:
            non_link_words[block.element.container] += block.words * (
                1 - block.link_density
            )
    total_non_link_words = non_link_words.total() or 1

    empty_block = _Block("", 0, 0.0, _Element())
    featurized_blocks = []
    for prev_block, block, next_block in zip(
        [empty_block, *blocks], blocks, [*blocks[1:], empty_block]
    ):
        element = block.element
        features = [
            *(
                value
                for b in (block, prev_block, next_block)
                for value in (b.words, b.link_density)
            ),
            get_markup_hint(element)
            or non_link_words[element.container] / total_non_link_words,
            element.block_tag in _PARAGRAPH_TAGS,
            element.block_tag in _HEADING_TAGS,
        ]
        featurized_blocks.append((block.text, list(map(float, features))))
    return featurized_blocks


class _BlockParser:
    def __init__(self):
        self._stack = [_Element()]
        self._open_tags = Counter()
        self._blocks = []
        self._parts = []
        self._link_words = 0
        self._first = None

    def read(self, html: str) -> list[_Block]:
        position = 0
        for match in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if tag and closing_slash:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes, position)
        self._add_text(html[position:])
        self._end_block()
        return self._blocks

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if text and not element.unseen:
            self._parts.append(text := unescape(text))
            self._link_words += len(text.split()) if element.link else 0
            self._first = self._first or (element if text.strip() else None)

    def _end_block(self) -> None:
        if self._first:
            words = "".join(self._parts).split()
            self._blocks.append(
                _Block(
                    " ".join(words),
                    len(words),
                    min(self._link_words / len(words), 1),
                    self._first,
                )
            )
        self._parts, self._link_words, self._first = [], 0, None

    def _open(self, tag: str, attributes: str, position: int) -> None:
        if tag == "br":
            self._add_text(" ")
        elif tag == "a":
            self._close(tag)
        elif tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self._break_block()
            while (
                unclosed_tag := self._stack[-1].block_tag
            ) == "p" or unclosed_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(unclosed_tag)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and (tag in _HIDDEN_TAGS or self._stack[-1].unseen)
        ):
            self._stack.append(
                _make_child_element(self._stack[-1], tag, attributes, position)
            )
            self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self._break_block()
        while self._open_tags[tag] and (
            tag not in _INLINE_TAGS or self._stack[-1].tag in _INLINE_TAGS
        ):
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _break_block(self) -> None:
        if self._parts and not self._stack[-1].unseen:
            self._end_block()


def _make_child_element(
    parent: _Element, tag: str, attribute_text: str, position: int
) -> _Element:
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    hidden_by_attribute = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    is_hidden = parent.unseen or hidden_by_attribute or tag in _HIDDEN_TAGS
    if tag in _INLINE_TAGS or tag in _HIDDEN_TAGS:
        return parent._replace(
            tag=tag, unseen=is_hidden, link=parent.link or "href" in attributes
        )

    role = attributes.get("role")
    depth = 2 if "article" in (tag, role) else 1 if "main" in (tag, role) else 0
    boilerplate_hints = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        for name in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split():
            words = set(re.findall("[a-z]+", name))
            boilerplate_hints |= (
                set() if words & _LAYOUT_KEYWORDS else words & _BOILERPLATE_KEYWORDS
            )
    if parent.depth == 2:
        # A header inside an article contains the headline, so it is not boilerplate.
        boilerplate_hints.discard("header")
    is_boilerplate = depth != 1 and (parent.furniture or bool(boilerplate_hints))
    container = parent.container if tag in _BODY_TEXT_TAGS else position
    return _Element(
        tag,
        container,
        max(depth, parent.depth),
        is_boilerplate,
        is_hidden,
        parent.link,
        tag,
    )
