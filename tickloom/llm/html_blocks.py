"""Flatten an HTML page into text blocks in a single pass, tolerating malformed markup."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

# Zones inferred from a block's enclosing markup, from least to most likely to be the main text.
# The "furniture" zone is page boilerplate, such as navigation, ads and footers.
ZONES = ("furniture", "plain", "content", "article")
_FURNITURE, _PLAIN, _CONTENT, _ARTICLE = range(len(ZONES))

# The fields of ``Block``, plus the two ratios added by ``with_prose_shares``.
BLOCK_SCHEMA = (
    "text string, words int, link_words int, zone int, container int, heading boolean, "
    "outranked double, overshadowed double"
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|iframe|noscript)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits. Truncating a character reference is safe
# because eight digits already make it invalid.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by how the parser handles them. Any other tag starts and ends a block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img input ins kbd "
    "label mark nobr picture q rp rt ruby s samp select small source span strike strong sub sup "
    "svg time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dd dl figure li ol section table tbody thead tr ul".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tag names, roles, and class or id tokens that commonly identify each zone.
_BOILERPLATE_NAMES = re.compile(
    r"ads?|adsbygoogle|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu\w*"
    r"|breadcrumbs?|pagination|toolbar|header|masthead|footer|contentinfo|copyright|aside|sidebar"
    r"|complementary|widgets?|related|recommended|share|sharing|social|byline|comments?|replies"
    r"|reply|disqus|cookies?|consent|gdpr|notice|alert|newsletter|subscribe|signup|login|search"
    r"|popup|modal|dialog|form"
)
_CONTENT_NAMES = frozenset("main content article entry post story".split())
# Classes such as "has-sidebar" or "tag-cookies" describe the page, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")


class Block(NamedTuple):
    """A block of text. Sibling blocks share the same ``container`` id."""

    text: str
    words: int
    link_words: int
    zone: int
    container: int
    heading: bool


class _Context(NamedTuple):
    tag: str = ""
    zone: int = _PLAIN
    heading_zone: int = _PLAIN
    in_form_only: bool = False
    heading: bool = False
    linked: bool = False
    unseen: bool = False
    container: int = 0
    container_of_children: int = 0


def _enter_element(
    parent: _Context, tag: str, attribute_text: str, element_id: int
) -> _Context:
    """Derive an element's context from its parent's. ``element_id`` is unique within the page."""
    attribute_pairs = _ATTRIBUTE.findall(attribute_text.lower())
    attributes = {name: value.strip("\"'") for name, value in attribute_pairs}
    hidden = "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style", ""))
    if tag in ("html", "body"):
        return parent._replace(tag=tag)
    child = parent._replace(
        tag=tag, unseen=parent.unseen or tag in _NON_TEXT_TAGS or bool(hidden)
    )
    if tag in _INLINE_TAGS:
        return (
            child._replace(linked=True)
            if tag == "a" and "href" in attributes
            else child
        )
    child = child._replace(
        container=parent.container_of_children,
        container_of_children=(
            parent.container_of_children if tag in _TEXT_STRUCTURE_TAGS else element_id
        ),
    )
    if tag in _HEADING_TAGS:
        return child._replace(heading=True, zone=parent.heading_zone)

    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = {tag, *re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", labels))}
    boilerplate_names = set(filter(_BOILERPLATE_NAMES.fullmatch, names))
    if boilerplate_names and tag != "main":
        # An article's own header contains its title, and some sites wrap the whole page in a form.
        is_article_header = (
            boilerplate_names == {"header"} and parent.heading_zone >= _CONTENT
        )
        return child._replace(
            zone=_FURNITURE,
            heading_zone=parent.heading_zone if is_article_header else _FURNITURE,
            in_form_only=boilerplate_names == {"form"} and parent.zone == _PLAIN,
        )
    if parent.zone == _FURNITURE and not parent.in_form_only and tag != "main":
        return child
    if tag == "article" or "articlebody" in names:
        return child._replace(zone=_ARTICLE, heading_zone=_ARTICLE)
    if names & _CONTENT_NAMES and parent.zone < _CONTENT:
        return child._replace(zone=_CONTENT, heading_zone=_CONTENT)
    return child


class _Flattener:
    """Tracks open elements and splits the text at block boundaries."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Context()]
        self._open = Counter()
        self._numbers = itertools.count(1)
        self._pieces: list[str] = []
        self._link_words = 0

    def text(self, data: str) -> None:
        context = self._stack[-1]
        if not context.unseen:
            data = unescape(
                _LONG_REFERENCE.sub(r"&#\1", data) if "&#" in data else data
            )
            self._pieces.append(data)
            self._link_words += len(data.split()) if context.linked else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag not in _INLINE_TAGS and not self._stack[-1].unseen:
            self.end("p")
        if tag in _SIBLING_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.end(tag)
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self._stack.append(
                _enter_element(self._stack[-1], tag, attributes, next(self._numbers))
            )
            self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._stack[-1].unseen:
            self.cut()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def cut(self) -> None:
        if self._pieces and (words := "".join(self._pieces).split()):
            context = self._stack[-1]
            n_link_words = min(self._link_words, len(words))
            markup_fields = context.zone, context.container, context.heading
            self.blocks.append(
                Block(" ".join(words), len(words), n_link_words, *markup_fields)
            )
        self._pieces, self._link_words = [], 0


def flatten_page(html: str) -> list[tuple]:
    """Return a page's non-empty blocks in document order, as tuples matching ``BLOCK_SCHEMA``."""
    flattener = _Flattener()
    position = int(html.startswith("\ufeff"))
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            flattener.text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            flattener.end(match["tag"].lower())
        elif match["tag"]:
            flattener.start(match["tag"].lower(), match["attributes"])
    flattener.text(html[position:])
    flattener.cut()
    return with_prose_shares(flattener.blocks)


def with_prose_shares(blocks: list[Block]) -> list[tuple]:
    """Append to each block two fractions of the page's prose (non-link words outside boilerplate).

    ``outranked`` is the fraction in zones ranked above the block's own. ``overshadowed`` is the
    fraction in the largest multi-block container if the block comes before that container's heading
    or after its end, and 0 otherwise.
    """
    words_by_zone = [0] * len(ZONES)
    words_by_container = Counter()
    positions = defaultdict(list)
    for i, block in enumerate(blocks):
        if block.zone != _FURNITURE and (prose_words := block.words - block.link_words):
            words_by_zone[block.zone] += prose_words
            words_by_container[block.container] += prose_words
            positions[block.container].append(i)
    total = sum(words_by_zone) or 1
    higher_zone_shares = [
        sum(words_by_zone[zone + 1 :]) / total for zone in range(len(ZONES))
    ]

    containers = (
        (words_by_container[c], pos[0], pos[-1])
        for c, pos in positions.items()
        if len(pos) > 1
    )
    max_words, first, last = max(containers, default=(0, 0, 0))
    first -= first > 0 and blocks[first - 1].heading
    return [
        (
            *block,
            higher_zone_shares[block.zone],
            0.0 if first <= i <= last else max_words / total,
        )
        for i, block in enumerate(blocks)
    ]
