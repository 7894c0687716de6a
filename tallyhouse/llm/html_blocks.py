"""Parse the visible text of an HTML page into blocks annotated with hints from the markup."""

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# HTML elements grouped by how they are rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure"
    " h1 h2 h3 h4 h5 h6 header hr li main ol p pre section summary table tbody td tfoot th thead tr"
    " ul".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_CONTAINER_TAGS = frozenset("article body div main td".split())
# Elements and ARIA roles that never contain the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav noscript object select svg template"
    " video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
# Keywords in `class` and `id` attributes that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright foot footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply share side sidebar social"
    " sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class ContentHint(IntEnum):
    """A block's role according to its markup, from least to most likely to be main content."""

    FURNITURE = 0
    NONE = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    text: str
    mark: ContentHint
    # Hash of the tags and classes on the block's DOM path.
    path: int
    # Index of the first block in the parent element, shared by siblings.
    parent: int
    is_headline: bool
    is_links: bool
    is_paragraph: bool


class Container(NamedTuple):
    """An element containing the blocks from `first` (inclusive) to `stop` (exclusive)."""

    first: int
    stop: int
    is_article: bool


class _Tag(NamedTuple):
    mark: ContentHint
    # A name is a weak boilerplate signal: sites also wrap whole pages in a form or `with-sidebar`.
    is_named_furniture: bool
    is_header: bool
    is_block: bool
    label: bytes


@lru_cache(maxsize=4096)
def _classify_tag(name: str, attributes: str) -> _Tag:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    classes = attrs.get("class", "")
    tokens = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", f"{classes} {attrs.get('id', '')}")
    tokens = set() if name in ("html", "body") else {token.lower() for token in tokens}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if name in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        hint = ContentHint.FURNITURE
    elif "article" in (name, role):
        hint = ContentHint.ARTICLE
    else:
        hint = ContentHint.MAIN if "main" in (name, role) else ContentHint.NONE
    has_boilerplate_name = name == "form" or not tokens.isdisjoint(_BOILERPLATE_NAMES)
    is_block = name in _BLOCK_TAGS or hint != ContentHint.NONE or has_boilerplate_name
    is_header = is_block and "header" in (name, *tokens)
    label = f"{name} {re.sub('[0-9]', '', classes)}"
    return _Tag(hint, has_boilerplate_name, is_header, is_block, label.encode())


@dataclass(slots=True)
class _Element:
    name: str
    tag: _Tag
    mark: ContentHint
    path: int
    first: int
    # Nearest block-level ancestor.
    outer: "_Element | None" = None
    stop: int = 0

    @property
    def block(self) -> "_Element":
        return self if self.tag.is_block else self.outer


@dataclass
class Page:
    """A page's blocks in document order and its candidate article containers."""

    blocks: list[Block] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string as HTML in linear time. Unclosed elements are closed at the end of input."""
    parser, pos = _Parser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > pos:
            parser.text(html[pos : markup.start()])
        pos = markup.end()
        _, slash, name, attributes = markup.groups()
        if slash:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.text(html[pos:])
    return parser.finish()


class _Parser:
    def __init__(self):
        self._page = Page()
        self._stack = [
            _Element("", _classify_tag("body", ""), ContentHint.NONE, path=0, first=0)
        ]
        self._open = Counter({"": 1})
        self._named_furniture: list[_Element] = []
        self._pieces: list[str] = []
        self._link_chars = 0

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text))
        self._pieces.append(text)
        if self._open["a"]:
            self._link_chars += len(text.strip())

    def open(self, name: str, attributes: str) -> None:
        tag = _classify_tag(name, attributes)
        if name == "br":
            self._pieces.append(" ")
        elif tag.is_block:
            self._end_block()
            block_name = self._stack[-1].block.name
            if (block_name == "p" and name in _BLOCK_TAGS) or (
                block_name == name and name in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(block_name)
        if name in _VOID_TAGS or (
            attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"
        ):
            return
        parent = self._stack[-1]
        hints = parent.mark, tag.mark
        hint = ContentHint.FURNITURE if ContentHint.FURNITURE in hints else max(hints)
        path = zlib.crc32(tag.label, parent.path) if tag.is_block else parent.path
        self._stack.append(
            _Element(name, tag, hint, path, len(self._page.blocks), parent.block)
        )
        self._open[name] += 1

    def close(self, name: str) -> None:
        if not self._open[name]:
            if name in _BLOCK_TAGS:
                self._end_block()
            return
        while True:
            element = self._stack[-1]
            if element.tag.is_block:
                self._end_block()
                self._note(element)
            self._open[self._stack.pop().name] -= 1
            if element.name == name:
                return

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].block
            is_mostly_links = 2 * self._link_chars > len(text)
            parent = (element.outer or element).first
            flags = (
                element.name == "h1",
                is_mostly_links,
                element.name in _PARAGRAPH_TAGS,
            )
            self._page.blocks.append(
                Block(text, element.mark, element.path, parent, *flags)
            )
        self._pieces, self._link_chars = [], 0

    def _note(self, element: _Element) -> None:
        element.stop, tag = len(self._page.blocks), element.tag
        is_article = tag.mark == ContentHint.ARTICLE
        block_count = element.stop - element.first
        if block_count and (is_article or element.name in _CONTAINER_TAGS):
            self._page.containers.append(
                Container(element.first, element.stop, is_article)
            )
        if block_count and (
            tag.is_named_furniture
            or (tag.is_header and element.mark == ContentHint.NONE)
        ):
            self._named_furniture.append(element)

    def finish(self) -> Page:
        """Finalize the page, marking elements named as boilerplate unless they wrap the article.

        An element wraps the article if it contains a headline marked as main or article content, or
        if it contains most of the page's text along with a headline or main content.
        """
        self.close("")
        blocks = self._page.blocks
        cum_chars = [0, *accumulate(len(block.text) for block in blocks)]
        cum_main_blocks = [
            0,
            *accumulate(
                block.is_headline or block.mark == ContentHint.MAIN for block in blocks
            ),
        ]
        cum_titles = [
            0,
            *accumulate(
                block.is_headline and block.mark >= ContentHint.MAIN for block in blocks
            ),
        ]
        depth_deltas = [0] * (len(blocks) + 1)
        for element in self._named_furniture:
            first, stop = element.first, element.stop
            has_most_text = 2 * (cum_chars[stop] - cum_chars[first]) > cum_chars[-1]
            if not (
                cum_titles[stop] > cum_titles[first]
                or (has_most_text and cum_main_blocks[stop] > cum_main_blocks[first])
            ):
                depth_deltas[first] += 1
                depth_deltas[stop] -= 1
        for i, depth in enumerate(accumulate(depth_deltas)):
            if depth:
                blocks[i] = blocks[i]._replace(mark=ContentHint.FURNITURE)
        return self._page
