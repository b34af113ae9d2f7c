"""Cut a web page into its leaf blocks: runs of text between block-level tags, with their ancestors.

The reader is lenient: end tags may be missing, misplaced or cut off, and script and style text may
hold tags.  Work grows in proportion to the page, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import unescape
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never read: code, metadata and form controls.
SILENT_TAGS = "script|style|template|noscript|title|textarea|iframe|svg|select|button"
#: A start tag closes an open element of the same kind, unless one of these was opened in between.
CLOSED_BY_SIBLING = {
    "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("table", "tr"), "th": ("table", "tr"),
}

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<silent>{SILENT_TAGS})(?=[\s/>]).*?(?:</(?P=silent)(?=[\s/>])[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:[\"'][^>]*)?>?"
    r"|<[!?/][^>]*>?",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""display\s*:\s*none|(?:^|\s)hidden(?:\s|=|$)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    ancestors: int  # a bit for each word that describes an element around the whole block
    tag: str  # the innermost block-level tag
    linked: float  # share of the characters that lie in links
    parent: int  # number of the element that holds the innermost block-level one


class _Element(NamedTuple):
    tag: str
    words: int
    block: int  # stack position of the innermost block-level element
    block_tag: str
    in_link: bool
    number: int


def words_of(tag: str, attributes: str) -> list[str]:
    """What describes an element: its tag, and the words of its class, id and role."""
    words = [tag]
    if attributes and not attributes.isspace():
        for match in NAMES.finditer(attributes):
            words += ["." + w.lower() for w in WORD.findall(match[1] or match[2] or match[3] or "")]
        if HIDDEN.search(attributes):
            words.append(".hidden")
    return words


def leaf_blocks(html: str, bit_of: Callable[[str], int]) -> Iterator[Block]:
    """The page's blocks that hold text, in page order.

    ``bit_of`` gives the bit that stands for a describing word, or 0 for words to ignore.  Character
    references are decoded, white space becomes one space, and text is trimmed.
    """
    stack = [_Element("", 0, 0, "", False, 0)]
    opened = 0
    places: dict[str, list[int]] = defaultdict(list)
    known: dict[tuple[str, str], int] = {}
    parts: list[str] = []
    around, tag, linked, parent = -1, "", 0, 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop().tag].pop()

    def finish() -> Iterator[Block]:
        text = " ".join("".join(parts).split())
        if text:
            yield Block(text, around, tag, min(1.0, linked / len(text)), parent)

    def read(text: str) -> None:
        nonlocal around, tag, linked, parent
        if "&" in text:
            text = unescape(text)
        parts.append(text)
        if text and not text.isspace():
            here = stack[-1]
            if around == -1:
                tag, parent = here.block_tag, stack[max(here.block - 1, 0)].number
            around &= here.words
            linked += len(text) if here.in_link else 0

    at = 0
    for match in TAG.finditer(html):
        if match.start() > at:
            read(html[at : match.start()])
        at = match.end()
        if match["name"] is None:
            continue
        name = match["name"].lower()
        is_block = name in BLOCK_TAGS
        if is_block:
            yield from finish()
            parts, around, tag, linked, parent = [], -1, "", 0, 0
        elif name == "br":
            parts.append(" ")
        if match["end"]:
            # An inline end tag does not close the blocks that were opened inside it.
            if places[name] and (is_block or places[name][-1] > stack[-1].block):
                close(places[name][-1])
            continue
        if name in VOID_TAGS:
            continue
        if is_block and places["p"]:
            close(places["p"][-1])
        if name in CLOSED_BY_SIBLING and places[name]:
            if places[name][-1] > max((places[t][-1] for t in CLOSED_BY_SIBLING[name] if places[t]), default=0):
                close(places[name][-1])
        key = (name, match["attributes"])
        if key not in known:
            known[key] = sum({bit_of(word) for word in words_of(*key)})
        above = stack[-1]
        places[name].append(len(stack))
        opened += 1
        stack.append(_Element(
            name, above.words | known[key], len(stack) if is_block else above.block, name if is_block else above.block_tag, above.in_link or name == "a", opened
        ))
    read(html[at:])
    yield from finish()
