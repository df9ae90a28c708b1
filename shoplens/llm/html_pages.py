"""Web pages as elements and blocks of text, read in one pass however broken the markup is.

Elements are numbered in page order, so an element's parent always has a smaller number. Each has a
path hash made of its own name and its parent's hash: equal places on two pages have equal hashes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

# Tags that only mark up words inside a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time "
    "tt u var wbr".split())
# Tags whose content is no markup and no page text.
RAW = "script style noscript textarea iframe title"
# Tags without content.
VOID = frozenset("area base col embed hr input link meta param source track".split())
HEAD_ONLY = frozenset("base link meta template".split())
# Open tags that end when a tag begins, besides paragraphs, which end at any block.
ENDED = {tag: frozenset(["p", *ended.split()]) for tag, ended in {
    "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}.items()}

_SPECIAL = rf"<!--.*?(?:-->|\Z)|<({RAW.replace(' ', '|')})\b[^>]*+>?.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>?"
_NAME_OF_TAG = "<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)"
# The first pattern minds quoted attribute values. After a quote that never ends, the second one goes on without.
_QUOTED = re.compile(rf"""{_SPECIAL}|{_NAME_OF_TAG}((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(>?)""", re.S | re.I)
_PLAIN = re.compile(rf"{_SPECIAL}|{_NAME_OF_TAG}([^>]*+)(>?)", re.S | re.I)
_NAME = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")
# Names like no-sidebar or has-banner tell what stands elsewhere on the page.
_ELSEWHERE = re.compile(r"(?<![a-z0-9_-])(?:no|has|with|without)[_-][a-z0-9_-]+")


@dataclass
class Page:
    """Element 0 is the page itself. `blocks` holds the element, the text and the length of link text of each block."""

    parent: list[int] = field(default_factory=lambda: [0])
    tag: list[str] = field(default_factory=lambda: [""])
    names: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    path: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def hashed(before: int, text: str) -> int:
    """A 64-bit hash of a text that follows another hash, the same in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8, key=before.to_bytes(8, "little", signed=True)).digest(), "little", signed=True)


_path_hash = lru_cache(1 << 14)(hashed)


def _names(attributes: str) -> frozenset[str]:
    """The words of class, id and role; numbers in them differ by page and are left out."""
    return frozenset(w for value in _NAME.findall(attributes) for w in _WORD.findall(_ELSEWHERE.sub("", value.lower())))


def read_page(html: str) -> Page:
    """Elements and non-empty blocks of a page; character references decoded, white space runs made one space."""
    page = Page()
    stack = [0]
    open_at: dict[str, list[int]] = defaultdict(list)
    pieces: list[str] = []
    in_link, link_chars, at = False, 0, 0

    def end_block() -> None:
        nonlocal link_chars
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            page.blocks.append((stack[-1], text, min(link_chars, len(text))))
        pieces.clear()
        link_chars = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            open_at[page.tag[stack.pop()]].pop()

    pattern = _QUOTED
    while match := pattern.search(html, at):
        if match[3] and not match[5] and pattern is _QUOTED:
            pattern = _PLAIN
            continue
        pieces.append(html[at : match.start()])
        link_chars += (match.start() - at) * in_link
        at = match.end()
        tag = (match[3] or "").lower()
        if tag in INLINE:
            in_link = not match[2] if tag == "a" else in_link
            if tag == "br":
                pieces.append(" ")
            continue
        if not tag:
            continue
        end_block()
        if match[2]:
            if open_at[tag]:
                close(open_at[tag][-1])
            continue
        ended = ENDED.get(tag, frozenset(["p"])) if tag in HEAD_ONLY else ENDED.get(tag, frozenset(["p"])) | {"head"}
        while page.tag[stack[-1]] in ended:
            close(len(stack) - 1)
        if tag in VOID or match[4].endswith("/"):
            continue
        names = _names(match[4]) if match[4] else frozenset()
        page.path.append(_path_hash(page.path[stack[-1]], ".".join([tag, *sorted(names)])))
        page.parent.append(stack[-1])
        page.tag.append(tag)
        page.names.append(names)
        open_at[tag].append(len(stack))
        stack.append(len(page.tag) - 1)
    pieces.append(html[at:])
    end_block()
    return page


def inside(page: Page, values: list[int]) -> list[int]:
    """For each element the sum of `values` over itself and all elements in it."""
    sums = list(values)
    for element in range(len(sums) - 1, 0, -1):
        sums[page.parent[element]] += sums[element]
    return sums
