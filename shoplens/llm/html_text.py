"""Main text of web pages, by the template that pages of one host share.

Every element (by its path) and every text outside of articles (by path and words) is a token. Tokens
that occur equally often on each page of a host form an equivalence class; classes of several tokens
on a fixed share of the pages are the host's template. As tokens are paths, classes nest by themselves.
What a template element holds is a slot:

- a text of the same class as the element around it is part of the template, such as a motto;
- a slot with mostly link text is a menu;
- `article` elements are the main text if they hold more than what stands beside them, else teasers;
- all other slots are main text.

Tags and class names are hints: what they mark as menu, advert, form or comments is left out, unless
it wraps the page. Elements that few pages have belong to the nearest slot around them, so no text is
lost and a template is bounded, however many paths a host has. Pages with and without articles have
templates of their own.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.html_pages import Page, hashed, inside, read_page
from shoplens.llm.tables import saved
from shoplens.llm.words import text_parts

# Tags and words in class, id or role names that mark the surroundings of an article.
OUTSIDE_TAGS = frozenset("head nav header footer aside menu dialog button select svg object template".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer header login "
    "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
_STORY_NAMES = OUTSIDE_NAMES - {"header"}
PAGE_TAGS = frozenset(["", "html", "body", "main", "article"])
"""Their names tell about the page, not about themselves."""

TEMPLATE_SHARE = 0.2
CLASS_TOKENS = 2
FIXED_PAGES = 3
"""Pages on which a text must recur before it counts as part of the template."""
MAX_TOKENS = 100_000
"""Tokens a task counts before it hands them on."""
OWN_TEXT, INNER_TEXT, ARTICLE = 1, 2, 4
"""What is main text at a template element: blocks right in it, blocks in elements the template lacks, it as an article."""

_SUMS = ["pages", "vector", "chars", "link_chars", "inner_chars", "inner_link_chars", "beside"]
_KEYS = ["host", "layout", "token"]


@dataclass
class Layout:
    """What tags and names say about a page's elements: whether outside the main text, and their outermost article."""

    outside: list[bool]
    article: list[int]
    in_main: list[bool]
    with_article: bool
    """Pages with and without an article or main element have templates of their own."""


def _hinted(tag: str, names: frozenset[str], in_story: bool) -> bool:
    """Whether tag or names mark an element as surroundings; an article's own header is part of it."""
    if tag in OUTSIDE_TAGS or tag == "form":
        return not (in_story and tag == "header")
    return tag not in PAGE_TAGS and not names.isdisjoint(_STORY_NAMES if in_story else OUTSIDE_NAMES)


def page_layout(page: Page) -> Layout:
    """Follows the hints from the page inwards, passing over those on elements that wrap the page.

    A form or an element with a telling name wraps the page if it holds half of its text and all of its
    articles, and if it is a form, holds the title, or nothing is left without it.
    """
    size = len(page.tag)
    own = [0] * size
    for element, text, _ in page.blocks:
        own[element] += len(text)
    chars = inside(page, own)
    mains = inside(page, [int(tag in ("article", "main")) for tag in page.tag])
    titles = inside(page, [int(tag in ("h1", "main")) for tag in page.tag])

    def follow(anything_left: bool) -> Layout:
        found = Layout([False] * size, [0] * size, [False] * size, False)
        for element in range(1, size):
            around, tag = page.parent[element], page.tag[element]
            article = found.article[around]
            wraps = (
                tag not in OUTSIDE_TAGS and not article and 2 * chars[element] >= chars[0] > 0 and mains[element] == mains[0]
                and (tag == "form" or titles[element] > 0 or not anything_left)
            )
            found.outside[element] = found.outside[around] or not wraps and _hinted(tag, page.names[element], article > 0 or found.in_main[around])
            found.in_main[element] = found.in_main[around] or tag == "main"
            found.article[element] = article or (element if tag == "article" else 0)
            found.with_article |= tag in ("article", "main") and not found.outside[element]
        return found

    layout = follow(True)
    if layout.with_article or any(not layout.outside[element] for element, _, _ in page.blocks):
        return layout
    return follow(False)


def _sizes(page: Page, layout: Layout) -> tuple[list[int], list[int], int]:
    """Text and link text right in each element, surroundings left out, and the text beside articles that is no link."""
    chars, links, beside = [0] * len(page.tag), [0] * len(page.tag), 0
    for element, text, link_chars in page.blocks:
        if not layout.outside[element]:
            chars[element] += len(text)
            links[element] += link_chars
            beside += (len(text) - link_chars) * (not layout.article[element])
    return chars, links, beside


def _page_tokens(page: Page, layout: Layout, key: str) -> Iterator[tuple[int, list[int]]]:
    """Each token of a page once, with its sums; `vector` stands for its number of occurrences on this very page."""
    chars, links, beside = _sizes(page, layout)
    inner = list(zip(chars, links, inside(page, chars), inside(page, links), strict=True))
    times: Counter[int] = Counter()
    sums: dict[int, list[int]] = defaultdict(lambda: [0] * 4)
    for element, path in enumerate(page.path):
        if not layout.outside[element]:
            times[path] += 1
            sums[path] = [a + b for a, b in zip(sums[path], inner[element], strict=True)]
    for element, text, _ in page.blocks:
        if not layout.outside[element] and not layout.article[element]:
            times[hashed(page.path[element], text)] += 1
    vectors = {n: zlib.crc32(f"{key} {n}".encode()) for n in set(times.values())}
    for token, n in times.items():
        yield token, [1, vectors[n], *sums[token], beside]


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host and token the sums over the pages of a task."""
    found: dict[tuple[str, int, int], list[int]] = {}

    def counted() -> pa.RecordBatch:
        columns = list(zip(*((*key, *sums) for key, sums in found.items()), strict=True)) or [()] * len(_KEYS + _SUMS)
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n else pa.string()) for n, c in enumerate(columns)], names=_KEYS + _SUMS)

    for part in text_parts(batches, "html"):
        for page_id, url, host, html in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "host", "html")), strict=True):
            page = read_page(html or "")
            layout = page_layout(page)
            for token, sums in _page_tokens(page, layout, f"{page_id} {url}"):
                key = host, int(layout.with_article), token
                total = found.get(key)
                found[key] = sums if total is None else [a + b for a, b in zip(total, sums, strict=True)]
            if len(found) > MAX_TOKENS:
                yield counted()
    yield counted()


def host_templates(pages: DataFrame) -> DataFrame:
    """`(host, template)`: the classes of a host's template, each with its layout, its pages and its tokens with their use."""
    found = pages.mapInArrow(_tokens, "host string, " + ", ".join(f"{name} long" for name in _KEYS[1:] + _SUMS))
    tokens = saved(found.groupBy(*_KEYS).agg(*[F.sum(c).alias(c) for c in _SUMS]), "tokens")
    # The page itself is a token too, with the hash 0.
    layouts = tokens.where("token = 0").select("host", "layout", F.col("pages").alias("layout_pages"))
    own = F.when(2 * F.col("link_chars") <= F.col("chars"), OWN_TEXT).otherwise(0)
    inner = F.when(2 * F.col("inner_link_chars") <= F.col("inner_chars"), INNER_TEXT).otherwise(0)
    article = F.when(F.col("inner_chars") - F.col("inner_link_chars") >= F.col("beside"), ARTICLE).otherwise(0)
    return (
        tokens.join(layouts, ["host", "layout"]).where(F.col("pages") >= TEMPLATE_SHARE * F.col("layout_pages"))
        .groupBy("host", "layout", "pages", "vector").agg(F.collect_list(F.struct("token", (own + inner + article).alias("use"))).alias("tokens"))
        .where(F.size("tokens") >= CLASS_TOKENS)
        .groupBy("host").agg(F.collect_list(F.struct("layout", "pages", "tokens")).alias("template"))
    )


def main_text(html: str, template: list[dict]) -> str:
    """The blocks of a page that fill main slots of the template, joined by line feeds."""
    page = read_page(html)
    layout = page_layout(page)
    chars, links, beside = _sizes(page, layout)
    inner_chars, inner_links = inside(page, chars), inside(page, links)
    classes = [group for group in template if group["layout"] == layout.with_article]
    known = {member["token"]: (number, member["use"]) for number, group in enumerate(classes) for member in group["tokens"]}
    slot = [0] * len(page.path)
    for element in range(1, len(slot)):
        slot[element] = element if page.path[element] in known else slot[page.parent[element]]

    def is_main(article: int) -> bool:
        if page.path[article] in known:
            return bool(known[page.path[article]][1] & ARTICLE)
        return inner_chars[article] - inner_links[article] >= beside

    main = {article: is_main(article) for article in set(layout.article) - {0} if not layout.outside[article]}
    has_main = any(main.values()) or any(layout.in_main[element] and not layout.outside[element] for element, _, _ in page.blocks)
    kept, fixed = [], []
    for element, text, _ in page.blocks:
        if layout.outside[element]:
            continue
        if layout.article[element]:
            if main[layout.article[element]]:
                kept.append(text)
            continue
        if has_main and not layout.in_main[element]:
            continue
        number, use = known.get(page.path[slot[element]], (None, OWN_TEXT | INNER_TEXT))
        if not use & (OWN_TEXT if slot[element] == element else INNER_TEXT):
            continue
        same = slot[element] == element and known.get(hashed(page.path[element], text), (-1,))[0] == number
        (fixed if same and classes[number]["pages"] >= FIXED_PAGES else kept).append(text)
    # A page can't be all template: where a host repeats whole pages, their text stays.
    return "\n".join(kept or fixed)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "html"):
        templates = part.column("template")
        texts = [main_text(html or "", templates[n].as_py() or []) for n, html in enumerate(part.column("html").to_pylist())]
        columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """`(page_id, url, text)` with the main text of each page, one row per input row.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined in page order by a line feed. A null or empty page has an empty text. Pages without a
    host in their url are held to be of one host. Other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    templates = saved(host_templates(pages), "templates")
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        _extract, "page_id long, url string, text string")
