"""Main text of made-up pages whose markup misleads, is broken or very large."""

from __future__ import annotations

import time

import pytest

from shoplens.llm import html_text

STORY = "<h1>Title {0}</h1><p>A long story about the number {0} and what it did on that day.</p>"
TEXT = "Title {0}\nA long story about the number {0} and what it did on that day."


def extracted(spark, pages):
    rows = [(n, f"https://a.example.com/{n}", page) for n, page in enumerate(pages)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("page", [
    "<form action=/><nav>Menu</nav>{}<footer>End</footer></form>",
    "<form action=/><nav>Menu</nav><article>{}</article></form>",
    "<div class='page sidebar right'><ul class=menu><li>Menu</ul>{}</div>",
    "<div class='page sidebar right'><article>{}</article><div class=ad>Buy now</div></div>",
    "<div>{}</div><article class=card><h2>Other</h2><p>Read more</p></article>",
    "<article><header>{}</header><div class=comments><article>A reader's answer</article></div></article>",
    "<main><header class='entry-header'>{}</header><form><label>Search</label></form></main><div>Other stories</div>",
    "<head><title>Head</title><div>{}</div><div class=comments><article><p>{{}}</p></article></div>".format("{}"),
    "<script>var t = '<p>no</p>';</script><!-- <p>no</p> --><article>{}</article><aside>More</aside>",
])
def test_story_without_its_surroundings(page):
    page = page.replace("{{}}", "A reader's long answer. " * 20)
    assert html_text.main_text(page.replace("{}", STORY.format(7)), []) == TEXT.format(7)


def test_an_empty_article_has_no_text():
    assert html_text.main_text("<nav>Menu</nav><div class=ad>Buy this now</div><article></article><footer>End</footer>", []) == ""


def test_classes_of_a_host_decide_what_is_template(spark):
    # No tag or name tells the motto, the link list and the hint apart from the story.
    page = ("<div><b>Our motto</b></div><section>{}</section><ul><li><a href=/{}>Next: {}</a></li></ul>"
            "<table><tr><td>Call us any time</td></tr></table>")
    pages = [page.format(STORY.format(n), n, n) for n in range(8)]
    # A sentence that several stories repeat is no template: their paragraphs are more than that sentence.
    pages += [page.format(STORY.format(n) + "<p>All rights reserved.</p>", n, n) for n in range(8, 12)]
    assert extracted(spark, pages) == [TEXT.format(n) + "\nAll rights reserved." * (n >= 8) for n in range(12)]


def test_copies_of_one_page_keep_their_text(spark):
    assert extracted(spark, [f"<div>{STORY.format(1)}</div>"] * 5) == [TEXT.format(1)] * 5


def test_a_short_article_is_no_teaser_where_articles_are_the_text(spark):
    page = "<article><p>{}</p></article><div>Number {} in a row of many</div>"
    pages = [page.format("A long story. " * 20, n) for n in range(5)] + [page.format("Short", 5)]
    assert extracted(spark, pages)[5] == "Short"


def test_null_empty_and_no_pages(spark):
    assert extracted(spark, [None, "", "   ", "plain &amp; simple"]) == ["", "", "", "plain & simple"]
    none = spark.createDataFrame([], "page_id long, url string, html string, host string, template int")
    assert html_text.main_texts(none).count() == 0


@pytest.mark.parametrize("broken", [
    "<a " * 350_000, "<div>" * 50_000, "<a \"<a>\"" * 125_000 + '"', "<div>" * 50_000 + "</p></b></x>" * 50_000, "<!-- " * 200_000,
    "<li>" * 100_000, "<p class='" * 100_000,
])
def test_broken_and_deep_markup_takes_time_in_proportion(broken):
    start = time.monotonic()
    # Quotes left over from a quoted value that never ends are text.
    assert html_text.main_text(STORY.format(7) + broken, []).rstrip('"\n') == TEXT.format(7)
    assert time.monotonic() - start < 20
