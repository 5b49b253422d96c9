"""Main text of pages, and the minimum cut against trying all labels."""

from __future__ import annotations

import random
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from sessionkit.llm.html_text import extracted_text, main_text, minimum_cut

ARTICLE = "<h1>Title</h1><p>First &amp; <b>bold</b>\n  text.<br>Next</p><p>Ok.</p>"
TEXT = "Title\nFirst & bold text. Next\nOk."


@pytest.mark.parametrize(
    "page",
    [
        f"<title>x</title><nav><a href='/'>Home</a></nav><article>{ARTICLE}</article><footer>End</footer>",
        f"<body><div class='site-header'>Shop</div><main>{ARTICLE}<aside>See also this</aside></main>",
        f"<article><header>{ARTICLE}</header><div class=ad>Buy now, it is cheap</div>"
        "<form>Your mail <input name=a></form><section id='comments'><article><p>Nice post, thanks"
        "</p></article></section></article>",
        f"<article>{ARTICLE}<script>if (a < b) '</p>'</script><style>p{{}}</style><!-- <p>no</p> --></article>",
        f"<div id='cookie-notice'>We use cookies</div><div class='post-content'>{ARTICLE}</div>"
        "<div class='sidebar'><ul><li><a href=x>Other</a></ul></div>",
        f"<div class='layout has-sidebar no-ads'><article>{ARTICLE}</article><div class='side'>More</div></div>",
        f"<div role=alert>Closed today</div><div role=main>{ARTICLE}</div><div role=contentinfo>Imprint</div>",
        f"<div class='main-header'>Shop</div><div class='post-header'>{ARTICLE}</div>",
        f"<ARTICLE title='a > b'>{ARTICLE}</ARTICLE><p hidden>Secret</p><div role=navigation>More</div>",
    ],
)
def test_article_without_boilerplate(page):
    assert main_text(page) == TEXT


def test_pages_without_telling_elements():
    sentence = "This paragraph has a good number of plain words in it and no link at all, as an article would."
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(6))
    page = f"<ul>{links}</ul><div><p>{sentence}</p><p>Short one.</p><p>{sentence}</p></div><ul>{links}</ul>"
    assert main_text(page) == f"{sentence}\nShort one.\n{sentence}"
    menu = "<div><a href='/'>Home</a> <a href='/news'>News</a></div>"
    page = f"<h1><a href='/'>Site</a></h1>{menu}<div><h1>Title</h1><p>{sentence}</p></div>{menu}"
    assert main_text(page) == f"Title\n{sentence}"


def test_sections_named_after_their_headings():
    page = (
        "<article><h1>Title</h1><section id='related-work'><h2 id='search-results'>Search results</h2>"
        "<p>Found.</p></section><h2 id=search>Search</h2><div class='related-posts'>Read on</div></article>"
    )
    assert main_text(page) == "Title\nSearch results\nFound.\nSearch"


def test_short_items_without_telling_elements():
    items = ["Flour", "Two eggs", "Milk", "Salt"]
    page = "<nav><a href='/'>Home</a></nav><ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"
    assert main_text(page) == "\n".join(items)


def test_broken_and_empty_pages(spark):
    long = "<article>" + "<p>word </p>" * 20_000
    rows = [None, "", "<", "plain text that stands on its own " * 3, "<p", "<!-- open", "<article><p>a<p>b", long]
    pages = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id int, html string")
    got = {r.id: r.text for r in pages.select("id", extracted_text(F.col("html")).alias("text")).collect()}
    assert [got[i] for i in (0, 1, 5, 6)] == ["", "", "", "a\nb"]
    assert got[3] == ("plain text that stands on its own " * 3).strip()
    assert got[7] == "\n".join(["word"] * 20_000)


def test_minimum_cut_is_least():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randint(1, 7)
        preference = [rng.choice([-3, -1, -0.5, 0.5, 1, 2]) + rng.random() / 100 for _ in range(n)]
        edges = [(a, b, rng.random() * 2) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]

        def cost(labels):
            own = sum(abs(p) for p, x in zip(preference, labels, strict=True) if x != (p > 0))
            return own + sum(c for a, b, c in edges if labels[a] != labels[b])

        least = min(map(cost, product([False, True], repeat=n)))
        assert cost(minimum_cut(preference, edges)) == pytest.approx(least)


def test_many_short_items_take_time_in_proportion():
    items = "".join(f"<li>item {i}</li>" for i in range(20_000))
    start = time.process_time()
    text = main_text(f"<html><body><ul>{items}</ul><article><p>{'Some longer words here. ' * 9}</p></article></body></html>")
    assert "Some longer words" in text
    assert time.process_time() - start < 3


def test_repeated_pages_and_an_empty_table(spark):
    pages = spark.createDataFrame([("<main><p>One text of several words</p></main>",)] * 3, "html string")
    assert {r[0] for r in pages.select(extracted_text(F.col("html"))).collect()} == {"One text of several words"}
    assert pages.limit(0).select(extracted_text(F.col("html"))).collect() == []
