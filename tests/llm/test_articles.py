"""Articles on markup that often misleads extraction. All pages are made up."""

from __future__ import annotations

import pytest

from civicflow.llm import html

WORDS = "river stone light garden paper winter morning silver".split()


def prose(i: int, n: int = 12) -> str:
    return " ".join(WORDS[(i * 3 + k * (i + 1)) % len(WORDS)] + str(i) for k in range(n)) + "."


def extracted(spark, pages: dict[int, str]) -> dict[int, str]:
    frame = spark.createDataFrame([(i, "http://h/", page) for i, page in pages.items()], "page_id long, url string, html string")
    return {r.page_id: r.text for r in html.extract_articles(frame).collect()}


@pytest.mark.parametrize("before", ["<svg-icon></svg-icon>", "<svg/>", "<svg viewBox='0 0 1 1' />", "<button-group>", "<button>", "<svg><path/></svg>"])
def test_elements_without_text_do_not_swallow_the_page(before):
    assert html.main_text(f"<body>{before}<article><p>One</p><p>Two</p></article></body>") == "One Two"


@pytest.mark.parametrize("opening", ['<div class="md:w-2/3">', '<article id="post-{0}">', '<article id="{1}">', '<div id="{1}">',
                                     '<article class="post tag-{1}">', "<div>"])
def test_names_of_the_article_may_hold_slashes_or_vary(spark, opening):
    page = ('<html><body><div class="top"><a href="/">Home</a></div>' + opening +
            '<h1>T{0}</h1><p>{2}</p></div></article><div class="left">The same words on every page of this host</div></body></html>')
    got = extracted(spark, {i: page.format(i, WORDS[i], prose(i)) for i in range(6)})
    assert got == {i: f"T{i} {prose(i)}" for i in range(6)}


def test_sections_of_an_article_stay_whatever_their_name(spark):
    page = ('<html><body><article><p>{0}</p><section class="related-work"><h2>Before</h2><p>{1}</p></section><section id="search"><p>{2}</p></section>'
            '<div class="notice">Sign in to read more of this</div><div class="related"><a href="/x">{3}</a></div>'
            '<div class="comments"><p>{3}</p></div></article></body></html>')
    texts = {i: [prose(10 * i + k) for k in range(4)] for i in range(5)}
    got = extracted(spark, {i: page.format(*x) for i, x in texts.items()})
    assert got == {i: f"{x[0]} Before {x[1]} {x[2]}" for i, x in texts.items()}


def test_every_template_of_a_host_has_its_wrapper(spark):
    common = '<html><body><div class="story"><p>{0}</p></div></body></html>'
    rare = '<html><body><div class="story"><p>Teaser {1}</p></div><div class="long"><div class="text"><p>{0}</p><p>{0}</p></div></div></body></html>'
    pages = {i: (rare if i % 20 == 7 else common).format(prose(i, 40), i) for i in range(100)}
    got = extracted(spark, pages)
    assert all(prose(i, 40) in text for i, text in got.items())


def test_pages_without_telling_names_are_read_by_their_template(spark):
    page = ('<html><body><div class="a1"><p>Welcome to this place, have a look around and stay as long as you like</p></div>'
            '<div class="b1"><div class="c1"><p>{0}</p><p>{1}</p></div><div class="d1"><p>All rights belong to whoever wrote this</p></div></div></body></html>')
    got = extracted(spark, {i: page.format(prose(i), prose(i + 50)) for i in range(6)})
    assert got == {i: f"{prose(i)} {prose(i + 50)}" for i in range(6)}
