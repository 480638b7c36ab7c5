"""Pages made up for the tests."""

import time

import pytest

from sensorlake.llm.html_text import Page, extract_pages

ARTICLE = "<h1>Head line</h1><p>" + "long " * 60 + "end.</p>"
TEXT = "Head line " + "long " * 60 + "end."


def alone(page):
    return Page(page).text(set(), set())


@pytest.mark.parametrize("names", ["post has-sidebar", "content-sidebar layout", "main with-comments", "entry social", "x-17"])
def test_a_class_name_alone_loses_no_article(names):
    assert alone(f'<body><nav>Menu</nav><div class="{names}">{ARTICLE}</div></body>') == TEXT


def test_an_article_over_several_containers_is_kept_whole():
    page = f'<article><div class="title"><h1><a href=x>Head</a></h1></div><div>Lead</div><div class="b">{ARTICLE}</div></article>'
    assert alone(page) == f"Head Lead {TEXT}"


@pytest.mark.parametrize("names", ["privacy-bar", "legal", "cookie notice", "comments", "ad", "related"])
def test_marked_extras_go(names):
    assert alone(f'<body><div class="{names}">Something else here</div><div>{ARTICLE}</div></body>') == TEXT


def test_blocks_are_cleaned_and_kept_in_order():
    page = "a &amp; b &lt;x&gt;<br>c<b>d</b>\n\t e&nbsp;f<!-- no --><style>no</style><p title='>'>x < y<textarea>no</textarea><p>z <b"
    assert alone(page) == "a & b <x> cd e f x < y z"
    assert alone("") == alone("<div><nav>Menu</nav></div>") == ""


def test_a_hosts_pages_decide_for_a_page_that_errs(spark):
    """One page has far more readers' remarks than text; the others show where the article is."""
    def page(i, remarks):
        return f'<div class="t">{f"text{i} " * 40}</div><div class="comments">{f"remark{i} " * remarks}</div><div>Ring us</div>'
    rows = [(i, f"http://H.example/{i}", page(i, 2)) for i in range(9)] + [(9, "http://h.example/9", page(9, 4000))]
    lone = (10, "http://other.example/", page(9, 4000))
    pages = spark.createDataFrame([*rows, lone, (11, None, None), (12, "x", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_pages(pages.selectExpr("*", "'mine' AS text", "url AS host")).collect()}
    assert all(found[i] == " ".join([f"text{i}"] * 40) for i in range(10))
    assert "remark9" in found[10] and found[10].endswith("Ring us")
    assert found[11] == found[12] == ""
    assert extract_pages(pages.limit(0)).collect() == []


@pytest.mark.parametrize("piece", ["text <b x='", "<", "<a ", '<a "', "</", "<!-- ", "<script>", "<p>a"])
def test_broken_markup_takes_time_in_proportion(piece):
    page = piece * (500_000 // len(piece))
    start = time.process_time()
    alone(page)
    assert time.process_time() - start < 5


def test_deep_nesting_takes_time_in_proportion():
    start = time.process_time()
    alone("<div>" * 30_000 + "</section>" * 30_000 + "x")
    assert time.process_time() - start < 5
