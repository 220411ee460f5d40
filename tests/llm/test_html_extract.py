import time

import pytest

from voyage_ledger.llm.html_extract import main_texts, page_blocks, text_at

BODY = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head><body>
<header><p>Site name</p></header><nav><ul><li><a href="/">Home page with a long name</a></li></ul></nav><!-- <p>gone</p> -->
<div class="ad">Buy this and that, today and tomorrow, for less than ever before and ever after.</div>
<%s class="post-12"><h1>Big &amp; small</h1><p>One  <b>two</b>\n three<br>four.<p>F&uuml;nf &lt;6&gt;</p><form><p>Name</p></form>
<aside>Side note</aside><ul><li>item</li></ul></%s><div id="comments"><p>First! This is a comment that runs on and on and on.</p></div>
<footer>&copy; us</footer></body></html>"""
TEXT = "Big & small\nOne two three four.\nFünf <6>\nitem"


def test_article_without_furniture(spark):
    """Made-up pages; a stub of the same host is read where the others have their text."""
    stub = '<html><body><div class="post-7"><p>Hi</p></div><div class="box"><p>Longer text, but elsewhere.</p></div></body></html>'
    rows = [(1, "https://a.example/x", BODY % ("div", "div")), (2, "https://a.example/y", BODY % ("div", "div")),
            (3, "https://A.example/z", stub), (4, "http://b.example", BODY % ("article", "article")),
            (5, None, None), (6, "bad", ""), (7, "bad", "plain < text &amp"), (8, "http://c.example/", "<p>cut off <b>here"),
            (1, "https://a.example/x", BODY % ("div", "div"))]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [
        (1, TEXT), (1, TEXT), (2, TEXT), (3, "Hi"), (4, TEXT), (5, ""), (6, ""), (7, "plain < text &"), (8, "cut off here")]


LONG = "A sentence of the story that goes on for quite a while. " * 5


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><div class="content has-sidebar"><p>%s</p></div></body>',
    '<html class="with-header"><body class="nav-open"><article class="has-comments comments"><p>%s</p></article></body></html>',
    '<main id="share"><div class="content-with-menu"><p>%s</p></div><div class="sidebar"><p>Gone</p></div></main>',
])
def test_labels_about_furniture_hide_nothing(page):
    assert text_at(page_blocks(page % LONG), None) == LONG.strip()


@pytest.mark.parametrize("page", [
    '<body><article><h1>Head</h1><p>Lead</p><div class="content"><p>%s</p></div></article><div><p>Else</p></div></body>',
    '<body><main><h1>Head</h1><article><p>Lead</p><div><p>%s</p></div></article></main></body>',
    '<body><div class="post"><h1>Head</h1><div class="lead">Lead</div><div class="text"><p>%s</p></div></div></body>',
    '<body><h1>Head</h1><p>Lead</p><table><tr><td>%s</td></tr></table></body>',
])
def test_headline_and_lead_stay(page):
    assert text_at(page_blocks(page % LONG), None) == f"Head\nLead\n{LONG.strip()}"


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("label", ["social science", "related-work", "share-prices"])
def test_labels_that_name_the_subject_hide_no_article(label):
    page = f'<body><div class="{label}"><p>{LONG}</p></div><div class="comments"><p>{LONG * 3}</p></div><nav>Home</nav></body>'
    assert text_at(page_blocks(page), None) == LONG.strip()


def test_articles_side_by_side_all_count():
    page = f'<main><article class="a"><p>{LONG}</p></article><article class="b"><p>Second. {LONG}</p></article></main>'
    assert text_at(page_blocks(page), None) == f"{LONG.strip()}\nSecond. {LONG.strip()}"


def test_a_megabyte_of_unclosed_tags_is_read_at_once():
    began = time.monotonic()
    assert len(page_blocks("<p>Text</p>" + "<a " * 350_000)) == 2
    assert time.monotonic() - began < 5
