"""Articles survive class names, forms, shared stories and leads. All pages are made up for these tests."""

from __future__ import annotations

import pytest

from vigia.llm.page_text import extract_main_text, main_text

STORY = "<h1>Title</h1><p>A long first paragraph of the story, with several words.<p>The second paragraph."
TEXT = "Title\nA long first paragraph of the story, with several words.\nThe second paragraph."


@pytest.mark.parametrize("page", [
    f'<html><body class="has-sidebar"><nav>Menu</nav>{STORY}<div class="sidebar-left">Links</div></body></html>',
    f'<html><body><article class="comments-open">{STORY}</article><div id="comments"><article><p>Nice!</p></article></div></body></html>',
    f'<html><body><form action="/" id="page"><ul class="menu"><li>Home</ul><div>{STORY}</div><footer>Terms</footer></form></body></html>',
    f'<html><body><div class="sidebar"><main>{STORY}</main></div><form><label>Search</label></form></body></html>',
    f'<html><body><div class="site-footer">x</div><div class="cookie-notice">OK?</div><div class="with-sidebar">{STORY}</div></body></html>',
])
def test_only_parts_around_the_article_go(page):
    assert main_text(page, set(), str) == TEXT


def test_template_texts_go_and_shared_stories_stay(spark):
    shared = "<p>This story stands on more than half of the pages.</p><p>So does its end.</p>"
    rows = [(i, f"http://a.example.org/{i}", f"<html><body><div>Lead {i}</div><div><p>Read our terms</p>"
             f"{shared if i < 8 else f'<p>Only here {i}</p>'}</div><b>Number {i}</b></body></html>") for i in range(14)]
    rows += [(100 + i, "http://b.example.org/", f"<html><body><p>One page, many times</p>{STORY}</body></html>") for i in range(30)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "This story stands on more than half of the pages.\nSo does its end."
    for i in range(14):
        assert got[i] == f"Lead {i}\n{story if i < 8 else f'Only here {i}'}\nNumber {i}"
    assert all(got[100 + i] == f"One page, many times\n{TEXT}" for i in range(30))


def texts_of(spark, pages):
    rows = [(i, "http://a.example.org/", page) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_a_text_plays_one_role_in_the_template_and_another_in_a_story(spark):
    pages = [f"<html><body><div class=story><p>Story {i}</p>{'<p>Read on</p>' * (i % 3)}</div><div class=end>Read on</div></body></html>"
             for i in range(15)]
    assert texts_of(spark, pages) == ["\n".join([f"Story {i}", *["Read on"] * (i % 3)]) for i in range(15)]


def test_tokens_out_of_order_leave_their_class(spark):
    # Each page has every motto once, but in an order of its own.
    mottos = ["Blue", "Red", "Green"]
    pages = [f"<html><body><h2>Welcome</h2><div>{'<hr>'.join([*mottos[i % 3:], *mottos[:i % 3], str(i)])}</div><h3>Goodbye</h3></body></html>"
             for i in range(15)]
    found = texts_of(spark, pages)
    assert not any("Welcome" in t or "Goodbye" in t for t in found)
    assert all(t.split("\n")[-1] == str(i) for i, t in enumerate(found))
    assert sum(m in t for t in found for m in mottos) >= 30
