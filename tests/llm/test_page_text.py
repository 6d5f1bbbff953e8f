"""Main text of small made-up pages."""

from __future__ import annotations

import time
from collections import Counter

import pytest

from dockpulse.llm import page_text
from dockpulse.llm.page_text import class_ranks, extract_pages, host_templates, host_tokens, main_text, page_host, placed_tokens, template_places

FULL = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="top">Site</header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="ad">Buy</div><div id="cookie-notice">Ok?</div>
<article><header><h1>Big &amp;  news</h1></header><p><b>First<br>line.<p>Second &lt;one&gt;.</p><form>Name</form>
<div class="comments"><p>Me too</p></div><p>Last.</p></article><aside>More</aside><footer>&copy; us</footer>"""


@pytest.mark.parametrize("page, text", [
    (FULL, "Big & news\nFirst line.\nSecond <one>.\nLast."),
    (None, ""), ("", ""), ("<p>", ""), ("a < b and c > d", "a < b and c > d"), ("<!-- x <p>y</p>", ""),
    ("<div><p>One<p>Two</div><script>no", "One\nTwo"), ("<nav>menu<p>x</nav>text", "text"),
    ("<article><p>One <span class='share'>x <span>y</span></span> two</p><p>Three <a class='ad'>z</p><p>Four</p></article>", "One two\nThree\nFour"),
    ("<main><p>In</p></main><p>Out</p>", "In"), ("<p title='a>b'>kept</p>", "kept"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_template_text_is_left_out(spark):
    page = "<div>Welcome to our site</div><div>Opening hours</div><div><p>Story {} is told.</p></div>"
    rows = [(i, "https://One.example.org/x", page.format(i), "c") for i in range(6)]
    rows += [(6, "https://two.example.org/", page.format(6), "c"), (7, None, page.format(7), "c"), (8, "https://one.example.org", None, "c")]
    schema = "page_id long, url string, html string, template string"
    got = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows[:8], schema)).collect()}
    whole = "Welcome to our site\nOpening hours\nStory {} is told."
    assert got == {**{i: f"Story {i} is told." for i in range(6)}, 6: whole.format(6), 7: whole.format(7)}
    # Neither an empty page nor one of another kind takes the template from its host.
    other = (9, "https://one.example.org/e", "<h1>Error 500</h1>", "c")
    more = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame([*rows, other], schema)).collect()}
    assert more == {**got, 8: "", 9: "Error 500"}
    assert extract_pages(spark.createDataFrame(rows, schema)).where("text = '' AND n_chars = 0").count() == 1
    assert extract_pages(spark.createDataFrame([], schema)).count() == 0
    pages = spark.createDataFrame(rows[:7], schema).withColumnRenamed("page_id", "id").withColumn("host", page_host("url"))
    assert [r["host"] for r in host_templates(host_tokens(pages)).collect()] == ["one.example.org"]


def test_repeated_articles_stay(spark):
    rows = [(i, "https://one.example.org/x", FULL) for i in range(5)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).select("text").distinct().collect()
    assert [r["text"] for r in got] == [main_text(FULL)]


def test_slots_are_chosen_on_pages_with_articles(spark):
    story = "<div><p>Once upon a time number {0} went to sea, and {0} more set out to look for it in vain.</p></div>"
    cards = "<article><p>Card {0}</p></article><article><p>Teaser {0}</p></article>"
    notice = "<article><h1>Title {0}</h1><div>Read this on paper</div><p>The story of {0} is a long one.</p></article><div>Open daily</div>"
    rows = [(i, "https://one.example.org/", "<div>Hello all</div>" + (story + cards).format(i)) for i in range(5)]
    rows += [(i, "https://two.example.org/", notice.format(i)) for i in range(5, 10)]
    got = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        **{i: f"Once upon a time number {i} went to sea, and {i} more set out to look for it in vain." for i in range(5)},
        **{i: f"Title {i}\nThe story of {i} is a long one." for i in range(5, 10)},
    }


def test_template_order_and_nesting():
    template = class_ranks(((1, 2, 3), (7, 8)))
    assert template_places([1, 7, 8, 7, 8, 2, 5, 3], template) == {0, 1, 2, 3, 4, 5, 7}
    assert template_places([1, 7, 8, 7, 2, 8, 3], template) == {0, 4, 6}  # a repetition reaches over two slots
    assert template_places([1, 3, 5, 2], template) in ({0, 1}, {0, 3})


def test_passages_that_articles_share_stay(spark, monkeypatch):
    """Six of ten articles of a host repeat three paragraphs; its menu is on all pages."""
    monkeypatch.setattr(page_text, "GROUP_PAGES", 4)
    shared = "".join(f"<p>Paragraph {i} of a statement that many papers print.</p>" for i in range(3))
    page = "<div>All news</div><div>Weather</div><article><h1>Title {0}</h1><p>Own words of {0}.</p>{1}</article>"
    rows = [(i, "https://one.example.org/", page.format(i, shared if i < 6 else "")) for i in range(10)]
    got = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: main_text(p) for i, _, p in rows} and "statement" in got[5] and "Weather" not in got[5]


def test_classes_match_occurrence_vectors(spark):
    """Templates of small hosts against vectors that are written out."""
    pages = {i: f"<div>Top</div>{'<p>Ad</p>' * (i % 3)}<div>Story {i}</div><div>End</div><b>{'x' if i < 2 else 'y'}</b>" for i in range(8)}
    counts = {i: Counter(t.key for t in placed_tokens(p) if t.key >= 0) for i, p in pages.items()}
    classes = {}
    for key in set().union(*counts.values()):
        vector = tuple(counts[i][key] for i in pages)
        if sum(n > 0 for n in vector) >= 4:
            classes.setdefault(vector, set()).add(key)
    df = spark.createDataFrame([("h", i, p) for i, p in pages.items()], "host string, id long, html string")
    (found,) = host_templates(host_tokens(df)).collect()
    assert {frozenset(c) for c in found["template"]} == {frozenset(c) for c in classes.values() if len(c) > 1}


@pytest.mark.parametrize("piece", ["<a ", "<a>", "<b><i>", "<!x ", "<a '", "</p", "<div><a>", "<b><div></b>", '<a "<a" ', "<p><a></b>"])
def test_long_pages_of_broken_markup_are_read_once(piece):
    page = piece * (1_000_000 // len(piece)) + "<p>end"
    start = time.monotonic()
    assert main_text(page).endswith("end") or "'" in piece or "<!" in piece
    assert time.monotonic() - start < 20
