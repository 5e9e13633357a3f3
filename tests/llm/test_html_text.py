"""Main text of pages made up for the tests."""

from __future__ import annotations

from riskweave.llm import html_text

ARTICLE = ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href='/x'>Home</a></ul></nav>"
           "<div class=\"ad\">Buy this</div><article><h1>Head &amp; shoulders {0}</h1><p>One  two<b>three</b>\n{0}<br>four<p>Five &eacute;"
           "<section class='comments'><p>First!</p></section></article><form>Name <input></form><footer>&copy; site</footer></body></html>")


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return {r.page_id: r.text for r in html_text.main_text(pages).select("row.page_id", "text").collect()}


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://a.example/1", ARTICLE.format(7), "x"), (2, None, None, None), (3, "http://a.example/2", "", "x"),
            (4, "no url", "just <i>text</i> &lt;b&gt; < 5", "x"), (5, "http://a.example/3", "<p>cut <a href=\"x", "x"), (5, "http://a.example/3", "<p>cut <a href=\"x", "x"),
            (6, "http://a.example/4", "<div class='sidebar'><div>a</div>b</div><div>c<!-- d --><span>e</span></div><p>f" + " g" * 50_000, "x")]
    assert texts(spark, rows) == {1: "Head & shoulders 7\nOne twothree 7 four\nFive é", 2: "", 3: "", 4: "just text <b> < 5", 5: "cut",
                                  6: "ce\nf" + " g" * 50_000}
    assert texts(spark, []) == {}


def test_wording_of_a_site_is_deduced_from_its_pages(spark):
    page = "<div class=top>Read us daily</div><div class=x><a href=1>n{0}</a> <a>m{0}</a></div><div class=text><p>Story {0}</p><p>{1}</p></div>{2}"
    some = "<div class=late>Seen on some pages</div>"
    rows = [(i, "https://site.example/" + str(i), page.format(i, "Shared" if i < 8 else f"Own {i}", some if i % 2 else ""), "") for i in range(30)]
    rows += [(100 + i, "https://copies.example/" + str(i), "<p>The same story</p>", "") for i in range(30)]
    got = texts(spark, rows)
    assert all(got[i] == f"Story {i}\n" + ("Shared" if i < 8 else f"Own {i}") for i in range(30))
    assert all(got[100 + i] == "The same story" for i in range(30))


def test_lists_in_articles_stay_though_menus_look_alike(spark):
    page = "<ul><li><a href=1>Home</a></ul><article><p>Story {0}</p>{1}</article>"
    sources = "<ul>" + "".join(f"<li><a href={i}>Source {i} of this story</a>" for i in range(50)) + "</ul>"
    rows = [(i, f"https://lists.example/{i}", page.format(i, f"<ul><li>Point {i}</ul>" if i else sources), "") for i in range(20)]
    got = texts(spark, rows)
    assert all(got[i] == f"Story {i}\nPoint {i}" for i in range(1, 20))
    assert got[0].startswith("Story 0\nSource 0 of this story") and got[0].endswith("Source 49 of this story")


def test_a_class_that_names_what_stands_beside_the_text_keeps_it(spark):
    rows = [(1, "http://a.example/1", "<div class='page no-sidebar'><p>The text</p></div><div class='left sidebar'>Links</div>", "")]
    assert texts(spark, rows) == {1: "The text"}


def test_headings_that_all_pages_share_stay(spark):
    """On sites of any size, in an article element or in a plain container; the banner goes by deduction alone."""
    for count in (9, 12, 40):
        rows = [(i, f"https://plain.example/{i}", f"<div class=top>Read us</div><div class=text><h2>Summary</h2><p>Story {i}</div>", "") for i in range(count)]
        rows += [(100 + i, f"https://marked.example/{i}", f"<article><h2>Summary</h2><div>In short</div><p>Story {i}</article>", "") for i in range(count)]
        got = texts(spark, rows)
        assert all(got[100 + i] == f"Summary\nIn short\nStory {i}" for i in range(count))
        assert all(got[i] == ("Read us\n" if count < html_text.MIN_PAGES else "") + f"Summary\nStory {i}" for i in range(count))
