"""Articles that are easily lost, and templates that are easily kept; all pages are made up."""

from __future__ import annotations

import random

from stresslens.llm.page_text import extract_pages, main_text, parse, subtree_hashes


def _text(html: str) -> str:
    page = parse(html)
    return main_text(page, subtree_hashes(page), set())


def test_page_builder_widgets_are_part_of_the_article():
    box = '<div class="elementor-element elementor-widget elementor-widget-text-editor"><div class="elementor-widget-container">{}</div></div>'
    html = "<article>" + "".join(box.format(f"<p>Paragraph {k}</p>") for k in range(3)) + "</article>"
    assert _text(html) == "Paragraph 0\nParagraph 1\nParagraph 2"


def test_ids_made_from_headings_mark_nothing():
    html = ('<main><h1>T</h1><h2 id="related-work">Related work</h2><p id="comments">One</p>'
            '<section id="search"><h2>Search</h2><p>Two</p></section></main>')
    assert _text(html) == "T\nRelated work\nOne\nSearch\nTwo"


def test_head_and_body_tags_may_be_missing():
    assert _text("<!doctype html><html><head><title>T</title><main><p>Text</p></main>") == "Text"
    assert _text("<title>T</title><meta charset=utf-8><p>Text</p>") == "Text"
    assert _text("<head><meta charset=utf-8> <link rel=x>Just text") == "Just text"


def test_named_boxes_go():
    for name in ("cookie-bar", "site_footer", "main-nav", "Related", "share-buttons", "widget", "newsletter-box"):
        assert _text(f"<div class='x {name}'><p>Gone</p></div><div class=body><p>Kept</p></div>") == "Kept", name
    for name in ("has-sidebar", "search-results", "comments-open", "advice", "menus-of-france"):
        assert _text(f"<div class='x {name}'><p>Kept</p></div>") == "Kept", name


def _texts(spark, rows):
    pages = spark.createDataFrame([(k, url, html, "x") for k, (url, html) in enumerate(rows)], "page_id long, url string, html string, text string")
    return [r["text"] for r in sorted(extract_pages(spark, pages).collect())]


def test_a_sentence_stays_however_many_pages_have_it(spark):
    """On small and large hosts alike, in paragraphs, list items and plain elements."""
    rng = random.Random(1)
    rows, expected = [], []
    for host, size in (("small.example", 4), ("large.example", 60)):
        for k in range(size):
            own = [f"{host} {k} {rng.random()}" for _ in range(2)]
            shared = "To be or not to be" if k % 3 == 0 else f"else {k}"
            rows.append((f"https://{host}/{k}", f"<article><p>{own[0]}<p>{shared}<ul><li>Two eggs<li>{own[1]}</ul><div>{shared}</div></article><p>Ring us</p>"))
            expected.append("\n".join([own[0], shared, "Two eggs", own[1], shared, *["Ring us"] * (size < 5)]))
    assert _texts(spark, rows) == expected


def test_boxes_that_all_hosts_have_are_no_template(spark):
    """Ten hosts print the same poem, a box of several blocks, on a third of their pages; one has a
    menu without a name on as many."""
    poem, menu = "<div><p>Roses are red</p><p>Violets are blue</p></div>", "<div><div><a>Home</a></div><div><a>News</a></div></div>"
    rows = [(f"http://h{h}.example/{k}", f"{menu if h == 0 and k % 3 == 1 else ''}<div><p>Own text {h} {k}</p>{poem if k % 3 == 0 else ''}<p>End {h} {k}</p></div>")
            for h in range(10) for k in range(18)]
    poem_text = "\nRoses are red\nViolets are blue"
    assert _texts(spark, rows) == [f"Own text {h} {k}{poem_text if k % 3 == 0 else ''}\nEnd {h} {k}" for h in range(10) for k in range(18)]
