"""Main text of pages laid out for the tests, and the corpus pipeline from end to end."""

from __future__ import annotations

import random

import numpy as np
from binwatch.llm.boosting import fit_boosted_trees
from binwatch.llm.dom import features, lines, read_page
from binwatch.llm.main_text import fit_page_model, lay_out, main_texts, marks, reconciled

from .made_texts import prose

# Pages made up for the tests.
FIRST, SECOND, TALK = prose(1, 50), prose(2, 50), prose(3, 30)
PAGES = [
    (1, f"<html><head><title>T</title><script>var p='</p>'</script></head><body><nav><ul><li><a href=/>Home</a>"
        f"<li><a href=/x>More</a></ul></nav><article><h1>Fish &amp; chips</h1><p><b>{FIRST}<br><p>{SECOND}</article>"
        f"<footer>&copy; us</footer>", f"Fish & chips\n{FIRST}\n{SECOND}"),
    (2, f"<body><div class='top-menu'><a href=1>One</a> <a href=2>Two</a></div><div id=content><h2>Title</h2>"
        f"<p>{FIRST}</p><p>{SECOND}</p></div><div class=comments><div class=comment><p>{TALK}</p></div></div>"
        f"<form>Mail <input name=m></form></body>", f"Title\n{FIRST}\n{SECOND}"),
    (3, None, ""), (4, "", ""), (4, "<p>  Only \n this\t text </p>", "Only this text"),
]


def page_table(spark):
    rows = [(i, f"http://{i}", html, "clash") for i, html, _ in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, text string")


def test_main_text_of_pages(spark):
    pages = page_table(spark)
    model = fit_page_model(pages)
    got = sorted((r.page_id, r.text) for r in main_texts(pages, model).collect())
    assert got == sorted((i, text) for i, _, text in PAGES)
    assert main_texts(pages.limit(0), fit_page_model(pages.limit(0), layouts=50)).count() == 0


def test_a_head_without_end_tag_ends_where_the_page_begins():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style>\n"
    for start in ("<body><p>", "<p>", "<article><p>", ""):
        found = [x for b in read_page(f"{head}{start}Some text") for x in lines(b) if isinstance(x, str)]
        assert found == ["Some text"], start


def test_text_after_an_element_left_open_is_read():
    pages = {
        "<article><p>One</p><div><button>Share</div><p>Two</p></article>": ["One", "Two"],
        "<article><p>One</p><canvas id=c><p>Two</p>\n<p>Three</p></article>": ["One", "Two", "Three"],
        "<p>One</p><button>A<button>B<p>Two</p><button><div>C</div></button><p>Three": ["One", "Two", "Three"],
        "<div><object><div>No</div><p>no</object>One</div>Two": ["One", "Two"],
        "<div><svg><g><text>no</text></g><div>no</div></svg><p>One</p></div>": ["One"],
        "<section><select><option>no<option>no</section><p>One": ["One"],
        "<div><object>no</p></b></div>One": ["One"],
    }
    for page, expected in pages.items():
        blocks = read_page(page)
        found, waiting = [], [0]
        while waiting:  # in page order
            part = waiting.pop()
            if isinstance(part, str):
                found.append(part)
            else:
                waiting += reversed(lines(blocks[part]))
        assert found == expected, page


def test_a_very_long_page_of_elements_left_open():
    blocks = read_page("<div><button>x" * 20_000 + "<p>End")
    assert [x for x in lines(blocks[-1]) if isinstance(x, str)] == ["End"]


def test_formulas_are_read_within_their_line():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>a=2</annotation></semantics></math>"
    blocks = read_page(f"<article><p>Let {formula} hold.</p></article>")
    assert [x for b in blocks for x in lines(b) if isinstance(x, str)] == ["Let a=2 hold."]


def test_new_layouts_are_told_apart(spark):
    model, dice = fit_page_model(page_table(spark)), random.Random(99)
    long, short = [prose(i, 40) for i in range(20)], [prose(i, 5) for i in range(20)]
    right = 0
    for _ in range(100):
        blocks = read_page(lay_out(long, short, dice))
        right += (reconciled(blocks, model.probability(features(blocks)))[1:] == marks(blocks)[1:]).all()
    assert right >= 95


def test_nothing_is_kept_inside_a_dropped_block():
    blocks = read_page("<div><p>a</p><p>b</p></div><div><p>c</p></div>")
    kept = reconciled(blocks, np.array([0.9, 0.2, 0.6, 0.1, 0.3, 0.9]))
    assert kept.tolist() == [True, False, False, False, True, True]


def test_boosted_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(1).random((4000, 4))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 2] > 0.3)).astype(float)
    model = fit_boosted_trees(rows[:3000], labels[:3000])
    assert ((model.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
