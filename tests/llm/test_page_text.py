"""Main-text extraction on held-out pages of the labelled layouts, and on small made-up pages."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from shoplens.llm import page_text
from shoplens.llm.page_layouts import labelled_page


@pytest.fixture(scope="module")
def field():
    return page_text.standard_field()


def test_held_out_pages(field):
    draw = random.Random(77)
    right = total = 0
    for _ in range(200):
        page = page_text.blocks(labelled_page(draw))
        right += sum(b.main == label for b, label in zip(page, field.labels(page)))
        total += len(page)
    assert right >= 0.99 * total


def test_labels_are_the_best_of_all_sequences():
    draw = np.random.default_rng(4)
    field = page_text.Field({s: float(draw.normal()) for s in "abcdef"}, draw.normal(size=(2, 2)))
    for size in range(1, 8):
        page = [page_text.Block("", set(draw.choice(list("abcdef"), 3)), False) for _ in range(size)]

        def weight(labels):
            own = sum(field.weights[s] for b, label in zip(page, labels) if label for s in b.signs)
            return own + sum(field.follows[pair] for pair in itertools.pairwise(labels))

        assert field.labels(page) == list(max(itertools.product((0, 1), repeat=size), key=weight))


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a><li><a href="/b">Bridges</a></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy a boat!</div>
<article><h1>A bridge &amp; a river</h1><p>The  old\n bridge <b>fell</b>; &lt;nobody&gt; was h<i>ur</i>t.<p>It&#39;s gone.<br>Really.
<div class="comments"><p>What a pity, said someone.</p></div></article><footer>&copy; 2020 somebody</footer>"""
TEXT = "A bridge & a river The old bridge fell; <nobody> was hurt. It's gone. Really."


def test_pages_with_odd_rows(spark, field):
    rows = [(1, "u", PAGE, 5), (1, "u", PAGE, 5), (2, None, None, 5), (None, "u", "", 5), (3, "u", "<script>open", 5),
            (4, "u", "<article><p>" + "long words " * 50_000, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = page_text.with_main_text(pages, field)
    assert got.columns == ["page_id", "url", "text"]
    expected = [(1, "u", TEXT)] * 2 + [(2, None, ""), (None, "u", ""), (3, "u", ""), (4, "u", ("long words " * 50_000).strip())]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert page_text.with_main_text(pages.limit(0), field).count() == 0


@pytest.mark.parametrize("html", ["<!--" * 200_000, "<" * 200_000, '<a href="x' * 100_000, "<p>x <b>" * 20_000, "<ul><li><b>a" * 20_000,
                                  "<div>" * 50_000 + "</p></li>" * 50_000, "<script>" * 100_000])
def test_broken_pages_are_read_once(html, field):
    """These would take hours if every opening were searched to the page's end."""
    page_text.main_text(html, field, frozenset(field.weights))
