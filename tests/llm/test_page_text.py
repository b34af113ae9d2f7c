"""Main text of web pages: the block reader, the chain model, and pages laid out like real ones (all made up for the tests)."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import page_text
from ledgerlens.llm.page_blocks import leaf_blocks
from ledgerlens.llm.page_layouts import labelled_pages

NEWS = """<html><head><title>Bridge opens</title><style>p{color:red}</style></head><body class="home">
<header id="top"><a href="/"><img src=x>Daily Post</a><form><input name=q><button>Search</button></form></header>
<nav class="main-nav"><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
<div class="cookie-banner"><p>We use cookies to improve this site. By reading on, you agree.</p></div>
<main><article><h1>New bridge   opens
 after ten years</h1>
<p>The bridge over the Salm opened on Monday &amp; is free for all.</p>
<div class="advertisement"><p>Buy two tyres and get a third one free today.</p></div>
<p>Some <b>4,000</b> people <a href="/x">walked</a> across it.</p><h2>What comes next</h2>
<ul><li>A tram line</li><li>A cycle path</li></ul><script>document.write("<p>no text</p>")</script>
<p>Works end in May.</p></article></main>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Storm hits coast</a></li><li><a href="/2">Team wins cup</a></li></ul></aside>
<section id="comments"><h3>Comments</h3><div class="comment"><b>Ann</b><p>I walked over it today. What a view it has from up there!</p></div></section>
<footer><p>&copy; 2031 Daily Post. All rights reserved.</p></footer></body></html>"""
NEWS_TEXT = """New bridge opens after ten years
The bridge over the Salm opened on Monday & is free for all.
Some 4,000 people walked across it.
What comes next
A tram line
A cycle path
Works end in May."""

BLOG = """<div id=page><div class=header><h1><a href=/>My garden</a></h1></div><div class="menu"><a href=/1>Home</a> <a href=/2>About</a></div>
<div class="post-content"><h1>Tomatoes</h1><p>Sow them in March.<p>Keep the pots warm, and water them every second day.
<p>Plant them out once the nights are mild.</div>
<div class="comments"><ol class="commentlist"><li>Bob: <p>Mine all died last year. What did I do wrong, do you think?</li></ol></div>
<div id="sidebar"><p>I write about plants, and I live by the sea with two cats.</p></div><div class="footer">Copyright My garden</div></div>"""
BLOG_TEXT = """Tomatoes
Sow them in March.
Keep the pots warm, and water them every second day.
Plant them out once the nights are mild."""


@pytest.fixture(scope="module")
def model(spark):
    return page_text.default_model(spark)


def test_main_text_of_real_layouts(spark, model):
    rows = [(1, NEWS, "old"), (2, BLOG, "old"), (3, None, "old"), (4, "", "old"), (5, "<nav><a href=/>Home</a></nav>", "old"), (6, "<div" * 3, None)]
    got = {r["id"]: r["text"] for r in page_text.with_main_text(spark.createDataFrame(rows, "id int, html string, text string"), model).collect()}
    assert got[1].split("\n") == NEWS_TEXT.split("\n")
    assert got[2].split("\n") == BLOG_TEXT.split("\n")
    assert [got[i] for i in (3, 4, 5, 6)] == ["", "", "", ""]


def test_unseen_pages_are_mostly_exact(spark, model):
    pages = spark.createDataFrame(labelled_pages(300, seed=5), "html string, main_text string")
    exact = page_text.with_main_text(pages, model).where(F.col("text") == F.col("main_text")).count()
    assert exact >= 250


def texts(html):
    return [b.text for b in leaf_blocks(html, lambda word: 0)]


def test_blocks_of_untidy_markup():
    assert texts("<p><b>One.<br><p>Two&nbsp;&eacute; <!-- <p>no --> <i>x</i>y</p>tail &am") == ["One.", "Two é xy", "tail &am"]
    assert texts("a < b<script>'</p>'</script> c<style>x") == ["a < b c"]
    assert texts("</div></p>x</b><td>1<td>2<li>3") == ["x", "1", "2", "3"]
    assert texts('<a title="x > y">k</a><p class="a') == ["k"]
    assert texts("") == []


def test_deep_and_long_pages_take_linear_work():
    deep = "<div>" * 60_000 + "text" + "</p>" * 60_000 + "<p>x" * 60_000
    assert len(texts(deep)) == 60_001


def test_best_labels_equal_brute_force():
    rng = random.Random(2)
    for n in range(1, 8):
        scores, siblings = [rng.uniform(-2, 2) for _ in range(n)], [rng.randrange(2) for _ in range(n)]
        model = page_text.PageModel({}, [[[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)] for _ in range(2)])

        def total(labels):
            return sum(s for s, y in zip(scores, labels) if y) + sum(
                model.follows[siblings[t]][labels[t - 1]][labels[t]] for t in range(1, n)
            )

        best = max(itertools.product((0, 1), repeat=n), key=total)
        assert tuple(map(int, page_text._best_labels(scores, siblings, model))) == best


def test_chain_gradient_equals_differences():
    """The slope of the negative log-likelihood, summed over all label chains by brute force."""
    rng = np.random.default_rng(4)
    scores, follows = rng.normal(size=(2, 4)), rng.normal(size=(2, 2, 2))
    labels, siblings = np.array([[0, 1, 1, 0], [1, 0, 0, 0]]), np.array([[0, 1, 0, 1], [0, 0, 0, 0]])
    real = np.array([[1, 1, 1, 1], [1, 1, 0, 0]], bool)

    def loss(scores, follows):
        out = 0.0
        for p, n in enumerate(real.sum(axis=1)):
            def total(y):
                return sum(scores[p, t] * y[t] for t in range(n)) + sum(follows[siblings[p, t], y[t - 1], y[t]] for t in range(1, n))
            out += math.log(sum(math.exp(total(y)) for y in itertools.product((0, 1), repeat=int(n)))) - total(labels[p])
        return out

    block_part, pair_part = page_text._chain_gradient(scores, follows, labels, siblings, real)
    for values, slope in ((scores, block_part), (follows, pair_part)):
        for at in np.ndindex(values.shape):
            step = np.zeros_like(values)
            step[at] = 1e-5
            up, down = (loss(values + s, follows) if values is scores else loss(scores, values + s) for s in (step, -step))
            assert abs((up - down) / 2e-5 - slope[at]) < 1e-6
