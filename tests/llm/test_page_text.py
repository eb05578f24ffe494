"""Main texts of web pages. All pages are made up for the test."""

import random

import numpy as np
import pytest

from quarry.llm import page_text
from quarry.llm.page_text import PASSAGE, extract_text, main_text, page_blocks, suffix_classes


@pytest.mark.parametrize("page,text", [
    ("<title>x</title><nav>menu</nav><div class=ad>buy</div><article><h1>A &amp; B</h1><p><b>one<br>two\n three<p>f<i>ou</i>r</article>"
     "<footer>f</footer></html>", "A & B one two three four"),
    ("<form><header>site</header><article><header><h1>T</h1></header>x<aside>more</aside>y<section id=comments><article>no</article>"
     "</section></article></form>", "T x y"),
    ("<div class='post'>text <span class='adHolder'>buy</span>goes on</div><div id=cookie-notice>ok?</div>", "text goes on"),
    ("<main><ul><li>a<li>b</ul><script>c</script><!-- d --><table><tr><td>e<td>f</table></main>rest", "a b e f"),
    ("<nav>only a menu", ""), ("", ""), ("&nbsp; plain  &lt;text&gt;", "plain <text>"),
])
def test_text_by_markup(page, text):
    assert main_text(page_blocks(page), []) == text


def test_suffixes_rank_equal_where_passages_are_equal():
    pick = random.Random(1)
    streams = [[pick.randrange(2) for _ in range(pick.randrange(1, 40))] for _ in range(30)]
    sizes = np.array([len(s) for s in streams])
    ends = np.repeat(np.cumsum(sizes), sizes)
    tokens = np.concatenate(streams)
    order, ranks = suffix_classes(tokens, ends)
    assert sorted(order) == [i for i in range(len(tokens)) if i + PASSAGE <= ends[i]]
    passages = [tuple(tokens[i:i + PASSAGE]) for i in order]
    assert passages == sorted(passages)
    assert [a == b for a, b in zip(passages, passages[1:])] == [ranks[a] == ranks[b] for a, b in zip(order, order[1:])]


def site(spark, pages=12):
    """Pages of a host without helpful markup: a menu, an own text of words of its own, and a line at the end."""
    menu = "<div>" + "</div><div>".join(f"item{i}" for i in range(9)) + "</div>"
    end = "<div>all rights on this page belong to those who wrote it</div>"
    own = [" ".join(f"word{page}x{i}" for i in range(40)) for page in range(pages)]
    rows = [(i, f"http://h.example/{i}", f"{menu}<div>{text}</div>{end}", text) for i, text in enumerate(own)]
    rows.append((100, "http://h.example/copy", rows[0][2], rows[0][3]))
    rows.append((101, "http://other.example/", f"{menu}<div>x</div>", " ".join(f"item{i}" for i in range(9)) + " x"))
    return spark.createDataFrame(rows, "page_id long, url string, html string, wanted string")


@pytest.mark.parametrize("array_tokens", [2_000_000, 100])
def test_boilerplate_of_a_host_goes(spark, monkeypatch, array_tokens):
    monkeypatch.setattr(page_text, "ARRAY_TOKENS", array_tokens)
    pages = site(spark)
    wanted = {r.page_id: r.wanted for r in pages.collect()}
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == wanted


def test_odd_rows(spark):
    rows = [(None, None, None), (1, None, "<p>text"), (2, "http://h/", None), (2, "http://h/", "<p>x"), (3, "no address", ""),
            (4, "http://h/", "<article>" + "long text " * 100_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    got = sorted(((r.page_id, r.n_chars) for r in extract_text(pages).collect()), key=str)
    assert got == sorted([(None, 0), (1, 4), (2, 0), (2, 1), (3, 0), (4, 999_999)], key=str)
    assert extract_text(pages.where("false")).count() == 0
