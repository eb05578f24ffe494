"""Links of web pages: tags as browsers see them, addresses as RFC 3986 resolves them. All pages are made up."""

import pytest

from quarry.functions.addresses import absolute_address
from quarry.functions.html import page_parts, resolved
from quarry.plans.pages import page_links

BASE = "http://a/b/c/d;p?q"
# The examples of RFC 3986, section 5.4.
EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
    "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s",
    "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/",
    "../g": "http://a/b/g", "../..": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g",
    "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h",
    "g;x=1/../y": "http://a/b/c/y", "g?y/../x": "http://a/b/c/g?y/../x", "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


@pytest.mark.parametrize("reference", EXAMPLES)
def test_addresses(reference):
    assert absolute_address(reference, BASE) == EXAMPLES[reference]


def test_addresses_without_usable_base():
    assert absolute_address("x", None) is None
    assert absolute_address("x", "/only/a/path") is None
    assert absolute_address("mailto:a@b.example", None) == "mailto:a@b.example"
    assert absolute_address("x?", "http://h") == "http://h/x?"


@pytest.mark.parametrize("page,hrefs", [
    ("<A HREF=x/y>1</a><a\nhref\t=\r\n'z'>", ["x/y", "z"]),
    ('<a href="b&amp;c&copy=1&copy&#x41;&#65">', ["b&c&copy=1©AA"]),
    ("<a href=1 href=2><a/href=3/>", ["1", "3/"]),
    ("<!-- <a href=1> --><!--><a href=2><!-- --!><a href=3><!-- <a href=4>", ["2", "3"]),
    ("<script><!-- <script></script><a href=1>--></script><a href=2>", ["2"]),
    ("<title><a href=1></titles></TITLE ><style><a href=2></style><a href=3><textarea><a href=4>", ["3"]),
    ("a < b <3 </ a><a ='x' href=1>", ["1"]),
    ('<a href="never closed>text<a href=1>', []),
    ("<a><abbr href=1><a name=x>", []),
])
def test_broken_pages(page, hrefs):
    starts = [x[2] for x in page_parts(page) if x[0] == "start" and x[1] == "a"]
    assert [a["href"] for a in starts if "href" in a] == hrefs


def test_references_in_text():
    assert resolved("&lt;&ampx &notit; &nosuch; &#0; &#x80; &copy=") == "<&x ¬it; &nosuch; � € ©="


def test_links_of_a_table(spark, tmp_path):
    pages = [(1, "http://h/p/q", "<a href=a><a href=' b '><a href=a>"), (2, None, "<a href=a><a href=http://x/>"), (3, "http://h", None),
             (4, "http://h/p/q", "<a href=a><base><base href=../z/><base href=/y/>"), (5, "http://h/", "no links")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(tuple(r) for r in page_links(spark, str(tmp_path)).collect())
    assert got == [(1, 1, "a", "http://h/p/a"), (1, 2, " b ", "http://h/p/b"), (1, 3, "a", "http://h/p/a"), (2, 1, "a", None),
                   (2, 2, "http://x/", "http://x/"), (4, 1, "a", "http://h/z/a")]
