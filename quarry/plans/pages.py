"""Jobs over crawled web pages."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.addresses import absolute_address
from quarry.functions.html import page_parts
from quarry.sources.files import load_table


@F.udtf(returnType="position int, href string, link string")
class LinksOfPage:
    """Table function: a row for every link of a page, in text order."""

    def eval(self, html: str | None, url: str | None) -> Iterator[tuple[int, str, str | None]]:
        tags = [(name, attributes["href"]) for kind, name, attributes in page_parts(html or "")
                if kind == "start" and name in ("a", "base") and "href" in attributes]
        base = next((absolute_address(href.strip(" \t\n\f\r"), url) for name, href in tags if name == "base"), None) or url
        links = (href for name, href in tags if name == "a")
        for position, href in enumerate(links, 1):
            yield position, href, absolute_address(href.strip(" \t\n\f\r"), base)


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every page: its place in the page, its text as written, and the full address that it means. Pages
    with broken markup give the links that a browser finds; a page without text gives none."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    links = LinksOfPage(F.col("html").outer(), F.col("url").outer())
    return pages.lateralJoin(links).select("page_id", "position", "href", "link")
