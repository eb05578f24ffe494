"""The main text of web pages, without what the pages of a host have in common.

1. A page becomes blocks of text. Markup names some as article text and others as menus, adverts and the like; for the
   rest it gives no answer.
2. All blocks but those of marked articles form the page's token stream. Streams of a host are concatenated, and a suffix
   array over them brings equal passages together.
3. Passages that recur in many of a host's streams are boilerplate. Blocks that they cover go, unique runs stay.

A marked article is never cut, since articles repeat on other pages too. Marked menus go even where they are unique.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.html import page_parts, resolved
from quarry.workspace import saved, table_path

#: Tokens that a passage needs to be compared, doubled from one: 8.
DOUBLINGS = 3
PASSAGE = 1 << DOUBLINGS
#: A passage is boilerplate if this many different streams of its host have it, and this share of them.
LEAST_STREAMS, LEAST_SHARE = 3, 0.1
#: Tokens in one suffix array, on average.
ARRAY_TOKENS = 2_000_000

OPEN, ARTICLE, CHROME = range(3)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: Elements and roles that hold no article text.
CHROME_ELEMENTS = set("nav footer aside form menu dialog button select datalist noscript template svg canvas object video "
                      "audio head".split())
CHROME_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog menu menubar".split())
#: Words in class or id that say the same.
CHROME_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent "
                   "gdpr notice popup modal newsletter subscribe signup nav navbar navigation menu breadcrumb breadcrumbs "
                   "sidebar footer comment comments disqus share sharing social pagination".split())
#: Elements around a whole page that a marked article may still stand in.
WRAPPERS = {"form", "nav", "header"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _context(name: str, attributes: dict[str, str], outer: int, wrapped: bool) -> tuple[int, bool]:
    """What an element in ``outer`` holds by its markup, and whether only wrappers say that it is no article."""
    if name in ("html", "body"):
        return outer, wrapped
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    if name in ("article", "main"):
        comment = not {"comment", "comments"}.isdisjoint(labels.lower().split())
        return (CHROME if comment or outer == CHROME and not wrapped else ARTICLE), False
    if (name in CHROME_ELEMENTS or name == "header" and outer != ARTICLE or "hidden" in attributes
            or attributes.get("role", "").lower() in CHROME_ROLES
            or labels != " " and not CHROME_WORDS.isdisjoint(word.lower() for word in _WORD.findall(labels))):
        return CHROME, name in WRAPPERS and (outer != CHROME or wrapped)
    return outer, wrapped


def page_blocks(html: str) -> list[tuple[int, str]]:
    """The page's blocks in order, as (what markup says, text with single spaces)."""
    blocks: list[tuple[int, str]] = []
    texts: list[str] = []
    stack: list[tuple[str, int, bool]] = []  # name, context, whether only wrappers make it chrome
    context, wrapped = OPEN, False

    def close_block() -> None:
        text = " ".join("".join(texts).split())
        if text:
            blocks.append((context, text))
        texts.clear()

    for kind, value, attributes in page_parts(html):
        if kind == "text":
            texts.append(resolved(value))
        elif kind == "start":
            inner, in_wrapper = _context(value, attributes, context, wrapped)
            if value not in INLINE or inner != context:
                close_block()
            if value not in VOID:
                context, wrapped = inner, in_wrapper
                stack.append((value, context, wrapped))
        elif kind == "end":
            level = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == value), None)
            if value not in INLINE or level is not None and stack[level][1] != (stack[level - 1][1] if level else OPEN):
                close_block()
            if level is not None:
                del stack[level:]
                _, context, wrapped = stack[-1] if stack else ("", OPEN, False)
    close_block()
    return blocks


def main_text(blocks: list[tuple[int, str]], passages: list[int]) -> str:
    """The page's article: marked blocks if there are any, else the open ones that boilerplate doesn't cover. ``passages``
    are the places in the page's token stream at which boilerplate passages start."""
    if any(kind == ARTICLE for kind, _ in blocks):
        return " ".join(text for kind, text in blocks if kind == ARTICLE)
    sizes = np.array([len(text.split()) for _, text in blocks], np.int64)
    steps = np.zeros(int(sizes.sum()) + PASSAGE + 1, np.int64)
    np.add.at(steps, np.array(passages, np.int64), 1)
    np.add.at(steps, np.array(passages, np.int64) + PASSAGE, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(steps) > 0)])
    ends = np.cumsum(sizes)
    shares = covered[ends] - covered[ends - sizes]
    return " ".join(text for (kind, text), n, size in zip(blocks, shares, sizes) if kind == OPEN and 2 * n <= size)


def token_streams(pages: DataFrame) -> DataFrame:
    """page_id, host, ``open`` (whether markup leaves the article open) and the numbers of the tokens outside of marked
    articles, of all pages with an address."""
    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, undecided = [], []
            for html in batch.column("html"):
                blocks = page_blocks(html.as_py())
                undecided.append(bool(blocks) and all(kind != ARTICLE for kind, _ in blocks))
                words = " ".join(text for kind, text in blocks if kind != ARTICLE).split()
                tokens.append(np.array([zlib.crc32(word.encode()) for word in words], np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), pa.array(undecided, pa.bool_()),
                 pa.array(tokens, pa.list_(pa.int32()))], ["page_id", "host", "open", "tokens"])

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(F.col("page_id").cast("long"), host.alias("host"), "html").where(
        "host <> '' AND html IS NOT NULL").mapInArrow(
            streams, "page_id long, host string, open boolean, tokens array<int>")


def _ranked(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def suffix_classes(tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of concatenated streams, sorted by the first ``PASSAGE`` tokens, and the rank of each suffix in
    that order. Suffixes share a rank if these tokens are equal. ``ends`` has the end of its stream for each token;
    suffixes too short for a passage are left out of the array."""
    ranks = _ranked(tokens)
    places = np.arange(len(tokens))
    for size in (1 << k for k in range(DOUBLINGS)):
        inside = places + size < ends
        later = np.where(inside, ranks[np.minimum(places + size, len(tokens) - 1)] + 1, 0)
        ranks = _ranked(ranks * (len(tokens) + 1) + later)
    order = np.argsort(ranks, kind="stable")
    return order[places[order] + PASSAGE <= ends[order]], ranks


def find_passages(table: pa.Table) -> pa.Table:
    """Passages of the streams in ``table``: host, a key, the number of streams that have it, and where it starts in
    streams with an open article. Passages of one stream alone only count where the host has streams elsewhere."""
    hosts, streams = table.column("host").to_pylist(), table.column("stream").to_numpy()
    lists = table.column("tokens").combine_chunks()
    sizes = np.asarray(lists.value_lengths(), np.int64)
    ends = np.cumsum(sizes)
    tokens = np.asarray(lists.flatten(), np.int64) & 0xFFFFFFFF
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, host_number = np.unique(hosts, return_inverse=True)
    order, ranks = suffix_classes(tokens | host_number[owner].astype(np.int64) << 32, ends[owner])
    if not len(order):
        return pa.table([[]] * 4, PASSAGES)

    powers = np.cumprod(np.full(PASSAGE, 0x9E3779B97F4A7C15, np.uint64))
    begins = np.flatnonzero(np.diff(ranks[order], prepend=-1))
    keys = (tokens[order[begins][:, None] + np.arange(PASSAGE)].astype(np.uint64) * powers).sum(1).view(np.int64)
    owners = owner[order]
    fresh = np.diff(owners, prepend=-1) != 0  # suffixes of a rank lie in order of their streams
    fresh[begins] = True
    counts = np.add.reduceat(fresh.astype(np.int64), begins)
    undecided, divided = (np.asarray(table.column(c).to_numpy(), bool) for c in ("open", "divided"))
    found = []
    for key, count, begin, end in zip(keys.tolist(), counts.tolist(), begins, [*begins[1:], len(order)]):
        first = owners[begin]
        if count > 1 or divided[first]:
            spots = [{"stream": int(streams[o]), "place": int(at - ends[o] + sizes[o])}
                     for o, at in zip(owners[begin:end], order[begin:end]) if undecided[o]]
            if spots or divided[first]:
                found.append((hosts[first], key, count, spots))
    return pa.table([list(c) for c in zip(*found)] or [[]] * 4, PASSAGES)


PASSAGES = pa.schema([("host", pa.string()), ("key", pa.int64()), ("n", pa.int64()),
                      ("spots", pa.list_(pa.struct([("stream", pa.int64()), ("place", pa.int32())])))])


def boilerplate(streams: DataFrame) -> DataFrame:
    """page_id and ``passages``, the places at which boilerplate starts, of pages whose article markup leaves open.

    Equal streams of a host count as one, so copies of a page don't make its text boilerplate. A host with more tokens
    than a suffix array takes is divided over several, whose passages are added up.
    """
    digest = F.xxhash64("host", "tokens")
    streams = streams.withColumn("stream", digest)
    distinct = streams.where(F.size("tokens") >= PASSAGE).groupBy("host", "stream").agg(
        F.first("tokens").alias("tokens"), F.max("open").alias("open"))
    distinct = saved(distinct, "token-streams")
    sizes = saved(distinct.groupBy("host").agg(F.sum(F.size("tokens")).alias("all"), F.count("*").alias("streams")), "hosts")
    arrays = F.ceil(F.col("all") / ARRAY_TOKENS)
    total = sizes.agg(F.sum("all")).first()[0] or 0
    shelves = total // ARRAY_TOKENS + 1  # small hosts share suffix arrays
    shelf = F.when(arrays > 1, F.xxhash64("host", F.pmod("stream", arrays))).otherwise(F.pmod(F.xxhash64("host"), F.lit(shelves)))
    passages = saved(distinct.join(sizes, "host").withColumns({"shelf": shelf, "divided": arrays > 1}).groupBy("shelf")
                     .applyInArrow(find_passages, "host string, key long, n long, spots array<struct<stream:long,place:int>>"),
                     "passages")
    common = passages.groupBy("host", "key").agg(F.sum("n").alias("n")).join(sizes, "host").where(
        (F.col("n") >= LEAST_STREAMS) & (F.col("n") >= LEAST_SHARE * F.col("streams"))).select("host", "key")
    places = (passages.where(F.size("spots") > 0).join(common, ["host", "key"]).select(F.inline("spots")).groupBy("stream")
              .agg(F.collect_list("place").alias("passages")))
    return streams.where("open").select("page_id", "stream").join(places, "stream").groupBy("page_id").agg(
        F.first("passages").alias("passages"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url, text (the article) and n_chars (its code points).

    Uses page_id, url and html; other columns are ignored. Text is what markup names as article. Where it names none, it is
    all text that markup doesn't name as something else, without the host's boilerplate. White space within a block is one
    space, and so is the end of a block. Pages without html or article have an empty text. Pages without an address are
    compared with no others. Rows that share a page_id share the places of boilerplate.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page_blocks(html.as_py() or ""), passages.as_py() or [])
                     for html, passages in zip(batch.column("html"), batch.column("passages"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    places = saved(boilerplate(saved(token_streams(pages), "page-tokens")), "page-boilerplate")
    return rows.join(places, "page_id", "left").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(spark.read.parquet(table_path(sf_dir, "pages")))
