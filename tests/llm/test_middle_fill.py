"""Rearranging texts for filling in the middle, against a version that works on one text at a time."""

import hashlib
import re

from pyspark.sql import functions as F

from quarry.llm.middle_fill import fill_middle, restored

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def one_by_one(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h4 % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def check(docs):
    given = sorted(((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()), key=repr)
    filled = fill_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    got = sorted(((r.doc_id, r.back) for r in filled.collect()), key=repr)
    assert got == sorted(((i, t or "") for i, t in given), key=repr)
    wanted = sorted(((i, *one_by_one(i, t)) for i, t in given), key=repr)
    assert sorted((tuple(r)[:6] for r in filled.collect()), key=repr) == wanted
    return wanted


def test_same_as_one_by_one(spark):
    texts = ["one two  three\n", " a b \t c ", "words <S> with a mark", "x", " ", "", None, "é ü 漢字 \U0001f600 z",
             "less < P> than <", "a\x0bb\x0cc\x1cd \x00 e", "<S <P <M and so on <"]
    docs = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(400)], "doc_id long, text string")
    forms = {row[2] for row in check(docs)}
    assert forms == {"plain", "psm", "spm"}


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents)
    assert fill_middle(no_documents).count() == 0


def test_shares_can_be_chosen(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("some words here").alias("text"))
    assert {r.form for r in fill_middle(docs, percent=0).select("form").distinct().collect()} == {"plain"}
    assert {r.form for r in fill_middle(docs, percent=100, suffix_first=0).select("form").distinct().collect()} == {"psm"}
