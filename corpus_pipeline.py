"""From raw documents to token ids: filter toxic texts, deduplicate lines and documents, mix sources, encode.

``STAGES`` lists the steps. Each takes (spark, docs, sf_dir), where ``docs`` is what the step before has kept and
``sf_dir`` the folder of input tables, and returns a DataFrame. All but the last return the columns that they were given,
in that order. Rows with a null text or doc_id pass every step, except that no tokens come of a null text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, mixing, near_duplicates, repeated_lines, toxicity
from quarry.workspace import fresh_dir, table_path


def _packed(docs: DataFrame, *shown: str) -> DataFrame:
    """The ``shown`` columns, and all others in one struct, where their names can't clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in shown]
    return docs.select(*shown, F.struct(F.lit(0).alias("_"), *others).alias("others"))


def _unpacked(packed: DataFrame, like: DataFrame, *shown: str) -> DataFrame:
    return packed.select(*(F.col(c) if c in shown else F.col(f"others.`{c}`") for c in like.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table ``labels`` doesn't find toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    net = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(_packed(docs, "text"), net)
    return _unpacked(scored.where("predicted = 0"), docs, "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; those of which only blank lines are left go. n_chars follows.

    Near copies of the document that their repeated lines come from stay whole, since the next stage could not tell from a fragment what it is a
    copy of."""
    cleaned = repeated_lines.drop_repeated_lines(_packed(docs, "doc_id", "text"), spare_copies=True)
    left = _unpacked(cleaned.where((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")), docs, "doc_id", "text")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if (
        "n_chars" in docs.columns) else left


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, the one with the smallest doc_id."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents dealt so that small sources weigh more; a repeated document has a row for each time."""
    return _unpacked(mixing.mix_sources(_packed(docs, "doc_id", "source", "text")), docs, "doc_id", "source", "text")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``. Each result is written to the shared folder and read by the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        made = stage(spark, docs, sf_dir)
        made.write.parquet(path)
        docs = spark.read.schema(made.schema).parquet(path)
    return docs
