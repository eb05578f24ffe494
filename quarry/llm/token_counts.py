"""Token counts of whole texts with a SentencePiece BPE model.

The work runs as an Arrow function that returns lengths only, never the tokens. Texts are encoded in batches of
about equal bytes, and a long text is first cut at spaces that no piece of the vocabulary can span, so the sum of
the parts' tokens is the text's count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.workspace import table_path

#: Characters after which a text is cut at the next safe space, and characters encoded in one call.
PART_CHARS = 1 << 16
BATCH_CHARS = 1 << 20


def safe_parts(text: str, size: int = PART_CHARS) -> list[str]:
    """Cut ``text`` at single spaces between other characters, each part at least ``size`` characters long. The
    space itself goes, as the encoder puts one before every text it is given."""
    parts, begin = [], 0
    while len(text) - begin > size:
        cut = text.find(" ", begin + size)
        while cut != -1 and (text[cut - 1] == " " or text[cut + 1:cut + 2] in ("", " ")):
            cut = text.find(" ", cut + 1)
        if cut == -1:
            break
        parts.append(text[begin:cut])
        begin = cut + 1
    return [*parts, text[begin:]]


def spans_words(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether any piece has a space mark after another character; then no cut at a space is safe."""
    return any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (more than ``limit`` tokens).

    Uses the columns doc_id and text; others are ignored. A null text counts as empty (0 tokens), a null doc_id
    stays null, and repeated rows are counted each. The model is read where this is called and travels with the
    function, so executors need no copy of the file.
    """
    with open(model_file, "rb") as f:
        proto = f.read()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        size = 1 << 62 if spans_words(model) else PART_CHARS
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            parts: list[str] = []
            owners: list[int] = []
            held = 0

            def flush() -> None:
                if parts:
                    np.add.at(counts, owners, [len(x) for x in model.encode(parts, num_threads=1)])
                    parts.clear()
                    owners.clear()

            for row, text in enumerate(batch.column("text")):
                for part in safe_parts(text.as_py(), size):
                    parts.append(part)
                    owners.append(row)
                    held += len(part)
                    if held >= BATCH_CHARS:
                        flush()
                        held = 0
            flush()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(batch.column("text")).cast(pa.int64()), pa.array(counts)],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, for sizing a training run and finding texts beyond the context length."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(table_path(sf_dir, "documents")), model_file)
