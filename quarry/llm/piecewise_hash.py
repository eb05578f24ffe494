"""Context-triggered piecewise hashing: fingerprints of texts that stay alike where the texts do.

A rolling hash over the last seven bytes decides where a text is cut, so equal passages are cut alike wherever they
stand. A block size of 2^k cuts where the rolling hash ends in k zero bits. The fingerprint has the smallest such k
that gives at most 64 pieces, then two signatures, for 2^k and 2^(k+1), with two characters per piece. Two
fingerprints are compared by edit distance between signatures of the same block size; without one they are unlike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import mix
from quarry.workspace import table_path

WINDOW = 7
MOST_PIECES = 64
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_WEIGHTS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
#: Bytes hashed at a time, which bounds the working memory of a very long text.
_BLOCK = 1 << 20


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the seven bytes that end at each byte (fewer at the start)."""
    out = np.empty(len(data), np.uint64)
    for begin in range(0, len(data), _BLOCK):
        part = data[max(0, begin - WINDOW + 1):begin + _BLOCK].astype(np.uint64) + np.uint64(1)
        sums = part * _WEIGHTS[0]
        for k in range(1, WINDOW):
            sums[k:] += part[:-k] * _WEIGHTS[k]
        out[begin:begin + _BLOCK] = mix(sums[min(begin, WINDOW - 1):])
    return out


def fingerprint(text: str) -> str:
    """``k:signature:signature`` of a text. Equal texts have equal fingerprints; the empty one has ``0::``."""
    rolled = _rolling(np.frombuffer(text.encode(), np.uint8))
    if not len(rolled):
        return "0::"
    zeros = np.bitwise_count((rolled & (~rolled + np.uint64(1))) - np.uint64(1))  # trailing zero bits
    # a piece ends at a cut or at the end of the text
    cuts = np.cumsum(np.bincount(zeros[:-1], minlength=66)[::-1])[::-1]
    level = int(np.argmax(cuts < MOST_PIECES))
    sums = np.cumsum(rolled)
    signatures = []
    for k in (level, level + 1):
        ends = np.append(np.flatnonzero(zeros[:-1] >= k), len(rolled) - 1)
        pieces = mix(np.diff(sums[ends], prepend=np.uint64(0)))
        codes = np.stack([pieces & np.uint64(63), (pieces >> np.uint64(6)) & np.uint64(63)], 1).astype(np.int64)
        signatures.append(_LETTERS[codes].tobytes().decode())
    return f"{level}:{signatures[0]}:{signatures[1]}"


def _common(a: str, b: str) -> int:
    """Length of the longest common subsequence of two signatures, in pieces (one bit per piece of ``a``)."""
    places: dict[str, int] = {}
    for i in range(0, len(a), 2):
        places[a[i:i + 2]] = places.get(a[i:i + 2], 0) | 1 << i // 2
    full = (1 << len(a) // 2) - 1
    free = full
    for i in range(0, len(b), 2):
        hit = free & places.get(b[i:i + 2], 0)
        free = ((free + hit) | (free - hit)) & full
    return len(a) // 2 - free.bit_count()


def likeness(one: str, other: str) -> float:
    """From 0 (nothing in common) to 1 (equal): one less the insertions and deletions that turn one signature into
    the other, over the pieces of both; the best of the block sizes that both fingerprints have."""
    if one == other:
        return 1.0
    levels = []
    for x in (one, other):
        k, first, second = x.split(":")
        levels.append({int(k): first, int(k) + 1: second})
    best = 0.0
    for k in levels[0].keys() & levels[1].keys():
        a, b = levels[0][k], levels[1][k]
        if a and b:
            best = max(best, 4 * _common(a, b) / (len(a) + len(b)))
    return best


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by as many first characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_neighbours(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every text, an edited form of it, and the next text in descending order of doc_id.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to
    the edited form and to the next text). The first text follows the last. Uses the columns doc_id and text. A null
    text counts as empty; rows without a doc_id have no place in the order and are left out; rows that share a
    doc_id follow one another by text. One row alone is its own next.

    Neighbours must meet without sorting all rows in one task. The order is cut into ranges at some of the ids, and
    the greatest id of a range goes to the range above too, where it ends the sequence. Texts are shuffled once.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    found = texts.agg(F.percentile_approx("doc_id", shares, 100 * parts), F.max("doc_id")).first()
    tops = sorted({*(found[0] or []), found[1]} - {None})  # a range holds the ids up to its top
    if not tops:
        tops = [0]
    above = F.array(*map(F.lit, tops))
    own = F.size(F.filter(above, lambda top: top < F.col("doc_id")))
    # the rows with a range's greatest id also end the range above it, the greatest of all ends the lowest range
    guest = F.when(F.array_contains(above, F.col("doc_id")), (own + 1) % len(tops))
    places = F.array(F.struct(own.alias("part"), F.lit(0).alias("guest")),
                     F.struct(guest.alias("part"), F.lit(1).alias("guest")))
    dealt = texts.select("doc_id", "text", F.explode(F.filter(places, lambda x: x["part"].isNotNull())).alias("place"))
    dealt = dealt.select("doc_id", "text", "place.*")
    ordered = (dealt.repartitionById(len(tops), F.col("part"))
               .sortWithinPartitions("part", "guest", F.desc("doc_id"), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the latest row: doc_id, text, fingerprint, part, and whether its successor is known
        for batch in batches:
            rows = []
            for doc_id, text, part, is_guest in zip(*(batch.column(i) for i in range(4))):
                doc_id, text, part, is_guest = doc_id.as_py(), text.as_py(), part.as_py(), is_guest.as_py()
                if is_guest and last is None:
                    continue
                own_print = fingerprint(text)
                if last is not None and last[3] == part:
                    edited = edited_text(last[1], text)
                    edited_print = fingerprint(edited)
                    rows.append((last[0], len(last[1]), hashlib.sha256(edited.encode()).hexdigest(), last[2],
                                 edited_print, likeness(last[2], edited_print), likeness(last[2], own_print)))
                last = None if is_guest else (doc_id, text, own_print, part)
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return ordered.select("doc_id", "text", "part", "guest").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, with how well they tell an edited copy from an unrelated text."""
    return compare_neighbours(spark.read.parquet(table_path(sf_dir, "documents")))
