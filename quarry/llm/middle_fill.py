"""Documents rearranged so that a model learns to fill in a missing middle from what stands before and after it.

A text is cut at two places between words into prefix, middle and suffix, and written with the middle last. The work is
a pipeline of Arrow kernels over whole batches: texts become lists of units, the flattened units get their place in
their text, places tell the part that a unit belongs to, and the units of each part are joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_arrays import text_slices
from quarry.workspace import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts cut together hold about this many bytes.
SLICE_BYTES = 1 << 23
#: A byte that UTF-8 never uses. It marks where a word ends and white space begins.
_CUT = b"\xff"
_WORD_END = rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])"


def _modulo(a: pa.Array, b: pa.Array | int) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))


def _offsets(lengths: pa.Array) -> pa.Array:
    ends = pc.cumulative_sum(lengths.cast(pa.int64()))
    return pa.concat_arrays([pa.array([0], pa.int64()), ends])


def _units(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The units of each text, and their number. A unit is a word with the white space before it; white space at the
    end of a text is one more."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), pattern=_WORD_END, replacement=rb"\1" + _CUT + rb"\2")
    units = pc.split_pattern(marked, pattern=_CUT)
    return units, pc.if_else(pc.equal(pc.binary_length(texts), 0), 0, pc.list_value_length(units)).cast(pa.int64())


def _parts(units: pa.Array, first: pa.Array, last: pa.Array) -> list[pa.Array]:
    """Each text's units before place ``first``, from there to ``last``, and from ``last`` on, joined."""
    owner, flat = pc.list_parent_indices(units), pc.list_flatten(units)
    lengths = pc.list_value_length(units).cast(pa.int64())
    place = pc.subtract(pa.arange(0, len(flat)), _offsets(lengths).take(owner))
    after_first = pc.greater_equal(place, first.take(owner))
    after_last = pc.greater_equal(place, last.take(owner))
    parts = []
    for mask, size in ((pc.invert(after_first), first), (pc.and_not(after_first, after_last), pc.subtract(last, first)),
                       (after_last, pc.subtract(lengths, last))):
        lists = pa.ListArray.from_arrays(_offsets(size).cast(pa.int32()), flat.filter(mask))
        parts.append(pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string()))
    return parts


def _rearranged(batch: pa.RecordBatch, percent: int, suffix_first: int) -> list[pa.Array]:
    texts = batch.column("text").cast(pa.large_string())
    units, n = _units(texts)
    marked = [pc.match_substring(texts, mark) for mark in (PREFIX, SUFFIX, MIDDLE)]
    chosen = pc.and_(pc.less(_modulo(batch.column("h3"), 100), percent), pc.greater(n, 0))
    for has_mark in marked:
        chosen = pc.and_not(chosen, has_mark)
    rows = pc.indices_nonzero(chosen)

    choices = pc.add(n.take(rows), 1)
    a, b = (_modulo(batch.column(h).take(rows), choices) for h in ("h1", "h2"))
    prefix, middle, suffix = _parts(units.take(rows), pc.min_element_wise(a, b), pc.max_element_wise(a, b))
    spm = pc.less(_modulo(batch.column("h4").take(rows), 100), suffix_first)
    p, s, m, nothing = (pa.scalar(x, pa.large_string()) for x in (PREFIX, SUFFIX, MIDDLE, ""))
    moved = pc.binary_join_element_wise(pc.if_else(spm, s, p), pc.if_else(spm, suffix, prefix), pc.if_else(spm, p, s),
                                        pc.if_else(spm, prefix, suffix), m, middle, nothing)
    form = pc.if_else(spm, "spm", "psm")

    def spread(values: pa.Array) -> pa.Array:
        """``values`` of the chosen rows at their places, null elsewhere."""
        return pc.replace_with_mask(pa.nulls(len(texts), values.type), chosen, values)

    return [batch.column("doc_id"), n, pc.fill_null(spread(form), "plain"),
            spread(pc.utf8_length(prefix).cast(pa.int64())), spread(pc.utf8_length(middle).cast(pa.int64())),
            pc.coalesce(spread(moved), texts).cast(pa.string())]


def fill_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Per row of ``docs``: doc_id, n (units), form, prefix_chars, middle_chars and output.

    ``percent`` % of the texts are rearranged, ``suffix_first`` % of these to ``<S>suffix<P>prefix<M>middle`` (form spm)
    and the others to ``<P>prefix<S>suffix<M>middle`` (psm). The rest stays as it is (plain), as do empty texts and those
    that hold one of the marks. Which texts, and where they are cut, follows from ``seed`` and doc_id alone.

    Uses the columns doc_id and text; others are ignored. A null text counts as empty. Rows without doc_id are cut like
    documents with an empty id, and repeated rows come back each.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, _, _ in text_slices(batch.column("text"), SLICE_BYTES):
                columns = _rearranged(batch.slice(begin, end - begin), percent, suffix_first)
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *numbers).mapInArrow(
        rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_middle`` rearranged to ``output``."""
    middle = F.substring_index(output, MIDDLE, -1)
    start = F.substring_index(output, MIDDLE, 1)
    rest = F.substring(start, F.lit(len(PREFIX) + 1), F.length(start))
    spm = form == "spm"
    mark = F.when(spm, PREFIX).otherwise(SUFFIX)
    first, second = (F.call_function("substring_index", rest, mark, F.lit(n)) for n in (1, -1))
    return F.when(form == "plain", output).otherwise(
        F.concat(F.when(spm, second).otherwise(first), middle, F.when(spm, first).otherwise(second)))


def document_middle_fills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document as rearranged for filling in the middle, and of the text restored from that."""
    filled = fill_middle(spark.read.parquet(table_path(sf_dir, "documents")))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
