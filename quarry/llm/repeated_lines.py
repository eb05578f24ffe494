"""Removal of lines that repeat an earlier line exactly or up to one character, with DataFrame operations only.

Equal lines are found by their hashes. For the others each line would emit one variant per character left out, which is
too much for a whole corpus. Lines within one edit agree in their first or in their last half, and in all but one of any number of
blocks. So only lines that share a half with another line go on, and of these the ones that share all but one of
``BLOCKS`` blocks. Two of them are one edit apart if

* both equal each other once the character at the same place is left out (one character replaced), or
* one equals the other with a character left out (one character more or less).

Such lines differ within the block left out only, so variants are made of that block alone. They are hashed by running
sums over its characters, so that a block of n characters costs n steps. Lines that share a variant meet its earliest
line only; the edit distance is verified on the texts.

Both sides of all joins between lines or documents grow with the corpus. They are merge joins from the start, so that a small
corpus is worked on like a large one. Spark would judge by the size of the saved files, which tells little here: the
variants of a block take hundreds of times its room on disk, too much for the driver to collect and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.id_filter import among
from quarry.workspace import saved, table_path

BLOCKS = 16
#: Characters that two lines need for one edit to count as a small difference.
NEAR_CHARS = 20
#: A line's place in the corpus is one number: its document's id times this, plus its number in the document.
LINES = 1_000_000_000


def _lines(docs: DataFrame) -> DataFrame:
    """place and line of every line that is not blank, in documents with an id."""
    place = F.col("doc_id").cast("decimal(20,0)") * F.lit(LINES).cast("decimal(10,0)") + F.col("pos")
    return (docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split("text", "\n")))
            .where(F.col("col").rlike(r"\S"))
            .select(place.cast("decimal(38,0)").alias("place"), F.col("col").alias("line")))


def _block_ends(length: Column, k: Column, blocks: int) -> tuple[Column, Column]:
    return F.floor(length * k / blocks).cast("int"), F.floor(length * (k + 1) / blocks).cast("int")


def _keys_without_block(line: Column, blocks: int) -> list[Column]:
    """Keys of which two lines within one edit share at least one: the line without one of its blocks, for each block,
    as cut for the line's own length and for one character less."""
    size, keys = F.length(line), []
    for length in (size, size - 1):
        for k in range(blocks):
            begin, end = _block_ends(length, F.lit(k), blocks)
            keys.append(F.xxhash64(F.lit(k), length, F.substring(line, F.lit(1), begin),
                                   F.substring(line, size - length + end + 1, length - end)))
    return keys


def _block_left_out(line: Column, at: Column, blocks: int) -> Column:
    """The block that key number ``at`` leaves out, after a line feed, so that it is never empty."""
    size = F.length(line)
    length = F.when(at < blocks, size).otherwise(size - 1)
    begin, end = _block_ends(length, at % blocks, blocks)
    return F.concat(F.lit("\n"), F.substring(line, begin + 1, size - length + end - begin))


def _sharing(keyed: DataFrame) -> DataFrame:
    """place, key and at (the key's number) wherever places (columns place and keys) have a key in common."""
    spread = keyed.select("place", F.posexplode("keys").alias("at", "key"))
    shared = spread.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return spread.join(shared.hint("merge"), "key")


def _near_earlier(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Places of lines (columns place and line, all lines different) one edit away from an earlier one, and the place of
    the first such one. ``blocks`` has
    place, key and block, the part in which a line may differ from others with that key."""
    code = F.pmod(F.xxhash64("char", "at"), F.lit(1 << 40))
    shifted = F.pmod(F.xxhash64("char", F.col("at") - 1), F.lit(1 << 40))
    whole = Window.partitionBy("place", "key")
    running = whole.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    chars = blocks.select("place", "key", F.length("block").alias("size"),
                          F.posexplode(F.split("block", "")).alias("at", "char"))
    sums = chars.where("char <> ''").withColumns({"code": code, "shifted": shifted}).select(
        "place", "key", "size", "at", F.sum("code").over(whole).alias("full"),
        (F.sum("code").over(running) - F.col("code") + F.sum("shifted").over(whole) - F.sum("shifted").over(running))
        .alias("without"))
    kinds = F.array(
        F.struct(F.col("without").alias("sum"), F.col("at").alias("at"), F.col("size").alias("size"),
                 F.lit(True).alias("cut")),
        F.struct(F.col("without").alias("sum"), F.lit(-1).alias("at"), (F.col("size") - 1).alias("size"), F.lit(True)
                 .alias("cut")),
        F.struct(F.col("full").alias("sum"), F.lit(-1).alias("at"), F.col("size").alias("size"), F.lit(False)
                 .alias("cut")))
    # the whole block counts once, with its first character
    variants = sums.select("place", "key", F.explode(F.when(F.col("at") == 0, kinds).otherwise(F.slice(kinds, 1, 2))).alias("v")
                           ).select("place", "key", "v.*")
    first = variants.groupBy("key", "sum", "at", "size").agg(
        F.min(F.when(F.col("cut"), F.col("place"))).alias("first_cut"),
        F.min(F.when(~F.col("cut"), F.col("place"))).alias("first_whole"), F.count("*").alias("n")).where("n > 1")
    # a shortened block matches whole ones, a block with one place left out matches its like
    partner = F.when(F.col("cut") & (F.col("at") == -1), F.col("first_whole")).otherwise(F.col("first_cut"))
    pairs = (variants.join(first.hint("merge"), ["key", "sum", "at", "size"]).select("place", partner.alias("earlier"))
             .where("earlier < place").distinct())
    earlier = lines.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line"))
    return (pairs.join(lines.hint("merge"), "place").join(earlier.hint("merge"), "earlier")
            .where(F.levenshtein("line", "earlier_line", 1) == 1).groupBy("place").agg(F.min("earlier").alias("first")))


def repeated_lines(docs: DataFrame, near_chars: int = NEAR_CHARS) -> DataFrame:
    """doc_id and line_no (from 0) of every line that equals an earlier one, exactly or up to one character.

    Lines are parts of ``text`` between line feeds. Documents count in order of doc_id, their lines from the top. A line
    goes if any earlier line is that close, whether that one stays or not. A differing character is allowed if both lines
    have at least ``near_chars`` characters; shorter ones differ by their few characters. Blank lines part paragraphs and
    stay. They, null texts and rows without doc_id are passed over. Rows that share a doc_id count as one document.
    """
    return _repeats(docs, near_chars).select("doc_id", "line_no")


def _repeats(docs: DataFrame, near_chars: int) -> DataFrame:
    """The lines described above, with the document that has such a line first (earlier_id)."""
    lines = _lines(docs).select(
        "place", "line", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key_2"))
    halves = [F.when(F.length("line") >= near_chars, half) for half in _keys_without_block(F.col("line"), 2)]
    distinct = saved(
        lines.select("place", "key", "key_2", *(h.alias(f"half_{i}") for i, h in enumerate(halves)))
        .groupBy("key", "key_2").agg(F.min("place").alias("place"), F.count("*").alias("n"),
                                     *(F.min(f"half_{i}").alias(f"half_{i}") for i in range(len(halves)))), "lines")

    repeated = distinct.where("n > 1").select("key", "key_2", F.col("place").alias("first"))
    copies = lines.select("place", "key", "key_2").join(repeated.hint("merge"), ["key", "key_2"]).where("place > first")

    long_enough = distinct.where("half_0 IS NOT NULL")
    close = saved(_sharing(long_enough.select("place", F.array(*(f"half_{i}" for i in range(len(halves)))).alias("keys")))
                  .select("place").distinct(), "close-lines")
    # texts of these few lines, read where they stand first
    doc_id, line_no = F.floor(F.col("place") / LINES).cast("long"), F.pmod("place", F.lit(LINES)).cast("int")
    wanted = close.select("place", doc_id.alias("doc_id"), line_no.alias("line_no"))
    of_interest = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        among(F.col("doc_id"), wanted.select("doc_id")))
    texts = (of_interest.join(wanted.hint("merge"), "doc_id")
             .select("place", F.get(F.split("text", "\n"), F.col("line_no")).alias("line")).dropDuplicates(["place"]))
    texts = saved(texts, "close-texts")
    closer = _sharing(texts.select("place", F.array(*_keys_without_block(F.col("line"), BLOCKS)).alias("keys")))
    blocks = texts.join(closer.hint("merge"), "place").select(
        "place", "key", _block_left_out(F.col("line"), F.col("at"), BLOCKS).alias("block"))
    near = _near_earlier(texts, saved(blocks, "differing-blocks"))
    # a copy of a line that goes is a copy of an earlier line itself, so it is in the first part already
    return copies.select("place", "first").union(near).groupBy("place").agg(F.min("first").alias("first")).select(
        doc_id.alias("doc_id"), line_no.alias("line_no"), F.floor(F.col("first") / LINES).cast("long").alias("earlier_id"))


def _near_copies(docs: DataFrame, repeats: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id of documents that share ``percent`` % of their five-word shingles with the one document that most of their
    repeated lines come from."""
    shared = repeats.where("doc_id <> earlier_id").groupBy("doc_id", "earlier_id").agg(F.count("*").alias("n"))
    pairs = saved(shared.groupBy("doc_id").agg(F.max_by("earlier_id", F.struct("n", "earlier_id"))
                                               .alias("earlier_id")), "main-sources")
    words = F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != "")
    wanted = among(F.col("doc_id").cast("long"), pairs.select("doc_id").union(pairs.select("earlier_id")))
    sets = docs.where(wanted).select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words")).select(
        "doc_id", F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 5, F.lit(0))),
                                               lambda i: F.xxhash64(F.slice("words", i + 1, 5)))).alias("own"))
    others = sets.select(F.col("doc_id").alias("earlier_id"), F.col("own").alias("other"))
    common = F.size(F.array_intersect("own", "other"))
    return (pairs.join(sets.hint("merge"), "doc_id").join(others.hint("merge"), "earlier_id")
            .where(100 * common >= percent * (F.size("own") + F.size("other") - common)).select("doc_id").distinct())


def drop_repeated_lines(docs: DataFrame, near_chars: int = NEAR_CHARS, spare_copies: bool = False) -> DataFrame:
    """``docs`` with those lines taken out of ``text``, and n_lines_removed. All rows come back; a text of which no
    line is left is empty, and a null one stays null. A column named n_lines_removed is replaced. With
    ``spare_copies``, near copies of the document that most of their repeated lines come from keep all their lines, so that
    a later search for near-duplicates finds them whole.

    Only documents that lose lines, and a few others, are joined; the rest is never shuffled.
    """
    kept = [c for c in docs.columns if c.lower() != "n_lines_removed"]
    others = [F.col(f"`{c}`") for c in kept if c not in ("doc_id", "text")] or [F.lit(0)]
    packed = docs.select("doc_id", "text", F.struct(*others).alias("others"))
    repeated = _repeats(docs, near_chars)
    if spare_copies:
        repeated = saved(repeated, "repeated-lines")
        repeated = repeated.join(_near_copies(docs, repeated).hint("merge"), "doc_id", "left_anti")
    gone = saved(repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")), "lines-to-drop")
    concerned = F.coalesce(among(F.col("doc_id").cast("long"), gone.select("doc_id")), F.lit(False))

    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    shorter = F.array_join(F.transform(left, lambda i: F.get(F.col("lines"), i)), "\n")
    cut = (packed.where(concerned).join(gone.hint("merge"), "doc_id", "left").withColumn("lines", F.when(F.col("gone").isNotNull(), lines))
           .select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(shorter).alias("text"), "others",
                   F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_lines_removed")))
    whole = packed.where(~concerned).select("*", F.lit(0).alias("n_lines_removed"))
    return cut.union(whole).select(
        *(F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in kept), "n_lines_removed")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line has already."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return drop_repeated_lines(docs.select("doc_id", "text"))
