"""Near-duplicate documents by MinHash, with odd sketches for the comparison and exact sets for the decision.

1. Each text becomes the set of its five-word shingles. Texts with equal sets go on as one.
2. ``SAMPLES`` MinHash values per set form bands. Sets that agree in a whole band are candidates; connected candidates
   form a family. Its members are linked to the band's first member only, never to each other.
3. The same samples, folded by parity into a bitmap, make an odd sketch. The population count of two sketches' XOR
   estimates how many samples differ, which is precise where sets are alike.
4. Each family is compared in tasks of bounded size. Sketches rule out most pairs; the others are decided on the full
   sets. Two sets that are connected already need no comparison, so a task returns one link per set at most.
5. The links' connected components are the groups of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.text_arrays import mix, shingle_sets, text_slices
from quarry.workspace import fresh_dir, table_path

#: Two sets that share 80 % of their shingles agree in one of 30 bands of 6 samples with probability 0.9999.
BANDS, BAND_SAMPLES = 30, 6
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 512
#: Pairs are compared in full if their sketches put them at most this far below the wanted similarity: five standard
#: deviations of the estimate.
SCREEN_MARGIN = 0.15
#: Shingles that a task holds for one half of its pairs, on average.
TASK_SHINGLES = 2_000_000

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, SAMPLES + 1001, dtype=np.uint64))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 2048):
        values = shingles[begin:begin + 2048] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(least, values.min(1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band."""
    return mix((samples * _FACTORS).reshape(BANDS, BAND_SAMPLES).sum(1) + np.arange(BANDS, dtype=np.uint64))


def odd_sketch(samples: np.ndarray) -> bytes:
    """Bitmap in which every sample flips one bit."""
    places = (mix(samples ^ _SHIFTS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=SKETCH_BITS) & 1).astype(bool)).tobytes()


def most_differing_bits(similarity: float) -> int:
    """Bits in which the odd sketches of two sets of this similarity differ, on average."""
    flips = 2 * SAMPLES * (1 - similarity)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * flips / SKETCH_BITS)))


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two sums that identify the set, band keys and odd sketch of each document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, _, data, offsets in text_slices(batch.column("text")):
                for shingles in shingle_sets(data, offsets):
                    if len(shingles):
                        samples = minhashes(shingles)
                        rows.append((len(shingles), int(mix(shingles).sum().view(np.int64)),
                                     int(mix(~shingles).sum().view(np.int64)), band_keys(samples).view(np.int64),
                                     odd_sketch(samples)))
                    else:
                        rows.append((0, 0, 0, [], b""))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    names = ["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "sketch"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, sketch binary")


def link_sets(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) of sets with 100 * intersection >= percent * union that connect all sets which such pairs connect.

    Sets are taken in order of size and compared with smaller ones that are large enough. ``sketches`` has a row of
    64-bit words per set.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    sketches = sketches[order]
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    present = np.zeros(int(codes.max()) + 1, bool)
    group = np.arange(len(sets))
    most = most_differing_bits(percent / 100 - SCREEN_MARGIN)
    links = []
    for i in range(1, len(sets)):
        low = int(np.searchsorted(sizes[:i] * 100, sizes[i] * percent))
        near = low + np.flatnonzero(group[low:i] != group[i])
        apart = np.bitwise_count(sketches[near] ^ sketches[i]).sum(1)
        near = near[apart <= most][np.argsort(apart[apart <= most], kind="stable")]
        if not len(near):
            continue
        own = codes[begins[i]:ends[i]]
        present[own] = True
        while len(near):
            some, near = near[:64], near[64:]
            firsts = np.cumsum(sizes[some]) - sizes[some]
            places = np.arange(sizes[some].sum()) + np.repeat(begins[some] - firsts, sizes[some])
            shared = np.add.reduceat(present[codes[places]].astype(np.int64), firsts)
            for j in some[100 * shared >= percent * (sizes[some] + sizes[i] - shared)]:
                if group[j] != group[i]:
                    links.append((int(order[i]), int(order[j])))
                    group[group == group[i]] = group[j]
            near = near[group[near] != group[i]]
        present[own] = False
    return links


def link_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their shingle sets share at least ``percent`` % of their union. component_id is the
    smallest doc_id that links reach; kept marks the document of that id. Uses the columns doc_id and text.

    A text with fewer than five words has its whole word sequence as its one shingle. Null texts and texts without
    words have no shingles, are linked with nothing and kept. Rows that share a doc_id count as one document: each of
    them gets a row, and all with that id are kept or none. Rows without doc_id have no component and are kept.
    """
    spark = docs.sparkSession
    signed_path, sets_path = fresh_dir(spark, "signatures"), fresh_dir(spark, "shingle-sets")
    signed = signatures(docs)
    signed.write.parquet(signed_path)
    signed = spark.read.schema(signed.schema).parquet(signed_path)

    named = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = (named.groupBy("sum_a", "sum_b").agg(F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("x"))
            .select("sum_a", "sum_b", "x.*"))
    sets.write.parquet(sets_path)
    sets = spark.read.schema(sets.schema).parquet(sets_path)

    banded = sets.select("doc_id", F.explode("bands").alias("key"))
    first = banded.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = banded.join(first, "key").select(F.col("doc_id").alias("a"), "b")
    families = connected_components(candidates)

    # a family beyond the size of a task is dealt into parts, and every two parts meet in a task
    members = sets.join(families.withColumnRenamed("node", "doc_id"), "doc_id")
    parts = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / TASK_SHINGLES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: (k != F.col("own")) | (F.col("parts") == 1))
    tasks = members.join(parts, "component").withColumn("own", own).select(
        "doc_id", "sketch", "component", F.explode(others).alias("other"), "own")
    tasks = tasks.select("doc_id", "sketch", "component", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        texts = pa.chunked_array([c.cast(pa.large_string()) for c in table.column("text").chunks]).combine_chunks()
        found = [x for _, _, data, offsets in text_slices(texts) for x in shingle_sets(data, offsets)]
        pairs = np.array(link_sets(found, sketches, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    # one text stands for rows that share a doc_id and a set
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    links = (texts.join(tasks, "doc_id").groupBy("component", "low", "high").applyInArrow(link, "a long, b long"))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")

    of_set = sets.select("sum_a", "sum_b", "doc_id").join(groups, "doc_id", "left").select(
        "sum_a", "sum_b", F.coalesce("component", "doc_id").alias("component_id"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.select("doc_id", "n_shingles", "sum_a", "sum_b").join(of_set, ["sum_a", "sum_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without those that are near-duplicates of one with a smaller doc_id, as linked above."""
    gone = link_near_duplicates(docs, percent).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, and which one to keep."""
    return link_near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")), 85)
