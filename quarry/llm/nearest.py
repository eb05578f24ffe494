"""Nearest neighbours by inner product, found through low-dimensional random projections.

Vectors are projected on a few random Gaussian directions. The ratio of a projected to an original squared distance
then follows a chi-square distribution, whatever the data. A kd-tree over the projections hands out leaves of candidates
in rising order of projected distance. A candidate is verified on its original vector only if the chi-square test says that
it can be among the nearest at its own projected distance, and a query stops once no leaf is left that close.

An inner product becomes a distance by one more coordinate, which gives all candidates the same length.

The rows are dealt by a hash into blocks of bounded size, each with a tree of its own; the queries, a stated set, meet
every block, and the best of all blocks are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.workspace import table_path

DIRECTIONS = 16
LEAF_ROWS = 128
#: Largest number of candidates and of queries that one task holds, on average.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2_048
#: A query stops when a better neighbour would have come before with at least this probability.
CONFIDENCE = 0.95


def chi_square_bound(freedom: int, probability: float) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom stays below with
    ``probability``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))

    low, high = 0.0, 1.0
    while below(high) < probability:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def kd_leaves(points: np.ndarray, most: int = LEAF_ROWS) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree: the widest side is halved at its median until ``most`` rows are left."""
    leaves, open_parts = [], [np.arange(len(points))]
    while open_parts:
        rows = open_parts.pop()
        if len(rows) <= most:
            leaves.append(rows)
            continue
        side = int(np.ptp(points[rows], axis=0).argmax())
        halves = np.argpartition(points[rows, side], len(rows) // 2)
        open_parts += [rows[halves[:len(rows) // 2]], rows[halves[len(rows) // 2:]]]
    return leaves


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                 confidence: float = CONFIDENCE) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` nearest rows of one block for each query, as (position of the query, row of the block), and how many pairs
    were verified.

    Ties go to the smaller id, a row with the query's own id is passed over, and fewer rows come back where the block
    has no more.
    """
    order = np.argsort(ids, kind="stable")
    lengths = np.linalg.norm(vectors, axis=1)
    longest = lengths.max()
    units = np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - lengths**2, 0))])[order] / longest
    asked = np.column_stack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))])
    directions = np.random.default_rng(7).normal(size=(units.shape[1], DIRECTIONS))
    near, near_asked = units @ directions, asked @ directions
    squares, asked_squares = (near**2).sum(1), (near_asked**2).sum(1)
    leaves = kd_leaves(near)
    least = np.stack([near[x].min(0) for x in leaves])
    most = np.stack([near[x].max(0) for x in leaves])
    gaps = np.zeros((len(queries), len(leaves)))
    for side in range(DIRECTIONS):
        at = near_asked[:, side, None]
        gaps += np.maximum(np.maximum(least[:, side] - at, at - most[:, side]), 0) ** 2
    turns = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, turns, 1)
    bound = chi_square_bound(DIRECTIONS, confidence)
    own = np.searchsorted(ids[order], query_ids)
    own = np.where(ids[order][np.minimum(own, len(ids) - 1)] == query_ids, own, -1)

    # one integer per candidate holds its inner product and, in the last 20 bits, its place in order of id
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    active, turn, together, verified = np.arange(len(queries)), 0, 1, 0
    while turn < len(leaves):
        kth = best[active].min(1)
        reach = bound * np.where(kth == none, np.inf, np.maximum(2 - 2 * (kth >> 20) / 2.0**41, 1e-9))
        near_enough = gaps[active, turn] <= reach
        active, reach = active[near_enough], reach[near_enough]
        if not len(active):
            break
        visits = turns[active, turn:turn + together]
        found = np.full((len(active), visits.shape[1], LEAF_ROWS), none)
        for leaf in np.unique(visits):
            who, when = np.nonzero(visits == leaf)
            rows = leaves[leaf]
            apart = squares[rows] + asked_squares[active[who], None] - 2 * near_asked[active[who]] @ near[rows].T
            can_be = apart <= reach[who, None] + 1e-9
            verified += int(can_be.sum())
            some = can_be.any(0)
            rows, can_be = rows[some], can_be[:, some]
            products = np.rint((asked[active[who]] @ units[rows].T) * 2.0**41).astype(np.int64)
            keys = np.where(can_be, (products << 20) | ((1 << 20) - 1 - rows), none)
            keys[own[active[who], None] == rows] = none
            found[who, when, :len(rows)] = keys
        merged = np.concatenate([best[active], found.reshape(len(active), -1)], axis=1)
        best[active] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
        turn, together = turn + together, min(2 * together, max(1, len(leaves) // 8))
    at, place = np.nonzero(best != none)
    return at, order[(1 << 20) - 1 - (best[at, place] & ((1 << 20) - 1))], verified


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` marks, nearest first.

    Returns query_id, rank (from 1), vec_id and score, computed in double precision on the original vectors. Uses the
    columns vec_id and embedding. Ties go to the smaller vec_id. Rows take no part whose vec_id or vector is null,
    whose vector is all zeros, or holds a null, NaN or infinite component; so do those of another length than most.
    Rows with the same vec_id count as one (the smallest vector), and no row is its own neighbour.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "v", lambda x: x != 0)
    rows = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("asks"),
                           F.col("embedding").cast("array<double>").alias("v"))
            .where(F.col("vec_id").isNotNull() & usable)
            .groupBy("vec_id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    sizes = rows.groupBy(F.size("v").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asks"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    width, n, asked = common or (0, 1, 1)
    blocks, query_blocks = -(-n // BLOCK_ROWS), max(1, -(-asked // BLOCK_QUERIES))
    rows = rows.where(F.size("v") == width)

    def dealt(part: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        salted = part.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own))
        return salted.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    candidates = dealt(rows, "block", blocks, "asking", query_blocks)
    queries = dealt(rows.where("asks"), "asking", query_blocks, "block", blocks)

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("v").combine_chunks()
        return (flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays(
            [x.flatten() for x in flat.chunks])).to_numpy().reshape(len(table), -1)

    def search(key, own: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(own) or not len(asking):
            return schema.empty_table()
        data, wanted = matrix(own), matrix(asking)
        ids, query_ids = own.column("vec_id").to_numpy(), asking.column("vec_id").to_numpy()
        at, row, _ = search_block(data, ids, wanted, query_ids, k, confidence)
        return pa.table([query_ids[at], ids[row], (wanted[at] * data[row]).sum(1)], schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    found = (candidates.groupBy("block", "asking").cogroup(queries.groupBy("block", "asking"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 embeddings most like every twentieth one, over the whole table."""
    return nearest_neighbours(spark.read.parquet(table_path(sf_dir, "embeddings")), F.col("vec_id") % 20 == 0)
