"""Lake-table maintenance as DataFrame jobs over ordinary files: update, delete, upsert, change-feed
replay (time travel), rollback, schema evolution and partition rewrites.

These give no transactional guarantee; each result is written to a new location, never over its own input
(reads are lazy, so overwriting an input would read the partial output).

Change feeds are reduced with one aggregation per key: the winning change is the maximum of a
``struct(priority, seq, ...)``, which Spark combines partially inside each task. A key that changes very
often is therefore folded map-side and never gathered whole into one task, and no join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Rows where ``cond`` is true get the assigned values (computed from the old row); rows where it is false
    or NULL are unchanged. Column order is kept."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ])


def delete(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key appears in ``source`` and insert the new ones. A key that ``source`` holds
    more than once, NULL included, makes the job fail (reduce the source first, e.g. with ``latest_changes``).
    The result has ``target``'s columns plus any new ones from ``source``."""
    others = [F.col(f"`{c}`") for c in source.columns if c not in keys]
    once = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                     F.first(F.struct(F.lit(0).alias("_"), *others)).alias("_row"))
    repeated = F.raise_error(F.concat(F.lit("key repeated in the source of an upsert: "), F.to_json(F.struct(*keys))))
    single = once.where(F.when(F.col("_n") > 1, repeated.cast("boolean")).otherwise(True))
    rows = single.select(*(F.col(f"`{c}`") if c in keys else F.col(f"_row.`{c}`") for c in source.columns))
    return target.join(source.select(*keys), list(keys), "left_anti").unionByName(rows, allowMissingColumns=True)


def with_columns_of(df: DataFrame, like: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` projected to ``columns``, adding any it lacks as NULL of the type they have in ``like``."""
    types = dict(like.dtypes)
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in columns])


def _tagged(base: DataFrame, changes: DataFrame, key: str, values: Sequence[str], seq: str, op: str,
            version: str, upsert_op: str) -> DataFrame:
    """Base rows and change rows in one shape: key, version, and the struct that orders them."""
    base_rows = with_columns_of(base, changes, [key, *values]).select(
        key,
        F.lit(0).alias("_version"),
        F.struct(F.lit(0).alias("prio"), F.lit(None).cast(changes.schema[seq].dataType).alias("seq"),
                 F.lit(upsert_op).alias("op"), *[F.col(v) for v in values]).alias("_w"),
    )
    change_rows = changes.select(
        key,
        F.col(version).alias("_version"),
        F.struct(F.lit(1).alias("prio"), F.col(seq).alias("seq"), F.col(op).alias("op"),
                 *[F.col(v) for v in values]).alias("_w"),
    )
    return base_rows.unionByName(change_rows)


def _up_to(v: int) -> Column:
    """Rows of the starting snapshot, plus changes of versions up to ``v``."""
    return (F.col("_w.prio") == 0) | (F.col("_version") <= v)


def latest_changes(changes: DataFrame, key: str, seq: str = "seq", max_version: int | None = None,
                   version: str = "version") -> DataFrame:
    """One change per key: the one with the highest ``seq`` (among versions up to ``max_version``).
    Repeated identical change rows count once."""
    if max_version is not None:
        changes = changes.where(F.col(version) <= max_version)
    others = [c for c in changes.columns if c not in (key, seq)]
    w = F.max(F.struct(F.col(seq).alias(seq), *[F.col(c) for c in others])).alias("_w")
    return changes.groupBy(key).agg(w).select(key, *[F.col(f"_w.{c}").alias(c) for c in [seq, *others]])


def state_at(base: DataFrame, changes: DataFrame, key: str, values: Sequence[str], at_version: int | None = None,
             seq: str = "seq", op: str = "op", version: str = "version", delete_op: str = "delete",
             upsert_op: str = "upsert") -> DataFrame:
    """The table as it stands after replaying ``changes`` up to ``at_version`` (all when None) onto ``base``.

    For each key the change with the highest ``seq`` wins; a delete removes the key, an upsert makes the row
    exactly the change's values (NULLs included), inserting new keys. Keys without a change keep their base
    row. Value columns missing from ``base`` (schema evolution) start as NULL.
    """
    rows = _tagged(base, changes, key, values, seq, op, version, upsert_op)
    if at_version is not None:
        rows = rows.where(_up_to(at_version))
    won = rows.groupBy(key).agg(F.max("_w").alias("_w"))
    return won.where(F.col("_w.op") != delete_op).select(key, *[F.col(f"_w.{v}").alias(v) for v in values])


def _now_and_then(base: DataFrame, changes: DataFrame, key: str, values: Sequence[str], to_version: int, seq: str,
                  op: str, version: str, delete_op: str, upsert_op: str) -> DataFrame:
    """Per key its latest row (_now) and its row at ``to_version`` (_then), whether each is there, and the action
    that leads back (NULL for none), from one aggregation over the feed."""
    rows = _tagged(base, changes, key, values, seq, op, version, upsert_op)
    won = rows.groupBy(key).agg(
        F.max("_w").alias("_now"),
        F.max(F.when(_up_to(to_version), F.col("_w"))).alias("_then"),
    )
    now_here = F.col("_now.op") != delete_op
    then_here = F.coalesce(F.col("_then.op") != delete_op, F.lit(False))
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_now.{v}").eqNullSafe(F.col(f"_then.{v}"))
    action = (F.when(then_here & ~now_here, "insert")
              .when(now_here & ~then_here, "delete")
              .when(now_here & then_here & ~same, "update"))
    return won.select(key, "_now", "_then", now_here.alias("_now_here"), then_here.alias("_then_here"),
                      action.alias("action"))


def rollback_changes(base: DataFrame, changes: DataFrame, key: str, values: Sequence[str], to_version: int,
                     seq: str = "seq", op: str = "op", version: str = "version", delete_op: str = "delete",
                     upsert_op: str = "upsert") -> DataFrame:
    """The changes that turn the latest state back into the state at ``to_version``.

    One row per key whose row differs (NULLs compare equal): ``action`` is 'insert' (present only at
    ``to_version``) or 'update' (values differ) carrying the ``to_version`` values, or 'delete' (present only
    now) with NULL values. Both states come from the same single aggregation over the feed.
    """
    states = _now_and_then(base, changes, key, values, to_version, seq, op, version, delete_op, upsert_op)
    return states.where(F.col("action").isNotNull()).select(
        key, "action", *[F.when(F.col("_then_here"), F.col(f"_then.{v}")).alias(v) for v in values])


def rolled_back(base: DataFrame, changes: DataFrame, key: str, values: Sequence[str], to_version: int,
                seq: str = "seq", op: str = "op", version: str = "version", delete_op: str = "delete",
                upsert_op: str = "upsert") -> DataFrame:
    """The latest state with its ``rollback_changes`` applied: rows to delete go, rows to insert or update take
    the values of ``to_version``, and all others stay as they are now. Feed and base are read once."""
    states = _now_and_then(base, changes, key, values, to_version, seq, op, version, delete_op, upsert_op)
    stays = F.coalesce(F.col("action") != "delete", F.col("_now_here"))
    row = F.when(F.col("action").isNull(), F.col("_now")).otherwise(F.col("_then"))
    return states.where(stays).select(key, row.alias("_w")).select(key, *[F.col(f"_w.{v}").alias(v) for v in values])


def merge_reduced(target: DataFrame, reduced: DataFrame, key: str, values: Sequence[str], op: str = "op",
                  delete_op: str = "delete") -> DataFrame:
    """MERGE of a feed already reduced to one change per key: matched keys are replaced by upserts or removed
    by deletes, unmatched upserts are inserted, other rows stay. Columns of the feed that ``target`` lacks are
    added (NULL for untouched rows), so the table's schema evolves. One full join reads each side once."""
    old = with_columns_of(target, reduced, [key, *values]).select(key, F.struct(*values).alias("_old"))
    new = reduced.select(key, F.struct(*values).alias("_new"), F.col(op).alias("_op"))
    merged = old.join(new, key, "full").where(F.col("_op").isNull() | (F.col("_op") != delete_op))
    row = F.when(F.col("_op").isNull(), F.col("_old")).otherwise(F.col("_new"))
    return merged.select(key, row.alias("_w")).select(key, *[F.col(f"_w.{v}").alias(v) for v in values])


def append_evolving(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack two batches by column name; a column missing from one side is NULL there."""
    return a.unionByName(b, allowMissingColumns=True)
