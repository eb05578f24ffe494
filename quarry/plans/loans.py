"""The loan lake table: a large join, format conversion, update, delete, merge of the change feed, time
travel and rollback.

The starting snapshot is version 0; the change feed moves it forward. Every maintenance job writes its
result to a new folder and reads it back, never overwriting its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import lake
from quarry.operators.joins import join
from quarry.sources.files import FormatUnavailable, convert, format_available, load_table, read, write
from quarry.workspace import fresh_dir, table_path

LOAN_COLUMNS = ["loan_id", "funded_amnt", "paid_amnt", "addr_state"]
# Value columns of the evolved table: the snapshot's plus `closed`, added by the feed at version 6.
VALUE_COLUMNS = ["funded_amnt", "paid_amnt", "addr_state", "closed"]


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan snapshot (version 0)."""
    return load_table(spark, data_dir, "loan_risks")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan change feed, in any order (``seq`` orders it)."""
    return load_table(spark, data_dir, "loan_changes")


LOANS_JOINED_TO_CHANGES_SQL = """
SELECT c.seq, c.loan_id, c.version, c.op, c.funded_amnt, l.funded_amnt AS base_funded_amnt,
       l.paid_amnt AS base_paid_amnt, l.addr_state AS base_addr_state
FROM loan_changes c JOIN loan_risks l ON c.loan_id = l.loan_id
"""


def loans_joined_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of an existing loan with the loan's starting values: a sort-merge join, both sides
    shuffled on loan_id; a loan with many changes is a skewed key, which adaptive execution splits."""
    base = read_loans(spark, data_dir).select(
        "loan_id", F.col("funded_amnt").alias("base_funded_amnt"), F.col("paid_amnt").alias("base_paid_amnt"),
        F.col("addr_state").alias("base_addr_state"))
    changes = read_changes(spark, data_dir).select("seq", "loan_id", "version", "op", "funded_amnt")
    return join(changes, base, "loan_id", "inner", strategy="merge").select(
        "seq", "loan_id", "version", "op", "funded_amnt", "base_funded_amnt", "base_paid_amnt", "base_addr_state")


def lake_format(spark: SparkSession, preferred: str = "delta") -> str:
    """The lake table format where installed, else Parquet."""
    return preferred if format_available(spark, preferred) else "parquet"


LOANS_TO_LAKE_TABLE_SQL = "SELECT * FROM loan_risks"


def loans_to_lake_table(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    """Copy the loan snapshot into a new lake table of format ``fmt`` (default: the lake format where
    installed, else Parquet) and read it back. An explicitly requested format that is not installed fails."""
    fmt = fmt or lake_format(spark)
    if not format_available(spark, fmt):
        raise FormatUnavailable(f"format {fmt!r} is not installed in this Spark")
    return convert(spark, table_path(data_dir, "loan_risks"), fresh_dir(spark, "loans_lake"), fmt)


def _write_new(spark: SparkSession, df: DataFrame, label: str, sources: list[str]) -> DataFrame:
    dst = fresh_dir(spark, label)
    write(df, dst, "parquet", sources=sources)
    return read(spark, dst, "parquet")


LOANS_STATE_UPDATE_SQL = """
SELECT loan_id, funded_amnt, paid_amnt, CASE WHEN addr_state = 'OR' THEN 'WA' ELSE addr_state END AS addr_state
FROM loan_risks
"""


def loans_state_update(spark: SparkSession, data_dir: str, old: str = "OR", new: str = "WA") -> DataFrame:
    """Loans in state ``old`` moved to ``new``; written to a new folder and read back."""
    updated = lake.update(read_loans(spark, data_dir), F.col("addr_state") == old, {"addr_state": F.lit(new)})
    return _write_new(spark, updated, "loans_updated", [table_path(data_dir, "loan_risks")])


LOANS_DELETE_PAID_OFF_SQL = """
SELECT * FROM loan_risks WHERE NOT coalesce(paid_amnt >= funded_amnt, FALSE)
"""


def loans_delete_paid_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans without the fully paid ones (paid >= funded); NULL comparisons keep the row."""
    kept = lake.delete(read_loans(spark, data_dir), F.col("paid_amnt") >= F.col("funded_amnt"))
    return _write_new(spark, kept, "loans_deleted", [table_path(data_dir, "loan_risks")])


def loans_state_at(spark: SparkSession, data_dir: str, version: int | None) -> DataFrame:
    """The loan table after replaying the change feed up to ``version`` (all when None)."""
    return lake.state_at(read_loans(spark, data_dir), read_changes(spark, data_dir), "loan_id", VALUE_COLUMNS,
                         at_version=version)


def _duck_state_sql(version_filter: str) -> str:
    return f"""
WITH feed AS (
  SELECT loan_id, 0 AS prio, NULL::BIGINT AS seq, 'upsert' AS op, funded_amnt, paid_amnt, addr_state,
         NULL::BOOLEAN AS closed
  FROM loan_risks
  UNION ALL
  SELECT loan_id, 1, seq, op, funded_amnt, paid_amnt, addr_state, closed FROM loan_changes WHERE {version_filter}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY prio DESC, seq DESC NULLS LAST) AS rn FROM feed
)
SELECT loan_id, funded_amnt, paid_amnt, addr_state, closed FROM ranked WHERE rn = 1 AND op <> 'delete'
"""


LOANS_MERGE_CHANGES_SQL = _duck_state_sql("TRUE")
LOANS_AS_OF_VERSION_SQL = _duck_state_sql("version <= 6")


def merge_feed(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Reduce the change feed to one change per loan (highest seq), then merge it into ``table``: deletes
    remove, upserts replace or insert the whole row, and the table gains the ``closed`` column."""
    return lake.merge_reduced(table, lake.latest_changes(changes, "loan_id"), "loan_id", VALUE_COLUMNS)


def loans_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole change feed into the loan table and write the merged table as a new version (a new
    folder beside the snapshot, which stays version 0); returns the new version read back. Merging the same
    feed again gives the same table."""
    merged = merge_feed(read_loans(spark, data_dir), read_changes(spark, data_dir))
    dst = f"{fresh_dir(spark, 'loans_table')}/version=1"
    write(merged, dst, "parquet", sources=[table_path(data_dir, "loan_risks"), table_path(data_dir, "loan_changes")])
    return read(spark, dst, "parquet")


def loans_as_of_version(spark: SparkSession, data_dir: str, version: int = 6) -> DataFrame:
    """Time travel: the loan table as it stood at ``version`` of the feed (0 or less: the snapshot)."""
    return loans_state_at(spark, data_dir, version)


LOANS_ROLLBACK_CHANGES_SQL = f"""
WITH now AS ({_duck_state_sql("TRUE")}), then_ AS ({_duck_state_sql("version <= 6")})
SELECT coalesce(t.loan_id, n.loan_id) AS loan_id,
  CASE WHEN n.loan_id IS NULL THEN 'insert' WHEN t.loan_id IS NULL THEN 'delete' ELSE 'update' END AS action,
  t.funded_amnt, t.paid_amnt, t.addr_state, t.closed
FROM then_ t FULL OUTER JOIN now n ON t.loan_id = n.loan_id
WHERE n.loan_id IS NULL OR t.loan_id IS NULL
   OR t.funded_amnt IS DISTINCT FROM n.funded_amnt OR t.paid_amnt IS DISTINCT FROM n.paid_amnt
   OR t.addr_state IS DISTINCT FROM n.addr_state OR t.closed IS DISTINCT FROM n.closed
"""


def loans_rollback_changes(spark: SparkSession, data_dir: str, version: int = 6) -> DataFrame:
    """The insert, update and delete rows that restore the latest loan table to ``version``."""
    return lake.rollback_changes(read_loans(spark, data_dir), read_changes(spark, data_dir), "loan_id",
                                 VALUE_COLUMNS, to_version=version)


LOANS_ROLLBACK_APPLIED_SQL = LOANS_AS_OF_VERSION_SQL


def loans_rollback_applied(spark: SparkSession, data_dir: str, version: int = 6) -> DataFrame:
    """The latest loan table with its rollback rows to ``version`` applied; equals the table as of
    ``version``, which makes it a check of the rollback."""
    return lake.rolled_back(read_loans(spark, data_dir), read_changes(spark, data_dir), "loan_id", VALUE_COLUMNS,
                            to_version=version)


LOAN_BOOK_BY_VERSION_SQL = """
WITH feed AS (
  SELECT loan_id, 0 AS version, 0 AS prio, NULL::BIGINT AS seq, 'upsert' AS op, funded_amnt, paid_amnt, addr_state
  FROM loan_risks
  UNION ALL SELECT loan_id, version, 1, seq, op, funded_amnt, paid_amnt, addr_state FROM loan_changes
), versions AS (SELECT 0 AS upto UNION SELECT version FROM loan_changes),
ranked AS (
  SELECT upto, f.*, row_number() OVER (PARTITION BY upto, loan_id ORDER BY prio DESC, seq DESC NULLS LAST) AS rn
  FROM versions JOIN feed f ON f.prio = 0 OR f.version <= upto
)
SELECT upto AS version, addr_state, COUNT(*) AS loans, CAST(SUM(funded_amnt) AS BIGINT) AS funded_amnt,
       SUM(paid_amnt) AS paid_amnt
FROM ranked WHERE rn = 1 AND op <> 'delete' GROUP BY upto, addr_state
"""


def loan_book_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, funded and paid amounts per state at every version of the loan table, version 0 being the snapshot.

    Each loan's row at the end of a version adds to its state from then on, and the row that it replaces is taken
    away again. These movements are summed per version and state first, so the running totals go over a few rows
    per state only, however large the loan table is. Amounts are summed as exact decimals, so that what is taken
    away leaves no rounding error."""
    money = "decimal(20,2)"
    row = F.struct("op", "funded_amnt", F.col("paid_amnt").cast(money).alias("paid_amnt"), "addr_state")
    start = read_loans(spark, data_dir).withColumn("op", F.lit("upsert")).select(
        "loan_id", F.lit(0).alias("version"), F.struct(F.lit(0).alias("prio"), F.lit(None).cast("bigint").alias("seq"),
                                                       row.alias("row")).alias("w"))
    feed = read_changes(spark, data_dir).select(
        "loan_id", "version", F.struct(F.lit(1).alias("prio"), F.col("seq").cast("bigint").alias("seq"),
                                       row.alias("row")).alias("w"))
    standing = start.unionByName(feed).groupBy("loan_id", "version").agg(F.max("w").alias("w"))
    before = F.lag("w.row").over(Window.partitionBy("loan_id").orderBy("version"))
    moves = standing.withColumn("before", before).select("version", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("w.row").alias("row")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))).alias("m")).where("m.row.op <> 'delete'")
    moves = moves.select("version", "m.sign", "m.row.*")
    deltas = moves.groupBy("version", "addr_state").agg(
        F.sum("sign").alias("loans"),
        *(F.sum(F.when(F.col(c).isNotNull(), F.col("sign"))).alias(f"{c}_known") for c in ("funded_amnt", "paid_amnt")),
        *(F.sum(F.col("sign") * F.col(c)).alias(c) for c in ("funded_amnt", "paid_amnt")))
    so_far = Window.partitionBy("addr_state").orderBy("version")
    totals = deltas.select("addr_state", "version", F.lead("version").over(so_far).alias("until"),
                           *(F.sum(c).over(so_far).alias(c) for c in deltas.columns[2:]))
    # a state's totals hold until its next movement, so they also count for the versions between
    versions = read_changes(spark, data_dir).agg(F.array_union(F.array(F.lit(0)), F.collect_set("version"))).scalar()
    held = totals.where("loans > 0").withColumn("versions", versions).withColumn("at", F.explode(F.filter(
        "versions", lambda v: (v >= F.col("version")) & (F.col("until").isNull() | (v < F.col("until"))))))
    return held.select(
        F.col("at").alias("version"), "addr_state", "loans",
        F.when(F.col("funded_amnt_known") > 0, F.col("funded_amnt")).cast("bigint").alias("funded_amnt"),
        F.when(F.col("paid_amnt_known") > 0, F.col("paid_amnt")).cast("double").alias("paid_amnt"))


LOAN_STATE_HISTORY_SQL = """
SELECT loan_id, version, seq, op, funded_amnt, paid_amnt, addr_state, closed FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id, version ORDER BY seq DESC) AS rn FROM loan_changes)
WHERE rn = 1
"""


def loan_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail: for each loan and each version in which it changed, the change that stood at the end of
    that version (highest seq), with its operation and values. One aggregation per (loan, version)."""
    changes = read_changes(spark, data_dir)
    w = F.max(F.struct("seq", "op", *VALUE_COLUMNS)).alias("_w")
    last = changes.groupBy("loan_id", "version").agg(w)
    return last.select("loan_id", "version", *[F.col(f"_w.{c}").alias(c) for c in ["seq", "op", *VALUE_COLUMNS]])
