"""Shared test helpers: result normalisation and comparison with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def norm(v):
    """A hashable, tolerance-friendly form of a result value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in row) for row in df.collect()]


_DUCK_TYPES = {"INTEGER": "int", "BIGINT": "bigint", "VARCHAR": "string", "DOUBLE": "double", "FLOAT": "float",
               "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz", "BLOB": "binary", "SMALLINT": "smallint"}


def duck_type(name: str) -> str:
    """Spark's simple type name for a DuckDB result type."""
    if name.endswith("[]"):
        return f"array<{duck_type(name[:-2])}>"
    if name.startswith("DECIMAL"):
        return name.lower().replace(" ", "")
    return _DUCK_TYPES.get(name, name.lower())


def duck_schema(sql: str, data_dir: str) -> list[str]:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    cur = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    out = [duck_type(str(d[1])) for d in cur.description]
    con.close()
    return out


def duck_rows(sql: str, data_dir: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    names = tables
    if names is None:
        names = [f[: -len(".parquet")] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(norm(x) for x in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def rounding_alone(a: list[tuple], b: list[tuple]) -> bool:
    """Whether two lists of rows differ by the last digit of numbers only: sums taken in another order can fall on either
    side of a rounding boundary."""
    def same(x, y):
        return math.isclose(x, y, rel_tol=1e-8) if isinstance(x, float) and isinstance(y, float) else x == y

    def key(row):
        return repr([v for v in row if not isinstance(v, float)]), [v for v in row if isinstance(v, float)]

    return len(a) == len(b) and all(len(r) == len(s) and all(map(same, r, s)) for r, s in zip(sorted(a, key=key), sorted(b, key=key)))


def assert_same_rows(df, sql: str, data_dir: str, ordered: bool = False, tables: list[str] | None = None):
    cols, expected = duck_rows(sql, data_dir, tables)
    got = spark_rows(df)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    if ordered:
        assert got == expected
    else:
        diff_missing = Counter(expected) - Counter(got)
        diff_extra = Counter(got) - Counter(expected)
        if rounding_alone(list(diff_missing.elements()), list(diff_extra.elements())):
            return
        assert not diff_missing and not diff_extra, (
            f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
            f" ({len(expected)} expected, {len(got)} got)")


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as printed by ``explain``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
