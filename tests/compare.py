"""Comparing a Spark result with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every Parquet table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    return value


def _sort_key(row: tuple):
    return tuple((v is None, type(v).__name__, f"{v:.4g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows, cols_in_order: list[int] | None = None) -> list[tuple]:
    out = []
    for row in rows:
        vals = tuple(row) if cols_in_order is None else tuple(row[i] for i in cols_in_order)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    """The Spark DataFrame and the DuckDB query return the same rows (any order)."""
    cols, duck = duck_rows(folder, sql)
    spark_cols = spark_df.columns
    assert sorted(cols) == sorted(spark_cols), f"columns differ: spark={spark_cols} duckdb={cols}"
    order = [cols.index(c) for c in spark_cols]
    got = normalized(spark_df.collect())
    want = normalized(duck, order)
    assert len(got) == len(want), f"row count differs: spark={len(got)} duckdb={len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i} differs:\n spark ={g}\n duckdb={w}"
