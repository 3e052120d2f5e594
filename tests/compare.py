"""Comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ["loan_dues", "collection_contacts", "due_uploads", "contact_uploads", "loan_outcomes"]


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_finite") and not isinstance(v, float):
        return float(v)
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(float(a)) or math.isnan(float(b)):
            return math.isnan(float(a)) and math.isnan(float(b))
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_matches(df: DataFrame, sql: str, folder: str, key: list[str], rel: float = 1e-9) -> int:
    """Same columns, same keyed rows, values equal (floats to ``rel``)."""
    cols, rows = duck(sql, folder)
    assert cols == df.columns, f"columns differ:\n spark {df.columns}\n sql   {cols}"
    got = {tuple(_norm(r[k]) for k in key): tuple(r) for r in df.collect()}
    idx = [cols.index(k) for k in key]
    want = {tuple(_norm(r[i]) for i in idx): r for r in rows}
    assert len(got) == df.count(), "key is not unique in the Spark result"
    assert set(got) == set(want), (
        f"keys differ: only spark {list(set(got) - set(want))[:5]}, only sql {list(set(want) - set(got))[:5]}"
    )
    bad = []
    for k, w in want.items():
        g = got[k]
        for c, a, b in zip(cols, g, w):
            if not _same(a, b, rel):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:5]}"
    return len(rows)
