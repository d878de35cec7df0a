"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("issues", "changelog", "tracker_users", "components", "sprints", "calendar")


def normalize(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x, digits) for x in v)
    return v


def rows_of(records, digits: int = 6):
    out = [tuple(normalize(x, digits) for x in r) for r in records]
    return sorted(out, key=repr)


def duck(source_dir: str | Path, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(source_dir) / (t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return repr(tuple(round(v, 2) if isinstance(v, float) else v for v in row))


def assert_same(spark_df, source_dir, sql: str, digits: int = 9):
    cols, expected = duck(source_dir, sql)
    assert spark_df.columns == cols
    got = sorted(rows_of(spark_df.collect(), digits), key=_sort_key)
    want = sorted(rows_of(expected, digits), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not diff, diff[:5]
