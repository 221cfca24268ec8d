"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((_norm(k, digits), _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple(_norm(v, 5) if not isinstance(v, tuple) else _norm(v, 5) for v in row)


def assert_same_rows(df, sql: str, tables_dir: str, digits: int = 15, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats equal within ``rel``."""
    cols, expected = duckdb_rows(sql, tables_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v, digits) for v in row) for row in df.collect()), key=lambda r: repr(_sort_key(r)))
    want = sorted((tuple(_norm(v, digits) for v in row) for row in expected), key=lambda r: repr(_sort_key(r)))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    if bad:
        coarse_got = Counter(tuple(_norm(v, 6) for v in row) for row in got)
        coarse_want = Counter(tuple(_norm(v, 6) for v in row) for row in want)
        missing, extra = coarse_want - coarse_got, coarse_got - coarse_want
        assert not missing and not extra, (
            f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
            f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
        )
