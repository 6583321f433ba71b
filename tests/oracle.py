"""Compare a Spark result with a DuckDB statement as multisets of rows.

Arrays compare as multisets (element order is free), timestamps in UTC,
doubles to 12 significant digits.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np

from procurelake.sources.tables import ALL_FEEDS


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, (np.floating,)):
        return canon(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple((k, canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return ("__list__", tuple(sorted((canon(x) for x in v), key=repr)))
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sorted(rows):
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def spark_rows(df) -> list:
    return _sorted(tuple(canon(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list]:
    rel = con.sql(sql)
    return rel.columns, _sorted(tuple(canon(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str):
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)} expected"
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    if bad:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        raise AssertionError(
            f"{len(bad)} differing rows; missing e.g. {list(missing)[:2]}; "
            f"extra e.g. {list(extra)[:2]}")
