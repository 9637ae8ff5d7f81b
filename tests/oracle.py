"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k, digits), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-6):
    """Same columns and the same bag of rows, floats compared with tolerance."""
    cols, expected = duck(sql, data_dir)
    got_rows = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    exp = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in got_rows), key=_key)
    mismatches = 0
    for g, e in zip(got, exp):
        if g != e:
            if not all(_close(a, b, rel) for a, b in zip(g, e)):
                mismatches += 1
                if mismatches < 5:
                    print("got", g, "expected", e)
    assert mismatches == 0, f"{mismatches} rows differ"


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b
