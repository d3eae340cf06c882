"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb
import numpy as np


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def sort_key(row):
    return json.dumps([repr(x) if not isinstance(x, float) else f"{x:.4f}" for x in row])


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, base: str, sql: str, json_columns: tuple[str, ...] = ()):
    """Rows of ``df`` equal the SQL's rows as multisets (columns by name)."""
    cols, rows = duck(base, sql)
    assert set(cols) == set(df.columns), (cols, df.columns)
    ours = spark_rows(df.select(*cols))
    theirs = [tuple(norm(x) for x in r) for r in rows]
    if json_columns:
        idx = [cols.index(c) for c in json_columns]

        def fix(r):
            r = list(r)
            for i in idx:
                r[i] = None if r[i] is None else json.dumps(json.loads(r[i]), sort_keys=True)
            return tuple(r)

        ours, theirs = [fix(r) for r in ours], [fix(r) for r in theirs]
    assert len(ours) == len(theirs), f"row count {len(ours)} != {len(theirs)}"
    ours.sort(key=sort_key)
    theirs.sort(key=sort_key)
    bad = [(a, b) for a, b in zip(ours, theirs) if not close(a, b)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
