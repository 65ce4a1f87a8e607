"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import Row


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return {k: norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return {norm(k): norm(x) for k, x in zip(v["key"], v["value"])}
        return {norm(k): norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(v):
    if isinstance(v, float):
        return ("n", float(f"{v:.6g}"))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if v is None:
        return ("~",)
    return ("s", repr(v))


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def assert_matches(df, con, sql, rel=1e-6, abs_=1e-6):
    got = [[norm(x) for x in r] for r in df.collect()]
    res = con.sql(sql)
    cols = res.columns
    want = [[norm(x) for x in r] for r in res.fetchall()]
    assert list(df.columns) == list(cols), (df.columns, cols)
    assert len(got) == len(want), (len(got), len(want))
    got.sort(key=lambda r: [_key(x) for x in r])
    want.sort(key=lambda r: [_key(x) for x in r])
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
