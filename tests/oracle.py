"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duck(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), places) for x in v.toArray())
    return v


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=sort_key)


def assert_same_rows(spark_df, base_dir: str, sql: str, places: int = 6):
    cols, expected = duck(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(expected, places)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
