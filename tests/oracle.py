"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb

TABLES = ["invoice_lines", "landing_files", "segment_centres", "prior_segments", "line_deliveries"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql, places=6, rel=1e-9):
    got = df.collect()
    want = con.execute(sql).fetchall()
    cols = df.columns
    want_cols = [d[0] for d in con.execute(sql).description]
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    g = sorted((tuple(_norm(v, places) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v, places) for v in r) for r in want), key=_key)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -places), (a, b)
            else:
                assert x == y, (a, b)
