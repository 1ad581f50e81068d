"""Test helpers: data folders, DuckDB views over the input tables, bag comparison."""

from __future__ import annotations

import math
import os

import duckdb

INPUT_TABLES = [
    "population_rows",
    "country_records",
    "menu_snapshots",
    "order_details",
    "order_times",
    "landing_files",
    "landed_order_lines",
    "order_events",
]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data folders."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same_bag(df, con, sql, columns=None):
    """The Spark frame and the DuckDB query hold the same rows as a bag."""
    cols = columns or df.columns
    got = rows_of_spark(df, cols)
    want = rows_of_duck(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got {g}\nwant {w}"
