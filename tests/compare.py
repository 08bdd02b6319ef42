"""Row-multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from callboard.jobs.reference_sql import reference_sql

TABLES = ("agency_event", "common_event", "evcom", "un_hi", "hot_board", "triggers")


def duck_rows(location: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, location: str, name: str, digits: int = 6) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(location, name)
    assert s_cols == d_cols, f"{name}: columns {s_cols} != {d_cols}"
    s = Counter(tuple(_norm(v, digits) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v, digits) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).elements())[:5]
        only_d = list((d - s).elements())[:5]
        raise AssertionError(
            f"{name}: {sum(s.values())} spark rows vs {sum(d.values())} reference rows;\n"
            f" only in spark: {only_s}\n only in reference: {only_d}"
        )
    return sum(s.values())
