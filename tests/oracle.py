"""Compare a Spark result with DuckDB running a query's reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SURVEY_TABLES = ["survey_visits", "live_sightings", "carcass_finds", "survey_observers", "carcass_edits", "survey_reaches", "marked_fish"]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SURVEY_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in res.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets with equal column names, else a short description."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    if scols != dcols:
        return f"columns differ: spark={scols} duckdb={dcols}"
    if srows == drows:
        return None
    only_s = list((srows - drows).elements())[:limit]
    only_d = list((drows - srows).elements())[:limit]
    return (
        f"rows differ: spark {sum(srows.values())} duckdb {sum(drows.values())}\n"
        f"  only spark: {only_s}\n  only duckdb: {only_d}"
    )


def bag(df) -> Counter:
    """The rows of a DataFrame as a multiset (order and null placement ignored)."""
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())
