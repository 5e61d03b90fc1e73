"""Comparing a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["users", "profile_changes", "user_rules", "checkup_items", "packages", "stats", "app_users",
          "guidelines", "diseases", "solutions", "frequencies", "exam_items"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def duck_rows(base: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in row) for row in df.collect())


def diff(spark_df, base: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(base, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark {scols} vs sql {dcols}"
    if srows == drows:
        return None
    only_s = list((srows - drows).elements())[:limit]
    only_d = list((drows - srows).elements())[:limit]
    return (f"rows differ: spark {sum(srows.values())}, sql {sum(drows.values())}; "
            f"only spark {only_s}; only sql {only_d}")
