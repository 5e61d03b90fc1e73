"""Relational databases as source and sink of the checkup tables.

Reads are split into parallel key ranges given as predicates: every range but the
first is ``key >= lower`` and every range but the last is ``key < upper``, with one
more predicate for NULL keys. Consecutive ranges share their border with a strict and
a non-strict comparison, so under any total order of the database's collation each
row falls in exactly one range: nothing is lost or read twice. Writes go to a new
table and fail if it exists, so a table is never overwritten while it is read.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplan import schemas
from careplan.sources.tables import State, conform

# Borders splitting lowercase hexadecimal ids into 16 ranges by their first character.
HEX_BORDERS = list(string.hexdigits[1:16].lower())


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def key_ranges(column: str, borders: list[str]) -> list[str]:
    """Predicates covering every value of ``column`` exactly once, NULL included."""
    borders = sorted(set(borders))
    preds = []
    lower = None
    for upper in borders:
        cond = f"{column} < {_quote(upper)}"
        preds.append(cond if lower is None else f"{column} >= {_quote(lower)} AND {cond}")
        lower = upper
    preds.append(f"{column} >= {_quote(lower)}" if lower is not None else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_jdbc(spark: SparkSession, url: str, table: str, name: str = "users",
              key: str | None = None, borders: list[str] | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read ``table`` in parallel key ranges and check it against the declared schema."""
    key = key or schemas.KEYS[name]
    preds = key_ranges(key, HEX_BORDERS if borders is None else borders)
    df = spark.read.jdbc(url, table, predicates=preds, properties=properties or {})
    return conform(df, name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Write ``df`` whole into a new table; fails if the table already exists."""
    df.write.jdbc(url, table, mode="errorifexists", properties=properties or {})


def export_state(spark: SparkSession, state: State, url: str, prefix: str,
                 properties: dict | None = None) -> DataFrame:
    """Write the five state tables to new tables ``prefix + name``; rows read back per table."""
    rows = []
    for name in schemas.STATE_TABLES:
        target = prefix + name
        write_jdbc(getattr(state, name), url, target, properties)
        written = spark.read.jdbc(url, target, properties=properties or {}).count()
        rows.append((name, written))
    return spark.createDataFrame(rows, "table_name string, rows bigint").select(
        "table_name", F.col("rows").cast("bigint"))
