"""Keyed updates: the upsert on awkward rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from careplan.operators import merge


def rows(df):
    return Counter(tuple(r[c] for c in sorted(df.columns)) for r in df.collect())


def test_upsert_handles_nulls_repeats_and_conflicts(spark):
    schema = "k string, v int, note string"
    # Target with a NULL key, a repeated key and a stored NULL value.
    target = spark.createDataFrame(
        [("a", 1, "old"), ("b", None, "old"), ("b", 5, "twin"), (None, 7, "nokey"), ("c", 3, "old")],
        schema)
    # Source: one conflict on a repeated key, one on a NULL value, a new key, a NULL key.
    source = spark.createDataFrame(
        [("b", 10, "new"), ("c", 20, "new"), ("d", 30, "new"), (None, 40, "new")], schema)
    on_match = {"v": F.coalesce(F.col("v"), F.lit(0)) + merge.src("v")}
    assert rows(merge.upsert(target, source, "k", on_match)) == Counter({
        ("a", "old", 1): 1, ("b", "old", 10): 1, ("b", "twin", 15): 1, (None, "nokey", 7): 1,
        ("c", "old", 23): 1, ("d", "new", 30): 1, (None, "new", 40): 1})

