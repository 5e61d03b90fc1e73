"""Declared-schema reads and the key ranges of parallel database reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careplan.sources import jdbc, tables


def test_key_ranges_cover_every_value_once(spark):
    # Made-up ids on and around the range borders, plus NULL and non-hex text.
    ids = ["0", "00ff", "1", "1a", "9zz", "a", "aa", "f", "ff", "g", "A", "Z", "", " ", "é", None]
    df = spark.createDataFrame([(i,) for i in ids], "user_id string")
    preds = jdbc.key_ranges("user_id", jdbc.HEX_BORDERS)
    hits = df.select("user_id", *[F.expr(p).cast("int").alias(f"p{i}") for i, p in enumerate(preds)])
    for row in hits.collect():
        assert sum(v or 0 for v in list(row)[1:]) == 1, row["user_id"]


def test_declared_schema_rejects_missing_and_mistyped_columns(spark):
    good = spark.createDataFrame([("d1", "flu")], "disease_id string, name string")
    assert tables.conform(good, "diseases").columns == ["disease_id", "name"]
    with pytest.raises(tables.SchemaMismatch, match="diseases.*name"):
        tables.conform(spark.createDataFrame([("d1",)], "disease_id string"), "diseases")
    with pytest.raises(tables.SchemaMismatch, match="stats.*matchedRules"):
        tables.conform(spark.createDataFrame([("p", "x", 1, "ready")],
                                             "checkuppackage_id string, matchedRules string, "
                                             "generatedRules int, status string"), "stats")


def test_extra_profile_columns_pass_through(spark, sf0001):
    users = tables.read_table(spark, sf0001, "users").withColumn("bmi", F.lit(21.5))
    assert "bmi" in tables.conform(users, "users").columns
    assert "extra" not in tables.conform(
        spark.createDataFrame([("d", "n", 1)], "disease_id string, name string, extra int"),
        "diseases").columns


def test_integer_widths_are_conformed(spark):
    df = spark.createDataFrame([("p", 3, 2, "ready")],
                               "checkuppackage_id string, matchedRules bigint, generatedRules short, "
                               "status string")
    out = tables.conform(df, "stats")
    assert dict(out.dtypes) == {"checkuppackage_id": "string", "matchedRules": "int",
                                "generatedRules": "int", "status": "string"}
