"""Joins in which very many rows may have the same key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def look_up(rows: DataFrame, found: DataFrame, key: str, row_id: Column) -> DataFrame:
    """``rows`` with the columns of ``found``, null for a ``key`` that it doesn't hold.

    ``found`` has one row per ``key``, a hexadecimal digest, with the number of its ``copies`` among ``rows``; it is
    read three times, so it should be a written table. A key with more than one in 1,000 of all copies is
    looked up in memory, and there are fewer than 1,000 of these. Their rows, and those without a key,
    are dealt by ``row_id``, so that no task gets all rows of a common key.
    """
    least = (found.agg(F.sum("copies").alias("n")).first()["n"] or 0) // 1000
    values = [c for c in found.columns if c not in (key, "copies")]
    hot = found.where(F.col("copies") > least).select(F.col(key).alias("hot_key"), F.struct(*values).alias("hot"))
    cold = found.where(F.col("copies") <= least).select(F.col(key).alias("cold_key"), F.struct(*values).alias("cold"))
    place = F.when(F.col("hot").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(F.concat(F.lit("~"), F.xxhash64(row_id).cast("string")))
    return (rows.join(F.broadcast(hot), F.col(key) == F.col("hot_key"), "left").withColumn("place", place)
            .join(cold, F.col("place") == F.col("cold_key"), "left")
            .select(*rows.columns, *[F.coalesce(f"hot.{c}", f"cold.{c}").alias(c) for c in values]))
