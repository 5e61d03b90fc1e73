"""Intermediate tables, kept where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from careplan.session import COMPRESSION, fresh_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return it read back.

    What was computed is then read, not computed again, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
