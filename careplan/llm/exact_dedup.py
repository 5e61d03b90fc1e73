"""Exact deduplication that no single large group of copies can slow down."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careplan.llm.staging import staged

SPACES = r"[\x20\x09-\x0D]+"


def sha256(content: Column) -> Column:
    return F.sha2(F.encode(content, "UTF-8"), 256)


def _best_by_content(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct content: its best copy and its number of copies.

    Each task first combines the copies it has read, then copies meet within their salt,
    and at last the winners of the salts meet. Grouping by the content beside its digest
    compares whole contents at every step.
    """
    salted = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id", "n_chars"), F.lit(salts)))
              .groupBy("digest", "content", "salt")
              .agg(F.min("rank").alias("best"), F.count(F.lit(1)).alias("copies")))
    return (salted.groupBy("digest", "content")
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))


def find_copies(docs: DataFrame, salts: int = 16,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Tell for every document which copy of its text stays.

    Two texts are equal when they are identical without their ASCII white space; a null
    text counts as empty. Of equal texts the one with the most characters stays, then the
    one with the smallest ``doc_id`` (a null ``doc_id`` comes last). Rows that repeat the
    staying ``doc_id`` with an equal text all count as kept. An empty table gives an
    empty result; columns other than ``doc_id`` and ``text`` are ignored.

    Returns ``doc_id, keep_id, group_size, kept, digest``. ``digest`` may be any function of the
    content: different contents with one digest are told apart.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    content = F.regexp_replace(text, SPACES, "")
    rows = docs.select(docs["doc_id"].alias("doc_id"), F.length(text).alias("n_chars"), content.alias("content"))
    rows = rows.withColumn("digest", digest(F.col("content"))).withColumn(
        "rank", F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))

    groups = staged(
        _best_by_content(rows, salts).groupBy("digest")
        .agg(F.count(F.lit(1)).alias("contents"), F.min("best").alias("best"), F.sum("copies").alias("copies")),
        "copy-groups")
    clear = groups.where("contents = 1").drop("contents")
    found = rows.select("doc_id", "digest").join(clear, "digest")
    clashing = groups.where("contents > 1").select("digest")
    if not clashing.isEmpty():
        clashed = rows.join(clashing, "digest", "left_semi")
        by_content = _best_by_content(clashed, salts)
        found = found.unionByName(
            clashed.select("doc_id", "digest", "content").join(by_content, ["digest", "content"]).drop("content"))
    return found.select("doc_id", F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                        F.col("best.doc_id").eqNullSafe(F.col("doc_id")).alias("kept"), "digest")
