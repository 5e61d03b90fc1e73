"""From raw documents to packed training windows, in five stages.

``run(spark, folder)`` applies ``STAGES`` to the folder's ``documents`` table. Each stage takes the documents that
the one before kept, as written to the shared work folder, and all but the last return them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplan.llm.exact_dedup import SPACES, find_copies, sha256
from careplan.llm.mixing import mix_sources
from careplan.llm.packing import pack_documents
from careplan.llm.quality import row_key, score_quality
from careplan.llm.queries import table, tokenizer
from careplan.llm.shingle_join import ShingleJoin
from careplan.llm.staging import staged


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id``, null included, is among those of ``kept``."""
    ids = kept.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the folder's labels, doesn't reject.

    Each row is judged by its own text, also where rows have no ``doc_id`` or share one.
    """
    good = (score_quality(docs, table(spark, folder, "labels")).where("predicted = 1")
            .select(F.col("doc_id").alias("good_id"), F.col("row_key").alias("good_key")).distinct())
    return docs.join(good, docs["doc_id"].eqNullSafe(good["good_id"]) & (row_key(docs) == good["good_key"]), "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside: the longest, then the one with the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text together, so that each text stays once also where rows
    have no ``doc_id`` or share one.
    """
    kept = find_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest")).distinct()
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"].alias("id"), sha256(F.regexp_replace(text, SPACES, "")).alias("digest"),
                       F.struct(F.length(text), F.struct("*").alias("whole")).alias("row"))
    copies = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi")
    return copies.groupBy("id", "digest").agg(F.max("row").alias("row")).select("row.whole.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near copies, the document with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay; those that share one are one document.
    """
    return only(docs, ShingleJoin().classes(docs).where("component_id <=> doc_id"))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, whole: none, one or two times.

    The one document per source in which the budget ends is taken once more if at least half of it is in the
    budget. Documents without words add nothing to a mix and leave.
    Rows are told apart by ``doc_id`` and text together; those that repeat both are taken as often as the one taken most.
    """
    texts = docs.select(row_key(docs).alias("doc_id"), docs["text"], docs["source"])
    times = (mix_sources(texts).select(F.col("doc_id").alias("mixed"), F.round(F.col("taken") / F.nullif("size", F.lit(0))).cast("int").alias("times"))
             .where("times > 0").groupBy("mixed").agg(F.max("times").alias("times")))
    mixed = docs.join(times, row_key(docs) == times["mixed"])
    return mixed.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(1), times["times"])).alias("time")).drop("time")


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, in pieces placed in training windows."""
    return pack_documents(docs, tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_by_source),
    ("pack", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
