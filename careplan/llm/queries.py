"""The corpus queries: each operator over its whole table, in a folder of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplan.llm import (conversations, exact_dedup, inner_products, language, mixing, neighbours, packing, periodic_runs, quality, repetitive_text,
                          shingle_join, substring_dedup, warc)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the folder. Python workers are told where this package lies, so that they find it too."""
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if (root := str(Path(__file__).parents[2])) not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer(folder: str | None = None, file: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_text()


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive the pages as WARC and tell what the archives hold of each."""
    records = warc.archive_pages(table(spark, base, "pages"))
    page = r"<urn:page:(.*)>"
    digest = F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1))
    return records.select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "content_length").alias("payload_bytes"),
        digest.alias("payload_digest"), "record_type",
        F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels that are not held out."""
    return quality.score_quality(table(spark, base, "documents"), table(spark, base, "labels"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each page's language, from its text, markup, address and host; the documents teach what languages look like."""
    return language.identify_languages(table(spark, base, "pages"), table(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in windows of at most 4096 tokens."""
    placed = packing.pack_documents(table(spark, base, "documents"), tokenizer())
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    return (mixing.mix_sources(table(spark, base, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = table(spark, base, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def best_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """The twenty vectors with the greatest inner products with every twentieth vector."""
    vectors = table(spark, base, "embeddings")
    return inner_products.best_matches(vectors, vectors.where("vec_id % 20 = 0"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For each document the copy that stays of its text."""
    return exact_dedup.find_copies(table(spark, base, "documents")).withColumnRenamed("digest", "text_sha256")


def later_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """Each document without the 20-word passages that occur earlier in the corpus."""
    cleaned = substring_dedup.remove_later_passages(table(spark, base, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, base: str) -> DataFrame:
    """Each document without the 200-byte strings that the corpus holds more than once."""
    cleaned = repetitive_text.remove_repeated_strings(table(spark, base, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, base: str) -> DataFrame:
    """Each document's class of near copies: shingles of five words, a similarity of 0.8 or more."""
    return shingle_join.ShingleJoin().classes(table(spark, base, "documents"))


def runs_collapsed(docs: DataFrame) -> DataFrame:
    """Each document's runs, the longest of them, and what is left once each run keeps its first period only."""
    found = periodic_runs.collapse_runs(docs)
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                           .when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("run", F.get(longest, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))


def line_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, joined by line feeds; its lines come together and in order, and aren't held."""
    def row(conversation, digest):
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([conversation], pa.int64()), "repaired_sha256": [digest.hexdigest()]})

    now, digest = None, None
    for batch in batches:
        for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
            if digest is None or conversation != now:
                if digest is not None:
                    yield row(now, digest)
                now, digest = conversation, sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
    if digest is not None:
        yield row(now, digest)


def repaired_conversations(rows: DataFrame, conversation_ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and the repaired text's digest of each listed conversation, also of those without rows."""
    found, left = conversations.repair_conversations(rows)
    lines = (left.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part")
             .select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")))
    digests = lines.mapInArrow(line_digests, "conv_id long, repaired_sha256 string")
    whole = conversation_ids.select("conv_id").distinct().join(found, "conv_id", "left").join(digests, "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return whole.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
