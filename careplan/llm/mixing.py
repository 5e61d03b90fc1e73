"""Mixing sources to target weights, by exact word budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careplan.llm.staging import staged

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_epochs: int) -> DataFrame:
    """Words that the mix should take of each source: ``source, source_size, target``.

    Sources, by code point with null last, get ``weights`` in turn. Together they take
    ``share`` of all words. No source gives more than ``most_epochs`` times its size; what
    it can't give is shared by the others by weight. One row per source is handled here,
    never rows of documents.

    With sources in the order of ``limit / weight``, those that reach their limit come
    first, so the level (words per unit of weight) is the highest that any source would see if
    exactly those before it had reached theirs.
    """
    in_turn = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(in_turn) - 1, F.lit(len(weights)))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (turn + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * most_epochs))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    left = F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = F.max("level").over(everywhere)
    return (sources.withColumn("level", left / weight_left)
            .select("source", "source_size",
                    F.least(level * F.col("weight"), F.col("limit").cast("double")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most_epochs: int = 2, seed: int = 17, docs_per_range: int = 5_000) -> DataFrame:
    """How many words the mix takes of each document, repeats counted.

    Within its source each document has a random place, given by a hash of ``doc_id``.
    Whole passes over the source are taken while the budget lasts; the last pass stops at
    the exact word, so only one document of a source is taken in part. Places are cut
    into ranges: sums per range give each range its start, and running sums are made
    only within a range, so no task ever holds a whole source.

    A null text has no words and nothing is taken of it; a null source is a source. Rows
    that repeat a ``doc_id`` count as documents of their own. An empty table gives an
    empty result. Columns other than ``doc_id, text, source`` are ignored.

    Returns ``doc_id, size, source, source_size, target, taken``; runs agree for one ``seed``.
    """
    size = F.coalesce(F.regexp_count(docs["text"], F.lit(WORDS)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(docs["doc_id"], F.lit(seed)), 2)
    sizes = staged(docs.select(docs["doc_id"].alias("doc_id"), docs["source"].alias("source"),
                               size.alias("size"), place.alias("place")), "mix-sizes")
    ranges = sizes.count() // docs_per_range + 1
    width = 2**62 // ranges + 1
    sizes = sizes.withColumn("range", F.expr(f"place div {width}L"))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")))
    within = (Window.partitionBy("source", "range").orderBy("place", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sizes.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))

    targets = source_targets(sizes, weights, share, most_epochs)
    p, s, t = placed.alias("p"), starts.alias("s"), targets.alias("t")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("start") - F.col("offset")
    return (p.join(s, F.expr("p.source <=> s.source and p.range = s.range"))
            .join(t, F.expr("p.source <=> t.source"))
            .select("p.doc_id", "size", "p.source", "source_size", "target",
                    (passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).alias("taken")))
