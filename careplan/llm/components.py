"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan.llm.staging import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node that links lead to.

    Each node's neighbours are joined to the smallest of them, first the larger neighbours, then the
    smaller ones, until every component is a star around its smallest node. Minima are combined before
    each shuffle and neighbours are never gathered, so nodes with very many links do no harm.
    """
    links = staged(links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).selectExpr("a", "least(a, least) least")
        larger = both.where("b > a").join(least, "a").selectExpr("b a", "least b")
        links = staged(larger.where("a <> b").distinct(), "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        smaller = links.join(least, "a").selectExpr("b a", "least b").unionByName(least.selectExpr("a", "least b"))
        links = staged(smaller.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.selectExpr("a node", "b component").unionByName(links.selectExpr("b node", "b component").distinct())
