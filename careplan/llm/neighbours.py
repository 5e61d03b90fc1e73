"""Nearest neighbours of many query vectors, with vantage-point trees per shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


@dataclass
class Node:
    """A vantage point and the distances from it to the nearer and the farther half."""

    point: np.ndarray
    inner_most: float
    outer_least: float
    inner: Node | np.ndarray
    outer: Node | np.ndarray


def distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points - point).sum(axis=-1))


def build(points: np.ndarray, rows: np.ndarray, leaf: int, rng: np.random.Generator) -> Node | np.ndarray:
    """A tree over ``points[rows]``; a leaf is an array of row numbers.

    Halves are cut by order, not by value, so equal vectors never make a lopsided tree.
    """
    if len(rows) <= leaf:
        return rows
    point = points[rng.choice(rows)]
    far = distances(points[rows], point)
    order = np.argsort(far, kind="stable")
    half = len(rows) // 2
    return Node(point, far[order[half - 1]], far[order[half]],
                build(points, rows[order[:half]], leaf, rng), build(points, rows[order[half:]], leaf, rng))


class Search:
    """The ``k`` nearest rows of one shard for each query of a block."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, factor: float):
        self.points, self.ids, self.queries, self.own, self.factor = points, ids, queries, own, factor
        self.near = np.full((len(queries), k), np.inf)
        self.near_ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(self, node: Node | np.ndarray, active: np.ndarray) -> None:
        """Search a subtree for the ``active`` queries, each one's likelier half first.

        A half is left out when even its closest possible member, by the triangle inequality, would be
        farther than the worst neighbour found so far, divided by ``factor``.
        """
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            for at in range(0, len(active), 64):
                self._compare(node, active[at:at + 64])
            return
        far = distances(self.queries[active], node.point)
        inside = far - node.inner_most <= node.outer_least - far
        for first in (True, False):
            for side, child, gap in ((inside, node.inner, far - node.inner_most), (~inside, node.outer, node.outer_least - far)):
                chosen = side if first else ~side
                worst = self.near[active, -1] * (1 + 1e-9)
                self.visit(child, active[chosen & (gap * self.factor <= worst)])

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        far = distances(self.points[rows][None], self.queries[active][:, None])
        ids = np.broadcast_to(self.ids[rows], far.shape)
        far = np.where(ids == self.own[active][:, None], np.inf, far)
        far = np.concatenate([self.near[active], far], axis=1)
        ids = np.concatenate([self.near_ids[active], ids], axis=1)
        order = np.lexsort((ids, far))[:, :self.near.shape[1]]
        self.near[active] = np.take_along_axis(far, order, 1)
        self.near_ids[active] = np.take_along_axis(ids, order, 1)


def search_shard(shard: pd.DataFrame, block: pd.DataFrame, k: int, factor: float, leaf: int) -> pd.DataFrame:
    """The nearest of ``shard`` for each query of ``block``."""
    if shard.empty or block.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    shard = shard.sort_values("vec_id", ignore_index=True)
    points = np.stack(shard["vector"].to_numpy()).astype(np.float64)
    ids, own = shard["vec_id"].to_numpy(), block["query_id"].to_numpy()
    search = Search(points, ids, np.stack(block["vector"].to_numpy()).astype(np.float64), own, k, factor)
    search.visit(build(points, np.arange(len(points)), leaf, np.random.default_rng(1)), np.arange(len(own)))
    found = pd.DataFrame({"query_id": np.repeat(own, k), "vec_id": search.near_ids.ravel(), "score": search.near.ravel()})
    return found[np.isfinite(found["score"])]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` without null, empty or zero vectors and those with a component that is no number."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
            .where(~odd & F.exists("vector", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0,
            shard_rows: int = 8192, block_rows: int = 2048, leaf: int = 128) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance, itself left out.

    Vectors are dealt by hash into shards and queries into blocks. Each shard meets each block in a
    task of its own, which builds the shard's tree and searches it; the shards' nearest are then ranked.
    ``factor`` 1 searches exactly; a larger one skips more of the tree and may miss neighbours.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, empty, zero or hold a null
    or non-finite component take no part; only vectors of the query's own length are compared.
    Ties go to the smaller ``vec_id``. A query gets fewer rows if fewer candidates exist, and none if
    there are none; empty tables give an empty result. Rows that share a ``vec_id`` are one query, by the least of their
    vectors, and aren't matched with each other; as candidates each counts. Other columns are ignored.

    Returns ``query_id, rank, vec_id, score``.
    """
    points = usable(vectors)
    asked = usable(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    shards = points.count() // shard_rows + 1
    blocks = asked.count() // block_rows + 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    points = points.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = asked.select("*", every(shards).alias("shard"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
    keys = ["shard", "block", F.size("vector")]
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        lambda shard, block: search_shard(shard, block, k, factor, leaf), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
