"""The vectors with the greatest inner products with many query vectors, found through coarse approximations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score long"
EXACT = 1 << 53  # integers below are exact as doubles
LONG = np.iinfo(np.int64)


def as_matrix(vectors: pd.Series) -> np.ndarray:
    """Integer vectors as doubles, or as Python integers where an inner product might not be exact as a double."""
    made = np.stack(vectors.to_numpy())
    largest = max(-int(made.min()), int(made.max()), 1) if made.size else 1
    return made.astype(np.float64 if largest * largest * made.shape[1] < EXACT // 4 else object)


class ApproximationFile:
    """Vectors, and the cell of a regular grid in which each lies: ``cells`` steps between the extremes of every dimension.

    A cell is one small number a dimension. As all cells are of one size, a query's inner product with a vector
    exceeds that with its cell's lowest corner by between ``least`` and ``most``, which depend on the query alone.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, cells: int):
        self.points, self.ids = points, ids
        self.low = points.min(axis=0)
        self.step = (points.max(axis=0) - self.low) // cells + 1
        self.cell = ((points - self.low) // self.step).astype(np.float32 if points.dtype == np.float64 else object)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, at_once: int = 256) -> tuple[list, list, list]:
        """``query_id, vec_id, score`` of each query's ``k`` best, its own row left out."""
        found: tuple[list, list, list] = ([], [], [])
        for at in range(0, len(queries), at_once):
            asked = queries[at:at + at_once]
            corner = self._corners(asked)
            least = np.minimum(asked, 0) @ (self.step - 1)
            most = np.maximum(asked, 0) @ (self.step - 1)
            for i, query in enumerate(asked):
                ids, scores = self._best(query, own[at + i], corner[i], least[i], most[i], k)
                found[0].extend([own[at + i]] * len(ids))
                found[1].extend(ids)
                found[2].extend(scores)
        return found

    def _corners(self, asked: np.ndarray) -> np.ndarray:
        """Each query's inner product with the lowest corner of each vector's cell."""
        scaled = asked * self.step
        exact = self.points.dtype == np.float64 and np.abs(scaled).sum(axis=1).max(initial=0) * self.cell.max(initial=0) < 1 << 24
        product = scaled.astype(np.float32) @ self.cell.T if exact else scaled @ self.cell.astype(self.points.dtype).T
        return product + (asked @ self.low)[:, None]

    def _best(self, query: np.ndarray, own: int, corner: np.ndarray, least, most, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Read exact vectors, the best bound first, until no other can come among the ``k`` best."""
        rows = np.flatnonzero(self.ids != own)
        if len(rows) > k:
            bound = np.sort(np.partition(corner[rows], len(rows) - k)[len(rows) - k:])[0] + least
            rows = rows[corner[rows] + most >= bound]
        rows = rows[np.argsort(-corner[rows], kind="stable")]
        ids, scores, size = self.ids[:0], query[:0], 4 * k
        while len(rows):
            ids = np.concatenate([ids, self.ids[rows[:size]]])
            scores = np.concatenate([scores, self.points[rows[:size]] @ query])
            order = np.lexsort((ids, -np.unique(scores, return_inverse=True)[1]))[:k]
            ids, scores, rows = ids[order], scores[order], rows[size:]
            if len(rows) and len(ids) == k and corner[rows[0]] + most < scores[-1]:
                break
            size *= 2
        return ids, scores


def search_shard(shard: pd.DataFrame, block: pd.DataFrame, k: int, cells: int) -> pd.DataFrame:
    """The best of ``shard`` for each query of ``block``."""
    if shard.empty or block.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    points, queries = as_matrix(shard["vector"]), as_matrix(block["vector"])
    if points.dtype != queries.dtype or (points.dtype == np.float64 and np.abs(points).max() * np.abs(queries).max() * points.shape[1] >= EXACT // 4):
        points, queries = (np.vectorize(int, otypes=[object])(x) for x in (points, queries))
    query_id, vec_id, score = ApproximationFile(points, shard["vec_id"].to_numpy(), cells).search(queries, block["query_id"].to_numpy(), k)
    return pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": [min(max(int(x), LONG.min), LONG.max) for x in score]})


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component ``x`` as ``floor(scale * x)``; rows with unusable vectors are left out."""
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~odd)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector")))


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, cells: int = 64,
                 shard_rows: int = 16_384, block_rows: int = 2048) -> DataFrame:
    """Each query's ``k`` vectors with the greatest inner products, itself left out; nothing is missed.

    Components are scaled and rounded down to integers, so that scores are exact. Vectors are dealt by hash into shards
    and queries into blocks, and each shard meets each block in a task of its own. It scans the cells in which the vectors
    lie, which bound all scores from both sides, and reads exact vectors from the best bound on until the ``k``
    best are certain. The shards' best are then ranked. More ``cells`` bring closer bounds.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, empty or hold a null or non-finite component take
    no part; only vectors of the query's own length are compared. Rows that share a ``vec_id`` are one query, by the least of their
    vectors, and aren't matched with each other; as candidates each counts.
    Ties go to the smaller ``vec_id``. Scores beyond 64 bits become the nearest long. A query gets fewer rows if fewer
    candidates exist; empty tables give an empty result. Other columns are ignored.

    Returns ``query_id, rank, vec_id, score``.
    """
    points = scaled(vectors, scale)
    asked = scaled(queries, scale).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    shards = points.count() // shard_rows + 1
    blocks = asked.count() // block_rows + 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    points = points.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = asked.select("*", every(shards).alias("shard"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
    keys = ["shard", "block", F.size("vector")]
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        lambda shard, block: search_shard(shard, block, k, cells), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
