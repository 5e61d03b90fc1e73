"""Rows of rules and items travel without their texts.

Most of a stored rule or item is text that guidelines and exams gave it, so few combinations of texts
stand in very many rows. A join or grouping that moves such rows moves one number in place of the texts and
looks the texts up afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan.session import BROADCAST_MAX_ROWS, fits_broadcast, stored

NUMBER = "__texts"
RULE_TEXTS = ["guideline_id", "originate", "description", "concernedfactors", "riskDefine", "disease_name", "riskType",
              "ruleExpression"]
ITEM_TEXTS = ["name", "features", "frequency", "originate", "description", "concernedFactors", "disease_name", "riskType",
              "solution_id", "riskDefine", "startage", "endage"]


class Texts:
    """The combinations of ``columns`` in ``tables``, numbered. If they are too many to broadcast, rows keep their texts."""

    def __init__(self, columns: list[str], *tables: DataFrame):
        self.columns = columns
        found = reduce(DataFrame.union, [t.select(*columns).distinct() for t in tables]).distinct()
        # One more than may be broadcast is enough to see that they are too many.
        self.numbered = stored(found.limit(BROADCAST_MAX_ROWS + 1).withColumn(NUMBER, F.monotonically_increasing_id()), "texts")
        self.few = fits_broadcast(self.numbered)

    def _named(self, prefix: str) -> DataFrame:
        return F.broadcast(self.numbered.select(*[F.col(c).alias(prefix + c) for c in self.numbered.columns]))

    def apart(self, rows: DataFrame) -> DataFrame:
        """``rows`` with one number in place of the texts."""
        if not self.few:
            return rows
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in self.columns])
        return rows.join(self._named("__of_"), same).select(
            *[c for c in rows.columns if c not in self.columns], F.col(f"__of_{NUMBER}").alias(NUMBER))

    def restored(self, rows: DataFrame, prefix: str = "") -> DataFrame:
        """``rows`` with the texts again, after the other columns; the names of number and texts begin with ``prefix``."""
        return rows.join(self._named(prefix), prefix + NUMBER, "left").drop(prefix + NUMBER) if self.few else rows
