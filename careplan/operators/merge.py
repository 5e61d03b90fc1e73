"""Keyed table updates as DataFrame-to-DataFrame operators.

Tables are immutable: each operator returns the next version of the target. Sources
are reduced to one row per key before they meet the target, so every join is
key-unique on the source side and cannot multiply target rows. Presence flags, not
``coalesce``, decide whether a key exists, so stored NULLs are never mistaken for
missing rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_PREFIX = "__src_"
IN_TARGET = "__in_target"
IN_SOURCE = "__in_source"


def src(column: str) -> Column:
    """The source side's value of ``column`` inside ``on_match`` / ``assignments``."""
    return F.col(SOURCE_PREFIX + column)


def present() -> Column:
    """TRUE on target rows whose key is in the source (inside ``update_by_key``)."""
    return F.col(IN_SOURCE).isNotNull()


def _prefixed(source: DataFrame) -> DataFrame:
    return source.select(*[F.col(f"`{c}`").alias(SOURCE_PREFIX + c) for c in source.columns],
                         F.lit(True).alias(IN_SOURCE))


def upsert(target: DataFrame, source: DataFrame, key: str,
           on_match: Mapping[str, Column]) -> DataFrame:
    """Insert source rows with new keys; on a key conflict change only ``on_match`` columns.

    ``source`` must hold one row per key and carry every target column. ``on_match``
    values may refer to target columns by name and source columns through :func:`src`.

    One full outer join on the key, whatever the sizes.
    """
    t = target.withColumn(IN_TARGET, F.lit(True))
    s = _prefixed(source.select(*target.columns))
    j = t.join(s, t[key] == s[SOURCE_PREFIX + key], "full_outer")
    cols = []
    for c in target.columns:
        kept = F.col(f"`{c}`")
        if c in on_match:
            kept = F.when(F.col(IN_SOURCE).isNotNull(), on_match[c]).otherwise(kept)
        cols.append(F.when(F.col(IN_TARGET).isNull(), src(c)).otherwise(kept).alias(c))
    return j.select(*cols)


def update_by_key(target: DataFrame, source: DataFrame, key: str | list[str],
                  assignments: Mapping[str, Column]) -> DataFrame:
    """Change ``assignments`` columns on target rows whose key is in ``source``; never insert.

    ``source`` holds the key column(s) and any columns the assignments read through
    :func:`src`; it must be unique on the key. One left join on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    s = _prefixed(source)
    cond = None
    for k in keys:
        c = target[k] == s[SOURCE_PREFIX + k]
        cond = c if cond is None else cond & c
    j = target.join(s, cond, "left")
    cols = []
    for c in target.columns:
        value = F.col(f"`{c}`") if c not in assignments else F.when(
            present(), assignments[c]).otherwise(target[c])
        cols.append(value.alias(c))
    return j.select(*cols)


def update_where(target: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Row-local update: change ``assignments`` where ``condition`` is TRUE; no join."""
    cols = []
    for c in target.columns:
        value = F.col(f"`{c}`")
        if c in assignments:
            value = F.when(F.coalesce(condition, F.lit(False)), assignments[c]).otherwise(value)
        cols.append(value.alias(c))
    return target.select(*cols)


def accumulate(target: DataFrame, deltas: DataFrame, key: str,
               increments: Mapping[str, str], defaults: Mapping[str, Column]) -> DataFrame:
    """Insert or increment counters: ``target[c] += deltas[d]`` per ``increments`` {c: d}.

    ``deltas`` is pre-aggregated here to one row per key (partial aggregation runs before
    the shuffle). New keys start from 0 plus the delta, with ``defaults`` for other columns.
    """
    agg = deltas.groupBy(key).agg(*[F.sum(d).alias(d) for d in set(increments.values())])
    t = target.withColumn(IN_TARGET, F.lit(True))
    s = _prefixed(agg)
    j = t.join(s, t[key] == s[SOURCE_PREFIX + key], "full_outer")
    types = dict(target.dtypes)
    cols = []
    for c in target.columns:
        if c == key:
            value = F.coalesce(F.col(f"`{c}`"), src(c))
        elif c in increments:
            value = (F.when(F.col(IN_TARGET).isNull(), F.lit(0)).otherwise(F.col(f"`{c}`"))
                     + F.coalesce(src(increments[c]), F.lit(0))).cast(types[c])
        else:
            value = F.when(F.col(IN_TARGET).isNull(), defaults.get(c, F.lit(None))).otherwise(
                F.col(f"`{c}`"))
        cols.append(value.cast(types[c]).alias(c))
    return j.select(*cols)


def insert_ignore(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Append source rows whose key is absent from the target; existing rows never change."""
    new = source.select(*target.columns).join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def delete_by_key(target: DataFrame, keys: DataFrame, key: str, source_key: str | None = None) -> DataFrame:
    """Remove target rows whose ``key`` equals a value of ``keys[source_key]`` exactly."""
    source_key = source_key or key
    k = keys.select(F.col(source_key).alias(SOURCE_PREFIX + key)).where(
        F.col(SOURCE_PREFIX + key).isNotNull())
    return target.join(k, target[key] == k[SOURCE_PREFIX + key], "left_anti")
