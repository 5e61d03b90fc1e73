"""Scalar column functions: ids, hashes and readiness labels.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
``F.concat`` propagates NULL, so a NULL part gives a NULL id rather than a shorter text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careplan import schemas


def rule_id(user_id: Column, risk_type: str | Column, guideline_id: Column) -> Column:
    """``user_id + '-high-' + guideline_id`` (or ``-low-``)."""
    risk = F.lit(risk_type) if isinstance(risk_type, str) else risk_type
    return F.concat(user_id, F.lit("-"), risk, F.lit("-"), guideline_id)


def checkup_item_id(user_id: Column, solution_id: Column) -> Column:
    """``md5(user_id + '-' + solution_id)``: one item per member and exam solution."""
    return F.md5(F.concat(user_id, F.lit("-"), solution_id))


def item_subgroup(rule_id_col: Column, solution_id: Column, subgroup: Column) -> Column:
    """``md5(rule_id + solution_id + subgroup)`` with no separators, NULL subgroup as ''."""
    return F.md5(F.concat(rule_id_col, solution_id, F.coalesce(subgroup, F.lit(""))))


def packed_id(text: Column) -> Column:
    """Bytes that stand for ``text``: half as many as its characters if these are lower-case hexadecimal digits."""
    digits = F.unhex(text)
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.lit(b"\1"), digits)).otherwise(
        F.concat(F.lit(b"\0"), text.cast("binary")))


def unpacked_id(packed: Column) -> Column:
    """The text that :func:`packed_id` was given."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\1"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def readiness(matched: Column, generated: Column) -> Column:
    """'inprocess' while some matched rule is not yet generated, else 'ready'."""
    return F.when(matched > generated, F.lit(schemas.IN_PROCESS)).otherwise(F.lit(schemas.READY))


def age_excluded(startage: Column, endage: Column, age: Column) -> Column:
    """TRUE only when the range test is TRUE; NULL bounds and ages never exclude."""
    return F.coalesce((startage > age) | (endage < age), F.lit(False))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
