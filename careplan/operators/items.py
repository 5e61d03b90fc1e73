"""Checkup items: building them from matched rules, merging, cleaning and attaching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan import schemas
from careplan.functions.columns import age_excluded, checkup_item_id, item_subgroup, packed_id, unpacked_id
from careplan.operators import merge
from careplan.operators.texts import ITEM_TEXTS, Texts
from careplan.session import fits_broadcast, now_lit, stored

ITEM_COLUMNS = schemas.columns(schemas.CHECKUP_ITEMS)
ITEM_IDS = ["checkupitem_id", "subgroup"]


def build_items(pairs: DataFrame, now, sysflag: str = "pending",
                package_id=None) -> DataFrame:
    """Shape one checkup item per (matched rule, exam solution) pair.

    ``pairs`` has ``rule_solutions`` columns. Ids are md5 hashes: the item id of member and
    solution, and the subgroup of rule, solution and the solution's subgroup.
    """
    pkg = F.lit(None).cast("string") if package_id is None else package_id
    return pairs.select(
        checkup_item_id(F.col("user_id"), F.col("examsolution_id")).alias("checkupitem_id"),
        item_subgroup(F.col("rule_id"), F.col("examsolution_id"), F.col("subgroup")).alias("subgroup"),
        F.col("examitem").alias("name"), "features", "frequency",
        F.lit(schemas.READY).alias("status"), "originate", "description",
        now_lit(now).alias("generatedtime") if not hasattr(now, "_jc") else now.alias("generatedtime"),
        F.lit(schemas.ROBOT).alias("worker"), F.lit(1).alias("revision"),
        F.lit(sysflag).alias("sysflag"), pkg.alias("checkuppackage_id"), "user_id",
        "concernedFactors", "disease_name", "riskType",
        F.col("examsolution_id").alias("solution_id"), "riskDefine", "startage", "endage")


def upsert_items(items: DataFrame, new_items: DataFrame) -> DataFrame:
    """Insert new items; an existing id only gains revisions and returns to 'pending'.

    New rows are first reduced to one per id (partial aggregation): the row with the
    smallest subgroup wins and ``n`` counts them all. A new id gets revision ``n``; an
    existing one keeps its values with revision = old (NULL as 0) + ``n``.

    Most ids occur once in both tables together. Their rows stay where they are, and only the others are shuffled.
    """
    met = F.xxhash64("checkupitem_id")
    ids = items.select(met.alias("__met")).union(new_items.select(met))
    again = stored(ids.groupBy("__met").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__met"), "repeated-items")
    if not fits_broadcast(again):
        return _merged_items(items, new_items)
    again = F.broadcast(again)

    def part(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(again, met == F.col("__met"), how)

    once = part(items, "left_anti").select(*ITEM_COLUMNS).unionByName(
        part(new_items, "left_anti").withColumn("revision", F.lit(1)).select(*ITEM_COLUMNS))
    return once.unionByName(_merged_items(part(items, "left_semi"), part(new_items, "left_semi")))


def _merged_items(items: DataFrame, new_items: DataFrame) -> DataFrame:
    """:func:`upsert_items` by one grouping and one join, which rows enter without their texts."""
    texts = Texts(ITEM_TEXTS, items, new_items)
    items, new_items = texts.apart(items), texts.apart(new_items)
    other = [c for c in items.columns if c not in ("checkupitem_id", "subgroup")]
    reduced = new_items.groupBy("checkupitem_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(F.struct(*["subgroup"] + other)).alias("__row"))
    source = reduced.select(
        "checkupitem_id", F.col("__row.subgroup").alias("subgroup"),
        *[F.col(f"__row.{c}").alias(c) for c in other if c != "revision"],
        F.col("__n").cast("int").alias("revision"))
    merged = merge.upsert(items, source, "checkupitem_id", {
        "revision": (F.coalesce(F.col("revision"), F.lit(0)) + merge.src("revision")).cast("int"),
        "sysflag": F.lit("pending"),
    })
    return texts.restored(merged).select(*ITEM_COLUMNS)


def items_with_age(items: DataFrame, users: DataFrame, keep_status: str = schemas.SELECTED) -> DataFrame:
    """Items open to cleaning (status set and not ``keep_status``) with the owner's age."""
    open_items = items.where(F.col("status").isNotNull() & (F.col("status") != F.lit(keep_status)))
    ages = users.select(F.col("user_id").alias("__owner"), "age")
    return open_items.join(ages, open_items["user_id"] == ages["__owner"], "left").select(
        "checkupitem_id", "user_id", "startage", "endage", "age")


def age_ineligible_items(items: DataFrame, users: DataFrame) -> DataFrame:
    """Unselected items whose inclusive age range excludes the owner's current age."""
    ages = users.select(F.col("user_id").alias("__owner"), "age")
    open_items = items.where(F.col("status").isNotNull() & (F.col("status") != F.lit(schemas.SELECTED)))
    j = open_items.join(ages, open_items["user_id"] == ages["__owner"], "inner")
    return j.where(age_excluded(F.col("startage"), F.col("endage"), F.col("age"))).select(
        "checkupitem_id", "user_id", "age", "startage", "endage")


def delete_ineligible(items: DataFrame, users: DataFrame) -> DataFrame:
    """The item table without age-ineligible unselected items; kept rows are unchanged.

    One left join of items to owners' ages and a negated filter, instead of computing
    the ineligible keys and anti-joining them back. Items meet their owners without their texts and with short ids.
    """
    ages = users.select(F.col("user_id").alias("__owner"), F.col("age").alias("__age")).hint("shuffle_hash")
    unselected = F.col("status").isNotNull() & (F.col("status") != F.lit(schemas.SELECTED))
    # Only these depend on an age; the others stay where they are.
    ranged = unselected & (F.col("startage").isNotNull() | F.col("endage").isNotNull())
    texts = Texts(ITEM_TEXTS, items)
    short = texts.apart(items.where(ranged)).withColumns({c: packed_id(F.col(c)) for c in ITEM_IDS})
    j = texts.restored(short.join(ages, F.col("user_id") == F.col("__owner"), "left")).withColumns(
        {c: unpacked_id(F.col(c)) for c in ITEM_IDS})
    drop = F.col("__owner").isNotNull() & age_excluded(F.col("startage"), F.col("endage"), F.col("__age"))
    return items.where(~ranged).select(*ITEM_COLUMNS).unionByName(j.where(~drop).select(*ITEM_COLUMNS))


def purge_items(items: DataFrame, changed: DataFrame) -> DataFrame:
    """Delete every item of every changed member, selected ones included (exact ids)."""
    return merge.delete_by_key(items, changed, "user_id")


def attach_items(items: DataFrame, owners: DataFrame, owner_column: str = "checkuppackage_id") -> DataFrame:
    """Items of the given owners get ``checkuppackage_id = user_id`` and sysflag 'done'.

    Few items belong to anyone else. So it is looked up who these others are, and no item is shuffled unless they are many.
    """
    keys = owners.select(F.col(owner_column).alias("user_id")).where(F.col("user_id").isNotNull())
    others = stored(items.select("user_id").distinct().join(keys, "user_id", "left_anti").select(F.col("user_id").alias("__other")), "other-owners")
    if fits_broadcast(others):
        found = items.join(F.broadcast(others), F.col("user_id") == F.col("__other"), "left")
        return merge.update_where(found, F.col("user_id").isNotNull() & F.col("__other").isNull(), {
            "checkuppackage_id": F.col("user_id"),
            "sysflag": F.lit(schemas.DONE),
        }).select(*items.columns)
    texts = Texts(ITEM_TEXTS, items)
    attached = merge.update_by_key(texts.apart(items), keys.distinct().hint("shuffle_hash"), "user_id", {
        "checkuppackage_id": F.col("user_id"),
        "sysflag": F.lit(schemas.DONE),
    })
    return texts.restored(attached).select(*items.columns)
