"""Joins of rules and items move no texts between tasks, and lose none."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from careplan import schemas
from careplan.functions.columns import packed_id, unpacked_id
from careplan.operators import evaluate, items
from careplan.operators.texts import ITEM_TEXTS, Texts
from careplan.plans import stages
from rows import frame, member, ts

NOW = ts("2025-01-01")


@pytest.fixture(autouse=True)
def shuffled_joins(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled(df) -> str:
    """The columns that the plan of ``df`` moves between tasks."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return " ".join(re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan))


def test_fresh_rules_are_inserted_without_moving_them(spark):
    users = frame(spark, "users", [member("a"), member("a-high-b"), member("c")])
    guidelines = frame(spark, "guidelines", [
        {"examguideline_id": g, "status": schemas.PUBLISHED, "description": "new", "highriskexpression": "age > 1"} for g in ("g", "b-low-g")])
    stored = frame(spark, "user_rules", [
        {"rule_id": i, "user_id": "other", "description": "old", "status": schemas.DONE} for i in ("a-high-b-low-g", "c-low-g", "x-low-g", "odd")])
    rules = stages.risk_rules(guidelines, frame(spark, "diseases", []))
    after = stages.upsert_rules(stored, users.where("user_id <> 'a'").select("user_id"), rules, NOW)
    got = {r["rule_id"]: (r["description"], r["status"]) for r in after.collect()}
    fresh = {f"{u}-{level}-{g}" for u in ("a-high-b", "c") for level in ("high", "low") for g in ("g", "b-low-g")}
    kept = {"a-high-b-low-g": ("old", "pending"), "c-low-g": ("old", "pending"), "x-low-g": ("old", "done"), "odd": ("old", "done")}
    assert got == {i: ("new", "pending") for i in fresh} | kept and after.count() == len(got)
    assert "user_id" in shuffled(after) and "description" not in shuffled(after)


def test_rules_meet_their_members_without_texts(spark):
    users = frame(spark, "users", [member("a", age=5)])
    rules = frame(spark, "user_rules", [
        {"rule_id": str(i), "user_id": "a", "description": d, "ruleExpression": e} for i, (d, e) in enumerate([("x", "age > 1"), (None, "age > 9"), ("x", None)])])
    ruleset = evaluate.analyse(evaluate.evaluation_frame(users, ["user_id"]), evaluate.distinct_texts(rules))
    judged = evaluate.judge_rules(rules, users, ruleset)
    assert {tuple(r) for r in judged.select("rule_id", "description", "verdict").collect()} == {
        ("0", "x", "match"), ("1", None, "dismatch"), ("2", "x", "dismatch")}
    assert "user_id" in shuffled(judged) and "description" not in shuffled(judged)


def test_items_are_merged_cleaned_and_attached_without_texts(spark):
    old = frame(spark, "checkup_items", [
        {"checkupitem_id": i, "user_id": "a", "status": "ready", "features": f, "startage": s, "revision": 1} for i, f, s in [("1", "x", 50), ("2", None, None)]])
    new = frame(spark, "checkup_items", [
        {"checkupitem_id": i, "subgroup": g, "user_id": "a", "features": f} for i, g, f in [("2", "s", "y"), ("3", "t", "late"), ("3", "s", "first")]])
    merged = items.upsert_items(old, new)
    assert {(r["checkupitem_id"], r["features"], r["revision"]) for r in merged.collect()} == {("1", "x", 1), ("2", None, 2), ("3", "first", 2)}
    cleaned = items.delete_ineligible(old, frame(spark, "users", [member("a", age=5)]))
    assert [r["checkupitem_id"] for r in cleaned.collect()] == ["2"]
    attached = items.attach_items(old, frame(spark, "stats", [{"checkuppackage_id": "a"}]))
    assert {(r["checkuppackage_id"], r["features"]) for r in attached.collect()} == {("a", "x"), ("a", None)}
    for df in (merged, cleaned, attached):
        assert "features" not in shuffled(df)


@pytest.mark.parametrize("few", [True, False])
def test_items_stay_in_place_unless_ids_repeat(spark, monkeypatch, few):
    if not few:
        monkeypatch.setattr(items, "fits_broadcast", lambda df: False)
    old = frame(spark, "checkup_items", [
        {"checkupitem_id": i, "user_id": u, "features": "old", "revision": r} for i, u, r in [("1", "a", 4), ("2", "b", None), (None, None, 7)]])
    new = frame(spark, "checkup_items", [
        {"checkupitem_id": i, "subgroup": g, "user_id": "a", "features": "new", "revision": 1}
        for i, g in [("2", "s"), ("3", "s"), ("4", "s"), ("4", "t"), (None, "s")]])
    merged = items.upsert_items(old, new)
    assert sorted(map(str, merged.select("checkupitem_id", "features", "revision", "sysflag").toLocalIterator())) == sorted(
        f"Row(checkupitem_id={i!r}, features={f!r}, revision={r}, sysflag={s!r})" for i, f, r, s in [
            ("1", "old", 4, None), ("2", "old", 1, "pending"), (None, "old", 7, None), ("3", "new", 1, None), ("4", "new", 2, None),
            (None, "new", 1, None)])
    attached = items.attach_items(old, frame(spark, "stats", [{"checkuppackage_id": "a"}, {"checkuppackage_id": "c"}]))
    assert {tuple(r) for r in attached.select("user_id", "checkuppackage_id", "sysflag").collect()} == {
        ("a", "a", "done"), ("b", None, None), (None, None, None)}
    assert ("checkupitem_id" in shuffled(attached)) is not few


def test_ids_of_any_kind_come_back_from_their_bytes(spark):
    texts = ["ab12", "AB12", "abc", "", "no digits", "é0", "0" * 32, None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed_id(F.col("t")).alias("p"))
    got = rows.select("t", unpacked_id(F.col("p")).alias("u"), F.length("p").alias("n")).collect()
    assert [r["u"] for r in got] == texts and [r["n"] for r in got if r["t"] == "0" * 32] == [17]


def test_too_many_texts_stay_in_their_rows(spark, monkeypatch):
    monkeypatch.setattr("careplan.operators.texts.fits_broadcast", lambda df: False)
    rows = frame(spark, "checkup_items", [{"checkupitem_id": "1", "features": "x"}])
    texts = Texts(ITEM_TEXTS, rows)
    assert texts.restored(texts.apart(rows)).collect() == rows.collect()
