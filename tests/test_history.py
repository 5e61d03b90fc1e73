"""Profile versions, risk periods, replacement queries and rules after a change of the catalog."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from careplan import jobs, schemas
from careplan.operators import history
from careplan.plans import stages
from careplan.sources.tables import read_catalog, read_state
from rows import frame, member, ts


def rows_of(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def change(event: int, user: str | None, on: str | None, **values) -> dict:
    return {"event_id": event, "user_id": user, "lastModifiedOn": on and ts(on), "received_at": ts("2024-06-01"), **values}


def test_versions_carry_the_newest_value_sent(spark):
    users = frame(spark, "users", [member("a", age=30, sex=None, lastModifiedOn=ts("2024-01-01")), member("b", age=5)])
    feed = [change(1, "a", "2024-01-02T08:00", weight=70), change(2, "a", "2024-01-02T09:00", age=31),
            change(3, "a", "2024-01-02T09:00", age=32), change(3, "a", "2024-01-02T09:00", age=32),
            change(4, "a", "2024-03-01"), change(5, "a", "2023-12-31", age=99),
            change(6, None, "2024-02-01", age=1), change(7, "x", "2024-02-01", age=1), change(8, "a", None, age=1)]
    got = history.profile_history(users, frame(spark, "profile_changes", feed))
    seen = {(r["user_id"], str(r["valid_from"])[:16], str(r["valid_to"])[:16], r["age"], r["weight"], r["sex"])
            for r in got.withColumns({c: F.col(c).cast("string") for c in ("valid_from", "valid_to")}).collect()}
    assert seen == {("a", "2024-01-01 00:00", "2024-01-02 08:00", 30, 65, None), ("a", "2024-01-02 08:00", "2024-01-02 09:00", 30, 70, None),
                    ("a", "2024-01-02 09:00", "2024-03-01 00:00", 32, 70, None), ("a", "2024-03-01 00:00", "None", 32, 70, None),
                    ("b", "1990-01-01 00:00", "None", 5, 65, None)}


def test_periods_join_versions_that_follow_each_other(spark):
    hits = spark.createDataFrame([("a", "g", "high", start, end) for start, end in ((1, 2), (2, 5), (7, 8), (8, None))] + [("a", "g", "low", 5, 7)],
                                 "user_id string, guideline_id string, riskType string, valid_from int, valid_to int")
    assert {tuple(r)[2:] for r in history.matched_periods(hits).collect()} == {("high", 1, 5), ("high", 7, None), ("low", 5, 7)}


def test_last_versions_are_the_merged_members(spark, sf0001):
    merged = jobs.merge_profile_changes(spark, sf0001)
    fields = ["user_id", *schemas.CHANGE_FIELDS]
    last = jobs.profile_history(spark, sf0001).where("valid_to is null")
    assert rows_of(last.select(*fields, F.col("valid_from").alias("lastModifiedOn"))) == rows_of(merged.select(*fields, "lastModifiedOn"))


def test_lasting_periods_are_the_present_matches(spark, sf0001):
    lasting = (jobs.risk_periods(spark, sf0001).where("ended_on is null").groupBy("user_id")
               .agg(F.count_if(F.col("riskType") == "high").alias("high"), F.count_if(F.col("riskType") == "low").alias("low")))
    from careplan.operators import monitoring
    from careplan.plans import recommend
    rules, users = recommend.rule_catalog(read_catalog(spark, sf0001)), jobs.merge_profile_changes(spark, sf0001)
    now = monitoring.member_risk_summary(users, rules, recommend.analyse_catalog_rules(rules, users))
    assert lasting.count() > 0
    assert rows_of(lasting.selectExpr("user_id", "int(high) high_matches", "int(low) low_matches")) == rows_of(
        now.where("high_matches + low_matches > 0").drop("guideline_ids"))


BUILT_IN_EXAMS = jobs.USABLE_EXAMS.partition("WHERE")[0].replace("\nJOIN", "\nLEFT JOIN")


def test_built_in_queries_as_replacements_change_nothing(spark, sf0001):
    twice = "SELECT * FROM users UNION ALL SELECT * FROM users"
    assert rows_of(jobs.match_with_replacement_query(spark, sf0001, member_query=twice)) == rows_of(jobs.match_pending_rules(spark, sf0001))
    assert rows_of(jobs.generate_with_replacement_query(spark, sf0001, solution_query=BUILT_IN_EXAMS)) == rows_of(
        jobs.generate_checkup_items(spark, sf0001))


def test_members_left_out_match_nothing(spark, sf0001):
    before = jobs.pending_rules(spark, sf0001).select("rule_id")
    got = jobs.match_with_replacement_query(spark, sf0001, member_query="SELECT * FROM users WHERE false").join(before, "rule_id")
    assert {r[0] for r in got.select("status").distinct().collect()} <= {schemas.DISMATCH, schemas.PENDING}


@pytest.mark.parametrize("statuses, expected", [(["dismatch", "match"], "match"), (["dismatch", "dismatch"], "dismatch")])
def test_one_match_among_several_verdicts_counts(spark, sf0001, statuses, expected):
    rule = jobs.pending_rules(spark, sf0001).orderBy("rule_id").first()["rule_id"]
    sql = " UNION ALL ".join(f"SELECT user_id, rule_id, '{s}' status FROM user_rules WHERE rule_id = '{rule}'" for s in statuses)
    assert jobs.run_step_with_query(spark, sf0001, "match", sql).where(F.col("rule_id") == rule).first()["status"] == expected


def test_stored_rules_follow_the_catalog(spark, sf0001):
    state, catalog = read_state(spark, sf0001), read_catalog(spark, sf0001)
    users = frame(spark, "users", [member("a"), member("b")])
    wanted = stages.expand_rules(users.where("user_id = 'a'"), stages.risk_rules(catalog.guidelines, catalog.diseases), ts("2020-01-01"))
    fresh = wanted.withColumns({"status": F.lit("match"), "worker": F.lit("w")}).orderBy("rule_id").collect()
    edited, kept = fresh[0].asDict() | {"ruleExpression": "age > 1000"}, [r.asDict() for r in fresh[2:]]
    withdrawn = edited | {"rule_id": "gone"}
    stored = frame(spark, "user_rules", [edited, withdrawn, *kept])
    got = {r["rule_id"]: r for r in stages.align_rules(stored, users, catalog, ts("2025-01-01")).collect()}
    assert set(got) == {r["rule_id"] for r in fresh}
    again, new = got[fresh[0]["rule_id"]], got[fresh[1]["rule_id"]]
    assert (again["status"], again["worker"], again["createdOn"]) == (schemas.PENDING, "w", fresh[0]["createdOn"])
    assert again["ruleExpression"] == fresh[0]["ruleExpression"] and again["modifiedOn"] != fresh[0]["modifiedOn"]
    assert (new["status"], new["worker"]) == (schemas.PENDING, None)
    assert all(got[r["rule_id"]].asDict() == r for r in kept)
    assert state.user_rules.columns == list(new.asDict())


def test_a_second_recheck_changes_nothing(spark, sf0001):
    state, catalog = read_state(spark, sf0001), read_catalog(spark, sf0001)
    once = jobs.recheck_after_catalog_change(spark, sf0001)
    assert once.count() > 0
    twice, _ = stages.match(state.replace(user_rules=stages.align_rules(once, state.users, catalog, None)), None)
    assert rows_of(twice.user_rules) == rows_of(once)
