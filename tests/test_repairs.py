"""Bad rule texts, times outside UTC, empty tables and streamed cycles without news."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from careplan import jobs, schemas
from careplan.operators import evaluate, members
from careplan.session import absent_path
from careplan.sources.tables import conform, read_catalog, read_state, table_row_counts
from rows import frame, member, ts

BAD = ["age > 40 years", "explode(array(true))", "row_number() over (order by age) > 1", "null", "age > 1) or (true"]


def test_a_bad_rule_text_is_listed_and_the_others_go_on(spark):
    profiles = frame(spark, "users", [member("a", age=50)])
    rules = evaluate.analyse(evaluate.evaluation_frame(profiles, ["user_id"]), BAD + ["age > 40 -- years", "age > 60"])
    assert set(rules.invalid) == set(BAD)
    assert all(message for _, message in rules.invalid.values())
    counts = {r[evaluate.EXPR_NO]: r["matches"] for r in evaluate.match_counts(profiles, rules).collect()}
    assert counts == {rules.numbers["age > 40 -- years"]: 1}


def test_delay_counts_whole_seconds(spark):
    changed = dt.datetime(2024, 1, 1, 0, 0, 0, 900_000, dt.timezone.utc)
    feed_rows = [{"event_id": 1, "user_id": "a", "lastModifiedOn": changed, "received_at": changed + dt.timedelta(milliseconds=200)}]
    users = frame(spark, "users", [member("a", lastEvaluatedOn=ts("2024-02-01"))])
    assert [r["delay_seconds"] for r in members.late_changes(frame(spark, "profile_changes", feed_rows), users).collect()] == [0]


def test_times_without_a_zone_are_utc_in_any_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        whole = frame(spark, "app_users", [{"user_id": "a"}]).selectExpr(
            "user_id", "username", "channel", "timestamp_ntz'2024-05-01 12:00:00' registered_on")
        assert conform(whole, "app_users").selectExpr("unix_seconds(registered_on)").first()[0] == ts("2024-05-01T12:00").timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_tables_are_counted(spark, tmp_path):
    for name in ("stats", "diseases"):
        frame(spark, name, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {tuple(r) for r in table_row_counts(spark, str(tmp_path), ["stats", "diseases"]).collect()} == {("stats", 0), ("diseases", 0)}


def test_only_a_missing_path_counts_as_absent(spark, tmp_path):
    with absent_path():
        spark.read.json(str(tmp_path / "none"))
    with pytest.raises(AnalysisException), absent_path():
        spark.sql("select nothing from nowhere")


def test_new_versions_are_written(spark, sf0001, tmp_path):
    merged = jobs.merge_profile_changes(spark, sf0001, str(tmp_path))
    assert merged.columns == schemas.columns(schemas.USERS)
    assert spark.read.parquet(str(tmp_path / "users.parquet")).count() == merged.count()
    bad = spark.read.parquet(str(tmp_path / "quarantined_changes.parquet"))
    assert bad.count() == jobs.quarantined_changes(spark, sf0001).count() > 0
    for job in (jobs.onboard_new_users, jobs.onboard_registered_users):
        assert all("/packages-" in f for f in job(spark, sf0001).inputFiles())


def test_changes_that_cannot_apply_are_kept_beside_the_recommendations(spark, sf0001, tmp_path):
    assert jobs.recommend_after_changes(spark, sf0001, folder=str(tmp_path)).count() > 0
    reasons = {r[0] for r in spark.read.parquet(str(tmp_path / "quarantined_changes.parquet")).select("reason").distinct().collect()}
    assert reasons and reasons <= {"null_user", "null_timestamp", "unknown_member"}
