"""Streams over the change feed equal their batch form, also across a restart."""

from __future__ import annotations

import dataclasses
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from careplan.operators import members
from careplan.sources.tables import Catalog, State, read_catalog, read_table
from compare import _norm
from rows import frame, member, ts


def rows_of(df):
    return Counter(tuple(_norm(r[c]) for c in sorted(df.columns)) for r in df.collect())


def change(event_id, user_id, at, **values):
    return {"event_id": event_id, "user_id": user_id, "lastModifiedOn": at and ts(at), "received_at": ts("2024-07-01"), **values}


def test_events_of_a_busy_account_are_dealt_to_several_tasks(spark):
    rows = [change(i, "busy", "2024-05-01", age=i) for i in range(60)] + [change(100 + i, u, "2024-05-01", age=1) for i, u in enumerate(["x", "zz", None])]
    changes = frame(spark, "profile_changes", rows)
    owners = frame(spark, "users", [member("busy", weight=80), member("x", weight=50), member("idle")]).select(F.col("user_id").alias("__owner"), F.col("weight").alias("kilos"))
    for how, more in (("inner", []), ("left", [(101, None), (102, None)])):
        joined = members.with_members(changes, owners, how, most=10)
        assert sorted((r["event_id"], r["kilos"]) for r in joined.collect()) == [(i, 80) for i in range(60)] + [(100, 50)] + more
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = (members.with_members(changes, owners, "inner", most=10).where("user_id = 'busy'")
                 .groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 1


def test_joining_members_counts_no_changes_again(spark, capsys):
    changes = frame(spark, "profile_changes", [change(i, "x", "2024-05-01", age=i) for i in range(3)])
    owners = frame(spark, "users", [member("x", weight=50)]).select(F.col("user_id").alias("__owner"), F.col("weight").alias("kilos"))
    joined = members.with_members(changes, owners, "inner")
    joined.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Aggregate" not in plan
    assert [r["kilos"] for r in joined.collect()] == [50] * 3
