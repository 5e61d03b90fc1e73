"""Day-by-day replay of the feed: results per day and independence from run grouping."""

from __future__ import annotations

import tempfile
from collections import Counter

from careplan import schemas
from careplan.plans import backfill
from careplan.sources.tables import Catalog, State
from compare import _norm
from rows import frame, member, ts


def rows_of(df):
    return Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())


def setup(spark):
    users = frame(spark, "users", [
        member("a", sex="F", age=48, lastModifiedOn=ts("2024-01-01"), lastEvaluatedOn=ts("2024-01-01")),
        member("b", sex="M", age=30, lastModifiedOn=ts("2024-01-01"), lastEvaluatedOn=ts("2024-01-01")),
    ])
    # Made-up changes over three days: a turns 50 on day two, b starts smoking on day three.
    changes = frame(spark, "profile_changes", [
        {"event_id": 1, "user_id": "a", "lastModifiedOn": ts("2024-03-01 08:00"), "received_at": ts("2024-03-01 08:00"), "age": 49},
        {"event_id": 2, "user_id": "a", "lastModifiedOn": ts("2024-03-02 09:00"), "received_at": ts("2024-03-02 09:00"), "age": 50},
        {"event_id": 2, "user_id": "a", "lastModifiedOn": ts("2024-03-02 09:00"), "received_at": ts("2024-03-02 09:00"), "age": 50},
        {"event_id": 3, "user_id": "b", "lastModifiedOn": ts("2024-03-03 10:00"), "received_at": ts("2024-03-03 10:00"), "tags": "smoker"},
        {"event_id": 4, "user_id": None, "lastModifiedOn": ts("2024-03-03 11:00"), "received_at": ts("2024-03-03 11:00"), "age": 99},
    ])
    guidelines = frame(spark, "guidelines", [
        {"examguideline_id": "g1", "status": schemas.PUBLISHED,
         "highriskexpression": "sex = 'F' and age >= 50", "lowriskexpression": None},
        {"examguideline_id": "g2", "status": schemas.PUBLISHED,
         "highriskexpression": "tags like '%smoker%'", "lowriskexpression": None},
    ])
    solutions = frame(spark, "solutions", [
        {"examsolution_id": "s1", "examguideline_id": "g1", "riskType": "high"},
        {"examsolution_id": "s2", "examguideline_id": "g2", "riskType": "high"},
    ])
    state = State(users=users, user_rules=frame(spark, "user_rules", []), stats=frame(spark, "stats", []),
                  packages=frame(spark, "packages", []), checkup_items=frame(spark, "checkup_items", []))
    catalog = Catalog(guidelines=guidelines, diseases=frame(spark, "diseases", []), solutions=solutions,
                      frequencies=frame(spark, "frequencies", []), exam_items=frame(spark, "exam_items", []))
    return state, catalog, changes


def test_replay_days_and_resume(spark):
    state, catalog, changes = setup(spark)
    whole = backfill.replay_daily_cycles(spark, state, catalog, changes, tempfile.mkdtemp())
    items = {(r["user_id"], r["solution_id"]) for r in whole.checkup_items.collect()}
    assert items == {("a", "s1"), ("b", "s2")}
    users = {r["user_id"]: (r["age"], r["tags"], _norm(r["lastEvaluatedOn"])) for r in whole.users.collect()}
    assert users["a"][0] == 50 and users["b"][1] == "smoker"
    assert users["a"][2] == _norm(ts("2024-03-03")) and users["b"][2] == _norm(ts("2024-03-04"))
    root = tempfile.mkdtemp()
    backfill.replay_daily_cycles(spark, state, catalog, changes, root, stop_after_days=1)
    backfill.replay_daily_cycles(spark, state, catalog, changes, root, stop_after_days=1)
    resumed = backfill.replay_daily_cycles(spark, state, catalog, changes, root)
    for t in schemas.STATE_TABLES:
        assert rows_of(getattr(resumed, t)) == rows_of(getattr(whole, t)), t
