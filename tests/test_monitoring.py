"""Reviews and forecasts, worked by hand on a small catalog made up for the tests."""

from __future__ import annotations

import pytest

from careplan import schemas
from careplan.operators import monitoring
from careplan.plans import recommend
from careplan.sources.tables import Catalog
from rows import frame, member, ts


@pytest.fixture(scope="module")
def catalog(spark):
    guidelines = frame(spark, "guidelines", [
        {"examguideline_id": "g1", "status": schemas.PUBLISHED, "highriskexpression": "age >= 50", "lowriskexpression": "age < 50"},
        {"examguideline_id": "g2", "status": schemas.PUBLISHED, "highriskexpression": "age >= 50", "lowriskexpression": "age >"},
        {"examguideline_id": "g3", "status": "draft", "highriskexpression": "sex = 'f'", "lowriskexpression": None},
    ])
    solutions = frame(spark, "solutions", [
        {"examsolution_id": "s1", "examguideline_id": "g1", "riskType": "high", "examitem_id": "i1", "startage": 0, "endage": 60},
        {"examsolution_id": "s2", "examguideline_id": "g1", "riskType": "low", "examitem_id": "i1"},
        {"examsolution_id": "s3", "examguideline_id": "g3", "riskType": "high", "examitem_id": "i2", "startage": 0, "endage": 60},
        {"examsolution_id": "s4", "examguideline_id": "g3", "riskType": "high", "examitem_id": "i2"},
    ])
    exams = frame(spark, "exam_items", [{"examitem_id": "i1", "name": "blood"}, {"examitem_id": "i2", "name": "sight"}])
    return Catalog(guidelines, frame(spark, "diseases", []), solutions, frame(spark, "frequencies", []), exams)


@pytest.fixture(scope="module")
def people(spark):
    changed = ts("2024-01-15")
    return frame(spark, "users", [member("a", age=55, sex="F", lastModifiedOn=changed), member("b", age=70, sex="F", lastModifiedOn=changed),
                                  member("c", age=20, sex="M", lastModifiedOn=changed), member("d", age=None),
                                  member("e", age=52, lastModifiedOn=ts("1980-01-01"))])


def ruled(catalog, people, **options):
    rules = recommend.rule_catalog(catalog, **options)
    return rules, recommend.analyse_catalog_rules(rules, people)


def test_risks_of_each_member(catalog, people):
    found = {r["user_id"]: tuple(r)[1:] for r in monitoring.member_risk_summary(people, *ruled(catalog, people)).collect()}
    assert found == {"a": (2, 0, ["g1", "g2"]), "b": (2, 0, ["g1", "g2"]), "c": (0, 1, ["g1"]), "d": (0, 0, []), "e": (2, 0, ["g1", "g2"])}
    nothing = monitoring.member_risk_summary(people, *ruled(Catalog(catalog.guidelines.limit(0), catalog.diseases, catalog.solutions, catalog.frequencies,
                                                                    catalog.exam_items), people))
    assert {tuple(r)[1:3] for r in nothing.collect()} == {(0, 0)}


def test_match_rates_count_all_members(catalog, people):
    found = {(r["guideline_id"], r["riskType"]): (r["members"], r["matches"], r["match_rate"])
             for r in monitoring.guideline_match_rates(people, *ruled(catalog, people)).collect()}
    assert found == {("g1", "high"): (5, 3, 0.6), ("g1", "low"): (5, 1, 0.2), ("g2", "high"): (5, 3, 0.6)}


def test_demand_and_changes_cover_changed_members_only(spark, catalog, people):
    items = recommend.recommend_checkups(people, catalog)
    ids = {r["user_id"]: r["checkupitem_id"] for r in items.collect()}
    assert set(ids) == {"a", "c"}  # b is too old for the exam, d and e didn't change
    assert [tuple(r) for r in recommend.exam_demand(items).collect()] == [("blood", None, 2, 2)]
    current = frame(spark, "checkup_items", [{"checkupitem_id": ids["a"], "user_id": "a"}, {"checkupitem_id": "old", "user_id": "b"},
                                             {"checkupitem_id": "other", "user_id": "e"}])
    changes = {tuple(r) for r in recommend.recommendation_changes(people, current, catalog).collect()}
    assert changes == {("a", ids["a"], "kept"), ("b", "old", "removed"), ("c", ids["c"], "added")}


def test_preview_of_a_draft(catalog, people):
    rules, ruleset = ruled(catalog, people, only_drafts=True)
    found = {tuple(r) for r in monitoring.draft_guideline_preview(people, rules, catalog.guidelines, catalog.solutions, ruleset).collect()}
    assert ("g3", "draft", "high", 2, 3) in found  # a takes both exams, b only the one without an age limit
    assert {r[0] for r in found} == {"g3"}


def test_events_and_members_of_each_day(spark):
    rows = [{"event_id": i, "user_id": u, "lastModifiedOn": ts(at), "received_at": ts("2024-05-09")}
            for i, u, at in [(1, "a", "2024-05-01T00:00"), (1, "a", "2024-05-01T00:00"), (2, "a", "2024-05-01T23:59"), (3, "b", "2024-05-02T00:00")]]
    found = {str(r["day"]): (r["changes"], r["members_estimate"]) for r in monitoring.daily_changes(frame(spark, "profile_changes", rows)).collect()}
    assert found == {"2024-05-01": (2, 1.0), "2024-05-02": (1, 1.0)}
