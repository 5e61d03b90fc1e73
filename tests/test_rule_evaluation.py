"""Rule predicates stored as text: verdicts, invalid texts and the table-wide OR scope."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careplan.functions.rule_text import operator_outside_quotes
from careplan.operators import evaluate
from careplan.plans import stages
from careplan.sources.tables import State
from rows import frame, member


def test_operator_outside_quotes():
    assert operator_outside_quotes("sex = 'F' || sex = 'M'") == "||"
    assert operator_outside_quotes("age > 40 && sex = 'M'") == "&&"
    assert operator_outside_quotes("tags like '%a||b%'") is None
    assert operator_outside_quotes('tags = "x&&y" and age > 1') is None
    assert operator_outside_quotes("tags = 'it''s' or age > 1") is None
    assert operator_outside_quotes("tags = 'a\\'b' || age > 1") == "||"


@pytest.fixture()
def people(spark):
    return frame(spark, "users", [
        member("a", sex="F", age=50, height=160, weight=70, tags="Smoker"),
        member("b", sex="m", age=30, height=0, weight=80),
        member("c", sex=" F", age=None),
        member("A", sex="M", age=90),
    ])


def rule(rule_id, user_id, text, status="pending", sysflag="toMatch"):
    return {"rule_id": rule_id, "user_id": user_id, "guideline_id": "g", "ruleExpression": text,
            "status": status, "sysflag": sysflag}


def verdicts_of(spark, people, rules, or_scope="member"):
    state = State(users=people, user_rules=frame(spark, "user_rules", rules),
                  stats=frame(spark, "stats", []), packages=frame(spark, "packages", []),
                  checkup_items=frame(spark, "checkup_items", []))
    verdict, ruleset, pending = stages.verdicts(state, or_scope)
    return {r["rule_id"]: r["status"] for r in verdict.collect()}, ruleset, pending


def test_verdicts_follow_the_member_row(spark, people):
    got, ruleset, _ = verdicts_of(spark, people, [
        rule("r1", "a", "sex = 'f' and age >= 50"),        # case-insensitive compare
        rule("r2", "b", "sex = 'M'"),                       # 'm' equals 'M'
        rule("r3", "c", "sex = 'F'"),                       # leading space counts
        rule("r4", "b", "weight * 10000 / (height * height) >= 28"),  # x/0 is NULL
        rule("r5", "a", "weight * 10000 / (height * height) >= 27"),
        rule("r6", "c", "age > 1"),                         # NULL age
        rule("r7", "zz", "1 = 1"),                          # missing member
        rule("r8", "a", None),                              # NULL expression
        rule("r9", "a", "tags like '%smoker%'"),
        rule("r10", "A", "user_id = 'a'"),                  # ids compare without case too
        rule("r11", "a", "age > 1", status="match", sysflag="toGenerate"),  # not pending
    ])
    assert got == {"r1": "match", "r2": "match", "r3": "dismatch", "r4": "dismatch", "r5": "match",
                   "r6": "dismatch", "r7": "dismatch", "r8": "dismatch", "r9": "match",
                   "r10": "match"}


def test_invalid_texts_get_no_verdict_and_are_reported(spark, people):
    texts = ["", "   ", "age >", "bmi >= 28", "sex = 'F' || sex = 'M'", "age > 40 && sex = 'M'", "age"]
    got, ruleset, pending = verdicts_of(
        spark, people, [rule(f"r{i}", "a", t) for i, t in enumerate(texts)] + [rule("ok", "a", "age > 1")])
    assert got == {"ok": "match"}
    report = {r["ruleExpression"]: (r["reason"], r["rules"])
              for r in evaluate.invalid_report(pending, ruleset).collect()}
    assert report == {"": ("empty", 1), "   ": ("empty", 1), "age >": ("invalid", 1),
                      "bmi >= 28": ("invalid", 1), "sex = 'F' || sex = 'M'": ("operator", 1),
                      "age > 40 && sex = 'M'": ("operator", 1), "age": ("invalid", 1)}


def test_table_scope_lets_a_top_level_or_see_every_member(spark, people):
    rules = [rule("r1", "b", "age > 95 or tags like '%smoker%'"),   # a is a smoker
             rule("r2", "b", "age > 95 and tags like '%smoker%'"),
             rule("r3", "zz", "age > 95 or age >= 90")]              # A is 90, zz is missing
    member_scope, _, _ = verdicts_of(spark, people, rules, "member")
    table_scope, _, _ = verdicts_of(spark, people, rules, "table")
    assert member_scope == {"r1": "dismatch", "r2": "dismatch", "r3": "dismatch"}
    assert table_scope == {"r1": "match", "r2": "dismatch", "r3": "match"}


def test_letter_case_of_compared_strings_changes_no_verdict(spark, people):
    base = [rule("r1", "a", "sex = 'F'"), rule("r2", "b", "sex in ('M', 'x')"),
            rule("r3", "a", "tags like '%SMOKER%'")]
    lower = [dict(r, ruleExpression=r["ruleExpression"].lower()) for r in base]
    upper = [dict(r, ruleExpression=r["ruleExpression"].upper().replace("SEX", "sex").replace(
        "TAGS", "tags").replace("LIKE", "like").replace(" IN ", " in ")) for r in base]
    assert verdicts_of(spark, people, base)[0] == verdicts_of(spark, people, lower)[0] \
        == verdicts_of(spark, people, upper)[0]


def test_registered_functions_resolve_by_name(spark, people):
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION body_mass(w INT, h INT) RETURNS DOUBLE "
              "RETURN try_divide(w * 10000.0, h * h)")
    got, _, _ = verdicts_of(spark, people, [rule("r1", "a", "body_mass(weight, height) >= 27"),
                                            rule("r2", "b", "body_mass(weight, height) >= 27")])
    assert got == {"r1": "match", "r2": "dismatch"}


def test_brute_force_agrees_on_stored_rules(spark, sf001):
    """Every pending rule of the test tables, checked one expression at a time."""
    from careplan.sources.tables import read_state
    from careplan.session import ansi_off
    state = read_state(spark, sf001)
    verdict, ruleset, pending = stages.verdicts(state)
    got = {r["rule_id"]: r["status"] for r in verdict.collect()}
    frame_ = evaluate.evaluation_frame(state.users, ["user_id"])
    matching = {}
    for text in ruleset.valid_texts:
        with ansi_off(spark):
            ids = frame_.where(F.coalesce(F.expr(text), F.lit(False))).select(
                evaluate.KEY_PREFIX + "user_id").collect()
        matching[text] = {r[0] for r in ids}
    expected = {}
    for r in pending.collect():
        text = r["ruleExpression"]
        if text is not None and text not in ruleset.numbers:
            continue
        hit = text is not None and r["user_id"] in matching[text]
        expected[r["rule_id"]] = "match" if hit else "dismatch"
    assert got == expected
    assert len(ruleset.invalid) > 0


def test_comments_and_quoted_brackets_stay_inside_their_own_rule(spark, people):
    texts = ["age >= 50 -- members of fifty and over",
             "tags = 'a) or (1 = 1'",
             "/* block */ sex = 'm'",
             "weight > 75"]
    got, _, _ = verdicts_of(spark, people, [
        rule(f"r{i}{u}", u, t) for i, t in enumerate(texts) for u in ("a", "b")])
    assert got == {"r0a": "match", "r0b": "dismatch", "r1a": "dismatch", "r1b": "dismatch",
                   "r2a": "dismatch", "r2b": "match", "r3a": "dismatch", "r3b": "match"}

    ruleset = evaluate.analyse(evaluate.evaluation_frame(people, []), texts)
    assert not ruleset.invalid
    h = evaluate.hits(people, ruleset, ["user_id"], chunk_size=2)
    text_of = {n: t for t, n in ruleset.numbers.items()}
    pairs = {(r["user_id"], text_of[r[evaluate.EXPR_NO]]) for r in h.collect()}
    assert pairs == {("a", texts[0]), ("A", texts[0]), ("b", texts[2]), ("A", texts[2]),
                     ("b", texts[3])}


def test_a_star_is_not_a_predicate_and_leaves_its_batch_intact(spark, people):
    texts = ["age > 40", "*", "sex = 'm'", "age +", "weight"]
    ruleset = evaluate.analyse(evaluate.evaluation_frame(people, []), texts)
    assert sorted(ruleset.valid_texts) == ["age > 40", "sex = 'm'"]
    assert set(ruleset.invalid) == {"*", "age +", "weight"}
    assert ruleset.invalid["weight"][1].startswith("not a boolean predicate")


def test_groups_of_texts_give_the_verdicts_of_one_group(spark, people):
    texts = [f"age >= {a} {j} weight < {w}" for a in (0, 30, 50, 90) for j in ("and", "or") for w in (66, 71, 81)]
    texts += ["sex = 'f'", "tags like '%SMOKER%'", "weight / height > 0", None, "age >"]
    rows = [rule(f"{m}{i}", m, t) for m in ("a", "b", "c", "A", "zz") for i, t in enumerate(texts)]
    rules = frame(spark, "user_rules", rows)
    ruleset = evaluate.analyse(evaluate.evaluation_frame(people.limit(0), []), texts)

    def judged(**options):
        found = evaluate.judge_rules(rules, people, ruleset, **options)
        assert found.columns == [*rules.columns, evaluate.VERDICT]
        return {r["rule_id"]: (r["ruleExpression"], r["status"], r[evaluate.VERDICT]) for r in found.collect()}

    one = judged()
    assert len(one) == len(rows) and one["a0"][2] == "dismatch" and one["a1"][2] == "match" and one["a28"][2] is None
    for size in (1, 7):
        assert judged(group_size=size) == one
    assert judged(or_scope="table", group_size=7) == judged(or_scope="table")


def test_every_member_meets_every_catalog_rule(spark, people):
    rules = spark.createDataFrame(
        [("g1", "high", "sex = 'f'"), ("g1", "low", "age > 40"), ("g2", "high", None), ("g2", "low", "age >"), ("g3", "high", "age > 40")],
        "guideline_id string, riskType string, ruleExpression string")
    ruleset = evaluate.analyse(evaluate.evaluation_frame(people.limit(0), []), evaluate.distinct_texts(rules))
    found = {tuple(r) for r in evaluate.evaluate_catalog(people, rules, ruleset).collect()}
    expected = {(m, g, r): "dismatch" for m in "abcA" for g, r in (("g1", "high"), ("g1", "low"), ("g2", "high"), ("g3", "high"))}
    expected |= {(m, g, r): "match" for m, g, r in (("a", "g1", "high"), ("a", "g1", "low"), ("a", "g3", "high"), ("A", "g1", "low"), ("A", "g3", "high"))}
    assert found == {(*k, v) for k, v in expected.items()}
    none = evaluate.analyse(evaluate.evaluation_frame(people.limit(0), []), [])
    assert {r["status"] for r in evaluate.evaluate_catalog(people, rules.where("ruleExpression IS NULL"), none).collect()} == {"dismatch"}


def test_match_counts_read_the_members_once(spark, people):
    texts = ["age > 40", "age > 20 and sex = 'm'", "weight = 65", "1 = 1", "`Age` > 80"]
    ruleset = evaluate.analyse(evaluate.evaluation_frame(people.limit(0), []), texts)
    assert set(ruleset.named_columns(people.columns)) == {"age", "sex", "weight"}
    many = people.union(people)
    counts = {r[evaluate.EXPR_NO]: r["matches"] for r in evaluate.match_counts(many, ruleset).collect()}
    assert {t: counts[n] for t, n in ruleset.numbers.items()} == {"age > 40": 4, "age > 20 and sex = 'm'": 4, "weight = 65": 4, "1 = 1": 8, "`Age` > 80": 2}
    assert evaluate.distinct_profiles(many, ruleset).count() == 4
