"""The five stages of a checkup cycle as functions from state to state.

Each stage reads the tables the previous one wrote and returns new versions; none
mutates anything. ``now`` is one explicit timestamp for the whole cycle. A stage only
rewrites the tables it changes, and updates that depend on the row alone are row-local
(no join); updates that depend on another table are one key join each.

prepare   changed members -> reset packages, purge items, stamp, write pending rules
match     pending rules -> verdict per rule, stamp members
generate  matched rules -> items, counters, claimed and completed rules, stamps
clean     unselected items outside the owner's age range are deleted
release   counters -> package readiness, stats status, stamps, items attached
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan import schemas
from careplan.operators import evaluate, items as item_ops, members, merge, packages as pkg_ops
from careplan.operators.catalog import rule_solutions, solution_catalog, solution_levels
from careplan.operators.rules import (
    changed_users, expand_rules, ids_read, is_consumed, is_pending, level_and_guideline, matched_rules, risk_rules)
from careplan.operators.texts import RULE_TEXTS, Texts
from careplan.session import broadcast_if_small, now_lit
from careplan.sources.tables import Catalog, State

STAGES = ["prepare", "match", "generate", "clean", "release"]

# Tables each stage rewrites; the others keep their previous version.
WRITES = {
    "prepare": ["users", "user_rules", "packages", "checkup_items"],
    "match": ["users", "user_rules"],
    "generate": ["users", "user_rules", "stats", "checkup_items"],
    "clean": ["checkup_items"],
    "release": ["users", "stats", "packages", "checkup_items"],
}


@dataclass
class StageReport:
    """Side results of a stage: invalid rule expressions found while matching."""
    invalid_rules: DataFrame | None = None
    notes: dict = field(default_factory=dict)


def upsert_rules(user_rules: DataFrame, changed: DataFrame, rules: DataFrame, now, refresh: bool = False) -> DataFrame:
    """Insert the fresh rules of changed members; existing ids only go back to (pending, toMatch, modifiedOn=now).

    With ``refresh`` an existing rule also takes the fresh expression and texts. Stored rules are found by the
    member and rule that their ids name, so fresh rules, which are far more, are made last and never shuffled.
    """
    on_match = {
        "status": F.lit(schemas.PENDING),
        "sysflag": F.lit(schemas.TO_MATCH),
        "modifiedOn": now_lit(now),
    }
    taken = ["ruleExpression", "originate", "description", "concernedfactors", "riskDefine", "disease_name"] if refresh else []
    on_match |= {c: merge.src(c) for c in taken}
    published = broadcast_if_small(rules.select(level_and_guideline().alias("rule"), *taken))
    again = (ids_read(user_rules).join(published, "rule").join(changed.select("user_id"), "user_id", "left_semi")
             .select("rule_id", *taken))
    fresh = expand_rules(changed, rules, now, user_rules).where(F.col("rule_id").isNotNull())
    if refresh:
        return merge.update_by_key(user_rules, again.hint("shuffle_hash"), "rule_id", on_match).unionByName(fresh)
    texts = Texts(RULE_TEXTS, user_rules)
    stored = merge.update_by_key(texts.apart(user_rules), again.hint("shuffle_hash"), "rule_id", on_match)
    return texts.restored(stored).select(*user_rules.columns).unionByName(fresh)


def prepared_members(state: State, catalog: Catalog, now) -> DataFrame:
    """The members as :func:`prepare` stamps them."""
    any_published = risk_rules(catalog.guidelines, catalog.diseases).limit(1).count() > 0
    stamps = ["lastEvaluatedOn"] + (["lastPreparedOn"] if any_published else [])
    return members.stamp_where(state.users, changed_users_condition(), now, stamps, status="prepared" if any_published else None)


def prepare(state: State, catalog: Catalog, now, refresh: bool = False) -> State:
    """Reset packages and items of changed members and write their pending rules.

    The changed set is taken from the input users before any stamp is written.
    """
    changed = changed_users(state.users).select("user_id")
    rules = risk_rules(catalog.guidelines, catalog.diseases)
    packages = pkg_ops.reset_packages(state.packages, changed, now)
    items = item_ops.purge_items(state.checkup_items, changed)
    user_rules = upsert_rules(state.user_rules, changed, rules, now, refresh)
    return state.replace(users=prepared_members(state, catalog, now), user_rules=user_rules, packages=packages, checkup_items=items)


def align_rules(user_rules: DataFrame, users: DataFrame, catalog: Catalog, now) -> DataFrame:
    """Stored rules brought in line with the published guidelines, for every member that has any.

    Missing rules are added and withdrawn ones leave. A rule whose text changed starts again as pending but
    keeps its ``createdOn`` and ``worker``; all others stay as they are, verdicts included.
    """
    owners = users.join(user_rules.select("user_id"), "user_id", "left_semi")
    expected = expand_rules(owners, risk_rules(catalog.guidelines, catalog.diseases), now)
    texts = Texts(RULE_TEXTS, user_rules, expected)
    stored = texts.apart(user_rules)
    stored = stored.select(*[F.col(c).alias(f"__old_{c}") for c in stored.columns])
    both = texts.apart(expected).join(stored, F.col("rule_id") == F.col("__old_rule_id"), "left")
    same = F.col("__old_ruleExpression").eqNullSafe(F.col("ruleExpression"))
    known = F.col("__old_rule_id").isNotNull()
    return texts.restored(texts.restored(both), "__old_").select(*[
        F.when(known & (F.lit(c in ("createdOn", "worker")) | same), F.col(f"__old_{c}")).otherwise(F.col(c)).alias(c)
        for c in user_rules.columns])


def changed_users_condition():
    return F.col("lastModifiedOn") > F.col("lastEvaluatedOn")


def verdicts(state: State, or_scope: str = "member", extra_texts: list[str] | None = None):
    """Verdicts of the pending rules and the checked rule set they were judged with."""
    pending = state.user_rules.where(is_pending())
    frame = evaluate.evaluation_frame(state.users.limit(0), ["user_id"])
    ruleset = evaluate.analyse(frame, evaluate.distinct_texts(pending) + (extra_texts or []))
    return evaluate.evaluate_stored(pending, state.users, ruleset, or_scope), ruleset, pending


def record_verdicts(user_rules: DataFrame, verdict: DataFrame) -> DataFrame:
    """Pending rules take their verdict and flag 'toGenerate'; the rest stay unchanged.

    Pending and other rules are split by a row-local condition; only the pending part
    meets the verdicts (key-unique on rule_id), and the parts are unioned back.
    """
    pend = is_pending()
    pending = user_rules.where(pend)
    rest = user_rules.where(~F.coalesce(pend, F.lit(False)))
    v = verdict.select("rule_id", F.col("status").alias("verdict"))
    updated = merge.update_by_key(pending, v, "rule_id", {
        "status": merge.src("verdict"),
        "sysflag": F.lit(schemas.TO_GENERATE),
    })
    return rest.unionByName(updated)


def judged_rules(user_rules: DataFrame, users: DataFrame, ruleset: evaluate.RuleSet,
                 or_scope: str = "member") -> DataFrame:
    """The rule table with every pending, valid rule's verdict stored, in one join.

    Pending rules are split off by a row-local condition and judged against their
    members; their own columns ride along, so the verdict is written without joining
    the verdicts back. Other rules pass through untouched.
    """
    pend = is_pending()
    rest = user_rules.where(~F.coalesce(pend, F.lit(False)))
    judged = evaluate.judge_rules(user_rules.where(pend), users, ruleset, or_scope)
    has = F.col(evaluate.VERDICT).isNotNull()
    updated = judged.select(*[
        (F.when(has, F.col(evaluate.VERDICT)).otherwise(F.col("status")) if c == "status"
         else F.when(has, F.lit(schemas.TO_GENERATE)).otherwise(F.col("sysflag")) if c == "sysflag"
         else F.col(c)).alias(c)
        for c in user_rules.columns])
    return rest.unionByName(updated)


def any_row_verdicts(rules: DataFrame, profiles: DataFrame, ruleset: evaluate.RuleSet) -> DataFrame:
    """``rule_id, status`` where ``profiles`` may hold any number of rows per member.

    A rule matches if it holds for at least one of its member's rows.
    """
    judged = evaluate.evaluate_stored(rules, profiles, ruleset)
    matched = F.bool_or(F.col("status") == F.lit(schemas.MATCH))
    return judged.groupBy("rule_id").agg(
        F.when(matched, F.lit(schemas.MATCH)).otherwise(F.lit(schemas.DISMATCH)).alias("status"))


def checked_rules(state: State) -> tuple[DataFrame, evaluate.RuleSet]:
    """The pending rules and the checked set of their texts."""
    pending = state.user_rules.where(is_pending())
    frame = evaluate.evaluation_frame(state.users.limit(0), ["user_id"])
    return pending, evaluate.analyse(frame, evaluate.distinct_texts(pending))


def matched_members(state: State, pending: DataFrame, ruleset: evaluate.RuleSet, now) -> DataFrame:
    """The members as :func:`match` stamps them.

    Stamped are the owners of pending rules with a valid or NULL text: exactly those that
    receive a verdict, found without evaluating anything.
    """
    judged_owners = pending.where(ruleset.validity_column(F.col("ruleExpression"))).select("user_id")
    return members.stamp(state.users, judged_owners, now, "lastMatchedOn", "matched")


def match(state: State, now, or_scope: str = "member", profiles: DataFrame | None = None) -> tuple[State, StageReport]:
    """Give every pending rule with a valid expression a verdict; stamp judged members.

    With ``profiles`` rules are tested on those rows instead of the members' own.
    """
    pending, ruleset = checked_rules(state)
    if profiles is None:
        user_rules = judged_rules(state.user_rules, state.users, ruleset, or_scope)
    else:
        user_rules = record_verdicts(state.user_rules, any_row_verdicts(pending, profiles, ruleset))
    users = matched_members(state, pending, ruleset, now)
    report = StageReport(invalid_rules=evaluate.invalid_report(pending, ruleset))
    return state.replace(users=users, user_rules=user_rules), report


def complete_and_claim(user_rules: DataFrame, solutions: DataFrame) -> DataFrame:
    """Consumed matched rules: sysflag 'toRelease'; those with a solution also 'done'.

    The solution levels are catalog-sized and broadcast; no member-sized join.
    """
    levels = broadcast_if_small(solution_levels(solutions).withColumn("__has_solution", F.lit(True)))
    j = user_rules.join(levels, ["guideline_id", "riskType"], "left")
    consumed = is_consumed()
    return merge.update_where(j, consumed, {
        "sysflag": F.lit(schemas.TO_RELEASE),
        "status": F.when(F.col("__has_solution").isNotNull(), F.lit(schemas.DONE)).otherwise(
            F.col("status")),
    }).select(*schemas.columns(schemas.USER_RULES))


def complete_rules(user_rules: DataFrame, solutions: DataFrame) -> DataFrame:
    """Consumed rules with at least one solution become 'done'; flags stay."""
    levels = broadcast_if_small(solution_levels(solutions).withColumn("__has_solution", F.lit(True)))
    j = user_rules.join(levels, ["guideline_id", "riskType"], "left")
    return merge.update_where(j, is_consumed() & F.col("__has_solution").isNotNull(), {
        "status": F.lit(schemas.DONE)}).select(*schemas.columns(schemas.USER_RULES))


def claim_rules(user_rules: DataFrame) -> DataFrame:
    """Consumed matched rules get sysflag 'toRelease'; a row-local, idempotent update."""
    return merge.update_where(user_rules, is_consumed(), {"sysflag": F.lit(schemas.TO_RELEASE)})


def generated_members(state: State, now) -> DataFrame:
    """The members as :func:`generate` stamps them."""
    return members.stamp(state.users, matched_rules(state.user_rules), now, "lastGeneratedOn", "generated")


def generate(state: State, catalog: Catalog, now, exams: DataFrame | None = None) -> State:
    """Consume matched rules: items per solution, counters, claimed rules, stamps.

    ``exams``, in the shape of ``solution_catalog``, takes the place of the catalog's solutions.
    """
    solutions = catalog.solutions if exams is None else exams
    if exams is None:
        exams = solution_catalog(catalog.solutions, catalog.frequencies, catalog.exam_items)
    consumed = matched_rules(state.user_rules)
    stats = pkg_ops.count_rules(state.stats, consumed, ("matchedRules", "generatedRules"))
    items = item_ops.upsert_items(state.checkup_items, item_ops.build_items(rule_solutions(consumed, exams), now))
    user_rules = complete_and_claim(state.user_rules, solutions)
    return state.replace(users=generated_members(state, now), user_rules=user_rules, stats=stats, checkup_items=items)


def clean(state: State) -> State:
    """Delete unselected items whose inclusive age range excludes the owner's age."""
    return state.replace(checkup_items=item_ops.delete_ineligible(state.checkup_items, state.users))


def release(state: State, now) -> State:
    """Every counted package: readiness, stats status, member stamp, items attached."""
    stats = state.stats
    packages = pkg_ops.publish_packages(state.packages, stats, now)
    users = members.stamp(state.users, stats, now, "lastReleasedOn", "released",
                          member_column="checkuppackage_id")
    items = item_ops.attach_items(state.checkup_items, stats)
    return state.replace(users=users, stats=pkg_ops.refresh_stats(stats), packages=packages,
                         checkup_items=items)


def run_stage(name: str, state: State, catalog: Catalog, now, or_scope: str = "member"):
    """Run stage ``name``; returns (state, report)."""
    if name == "prepare":
        return prepare(state, catalog, now), StageReport()
    if name == "match":
        return match(state, now, or_scope)
    if name == "generate":
        return generate(state, catalog, now), StageReport()
    if name == "clean":
        return clean(state), StageReport()
    if name == "release":
        return release(state, now), StageReport()
    raise ValueError(f"unknown stage {name}")


def members_after(name: str, state: State, catalog: Catalog, now) -> DataFrame:
    """The members after a stage before release, for a run that has the stage's other tables already."""
    if name == "prepare":
        return prepared_members(state, catalog, now)
    if name == "match":
        return matched_members(state, *checked_rules(state), now)
    return generated_members(state, now) if name == "generate" else state.users
