"""Which exams should each changed member take now?

The stateless form of a whole cycle: changed members are evaluated on every published
rule of the catalog, hits meet the broadcast rule and solution catalogs, and exams
outside the member's age range are dropped. The plan is one scan of the member table
with narrow operators only: the rule and solution catalogs are broadcast after a size
check, so members are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careplan import schemas
from careplan.functions.columns import age_excluded, checkup_item_id, item_subgroup, rule_id
from careplan.operators import evaluate
from careplan.operators.catalog import solution_catalog
from careplan.operators.rules import changed_users, risk_rules
from careplan.session import broadcast_if_small, now_lit
from careplan.sources.tables import Catalog

ITEM_COLUMNS = schemas.columns(schemas.CHECKUP_ITEMS)


def rule_catalog(catalog: Catalog, include_drafts: bool = False, only_drafts: bool = False):
    """Published (or draft) rules with their rule numbers, and the checked rule set.

    Only the distinct rule texts of the catalog reach the driver.
    """
    rules = risk_rules(catalog.guidelines, catalog.diseases, include_drafts or only_drafts)
    if only_drafts:
        rules = rules.join(
            catalog.guidelines.where(~F.coalesce(F.col("status") == F.lit(schemas.PUBLISHED), F.lit(False)))
            .select(F.col("examguideline_id").alias("guideline_id")), "guideline_id", "left_semi")
    return rules


def analyse_catalog_rules(rules: DataFrame, profiles: DataFrame) -> evaluate.RuleSet:
    frame = evaluate.evaluation_frame(profiles.limit(0), [])
    return evaluate.analyse(frame, evaluate.distinct_texts(rules))


def numbered_rules(rules: DataFrame, ruleset: evaluate.RuleSet) -> DataFrame:
    """Rules with a valid text, tagged with their rule number (catalog-sized)."""
    spark = rules.sparkSession
    mapping = ruleset.mapping_frame(spark)
    return rules.join(mapping, "ruleExpression", "inner")


def member_rule_hits(profiles: DataFrame, rules: DataFrame, keys: list[str],
                     ruleset: evaluate.RuleSet | None = None) -> DataFrame:
    """``(keys..., rule columns...)`` for every profile row and catalog rule that is TRUE."""
    ruleset = ruleset or analyse_catalog_rules(rules, profiles)
    return with_rules(evaluate.hits(profiles, ruleset, keys), rules, ruleset)


def with_rules(hits: DataFrame, rules: DataFrame, ruleset: evaluate.RuleSet) -> DataFrame:
    """Rows that hold a rule number, with the columns of every catalog rule of that number instead."""
    return hits.join(broadcast_if_small(numbered_rules(rules, ruleset)), evaluate.EXPR_NO, "inner").drop(
        evaluate.EXPR_NO)


def items_for_profiles(profiles: DataFrame, catalog: Catalog, generated_at: Column,
                       extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Recommended items for the given profile rows, every row treated as changed.

    ``generated_at`` is a column or literal for ``generatedtime``; ``extra_keys`` are
    profile columns carried to the output (such as a change event id).
    """
    rules = rule_catalog(catalog)
    keys = ["user_id", "age", *extra_keys]
    profiles = profiles.withColumn("__cp_generated", generated_at)
    keys.append("__cp_generated")
    matched = member_rule_hits(profiles, rules, keys)
    solutions = solution_catalog(catalog.solutions, catalog.frequencies, catalog.exam_items).select(
        F.col("examguideline_id").alias("guideline_id"), "riskType", "examsolution_id", "subgroup",
        "startage", "endage", "features", "frequency", "examitem")
    pairs = matched.join(broadcast_if_small(solutions), ["guideline_id", "riskType"], "inner")
    kept = pairs.where(~age_excluded(F.col("startage"), F.col("endage"), F.col("age")))
    rid = rule_id(F.col("user_id"), F.col("riskType"), F.col("guideline_id"))
    return kept.select(
        *[F.col(k) for k in extra_keys],
        checkup_item_id(F.col("user_id"), F.col("examsolution_id")).alias("checkupitem_id"),
        item_subgroup(rid, F.col("examsolution_id"), F.col("subgroup")).alias("subgroup"),
        F.col("examitem").alias("name"), "features", "frequency",
        F.lit(schemas.READY).alias("status"), "originate", "description",
        F.col("__cp_generated").alias("generatedtime"), F.lit(schemas.ROBOT).alias("worker"),
        F.lit(1).alias("revision"), F.lit(schemas.DONE).alias("sysflag"),
        F.col("user_id").alias("checkuppackage_id"), "user_id",
        F.col("concernedfactors").alias("concernedFactors"), "disease_name", "riskType",
        F.col("examsolution_id").alias("solution_id"), "riskDefine", "startage", "endage")


def recommend_checkups(users: DataFrame, catalog: Catalog, now=None) -> DataFrame:
    """For every changed member, the exams to take now (the released items of a cycle)."""
    return items_for_profiles(changed_users(users), catalog, now_lit(now))


def recommendation_changes(users: DataFrame, items: DataFrame, catalog: Catalog, now=None) -> DataFrame:
    """Per changed member's item id: 'added', 'removed' or 'kept' by a new cycle.

    One full outer join on the item id between the new recommendations and the
    changed members' current items.
    """
    changed = changed_users(users).select("user_id")
    new = recommend_checkups(users, catalog, now).select(
        "checkupitem_id", F.col("user_id").alias("new_user"), F.lit(True).alias("in_new"))
    old = items.join(changed, "user_id", "left_semi").select(
        "checkupitem_id", F.col("user_id").alias("old_user"), F.lit(True).alias("in_old"))
    j = new.join(old, "checkupitem_id", "full_outer")
    change = (F.when(F.col("in_new").isNotNull() & F.col("in_old").isNotNull(), F.lit("kept"))
              .when(F.col("in_new").isNotNull(), F.lit("added")).otherwise(F.lit("removed")))
    return j.select(F.coalesce("new_user", "old_user").alias("user_id"), "checkupitem_id",
                    change.alias("change"))


def exam_demand(recommended: DataFrame) -> DataFrame:
    """Items and distinct members per (exam name, frequency) of the recommendations."""
    return recommended.groupBy("name", "frequency").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("user_id").alias("members"))
