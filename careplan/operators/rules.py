"""Scans and shapes of members, guidelines and per-member rules.

Guideline and disease tables are catalog-sized, so their joins broadcast after a size
check; member and rule tables are only filtered and projected here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careplan import schemas
from careplan.functions.columns import rule_id
from careplan.session import broadcast_if_small, now_lit

GUIDELINE_COLUMNS = schemas.columns(schemas.GUIDELINES)
RULE_COLUMNS = schemas.columns(schemas.USER_RULES)


def is_changed(users: DataFrame | None = None) -> Column:
    """Strictly newer profile than the last evaluation; equal stamps do not qualify."""
    return F.col("lastModifiedOn") > F.col("lastEvaluatedOn")


def changed_users(users: DataFrame) -> DataFrame:
    """Members whose profile changed since they were last evaluated (an incremental scan)."""
    return users.where(is_changed())


def published_guidelines(guidelines: DataFrame, include_drafts: bool = False) -> DataFrame:
    """Guidelines in force: status exactly '已发布'; every row in review mode."""
    if include_drafts:
        return guidelines
    return guidelines.where(F.col("status") == F.lit(schemas.PUBLISHED))


def with_disease_names(guidelines: DataFrame, diseases: DataFrame) -> DataFrame:
    """Guidelines plus ``disease_name``: exact id lookup, NULL when missing."""
    names = diseases.select("disease_id", F.col("name").alias("disease_name"))
    return guidelines.join(broadcast_if_small(names), "disease_id", "left").select(
        *GUIDELINE_COLUMNS, "disease_name")


def guideline_diseases(guidelines: DataFrame, diseases: DataFrame,
                       include_drafts: bool = False) -> DataFrame:
    return with_disease_names(published_guidelines(guidelines, include_drafts), diseases)


def risk_rules(guidelines: DataFrame, diseases: DataFrame, include_drafts: bool = False) -> DataFrame:
    """Unpivot each guideline into its high and low rule, NULL expressions included."""
    g = guideline_diseases(guidelines, diseases, include_drafts)

    def level(risk: str, define: str, expression: str) -> Column:
        return F.struct(
            F.lit(risk).alias("riskType"), F.col(define).alias("riskDefine"),
            F.col(expression).alias("ruleExpression"))

    both = F.array(level(schemas.HIGH, "highriskdefine", "highriskexpression"),
                   level(schemas.LOW, "lowriskdefine", "lowriskexpression"))
    return g.select(
        F.col("examguideline_id").alias("guideline_id"), "originate", "description",
        "concernedfactors", "disease_name", F.inline(both)).select(
        "guideline_id", "riskType", "riskDefine", "ruleExpression", "originate", "description",
        "concernedfactors", "disease_name")


def ids_read(user_rules: DataFrame) -> DataFrame:
    """``rule_id, user_id, rule``: every stored rule's id as a member's id and, as ``rule``, level and guideline.

    An id that can be read in several ways gives a row for each.
    """
    parts = user_rules.select("rule_id", F.split("rule_id", "-(?=(?:high|low)-)").alias("p")).where(F.size("p") > 1)
    return parts.selectExpr("rule_id", """inline(transform(sequence(1, size(p) - 1), i -> struct(
        array_join(slice(p, 1, i), '-') AS user_id, array_join(slice(p, i + 1, size(p)), '-') AS rule)))""")


def level_and_guideline() -> Column:
    return F.concat("riskType", F.lit("-"), "guideline_id")


def expand_rules(changed: DataFrame, rules: DataFrame, now, stored: DataFrame | None = None) -> DataFrame:
    """Every changed member with each published rule: the fresh pending user rules.

    The result is the product of both by definition. The rule catalog (two rows per
    published guideline) is broadcast if it is small, so members aren't shuffled.

    With ``stored``, a table of user rules, only the rules that it lacks: members meet the names of their stored
    rules before they are multiplied, so that no fresh rule is shuffled.
    """
    members = changed.select("user_id")
    pairs = members.crossJoin(broadcast_if_small(rules))
    if stored is not None:
        known = ids_read(stored).groupBy("user_id").agg(F.collect_set("rule").alias("__known"))
        pairs = members.join(known, "user_id", "left").crossJoin(broadcast_if_small(rules)).where(
            ~F.coalesce(F.array_contains("__known", level_and_guideline()), F.lit(False)))
    ts = now_lit(now)
    return pairs.select(
        rule_id(F.col("user_id"), F.col("riskType"), F.col("guideline_id")).alias("rule_id"),
        "user_id", "guideline_id", "originate", "description", "concernedfactors", "riskDefine",
        "disease_name", "riskType", "ruleExpression",
        F.lit(schemas.PENDING).alias("status"), F.lit(schemas.TO_MATCH).alias("sysflag"),
        ts.alias("createdOn"), ts.alias("modifiedOn"), F.lit(None).cast("string").alias("worker"))


def is_pending(status: str = schemas.PENDING) -> Column:
    return (F.col("sysflag") == F.lit(schemas.TO_MATCH)) & (F.col("status") == F.lit(status))


def is_consumed(status: str = schemas.MATCH) -> Column:
    return (F.col("sysflag") == F.lit(schemas.TO_GENERATE)) & (F.col("status") == F.lit(status))


def pending_rules(user_rules: DataFrame, status: str = schemas.PENDING) -> DataFrame:
    """Rules waiting for evaluation: flag 'toMatch' and the requested status."""
    return user_rules.where(is_pending(status)).select("user_id", "rule_id", "ruleExpression")


def matched_rules(user_rules: DataFrame, status: str = schemas.MATCH) -> DataFrame:
    """Rules waiting for item generation: flag 'toGenerate' and the requested status."""
    return user_rules.where(is_consumed(status)).select(
        "rule_id", "user_id", "guideline_id", "originate", "description",
        F.col("concernedfactors").alias("concernedFactors"), "riskDefine", "disease_name", "riskType")


def stale_user_rules(user_rules: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Stored rules whose guideline vanished, was unpublished or whose text changed."""
    g = guidelines.select(
        F.col("examguideline_id").alias("guideline_id"), F.col("status").alias("g_status"),
        "highriskexpression", "lowriskexpression", F.lit(True).alias("g_found"))
    j = user_rules.join(broadcast_if_small(g), "guideline_id", "left")
    catalog = (F.when(F.col("riskType") == F.lit(schemas.HIGH), F.col("highriskexpression"))
               .when(F.col("riskType") == F.lit(schemas.LOW), F.col("lowriskexpression")))
    reason = (F.when(F.col("g_found").isNull(), F.lit("missing"))
              .when(~F.coalesce(F.col("g_status") == F.lit(schemas.PUBLISHED), F.lit(False)),
                    F.lit("unpublished"))
              .when(~F.col("ruleExpression").eqNullSafe(catalog), F.lit("changed")))
    return j.select(
        "rule_id", "user_id", "guideline_id", "riskType",
        F.col("ruleExpression").alias("stored_expression"),
        catalog.alias("catalog_expression"), reason.alias("reason")).where(F.col("reason").isNotNull())
