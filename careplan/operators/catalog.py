"""The exam catalog: solutions with their names, pairing with rules, and catalog checks.

All catalog tables are small and fixed in size; their joins broadcast after a size
check, so the member-sized side of a pairing is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan import schemas
from careplan.session import broadcast_if_small

SOLUTION_COLUMNS = schemas.columns(schemas.SOLUTIONS)


def solution_catalog(solutions: DataFrame, frequencies: DataFrame, exam_items: DataFrame) -> DataFrame:
    """Every solution plus ``frequency`` and ``examitem`` names; exact ids, NULL when missing."""
    f = frequencies.select("examfrequency_id", F.col("name").alias("frequency"))
    e = exam_items.select("examitem_id", F.col("name").alias("examitem"))
    return (solutions
            .join(broadcast_if_small(f), "examfrequency_id", "left")
            .join(broadcast_if_small(e), "examitem_id", "left")
            .select(*SOLUTION_COLUMNS, "frequency", "examitem"))


def rule_solutions(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner pairing of rules with every solution of their guideline and risk level.

    ``rules`` carries matched-rule columns (``matched_rules`` shape); the catalog side is
    broadcast, so rules keep their partitioning.
    """
    c = catalog.select(
        F.col("examguideline_id").alias("guideline_id"), "riskType", "examsolution_id",
        "subgroup", "startage", "endage", "features", "frequency", "examitem")
    return rules.join(broadcast_if_small(c), ["guideline_id", "riskType"], "inner").select(
        "rule_id", "user_id", "guideline_id", "riskType", "originate", "description",
        "concernedFactors", "riskDefine", "disease_name", "examsolution_id", "subgroup",
        "startage", "endage", "features", "frequency", "examitem")


def solution_levels(solutions: DataFrame) -> DataFrame:
    """Distinct ``(guideline_id, riskType)`` pairs that have at least one solution."""
    return solutions.select(
        F.col("examguideline_id").alias("guideline_id"), "riskType").where(
        F.col("guideline_id").isNotNull() & F.col("riskType").isNotNull()).distinct()


def catalog_gaps(guidelines: DataFrame, solutions: DataFrame) -> DataFrame:
    """Published risk levels with an expression but no attached exam solution."""
    from careplan.operators.rules import published_guidelines
    g = published_guidelines(guidelines)
    levels = g.select(
        F.col("examguideline_id").alias("guideline_id"),
        F.inline(F.array(
            F.struct(F.lit(schemas.HIGH).alias("riskType"),
                     F.col("highriskexpression").alias("ruleExpression")),
            F.struct(F.lit(schemas.LOW).alias("riskType"),
                     F.col("lowriskexpression").alias("ruleExpression")))))
    return (levels.where(F.col("ruleExpression").isNotNull())
            .join(broadcast_if_small(solution_levels(solutions)), ["guideline_id", "riskType"], "left_anti")
            .select("guideline_id", "riskType", "ruleExpression"))


def catalog_integrity(solutions: DataFrame, guidelines: DataFrame, frequencies: DataFrame,
                      exam_items: DataFrame) -> DataFrame:
    """One row per solution and problem: broken references or impossible settings."""
    g = guidelines.select(F.col("examguideline_id"), F.lit(True).alias("g_ok")).distinct()
    f = frequencies.select("examfrequency_id", F.lit(True).alias("f_ok")).distinct()
    e = exam_items.select("examitem_id", F.lit(True).alias("e_ok")).distinct()
    j = (solutions
         .join(broadcast_if_small(g), "examguideline_id", "left")
         .join(broadcast_if_small(f), "examfrequency_id", "left")
         .join(broadcast_if_small(e), "examitem_id", "left"))
    problems = F.array(
        F.when(F.col("g_ok").isNull(), F.lit("no_guideline")),
        F.when(F.col("f_ok").isNull(), F.lit("no_frequency")),
        F.when(F.col("e_ok").isNull(), F.lit("no_exam_item")),
        F.when(~F.coalesce(F.col("riskType").isin(schemas.HIGH, schemas.LOW), F.lit(False)),
               F.lit("no_risk_type")),
        F.when(F.col("startage") > F.col("endage"), F.lit("empty_age_range")))
    return j.select("examsolution_id", F.explode(F.array_compact(problems)).alias("problem"))
