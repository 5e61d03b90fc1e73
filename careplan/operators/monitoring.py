"""Monitoring and review queries over the state, the catalog and the change feed.

All are aggregations with partial (map-side) combining, or key joins; none collects
rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan import schemas
from careplan.functions.columns import age_excluded, utc_day
from careplan.operators import evaluate
from careplan.operators.catalog import solution_catalog
from careplan.session import broadcast_if_small


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_backlog(user_rules: DataFrame, items: DataFrame, packages: DataFrame,
                  users: DataFrame) -> DataFrame:
    """Rows per (status, sysflag) of the rule, item and package tables and per member status."""
    def grouped(df: DataFrame, name: str, flag: bool = True) -> DataFrame:
        sysflag = F.col("sysflag") if flag else F.lit(None).cast("string")
        return (df.select(F.col("status"), sysflag.alias("sysflag"))
                .groupBy("status", "sysflag").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("table_name"), "status", "sysflag", "rows"))
    return _union_all([grouped(user_rules, "user_rules"), grouped(items, "checkup_items"),
                       grouped(packages, "packages"), grouped(users, "users", flag=False)])


def orphan_state_rows(users: DataFrame, user_rules: DataFrame, items: DataFrame,
                      packages: DataFrame, stats: DataFrame) -> DataFrame:
    """State rows whose non-NULL owner is not a member, per table (zero rows listed too).

    Owners are first reduced to (owner, rows) per table, so the anti join against the
    member table sees one row per owner rather than one per state row.
    """
    members = users.select(F.col("user_id").alias("owner"))
    specs = [("user_rules", user_rules, "user_id"), ("checkup_items", items, "user_id"),
             ("packages", packages, "user_id"), ("stats", stats, "checkuppackage_id")]
    parts = []
    for name, df, col in specs:
        owners = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("owner"))
                  .agg(F.count(F.lit(1)).alias("n")))
        orphans = owners.join(members, "owner", "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).cast("bigint").alias("orphan_owners")).select(
            F.lit(name).alias("table_name"), "orphan_rows", "orphan_owners"))
    return _union_all(parts)


def validate_state_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL keys, duplicated keys and NULL required columns, counted per table and check.

    One aggregation per table: required columns are counted in the same pass; key
    duplicates are found by a partial count per key.
    """
    parts = []
    for name, df in tables.items():
        key = schemas.KEYS[name]
        required = schemas.REQUIRED.get(name, [])
        nulls = df.agg(
            F.count_if(F.col(key).isNull()).alias("null_key"),
            *[F.count_if(F.col(c).isNull()).alias("req_" + c) for c in required])
        checks = [F.struct(F.lit("null_key").alias("check_name"), F.lit(key).alias("column_name"),
                           F.col("null_key").alias("bad_rows"))]
        checks += [F.struct(F.lit("null_required").alias("check_name"), F.lit(c).alias("column_name"),
                            F.col("req_" + c).alias("bad_rows")) for c in required]
        parts.append(nulls.select(F.lit(name).alias("table_name"), F.inline(F.array(*checks))))
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("bad_rows")))
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                                F.lit(key).alias("column_name"), "bad_rows"))
    out = _union_all(parts)
    return out.select("table_name", "check_name", "column_name", F.col("bad_rows").cast("bigint"))


def package_contents(packages: DataFrame, items: DataFrame) -> DataFrame:
    """Per package: status, attached items, selected items and sorted distinct exam names.

    Items are aggregated per package id first (partial), then one left join to packages.
    """
    per = items.where(F.col("checkuppackage_id").isNotNull()).groupBy("checkuppackage_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("status") == F.lit(schemas.SELECTED)).alias("selected"),
        F.array_sort(F.collect_set("name")).alias("exam_names"))
    j = packages.select("checkuppackage_id", "user_id", "status").join(per, "checkuppackage_id", "left")
    return j.select(
        "checkuppackage_id", "user_id", "status",
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.col("selected"), F.lit(0)).cast("bigint").alias("selected"),
        F.coalesce(F.col("exam_names"), F.array().cast("array<string>")).alias("exam_names"))


def daily_changes(changes: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct events and approximately distinct members (HyperLogLog++).

    Redelivered copies share an event id and are dropped first, so each event counts once;
    the member estimate is within a few percent at the default ``relative_error``.
    """
    valid = changes.where(F.col("lastModifiedOn").isNotNull()).select("event_id", "user_id", "lastModifiedOn")
    return valid.dropDuplicates(["event_id"]).groupBy(utc_day(F.col("lastModifiedOn")).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("user_id", relative_error).cast("double").alias("members_estimate"))


def rule_match_counts(profiles: DataFrame, rules: DataFrame, ruleset: evaluate.RuleSet) -> DataFrame:
    """Members matched per rule: exploded hits counted per rule number, then the rule columns."""
    counts = evaluate.match_counts(profiles, ruleset)
    mapping = ruleset.mapping_frame(rules.sparkSession)
    numbered = rules.join(mapping, "ruleExpression", "inner")
    return numbered.join(counts, evaluate.EXPR_NO, "left").withColumn(
        "matches", F.coalesce(F.col("matches"), F.lit(0)).cast("bigint"))


def guideline_match_rates(users: DataFrame, rules: DataFrame, ruleset: evaluate.RuleSet) -> DataFrame:
    """Per published rule with a valid or NULL text: members, matches and match rate."""
    members = users.count()
    counted = rule_match_counts(users, rules, ruleset).select("guideline_id", "riskType", "matches")
    null_rules = rules.where(F.col("ruleExpression").isNull()).select(
        "guideline_id", "riskType", F.lit(0).cast("bigint").alias("matches"))
    allrules = counted.unionByName(null_rules)
    return allrules.select(
        "guideline_id", "riskType", F.lit(members).cast("bigint").alias("members"), "matches",
        F.try_divide(F.col("matches"), F.lit(members)).cast("double").alias("match_rate"))


def member_risk_summary(users: DataFrame, rules: DataFrame, ruleset: evaluate.RuleSet) -> DataFrame:
    """Per member: matched high and low rules and the sorted distinct guidelines flagging them.

    The catalog becomes one row: for each rule number the rules with that text. Each member looks its own matches
    up there, so members and matches aren't shuffled.
    """
    numbers = ruleset.mapping_frame(rules.sparkSession)
    same_text = numbers.join(rules.select("ruleExpression", "guideline_id", "riskType"), "ruleExpression", "left").groupBy(evaluate.EXPR_NO).agg(
        F.collect_list(F.struct("guideline_id", "riskType")).alias("rules"))
    catalog = same_text.agg(F.array_sort(F.collect_list(F.struct(evaluate.EXPR_NO, "rules"))).alias("catalog"))
    found = evaluate.with_matched(users, ruleset, ["user_id"]).crossJoin(broadcast_if_small(catalog)).select(
        "user_id", F.flatten(F.transform(evaluate.MATCHED, lambda number: F.get(F.col("catalog.rules"), number))).alias("found"))

    def matches(level: str):
        return F.size(F.filter("found", lambda r: r["riskType"] == F.lit(level)))

    return found.select(
        "user_id", matches(schemas.HIGH).alias("high_matches"), matches(schemas.LOW).alias("low_matches"),
        F.array_sort(F.array_distinct(F.array_compact("found.guideline_id"))).alias("guideline_ids"))


def draft_guideline_preview(users: DataFrame, draft_rules: DataFrame, guidelines: DataFrame,
                            solutions: DataFrame, ruleset: evaluate.RuleSet) -> DataFrame:
    """Per unpublished rule with a valid or NULL text: members it flags and items it would add.

    Each match meets its rule's solutions as one row, so that one pass over the members gives both counts.
    """
    from careplan.plans.recommend import member_rule_hits
    h = member_rule_hits(users, draft_rules, ["user_id", "age"], ruleset)
    offers = solutions.groupBy(F.col("examguideline_id").alias("guideline_id"), "riskType").agg(
        F.collect_list(F.struct("startage", "endage")).alias("offers"))
    open_to = F.filter("offers", lambda s: ~age_excluded(s["startage"], s["endage"], F.col("age")))
    counts = (h.join(broadcast_if_small(offers), ["guideline_id", "riskType"], "left").groupBy("guideline_id", "riskType")
              .agg(F.count(F.lit(1)).alias("members_matched"), F.sum(F.when(F.col("offers").isNotNull(), F.size(open_to)).otherwise(0)).alias("items")))
    valid = draft_rules.where(ruleset.validity_column(F.col("ruleExpression"))).select(
        "guideline_id", "riskType")
    status = guidelines.select(F.col("examguideline_id").alias("guideline_id"), "status")
    return (valid.join(status, "guideline_id", "left")
            .join(counts, ["guideline_id", "riskType"], "left")
            .select("guideline_id", "status", "riskType",
                    F.coalesce("members_matched", F.lit(0)).cast("bigint").alias("members_matched"),
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items")))


__all__ = [
    "stage_backlog", "orphan_state_rows", "validate_state_tables", "package_contents",
    "daily_changes", "rule_match_counts", "guideline_match_rates", "member_risk_summary",
    "draft_guideline_preview", "solution_catalog",
]
