"""Packages, progress counters and onboarding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplan import schemas
from careplan.functions.columns import readiness
from careplan.operators import merge
from careplan.session import now_lit

PACKAGE_COLUMNS = schemas.columns(schemas.PACKAGES)
STATS_COLUMNS = schemas.columns(schemas.STATS)


def package_readiness(stats: DataFrame) -> DataFrame:
    """Readiness of every counted package, whatever its stored status."""
    return stats.select(
        F.col("checkuppackage_id").alias("user_id"), "checkuppackage_id",
        readiness(F.col("matchedRules"), F.col("generatedRules")).alias("status"))


def refresh_stats(stats: DataFrame) -> DataFrame:
    """Each counter row's readiness written into its status; a row-local update."""
    return stats.select(
        "checkuppackage_id", "matchedRules", "generatedRules",
        readiness(F.col("matchedRules"), F.col("generatedRules")).alias("status"))


def reset_packages(packages: DataFrame, changed: DataFrame, now) -> DataFrame:
    """Changed members' packages go back to 'pending'; missing ones are created."""
    source = changed.select(
        F.col("user_id").alias("checkuppackage_id"), "user_id",
        F.lit(schemas.PENDING).alias("status"), F.lit(schemas.ROBOT).alias("createby"),
        now_lit(now).alias("createon"), F.lit(None).cast("timestamp").alias("generatedtime"),
        F.lit(None).cast("int").alias("revision"), F.lit(None).cast("string").alias("sysflag"))
    return merge.upsert(packages, source, "checkuppackage_id", {"status": F.lit(schemas.PENDING)})


def publish_packages(packages: DataFrame, stats: DataFrame, now) -> DataFrame:
    """Every package with a counter row takes its readiness and ``generatedtime = now``."""
    ready = package_readiness(stats).select("checkuppackage_id", F.col("status").alias("readiness"))
    return merge.update_by_key(packages, ready, "checkuppackage_id", {
        "status": merge.src("readiness"),
        "generatedtime": now_lit(now),
    })


def users_without_package(app_users: DataFrame, packages: DataFrame) -> DataFrame:
    """Registered accounts no package points at; NULL package owners block nobody."""
    owners = packages.select("user_id").where(F.col("user_id").isNotNull())
    return app_users.join(owners, "user_id", "left_anti").select(
        "user_id", F.col("user_id").alias("checkuppackage_id"))


def registered_users(users: DataFrame, app_users: DataFrame) -> DataFrame:
    """Members present in the app registry; repeated registry rows do not repeat members."""
    return users.join(app_users.select("user_id"), "user_id", "left_semi").select(
        "user_id", F.col("user_id").alias("checkuppackage_id"))


def create_blank_packages(packages: DataFrame, accounts: DataFrame, now) -> DataFrame:
    """A blank pending package per account whose package id does not exist yet."""
    source = accounts.select(
        F.col("user_id").alias("checkuppackage_id"), "user_id",
        F.lit(schemas.PENDING).alias("status"), F.lit(None).cast("string").alias("createby"),
        F.lit(None).cast("timestamp").alias("createon"), now_lit(now).alias("generatedtime"),
        F.lit(0).alias("revision"), F.lit(schemas.IN_PROCESS).alias("sysflag")).dropDuplicates(
        ["checkuppackage_id"])
    return merge.insert_ignore(packages, source, "checkuppackage_id")


def count_rules(stats: DataFrame, consumed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Add each member's number of consumed rules to the named counters of their package.

    Counts are partially aggregated per member before the one join with the counters.
    """
    deltas = consumed.select(F.col("user_id").alias("checkuppackage_id"), F.lit(1).alias("k"))
    return merge.accumulate(stats, deltas, "checkuppackage_id", {c: "k" for c in columns}, {
        "matchedRules": F.lit(0), "generatedRules": F.lit(0), "status": F.lit(schemas.IN_PROCESS)})
