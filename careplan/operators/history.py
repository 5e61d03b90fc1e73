"""How profiles changed over time, and since when members match a risk rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careplan import schemas
from careplan.operators.members import valid_changes
from careplan.session import stored

FIELDS = schemas.CHANGE_FIELDS


def sent_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """``user_id, valid_from`` and the values sent with each stamp newer than the member's row.

    Of values sent with one stamp the larger event's counts. Changes are reduced to one row for
    each member and stamp before they meet the members.
    """
    sent = (changes.where(valid_changes(changes)).groupBy("user_id", F.col("lastModifiedOn").alias("valid_from"))
            .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("event_id"))).alias(c) for c in FIELDS]))
    known = users.select(F.col("user_id").alias("__owner"), F.col("lastModifiedOn").alias("__since"))
    return sent.join(known, F.expr("user_id = __owner and valid_from > __since")).select("user_id", "valid_from", *FIELDS)


def profile_history(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each member's profile, with the time from which and until which it was valid.

    The member's row is the first version; each stamp of an applicable change starts another. A field keeps
    the newest value sent so far. Values are carried first from day to day, then within each day, so that a
    member with very many changes is spread over as many tasks as there are days.
    """
    first = users.select("user_id", F.col("lastModifiedOn").alias("valid_from"), *FIELDS)
    versions = first.unionByName(sent_versions(users, changes)).withColumn("day", F.expr("unix_micros(valid_from) div 86400000000"))
    versions = stored(versions, "sent-versions")

    by_day = Window.partitionBy("user_id").orderBy("day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = (versions.groupBy("user_id", "day")
            .agg(F.min("valid_from").alias("starts"), *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("valid_from"))).alias(c) for c in FIELDS])
            .select("user_id", "day", F.lead("starts").over(by_day).alias("next_day"),
                    *[F.last(c, ignorenulls=True).over(before).alias(f"earlier_{c}") for c in FIELDS]))

    in_day = Window.partitionBy("user_id", "day").orderBy("valid_from")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (versions.select("user_id", "day", "valid_from", F.lead("valid_from").over(in_day).alias("next"),
                            *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in FIELDS])
            .join(days, ["user_id", "day"])
            .select("user_id", "valid_from", F.coalesce("next", "next_day").alias("valid_to"),
                    *[F.coalesce(c, f"earlier_{c}").alias(c) for c in FIELDS]))


def profile_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The members' rows as they were in each version, with ``valid_from`` and ``valid_to``."""
    same = users.drop("lastModifiedOn", *FIELDS)
    return (profile_history(users, changes).join(same, "user_id").withColumn("lastModifiedOn", F.col("valid_from"))
            .select(*users.columns, "valid_from", "valid_to"))


def matched_periods(hits: DataFrame, rule: tuple[str, ...] = ("guideline_id", "riskType")) -> DataFrame:
    """Join consecutive versions that match a rule into periods.

    ``hits`` has a row ``user_id, valid_from, valid_to`` with the columns ``rule`` for each version and rule that
    match. A period without an end still lasts.
    """
    rule = ["user_id", *rule]
    in_time = Window.partitionBy(*rule).orderBy("valid_from")
    follows = F.coalesce(F.lag("valid_to").over(in_time) == F.col("valid_from"), F.lit(False))
    return (hits.withColumn("begins", (~follows).cast("long")).withColumn("period", F.sum("begins").over(in_time))
            .groupBy(*rule, "period").agg(F.min("valid_from").alias("started_on"), F.max_by("valid_to", "valid_from").alias("ended_on"))
            .drop("period"))
