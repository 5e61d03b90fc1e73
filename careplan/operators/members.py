"""Member table updates: stage stamps and the profile change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careplan import schemas
from careplan.operators import merge
from careplan.session import now_lit

# Changes of one account that one task may join with its member.
EVENTS_PER_TASK = 100_000


def stamp(users: DataFrame, members: DataFrame, now, stamp_column: str,
          status: str | None = None, member_column: str = "user_id") -> DataFrame:
    """Set ``stamp_column = now`` (and ``status``) on the members listed in ``members``.

    ``members`` may repeat ids; they are reduced to distinct ids before the one join.
    """
    ids = members.select(F.col(member_column).alias("user_id")).where(
        F.col("user_id").isNotNull()).distinct()
    assignments: dict[str, Column] = {stamp_column: now_lit(now)}
    if status is not None:
        assignments["status"] = F.lit(status)
    return merge.update_by_key(users, ids, "user_id", assignments)


def stamp_where(users: DataFrame, condition: Column, now, stamp_columns: list[str],
                status: str | None = None) -> DataFrame:
    """Row-local stamp: no join, for conditions on the member row itself."""
    assignments: dict[str, Column] = {c: now_lit(now) for c in stamp_columns}
    if status is not None:
        assignments["status"] = F.lit(status)
    return merge.update_where(users, condition, assignments)


def valid_changes(changes: DataFrame) -> Column:
    return F.col("user_id").isNotNull() & F.col("lastModifiedOn").isNotNull()


def dedupe_events(changes: DataFrame) -> DataFrame:
    """One row per event id; redelivered copies are identical, so any copy will do."""
    return changes.dropDuplicates(["event_id"])


def latest_profile_changes(changes: DataFrame) -> DataFrame:
    """The most recent change per member: greatest lastModifiedOn, ties to the larger event.

    ``max_by`` over a struct ordering key aggregates partially before the shuffle, so a
    member holding a large share of the feed never lands whole in one task.
    """
    cols = schemas.columns(schemas.PROFILE_CHANGES)
    valid = changes.where(valid_changes(changes))
    latest = valid.groupBy("user_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]),
                 F.struct(F.col("lastModifiedOn"), F.col("event_id"))).alias("c"))
    return latest.select(*[F.col(f"c.{c}").alias(c) for c in cols])


def with_members(changes: DataFrame, users: DataFrame, how: str, most: int = EVENTS_PER_TASK) -> DataFrame:
    """``changes`` joined with ``users`` on the member's id, which the latter has as ``__owner``.

    The events of an account with more than ``most`` of them are dealt to several tasks, each with a copy of the member's row.
    Changes without a member are dealt out too. The changes are counted once, at the call; the accounts found are at most
    one for every ``most`` changes.
    """
    busy = (changes.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("__busy")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > most).select("__busy", F.ceil(F.col("n") / most).cast("int").alias("__parts")))
    # As local rows they aren't counted again by the join, and without any of them the joins with them fall away.
    busy = F.broadcast(changes.sparkSession.createDataFrame(busy.toArrow()))
    parts = F.when(F.col("user_id").isNull(), 64).otherwise(F.coalesce("__parts", F.lit(1)))
    dealt = changes.join(busy, F.col("user_id") == F.col("__busy"), "left").select(
        *changes.columns, F.pmod(F.xxhash64("event_id"), parts).cast("int").alias("__part"))
    copies = users.join(busy, F.col("__owner") == F.col("__busy"), "left").select(
        *users.columns, F.explode(F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)).alias("__copy"))
    return dealt.join(copies, (F.col("user_id") == F.col("__owner")) & (F.col("__part") == F.col("__copy")), how).drop("__part", "__copy")


def late_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Changes stamped at or before the member's last evaluation, which the cycle ignores."""
    c = dedupe_events(changes.where(valid_changes(changes)))
    u = users.select(F.col("user_id").alias("__owner"), "lastEvaluatedOn")
    j = with_members(c, u, "inner")
    return j.where(F.col("lastModifiedOn") <= F.col("lastEvaluatedOn")).select(
        "event_id", "user_id", "lastModifiedOn", "received_at", "lastEvaluatedOn",
        F.expr("(unix_micros(received_at) - unix_micros(lastModifiedOn)) div 1000000").alias("delay_seconds"))


def split_changes(changes: DataFrame, users: DataFrame, cutoff: str = "lastModifiedOn"):
    """Split the feed into (applicable, quarantined) against the member table.

    A change applies when user_id and lastModifiedOn are set, the member exists (exact
    id) and the change is strictly newer than the member's ``cutoff`` stamp. Quarantined
    rows carry a ``reason``: 'null_user', 'null_timestamp', 'unknown_member' or 'stale'.
    Copies of one event count once.
    """
    c = dedupe_events(changes)
    u = users.select(F.col("user_id").alias("__owner"), F.col(cutoff).alias("__cutoff"))
    j = with_members(c, u, "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("null_user"))
              .when(F.col("lastModifiedOn").isNull(), F.lit("null_timestamp"))
              .when(F.col("__owner").isNull(), F.lit("unknown_member"))
              .when(F.col("lastModifiedOn") <= F.col("__cutoff"), F.lit("stale")))
    tagged = j.select(*c.columns, reason.alias("reason"))
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def latest_sent_values(changes: DataFrame) -> DataFrame:
    """Per member: the newest stamp, and per profile field the newest non-NULL value sent.

    Ordering is ``(lastModifiedOn, event_id)``, ties going to the larger event. Redelivered
    copies are identical and cannot change a maximum, so no de-duplication is needed. All
    aggregates are partial: a member holding a large share of the feed is combined
    map-side and reaches the shuffle as one row per task.
    """
    order = F.struct(F.col("lastModifiedOn"), F.col("event_id"))
    aggs = [F.max("lastModifiedOn").alias("lastModifiedOn")]
    for field in schemas.CHANGE_FIELDS:
        aggs.append(F.max_by(F.struct(F.col(field).alias("v"), F.col("lastModifiedOn").alias("ts")),
                             F.when(F.col(field).isNotNull(), order)).alias(field))
    return changes.where(valid_changes(changes)).groupBy("user_id").agg(*aggs)


def merge_profile_changes(users: DataFrame, changes: DataFrame, judge_again: bool = False) -> DataFrame:
    """Apply the change feed: each sent field takes the newest applicable non-NULL value.

    A change applies when it is strictly newer than the member's current lastModifiedOn.
    Because applicability depends only on the stamp, the newest value of a field among
    applicable changes is the newest value overall whenever that one is newer than the
    member's stamp, and no applicable change sent the field otherwise. So the feed is
    reduced to one row per member first (:func:`latest_sent_values`) and only then joined
    to the member table: one key-unique join, with no skew from busy members.
    lastModifiedOn becomes the newest applicable stamp. No member row is inserted;
    invalid and unknown-member changes find no row and change nothing.

    With ``judge_again`` every member that a change applies to counts as changed since the last
    evaluation, also if that came later than the change: lastEvaluatedOn goes back to the former lastModifiedOn.
    """
    latest = latest_sent_values(changes)
    current = F.col("lastModifiedOn")
    assignments = {"lastModifiedOn": F.when(merge.src("lastModifiedOn") > current,
                                            merge.src("lastModifiedOn")).otherwise(current)}
    if judge_again:
        assignments["lastEvaluatedOn"] = F.when(merge.src("lastModifiedOn") > current, F.least("lastEvaluatedOn", current)).otherwise(
            F.col("lastEvaluatedOn"))
    for field in schemas.CHANGE_FIELDS:
        sent = merge.src(field)
        assignments[field] = F.when(sent["ts"] > current, sent["v"]).otherwise(F.col(field))
    return merge.update_by_key(users, latest, "user_id", assignments)


def quarantined_changes(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Feed rows that cannot apply: NULL member or stamp, or a member the table lacks."""
    _, bad = split_changes(changes, users)
    return bad.where(F.col("reason") != F.lit("stale"))
