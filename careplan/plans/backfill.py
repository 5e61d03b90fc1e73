"""Backfill: replay the change feed one UTC day at a time.

For each day holding a valid change, that day's changes are merged into the members
and a full cycle runs with ``now`` = the following midnight. Every day writes all five
state tables under ``<root>/day=YYYY-MM-DD/state`` and then a completion log; a re-run
reads the last completed day and continues with the next, so any grouping of runs
over the same days gives the same final tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplan.operators import members
from careplan.plans import cycle
from careplan.sources.tables import Catalog, State


class DailyReplay:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, day: dt.date) -> str:
        return f"{self.root}/day={day.isoformat()}"

    def completed(self, day: dt.date) -> State | None:
        return cycle.logged_versions(self.spark, self.folder(day))

    def run_day(self, state: State, catalog: Catalog, changes: DataFrame, day: dt.date) -> State:
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        todays = changes.where(F.col("lastModifiedOn").between(
            F.lit(start), F.lit(start + dt.timedelta(days=1, microseconds=-1))))
        users = members.merge_profile_changes(state.users, todays)
        now = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        store = cycle.StateStore(self.spark, f"{self.folder(day)}/stages")
        cycle.run_cycle(state.replace(users=users), catalog, now, store)
        cycle.log_versions(self.spark, self.folder(day), day.toordinal(), store.newest(now))
        return self.completed(day)


def replay_daily_cycles(spark: SparkSession, state: State, catalog: Catalog, changes: DataFrame,
                        root: str, stop_after_days: int | None = None) -> State:
    """Replay every change day in order from ``state``; resume after the last completed day.

    ``stop_after_days`` ends the run after that many newly processed days (a planned stop).
    """
    replay = DailyReplay(spark, root)
    current = state
    done_now = 0
    for day in cycle.change_days(changes):
        finished = replay.completed(day)
        if finished is not None:
            current = finished
            continue
        if stop_after_days is not None and done_now >= stop_after_days:
            break
        current = replay.run_day(current, catalog, changes, day)
        done_now += 1
    return current
