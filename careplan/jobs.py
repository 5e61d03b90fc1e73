"""Runnable jobs: each reads the tables under a folder and returns its result DataFrame.

Every job takes ``(spark, base)`` where ``base`` is a folder holding one Parquet table
per name (``users.parquet``, ``guidelines.parquet``, ...), plus optional parameters
such as ``now``. Jobs that run stages write their table versions to a fresh folder
under the session's shared work folder (``spark.checkpoint.dir``) and return the
result read back from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careplan import schemas
from careplan.operators import catalog as catalog_ops
from careplan.operators import evaluate, history, items as item_ops, members, monitoring
from careplan.operators import packages as pkg_ops
from careplan.operators import rules as rule_ops
from careplan.plans import cycle, recommend, stages
from careplan.session import COMPRESSION, fresh_dir
from careplan.sources import tables as src
from careplan.functions.columns import rule_id


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return src.read_table(spark, base, name)


def _catalog(spark, base) -> src.Catalog:
    return src.read_catalog(spark, base)


def _state(spark, base) -> src.State:
    return src.read_state(spark, base)


def _changed(spark, base) -> DataFrame:
    return rule_ops.changed_users(_t(spark, base, "users"))


# --- scans and catalog shapes -------------------------------------------------------

def changed_users(spark: SparkSession, base: str) -> DataFrame:
    """Members whose profile changed since they were last evaluated."""
    return _changed(spark, base)


def published_guidelines(spark: SparkSession, base: str, include_drafts: bool = False) -> DataFrame:
    """Guidelines in force (status published); all of them with ``include_drafts``."""
    return rule_ops.published_guidelines(_t(spark, base, "guidelines"), include_drafts)


def guidelines_including_drafts(spark: SparkSession, base: str) -> DataFrame:
    """Every guideline with its disease name, as a review of drafts reads them."""
    return rule_ops.guideline_diseases(_t(spark, base, "guidelines"), _t(spark, base, "diseases"),
                                       include_drafts=True)


def guideline_diseases(spark: SparkSession, base: str) -> DataFrame:
    """Published guidelines with the name of the disease they address."""
    return rule_ops.guideline_diseases(_t(spark, base, "guidelines"), _t(spark, base, "diseases"))


def risk_rules(spark: SparkSession, base: str) -> DataFrame:
    """Each published guideline as a high-risk and a low-risk rule."""
    return rule_ops.risk_rules(_t(spark, base, "guidelines"), _t(spark, base, "diseases"))


def expand_rules(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Fresh pending rules: every changed member with every published rule."""
    rules = rule_ops.risk_rules(_t(spark, base, "guidelines"), _t(spark, base, "diseases"))
    return rule_ops.expand_rules(_changed(spark, base), rules, now)


def pending_rules(spark: SparkSession, base: str, status: str = schemas.PENDING) -> DataFrame:
    """Rules waiting for evaluation."""
    return rule_ops.pending_rules(_t(spark, base, "user_rules"), status)


def matched_rules(spark: SparkSession, base: str, status: str = schemas.MATCH) -> DataFrame:
    """Rules waiting for item generation, with their descriptive columns."""
    return rule_ops.matched_rules(_t(spark, base, "user_rules"), status)


def solution_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Exam solutions with frequency and exam names."""
    return catalog_ops.solution_catalog(_t(spark, base, "solutions"), _t(spark, base, "frequencies"),
                                        _t(spark, base, "exam_items"))


def rule_solutions(spark: SparkSession, base: str) -> DataFrame:
    """Consumed matched rules paired with every solution of their guideline and level."""
    return catalog_ops.rule_solutions(matched_rules(spark, base), solution_catalog(spark, base))


def stale_user_rules(spark: SparkSession, base: str) -> DataFrame:
    """Stored rules whose guideline vanished, was unpublished or changed its text."""
    return rule_ops.stale_user_rules(_t(spark, base, "user_rules"), _t(spark, base, "guidelines"))


def catalog_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Published risk levels that recommend no exam."""
    return catalog_ops.catalog_gaps(_t(spark, base, "guidelines"), _t(spark, base, "solutions"))


def catalog_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Exam solutions with broken references or impossible settings."""
    return catalog_ops.catalog_integrity(_t(spark, base, "solutions"), _t(spark, base, "guidelines"),
                                         _t(spark, base, "frequencies"), _t(spark, base, "exam_items"))


# --- rule evaluation ------------------------------------------------------------------

def _pending_verdicts(spark, base, or_scope):
    state = _state(spark, base)
    verdict, ruleset, pending = stages.verdicts(state, or_scope)
    return verdict, ruleset, pending


def evaluate_rules(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of each pending rule with a valid expression, judged on its own member."""
    return _pending_verdicts(spark, base, "member")[0]


def evaluate_rules_table_scope(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts as an unparenthesised append would give them: a top-level OR sees all members."""
    return _pending_verdicts(spark, base, "table")[0]


def invalid_rules(spark: SparkSession, base: str) -> DataFrame:
    """Distinct pending rule expressions that cannot be evaluated, with cause and rule count."""
    _, ruleset, pending = _pending_verdicts(spark, base, "member")
    return evaluate.invalid_report(pending, ruleset)


def _catalog_rules(spark, base, users=None, only_drafts=False):
    cat = _catalog(spark, base)
    rules = recommend.rule_catalog(cat, only_drafts=only_drafts)
    users = users if users is not None else _t(spark, base, "users")
    ruleset = recommend.analyse_catalog_rules(rules, users)
    return cat, rules, ruleset, users


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of every changed member on every published rule, from the catalog alone."""
    cat, rules, ruleset, users = _catalog_rules(spark, base)
    v = evaluate.evaluate_catalog(rule_ops.changed_users(users), rules, ruleset)
    return v.select("user_id", rule_id(F.col("user_id"), F.col("riskType"), F.col("guideline_id")).alias(
        "rule_id"), "guideline_id", "riskType", "status")


def guideline_match_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per published rule: how many of all members it flags."""
    _, rules, ruleset, users = _catalog_rules(spark, base)
    return monitoring.guideline_match_rates(users, rules, ruleset)


def member_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per member: matched high and low rules and the guidelines that flag them."""
    _, rules, ruleset, users = _catalog_rules(spark, base)
    return monitoring.member_risk_summary(users, rules, ruleset)


def draft_guideline_preview(spark: SparkSession, base: str) -> DataFrame:
    """Per unpublished guideline level: members it would flag and items it would add."""
    cat, rules, ruleset, users = _catalog_rules(spark, base, only_drafts=True)
    return monitoring.draft_guideline_preview(users, rules, cat.guidelines, cat.solutions, ruleset)


def rule_match_counts(spark: SparkSession, base: str, expressions: DataFrame) -> DataFrame:
    """Members matching each expression of a rule table ``(k, expression)``.

    Only the distinct texts reach the driver; every member row is evaluated on every
    valid text in chunked projections and the hits are counted per text.
    """
    users = _t(spark, base, "users")
    rules = expressions.withColumnRenamed("expression", "ruleExpression")
    frame = evaluate.evaluation_frame(users.limit(0), [])
    ruleset = evaluate.analyse(frame, evaluate.distinct_texts(rules))
    counted = monitoring.rule_match_counts(users, rules, ruleset)
    return counted.select("k", F.col("ruleExpression").alias("expression"), "matches")


# --- recommendations ----------------------------------------------------------------

def recommend_checkups(spark: SparkSession, base: str, now=None) -> DataFrame:
    """For every changed member, the exams to take now."""
    return recommend.recommend_checkups(_t(spark, base, "users"), _catalog(spark, base), now)


def exam_demand(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Recommended items and members per exam name and frequency."""
    return recommend.exam_demand(recommend_checkups(spark, base, now))


def recommendation_changes(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Which current items of changed members a new cycle would add, remove or keep."""
    return recommend.recommendation_changes(_t(spark, base, "users"), _t(spark, base, "checkup_items"),
                                            _catalog(spark, base), now)


def _new_version(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` in a folder of its own and read it back."""
    path = f"{folder or fresh_dir(df.sparkSession, name)}/{name}.parquet"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_profile_changes(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Apply the change feed: write the members' new version and, beside it, the changes that can't apply.

    Both go to ``folder``, a new one by default, as ``users`` and ``quarantined_changes``.
    """
    folder = folder or fresh_dir(spark, "merged-changes")
    _new_version(quarantined_changes(spark, base), "quarantined_changes", folder)
    users = members.merge_profile_changes(_t(spark, base, "users"), _t(spark, base, "profile_changes"))
    return _new_version(users, "users", folder)


def quarantined_changes(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows that cannot apply: NULL member or stamp, or an unknown member."""
    return members.quarantined_changes(_t(spark, base, "profile_changes"), _t(spark, base, "users"))


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each member's profile: what was known about a member on a given day."""
    versions = history.profile_history(_t(spark, base, "users"), _t(spark, base, "profile_changes"))
    return versions.select("user_id", "valid_from", "valid_to", *schemas.CHANGE_FIELDS)


def risk_periods(spark: SparkSession, base: str) -> DataFrame:
    """Since when, and until when, each member matched each published risk rule."""
    _, rules, ruleset, users = _catalog_rules(spark, base)
    versions = _new_version(history.profile_versions(users, _t(spark, base, "profile_changes")), "profile_versions")
    # Periods are found by rule number: rules of one text share them.
    hits = evaluate.hits(versions, ruleset, ["user_id", "valid_from", "valid_to"])
    periods = recommend.with_rules(history.matched_periods(hits, (evaluate.EXPR_NO,)), rules, ruleset)
    return periods.select("user_id", "guideline_id", "riskType", "started_on", "ended_on")


def recommend_after_changes(spark: SparkSession, base: str, now=None, folder: str | None = None) -> DataFrame:
    """Apply the whole feed to the profiles, then recommend for every changed member.

    The merged members and the changes that can't apply are written to ``folder``, as by ``merge_profile_changes``.
    """
    users = merge_profile_changes(spark, base, folder)
    return recommend.recommend_checkups(users, _catalog(spark, base), now)


# --- items, packages, counters ------------------------------------------------------

def build_items(spark: SparkSession, base: str, now=None) -> DataFrame:
    """One checkup item per consumed matched rule and exam solution."""
    return item_ops.build_items(rule_solutions(spark, base), now)


def upsert_items(spark: SparkSession, base: str, now=None) -> DataFrame:
    """The item table with newly built items inserted or re-revised."""
    return item_ops.upsert_items(_t(spark, base, "checkup_items"), build_items(spark, base, now))


def items_with_age(spark: SparkSession, base: str, keep_status: str = schemas.SELECTED) -> DataFrame:
    """Items open to cleaning with their owner's current age."""
    return item_ops.items_with_age(_t(spark, base, "checkup_items"), _t(spark, base, "users"), keep_status)


def age_ineligible_items(spark: SparkSession, base: str) -> DataFrame:
    """Unselected items whose age range excludes the owner's age."""
    return item_ops.age_ineligible_items(_t(spark, base, "checkup_items"), _t(spark, base, "users"))


def delete_ineligible(spark: SparkSession, base: str) -> DataFrame:
    """The item table without age-ineligible unselected items."""
    return item_ops.delete_ineligible(_t(spark, base, "checkup_items"), _t(spark, base, "users"))


def purge_items(spark: SparkSession, base: str) -> DataFrame:
    """The item table without any item of a changed member."""
    return item_ops.purge_items(_t(spark, base, "checkup_items"), _changed(spark, base))


def attach_items(spark: SparkSession, base: str) -> DataFrame:
    """Items of every counted member attached to the member's package."""
    return item_ops.attach_items(_t(spark, base, "checkup_items"), _t(spark, base, "stats"))


def package_readiness(spark: SparkSession, base: str) -> DataFrame:
    """Readiness of every counted package."""
    return pkg_ops.package_readiness(_t(spark, base, "stats"))


def refresh_stats(spark: SparkSession, base: str) -> DataFrame:
    """Counter rows with their readiness written back into status."""
    return pkg_ops.refresh_stats(_t(spark, base, "stats"))


def reset_packages(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Changed members' packages back to pending, created when missing."""
    return pkg_ops.reset_packages(_t(spark, base, "packages"), _changed(spark, base), now)


def publish_packages(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Readiness published onto every counted package."""
    return pkg_ops.publish_packages(_t(spark, base, "packages"), _t(spark, base, "stats"), now)


def users_without_package(spark: SparkSession, base: str) -> DataFrame:
    """Registered accounts with no package yet."""
    return pkg_ops.users_without_package(_t(spark, base, "app_users"), _t(spark, base, "packages"))


def registered_users(spark: SparkSession, base: str) -> DataFrame:
    """Members present in the app registry."""
    return pkg_ops.registered_users(_t(spark, base, "users"), _t(spark, base, "app_users"))


def create_blank_packages(spark: SparkSession, base: str, now=None) -> DataFrame:
    """A blank pending package for each registered account without one."""
    pk = _t(spark, base, "packages")
    return pkg_ops.create_blank_packages(pk, pkg_ops.users_without_package(_t(spark, base, "app_users"), pk),
                                         now)


def onboard_new_users(spark: SparkSession, base: str, now=None) -> DataFrame:
    """The new version of the packages, with a blank one for each new account."""
    return _new_version(create_blank_packages(spark, base, now), "packages")


def onboard_registered_users(spark: SparkSession, base: str, now=None) -> DataFrame:
    """A blank package for each changed member present in the registry, unless one exists."""
    candidates = pkg_ops.registered_users(_changed(spark, base), _t(spark, base, "app_users"))
    return _new_version(pkg_ops.create_blank_packages(_t(spark, base, "packages"), candidates, now), "packages")


def count_matched(spark: SparkSession, base: str) -> DataFrame:
    """Counters after adding each member's consumed matched rules to matchedRules."""
    return pkg_ops.count_rules(_t(spark, base, "stats"), matched_rules(spark, base), ("matchedRules",))


def count_generated(spark: SparkSession, base: str) -> DataFrame:
    """Counters after adding each member's consumed matched rules to generatedRules."""
    return pkg_ops.count_rules(_t(spark, base, "stats"), matched_rules(spark, base), ("generatedRules",))


# --- rule and member updates --------------------------------------------------------

def upsert_rules(spark: SparkSession, base: str, now=None, refresh: bool = False) -> DataFrame:
    """The rule table with changed members' fresh rules inserted or reset."""
    return stages.upsert_rules(_t(spark, base, "user_rules"), _changed(spark, base), risk_rules(spark, base), now, refresh)


def record_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The rule table with each evaluated rule's verdict stored."""
    state = _state(spark, base)
    verdict, _, _ = stages.verdicts(state)
    return stages.record_verdicts(state.user_rules, verdict)


def claim_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rule table with consumed matched rules handed to release."""
    return stages.claim_rules(_t(spark, base, "user_rules"))


def complete_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rule table with consumed rules that found a solution marked done."""
    return stages.complete_rules(_t(spark, base, "user_rules"), _t(spark, base, "solutions"))


def mark_evaluated(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Changed members stamped as evaluated now."""
    return members.stamp_where(_t(spark, base, "users"), stages.changed_users_condition(), now,
                               ["lastEvaluatedOn"])


def mark_prepared(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Changed members stamped as prepared when some guideline is published."""
    users = _t(spark, base, "users")
    if rule_ops.published_guidelines(_t(spark, base, "guidelines")).limit(1).count() == 0:
        return users
    return members.stamp_where(users, stages.changed_users_condition(), now, ["lastPreparedOn"], "prepared")


def mark_matched(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Members whose rules received a verdict stamped as matched."""
    state = _state(spark, base)
    verdict, _, _ = stages.verdicts(state)
    return members.stamp(state.users, verdict, now, "lastMatchedOn", "matched")


def mark_generated(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Members with a consumed matched rule stamped as generated."""
    return members.stamp(_t(spark, base, "users"), matched_rules(spark, base), now, "lastGeneratedOn",
                         "generated")


def mark_released(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Every member with a counter row stamped as released."""
    return members.stamp(_t(spark, base, "users"), _t(spark, base, "stats"), now, "lastReleasedOn",
                         "released", member_column="checkuppackage_id")


# --- stages and cycles ----------------------------------------------------------------

def _store(spark: SparkSession, label: str) -> cycle.StateStore:
    return cycle.StateStore(spark, fresh_dir(spark, label))


def _written(spark: SparkSession, stage: str, state: src.State, now, report: stages.StageReport | None = None) -> src.State:
    """Write what a stage changed, with its report of invalid rules, and read it back."""
    extra = {"invalid_rules": report.invalid_rules} if report and report.invalid_rules is not None else None
    return _store(spark, stage).write_stage(cycle.cycle_tag(now), stage, state, now, extra)


def _one_stage(spark: SparkSession, base: str, stage: str, now) -> src.State:
    state, report = stages.run_stage(stage, _state(spark, base), _catalog(spark, base), now)
    return _written(spark, stage, state, now, report)


def prepare_changed_users(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Prepare stage; returns the rule table it wrote."""
    return _one_stage(spark, base, "prepare", now).user_rules


def match_pending_rules(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Match stage; returns the rule table it wrote."""
    return _one_stage(spark, base, "match", now).user_rules


def generate_checkup_items(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Generate stage; returns the item table it wrote."""
    return _one_stage(spark, base, "generate", now).checkup_items


def recheck_after_catalog_change(spark: SparkSession, base: str, now=None) -> DataFrame:
    """After guidelines changed: align every member's stored rules with them and judge what is new.

    Returns the rule table it wrote.
    """
    state = _state(spark, base)
    aligned = stages.align_rules(state.user_rules, state.users, _catalog(spark, base), now)
    after, report = stages.match(state.replace(user_rules=_new_version(aligned, "user_rules")), now)
    return _written(spark, "match", after, now, report).user_rules


def clean_ineligible_items(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Clean stage; returns the item table it wrote."""
    return _one_stage(spark, base, "clean", now).checkup_items


def release_packages(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Release stage; returns the package table it wrote."""
    return _one_stage(spark, base, "release", now).packages


def run_checkup_cycle(spark: SparkSession, base: str, now=None, store_root: str | None = None) -> DataFrame:
    """One full cycle from the given tables; returns the item table afterwards."""
    store = cycle.StateStore(spark, store_root) if store_root else _store(spark, "cycle")
    return cycle.run_cycle(_state(spark, base), _catalog(spark, base), now, store).checkup_items


def resume_interrupted_cycle(spark: SparkSession, base: str, now=None, stop_after: str = "generate") -> DataFrame:
    """A cycle stopped after ``stop_after`` and started again with the same ``now``."""
    store = _store(spark, "resume")
    state, catalog = _state(spark, base), _catalog(spark, base)
    cycle.run_cycle(state, catalog, now, store, stop_after=stop_after)
    return cycle.run_cycle(_state(spark, base), catalog, now, store).checkup_items


# --- monitoring -----------------------------------------------------------------------

def load_state_tables(spark: SparkSession, base: str) -> DataFrame:
    """Rows read per table, each read against its declared schema."""
    return src.table_row_counts(spark, base)


def validate_state_tables(spark: SparkSession, base: str) -> DataFrame:
    """Key and not-null violations per keyed table and check."""
    return monitoring.validate_state_tables({n: _t(spark, base, n) for n in schemas.KEYS})


def stage_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Rows per status and flag of the work-queue tables."""
    return monitoring.stage_backlog(_t(spark, base, "user_rules"), _t(spark, base, "checkup_items"),
                                    _t(spark, base, "packages"), _t(spark, base, "users"))


def orphan_state_rows(spark: SparkSession, base: str) -> DataFrame:
    """State rows whose owner is not a member, per table."""
    return monitoring.orphan_state_rows(_t(spark, base, "users"), _t(spark, base, "user_rules"),
                                        _t(spark, base, "checkup_items"), _t(spark, base, "packages"),
                                        _t(spark, base, "stats"))


def package_contents(spark: SparkSession, base: str) -> DataFrame:
    """One summary row per package."""
    return monitoring.package_contents(_t(spark, base, "packages"), _t(spark, base, "checkup_items"))


def late_changes(spark: SparkSession, base: str) -> DataFrame:
    """Changes stamped at or before the member's last evaluation."""
    return members.late_changes(_t(spark, base, "profile_changes"), _t(spark, base, "users"))


def latest_profile_changes(spark: SparkSession, base: str) -> DataFrame:
    """The newest change per member in the feed."""
    return members.latest_profile_changes(_t(spark, base, "profile_changes"))


def approx_daily_active_members(spark: SparkSession, base: str) -> DataFrame:
    """Per day: exact changes and approximately distinct members changing."""
    return monitoring.daily_changes(_t(spark, base, "profile_changes"))


# --- streams over the change feed -----------------------------------------------------

def feed_files(base: str) -> str:
    """The change feed's files as a stream source path (a glob, so a file or folder works)."""
    return src.table_path(base, "profile_changes") + "*"


def stream_changed_users(spark: SparkSession, base: str) -> DataFrame:
    """Accepted changes emitted once by a stream over the feed files."""
    from careplan.streaming import feed
    root = fresh_dir(spark, "changed-stream")
    q = feed.start_changed_users(spark, feed_files(base), _t(spark, base, "users"), f"{root}/accepted",
                                 f"{root}/quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return feed.read_output(spark, f"{root}/accepted")


def stream_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Exams appended per accepted change by a stream over the feed files."""
    from careplan.streaming import feed
    root = fresh_dir(spark, "recommend-stream")
    q = feed.start_recommendations(spark, feed_files(base), _t(spark, base, "users"), _catalog(spark, base),
                                   f"{root}/items", f"{root}/checkpoint")
    q.awaitTermination()
    return feed.read_output(spark, f"{root}/items")


def stream_checkup_cycle(spark: SparkSession, base: str) -> DataFrame:
    """Items after a stream has merged every feed batch and run a cycle per batch."""
    from careplan.streaming import feed
    root = fresh_dir(spark, "cycle-stream")
    q, runner = feed.start_checkup_cycle(spark, feed_files(base), _state(spark, base), _catalog(spark, base),
                                         f"{root}/state", f"{root}/checkpoint")
    q.awaitTermination()
    return runner.final().checkup_items


# --- operator-supplied replacement queries ---------------------------------------------

STEPS = ("match", "solutions", "new_accounts")

# Members whose profile is complete enough to be judged.
MEMBERS_WITH_AGE = "SELECT * FROM users WHERE age > 0"

# The exam lookup without solutions that name no known exam or an impossible age range.
USABLE_EXAMS = """
SELECT s.examguideline_id AS guideline_id, s.riskType, s.examsolution_id, s.subgroup, s.startage, s.endage,
       s.features, f.name AS frequency, e.name AS examitem
FROM solutions s
JOIN exam_items e ON e.examitem_id = s.examitem_id
LEFT JOIN frequencies f ON f.examfrequency_id = s.examfrequency_id
WHERE s.startage IS NULL OR s.endage IS NULL OR s.startage <= s.endage
"""


def _query(spark: SparkSession, base: str, sql: str) -> DataFrame:
    """The result of a query over the twelve tables, registered as temporary views under their names."""
    for name in schemas.TABLES:
        _t(spark, base, name).createOrReplaceTempView(name)
    return spark.sql(sql)


def match_with_replacement_query(spark: SparkSession, base: str, now=None, member_query: str = MEMBERS_WITH_AGE) -> DataFrame:
    """Match stage that tests rules on the rows of ``member_query``; returns the rule table it wrote.

    The query returns the columns of ``users`` and any number of rows per member. A rule matches if it holds
    for at least one of its member's rows.
    """
    state, report = stages.match(_state(spark, base), now, profiles=_query(spark, base, member_query))
    return _written(spark, "match", state, now, report).user_rules


def generate_with_replacement_query(spark: SparkSession, base: str, now=None, solution_query: str = USABLE_EXAMS) -> DataFrame:
    """Generate stage that takes its exams from ``solution_query``; returns the item table it wrote.

    The query returns each solution at most once, with the columns of ``USABLE_EXAMS``.
    """
    exams = _query(spark, base, solution_query).withColumnRenamed("guideline_id", "examguideline_id")
    return _written(spark, "generate", stages.generate(_state(spark, base), _catalog(spark, base), now, exams), now).checkup_items


def run_step_with_query(spark: SparkSession, base: str, step: str, sql: str, now=None) -> DataFrame:
    """Run one step with an operator-supplied SQL query in place of the built-in one.

    The twelve tables are registered as temporary views under their names. The query
    replaces:

    * ``match``: the verdicts, rows ``(user_id, rule_id, status)``; returns the rule table
      with them recorded (pending rules only, as the built-in match does); of several
      verdicts on one rule, a match counts;
    * ``solutions``: the rule and solution pairs, in ``rule_solutions`` shape; returns the
      item table with the items built from them merged in;
    * ``new_accounts``: the accounts to onboard, rows with ``user_id``; returns the
      package table with a blank package added for each.
    """
    if step not in STEPS:
        raise ValueError(f"step must be one of {STEPS}")
    replacement = _query(spark, base, sql)
    if step == "match":
        matched = F.bool_or(F.col("status") == F.lit(schemas.MATCH))
        verdict = replacement.groupBy("rule_id").agg(
            F.when(matched, F.lit(schemas.MATCH)).otherwise(F.min("status")).alias("status"))
        return stages.record_verdicts(_t(spark, base, "user_rules"), verdict)
    if step == "solutions":
        return item_ops.upsert_items(_t(spark, base, "checkup_items"), item_ops.build_items(replacement, now))
    return pkg_ops.create_blank_packages(_t(spark, base, "packages"), replacement.select("user_id"), now)
