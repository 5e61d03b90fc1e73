"""The core operator: guideline predicates, stored as SQL text, evaluated on profiles.

Spark cannot evaluate a column of SQL text, but rule texts come from a small catalog.
The distinct texts are collected (the only data sent to the driver), checked once,
numbered, and turned into ordinary Catalyst expressions:

* against the catalog, every profile row projects ``array(when(e1, 1), when(e2, 2), ...)``
  and explodes it into ``(member, rule number)`` hits: a narrow scan with no shuffle,
  whose hits then meet the broadcast rule catalog;
* against stored per-member rules, each rule row joins its own member's row once and
  evaluates only its own expression through a ``CASE`` on the rule number. Many texts are
  evaluated in groups: the joined rows are written by group, and each group's ``CASE``
  reads its own rows only, so the time per rule doesn't grow with the number of texts;
* counting matches over all members needs only the distinct values of the columns that
  the rules name, each with its number of members.

String columns of the profile are cast to the ``UTF8_LCASE`` collation inside the
evaluation only, so comparisons in rules ignore letter case (accents and spaces still
count); keys keep their exact values. Expressions are analysed with ANSI off, so a
division by zero yields NULL, which never matches.

Rule texts are trusted code: ``F.expr`` accepts any Spark SQL expression, including
functions registered by name with ``spark.udf.register`` or ``CREATE TEMPORARY FUNCTION``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careplan import schemas
from careplan.functions import rule_text
from careplan.operators.texts import RULE_TEXTS, Texts
from careplan.session import (
    BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, ansi_off, broadcast_if_small, fresh_dir, quiet_analysis_errors, stored)

# Reserved names for columns the evaluation carries next to the profile columns.
KEY_PREFIX = "__cp_key_"
FOUND = "__cp_found"
EXPR_NO = "__cp_expr_no"
RULE = "__cp_rule_"
VALID = "__cp_valid"
GROUP = "__cp_group"
MEMBERS = "__cp_members"
MATCHED = "__cp_matched"
VERDICT = "verdict"

CHUNK_SIZE = 50
# Texts in one ``CASE``: more don't fit in generated code.
GROUP_SIZE = 200
ANALYSE_BATCH = 200
GROUPS_AT_ONCE = 8

REASON_EMPTY = "empty"
REASON_OPERATOR = "operator"
REASON_INVALID = "invalid"


def collated(profiles: DataFrame, columns: list[str]) -> list[str]:
    """SQL of ``columns``, strings collated case-insensitively."""
    types = {f.name: f.dataType for f in profiles.schema.fields}
    return [f"CAST(`{c}` AS STRING COLLATE UTF8_LCASE) AS `{c}`" if isinstance(types[c], T.StringType) else f"`{c}`"
            for c in columns]


def evaluation_frame(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """Profiles with string columns collated case-insensitively and raw keys kept aside."""
    return profiles.selectExpr(*[f"`{k}` AS `{KEY_PREFIX + k}`" for k in keys], *collated(profiles, profiles.columns),
                               f"true AS `{FOUND}`")


@dataclass
class RuleSet:
    """Distinct rule texts, checked against an evaluation frame and numbered.

    ``numbers`` maps each valid text to its rule number; ``invalid`` maps each invalid
    text to ``(reason, message)``. NULL is neither: it is a valid "never matches".
    """
    numbers: dict[str, int] = field(default_factory=dict)
    invalid: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def valid_texts(self) -> list[str]:
        return sorted(self.numbers, key=self.numbers.get)

    def validity_column(self, text_col: Column) -> Column:
        """TRUE for NULL and valid texts, FALSE for invalid ones."""
        if not self.invalid:
            return F.lit(True)
        return text_col.isNull() | ~text_col.isin(list(self.invalid))

    def mapping_frame(self, spark: SparkSession) -> DataFrame:
        """``(ruleExpression, rule number)`` for the valid texts, to be broadcast unless they are very many."""
        # An Arrow table becomes rows within the JVM: no Python worker has to start for it.
        frame = spark.createDataFrame(pa.table({"ruleExpression": pa.array(list(self.numbers), pa.string()),
                                                EXPR_NO: pa.array(list(self.numbers.values()), pa.int32())}))
        small = len(self.numbers) <= BROADCAST_MAX_ROWS and sum(map(len, self.numbers)) * 4 <= BROADCAST_MAX_BYTES
        return F.broadcast(frame) if small else frame

    def numbered(self, rules: DataFrame, column: str = "ruleExpression") -> DataFrame:
        """``rules`` with the number of their text; NULL for NULL or invalid texts."""
        return rules.join(self.mapping_frame(rules.sparkSession).withColumnRenamed("ruleExpression", column), column, "left")

    def named_columns(self, columns: list[str]) -> list[str]:
        """Those of ``columns`` whose name occurs in a valid text: all that the rules read, perhaps more."""
        texts = "\n".join(self.numbers).lower().replace("`", "")
        return [c for c in columns if c.lower().replace("`", "") in texts]

    def invalid_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, r, m) for t, (r, m) in self.invalid.items()]
        return spark.createDataFrame(rows, "ruleExpression string, reason string, message string")


def analyse(frame: DataFrame, texts: list[str]) -> RuleSet:
    """Check distinct texts against ``frame`` (an evaluation frame) and number the valid ones."""
    texts = sorted({t for t in texts if t is not None})
    spark = frame.sparkSession
    # Analysis needs only the schema: an empty local frame analyses fastest.
    frame = spark.createDataFrame([], frame.schema)
    result = RuleSet()
    candidates: list[str] = []
    with ansi_off(spark), quiet_analysis_errors():
        for text in texts:
            if rule_text.is_blank(text):
                result.invalid[text] = (REASON_EMPTY, "the expression is empty")
                continue
            op = rule_text.operator_outside_quotes(text)
            if op is not None:
                hint = "OR" if op == "||" else "AND"
                result.invalid[text] = (
                    REASON_OPERATOR, f"'{op}' outside quotes is not a logical operator here; use {hint}")
                continue
            candidates.append(text)
        good: list[str] = []
        for start in range(0, len(candidates), ANALYSE_BATCH):
            batch = candidates[start:start + ANALYSE_BATCH]
            for text, typ in _analyse_batch(frame, batch, result):
                if isinstance(typ.dataType, T.BooleanType):
                    good.append(text)
                else:
                    result.invalid[text] = (
                        REASON_INVALID, f"not a boolean predicate: {typ.dataType.simpleString()}")
    result.numbers = {t: i for i, t in enumerate(good)}
    return result


def _analyse_batch(frame: DataFrame, batch: list[str], result: RuleSet) -> list:
    """Parse and analyse a batch of texts in one call, each text parsed on its own.

    On failure the batch is split in halves until the failing texts stand alone; each
    of those is recorded as invalid with its error. A text must also work as part of a
    filter: that rejects aliases, window functions and functions that make rows.
    """
    try:
        types = frame.selectExpr(f"`{FOUND}`", *batch).schema.fields[1:]
        if len(types) == len(batch):
            booleans = [t for t, typ in zip(batch, types) if isinstance(typ.dataType, T.BooleanType)]
            if booleans:
                frame.where(" OR ".join(map(_wrapped, booleans)))
            return list(zip(batch, types))
        # A star expands to several columns: find it like any other bad text.
        if len(batch) == 1:
            result.invalid[batch[0]] = (REASON_INVALID, "not a single expression")
            return []
    except PySparkException as exc:
        if len(batch) == 1:
            result.invalid[batch[0]] = (REASON_INVALID, str(exc).strip())
            return []
    half = len(batch) // 2
    return (_analyse_batch(frame, batch[:half], result)
            + _analyse_batch(frame, batch[half:], result))


def distinct_texts(df: DataFrame, column: str = "ruleExpression") -> list[str]:
    """The distinct texts of a rule column: as many as people wrote, however many rows hold them."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _wrapped(text: str) -> str:
    """A checked text as a parenthesised operand of a larger SQL expression.

    Every valid text parsed on its own as one complete expression, so it has balanced
    brackets and quotes and no open comment; the line breaks end a trailing ``--``
    comment. Composing many texts into one SQL string costs one call per chunk instead
    of several per rule when the plan is built.
    """
    return f"(\n{text}\n)"


def hit_array_sql(ruleset: RuleSet, texts: list[str]) -> str:
    """``array_compact(array(CASE WHEN e1 THEN 1 END, ...))``: the numbers of the TRUE rules."""
    cases = ", ".join(f"CASE WHEN {_wrapped(t)} THEN {ruleset.numbers[t]} END" for t in texts)
    return f"array_compact(array({cases}))"


def hits(profiles: DataFrame, ruleset: RuleSet, keys: list[str],
         chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """``(keys..., rule number)`` for every profile row and valid rule that is TRUE.

    Each chunk of rules is one projection over the profiles followed by ``explode``; no
    rows move between partitions. Chunks keep generated code small for wide catalogs.
    """
    spark = profiles.sparkSession
    frame = evaluation_frame(profiles, keys)
    out_keys = [f"`{KEY_PREFIX + k}` AS `{k}`" for k in keys]
    texts = ruleset.valid_texts
    if not texts:
        schema = T.StructType([profiles.schema[k] for k in keys] + [T.StructField(EXPR_NO, T.IntegerType())])
        return spark.createDataFrame([], schema)
    parts = []
    with ansi_off(spark):
        for start in range(0, len(texts), chunk_size):
            chunk = texts[start:start + chunk_size]
            parts.append(frame.selectExpr(
                *out_keys, f"explode({hit_array_sql(ruleset, chunk)}) AS `{EXPR_NO}`"))
    result = parts[0]
    for p in parts[1:]:
        result = result.union(p)
    return result


def _dispatch(ruleset: RuleSet, texts: list[str]) -> Column:
    """``CASE rule number WHEN n THEN expression_n END`` over the given valid texts."""
    if not texts:
        return F.lit(False)
    branches = " ".join(f"WHEN {ruleset.numbers[t]} THEN coalesce({_wrapped(t)}, false)" for t in texts)
    return F.expr(f"CASE `{EXPR_NO}` {branches} ELSE false END")


def distinct_profiles(profiles: DataFrame, ruleset: RuleSet) -> DataFrame:
    """The distinct values of the columns that the rules name, with the number of profile rows that hold them.

    Written once, as every chunk of rules reads it. Profiles are read once, however many the rules are.
    """
    named = [F.col(f"`{c}`") for c in ruleset.named_columns(profiles.columns)]
    return stored(profiles.groupBy(*named).agg(F.count(F.lit(1)).alias(MEMBERS)), "distinct-profiles")


def table_scope_matches(users: DataFrame, ruleset: RuleSet) -> set[int]:
    """Rule numbers whose text, appended after ``false and``, is TRUE on some member's row.

    This reproduces a rule appended to a per-member query without parentheses: in
    ``false and A or B`` only the ``B`` part survives, for any member's row. Members are
    read once, then their distinct values are aggregated to one boolean per rule.
    """
    texts = ruleset.valid_texts
    if not texts:
        return set()
    frame = evaluation_frame(distinct_profiles(users, ruleset), [])
    spark = users.sparkSession
    found: set[int] = set()
    with ansi_off(spark):
        for start in range(0, len(texts), CHUNK_SIZE):
            chunk = texts[start:start + CHUNK_SIZE]
            aggs, numbered = [], []
            for t in chunk:
                try:
                    cond = F.expr("false and " + t)
                    frame.select(cond)
                except PySparkException:
                    continue
                aggs.append(F.max(F.coalesce(cond, F.lit(False)).cast("int")))
                numbered.append(ruleset.numbers[t])
            if not aggs:
                continue
            row = frame.agg(*aggs).collect()[0]
            found |= {no for no, v in zip(numbered, row) if v == 1}
    return found


def judge_rules(rules: DataFrame, users: DataFrame, ruleset: RuleSet,
                or_scope: str = "member", group_size: int = GROUP_SIZE) -> DataFrame:
    """Every rule row with a ``verdict`` column: 'match', 'dismatch', or NULL when invalid.

    Each rule joins its own member's profile once (a shuffle on user_id, with only the
    profile columns the rules name, and without the rule's texts) and evaluates only its own expression. With more than
    ``group_size`` texts the joined rows are written by group of texts first; then each
    group is read and evaluated alone, and the verdicts are read back.

    A FALSE or NULL result, a NULL text or a missing member give 'dismatch'. With
    ``or_scope='table'`` a rule also matches when its text, appended after
    ``false and``, holds for any member (see :func:`table_scope_matches`). The rule's
    own columns come back unchanged, so callers update it without a second join.
    """
    if or_scope not in ("member", "table"):
        raise ValueError("or_scope must be 'member' or 'table'")
    every = sorted(table_scope_matches(users, ruleset)) if or_scope == "table" else []
    texts = ruleset.valid_texts
    text = RULE + "ruleExpression"
    held = rules.select(*[F.col(f"`{c}`").alias(RULE + c) for c in rules.columns])
    rule_texts = Texts([RULE + c for c in RULE_TEXTS if c in rules.columns], held)
    named = ruleset.named_columns(users.columns)
    profiles = users.select(F.col("user_id").alias(KEY_PREFIX + "user_id"), F.lit(True).alias(FOUND), *[f"`{c}`" for c in named])
    # The members' side is hashed, so that the rules, which are far more, needn't be sorted.
    owned = rule_texts.apart(held).join(profiles.hint("shuffle_hash"), F.col(RULE + "user_id") == F.col(KEY_PREFIX + "user_id"), "left")
    joined = ruleset.numbered(rule_texts.restored(owned), text).withColumn(VALID, ruleset.validity_column(F.col(text)))

    def verdicts(rows: DataFrame, texts: list[str]) -> DataFrame:
        """``rows`` judged by a ``CASE`` over ``texts``."""
        rows = rows.selectExpr(*[f"`{c}`" for c in rows.columns if c not in named], *collated(rows, named))
        with ansi_off(rows.sparkSession):
            verdict = F.col(FOUND).isNotNull() & _dispatch(ruleset, texts)
            if every:
                verdict = verdict | F.coalesce(F.col(EXPR_NO).isin(every), F.lit(False))
            label = F.when(verdict, F.lit(schemas.MATCH)).otherwise(F.lit(schemas.DISMATCH))
            return rows.select(*[F.col(RULE + c).alias(c) for c in rules.columns], F.when(F.col(VALID), label).alias(VERDICT))

    if len(texts) <= group_size:
        return verdicts(joined, texts)
    groups = joined.withColumn(GROUP, F.coalesce(F.expr(f"`{EXPR_NO}` div {group_size}"), F.lit(-1)).cast("int"))
    written = stored(groups.hint("rebalance", GROUP), "rules-by-text", GROUP)
    folder = fresh_dir(rules.sparkSession, "verdicts")

    def judge(group: int) -> None:
        own = texts[group * group_size:(group + 1) * group_size] if group >= 0 else []
        verdicts(written.where(F.col(GROUP) == group).drop(GROUP), own).write.parquet(f"{folder}/{group}")

    # Jobs of their own, side by side: one plan of all groups would take ever longer to build.
    with ansi_off(rules.sparkSession), ThreadPoolExecutor(GROUPS_AT_ONCE) as pool:
        list(pool.map(judge, range(-1, -(-len(texts) // group_size))))
    verdict = T.StructField(VERDICT, T.StringType())
    return rules.sparkSession.read.schema(T.StructType([*rules.schema.fields, verdict])).parquet(f"{folder}/*")


def evaluate_stored(rules: DataFrame, users: DataFrame, ruleset: RuleSet,
                    or_scope: str = "member") -> DataFrame:
    """Verdict per rule row: ``(user_id, rule_id, status)`` for rules with a valid or NULL text."""
    judged = judge_rules(rules.select("rule_id", "user_id", "ruleExpression"), users, ruleset, or_scope)
    return judged.where(F.col(VERDICT).isNotNull()).select(
        "user_id", "rule_id", F.col(VERDICT).alias("status"))


def invalid_report(rules: DataFrame, ruleset: RuleSet) -> DataFrame:
    """One row per distinct invalid text with its reason, message and number of rules."""
    spark = rules.sparkSession
    bad = ruleset.invalid_frame(spark)
    counts = (rules.where(F.col("ruleExpression").isin(list(ruleset.invalid)) if ruleset.invalid
                          else F.lit(False))
              .groupBy("ruleExpression").agg(F.count(F.lit(1)).alias("rules")))
    return (bad.join(counts, "ruleExpression", "inner")
            .select("ruleExpression", "reason", "message", F.col("rules").cast("bigint")))


def match_counts(profiles: DataFrame, ruleset: RuleSet) -> DataFrame:
    """``(rule number, matches)`` over all profile rows, from the distinct values that the rules name."""
    h = hits(distinct_profiles(profiles, ruleset), ruleset, keys=[MEMBERS])
    return h.groupBy(EXPR_NO).agg(F.sum(MEMBERS).alias("matches"))


def with_matched(profiles: DataFrame, ruleset: RuleSet, keys: list[str]) -> DataFrame:
    """``keys`` of every profile row and, as ``MATCHED``, the numbers of all rules that are TRUE for it."""
    texts = ruleset.valid_texts
    chunks = [hit_array_sql(ruleset, texts[i:i + CHUNK_SIZE]) for i in range(0, len(texts), CHUNK_SIZE)]
    with ansi_off(profiles.sparkSession):
        return evaluation_frame(profiles, keys).selectExpr(
            *[f"`{KEY_PREFIX + k}` AS `{k}`" for k in keys],
            f"concat({', '.join(chunks) or 'CAST(array() AS array<int>)'}) AS `{MATCHED}`")


def evaluate_catalog(profiles: DataFrame, rules: DataFrame, ruleset: RuleSet) -> DataFrame:
    """Verdict of every profile row on every catalog rule with a valid or NULL text.

    Each member is evaluated once, which gives the numbers of all rules that match. Then it meets the
    rule catalog, broadcast if it is small, and each pair only looks its number up: members aren't shuffled.
    Output: ``(user_id, guideline_id, riskType, status)``.
    """
    numbered = ruleset.numbered(rules.where(ruleset.validity_column(F.col("ruleExpression")))).select(
        "guideline_id", "riskType", EXPR_NO)
    pairs = with_matched(profiles, ruleset, ["user_id"]).crossJoin(broadcast_if_small(numbered))
    matches = F.coalesce(F.array_contains(MATCHED, F.col(EXPR_NO)), F.lit(False))
    return pairs.select("user_id", "guideline_id", "riskType",
                        F.when(matches, F.lit(schemas.MATCH)).otherwise(F.lit(schemas.DISMATCH)).alias("status"))
