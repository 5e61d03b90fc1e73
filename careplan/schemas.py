"""Declared schemas and the fixed vocabulary of the checkup data model.

Every table is read against the schema declared here (no inference). Profile
column names follow the source system because guideline predicates refer to
them by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()

# Status and flag values shared by the stages.
PUBLISHED = "已发布"  # guideline status meaning "published"
SELECTED = "已选中"  # checkup item status meaning "selected by the member"
PENDING = "pending"
MATCH = "match"
DISMATCH = "dismatch"  # the original spelling of "no match" is kept on purpose
DONE = "done"
TO_MATCH = "toMatch"
TO_GENERATE = "toGenerate"
TO_RELEASE = "toRelease"
READY = "ready"
IN_PROCESS = "inprocess"
ROBOT = "robot"
HIGH = "high"
LOW = "low"


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


USER_STRING_COLUMNS = [
    "user_id", "username", "name", "ip", "status", "email", "phone", "openid", "alias",
    "birthday", "sex", "birthplace", "liveplace", "marriagestatus", "career", "degree", "avatar",
]
USER_STAMPS = [
    "lastModifiedOn", "lastPreparedOn", "lastMatchedOn", "lastGeneratedOn", "lastReleasedOn",
    "lastEvaluatedOn",
]

USERS = _struct(
    *[(c, S) for c in USER_STRING_COLUMNS],
    ("height", I), ("weight", I), ("age", I),
    ("sufferedDiseases", S), ("inheritDiseases", S), ("concernDiseases", S), ("tags", S),
    *[(c, TS) for c in USER_STAMPS],
)

PROFILE_CHANGES = _struct(
    ("event_id", L), ("user_id", S), ("lastModifiedOn", TS), ("received_at", TS), ("source", S),
    ("age", I), ("height", I), ("weight", I), ("sex", S), ("career", S),
    ("sufferedDiseases", S), ("tags", S),
)

# Profile columns a change event may send; NULL means "not sent".
CHANGE_FIELDS = ["age", "height", "weight", "sex", "career", "sufferedDiseases", "tags"]

GUIDELINES = _struct(
    ("examguideline_id", S), ("disease_id", S), ("status", S), ("originate", S),
    ("description", S), ("concernedfactors", S), ("highriskdefine", S),
    ("highriskexpression", S), ("lowriskdefine", S), ("lowriskexpression", S),
)

DISEASES = _struct(("disease_id", S), ("name", S))

SOLUTIONS = _struct(
    ("examsolution_id", S), ("examguideline_id", S), ("riskType", S), ("subgroup", S),
    ("startage", I), ("endage", I), ("features", S), ("examfrequency_id", S), ("examitem_id", S),
)

FREQUENCIES = _struct(("examfrequency_id", S), ("name", S))
EXAM_ITEMS = _struct(("examitem_id", S), ("name", S))

USER_RULES = _struct(
    ("rule_id", S), ("user_id", S), ("guideline_id", S), ("originate", S), ("description", S),
    ("concernedfactors", S), ("riskDefine", S), ("disease_name", S), ("riskType", S),
    ("ruleExpression", S), ("status", S), ("sysflag", S), ("createdOn", TS), ("modifiedOn", TS),
    ("worker", S),
)

CHECKUP_ITEMS = _struct(
    ("checkupitem_id", S), ("subgroup", S), ("name", S), ("features", S), ("frequency", S),
    ("status", S), ("originate", S), ("description", S), ("generatedtime", TS), ("worker", S),
    ("revision", I), ("sysflag", S), ("checkuppackage_id", S), ("user_id", S),
    ("concernedFactors", S), ("disease_name", S), ("riskType", S), ("solution_id", S),
    ("riskDefine", S), ("startage", I), ("endage", I),
)

PACKAGES = _struct(
    ("checkuppackage_id", S), ("user_id", S), ("status", S), ("createby", S), ("createon", TS),
    ("generatedtime", TS), ("revision", I), ("sysflag", S),
)

STATS = _struct(
    ("checkuppackage_id", S), ("matchedRules", I), ("generatedRules", I), ("status", S),
)

APP_USERS = _struct(("user_id", S), ("username", S), ("channel", S), ("registered_on", TS))

# Table name -> declared schema. The first column of every table but the change
# feed is its key.
TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "profile_changes": PROFILE_CHANGES,
    "user_rules": USER_RULES,
    "checkup_items": CHECKUP_ITEMS,
    "packages": PACKAGES,
    "stats": STATS,
    "app_users": APP_USERS,
    "guidelines": GUIDELINES,
    "diseases": DISEASES,
    "solutions": SOLUTIONS,
    "frequencies": FREQUENCIES,
    "exam_items": EXAM_ITEMS,
}

STATE_TABLES = ["users", "user_rules", "stats", "packages", "checkup_items"]
CATALOG_TABLES = ["guidelines", "diseases", "solutions", "frequencies", "exam_items"]

KEYS = {name: schema.fields[0].name for name, schema in TABLES.items() if name != "profile_changes"}

# Tables whose extra columns are kept: rule expressions may name any profile column.
OPEN_TABLES = {"users"}

# Columns that must never be NULL, beyond the key.
REQUIRED = {
    "users": USER_STAMPS,
    "user_rules": ["user_id", "guideline_id", "createdOn", "modifiedOn"],
    "stats": ["matchedRules", "generatedRules", "status"],
}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
