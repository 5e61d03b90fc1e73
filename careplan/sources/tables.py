"""Reading the checkup tables against their declared schemas.

The file schema is checked, not inferred from data: every declared column must be
present with a compatible type, otherwise the job fails naming table and column.
Integers are widened or narrowed to the declared width, timestamps without zone are
read as UTC, and extra profile columns pass through because rules may name them.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careplan import schemas

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaMismatch(ValueError):
    """A declared column is missing or has an incompatible type."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StringType):
        return isinstance(found, T.StringType)
    if isinstance(declared, _INTEGRAL):
        return isinstance(found, _INTEGRAL)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return found == declared


def conform(df: DataFrame, name: str, declared: T.StructType | None = None,
            keep_extra: bool | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of table ``name`` and cast to it."""
    declared = declared or schemas.TABLES[name]
    keep_extra = name in schemas.OPEN_TABLES if keep_extra is None else keep_extra
    found = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        have = found.get(field.name.lower())
        if have is None:
            raise SchemaMismatch(f"table {name}: declared column {field.name} is missing")
        if not _compatible(have.dataType, field.dataType):
            raise SchemaMismatch(
                f"table {name}: column {field.name} is {have.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
        col = f"`{have.name}`"
        if isinstance(have.dataType, T.TimestampNTZType):
            col = f"from_utc_timestamp(CAST({col} AS TIMESTAMP), current_timezone())"
        elif have.dataType != field.dataType:
            col = f"CAST({col} AS {field.dataType.simpleString()})"
        cols.append(f"{col} AS `{field.name}`")
    if keep_extra:
        declared_names = {f.name.lower() for f in declared.fields}
        cols += [f"`{f.name}`" for f in df.schema.fields if f.name.lower() not in declared_names]
    return df.selectExpr(*cols)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base, name)), name)


@dataclass
class Catalog:
    """The guideline and exam catalog; small and fixed in size."""
    guidelines: DataFrame
    diseases: DataFrame
    solutions: DataFrame
    frequencies: DataFrame
    exam_items: DataFrame


@dataclass
class State:
    """The five mutable tables a checkup cycle reads and rewrites."""
    users: DataFrame
    user_rules: DataFrame
    stats: DataFrame
    packages: DataFrame
    checkup_items: DataFrame

    def replace(self, **changes: DataFrame) -> "State":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return State(**values)


def read_catalog(spark: SparkSession, base: str) -> Catalog:
    return Catalog(**{n: read_table(spark, base, n) for n in schemas.CATALOG_TABLES})


def read_state(spark: SparkSession, base: str) -> State:
    return State(**{n: read_table(spark, base, n) for n in schemas.STATE_TABLES})


def table_row_counts(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Read each table with its declared schema and count its rows, repeated rows included.

    The counts run as one Spark job over the union of per-table counts.
    """
    names = names or list(schemas.TABLES)
    parts = [read_table(spark, base, n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union
