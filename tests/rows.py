"""Building small tables by hand: named values, every other declared column NULL."""

from __future__ import annotations

import datetime as dt

from careplan import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def frame(spark, table: str, rows: list[dict]):
    schema = schemas.TABLES[table]
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def member(user_id: str, **values) -> dict:
    row = {"user_id": user_id, "height": 170, "weight": 65, "age": 0,
           "sufferedDiseases": "", "inheritDiseases": "", "concernDiseases": "", "tags": "",
           "lastModifiedOn": ts("1990-01-01"), "lastPreparedOn": ts("1980-01-01"),
           "lastMatchedOn": ts("1980-01-01"), "lastGeneratedOn": ts("1980-01-01"),
           "lastReleasedOn": ts("1980-01-01"), "lastEvaluatedOn": ts("1980-01-01")}
    row.update(values)
    return row
