"""Small hand-built tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from saldora.sources import schemas


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; missing columns are NULL, money columns accept numbers."""
    out = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if isinstance(f.dataType, type(schemas.MONEY)) and v is not None and not isinstance(v, Decimal):
                v = money(v)
            if f.dataType.typeName() == "date" and isinstance(v, str):
                v = d(v)
            vals.append(v)
        out.append(tuple(vals))
    return spark.createDataFrame(out, schema)


def ledger(spark, rows):
    return frame(spark, schemas.LEDGER, rows)


def rules(spark, rows):
    base = {"interval_num": 1, "status": "aktiv", "variability": 0.0}
    return frame(spark, schemas.RECURRING, [{**base, **r} for r in rows])


def oneoffs(spark, rows):
    return frame(spark, schemas.ONEOFF, rows)


def inflation(spark, rows):
    return frame(spark, schemas.INFLATION, rows)


def accounts(spark, ibans, konto="Giro"):
    return frame(spark, schemas.ACCOUNTS, [{"Person": "P", "Bank": "B", "Konto": konto, "IBAN": i} for i in ibans])
