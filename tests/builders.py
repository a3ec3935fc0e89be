"""Small ledger tables built in tests, with the declared schemas (missing columns are NULL)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from ledgerspark import schemas


def _value(field: T.StructField, v):
    if v is None:
        return [] if isinstance(field.dataType, T.ArrayType) else None
    if isinstance(field.dataType, T.DecimalType):
        return Decimal(str(v))
    if isinstance(field.dataType, T.DateType) and isinstance(v, str):
        return dt.date.fromisoformat(v)
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)) and isinstance(v, str):
        return dt.datetime.fromisoformat(v)
    return v


def table(spark, name: str, rows: list[dict]):
    schema = schemas.TABLES[name]
    data = [tuple(_value(f, r.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def line(id, move_id, account_id, debit=0, credit=0, date="2021-01-01", company_id=1, **kw):
    row = dict(id=id, move_id=move_id, account_id=account_id, debit=debit, credit=credit,
               balance=Decimal(str(debit)) - Decimal(str(credit)), date=date, company_id=company_id,
               parent_state="posted", journal_id=1, company_currency_id=1, currency_id=1, tax_exigible=True,
               reconciled=False, create_date="2021-01-01 00:00:00", move_name=f"M{move_id}")
    row.update(kw)
    return row


def partial(id, debit_line, credit_line, amount, max_date, **kw):
    row = dict(id=id, debit_move_id=debit_line, credit_move_id=credit_line, amount=amount, max_date=max_date,
               debit_amount_currency=amount, credit_amount_currency=amount, debit_currency_id=1,
               credit_currency_id=1, company_id=1, create_date="2021-01-01 00:00:00")
    row.update(kw)
    return row
