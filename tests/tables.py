"""Small hand-built hospital tables for edge-case tests.

Every patient, admission and result built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import StructField, StructType

from wardstats.sources.contracts import COLUMN_ORDER, CONTRACTS


def schema(name: str) -> StructType:
    types = CONTRACTS[name].types
    return StructType([StructField(c, types[c], True) for c in COLUMN_ORDER[name]])


def make_tables(spark, **rows) -> dict:
    """A full set of eight tables; unspecified tables are empty.

    Each row is a dict; absent columns are null.
    """
    out = {}
    for name in CONTRACTS:
        cols = COLUMN_ORDER[name]
        data = [tuple(r.get(c) for c in cols) for r in rows.get(name, [])]
        out[name] = spark.createDataFrame(data, schema(name))
    return out


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
