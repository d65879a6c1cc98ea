"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

HOSPITAL_TABLES = ("patients", "admissions", "diagnoses_icd", "d_icd_diagnoses", "labevents",
                   "d_labitems", "transfers", "icustays")


def data_root(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in HOSPITAL_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)  # Decimal
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None
                  else 0) if not isinstance(v, float) else (False, "num", round(v, 6))
                 for v in row)


def assert_same_rows(spark_df, sql: str, root: str, tol: float = 1e-9,
                     columns: list[str] | None = None) -> int:
    """Both sides hold the same multiset of rows over the oracle's columns."""
    cols, expected = duckdb_rows(sql, root)
    cols = columns or cols
    missing = [c for c in cols if c not in spark_df.columns]
    assert not missing, f"Spark result lacks columns {missing}"
    actual = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    expected = [tuple(_norm(v) for v in row[:len(cols)]) for row in expected]
    assert len(actual) == len(expected), f"row counts differ: spark {len(actual)} vs sql {len(expected)}"
    actual.sort(key=_key)
    expected.sort(key=_key)
    for a, e in zip(actual, expected):
        if not all(_close(x, y, tol) for x, y in zip(a, e)):
            raise AssertionError(f"rows differ over {cols}:\n spark {a}\n sql   {e}")
    return len(actual)
