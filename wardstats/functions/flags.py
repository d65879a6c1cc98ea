"""Flag and predicate expressions shared by the reports and the views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_flag(condition: Column) -> Column:
    """1 where ``condition`` is true, 0 where it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def fill_zero(c, dtype: str = "bigint") -> Column:
    return F.coalesce(_col(c), F.lit(0)).cast(dtype)


def flag_equals(c, value: str = "abnormal") -> Column:
    """Case-insensitive equality, without trimming; null is false."""
    return F.lower(F.coalesce(_col(c), F.lit(""))) == F.lit(value)


def is_abnormal(c="flag") -> Column:
    return flag_equals(c, "abnormal")


def any_null(cols) -> Column:
    """True when any of ``cols`` is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | _col(c).isNull()
    return cond
