"""Load and conform raw tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DecimalType, IntegralType, StringType, TimestampNTZType)

from wardstats.functions.timestamps import parse_timestamp
from wardstats.sources.contracts import CONTRACTS, TableContract


class MissingColumnsError(ValueError):
    """A table lacks columns that its contract requires."""


def _convert(df: DataFrame, name: str, target: DataType, parse_times: bool) -> Column:
    source = df.schema[name].dataType
    c = F.col(name)
    if source == target:
        return c
    if isinstance(source, StringType):
        if isinstance(target, TimestampNTZType):
            return parse_timestamp(c) if parse_times else c
        if isinstance(target, IntegralType):
            # Whole numbers written as "12.0" are accepted; anything else is null.
            as_dec = c.try_cast(DecimalType(38, 6))
            whole = F.when(as_dec == F.floor(as_dec), as_dec)
            return F.coalesce(c.try_cast(target), whole.try_cast(target))
    if isinstance(target, TimestampNTZType) and not parse_times and isinstance(source, StringType):
        return c
    return c.try_cast(target)


def conform_table(df: DataFrame, contract: TableContract, parse_times: bool = True) -> DataFrame:
    """Check the contract's required columns and cast known columns by name.

    Fails naming every missing required column.  Extra columns are kept,
    column order of the input does not matter, and values that cannot be
    converted become null.  With ``parse_times=False`` timestamp text stays
    text.
    """
    present = set(df.columns)
    missing = [n for n in contract.required_names if n not in present]
    if missing:
        raise MissingColumnsError(
            f"table '{contract.name}' is missing required columns: {missing}")
    known = contract.types
    exprs = []
    for name in df.columns:
        if name in known:
            exprs.append(_convert(df, name, known[name], parse_times).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` and conform it to its contract."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return conform_table(df, CONTRACTS[name])


def scan_tables(spark: SparkSession, root: str,
                names: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Lazily read the named tables (all eight by default) from a folder of Parquet files."""
    return {n: scan_table(spark, root, n) for n in (names or CONTRACTS)}


class Tables(Mapping):
    """Tables of one folder, read lazily on first use and kept for reuse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self._frames = spark, root, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(CONTRACTS)

    def __len__(self) -> int:
        return len(CONTRACTS)
