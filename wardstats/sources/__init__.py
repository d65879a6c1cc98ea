"""Sources and sinks: table contracts, Parquet and CSV readers, CSV writers."""

from wardstats.sources.contracts import CONTRACTS, TABLE_NAMES, TableContract
from wardstats.sources.tables import MissingColumnsError, Tables, conform_table, scan_table, scan_tables

__all__ = ["CONTRACTS", "TABLE_NAMES", "MissingColumnsError", "TableContract", "Tables",
           "conform_table", "scan_table", "scan_tables"]
