"""Expected results as SQL, in DuckDB's dialect, for the jobs in this package.

Each ``<query>.sql`` file beside the job modules computes that query's result
directly from the raw tables, written the plain way (join first, then
group), and serves as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out


EXPECTED_SQL: dict[str, str] = _load()
