"""Every query that has expected-result SQL returns the same rows as that SQL.

The SQL is written the plain way, from each query's definition, and runs in
DuckDB over the same Parquet files; the Spark plans differ (pre-aggregation,
grouping sets, scalar subqueries), so agreement checks the plans.
"""

import pytest

from tests.compare import assert_same_rows, data_root
from wardstats import jobs
from wardstats.plans.expected import EXPECTED_SQL

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_query_matches_expected_sql(spark, name, scale):
    root = data_root(scale)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, EXPECTED_SQL[name], root)
