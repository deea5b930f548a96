"""Every report with an oracle statement agrees with it on the small and the dirty tables."""

from __future__ import annotations

import pytest

from pitchtrace.operators import oracle_sql, oracle_sql_names
from pitchtrace.plans import jobs
from tests.compare import compare, duckdb_result

SCALES = ("sf0.001", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", oracle_sql_names())
def test_report_matches_oracle(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    expected = duckdb_result(oracle_sql(name), tables)
    result = getattr(jobs, name)(spark, tables)
    assert compare(result, expected) == []
