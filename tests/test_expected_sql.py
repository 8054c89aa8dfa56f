"""Each job against the DuckDB statement of its expected result, over the same source tables."""

from __future__ import annotations

import pytest

from cartilha.plans import catalog
from cartilha.plans.expected_sql import expected_results_sql
from tests.helpers import PROJECT_TABLES, duckdb_rows, normalized

CASES = sorted(n for n in expected_results_sql() if hasattr(catalog, n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_expected_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    got = getattr(catalog, name)(spark, folder).collect()
    want = duckdb_rows(folder, expected_results_sql()[name], PROJECT_TABLES)
    g, w = normalized(got), normalized(want)
    assert len(g) == len(w), f"{name}: {len(g)} rows, expected {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{name}: first differences {diff[:3]}"
