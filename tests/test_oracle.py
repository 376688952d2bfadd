"""Each query against its reference SQL, run by DuckDB over the same tables."""

import pytest

from spawnlens.plans import population_sql, reference_sql, runs
from tests import oracle

QUICK = [n for n in reference_sql.BY_QUERY if not n.endswith("annual_report") and n != "script_tool_annual_report_v1"]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUICK)
def test_query_matches_reference_sql(spark, data_dir, size, name):
    root = f"{data_dir}/{size}"
    con = oracle.duckdb_over(root)
    problem = oracle.diff(getattr(runs, name)(spark, root), con, reference_sql.BY_QUERY[name])
    assert problem is None, problem


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", population_sql.BY_QUERY)
def test_population_view_matches_reference_sql(spark, data_dir, size, name):
    root = f"{data_dir}/{size}"
    problem = oracle.diff(getattr(runs, name)(spark, root), oracle.duckdb_over(root), population_sql.BY_QUERY[name])
    assert problem is None, problem


@pytest.mark.parametrize("name", ["hosted_layer_annual_report", "snapshot_folder_annual_report", "script_tool_annual_report_v1"])
def test_annual_reports_write_the_expected_rows(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    problem = oracle.diff(getattr(runs, name)(spark, root), oracle.duckdb_over(root), reference_sql.BY_QUERY[name])
    assert problem is None, problem
