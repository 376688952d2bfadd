"""Physical plans: the year range reaches the Parquet scan, scans read only needed
columns, no Python runs per row, and summaries aggregate before joining."""

import pytest

from spawnlens.config import ReportConfig
from spawnlens.plans import reports
from spawnlens.session import rows_filtered_before_joins
from spawnlens.sources.tables import load_dataset

CFG = ReportConfig()


@pytest.fixture(scope="module")
def ds(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return load_dataset(spark, f"{data_dir}/sf0.01")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]


@pytest.mark.parametrize(
    "build", [reports.live_summary, reports.carcass_summary, reports.survey_metadata, reports.live_detail, reports.carcass_detail]
)
def test_year_filter_is_pushed_to_the_survey_scan(ds, build):
    plan = plan_text(build(ds, CFG))
    survey_scans = scans(plan, "survey_visits")
    assert survey_scans
    for line in survey_scans:
        assert "PushedFilters: [IsNotNull(dtmDate), GreaterThanOrEqual(dtmDate,2024-01-01T00:00)" in line
        assert "LessThan(dtmDate,2025-01-01T00:00)" in line


def test_scans_read_only_needed_columns(ds):
    plan = plan_text(reports.live_summary(ds, CFG))
    (live_scan,) = scans(plan, "live_sightings")
    assert "SHAPE" not in live_scan and "strReddID" not in live_scan and "EditDate" not in live_scan


@pytest.mark.parametrize(
    "build", [reports.live_summary, reports.carcass_summary, reports.live_detail, reports.live_current_extract, reports.union_eras]
)
def test_no_python_in_the_plan(ds, build):
    plan = plan_text(build(ds, CFG))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_observations_are_aggregated_before_the_survey_join(ds):
    plan = reports.live_summary(ds, CFG)._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate over sightings sits below the join with the surveys.
    join_at = plan.index("Join LeftOuter")
    agg_at = plan.index("Aggregate [parentglobalid")
    assert agg_at > join_at


@pytest.mark.parametrize("prepared", [False, True])
@pytest.mark.parametrize("build", [reports.live_detail, reports.carcass_detail])
def test_observations_of_other_years_are_not_shuffled(spark, ds, build, prepared):
    """With more surveys than can be broadcast, observations pass a filter of the year's survey ids before the shuffle."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        surveys = reports.survey_context(ds, CFG)
        if prepared:
            surveys = surveys.localCheckpoint().where(f"report_year = {CFG.year}")
        with rows_filtered_before_joins(spark):
            plan = plan_text(build(ds, CFG, surveys))
    finally:
        spark.conf.set(threshold, before)
    assert any("might_contain" in line and "parentglobalid" in line for line in plan.splitlines())
