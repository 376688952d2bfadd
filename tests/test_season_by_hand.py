"""Season views over four visits to one stream, ten days apart, with answers worked out by hand."""

import datetime as dt

import pytest

from spawnlens.config import ReportConfig
from spawnlens.plans import populations
from spawnlens.sources.tables import SurveyDataset

CFG = ReportConfig()
DAYS = [dt.date(2024, 10, 1) + dt.timedelta(10 * i) for i in range(4)]


@pytest.fixture(scope="module")
def ds(spark):
    noon = [dt.datetime.combine(day, dt.time(20)) for day in DAYS]
    surveys = spark.createDataFrame([(f"v{i}", "Mill Creek", t, t) for i, t in enumerate(noon)], "globalid string, strStream string, dtmDate timestamp_ntz, CreationDate timestamp_ntz")
    live = [("v0", "M", None), ("v1", None, "one"), ("v1", None, "two"), ("v2", "F", "two"), ("v3", None, "three"), ("gone", "M", "four")]
    finds = [("v0", "Fresh", None, 2), ("v1", None, "yes", 3), ("v2", "Decomposed", None, 2), ("v3", None, None, 1)]
    return SurveyDataset(
        surveys,
        spark.createDataFrame([(p, s, None, r) for p, s, r in live], "parentglobalid string, strLiveSex string, ysnPairs string, strReddID string"),
        spark.createDataFrame([(p, "Coho", *rest) for p, *rest in finds], "parentglobalid string, strCarcassSpecies string, strDecomposedFresh string, ysnCountedLast string, intNumCarcasses int"),
        None)


def test_redd_life(ds):
    """Redd one lives 5 + 5 days, two 5 + 10 + 5, three 5 so far. Of the two that reach day 10 one vanishes then: half."""
    assert [tuple(r) for r in populations.redd_life_by_stream(ds, CFG).collect()] == [(2024, "Mill Creek", 3, 2, 10.0)]


def test_coverage_gap(ds):
    """Fish were there from the first to the third visit, with nine days between visits; the earlier gap counts."""
    assert [tuple(r) for r in populations.survey_coverage_gaps(ds, CFG).collect()] == [
        (2024, "Mill Creek", DAYS[0], DAYS[2], 9, dt.date(2024, 10, 2), dt.date(2024, 10, 10))]


def test_recounts(ds):
    """Two new carcasses can't be counted again as three; two on the next visit are fine."""
    assert [tuple(r) for r in populations.recounts_without_source(ds, CFG).collect()] == [(2024, "Mill Creek", "Coho", DAYS[1], 3, 2)]


def test_reaches(spark, ds):
    """One walk up, one down over its upper half, one of no length: the lower half was walked once, the upper twice."""
    reaches = spark.createDataFrame([("v0", 0, 100), ("v1", 100, 50), ("v2", 70, 70), ("v3", None, 5)], "globalid string, intStartMeter int, intEndMeter int")
    found = populations.reach_coverage_map(ds, reaches, CFG).collect()
    assert sorted(map(tuple, found)) == [(2024, "Mill Creek", 0, 50, 1), (2024, "Mill Creek", 50, 100, 2)]
