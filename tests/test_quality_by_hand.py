"""Season totals and quality checks over a few visits, with answers worked out by hand.

Mill Creek has one visit under the older form and two under the current one; a fourth visit has no date. All rows are made up.
"""

import datetime as dt

import pytest

from spawnlens.config import ReportConfig
from spawnlens.plans import analytics, populations
from spawnlens.sources import schemas
from spawnlens.sources.tables import SurveyDataset
from tests.test_runs_by_hand import rows, table

CFG = ReportConfig()
OLD, A, B = dt.datetime(2020, 10, 1, 20), dt.datetime(2024, 10, 1, 20), dt.datetime(2024, 10, 11, 20)


@pytest.fixture(scope="module")
def ds(spark):
    creek = {"strStream": "Mill Creek"}
    visits = [
        creek | {"globalid": "old", "dtmDate": OLD, "CreationDate": OLD, "dtmManualTimeTurn": "25:00", "dtmManualTimeEnd": "9:00", "ysnLiveFish": "maybe"},
        creek | {"globalid": "a", "dtmDate": A, "CreationDate": A, "dtmManualTimeStart": "9:00", "dtmManualTimeEnd": "10:30", "ysnLiveFish": "no", "ysnCarcasses": "yes"},
        creek | {"globalid": "b", "dtmDate": B, "CreationDate": B, "dtmManualTimeStart": "9:00", "ysnLiveFish": "yes", "ysnCarcasses": "no"},
        {"globalid": "undated"}]
    live = [
        ("l1", "a", "Coho", {"strLiveSex": "M", "strReddID": "r1"}), ("l2", "a", "Coho", {"ysnPairs": "yes", "strReddID": "r2"}),
        ("l3", "a", "Chum", {"strLiveSex": "Unk"}), ("l3", "a", "Chum", {"strLiveSex": "Unk"}),
        ("l4", "old", "Coho", {"strLiveSex": "F", "strReddID": "r1"}), ("l5", "gone", "Coho", {}), ("l6", None, "Coho", {})]
    finds = [("f1", "Coho", "Fresh", None, 2), ("f2", "Coho", "Decomposed", None, 3), ("f3", "Pink", None, "no", 1)]
    people = [("{a}", "Ana", "Lund"), ("a", " Ana", "Lund"), ("b", "Ana", "Lund"), ("gone", "Bo", "Ek")]
    return SurveyDataset(
        table(spark, schemas.SURVEYS, visits),
        table(spark, schemas.LIVE, [{"globalid": i, "parentglobalid": v, "strLiveSpecies": kind, **more} for i, v, kind, more in live]),
        table(spark, schemas.CARCASSES, [
            {"globalid": i, "parentglobalid": "a", "strCarcassSpecies": kind, "strDecomposedFresh": state, "ysnCountedLast": last, "intNumCarcasses": n}
            for i, kind, state, last, n in finds]),
        table(spark, schemas.OBSERVERS, [{"objectid": i, "parentglobalid": v, "strFirstName": first, "strLastName": last} for i, (v, first, last) in enumerate(people)]))


def test_season_totals(ds):
    """A lone male and a pair are three coho; the chum that came twice counts twice. Decayed carcasses were counted before."""
    live = analytics.stream_season_live_totals(ds, CFG).select("year", "strLiveSpecies", "surveys", "intLiveFish")
    assert rows(live) == [(2020, "Coho", 1, 1), (2024, "Chum", 1, 2), (2024, "Coho", 1, 3)]
    carcasses = analytics.stream_season_carcass_totals(ds).select("year", "strCarcassSpecies", "surveys", "intTotalCarcasses", "intNewNumCarcasses")
    assert rows(carcasses) == [(2024, "Coho", 1, 5, 2), (2024, "Pink", 1, 1, 1)]
    assert rows(analytics.live_carcass_side_by_side(ds, CFG)) == [("a", "Chum", 2, 0), ("a", "Coho", 3, 5), ("a", "Pink", 0, 1)]


def test_peak_counts(ds):
    found = analytics.stream_peak_live_counts(ds, CFG).where("strLiveSpecies = 'Coho' AND year = 2024")
    assert rows(found) == [(2024, "Mill Creek", "Coho", 3, "10/01/2024", "a", 1)]


def test_effort(ds):
    """Only one visit has both clock times; when the crew turned round doesn't matter. A name typed twice for a visit is one person."""
    assert rows(analytics.survey_effort_by_stream(ds)) == [(2020, "Mill Creek", 1, 0, 0), (2024, "Mill Creek", 2, 1, 90)]
    assert rows(analytics.observer_effort(ds)) == [(2024, "Ana Lund", 2)]


def test_redd_labels(ds):
    """One label seen in both years, another only in the second."""
    assert rows(analytics.distinct_redds_by_stream(ds)) == [(2020, "Mill Creek", 1), (2024, "Mill Creek", 2)]
    assert rows(analytics.approx_distinct_redds_by_stream(ds)) == [(2020, "Mill Creek", 1.0), (2024, "Mill Creek", 2.0)]
    assert rows(analytics.redd_resighting_history(ds, CFG)) == [
        ("Mill Creek", "r1", 2, 2, OLD.date(), A.date(), 1461), ("Mill Creek", "r2", 1, 1, A.date(), A.date(), 0)]


def test_eras(ds):
    assert rows(analytics.era_row_counts(ds, CFG).select("year", "surveys", "live_rows")) == [(2020, 1, 1), (2024, 2, 4)]


def test_broken_rows(ds):
    """A flag that says no with four sightings, one that says yes with none, and children of visits that don't exist."""
    assert rows(analytics.flag_count_conflicts(ds)) == [("a", "live", "no", 4), ("b", "live", "yes", 0)]
    assert rows(analytics.repeated_observation_rows(ds)) == [("live", "l3", 2)]
    assert set(rows(analytics.orphan_observations(ds).select("layer", "globalid"))) == {("live", "l5"), ("live", "l6"), ("observers", "g3")}
    assert rows(analytics.validate_survey_inputs(ds)) == [
        ("live", "l3", "repeated_row"), ("live", "l5", "orphan_parent"), ("live", "l6", "null_parent"), ("observers", "g3", "orphan_parent"),
        ("surveys", "old", "bad_clock"), ("surveys", "old", "unlisted_value"), ("surveys", "undated", "null_date")]


def test_carcass_versions(spark, ds):
    """Two carcasses become three and are then deleted; the other finds never change."""
    changes = [{"edit_seq": n, "dtmEdited": dt.datetime(2024, 11, n), "globalid": "f1", "strOperation": kind, "intNumCarcasses": count}
               for n, kind, count in ((1, "update", 3), (2, "delete", None))]
    found = populations.carcass_versions(ds.carcasses, table(spark, schemas.CARCASS_EDITS, changes))
    first, second = dt.datetime(2024, 11, 1), dt.datetime(2024, 11, 2)
    assert {(r.globalid, r.valid_from, r.valid_to, r.intNumCarcasses, r.parentglobalid) for r in found.collect()} == {
        ("f1", None, first, 2, "a"), ("f1", first, second, 3, "a"), ("f2", None, None, 3, "a"), ("f3", None, None, 1, "a")}
