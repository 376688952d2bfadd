"""The hand-worked survey: metadata, both summaries and the detail tables."""

import pytest

from spawnlens.config import ReportConfig
from spawnlens.plans import reports
from tests.golden import golden_dataset

CFG = ReportConfig(2021)


@pytest.fixture(scope="module")
def ds(spark):
    return golden_dataset(spark)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_metadata(ds):
    rows = by_key(reports.survey_metadata(ds, CFG), "globalid")
    assert sorted(k[0] for k in rows) == ["s1", "s2", "s3", "s4", "s6"]
    expected = {
        "s1": ("11/04/2021", "Zed Oak, Ana Ruiz", "0 days 02:30:00", "11/04/2021 23:59:59 PDT-0700"),
        "s2": ("11/05/2021", "Kim Lee, Kim Lee", "0 days 00:55:00", "11/05/2021 00:00:00 PDT-0700"),
        "s3": ("11/07/2021", None, "0 days 02:30:00", "11/07/2021 13:00:00 PST-0800"),
        "s4": ("12/31/2020", None, "-1 days +23:00:00", "12/31/2020 20:00:00 PST-0800"),
        "s6": ("12/01/2021", None, "NaT", None),
    }
    for gid, (date, names, duration, created) in expected.items():
        r = rows[(gid,)]
        assert (r["dtmDate_Pacific"], r["strFullName"], r["dtmManualTimeTotal"], r["CreationDate_Pacific"]) == (
            date, names, duration, created), gid
    assert len(reports.survey_metadata(ds, CFG).columns) == 17


def test_live_summary(ds):
    rows = by_key(reports.live_summary(ds, CFG), "globalid", "strLiveSpecies")
    expected = {
        ("s1", "Chum"): (2, 1, 1, 0, 1, 1.0, 2),
        ("s1", None): (1, 0, 0, 1, 0, 0.0, 0),
        ("s2", "Chum"): (5, 2, 2, 1, 1, 2.0, 1),
        ("s2", "Coho"): (1, 0, 1, 0, 0, 0.0, 4),
        ("s3", None): (0, None, None, None, None, None, None),
        ("s4", "Coho"): (1, 1, 0, 0, 0, 0.0, 0),
        ("s6", None): (0, None, None, None, None, None, None),
    }
    measures = ["intLiveFish", "intMales", "intFemales", "intUnknown", "intReddBuilding", "dblPairs", "intNumRedds"]
    assert set(rows) == set(expected)
    for key, values in expected.items():
        assert tuple(rows[key][m] for m in measures) == values, key
    assert len(reports.live_summary(ds, CFG).columns) == 23


def test_carcass_summary(ds):
    rows = by_key(reports.carcass_summary(ds, CFG), "globalid", "strCarcassSpecies")
    expected = {
        ("s1", "Chum"): (10, 7, 3, 2, 1, 0, 0),
        ("s2", "Coho"): (15, 0, 15, 0, 0, 1, 2),
        ("s3", None): (0, None, None, None, None, None, None),
        ("s4", None): (0, None, None, None, None, None, None),
        ("s6", None): (0, None, None, None, None, None, None),
    }
    measures = ["intTotalCarcasses", "intCountedLast", "intNewNumCarcasses", "intNewMales", "intNewFemales",
                "intNewJuveniles", "intNewUnknown"]
    assert set(rows) == set(expected)
    for key, values in expected.items():
        assert tuple(rows[key][m] for m in measures) == values, key


def test_detail_row_counts(ds):
    assert reports.live_detail(ds, CFG).count() == 9
    extract = reports.live_current_extract(ds, CFG)
    assert sorted(r["globalid_y"] for r in extract.collect()) == ["l4", "l5", "l6", "l7"]
    assert reports.carcass_detail(ds, CFG).count() == 9
    review = reports.carcass_review_rollup(ds, CFG).collect()
    assert len(review) == 3
    null_species = [r for r in review if r["strCarcassSpecies"] is None]
    assert [(r["globalid_x"], r["intNumCarcasses"]) for r in null_species] == [("s4", 6)]


def test_extract_creation_text_is_iso_with_offset(ds):
    rows = by_key(reports.live_current_extract(ds, CFG), "globalid_y")
    assert rows[("l4",)]["CreationDate_Pacific_x"] == "2021-11-05 00:00:00-07:00"


def test_detail_sort_order(ds):
    rows = reports.live_detail(ds, CFG).collect()
    keys = [(r["strStream"], r["dtmDate_Pacific"]) for r in rows]
    # Text order of the local date, nulls last: s4's 12/31/2020 sorts after the November dates.
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0] or "", k[1] is None, k[1] or ""))
    assert keys[-1] == (None, "12/01/2021")
    assert [r["globalid_x"] for r in rows if r["strStream"] == "Birch"] == ["s4"]


def test_v1_live_summary_drops_null_species(ds):
    rows = by_key(reports.live_summary_v1(ds, CFG), "globalid", "strLiveSpecies")
    assert ("s1", None) not in rows
    assert rows[("s1", "Chum")]["intLiveFish"] == 2
