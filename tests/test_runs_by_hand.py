"""Views of a run of fish over a small season, with answers worked out by hand.

One stream: a visit in 2023 that sees 2 fish, then three visits ten days apart in 2024 that see 1, 5 and 4.
"""

import datetime as dt

import pytest

from spawnlens.config import ReportConfig
from spawnlens.plans import populations
from spawnlens.sources import schemas
from spawnlens.sources.tables import SurveyDataset

CFG = ReportConfig()
DATES = {"z": dt.date(2023, 10, 1), "a": dt.date(2024, 10, 1), "b": dt.date(2024, 10, 11), "c": dt.date(2024, 10, 21)}


def table(spark, schema, rows):
    """Rows with null in every column they don't name."""
    return spark.createDataFrame([tuple({"globalid": f"g{i}", **row}.get(n) for n in schema.names) for i, row in enumerate(rows)], schema)


@pytest.fixture(scope="module")
def ds(spark):
    noon = {visit: dt.datetime.combine(day, dt.time(20)) for visit, day in DATES.items()}
    visits = [{"globalid": v, "strStream": "Mill Creek", "dtmDate": t, "CreationDate": t} for v, t in noon.items()]
    male, pair = {"strLiveSex": "M"}, {"ysnPairs": "yes"}
    seen = [("z", male), ("z", male), ("a", male | {"SHAPE": (1250.0, -10.0, 3857), "intNumRedds": 2}),
            ("b", male), ("b", male), ("b", male), ("b", pair), ("c", pair | {"strLiveSex": "Unk"}), ("c", {"strLiveSex": "F"})]
    crews = [("a", "Ana", "Lund"), ("a", "Bo", "Ek"), ("b", "Bo", "Ek"), ("b", " Ana", "Lund"), ("c", "Ana", "Lund")]
    observers = [{"objectid": i, "parentglobalid": v, "strFirstName": first, "strLastName": last} for i, (v, first, last) in enumerate(crews)]
    finds = [{"globalid": "f", "parentglobalid": "a", "strCarcassSpecies": "Coho", "strCarcassSex": "M", "strDecomposedFresh": "Fresh", "intNumCarcasses": 2}]
    return SurveyDataset(
        table(spark, schemas.SURVEYS, visits),
        table(spark, schemas.LIVE, [{"parentglobalid": v, "strLiveSpecies": "Coho", **row} for v, row in seen]),
        table(spark, schemas.CARCASSES, finds),
        table(spark, schemas.OBSERVERS, observers))


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_escapement(spark, ds):
    """1 fish for 5 days, 5 for 10 and 4 for 5 are 75 fish days; a fish stays 15. One visit alone spans no days."""
    marked = table(spark, schemas.MARKED_FISH, [{"fish_id": i, "strLiveSpecies": "Coho", "intResidenceDays": d} for i, d in enumerate((10, 20))])
    assert rows(populations.area_under_curve_escapement(ds, marked, CFG)) == [
        (2023, "Mill Creek", "Coho", 0.0, 15.0, 0.0), (2024, "Mill Creek", "Coho", 75.0, 15.0, 5.0)]


def test_density(spark, ds):
    """Two kilometres walked, one of them downstream, show 6 fish and 2 redds; the third visit has no length."""
    reaches = spark.createDataFrame([("a", 0, 1000), ("b", 1500, 500), ("c", 7, 7)], "globalid string, intStartMeter int, intEndMeter int")
    assert rows(populations.stream_density_per_km(ds, reaches, CFG)) == [(2024, "Mill Creek", "Coho", 2.0, 3.0, 1.0)]


def test_trend(ds):
    """2 fish a visit in 2023 and 10 / 3 in 2024."""
    [(*stream, mean, trend)] = rows(populations.stream_population_trend(ds, CFG))
    assert stream == ["Mill Creek", "Coho", 2] and (mean, trend) == pytest.approx((8 / 3, 4 / 3))


def test_run_timing(ds):
    """Of 10 fish the first visit has a tenth, the second passes half, the third nine tenths."""
    z, a, b, c = DATES.values()
    assert rows(populations.run_timing_by_stream(ds, CFG)) == [(2023, "Mill Creek", "Coho", 2, z, z, z, z, z), (2024, "Mill Creek", "Coho", 10, a, a, b, c, c)]


def test_forecast(ds):
    """In 2023 all fish were there by the first of October, so each count of 2024 so far is also its forecast."""
    z, a, b, c = DATES.values()
    run = ("Mill Creek", "Coho")
    assert rows(populations.run_forecast_by_date(ds, CFG)) == [
        (2023, *run, z, 2, 0, None, None, 2), (2024, *run, a, 1, 1, 1.0, 1.0, 10), (2024, *run, b, 6, 1, 1.0, 6.0, 10), (2024, *run, c, 10, 1, 1.0, 10.0, 10)]


def test_crews(ds):
    """The same two people walk twice, then one of them alone."""
    assert rows(populations.observer_crew_consistency(ds, CFG)) == [(2024, "Mill Creek", 3, 2, 1)]


def test_hotspots(ds):
    """Only one sighting has a position, 10 metres south of the equator: cells go down."""
    assert rows(populations.spawning_hotspot_grid(ds, CFG)) == [(2024, "Coho", 2, -1, 1, 2)]


def test_corrections(spark, ds):
    """An update makes two carcasses three, and a later one turns them into a female's; the latest counts."""
    edit = {"globalid": "f", "strOperation": "update", "strCarcassSpecies": "Coho", "strDecomposedFresh": "Fresh", "intNumCarcasses": 3}
    edits = table(spark, schemas.CARCASS_EDITS, [
        edit | {"edit_seq": n, "dtmEdited": dt.datetime(2024, 11, n), "strCarcassSex": sex} for n, sex in ((1, "M"), (2, "F"))])
    found = {r.measure: (r.published, r.corrected) for r in populations.carcass_report_corrections(ds, edits, CFG).collect()}
    assert found == {"intTotalCarcasses": (2, 3), "intNewNumCarcasses": (2, 3), "intNewMales": (2, 0), "intNewFemales": (0, 3)}
