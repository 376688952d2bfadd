"""A small hand-built survey with worked answers, covering the era cutover by one
second, a daylight-saving day, a late-December visit that belongs to the next
UTC year, padded and repeated observer names, and null species, sexes and flags.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from spawnlens.sources import schemas
from spawnlens.sources.tables import SurveyDataset


def ts(s: str | None) -> dt.datetime | None:
    return None if s is None else dt.datetime.fromisoformat(s)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def golden_dataset(spark: SparkSession) -> SurveyDataset:
    s = schemas.SURVEYS
    surveys = [
        _row(s, globalid="s1", strStream="Alder", dtmDate=ts("2021-11-04 19:00:00"), CreationDate=ts("2021-11-05 06:59:59"),
             dtmManualTimeStart="09:00", dtmManualTimeEnd="11:30", ysnLiveFish="yes", ysnCarcasses="yes"),
        _row(s, globalid="s2", strStream="Alder", dtmDate=ts("2021-11-05 19:00:00"), CreationDate=ts("2021-11-05 07:00:00"),
             dtmManualTimeStart="9:05", dtmManualTimeEnd="10:00", ysnLiveFish="yes", ysnCarcasses="yes"),
        _row(s, globalid="s3", strStream="Birch", dtmDate=ts("2021-11-07 20:00:00"), CreationDate=ts("2021-11-07 21:00:00"),
             dtmManualTimeStart="00:30", dtmManualTimeEnd="03:00", ysnLiveFish="no", ysnCarcasses="no"),
        _row(s, globalid="s4", strStream="Birch", dtmDate=ts("2021-01-01 03:00:00"), CreationDate=ts("2021-01-01 04:00:00"),
             dtmManualTimeStart="15:00", dtmManualTimeEnd="14:00", ysnLiveFish="no", ysnCarcasses="yes"),
        _row(s, globalid="s5", strStream="Birch", dtmDate=ts("2022-01-01 02:00:00"), CreationDate=ts("2022-01-01 03:00:00"),
             dtmManualTimeStart="09:00", dtmManualTimeEnd="10:00", ysnLiveFish="yes", ysnCarcasses="no"),
        _row(s, globalid="s6", strStream=None, dtmDate=ts("2021-12-01 20:00:00"), CreationDate=None,
             dtmManualTimeStart=None, dtmManualTimeEnd="10:00", ysnLiveFish="yes", ysnCarcasses="no"),
    ]
    o = schemas.OBSERVERS
    created = ts("2021-11-05 00:00:00")
    observers = [
        _row(o, objectid=1, globalid="{o1}", parentglobalid="{s1}", strFirstName="Zed", strLastName=" Oak", CreationDate=created, EditDate=created),
        _row(o, objectid=2, globalid="{o2}", parentglobalid="{s1}", strFirstName=" Ana ", strLastName="Ruiz", CreationDate=created, EditDate=created),
        _row(o, objectid=3, globalid="{o3}", parentglobalid="{s2}", strFirstName="Kim", strLastName="Lee", CreationDate=created, EditDate=created),
        _row(o, objectid=4, globalid="{o4}", parentglobalid="{s2}", strFirstName="Kim", strLastName="Lee", CreationDate=created, EditDate=created),
    ]
    lv = schemas.LIVE

    def live(gid, parent, species, sex, pairs, building, redds, fishredd):
        return _row(lv, globalid=gid, parentglobalid=parent, strLiveSpecies=species, strLiveSex=sex, ysnPairs=pairs,
                    ysnReddBuilding=building, intNumRedds=redds, strLiveFishRedd=fishredd)

    lives = [
        live("l1", "s1", "Chum", "M", "yes", "yes", 2, None),
        live("l2", "s1", "Chum", "F", "yes", "no", None, None),
        live("l3", "s1", None, "Unk", "no", "no", None, "Redd"),
        live("l4", "s2", "Chum", "M", "yes", "yes", None, "Live Fish"),
        live("l5", "s2", "Chum", "Unk", "yes", "no", 5, "Live Fish and Redd"),
        live("l6", "s2", "Coho", None, None, None, None, "Redd"),
        live("l7", "s2", "Coho", "F", "no", "no", 3, "Live Fish"),
        live("l8", "s4", "Coho", "M", "no", "no", None, None),
        live("l9", "s5", "Coho", "M", "no", "no", None, "Live Fish"),
        live("l10", "s6", "Coho", "M", "no", "no", None, "Live Fish"),
        live("l11", "s9", "Coho", "M", "no", "no", None, "Live Fish"),
    ]
    c = schemas.CARCASSES

    def carcass(gid, parent, species, sex, decay, n, counted):
        return _row(c, globalid=gid, parentglobalid=parent, strCarcassSpecies=species, strCarcassSex=sex,
                    strDecomposedFresh=decay, intNumCarcasses=n, ysnCountedLast=counted)

    carcasses = [
        carcass("c1", "s1", "Chum", "M", "Fresh", 2, None),
        carcass("c2", "s1", "Chum", "F", "Decomposed", 3, None),
        carcass("c3", "s1", "Chum", "F", "Decomposed", 1, "no"),
        carcass("c4", "s1", "Chum", "M", "Fresh", 4, "yes"),
        carcass("c5", "s2", "Coho", "J", "Fresh", 1, "no"),
        carcass("c6", "s2", "Coho", "Unk", "Fresh", 2, None),
        carcass("c7", "s2", "Coho", None, "Fresh", 5, "no"),
        carcass("c8", "s2", "Coho", "M", None, 7, None),
        carcass("c9", "s4", None, "M", "Fresh", 6, "no"),
    ]
    return SurveyDataset(
        surveys=spark.createDataFrame(surveys, schemas.SURVEYS),
        live=spark.createDataFrame(lives, schemas.LIVE),
        carcasses=spark.createDataFrame(carcasses, schemas.CARCASSES),
        observers=spark.createDataFrame(observers, schemas.OBSERVERS),
    )
