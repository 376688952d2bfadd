"""Declared schemas of the survey layers.

Only the columns the reports use are required; sources may carry more, which
pass through untouched. Timestamps are zone-less and hold UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHAPE = T.StructType(
    [
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("wkid", T.IntegerType()),
    ]
)

_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, n != "globalid") for n, t in fields])


SURVEYS = _struct(
    [
        ("globalid", _S),
        ("strStream", _S),
        ("dtmDate", _TS),
        ("dtmManualTimeStart", _S),
        ("dtmManualTimeTurn", _S),
        ("dtmManualTimeEnd", _S),
        ("strTideStart", _S),
        ("strWeather", _S),
        ("strStreamFlow", _S),
        ("strViewingConditions", _S),
        ("strViewingConditionsComments", _S),
        ("ysnLiveFish", _S),
        ("ysnCarcasses", _S),
        ("strComments", _S),
        ("CreationDate", _TS),
        ("SHAPE", SHAPE),
    ]
)

LIVE = _struct(
    [
        ("globalid", _S),
        ("parentglobalid", _S),
        ("strLiveSpecies", _S),
        ("strLiveSex", _S),
        ("ysnPairs", _S),
        ("ysnReddBuilding", _S),
        ("intNumRedds", T.IntegerType()),
        ("strLiveFishRedd", _S),
        ("strReddID", _S),
        ("CreationDate", _TS),
        ("EditDate", _TS),
        ("SHAPE", SHAPE),
    ]
)

CARCASSES = _struct(
    [
        ("globalid", _S),
        ("parentglobalid", _S),
        ("strCarcassSpecies", _S),
        ("strCarcassSex", _S),
        ("strDecomposedFresh", _S),
        ("ysnCountedLast", _S),
        ("intNumCarcasses", T.IntegerType()),
        ("CreationDate", T.LongType()),
        ("EditDate", T.LongType()),
        ("SHAPE", SHAPE),
    ]
)

# The nine observer fields the report asks the attribute table for, in order.
OBSERVER_FIELDS = [
    "objectid",
    "globalid",
    "strFirstName",
    "strLastName",
    "parentglobalid",
    "CreationDate",
    "Creator",
    "EditDate",
    "Editor",
]

OBSERVERS = _struct(
    [
        ("objectid", T.LongType()),
        ("globalid", _S),
        ("strFirstName", _S),
        ("strLastName", _S),
        ("parentglobalid", _S),
        ("CreationDate", _TS),
        ("Creator", _S),
        ("EditDate", _TS),
        ("Editor", _S),
    ]
)

CARCASS_EDITS = _struct(
    [
        ("edit_seq", T.LongType()),
        ("globalid", _S),
        ("strOperation", _S),
        ("dtmEdited", _TS),
        ("strCarcassSpecies", _S),
        ("strCarcassSex", _S),
        ("strDecomposedFresh", _S),
        ("ysnCountedLast", _S),
        ("intNumCarcasses", T.IntegerType()),
        ("strEditor", _S),
    ]
)

REACHES = _struct([("globalid", _S), ("intStartMeter", T.IntegerType()), ("intEndMeter", T.IntegerType())])

MARKED_FISH = _struct([("fish_id", T.LongType()), ("strLiveSpecies", _S), ("intResidenceDays", T.IntegerType())])

# Table name in a survey folder -> declared schema.
SURVEY_TABLES: dict[str, T.StructType] = {
    "survey_visits": SURVEYS,
    "live_sightings": LIVE,
    "carcass_finds": CARCASSES,
    "survey_observers": OBSERVERS,
}

ALL_TABLES: dict[str, T.StructType] = {
    **SURVEY_TABLES,
    "carcass_edits": CARCASS_EDITS,
    "survey_reaches": REACHES,
    "marked_fish": MARKED_FISH,
}


def missing_or_mistyped(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Required columns that are absent from ``actual`` or carry another type."""
    have = {f.name: f.dataType for f in actual.fields}
    return [
        f"{f.name}: {have.get(f.name, 'missing')}"
        for f in declared.fields
        if f.name not in have or have[f.name] != f.dataType
    ]
