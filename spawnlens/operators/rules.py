"""The survey's counting rules.

Live sightings. The older entry form records one fish per row, so a paired
fish is half a pair. The current form lets one row stand for a whole pair (one
male and one female) and has a redd category that counts one redd. A rule that
does not hold leaves null, which sums as zero. Rules set values, they never
add: a current-form pair marked ``M`` is still one male and one female.

Carcasses. A find already counted on an earlier visit is "counted last"; when
that flag was left empty a decomposed carcass is assumed counted and a fresh
one new. New carcasses are spread over four sex and age columns.

All comparisons are exact and case-sensitive: ``m`` and ``Yes`` match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spawnlens.operators.temporal import CURRENT, LEGACY

YES = "yes"
NO = "no"
REDD_CATEGORIES = ["Redd", "Live Fish and Redd"]

LIVE_MEASURES = ["intReddBuilding", "dblPairs", "intMales", "intFemales", "intUnknown", "intNumRedds"]
CARCASS_SEX_COLUMNS = {"M": "intNewMales", "F": "intNewFemales", "J": "intNewJuveniles", "Unk": "intNewUnknown"}


def _one(cond: Column) -> Column:
    return F.when(cond, F.lit(1))


def live_indicators_legacy_columns() -> dict[str, Column]:
    """Per-sighting indicators under the older entry form."""
    sex = F.col("strLiveSex")
    return {
        "intReddBuilding": _one(F.col("ysnReddBuilding") == YES),
        "dblPairs": F.when(F.col("ysnPairs") == YES, F.lit(0.5)),
        "intMales": _one(sex == "M"),
        "intFemales": _one(sex == "F"),
        "intUnknown": _one(sex == "Unk"),
        "intNumRedds": F.col("intNumRedds"),
    }


def live_indicators_current_columns() -> dict[str, Column]:
    """Per-sighting indicators under the current entry form."""
    sex = F.col("strLiveSex")
    pair = F.col("ysnPairs") == YES
    return {
        "intReddBuilding": _one(F.col("ysnReddBuilding") == YES),
        "dblPairs": F.when(pair, F.lit(1.0)),
        "intMales": _one(pair | (sex == "M")),
        "intFemales": _one(pair | (sex == "F")),
        "intUnknown": _one(sex == "Unk"),
        "intNumRedds": F.when(F.col("strLiveFishRedd").isin(REDD_CATEGORIES), F.lit(1)).otherwise(
            F.col("intNumRedds")
        ),
    }


def live_indicators_for_era(era_col: Column) -> dict[str, Column]:
    """Indicators chosen by each row's era; a row without era gets nulls."""
    legacy = live_indicators_legacy_columns()
    current = live_indicators_current_columns()
    return {name: F.when(era_col == LEGACY, legacy[name]).when(era_col == CURRENT, current[name]) for name in legacy}


def live_indicators_legacy(live: DataFrame) -> DataFrame:
    """Every sighting with its older-form indicators."""
    return live.withColumns(live_indicators_legacy_columns())


def live_indicators_current(live: DataFrame) -> DataFrame:
    """Every sighting with its current-form indicators."""
    return live.withColumns(live_indicators_current_columns())


def live_fish_total(males: Column, females: Column, unknown: Column) -> Column:
    """Males + females + unknown with a missing part counting zero."""
    return F.coalesce(males, F.lit(0)) + F.coalesce(females, F.lit(0)) + F.coalesce(unknown, F.lit(0))


# Per-sighting counts from which both eras' sums follow. Summing these once per
# survey and species (before any join) lets the era be applied afterwards, since
# the era is a property of the survey, not of the sighting.
def live_era_parts() -> dict[str, Column]:
    sex = F.col("strLiveSex")
    pair = F.col("ysnPairs") == YES
    legacy = live_indicators_legacy_columns()
    current = live_indicators_current_columns()
    return {
        "n_redd_building": F.coalesce(legacy["intReddBuilding"], F.lit(0)),
        "n_pairs": F.coalesce(_one(pair), F.lit(0)),
        "n_males": F.coalesce(_one(sex == "M"), F.lit(0)),
        "n_females": F.coalesce(_one(sex == "F"), F.lit(0)),
        "n_unknown": F.coalesce(_one(sex == "Unk"), F.lit(0)),
        "n_males_or_pair": F.coalesce(current["intMales"], F.lit(0)),
        "n_females_or_pair": F.coalesce(current["intFemales"], F.lit(0)),
        "redds_entered": F.coalesce(legacy["intNumRedds"], F.lit(0)),
        "redds_current": F.coalesce(current["intNumRedds"], F.lit(0)),
    }


def live_measures_from_parts(era_col: Column, prefix: str = "") -> dict[str, Column]:
    """The six live sums and the fish total from summed era parts, by the survey's era."""

    def p(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    legacy = era_col == LEGACY
    males = F.when(legacy, p("n_males")).otherwise(p("n_males_or_pair"))
    females = F.when(legacy, p("n_females")).otherwise(p("n_females_or_pair"))
    unknown = p("n_unknown")
    return {
        "intReddBuilding": p("n_redd_building"),
        "dblPairs": p("n_pairs").cast("double") * F.when(legacy, F.lit(0.5)).otherwise(F.lit(1.0)),
        "intMales": males,
        "intFemales": females,
        "intUnknown": unknown,
        "intNumRedds": F.when(legacy, p("redds_entered")).otherwise(p("redds_current")),
        "intLiveFish": males + females + unknown,
    }


def carcass_counted_last_column() -> Column:
    """The find's count when it was counted on an earlier visit, else null."""
    flag = F.col("ysnCountedLast")
    seen = (flag == YES) | (flag.isNull() & (F.col("strDecomposedFresh") == "Decomposed"))
    return F.when(seen, F.col("intNumCarcasses"))


def carcass_is_new() -> Column:
    flag = F.col("ysnCountedLast")
    return (flag == NO) | (flag.isNull() & (F.col("strDecomposedFresh") == "Fresh"))


def carcass_new_by_sex_columns() -> dict[str, Column]:
    """The find's count in the column of its sex when it is new, else null."""
    new = carcass_is_new()
    sex = F.col("strCarcassSex")
    return {out: F.when(new & (sex == code), F.col("intNumCarcasses")) for code, out in CARCASS_SEX_COLUMNS.items()}


def carcass_counted_last(carcasses: DataFrame) -> DataFrame:
    """Every find with ``intCountedLast``."""
    return carcasses.withColumn("intCountedLast", carcass_counted_last_column())


def carcass_new_by_sex(carcasses: DataFrame) -> DataFrame:
    """Every find with its count spread over the four new-carcass columns."""
    return carcasses.withColumns(carcass_new_by_sex_columns())


def carcass_indicator_columns() -> dict[str, Column]:
    return {"intCountedLast": carcass_counted_last_column(), **carcass_new_by_sex_columns()}


def new_carcass_count(total: Column, counted_last: Column) -> Column:
    """New carcasses: all carcasses minus those counted on an earlier visit."""
    return total - counted_last
