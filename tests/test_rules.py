"""Every combination of the counting-rule inputs, including null and unlisted values,
checked against a plain-Python statement of the rules."""

import itertools

from pyspark.sql import functions as F

from spawnlens.operators import rules
from spawnlens.operators.temporal import CURRENT, LEGACY

SEXES = ["M", "F", "Unk", "m", None]
YESNO = ["yes", "no", "Yes", None]
FISH_REDD = ["Live Fish", "Redd", "Live Fish and Redd", "redd", None]
REDDS = [None, 0, 3]


def expected_live(era, sex, pairs, building, redds, fishredd):
    pair = pairs == "yes"
    current = era == CURRENT
    return {
        "intReddBuilding": 1 if building == "yes" else None,
        "dblPairs": (1.0 if current else 0.5) if pair else None,
        "intMales": 1 if sex == "M" or (current and pair) else None,
        "intFemales": 1 if sex == "F" or (current and pair) else None,
        "intUnknown": 1 if sex == "Unk" else None,
        "intNumRedds": 1 if current and fishredd in ("Redd", "Live Fish and Redd") else redds,
    }


def test_live_indicators_truth_table(spark):
    combos = list(itertools.product(SEXES, YESNO, YESNO, REDDS, FISH_REDD))
    df = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(combos)],
        "i int, strLiveSex string, ysnPairs string, ysnReddBuilding string, intNumRedds int, strLiveFishRedd string",
    )
    legacy = {r["i"]: r for r in rules.live_indicators_legacy(df).collect()}
    current = {r["i"]: r for r in rules.live_indicators_current(df).collect()}
    for i, (sex, pairs, building, redds, fishredd) in enumerate(combos):
        for era, got in ((LEGACY, legacy[i]), (CURRENT, current[i])):
            want = expected_live(era, sex, pairs, building, redds, fishredd)
            assert {k: got[k] for k in want} == want, (era, sex, pairs, building, redds, fishredd)


def test_era_parts_sum_to_row_rules(spark):
    """Summing the era-neutral parts and choosing the era afterwards equals summing the era's row indicators."""
    combos = list(itertools.product(SEXES, YESNO, YESNO, REDDS, FISH_REDD))
    df = spark.createDataFrame(
        [("p", *c) for c in combos],
        "parentglobalid string, strLiveSex string, ysnPairs string, ysnReddBuilding string, intNumRedds int, strLiveFishRedd string",
    )
    parts = df.groupBy("parentglobalid").agg(*[F.sum(c).alias(n) for n, c in rules.live_era_parts().items()])
    for era, row_rules in ((LEGACY, rules.live_indicators_legacy_columns()), (CURRENT, rules.live_indicators_current_columns())):
        from_parts = parts.select(*[c.alias(n) for n, c in rules.live_measures_from_parts(F.lit(era)).items()]).first()
        direct = df.select(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in row_rules.items()]).first()
        for name in rules.LIVE_MEASURES:
            assert from_parts[name] == direct[name], (era, name)
        assert from_parts["intLiveFish"] == direct["intMales"] + direct["intFemales"] + direct["intUnknown"]


COUNTED = ["yes", "no", "No", None]
DECAY = ["Decomposed", "Fresh", "fresh", None]
CSEX = ["M", "F", "J", "Unk", "f", None]
COUNTS = [None, 0, 4]


def test_carcass_rules_truth_table(spark):
    combos = list(itertools.product(COUNTED, DECAY, CSEX, COUNTS))
    df = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(combos)],
        "i int, ysnCountedLast string, strDecomposedFresh string, strCarcassSex string, intNumCarcasses int",
    )
    got = {r["i"]: r for r in rules.carcass_new_by_sex(rules.carcass_counted_last(df)).collect()}
    for i, (flag, decay, sex, n) in enumerate(combos):
        seen = flag == "yes" or (flag is None and decay == "Decomposed")
        new = flag == "no" or (flag is None and decay == "Fresh")
        assert got[i]["intCountedLast"] == (n if seen else None)
        for code, col in rules.CARCASS_SEX_COLUMNS.items():
            assert got[i][col] == (n if new and sex == code else None), (flag, decay, sex, n, col)
