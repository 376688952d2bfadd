"""The effect of viewing conditions against a fit over single visits with a full matrix."""

import datetime as dt
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from spawnlens.config import ReportConfig
from spawnlens.plans import viewing
from spawnlens.sources import schemas
from spawnlens.sources.tables import SurveyDataset, load_dataset

VISITS = "globalid string, strStream string, dtmDate timestamp_ntz, CreationDate timestamp_ntz, strViewingConditions string"


def full_fit(visits: list[tuple[object, str, int]]) -> dict[str, float]:
    """Newton's method on all parameters at once; each visit is (group, condition, fish)."""
    names = [sorted({v[i] for v in visits}, key=repr) for i in (0, 1)]
    x = np.array([[1.0, *(v[0] == g for g in names[0]), *(v[1] == c for c in names[1])] for v in visits])
    y, penalty = np.array([v[2] for v in visits], float), np.r_[0.0, np.ones(x.shape[1] - 1)]
    at = np.r_[np.log(y.mean()), np.zeros(x.shape[1] - 1)]
    worth = lambda p: y @ (x @ p) - np.exp(x @ p).sum() - penalty @ p**2 / 2
    for _ in range(200):
        mean = np.exp(x @ at)
        step = np.linalg.solve(x.T @ (x * mean[:, None]) + np.diag(penalty), x.T @ (y - mean) - penalty * at)
        while worth(at + step) < worth(at) - 1e-6:
            step /= 2
        at = at + step
    effects = dict(zip(names[1], at[1 + len(names[0]) :]))
    return {c: float(np.exp(e - effects["Good"])) for c, e in effects.items()}


def fish(sex: str | None, pairs: str | None, current: bool) -> int:
    if current and pairs == "yes":
        return 3 if sex == "Unk" else 2
    return int(sex in ("M", "F", "Unk"))


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_factors_match_a_full_fit(spark, data_dir, size):
    cfg = ReportConfig()
    ds = load_dataset(spark, f"{data_dir}/{size}")
    seen: dict[str, list] = {}
    for r in ds.live.select("parentglobalid", "strLiveSex", "ysnPairs").collect():
        seen.setdefault(r.parentglobalid, []).append(r[1:])
    visits = []
    for r in ds.surveys.collect():
        if None not in (r.dtmDate, r.CreationDate, r.strViewingConditions):
            local = r.dtmDate.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(cfg.zone))
            group = (r.strStream, local.year - (local.month < 7))
            visits.append((group, r.strViewingConditions, sum(fish(*s, r.CreationDate >= cfg.cutover_utc) for s in seen.get(r.globalid, []))))
    found = {r.strViewingConditions: r for r in viewing.viewing_condition_factors(ds, cfg).collect()}
    assert {c: r.factor for c, r in found.items()} == pytest.approx(full_fit(visits), rel=1e-7)
    assert {c: r.visits for c, r in found.items()} == {c: sum(v[1] == c for v in visits) for c in found}


def dataset(spark, visits, live):
    noon = dt.datetime(2024, 10, 1, 20)
    surveys = spark.createDataFrame([(v, "Mill Creek", noon, noon, condition) for v, condition in visits], VISITS)
    sightings = [tuple({"globalid": p, "parentglobalid": p, "strLiveSex": s}.get(name) for name in schemas.LIVE.names) for p, s in live]
    return SurveyDataset(surveys, spark.createDataFrame(sightings, schemas.LIVE), None, None)


@pytest.mark.parametrize("visits, live, expected", [
    ([("a", "Good"), ("b", "Poor"), ("c", None)], [("c", "M")], {"Good": 1.0, "Poor": 1.0}),
    ([("a", "Fair"), ("b", "Poor")], [("a", "M")], {"Fair": None, "Poor": None}),
    ([], [("a", "M")], {}),
])
def test_without_fish_good_conditions_or_visits(spark, visits, live, expected):
    found = viewing.viewing_condition_factors(dataset(spark, visits, live), ReportConfig()).collect()
    assert {r.strViewingConditions: r.factor for r in found} == expected
