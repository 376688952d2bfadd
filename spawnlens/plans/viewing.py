"""How much viewing conditions change what a crew counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spawnlens.config import ReportConfig
from spawnlens.plans import populations, reports
from spawnlens.sources.tables import SurveyDataset

BEST = "Good"
#: The fit ends when no effect moves by more than this.
SETTLED = 1e-10


def group_effects(visits: np.ndarray, fish: np.ndarray, level: np.ndarray) -> np.ndarray:
    """For each group (row) the effect g that fits it best, given the logarithm of each condition's expected count.

    It solves expected * exp(g) + g = fish. The left side is convex and grows, so Newton steps from above only come down.
    """
    expected, counted = visits @ np.exp(level), fish.sum(axis=1)
    g = np.log1p(counted / expected)
    for _ in range(200):
        rate = expected * np.exp(g)
        step = (rate + g - counted) / (rate + 1)
        g -= step
        if np.abs(step).max(initial=0) < 1e-13:
            break
    return g


def fit_conditions(groups: DataFrame, conditions: list[str], start: float) -> np.ndarray:
    """The conditions' effects c that maximise the penalised Poisson likelihood; `groups` has one row per group, with its `cells`.

    Groups are many and conditions few. Each pass fits every group's own effect where the group lies and sums up slope and
    curvature for the conditions alone, so that the driver solves a system of their number.
    """
    k = len(conditions)
    place = {condition: i for i, condition in enumerate(conditions)}

    def moments(level: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(1 + k + k * k)
            for batch in batches:
                visits, fish = np.zeros((2, batch.num_rows, k))
                for row, cells in enumerate(batch.column(0).to_pylist()):
                    for cell in cells:
                        at = place[cell["strViewingConditions"]]
                        visits[row, at], fish[row, at] = cell["visits"], cell["fish"]
                g = group_effects(visits, fish, level)
                mean = visits * np.exp(level + g[:, None])
                shared = mean / np.sqrt(mean.sum(axis=1, keepdims=True) + 1)
                sums[0] += (fish * (level + g[:, None]) - mean).sum() - (g * g).sum() / 2
                sums[1 : k + 1] += (fish - mean).sum(axis=0)
                sums[k + 1 :] += (np.diag(mean.sum(axis=0)) - shared.T @ shared).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "value"])

        rows = groups.select("cells").mapInArrow(work, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
        sums = np.array([row.value for row in sorted(rows)])
        return sums[0], sums[1 : k + 1], sums[k + 1 :].reshape(k, k)

    spread = np.hstack([np.ones((k, 1)), np.eye(k)])  # a condition's level is the common level plus its own effect
    penalty = np.r_[0.0, np.ones(k)]
    at, best, step = np.r_[start, np.zeros(k)], -np.inf, np.zeros(k + 1)
    while True:
        likelihood, slope, curvature = moments(spread @ (at + step))
        likelihood -= penalty @ (at + step) ** 2 / 2
        if not likelihood >= best - 1e-9 * abs(best):  # too far, or beyond what numbers hold: go half as far
            step = step / 2
            continue
        at, best = at + step, likelihood
        step = np.linalg.solve(spread.T @ curvature @ spread + np.diag(penalty), spread.T @ slope - penalty * at)
        if np.abs(step).max() < SETTLED:
            return (at + step)[1:]


def viewing_condition_factors(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Per viewing condition the live fish counted, relative to good conditions at the same stream and season.

    Conditions come from the entry form's list, so they are few. Visits are summed per stream, season and condition first; the
    likelihood needs no more than these sums.
    """
    spark = ds.surveys.sparkSession
    keys = ["strStream", "season", "strViewingConditions"]
    visits = populations.dated_visits(ds.surveys, cfg, "strViewingConditions").where("CreationDate IS NOT NULL AND strViewingConditions IS NOT NULL")
    counted = reports.counted_live_sums(visits, ds.live, cfg).select(*keys, F.lit(0).alias("visits"), F.col("intLiveFish").alias("fish"))
    cells = visits.select(*keys, F.lit(1).alias("visits"), F.lit(0).alias("fish")).union(counted).groupBy(*keys).agg(
        F.sum("visits").alias("visits"), F.sum("fish").alias("fish"))
    groups = cells.groupBy("strStream", "season").agg(F.collect_list(F.struct("strViewingConditions", "visits", "fish")).alias("cells")).checkpoint()
    totals = groups.select(F.inline("cells")).groupBy("strViewingConditions").agg(F.sum("visits").alias("visits"), F.sum("fish").alias("fish"))
    totals = totals.orderBy("strViewingConditions").collect()
    conditions, fish = [row.strViewingConditions for row in totals], sum(row.fish for row in totals)
    effects = np.zeros(len(totals))
    if fish:
        effects = fit_conditions(groups, conditions, float(np.log(fish / sum(row.visits for row in totals))))
    good = effects[conditions.index(BEST)] if BEST in conditions else None
    rows = [(row.strViewingConditions, row.visits, None if good is None else float(np.exp(c - good))) for row, c in zip(totals, effects)]
    return spark.createDataFrame(rows, "strViewingConditions string, visits long, factor double")
