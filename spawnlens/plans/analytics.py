"""Season, effort and data-quality views over all survey years.

These answer the questions field staff ask of the same tables between yearly
reports: totals per stream and season, survey effort, observer participation,
and which rows the reports silently drop. Each reduces observations per
survey before joining, as the reports do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spawnlens.config import ReportConfig
from spawnlens.functions import text
from spawnlens.functions import timefuncs as tf
from spawnlens.operators import cleaning, relational, rules, temporal
from spawnlens.plans import reports
from spawnlens.sources.tables import SurveyDataset

LIVE_CHECKED_VALUES = {
    "strLiveSex": ["M", "F", "Unk"],
    "ysnPairs": ["yes", "no"],
    "ysnReddBuilding": ["yes", "no"],
    "strLiveFishRedd": ["Live Fish", "Redd", "Live Fish and Redd"],
}
CARCASS_CHECKED_VALUES = {
    "strCarcassSex": ["M", "F", "J", "Unk"],
    "ysnCountedLast": ["yes", "no"],
    "strDecomposedFresh": ["Decomposed", "Fresh"],
}
SURVEY_CHECKED_VALUES = {"ysnLiveFish": ["yes", "no"], "ysnCarcasses": ["yes", "no"]}
SURVEY_CLOCKS = ["dtmManualTimeStart", "dtmManualTimeTurn", "dtmManualTimeEnd"]


def dated_surveys(surveys: DataFrame) -> DataFrame:
    """Surveys with a date, plus their UTC calendar ``year``."""
    return surveys.where(F.col("dtmDate").isNotNull()).withColumn("year", F.year("dtmDate"))


def stream_season_live_totals(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Per year, stream and species: distinct surveys and era-correct live sums."""
    s = dated_surveys(ds.surveys).select("globalid", "year", "strStream", "CreationDate")
    per_survey = reports.counted_live_sums(s, ds.live, cfg)
    return per_survey.groupBy("year", "strStream", "strLiveSpecies").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.sum("intLiveFish").alias("intLiveFish"),
        F.sum("intMales").alias("intMales"),
        F.sum("intFemales").alias("intFemales"),
        F.sum("intUnknown").alias("intUnknown"),
        F.sum("dblPairs").alias("dblPairs"),
        F.sum("intReddBuilding").alias("intReddBuilding"),
        F.sum("intNumRedds").alias("intNumRedds"),
    )


def stream_season_carcass_totals(ds: SurveyDataset) -> DataFrame:
    """Per year, stream and species: distinct surveys, all, previously counted and new carcasses."""
    s = dated_surveys(ds.surveys).select("globalid", "year", "strStream")
    per_survey = reports.counted_carcass_sums(s, ds.carcasses, drop_null_species=True)
    out = per_survey.groupBy("year", "strStream", "strCarcassSpecies").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.sum("intNumCarcasses").alias("intTotalCarcasses"),
        F.sum("intCountedLast").alias("intCountedLast"),
    )
    return out.withColumn("intNewNumCarcasses", rules.new_carcass_count(F.col("intTotalCarcasses"), F.col("intCountedLast")))


def survey_effort_by_stream(ds: SurveyDataset) -> DataFrame:
    """Per year and stream: visits, visits with both clocks, and minutes surveyed."""
    s = dated_surveys(ds.surveys).withColumn(
        "_minutes", tf.duration_minutes(F.col("dtmManualTimeStart"), F.col("dtmManualTimeEnd"))
    )
    return s.groupBy("year", "strStream").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count("_minutes").alias("timed_surveys"),
        F.coalesce(F.sum("_minutes"), F.lit(0)).cast("long").alias("survey_minutes"),
    )


def observer_effort(ds: SurveyDataset) -> DataFrame:
    """Per year and cleaned full name: the number of distinct surveys the name appears on."""
    obs = cleaning.strip_guid_braces(cleaning.strip_whitespace(ds.observers, ["strFirstName", "strLastName"]))
    obs = cleaning.full_name(obs).where(F.col("strFullName").isNotNull())
    # Reduce to distinct (survey, name) pairs before meeting the surveys.
    pairs = obs.select("parentglobalid", "strFullName").distinct()
    s = dated_surveys(ds.surveys).select("globalid", "year")
    joined = pairs.join(s, pairs["parentglobalid"] == s["globalid"], "inner")
    return joined.groupBy("year", "strFullName").agg(F.count(F.lit(1)).alias("surveys"))


def orphan_observations(ds: SurveyDataset) -> DataFrame:
    """Sightings, finds and observer rows whose parent survey is missing (or null)."""
    ids = ds.surveys.select(F.col("globalid").alias("_sid"))
    out = []
    for layer, df, key in (
        ("live", ds.live, F.col("parentglobalid")),
        ("carcasses", ds.carcasses, F.col("parentglobalid")),
        ("observers", ds.observers, text.strip_braces(F.col("parentglobalid"))),
    ):
        src = df.select("globalid", "parentglobalid", key.alias("_key"))
        sid = ids if layer != "observers" else ids.select(text.strip_braces(F.col("_sid")).alias("_sid"))
        orphans = src.join(sid, F.col("_key") == F.col("_sid"), "left_anti")
        out.append(orphans.select(F.lit(layer).alias("layer"), "globalid", "parentglobalid"))
    return out[0].unionByName(out[1]).unionByName(out[2]).distinct()


def _children_per_parent(df: DataFrame, layer: str) -> DataFrame:
    return (
        df.where(F.col("parentglobalid").isNotNull())
        .groupBy(F.col("parentglobalid").alias("_parent"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
        .withColumn("layer", F.lit(layer))
    )


def flag_count_conflicts(ds: SurveyDataset) -> DataFrame:
    """Surveys whose yes/no flag contradicts the child rows entered for them."""
    out = []
    for layer, children, flag in (("live", ds.live, "ysnLiveFish"), ("carcasses", ds.carcasses, "ysnCarcasses")):
        counts = _children_per_parent(children, layer).drop("layer")
        s = ds.surveys.select("globalid", F.col(flag).alias("flag"))
        joined = s.join(counts, s["globalid"] == counts["_parent"], "left").withColumn(
            "child_rows", F.coalesce(F.col("child_rows"), F.lit(0)).cast("long")
        )
        bad = ((F.col("flag") == "no") & (F.col("child_rows") > 0)) | ((F.col("flag") == "yes") & (F.col("child_rows") == 0))
        out.append(joined.where(bad).select("globalid", F.lit(layer).alias("layer"), "flag", "child_rows"))
    return out[0].unionByName(out[1])


def repeated_observation_rows(ds: SurveyDataset) -> DataFrame:
    """Sighting and find ids delivered more than once, with their number of copies."""
    out = []
    for layer, df in (("live", ds.live), ("carcasses", ds.carcasses)):
        counts = df.groupBy("globalid").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        out.append(counts.select(F.lit(layer).alias("layer"), "globalid", "copies"))
    return out[0].unionByName(out[1])


def era_row_counts(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Per year and entry-form era (or none): surveys and their live sighting rows."""
    s = dated_surveys(ds.surveys).withColumn(
        "era", F.coalesce(temporal.era(F.col("CreationDate"), cfg.cutover_utc), F.lit("none"))
    )
    counts = _children_per_parent(ds.live, "live").drop("layer")
    joined = s.select("globalid", "year", "era").join(counts, F.col("globalid") == F.col("_parent"), "left")
    return joined.groupBy("year", "era").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.coalesce(F.sum("child_rows"), F.lit(0)).cast("long").alias("live_rows"),
    )


def live_carcass_side_by_side(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Per year survey and species, live fish and carcass totals next to each other."""
    s = reports.year_surveys(ds, cfg).select("globalid", "CreationDate")
    live = reports.counted_live_sums(s, ds.live, cfg).select(
        F.col("globalid").alias("_lg"), F.col("strLiveSpecies").alias("_ls"), "intLiveFish"
    )
    carc = reports.counted_carcass_sums(s.select("globalid"), ds.carcasses, drop_null_species=False).select(
        F.col("globalid").alias("_cg"), F.col("strCarcassSpecies").alias("_cs"), F.col("intNumCarcasses").alias("intTotalCarcasses")
    )
    joined = live.join(carc, (live["_lg"] == carc["_cg"]) & live["_ls"].eqNullSafe(carc["_cs"]), "full")
    return joined.select(
        F.coalesce("_lg", "_cg").alias("globalid"),
        F.when(F.col("_lg").isNotNull(), F.col("_ls")).otherwise(F.col("_cs")).alias("species"),
        F.coalesce("intLiveFish", F.lit(0)).cast("long").alias("intLiveFish"),
        F.coalesce("intTotalCarcasses", F.lit(0)).cast("long").alias("intTotalCarcasses"),
    )


def _redd_labels_by_stream_year(ds: SurveyDataset) -> DataFrame:
    """Distinct (year, stream, redd label) rows; labels are first reduced per survey."""
    labels = ds.live.where(F.col("strReddID").isNotNull()).select("parentglobalid", "strReddID").distinct()
    s = dated_surveys(ds.surveys).select("globalid", "year", "strStream")
    return labels.join(s, labels["parentglobalid"] == s["globalid"], "inner").select("year", "strStream", "strReddID")


def distinct_redds_by_stream(ds: SurveyDataset) -> DataFrame:
    """Exact number of different redd labels per year and stream."""
    return (
        _redd_labels_by_stream_year(ds)
        .distinct()
        .groupBy("year", "strStream")
        .agg(F.count(F.lit(1)).alias("redds"))
    )


def approx_distinct_redds_by_stream(ds: SurveyDataset, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of different redd labels per year and stream (one pass, mergeable)."""
    return (
        _redd_labels_by_stream_year(ds)
        .groupBy("year", "strStream")
        .agg(F.approx_count_distinct("strReddID", relative_sd).cast("double").alias("redds_estimate"))
    )


def _row_problems(df: DataFrame, layer: str, checked: dict[str, list[str]], extra: dict[str, Column] | None = None) -> DataFrame:
    """Row-level problems of one layer in a single pass: each row gets the list of problem names it has."""
    flags = {name: cond for name, cond in (extra or {}).items()}
    unlisted = None
    for c, values in checked.items():
        cond = F.col(c).isNotNull() & ~F.col(c).isin(values)
        unlisted = cond if unlisted is None else (unlisted | cond)
    if unlisted is not None:
        flags["unlisted_value"] = unlisted
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()]))
    return df.select("globalid", F.explode(names).alias("problem")).select(F.lit(layer).alias("layer"), "globalid", "problem")


def validate_survey_inputs(ds: SurveyDataset) -> DataFrame:
    """Every (layer, id, problem) found in the four layers: broken links, repeats, bad values and clocks.

    Per layer: one pass flags row-level problems, one anti-join finds parents
    that match no survey, and one aggregate finds repeated ids.
    """
    problems: list[DataFrame] = []
    survey_ids = ds.surveys.select(F.col("globalid").alias("_sid"))
    bad_clock = None
    for c in SURVEY_CLOCKS:
        cond = F.col(c).isNotNull() & ~tf.clock_is_valid(F.col(c))
        bad_clock = cond if bad_clock is None else (bad_clock | cond)
    problems.append(
        _row_problems(ds.surveys, "surveys", SURVEY_CHECKED_VALUES, {"null_date": F.col("dtmDate").isNull(), "bad_clock": bad_clock})
    )
    layers = (
        ("live", ds.live, F.col("parentglobalid"), LIVE_CHECKED_VALUES),
        ("carcasses", ds.carcasses, F.col("parentglobalid"), CARCASS_CHECKED_VALUES),
        ("observers", ds.observers, text.strip_braces(F.col("parentglobalid")), {}),
    )
    for layer, df, key, checked in layers:
        problems.append(_row_problems(df, layer, checked, {"null_parent": F.col("parentglobalid").isNull()}))
        keyed = df.where(F.col("parentglobalid").isNotNull()).select("globalid", key.alias("_key"))
        problems.append(
            keyed.join(survey_ids, F.col("_key") == F.col("_sid"), "left_anti").select(
                F.lit(layer).alias("layer"), "globalid", F.lit("orphan_parent").alias("problem")
            )
        )
    for layer, df in (("surveys", ds.surveys), ("live", ds.live), ("carcasses", ds.carcasses), ("observers", ds.observers)):
        problems.append(
            df.groupBy("globalid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
                F.lit(layer).alias("layer"), "globalid", F.lit("repeated_row").alias("problem")
            )
        )
    out = problems[0]
    for p in problems[1:]:
        out = out.unionByName(p)
    return out.distinct()


def redd_resighting_history(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Per stream and redd label: visits that recorded it, first and last local visit date.

    Redds are revisited through the season; the span between first and last
    sighting is the basis of redd-life estimates. Labels are compared as
    typed. Sightings are reduced to distinct (survey, label) pairs before the
    survey join.
    """
    labels = ds.live.where(F.col("strReddID").isNotNull()).groupBy("parentglobalid", "strReddID").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    s = dated_surveys(ds.surveys).select(
        "globalid", "strStream", F.to_date(tf.utc_to_local(F.col("dtmDate"), cfg.zone)).alias("_local_day")
    )
    joined = labels.join(s, labels["parentglobalid"] == s["globalid"], "inner")
    out = joined.groupBy("strStream", "strReddID").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("_rows").alias("sightings"),
        F.min("_local_day").alias("first_seen"),
        F.max("_local_day").alias("last_seen"),
    )
    return out.withColumn("days_seen_span", F.datediff("last_seen", "first_seen"))


def stream_peak_live_counts(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Per year, stream and species: the highest single-visit live count and the visit that saw it.

    Peak counts are a common escapement index. Ties go to the earliest local
    visit date, then the smallest survey id. Chosen with one ``min`` over a
    struct per group, which aggregates partially instead of ranking rows in a window.
    """
    s = dated_surveys(ds.surveys).select(
        "globalid", "year", "strStream", "CreationDate",
        F.to_date(tf.utc_to_local(F.col("dtmDate"), cfg.zone)).alias("_local_day"),
    )
    per_visit = reports.counted_live_sums(s, ds.live, cfg)
    best = F.min(F.struct((-F.col("intLiveFish")).alias("neg"), F.col("_local_day").alias("day"), F.col("globalid").alias("gid")))
    out = per_visit.groupBy("year", "strStream", "strLiveSpecies").agg(best.alias("_b"), F.count(F.lit(1)).alias("visits"))
    return out.select(
        "year",
        "strStream",
        "strLiveSpecies",
        (-F.col("_b.neg")).cast("long").alias("peak_live_fish"),
        F.date_format("_b.day", "MM/dd/yyyy").alias("peak_date_Pacific"),
        F.col("_b.gid").alias("peak_globalid"),
        "visits",
    )
