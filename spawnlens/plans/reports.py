"""The yearly survey report and its parts, as lazy DataFrame plans.

Shape of every summary: observations are first reduced to one row per survey
and species (a map-side partial aggregate, so a survey holding a large share
of all rows never lands in one task), and only that small result is joined to
the year's surveys. The era, which decides the live counting rules, is a
property of the survey and is applied after the join. Detail tables join every
observation to its survey; there a survey holding a large share of all rows
is split over several tasks by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spawnlens.config import ReportConfig
from spawnlens.functions import timefuncs as tf
from spawnlens.operators import cleaning, relational, rules, temporal
from spawnlens.sources.tables import SurveyDataset

LIVE_SUM_MEASURES = ["intLiveFish", "intMales", "intFemales", "intUnknown", "intReddBuilding", "dblPairs", "intNumRedds"]
CARCASS_NEW_COLUMNS = list(rules.CARCASS_SEX_COLUMNS.values())


def head_columns(suffix: str = "_Pacific") -> list[str]:
    """Survey columns that open the metadata and both summaries."""
    return [
        "globalid",
        "strStream",
        f"dtmDate{suffix}",
        "strFullName",
        "strTideStart",
        "strWeather",
        "dtmManualTimeStart",
        "dtmManualTimeTurn",
        "dtmManualTimeEnd",
        "dtmManualTimeTotal",
        "strStreamFlow",
        "strViewingConditions",
        "strViewingConditionsComments",
    ]


# ---------------------------------------------------------------- surveys


def year_surveys(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """The report year's surveys (UTC date in the year); every dated survey when the year is None."""
    if cfg.year is None:
        return ds.surveys.where(F.col("dtmDate").isNotNull())
    return temporal.filter_year(ds.surveys, cfg.year)


def observer_roster(observers: DataFrame, for_surveys: DataFrame | None = None) -> DataFrame:
    """One cleaned, ordered name list per survey id.

    Names are trimmed, braces are removed from every text column (so observer
    ids match survey ids), full names are formed, and each survey's names are
    joined in ``objectid`` order. With ``for_surveys``, only observers of
    those surveys (by ``globalid``) are aggregated; the semi-join shares the
    aggregate's partitioning, so it adds no shuffle of its own.
    """
    cleaned = cleaning.strip_guid_braces(cleaning.strip_whitespace(observers, ["strFirstName", "strLastName"]))
    named = cleaning.full_name(cleaned)
    if for_surveys is not None:
        ids = for_surveys.select(F.col("globalid").alias("_for"))
        named = named.join(ids, named["parentglobalid"] == ids["_for"], "left_semi")
    return relational.ordered_string_agg(named, "parentglobalid", "strFullName", "objectid", "strFullName")


def join_survey_observers(surveys: DataFrame, observers: DataFrame) -> DataFrame:
    """Surveys with their roster; a survey without observers gets null."""
    roster = observer_roster(observers, for_surveys=surveys).withColumnRenamed("parentglobalid", "_roster_of")
    return surveys.join(roster, surveys["globalid"] == roster["_roster_of"], "left").drop("_roster_of")


def survey_context(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Year surveys with local date, local creation text, duration text, roster and era."""
    s = year_surveys(ds, cfg)
    s = temporal.with_local_report_columns(s, cfg.zone, cfg.suffix, cfg.abbreviations)
    s = s.withColumns(
        {
            "dtmManualTimeTotal": tf.render_duration(
                tf.duration_minutes(F.col("dtmManualTimeStart"), F.col("dtmManualTimeEnd"))
            ),
            "_era": temporal.era(F.col("CreationDate"), cfg.cutover_utc),
            "report_year": F.year("dtmDate"),
        }
    )
    return join_survey_observers(s, ds.observers)


def survey_metadata(ds: SurveyDataset, cfg: ReportConfig, extra: tuple[str, ...] = (), ctx: DataFrame | None = None) -> DataFrame:
    """One row per survey of the year in the report's 17-column layout (plus ``extra`` context columns)."""
    cols = head_columns(cfg.suffix) + ["ysnLiveFish", "ysnCarcasses", "strComments", f"CreationDate{cfg.suffix}"]
    return (survey_context(ds, cfg) if ctx is None else ctx).select(*cols, *extra)


# ---------------------------------------------------------------- live fish


def live_parts_by_survey_species(live: DataFrame, drop_null_species: bool = False) -> DataFrame:
    """Per parent survey and species, the summed parts from which both eras' measures follow."""
    keys = ["parentglobalid", "strLiveSpecies"]
    parts = live.select(*keys, *(c.alias(n) for n, c in rules.live_era_parts().items()))
    return relational.sum_numeric_columns(parts, keys, drop_null_keys=drop_null_species)


def counted_live_sums(surveys: DataFrame, live: DataFrame, cfg: ReportConfig, drop_null_species: bool = False) -> DataFrame:
    """Era-correct live sums per survey and species, for surveys with counted sightings.

    ``surveys`` may carry extra columns (stream, date text); they are kept.
    Surveys without a creation time have no era and count nothing.
    """
    s = surveys.withColumn("_era", temporal.era(F.col("CreationDate"), cfg.cutover_utc)).where(
        F.col("_era").isNotNull()
    )
    parts = live_parts_by_survey_species(live, drop_null_species)
    joined = s.join(parts, s["globalid"] == parts["parentglobalid"], "inner")
    return joined.withColumns(rules.live_measures_from_parts(F.col("_era")))


def sum_live_by_species(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """The six live sums and the fish total per year survey and species (null species kept)."""
    sums = counted_live_sums(year_surveys(ds, cfg).select("globalid", "CreationDate"), ds.live, cfg)
    return sums.select(
        F.col("globalid").alias("globalid_x"),
        "strLiveSpecies",
        "intNumRedds",
        "intReddBuilding",
        "dblPairs",
        "intMales",
        "intFemales",
        "intUnknown",
        "intLiveFish",
    )


def v1_live_summary(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """The older report's live sums: every numeric column, sightings without species dropped."""
    sums = counted_live_sums(year_surveys(ds, cfg).select("globalid", "CreationDate"), ds.live, cfg, drop_null_species=True)
    return sums.select(
        F.col("globalid").alias("globalid_x"),
        "strLiveSpecies",
        "intNumRedds",
        "intReddBuilding",
        "dblPairs",
        "intMales",
        "intFemales",
        "intUnknown",
        "intLiveFish",
    )


def live_review_rollup(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Reviewer's live sums per survey, stream, local date and species; no empty surveys."""
    s = temporal.with_local_report_columns(year_surveys(ds, cfg), cfg.zone, cfg.suffix, cfg.abbreviations)
    sums = counted_live_sums(s.select("globalid", "strStream", f"dtmDate{cfg.suffix}", "CreationDate"), ds.live, cfg)
    out = sums.select(
        F.col("globalid").alias("globalid_x"),
        "strStream",
        f"dtmDate{cfg.suffix}",
        "strLiveSpecies",
        "intLiveFish",
        "intMales",
        "intFemales",
        "intUnknown",
        "dblPairs",
        "intReddBuilding",
        "intNumRedds",
    )
    return relational.sort_by_stream_date(out, ["globalid_x", "strLiveSpecies"], date_text=f"dtmDate{cfg.suffix}")


def live_summary_from_parts(ctx: DataFrame, parts: DataFrame, cfg: ReportConfig, extra: tuple[str, ...] = ()) -> DataFrame:
    """Survey context joined to summed live parts: one row per survey and species, one for empty surveys."""
    joined = ctx.join(
        parts, (ctx["globalid"] == parts["parentglobalid"]) & ctx["_era"].isNotNull(), "left"
    ).withColumns(rules.live_measures_from_parts(F.col("_era")))
    # A survey without counted sightings keeps one row whose headline total is zero.
    joined = cleaning.mark_reported_absence(joined, "ysnLiveFish", "_absent")
    joined = relational.combine_zero_and_total(joined, "_absent", "intLiveFish", "intLiveFish")
    cols = head_columns(cfg.suffix) + ["ysnLiveFish", "strLiveSpecies"] + LIVE_SUM_MEASURES + ["strComments"]
    return joined.select(*cols, *extra)


def live_summary_unsorted(
    ds: SurveyDataset, cfg: ReportConfig, drop_null_species: bool = False, extra: tuple[str, ...] = ()
) -> DataFrame:
    """The live summary before the report's sort (for writers that do not need the order)."""
    parts = live_parts_by_survey_species(ds.live, drop_null_species)
    return live_summary_from_parts(survey_context(ds, cfg), parts, cfg, extra)


def live_summary(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Live fish, sexes, pairs and redds per year survey and species, one row for empty surveys."""
    return relational.sort_by_stream_date(
        live_summary_unsorted(ds, cfg), ["globalid", "strLiveSpecies"], date_text=f"dtmDate{cfg.suffix}"
    )


def live_summary_v1(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """The older tool's live summary: sightings without species dropped before summing."""
    return relational.sort_by_stream_date(
        live_summary_unsorted(ds, cfg, drop_null_species=True), ["globalid", "strLiveSpecies"], date_text=f"dtmDate{cfg.suffix}"
    )


def fill_null_live_counts(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """The live summary's keys and measures with null counts as zero."""
    summary = live_summary_unsorted(ds, cfg).select("globalid", "strLiveSpecies", *LIVE_SUM_MEASURES)
    return cleaning.fill_null_counts(summary, LIVE_SUM_MEASURES)


def live_total_per_survey(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Headline live fish total per year survey: reported-absence zero plus counted total."""
    s = year_surveys(ds, cfg).select("globalid", "ysnLiveFish", "CreationDate")
    totals = (
        counted_live_sums(s.select("globalid", "CreationDate"), ds.live, cfg)
        .groupBy(F.col("globalid").alias("_of"))
        .agg(F.sum("intLiveFish").alias("_total"))
    )
    joined = s.join(totals, s["globalid"] == totals["_of"], "left")
    joined = cleaning.mark_reported_absence(joined, "ysnLiveFish", "_absent")
    return relational.combine_zero_and_total(joined, "_absent", "_total", "intLiveFish").select(
        "globalid", F.col("intLiveFish").cast("long").alias("intLiveFish")
    )


def local_year_surveys(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """The year's surveys with their local date text and local creation text."""
    return temporal.with_local_report_columns(year_surveys(ds, cfg), cfg.zone, cfg.suffix, cfg.abbreviations)


def _year_live_rows(ds: SurveyDataset, cfg: ReportConfig, surveys: DataFrame | None = None) -> DataFrame:
    """Year surveys joined to each of their sightings, with the report's survey columns.

    ``surveys`` may be a prepared frame of the year's surveys with local columns
    (such as a checkpointed survey context); by default it is derived here.
    """
    s = local_year_surveys(ds, cfg) if surveys is None else surveys
    s = s.select(
        F.col("globalid").alias("globalid_x"),
        "strStream",
        f"dtmDate{cfg.suffix}",
        "ysnLiveFish",
        F.col(f"CreationDate{cfg.suffix}").alias(f"CreationDate{cfg.suffix}_x"),
        F.col("CreationDate").alias("_survey_created"),
    )
    live = ds.live.select(
        F.col("globalid").alias("globalid_y"),
        "parentglobalid",
        "strLiveSpecies",
        "strLiveSex",
        "ysnPairs",
        "ysnReddBuilding",
        "intNumRedds",
        "strLiveFishRedd",
        "strReddID",
        "SHAPE",
    )
    return live.join(s, F.col("parentglobalid") == F.col("globalid_x"))


def live_detail_columns(suffix: str) -> list[str]:
    return [
        "globalid_x",
        "strStream",
        f"dtmDate{suffix}",
        "ysnLiveFish",
        "globalid_y",
        "strLiveSpecies",
        "strLiveSex",
        "ysnPairs",
        "ysnReddBuilding",
        "intNumRedds",
        "strLiveFishRedd",
        "strReddID",
        "SHAPE",
        f"CreationDate{suffix}_x",
    ]


def live_detail(ds: SurveyDataset, cfg: ReportConfig, surveys: DataFrame | None = None) -> DataFrame:
    """Every sighting of the year's surveys with survey stream, local date and flag; sorted."""
    out = _year_live_rows(ds, cfg, surveys).select(*live_detail_columns(cfg.suffix))
    return relational.sort_by_stream_date(out, ["globalid_x", "globalid_y"], date_text=f"dtmDate{cfg.suffix}")


def live_current_extract(ds: SurveyDataset, cfg: ReportConfig, surveys: DataFrame | None = None) -> DataFrame:
    """Current-form sightings of the year with their per-row indicators (the CSV extract's rows)."""
    rows = _year_live_rows(ds, cfg, surveys)
    rows = rows.where(temporal.era(F.col("_survey_created"), cfg.cutover_utc) == temporal.CURRENT)
    local_created = tf.utc_to_local(F.col("_survey_created"), cfg.zone)
    rows = rows.withColumn(f"CreationDate{cfg.suffix}_x", tf.render_iso_local(F.col("_survey_created"), local_created))
    ind = rules.live_indicators_current_columns()
    rows = rows.withColumns(ind)
    cols = live_detail_columns(cfg.suffix) + ["intReddBuilding", "dblPairs", "intMales", "intFemales", "intUnknown"]
    return relational.sort_by_stream_date(rows.select(*cols), ["globalid_x", "globalid_y"], date_text=f"dtmDate{cfg.suffix}")


def union_eras(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Year sightings split by era, each given its era's indicators, appended back together."""
    rows = _year_live_rows(ds, cfg).withColumn("era", temporal.era(F.col("_survey_created"), cfg.cutover_utc))
    keep = ["globalid_x", "globalid_y", "era"]
    legacy = rows.where(F.col("era") == temporal.LEGACY).withColumns(rules.live_indicators_legacy_columns())
    current = rows.where(F.col("era") == temporal.CURRENT).withColumns(rules.live_indicators_current_columns())
    cols = keep + ["intReddBuilding", "dblPairs", "intMales", "intFemales", "intUnknown", "intNumRedds"]
    return relational.union_eras(legacy.select(*cols), current.select(*cols))


# ---------------------------------------------------------------- carcasses


def carcass_parts_by_survey_species(carcasses: DataFrame, drop_null_species: bool) -> DataFrame:
    """Per parent survey and species: carcass count, counted-last and new-by-sex sums (nulls as 0)."""
    src = carcasses.where(F.col("strCarcassSpecies").isNotNull()) if drop_null_species else carcasses
    ind = rules.carcass_indicator_columns()
    aggs = [F.sum(F.coalesce(F.col("intNumCarcasses"), F.lit(0))).alias("intNumCarcasses")]
    aggs += [F.sum(F.coalesce(c, F.lit(0))).alias(n) for n, c in ind.items()]
    return src.groupBy("parentglobalid", "strCarcassSpecies").agg(*aggs)


def counted_carcass_sums(surveys: DataFrame, carcasses: DataFrame, drop_null_species: bool) -> DataFrame:
    parts = carcass_parts_by_survey_species(carcasses, drop_null_species)
    joined = surveys.join(parts, surveys["globalid"] == parts["parentglobalid"], "inner")
    return joined.withColumn(
        "intNewNumCarcasses", rules.new_carcass_count(F.col("intNumCarcasses"), F.col("intCountedLast"))
    )


def sum_carcasses_by_species(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Carcass sums per year survey and species, finds without species dropped."""
    sums = counted_carcass_sums(year_surveys(ds, cfg).select("globalid"), ds.carcasses, drop_null_species=True)
    return sums.select(
        F.col("globalid").alias("globalid_x"),
        "strCarcassSpecies",
        "intNumCarcasses",
        "intCountedLast",
        *CARCASS_NEW_COLUMNS,
        "intNewNumCarcasses",
    )


def carcass_review_rollup(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Reviewer's carcass sums per survey, stream, local date and species, null species kept."""
    s = temporal.with_local_report_columns(year_surveys(ds, cfg), cfg.zone, cfg.suffix, cfg.abbreviations)
    sums = counted_carcass_sums(s.select("globalid", "strStream", f"dtmDate{cfg.suffix}"), ds.carcasses, drop_null_species=False)
    out = sums.select(
        F.col("globalid").alias("globalid_x"),
        "strStream",
        f"dtmDate{cfg.suffix}",
        "strCarcassSpecies",
        "intNumCarcasses",
        "intCountedLast",
        *CARCASS_NEW_COLUMNS,
        "intNewNumCarcasses",
    )
    return relational.sort_by_stream_date(out, ["globalid_x", "strCarcassSpecies"], date_text=f"dtmDate{cfg.suffix}")


def carcass_summary_from_parts(ctx: DataFrame, parts: DataFrame, cfg: ReportConfig, extra: tuple[str, ...] = ()) -> DataFrame:
    """Survey context joined to summed carcass parts: one row per survey and species, one for empty surveys."""
    joined = ctx.join(parts, ctx["globalid"] == parts["parentglobalid"], "left")
    joined = joined.withColumn(
        "intNewNumCarcasses", rules.new_carcass_count(F.col("intNumCarcasses"), F.col("intCountedLast"))
    )
    joined = cleaning.mark_reported_absence(joined, "ysnCarcasses", "_absent")
    joined = relational.combine_zero_and_total(joined, "_absent", "intNumCarcasses", "intTotalCarcasses")
    cols = head_columns(cfg.suffix) + [
        "ysnCarcasses",
        "strCarcassSpecies",
        F.col("intTotalCarcasses").cast("long").alias("intTotalCarcasses"),
        "intCountedLast",
        "intNewNumCarcasses",
        *CARCASS_NEW_COLUMNS,
        "strComments",
    ]
    return joined.select(*cols, *extra)


def carcass_summary_unsorted(ds: SurveyDataset, cfg: ReportConfig, extra: tuple[str, ...] = ()) -> DataFrame:
    """The carcass summary before the report's sort."""
    parts = carcass_parts_by_survey_species(ds.carcasses, drop_null_species=True)
    return carcass_summary_from_parts(survey_context(ds, cfg), parts, cfg, extra)


def carcass_summary(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Carcass totals per year survey and species (finds without species left out), one row for empty surveys."""
    return relational.sort_by_stream_date(
        carcass_summary_unsorted(ds, cfg), ["globalid", "strCarcassSpecies"], date_text=f"dtmDate{cfg.suffix}"
    )


def carcass_detail(ds: SurveyDataset, cfg: ReportConfig, surveys: DataFrame | None = None) -> DataFrame:
    """Every find of the year's surveys with survey context and its counted-last and new-by-sex split."""
    s = local_year_surveys(ds, cfg) if surveys is None else surveys
    s = s.select(
        F.col("globalid").alias("globalid_x"),
        "strStream",
        f"dtmDate{cfg.suffix}",
        "ysnCarcasses",
        f"CreationDate{cfg.suffix}",
    )
    c = ds.carcasses.select(
        F.col("globalid").alias("globalid_y"),
        "parentglobalid",
        "strCarcassSpecies",
        "strCarcassSex",
        "strDecomposedFresh",
        "intNumCarcasses",
        "ysnCountedLast",
        "SHAPE",
    )
    rows = c.join(s, F.col("parentglobalid") == F.col("globalid_x")).withColumns(rules.carcass_indicator_columns())
    cols = [
        "globalid_x",
        "strStream",
        f"dtmDate{cfg.suffix}",
        "ysnCarcasses",
        "globalid_y",
        "strCarcassSpecies",
        "strCarcassSex",
        "strDecomposedFresh",
        "intNumCarcasses",
        "ysnCountedLast",
        "SHAPE",
        f"CreationDate{cfg.suffix}",
        "intCountedLast",
        *CARCASS_NEW_COLUMNS,
    ]
    return relational.sort_by_stream_date(rows.select(*cols), ["globalid_x", "globalid_y"], date_text=f"dtmDate{cfg.suffix}")


def new_carcass_count_by_parent(carcasses: DataFrame) -> DataFrame:
    """Per parent survey id (all finds, all years): total, counted last, and new carcasses."""
    src = carcasses.where(F.col("parentglobalid").isNotNull())
    out = src.groupBy("parentglobalid").agg(
        F.sum(F.coalesce(F.col("intNumCarcasses"), F.lit(0))).alias("intNumCarcasses"),
        F.sum(F.coalesce(rules.carcass_counted_last_column(), F.lit(0))).alias("intCountedLast"),
    )
    return out.withColumn("intNewNumCarcasses", rules.new_carcass_count(F.col("intNumCarcasses"), F.col("intCountedLast")))


# ---------------------------------------------------------------- the report set


def report_tables(ds: SurveyDataset, cfg: ReportConfig, v1: bool = False, ctx: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five report tables of a year, by output name.

    All five start from one survey context (year surveys with local columns,
    duration, era and roster). Pass ``ctx`` (for example a checkpointed
    ``survey_context``) to compute it once for the whole set.
    """
    ctx = survey_context(ds, cfg) if ctx is None else ctx
    metadata_cols = head_columns(cfg.suffix) + ["ysnLiveFish", "ysnCarcasses", "strComments", f"CreationDate{cfg.suffix}"]
    live_parts = live_parts_by_survey_species(ds.live, drop_null_species=v1)
    carcass_parts = carcass_parts_by_survey_species(ds.carcasses, drop_null_species=True)
    date_text = f"dtmDate{cfg.suffix}"
    return {
        "metadata": ctx.select(*metadata_cols),
        "live_detail": live_detail(ds, cfg, ctx),
        "carcass_detail": carcass_detail(ds, cfg, ctx),
        "live_summary": relational.sort_by_stream_date(
            live_summary_from_parts(ctx, live_parts, cfg), ["globalid", "strLiveSpecies"], date_text=date_text
        ),
        "carcass_summary": relational.sort_by_stream_date(
            carcass_summary_from_parts(ctx, carcass_parts, cfg), ["globalid", "strCarcassSpecies"], date_text=date_text
        ),
    }
