"""How runs of fish develop: escapement, density, timing, trend, crews and where fish spawn.

All views count live fish as the yearly report does and use visits with a date and a creation time. Sightings are summed
per visit and species before they meet the visits. Days without a species count as zero, but no row is made for them:
every measure here is a weighted sum, to which zeros add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spawnlens.config import ReportConfig
from spawnlens.functions import timefuncs as tf
from spawnlens.operators import cleaning, rules, temporal
from spawnlens.plans import jobs, reports
from spawnlens.sources.tables import SurveyDataset

CELL_METERS = 500
WEB_MERCATOR = 3857
CARCASS_MEASURES = {"intNumCarcasses": "intTotalCarcasses"} | {
    name: name for name in ("intCountedLast", "intNewNumCarcasses", *reports.CARCASS_NEW_COLUMNS)}


def dated_visits(surveys: DataFrame, cfg: ReportConfig, *more: str) -> DataFrame:
    """Visits with a date: UTC `year`, local `day`, the `season` in whose July-to-June span that day lies, and `more` columns."""
    day = F.to_date(tf.utc_to_local(F.col("dtmDate"), cfg.zone))
    return surveys.where("dtmDate IS NOT NULL").select(
        "globalid", "strStream", "dtmDate", "CreationDate", F.year("dtmDate").alias("year"), day.alias("day"), F.year(F.add_months(day, -6)).alias("season"), *more)


def counted_visits(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    return dated_visits(ds.surveys, cfg).where("CreationDate IS NOT NULL")


def joined_on_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which null is a group like any other; the keys come from the left side."""
    named = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return left.join(named, same).drop(*(f"_{key}" for key in keys))


def area_under_curve_escapement(ds: SurveyDataset, marked: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Fish that came to spawn, per season, stream and species: days that fish were present over days that one stays.

    The area under a date's mean counts is a sum in which each date weighs half the days between its neighbours.
    """
    visits = counted_visits(ds, cfg)
    season = Window.partitionBy("season", "strStream").orderBy("day")
    before, after = (F.coalesce(F.datediff(*pair), F.lit(0)) for pair in (("day", F.lag("day").over(season)), (F.lead("day").over(season), "day")))
    dates = visits.groupBy("season", "strStream", "day").agg(F.count("*").alias("visits")).withColumn("weight", (before + after) / 2)
    fish = reports.counted_live_sums(visits, ds.live, cfg).groupBy("season", "strStream", "day", "strLiveSpecies").agg(F.sum("intLiveFish").alias("fish"))
    area = joined_on_groups(fish, dates, ["season", "strStream", "day"]).groupBy("season", "strStream", "strLiveSpecies").agg(
        F.sum(F.col("fish") / F.col("visits") * F.col("weight")).alias("fish_days"))
    stays = marked.groupBy("strLiveSpecies").agg(F.avg("intResidenceDays").alias("residence_days"))
    return area.join(stays, "strLiveSpecies", "left").select(
        "season", "strStream", "strLiveSpecies", "fish_days", "residence_days",
        F.when(F.col("residence_days") > 0, F.try_divide("fish_days", "residence_days")).alias("escapement"))


def stream_density_per_km(ds: SurveyDataset, reaches: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Live fish and redds per kilometre walked, per year, stream and species. Visits without a walked length are left out."""
    lengths = reaches.select(F.col("globalid").alias("_of"), F.abs(F.col("intEndMeter").cast("long") - F.col("intStartMeter")).alias("meters")).where("meters > 0")
    visits = counted_visits(ds, cfg).join(lengths, F.col("globalid") == F.col("_of")).drop("_of")
    walked = visits.groupBy("year", "strStream").agg((F.sum("meters") / 1000).alias("surveyed_km"))
    seen = reports.counted_live_sums(visits, ds.live, cfg).groupBy("year", "strStream", "strLiveSpecies").agg(
        F.sum("intLiveFish").alias("fish"), F.sum("intNumRedds").alias("redds"))
    return joined_on_groups(seen, walked, ["year", "strStream"]).select(
        "year", "strStream", "strLiveSpecies", "surveyed_km",
        (F.col("fish") / F.col("surveyed_km")).alias("fish_per_km"), (F.col("redds") / F.col("surveyed_km")).alias("redds_per_km"))


def stream_population_trend(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Per stream and species the yearly live fish per visit: their mean, and the slope of the line through them."""
    visits = counted_visits(ds, cfg)
    stream = Window.partitionBy("strStream")
    years = visits.groupBy("strStream", "year").agg(F.count("*").alias("visits"))
    years = years.withColumns({"years": F.count("*").over(stream).cast("int"), "off": F.col("year") - F.avg("year").over(stream)})
    years = years.withColumn("spread", F.sum(F.col("off") * F.col("off")).over(stream))
    fish = reports.counted_live_sums(visits, ds.live, cfg).groupBy("strStream", "year", "strLiveSpecies").agg(F.sum("intLiveFish").alias("fish"))
    value = F.col("fish") / F.col("visits")
    return joined_on_groups(fish, years, ["strStream", "year"]).groupBy("strStream", "strLiveSpecies", "years", "spread").agg(
        F.sum(value).alias("total"), F.sum(value * F.col("off")).alias("slope")).select(
        "strStream", "strLiveSpecies", "years", (F.col("total") / F.col("years")).alias("mean_fish_per_visit"),
        F.when(F.col("years") > 1, F.round(F.try_divide("slope", "spread"), 9)).alias("trend"))


def run_timing_by_stream(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Per season, stream and species the dates by which a tenth, half and nine tenths of the live fish were counted."""
    keys = ["season", "strStream", "strLiveSpecies"]
    days = reports.counted_live_sums(counted_visits(ds, cfg), ds.live, cfg).groupBy(*keys, "day").agg(F.sum("intLiveFish").alias("fish")).where("fish > 0")
    run = Window.partitionBy(*keys)
    days = days.withColumns({"so_far": F.sum("fish").over(run.orderBy("day")), "total": F.sum("fish").over(run)})
    reached = [F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("day"))).alias(f"date_{percent}") for percent in (10, 50, 90)]
    return days.groupBy(*keys).agg(F.sum("fish").alias("intLiveFish"), F.min("day").alias("first_date"), *reached, F.max("day").alias("last_date"))


def run_forecast_by_date(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """What each date's count so far says about the whole season: fish so far over the share that earlier seasons had by that day.

    One row per season, stream, species and date with live fish. `expected_share` is the mean over the earlier seasons with
    fish; without any it is null, and so is the forecast where none had fish so early. `season_fish` is what the season came to.
    A day's share is repeated for each later season, so rows grow with the years on record, never with the sightings of a day.
    """
    run = ["strStream", "strLiveSpecies"]
    days = reports.counted_live_sums(counted_visits(ds, cfg), ds.live, cfg).groupBy(*run, "season", "day").agg(F.sum("intLiveFish").alias("fish")).where("fish > 0")
    season, stream = Window.partitionBy(*run, "season"), Window.partitionBy(*run)
    days = days.withColumns({
        "into": F.datediff("day", F.make_date("season", F.lit(7), F.lit(1))), "season_fish": F.sum("fish").over(season),
        "so_far": F.sum("fish").over(season.orderBy("day")), "seasons": F.array_sort(F.collect_set("season").over(stream))})
    # Each date counts for its own season with no share, and for every later season with its share of its own.
    target = F.explode(F.filter("seasons", lambda later: later >= F.col("season"))).alias("target")
    spread = days.select("*", target).withColumn("share", F.when(F.col("target") > F.col("season"), F.col("fish") / F.col("season_fish")))
    earlier = F.sum("share").over(Window.partitionBy(*run, "target").orderBy("into").rangeBetween(Window.unboundedPreceding, 0))
    known = F.array_position("seasons", F.col("season")).cast("int") - 1
    return spread.withColumns({"earlier": F.coalesce(earlier, F.lit(0.0)), "earlier_seasons": known}).where("target = season").select(
        "season", *run, F.col("day").alias("date"), F.col("so_far").alias("intLiveFish"), "earlier_seasons",
        F.try_divide("earlier", "earlier_seasons").alias("expected_share"),
        F.try_divide(F.col("so_far") * F.col("earlier_seasons"), "earlier").alias("forecast"), "season_fish")


def observer_crew_consistency(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Per season and stream: visits with a crew, distinct crews, and visits whose crew was also on the visit before.

    Visits are compared within a day first and then day by day, so that no task has to order a busy stream's season.
    """
    names = cleaning.full_name(cleaning.strip_guid_braces(cleaning.strip_whitespace(ds.observers, ["strFirstName", "strLastName"])))
    crews = names.where("strFullName IS NOT NULL").groupBy(F.col("parentglobalid").alias("_of")).agg(F.sort_array(F.collect_set("strFullName")).alias("crew"))
    visits = dated_visits(ds.surveys, cfg).join(crews, F.col("globalid") == F.col("_of"))
    keys, order = ["season", "strStream"], F.struct("dtmDate", "globalid")
    again = F.col("crew") == F.lag("crew").over(Window.partitionBy(*keys, "day").orderBy("dtmDate", "globalid"))
    days = visits.withColumn("again", again).groupBy(*keys, "day").agg(
        F.count("*").alias("visits"), F.count_if("again").alias("returns"), F.min_by("crew", order).alias("first"), F.max_by("crew", order).alias("last"))
    again = F.col("first") == F.lag("last").over(Window.partitionBy(*keys).orderBy("day"))
    counts = days.withColumn("again", again).groupBy(*keys).agg(F.sum("visits").alias("visits"), (F.sum("returns") + F.count_if("again")).alias("returns"))
    distinct = visits.select(*keys, "crew").distinct().groupBy(*keys).agg(F.count("*").alias("crews"))
    return joined_on_groups(counts, distinct, keys).select(*keys, "visits", "crews", "returns")


def spawning_hotspot_grid(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Live fish and redds per year, species and grid cell, from the sightings' own positions in Web Mercator."""
    x, y = F.col("SHAPE.x"), F.col("SHAPE.y")
    finite = [~F.isnan(c) & (F.abs(c) < float("inf")) for c in (x, y)]
    located = ds.live.where((F.col("SHAPE.wkid") == WEB_MERCATOR) & finite[0] & finite[1])
    cell = {"cell_x": F.floor(x / CELL_METERS), "cell_y": F.floor(y / CELL_METERS)}
    parts = located.withColumns(cell).groupBy("parentglobalid", "strLiveSpecies", *cell).agg(*(F.sum(c).alias(n) for n, c in rules.live_era_parts().items()))
    visits = counted_visits(ds, cfg).select("globalid", "year", temporal.era(F.col("CreationDate"), cfg.cutover_utc).alias("_era"))
    counted = parts.join(visits, F.col("parentglobalid") == F.col("globalid")).withColumns(rules.live_measures_from_parts(F.col("_era")))
    return counted.groupBy("year", "strLiveSpecies", *cell).agg(F.sum("intLiveFish").alias("intLiveFish"), F.sum("intNumRedds").alias("intNumRedds"))


def carcass_report_corrections(ds: SurveyDataset, edits: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The carcass figures of the report year that change once the change log is applied, one row per figure.

    A species that only one side has for a survey counts 0 on the other.
    """
    surveys = reports.year_surveys(ds, cfg).select("globalid", "strStream")

    def figures(finds: DataFrame, side: str, other: str) -> DataFrame:
        sums = reports.counted_carcass_sums(surveys, finds, drop_null_species=True)
        measures: list[Column] = [F.struct(F.lit(out).alias("measure"), F.col(name).cast("long").alias("value")) for name, out in CARCASS_MEASURES.items()]
        each = sums.select("globalid", "strStream", "strCarcassSpecies", F.inline(F.array(*measures)))
        return each.withColumnsRenamed({"value": side}).withColumn(other, F.lit(0).cast("long"))

    corrected = jobs.apply_changes(jobs.kept_carcasses(ds.carcasses), jobs.winning_changes(edits))
    both = figures(ds.carcasses, "published", "corrected").unionByName(figures(corrected, "corrected", "published"))
    sides = [F.sum(side).alias(side) for side in ("published", "corrected")]
    return both.groupBy("globalid", "strStream", "strCarcassSpecies", "measure").agg(*sides).where("published != corrected")


def visit_dates(visits: DataFrame) -> DataFrame:
    """One row per season, stream and date with a visit, with the visit dates before and after it in the season."""
    season = Window.partitionBy("season", "strStream").orderBy("day")
    dates = visits.select("season", "strStream", "day").distinct()
    return dates.withColumns({"before": F.lag("day").over(season), "after": F.lead("day").over(season)})


def redd_life_by_stream(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """How long redds stay visible, per season and stream: redds, how many of them vanished, and their median life in days.

    Visits only bound a redd's life, so it begins and ends halfway to the visits around those that recorded its label. A redd
    that the last visit still saw counts as alive until then: the median comes from the share that survives each life that
    ended (the product-limit estimate). Lives are counted in half days, so they stay whole numbers.
    """
    keys = ["season", "strStream"]
    visits = dated_visits(ds.surveys, cfg)
    labels = ds.live.where("strReddID IS NOT NULL").select("parentglobalid", "strReddID").distinct()
    seen = labels.join(visits, F.col("parentglobalid") == F.col("globalid")).groupBy(*keys, "strReddID").agg(
        F.min("day").alias("first"), F.max("day").alias("last"))
    dates = visit_dates(visits)
    bounded = joined_on_groups(seen.withColumn("day", F.col("first")), dates.drop("after"), [*keys, "day"]).drop("day")
    bounded = joined_on_groups(bounded.withColumn("day", F.col("last")), dates.drop("before"), [*keys, "day"])
    half_days = F.datediff("last", "first") + F.coalesce(F.datediff("first", "before"), F.lit(0)) + F.datediff("last", "first") + F.coalesce(F.datediff("after", "last"), F.lit(0))
    lives = bounded.groupBy(*keys, half_days.alias("life")).agg(F.count("*").alias("redds"), F.count("after").alias("vanished"))
    stream = Window.partitionBy(*keys)
    alive = F.sum("redds").over(stream.orderBy(F.desc("life")))
    survived = F.when(F.col("vanished") == F.col("alive"), F.lit(float("-inf"))).otherwise(F.log(1 - F.col("vanished") / F.col("alive")))
    lives = lives.withColumn("alive", alive).withColumn("share", F.round(F.exp(F.sum(survived).over(stream.orderBy("life"))), 9))
    return lives.groupBy(*keys).agg(
        F.sum("redds").alias("redds"), F.sum("vanished").alias("vanished"),
        (F.min(F.when((F.col("vanished") > 0) & (F.col("share") <= 0.5), F.col("life"))) / 2).alias("median_life_days"))


def survey_coverage_gaps(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """The longest run of days without a visit between the first and last visit that saw fish, per season and stream."""
    keys = ["season", "strStream"]
    signs = ds.live.groupBy("parentglobalid").agg(
        F.max(F.coalesce(F.col("strLiveSex").isin("M", "F", "Unk"), F.lit(False))).alias("fish"), F.max(F.coalesce(F.col("ysnPairs") == "yes", F.lit(False))).alias("pairs"))
    visits = dated_visits(ds.surveys, cfg).join(signs, F.col("globalid") == F.col("parentglobalid"), "left")
    era = temporal.era(F.col("CreationDate"), cfg.cutover_utc)
    saw = era.isNotNull() & (F.col("fish") | F.col("pairs") & (era == temporal.CURRENT))
    dates = visits.groupBy(*keys, "day").agg(F.max(F.coalesce(saw, F.lit(False))).alias("saw"))
    stream = Window.partitionBy(*keys)
    present = dates.withColumns({f"{side}_fish": pick(F.when(F.col("saw"), F.col("day"))).over(stream) for side, pick in (("first", F.min), ("last", F.max))})
    present = present.where("day BETWEEN first_fish AND last_fish").withColumn("before", F.lag("day").over(stream.orderBy("day")))
    gap = F.struct(F.coalesce(F.datediff("before", "day") + 1, F.lit(0)).alias("less"), F.date_add("before", 1).alias("start"), F.date_sub("day", 1).alias("end"))
    longest = present.groupBy(*keys, "first_fish", "last_fish").agg(F.min(gap).alias("gap"))
    edge = lambda name: F.when(F.col("gap.less") < 0, F.col(f"gap.{name}")).alias(f"gap_{name}")
    return longest.select(*keys, "first_fish", "last_fish", (-F.col("gap.less")).alias("gap_days"), edge("start"), edge("end"))


def reach_coverage_map(ds: SurveyDataset, reaches: DataFrame, cfg: ReportConfig) -> DataFrame:
    """How many visits of a season walked each stretch of a stream, from the lowest to the highest point ever walked.

    Every reach adds one at its lower end and takes one away at its upper end, so the visits of a stretch are a running sum.
    """
    ends = reaches.select(F.col("globalid").alias("_of"), F.least("intStartMeter", "intEndMeter").alias("low"), F.greatest("intStartMeter", "intEndMeter").alias("high"))
    ends = ends.join(reaches.where("intStartMeter != intEndMeter").select(F.col("globalid").alias("_walked")), F.col("_of") == F.col("_walked"), "left_semi")
    walked = dated_visits(ds.surveys, cfg).join(ends, F.col("globalid") == F.col("_of")).select("season", "strStream", "low", "high")
    ranges = walked.groupBy("strStream").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    whole = joined_on_groups(walked.select("season", "strStream").distinct(), ranges, ["strStream"])
    step = lambda rows, by: rows.select("season", "strStream", F.inline(F.array(
        F.struct(F.col("low").alias("meter"), F.lit(by).alias("step")), F.struct(F.col("high").alias("meter"), F.lit(-by).alias("step")))))
    points = step(walked, 1).union(step(whole, 0)).groupBy("season", "strStream", "meter").agg(F.sum("step").alias("step"))
    along = Window.partitionBy("season", "strStream").orderBy("meter")
    last = F.lead("meter").over(along).isNull()
    changes = points.withColumns({"visits": F.sum("step").over(along), "last": last, "first": F.lag("meter").over(along).isNull()}).where("step != 0 OR first OR last")
    cut = changes.withColumn("to_meter", F.lead("meter").over(along)).where("to_meter IS NOT NULL")
    return cut.select("season", "strStream", F.col("meter").alias("from_meter"), "to_meter", "visits")


def recounts_without_source(ds: SurveyDataset, cfg: ReportConfig) -> DataFrame:
    """Dates on which more carcasses were entered as counted before than earlier visits of the season had found new."""
    keys = ["season", "strStream", "strCarcassSpecies"]
    n, flag = F.coalesce("intNumCarcasses", F.lit(0)), F.col("ysnCountedLast")
    again = F.coalesce(flag == "yes", F.coalesce(F.col("strDecomposedFresh") == "Decomposed", F.lit(False)))
    sums = ds.carcasses.groupBy("parentglobalid", "strCarcassSpecies").agg(F.sum(F.when(again, n).otherwise(0)).alias("again"), F.sum(F.when(again, 0).otherwise(n)).alias("new"))
    dates = sums.join(dated_visits(ds.surveys, cfg), F.col("parentglobalid") == F.col("globalid")).groupBy(*keys, F.col("day").alias("date")).agg(
        F.sum("again").alias("intCountedLast"), F.sum("new").alias("new"))
    earlier = F.sum("new").over(Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    return dates.withColumn("intNewEarlier", F.coalesce(earlier, F.lit(0))).drop("new").where("intCountedLast > intNewEarlier")


def carcass_versions(carcasses: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of every find with the time from which and until which it held; deletes only end the version before."""
    values = ["parentglobalid", *jobs.EDITED_VALUES]
    changes = edits.groupBy("globalid", F.col("dtmEdited").alias("valid_from")).agg(
        F.max_by(F.struct("strOperation", F.lit(None).cast("string").alias("parentglobalid"), *jobs.EDITED_VALUES), "edit_seq").alias("change")).select("globalid", "valid_from", "change.*")
    start = jobs.kept_carcasses(carcasses).select("globalid", F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit("start").alias("strOperation"), *values)
    find = Window.partitionBy("globalid")
    versions = start.unionByName(changes).withColumns({
        "valid_to": F.lead("valid_from").over(find.orderBy(F.asc_nulls_first("valid_from"))), "parentglobalid": F.max("parentglobalid").over(find)})
    return versions.where("strOperation != 'delete'").select("globalid", "valid_from", "valid_to", *values)
