"""Every query of the library as a function of (spark, root).

``root`` is a folder holding the survey tables as Parquet (``survey_visits``,
``live_sightings``, ``carcass_finds``, ``survey_observers``, ``carcass_edits``).
Each function reads what it needs and returns a lazy DataFrame; jobs that
write datasets put them under the session's shared folder unless told
otherwise.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spawnlens.config import DEFAULT_YEAR, ReportConfig
from spawnlens.functions import timefuncs as tf
from spawnlens.operators import cleaning, relational, rules, temporal
from spawnlens.plans import analytics, jobs, people, populations, reports, viewing
from spawnlens.session import checkpoint_dir, shared_dir
from spawnlens.sources import schemas, tables, writers


def _ds(spark: SparkSession, root: str) -> tables.SurveyDataset:
    return tables.load_dataset(spark, root)


def _cfg(year: int) -> ReportConfig:
    return ReportConfig(year)


def _fresh_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark, name)}/{uuid.uuid4().hex}"


# ------------------------------------------------------------ report tables


def survey_metadata(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.survey_metadata(_ds(spark, root), _cfg(year))


def live_detail(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.live_detail(_ds(spark, root), _cfg(year))


def carcass_detail(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.carcass_detail(_ds(spark, root), _cfg(year))


def live_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.live_summary(_ds(spark, root), _cfg(year))


def carcass_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.carcass_summary(_ds(spark, root), _cfg(year))


def live_current_extract(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.live_current_extract(_ds(spark, root), _cfg(year))


def live_review_rollup(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.live_review_rollup(_ds(spark, root), _cfg(year))


def carcass_review_rollup(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.carcass_review_rollup(_ds(spark, root), _cfg(year))


def v1_live_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.v1_live_summary(_ds(spark, root), _cfg(year))


def sum_live_by_species(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.sum_live_by_species(_ds(spark, root), _cfg(year))


def sum_carcasses_by_species(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.sum_carcasses_by_species(_ds(spark, root), _cfg(year))


def observer_roster(spark: SparkSession, root: str) -> DataFrame:
    return reports.observer_roster(tables.read_table(spark, root, "survey_observers"))


def join_survey_observers(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    ds = _ds(spark, root)
    joined = reports.join_survey_observers(reports.year_surveys(ds, _cfg(year)), ds.observers)
    return joined.select("globalid", "strFullName")


def ordered_string_agg(spark: SparkSession, root: str) -> DataFrame:
    obs = tables.read_table(spark, root, "survey_observers")
    return relational.ordered_string_agg(obs, "parentglobalid", "strFirstName", "objectid", "strFirstNames")


def filter_year(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    surveys = tables.read_table(spark, root, "survey_visits")
    return temporal.filter_year(surveys, year).select("globalid", "strStream", "dtmDate", "CreationDate")


def split_at_cutover(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    cfg = ReportConfig()
    s = ds.surveys.select(F.col("globalid").alias("_sid"), F.col("CreationDate").alias("_created"))
    rows = ds.live.select("globalid", "parentglobalid").join(s, F.col("parentglobalid") == F.col("_sid"))
    return temporal.split_at_cutover(rows, "_created", cfg.cutover_utc).select("globalid", "parentglobalid", "era")


def union_eras(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.union_eras(_ds(spark, root), _cfg(year))


def sort_by_stream_date(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    cfg = _cfg(year)
    surveys = temporal.filter_year(tables.read_table(spark, root, "survey_visits"), year)
    local = surveys.select(
        "globalid", "strStream", tf.date_text(tf.utc_to_local(F.col("dtmDate"), cfg.zone)).alias("dtmDate_Pacific")
    )
    return relational.global_position(local, relational.report_order(tiebreak=["globalid"]))


def fill_null_counts(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.fill_null_live_counts(_ds(spark, root), _cfg(year))


def mark_reported_absence(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    surveys = temporal.filter_year(tables.read_table(spark, root, "survey_visits"), year)
    marked = cleaning.mark_reported_absence(surveys, "ysnLiveFish", "intLiveFish")
    marked = cleaning.mark_reported_absence(marked, "ysnCarcasses", "intCarcasses")
    return marked.select("globalid", "intLiveFish", "intCarcasses")


def combine_zero_and_total(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return reports.live_total_per_survey(_ds(spark, root), _cfg(year))


# ------------------------------------------------------------ counting rules


def live_indicators_legacy(spark: SparkSession, root: str) -> DataFrame:
    live = tables.read_table(spark, root, "live_sightings")
    return rules.live_indicators_legacy(live).select("globalid", *rules.LIVE_MEASURES)


def live_indicators_current(spark: SparkSession, root: str) -> DataFrame:
    live = tables.read_table(spark, root, "live_sightings")
    return rules.live_indicators_current(live).select("globalid", *rules.LIVE_MEASURES)


def carcass_counted_last(spark: SparkSession, root: str) -> DataFrame:
    carcasses = tables.read_table(spark, root, "carcass_finds")
    return rules.carcass_counted_last(carcasses).select("globalid", "intCountedLast")


def carcass_new_by_sex(spark: SparkSession, root: str) -> DataFrame:
    carcasses = tables.read_table(spark, root, "carcass_finds")
    return rules.carcass_new_by_sex(carcasses).select("globalid", *rules.CARCASS_SEX_COLUMNS.values())


def row_total(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    cfg = ReportConfig()
    s = ds.surveys.where(F.col("CreationDate").isNotNull()).select(
        F.col("globalid").alias("_sid"), temporal.era(F.col("CreationDate"), cfg.cutover_utc).alias("_era")
    )
    rows = ds.live.join(s, F.col("parentglobalid") == F.col("_sid"))
    ind = rules.live_indicators_for_era(F.col("_era"))
    rows = rows.withColumns({k: ind[k] for k in ("intMales", "intFemales", "intUnknown")})
    return relational.row_total(rows, ["intMales", "intFemales", "intUnknown"], "intLiveFish").select("globalid", "intLiveFish")


def new_carcass_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.new_carcass_count_by_parent(tables.read_table(spark, root, "carcass_finds"))


# ------------------------------------------------------------ names and ids


def strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    obs = tables.read_table(spark, root, "survey_observers")
    return cleaning.strip_whitespace(obs, ["strFirstName", "strLastName"]).select("objectid", "strFirstName", "strLastName")


def full_name(spark: SparkSession, root: str) -> DataFrame:
    obs = tables.read_table(spark, root, "survey_observers")
    return cleaning.full_name(cleaning.strip_whitespace(obs, ["strFirstName", "strLastName"])).select("objectid", "strFullName")


def strip_guid_braces(spark: SparkSession, root: str) -> DataFrame:
    obs = tables.read_table(spark, root, "survey_observers")
    return cleaning.strip_guid_braces(obs).select(
        "objectid", "globalid", "parentglobalid", "strFirstName", "strLastName", "Creator", "Editor"
    )


# ------------------------------------------------------------ time


def decode_epoch_millis(spark: SparkSession, root: str) -> DataFrame:
    carcasses = tables.read_table(spark, root, "carcass_finds")
    return temporal.decode_epoch_millis(carcasses, ["CreationDate", "EditDate"]).select("globalid", "CreationDate", "EditDate")


def add_local_time_columns(spark: SparkSession, root: str) -> DataFrame:
    cfg = ReportConfig()
    surveys = tables.read_table(spark, root, "survey_visits")
    out = temporal.add_local_time_columns(surveys, cfg.zone, cfg.suffix)
    return out.select("globalid", "dtmDate", f"dtmDate{cfg.suffix}", "CreationDate", f"CreationDate{cfg.suffix}")


def render_timestamps(spark: SparkSession, root: str) -> DataFrame:
    cfg = ReportConfig()
    surveys = tables.read_table(spark, root, "survey_visits").select("globalid", "dtmDate", "CreationDate")
    twins = temporal.add_local_time_columns(surveys, cfg.zone, cfg.suffix)
    out = temporal.render_timestamps(twins, cfg.zone, cfg.suffix, cfg.abbreviations)
    return out.select("globalid", "dtmDate", f"dtmDate{cfg.suffix}", "CreationDate", f"CreationDate{cfg.suffix}")


def local_date_text(spark: SparkSession, root: str) -> DataFrame:
    cfg = ReportConfig()
    surveys = tables.read_table(spark, root, "survey_visits")
    return surveys.select("globalid", tf.date_text(tf.utc_to_local(F.col("dtmDate"), cfg.zone)).alias("dtmDate_Pacific"))


def _dated(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "survey_visits").where(F.col("dtmDate").isNotNull())


def combine_date_and_clock(spark: SparkSession, root: str) -> DataFrame:
    cfg = ReportConfig()
    local = tf.utc_to_local(F.col("dtmDate"), cfg.zone)
    return _dated(spark, root).select(
        "globalid",
        tf.combine_date_and_clock(local, F.col("dtmManualTimeStart")).alias("dtmManualTimeStart_dt"),
        tf.combine_date_and_clock(local, F.col("dtmManualTimeEnd")).alias("dtmManualTimeEnd_dt"),
    )


def survey_duration(spark: SparkSession, root: str) -> DataFrame:
    minutes = tf.duration_minutes(F.col("dtmManualTimeStart"), F.col("dtmManualTimeEnd"))
    return _dated(spark, root).select("globalid", tf.minutes_interval(minutes).alias("dtmManualTimeTotal"))


def render_duration(spark: SparkSession, root: str) -> DataFrame:
    minutes = tf.duration_minutes(F.col("dtmManualTimeStart"), F.col("dtmManualTimeEnd"))
    return _dated(spark, root).select("globalid", tf.render_duration(minutes).alias("dtmManualTimeTotal"))


# ------------------------------------------------------------ season and quality views


def stream_season_live_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stream_season_live_totals(_ds(spark, root), ReportConfig())


def stream_season_carcass_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stream_season_carcass_totals(_ds(spark, root))


def survey_effort_by_stream(spark: SparkSession, root: str) -> DataFrame:
    return analytics.survey_effort_by_stream(_ds(spark, root))


def observer_effort(spark: SparkSession, root: str) -> DataFrame:
    return analytics.observer_effort(_ds(spark, root))


def orphan_observations(spark: SparkSession, root: str) -> DataFrame:
    return analytics.orphan_observations(_ds(spark, root))


def flag_count_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.flag_count_conflicts(_ds(spark, root))


def repeated_observation_rows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.repeated_observation_rows(_ds(spark, root))


def era_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.era_row_counts(_ds(spark, root), ReportConfig())


def live_carcass_side_by_side(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return analytics.live_carcass_side_by_side(_ds(spark, root), _cfg(year))


def redd_resighting_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.redd_resighting_history(_ds(spark, root), ReportConfig())


def stream_peak_live_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stream_peak_live_counts(_ds(spark, root), ReportConfig())


def distinct_redds_by_stream(spark: SparkSession, root: str) -> DataFrame:
    return analytics.distinct_redds_by_stream(_ds(spark, root))


def approx_distinct_redds_by_stream(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_redds_by_stream(_ds(spark, root))


# ------------------------------------------------------------ populations


def area_under_curve_escapement(spark: SparkSession, root: str) -> DataFrame:
    return populations.area_under_curve_escapement(_ds(spark, root), tables.read_table(spark, root, "marked_fish"), ReportConfig())


def stream_density_per_km(spark: SparkSession, root: str) -> DataFrame:
    return populations.stream_density_per_km(_ds(spark, root), tables.read_table(spark, root, "survey_reaches"), ReportConfig())


def stream_population_trend(spark: SparkSession, root: str) -> DataFrame:
    return populations.stream_population_trend(_ds(spark, root), ReportConfig())


def run_timing_by_stream(spark: SparkSession, root: str) -> DataFrame:
    return populations.run_timing_by_stream(_ds(spark, root), ReportConfig())


def run_forecast_by_date(spark: SparkSession, root: str) -> DataFrame:
    return populations.run_forecast_by_date(_ds(spark, root), ReportConfig())


def observer_crew_consistency(spark: SparkSession, root: str) -> DataFrame:
    return populations.observer_crew_consistency(_ds(spark, root), ReportConfig())


def spawning_hotspot_grid(spark: SparkSession, root: str) -> DataFrame:
    return populations.spawning_hotspot_grid(_ds(spark, root), ReportConfig())


def carcass_report_corrections(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return populations.carcass_report_corrections(_ds(spark, root), tables.read_table(spark, root, "carcass_edits"), _cfg(year))


def redd_life_by_stream(spark: SparkSession, root: str) -> DataFrame:
    return populations.redd_life_by_stream(_ds(spark, root), ReportConfig())


def survey_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return populations.survey_coverage_gaps(_ds(spark, root), ReportConfig())


def reach_coverage_map(spark: SparkSession, root: str) -> DataFrame:
    return populations.reach_coverage_map(_ds(spark, root), tables.read_table(spark, root, "survey_reaches"), ReportConfig())


def recounts_without_source(spark: SparkSession, root: str) -> DataFrame:
    return populations.recounts_without_source(_ds(spark, root), ReportConfig())


def carcass_version_history(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write every version of every carcass find as a table and read it back."""
    path = out_path or f"{jobs.new_output_root(spark, 'carcass-history')}/versions"
    finds, edits = (tables.read_table(spark, root, t) for t in ("carcass_finds", "carcass_edits"))
    populations.carcass_versions(finds, edits).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def viewing_condition_factors(spark: SparkSession, root: str) -> DataFrame:
    return viewing.viewing_condition_factors(_ds(spark, root), ReportConfig())


def observer_people(spark: SparkSession, root: str) -> DataFrame:
    return people.observer_people(tables.read_table(spark, root, "survey_observers"))


def public_survey_release(spark: SparkSession, root: str, secret: str | None = None, out_path: str | None = None) -> DataFrame:
    """Write the visits without observer names as a table and read it back.

    Releases with the same ``secret`` have the same codes. Without one, a random secret is used once and forgotten, so that
    codes agree within this release only.
    """
    path = out_path or f"{jobs.new_output_root(spark, 'public-release')}/visits"
    surveys, observers = (tables.read_table(spark, root, t) for t in ("survey_visits", "survey_observers"))
    people.public_survey_release(surveys, observers, secret or secrets.token_hex(32)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def join_with_suffixes(spark: SparkSession, root: str) -> DataFrame:
    """Every sighting beside its whole survey record."""
    ds = _ds(spark, root)
    return relational.join_with_suffixes(ds.surveys, ds.live, "globalid", "parentglobalid")


def assign_where(spark: SparkSession, root: str) -> DataFrame:
    """Carcass finds with a missing counted-before flag filled in from their decay."""
    flag, decay = F.col("ysnCountedLast"), F.col("strDecomposedFresh")
    inferred = [(flag.isNull() & (decay == state), F.lit(answer)) for state, answer in (("Decomposed", "yes"), ("Fresh", "no"))]
    finds = tables.read_table(spark, root, "carcass_finds")
    return cleaning.assign_where(finds, "ysnCountedLast", inferred).select("globalid", "strDecomposedFresh", "ysnCountedLast")


# ------------------------------------------------------------ sources and sinks


def scan_attribute_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_attribute_table(spark, tables.table_path(root, "survey_observers"))


def scan_survey_dataset(spark: SparkSession, root: str) -> DataFrame:
    return tables.scan_survey_dataset(spark, root)


def write_raw_backup(spark: SparkSession, root: str, out_root: str | None = None, stamp: str | None = None) -> DataFrame:
    ds = _ds(spark, root)
    return writers.write_raw_backup(
        spark, ds.tables(), out_root or jobs.new_output_root(spark, "raw-backup"), stamp or writers.run_stamp()
    )


def write_csv_extract(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, out_root: str | None = None, stamp: str | None = None
) -> DataFrame:
    ds = _ds(spark, root)
    folder = writers.bundle_folder(out_root or jobs.new_output_root(spark, "csv-extract"), year, stamp or writers.run_stamp())
    path = f"{folder}/{writers.EXTRACT_OUTPUT}"
    writers.write_csv_extract(reports.live_current_extract(ds, _cfg(year)), path)
    return writers.read_csv_extract(spark, path, jobs.EXTRACT_SCHEMA)


def write_report_bundle(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, out_root: str | None = None, stamp: str | None = None
) -> DataFrame:
    ds = _ds(spark, root)
    cfg = _cfg(year)
    folder = writers.bundle_folder(out_root or jobs.new_output_root(spark, "report-bundle"), year, stamp or writers.run_stamp())
    checkpoint_dir(spark)
    ctx = reports.survey_context(ds, cfg).checkpoint(eager=True)
    return writers.write_report_bundle(spark, reports.report_tables(ds, cfg, ctx=ctx), folder)


# ------------------------------------------------------------ jobs


def hosted_layer_annual_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return jobs.hosted_layer_annual_report(spark, root, year)


def snapshot_folder_annual_report(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return jobs.snapshot_folder_annual_report(spark, root, year)


def script_tool_annual_report_v1(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return jobs.script_tool_annual_report_v1(spark, root, year)


def all_years_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    return jobs.all_years_report_backfill(spark, root)


def merge_carcass_edits(spark: SparkSession, root: str, kept_path: str | None = None) -> DataFrame:
    """Keep the carcass layer (repeats once) as a table, then merge the change log into it."""
    kept_path = kept_path or f"{_fresh_dir(spark, 'spawning-kept')}/carcass_finds"
    jobs.kept_carcasses(tables.read_table(spark, root, "carcass_finds")).write.mode("overwrite").parquet(kept_path)
    edits = tables.read_table(spark, root, "carcass_edits")
    return jobs.merge_carcass_edits(spark, kept_path, edits)


def validate_survey_inputs(spark: SparkSession, root: str) -> DataFrame:
    return jobs.validate_survey_inputs(spark, root)


# ------------------------------------------------------------ streams


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_live_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run the live summary stream over every sighting now in ``root`` and return its output table."""
    from spawnlens.streaming import summaries

    base = _fresh_dir(spark, "spawning-streams")
    ds = _ds(spark, root)
    stream = summaries.read_table_stream(spark, root, "live_sightings", schemas.LIVE)
    _run_to_end(summaries.start_live_summary(spark, ds, stream, f"{base}/live_summary", f"{base}/_checkpoint", _cfg(year)))
    return summaries.read_summary_table(spark, f"{base}/live_summary")


def streaming_carcass_summary(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run the carcass summary stream over every find now in ``root`` and return its output table."""
    from spawnlens.streaming import summaries

    base = _fresh_dir(spark, "spawning-streams")
    ds = _ds(spark, root)
    stream = summaries.read_table_stream(spark, root, "carcass_finds", schemas.CARCASSES)
    _run_to_end(summaries.start_carcass_summary(spark, ds, stream, f"{base}/carcass_summary", f"{base}/_checkpoint", _cfg(year)))
    return summaries.read_summary_table(spark, f"{base}/carcass_summary")


def streaming_carcass_edits_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply every change now in ``root`` to the kept carcass table as a stream; return the merged table."""
    from spawnlens.streaming import summaries

    base = _fresh_dir(spark, "spawning-streams")
    kept = jobs.kept_carcasses(tables.read_table(spark, root, "carcass_finds"))
    stream = summaries.read_table_stream(spark, root, "carcass_edits", schemas.CARCASS_EDITS)
    _run_to_end(summaries.start_carcass_edits_upsert(spark, kept, stream, f"{base}/carcass_finds", f"{base}/_checkpoint"))
    return summaries.read_kept_table(spark, f"{base}/carcass_finds")


def streaming_raw_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the four layers as streams; return each archive's row count."""
    from spawnlens.streaming import summaries

    base = _fresh_dir(spark, "spawning-archive")
    result = []
    for table in schemas.SURVEY_TABLES:
        stream = summaries.read_table_stream(spark, root, table, schemas.ALL_TABLES[table])
        path = f"{base}/{table}"
        _run_to_end(summaries.start_raw_archive(spark, table, stream, path, f"{base}/_checkpoints/{table}"))
        result.append((table, spark.read.parquet(path).count()))
    return spark.createDataFrame(result, "table string, rows bigint")


def streaming_field_sync_totals(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Run all four layers in ``root`` as streams to their end and return the totals per visit."""
    from spawnlens.streaming import summaries

    base = _fresh_dir(spark, "spawning-streams")
    layers = {t: summaries.read_table_stream(spark, root, t, schemas.ALL_TABLES[t]) for t in schemas.SURVEY_TABLES}
    _run_to_end(summaries.start_field_sync_totals(spark, layers, f"{base}/totals", f"{base}/_checkpoint", _cfg(year)))
    return summaries.read_field_sync_totals(spark, f"{base}/totals")
