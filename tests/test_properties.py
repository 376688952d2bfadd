"""Properties that tie the reports together, on the odd tables (nulls, repeats, orphans)."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import bag

from spawnlens.config import ReportConfig
from spawnlens.plans import analytics, jobs, reports
from spawnlens.sources.tables import SurveyDataset, load_dataset

CFG = ReportConfig()


@pytest.fixture(scope="module")
def ds(spark, data_dir):
    return load_dataset(spark, f"{data_dir}/odd")


def test_every_year_survey_appears_in_both_summaries(ds):
    ids = {r[0] for r in reports.year_surveys(ds, CFG).select("globalid").collect()}
    assert {r[0] for r in reports.live_summary(ds, CFG).select("globalid").collect()} == ids
    assert {r[0] for r in reports.carcass_summary(ds, CFG).select("globalid").collect()} == ids


def test_carcass_total_is_counted_plus_new(ds):
    bad = reports.carcass_summary(ds, CFG).where(
        F.col("strCarcassSpecies").isNotNull()
        & (F.col("intTotalCarcasses") != F.col("intCountedLast") + F.col("intNewNumCarcasses"))
    )
    assert bad.count() == 0


def test_review_tables_agree_with_summaries(ds):
    live = reports.live_summary(ds, CFG).where(F.col("strLiveSpecies").isNotNull()).select(
        "globalid", "strLiveSpecies", "intLiveFish", "dblPairs", "intNumRedds")
    review = reports.live_review_rollup(ds, CFG).where(F.col("strLiveSpecies").isNotNull()).select(
        F.col("globalid_x").alias("globalid"), "strLiveSpecies", "intLiveFish", "dblPairs", "intNumRedds")
    assert bag(live) == bag(review)
    carc = reports.carcass_summary(ds, CFG).where(F.col("strCarcassSpecies").isNotNull()).select(
        "globalid", "strCarcassSpecies", F.col("intTotalCarcasses").alias("n"), "intCountedLast")
    carc_review = reports.carcass_review_rollup(ds, CFG).where(F.col("strCarcassSpecies").isNotNull()).select(
        F.col("globalid_x").alias("globalid"), "strCarcassSpecies", F.col("intNumCarcasses").alias("n"), "intCountedLast")
    assert bag(carc) == bag(carc_review)


def test_split_and_union_equals_single_pass(ds):
    """Summing the appended per-era rows gives the single-pass sums."""
    rows = reports.union_eras(ds, CFG)
    summed = rows.groupBy("globalid_x").agg(
        F.sum(F.coalesce("intMales", F.lit(0)) + F.coalesce("intFemales", F.lit(0)) + F.coalesce("intUnknown", F.lit(0))).alias("fish"),
        F.sum(F.coalesce("dblPairs", F.lit(0.0))).alias("pairs"),
    )
    single = reports.sum_live_by_species(ds, CFG).groupBy("globalid_x").agg(
        F.sum("intLiveFish").alias("fish"), F.sum("dblPairs").alias("pairs"))
    assert bag(summed) == bag(single)


def test_repartitioning_changes_nothing(ds):
    shuffled = SurveyDataset(
        surveys=ds.surveys.repartition(7),
        live=ds.live.repartition(13, "strLiveSex"),
        carcasses=ds.carcasses.repartition(3),
        observers=ds.observers.repartition(5, "strLastName"),
    )
    for build in (reports.live_summary, reports.carcass_summary, reports.survey_metadata):
        assert bag(build(ds, CFG)) == bag(build(shuffled, CFG))


def test_empty_era_and_empty_year(ds):
    assert reports.live_current_extract(ds, ReportConfig(2019)).count() == 0
    empty = reports.live_summary(ds, ReportConfig(1990))
    assert empty.count() == 0 and len(empty.columns) == 23


def test_merge_is_idempotent_and_order_free(spark, ds, data_dir, scratch):
    edits = spark.read.parquet(f"{data_dir}/odd/carcass_edits.parquet")
    kept = jobs.kept_carcasses(ds.carcasses)
    once = jobs.apply_changes(kept, jobs.winning_changes(edits))
    twice = jobs.apply_changes(once, jobs.winning_changes(edits))
    reversed_delivery = jobs.apply_changes(kept, jobs.winning_changes(edits.orderBy(F.col("edit_seq").desc()).repartition(5)))
    base = bag(once)
    assert bag(twice) == base
    assert bag(reversed_delivery) == base
    assert once.select("globalid").distinct().count() == once.count()


def test_merge_job_replaces_kept_table(spark, ds, data_dir, scratch):
    path = f"{scratch}/kept"
    jobs.kept_carcasses(ds.carcasses).write.parquet(path)
    edits = spark.read.parquet(f"{data_dir}/odd/carcass_edits.parquet")
    first = bag(jobs.merge_carcass_edits(spark, path, edits))
    second = bag(jobs.merge_carcass_edits(spark, path, edits))
    assert first == second


def test_approximate_redds_within_ten_percent(ds):
    exact = {(r["year"], r["strStream"]): r["redds"] for r in analytics.distinct_redds_by_stream(ds).collect()}
    approx = {(r["year"], r["strStream"]): r["redds_estimate"] for r in analytics.approx_distinct_redds_by_stream(ds).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.1 * n, key


def test_position_is_dense_and_ordered(spark, data_dir):
    from spawnlens.plans import runs

    rows = runs.sort_by_stream_date(spark, f"{data_dir}/odd").orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["strStream"] is None, r["strStream"] or "", r["dtmDate_Pacific"] is None, r["dtmDate_Pacific"] or "", r["globalid"]) for r in rows]
    assert keys == sorted(keys)


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from spawnlens.plans import runs

    root = f"{data_dir}/odd"
    names = ["live_summary", "carcass_detail", "render_timestamps", "decode_epoch_millis", "combine_date_and_clock", "filter_year"]
    utc = {n: bag(getattr(runs, n)(spark, root)) for n in names}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        for n in names:
            assert bag(getattr(runs, n)(spark, root)) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
