"""Streams whose surveys arrive late, and streams that stop while they publish."""

import pytest
from pyspark.sql import functions as F

from spawnlens.config import ReportConfig
from spawnlens.plans import jobs, reports
from spawnlens.sources import schemas, tables
from spawnlens.sources.changes import ChangeTable
from spawnlens.sources.tables import load_dataset
from spawnlens.streaming import summaries
from tests.oracle import bag
from tests.test_streams_and_sinks import split_into_files

CFG = ReportConfig()
SUMMARIES = {
    "live_sightings": (summaries.start_live_summary, reports.live_summary, schemas.LIVE),
    "carcass_finds": (summaries.start_carcass_summary, reports.carcass_summary, schemas.CARCASSES),
}


@pytest.mark.parametrize("table", SUMMARIES)
def test_observations_wait_for_their_survey(spark, data_dir, scratch, table):
    """All observations arrive while half the surveys are unknown; a restart with all surveys brings their rows in."""
    start, report, schema = SUMMARIES[table]
    ds = load_dataset(spark, f"{data_dir}/odd")
    split_into_files(f"{data_dir}/odd/{table}.parquet", f"{scratch}/in", 3)
    half = tables.SurveyDataset(ds.surveys.where(F.xxhash64("globalid") % 2 == 0), ds.live, ds.carcasses, ds.observers)
    for known in (half, ds):
        stream = summaries.read_layer_stream(spark, f"{scratch}/in", schema, max_files_per_trigger=2)
        start(spark, known, stream, f"{scratch}/out", f"{scratch}/progress", CFG).awaitTermination()
        assert bag(summaries.read_summary_table(spark, f"{scratch}/out")) == bag(report(known, CFG))


@pytest.mark.parametrize("stopped_at", [2, 3, 5])
def test_summary_survives_a_stop_while_publishing(spark, data_dir, scratch, monkeypatch, stopped_at):
    ds = load_dataset(spark, f"{data_dir}/odd")
    split_into_files(f"{data_dir}/odd/live_sightings.parquet", f"{scratch}/in", 4)

    def run():
        stream = summaries.read_layer_stream(spark, f"{scratch}/in", schemas.LIVE, max_files_per_trigger=1)
        summaries.start_live_summary(spark, ds, stream, f"{scratch}/out", f"{scratch}/progress", CFG).awaitTermination()

    add, calls = ChangeTable.add, []

    def failing(self, rows):
        calls.append(rows)
        if len(calls) == stopped_at:
            raise RuntimeError("made-up stop")
        return add(self, rows)

    monkeypatch.setattr(ChangeTable, "add", failing)
    with pytest.raises(Exception, match="made-up stop"):
        run()
    assert summaries.read_summary_table(spark, f"{scratch}/out").count() > 0  # whole, as of the batch before
    run()
    assert bag(summaries.read_summary_table(spark, f"{scratch}/out")) == bag(reports.live_summary(ds, CFG))


def test_edits_survive_a_stop_while_publishing(spark, data_dir, scratch, monkeypatch):
    ds = load_dataset(spark, f"{data_dir}/odd")
    kept = jobs.kept_carcasses(ds.carcasses)
    split_into_files(f"{data_dir}/odd/carcass_edits.parquet", f"{scratch}/in", 4)

    def run():
        stream = summaries.read_layer_stream(spark, f"{scratch}/in", schemas.CARCASS_EDITS, max_files_per_trigger=1)
        summaries.start_carcass_edits_upsert(spark, kept, stream, f"{scratch}/out", f"{scratch}/progress").awaitTermination()

    failing = monkeypatch.context()
    with failing as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(jobs, "apply_changes", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("made-up stop")))
        run()
    run()
    edits = spark.read.parquet(f"{data_dir}/odd/carcass_edits.parquet")
    assert bag(summaries.read_kept_table(spark, f"{scratch}/out")) == bag(jobs.apply_changes(kept, jobs.winning_changes(edits)))


def test_field_sync_in_any_order(spark, data_dir, scratch):
    """Sightings first, visits last, with a restart in between."""
    root = f"{data_dir}/odd"
    order = ["live_sightings", "carcass_finds", "survey_observers", "survey_visits"]

    def run():
        layers = {t: summaries.read_layer_stream(spark, f"{scratch}/{t}", schemas.ALL_TABLES[t], max_files_per_trigger=1) for t in order}
        summaries.start_field_sync_totals(spark, layers, f"{scratch}/out", f"{scratch}/progress", CFG).awaitTermination()
        return {r.globalid: r for r in summaries.read_field_sync_totals(spark, f"{scratch}/out").collect()}

    for table in order:
        spark.read.parquet(f"{root}/{table}.parquet").limit(0).write.parquet(f"{scratch}/{table}")
    for table in order[:3]:
        split_into_files(f"{root}/{table}.parquet", f"{scratch}/{table}", 2)
    assert run() == {}
    split_into_files(f"{root}/survey_visits.parquet", f"{scratch}/survey_visits", 2)
    found = run()
    ds = load_dataset(spark, root)
    totals = {r.globalid: r.intLiveFish for r in reports.live_total_per_survey(ds, CFG).collect()}
    roster = {r.globalid: r.strFullName for r in reports.survey_metadata(ds, CFG).collect()}
    assert {i: r.intLiveFish for i, r in found.items()} == totals
    assert {i: r.strFullName for i, r in found.items()} == roster


def test_change_table_keeps_the_newest_rows(spark, scratch):
    table = ChangeTable(spark, f"{scratch}/table", ["k"], changes_per_copy=3)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k long, v string")
    table.rewrite(rows((1, "a"), (2, "b"), (None, "n")))
    early = table.read()
    for i in range(9):
        table.add(rows((1, f"x{i}"), (1, f"y{i}"), (None, f"n{i}")))
    assert sorted(map(tuple, table.read().collect()), key=str) == [(1, "x8"), (1, "y8"), (2, "b"), (None, "n8")]
    assert len(table.folders()) <= 4 and early.columns == ["k", "v"]
