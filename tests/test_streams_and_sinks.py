"""Streams that stop and resume, and written datasets read back."""

import json
import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.oracle import bag

from spawnlens.config import ReportConfig
from spawnlens.plans import jobs, reports
from spawnlens.sources import schemas, tables, writers
from spawnlens.sources.tables import load_dataset
from spawnlens.streaming import summaries

CFG = ReportConfig()


def split_into_files(src: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files, in reverse order."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = f"{folder}/part-{parts - i:03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def test_live_summary_stream_resumes_without_double_counting(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    ds = load_dataset(spark, root)
    staged = f"{scratch}/staged"
    split_into_files(f"{root}/live_sightings.parquet", staged, 6)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    files = sorted(os.listdir(staged))
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for batch in (files[:3], files[3:]):
        for name in batch:
            os.link(f"{staged}/{name}", f"{incoming}/{name}")
        stream = summaries.read_layer_stream(spark, incoming, schemas.LIVE, max_files_per_trigger=2)
        q = summaries.start_live_summary(spark, ds, stream, out, ckpt, CFG)
        q.awaitTermination()
        assert q.exception() is None
    expected = bag(reports.live_summary(ds, CFG))
    assert bag(summaries.read_summary_table(spark, out)) == expected


def test_edits_stream_equals_batch_merge(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    ds = load_dataset(spark, root)
    incoming = f"{scratch}/edits"
    split_into_files(f"{root}/carcass_edits.parquet", incoming, 5)
    kept = jobs.kept_carcasses(ds.carcasses)
    stream = summaries.read_layer_stream(spark, incoming, schemas.CARCASS_EDITS, max_files_per_trigger=1)
    q = summaries.start_carcass_edits_upsert(spark, kept, stream, f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    edits = spark.read.parquet(f"{root}/carcass_edits.parquet")
    expected = bag(jobs.apply_changes(kept, jobs.winning_changes(edits)))
    assert bag(summaries.read_kept_table(spark, f"{scratch}/out")) == expected
    # Restarting with the same checkpoint and no new changes leaves the table as it is.
    q = summaries.start_carcass_edits_upsert(spark, kept, summaries.read_layer_stream(
        spark, incoming, schemas.CARCASS_EDITS, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    assert bag(summaries.read_kept_table(spark, f"{scratch}/out")) == expected


def test_raw_archive_stores_each_row_once_across_restarts(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    staged = f"{scratch}/staged"
    split_into_files(f"{root}/carcass_finds.parquet", staged, 4)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    archive, ckpt = f"{scratch}/archive", f"{scratch}/ckpt"
    files = sorted(os.listdir(staged))
    for batch in (files[:1], files[1:], []):
        for name in batch:
            os.link(f"{staged}/{name}", f"{incoming}/{name}")
        stream = summaries.read_layer_stream(spark, incoming, schemas.CARCASSES)
        q = summaries.start_raw_archive(spark, "carcass_finds", stream, archive, ckpt)
        q.awaitTermination()
    back = spark.read.parquet(archive)
    source = spark.read.parquet(f"{root}/carcass_finds.parquet")
    cols = source.columns
    assert bag(back.select(*cols)) == bag(source)
    assert back.where(F.col("CreationDate").isNotNull() & F.col("CreationDate_UTC").isNull()).count() == 0


def test_csv_extract_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up rows with commas, quotes, line breaks, padding, non-ASCII letters and empty text.
    rows = [
        ("a", 'Creek, "North"', "line1\nline2", "  padded  ", "Ñuble", {"x": 1.5, "y": -2.25, "wkid": 3857}),
        ("b", "", None, "x", "plain", None),
    ]
    df = spark.createDataFrame(rows, f"k string, a string, b string, c string, d string, SHAPE {schemas.SHAPE.simpleString()}")
    path = f"{scratch}/extract"
    writers.write_csv_extract(df, path)
    back = writers.read_csv_extract(spark, path, df.schema)
    got = sorted(back.collect(), key=lambda r: r["k"])
    assert [r["k"] for r in got] == ["a", "b"]
    assert got[0]["a"] == 'Creek, "North"' and got[0]["b"] == "line1\nline2" and got[0]["c"] == "  padded  "
    assert got[0]["SHAPE"]["x"] == 1.5 and got[1]["SHAPE"] is None
    assert got[1]["a"] == "" and got[1]["b"] is None


def test_rerun_with_same_stamp_leaves_one_copy(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    ds = load_dataset(spark, root)
    first = {r["output"]: r["rows"] for r in jobs.annual_report(spark, ds, scratch, "2025-01-01_0000", CFG).collect()}
    # A half-written dataset (no commit marker) from a stopped attempt is not read as complete.
    folder = writers.bundle_folder(scratch, CFG.year, "2025-01-01_0000")
    os.remove(f"{folder}/live_summary/_SUCCESS")
    present = {r["output"] for r in jobs.report_outputs_present(spark, scratch, CFG.year, "2025-01-01_0000").collect()}
    assert "live_summary" not in present
    again = {r["output"]: r["rows"] for r in jobs.rerun_annual_report(spark, ds, scratch, "2025-01-01_0000", CFG).collect()}
    assert again == first
    assert set(first) == set(writers.BACKUP_OUTPUTS.values()) | set(writers.REPORT_OUTPUTS) | {writers.EXTRACT_OUTPUT}


def test_backup_renders_times_as_text(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    ds = load_dataset(spark, root)
    result = {r["table"]: (r["rows"], r["columns"]) for r in writers.write_raw_backup(spark, ds.tables(), scratch, "s").collect()}
    assert result["survey_visits"] == (ds.surveys.count(), 18)
    back = spark.read.parquet(f"{writers.backup_folder(scratch, 's')}/survey_visits")
    sample = back.where(F.col("CreationDate").isNotNull()).first()
    assert sample["CreationDate"].endswith(" UTC+0000")
    assert sample["CreationDate_Pacific"][-8:] in ("PDT-0700", "PST-0800")


def test_snapshot_folder_check_stops_before_writing(spark, data_dir, scratch):
    import pytest

    from spawnlens.sources.tables import SchemaMismatch, scan_survey_dataset

    folder = f"{scratch}/snapshot"
    os.makedirs(folder)
    for name in ("survey_visits", "live_sightings", "carcass_finds"):
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    found = {r["table"]: (r["rows"], r["schema_ok"]) for r in scan_survey_dataset(spark, folder).collect()}
    assert found["survey_observers"] == (0, False)
    assert found["survey_visits"][1] is True and found["survey_visits"][0] > 0
    out = f"{scratch}/out"
    with pytest.raises(SchemaMismatch):
        jobs.snapshot_folder_annual_report(spark, folder, 2024, out, "2025-01-01_0000")
    assert not os.path.exists(out)


def test_carcass_summary_stream_in_many_batches(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    ds = load_dataset(spark, root)
    incoming = f"{scratch}/finds"
    split_into_files(f"{root}/carcass_finds.parquet", incoming, 5)
    stream = summaries.read_layer_stream(spark, incoming, schemas.CARCASSES, max_files_per_trigger=1)
    q = summaries.start_carcass_summary(spark, ds, stream, f"{scratch}/out", f"{scratch}/ckpt", CFG)
    q.awaitTermination()
    assert q.exception() is None
    assert bag(summaries.read_summary_table(spark, f"{scratch}/out")) == bag(reports.carcass_summary(ds, CFG))


def test_backfill_writes_each_year_apart_and_reruns_without_appending(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    first = bag(jobs.all_years_report_backfill(spark, root, scratch, "2025-01-01_0000"))
    again = bag(jobs.all_years_report_backfill(spark, root, scratch, "2025-01-01_0000"))
    assert first == again
    folder = f"{scratch}/{writers.REPORT_PREFIX}_backfill_2025-01-01_0000"
    surveys = load_dataset(spark, root).surveys.where(F.col("dtmDate").isNotNull())
    assert sorted(os.listdir(folder)) == sorted(str(r[0]) for r in surveys.select(F.year("dtmDate")).distinct().collect())
    assert sorted(os.listdir(f"{folder}/2024")) == ["carcass_summary", "live_summary", "metadata"]
    assert bag(spark.read.parquet(f"{folder}/2024/live_summary")) == bag(reports.live_summary(load_dataset(spark, root), CFG))
    metadata_rows = sum(n for (year, output, n), k in first.items() for _ in range(k) if output == "metadata")
    assert metadata_rows == surveys.count()


def test_backfill_rerun_drops_years_without_surveys(spark, data_dir, scratch):
    for table in ("live_sightings", "carcass_finds", "survey_observers", "survey_visits"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        rows.write.parquet(f"{scratch}/all/{table}.parquet")
        (rows.where("year(dtmDate) = 2024") if table == "survey_visits" else rows).write.parquet(f"{scratch}/one/{table}.parquet")
    years = [{r.year for r in jobs.all_years_report_backfill(spark, f"{scratch}/{part}", f"{scratch}/out", "s").collect()} for part in ("all", "one")]
    assert len(years[0]) > 1 and years[1] == {2024}
    folder = f"{scratch}/out/{writers.REPORT_PREFIX}_backfill_s"
    assert {year for year in os.listdir(folder) if spark.read.parquet(f"{folder}/{year}/metadata").count()} == {"2024"}


def test_two_runs_at_once_have_folders_of_their_own(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    with ThreadPoolExecutor() as pool:
        reports_run = [pool.submit(jobs.hosted_layer_annual_report, spark, root, year, None, "2025-01-01_0000") for year in (2024, 2024, 2023)]
        first, second, other = (bag(run.result()) for run in reports_run)
    assert first == second != other
    assert jobs.new_output_root(spark, "report") != jobs.new_output_root(spark, "report")


def test_feature_pages_many_to_a_file(spark, scratch):
    # Made-up pages: three in one file, the last without features.
    feature = {"attributes": {"globalid": "a", "CreationDate": 1_000, "other": 1}, "geometry": {"x": 1.0, "y": 2.0, "spatialReference": {"wkid": 3857}}}
    pages = [{"features": [feature, {"attributes": {"globalid": "b"}}]}, {"features": [feature]}, {"features": []}]
    with open(f"{scratch}/pages.json", "w", encoding="utf-8") as file:
        file.write("\n".join(map(json.dumps, pages)))
    found = tables.scan_feature_layer(spark, f"{scratch}/pages.json", page_per_line=True).collect()
    assert sorted(r.globalid for r in found) == ["a", "a", "b"]
    assert {(r.globalid, r.SHAPE and r.SHAPE.wkid, r.CreationDate and r.CreationDate.second) for r in found} == {("a", 3857, 1), ("b", None, None)}
