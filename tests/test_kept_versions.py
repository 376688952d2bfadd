"""A merge that stops while it writes leaves the kept carcass table whole."""

import os

import pytest
from pyspark.sql import functions as F

from spawnlens.plans import jobs
from spawnlens.sources import tables, writers


def test_stopped_merge_loses_nothing(spark, data_dir, scratch):
    kept = jobs.kept_carcasses(tables.read_table(spark, f"{data_dir}/odd", "carcass_finds"))
    edits = tables.read_table(spark, f"{data_dir}/odd", "carcass_edits")
    stopped, straight = f"{scratch}/versions-stopped", f"{scratch}/versions-straight"
    for path in (stopped, straight):
        kept.write.parquet(path)
    before = sorted(map(str, jobs.read_kept_carcasses(spark, stopped).collect()))
    with pytest.raises(Exception, match="made-up failure"):
        failing = F.raise_error(F.lit("made-up failure")).cast("string")
        jobs.merge_carcass_edits(spark, stopped, edits.withColumn("strCarcassSpecies", failing))
    assert sorted(map(str, jobs.read_kept_carcasses(spark, stopped).collect())) == before
    jobs.merge_carcass_edits(spark, stopped, edits)
    jobs.merge_carcass_edits(spark, straight, edits)
    results = [sorted(map(str, jobs.read_kept_carcasses(spark, path).collect())) for path in (stopped, straight)]
    assert results[0] == results[1] != before


def test_merge_replaces_the_kept_table_and_survives_a_stop_halfway(spark, data_dir, scratch):
    kept = jobs.kept_carcasses(tables.read_table(spark, f"{data_dir}/odd", "carcass_finds"))
    edits = tables.read_table(spark, f"{data_dir}/odd", "carcass_edits")
    path = f"{scratch}/kept"
    kept.write.parquet(path)
    merged = jobs.merge_carcass_edits(spark, path, edits)
    rows = sorted(map(str, merged.collect()))
    assert sorted(map(str, spark.read.parquet(path).collect())) == rows
    # A stop while the new rows replace the old ones: the table lies staged, and its own folder has no commit marker.
    merged.write.parquet(writers.staged_path(path))
    os.remove(f"{path}/_SUCCESS")
    assert sorted(map(str, jobs.read_kept_carcasses(spark, path).collect())) == rows
    assert sorted(map(str, jobs.merge_carcass_edits(spark, path, edits).collect())) == rows
    assert not os.path.exists(writers.staged_path(path))
