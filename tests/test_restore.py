"""Restoring a raw backup, whole and damaged."""

import pytest
from pyspark.sql import functions as F

from spawnlens.sources import restore, writers
from spawnlens.sources.tables import load_dataset


def test_backup_comes_back_whole(spark, data_dir, scratch):
    layers = load_dataset(spark, f"{data_dir}/odd").tables()
    writers.write_raw_backup(spark, layers, scratch, "s")
    backup = writers.backup_folder(scratch, "s")
    found = {r.table: (r.rows, r.differing_rows) for r in restore.restore_raw_backup(spark, backup, layers, f"{scratch}/out").collect()}
    assert found == {table: (layer.count(), 0) for table, layer in layers.items()}
    assert spark.read.parquet(f"{scratch}/out/carcass_finds").dtypes == layers["carcass_finds"].dtypes
    # One row changed since the backup differs on both sides.
    changed = layers["survey_visits"].withColumn("strComments", F.when(F.col("globalid") == layers["survey_visits"].first().globalid, "new").otherwise(F.col("strComments")))
    assert restore.restore_raw_backup(spark, backup, {"survey_visits": changed}, f"{scratch}/again").first().differing_rows == 2


def test_unreadable_times_fail(spark):
    frame = spark.createDataFrame([("11/05/2021 06:59 UTC",)], "t string")
    with pytest.raises(Exception, match="unreadable time"):
        frame.select(restore.read_utc_text(F.col("t"))).collect()
