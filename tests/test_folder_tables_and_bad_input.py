"""Tables stored as folders of part files reach the streams whole, and damaged input stops a job."""

import pytest
from pyspark.sql import functions as F

from spawnlens.functions import timefuncs
from spawnlens.plans import runs
from spawnlens.sources import schemas, tables
from tests.oracle import bag


@pytest.fixture()
def folders(spark, data_dir, scratch):
    for name in (*schemas.SURVEY_TABLES, "carcass_edits"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_folder_tables(spark, folders):
    batch = runs.live_summary(spark, folders)
    assert bag(runs.streaming_live_summary(spark, folders).select(*batch.columns)) == bag(batch)
    batch = runs.carcass_summary(spark, folders)
    assert bag(runs.streaming_carcass_summary(spark, folders).select(*batch.columns)) == bag(batch)
    assert runs.streaming_carcass_edits_upsert(spark, folders).count() == runs.merge_carcass_edits(spark, folders).count()
    archived = {row.table: row.rows for row in runs.streaming_raw_archive(spark, folders).collect()}
    assert archived == {name: tables.read_table(spark, folders, name).count() for name in schemas.SURVEY_TABLES}


def test_damaged_feature_page_stops_the_job(spark, scratch):
    # A page cut off in the middle, made up for this test.
    with open(f"{scratch}/page.json", "w") as file:
        file.write('{"features": [{"attributes": {"globalid": "A"')
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        tables.scan_feature_layer(spark, scratch).collect()


@pytest.mark.parametrize("start, end", [("noon", None), (None, "noon"), ("9:05\n", "10:00")])
def test_unreadable_clock_never_passes(spark, start, end):
    clocks = spark.createDataFrame([(start, end)], "a string, b string")
    with pytest.raises(Exception, match="unreadable clock text"):
        clocks.select(timefuncs.duration_minutes(F.col("a"), F.col("b"))).collect()
