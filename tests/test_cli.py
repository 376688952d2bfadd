"""The command line writes a query's result and runs the yearly report."""

from spawnlens.__main__ import main, query_names


def test_query_names_cover_the_reports():
    names = query_names()
    assert {"live_summary", "carcass_summary", "hosted_layer_annual_report", "streaming_live_summary"} <= set(names)


def test_query_command_writes_parquet(spark, data_dir, scratch):
    out = f"{scratch}/filter_year"
    main(["query", "filter_year", "--root", f"{data_dir}/sf0.001", "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["globalid", "strStream", "dtmDate", "CreationDate"]
    assert written.count() > 0


def test_annual_report_command(spark, data_dir, scratch):
    main(["annual-report", "--root", f"{data_dir}/sf0.001", "--year", "2024", "--out", scratch, "--stamp", "2025-03-01_0800"])
    assert spark.read.parquet(f"{scratch}/SpawningSurvey_2024_2025-03-01_0800/live_summary").count() > 0
