"""General operators on small made-up rows."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from spawnlens.operators import cleaning, relational
from spawnlens.sources import schemas, tables


def test_join_with_suffixes_renames_shared_columns(spark):
    left = spark.createDataFrame([("s1", "Alder", "a")], "globalid string, strStream string, CreationDate_Pacific string")
    right = spark.createDataFrame([("l1", "s1", "b")], "globalid string, parentglobalid string, CreationDate_Pacific string")
    out = relational.join_with_suffixes(left, right, "globalid", "parentglobalid")
    assert sorted(out.columns) == sorted(
        ["globalid_x", "strStream", "CreationDate_Pacific_x", "globalid_y", "parentglobalid", "CreationDate_Pacific_y"]
    )
    r = out.first()
    assert (r["globalid_x"], r["globalid_y"], r["CreationDate_Pacific_x"], r["CreationDate_Pacific_y"]) == ("s1", "l1", "a", "b")


def test_assign_where_later_rules_win_and_others_keep(spark):
    df = spark.createDataFrame([("M", 5), ("F", 6), (None, 7)], "sex string, n int")
    out = cleaning.assign_where(df, "n", [(F.col("sex") == "M", F.lit(1)), (F.col("sex").isin("M", "F"), F.lit(2))])
    assert [r["n"] for r in out.collect()] == [2, 2, 7]
    new = cleaning.assign_where(df, "flag", [(F.col("sex") == "F", F.lit("f"))])
    assert [r["flag"] for r in new.collect()] == [None, "f", None]


def test_sum_numeric_columns_sums_every_number_and_drops_null_keys(spark):
    df = spark.createDataFrame(
        [("a", "x", 1, 0.5, "t"), ("a", "x", None, 0.5, "u"), ("a", None, 4, 1.0, "v"), ("b", "y", None, None, "w")],
        "k1 string, k2 string, n int, d double, s string",
    )
    out = {(r["k1"], r["k2"]): (r["n"], r["d"]) for r in relational.sum_numeric_columns(df, ["k1", "k2"]).collect()}
    assert out == {("a", "x"): (1, 1.0), ("b", "y"): (0, 0.0)}
    kept = relational.sum_numeric_columns(df, ["k1", "k2"], drop_null_keys=False)
    assert kept.count() == 3 and "s" not in kept.columns


def test_fill_null_counts_only_named_columns(spark):
    df = spark.createDataFrame([(None, None, None)], "k string, a bigint, b double")
    r = cleaning.fill_null_counts(df, ["a", "b"]).first()
    assert (r["k"], r["a"], r["b"]) == (None, 0, 0.0)


def test_scan_feature_layer_reads_pages(spark, scratch):
    # Two made-up pages of exported features; one feature has no geometry and lacks attributes.
    pages = [
        {"features": [
            {"attributes": {"globalid": "l1", "parentglobalid": "s1", "strLiveSpecies": "Coho", "intNumRedds": 2,
                            "CreationDate": 1700000000123, "unknownField": "x"},
             "geometry": {"x": 1.5, "y": 2.5, "spatialReference": {"wkid": 3857}}},
            {"attributes": {"globalid": "l2", "strLiveSex": "Ñ"}},
        ]},
        {"features": [{"attributes": {"globalid": "l3"}, "geometry": {"x": 0.0, "y": 0.0, "spatialReference": {"wkid": 3857}}}]},
    ]
    folder = f"{scratch}/pages"
    os.makedirs(folder)
    for i, page in enumerate(pages):
        with open(f"{folder}/page{i}.json", "w", encoding="utf-8") as fh:
            json.dump(page, fh, indent=2, ensure_ascii=False)
    out = tables.scan_feature_layer(spark, folder)
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in schemas.LIVE.fields]
    rows = {r["globalid"]: r for r in out.collect()}
    assert set(rows) == {"l1", "l2", "l3"}
    assert rows["l1"]["CreationDate"] == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert (rows["l1"]["SHAPE"]["x"], rows["l1"]["SHAPE"]["wkid"]) == (1.5, 3857)
    assert rows["l2"]["SHAPE"] is None and rows["l2"]["strLiveSex"] == "Ñ" and rows["l2"]["parentglobalid"] is None


def test_shuffle_partitions_grow_with_input():
    from spawnlens.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(128 * 1024 * 1024 * 100) == 100
    assert shuffle_partitions_for(100 * 10**12) > 700_000
