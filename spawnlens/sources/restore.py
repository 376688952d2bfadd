"""Turning a raw backup back into typed layers, and proving that nothing was lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spawnlens.operators import temporal
from spawnlens.sources import writers

UTC_TEXT = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2}) UTC\+0000\z"
EPOCH_TIMES = {"carcass_finds": ["CreationDate", "EditDate"]}


def read_utc_text(text: Column) -> Column:
    """A zone-less UTC timestamp from text such as ``11/05/2021 06:59:59 UTC+0000``; other text fails the job."""
    iso = F.regexp_replace(text, UTC_TEXT, "$3-$1-$2 $4")
    bad = F.raise_error(F.concat(F.lit("unreadable time in backup: "), text)).cast("string")
    return F.when(text.isNull() | text.rlike(UTC_TEXT), iso).otherwise(bad).cast("timestamp_ntz")


def restored_layer(backup: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """A backed-up layer with the names and types of `schema`, without local-time twins."""
    columns = []
    for field in schema.fields:
        value = F.col(field.name)
        if field.name in EPOCH_TIMES.get(table, []):
            value = F.unix_millis(F.concat(read_utc_text(value).cast("string"), F.lit("Z")).cast("timestamp"))
        elif isinstance(field.dataType, T.TimestampNTZType):
            value = read_utc_text(value)
        columns.append(value.alias(field.name))
    return backup.select(*columns)


def row_digests(layer: DataFrame, table: str) -> DataFrame:
    """A digest of each row's values, times cut to whole seconds as in a backup."""
    whole = {c: F.substring_index(F.col(c).cast("string"), ".", 1) for c in temporal.timestamp_columns(layer)}
    whole |= {c: F.floor(F.col(c) / 1000) for c in EPOCH_TIMES.get(table, [])}
    return layer.withColumns(whole).select(F.sha2(F.to_json(F.struct(*layer.columns)), 256).alias("row"))


def restore_raw_backup(spark: SparkSession, backup: str, originals: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each layer of the backup folder as a typed table under `folder` and compare it with its original.

    Returns table, rows (restored) and differing_rows: rows of either side without an equal row on the other, repeats
    matched one for one. The backup is only read.
    """
    result = []
    for table, original in originals.items():
        saved = writers.read_back(spark, f"{backup}/{table}")
        if saved is None:
            raise FileNotFoundError(f"{backup} has no complete backup of {table}")
        restored_layer(saved, table, original.schema).write.mode("overwrite").parquet(f"{folder}/{table}")
        restored = spark.read.parquet(f"{folder}/{table}")
        sides = row_digests(restored, table).withColumn("n", F.lit(1)).union(row_digests(original, table).withColumn("n", F.lit(-1)))
        unmatched = sides.groupBy("row").agg(F.abs(F.sum("n")).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        result.append((table, restored.count(), unmatched))
    return spark.createDataFrame(result, "table string, rows bigint, differing_rows bigint")
