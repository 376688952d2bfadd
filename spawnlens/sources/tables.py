"""Loading the survey layers from a folder of tables.

A survey folder holds one table per layer (``survey_visits``, ``live_sightings``,
``carcass_finds``, ``survey_observers`` and optionally ``carcass_edits``), stored
as Parquet by default. Every read is checked against the declared schema, so a
missing or retyped column stops the job before any output is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spawnlens.functions.timefuncs import epoch_millis_to_utc
from spawnlens.sources import schemas


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one survey table and check its required columns.

    Extra columns pass through. Parquet keeps its own schema, so the check
    compares types; text formats are read with the declared schema.
    """
    declared = schemas.ALL_TABLES[name]
    path = table_path(root, name, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "json":
        df = spark.read.schema(declared).json(path)
    elif fmt == "csv":
        df = spark.read.schema(declared).option("header", True).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    problems = schemas.missing_or_mistyped(df.schema, declared)
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + ", ".join(problems))
    return df


@dataclass(frozen=True)
class SurveyDataset:
    """The four related layers of one survey, as lazy DataFrames."""

    surveys: DataFrame
    live: DataFrame
    carcasses: DataFrame
    observers: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "survey_visits": self.surveys,
            "live_sightings": self.live,
            "carcass_finds": self.carcasses,
            "survey_observers": self.observers,
        }


def load_dataset(spark: SparkSession, root: str, fmt: str = "parquet") -> SurveyDataset:
    """Read and check the four survey layers of a folder."""
    return SurveyDataset(
        surveys=read_table(spark, root, "survey_visits", fmt),
        live=read_table(spark, root, "live_sightings", fmt),
        carcasses=read_table(spark, root, "carcass_finds", fmt),
        observers=read_table(spark, root, "survey_observers", fmt),
    )


def scan_attribute_table(spark: SparkSession, path: str, fields: list[str] | None = None) -> DataFrame:
    """Load named fields of a non-spatial table, in the order asked for.

    Only those columns reach the scan (column pruning); a missing field is an
    error rather than a null column.
    """
    fields = fields or schemas.OBSERVER_FIELDS
    df = spark.read.parquet(path)
    absent = [f for f in fields if f not in df.columns]
    if absent:
        raise SchemaMismatch(f"{path}: missing fields {absent}")
    return df.select(*fields)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path names a folder, on whatever file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.exists(hpath)) and bool(files.getFileStatus(hpath).isDirectory())


def scan_survey_dataset(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """One row per survey table of a snapshot folder: its row count and schema check.

    An absent table gives 0 rows and ``schema_ok`` false. The row counts run as
    distributed aggregates, one per table; only the four small results reach
    the driver.
    """
    rows = []
    for name, declared in schemas.SURVEY_TABLES.items():
        path = table_path(root, name, fmt)
        if not path_exists(spark, path):
            rows.append((name, 0, False))
            continue
        df = spark.read.parquet(path) if fmt == "parquet" else spark.read.format(fmt).load(path)
        ok = not schemas.missing_or_mistyped(df.schema, declared)
        rows.append((name, df.count(), ok))
    return spark.createDataFrame(rows, "table string, rows bigint, schema_ok boolean")


def scan_feature_layer(spark: SparkSession, path: str, schema=None, page_per_line: bool = False) -> DataFrame:
    """Read a layer exported as feature JSON pages into one row per feature.

    A file holds one page in any layout or, with ``page_per_line``, a page on
    each line; such files are read in splits. Each page is a JSON object with a ``features`` list; a feature holds an
    ``attributes`` object (timestamps as epoch milliseconds) and an optional
    ``geometry`` with ``x``, ``y`` and ``spatialReference.wkid``. Pages are read
    in parallel with a declared schema (no inference pass), features are
    exploded, attributes are cast to the layer schema and epoch milliseconds
    become UTC timestamps. A damaged page stops the job.
    """
    layer = schema or schemas.LIVE
    attr_fields = []
    for f in layer.fields:
        if f.name == "SHAPE":
            continue
        raw_type = T.LongType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType
        attr_fields.append(T.StructField(f.name, raw_type))
    page_schema = T.StructType(
        [
            T.StructField(
                "features",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("attributes", T.StructType(attr_fields)),
                            T.StructField(
                                "geometry",
                                T.StructType(
                                    [
                                        T.StructField("x", T.DoubleType()),
                                        T.StructField("y", T.DoubleType()),
                                        T.StructField(
                                            "spatialReference",
                                            T.StructType([T.StructField("wkid", T.IntegerType())]),
                                        ),
                                    ]
                                ),
                            ),
                        ]
                    )
                ),
            )
        ]
    )
    pages = spark.read.schema(page_schema).option("multiLine", not page_per_line).option("mode", "FAILFAST").json(path)
    feats = pages.select(F.explode("features").alias("f"))
    cols = []
    for f in layer.fields:
        if f.name == "SHAPE":
            geom = F.col("f.geometry")
            cols.append(
                F.when(
                    geom.isNotNull(),
                    F.struct(
                        geom["x"].alias("x"),
                        geom["y"].alias("y"),
                        geom["spatialReference"]["wkid"].alias("wkid"),
                    ),
                ).alias("SHAPE")
            )
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(epoch_millis_to_utc(F.col(f"f.attributes.{f.name}")).alias(f.name))
        else:
            cols.append(F.col(f"f.attributes.{f.name}").alias(f.name))
    return feats.select(*cols)
