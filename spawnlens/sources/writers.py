"""Writing backups, report bundles and the CSV extract.

Every dataset is written with ``mode("overwrite")``: a rerun replaces what an
earlier, possibly stopped attempt left, so no row is ever doubled. Spark's
commit protocol publishes a dataset's files and its ``_SUCCESS`` marker only
when the write job completes; readers here treat a folder without the marker
as absent.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spawnlens.config import ReportConfig
from spawnlens.operators import temporal
from spawnlens.session import rows_filtered_before_joins
from spawnlens.sources import schemas

BACKUP_OUTPUTS = {
    "survey_visits": "backup_surveys",
    "live_sightings": "backup_live",
    "carcass_finds": "backup_carcasses",
    "survey_observers": "backup_observers",
}
REPORT_OUTPUTS = ["metadata", "live_detail", "carcass_detail", "live_summary", "carcass_summary"]
EXTRACT_OUTPUT = "live_extract"
REPORT_PREFIX = "SpawningSurvey"
CSV_NULL_MARKER = "\u0000"


def run_stamp() -> str:
    """The current local time as ``YYYY-MM-DD_HHMM``, used to name a run's outputs."""
    return time.strftime("%Y-%m-%d_%H%M")


def backup_folder(root: str, stamp: str) -> str:
    return f"{root.rstrip('/')}/{REPORT_PREFIX}_BKUP_{stamp}"


def bundle_folder(root: str, year: int, stamp: str) -> str:
    return f"{root.rstrip('/')}/{REPORT_PREFIX}_{year}_{stamp}"


def file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a dataset folder holds the commit marker of a finished write."""
    fs, hpath = file_system(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    fs, folder = file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []


def staged_path(path: str) -> str:
    """Where a table's next content is put together before it replaces the table."""
    return f"{path.rstrip('/')}.next"


def complete_copy(spark: SparkSession, path: str) -> str:
    """The folder that holds the table at ``path`` whole: the staged one if a stop cut its replacement short."""
    staged = staged_path(path)
    return staged if not is_complete(spark, path) and is_complete(spark, staged) else path


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Bring a replacement of the table at ``path`` to its end if a stop cut it short."""
    if (staged := complete_copy(spark, path)) != path:
        spark.read.parquet(staged).write.mode("overwrite").parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df``, which may be derived from it, so that a stop at any time loses nothing.

    The rows are staged beside the table and stay there until the table is whole again; ``complete_copy`` finds them.
    """
    spark, staged = df.sparkSession, staged_path(path)
    df.write.mode("overwrite").parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(path)
    fs, folder = file_system(spark, staged)
    fs.delete(folder, True)
    return spark.read.parquet(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame | None:
    """The dataset at ``path`` if it was completely written, else None."""
    if not is_complete(spark, path):
        return None
    if fmt == "csv":
        # An empty unquoted field is null and a quoted "" is the empty string: the reader's
        # null marker is a value no text holds, so only unquoted empties map to it.
        reader = (
            spark.read.option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", CSV_NULL_MARKER)
        )
        return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    return spark.read.format(fmt).load(path)


def backup_view(df: DataFrame, table: str, cfg: ReportConfig) -> DataFrame:
    """A raw layer as backed up: local twins for zone-less times, then every time as text.

    Carcass audit times arrive as epoch milliseconds; they are decoded to UTC and
    written as UTC text without a twin.
    """
    if table == "carcass_finds":
        decoded = temporal.decode_epoch_millis(df, ["CreationDate", "EditDate"])
        return temporal.render_timestamps(decoded, cfg.zone, cfg.suffix, cfg.abbreviations, ["CreationDate", "EditDate"])
    with_twins = temporal.add_local_time_columns(df, cfg.zone, cfg.suffix)
    return temporal.render_timestamps(with_twins, cfg.zone, cfg.suffix, cfg.abbreviations)


def write_all(jobs: list, max_parallel: int) -> list:
    """Run independent write jobs from a few driver threads; results in input order.

    Each job is its own Spark job, so small tables do not wait for each other;
    on a cluster they share executors under the session's scheduler.
    """
    if max_parallel <= 1 or len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(jobs))) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def write_raw_backup(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    stamp: str,
    cfg: ReportConfig | None = None,
    max_parallel: int = 4,
) -> DataFrame:
    """Save every row of every layer, all years, under ``<root>/..._BKUP_<stamp>``.

    Returns one row per table: rows and columns written (rows read back).
    """
    cfg = cfg or ReportConfig()
    folder = backup_folder(root, stamp)

    def job(table: str, df: DataFrame):
        def run():
            path = f"{folder}/{table}"
            # Ids and times as text are most of a backup, and zstd stores them in much less space than the default codec.
            backup_view(df, table, cfg).write.mode("overwrite").parquet(path, compression="zstd")
            back = read_back(spark, path)
            return (table, back.count(), len(back.columns))

        return run

    result = write_all([job(t, df) for t, df in tables.items()], max_parallel)
    return spark.createDataFrame(result, "table string, rows bigint, columns int")


def shape_as_json(df: DataFrame) -> DataFrame:
    """Struct geometry as JSON text with keys x, y and wkid, for text formats."""
    return df.withColumn("SHAPE", F.when(F.col("SHAPE").isNotNull(), F.to_json("SHAPE")))


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header row and no index; text is quoted so it reads back unchanged."""
    out = shape_as_json(df) if "SHAPE" in df.columns else df
    writer = (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    with rows_filtered_before_joins(df.sparkSession):
        writer.csv(path)


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read an extract back with its column types; SHAPE is parsed from its JSON text."""
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "SHAPE" else f.dataType) for f in schema.fields]
    )
    back = read_back(spark, path, "csv", text_schema)
    if back is None:
        return None
    if "SHAPE" in back.columns:
        back = back.withColumn("SHAPE", F.from_json("SHAPE", schemas.SHAPE))
    return back


def write_report_bundle(
    spark: SparkSession, report: dict[str, DataFrame], folder: str, fmt: str = "parquet", max_parallel: int = 4
) -> DataFrame:
    """Write each report table under ``folder`` and return (output, rows read back)."""

    def job(name: str, df: DataFrame):
        def run():
            path = f"{folder}/{name}"
            df.write.mode("overwrite").format(fmt).save(path)
            return (name, read_back(spark, path, fmt).count())

        return run

    with rows_filtered_before_joins(spark):
        result = write_all([job(n, df) for n, df in report.items()], max_parallel)
    return spark.createDataFrame(result, "output string, rows bigint")
