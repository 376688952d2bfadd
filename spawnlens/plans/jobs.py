"""End-to-end jobs: the yearly report in its variants, the all-years backfill,
the carcass change-log merge and the input check.

Each job writes datasets and returns a small table of what it wrote, read
back from storage, so a caller can verify the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spawnlens.config import DEFAULT_YEAR, ReportConfig
from spawnlens.plans import analytics, reports
from spawnlens.sources import schemas, writers
from spawnlens.sources.tables import SchemaMismatch, SurveyDataset, load_dataset, scan_survey_dataset
from spawnlens.session import checkpoint_dir, shared_dir

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("globalid_x", T.StringType()),
        T.StructField("strStream", T.StringType()),
        T.StructField("dtmDate_Pacific", T.StringType()),
        T.StructField("ysnLiveFish", T.StringType()),
        T.StructField("globalid_y", T.StringType()),
        T.StructField("strLiveSpecies", T.StringType()),
        T.StructField("strLiveSex", T.StringType()),
        T.StructField("ysnPairs", T.StringType()),
        T.StructField("ysnReddBuilding", T.StringType()),
        T.StructField("intNumRedds", T.IntegerType()),
        T.StructField("strLiveFishRedd", T.StringType()),
        T.StructField("strReddID", T.StringType()),
        T.StructField("SHAPE", schemas.SHAPE),
        T.StructField("CreationDate_Pacific_x", T.StringType()),
        T.StructField("intReddBuilding", T.IntegerType()),
        T.StructField("dblPairs", T.DoubleType()),
        T.StructField("intMales", T.IntegerType()),
        T.StructField("intFemales", T.IntegerType()),
        T.StructField("intUnknown", T.IntegerType()),
    ]
)


def new_output_root(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job that wasn't told where to write, so that runs never meet."""
    return f"{shared_dir(spark, 'spawning-reports')}/{job}-{uuid.uuid4().hex}"


def annual_report(
    spark: SparkSession,
    ds: SurveyDataset,
    out_root: str,
    stamp: str,
    cfg: ReportConfig | None = None,
    csv_extract: bool = True,
    v1: bool = False,
) -> DataFrame:
    """Back up the inputs, then write the year's five report tables and the CSV extract.

    Order matters: the raw backup completes before any report table, so a run
    that fails later still leaves the data it read. Every dataset is
    overwritten, so rerunning with the same stamp after a stop leaves exactly
    one complete copy of each. Returns (output, rows) as read back.
    """
    cfg = cfg or ReportConfig()
    backup = writers.write_raw_backup(spark, ds.tables(), out_root, stamp, cfg)
    backup_rows = {r["table"]: r["rows"] for r in backup.collect()}
    result = [(writers.BACKUP_OUTPUTS[t], n) for t, n in backup_rows.items()]
    folder = writers.bundle_folder(out_root, cfg.year, stamp)
    # The survey context feeds every table: materialise it once in the shared checkpoint folder.
    checkpoint_dir(spark)
    ctx = reports.survey_context(ds, cfg).checkpoint(eager=True)
    if cfg.year is not None:  # true for all its rows; it tells Spark that filtering observations by these surveys pays
        ctx = ctx.where(F.col("report_year") == cfg.year)
    bundle = writers.write_report_bundle(spark, reports.report_tables(ds, cfg, v1=v1, ctx=ctx), folder)
    result += [(r["output"], r["rows"]) for r in bundle.collect()]
    if csv_extract:
        path = f"{folder}/{writers.EXTRACT_OUTPUT}"
        writers.write_csv_extract(reports.live_current_extract(ds, cfg, ctx), path)
        back = writers.read_csv_extract(spark, path, EXTRACT_SCHEMA)
        result.append((writers.EXTRACT_OUTPUT, back.count()))
    return spark.createDataFrame(result, "output string, rows bigint")


def hosted_layer_annual_report(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, out_root: str | None = None, stamp: str | None = None
) -> DataFrame:
    """The main yearly run over the exported hosted layers in ``root``."""
    ds = load_dataset(spark, root)
    return annual_report(spark, ds, out_root or new_output_root(spark, "hosted-layer-report"), stamp or writers.run_stamp(), ReportConfig(year))


def snapshot_folder_annual_report(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, out_root: str | None = None, stamp: str | None = None
) -> DataFrame:
    """The yearly run over a downloaded snapshot folder; stops before writing if a table is absent or mistyped."""
    check = scan_survey_dataset(spark, root).where(~F.col("schema_ok")).collect()
    if check:
        raise SchemaMismatch("snapshot tables failing their schema: " + ", ".join(r["table"] for r in check))
    ds = load_dataset(spark, root)
    return annual_report(spark, ds, out_root or new_output_root(spark, "snapshot-report"), stamp or writers.run_stamp(), ReportConfig(year))


def script_tool_annual_report_v1(
    spark: SparkSession, root: str, year: int = DEFAULT_YEAR, out_folder: str | None = None, stamp: str | None = None
) -> DataFrame:
    """The older parameterised tool: year and output folder as arguments, older live sums, no CSV extract."""
    ds = load_dataset(spark, root)
    return annual_report(
        spark, ds, out_folder or new_output_root(spark, "script-tool-report"), stamp or writers.run_stamp(), ReportConfig(year),
        csv_extract=False, v1=True,
    )


def report_outputs_present(spark: SparkSession, out_root: str, year: int, stamp: str) -> DataFrame:
    """Every completely written dataset of one run, with the rows found when reading it back."""
    result = []
    backup = writers.backup_folder(out_root, stamp)
    for table, output in writers.BACKUP_OUTPUTS.items():
        df = writers.read_back(spark, f"{backup}/{table}")
        if df is not None:
            result.append((output, df.count()))
    folder = writers.bundle_folder(out_root, year, stamp)
    for name in writers.REPORT_OUTPUTS:
        df = writers.read_back(spark, f"{folder}/{name}")
        if df is not None:
            result.append((name, df.count()))
    extract = writers.read_csv_extract(spark, f"{folder}/{writers.EXTRACT_OUTPUT}", EXTRACT_SCHEMA)
    if extract is not None:
        result.append((writers.EXTRACT_OUTPUT, extract.count()))
    return spark.createDataFrame(result, "output string, rows bigint")


def rerun_annual_report(spark: SparkSession, ds: SurveyDataset, out_root: str, stamp: str, cfg: ReportConfig | None = None) -> DataFrame:
    """Run the yearly report again with the stamp of a stopped run; return what is present afterwards."""
    cfg = cfg or ReportConfig()
    annual_report(spark, ds, out_root, stamp, cfg)
    return report_outputs_present(spark, out_root, cfg.year, stamp)


def all_years_report_backfill(
    spark: SparkSession, root: str, out_root: str | None = None, stamp: str | None = None
) -> DataFrame:
    """Build metadata and both summaries of every survey year in one pass and write them to a folder per year.

    Each survey belongs to exactly one UTC year. The outputs are computed once for all years, stored by year, and each
    year's part is then written to ``<year>/<output>``, where it replaces what a run with the same stamp left. Years that
    only an earlier run had keep their folder with empty tables. Returns the rows per year and output as read back.
    """
    ds = load_dataset(spark, root)
    out_root = out_root or new_output_root(spark, "backfill")
    folder = f"{out_root.rstrip('/')}/{writers.REPORT_PREFIX}_backfill_{stamp or writers.run_stamp()}"
    cfg = ReportConfig(None)
    extra = ("report_year",)
    stored = f"{checkpoint_dir(spark)}/backfill-{uuid.uuid4().hex}"
    ctx = reports.survey_context(ds, cfg).checkpoint(eager=True)
    live = reports.live_parts_by_survey_species(ds.live)
    carcasses = reports.carcass_parts_by_survey_species(ds.carcasses, drop_null_species=True)
    outputs = {
        "metadata": reports.survey_metadata(ds, cfg, extra, ctx),
        "live_summary": reports.live_summary_from_parts(ctx, live, cfg, extra),
        "carcass_summary": reports.carcass_summary_from_parts(ctx, carcasses, cfg, extra),
    }
    for name, rows in outputs.items():
        rows.write.partitionBy("report_year").parquet(f"{stored}/{name}")
    years = {r["report_year"] for r in ctx.select("report_year").distinct().collect()}

    def job(year: int, name: str):
        def run():
            rows = spark.read.schema(outputs[name].schema).parquet(f"{stored}/{name}").where(F.col("report_year") == year).drop("report_year")
            rows.write.mode("overwrite").parquet(f"{folder}/{year}/{name}")
            return year, name, writers.read_back(spark, f"{folder}/{year}/{name}").count()

        return run

    known = years | {int(n) for n in writers.subfolders(spark, folder) if n.isdigit()}
    written = writers.write_all([job(year, name) for year in sorted(known) for name in outputs], max_parallel=4)
    return spark.createDataFrame([row for row in written if row[0] in years], "year int, output string, rows bigint")


# ---------------------------------------------------------------- carcass change log

MERGED_COLUMNS = [
    "globalid",
    "parentglobalid",
    "strCarcassSpecies",
    "strCarcassSex",
    "strDecomposedFresh",
    "ysnCountedLast",
    "intNumCarcasses",
    "CreationDate",
    "EditDate",
    "SHAPE",
]
EDITED_VALUES = ["strCarcassSpecies", "strCarcassSex", "strDecomposedFresh", "ysnCountedLast", "intNumCarcasses"]


def winning_changes(edits: DataFrame) -> DataFrame:
    """The change that wins per find: latest ``dtmEdited``, ties to the highest ``edit_seq``.

    ``max`` over a struct compares field by field, so this is one partial
    aggregate per find; repeated deliveries are identical and change nothing.
    """
    ordered = F.struct(
        F.col("dtmEdited"), F.col("edit_seq"), F.col("strOperation"), *[F.col(c) for c in EDITED_VALUES]
    )
    return edits.groupBy("globalid").agg(F.max(ordered).alias("w")).select("globalid", "w.*")


def apply_changes(kept: DataFrame, winners: DataFrame, keep_deleted: bool = False) -> DataFrame:
    """Upsert winning changes into the kept finds: deletes remove, inserts and updates replace values.

    With ``keep_deleted`` the result keeps deleted finds as tombstones (flag
    ``_deleted``), so a later change still finds the find's survey, creation
    time and location; ``kept`` may then carry such a flag itself.
    """
    k_cols = MERGED_COLUMNS + (["_deleted"] if "_deleted" in kept.columns else [])
    k = kept.select(*k_cols).alias("k")
    w = winners.alias("w")
    joined = k.join(w, F.col("k.globalid") == F.col("w.globalid"), "full")
    changed = F.col("w.globalid").isNotNull()
    cols = [F.coalesce(F.col("k.globalid"), F.col("w.globalid")).alias("globalid"), F.col("k.parentglobalid").alias("parentglobalid")]
    cols += [F.when(changed, F.col(f"w.{c}")).otherwise(F.col(f"k.{c}")).alias(c) for c in EDITED_VALUES]
    edited_ms = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("w.dtmEdited"))
    cols += [
        F.col("k.CreationDate").alias("CreationDate"),
        F.when(changed, edited_ms).otherwise(F.col("k.EditDate")).cast("long").alias("EditDate"),
        F.col("k.SHAPE").alias("SHAPE"),
    ]
    deleted = changed & (F.col("w.strOperation") == "delete")
    if keep_deleted:
        was_deleted = F.coalesce(F.col("k._deleted"), F.lit(False)) if "_deleted" in kept.columns else F.lit(False)
        return joined.select(*cols, F.when(changed, deleted).otherwise(was_deleted).alias("_deleted"))
    return joined.where(~deleted).select(*cols)


def kept_carcasses(carcasses: DataFrame) -> DataFrame:
    """The kept carcass table: the layer with repeated rows once."""
    return carcasses.select(*MERGED_COLUMNS).dropDuplicates(["globalid"])


def merge_carcass_edits(spark: SparkSession, kept_path: str, edits: DataFrame) -> DataFrame:
    """Apply the change log to the kept table at ``kept_path``, which then holds the result.

    A stop at any time loses nothing: ``read_kept_carcasses`` then finds the table before or after the merge, and the next
    merge goes on from there. Rerunning with the same changes gives the same table.
    """
    writers.finish_replacement(spark, kept_path)
    return writers.replace_table(apply_changes(spark.read.parquet(kept_path), winning_changes(edits)), kept_path)


def read_kept_carcasses(spark: SparkSession, kept_path: str) -> DataFrame:
    """The kept table, also while a merge replaces it or after a stop did so halfway."""
    return spark.read.parquet(writers.complete_copy(spark, kept_path))


def validate_survey_inputs(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """List every problem in the four layers and write the list as a quarantine table."""
    ds = load_dataset(spark, root)
    problems = analytics.validate_survey_inputs(ds)
    path = quarantine_path or f"{new_output_root(spark, 'input-check')}/problems"
    problems.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
