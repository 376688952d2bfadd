"""Keeping the yearly summaries and the kept carcass table current as rows arrive.

Observations arrive as files in a folder and are read with Structured
Streaming. Each stream keeps a running aggregate in Spark's state store, which
the checkpoint makes exactly-once across stops and restarts. No watermark is
set, so no row is ever dropped for arriving late, and sums are also kept for
surveys that nobody knows yet. Each micro-batch adds its changed rows to the
output table (``spawnlens.sources.changes``), so readers always find a whole
table and a stop while publishing loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spawnlens.config import ReportConfig
from spawnlens.functions.timefuncs import epoch_millis_to_utc
from spawnlens.operators import cleaning, rules, temporal
from spawnlens.plans import jobs, reports
from spawnlens.session import checkpoint_dir
from spawnlens.sources import tables
from spawnlens.sources.changes import ChangeTable
from spawnlens.sources.tables import SurveyDataset


def read_layer_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A layer's Parquet files under ``source`` as a stream (optionally only files matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_table_stream(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """A table of ``root`` as a stream, whether it is one file or a folder of part files.

    Spark streams folders only, so a single file is read as the one file of its name in ``root``.
    """
    path = tables.table_path(root, table)
    if tables.is_folder(spark, path):
        return read_layer_stream(spark, path, schema)
    return read_layer_stream(spark, root, schema, glob=f"{table}.parquet")


def _summary_tables(spark: SparkSession, out_path: str, species: str) -> tuple[ChangeTable, ChangeTable]:
    """The summary kept at ``out_path``, and the sums per survey and species that it is built from."""
    root = out_path.rstrip("/")
    return ChangeTable(spark, f"{root}/summary", ["globalid"]), ChangeTable(spark, f"{root}/sums", ["parentglobalid", species])


def read_summary_table(spark: SparkSession, path: str) -> DataFrame:
    """A summary table maintained by a summary stream, in the report's column layout."""
    return ChangeTable(spark, f"{path.rstrip('/')}/summary", ["globalid"]).read()


def _start_summary(
    spark: SparkSession, ctx: DataFrame, parts: DataFrame, build, species: str, out_path: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Maintain ``build(ctx, parts)`` at ``out_path`` from a stream of per-survey, per-species sums.

    The aggregate runs in update mode: a micro-batch carries the groups that
    changed, with their running totals. They are stored first, whether their
    survey is known or not; then all rows of the surveys they belong to are
    built anew. Every start builds the whole summary from the stored sums and
    the surveys as they are now, which brings in surveys that arrived after
    their observations and whatever a stop kept from being published.
    """
    summary, sums = _summary_tables(spark, out_path, species)
    if not sums.exists():
        sums.rewrite(spark.createDataFrame([], parts.schema))
    checkpoint_dir(spark)
    ctx = ctx.checkpoint(eager=True)
    summary.rewrite(build(ctx, sums.read()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = sums.add(batch).select(F.col("parentglobalid").alias("_touched")).distinct()
        surveys = ctx.join(touched, F.col("globalid") == F.col("_touched"), "left_semi")
        summary.add(build(surveys, sums.read().join(touched, F.col("parentglobalid") == F.col("_touched"), "left_semi")))

    writer = parts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_live_summary(
    spark: SparkSession,
    ds: SurveyDataset,
    live_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    cfg: ReportConfig | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the year's live summary at ``out_path`` from a stream of sightings.

    ``ds`` supplies the surveys and observers, read whole at each start; its
    ``live`` member is not used. The state holds one row per survey and species,
    of all years, as a sighting's survey may not be known yet. Read the result
    with ``read_summary_table``.
    """
    cfg = cfg or ReportConfig()
    parts = reports.live_parts_by_survey_species(live_stream)
    build = lambda ctx, sums: reports.live_summary_from_parts(ctx, sums, cfg)
    return _start_summary(spark, reports.survey_context(ds, cfg), parts, build, "strLiveSpecies", out_path, checkpoint, available_now)


def start_carcass_summary(
    spark: SparkSession,
    ds: SurveyDataset,
    carcass_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    cfg: ReportConfig | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the year's carcass summary at ``out_path`` from a stream of finds (see ``start_live_summary``)."""
    cfg = cfg or ReportConfig()
    parts = reports.carcass_parts_by_survey_species(carcass_stream, drop_null_species=True)
    build = lambda ctx, sums: reports.carcass_summary_from_parts(ctx, sums, cfg)
    return _start_summary(spark, reports.survey_context(ds, cfg), parts, build, "strCarcassSpecies", out_path, checkpoint, available_now)


def read_kept_table(spark: SparkSession, path: str) -> DataFrame:
    """The kept carcass table maintained by the edits stream, without deleted finds."""
    return ChangeTable(spark, path, ["globalid"]).read().where(~F.col("_deleted")).select(*jobs.MERGED_COLUMNS)


def start_carcass_edits_upsert(
    spark: SparkSession, kept: DataFrame, edits_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply a stream of carcass changes to the kept table at ``out_path``.

    The state holds the winning change per find (latest ``dtmEdited``, then
    highest ``edit_seq``), so a change older than one already applied never
    overrides it and repeated deliveries change nothing. A micro-batch carries
    the finds whose winner changed and adds their merged rows to the table.
    Deleted finds stay as tombstones, as a later change still needs their
    survey, creation time and location.
    """
    table = ChangeTable(spark, out_path, ["globalid"])
    if not table.exists():
        table.rewrite(kept.select(*jobs.MERGED_COLUMNS).withColumn("_deleted", F.lit(False)))
    checkpoint_dir(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        edited = batch.checkpoint(eager=True)
        ids = edited.select(F.col("globalid").alias("_edited"))
        current = table.read().join(ids, F.col("globalid") == F.col("_edited"), "left_semi")
        table.add(jobs.apply_changes(current, edited, keep_deleted=True))

    writer = jobs.winning_changes(edits_stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def visit_facts(visits: DataFrame, observers: DataFrame, live: DataFrame, finds: DataFrame) -> DataFrame:
    """Rows of all four layers in one layout: ``visit_id`` and what each tells about the visit, null for what it doesn't."""
    names = cleaning.full_name(cleaning.strip_guid_braces(cleaning.strip_whitespace(observers, ["strFirstName", "strLastName"])))
    named = F.when(F.col("strFullName").isNotNull(), F.struct("objectid", "strFullName"))
    layers = [
        visits.select(F.col("globalid").alias("visit_id"), F.struct("strStream", "dtmDate", "CreationDate").alias("visit")),
        names.select(F.col("parentglobalid").alias("visit_id"), named.alias("observer")),
        live.select(F.col("parentglobalid").alias("visit_id"), *(c.cast("long").alias(n) for n, c in rules.live_era_parts().items())),
        finds.where("strCarcassSpecies IS NOT NULL").select(F.col("parentglobalid").alias("visit_id"), F.col("intNumCarcasses").cast("long").alias("carcasses")),
    ]
    facts = layers[0]
    for layer in layers[1:]:
        facts = facts.unionByName(layer, allowMissingColumns=True)
    return facts.where("visit_id IS NOT NULL")


def start_field_sync_totals(
    spark: SparkSession, layers: dict[str, DataFrame], out_path: str, checkpoint: str, cfg: ReportConfig | None = None, available_now: bool = True
) -> StreamingQuery:
    """Maintain fish and carcass totals per visit of the report year at ``out_path`` while all four layers arrive.

    ``layers`` has a stream for each table name. One state entry per visit gathers what each layer tells about it, in any
    order, so sightings wait in the state until their visit arrives. Read the result with ``read_field_sync_totals``.
    """
    cfg = cfg or ReportConfig()
    facts = visit_facts(*(layers[t] for t in ("survey_visits", "survey_observers", "live_sightings", "carcass_finds")))
    sums = [F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in (*rules.live_era_parts(), "carcasses")]
    gathered = facts.groupBy("visit_id").agg(F.max("visit").alias("visit"), F.collect_list("observer").alias("observers"), *sums)
    table = ChangeTable(spark, out_path, ["globalid"])
    fish = rules.live_measures_from_parts(temporal.era(F.col("visit.CreationDate"), cfg.cutover_utc))["intLiveFish"]
    roster = F.array_join(F.transform(F.array_sort("observers"), lambda o: o["strFullName"]), ", ")

    def totals(visits: DataFrame) -> DataFrame:
        return visits.where(temporal.in_year(F.col("visit.dtmDate"), cfg.year)).select(
            F.col("visit_id").alias("globalid"), "visit.strStream", F.when(F.size("observers") > 0, roster).alias("strFullName"),
            F.when(F.col("visit.CreationDate").isNull(), 0).otherwise(fish).cast("long").alias("intLiveFish"), F.col("carcasses").alias("intTotalCarcasses"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.add(totals(batch))

    if not table.exists():
        table.rewrite(totals(spark.createDataFrame([], gathered.schema)))
    writer = gathered.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_field_sync_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals per visit maintained by ``start_field_sync_totals``."""
    return ChangeTable(spark, path, ["globalid"]).read()


ARCHIVE_DECODED = {"carcass_finds": ["CreationDate", "EditDate"]}


def start_raw_archive(
    spark: SparkSession, table: str, stream: DataFrame, archive_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append a layer's arriving rows to its archive exactly once (file sink with checkpoint).

    Values are stored unchanged; carcass epoch-millisecond times also get
    decoded UTC twins (``<col>_UTC``).
    """
    out = stream
    for c in ARCHIVE_DECODED.get(table, []):
        out = out.withColumn(f"{c}_UTC", epoch_millis_to_utc(F.col(c)))
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(archive_path)
