"""Exact deduplication with keyed state that outlives each batch.

Documents reach a stream as digest, id and content locator. The stream keeps one entry per digest on disk and never
lets it expire, so a copy that arrives years later is still found. A digest that was seen before is only a hint: the
texts themselves are read back by their locators and compared byte by byte.
"""

from __future__ import annotations

import string
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spawnlens.session import checkpoint_dir
from spawnlens.sources.writers import is_complete

STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: State stays on disk. Many small stores would each reserve megabytes for files that they hardly fill,
#: so they share what memory an executor gives them, and each is closed once its task has committed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": STATE_ON_DISK,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
}


def normalised(text: str = "text") -> Column:
    """The text that copies have in common: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def digest_state(incoming: DataFrame, folder: str) -> DataFrame:
    """Run the stream `incoming` (digest, doc_id, locator) to its end; return digest, keep_id, locator, group_size.

    State and progress live in `folder`: a stopped run goes on where it was, and later arrivals meet the same state.
    """

    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")

    query = (
        incoming.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("newest"), F.count("*").alias("group_size"))
        .writeStream.outputMode("update").option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True).foreachBatch(publish).start()
    )
    query.awaitTermination()
    changes = incoming.sparkSession.read.parquet(f"{folder}/changes")
    last = changes.groupBy("digest").agg(F.max(F.struct("group_size", "newest")).alias("last"))
    return last.select("digest", F.col("last.newest.doc_id").alias("keep_id"), F.col("last.newest.locator").alias("locator"),
                       F.col("last.group_size").alias("group_size"))


def exact_duplicates(docs: DataFrame, digest_length: int = 64, folder: str | None = None) -> DataFrame:
    """One row per row of `docs`: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after lower-casing A-Z; null counts as empty, and empty texts are copies of each
    other. Of equal texts the one with the largest doc_id stays; `group_size` counts all of them. A row that repeats
    an id counts as one more copy and is kept or dropped with it. A null id ranks below all others. Other columns are
    ignored, and an empty table gives an empty result. `digest_length` is the number of hex digits that key the state;
    with short ones different texts meet and are told apart by their bytes. `folder` belongs to one table: called again
    with it, after a stop or not, the work goes on with the rows that the first call stored there.
    """
    spark = docs.sparkSession
    folder = folder or f"{checkpoint_dir(spark)}/exact-dedup-{uuid4().hex}"
    sha = F.sha2(normalised(), 256)
    if not is_complete(spark, f"{folder}/arrivals"):
        docs.select("doc_id", sha.alias("text_sha256"), F.input_file_name().alias("locator")).write.mode("overwrite").parquet(f"{folder}/arrivals")
    arrivals = spark.read.parquet(f"{folder}/arrivals").withColumn("digest", F.substring("text_sha256", 1, digest_length))

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        incoming = spark.readStream.schema(arrivals.drop("digest").schema).parquet(f"{folder}/arrivals")
        state = digest_state(incoming.withColumn("digest", F.substring("text_sha256", 1, digest_length)), folder)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    # Every hit is checked on the full bytes, read back by locator and id.
    hits = state.where("group_size > 1")
    located = ["locator", "doc_id"]
    texts = docs.select("doc_id", F.input_file_name().alias("locator"), normalised().alias("content"))
    kept_texts = texts.join(hits.select("digest", "locator", F.col("keep_id").alias("doc_id")), located).dropDuplicates(["digest"])
    members = arrivals.join(hits.select("digest"), "digest").select("digest", *located)
    compared = texts.join(members, located).join(kept_texts.select("digest", F.col("content").alias("kept_content")), "digest")
    compared.where("content != kept_content").select("digest").distinct().write.mode("overwrite").parquet(f"{folder}/collisions")
    collisions = spark.read.parquet(f"{folder}/collisions")

    groups = state.select("digest", "keep_id", "group_size")
    found = arrivals.join(groups, "digest")
    if not collisions.isEmpty():
        apart = arrivals.join(collisions, "digest").groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        found = found.join(collisions, "digest", "left_anti").unionByName(arrivals.join(apart, "text_sha256"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
