"""Session settings and the shared folder used for lineage cuts and outputs."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the reports are tuned for: adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions (one survey can hold a large share
# of all sightings), and the Parquet reader pushes filters into the scan. The web
# UI is off for batch runs; pass {"spark.ui.enabled": "true"} to turn it on.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, floor: int = 8) -> int:
    """Initial shuffle partition count that keeps each partition near ``target_bytes``.

    Adaptive execution coalesces partitions that come out small, so the
    count is sized for the largest shuffle (about the input size) and may be
    generous: 100 TB of input gives about 800,000 partitions of 128 MB.
    """
    return max(floor, -(-input_bytes // target_bytes))


def build_session(
    master: str | None = None, app_name: str = "spawnlens", conf: dict | None = None, input_bytes: int | None = None
) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them.

    With ``input_bytes`` (the size of the survey tables), the shuffle partition
    count is sized by ``shuffle_partitions_for``.
    """
    builder = SparkSession.builder.appName(app_name)
    if input_bytes is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes)))
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def rows_filtered_before_joins(spark: SparkSession) -> Iterator[None]:
    """Within it, a shuffled join with a filtered table drops most rows without a partner before they are shuffled.

    Spark builds a Bloom filter of the filtered table's keys for that. Its size is bounded, whatever the table.
    """
    prefix = "spark.sql.optimizer.runtime.bloomFilter"
    wanted = {f"{prefix}.enabled": "true", f"{prefix}.applicationSideScanSizeThreshold": "0", f"{prefix}.creationSideThreshold": "1t"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh folder of its own, since there the local disk is
    the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="spawnlens-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def shared_dir(spark: SparkSession, name: str) -> str:
    """A named folder beside the session's checkpoints, for job outputs and state."""
    return f"{checkpoint_dir(spark)}/{name}"
