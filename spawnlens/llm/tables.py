"""Helpers that the text operators share: reading tables, splits by id, and work on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text is worked on in slices of about this many bytes, so that a task's memory doesn't follow the batch size.
SLICE_BYTES = 4 << 20
#: Work that makes several numbers of every byte takes smaller slices.
SMALL_SLICE_BYTES = 1 << 20


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def id_remainder(id_column: str, modulus: int) -> Column:
    """The crc32 of the id as text, modulo `modulus`: a split of rows that never changes."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % modulus


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes the shuffle files of each job when the job ends, for jobs whose results are written or collected."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def large_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join tables that both grow with the corpus. Spark shuffles them, and never collects one in the driver to broadcast it."""
    return left.join(right.hint("merge"), on, how)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that `column` holds at most `most` bytes in each, or one row."""
    for batch in batches:
        values, start, size = batch.column(column), 0, 0
        lengths = pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False)
        for row, length in enumerate(lengths):
            if size and size + length > most:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += int(length)
        if batch.num_rows > start:
            yield batch.slice(start)


def map_text(
    docs: DataFrame, columns: list[str], work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, text: str = "text", most: int = SLICE_BYTES
) -> DataFrame:
    """Apply `work` to slices of the named columns of every row; the text column comes last, null as empty."""
    rows = docs.select(*columns, F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", most):
            yield work(part)

    return rows.mapInArrow(run, schema)
