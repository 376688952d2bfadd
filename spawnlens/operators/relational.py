"""Joins, ordered string aggregation, report ordering, global positions and unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spawnlens.session import checkpoint_dir


def join_with_suffixes(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, how: str = "inner"
) -> DataFrame:
    """Join on one key; columns present on both sides become ``_x`` (left) and ``_y`` (right)."""
    shared = set(left.columns) & set(right.columns)
    lmap = {c: f"{c}_x" for c in shared}
    rmap = {c: f"{c}_y" for c in shared}
    lkey = lmap.get(left_on, left_on)
    rkey = rmap.get(right_on, right_on)
    lren = left.withColumnsRenamed(lmap)
    rren = right.withColumnsRenamed(rmap)
    return lren.join(rren, lren[lkey] == rren[rkey], how)


def ordered_string_agg(
    df: DataFrame, key: str, value: str, order: str, out: str, sep: str = ", ", drop_null_keys: bool = True
) -> DataFrame:
    """One row per ``key``: the non-null ``value``s joined by ``sep`` in ``order`` order.

    Repeats are kept; a group with only nulls gets null. The aggregate sorts each
    group's values itself, so no global sort is needed.
    """
    src = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    sep_sql = sep.replace("'", "''")
    return src.groupBy(key).agg(
        F.expr(f"listagg(`{value}`, '{sep_sql}') WITHIN GROUP (ORDER BY `{order}`)").alias(out)
    )


def report_order(stream: str = "strStream", date_text: str = "dtmDate_Pacific", tiebreak: list[str] | None = None) -> list[Column]:
    """Stream, then local date as text, ascending with nulls last, then tie-breakers.

    The tie-breakers also let range partitioning split a busy stream and date
    over several tasks instead of one.
    """
    cols = [F.col(stream).asc_nulls_last(), F.col(date_text).asc_nulls_last()]
    return cols + [F.col(c).asc_nulls_last() for c in (tiebreak or [])]


def sort_by_stream_date(df: DataFrame, tiebreak: list[str] | None = None, stream: str = "strStream", date_text: str = "dtmDate_Pacific") -> DataFrame:
    """The report's row order (a distributed range sort)."""
    return df.orderBy(*report_order(stream, date_text, tiebreak))


def global_position(df: DataFrame, order: list[Column], out: str = "position") -> DataFrame:
    """Number rows 1..N in ``order`` without moving them all into one task.

    The rows are range-sorted; each sorted partition numbers its own rows, and
    a per-partition row count (one small row per partition, so its size is
    bounded by the partition count) supplies the offsets. The sorted data is
    checkpointed so both uses read the same partitions.
    """
    checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    local = sorted_df.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_offset", "_local")
    )


def union_eras(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Append two row sets by column name, keeping every row."""
    return legacy.unionByName(current, allowMissingColumns=True)


def sum_numeric_columns(df: DataFrame, keys: list[str], drop_null_keys: bool = True) -> DataFrame:
    """Sum every numeric non-key column by ``keys`` (nulls as zero); optionally drop null keys."""
    src = df
    for key in keys if drop_null_keys else []:
        src = src.where(F.col(key).isNotNull())
    numeric = [
        f.name for f in src.schema.fields if f.name not in keys and isinstance(f.dataType, T.NumericType)
    ]
    return src.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in numeric])


def row_total(df: DataFrame, cols: list[str], out: str) -> DataFrame:
    """``out`` = sum of ``cols`` with nulls as zero."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return df.withColumn(out, total)


def combine_zero_and_total(df: DataFrame, zero: str, total: str, out: str) -> DataFrame:
    """``out`` = zero marker + counted total, each zero-filled."""
    return df.withColumn(out, F.coalesce(F.col(zero), F.lit(0)) + F.coalesce(F.col(total), F.lit(0)))
