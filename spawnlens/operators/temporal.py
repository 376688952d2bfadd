"""Time operators over DataFrames: year selection, local twins, eras, text rendering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spawnlens.functions import timefuncs as tf

LEGACY = "legacy"
CURRENT = "current"


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (constant-folded, so it reaches the Parquet scan)."""
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S}'")


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def in_year(c: Column, year: int) -> Column:
    """True when the UTC value lies in the calendar year; written as a range so it is pushed down."""
    lo, hi = year_bounds(year)
    return (c >= ntz_literal(lo)) & (c < ntz_literal(hi))


def filter_year(df: DataFrame, year: int, col: str = "dtmDate") -> DataFrame:
    """Rows whose UTC ``col`` falls in ``year``; null never does."""
    return df.where(in_year(F.col(col), year))


def utc_year(c: Column) -> Column:
    """Calendar year of a UTC value (for grouping over all years)."""
    return F.year(c)


def timestamp_columns(df: DataFrame) -> list[str]:
    """Names of the zone-less timestamp columns of ``df``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]


def add_local_time_columns(
    df: DataFrame, zone: str, suffix: str, cols: list[str] | None = None
) -> DataFrame:
    """Add ``<col><suffix>``, the local wall time in ``zone``, for each zone-less timestamp column."""
    cols = timestamp_columns(df) if cols is None else cols
    return df.withColumns({f"{c}{suffix}": tf.utc_to_local(F.col(c), zone) for c in cols})


def decode_epoch_millis(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace epoch-millisecond columns by zone-less UTC timestamps."""
    return df.withColumns({c: tf.epoch_millis_to_utc(F.col(c)) for c in cols})


def era(creation_utc: Column, cutover_utc: dt.datetime) -> Column:
    """``legacy`` before the cutover, ``current`` at or after it, null when unknown."""
    cut = ntz_literal(cutover_utc)
    return F.when(creation_utc < cut, F.lit(LEGACY)).when(creation_utc >= cut, F.lit(CURRENT))


def split_at_cutover(df: DataFrame, col: str, cutover_utc: dt.datetime, out: str = "era") -> DataFrame:
    """Label each row with the era of its ``col`` timestamp."""
    return df.withColumn(out, era(F.col(col), cutover_utc))


def render_timestamps(
    df: DataFrame, zone: str, suffix: str, abbreviations: dict[int, str], cols: list[str] | None = None
) -> DataFrame:
    """Turn UTC columns and their local twins into report text.

    UTC columns become ``MM/DD/YYYY HH:MM:SS UTC+0000``; a twin ``<col><suffix>``
    becomes ``MM/DD/YYYY HH:MM:SS PDT-0700`` (or the zone's own label), computed
    from the UTC value so the label follows the instant.
    """
    cols = timestamp_columns(df) if cols is None else cols
    twins = {c[: -len(suffix)]: c for c in cols if c.endswith(suffix)}
    out = {}
    for c in cols:
        if c in twins.values():
            base = c[: -len(suffix)]
            out[c] = tf.render_instant(F.col(base), F.col(c), abbreviations)
        else:
            out[c] = tf.render_utc(F.col(c))
    # Twins are rendered from their UTC source, so compute them before the source turns into text.
    return df.withColumns(out)


def with_local_report_columns(surveys: DataFrame, zone: str, suffix: str, abbreviations: dict[int, str]) -> DataFrame:
    """Survey rows plus the report's local date text and local creation text."""
    local_date = tf.utc_to_local(F.col("dtmDate"), zone)
    local_creation = tf.utc_to_local(F.col("CreationDate"), zone)
    return surveys.withColumns(
        {
            f"dtmDate{suffix}": tf.date_text(local_date),
            f"CreationDate{suffix}": tf.render_instant(F.col("CreationDate"), local_creation, abbreviations),
        }
    )
