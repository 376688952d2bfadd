"""Column expressions for the survey's time handling.

Stored times are zone-less values holding UTC. Local twins are computed with
``convert_timezone`` on zone-less values, so no result depends on the Spark
session's time zone. Everything here is a built-in JVM expression that stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typed clock text: one or two digits of hour 0-23, a colon, one or two digits of minute 0-59.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9])\z"


def epoch_millis_to_utc(millis: Column) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp, milliseconds kept."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MILLISECOND", millis, epoch)


def utc_to_local(utc: Column, zone: str) -> Column:
    """The local wall-clock time in ``zone`` of a zone-less UTC timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def offset_minutes(utc: Column, local: Column) -> Column:
    """UTC offset of the local twin, in minutes (-420 for PDT, -480 for PST)."""
    return F.timestamp_diff("MINUTE", utc, local)


def render_instant(utc: Column, local: Column, abbreviations: dict[int, str]) -> Column:
    """Text such as ``11/04/2021 23:59:59 PDT-0700``.

    The abbreviation and offset follow the instant (the UTC value and its
    twin), not the wall time, so both passes through the repeated autumn hour
    are labelled correctly. An offset without a known abbreviation prints as
    ``UTC`` followed by the offset.
    """
    off = offset_minutes(utc, local)
    abbrev = F.lit("UTC")
    for minutes, name in sorted(abbreviations.items()):
        abbrev = F.when(off == minutes, F.lit(name)).otherwise(abbrev)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(off)
    offset_text = F.format_string("%s%02d%02d", sign, (mag / 60).cast("int"), F.pmod(mag, F.lit(60)))
    return F.when(
        local.isNotNull(),
        F.concat(F.date_format(local, "MM/dd/yyyy HH:mm:ss"), F.lit(" "), abbrev, offset_text),
    )


def render_utc(utc: Column) -> Column:
    """Text such as ``11/05/2021 06:59:59 UTC+0000`` for a UTC value."""
    return F.when(utc.isNotNull(), F.concat(F.date_format(utc, "MM/dd/yyyy HH:mm:ss"), F.lit(" UTC+0000")))


def render_iso_local(utc: Column, local: Column) -> Column:
    """Text such as ``2021-11-04 23:59:59-07:00``: local time with its offset."""
    off = offset_minutes(utc, local)
    sign = F.when(off < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(off)
    return F.when(
        local.isNotNull(),
        F.concat(
            F.date_format(local, "yyyy-MM-dd HH:mm:ss"),
            F.format_string("%s%02d:%02d", sign, (mag / 60).cast("int"), F.pmod(mag, F.lit(60))),
        ),
    )


def date_text(local: Column) -> Column:
    """A local timestamp's calendar date as ``MM/DD/YYYY``."""
    return F.date_format(local, "MM/dd/yyyy")


def clock_minutes(clock: Column) -> Column:
    """Minutes after midnight of typed clock text; null stays null.

    Malformed text fails the job, as a report built on an unreadable clock
    would be wrong.
    """
    hour = F.regexp_extract(clock, CLOCK_PATTERN, 1).cast("int")
    minute = F.regexp_extract(clock, CLOCK_PATTERN, 2).cast("int")
    return (
        F.when(clock.isNull(), F.lit(None).cast("int"))
        .when(clock.rlike(CLOCK_PATTERN), hour * 60 + minute)
        .otherwise(F.raise_error(F.concat(F.lit("unreadable clock text: "), clock)).cast("int"))
    )


def clock_is_valid(clock: Column) -> Column:
    """True for well-formed clock text, false otherwise, null for null."""
    return clock.rlike(CLOCK_PATTERN)


def combine_date_and_clock(local: Column, clock: Column) -> Column:
    """The local calendar day of ``local`` at the typed clock time (zone-less)."""
    day = F.to_date(local).cast("timestamp_ntz")
    return day + F.make_dt_interval(F.lit(0), F.lit(0), clock_minutes(clock))


def duration_minutes(start_clock: Column, end_clock: Column) -> Column:
    """End minus start in minutes, both on one day: no wrap and no zone.

    Both clocks are read even if one is null, so that unreadable text never passes.
    """
    start, end = (F.coalesce(clock_minutes(clock), F.lit(-1)) for clock in (start_clock, end_clock))
    return F.when(F.least(start, end) >= 0, end - start)


def minutes_interval(minutes: Column) -> Column:
    """Whole minutes as a day-time interval."""
    return F.make_dt_interval(F.lit(0), F.lit(0), minutes)


def render_duration(minutes: Column) -> Column:
    """Minutes as ``0 days 02:30:00`` or ``-1 days +23:00:00``; ``NaT`` for null."""
    rem = F.pmod(minutes, F.lit(1440))
    days = ((minutes - rem) / 1440).cast("long")
    text = F.format_string(
        "%d days %s%02d:%02d:00",
        days,
        F.when(days < 0, F.lit("+")).otherwise(F.lit("")),
        (rem / 60).cast("int"),
        F.pmod(rem, F.lit(60)),
    )
    return F.when(minutes.isNull(), F.lit("NaT")).otherwise(text)
