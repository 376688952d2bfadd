"""Report parameters shared by every job.

The survey app changed its entry form on 5 November 2021 (local time). Rows
entered before that date follow the older counting rules, rows entered on or
after it follow the current ones. All stored times are UTC wall-clock values;
reports show them in the survey's local zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

DEFAULT_YEAR = 2024

# Local zone of the survey area and the suffix of its wall-time twin columns.
LOCAL_ZONE = "America/Los_Angeles"
LOCAL_SUFFIX = "_Pacific"

# Local calendar day on which the current entry form came into use.
CUTOVER_LOCAL_DATE = dt.date(2021, 11, 5)

# Zone abbreviations printed in report text, keyed by UTC offset in minutes.
PACIFIC_ABBREVIATIONS = {-420: "PDT", -480: "PST"}
UTC_ABBREVIATIONS = {0: "UTC"}


def local_midnight_utc(day: dt.date, zone: str) -> dt.datetime:
    """UTC wall-clock instant of local midnight on ``day`` in ``zone`` (naive)."""
    local = dt.datetime.combine(day, dt.time(0, 0), tzinfo=ZoneInfo(zone))
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class ReportConfig:
    """Everything a yearly report depends on besides its input tables."""

    year: int | None = DEFAULT_YEAR
    zone: str = LOCAL_ZONE
    suffix: str = LOCAL_SUFFIX
    cutover_date: dt.date = CUTOVER_LOCAL_DATE
    abbreviations: dict[int, str] = field(default_factory=lambda: dict(PACIFIC_ABBREVIATIONS))

    @property
    def cutover_utc(self) -> dt.datetime:
        """The era boundary as a naive UTC timestamp (2021-11-05 07:00 by default)."""
        return local_midnight_utc(self.cutover_date, self.zone)

    def with_year(self, year: int) -> "ReportConfig":
        return ReportConfig(year, self.zone, self.suffix, self.cutover_date, dict(self.abbreviations))
