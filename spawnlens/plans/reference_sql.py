"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is an independent, join-then-aggregate statement of one query
over views named after the survey tables. The test suite runs it in DuckDB and
compares the result with the Spark plan, which is built differently (it
aggregates before joining). Only queries whose result is fully determined by
the tables have an entry; approximate and write-only jobs have none.
"""

from __future__ import annotations

# --- shared fragments ---------------------------------------------------

CUTOVER = "TIMESTAMP '2021-11-05 07:00:00'"


def _in_year(col: str, year: int = 2024) -> str:
    return f"{col} >= TIMESTAMP '{year}-01-01 00:00:00' AND {col} < TIMESTAMP '{year + 1}-01-01 00:00:00'"


def _local(col: str) -> str:
    return f"timezone('America/Los_Angeles', timezone('UTC', {col}))"


def _date_text(col: str) -> str:
    return f"strftime({_local(col)}, '%m/%d/%Y')"


def _offset_minutes(col: str) -> str:
    return f"CAST(round((epoch({_local(col)}) - epoch({col})) / 60) AS BIGINT)"


def _pacific_text(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE strftime({_local(col)}, '%m/%d/%Y %H:%M:%S') || "
        f"CASE {_offset_minutes(col)} WHEN -420 THEN ' PDT-0700' WHEN -480 THEN ' PST-0800' END END"
    )


def _utc_text(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE strftime({col}, '%m/%d/%Y %H:%M:%S') || ' UTC+0000' END"


def _iso_local(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE strftime({_local(col)}, '%Y-%m-%d %H:%M:%S') || "
        f"CASE {_offset_minutes(col)} WHEN -420 THEN '-07:00' WHEN -480 THEN '-08:00' END END"
    )


def _clock(col: str) -> str:
    return f"(CAST(split_part({col}, ':', 1) AS INTEGER) * 60 + CAST(split_part({col}, ':', 2) AS INTEGER))"


def _minutes(start: str = "dtmManualTimeStart", end: str = "dtmManualTimeEnd") -> str:
    return f"({_clock(end)} - {_clock(start)})"


def _duration_text(m: str) -> str:
    d = f"CAST(floor({m} / 1440) AS BIGINT)"
    r = f"({m} - 1440 * {d})"
    return (
        f"CASE WHEN {m} IS NULL THEN 'NaT' ELSE printf('%d days %s%02d:%02d:00', {d}, "
        f"CASE WHEN {d} < 0 THEN '+' ELSE '' END, CAST({r} // 60 AS INTEGER), CAST({r} % 60 AS INTEGER)) END"
    )


_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _nobraces(col: str) -> str:
    return f"replace(replace({col}, '{{', ''), '}}', '')"


def _clean(col: str) -> str:
    return _nobraces(_trim(col))


ROSTER_CTE = f"""roster AS (
  SELECT {_nobraces('parentglobalid')} AS pg,
         string_agg({_clean('strFirstName')} || ' ' || {_clean('strLastName')}, ', ' ORDER BY objectid) AS strFullName
  FROM survey_observers
  WHERE parentglobalid IS NOT NULL
  GROUP BY 1
)"""

_HEAD = """s.globalid, s.strStream, {date} AS dtmDate_Pacific, r.strFullName, s.strTideStart, s.strWeather,
  s.dtmManualTimeStart, s.dtmManualTimeTurn, s.dtmManualTimeEnd, {dur} AS dtmManualTimeTotal,
  s.strStreamFlow, s.strViewingConditions, s.strViewingConditionsComments""".format(
    date=_date_text("s.dtmDate"), dur=_duration_text(_minutes("s.dtmManualTimeStart", "s.dtmManualTimeEnd"))
)

_ERA = f"CASE WHEN {{c}} < {CUTOVER} THEN 'legacy' WHEN {{c}} >= {CUTOVER} THEN 'current' END"


def _era(col: str) -> str:
    return _ERA.format(c=col)


_LIVE_IND = """
    CASE WHEN l.ysnReddBuilding = 'yes' THEN 1 END AS b,
    CASE WHEN l.ysnPairs = 'yes' THEN CASE WHEN e.era = 'legacy' THEN 0.5::DOUBLE ELSE 1.0::DOUBLE END END AS p,
    CASE WHEN l.strLiveSex = 'M' OR (e.era = 'current' AND l.ysnPairs = 'yes') THEN 1 END AS m,
    CASE WHEN l.strLiveSex = 'F' OR (e.era = 'current' AND l.ysnPairs = 'yes') THEN 1 END AS f,
    CASE WHEN l.strLiveSex = 'Unk' THEN 1 END AS u,
    CASE WHEN e.era = 'current' AND l.strLiveFishRedd IN ('Redd', 'Live Fish and Redd') THEN 1 ELSE l.intNumRedds END AS rd"""

_LIVE_SUMS = """
    CAST(COALESCE(SUM(m), 0) AS BIGINT) AS intMales,
    CAST(COALESCE(SUM(f), 0) AS BIGINT) AS intFemales,
    CAST(COALESCE(SUM(u), 0) AS BIGINT) AS intUnknown,
    CAST(COALESCE(SUM(b), 0) AS BIGINT) AS intReddBuilding,
    CAST(COALESCE(SUM(p), 0) AS DOUBLE) AS dblPairs,
    CAST(COALESCE(SUM(rd), 0) AS BIGINT) AS intNumRedds"""


def _year_live_sums(year_filter: str, species_filter: str = "TRUE") -> str:
    """CTEs ``e`` (surveys with era), ``ind`` and ``agg`` (sums per survey and species)."""
    return f"""e AS (
  SELECT *, {_era('CreationDate')} AS era FROM survey_visits WHERE {year_filter} AND CreationDate IS NOT NULL
), ind AS (
  SELECT e.globalid AS sid, l.strLiveSpecies, {_LIVE_IND}
  FROM e JOIN live_sightings l ON l.parentglobalid = e.globalid
  WHERE {species_filter}
), agg AS (
  SELECT sid, strLiveSpecies, {_LIVE_SUMS}
  FROM ind GROUP BY sid, strLiveSpecies
)"""


_CARCASS_IND = """
    c.intNumCarcasses AS n,
    CASE WHEN c.ysnCountedLast = 'yes' OR (c.ysnCountedLast IS NULL AND c.strDecomposedFresh = 'Decomposed') THEN c.intNumCarcasses END AS cl,
    (c.ysnCountedLast = 'no' OR (c.ysnCountedLast IS NULL AND c.strDecomposedFresh = 'Fresh')) AS is_new"""

_CARCASS_SUMS = """
    CAST(COALESCE(SUM(n), 0) AS BIGINT) AS intNumCarcasses,
    CAST(COALESCE(SUM(cl), 0) AS BIGINT) AS intCountedLast,
    CAST(COALESCE(SUM(CASE WHEN is_new AND strCarcassSex = 'M' THEN n END), 0) AS BIGINT) AS intNewMales,
    CAST(COALESCE(SUM(CASE WHEN is_new AND strCarcassSex = 'F' THEN n END), 0) AS BIGINT) AS intNewFemales,
    CAST(COALESCE(SUM(CASE WHEN is_new AND strCarcassSex = 'J' THEN n END), 0) AS BIGINT) AS intNewJuveniles,
    CAST(COALESCE(SUM(CASE WHEN is_new AND strCarcassSex = 'Unk' THEN n END), 0) AS BIGINT) AS intNewUnknown"""


def _year_carcass_sums(year_filter: str, species_filter: str = "TRUE") -> str:
    return f"""cs AS (
  SELECT * FROM survey_visits WHERE {year_filter}
), cind AS (
  SELECT cs.globalid AS sid, c.strCarcassSpecies, c.strCarcassSex, {_CARCASS_IND}
  FROM cs JOIN carcass_finds c ON c.parentglobalid = cs.globalid
  WHERE {species_filter}
), cagg AS (
  SELECT sid, strCarcassSpecies, {_CARCASS_SUMS}
  FROM cind GROUP BY sid, strCarcassSpecies
)"""


Y = _in_year("dtmDate")
SY = _in_year("s.dtmDate")

# --- report tables --------------------------------------------------------

SURVEY_METADATA_SQL = f"""WITH {ROSTER_CTE}
SELECT {_HEAD}, s.ysnLiveFish, s.ysnCarcasses, s.strComments, {_pacific_text('s.CreationDate')} AS CreationDate_Pacific
FROM survey_visits s LEFT JOIN roster r ON r.pg = s.globalid
WHERE {SY}"""

LIVE_SUMMARY_SQL = f"""WITH {ROSTER_CTE}, {_year_live_sums(Y)}
SELECT {_HEAD}, s.ysnLiveFish, a.strLiveSpecies,
  COALESCE(a.intMales + a.intFemales + a.intUnknown, 0) AS intLiveFish,
  a.intMales, a.intFemales, a.intUnknown, a.intReddBuilding, a.dblPairs, a.intNumRedds, s.strComments
FROM survey_visits s LEFT JOIN roster r ON r.pg = s.globalid LEFT JOIN agg a ON a.sid = s.globalid
WHERE {SY}"""

CARCASS_SUMMARY_SQL = f"""WITH {ROSTER_CTE}, {_year_carcass_sums(Y, 'c.strCarcassSpecies IS NOT NULL')}
SELECT {_HEAD}, s.ysnCarcasses, a.strCarcassSpecies,
  COALESCE(a.intNumCarcasses, 0) AS intTotalCarcasses, a.intCountedLast,
  a.intNumCarcasses - a.intCountedLast AS intNewNumCarcasses,
  a.intNewMales, a.intNewFemales, a.intNewJuveniles, a.intNewUnknown, s.strComments
FROM survey_visits s LEFT JOIN roster r ON r.pg = s.globalid LEFT JOIN cagg a ON a.sid = s.globalid
WHERE {SY}"""

LIVE_DETAIL_SQL = f"""SELECT s.globalid AS globalid_x, s.strStream, {_date_text('s.dtmDate')} AS dtmDate_Pacific, s.ysnLiveFish,
  l.globalid AS globalid_y, l.strLiveSpecies, l.strLiveSex, l.ysnPairs, l.ysnReddBuilding, l.intNumRedds,
  l.strLiveFishRedd, l.strReddID, l.SHAPE, {_pacific_text('s.CreationDate')} AS CreationDate_Pacific_x
FROM survey_visits s JOIN live_sightings l ON l.parentglobalid = s.globalid
WHERE {SY}"""

CARCASS_DETAIL_SQL = f"""SELECT s.globalid AS globalid_x, s.strStream, {_date_text('s.dtmDate')} AS dtmDate_Pacific, s.ysnCarcasses,
  c.globalid AS globalid_y, c.strCarcassSpecies, c.strCarcassSex, c.strDecomposedFresh, c.intNumCarcasses, c.ysnCountedLast,
  c.SHAPE, {_pacific_text('s.CreationDate')} AS CreationDate_Pacific,
  CASE WHEN c.ysnCountedLast = 'yes' OR (c.ysnCountedLast IS NULL AND c.strDecomposedFresh = 'Decomposed') THEN c.intNumCarcasses END AS intCountedLast,
  CASE WHEN (c.ysnCountedLast = 'no' OR (c.ysnCountedLast IS NULL AND c.strDecomposedFresh = 'Fresh')) AND c.strCarcassSex = 'M' THEN c.intNumCarcasses END AS intNewMales,
  CASE WHEN (c.ysnCountedLast = 'no' OR (c.ysnCountedLast IS NULL AND c.strDecomposedFresh = 'Fresh')) AND c.strCarcassSex = 'F' THEN c.intNumCarcasses END AS intNewFemales,
  CASE WHEN (c.ysnCountedLast = 'no' OR (c.ysnCountedLast IS NULL AND c.strDecomposedFresh = 'Fresh')) AND c.strCarcassSex = 'J' THEN c.intNumCarcasses END AS intNewJuveniles,
  CASE WHEN (c.ysnCountedLast = 'no' OR (c.ysnCountedLast IS NULL AND c.strDecomposedFresh = 'Fresh')) AND c.strCarcassSex = 'Unk' THEN c.intNumCarcasses END AS intNewUnknown
FROM survey_visits s JOIN carcass_finds c ON c.parentglobalid = s.globalid
WHERE {SY}"""

LIVE_CURRENT_EXTRACT_SQL = f"""SELECT s.globalid AS globalid_x, s.strStream, {_date_text('s.dtmDate')} AS dtmDate_Pacific, s.ysnLiveFish,
  l.globalid AS globalid_y, l.strLiveSpecies, l.strLiveSex, l.ysnPairs, l.ysnReddBuilding,
  CASE WHEN l.strLiveFishRedd IN ('Redd', 'Live Fish and Redd') THEN 1 ELSE l.intNumRedds END AS intNumRedds,
  l.strLiveFishRedd, l.strReddID, l.SHAPE, {_iso_local('s.CreationDate')} AS CreationDate_Pacific_x,
  CASE WHEN l.ysnReddBuilding = 'yes' THEN 1 END AS intReddBuilding,
  CASE WHEN l.ysnPairs = 'yes' THEN 1.0::DOUBLE END AS dblPairs,
  CASE WHEN l.ysnPairs = 'yes' OR l.strLiveSex = 'M' THEN 1 END AS intMales,
  CASE WHEN l.ysnPairs = 'yes' OR l.strLiveSex = 'F' THEN 1 END AS intFemales,
  CASE WHEN l.strLiveSex = 'Unk' THEN 1 END AS intUnknown
FROM survey_visits s JOIN live_sightings l ON l.parentglobalid = s.globalid
WHERE {SY} AND s.CreationDate >= {CUTOVER}"""

LIVE_REVIEW_ROLLUP_SQL = f"""WITH {_year_live_sums(Y)}
SELECT e.globalid AS globalid_x, e.strStream, {_date_text('e.dtmDate')} AS dtmDate_Pacific, a.strLiveSpecies,
  a.intMales + a.intFemales + a.intUnknown AS intLiveFish, a.intMales, a.intFemales, a.intUnknown,
  a.dblPairs, a.intReddBuilding, a.intNumRedds
FROM agg a JOIN e ON e.globalid = a.sid"""

CARCASS_REVIEW_ROLLUP_SQL = f"""WITH {_year_carcass_sums(Y)}
SELECT cs.globalid AS globalid_x, cs.strStream, {_date_text('cs.dtmDate')} AS dtmDate_Pacific, a.strCarcassSpecies,
  a.intNumCarcasses, a.intCountedLast, a.intNewMales, a.intNewFemales, a.intNewJuveniles, a.intNewUnknown,
  a.intNumCarcasses - a.intCountedLast AS intNewNumCarcasses
FROM cagg a JOIN cs ON cs.globalid = a.sid"""

SUM_LIVE_BY_SPECIES_SQL = f"""WITH {_year_live_sums(Y)}
SELECT sid AS globalid_x, strLiveSpecies, intNumRedds, intReddBuilding, dblPairs, intMales, intFemales, intUnknown,
  intMales + intFemales + intUnknown AS intLiveFish
FROM agg"""

V1_LIVE_SUMMARY_SQL = f"""WITH {_year_live_sums(Y, 'l.strLiveSpecies IS NOT NULL')}
SELECT sid AS globalid_x, strLiveSpecies, intNumRedds, intReddBuilding, dblPairs, intMales, intFemales, intUnknown,
  intMales + intFemales + intUnknown AS intLiveFish
FROM agg"""

SUM_CARCASSES_BY_SPECIES_SQL = f"""WITH {_year_carcass_sums(Y, 'c.strCarcassSpecies IS NOT NULL')}
SELECT sid AS globalid_x, strCarcassSpecies, intNumCarcasses, intCountedLast, intNewMales, intNewFemales,
  intNewJuveniles, intNewUnknown, intNumCarcasses - intCountedLast AS intNewNumCarcasses
FROM cagg"""

FILL_NULL_COUNTS_SQL = f"""WITH {_year_live_sums(Y)}
SELECT s.globalid, a.strLiveSpecies, COALESCE(a.intMales + a.intFemales + a.intUnknown, 0) AS intLiveFish,
  COALESCE(a.intMales, 0) AS intMales, COALESCE(a.intFemales, 0) AS intFemales, COALESCE(a.intUnknown, 0) AS intUnknown,
  COALESCE(a.intReddBuilding, 0) AS intReddBuilding, COALESCE(a.dblPairs, 0.0) AS dblPairs,
  COALESCE(a.intNumRedds, 0) AS intNumRedds
FROM survey_visits s LEFT JOIN agg a ON a.sid = s.globalid
WHERE {SY}"""

COMBINE_ZERO_AND_TOTAL_SQL = f"""WITH {_year_live_sums(Y)}
SELECT s.globalid, CAST(COALESCE(SUM(a.intMales + a.intFemales + a.intUnknown), 0) AS BIGINT) AS intLiveFish
FROM survey_visits s LEFT JOIN agg a ON a.sid = s.globalid
WHERE {SY}
GROUP BY s.globalid"""

UNION_ERAS_SQL = f"""WITH e AS (
  SELECT *, {_era('CreationDate')} AS era FROM survey_visits WHERE {Y} AND CreationDate IS NOT NULL
)
SELECT e.globalid AS globalid_x, l.globalid AS globalid_y, e.era,
  CASE WHEN l.ysnReddBuilding = 'yes' THEN 1 END AS intReddBuilding,
  CASE WHEN l.ysnPairs = 'yes' THEN CASE WHEN e.era = 'legacy' THEN 0.5::DOUBLE ELSE 1.0::DOUBLE END END AS dblPairs,
  CASE WHEN l.strLiveSex = 'M' OR (e.era = 'current' AND l.ysnPairs = 'yes') THEN 1 END AS intMales,
  CASE WHEN l.strLiveSex = 'F' OR (e.era = 'current' AND l.ysnPairs = 'yes') THEN 1 END AS intFemales,
  CASE WHEN l.strLiveSex = 'Unk' THEN 1 END AS intUnknown,
  CASE WHEN e.era = 'current' AND l.strLiveFishRedd IN ('Redd', 'Live Fish and Redd') THEN 1 ELSE l.intNumRedds END AS intNumRedds
FROM e JOIN live_sightings l ON l.parentglobalid = e.globalid"""

# --- surveys, observers and operators ---------------------------------------

OBSERVER_ROSTER_SQL = f"""WITH {ROSTER_CTE}
SELECT pg AS parentglobalid, strFullName FROM roster"""

JOIN_SURVEY_OBSERVERS_SQL = f"""WITH {ROSTER_CTE}
SELECT s.globalid, r.strFullName FROM survey_visits s LEFT JOIN roster r ON r.pg = s.globalid WHERE {SY}"""

ORDERED_STRING_AGG_SQL = """SELECT parentglobalid, string_agg(strFirstName, ', ' ORDER BY objectid) AS strFirstNames
FROM survey_observers WHERE parentglobalid IS NOT NULL GROUP BY parentglobalid"""

FILTER_YEAR_SQL = f"SELECT globalid, strStream, dtmDate, CreationDate FROM survey_visits WHERE {Y}"

SPLIT_AT_CUTOVER_SQL = f"""SELECT l.globalid, l.parentglobalid, {_era('s.CreationDate')} AS era
FROM live_sightings l JOIN survey_visits s ON l.parentglobalid = s.globalid"""

SORT_BY_STREAM_DATE_SQL = f"""WITH d AS (
  SELECT globalid, strStream, {_date_text('dtmDate')} AS dtmDate_Pacific FROM survey_visits WHERE {Y}
)
SELECT globalid, strStream, dtmDate_Pacific,
  CAST(row_number() OVER (ORDER BY strStream ASC NULLS LAST, dtmDate_Pacific ASC NULLS LAST, globalid ASC) AS BIGINT) AS position
FROM d"""

MARK_REPORTED_ABSENCE_SQL = f"""SELECT globalid,
  CASE WHEN ysnLiveFish = 'no' THEN 0 END AS intLiveFish,
  CASE WHEN ysnCarcasses = 'no' THEN 0 END AS intCarcasses
FROM survey_visits WHERE {Y}"""

LIVE_INDICATORS_LEGACY_SQL = """SELECT globalid,
  CASE WHEN ysnReddBuilding = 'yes' THEN 1 END AS intReddBuilding,
  CASE WHEN ysnPairs = 'yes' THEN 0.5::DOUBLE END AS dblPairs,
  CASE WHEN strLiveSex = 'M' THEN 1 END AS intMales,
  CASE WHEN strLiveSex = 'F' THEN 1 END AS intFemales,
  CASE WHEN strLiveSex = 'Unk' THEN 1 END AS intUnknown,
  intNumRedds
FROM live_sightings"""

LIVE_INDICATORS_CURRENT_SQL = """SELECT globalid,
  CASE WHEN ysnReddBuilding = 'yes' THEN 1 END AS intReddBuilding,
  CASE WHEN ysnPairs = 'yes' THEN 1.0::DOUBLE END AS dblPairs,
  CASE WHEN ysnPairs = 'yes' OR strLiveSex = 'M' THEN 1 END AS intMales,
  CASE WHEN ysnPairs = 'yes' OR strLiveSex = 'F' THEN 1 END AS intFemales,
  CASE WHEN strLiveSex = 'Unk' THEN 1 END AS intUnknown,
  CASE WHEN strLiveFishRedd IN ('Redd', 'Live Fish and Redd') THEN 1 ELSE intNumRedds END AS intNumRedds
FROM live_sightings"""

CARCASS_COUNTED_LAST_SQL = """SELECT globalid,
  CASE WHEN ysnCountedLast = 'yes' OR (ysnCountedLast IS NULL AND strDecomposedFresh = 'Decomposed') THEN intNumCarcasses END AS intCountedLast
FROM carcass_finds"""

CARCASS_NEW_BY_SEX_SQL = """WITH c AS (
  SELECT *, (ysnCountedLast = 'no' OR (ysnCountedLast IS NULL AND strDecomposedFresh = 'Fresh')) AS is_new FROM carcass_finds
)
SELECT globalid,
  CASE WHEN is_new AND strCarcassSex = 'M' THEN intNumCarcasses END AS intNewMales,
  CASE WHEN is_new AND strCarcassSex = 'F' THEN intNumCarcasses END AS intNewFemales,
  CASE WHEN is_new AND strCarcassSex = 'J' THEN intNumCarcasses END AS intNewJuveniles,
  CASE WHEN is_new AND strCarcassSex = 'Unk' THEN intNumCarcasses END AS intNewUnknown
FROM c"""

ROW_TOTAL_SQL = f"""WITH e AS (SELECT globalid, {_era('CreationDate')} AS era FROM survey_visits WHERE CreationDate IS NOT NULL)
SELECT l.globalid,
  (CASE WHEN l.strLiveSex = 'M' OR (e.era = 'current' AND l.ysnPairs = 'yes') THEN 1 ELSE 0 END
 + CASE WHEN l.strLiveSex = 'F' OR (e.era = 'current' AND l.ysnPairs = 'yes') THEN 1 ELSE 0 END
 + CASE WHEN l.strLiveSex = 'Unk' THEN 1 ELSE 0 END) AS intLiveFish
FROM live_sightings l JOIN e ON l.parentglobalid = e.globalid"""

NEW_CARCASS_COUNT_SQL = """WITH c AS (
  SELECT parentglobalid, COALESCE(intNumCarcasses, 0) AS n,
    CASE WHEN ysnCountedLast = 'yes' OR (ysnCountedLast IS NULL AND strDecomposedFresh = 'Decomposed') THEN COALESCE(intNumCarcasses, 0) ELSE 0 END AS cl
  FROM carcass_finds WHERE parentglobalid IS NOT NULL
)
SELECT parentglobalid, CAST(SUM(n) AS BIGINT) AS intNumCarcasses, CAST(SUM(cl) AS BIGINT) AS intCountedLast,
  CAST(SUM(n) - SUM(cl) AS BIGINT) AS intNewNumCarcasses
FROM c GROUP BY parentglobalid"""

STRIP_WHITESPACE_SQL = f"""SELECT objectid, {_trim('strFirstName')} AS strFirstName, {_trim('strLastName')} AS strLastName
FROM survey_observers"""

FULL_NAME_SQL = f"""SELECT objectid, {_trim('strFirstName')} || ' ' || {_trim('strLastName')} AS strFullName FROM survey_observers"""

STRIP_GUID_BRACES_SQL = f"""SELECT objectid, {_nobraces('globalid')} AS globalid, {_nobraces('parentglobalid')} AS parentglobalid,
  {_nobraces('strFirstName')} AS strFirstName, {_nobraces('strLastName')} AS strLastName,
  {_nobraces('Creator')} AS Creator, {_nobraces('Editor')} AS Editor
FROM survey_observers"""

DECODE_EPOCH_MILLIS_SQL = """SELECT globalid,
  TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(CreationDate) AS CreationDate,
  TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(EditDate) AS EditDate
FROM carcass_finds"""

ADD_LOCAL_TIME_COLUMNS_SQL = f"""SELECT globalid, dtmDate, {_local('dtmDate')} AS dtmDate_Pacific,
  CreationDate, {_local('CreationDate')} AS CreationDate_Pacific
FROM survey_visits"""

RENDER_TIMESTAMPS_SQL = f"""SELECT globalid, {_utc_text('dtmDate')} AS dtmDate, {_pacific_text('dtmDate')} AS dtmDate_Pacific,
  {_utc_text('CreationDate')} AS CreationDate, {_pacific_text('CreationDate')} AS CreationDate_Pacific
FROM survey_visits"""

LOCAL_DATE_TEXT_SQL = f"SELECT globalid, {_date_text('dtmDate')} AS dtmDate_Pacific FROM survey_visits"

COMBINE_DATE_AND_CLOCK_SQL = f"""SELECT globalid,
  CAST(CAST({_local('dtmDate')} AS DATE) AS TIMESTAMP) + to_minutes({_clock('dtmManualTimeStart')}) AS dtmManualTimeStart_dt,
  CAST(CAST({_local('dtmDate')} AS DATE) AS TIMESTAMP) + to_minutes({_clock('dtmManualTimeEnd')}) AS dtmManualTimeEnd_dt
FROM survey_visits WHERE dtmDate IS NOT NULL"""

SURVEY_DURATION_SQL = f"""SELECT globalid, to_minutes({_minutes()}) AS dtmManualTimeTotal
FROM survey_visits WHERE dtmDate IS NOT NULL"""

RENDER_DURATION_SQL = f"""SELECT globalid, {_duration_text(_minutes())} AS dtmManualTimeTotal
FROM survey_visits WHERE dtmDate IS NOT NULL"""

# --- season and quality views ---------------------------------------------

STREAM_SEASON_LIVE_TOTALS_SQL = f"""WITH e AS (
  SELECT *, {_era('CreationDate')} AS era, CAST(year(dtmDate) AS INTEGER) AS yr
  FROM survey_visits WHERE dtmDate IS NOT NULL AND CreationDate IS NOT NULL
), ind AS (
  SELECT e.yr, e.strStream, e.globalid AS sid, l.strLiveSpecies, {_LIVE_IND}
  FROM e JOIN live_sightings l ON l.parentglobalid = e.globalid
)
SELECT yr AS year, strStream, strLiveSpecies, CAST(COUNT(DISTINCT sid) AS BIGINT) AS surveys,
  CAST(COALESCE(SUM(m), 0) + COALESCE(SUM(f), 0) + COALESCE(SUM(u), 0) AS BIGINT) AS intLiveFish,
  CAST(COALESCE(SUM(m), 0) AS BIGINT) AS intMales, CAST(COALESCE(SUM(f), 0) AS BIGINT) AS intFemales,
  CAST(COALESCE(SUM(u), 0) AS BIGINT) AS intUnknown, CAST(COALESCE(SUM(p), 0) AS DOUBLE) AS dblPairs,
  CAST(COALESCE(SUM(b), 0) AS BIGINT) AS intReddBuilding, CAST(COALESCE(SUM(rd), 0) AS BIGINT) AS intNumRedds
FROM ind GROUP BY yr, strStream, strLiveSpecies"""

STREAM_SEASON_CARCASS_TOTALS_SQL = """WITH c AS (
  SELECT CAST(year(s.dtmDate) AS INTEGER) AS yr, s.strStream, s.globalid AS sid, f.strCarcassSpecies,
    COALESCE(f.intNumCarcasses, 0) AS n,
    CASE WHEN f.ysnCountedLast = 'yes' OR (f.ysnCountedLast IS NULL AND f.strDecomposedFresh = 'Decomposed') THEN COALESCE(f.intNumCarcasses, 0) ELSE 0 END AS cl
  FROM survey_visits s JOIN carcass_finds f ON f.parentglobalid = s.globalid
  WHERE s.dtmDate IS NOT NULL AND f.strCarcassSpecies IS NOT NULL
)
SELECT yr AS year, strStream, strCarcassSpecies, CAST(COUNT(DISTINCT sid) AS BIGINT) AS surveys,
  CAST(SUM(n) AS BIGINT) AS intTotalCarcasses, CAST(SUM(cl) AS BIGINT) AS intCountedLast,
  CAST(SUM(n) - SUM(cl) AS BIGINT) AS intNewNumCarcasses
FROM c GROUP BY yr, strStream, strCarcassSpecies"""

SURVEY_EFFORT_BY_STREAM_SQL = f"""SELECT CAST(year(dtmDate) AS INTEGER) AS year, strStream, CAST(COUNT(*) AS BIGINT) AS surveys,
  CAST(COUNT({_minutes()}) AS BIGINT) AS timed_surveys, CAST(COALESCE(SUM({_minutes()}), 0) AS BIGINT) AS survey_minutes
FROM survey_visits WHERE dtmDate IS NOT NULL GROUP BY 1, 2"""

OBSERVER_EFFORT_SQL = f"""WITH o AS (
  SELECT {_nobraces('parentglobalid')} AS pg, {_clean('strFirstName')} || ' ' || {_clean('strLastName')} AS strFullName
  FROM survey_observers
)
SELECT CAST(year(s.dtmDate) AS INTEGER) AS year, o.strFullName, CAST(COUNT(DISTINCT s.globalid) AS BIGINT) AS surveys
FROM o JOIN survey_visits s ON s.globalid = o.pg
WHERE s.dtmDate IS NOT NULL AND o.strFullName IS NOT NULL
GROUP BY 1, 2"""

ORPHAN_OBSERVATIONS_SQL = f"""SELECT DISTINCT 'live' AS layer, globalid, parentglobalid FROM live_sightings l
WHERE NOT EXISTS (SELECT 1 FROM survey_visits s WHERE s.globalid = l.parentglobalid)
UNION ALL
SELECT DISTINCT 'carcasses', globalid, parentglobalid FROM carcass_finds c
WHERE NOT EXISTS (SELECT 1 FROM survey_visits s WHERE s.globalid = c.parentglobalid)
UNION ALL
SELECT DISTINCT 'observers', globalid, parentglobalid FROM survey_observers o
WHERE NOT EXISTS (SELECT 1 FROM survey_visits s WHERE {_nobraces('s.globalid')} = {_nobraces('o.parentglobalid')})"""

FLAG_COUNT_CONFLICTS_SQL = """WITH lc AS (SELECT parentglobalid, COUNT(*) AS n FROM live_sightings GROUP BY 1),
cc AS (SELECT parentglobalid, COUNT(*) AS n FROM carcass_finds GROUP BY 1),
x AS (
  SELECT s.globalid, 'live' AS layer, s.ysnLiveFish AS flag, CAST(COALESCE(lc.n, 0) AS BIGINT) AS child_rows
  FROM survey_visits s LEFT JOIN lc ON lc.parentglobalid = s.globalid
  UNION ALL
  SELECT s.globalid, 'carcasses', s.ysnCarcasses, CAST(COALESCE(cc.n, 0) AS BIGINT)
  FROM survey_visits s LEFT JOIN cc ON cc.parentglobalid = s.globalid
)
SELECT * FROM x WHERE (flag = 'no' AND child_rows > 0) OR (flag = 'yes' AND child_rows = 0)"""

REPEATED_OBSERVATION_ROWS_SQL = """SELECT 'live' AS layer, globalid, CAST(COUNT(*) AS BIGINT) AS copies FROM live_sightings GROUP BY globalid HAVING COUNT(*) > 1
UNION ALL
SELECT 'carcasses', globalid, CAST(COUNT(*) AS BIGINT) FROM carcass_finds GROUP BY globalid HAVING COUNT(*) > 1"""

ERA_ROW_COUNTS_SQL = f"""WITH e AS (
  SELECT globalid, CAST(year(dtmDate) AS INTEGER) AS yr, COALESCE({_era('CreationDate')}, 'none') AS era
  FROM survey_visits WHERE dtmDate IS NOT NULL
), lc AS (SELECT parentglobalid, COUNT(*) AS n FROM live_sightings GROUP BY 1)
SELECT yr AS year, era, CAST(COUNT(*) AS BIGINT) AS surveys, CAST(COALESCE(SUM(lc.n), 0) AS BIGINT) AS live_rows
FROM e LEFT JOIN lc ON lc.parentglobalid = e.globalid GROUP BY 1, 2"""

LIVE_CARCASS_SIDE_BY_SIDE_SQL = f"""WITH {_year_live_sums(Y)}, {_year_carcass_sums(Y)},
lv AS (SELECT sid, strLiveSpecies AS sp, intMales + intFemales + intUnknown AS fish FROM agg),
cv AS (SELECT sid, strCarcassSpecies AS sp, intNumCarcasses AS n FROM cagg)
SELECT COALESCE(lv.sid, cv.sid) AS globalid, CASE WHEN lv.sid IS NOT NULL THEN lv.sp ELSE cv.sp END AS species,
  CAST(COALESCE(lv.fish, 0) AS BIGINT) AS intLiveFish, CAST(COALESCE(cv.n, 0) AS BIGINT) AS intTotalCarcasses
FROM lv FULL OUTER JOIN cv ON lv.sid = cv.sid AND lv.sp IS NOT DISTINCT FROM cv.sp"""

DISTINCT_REDDS_BY_STREAM_SQL = """SELECT CAST(year(s.dtmDate) AS INTEGER) AS year, s.strStream, CAST(COUNT(DISTINCT l.strReddID) AS BIGINT) AS redds
FROM live_sightings l JOIN survey_visits s ON l.parentglobalid = s.globalid
WHERE s.dtmDate IS NOT NULL AND l.strReddID IS NOT NULL
GROUP BY 1, 2"""

MERGE_CARCASS_EDITS_SQL = """WITH kept AS (
  SELECT DISTINCT globalid, parentglobalid, strCarcassSpecies, strCarcassSex, strDecomposedFresh, ysnCountedLast,
    intNumCarcasses, CreationDate, EditDate, SHAPE FROM carcass_finds
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY globalid ORDER BY dtmEdited DESC, edit_seq DESC) AS rn FROM carcass_edits
  ) WHERE rn = 1
)
SELECT COALESCE(k.globalid, w.globalid) AS globalid, k.parentglobalid,
  CASE WHEN w.globalid IS NOT NULL THEN w.strCarcassSpecies ELSE k.strCarcassSpecies END AS strCarcassSpecies,
  CASE WHEN w.globalid IS NOT NULL THEN w.strCarcassSex ELSE k.strCarcassSex END AS strCarcassSex,
  CASE WHEN w.globalid IS NOT NULL THEN w.strDecomposedFresh ELSE k.strDecomposedFresh END AS strDecomposedFresh,
  CASE WHEN w.globalid IS NOT NULL THEN w.ysnCountedLast ELSE k.ysnCountedLast END AS ysnCountedLast,
  CASE WHEN w.globalid IS NOT NULL THEN w.intNumCarcasses ELSE k.intNumCarcasses END AS intNumCarcasses,
  k.CreationDate,
  CASE WHEN w.globalid IS NOT NULL THEN CAST(epoch_ms(w.dtmEdited) AS BIGINT) ELSE k.EditDate END AS EditDate,
  k.SHAPE
FROM kept k FULL OUTER JOIN w ON k.globalid = w.globalid
WHERE w.strOperation IS DISTINCT FROM 'delete'"""

_CLOCK_OK = "regexp_full_match({c}, '([01]?[0-9]|2[0-3]):([0-5]?[0-9])')"
_VALUES = {
    "surveys": {"ysnLiveFish": ["yes", "no"], "ysnCarcasses": ["yes", "no"]},
    "live": {
        "strLiveSex": ["M", "F", "Unk"],
        "ysnPairs": ["yes", "no"],
        "ysnReddBuilding": ["yes", "no"],
        "strLiveFishRedd": ["Live Fish", "Redd", "Live Fish and Redd"],
    },
    "carcasses": {
        "strCarcassSex": ["M", "F", "J", "Unk"],
        "ysnCountedLast": ["yes", "no"],
        "strDecomposedFresh": ["Decomposed", "Fresh"],
    },
}
_TABLE = {"surveys": "survey_visits", "live": "live_sightings", "carcasses": "carcass_finds", "observers": "survey_observers"}


def _validate_sql() -> str:
    parts = []
    for layer in ("live", "carcasses", "observers"):
        t = _TABLE[layer]
        parent = _nobraces("x.parentglobalid") if layer == "observers" else "x.parentglobalid"
        parts.append(f"SELECT '{layer}' AS layer, globalid, 'null_parent' AS problem FROM {t} WHERE parentglobalid IS NULL")
        parts.append(
            f"SELECT '{layer}', x.globalid, 'orphan_parent' FROM {t} x WHERE x.parentglobalid IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM survey_visits s WHERE s.globalid = {parent})"
        )
    for layer, t in _TABLE.items():
        parts.append(f"SELECT '{layer}', globalid, 'repeated_row' FROM {t} GROUP BY globalid HAVING COUNT(*) > 1")
    parts.append("SELECT 'surveys', globalid, 'null_date' FROM survey_visits WHERE dtmDate IS NULL")
    clocks = " OR ".join(
        f"({c} IS NOT NULL AND NOT {_CLOCK_OK.format(c=c)})" for c in ("dtmManualTimeStart", "dtmManualTimeTurn", "dtmManualTimeEnd")
    )
    parts.append(f"SELECT 'surveys', globalid, 'bad_clock' FROM survey_visits WHERE {clocks}")
    for layer, cols in _VALUES.items():
        for c, values in cols.items():
            listed = ", ".join(f"'{v}'" for v in values)
            parts.append(f"SELECT '{layer}', globalid, 'unlisted_value' FROM {_TABLE[layer]} WHERE {c} IS NOT NULL AND {c} NOT IN ({listed})")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


VALIDATE_SURVEY_INPUTS_SQL = _validate_sql()

SCAN_ATTRIBUTE_TABLE_SQL = """SELECT objectid, globalid, strFirstName, strLastName, parentglobalid, CreationDate, Creator, EditDate, Editor
FROM survey_observers"""

SCAN_SURVEY_DATASET_SQL = """SELECT 'survey_visits' AS "table", CAST(COUNT(*) AS BIGINT) AS rows, TRUE AS schema_ok FROM survey_visits
UNION ALL SELECT 'live_sightings', CAST(COUNT(*) AS BIGINT), TRUE FROM live_sightings
UNION ALL SELECT 'carcass_finds', CAST(COUNT(*) AS BIGINT), TRUE FROM carcass_finds
UNION ALL SELECT 'survey_observers', CAST(COUNT(*) AS BIGINT), TRUE FROM survey_observers"""

def _count(sql: str) -> str:
    return f"(SELECT CAST(COUNT(*) AS BIGINT) FROM ({sql}))"


_BACKUP_ROWS = """SELECT 'backup_surveys' AS output, CAST(COUNT(*) AS BIGINT) AS rows FROM survey_visits
UNION ALL SELECT 'backup_live', CAST(COUNT(*) AS BIGINT) FROM live_sightings
UNION ALL SELECT 'backup_carcasses', CAST(COUNT(*) AS BIGINT) FROM carcass_finds
UNION ALL SELECT 'backup_observers', CAST(COUNT(*) AS BIGINT) FROM survey_observers"""

_V1_LIVE_SUMMARY_ROWS = f"""WITH {_year_live_sums(Y, 'l.strLiveSpecies IS NOT NULL')}
SELECT s.globalid, a.strLiveSpecies FROM survey_visits s LEFT JOIN agg a ON a.sid = s.globalid WHERE {SY}"""

_BUNDLE_ROWS = f"""SELECT 'metadata' AS output, {_count(SURVEY_METADATA_SQL)} AS rows
UNION ALL SELECT 'live_detail', {_count(LIVE_DETAIL_SQL)}
UNION ALL SELECT 'carcass_detail', {_count(CARCASS_DETAIL_SQL)}
UNION ALL SELECT 'live_summary', {_count(LIVE_SUMMARY_SQL)}
UNION ALL SELECT 'carcass_summary', {_count(CARCASS_SUMMARY_SQL)}"""

WRITE_REPORT_BUNDLE_SQL = _BUNDLE_ROWS

ANNUAL_REPORT_ROWS_SQL = f"""{_BACKUP_ROWS}
UNION ALL {_BUNDLE_ROWS}
UNION ALL SELECT 'live_extract', {_count(LIVE_CURRENT_EXTRACT_SQL)}"""

V1_ANNUAL_REPORT_ROWS_SQL = f"""{_BACKUP_ROWS}
UNION ALL {_BUNDLE_ROWS.replace(_count(LIVE_SUMMARY_SQL), _count(_V1_LIVE_SUMMARY_ROWS))}"""

WRITE_RAW_BACKUP_SQL = """SELECT 'survey_visits' AS "table", CAST(COUNT(*) AS BIGINT) AS rows, 18 AS columns FROM survey_visits
UNION ALL SELECT 'live_sightings', CAST(COUNT(*) AS BIGINT), 14 FROM live_sightings
UNION ALL SELECT 'carcass_finds', CAST(COUNT(*) AS BIGINT), 10 FROM carcass_finds
UNION ALL SELECT 'survey_observers', CAST(COUNT(*) AS BIGINT), 11 FROM survey_observers"""

STREAMING_RAW_ARCHIVE_SQL = """SELECT 'survey_visits' AS "table", CAST(COUNT(*) AS BIGINT) AS rows FROM survey_visits
UNION ALL SELECT 'live_sightings', CAST(COUNT(*) AS BIGINT) FROM live_sightings
UNION ALL SELECT 'carcass_finds', CAST(COUNT(*) AS BIGINT) FROM carcass_finds
UNION ALL SELECT 'survey_observers', CAST(COUNT(*) AS BIGINT) FROM survey_observers"""


ALL_YEARS_REPORT_BACKFILL_SQL = f"""WITH {_year_live_sums('dtmDate IS NOT NULL')}, {_year_carcass_sums('dtmDate IS NOT NULL', 'c.strCarcassSpecies IS NOT NULL')},
d AS (SELECT globalid, CAST(year(dtmDate) AS INTEGER) AS yr FROM survey_visits WHERE dtmDate IS NOT NULL)
SELECT yr AS year, 'metadata' AS output, CAST(COUNT(*) AS BIGINT) AS rows FROM d GROUP BY yr
UNION ALL
SELECT d.yr, 'live_summary', CAST(COUNT(*) AS BIGINT) FROM d LEFT JOIN agg a ON a.sid = d.globalid GROUP BY d.yr
UNION ALL
SELECT d.yr, 'carcass_summary', CAST(COUNT(*) AS BIGINT) FROM d LEFT JOIN cagg a ON a.sid = d.globalid GROUP BY d.yr"""


REDD_RESIGHTING_HISTORY_SQL = f"""WITH x AS (
  SELECT s.globalid, s.strStream, l.strReddID, CAST({_local('s.dtmDate')} AS DATE) AS d
  FROM live_sightings l JOIN survey_visits s ON l.parentglobalid = s.globalid
  WHERE s.dtmDate IS NOT NULL AND l.strReddID IS NOT NULL
)
SELECT strStream, strReddID, CAST(COUNT(DISTINCT globalid) AS BIGINT) AS visits, CAST(COUNT(*) AS BIGINT) AS sightings,
  MIN(d) AS first_seen, MAX(d) AS last_seen, CAST(date_diff('day', MIN(d), MAX(d)) AS INTEGER) AS days_seen_span
FROM x GROUP BY strStream, strReddID"""

STREAM_PEAK_LIVE_COUNTS_SQL = f"""WITH {_year_live_sums('dtmDate IS NOT NULL')},
v AS (
  SELECT CAST(year(e.dtmDate) AS INTEGER) AS yr, e.strStream, a.strLiveSpecies, e.globalid,
    CAST({_local('e.dtmDate')} AS DATE) AS d, a.intMales + a.intFemales + a.intUnknown AS fish
  FROM agg a JOIN e ON e.globalid = a.sid
), r AS (
  SELECT *, row_number() OVER (PARTITION BY yr, strStream, strLiveSpecies ORDER BY fish DESC, d, globalid) AS rn,
    COUNT(*) OVER (PARTITION BY yr, strStream, strLiveSpecies) AS n
  FROM v
)
SELECT yr AS year, strStream, strLiveSpecies, CAST(fish AS BIGINT) AS peak_live_fish, strftime(d, '%m/%d/%Y') AS peak_date_Pacific,
  globalid AS peak_globalid, CAST(n AS BIGINT) AS visits
FROM r WHERE rn = 1"""


BY_QUERY: dict[str, str] = {
    "survey_metadata": SURVEY_METADATA_SQL,
    "live_summary": LIVE_SUMMARY_SQL,
    "carcass_summary": CARCASS_SUMMARY_SQL,
    "live_detail": LIVE_DETAIL_SQL,
    "carcass_detail": CARCASS_DETAIL_SQL,
    "live_current_extract": LIVE_CURRENT_EXTRACT_SQL,
    "live_review_rollup": LIVE_REVIEW_ROLLUP_SQL,
    "carcass_review_rollup": CARCASS_REVIEW_ROLLUP_SQL,
    "sum_live_by_species": SUM_LIVE_BY_SPECIES_SQL,
    "v1_live_summary": V1_LIVE_SUMMARY_SQL,
    "sum_carcasses_by_species": SUM_CARCASSES_BY_SPECIES_SQL,
    "fill_null_counts": FILL_NULL_COUNTS_SQL,
    "combine_zero_and_total": COMBINE_ZERO_AND_TOTAL_SQL,
    "union_eras": UNION_ERAS_SQL,
    "observer_roster": OBSERVER_ROSTER_SQL,
    "join_survey_observers": JOIN_SURVEY_OBSERVERS_SQL,
    "ordered_string_agg": ORDERED_STRING_AGG_SQL,
    "filter_year": FILTER_YEAR_SQL,
    "split_at_cutover": SPLIT_AT_CUTOVER_SQL,
    "sort_by_stream_date": SORT_BY_STREAM_DATE_SQL,
    "mark_reported_absence": MARK_REPORTED_ABSENCE_SQL,
    "live_indicators_legacy": LIVE_INDICATORS_LEGACY_SQL,
    "live_indicators_current": LIVE_INDICATORS_CURRENT_SQL,
    "carcass_counted_last": CARCASS_COUNTED_LAST_SQL,
    "carcass_new_by_sex": CARCASS_NEW_BY_SEX_SQL,
    "row_total": ROW_TOTAL_SQL,
    "new_carcass_count": NEW_CARCASS_COUNT_SQL,
    "strip_whitespace": STRIP_WHITESPACE_SQL,
    "full_name": FULL_NAME_SQL,
    "strip_guid_braces": STRIP_GUID_BRACES_SQL,
    "decode_epoch_millis": DECODE_EPOCH_MILLIS_SQL,
    "add_local_time_columns": ADD_LOCAL_TIME_COLUMNS_SQL,
    "render_timestamps": RENDER_TIMESTAMPS_SQL,
    "local_date_text": LOCAL_DATE_TEXT_SQL,
    "combine_date_and_clock": COMBINE_DATE_AND_CLOCK_SQL,
    "survey_duration": SURVEY_DURATION_SQL,
    "render_duration": RENDER_DURATION_SQL,
    "stream_season_live_totals": STREAM_SEASON_LIVE_TOTALS_SQL,
    "stream_season_carcass_totals": STREAM_SEASON_CARCASS_TOTALS_SQL,
    "survey_effort_by_stream": SURVEY_EFFORT_BY_STREAM_SQL,
    "observer_effort": OBSERVER_EFFORT_SQL,
    "orphan_observations": ORPHAN_OBSERVATIONS_SQL,
    "flag_count_conflicts": FLAG_COUNT_CONFLICTS_SQL,
    "repeated_observation_rows": REPEATED_OBSERVATION_ROWS_SQL,
    "era_row_counts": ERA_ROW_COUNTS_SQL,
    "live_carcass_side_by_side": LIVE_CARCASS_SIDE_BY_SIDE_SQL,
    "distinct_redds_by_stream": DISTINCT_REDDS_BY_STREAM_SQL,
    "merge_carcass_edits": MERGE_CARCASS_EDITS_SQL,
    "validate_survey_inputs": VALIDATE_SURVEY_INPUTS_SQL,
    "scan_attribute_table": SCAN_ATTRIBUTE_TABLE_SQL,
    "scan_survey_dataset": SCAN_SURVEY_DATASET_SQL,
    "streaming_live_summary": LIVE_SUMMARY_SQL,
    "streaming_carcass_summary": CARCASS_SUMMARY_SQL,
    "streaming_carcass_edits_upsert": MERGE_CARCASS_EDITS_SQL,
    "streaming_raw_archive": STREAMING_RAW_ARCHIVE_SQL,
    "hosted_layer_annual_report": ANNUAL_REPORT_ROWS_SQL,
    "snapshot_folder_annual_report": ANNUAL_REPORT_ROWS_SQL,
    "script_tool_annual_report_v1": V1_ANNUAL_REPORT_ROWS_SQL,
    "write_report_bundle": WRITE_REPORT_BUNDLE_SQL,
    "write_raw_backup": WRITE_RAW_BACKUP_SQL,
    "write_csv_extract": LIVE_CURRENT_EXTRACT_SQL,
    "all_years_report_backfill": ALL_YEARS_REPORT_BACKFILL_SQL,
    "redd_resighting_history": REDD_RESIGHTING_HISTORY_SQL,
    "stream_peak_live_counts": STREAM_PEAK_LIVE_COUNTS_SQL,
}
