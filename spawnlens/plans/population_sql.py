"""Reference SQL (DuckDB dialect) for the population views, joined row by row and with every zero written out."""

VISITS = """v AS (
  SELECT *, CAST(year(dtmDate) AS INTEGER) AS year, CreationDate >= TIMESTAMP '2021-11-05 07:00:00' AS later,
    CAST(timezone('America/Los_Angeles', timezone('UTC', dtmDate)) AS DATE) AS day,
    CAST(year(timezone('America/Los_Angeles', timezone('UTC', dtmDate)) - INTERVAL 6 MONTH) AS INTEGER) AS season
  FROM survey_visits WHERE dtmDate IS NOT NULL)"""
SIGHTINGS = f"""{VISITS}, c AS (SELECT * FROM v WHERE CreationDate IS NOT NULL), f AS (
  SELECT c.globalid, c.strStream, c.year, c.day, c.season, l.strLiveSpecies, l.SHAPE,
    CASE WHEN later AND ysnPairs = 'yes' THEN CASE WHEN strLiveSex = 'Unk' THEN 3 ELSE 2 END
      WHEN strLiveSex IN ('M', 'F', 'Unk') THEN 1 ELSE 0 END AS fish,
    CASE WHEN NOT later THEN coalesce(intNumRedds, 0) WHEN strLiveFishRedd IN ('Redd', 'Live Fish and Redd') THEN 1 ELSE coalesce(intNumRedds, 0) END AS redds
  FROM c JOIN live_sightings l ON l.parentglobalid = c.globalid)"""

AREA_UNDER_CURVE_ESCAPEMENT_SQL = f"""WITH {SIGHTINGS}, d AS (SELECT season, strStream, day, COUNT(*) AS n FROM c GROUP BY ALL),
g AS (SELECT DISTINCT season, strStream, strLiveSpecies FROM f),
s AS (SELECT season, strStream, strLiveSpecies, day, SUM(fish) AS fish FROM f GROUP BY ALL),
m AS (SELECT g.*, d.day, coalesce(s.fish, 0) / d.n AS mean FROM g JOIN d ON d.season = g.season AND d.strStream IS NOT DISTINCT FROM g.strStream
  LEFT JOIN s ON s.season = g.season AND s.day = d.day AND s.strStream IS NOT DISTINCT FROM g.strStream AND s.strLiveSpecies IS NOT DISTINCT FROM g.strLiveSpecies),
t AS (SELECT *, lag(mean) OVER w AS mean0, lag(day) OVER w AS day0 FROM m WINDOW w AS (PARTITION BY season, strStream, strLiveSpecies ORDER BY day)),
a AS (SELECT season, strStream, strLiveSpecies, SUM(coalesce((mean + mean0) / 2 * (day - day0), 0)) AS fish_days FROM t GROUP BY ALL),
r AS (SELECT strLiveSpecies, AVG(intResidenceDays) AS residence_days FROM marked_fish GROUP BY ALL)
SELECT season, strStream, a.strLiveSpecies, fish_days, residence_days, CASE WHEN residence_days > 0 THEN fish_days / residence_days END AS escapement
FROM a LEFT JOIN r ON a.strLiveSpecies = r.strLiveSpecies"""

STREAM_DENSITY_PER_KM_SQL = f"""WITH {SIGHTINGS},
r AS (SELECT c.globalid, year, strStream, abs(intEndMeter - intStartMeter) / 1000 AS km FROM c JOIN survey_reaches r ON r.globalid = c.globalid WHERE intEndMeter != intStartMeter),
k AS (SELECT year, strStream, SUM(km) AS surveyed_km FROM r GROUP BY ALL)
SELECT k.year, k.strStream, strLiveSpecies, any_value(surveyed_km) AS surveyed_km, SUM(fish) / any_value(surveyed_km) AS fish_per_km,
  SUM(redds) / any_value(surveyed_km) AS redds_per_km
FROM f SEMI JOIN r ON f.globalid = r.globalid JOIN k ON k.year = f.year AND k.strStream IS NOT DISTINCT FROM f.strStream GROUP BY ALL"""

STREAM_POPULATION_TREND_SQL = f"""WITH {SIGHTINGS}, y AS (SELECT strStream, year, COUNT(*) AS n FROM c GROUP BY ALL),
g AS (SELECT DISTINCT strStream, strLiveSpecies FROM f),
p AS (SELECT g.*, y.year, (SELECT coalesce(SUM(fish), 0) FROM f WHERE f.year = y.year AND f.strStream IS NOT DISTINCT FROM g.strStream
    AND f.strLiveSpecies IS NOT DISTINCT FROM g.strLiveSpecies) / y.n AS value
  FROM g JOIN y ON y.strStream IS NOT DISTINCT FROM g.strStream)
SELECT strStream, strLiveSpecies, CAST(COUNT(*) AS INTEGER) AS years, AVG(value) AS mean_fish_per_visit,
  CASE WHEN COUNT(*) > 1 THEN round(regr_slope(value, year), 9) END AS trend FROM p GROUP BY ALL"""

RUN_TIMING_BY_STREAM_SQL = f"""WITH {SIGHTINGS}, g AS (SELECT season, strStream, strLiveSpecies, SUM(fish) AS total FROM f GROUP BY ALL HAVING SUM(fish) > 0),
d AS (SELECT DISTINCT season, strStream, strLiveSpecies, day FROM f WHERE fish > 0),
t AS (SELECT d.*, total, (SELECT SUM(fish) FROM f WHERE f.season = d.season AND f.day <= d.day AND f.strStream IS NOT DISTINCT FROM d.strStream
    AND f.strLiveSpecies IS NOT DISTINCT FROM d.strLiveSpecies) AS so_far
  FROM d JOIN g ON d.season = g.season AND d.strStream IS NOT DISTINCT FROM g.strStream AND d.strLiveSpecies IS NOT DISTINCT FROM g.strLiveSpecies)
SELECT season, strStream, strLiveSpecies, CAST(any_value(total) AS BIGINT) AS intLiveFish, MIN(day) AS first_date,
  MIN(day) FILTER (so_far >= 0.1 * total) AS date_10, MIN(day) FILTER (so_far >= 0.5 * total) AS date_50,
  MIN(day) FILTER (so_far >= 0.9 * total) AS date_90, MAX(day) AS last_date FROM t GROUP BY ALL"""

RUN_FORECAST_BY_DATE_SQL = f"""WITH {SIGHTINGS}, d AS (
  SELECT season, strStream, strLiveSpecies, day, day - make_date(season, 7, 1) AS into_season, SUM(fish) AS fish FROM f GROUP BY ALL HAVING SUM(fish) > 0),
t AS (SELECT *, SUM(fish) OVER (PARTITION BY season, strStream, strLiveSpecies) AS total FROM d),
p AS (SELECT t.season, t.strStream, t.strLiveSpecies, t.day, t.total, COUNT(DISTINCT e.season) AS n,
    coalesce(SUM(e.fish / e.total) FILTER (e.into_season <= t.into_season), 0) AS share
  FROM t LEFT JOIN t e ON e.season < t.season AND e.strStream IS NOT DISTINCT FROM t.strStream AND e.strLiveSpecies IS NOT DISTINCT FROM t.strLiveSpecies GROUP BY ALL),
c2 AS (SELECT p.*, (SELECT SUM(fish) FROM d WHERE d.season = p.season AND d.day <= p.day AND d.strStream IS NOT DISTINCT FROM p.strStream
    AND d.strLiveSpecies IS NOT DISTINCT FROM p.strLiveSpecies) AS so_far FROM p)
SELECT season, strStream, strLiveSpecies, day AS date, CAST(so_far AS BIGINT) AS intLiveFish, CAST(n AS INTEGER) AS earlier_seasons,
  CASE WHEN n > 0 THEN share / n END AS expected_share, CASE WHEN share > 0 THEN so_far * n / share END AS forecast, CAST(total AS BIGINT) AS season_fish FROM c2"""

TRIMMED_NAMES = ", ".join(
    rf"translate(regexp_replace({name}, '^[\t\n\x0B\f\r\x1C-\x1F\x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r\x1C-\x1F\x{{85}}\p{{Z}}]+$', '', 'g'), '{{}}', '') AS {alias}"
    for name, alias in (("strFirstName", "a"), ("strLastName", "b")))
OBSERVER_CREW_CONSISTENCY_SQL = f"""WITH {VISITS},
o AS (SELECT translate(parentglobalid, '{{}}', '') AS id, {TRIMMED_NAMES} FROM survey_observers),
w AS (SELECT id, list_sort(list_distinct(list(a || ' ' || b))) AS crew FROM o WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY id),
p AS (SELECT season, strStream, crew, lag(crew) OVER (PARTITION BY season, strStream ORDER BY dtmDate, globalid) AS before FROM v JOIN w ON id = globalid)
SELECT season, strStream, COUNT(*) AS visits, COUNT(DISTINCT crew) AS crews, COUNT(*) FILTER (crew = before) AS returns FROM p GROUP BY ALL"""

SPAWNING_HOTSPOT_GRID_SQL = f"""WITH {SIGHTINGS}
SELECT year, strLiveSpecies, CAST(floor(SHAPE.x / 500) AS BIGINT) AS cell_x, CAST(floor(SHAPE.y / 500) AS BIGINT) AS cell_y,
  CAST(SUM(fish) AS BIGINT) AS intLiveFish, CAST(SUM(redds) AS BIGINT) AS intNumRedds
FROM f WHERE SHAPE.wkid = 3857 AND isfinite(SHAPE.x) AND isfinite(SHAPE.y) GROUP BY ALL"""

CARCASS_FIGURES = """SELECT s.globalid, s.strStream, strCarcassSpecies, SUM(n) AS intTotalCarcasses, SUM(n) FILTER (flag = 'yes') AS intCountedLast,
    SUM(n) - coalesce(SUM(n) FILTER (flag = 'yes'), 0) AS intNewNumCarcasses, SUM(n) FILTER (flag = 'no' AND strCarcassSex = 'M') AS intNewMales,
    SUM(n) FILTER (flag = 'no' AND strCarcassSex = 'F') AS intNewFemales, SUM(n) FILTER (flag = 'no' AND strCarcassSex = 'J') AS intNewJuveniles,
    SUM(n) FILTER (flag = 'no' AND strCarcassSex = 'Unk') AS intNewUnknown
  FROM survey_visits s JOIN (SELECT *, coalesce(intNumCarcasses, 0) AS n, coalesce(ysnCountedLast,
      CASE strDecomposedFresh WHEN 'Decomposed' THEN 'yes' WHEN 'Fresh' THEN 'no' END) AS flag FROM {finds}) ON parentglobalid = s.globalid
  WHERE year(dtmDate) = 2024 AND strCarcassSpecies IS NOT NULL GROUP BY ALL"""
MEASURES = ["intTotalCarcasses", "intCountedLast", "intNewNumCarcasses", "intNewMales", "intNewFemales", "intNewJuveniles", "intNewUnknown"]
CARCASS_REPORT_CORRECTIONS_SQL = f"""WITH w AS (SELECT * FROM carcass_edits QUALIFY row_number() OVER (PARTITION BY globalid ORDER BY dtmEdited DESC, edit_seq DESC) = 1),
k AS (SELECT * FROM carcass_finds QUALIFY row_number() OVER (PARTITION BY globalid) = 1),
m AS (SELECT parentglobalid, strCarcassSpecies, strCarcassSex, strDecomposedFresh, ysnCountedLast, intNumCarcasses FROM k ANTI JOIN w ON k.globalid = w.globalid
  UNION ALL SELECT parentglobalid, w.strCarcassSpecies, w.strCarcassSex, w.strDecomposedFresh, w.ysnCountedLast, w.intNumCarcasses
  FROM k JOIN w ON k.globalid = w.globalid WHERE strOperation != 'delete'),
p AS ({CARCASS_FIGURES.format(finds="carcass_finds")}), q AS ({CARCASS_FIGURES.format(finds="m")}),
b AS ({" UNION ALL ".join(f"SELECT coalesce(p.globalid, q.globalid) AS globalid, coalesce(p.strStream, q.strStream) AS strStream, coalesce(p.strCarcassSpecies, q.strCarcassSpecies) AS strCarcassSpecies, '{name}' AS measure, CAST(coalesce(p.{name}, 0) AS BIGINT) AS published, CAST(coalesce(q.{name}, 0) AS BIGINT) AS corrected FROM p FULL JOIN q ON p.globalid = q.globalid AND p.strCarcassSpecies = q.strCarcassSpecies" for name in MEASURES)})
SELECT * FROM b WHERE published != corrected"""

WIDE_SIGHTINGS_SQL = """SELECT s.globalid AS globalid_x, s.* EXCLUDE (globalid, CreationDate, SHAPE), s.CreationDate AS CreationDate_x, s.SHAPE AS SHAPE_x,
  l.globalid AS globalid_y, l.* EXCLUDE (globalid, CreationDate, EditDate, SHAPE), l.CreationDate AS CreationDate_y, l.EditDate, l.SHAPE AS SHAPE_y
FROM survey_visits s JOIN live_sightings l ON l.parentglobalid = s.globalid"""

FILLED_COUNTED_BEFORE_SQL = """SELECT globalid, strDecomposedFresh,
  coalesce(ysnCountedLast, CASE strDecomposedFresh WHEN 'Decomposed' THEN 'yes' WHEN 'Fresh' THEN 'no' END) AS ysnCountedLast FROM carcass_finds"""

REDD_LIFE_BY_STREAM_SQL = f"""WITH {VISITS},
r AS (SELECT season, strStream, strReddID, MIN(day) AS a, MAX(day) AS b FROM v JOIN live_sightings ON parentglobalid = v.globalid WHERE strReddID IS NOT NULL GROUP BY ALL),
n AS (SELECT r.*, (SELECT MAX(day) FROM v WHERE v.season = r.season AND v.strStream IS NOT DISTINCT FROM r.strStream AND day < a) AS a0,
  (SELECT MIN(day) FROM v WHERE v.season = r.season AND v.strStream IS NOT DISTINCT FROM r.strStream AND day > b) AS b1 FROM r),
l AS (SELECT season, strStream, b1 IS NOT NULL AS gone, (b - a) + coalesce(a - a0, 0) / 2 + coalesce(b1 - b, 0) / 2 AS life FROM n),
u AS (SELECT DISTINCT season, strStream, life FROM l WHERE gone),
f AS (SELECT u.*, 1 - COUNT(*) FILTER (gone AND l.life = u.life) / COUNT(*) AS stay FROM u JOIN l ON l.season = u.season AND l.strStream IS NOT DISTINCT FROM u.strStream AND l.life >= u.life GROUP BY ALL),
p AS (SELECT season, strStream, life, round(product(stay) OVER (PARTITION BY season, strStream ORDER BY life), 9) AS share FROM f),
m AS (SELECT season, strStream, MIN(life) FILTER (share <= 0.5) AS median_life_days FROM p GROUP BY ALL)
SELECT l.season, l.strStream, COUNT(*) AS redds, COUNT(*) FILTER (gone) AS vanished, any_value(median_life_days) AS median_life_days
FROM l LEFT JOIN m ON m.season = l.season AND m.strStream IS NOT DISTINCT FROM l.strStream GROUP BY ALL"""

SURVEY_COVERAGE_GAPS_SQL = f"""WITH {VISITS},
w AS (SELECT season, strStream, day, CreationDate IS NOT NULL AND EXISTS (SELECT 1 FROM live_sightings WHERE parentglobalid = v.globalid AND (strLiveSex IN ('M', 'F', 'Unk') OR later AND ysnPairs = 'yes')) AS saw FROM v),
b AS (SELECT season, strStream, MIN(day) AS first_fish, MAX(day) AS last_fish FROM w WHERE saw GROUP BY ALL),
d AS (SELECT b.*, CAST(unnest(generate_series(first_fish, last_fish, INTERVAL 1 DAY)) AS DATE) AS date FROM b),
e AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.season = d.season AND w.strStream IS NOT DISTINCT FROM d.strStream AND w.day = d.date)),
i AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY season, strStream ORDER BY date) AS INTEGER) AS island FROM e),
g AS (SELECT season, strStream, island, COUNT(*) AS n, MIN(date) AS a, MAX(date) AS b FROM i GROUP BY season, strStream, island
  QUALIFY row_number() OVER (PARTITION BY season, strStream ORDER BY COUNT(*) DESC, MIN(date)) = 1)
SELECT b.season, b.strStream, first_fish, last_fish, CAST(coalesce(n, 0) AS INTEGER) AS gap_days, a AS gap_start, g.b AS gap_end
FROM b LEFT JOIN g ON g.season = b.season AND g.strStream IS NOT DISTINCT FROM b.strStream"""

REACH_COVERAGE_MAP_SQL = f"""WITH {VISITS},
r AS (SELECT season, strStream, least(intStartMeter, intEndMeter) AS a, greatest(intStartMeter, intEndMeter) AS b FROM v JOIN survey_reaches r ON r.globalid = v.globalid WHERE intStartMeter != intEndMeter),
p AS (SELECT DISTINCT s.season, r.strStream, unnest([a, b]) AS meter FROM r JOIN (SELECT DISTINCT season, strStream FROM r) s ON s.strStream IS NOT DISTINCT FROM r.strStream),
c AS (SELECT *, lead(meter) OVER (PARTITION BY season, strStream ORDER BY meter) AS upto FROM p),
n AS (SELECT *, (SELECT COUNT(*) FROM r WHERE r.season = c.season AND r.strStream IS NOT DISTINCT FROM c.strStream AND a <= meter AND b >= upto) AS visits FROM c WHERE upto IS NOT NULL),
i AS (SELECT *, visits IS DISTINCT FROM lag(visits) OVER (PARTITION BY season, strStream ORDER BY meter) AS starts FROM n),
k AS (SELECT *, COUNT(*) FILTER (starts) OVER (PARTITION BY season, strStream ORDER BY meter) AS stretch FROM i)
SELECT season, strStream, MIN(meter) AS from_meter, MAX(upto) AS to_meter, any_value(visits) AS visits FROM k GROUP BY season, strStream, stretch"""

RECOUNTS_WITHOUT_SOURCE_SQL = f"""WITH {VISITS},
f AS (SELECT season, strStream, strCarcassSpecies, day AS date, coalesce(intNumCarcasses, 0) AS n,
  coalesce(ysnCountedLast = 'yes' OR (ysnCountedLast IS NULL AND strDecomposedFresh = 'Decomposed'), FALSE) AS again FROM v JOIN carcass_finds ON parentglobalid = v.globalid),
d AS (SELECT season, strStream, strCarcassSpecies, date, CAST(coalesce(SUM(n) FILTER (again), 0) AS BIGINT) AS intCountedLast FROM f GROUP BY ALL),
e AS (SELECT d.*, (SELECT CAST(coalesce(SUM(n), 0) AS BIGINT) FROM f WHERE NOT again AND f.season = d.season AND f.date < d.date AND f.strStream IS NOT DISTINCT FROM d.strStream
  AND f.strCarcassSpecies IS NOT DISTINCT FROM d.strCarcassSpecies) AS intNewEarlier FROM d)
SELECT * FROM e WHERE intCountedLast > intNewEarlier"""

CARCASS_VERSION_HISTORY_SQL = """WITH k AS (SELECT * FROM carcass_finds QUALIFY row_number() OVER (PARTITION BY globalid) = 1),
c AS (SELECT * FROM carcass_edits QUALIFY row_number() OVER (PARTITION BY globalid, dtmEdited ORDER BY edit_seq DESC) = 1),
v AS (SELECT globalid, CAST(NULL AS TIMESTAMP) AS valid_from, FALSE AS gone, strCarcassSpecies, strCarcassSex, strDecomposedFresh, ysnCountedLast, intNumCarcasses FROM k
  UNION ALL SELECT globalid, dtmEdited, strOperation = 'delete', strCarcassSpecies, strCarcassSex, strDecomposedFresh, ysnCountedLast, intNumCarcasses FROM c)
SELECT globalid, valid_from, (SELECT MIN(dtmEdited) FROM c WHERE c.globalid = v.globalid AND (valid_from IS NULL OR dtmEdited > valid_from)) AS valid_to,
  (SELECT parentglobalid FROM k WHERE k.globalid = v.globalid) AS parentglobalid, strCarcassSpecies, strCarcassSex, strDecomposedFresh, ysnCountedLast, intNumCarcasses
FROM v WHERE NOT gone"""

FIELD_SYNC_TOTALS_SQL = rf"""WITH o AS (SELECT translate(parentglobalid, '{{}}', '') AS id, objectid, {TRIMMED_NAMES} FROM survey_observers),
w AS (SELECT id, string_agg(a || ' ' || b, ', ' ORDER BY objectid) AS names FROM o GROUP BY id),
f AS (SELECT parentglobalid AS id, COUNT(*) FILTER (strLiveSex IN ('M', 'F', 'Unk')) AS before,
  SUM(CASE WHEN ysnPairs = 'yes' THEN CASE WHEN strLiveSex = 'Unk' THEN 3 ELSE 2 END WHEN strLiveSex IN ('M', 'F', 'Unk') THEN 1 ELSE 0 END) AS since FROM live_sightings GROUP BY ALL),
c AS (SELECT parentglobalid AS id, SUM(intNumCarcasses) AS n FROM carcass_finds WHERE strCarcassSpecies IS NOT NULL GROUP BY ALL)
SELECT s.globalid, s.strStream, names AS strFullName,
  CAST(CASE WHEN CreationDate >= TIMESTAMP '2021-11-05 07:00:00' THEN coalesce(since, 0) WHEN CreationDate IS NULL THEN 0 ELSE coalesce(before, 0) END AS BIGINT) AS intLiveFish,
  CAST(coalesce(c.n, 0) AS BIGINT) AS intTotalCarcasses
FROM survey_visits s LEFT JOIN w ON w.id = s.globalid LEFT JOIN f ON f.id = s.globalid LEFT JOIN c ON c.id = s.globalid WHERE year(dtmDate) = 2024"""

OBSERVER_PEOPLE_SQL = rf"""WITH RECURSIVE o AS (SELECT {TRIMMED_NAMES} FROM survey_observers),
n AS (SELECT a || ' ' || b AS name, COUNT(*) AS entries FROM o WHERE a || ' ' || b IS NOT NULL GROUP BY ALL),
near AS (SELECT x.name AS a, y.name AS b FROM n x, n y WHERE lower(x.name) = lower(y.name) OR (abs(length(x.name) - length(y.name)) <= 1 AND EXISTS (
  FROM range(0, 200) t(i) WHERE i <= length(x.name) AND lower(x.name)[:i] = lower(y.name)[:i] AND
    (lower(x.name)[i + 2:] = lower(y.name)[i + 2:] OR lower(x.name)[i + 1:] = lower(y.name)[i + 2:] OR lower(x.name)[i + 2:] = lower(y.name)[i + 1:])))),
r AS (SELECT name AS a, name AS b FROM n UNION SELECT r.a, near.b FROM r JOIN near ON near.a = r.b)
SELECT a AS strFullName, (SELECT entries FROM n WHERE name = a) AS entries, first(b ORDER BY n.entries DESC, b) AS person FROM r JOIN n ON n.name = r.b GROUP BY a"""

BY_QUERY = {
    "observer_people": OBSERVER_PEOPLE_SQL,
    "area_under_curve_escapement": AREA_UNDER_CURVE_ESCAPEMENT_SQL,
    "stream_density_per_km": STREAM_DENSITY_PER_KM_SQL,
    "stream_population_trend": STREAM_POPULATION_TREND_SQL,
    "run_timing_by_stream": RUN_TIMING_BY_STREAM_SQL,
    "run_forecast_by_date": RUN_FORECAST_BY_DATE_SQL,
    "observer_crew_consistency": OBSERVER_CREW_CONSISTENCY_SQL,
    "spawning_hotspot_grid": SPAWNING_HOTSPOT_GRID_SQL,
    "carcass_report_corrections": CARCASS_REPORT_CORRECTIONS_SQL,
    "redd_life_by_stream": REDD_LIFE_BY_STREAM_SQL,
    "survey_coverage_gaps": SURVEY_COVERAGE_GAPS_SQL,
    "reach_coverage_map": REACH_COVERAGE_MAP_SQL,
    "recounts_without_source": RECOUNTS_WITHOUT_SOURCE_SQL,
    "carcass_version_history": CARCASS_VERSION_HISTORY_SQL,
    "streaming_field_sync_totals": FIELD_SYNC_TOTALS_SQL,
    "join_with_suffixes": WIDE_SIGHTINGS_SQL,
    "assign_where": FILLED_COUNTED_BEFORE_SQL,
}
