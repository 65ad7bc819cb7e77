"""DuckDB statements of what the analysis and audit jobs return, over the input tables
registered as views under their names; used to test the jobs. Where a job works on changes or on
stored summaries, the statement computes every publication afresh."""

from vintage.plans.gold_duckdb import _EXACT_SUM
from vintage.plans.observations_duckdb import CLEAN_LINES, HISTORY, LATEST_SNAPSHOT, REJECTED_OBSERVATION_LINES, SNAPSHOTS
from vintage.plans.reference_duckdb import CURATE_SERIES, PARSE_POPULATION_RECORDS

#: Current quarterly observations; finite ones numbered by quarter, in whole thousandths.
_QUARTERS = f"SELECT * FROM ({LATEST_SNAPSHOT}) WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')"
_NUMBERED = f"""SELECT *, year * 4 + CAST(period[3:] AS INTEGER) AS q, round(value * 1000) AS units
FROM ({_QUARTERS}) WHERE isfinite(value)"""

SUSPECT_OBSERVATIONS = f"""
WITH n AS ({_NUMBERED}),
c AS (SELECT a.*, a.units - b.units AS change FROM n a JOIN n b ON a.series_id = b.series_id AND a.q = b.q + 1),
m AS (SELECT series_id, median(change) AS usual FROM c GROUP BY series_id),
s AS (SELECT series_id, median(abs(change - usual)) AS spread FROM c JOIN m USING (series_id) GROUP BY series_id)
SELECT series_id, year, period, value, change / 1000 AS change, usual / 1000 AS median_change, spread / 1000 AS spread
FROM c JOIN m USING (series_id) JOIN s USING (series_id) WHERE abs(change - usual) > 5 * spread
"""

REBASED_INDEX_SERIES = f"""
WITH q AS (SELECT * FROM ({_QUARTERS}) WHERE series_id IN (SELECT series_id FROM ({CURATE_SERIES}) WHERE duration_code = '1')),
b AS (SELECT series_id, {_EXACT_SUM} / 4 AS base_mean FROM q WHERE year = 2017 GROUP BY series_id HAVING count(*) = 4)
SELECT series_id, year, period, value, base_mean, 100 * value / base_mean AS rebased_value
FROM q JOIN b USING (series_id) WHERE base_mean <> 0
"""

SEASONALLY_ADJUSTED_QUARTERS = f"""
WITH n AS (SELECT * FROM ({_NUMBERED}) WHERE series_id IN (SELECT series_id FROM ({CURATE_SERIES}) WHERE seasonal_code = 'U')),
d AS (SELECT series_id, period, value - (avg(value) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
                                         + avg(value) OVER (w ROWS BETWEEN 1 PRECEDING AND 2 FOLLOWING)) / 2 AS away
      FROM n WINDOW w AS (PARTITION BY series_id ORDER BY q) QUALIFY lag(q, 2) OVER w = q - 2 AND lead(q, 2) OVER w = q + 2),
p AS (SELECT series_id, period, avg(away) AS mean FROM d GROUP BY ALL),
f AS (SELECT series_id, period, mean - avg(mean) OVER (PARTITION BY series_id) AS factor, count(*) OVER (PARTITION BY series_id) AS periods FROM p)
SELECT series_id, year, period, value, value - factor AS adjusted_value FROM n JOIN f USING (series_id, period) WHERE periods = 4
"""

BEST_YEAR_CHANGES = f"""
WITH s AS (SELECT * FROM ({SNAPSHOTS})),
v AS (SELECT version, row_number() OVER (ORDER BY version) AS i FROM (SELECT DISTINCT version FROM s)),
y AS (SELECT version, series_id, year, {_EXACT_SUM} AS total FROM s WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY ALL),
b AS (SELECT i, series_id, year, total FROM y JOIN v USING (version)
      QUALIFY row_number() OVER (PARTITION BY version, series_id ORDER BY total DESC, year DESC) = 1),
pair AS (SELECT coalesce(now.i, before.i + 1) AS i, coalesce(now.series_id, before.series_id) AS series_id,
                before.year AS previous_best_year, before.total AS previous_value, now.year AS best_year, now.total AS best_year_value
         FROM b now FULL JOIN b before ON now.series_id = before.series_id AND now.i = before.i + 1)
SELECT version, series_id, CASE WHEN previous_best_year IS NULL THEN 'new' WHEN best_year IS NULL THEN 'gone' ELSE 'moved' END AS change,
       previous_best_year, previous_value, best_year, best_year_value
FROM pair JOIN v USING (i) WHERE i > 1 AND previous_best_year IS DISTINCT FROM best_year
"""

REFRESH_RECONCILIATION = f"""
WITH landed AS (SELECT version, count(*) AS landed_lines, count(DISTINCT {{'f': source_file, 'l': line_no}}) AS lines FROM pr_data_lines GROUP BY version),
passing AS (SELECT version, count(DISTINCT {{'f': source_file, 'l': line_no}}) AS n FROM ({CLEAN_LINES})
            WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL GROUP BY version),
rejected AS (SELECT version, count(*) AS n FROM ({REJECTED_OBSERVATION_LINES}) GROUP BY version),
kept AS (SELECT version, count(*) AS n FROM ({SNAPSHOTS}) GROUP BY version),
valid AS (SELECT version, count(*) AS n FROM landed JOIN ({HISTORY}) ON __START_AT <= version AND (__END_AT IS NULL OR __END_AT > version) GROUP BY version)
SELECT version, landed_lines, landed_lines - lines AS repeated_lines, coalesce(rejected.n, 0) AS rejected_lines,
       coalesce(passing.n, 0) - coalesce(kept.n, 0) AS collapsed_lines, coalesce(kept.n, 0) AS snapshot_rows,
       CASE WHEN kept.n IS NULL THEN 0 ELSE valid.n END AS history_rows, true AS balanced
FROM landed LEFT JOIN passing USING (version) LEFT JOIN rejected USING (version) LEFT JOIN kept USING (version) LEFT JOIN valid USING (version)
"""

METADATA_SPAN_AUDIT = f"""
WITH y AS (SELECT DISTINCT series_id, year FROM ({LATEST_SNAPSHOT}))
SELECT s.series_id, begin_year, end_year, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN begin_year IS NOT NULL THEN count(CASE WHEN year < begin_year THEN 1 END) END AS years_before,
       CASE WHEN end_year IS NOT NULL THEN count(CASE WHEN year > end_year THEN 1 END) END AS years_after,
       CASE WHEN begin_year IS NOT NULL AND end_year IS NOT NULL
            THEN greatest(end_year::BIGINT - begin_year + 1, 0) - count(CASE WHEN year BETWEEN begin_year AND end_year THEN 1 END) END AS years_missing
FROM ({CURATE_SERIES}) s LEFT JOIN y ON y.series_id = s.series_id GROUP BY s.series_id, begin_year, end_year
"""

COVERAGE_WITH_SUBTOTALS = f"""
WITH s AS ({CURATE_SERIES}), q AS ({_QUARTERS}),
r AS (SELECT sector_code, measure_code, duration_code, s.series_id AS declared, q.series_id AS observed, q.year FROM s FULL JOIN q ON q.series_id = s.series_id)
SELECT CASE GROUPING(sector_code, measure_code, duration_code) WHEN 7 THEN 'total' WHEN 3 THEN 'sector' WHEN 1 THEN 'sector_measure'
            ELSE 'sector_measure_duration' END AS level,
       sector_code, measure_code, duration_code, count(DISTINCT declared) AS declared_series, count(DISTINCT observed) AS observed_series,
       count(observed) AS observations, min(year) AS first_year, max(year) AS last_year
FROM r GROUP BY GROUPING SETS ((), (sector_code), (sector_code, measure_code), (sector_code, measure_code, duration_code))
"""

POPULATION_ANALYSIS_AT_FETCH = f"""
WITH known AS (
  SELECT f.fetch_id, arg_max(p.fetch_id, (p.fetched_at, p.fetch_id)) AS used FROM population_payloads f JOIN population_payloads p
    ON p.fetched_at <= f.fetched_at AND json_valid(p.payload) AND json_type(p.payload, '$.data') = 'ARRAY' GROUP BY f.fetch_id),
people AS (SELECT fetch_id AS used, year, arg_min(population, record_index) AS population FROM ({PARSE_POPULATION_RECORDS})
           WHERE lower(trim(nation, ' ')) = 'united states' AND year IS NOT NULL AND population > 0 GROUP BY ALL)
SELECT f.fetch_id, f.fetched_at, h.series_id, h.year, h.period, h.value, people.population
FROM population_payloads f JOIN ({HISTORY}) h ON h.__START_AT <= f.fetched_at AND (h.__END_AT IS NULL OR h.__END_AT > f.fetched_at)
LEFT JOIN known ON known.fetch_id = f.fetch_id LEFT JOIN people ON people.used = known.used AND people.year = h.year
WHERE h.period IN ('Q01', 'Q02', 'Q03', 'Q04')
"""
