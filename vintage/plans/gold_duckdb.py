"""DuckDB statements of what the gold, validation and monitoring jobs return, over the input
tables registered as views under their names; used to test the jobs. The current state
is the snapshot of the latest version, which the history's open rows equal by construction."""

from vintage.plans.observations_duckdb import LATEST_SNAPSHOT
from vintage.plans.reference_duckdb import CURATE_LOOKUPS, CURATE_SERIES, ENRICHED_SERIES, US_POPULATION_YEARLY

#: Exact (DECIMAL) sum of ``value`` as double; NaN when any value is NaN or both infinities occur.
_EXACT_SUM = """CASE
  WHEN count_if(isnan(value)) > 0 OR (count_if(value = 'Infinity'::DOUBLE) > 0 AND count_if(value = '-Infinity'::DOUBLE) > 0)
    THEN 'NaN'::DOUBLE
  WHEN count_if(value = 'Infinity'::DOUBLE) > 0 THEN 'Infinity'::DOUBLE
  WHEN count_if(value = '-Infinity'::DOUBLE) > 0 THEN '-Infinity'::DOUBLE
  ELSE CAST(sum(CASE WHEN NOT isnan(value) AND abs(value) != 'Infinity'::DOUBLE THEN CAST(value AS DECIMAL(38,6)) END) AS DOUBLE)
END"""

YEARLY_STATS = f"""
WITH cur AS ({LATEST_SNAPSHOT}),
y AS (SELECT series_id, year, {_EXACT_SUM} AS annual_value, count(DISTINCT period) AS quarter_count
      FROM cur WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY series_id, year),
e AS ({ENRICHED_SERIES})
SELECT y.series_id, y.year, e.series_label, e.sector_name, e.measure_text, e.class_text, y.annual_value, y.quarter_count
FROM y LEFT JOIN e ON e.series_id = y.series_id
WHERE y.series_id IS NOT NULL AND y.year IS NOT NULL AND y.annual_value IS NOT NULL
"""

BEST_YEAR = f"""
SELECT series_id, series_label, year AS best_year, annual_value AS best_year_value, quarter_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY annual_value DESC, year DESC) AS rn
  FROM ({YEARLY_STATS})
) WHERE rn = 1
"""

BEST_YEAR_SQL = f"SELECT series_id, best_year, best_year_value, quarter_count FROM ({BEST_YEAR})"

POPULATION_ANALYSIS = f"""
SELECT o.series_id, o.year, o.period, o.value, p.population
FROM ({LATEST_SNAPSHOT}) o LEFT JOIN ({US_POPULATION_YEARLY}) p ON p.year = o.year
WHERE o.period IN ('Q01', 'Q02', 'Q03', 'Q04')
"""

SERIES_POPULATION_SLICE = f"""
SELECT * FROM ({POPULATION_ANALYSIS}) WHERE series_id = 'PRS99900000092' AND period = 'Q01'
"""

MATCHED_YEARS = f"SELECT * FROM ({SERIES_POPULATION_SLICE}) WHERE population IS NOT NULL"

TOP_BEST_YEARS = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY best_year_value DESC, series_id) AS INTEGER) AS rank,
       series_id, series_label, best_year, best_year_value
FROM ({BEST_YEAR}) ORDER BY best_year_value DESC, series_id LIMIT 10
"""

SERIES_COUNT = f"SELECT count(DISTINCT series_id) AS series_count FROM ({BEST_YEAR})"

QUARTER_AUDIT = f"""
SELECT min(quarter_count) AS min_quarters, max(quarter_count) AS max_quarters,
       CAST(sum(CASE WHEN quarter_count > 4 THEN 1 ELSE 0 END) AS BIGINT) AS invalid_rows
FROM ({YEARLY_STATS})
"""

JOIN_COVERAGE = f"""
SELECT count(*) AS q3_rows,
       CAST(sum(CASE WHEN population IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS population_matches,
       CAST(sum(CASE WHEN population IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS population_missing
FROM ({SERIES_POPULATION_SLICE})
"""

SECTOR_BEST_YEAR_COUNTS = f"""
SELECT e.sector_name, b.best_year, count(*) AS series
FROM ({BEST_YEAR}) b LEFT JOIN ({ENRICHED_SERIES}) e ON e.series_id = b.series_id
GROUP BY e.sector_name, b.best_year
"""

ANNUAL_AVERAGE_CONSISTENCY = f"""
WITH cur AS ({LATEST_SNAPSHOT}),
q AS (SELECT series_id, year, count(*) AS nq, {_EXACT_SUM} AS qsum
      FROM cur WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY series_id, year),
a AS (SELECT series_id, year, value AS q05_value FROM cur WHERE period = 'Q05')
SELECT a.series_id, a.year, a.q05_value, q.qsum / 4 AS quarter_mean, a.q05_value - q.qsum / 4 AS difference
FROM a JOIN q USING (series_id, year) WHERE q.nq = 4
"""

SERIES_COVERAGE = f"""
SELECT series_id, min(year) AS first_year, max(year) AS last_year, count(*) AS quarterly_rows,
       CAST(4 * (max(year) - min(year) + 1) - count(*) AS BIGINT) AS missing_quarters
FROM ({LATEST_SNAPSHOT}) WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') GROUP BY series_id
"""

LATEST_VALUES = f"""
SELECT series_id, year AS latest_year, period AS latest_period, value, footnote_codes FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY year DESC, period DESC) AS rn
  FROM ({LATEST_SNAPSHOT}) WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
) WHERE rn = 1
"""

SERIES_WITHOUT_METADATA = f"""
SELECT series_id, count(*) AS observations FROM ({LATEST_SNAPSHOT}) c
WHERE NOT EXISTS (SELECT 1 FROM ({CURATE_SERIES}) s WHERE s.series_id = c.series_id)
GROUP BY series_id
"""

CURRENT_FOOTNOTE_USAGE = f"""
WITH pieces AS (
  SELECT DISTINCT c.series_id, c.year, c.period, trim(piece, ' ') AS footnote_code
  FROM ({LATEST_SNAPSHOT}) c, unnest(string_split(c.footnote_codes, ',')) t(piece)
  WHERE c.footnote_codes IS NOT NULL AND trim(piece, ' ') <> ''
)
SELECT p.footnote_code, l.text AS footnote_text, count(*) AS observations
FROM pieces p LEFT JOIN ({CURATE_LOOKUPS}) l ON l.list = 'footnote' AND l.code = p.footnote_code
GROUP BY p.footnote_code, l.text
"""

YEAR_OVER_YEAR_CHANGE = f"""
WITH y AS ({YEARLY_STATS}),
l AS (SELECT series_id, year, annual_value, quarter_count,
             LAG(year) OVER (PARTITION BY series_id ORDER BY year) AS prev_year,
             LAG(annual_value) OVER (PARTITION BY series_id ORDER BY year) AS prev_value
      FROM y)
SELECT series_id, year, annual_value, quarter_count,
       CASE WHEN prev_year = year - 1 THEN prev_value END AS previous_value,
       annual_value - CASE WHEN prev_year = year - 1 THEN prev_value END AS change,
       CASE WHEN prev_year = year - 1 AND prev_value <> 0
            THEN (annual_value - prev_value) / abs(prev_value) END AS relative_change
FROM l
"""

_BOTH_PUBLICATIONS = LATEST_SNAPSHOT.replace(
    "pr_data_lines", "(SELECT * FROM pr_data_lines UNION ALL BY NAME SELECT * FROM pr_counterpart_lines)")

SEASONAL_PAIR_GAP = f"""
WITH q AS (SELECT substr(series_id, 4) AS code, substr(series_id, 1, 3) AS kind, year, period, value FROM ({_BOTH_PUBLICATIONS})
           WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04') AND substr(series_id, 1, 3) IN ('PRS', 'PRU')),
s AS (SELECT code, year, kind, {_EXACT_SUM} AS total, count(DISTINCT period) AS quarters FROM q GROUP BY ALL),
g AS (SELECT code, year, {_EXACT_SUM} AS gap FROM (SELECT code, year, CASE WHEN kind = 'PRS' THEN value ELSE -value END AS value FROM q) GROUP BY ALL)
SELECT a.code, a.year, a.total AS adjusted_sum, u.total AS unadjusted_sum, g.gap, a.quarters AS adjusted_quarters, u.quarters AS unadjusted_quarters
FROM s a JOIN s u ON a.code = u.code AND a.year = u.year AND a.kind = 'PRS' AND u.kind = 'PRU' JOIN g ON g.code = a.code AND g.year = a.year
"""
