"""DuckDB statements of what the observation and history jobs return, over the input
tables registered as views under their names. They restate each result independently of
the Spark plans (history, for one, as gaps and islands over all snapshots at once) and are
used to test the jobs."""

#: Landed lines with typed columns (spaces trimmed, empty text NULL, strict integers).
CLEAN_LINES = """
SELECT source_file, source_object, version, landed_at, line_no,
       series_id AS raw_series_id, year AS raw_year, period AS raw_period, value AS raw_value,
       NULLIF(trim(series_id, ' '), '') AS series_id,
       CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(year, ' ') AS INTEGER) END AS year,
       upper(NULLIF(trim(period, ' '), '')) AS period,
       TRY_CAST(trim(value, ' ') AS DOUBLE) AS value,
       NULLIF(trim(footnote_codes, ' '), '') AS footnote_codes
FROM pr_data_lines
"""

#: One row per version and key: greatest value (NaN first), then greatest footnote.
SNAPSHOTS = f"""
SELECT version, series_id, year, period, value, footnote_codes FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY version, series_id, year, period
                               ORDER BY value DESC, footnote_codes DESC NULLS LAST) AS rn
  FROM ({CLEAN_LINES})
  WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
) WHERE rn = 1
"""

#: Type 2 history as gaps and islands: a row starts where a key appears or its tracked
#: columns change from the previous version, and ends at the key's next start or removal.
HISTORY = f"""
WITH snaps AS ({SNAPSHOTS}),
vers AS (SELECT version, ROW_NUMBER() OVER (ORDER BY version) AS vi FROM (SELECT DISTINCT version FROM snaps)),
s AS (SELECT snaps.*, vers.vi FROM snaps JOIN vers USING (version)),
starts AS (
  SELECT c.series_id, c.year, c.period, c.value, c.footnote_codes, c.version, c.vi
  FROM s c LEFT JOIN s p
    ON p.series_id = c.series_id AND p.year = c.year AND p.period = c.period AND p.vi = c.vi - 1
  WHERE p.vi IS NULL OR p.value IS DISTINCT FROM c.value OR p.footnote_codes IS DISTINCT FROM c.footnote_codes
),
removals AS (
  SELECT p.series_id, p.year, p.period, v.version, v.vi
  FROM s p JOIN vers v ON v.vi = p.vi + 1
  LEFT JOIN s n ON n.series_id = p.series_id AND n.year = p.year AND n.period = p.period AND n.vi = p.vi + 1
  WHERE n.vi IS NULL
),
events AS (
  SELECT series_id, year, period, value, footnote_codes, version, vi, 1 AS is_start FROM starts
  UNION ALL
  SELECT series_id, year, period, NULL, NULL, version, vi, 0 FROM removals
),
hist AS (
  SELECT *, LEAD(version) OVER (PARTITION BY series_id, year, period ORDER BY vi) AS end_at FROM events
)
SELECT series_id, year, period, value, footnote_codes, version AS __START_AT, end_at AS __END_AT
FROM hist WHERE is_start = 1
"""

LATEST_SNAPSHOT = f"""
SELECT series_id, year, period, value, footnote_codes
FROM ({SNAPSHOTS}) WHERE version = (SELECT max(version) FROM pr_data_lines)
"""

OBSERVATION_EXPECTATIONS = f"""
WITH c AS ({CLEAN_LINES}),
r AS (
  SELECT version,
         count(*) AS n,
         count_if(series_id IS NOT NULL) AS series_id_not_null,
         count_if(year IS NOT NULL) AS year_not_null,
         count_if(period IS NOT NULL) AS period_not_null,
         count_if(value IS NOT NULL) AS value_is_numeric,
         count_if(coalesce(starts_with(series_id, 'PR'), false)) AS series_id_looks_like_pr,
         count_if(coalesce(year BETWEEN 1900 AND 2028, false)) AS year_in_plausible_range,
         count_if(coalesce(regexp_full_match(period, 'Q[0-9]{{2}}'), false)) AS period_code_well_formed
  FROM c GROUP BY version
)
SELECT version, rule, action, CAST(passed AS BIGINT) AS passed, CAST(n - passed AS BIGINT) AS failed FROM (
  SELECT version, n, 'series_id_not_null' AS rule, 'drop' AS action, series_id_not_null AS passed FROM r
  UNION ALL SELECT version, n, 'year_not_null', 'drop', year_not_null FROM r
  UNION ALL SELECT version, n, 'period_not_null', 'drop', period_not_null FROM r
  UNION ALL SELECT version, n, 'value_is_numeric', 'drop', value_is_numeric FROM r
  UNION ALL SELECT version, n, 'series_id_looks_like_pr', 'warn', series_id_looks_like_pr FROM r
  UNION ALL SELECT version, n, 'year_in_plausible_range', 'warn', year_in_plausible_range FROM r
  UNION ALL SELECT version, n, 'period_code_well_formed', 'warn', period_code_well_formed FROM r
)
"""

REJECTED_OBSERVATION_LINES = f"""
SELECT DISTINCT ON (source_file, line_no) source_file, line_no, version,
       raw_series_id AS series_id, raw_year AS year, raw_period AS period, raw_value AS value,
       concat_ws(',', CASE WHEN series_id IS NULL THEN 'series_id_not_null' END,
                      CASE WHEN year IS NULL THEN 'year_not_null' END,
                      CASE WHEN period IS NULL THEN 'period_not_null' END,
                      CASE WHEN value IS NULL THEN 'value_is_numeric' END) AS failed_rules
FROM ({CLEAN_LINES})
WHERE series_id IS NULL OR year IS NULL OR period IS NULL OR value IS NULL
"""

DUPLICATE_SNAPSHOT_KEYS = f"""
SELECT version, series_id, year, period, count(*) AS lines,
       count(DISTINCT {{'v': value, 'f': footnote_codes}}) AS distinct_rows,
       count(DISTINCT source_object) AS files
FROM ({CLEAN_LINES})
WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
GROUP BY version, series_id, year, period
HAVING count(*) >= 2
"""

REFRESH_BRONZE_OBSERVATIONS = """
SELECT DISTINCT ON (l.source_file, l.line_no) l.source_file AS _source_file, l.line_no,
       l.source_object AS _source_object, l.series_id, l.year, l.period, l.value, l.footnote_codes
FROM pr_data_lines l
JOIN (SELECT source_object, max(version) AS latest FROM pr_data_lines GROUP BY source_object) m
  ON l.source_object = m.source_object AND l.version = m.latest
"""

BRONZE_TABLE_COUNTS = f"""
SELECT b._source_object, b._source_file, f.version, count(*) AS rows
FROM ({REFRESH_BRONZE_OBSERVATIONS}) b
JOIN (SELECT DISTINCT source_file, version FROM pr_data_lines) f ON f.source_file = b._source_file
GROUP BY b._source_object, b._source_file, f.version
"""

PARSE_TSV_FILES = f"""
SELECT _source_file, NULLIF(series_id, '') AS series_id, NULLIF(year, '') AS year, NULLIF(period, '') AS period,
       NULLIF(value, '') AS value, NULLIF(footnote_codes, '') AS footnote_codes
FROM ({REFRESH_BRONZE_OBSERVATIONS})
"""

LATE_LANDED_FILES = """
WITH v AS (SELECT version, LEAD(version) OVER (ORDER BY version) AS next_version
           FROM (SELECT DISTINCT version FROM pr_data_lines)),
f AS (SELECT source_file, source_object, version, landed_at, count(*) AS lines
      FROM pr_data_lines GROUP BY ALL)
SELECT f.source_file, f.source_object, f.version, f.landed_at,
       CAST((epoch_us(f.landed_at) - epoch_us(f.version)) // 1000000 AS BIGINT) AS delay_seconds, f.lines
FROM f JOIN v USING (version)
WHERE v.next_version IS NOT NULL AND f.landed_at > v.next_version
"""

RELANDED_FILES = """
SELECT source_file, count(*) AS distinct_lines, CAST(sum(n) AS BIGINT) AS rows, max(n) AS max_copies
FROM (SELECT source_file, line_no, count(*) AS n FROM pr_data_lines GROUP BY ALL)
GROUP BY source_file HAVING max(n) > 1
"""

STREAMING_VERSION_LINE_COUNTS = """
SELECT version, count(*) AS lines, count(DISTINCT source_file) AS files,
       count(DISTINCT CASE WHEN landed_at > version + INTERVAL 7 DAY THEN source_file END) AS late_files
FROM pr_data_lines GROUP BY version
"""

CURRENT_OBSERVATIONS = LATEST_SNAPSHOT

HISTORY_AS_OF_VERSION = f"""
SELECT series_id, year, period, value, footnote_codes
FROM ({HISTORY})
WHERE __START_AT <= TIMESTAMPTZ '2025-09-04 08:30:00+00'
  AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '2025-09-04 08:30:00+00')
"""

OBSERVATION_CHANGE_FEED = f"""
WITH snaps AS ({SNAPSHOTS}),
vers AS (SELECT version, ROW_NUMBER() OVER (ORDER BY version) AS vi FROM (SELECT DISTINCT version FROM snaps)),
s AS (SELECT snaps.*, vers.vi FROM snaps JOIN vers USING (version)),
pairs AS (
  SELECT coalesce(c.vi, p.vi + 1) AS vi,
         coalesce(c.series_id, p.series_id) AS series_id, coalesce(c.year, p.year) AS year,
         coalesce(c.period, p.period) AS period,
         CASE WHEN p.vi IS NULL THEN 'insert' WHEN c.vi IS NULL THEN 'delete'
              WHEN p.value IS DISTINCT FROM c.value OR p.footnote_codes IS DISTINCT FROM c.footnote_codes THEN 'update'
         END AS change_type,
         p.value AS old_value, c.value AS new_value, p.footnote_codes AS old_footnote_codes,
         c.footnote_codes AS new_footnote_codes
  FROM s c FULL OUTER JOIN s p
    ON p.series_id = c.series_id AND p.year = c.year AND p.period = c.period AND p.vi + 1 = c.vi
)
SELECT v.version, series_id, year, period, change_type, old_value, new_value, old_footnote_codes, new_footnote_codes
FROM pairs JOIN vers v USING (vi)
WHERE change_type IS NOT NULL
"""

REVISION_SUMMARY = f"""
SELECT series_id, year, period, count(*) AS versions,
       arg_min(value, __START_AT) AS first_value, arg_max(value, __START_AT) AS latest_value,
       arg_max(value, __START_AT) - arg_min(value, __START_AT) AS revision,
       bool_or(__END_AT IS NULL) AS is_open
FROM ({HISTORY}) GROUP BY series_id, year, period
"""

VERSION_REVISION_STATS = f"""
WITH f AS ({OBSERVATION_CHANGE_FEED}),
m AS (
  SELECT *, CASE WHEN change_type = 'update' AND NOT isnan(old_value) AND NOT isnan(new_value)
                      AND abs(old_value) != 'Infinity'::DOUBLE AND abs(new_value) != 'Infinity'::DOUBLE
                 THEN abs(new_value - old_value) END AS moved
  FROM f
)
SELECT version, count_if(change_type = 'insert') AS inserts, count_if(change_type = 'update') AS updates,
       count_if(change_type = 'delete') AS deletes,
       count_if(change_type = 'update' AND old_value IS DISTINCT FROM new_value) AS value_revisions,
       avg(moved) AS mean_abs_revision, max(moved) AS max_abs_revision
FROM m GROUP BY version
"""

REVISION_BY_RELEASE_AGE = f"""
WITH h AS ({HISTORY}),
vers AS (SELECT version, ROW_NUMBER() OVER (ORDER BY version) AS vi
         FROM (SELECT DISTINCT version FROM ({SNAPSHOTS}))),
k AS (
  SELECT h.*, v.vi,
         MIN(v.vi) OVER (PARTITION BY series_id, year, period) AS first_vi,
         FIRST_VALUE(value) OVER (PARTITION BY series_id, year, period ORDER BY __START_AT) AS first_value
  FROM h JOIN vers v ON v.version = h.__START_AT
),
m AS (
  SELECT vi - first_vi AS age, value, first_value,
         CASE WHEN NOT isnan(value) AND NOT isnan(first_value) AND abs(value) != 'Infinity'::DOUBLE
                   AND abs(first_value) != 'Infinity'::DOUBLE THEN abs(value - first_value) END AS moved
  FROM k
)
SELECT CAST(age AS INTEGER) AS age, count(*) AS rows,
       count_if(value IS DISTINCT FROM first_value) AS value_revisions,
       avg(moved) AS mean_abs_revision, max(moved) AS max_abs_revision
FROM m WHERE age >= 1 GROUP BY age
"""

RELEASE_COMPLETENESS = f"""
WITH c AS ({CLEAN_LINES}),
p AS (
  SELECT version, source_object, count(*) AS lines,
         count(DISTINCT CASE WHEN series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
                             AND value IS NOT NULL THEN {{'s': series_id, 'y': year, 'p': period}} END) AS keys,
         count(DISTINCT CASE WHEN series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
                             AND value IS NOT NULL THEN series_id END) AS series
  FROM c GROUP BY version, source_object
)
SELECT version, source_object, lines, keys, series,
       LAG(version) OVER w AS previous_version, LAG(keys) OVER w AS previous_keys,
       LAG(series) OVER w AS previous_series,
       CASE WHEN LAG(keys) OVER w > 0 THEN keys / LAG(keys) OVER w END AS keys_ratio
FROM p WINDOW w AS (PARTITION BY source_object ORDER BY version)
"""
