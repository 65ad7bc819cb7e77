"""DuckDB statements of what the code-list, period, series and population jobs return, over
the input tables registered as views under their names; used to test the jobs."""

_LIST_UNION = " UNION ALL ".join(
    f"SELECT '{name}' AS list, NULLIF(trim({code}, ' '), '') AS code, NULLIF(trim({text}, ' '), '') AS text FROM {table}"
    for name, table, code, text in [
        ("sector", "pr_sector", "sector_code", "sector_name"),
        ("measure", "pr_measure", "measure_code", "measure_text"),
        ("class", "pr_class", "class_code", "class_text"),
        ("duration", "pr_duration", "duration_code", "duration_text"),
        ("seasonal", "pr_seasonal", "seasonal_code", "seasonal_text"),
        ("footnote", "pr_footnote", "footnote_code", "footnote_text"),
    ])

CURATE_LOOKUPS = f"""
SELECT list, code, min(text) AS text FROM ({_LIST_UNION}) WHERE code IS NOT NULL GROUP BY list, code
"""

CURATE_PERIODS = """
WITH c AS (SELECT upper(NULLIF(trim(period, ' '), '')) AS period, NULLIF(trim(period_abbr, ' '), '') AS period_abbr,
                  NULLIF(trim(period_name, ' '), '') AS period_name FROM pr_period)
SELECT period, period_abbr, period_name FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY period ORDER BY period_abbr ASC NULLS LAST,
                                                        period_name ASC NULLS LAST) AS rn
  FROM c WHERE period IS NOT NULL AND period_name IS NOT NULL
) WHERE rn = 1
"""

_INT = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"

CLEAN_SERIES = f"""
SELECT NULLIF(trim(series_id, ' '), '') AS series_id, NULLIF(trim(sector_code, ' '), '') AS sector_code,
       NULLIF(trim(class_code, ' '), '') AS class_code, NULLIF(trim(measure_code, ' '), '') AS measure_code,
       NULLIF(trim(duration_code, ' '), '') AS duration_code, NULLIF(trim(seasonal, ' '), '') AS seasonal_code,
       CASE WHEN NULLIF(trim(base_year, ' '), '') IS NULL OR trim(base_year, ' ') = '-' THEN NULL
            ELSE CAST(trim(base_year, ' ') AS INTEGER) END AS base_year,
       NULLIF(trim(footnote_codes, ' '), '') AS footnote_codes,
       {_INT.format(c="begin_year")} AS begin_year, upper(NULLIF(trim(begin_period, ' '), '')) AS begin_period,
       {_INT.format(c="end_year")} AS end_year, upper(NULLIF(trim(end_period, ' '), '')) AS end_period
FROM pr_series
"""

_SERIES_ORDER = ", ".join(f'{c} DESC NULLS LAST'
                          for c in ["end_year", "sector_code", "class_code", "measure_code", "duration_code",
                                    "seasonal_code", "base_year", "footnote_codes", "begin_year", "begin_period",
                                    "end_period"])

CURATE_SERIES = f"""
SELECT series_id, sector_code, class_code, measure_code, duration_code, seasonal_code, base_year, footnote_codes,
       begin_year, begin_period, end_year, end_period FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY {_SERIES_ORDER}) AS rn
  FROM ({CLEAN_SERIES}) WHERE series_id IS NOT NULL AND sector_code IS NOT NULL AND measure_code IS NOT NULL
) WHERE rn = 1
"""

ENRICHED_SERIES = f"""
WITH s AS ({CURATE_SERIES}), l AS ({CURATE_LOOKUPS})
SELECT s.series_id, s.sector_code, se.text AS sector_name, s.measure_code, me.text AS measure_text,
       s.class_code, cl.text AS class_text, s.duration_code, du.text AS duration_text,
       s.seasonal_code, sa.text AS seasonal_text,
       concat_ws(' | ', se.text, me.text, cl.text) AS series_label
FROM s
LEFT JOIN l se ON se.list = 'sector' AND se.code = s.sector_code
LEFT JOIN l me ON me.list = 'measure' AND me.code = s.measure_code
LEFT JOIN l cl ON cl.list = 'class' AND cl.code = s.class_code
LEFT JOIN l du ON du.list = 'duration' AND du.code = s.duration_code
LEFT JOIN l sa ON sa.list = 'seasonal' AND sa.code = s.seasonal_code
"""

ORPHAN_CODES = f"""
WITH s AS ({CURATE_SERIES}), l AS ({CURATE_LOOKUPS}),
used AS (
  SELECT 'sector' AS list, sector_code AS code, series_id FROM s
  UNION ALL SELECT 'measure', measure_code, series_id FROM s
  UNION ALL SELECT 'class', class_code, series_id FROM s
  UNION ALL SELECT 'duration', duration_code, series_id FROM s
  UNION ALL SELECT 'seasonal', seasonal_code, series_id FROM s
)
SELECT u.list, u.code, count(DISTINCT u.series_id) AS series
FROM used u WHERE u.code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM l WHERE l.list = u.list AND l.code = u.code)
GROUP BY u.list, u.code
"""

SERIES_LABEL_COLLISIONS = f"""
SELECT series_label, count(*) AS series, min(series_id) AS first_series_id
FROM ({ENRICHED_SERIES}) GROUP BY series_label HAVING count(*) >= 2
"""

#: Payload records of every fetch: one row per element of a top-level ``data`` array.
_NUM = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) "
        "WHEN TRY_CAST(trim({c}) AS DECIMAL(38,6)) = floor(TRY_CAST(trim({c}) AS DECIMAL(38,6))) "
        "THEN TRY_CAST(TRY_CAST(trim({c}) AS DECIMAL(38,6)) AS {t}) END")

PARSE_POPULATION_RECORDS = f"""
WITH p AS (
  SELECT fetch_id, fetched_at, payload FROM population_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'
),
r AS (
  SELECT fetch_id, fetched_at, CAST(i AS INTEGER) AS record_index,
         json_extract(payload, '$.data[' || i || ']') AS rec
  FROM p, range(0, CAST(json_array_length(payload, '$.data') AS BIGINT)) t(i)
)
SELECT fetch_id, record_index,
       json_extract_string(rec, '$.Nation') AS nation,
       json_extract_string(rec, '$."Nation ID"') AS nation_id,
       {_NUM.format(c="json_extract_string(rec, '$.Year')", t="INTEGER")} AS year,
       {_NUM.format(c="json_extract_string(rec, '$.Population')", t="BIGINT")} AS population
FROM r
"""

_LATEST_RECORDS = f"""
SELECT r.*, NULLIF(trim(r.nation, ' '), '') AS c_nation, NULLIF(trim(r.nation_id, ' '), '') AS c_nation_id
FROM ({PARSE_POPULATION_RECORDS}) r
WHERE r.fetch_id = (
  SELECT fetch_id FROM population_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'
  ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
"""

_CURATED_POPULATION = f"""
SELECT nation, year, nation_id, population, record_index FROM (
  SELECT c_nation AS nation, year, c_nation_id AS nation_id, population, record_index,
         ROW_NUMBER() OVER (PARTITION BY c_nation, year ORDER BY record_index) AS rn
  FROM ({_LATEST_RECORDS})
  WHERE c_nation IS NOT NULL AND year IS NOT NULL AND population IS NOT NULL AND population > 0
) WHERE rn = 1
"""

CURATE_POPULATION = f"SELECT nation, year, nation_id, population FROM ({_CURATED_POPULATION})"

US_POPULATION_YEARLY = f"""
SELECT nation, nation_id, year, population FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY record_index) AS rn
  FROM ({_CURATED_POPULATION}) WHERE lower(nation) = 'united states'
) WHERE rn = 1
"""

US_POPULATION_STATS = f"""
SELECT CAST(min(year) AS INTEGER) AS start_year, CAST(max(year) AS INTEGER) AS end_year,
       count(*) AS number_of_years, avg(CAST(population AS DOUBLE)) AS mean_population,
       stddev_samp(CAST(population AS DOUBLE)) AS stddev_population
FROM ({US_POPULATION_YEARLY}) WHERE year BETWEEN 2013 AND 2018
"""

PAYLOAD_ENVELOPE_CHECK = """
SELECT fetch_id, has_data,
       CASE WHEN has_data AND json_type(payload, '$.data') = 'ARRAY'
            THEN CAST(json_array_length(payload, '$.data') AS INTEGER) END AS record_count
FROM (SELECT fetch_id, payload,
             coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT'
                      AND list_contains(json_keys(payload), 'data'), false) AS has_data
      FROM population_payloads)
"""

PAYLOAD_FINGERPRINT = """
SELECT fetch_id, CAST(octet_length(encode(payload)) AS BIGINT) AS byte_size, sha256(payload) AS sha256
FROM population_payloads
"""

REFERENCE_EXPECTATIONS = f"""
WITH per AS (SELECT upper(NULLIF(trim(period, ' '), '')) AS period, NULLIF(trim(period_name, ' '), '') AS period_name
             FROM pr_period),
l AS ({_LIST_UNION}),
s AS ({CLEAN_SERIES}),
pop AS (SELECT c_nation AS nation, year, population FROM ({_LATEST_RECORDS})),
counts AS (
  SELECT 'period' AS dataset, 'period_not_null' AS rule, 'drop' AS action, count_if(period IS NOT NULL) AS passed, count(*) AS n FROM per
  UNION ALL SELECT 'period', 'period_name_not_null', 'drop', count_if(period_name IS NOT NULL), count(*) FROM per
  UNION ALL SELECT 'period', 'period_code_well_formed', 'warn', count_if(coalesce(regexp_full_match(period, '[A-Z][0-9]{{2}}'), false)), count(*) FROM per
  UNION ALL SELECT list, list || '_code_not_null', 'drop', count_if(code IS NOT NULL), count(*) FROM l GROUP BY list
  UNION ALL SELECT 'series', 'series_id_not_null', 'drop', count_if(series_id IS NOT NULL), count(*) FROM s
  UNION ALL SELECT 'series', 'sector_code_not_null', 'drop', count_if(sector_code IS NOT NULL), count(*) FROM s
  UNION ALL SELECT 'series', 'measure_code_not_null', 'drop', count_if(measure_code IS NOT NULL), count(*) FROM s
  UNION ALL SELECT 'series', 'series_id_looks_like_pr', 'warn', count_if(coalesce(starts_with(series_id, 'PR'), false)), count(*) FROM s
  UNION ALL SELECT 'population', 'nation_not_null', 'drop', count_if(nation IS NOT NULL), count(*) FROM pop
  UNION ALL SELECT 'population', 'year_not_null', 'drop', count_if(year IS NOT NULL), count(*) FROM pop
  UNION ALL SELECT 'population', 'population_not_null', 'drop', count_if(population IS NOT NULL), count(*) FROM pop
  UNION ALL SELECT 'population', 'population_positive', 'drop', count_if(coalesce(population > 0, false)), count(*) FROM pop
  UNION ALL SELECT 'population', 'year_in_plausible_range', 'warn', count_if(coalesce(year BETWEEN 1900 AND 2027, false)), count(*) FROM pop
)
SELECT dataset, rule, action, CAST(passed AS BIGINT) AS passed, CAST(n - passed AS BIGINT) AS failed FROM counts
"""
