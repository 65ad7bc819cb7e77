-- The year with the greatest sum of quarterly values, per series, from the open history rows.
-- A second way to the stored best-year table: the greatest sum is found first, then the
-- latest year that reaches it. Whole thousandths are added as integers where a value has
-- no finer part, so that the order of addition can't matter.
WITH sums AS (
  SELECT
    series_id AS series,
    year AS y,
    sum(CASE WHEN abs(value) < 1e12 THEN CAST(round(value * 1000) AS DECIMAL(28, 0)) ELSE 0 END) AS thousandths,
    sum(CASE WHEN abs(value) < 1e12 THEN value - round(value * 1000) / 1000 ELSE value END) AS rest,
    count(DISTINCT period) AS quarters
  FROM {history}
  WHERE __END_AT IS NULL AND period LIKE 'Q0_' AND period BETWEEN 'Q01' AND 'Q04' AND value IS NOT NULL
  GROUP BY series_id, year
),
totals AS (
  SELECT series, y, quarters, CAST(thousandths / 1000 AS DOUBLE) + rest AS total FROM sums
),
greatest_total AS (
  SELECT series, max(total) AS total FROM totals GROUP BY series
)
SELECT
  t.series AS series_id,
  max(t.y) AS best_year,
  max(t.total) AS best_year_value,
  max_by(t.quarters, t.y) AS quarter_count
FROM totals t JOIN greatest_total g ON t.series = g.series AND t.total = g.total
WHERE t.y IS NOT NULL
GROUP BY t.series
