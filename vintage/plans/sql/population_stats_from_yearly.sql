-- Mean and sample standard deviation of the yearly population over an inclusive range of
-- years, recomputed in SQL as an independent check of the published statistics view.
SELECT
  CAST(MIN(year) AS INT) AS start_year,
  CAST(MAX(year) AS INT) AS end_year,
  COUNT(*) AS number_of_years,
  AVG(CAST(population AS DOUBLE)) AS mean_population,
  STDDEV_SAMP(CAST(population AS DOUBLE)) AS stddev_population
FROM {yearly}
WHERE year BETWEEN {start_year} AND {end_year}
