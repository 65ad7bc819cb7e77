-- One series and one quarter across years with that year's population (NULL when none),
-- recomputed from the current observations as an independent check of the slice view.
SELECT o.series_id, o.year, o.period, o.value, p.population
FROM {current} AS o
LEFT JOIN {yearly} AS p ON o.year = p.year
WHERE o.series_id = {series_id} AND o.period = {period}
