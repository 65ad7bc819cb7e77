"""A backfill of many versions sorts the rows of its keys once."""

import datetime as dt

from vintage.operators import observations as obs
from vintage.operators import scd2

V1, V2 = dt.datetime(2025, 3, 6), dt.datetime(2025, 6, 5)


def test_a_backfill_sorts_its_rows_once(spark):
    rows = spark.createDataFrame([(V1, "a", 2020, "Q01", 1.0, None), (V2, "a", 2020, "Q01", 2.0, None)],
                                 "version timestamp, series_id string, year int, period string, value double, footnote_codes string")
    history = scd2.backfill(rows, [V1, V2], obs.KEY, obs.TRACKED)
    assert [(r.value, r[scd2.END] is None) for r in history.orderBy(scd2.START).collect()] == [(1.0, False), (2.0, True)]
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("Sort [") == 1
