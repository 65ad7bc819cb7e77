"""Running counts of files take the latest totals without joining the files."""

import datetime as dt

from pyspark.sql import DataFrame

from vintage.streaming.line_counts import FileCounts


def test_later_totals_replace_earlier_ones(spark, scratch, monkeypatch):
    day, late = dt.datetime(2025, 3, 6), dt.datetime(2025, 4, 6)
    schema = "version timestamp, source_file string, lines bigint, landed_at timestamp"
    counts = FileCounts(spark, scratch)
    monkeypatch.setattr(DataFrame, "join", None)
    counts.process_batch(spark.createDataFrame([(day, "a", 2, day), (day, "b", 1, day)], schema), 0)
    for _ in range(2):  # a replayed batch changes nothing
        counts.process_batch(spark.createDataFrame([(day, "a", 5, late), (day, "c", 4, day)], schema), 1)
    assert [tuple(r)[1:] for r in counts.report().collect()] == [(10, 3, 1)]
