"""Inputs at the edges: huge and tiny values, far years, repeated keys, late lines, first ingests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vintage.functions.numeric import exact_sum
from vintage.operators import analytics, scd2
from vintage.plans import history as hist
from vintage.sources.payloads import canonical_groups, envelope_check
from vintage.sources.tables import Tables

V1, V2 = (dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (3, 6))


def test_sums_of_huge_and_tiny_values(spark):
    sums = {r.k: r.s for r in spark.createDataFrame([("a", 1e40), ("a", 1.0), ("b", 1e-7), ("c", 0.1), ("c", 0.2), ("c", 0.3)], "k string, v double")
            .groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert sums == {"a": 1e40, "b": pytest.approx(1e-7), "c": 0.6}


def test_coverage_of_a_far_year(spark):
    rows = spark.createDataFrame([("s", 1, "Q01", 1.0, None), ("s", 999_999_999, "Q01", 1.0, None)],
                                 "series_id string, year int, period string, value double, footnote_codes string")
    assert analytics.series_coverage(rows).first().missing_quarters == 4 * 999_999_999 - 2


def test_repeated_key_fails_a_first_load(spark):
    rows = spark.createDataFrame([("k", 1.0, V1), ("k", 2.0, V1), ("k", 1.0, V2)], "key string, value double, version timestamp")
    with pytest.raises(Exception, match="repeats key"):
        scd2.backfill(rows, [V1, V2], ["key"], ["value"]).collect()


def test_only_the_latest_version_is_a_replay():
    assert scd2.check_version(V2, [V1, V2]) and not scd2.check_version(V2, [V1])
    with pytest.raises(scd2.VersionOrderError):
        scd2.check_version(V1, [V1, V2])


def test_late_lines_of_an_applied_version_are_picked_up(spark, data_root, scratch):
    lines = Tables(spark, str(data_root / "sf0.001")).lines()
    late = F.pmod(F.xxhash64("source_file"), F.lit(3)) == 0
    hist.refresh_history(spark, lines.filter(~late), f"{scratch}/resumed")
    resumed = hist.refresh_history(spark, lines, f"{scratch}/resumed").history
    fresh = hist.refresh_history(spark, lines, f"{scratch}/fresh").history.select(resumed.columns)
    assert resumed.exceptAll(fresh).isEmpty() and fresh.exceptAll(resumed).isEmpty()


def test_current_snapshot_equals_open_rows(spark, data_root, scratch):
    lines = Tables(spark, str(data_root / "odd")).lines()
    run = hist.refresh_history(spark, lines, scratch)
    current, open_rows = hist.current_snapshot(lines), hist.without_validity(run.store.load(open_only=True)[0])
    assert current.exceptAll(open_rows).isEmpty() and open_rows.exceptAll(current).isEmpty()


def test_records_are_counted_in_arrays_only(spark):
    rows = spark.createDataFrame([(1, '{"data":"[1,2]"}'), (2, '{"data":[1,2]}'), (3, '{"data":null}')], "fetch_id bigint, payload string")
    assert {r.fetch_id: r.record_count for r in envelope_check(rows).collect()} == {1: None, 2: 2, 3: None}


def test_json_numbers_are_equal_by_value(spark):
    texts = ['{"a":1e2}', '{"a":100}', '{"a":1.0E+2}', '{"a":100.0}', '{"a":"1e2"}', '{"a":"100.0"}', '{"a":1e10}', '{"a":10000000000}',
             '{"a":-15e-4,"b":"x\\"1.0"}', '{"b":"x\\"1.0","a":-0.0015}']
    rows = spark.createDataFrame(list(enumerate(texts)), "fetch_id bigint, payload string")
    groups = {r.fetch_id: r.canonical_group for r in canonical_groups(rows).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8}
