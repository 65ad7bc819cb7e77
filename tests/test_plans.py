"""Plan shapes that matter at scale: pruned scans, no Python in hot paths, no cartesian
products, a group limit for the best year, broadcasts only of bounded sides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vintage.operators import analytics as an
from vintage.operators import observations as obs
from vintage.operators import scd2
from vintage.plans import history as hist
from vintage.plans import observations as obs_plan
from vintage.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_scan_reads_only_needed_columns(spark, data_root):
    lines = Tables(spark, str(data_root / "sf0.001")).lines()
    plan = plan_of(obs_plan.observation_snapshots(lines))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    read = scan[scan.index("[") + 1:scan.index("]")]
    assert sorted(c.split("#")[0] for c in read.split(",")) == sorted(["version", *obs.REQUIRED])
    assert not any(n in plan for n in PYTHON_NODES)


def test_best_year_limits_each_group(spark, data_root):
    lines = Tables(spark, str(data_root / "sf0.001")).lines()
    current = obs.snapshot(lines).drop("version")
    yearly = an.yearly_sums(current).withColumn("series_label", F.lit(None).cast("string"))
    plan = plan_of(an.best_year(yearly))
    assert "WindowGroupLimit" in plan
    assert not any(n in plan for n in PYTHON_NODES + PAIR_NODES)


def test_history_merge_has_no_pairs_or_python(spark, data_root):
    lines = Tables(spark, str(data_root / "sf0.001")).lines()
    snap = obs.snapshot(lines)
    empty = spark.createDataFrame([], "series_id string, year int, period string, value double, "
                                      "footnote_codes string, __START_AT timestamp, __END_AT timestamp")
    v = dt.datetime(2025, 3, 6, 8, 30, tzinfo=dt.timezone.utc)
    merged = scd2.merge_snapshot(empty, snap.drop("version"), v, obs.KEY, obs.TRACKED)
    plan = plan_of(merged)
    assert not any(n in plan for n in PYTHON_NODES + PAIR_NODES)


def test_population_join_broadcasts_the_yearly_side(spark, data_root):
    lines = Tables(spark, str(data_root / "sf0.001")).lines()
    current = obs.snapshot(lines).drop("version")
    pop = spark.createDataFrame([(2019, 100)], "year int, population long")
    plan = plan_of(an.join_population(current, pop))
    assert "BroadcastHashJoin" in plan


def test_more_lines_make_more_tasks_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(obs, "LINES_PER_TASK", 5)
    old, new = (dt.datetime(2025, month, 6, tzinfo=dt.timezone.utc) for month in (3, 6))
    for years in (10, 40):
        rows = [(v, "PRS1", str(2000 + y), "Q01", str(value), None) for y in range(years) for v, value in ((old, 9), (new, 1), (new, 2))]
        lines = spark.createDataFrame(rows, "version timestamp, series_id string, year string, period string, value string, footnote_codes string")
        current = hist.current_snapshot(lines)
        assert current.rdd.getNumPartitions() == 2 * years / 5
        assert sorted((r.year, r.value) for r in current.collect()) == [(2000 + y, 2.0) for y in range(years)]


def test_annual_averages_are_checked_in_tasks_of_one_size(spark, monkeypatch):
    monkeypatch.setattr(obs, "LINES_PER_TASK", 5)
    version = dt.datetime(2025, 6, 6, tzinfo=dt.timezone.utc)
    for years in (3, 11):
        rows = [(version, "PRS1", str(2000 + y), f"Q0{q}", str(q), None) for y in range(years) for q in range(1, 6)]
        lines = spark.createDataFrame(rows, "version timestamp, series_id string, year string, period string, value string, footnote_codes string")
        checked = an.annual_average_consistency(hist.current_snapshot(lines))
        assert f", {years}), REPARTITION_BY_NUM" in plan_of(checked)
        assert sorted(tuple(r) for r in checked.collect()) == [("PRS1", 2000 + y, 5.0, 2.5, 2.5) for y in range(years)]


def test_bronze_lines_are_sorted_in_tasks_of_one_size(spark, monkeypatch):
    monkeypatch.setattr(obs, "LINES_PER_TASK", 5)
    version = dt.datetime(2025, 6, 6, tzinfo=dt.timezone.utc)
    for count in (10, 40):
        rows = [("a/1", "a", version, n, "PRS1", "2020", "Q01", str(n), None) for n in range(count)] * 2
        lines = spark.createDataFrame(rows, "source_file string, source_object string, version timestamp, line_no int, series_id string, "
                                            "year string, period string, value string, footnote_codes string")
        bronze = obs_plan.latest_file_lines(lines)
        assert bronze.rdd.getNumPartitions() == 2 * count / 5
        assert sorted(r.line_no for r in bronze.collect()) == list(range(count))
