"""Analysis and audits against plain Python, and the cases in which they must fail or hold still.
All values here are made up for the tests."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from vintage.operators import audits, intervals, movements, releases, scd2
from vintage.operators import observations as obs
from vintage.plans import analysis, audits as audit_plan, history
from vintage.sources.store import TableStore

CURRENT = "series_id string, year int, period string, value double, footnote_codes string"


def _series(spark, **values):
    """Quarterly values from 2010 on, by series; None leaves a quarter out."""
    rows = [(name, 2010 + i // 4, f"Q0{i % 4 + 1}", v, None) for name, series in values.items() for i, v in enumerate(series) if v is not None]
    return spark.createDataFrame(rows, CURRENT)


def _time(hours):
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def test_only_jumps_are_suspect(spark):
    steady = [round(0.1 * i, 3) for i in range(60)]
    jump = [*steady[:30], 99.5, *steady[31:]]
    current = _series(spark, steady=steady, flat=[7.0] * 20, jump=jump, gap=[1.0, None, 50.0, None], nan=[1.0, float("nan"), 2.0, 3.0])
    got = [(r.series_id, r.year, r.period, r.change, r.median_change, r.spread) for r in movements.suspect_observations(current).orderBy("year", "period").collect()]
    assert got == [("jump", 2017, "Q03", 96.6, 0.1, 0.0), ("jump", 2017, "Q04", -96.4, 0.1, 0.0)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_last_year(spark, data_root, folder_name):
    rows = analysis.forecast_quarters(spark, str(data_root / folder_name)).collect()
    error = {name: statistics.median(abs(r[name] - r.actual) for r in rows) for name in ("forecast", "baseline")}
    assert len(rows) > 50 and error["forecast"] <= 0.9 * error["baseline"]


def test_forecasts_use_earlier_years_only(spark):
    past = [float(i % 4) + i / 10 for i in range(20)]
    rows = {}
    for last in ([5.0] * 4, [9e9, -1.0, 0.0, 3.0]):
        current = _series(spark, a=past + last, short=[None] * 19 + [2.5] + last, new=[None] * 20 + last)
        rows[last[0]] = {(r.series_id, r.period): (r.forecast, r.baseline) for r in movements.forecast_quarters(current, 2015).collect()}
    assert rows[5.0] == rows[9e9] and set(rows[5.0]) == {("a", f"Q0{q}") for q in range(1, 5)} | {("short", "Q04")}
    assert rows[5.0]["short", "Q04"] == (2.5, 2.5)


def test_every_index_series_is_rebased_or_explained(spark):
    current = _series(spark, a=[50.0, 50.0, 100.0, 200.0, 300.0], zero=[1.0, -1.0, 0.0, 0.0], part=[1.0, 2.0, None, 3.0], other=[1.0] * 4)
    wanted = spark.createDataFrame([("a",), ("zero",), ("part",), ("none",)], "series_id string")
    rows = movements.rebase(current, wanted, 2010).collect()
    assert [r.rebased_value for r in sorted(rows, key=lambda r: (r.year or 0, r.period or "")) if r.series_id == "a"] == [50.0, 50.0, 100.0, 200.0, 300.0]
    assert {(r.series_id, r.reason) for r in rows if r.rebased_value is None} == {
        ("zero", "base year mean is zero"), ("part", "base year incomplete"), ("none", "no quarterly observations")}


def test_seasons_are_removed(spark):
    wave = [10.0 + [3, -1, -2, 0][i % 4] for i in range(24)]
    got = movements.seasonally_adjust(_series(spark, wave=wave, flat=[0.1] * 12, short=[1.0] * 5),
                                      spark.createDataFrame([("wave",), ("flat",), ("short",)], "series_id string")).collect()
    assert {(r.series_id, round(r.adjusted_value, 9)) for r in got} == {("wave", 10.0), ("flat", 0.1)}
    assert all(r.adjusted_value == r.value for r in got if r.series_id == "flat")


def test_best_year_changes_equal_every_version_computed_afresh(spark):
    pick, versions, rows = random.Random(4), [_time(24 * i) for i in range(6)], []
    for version in versions:
        for name in "abcdefgh":
            for year in range(2000, 2004):
                if pick.random() < 0.6:
                    rows += [(version, name, year, f"Q0{q}", pick.choice([1.0, 2.0, 2.5, float("nan") if name == "h" else 0.1]), None) for q in (1, 2)]
    snapshots = spark.createDataFrame(rows, "version timestamp, " + CURRENT)
    got = releases.best_year_changes(scd2.backfill(snapshots, versions, obs.KEY, obs.TRACKED)).collect()
    best = {}
    for version, name in {(r[0], r[1]) for r in rows}:
        sums = {y: sum(r[4] for r in rows if r[:3] == (version, name, y)) for y in {r[2] for r in rows if r[:2] == (version, name)}}
        best[version, name] = max(sums, key=lambda y: (sums[y] != sums[y], round(sums[y], 6) if sums[y] == sums[y] else 0, y))
    want = {(now, name, best.get((before, name)), best.get((now, name))) for before, now in zip(versions, versions[1:]) for name in "abcdefgh"}
    found = {(r.version.astimezone(dt.timezone.utc), r.series_id, r.previous_best_year, r.best_year) for r in got}
    assert found == {w for w in want if w[2] != w[3]} and len(found) > 10
    assert {r.change for r in got} == {"moved", "new", "gone"}


def test_lost_line_fails_the_refresh(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/pr_data_lines.parquet")
    run = history.refresh_history(spark, lines, scratch)
    rejected = TableStore(spark, scratch).write(audit_plan.obs_plan.rejected_lines(lines), "rejected")
    audits.assert_balanced(audits.reconcile(lines, rejected, run.snapshots, run.history))
    for part in (rejected, run.history):
        lost = part.limit(part.count() - 1)
        layers = (lost, run.snapshots, run.history) if part is rejected else (rejected, run.snapshots, lost)
        with pytest.raises(audits.UnbalancedError):
            audits.assert_balanced(audits.reconcile(lines, *layers))
    with pytest.raises(audits.UnbalancedError):
        audits.assert_balanced(audits.reconcile(lines, rejected, run.snapshots.limit(run.snapshots.count() - 1), run.history))


def test_lines_are_counted_in_groups(spark):
    names = "source_file string, version timestamp, line_no int, series_id string, year string, period string, value string, footnote_codes string"
    random.seed(4)
    rows = [(f"f{random.randrange(2)}", _time(0), random.choice([None, *range(-70, 400)]), "PRS1", "2020", "Q01", random.choice("1-"), None)
            for _ in range(3000)]
    got = audits.line_groups(spark.createDataFrame(rows, names)).collect()
    assert len(got) <= 2 * (2 + 7 + 1)
    assert sum(r.copies for r in got) == 3000
    assert sum(r.lines for r in got) == len({(r[0], r[2]) for r in rows})
    assert sum(r.passes for r in got) == len({(r[0], r[2]) for r in rows if r[6] == "1"})


def test_declared_spans_of_any_length(spark):
    series = spark.createDataFrame([("a", -10 ** 9, 10 ** 9), ("b", 2011, 2009), ("c", None, 2010), ("d", 2010, 2010)], "series_id string, begin_year int, end_year int")
    got = {r[0]: tuple(r)[3:] for r in audits.metadata_span(series, _series(spark, a=[1.0] * 8, b=[1.0] * 8, c=[1.0] * 8)).collect()}
    assert got == {"a": (2010, 2011, 0, 0, 2 * 10 ** 9 - 1), "b": (2010, 2011, 1, 2, 0), "c": (2010, 2011, None, 1, None), "d": (None, None, 0, 0, 1)}


def test_missing_codes_are_no_subtotals(spark):
    series = spark.createDataFrame([("a", "1", None, "x"), ("b", "1", "m", "x"), ("c", None, "m", None)],
                                   "series_id string, sector_code string, measure_code string, duration_code string")
    rows = audits.coverage_with_subtotals(series, _series(spark, a=[1.0] * 3, z=[1.0])).collect()
    for level in audits.COVERAGE_LEVELS:
        at = [r for r in rows if r.level == level]
        assert [sum(r[name] for r in at) for name in ("declared_series", "observed_series", "observations")] == [3, 2, 4]
    assert [tuple(r)[1:7] for r in rows if r.level == "sector" and r.sector_code is None] == [(None, None, None, 1, 1, 1)]


def test_points_in_short_and_endless_intervals(spark):
    pick = random.Random(5)
    starts = [pick.choice([0, 5, 100, 99999]) + pick.random() for _ in range(150)]
    spans = [(i, _time(s), None if i % 9 == 0 else _time(s + pick.choice([0, 1e-9, 0.001, 3, 5000, 90000]))) for i, s in enumerate(starts)]
    points = [(i, _time(pick.choice([0, 5, 100, 99999, 10 ** 6]) + pick.random())) for i in range(100)] + [(100, spans[4][1]), (101, spans[5][2])]
    got = intervals.join_points(spark.createDataFrame([*points, (102, None)], "point int, at timestamp"), "at",
                                spark.createDataFrame([*spans, (999, None, None)], "span int, a timestamp, b timestamp"), "a", "b")
    want = sorted((p, s) for p, at in points for s, a, b in spans if a <= at and (b is None or at < b))
    assert sorted((r.point, r.span) for r in got.collect()) == want and len(want) > 1000


def test_overlap_of_publications(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.01/pr_data_lines.parquet")
    latest = lines.agg(F.max("version")).first()[0]
    whole, parts = TableStore(spark, f"{scratch}/a"), TableStore(spark, f"{scratch}/b")
    got = releases.key_overlap(audit_plan.add_publications(whole, lines)).collect()
    late = F.col("version") == F.lit(latest)
    audit_plan.add_publications(parts, lines.filter(~late | (F.col("line_no") % 2 == 0)))
    in_steps = releases.key_overlap(audit_plan.add_publications(parts, lines.filter(late))).collect()
    keys = {}
    for r in obs.snapshot(lines).select("version", *obs.KEY).collect():
        keys.setdefault(r.version, set()).add(tuple(r)[1:])
    assert len(got) == len(in_steps) == len(keys) * (len(keys) - 1) // 2
    for r in [*got, *in_steps]:
        a, b = keys[r.earlier_version], keys[r.later_version]
        assert abs(r.shared_keys - len(a & b)) <= 0.05 * len(a | b) and abs(r.all_keys - len(a | b)) <= 0.05 * len(a | b)
