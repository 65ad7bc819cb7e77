"""Type 2 history against a brute-force model, on random snapshot sequences, and the
streaming history against the batch one when an old version's file arrives late."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vintage.operators import observations as obs
from vintage.operators import scd2
from vintage.plans.history import refresh_history
from vintage.sources.history_store import HistoryStore, as_utc

UTC = dt.timezone.utc
SNAP_SCHEMA = "series_id string, year int, period string, value double, footnote_codes string"
VERSIONS = [dt.datetime(2025, m, 1, tzinfo=UTC) for m in (1, 4, 7, 10)]

# A cell is absent (None) or a (value, footnote) pair; NaN and NULL footnotes included.
cell = st.one_of(st.none(), st.tuples(st.sampled_from([1.0, 2.0, float("nan"), -0.5]),
                                      st.sampled_from([None, "P", "R"])))
snapshots = st.lists(st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), cell, max_size=4),
                     min_size=1, max_size=4)


def _same(x, y):
    return (x[0] == y[0] or (math.isnan(x[0]) and math.isnan(y[0]))) and x[1] == y[1]


def brute_force(seq):
    """Type 2 history by hand: dict of open rows, list of closed rows."""
    open_rows, closed = {}, []
    for version, snap in zip(VERSIONS, seq):
        present = {k: v for k, v in snap.items() if v is not None}
        for k in list(open_rows):
            val, start = open_rows[k]
            if k not in present or not _same(val, present[k]):
                closed.append((k, val, start, version))
                del open_rows[k]
        for k, val in present.items():
            if k not in open_rows:
                open_rows[k] = (val, version)
    rows = closed + [(k, val, start, None) for k, (val, start) in open_rows.items()]
    return sorted(_key(k, val, s, e) for k, val, s, e in rows)


def _key(k, val, start, end):
    v = "NaN" if math.isnan(val[0]) else val[0]
    return (k, str(v), str(val[1]), as_utc(start).isoformat(), as_utc(end).isoformat() if end else "")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(seq=snapshots)
def test_history_matches_brute_force(spark, seq):
    history = spark.createDataFrame([], SNAP_SCHEMA + ", __START_AT timestamp, __END_AT timestamp")
    applied = []
    for version, snap in zip(VERSIONS, seq):
        rows = [(k, 2020, "Q01", v[0], v[1]) for k, v in snap.items() if v is not None]
        nxt = scd2.apply_snapshot(history, spark.createDataFrame(rows, SNAP_SCHEMA), version,
                                  obs.KEY, obs.TRACKED, applied)
        history, applied = nxt.cache(), [*applied, version]
    got = sorted(_key(r.series_id, (r.value, r.footnote_codes), r["__START_AT"], r["__END_AT"])
                 for r in history.collect())
    assert got == brute_force(seq)
    # The one-pass backfill gives the same history.
    snaps = spark.createDataFrame(
        [(v, k, 2020, "Q01", c[0], c[1]) for v, snap in zip(VERSIONS, seq) for k, c in snap.items() if c is not None],
        "version timestamp, " + SNAP_SCHEMA)
    filled = scd2.backfill(snaps, VERSIONS[:len(seq)], obs.KEY, obs.TRACKED)
    assert sorted(_key(r.series_id, (r.value, r.footnote_codes), r["__START_AT"], r["__END_AT"])
                  for r in filled.collect()) == got
    # Replaying the latest version changes nothing.
    assert scd2.apply_snapshot(history, history, VERSIONS[len(seq) - 1], obs.KEY, obs.TRACKED, applied) is None


def test_history_store_resumes_and_appends(spark, scratch):
    store = HistoryStore(spark, f"{scratch}/h")
    rows = [("a", 2020, "Q01", 1.0, None), ("b", 2020, "Q01", 2.0, None)]
    first = scd2.merge_open_rows(store.empty(), spark.createDataFrame(rows, SNAP_SCHEMA), VERSIONS[0],
                                 obs.KEY, obs.TRACKED)
    store.commit_changes(first, [VERSIONS[0]])
    reopened = HistoryStore(spark, f"{scratch}/h")
    open_rows, applied = reopened.load(open_only=True)
    assert applied == [VERSIONS[0]] and open_rows.count() == 2
    second = scd2.merge_open_rows(open_rows, spark.createDataFrame([("a", 2020, "Q01", 1.5, None)], SNAP_SCHEMA),
                                  VERSIONS[1], obs.KEY, obs.TRACKED)
    history = reopened.commit_changes(second, [VERSIONS[0], VERSIONS[1]])
    assert history.count() == 3
    assert history.filter(F.col("__END_AT").isNull()).count() == 1


LINE_SCHEMA = ("source_file string, source_object string, version timestamp, landed_at timestamp, line_no int, "
               "series_id string, year string, period string, value string, footnote_codes string")


def test_versions_arriving_in_any_order_give_one_history(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/pr_data_lines.parquet")
    versions = sorted(r[0] for r in lines.select("version").distinct().collect())
    fresh = refresh_history(spark, lines, f"{scratch}/fresh").history
    for number, order in enumerate([(3, 0, 1, 2), (1, 3, 2, 0)]):
        for step in range(1, 5):
            landed = lines.filter(F.col("version").isin([versions[i] for i in order[:step]]))
            run = refresh_history(spark, landed, f"{scratch}/{number}")
        assert run.history.count() == fresh.count() and run.history.exceptAll(fresh).isEmpty()
