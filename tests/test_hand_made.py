"""Hand-made cases: small invented inputs with known answers, for the cleaning rules, the
three questions, Type 2 history, the listing parser, payloads and the guards."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.operators import analytics as an
from vintage.operators import manifest as mf
from vintage.operators import observations as obs
from vintage.operators import population as pop_ops
from vintage.operators import reference as ref
from vintage.operators import scd2
from vintage.operators.parity import ParityFailure, assert_all_pass, parity
from vintage.operators.quality import DuplicateKeyError, require_columns
from vintage.plans.gold import planted_parity
from vintage.sources import payloads as pl

UTC = dt.timezone.utc
V1 = dt.datetime(2025, 3, 6, 8, 30, tzinfo=UTC)
V2 = dt.datetime(2025, 6, 5, 8, 30, tzinfo=UTC)
V3 = dt.datetime(2025, 9, 4, 8, 30, tzinfo=UTC)

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("source_object", T.StringType()),
    T.StructField("version", T.TimestampType()), T.StructField("landed_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("series_id", T.StringType()),
    T.StructField("year", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("footnote_codes", T.StringType()),
])


def lines_df(spark, rows, version=V1):
    """Landed lines from (series_id, year, period, value, footnote) tuples; invented values."""
    data = [("raw/px/pr.data.9.Test/v=1/pr.data.9.Test", "pr.data.9.Test", version, version, i + 2, *r)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, LINE_SCHEMA)


# Twelve observation lines covering the cleaning rules and the three questions (values invented).
OBSERVATION_ROWS = [
    ("PRS00000001  ", "2019", "Q01", "1.5", ""),
    ("PRS00000001", "2019", "Q02", "2.5", ""),
    ("PRS00000001", "2019", "Q05", "100", ""),
    ("PRS00000001", "2020", "q01", "  4.0", ""),
    ("PRS00000001", "2021", "Q01", "-", ""),
    ("PRS00000002", "2019", "Q01", "-1.0", ""),
    ("PRS00000002", "2019", "Q01", "-1.0", ""),
    ("PRS00000002", "2020", "Q01", "-3.0", ""),
    ("PRS00000003", "2019", "Q05", "7.0", ""),
    ("XYZ00000004", "1899", "Q01", "2.0", ""),
    ("  ", "2019", "Q01", "9.0", ""),
    ("PRS00000001", "abcd", "Q01", "9.0", ""),
]


def current_of(spark, rows):
    snap = obs.snapshot(lines_df(spark, rows))
    return snap.drop("version")


def test_snapshot_cleaning_and_dedup(spark):
    snap = obs.snapshot(lines_df(spark, OBSERVATION_ROWS))
    got = sorted((r.series_id, r.year, r.period, r.value) for r in snap.collect())
    assert got == [
        ("PRS00000001", 2019, "Q01", 1.5), ("PRS00000001", 2019, "Q02", 2.5), ("PRS00000001", 2019, "Q05", 100.0),
        ("PRS00000001", 2020, "Q01", 4.0), ("PRS00000002", 2019, "Q01", -1.0), ("PRS00000002", 2020, "Q01", -3.0),
        ("PRS00000003", 2019, "Q05", 7.0), ("XYZ00000004", 1899, "Q01", 2.0),
    ]


def test_best_year_tie_negative_and_q05_only(spark):
    yearly = an.yearly_sums(current_of(spark, OBSERVATION_ROWS)).withColumn("series_label", F.lit(None).cast("string"))
    got = sorted((r.series_id, r.best_year, r.best_year_value, r.quarter_count)
                 for r in an.best_year(yearly).collect())
    assert got == [("PRS00000001", 2020, 4.0, 1), ("PRS00000002", 2019, -1.0, 1), ("XYZ00000004", 1899, 2.0, 1)]


def test_nan_ranks_above_numbers_and_exact_sums(spark):
    rows = [("PRS1", "2019", "Q01", "0.1", ""), ("PRS1", "2019", "Q02", "0.2", ""),
            ("PRS1", "2020", "Q01", "0.3", ""),
            ("PRS2", "2019", "Q01", "NaN", ""), ("PRS2", "2020", "Q01", "5", "")]
    yearly = an.yearly_sums(current_of(spark, rows)).withColumn("series_label", F.lit(None).cast("string"))
    best = {r.series_id: (r.best_year, r.best_year_value) for r in an.best_year(yearly).collect()}
    # 0.1 + 0.2 equals 0.3 exactly, so the later year wins the tie.
    assert best["PRS1"] == (2020, 0.3)
    assert best["PRS2"][0] == 2019


def test_population_questions(spark):
    records = spark.createDataFrame(
        [(1, 0, "United States", "N1", 2018, 100), (1, 1, "United States", "N1", 2019, 110),
         (1, 2, "UNITED STATES", "N1", 2019, 999), (1, 3, "United States", "N1", 2021, 120),
         (1, 4, "Other", "N2", 2019, 5)],
        "fetch_id long, record_index int, nation string, nation_id string, year int, population long")
    curated = pop_ops.curate_population(pop_ops.clean_records(records), keep_index=True)
    yearly = pop_ops.population_yearly(curated)
    assert sorted((r.year, r.population) for r in yearly.collect()) == [(2018, 100), (2019, 110), (2021, 120)]
    stats = pop_ops.population_stats(yearly, 2018, 2021).first()
    assert (stats.start_year, stats.end_year, stats.number_of_years) == (2018, 2021, 3)
    assert stats.mean_population == pytest.approx(110.0) and stats.stddev_population == pytest.approx(10.0)
    analysis = an.join_population(current_of(spark, OBSERVATION_ROWS), yearly)
    sl = an.series_period_slice(analysis, "PRS00000001", "Q01")
    assert sorted((r.year, r.value, r.population) for r in sl.collect()) == [(2019, 1.5, 110), (2020, 4.0, None)]


def test_population_stats_on_no_rows(spark):
    empty = spark.createDataFrame([], "nation string, nation_id string, year int, population long")
    r = pop_ops.population_stats(empty).first()
    assert (r.start_year, r.end_year, r.number_of_years, r.mean_population, r.stddev_population) == \
        (None, None, 0, None, None)


def test_valid_line_wins_over_invalid_duplicate(spark):
    rows = [("PRS1", "2019", "Q01", "-", ""), ("PRS1", "2019", "Q01", "3.5", "")]
    assert [r.value for r in obs.snapshot(lines_df(spark, rows)).collect()] == [3.5]


# Type 2 history --------------------------------------------------------------------------

HISTORY_CASES = {
    # key: (version 1, version 2, version 3) as (value, footnote) or None when absent
    "steady": ((1.0, None), (1.0, None), (1.0, None)),
    "revised": ((1.5, None), (1.7, None), (1.5, None)),
    "footnoted": ((1.0, None), (1.0, "R"), (1.0, "R")),
    "late": (None, (1.0, None), (1.0, None)),
    "deleted": ((1.0, None), None, None),
    "returning": ((1.0, None), None, (1.0, None)),
}
SNAP_SCHEMA = "series_id string, year int, period string, value double, footnote_codes string"


def _snapshot(spark, i):
    rows = [(k, 2020, "Q01", v[i][0], v[i][1]) for k, v in HISTORY_CASES.items() if v[i] is not None]
    return spark.createDataFrame(rows, SNAP_SCHEMA)


def _empty_history(spark):
    return spark.createDataFrame([], SNAP_SCHEMA + ", __START_AT timestamp, __END_AT timestamp")


def _apply_all(spark, versions=(V1, V2, V3)):
    h, applied = _empty_history(spark), []
    for i, v in enumerate(versions):
        nxt = scd2.apply_snapshot(h, _snapshot(spark, i), v, obs.KEY, obs.TRACKED, applied)
        if nxt is not None:
            h, applied = nxt.cache(), [*applied, v]
    return h, applied


def utc(d):
    """A collected (local, naive) or given (aware) timestamp as naive UTC."""
    return None if d is None else d.astimezone(UTC).replace(tzinfo=None)


def test_scd2_transitions(spark):
    h, _ = _apply_all(spark)
    got = {}
    for r in h.collect():
        got.setdefault(r.series_id, []).append((utc(r["__START_AT"]), utc(r["__END_AT"])))
    expected = {
        "steady": [(V1, None)], "revised": [(V1, V2), (V2, V3), (V3, None)], "footnoted": [(V1, V2), (V2, None)],
        "late": [(V2, None)], "deleted": [(V1, V2)], "returning": [(V1, V2), (V3, None)],
    }
    assert len(h.collect()) == sum(len(v) for v in expected.values())
    for key, ivs in expected.items():
        assert sorted(got[key], key=lambda x: x[0]) == [(utc(s), utc(e)) for s, e in ivs], key


def test_scd2_replay_and_order_guards(spark):
    h, applied = _apply_all(spark)
    assert scd2.apply_snapshot(h, _snapshot(spark, 2), V3, obs.KEY, obs.TRACKED, applied) is None
    with pytest.raises(scd2.VersionOrderError):
        scd2.apply_snapshot(h, _snapshot(spark, 2), dt.datetime(2025, 7, 1, tzinfo=UTC), obs.KEY, obs.TRACKED, applied)


def test_scd2_rejects_repeated_key(spark):
    snap = _snapshot(spark, 0)
    doubled = snap.unionByName(snap.limit(1))
    with pytest.raises(Exception, match="repeats key"):
        scd2.merge_snapshot(_empty_history(spark), doubled, V1, obs.KEY, obs.TRACKED).collect()


def test_invariants_zero_and_change_feed(spark):
    h, _ = _apply_all(spark)
    inv = scd2.invariant_counts(h, _snapshot(spark, 2), obs.KEY, obs.TRACKED).first()
    assert tuple(inv) == (0, 0, 0, 0, 0)
    feed = {(r.series_id, r.change_type) for r in scd2.change_feed(h, obs.KEY, obs.TRACKED).collect()}
    assert ("revised", "update") in feed and ("deleted", "delete") in feed and ("returning", "insert") in feed
    assert ("steady", "update") not in feed


def test_overlap_count_detects_broken_history(spark):
    bad = spark.createDataFrame(
        [("k", 2020, "Q01", 1.0, None, dt.datetime(2025, 1, 1), None),
         ("k", 2020, "Q01", 2.0, None, dt.datetime(2025, 2, 1), None),
         ("k", 2020, "Q01", 3.0, None, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1))],
        SNAP_SCHEMA + ", __START_AT timestamp, __END_AT timestamp")
    inv = scd2.invariant_counts(bad, bad.limit(0).drop("__START_AT", "__END_AT"), obs.KEY, obs.TRACKED).first()
    assert inv.keys_with_several_open == 1 and inv.overlapping_pairs == 1 and inv.empty_intervals == 1


# Listing, payloads, code lists --------------------------------------------------------------

INDEX_HTML = """<pre><A HREF="/pub/">[To Parent Directory]</A><br><br>
 3/6/2025  8:30 AM          102 <A HREF="/pub/pr.class">pr.class</A><br>
12/11/2024 12:05 PM           7 <A HREF="/pub/pr.txt">pr.txt</A><br>
 3/6/2025  8:30 AM  &lt;dir&gt; <A HREF="/pub/old/">old</A><br>
 1/2/2025 12:15 AM     5 <A HREF="/pub/pr.x">pr.x</A><br></pre>"""


def test_json_canonical_hash_ignores_key_order_and_layout(spark):
    payloads = spark.createDataFrame(
        [(1, '{"data": [{"Year": 2019, "Nation": "X"}], "source": []}'),
         (2, '{\n "source": [],\n "data": [ {"Nation": "X", "Year": 2019} ]\n}'),
         (3, '{"data": [{"Year": "2019", "Nation": "X"}]}'),
         (4, "not json")], "fetch_id long, payload string")
    groups = {r.fetch_id: r.canonical_group for r in pl.canonical_groups(payloads).collect()}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 4}
    env = {r.fetch_id: (r.has_data, r.record_count) for r in pl.envelope_check(payloads).collect()}
    assert env[1] == (True, 1) and env[4] == (False, None)
    recs = {(r.fetch_id, r.year) for r in pl.parse_records(payloads).collect()}
    assert recs == {(1, 2019), (2, 2019), (3, 2019)}


def test_series_label_empty_when_lookups_miss(spark):
    series = ref.curate_series(ref.clean_series(spark.createDataFrame(
        [("PRS1", "99", "9", "M", "D", "S", "-", "", "2000", "q01", "2020", "Q04")],
        "series_id string, sector_code string, class_code string, measure_code string, duration_code string, "
        "seasonal string, base_year string, footnote_codes string, begin_year string, begin_period string, "
        "end_year string, end_period string")))
    lookups = spark.createDataFrame([("sector", "01", "Sector one")], "list string, code string, text string")
    enriched = ref.enrich_series(series, lookups).first()
    assert enriched.series_label == "" and enriched.sector_name is None


def test_unreadable_base_year_fails(spark):
    raw = spark.createDataFrame(
        [("PRS1", "01", "9", "M", "D", "S", "abc", "", "2000", "Q01", "2020", "Q04")],
        "series_id string, sector_code string, class_code string, measure_code string, duration_code string, "
        "seasonal string, base_year string, footnote_codes string, begin_year string, begin_period string, "
        "end_year string, end_period string")
    with pytest.raises(Exception, match="unreadable base_year"):
        ref.curate_series(ref.clean_series(raw)).collect()


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("a",)], "series_id string")
    with pytest.raises(ValueError, match="year"):
        require_columns(df, ["series_id", "year"], "lines")


# Parity and manifest ------------------------------------------------------------------------

def test_parity_counts_multisets(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",)], "x string")
    b = spark.createDataFrame([("a",), ("b",), ("b",)], "x string")
    r = parity("t", a, b).first()
    assert (r.primary_minus_alternate, r.alternate_minus_primary, r.status) == (1, 1, "FAIL")
    with pytest.raises(ParityFailure):
        assert_all_pass(parity("t", a, b))
    assert parity("t", a, a).first().status == "PASS"


def test_planted_parity(spark):
    best = spark.createDataFrame([("S1", 2000, 1.0, 4), ("S2", 2001, 2.0, 4), ("S3", 2002, 3.0, 3)],
                                 "series_id string, best_year int, best_year_value double, quarter_count long")
    r = planted_parity(spark, best).first()
    assert (r.primary_minus_alternate, r.alternate_minus_primary, r.status) == (1, 2, "FAIL")
    empty = planted_parity(spark, best.limit(0)).first()
    assert (empty.primary_minus_alternate, empty.alternate_minus_primary, empty.status) == (0, 0, "PASS")


def test_upsert_rejects_repeated_key_and_keeps_first_seen(spark):
    target = spark.createDataFrame(
        [("s", "a", dt.datetime(2020, 1, 1), "old"), ("s", "b", dt.datetime(2020, 1, 1), "old")],
        "source_name string, source_object string, first_seen_dt timestamp, content_hash string")
    updates = spark.createDataFrame([("s", "a", dt.datetime(2025, 1, 1), None), ("s", "c", dt.datetime(2025, 1, 1), "n")],
                                    target.schema)
    out = {r.source_object: r for r in mf.upsert_preserving(target, updates).collect()}
    assert out["a"].first_seen_dt == dt.datetime(2020, 1, 1) and out["a"].content_hash is None
    assert out["c"].first_seen_dt == dt.datetime(2025, 1, 1) and out["b"].content_hash == "old"
    with pytest.raises(DuplicateKeyError):
        mf.upsert(target, updates.unionByName(updates))
    assert mf.upsert(target, updates.limit(0)).count() == 2


def test_rule_counts_observed_during_write(spark, data_root, scratch):
    from vintage.plans import observations as obs_plan
    from vintage.sources.store import TableStore
    folder = str(data_root / "odd")
    store = TableStore(spark, scratch)
    obs_plan.curate_observation_snapshots(spark, folder, store)
    observed = {(r.rule, r.passed, r.failed) for r in store.read("observation_expectations").collect()}
    per_version = obs_plan.observation_expectations_job(spark, folder)
    totals = {(r.rule, r.passed, r.failed) for r in per_version.groupBy("rule")
              .agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed")).collect()}
    assert observed == totals
