"""Jobs whose result no single SQL statement states, checked against brute-force versions
computed in Python over the same (small) tables."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from vintage.operators import observations as obs
from vintage.plans import gold, history, monitoring, population, reference
from vintage.sources.payloads import canonical_groups, canonical_json


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_approx_distinct_within_five_percent(spark, folder):
    est = {r.version: r for r in monitoring.approx_distinct_keys_per_version(spark, folder).collect()}
    exact = obs.snapshot(spark.read.parquet(f"{folder}/pr_data_lines.parquet")).groupBy("version").agg(
        F.count_distinct("series_id").alias("s"), F.count(F.lit(1)).alias("k")).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert abs(est[r.version].series_estimate - r.s) <= 0.05 * r.s
        assert abs(est[r.version].key_estimate - r.k) <= 0.05 * r.k


def test_approx_quantiles_within_rank_tolerance(spark, folder):
    current = history.current_observations(spark, folder)
    series = reference.curate_series(spark, folder).select("series_id", "measure_code")
    groups = {}
    for r in current.join(series, "series_id").collect():
        if not math.isnan(r.value):
            groups.setdefault(r.measure_code, []).append(r.value)
    got = {r.measure_code: r for r in monitoring.approx_value_quantiles_by_measure(spark, folder).collect()}
    assert set(got) == set(groups)
    for code, values in groups.items():
        values.sort()
        n = len(values)
        assert got[code].n == n
        for q, v in ((0.25, got[code].p25), (0.5, got[code].p50), (0.75, got[code].p75)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - math.ceil(q * n)) for rank in ranks) <= 0.01 * n + 1


def _payloads(spark, folder):
    return sorted(spark.read.parquet(f"{folder}/population_payloads.parquet").collect(),
                  key=lambda r: (r.fetched_at, r.fetch_id))


def _parsed(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def test_canonical_groups_match_json_equality(spark, folder):
    rows = sorted(_payloads(spark, folder), key=lambda r: r.fetch_id)
    expected = {}
    for r in rows:
        p = _parsed(r.payload)
        same = [o.fetch_id for o in rows if p is not None and _parsed(o.payload) == p]
        expected[r.fetch_id] = min(same) if same else r.fetch_id
    got = {r.fetch_id: r.canonical_group for r in population.payload_canonical_groups(spark, folder).collect()}
    assert got == expected


def test_history_invariants_are_zero(spark, folder):
    assert tuple(history.history_invariants(spark, folder).first()) == (0, 0, 0, 0, 0)


def test_parity_detects_planted_difference(spark, folder):
    r = gold.parity_detects_difference(spark, folder).first()
    assert (r.primary_minus_alternate, r.alternate_minus_primary, r.status) == (1, 2, "FAIL")


def test_validation_passes(spark, folder):
    assert {r.status for r in gold.run_validation(spark, folder).collect()} == {"PASS"}


def test_json_numbers_are_equal_only_by_value(spark):
    """Made-up payloads, each group with other values than the rest."""
    groups = [["0", "-0.0", "0e5"], ["1e-20", "0.1E-19"], ["1.5", "15e-1", "1.50"], ["1.23456789e-12"], ["1.23456788e-12"], ["100", "1e2", "1E+2"],
              ["1e60", "10e59"], ["12345678901234567890.5"], ["12345678901234567890.25"], ["100000000000000000001e-1"], ["1e19"], ['"1"'], ['"n1"'], ['"1e2"'],
              ["[1,2]"], ['{"b": 1.0, "a": "\\u00e9"}', '{"a":"é","b":1}'], ["01"], ["1."], ["[1 2]"], ['{"a":1"'], ["-"]]
    rows = [(f"{i}", text) for i, group in enumerate(groups) for text in group]
    payloads = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "fetch_id bigint, payload string")
    got = {r.fetch_id: r.canonical_group for r in canonical_groups(payloads).collect()}
    first = {}
    assert got == {i: first.setdefault(group, i) for i, (group, _) in enumerate(rows)}
    texts = payloads.select(canonical_json("payload").alias("text")).filter("text IS NOT NULL").collect()
    assert len(texts) == len(rows) - 5 and all(json.loads(r.text) is not None for r in texts)
