"""Small building blocks: casts, de-duplication, lineage, content fingerprints and changes,
landed JSON records and the per-object bronze loader. Inputs are invented."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vintage.operators import manifest as mf
from vintage.operators.quality import clean_strings, dedup_by_key, ordered_report, safe_cast
from vintage.plans.runs import load_bronze
from vintage.sources.payloads import fingerprint_content, read_json_records
from vintage.sources.tables import with_lineage


def test_clean_and_safe_cast(spark):
    df = spark.createDataFrame([(" 12 ", " 1.5 ", "  q01 ", "\t x "), ("1.5", "NaN", "", None),
                                ("+7", "-", "Q05", " ")], "a string, b string, p string, t string")
    cleaned = clean_strings(df, ["p", "t"], upper=["p"])
    typed = safe_cast(cleaned, {"a": "int", "b": "double"})
    rows = [tuple(r) for r in typed.collect()]
    assert rows[0][:3] == (12, 1.5, "Q01") and rows[0][3] == "\t x"
    assert rows[1][0] is None and rows[1][1] != rows[1][1] and rows[1][2] is None and rows[1][3] is None
    assert rows[2][:3] == (7, None, "Q05") and rows[2][3] is None


def test_dedup_by_key_prefers_given_order(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("j", 2, "c")], "k string, n int, v string")
    got = {r.k: r.v for r in dedup_by_key(df, ["k"], [F.col("n").desc()]).collect()}
    assert got == {"k": "b", "j": "c"}
    assert dedup_by_key(df, ["k"]).count() == 2
    assert [r.k for r in ordered_report(df.select("k").distinct(), ["k"]).collect()] == ["j", "k"]


def test_lineage_columns(spark, scratch):
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/t")
    named = with_lineage(spark.read.parquet(f"{scratch}/t"), "obj", "raw/obj/v=1/obj").first()
    assert (named._source_object, named._source_file) == ("obj", "raw/obj/v=1/obj")
    by_file = with_lineage(spark.read.parquet(f"{scratch}/t")).first()
    assert by_file._source_file.endswith(".parquet") and by_file._source_object is None


def test_content_fingerprint_and_changes(spark):
    # Made-up downloads and manifest rows.
    objects = spark.createDataFrame([("a", b"abc", 3), ("b", b"hello", 5)],
                                    "source_object string, content binary, listed_size long")
    fp = {r.source_object: r for r in fingerprint_content(objects, expected_size_col="listed_size").collect()}
    assert fp["a"].content_size == 3
    assert fp["a"].content_hash == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    truncated = spark.createDataFrame([("c", b"ab", 3)], objects.schema)
    with pytest.raises(Exception, match="size differs"):
        fingerprint_content(truncated, expected_size_col="listed_size").collect()
    manifest = spark.createDataFrame(
        [("px_files", "a", fp["a"].content_hash), ("px_files", "b", "old")],
        "source_name string, source_object string, content_hash string")
    changed = {r.source_object: r.content_changed
               for r in mf.content_changes(fingerprint_content(objects), manifest).collect()}
    assert changed == {"a": False, "b": True}


def test_read_landed_json_records(spark, scratch):
    Path(f"{scratch}/p1.json").write_text('{"data": [{"Nation": "X", "Nation ID": "n", "Year": "2020", '
                                          '"Population": 5}, {"Nation": "Y", "Year": 2021}]}')
    Path(f"{scratch}/p2.json").write_text('{"error": "none"}')
    rows = sorted((Path(r._source_file).name, r.record_index, r.nation, r.year, r.population)
                  for r in read_json_records(spark, [f"{scratch}/p1.json", f"{scratch}/p2.json"]).collect())
    assert rows == [("p1.json", 0, "X", 2020, 5), ("p1.json", 1, "Y", 2021, None)]


def test_load_bronze_registers_one_table_per_object(spark, scratch):
    root = Path(scratch)
    for obj, body in [("pr.series", "Series ID\tSector Code\nPRS1\t01\n"), ("pr.data.1.X", "Series ID\tYear\nPRS1\t2020\n")]:
        (root / "raw/px" / obj / "v=1").mkdir(parents=True)
        (root / "raw/px" / obj / "v=1" / obj).write_text(body)
    names = mf.bronze_table_names(spark.createDataFrame(
        [("pr.series", "raw/px/pr.series/v=1/pr.series"), ("pr.data.1.X", "raw/px/pr.data.1.X/v=1/pr.data.1.X")],
        "source_object string, volume_path string"))
    tables = load_bronze(spark, names, scratch)
    assert set(tables) == {"px_pr_series_raw", "px_pr_data_1_x_raw"}
    assert spark.table("px_pr_series_raw").columns == ["_source_file", "series_id", "sector_code"]
    assert spark.table("px_pr_data_1_x_raw").first().year == "2020"
