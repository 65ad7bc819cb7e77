"""Tables of downloaded files, against plain Python."""

import datetime as dt
import hashlib
import re
import threading

import pytest

from vintage.plans.downloads import cold_start_manifest_job, load_latest_files
from vintage.sources.tables import read_table

SCHEMA = "download_id bigint, source_object string, requested_at timestamp, listed_size bigint, content string"


def test_profiles_equal_reading_by_hand(spark, data_root, scratch):
    downloads = read_table(spark, str(data_root / "sf0.001"), "object_downloads")
    latest = {}
    for r in sorted(downloads.collect(), key=lambda r: r.requested_at):
        if r.listed_size in (None, len(r.content.encode())):
            latest[r.source_object] = r.content
    slug = lambda text: re.sub("[^a-z0-9]+", "_", text.lower()).strip("_")
    expected = {}
    for name, text in latest.items():
        header, *lines = [line.removesuffix("\r").split("\t") for line in text.removesuffix("\n").split("\n")]
        for i, column in enumerate(map(slug, header)):
            values = [line[i] for line in lines if len(line) > i and line[i]]
            if column:
                expected[f"px_{slug(name)}_raw", column] = (name, i + 1, len(lines), len(values), min(values, default=None), max(values, default=None))
    got = {(r[0], r[1]): tuple(r)[2:] for r in load_latest_files(spark, downloads, scratch).collect()}
    assert got == expected
    reader = spark.newSession()
    for name, text in latest.items():
        assert reader.table(f"bronze.px_{slug(name)}_raw").count() == text.removesuffix("\n").count("\n")


def test_file_with_only_a_header_is_an_empty_table(spark, scratch):
    rows = [(1, "only", dt.datetime(2025, 1, 1), None, "Code\tText"), (2, "full", dt.datetime(2025, 1, 1), None, "Code\tText\n1\t\n")]
    load_latest_files(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    reader = spark.newSession()
    assert reader.table("bronze.px_only_raw").columns == ["code", "text"] and reader.table("bronze.px_only_raw").count() == 0
    assert [tuple(r) for r in reader.table("bronze.px_full_raw").collect()] == [("1", None)]


def test_first_manifest_follows_the_runs(spark, data_root):
    folder = str(data_root / "odd")
    want = {}
    for r in sorted(read_table(spark, folder, "object_downloads").collect(), key=lambda r: (r.requested_at, r.download_id)):
        if r.listed_size not in (None, len(r.content.encode())):
            continue
        digest, row = hashlib.sha256(r.content.encode()).hexdigest(), want.setdefault(r.source_object, {"first": r.requested_at})
        if row.get("hash") != digest:
            row.update(hash=digest, size=len(r.content.encode()), landed=r.requested_at)
        row.update(seen=r.requested_at, url=r.source_url, modified=r.source_modified_dt)
    rows = cold_start_manifest_job(spark, folder).collect()
    got = {r.source_object: {"first": r.first_seen_dt, "hash": r.content_hash, "size": r.source_size, "landed": r.ingested_dt, "seen": r.last_seen_dt,
                             "url": r.source_url, "modified": r.source_modified_dt} for r in rows if r.source_name == "px_files"}
    assert got == want
    api = [r for r in rows if r.source_name == "population_api"]
    assert [(r.source_object, r.status, r.landing_dir, r.source_modified_dt) for r in api] == [("population.json", "active", "raw", None)]
    assert len(rows) == len(want) + 1 and api[0].first_seen_dt <= api[0].ingested_dt <= api[0].last_seen_dt


def test_columns_of_one_name_fail(spark, scratch):
    rows = spark.createDataFrame([(1, "a", dt.datetime(2025, 1, 1), None, "Col A\tcol_a\n1\t2\n")], SCHEMA)
    with pytest.raises(Exception, match="two header names become one in a"):
        load_latest_files(spark, rows, scratch)


def test_tables_are_registered_side_by_side(spark, scratch, monkeypatch):
    rows = [(i, f"file {i}", dt.datetime(2025, 1, 1), None, f"Code\tText {i % 2}\n{i}\tx\n") for i in range(4)]
    together, sql = threading.Barrier(4, timeout=60), type(spark).sql

    def waiting(session, query, *args, **kwargs):
        if "VIEW" in query:
            together.wait()  # fails unless all four are on their way
        return sql(session, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", waiting)
    load_latest_files(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert [spark.table(f"bronze.px_file_{i}_raw").first()[0] for i in range(4)] == ["0", "1", "2", "3"]


def test_naming_a_file_runs_no_job(spark, tmp_path):
    def jobs(files):
        rows = [(i, f"same {i}", dt.datetime(2025, 1, 1), None, f"Code\tText\n{i}\tx\n") for i in range(files)]
        before = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()
        load_latest_files(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path / str(files)))
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs() - before

    assert jobs(12) < jobs(2) + 5
