"""Ingestion: API fetch decisions and the manifest row, directory change types and the
manifest they produce, landing of raw files, the tab-separated reader, and a resumed
end-to-end refresh."""

from __future__ import annotations

import datetime as dt
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from vintage.operators import manifest as mf
from vintage.plans.downloads import land_downloads
from vintage.plans.runs import ingest_directory, refresh_all
from vintage.sources.store import TableStore
from vintage.sources.tsv import read_tsv

MANIFEST_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in mf.MANIFEST_SCHEMA.fields)
T0 = dt.datetime(2025, 1, 1, 6, 0)


def manifest_row(name, obj, **kw):
    row = dict(source_name=name, source_object=obj, source_url=f"https://example.invalid/{obj}",
               source_modified_dt=None, source_size=None, content_hash=None, volume_path=None, status="active",
               first_seen_dt=T0, last_seen_dt=T0, ingested_dt=T0, landing_dir="raw")
    row.update(kw)
    return tuple(row[c] for c in mf.MANIFEST_COLUMNS)


def canonical_hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_directory_change_types_and_manifest(spark, scratch):
    run = dt.datetime(2025, 3, 7, 8, 31)
    html = """<pre>
 3/6/2025  8:30 AM   10 <A HREF="/n">new.obj</A><br>
 3/6/2025  8:30 AM   20 <A HREF="/r">back.obj</A><br>
 3/6/2025  8:30 AM   31 <A HREF="/c">changed.obj</A><br>
 3/6/2025  8:30 AM   40 <A HREF="/s">same.obj</A><br>
 3/6/2025  8:30 AM   55 <A HREF="/t">touched.obj</A><br></pre>"""
    pages = spark.createDataFrame([(1, run, "https://example.invalid/", html)],
                                  "page_id long, crawled_at timestamp, base_url string, html string")
    m = dt.datetime(2025, 3, 6, 8, 30)
    manifest = spark.createDataFrame([
        manifest_row("px_files", "back.obj", status="removed", source_modified_dt=m, source_size=20, content_hash="h"),
        manifest_row("px_files", "changed.obj", source_modified_dt=m, source_size=30, content_hash="old"),
        manifest_row("px_files", "same.obj", source_modified_dt=m, source_size=40, content_hash="s"),
        manifest_row("px_files", "touched.obj", source_modified_dt=m, source_size=50,
                     content_hash=hashlib.sha256(b"touched").hexdigest(), volume_path="old/path"),
        manifest_row("px_files", "gone.obj", source_modified_dt=m, source_size=60),
        manifest_row("px_files", "long.gone", status="removed"),
        manifest_row("population_api", "population.json"),
    ], MANIFEST_DDL)
    # Made-up bytes served for the objects that need a download.
    downloads = spark.createDataFrame([("new.obj", b"new", 3), ("back.obj", b"back", None), ("changed.obj", b"changed", 7),
                                       ("touched.obj", b"touched", 7)], "source_object string, content binary, listed_size bigint")
    out = ingest_directory(spark, pages, manifest, downloads, f"{scratch}/dir")
    kinds = {r.source_object: r.change_type for r in out["changes"].collect()}
    assert kinds == {"new.obj": "new", "back.obj": "reactivated", "changed.obj": "changed_candidate",
                     "same.obj": "unchanged", "touched.obj": "changed_candidate", "gone.obj": "removed",
                     "long.gone": "already_removed"}
    rows = {r.source_object: r for r in out["manifest"].collect()}
    assert len(rows) == 8
    assert rows["new.obj"].first_seen_dt == run and rows["new.obj"].volume_path.endswith("/new.obj")
    assert rows["back.obj"].status == "active" and rows["back.obj"].first_seen_dt == T0
    assert rows["back.obj"].ingested_dt == run
    assert rows["changed.obj"].content_hash == hashlib.sha256(b"changed").hexdigest()
    assert rows["touched.obj"].volume_path == "old/path" and rows["touched.obj"].ingested_dt == T0
    assert rows["touched.obj"].last_seen_dt == run and rows["touched.obj"].source_size == 55
    assert rows["same.obj"].last_seen_dt == run and rows["same.obj"].content_hash == "s"
    assert rows["gone.obj"].status == "removed" and rows["gone.obj"].last_seen_dt == T0
    assert rows["long.gone"].last_seen_dt == T0
    landed = {r.file_path for r in out["landed"].collect()}
    assert len(landed) == 3 and all(Path(f"{scratch}/dir/landing/{p}").exists() for p in landed)


def test_truncated_download_fails_the_ingestion(spark, scratch):
    html = '3/6/2025  8:30 AM   10 <A HREF="/n">new.obj</A>'
    pages = spark.createDataFrame([(1, T0, "https://example.invalid/", html)], "page_id long, crawled_at timestamp, base_url string, html string")
    downloads = spark.createDataFrame([("new.obj", b"cut", 10)], "source_object string, content binary, listed_size bigint")
    with pytest.raises(Exception, match="size differs from the listing"):
        ingest_directory(spark, pages, spark.createDataFrame([], MANIFEST_DDL), downloads, scratch)


def test_downloads_land_when_complete_and_changed(spark, scratch):
    # Made-up downloads: complete, cut short, same again, changed, back to the first, size unknown.
    texts = [("é1", 3), ("é", 3), ("é1", 3), ("two", 3), ("é1", 3), ("é1", None)]
    rows = [(i, "a", T0 + dt.timedelta(microseconds=i), size, text) for i, (text, size) in enumerate(texts)]
    table = spark.createDataFrame(rows, "download_id bigint, source_object string, requested_at timestamp, listed_size bigint, content string")
    got = {r.download_id: r for r in land_downloads(spark, table, scratch).collect()}
    assert [got[i].outcome for i in range(6)] == ["landed", "rejected", "unchanged", "landed", "landed", "unchanged"]
    for i in (0, 3, 4):
        assert Path(f"{scratch}/landing/{got[i].volume_path}").read_bytes() == texts[i][0].encode()
    assert [r.download_id for r in TableStore(spark, scratch).read("quarantine").collect()] == [1]


def test_tsv_reader_normalises_headers(spark, scratch):
    Path(f"{scratch}/f1").write_text("Series ID  \t Year\tPERIOD\tExtra Col\nPRS1  \t2020\t\tx\n")
    df = read_tsv(spark, [f"{scratch}/f1"], root=scratch, columns=["series_id", "year", "period"])
    assert df.columns == ["_source_file", "series_id", "year", "period"]
    assert [tuple(r) for r in df.collect()] == [("f1", "PRS1  ", "2020", None)]
    Path(f"{scratch}/f2").write_text("a-b\tA B\n1\t2\n")
    with pytest.raises(ValueError, match="normalise"):
        read_tsv(spark, [f"{scratch}/f2"])


def test_end_to_end_refresh_resumes(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    first = {(r.layer, r.object): r.rows for r in refresh_all(spark, folder, f"{scratch}/run").collect()}
    states = sorted(p.name for p in Path(f"{scratch}/run/observations/history").iterdir())
    second = {(r.layer, r.object): r.rows for r in refresh_all(spark, folder, f"{scratch}/run").collect()}
    assert first == second
    assert sorted(p.name for p in Path(f"{scratch}/run/observations/history").iterdir()) == states
    assert first[("gold", "best_year")] > 0 and first[("view", "v_us_population_stats")] == 1
    assert spark.table("v_best_year").filter(F.col("best_year").isNull()).count() == 0
