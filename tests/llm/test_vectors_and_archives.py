"""Neighbour search against all products; archives by an exact round trip."""

import base64
import gzip
import hashlib
import io
import json
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vintage.llm import neighbours, web_archive


def test_recall_against_all_products(spark):
    random = np.random.default_rng(8)
    centres = random.standard_normal((30, 24))
    points = (centres[random.integers(0, 30, 1500)] + 0.5 * random.standard_normal((1500, 24))).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(20000, None), (20001, [0.0] * 24), (20002, [float("nan")] * 24), (20003, [1.0]), (20004, [None] + [1.0] * 23), (7, rows[7][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = {}
    for r in neighbours.search(vectors, vectors.filter("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    exact = points.astype(float) @ points.astype(float).T
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        found.sort()
        assert [k for k, *_ in found] == list(range(1, 11)) and all(abs(s - exact[q, v]) < 1e-9 and v != q for _, v, s in found)
        order = [v for v in np.argsort(-exact[q]) if v != q][:10]
        hits += len(set(order) & {v for _, v, _ in found})
    assert hits / (10 * len(got)) >= 0.9


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall_on_given_tables(spark, data_root, size):
    vectors = spark.read.parquet(f"{data_root}/{size}/embeddings.parquet")
    kept = vectors.filter(neighbours.usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("e")).toPandas()
    ids, points = kept["vec_id"].to_numpy(), np.stack(kept["e"]).astype(float)
    asked = np.flatnonzero(ids % 20 == 0)
    products = points[asked] @ points.T
    products[np.arange(len(asked)), asked] = -np.inf
    expected = {(int(ids[q]), int(v)) for q, row in zip(asked, products) for v in ids[np.lexsort((ids, -row))[:20]]}
    got = {(r.query_id, r.vec_id) for r in neighbours.search(vectors, vectors.filter("vec_id % 20 = 0")).collect()}
    assert len(got) == len(expected) and len(got & expected) >= 0.9 * len(expected)


def test_few_vectors_and_none(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<double>")
    got = neighbours.search(vectors, vectors.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(1, 1), (2, 2)]
    assert neighbours.search(vectors.limit(0), vectors).count() == 0


def test_pages_come_back_from_archives(spark, scratch):
    rows = [(1, "http://a/é x", "<p>ä</p>"), (2, "http://b", "<p>ä</p>"), (3, None, None), (4, "u", ""), (5, "u", "x" * 100_000), (5, "u", "x" * 100_000),
            (None, "u", "<p>ä</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = web_archive.archive_pages(pages, f"{scratch}/archives").collect()
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    kinds = sorted((str(r.name), r.record_type, str(r.refers_to)) for r in got)
    assert kinds == [("1", "response", "None"), ("2", "revisit", "1"), ("3", "response", "None"), ("4", "revisit", "3"),
                     ("5", "response", "None"), ("5", "revisit", "5"), ("None", "revisit", "1")]
    html = {str(k): t for k, _, t in rows}
    assert all(r.payload_digest == digest(html[str(r.name)]) and r.payload_bytes == len((html[str(r.name)] or "").encode()) for r in got)
    assert all(bytes(r.payload) == (html[str(r.name)] or "").encode() for r in got if r.record_type == "response")
    assert web_archive.archive_pages(pages.limit(0), f"{scratch}/none").count() == 0


def test_records_are_read_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "_NEAR", 20_000)
    random = np.random.default_rng(1)
    pages = spark.createDataFrame([(i, "u", random.bytes(4000).hex()) for i in range(200)], "page_id bigint, url string, html string")
    records = web_archive.archive_pages(pages.coalesce(1), f"{scratch}/archives")
    assert len({r[0] for r in records.select(F.spark_partition_id()).collect()}) > 4 and records.count() == 200


def test_compressed_records_and_64_bit_directories(spark, scratch):
    record = web_archive._record(9, "http://c", b"hello", None, False, "2024-01-01T00:00:00Z")
    packed, out = gzip.compress(record), io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        with z.open("archive/x.warc.gz", "w", force_zip64=True) as member:
            member.write(packed)
        z.writestr("indexes/index.cdxj", "c 2024 " + json.dumps({"filename": "x.warc.gz", "offset": "0", "length": str(len(packed))}) + "\n")
    with open(f"{scratch}/a.wacz", "wb") as file:
        file.write(out.getvalue())
    packages = spark.createDataFrame([(f"{scratch}/a.wacz",)], "path string")
    assert [(r.name, bytes(r.payload)) for r in web_archive.read_records(web_archive.list_records(packages)).collect()] == [("9", b"hello")]
    # A directory whose 32-bit fields are full, as in packages over 4 GB.
    import struct
    name, local = b"archive/big", struct.pack("<4s22xHH", b"PK\x03\x04", 11, 0) + b"archive/big"
    extra = struct.pack("<HHQQQ", 1, 24, 5, 5, 0)
    entry = struct.pack("<4s16xIIHHH8xI", b"PK\x01\x02", *[0xFFFFFFFF] * 2, 11, len(extra), 0, 0xFFFFFFFF) + name + extra
    at = len(local) + 5
    end64 = struct.pack("<4s28xQQQ", b"PK\x06\x06", 1, len(entry), at)
    data = local + b"bytes" + entry + end64 + struct.pack("<4s4xQ4x", b"PK\x06\x07", at + len(entry))
    data += struct.pack("<4s6xHIIH", b"PK\x05\x06", 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    assert web_archive.members(pa.BufferReader(data)) == [web_archive.Member("archive/big", 0, len(local), 5)]
