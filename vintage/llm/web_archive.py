"""Web archives packaged in ZIP files: writing them, and reading records without extraction.

A package holds a stored WARC member, whose records are compressed one by one, and their index. The reader
parses the central directory, with its ZIP64 forms, to find where the members' bytes begin;
the index then gives every record's place, and tasks read just these ranges. Members of plain
records (``.warc``) are read too; members that are compressed as a whole can't be read in
ranges and raise an error.

Pages with equal content are stored once: the one with the smallest id is a response, the
others are revisits that refer to it. Null ids come last; of rows that repeat id and content
one is the response. Null content is empty. An empty table gives no packages and no records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:%s>"
#: One record is read at a time; so many are handed on together at most, or so many bytes.
_ROWS, _BYTES = 500, 8_000_000
#: Bytes of a package read in one go, and the most that a task should read.
_NEAR, _TASK = 4_000_000, 128_000_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path on it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def _record(page_id: object, url: str | None, content: bytes, first: object, revisit: bool, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(content).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(content)}\r\n\r\n".encode()
    block = http if revisit else http + content
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_ID % page_id}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        lines += [f"WARC-Refers-To: {_ID % first}", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Writes a package for each partition of the pages and returns the packages' ``path`` and
    ``records``, stored beside them. A task that runs again writes a package of its own, so
    read the returned ones and not all files of the folder. Content under ``least_bytes`` is
    always stored."""
    rows = pages.select(F.col(id_col).cast("string").alias("name"), F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("hash", F.sha1(F.encode("html", "UTF-8")))
    rows = rows.withColumn("key", F.coalesce("name", F.lit("")))
    order = F.struct(F.col("id").isNull().alias("none"), "id")
    light = rows.select("hash", "key", "id")
    first = light.groupBy("hash").agg(F.min(order).alias("first"))
    # Contents move once, dealt by content and id, so that one much repeated page spreads.
    known = rows.join(light.select("hash", "key").distinct().join(first, "hash"), ["hash", "key"])
    copy = F.row_number().over(Window.partitionBy("hash", "key").orderBy("url"))
    again = ((F.col("copy") > 1) | ~F.col("id").eqNullSafe(F.col("first.id"))) & (F.octet_length("html") >= least_bytes)
    marked = known.withColumn("copy", copy).select("name", "url", "html", F.col("first.id").cast("string").alias("first"), again.alias("again"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        name, index, at = f"pages-{uuid.uuid4().hex}.wacz", [], 0
        with files.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
                for batch in batches:
                    for page_id, url, html, source, revisit in batch.itertuples(index=False):
                        record = gzip.compress(_record(page_id, url, html.encode(), source, revisit, date), 6, mtime=0)
                        archive.write(record)
                        place = {"filename": "data.warc.gz", "offset": at, "length": len(record)}
                        index.append(f"{quote(url or '-', safe=':/')} {date} {json.dumps(place)}\n")
                        at += len(record)
            package.writestr("indexes/index.cdxj", "".join(index))
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(index)]})

    written = f"{folder}/written.parquet"
    marked.mapInPandas(write, "path string, records bigint").write.parquet(written)
    return pages.sparkSession.read.parquet(written).filter("records > 0")


class Member(NamedTuple):
    name: str
    method: int
    start: int
    size: int


def _at(file, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def members(file) -> list[Member]:
    """The members of a ZIP file, from its central directory: name, compression, and the
    place and size of their bytes."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = _at(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, offset = struct.unpack("<10xHII", tail[end:end + 20])
    locator = _at(file, max(0, tail_at + end - 20), 20)
    if locator[:4] == b"PK\x06\x07":
        count, length, offset = struct.unpack("<32xQQQ", _at(file, struct.unpack("<8xQ4x", locator)[0], 56))
    directory, p, out = _at(file, offset, length), 0, []
    for _ in range(count):
        method, packed, full, n, extra, comment, header = struct.unpack("<10xH8xIIHHH8xI", directory[p:p + 46])
        name, fields = directory[p + 46:p + 46 + n].decode(), directory[p + 46 + n:p + 46 + n + extra]
        while len(fields) >= 4:
            tag, width = struct.unpack("<HH", fields[:4])
            if tag == 1:  # 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack(f"<{width // 8}Q", fields[4:4 + width // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            fields = fields[4 + width:]
        name_size, extra_size = struct.unpack("<26xHH", _at(file, header, 30))
        out.append(Member(name, method, header + 30 + name_size + extra_size, packed))
        p += 46 + n + extra + comment
    return out


def list_records(packages: DataFrame) -> DataFrame:
    """The place of every record in the packages at ``path``: ``path``, ``offset``, ``length``
    and ``packed`` (whether the record is compressed)."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            files, name = _open(path)
            with files.open_input_file(name) as file:
                found = members(file)
                archives = {m.name.rpartition("/")[2]: m for m in found if m.name.startswith("archive/")}
                if bad := [m.name for m in found if m.method and m.name.startswith(("archive/", "indexes/"))]:
                    raise ValueError(f"{path}: {bad[0]} is compressed as a whole")
                for index in (m for m in found if m.name.startswith("indexes/") and m.name.endswith(".cdxj")):
                    lines = _at(file, index.start, index.size).decode().splitlines()
                    entries = [json.loads(line[line.index("{"):]) for line in lines if line]
                    yield pd.DataFrame([(path, archives[e["filename"]].start + int(e["offset"]), int(e["length"]),
                                         e["filename"].endswith(".gz")) for e in entries],
                                       columns=["path", "offset", "length", "packed"])

    return packages.select("path").mapInPandas(places, "path string, offset bigint, length bigint, packed boolean")


def _parse(data: bytes) -> tuple:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, content = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(content).digest()).decode() != digest:
        raise ValueError(f"content of {fields['WARC-Record-ID']} differs from its digest")
    name = lambda field: fields[field][len(_ID) - 3:-1] if field in fields else None
    return name("WARC-Record-ID"), fields["WARC-Type"], fields["WARC-Target-URI"], length, digest, name("WARC-Refers-To"), \
        content if fields["WARC-Type"] == "response" else None


def read_records(records: DataFrame) -> DataFrame:
    """Reads the listed ranges and checks each content against its digest: ``name`` (the
    page's id), ``record_type``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``refers_to`` and ``payload`` (null for revisits)."""
    columns = ["name", "record_type", "url", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size = [], 0
        for batch in batches:
            for path, ranges in batch.groupby("path", sort=False):
                files, name = _open(path)
                with files.open_input_file(name) as file:
                    for offset, length, packed in ranges[["offset", "length", "packed"]].itertuples(index=False):
                        data = _at(file, offset, length)
                        out.append(_parse(gzip.decompress(data) if packed else data))
                        size += length
                        if len(out) >= _ROWS or size >= _BYTES:
                            yield pd.DataFrame(out, columns=columns)
                            out, size = [], 0
        yield pd.DataFrame(out, columns=columns)

    # Spark sees only the small list of records, so the number of tasks comes from their bytes.
    size = records.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + max(size // _TASK, min(size // _NEAR, 2 * records.sparkSession.sparkContext.defaultParallelism))
    near = records.repartition(tasks, "path", F.floor(F.col("offset") / _NEAR)).sortWithinPartitions("path", "offset")
    return near.mapInPandas(read, "name string, record_type string, url string, payload_bytes bigint, "
                                  "payload_digest string, refers_to string, payload binary")


def archive_pages(pages: DataFrame, folder: str, **options) -> DataFrame:
    """Writes the pages to packages in ``folder``, a new one, and reads all records back."""
    return read_records(list_records(write_packages(pages, folder, **options)))
