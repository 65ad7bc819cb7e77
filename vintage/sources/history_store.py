"""Stored observation history.

Each applied version commits a new state folder ``<root>/state-<n>`` with

* ``rows/is_open=true``  - every open row after the version (replaced each time),
* ``rows/is_open=false`` - the rows this version closed (closed rows never change again),
* ``_VERSIONS``          - the applied versions, one epoch-microsecond value per line,
* ``_BASE``              - for a *full* state, which holds all closed rows itself,
* ``_COMMITTED``         - written last.

The history is the open rows of the latest state plus the closed rows of every state back
to the latest full one, so a version costs a write of the open set and of what it closed,
not a rewrite of all closed history. Readers of the current state scan open rows only. A
state without ``_COMMITTED`` (a run stopped mid-write) is ignored, so a restart resumes
from the last complete state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.operators.scd2 import END
from vintage.sources.store import _fs, list_children, path_exists

HISTORY_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("period", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("footnote_codes", T.StringType()),
    T.StructField("__START_AT", T.TimestampType()),
    T.StructField("__END_AT", T.TimestampType()),
])

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def to_micros(v: dt.datetime) -> int:
    aware = v if v.tzinfo is not None else v.astimezone()
    delta = aware - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=us)


def as_utc(v: dt.datetime) -> dt.datetime:
    """A version as an aware UTC datetime; naive values are local times, as Spark returns them."""
    return from_micros(to_micros(v))


class HistoryStore:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = HISTORY_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # Files ---------------------------------------------------------------------------------

    def _state(self, n: int) -> str:
        return f"{self.root}/state-{n:06d}"

    def _committed(self) -> list[int]:
        out = []
        for child in list_children(self.spark, self.root):
            if child.startswith("state-") and path_exists(self.spark, f"{self.root}/{child}/_COMMITTED"):
                out.append(int(child.split("-", 1)[1]))
        return sorted(out)

    def _next_index(self) -> int:
        used = [int(c.split("-", 1)[1]) for c in list_children(self.spark, self.root) if c.startswith("state-")]
        return max(used) + 1 if used else 0

    def _write_text(self, path: str, text: str) -> None:
        fs, jpath = _fs(self.spark, path)
        out = fs.create(jpath, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        fs, jpath = _fs(self.spark, path)
        stream = fs.open(jpath)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _rows(self, paths: list[str]) -> DataFrame:
        existing = [p for p in paths if path_exists(self.spark, p)]
        if not existing:
            return self.empty()
        return self.spark.read.schema(self.schema).parquet(*existing)

    # API -----------------------------------------------------------------------------------

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def load(self, open_only: bool = False) -> tuple[DataFrame, list[dt.datetime]]:
        """The latest committed history and its applied versions (empty when none)."""
        states = self._committed()
        if not states:
            return self.empty(), []
        latest = states[-1]
        versions = [from_micros(int(x)) for x in self._read_text(f"{self._state(latest)}/_VERSIONS").split()]
        open_rows = self._rows([f"{self._state(latest)}/rows/is_open=true"])
        if open_only:
            return open_rows, versions
        chain = []
        for n in reversed(states):
            chain.append(f"{self._state(n)}/rows/is_open=false")
            if path_exists(self.spark, f"{self._state(n)}/_BASE"):
                break
        return open_rows.unionByName(self._rows(chain)), versions

    def _commit(self, rows: DataFrame, versions: list[dt.datetime], full: bool) -> DataFrame:
        base = self._state(self._next_index())
        (rows.select(*self.schema.fieldNames())
         .withColumn("is_open", F.col(END).isNull())
         .write.mode("errorifexists").partitionBy("is_open").parquet(f"{base}/rows"))
        self._write_text(f"{base}/_VERSIONS", "\n".join(str(to_micros(v)) for v in sorted(set(versions))))
        if full:
            self._write_text(f"{base}/_BASE", "full")
        self._write_text(f"{base}/_COMMITTED", "")
        return self.load()[0]

    def commit(self, history: DataFrame, versions: list[dt.datetime]) -> DataFrame:
        """Write the whole ``history`` as a full state and return a scan of the history."""
        return self._commit(history, versions, full=True)

    def commit_changes(self, changed: DataFrame, versions: list[dt.datetime]) -> DataFrame:
        """Write one version's rows: those it closed and the open rows after it. Closed rows
        of earlier states are kept by reference. Returns a scan of the whole history."""
        return self._commit(changed, versions, full=not self._committed())
