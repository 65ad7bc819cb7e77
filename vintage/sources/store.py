"""Stored tables: query results written as Parquet that later steps scan.

Spark refuses to overwrite a path it is reading, and a half-written table must never
be read as the current state. Every write therefore goes to a new folder
``<root>/<name>/state-<n>``; the state with the highest ``n`` whose ``_SUCCESS``
marker exists is the current one. Writing a table also cuts the lineage of what
follows, which keeps iterative jobs (one merge per published version) from growing
their plans, and lets a lost executor be recovered by re-reading the table instead
of recomputing the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


class TableStore:
    """Named tables under one root folder, each kept as a series of immutable states."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _states(self, name: str) -> list[int]:
        out = []
        for child in list_children(self.spark, f"{self.root}/{name}"):
            if child.startswith("state-"):
                n = int(child.split("-", 1)[1])
                if path_exists(self.spark, f"{self.root}/{name}/{child}/_SUCCESS"):
                    out.append(n)
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self._states(name))

    def state_path(self, name: str, n: int) -> str:
        return f"{self.root}/{name}/state-{n:06d}"

    def latest_path(self, name: str) -> str | None:
        states = self._states(name)
        return self.state_path(name, states[-1]) if states else None

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next state of ``name`` and return a scan of it."""
        states = [int(c.split("-", 1)[1]) for c in list_children(self.spark, f"{self.root}/{name}")
                  if c.startswith("state-")]
        path = self.state_path(name, (max(states) + 1) if states else 0)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"no stored state of table '{name}' under {self.root}")
        return self.spark.read.parquet(path)
