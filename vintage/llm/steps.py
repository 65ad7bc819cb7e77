"""Steps of longer jobs: stored results, small arrays from large tables, and joins whose common
keys are spread out."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.session import new_run_dir
from vintage.sources.store import _fs

#: Spark's setting that deletes a query's shuffle files as soon as the query has ended.
_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: A key with more than this share of all rows is spread over several tasks.
_SHARE = 1_000
#: Places of an array that come to the driver in one row.
_PIECE = 1 << 15


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Writes the rows to a new folder and reads them from there. What was shuffled for them is
    deleted at once, so a job of many steps needs the disk of its largest step only."""
    spark = rows.sparkSession
    before = spark.conf.get(_FREE, None)
    spark.conf.set(_FREE, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.unset(_FREE) if before is None else spark.conf.set(_FREE, before)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Tables that a job stores for its own later steps, in a new folder. The job drops each one
    when no step reads it any more, so the disk holds only what is still needed."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._folder, self._count = spark, new_run_dir(spark, label), 0
        self._made: list[tuple[DataFrame, str]] = []

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        self._count += 1
        path = f"{self._folder}/{self._count}-{name}"
        table = stored(rows, path)
        self._made.append((table, path))
        return table

    def _delete(self, chosen) -> None:
        for _, path in filter(chosen, self._made):
            fs, place = _fs(self._spark, path)
            fs.delete(place, True)
        self._made = [made for made in self._made if not chosen(made)]

    def drop(self, *tables: DataFrame) -> None:
        """Deletes these tables; others than those stored here are left alone."""
        self._delete(lambda made: any(made[0] is table for table in tables))

    def drop_all_but(self, table: DataFrame) -> None:
        self._delete(lambda made: made[0] is not table)


def packed(rows: DataFrame, length: int) -> np.ndarray:
    """An array of bytes of this length from a table of ``place`` (each once) and ``value``; 0
    elsewhere. Tasks pack pieces of it, so the driver gets its bytes and never a row per place."""
    def pack(table: pa.Table) -> pa.Table:
        place = table.column("place").to_numpy()
        piece = np.zeros(_PIECE, np.uint8)
        piece[place % _PIECE] = table.column("value").to_numpy()
        return pa.table({"piece": pa.array([place[0] // _PIECE], pa.int64()), "bytes": pa.array([piece.tobytes()], pa.binary())})

    out = np.zeros(-(-length // _PIECE) * _PIECE, np.uint8)
    pieces = rows.select(F.col("place").cast("bigint"), F.col("value").cast("int")).groupBy(F.expr(f"place div {_PIECE}"))
    for piece, data in pieces.applyInArrow(pack, "piece bigint, bytes binary").collect():
        out[piece * _PIECE:(piece + 1) * _PIECE] = np.frombuffer(data, np.uint8)
    return out[:length]


def spread_join(rows: DataFrame, keys: DataFrame, on: list[str], spread_by: list[str]) -> DataFrame:
    """Inner join with a table that holds each key once, with its number of ``copies`` among the
    rows. Keys of more than a thousandth of all copies, so fewer than a thousand, are broadcast
    first to deal their rows out by the columns ``spread_by``; none fills a task of its own."""
    total = keys.agg(F.sum("copies")).first()[0] or 0
    pieces = F.ceil(F.col("copies") * _SHARE / total if total else F.lit(1)).cast("int")
    common = F.broadcast(keys.filter(F.col("copies") * _SHARE > total).select(*on, pieces.alias("_pieces")))
    dealt = rows.join(common, on, "left").withColumn("_piece", F.pmod(F.xxhash64(*spread_by), F.coalesce("_pieces", F.lit(1))).cast("int"))
    spread = keys.withColumn("_piece", F.explode(F.when(F.col("copies") * _SHARE > total, F.sequence(F.lit(0), pieces - 1))
                                                 .otherwise(F.array(F.lit(0)))))
    return dealt.drop("_pieces").join(spread, [*on, "_piece"]).drop("_piece")
