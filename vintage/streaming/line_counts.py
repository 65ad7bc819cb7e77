"""Running count of landed lines, files and late files per published version.

The stream keeps one small state row per (version, file): its line count and landing
time, in Spark's checkpointed aggregation state. Each micro-batch upserts the updated rows
into a stored file table (a replayed batch writes the same values again), and the report
per version is an aggregate over that table, whose size is the number of files, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vintage.sources.store import TableStore

FILE_KEY = ["version", "source_file"]
#: A file is late when it lands more than this long after its version.
LATE_AFTER = "INTERVAL 7 DAYS"


def per_file_counts(lines_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: lines and landing time per (version, file)."""
    return lines_stream.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("lines"), F.max("landed_at").alias("landed_at"))


class FileCounts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.exists("file_counts"):
            # A file's running totals never fall, so its greatest are its latest.
            both = self.store.read("file_counts").unionByName(batch)
            self.store.write(both.groupBy(*FILE_KEY).agg(F.max("lines").alias("lines"), F.max("landed_at").alias("landed_at")), "file_counts")
        else:
            self.store.write(batch, "file_counts")

    def report(self) -> DataFrame:
        files = self.store.read("file_counts")
        return version_report(files)


def version_report(files: DataFrame) -> DataFrame:
    late = F.col("landed_at") > F.col("version") + F.expr(LATE_AFTER)
    return files.groupBy("version").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(late).cast("bigint").alias("late_files"))


def start_line_count_stream(lines_stream: DataFrame, state: FileCounts, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    writer = (per_file_counts(lines_stream).writeStream.outputMode("update")
              .foreachBatch(state.process_batch).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
