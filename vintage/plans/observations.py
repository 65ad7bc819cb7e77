"""Silver curation of observation lines and the reports on landed files.

Jobs here read the large ``pr_data_lines`` table. Each is a single scan with
column pruning and at most one aggregation shuffle keyed on what it reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintage.operators import observations as obs
from vintage.operators.quality import expectation_report, observe_rules, observed_report
from vintage.session import new_run_dir
from vintage.sources.store import TableStore
from vintage.sources.tables import Tables


def observation_snapshots(lines: DataFrame) -> DataFrame:
    """Snapshot of every published version, one row per version and key."""
    return obs.snapshot(lines)


def observation_expectations(lines: DataFrame, as_of: dt.date | str = obs.DEFAULT_AS_OF) -> DataFrame:
    """Per version and rule, passes and failures over every landed line (repeats count)."""
    clean = obs.clean_lines(lines.select("version", *obs.REQUIRED))
    return expectation_report(clean, obs.all_rules(as_of), group_by=["version"])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: each distinct landed line that fails a drop rule, with its raw text and
    the failed rules. Only failing lines are shuffled for the de-duplication of copies."""
    raw = lines.select("source_file", "line_no", "version", *obs.REQUIRED)
    typed = obs.clean_lines(raw.select(
        "source_file", "line_no", "version", *[F.col(c).alias(f"_raw_{c}") for c in obs.REQUIRED[:4]],
        *obs.REQUIRED))
    failed = typed.withColumn("failed_rules", obs.failed_drop_rules(typed)).filter(F.col("failed_rules").isNotNull())
    return (
        failed.select(
            "source_file", "line_no", "version",
            F.col("_raw_series_id").alias("series_id"), F.col("_raw_year").alias("year"),
            F.col("_raw_period").alias("period"), F.col("_raw_value").alias("value"), "failed_rules")
        .dropDuplicates(["source_file", "line_no"])
    )


def duplicate_snapshot_keys(lines: DataFrame) -> DataFrame:
    """Keys held by two or more passing lines of one version: how many lines, how many
    distinct (value, footnote) pairs (NULL equal NULL, NaN equal NaN) and how many files.
    Most keys stand on one line; only the lines of the others reach the distinct counts."""
    clean = obs.clean_lines(lines.select("version", "source_object", *obs.REQUIRED))
    passing, group = obs.passing_lines(clean), ["version", *obs.KEY]
    repeated = passing.groupBy(*group).agg(F.count("*").alias("lines")).filter(F.col("lines") >= 2)
    return passing.join(repeated, group).groupBy(*group, "lines").agg(
        F.count_distinct(F.struct("value", "footnote_codes")).alias("distinct_rows"), F.count_distinct("source_object").alias("files"))


def _latest_version_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest landed version of each source object, each (file, line) once.

    The latest version per object has one row per listed file, so it is broadcast and raw
    lines are not shuffled for the join, even when one object holds most of them; a file
    landed twice collapses on (file, line)."""
    latest = lines.groupBy("source_object").agg(F.max("version").alias("version"))
    picked = lines.join(F.broadcast(latest), ["source_object", "version"])
    line = ["source_file", "line_no"]
    return obs.dealt_out(picked, lines.count(), line).dropDuplicates(line)


def latest_file_lines(lines: DataFrame) -> DataFrame:
    """Bronze observation rows: raw lines of the latest landed version of each source
    object with lineage columns. Objects missing from the latest publication keep
    their last version."""
    return _latest_version_lines(lines).select(
        F.col("source_file").alias("_source_file"), "line_no",
        F.col("source_object").alias("_source_object"), *obs.REQUIRED)


def bronze_table_counts(lines: DataFrame) -> DataFrame:
    """Row count of every bronze object with the file and version it holds."""
    return (_latest_version_lines(lines)
            .groupBy(F.col("source_object").alias("_source_object"),
                     F.col("source_file").alias("_source_file"), "version")
            .agg(F.count(F.lit(1)).alias("rows")))


def late_landed_files(lines: DataFrame) -> DataFrame:
    """Files landed after the next publication had started, with their delay and line count.

    The next version of each version comes from ``lead`` over the distinct versions; that
    list has one row per publication, so the single-partition window is bounded."""
    files = lines.groupBy("source_file", "source_object", "version", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"))
    nxt = (lines.select("version").distinct()
           .withColumn("_next", F.lead("version").over(Window.orderBy("version"))))
    delay = F.expr("(unix_micros(landed_at) - unix_micros(version)) div 1000000")
    return (
        files.join(F.broadcast(nxt), "version")
        .filter(F.col("_next").isNotNull() & (F.col("landed_at") > F.col("_next")))
        .select("source_file", "source_object", "version", "landed_at",
                delay.cast("bigint").alias("delay_seconds"), "lines")
    )


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files in which some line number occurs on more than one row (a retried landing)."""
    per_line = lines.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_line.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("distinct_lines"), F.sum("_n").cast("bigint").alias("rows"),
            F.max("_n").cast("bigint").alias("max_copies"))
        .filter(F.col("max_copies") > 1)
    )


def release_completeness(lines: DataFrame) -> DataFrame:
    """Per publication and source object: landed lines, distinct passing keys and series,
    and the same for the object's previous publication with the ratio of keys kept. A file
    that shrinks between publications would read as deleted observations in the history.

    One aggregation per (version, object) with partial counts, then ``lag`` over the
    publications of each object (a window bounded by the number of publications)."""
    clean = obs.clean_lines(lines.select("version", "source_object", *obs.REQUIRED))
    passes = F.coalesce(F.col("series_id").isNotNull() & F.col("year").isNotNull() & F.col("period").isNotNull()
                        & F.col("value").isNotNull(), F.lit(False))
    key = F.when(passes, F.struct(*obs.KEY))
    per = clean.groupBy("version", "source_object").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(key).alias("keys"),
        F.count_distinct(F.when(passes, F.col("series_id"))).alias("series"))
    w = Window.partitionBy("source_object").orderBy("version")
    out = per.select("version", "source_object", "lines", "keys", "series",
                     F.lag("version").over(w).alias("previous_version"),
                     F.lag("keys").over(w).alias("previous_keys"),
                     F.lag("series").over(w).alias("previous_series"))
    return out.withColumn("keys_ratio", F.when(F.col("previous_keys") > 0, F.col("keys") / F.col("previous_keys")))


# Jobs of (spark, data folder) -----------------------------------------------------------

def curate_observation_snapshots(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Snapshots of every version, written as the snapshot table; the seven observation
    rules are counted per line while it is written (same pass, no extra job)."""
    store = store or TableStore(spark, new_run_dir(spark, "snapshots"))
    lines = Tables(spark, base_dir).lines().select("version", *obs.REQUIRED)
    clean, observation = observe_rules(obs.clean_lines(lines), obs.all_rules(), "observation_rules")
    key = ["version", *obs.KEY]
    dealt = obs.dealt_out(obs.passing_lines(clean), lines.count(), key)
    out = store.write(obs.dedup_snapshot(dealt, key), "observation_snapshots")
    store.write(observed_report(spark, observation, obs.all_rules(), "observations"), "observation_expectations")
    return out


def observation_expectations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return observation_expectations(Tables(spark, base_dir).lines())


def rejected_observation_lines(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Quarantine table, written beside the snapshot table."""
    store = store or TableStore(spark, new_run_dir(spark, "snapshots"))
    return store.write(rejected_lines(Tables(spark, base_dir).lines()), "rejected_observation_lines")


def duplicate_snapshot_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_snapshot_keys(Tables(spark, base_dir).lines())


def refresh_bronze_observations(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bronze observation table, written as a new state that replaces the previous one."""
    store = store or TableStore(spark, new_run_dir(spark, "bronze"))
    return store.write(latest_file_lines(Tables(spark, base_dir).lines()), "bronze_observations")


def bronze_table_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bronze_table_counts(Tables(spark, base_dir).lines())


def late_landed_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_landed_files(Tables(spark, base_dir).lines())


def relanded_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return relanded_files(Tables(spark, base_dir).lines())


def release_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return release_completeness(Tables(spark, base_dir).lines())
