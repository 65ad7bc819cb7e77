"""Downloaded files: complete ones land as new versions and become tables, incomplete ones are
set aside. Also the first manifest of all sources, from their downloads."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from vintage.functions.text import slug
from vintage.operators import manifest as mf
from vintage.operators.manifest import bronze_table_names, version_stamp
from vintage.plans.directory import PX_LANDING_DIR, check_table_names
from vintage.plans.ingestion import API_OBJECT, fetch_decisions
from vintage.session import new_run_dir
from vintage.sources.landing import land_files
from vintage.sources.store import TableStore
from vintage.sources.tables import read_table


#: Schema that holds every object's latest file under its table name.
FILES_SCHEMA = "bronze"
#: Schema of the tables that hold all files of one header together, one partition each.
LAYOUTS_SCHEMA = "bronze_layouts"
#: Layouts written and tables registered at once; each waits for the file system or the catalog.
REGISTERED_AT_ONCE = 16


def download_outcomes(downloads: DataFrame) -> DataFrame:
    """What becomes of every download: ``rejected`` if its size differs from the listed one,
    ``unchanged`` if it equals the object's last landed content, else ``landed`` at a new path.

    A complete download either lands or equals the last one that did, so comparing it with the
    complete download before it is enough. The window holds sizes and hashes, never content."""
    raw = F.encode("content", "UTF-8")
    size = F.octet_length(raw).cast("bigint")
    seen = downloads.select("download_id", "source_object", "requested_at", size.alias("actual_size"), F.sha2(raw, 256).alias("content_hash"),
                            F.coalesce(F.col("listed_size") == size, F.lit(True)).alias("_complete"))
    before = F.lag("content_hash").over(Window.partitionBy("source_object", "_complete").orderBy("requested_at", "download_id"))
    outcome = F.when(~F.col("_complete"), "rejected").when(F.col("content_hash").eqNullSafe(before), "unchanged").otherwise("landed")
    path = F.concat_ws("/", F.lit(PX_LANDING_DIR), "source_object", F.concat(F.lit("v="), version_stamp(F.col("requested_at"))), "source_object")
    return seen.withColumn("outcome", outcome).drop("_complete").withColumn("volume_path", F.when(F.col("outcome") == "landed", path))


def land_downloads(spark: SparkSession, downloads: DataFrame, root: str) -> DataFrame:
    """Lands the new contents below ``root/landing``, keeps rejected downloads in the table
    ``quarantine`` and returns the outcomes. Content goes from the table straight to its file."""
    store = TableStore(spark, root)
    outcomes = store.write(download_outcomes(downloads), "downloads")
    full = outcomes.join(downloads.select("download_id", "listed_size", "content"), "download_id")
    store.write(full.filter("outcome = 'rejected'"), "quarantine")
    store.write(land_files(full.filter("outcome = 'landed'"), f"{root}/landing", "volume_path"), "landed")
    return outcomes


def land_downloads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return land_downloads(spark, read_table(spark, base_dir, "object_downloads"), new_run_dir(spark, "downloads"))


def latest_files(downloads: DataFrame) -> DataFrame:
    """The latest complete download of every object as a table: ``table_name, source_object``,
    the ``names`` of the header's fields and its ``lines``. A field without a name is no column;
    two of one name fail the run."""
    complete = download_outcomes(downloads).filter("outcome <> 'rejected'")
    latest = complete.groupBy("source_object").agg(F.max_by("download_id", F.struct("requested_at", "download_id")).alias("download_id"))
    text = F.regexp_replace("content", r"\n\z", "")
    lines = F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, r"\r\z", ""))
    files = bronze_table_names(latest.join(downloads.select("download_id", "content"), "download_id").select("source_object", lines.alias("lines")))
    names = F.transform(F.split(F.col("lines")[0], "\t"), slug)
    named = F.filter(names, lambda name: name != "")
    clash = F.concat(F.lit("two header names become one in "), "source_object")
    checked = F.when(F.size(F.array_distinct(named)) == F.size(named), names).otherwise(F.raise_error(clash).cast("array<string>"))
    return files.select("table_name", "source_object", checked.alias("names"), F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))).alias("lines"))


def load_latest_files(spark: SparkSession, downloads: DataFrame, root: str) -> DataFrame:
    """Writes every object's latest complete file as an all-text table and returns a profile of
    its columns. Tables with equal columns are written together, each to its own folder
    ``root/files/<layout>/table_name=<name>``, so there are as many writes as headers differ.
    Other sessions read each by its name, such as ``bronze.px_codes_sector_raw``; a file with only
    a header is an empty table. A name is a view of its partition of the layout's table, whose
    columns the catalog knows, so that naming a file reads no file."""
    # Stored by layout, so that writing the files of one header reads no others.
    latest = latest_files(downloads).withColumn("layout", F.xxhash64("names"))
    files = TableStore(spark, root).write(latest, "latest_files", partition_by=["layout"])
    check_table_names(files)
    for schema in (FILES_SCHEMA, LAYOUTS_SCHEMA):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    layout_tables = f"{LAYOUTS_SCHEMA}.files_{uuid.uuid4().hex[:12]}"
    # One small row per file: its name, header and whether any line follows.
    tables = files.select("table_name", "names", "layout", (F.size("lines") > 0).alias("has_lines")).orderBy("table_name").collect()
    layouts = {names: (number, layout) for number, (names, layout) in enumerate(sorted({(tuple(t.names), t.layout) for t in tables}))}
    writers = spark.sparkContext.defaultParallelism

    def write(layout: tuple) -> None:
        names, (number, key) = layout
        columns = [F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names) if name]
        if not columns:
            return
        folder, table = f"{root}/files/{number}", f"{layout_tables}_{number}"
        # Small files take their time one by one, whatever their size, so they are spread by number.
        same = files.filter((F.col("layout") == key) & (F.col("names") == F.array(*map(F.lit, names)))).repartition(writers, "table_name")
        rows = same.select("table_name", F.explode("lines").alias("line")).withColumn("fields", F.split("line", "\t")).select("table_name", *columns)
        # Tasks move their own files into place, which one process would do file by file.
        rows.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("table_name").parquet(folder)
        fields = ", ".join(f"`{name}` STRING" for name in [*filter(None, names), "table_name"])
        spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet PARTITIONED BY (table_name) LOCATION '{folder}'")
        spark.catalog.recoverPartitions(table)

    def register(table: Row) -> None:
        columns = [f"`{name}`" for name in table.names if name]
        rows = f"{', '.join(columns)} FROM {layout_tables}_{layouts[tuple(table.names)][0]} WHERE table_name = '{table.table_name}'"
        nothing = f"{', '.join(f'CAST(NULL AS STRING) AS {c}' for c in columns)} WHERE false"
        if columns:
            spark.sql(f"CREATE OR REPLACE VIEW {FILES_SCHEMA}.{table.table_name} AS SELECT {rows if table.has_lines else nothing}")

    with ThreadPoolExecutor(REGISTERED_AT_ONCE) as pool:
        list(pool.map(write, layouts.items()))
        list(pool.map(register, tables))

    cells = files.select("table_name", "source_object", "names", F.explode_outer("lines").alias("line")).select(
        "table_name", "source_object", "line", F.split("line", "\t").alias("fields"), F.posexplode("names").alias("place", "column_name"))
    value = F.nullif(F.get("fields", F.col("place")), F.lit(""))
    return cells.filter("column_name <> ''").groupBy("table_name", "column_name", "source_object", (F.col("place") + 1).alias("position")).agg(
        F.count("line").alias("rows"), F.count(value).alias("filled"), F.min(value).alias("min_text"), F.max(value).alias("max_text"))


def load_latest_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_latest_files(spark, read_table(spark, base_dir, "object_downloads"), new_run_dir(spark, "downloaded-files"))


def manifest_from_runs(runs: DataFrame) -> DataFrame:
    """The manifest row of every object that landed at least once, from all its ingestion runs:
    ``source_name, source_object, source_url, source_modified_dt, run_at, run_id, outcome, size,
    content_hash, volume_path, landing_dir``. Rejected runs change nothing."""
    order = ["run_at", "run_id"]
    landed = F.col("outcome") == "landed"
    seen = runs.filter("outcome <> 'rejected'").groupBy(*mf.MANIFEST_KEY).agg(
        F.max(F.struct(*order, "source_url", "source_modified_dt", "landing_dir")).alias("last"),
        F.max(F.when(landed, F.struct(*order, "size", "content_hash", "volume_path"))).alias("version"),
        F.min(F.when(landed, F.col("run_at"))).alias("first_seen_dt"))
    return seen.filter(F.col("version").isNotNull()).select(
        *mf.MANIFEST_KEY, "last.source_url", "last.source_modified_dt", F.col("version.size").alias("source_size"), "version.content_hash",
        "version.volume_path", F.lit("active").alias("status"), "first_seen_dt", F.col("last.run_at").alias("last_seen_dt"),
        F.col("version.run_at").alias("ingested_dt"), "last.landing_dir")


def cold_start(downloads: DataFrame, payloads: DataFrame, manifest: DataFrame) -> DataFrame:
    """The manifest after all downloads of files and all fetches of the population API, in the
    order of their times. Nothing needs a run per download: an outcome depends on the complete
    download before it, which a window finds."""
    files = download_outcomes(downloads).join(downloads.select("download_id", "source_url", "source_modified_dt"), "download_id").select(
        F.lit(mf.DIRECTORY_SOURCE).alias("source_name"), "source_object", "source_url", "source_modified_dt", F.col("requested_at").alias("run_at"),
        F.col("download_id").alias("run_id"), "outcome", F.col("actual_size").alias("size"), "content_hash", "volume_path",
        F.lit(PX_LANDING_DIR).alias("landing_dir"))
    fetches = fetch_decisions(payloads, manifest).join(payloads.select("fetch_id", "source_url"), "fetch_id").select(
        F.lit(mf.API_SOURCE).alias("source_name"), F.lit(API_OBJECT).alias("source_object"), "source_url",
        F.lit(None).cast("timestamp").alias("source_modified_dt"), F.col("fetched_at").alias("run_at"), F.col("fetch_id").alias("run_id"),
        F.col("decision").alias("outcome"), F.col("canonical_size").alias("size"), "content_hash", F.col("file_path").alias("volume_path"),
        F.lit("raw").alias("landing_dir"))
    return mf.upsert_preserving(manifest, manifest_from_runs(files.unionByName(fetches)))


def cold_start_manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ingestion of both sources into an empty manifest, which is stored."""
    empty = spark.createDataFrame([], mf.MANIFEST_SCHEMA)
    rows = cold_start(read_table(spark, base_dir, "object_downloads"), read_table(spark, base_dir, "population_payloads"), empty)
    return TableStore(spark, new_run_dir(spark, "cold-start")).write(rows, "ingest_manifest")
