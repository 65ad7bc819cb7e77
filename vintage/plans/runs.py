"""Whole runs: directory ingestion and the end-to-end refresh from landed data to gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import manifest as mf
from vintage.operators import population as pop_ops
from vintage.operators import reference as ref
from vintage.operators.analytics import best_year, join_population
from vintage.plans import directory as dirp
from vintage.plans import gold as goldp
from vintage.plans import history as hist
from vintage.plans import observations as obsp
from vintage.plans import reference as refp
from vintage.plans.ingestion import API_OBJECT, ingest_population
from vintage.session import new_run_dir
from vintage.sources.landing import land_files
from vintage.sources.payloads import fingerprint_content, read_json_records
from vintage.sources.store import TableStore
from vintage.sources.tables import Tables


def manifest_updates(changes: DataFrame, fetched: DataFrame, manifest: DataFrame, run_ts: Column,
                     landing_dir: str = dirp.PX_LANDING_DIR) -> DataFrame:
    """Next manifest rows for every change type of a listing comparison.

    ``fetched`` holds ``source_object, content_hash, content_size, volume_path`` of the
    downloaded candidates (``volume_path`` NULL when nothing was landed). A candidate with
    no fetched row keeps its stored row."""
    stored = mf.manifest_state(manifest, mf.DIRECTORY_SOURCE).select(
        "source_object", *[F.col(c).alias(f"m_{c}") for c in mf.MANIFEST_COLUMNS if c not in mf.MANIFEST_KEY])
    f = fetched.select("source_object", F.col("content_hash").alias("f_hash"), F.col("volume_path").alias("f_path"),
                       F.lit(True).alias("_fetched"))
    j = (changes.filter(F.col("change_type") != "already_removed")
         .join(stored, "source_object", "left").join(f, "source_object", "left"))
    kind = F.col("change_type")
    needs_fetch = kind.isin(mf.FETCH_TYPES)
    landed = needs_fetch & F.col("f_path").isNotNull()
    listing_meta = kind != "removed"

    def pick(listing_col: str, stored_col: str) -> Column:
        return F.when(listing_meta, F.col(listing_col)).otherwise(F.col(stored_col))

    out = j.filter(~needs_fetch | F.col("_fetched").isNotNull()).select(
        F.lit(mf.DIRECTORY_SOURCE).alias("source_name"), "source_object",
        pick("l_url", "m_source_url").alias("source_url"),
        pick("l_modified", "m_source_modified_dt").alias("source_modified_dt"),
        pick("l_size", "m_source_size").alias("source_size"),
        F.when(landed, F.col("f_hash")).otherwise(F.col("m_content_hash")).alias("content_hash"),
        F.when(landed, F.col("f_path")).otherwise(F.col("m_volume_path")).alias("volume_path"),
        F.when(kind == "removed", F.lit("removed")).otherwise(F.lit("active")).alias("status"),
        F.when(kind == "new", run_ts).otherwise(F.col("m_first_seen_dt")).alias("first_seen_dt"),
        F.when(listing_meta, run_ts).otherwise(F.col("m_last_seen_dt")).alias("last_seen_dt"),
        F.when(landed, run_ts).otherwise(F.col("m_ingested_dt")).alias("ingested_dt"),
        F.coalesce(F.col("m_landing_dir"), F.lit(landing_dir)).alias("landing_dir"))
    return out


def ingest_directory(spark: SparkSession, pages: DataFrame, manifest: DataFrame, downloads: DataFrame,
                     root: str) -> dict[str, DataFrame]:
    """Crawl, compare, fetch and hash candidates, land new versions, merge the manifest.

    ``downloads`` holds ``source_object, content`` (binary) of what the source serves now and
    ``listed_size``; content of another size is a truncated download and fails the run;
    only candidates are read from it, and content stays on the executors: hashes, landing
    and the manifest merge are joins on the object name."""
    listing_df = dirp.listing(pages)
    latest = dirp.latest_crawl(listing_df)
    dirp.assert_listing_unique(latest)
    run_value = pages.agg(F.max("crawled_at")).first()[0]
    run_ts = F.lit(run_value).cast("timestamp")
    changes = mf.classify_changes(latest, manifest)
    store = TableStore(spark, root)
    changes = store.write(changes, "changes")

    candidates = changes.filter(F.col("change_type").isin(mf.FETCH_TYPES)).select("source_object", "change_type")
    fetched = mf.content_changes(
        fingerprint_content(candidates.join(downloads.select("source_object", "content", "listed_size"), "source_object"),
                            expected_size_col="listed_size").drop("listed_size"),
        manifest)
    # Reactivated objects always land; others land when their hash is new.
    must_land = (F.col("change_type") != "changed_candidate") | F.col("content_changed")
    paths = mf.versioned_paths(fetched.filter(must_land), dirp.PX_LANDING_DIR, run_ts).select("source_object", "file_path")
    to_land = fetched.join(paths, "source_object", "left")
    to_land = store.write(to_land, "fetched")
    landed = store.write(land_files(to_land.filter(F.col("file_path").isNotNull()), f"{root}/landing"), "landed")
    fetched_rows = to_land.select("source_object", "content_hash", "content_size",
                                  F.col("file_path").alias("volume_path"))
    updates = manifest_updates(changes, fetched_rows, manifest, run_ts)
    next_manifest = store.write(mf.upsert(manifest.select(*mf.MANIFEST_COLUMNS), updates), "ingest_manifest")
    return {"changes": changes, "landed": landed, "manifest": next_manifest}


def load_bronze(spark: SparkSession, names: DataFrame, landing_root: str) -> dict[str, DataFrame]:
    """One all-string DataFrame per active tabular object, read from its landed file and
    registered as a temporary view under its bronze table name. The list of objects is
    small metadata (one row per object); file content is read by the executors."""
    from vintage.sources.tsv import read_tsv
    tables = {}
    for row in names.select("table_name", "volume_path").collect():
        df = read_tsv(spark, [f"{landing_root.rstrip('/')}/{row.volume_path}"], root=landing_root)
        df.createOrReplaceTempView(row.table_name)
        tables[row.table_name] = df
    return tables


def refresh_all(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Bronze, silver, history, gold and views into ``root``; rerunning on the same root
    resumes the history from its last committed version and adds nothing for versions
    already applied. Returns one row per stored object with its row count."""
    t = Tables(spark, base_dir)
    store = TableStore(spark, root)
    objects: list[tuple[str, str, DataFrame]] = []

    bronze = store.write(obsp.latest_file_lines(t.lines()), "bronze_observations")
    objects.append(("bronze", "bronze_observations", bronze))

    lookups = refp.lookups(t)
    for name, df in refp.write_lookups(store, lookups).items():
        objects.append(("silver", f"lookup_{name}", df))
    periods = store.write(ref.curate_periods(ref.clean_periods(t.periods())), "periods")
    series = store.write(refp.series(t), "series")
    # Population: ingest the API fetches (landing changed payloads), then read the version
    # the manifest points at, so bronze follows the manifest rather than a fixed path.
    api = ingest_population(spark, t.payloads(), t.manifest(), f"{root}/population_api")
    landed_path = (mf.manifest_state(api["manifest"], mf.API_SOURCE, API_OBJECT)
                   .select("volume_path").first()[0])
    landed_file = f"{root}/population_api/landing/{landed_path}"
    if landed_path:
        records = read_json_records(spark, [landed_file])
    else:
        # Nothing ever landed, so there is no file to read.
        records = pop_ops.latest_records(t.payloads())
    population = store.write(pop_ops.curate_population(pop_ops.clean_records(records), keep_index=True),
                             "population")
    objects += [("silver", "periods", periods), ("silver", "series", series), ("silver", "population", population)]

    run = hist.refresh_history(spark, t.lines(), f"{root}/observations")
    current = hist.without_validity(run.store.load(open_only=True)[0])
    objects.append(("silver", "observation_history", run.history))

    enriched = ref.enrich_series(series, lookups)
    us = store.write(pop_ops.population_yearly(population), "us_population_yearly")
    g = goldp.GoldInputs(run.history, current, enriched, us)
    yearly = store.write(goldp.yearly_stats(g), "yearly_stats")
    best = store.write(best_year(yearly), "best_year")
    analysis = store.write(join_population(current, us), "population_analysis")
    objects += [("gold", "us_population_yearly", us), ("gold", "yearly_stats", yearly), ("gold", "best_year", best),
                ("gold", "population_analysis", analysis)]
    for name, df in goldp.publish_views(us, best, analysis).items():
        objects.append(("view", name, df))

    out = None
    for layer, name, df in objects:
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("object"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# Jobs of (spark, data folder) -----------------------------------------------------------

def refresh_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole refresh into a new run folder, then a resumed second run on the same folder."""
    root = new_run_dir(spark, "refresh")
    refresh_all(spark, base_dir, root)
    return refresh_all(spark, base_dir, root)
