"""Audits of a refresh, of the metadata and of whole publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintage.operators import audits, releases
from vintage.operators import observations as obs
from vintage.operators import population as pop
from vintage.operators import scd2
from vintage.operators.analytics import quarterly_rows
from vintage.operators.intervals import join_points
from vintage.plans import history as hist
from vintage.plans import observations as obs_plan
from vintage.plans import reference as ref_plan
from vintage.session import new_run_dir
from vintage.sources.payloads import envelope_record_count, parse_records
from vintage.sources.store import TableStore
from vintage.sources.tables import Tables


def refresh_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refreshes quarantine, snapshots and history, stores their row counts per publication
    beside them and fails if a line got lost on the way."""
    root, lines = new_run_dir(spark, "reconciliation"), Tables(spark, base_dir).lines()
    store, run = TableStore(spark, root), hist.refresh_history(spark, lines, root)
    rejected = store.write(obs_plan.rejected_lines(lines), "rejected_observation_lines")
    audit = store.write(audits.reconcile(lines, rejected, run.snapshots, run.history), "refresh_reconciliation")
    audits.assert_balanced(audit)
    return audit


def metadata_span_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared years of every series against the years that have observations."""
    tables = Tables(spark, base_dir)
    return audits.metadata_span(ref_plan.series(tables), hist.current_snapshot(tables.lines()))


def coverage_with_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many declared series have current data, by sector, measure and duration."""
    tables = Tables(spark, base_dir)
    return audits.coverage_with_subtotals(ref_plan.series(tables), hist.current_snapshot(tables.lines()))


def all_history(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """The history of all publications, computed in one pass and not stored."""
    snapshots, versions = hist.stage_snapshots(lines, TableStore(spark, root))
    return scd2.backfill(snapshots.drop(hist.VERSION_ID), versions, obs.KEY, obs.TRACKED)


def best_year_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series that got another best year at a publication."""
    root = new_run_dir(spark, "best-years")
    history = TableStore(spark, root).write(all_history(spark, Tables(spark, base_dir).lines(), root), "history")
    return releases.best_year_changes(history)


def add_publications(store: TableStore, lines: DataFrame) -> DataFrame:
    """Adds landed lines to the stored summaries of the publications they belong to."""
    passing = obs.passing_lines(obs.clean_lines(lines.select("version", *obs.REQUIRED)))
    added = releases.key_summaries(passing, obs.KEY)
    name = "publication_summaries"
    return store.write(releases.merge_summaries(store.read(name), added) if store.exists(name) else added, name)


def publication_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many observation keys any two publications share, from one stored summary of each."""
    store = TableStore(spark, new_run_dir(spark, "overlap"))
    return releases.key_overlap(add_publications(store, Tables(spark, base_dir).lines()))


def population_known_at(payloads: DataFrame) -> DataFrame:
    """United States population by year as each fetch found it: from the latest payload with
    data by then. ``fetch_id, year, population``."""
    so_far = Window.orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, 0)  # one row per call of the API
    latest = F.max(F.when(envelope_record_count("payload").isNotNull(), F.struct("fetched_at", "fetch_id"))).over(so_far)
    used = payloads.select("fetch_id", latest["fetch_id"].alias("_used"))
    return used.join(_us_population(payloads), "_used").select("fetch_id", "year", "population")


def _us_population(payloads: DataFrame) -> DataFrame:
    """The yearly population in every payload by itself."""
    records = pop.clean_records(parse_records(payloads))
    valid = pop.expect_or_drop(records, pop.population_rules()).filter(F.lower("nation") == pop.US_NATION.lower())
    first = F.min(F.struct("record_index", "population"))["population"]
    return valid.groupBy(F.col("fetch_id").alias("_used"), "year").agg(first.alias("population"))


def population_analysis_at_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly observations with their year's population, as known at every fetch.

    Fetches are joined with the distinct validity intervals of the history, which are few, and
    these with the observations; so each observation is read once."""
    tables, root = Tables(spark, base_dir), new_run_dir(spark, "at-fetch")
    history = quarterly_rows(TableStore(spark, root).write(all_history(spark, tables.lines(), root), "history"))
    fetches = tables.payloads().select("fetch_id", "fetched_at")
    valid = join_points(fetches, "fetched_at", history.select(scd2.START, scd2.END).distinct(), scd2.START, scd2.END)
    ends = F.col(f"h.{scd2.END}").eqNullSafe(F.col(f"v.{scd2.END}"))
    known = history.alias("h").join(valid.alias("v"), (F.col(f"h.{scd2.START}") == F.col(f"v.{scd2.START}")) & ends)
    return known.select("fetch_id", "fetched_at", "series_id", "year", "period", "value").join(
        population_known_at(tables.payloads()), ["fetch_id", "year"], "left").select(
        "fetch_id", "fetched_at", "series_id", "year", "period", "value", "population")
