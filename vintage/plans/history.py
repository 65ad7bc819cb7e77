"""Observation history: Type 2 refresh over published versions and reads of it.

The refresh curates the snapshots of every version in one pass over the landed lines
and stores them partitioned by version, so each merge step reads only its own version.
Versions are then applied in ascending order, each one a single full outer join of the
open rows with the snapshot, and each state is written before the next version starts:
a stopped run resumes from the last committed state and a replayed version adds nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import observations as obs
from vintage.operators import scd2
from vintage.session import new_run_dir
from vintage.sources.history_store import HistoryStore, as_utc, from_micros, to_micros
from vintage.sources.store import TableStore, list_children
from vintage.sources.tables import Tables

VERSION_ID = "_version_us"
#: Publication at which ``history_as_of_version`` reads the history back.
DEFAULT_AS_OF_VERSION = dt.datetime(2025, 9, 4, 8, 30, 0, tzinfo=dt.timezone.utc)


@dataclass
class HistoryRun:
    """Stored snapshots and history of one refresh."""
    snapshots: DataFrame
    versions: list[dt.datetime]
    history: DataFrame
    store: HistoryStore

    def snapshot_of(self, version) -> DataFrame:
        micros = F.unix_micros(F.lit(version).cast("timestamp"))
        return self.snapshots.filter(F.col(VERSION_ID) == micros).drop(VERSION_ID, "version")

    def latest_snapshot(self) -> DataFrame:
        return self.snapshot_of(max(self.versions)) if self.versions else self.snapshots.limit(0).drop(
            VERSION_ID, "version")


def stage_snapshots(lines: DataFrame, tables: TableStore) -> tuple[DataFrame, list[dt.datetime]]:
    """Curate all versions in one pass and store them partitioned by version.
    Returns the stored snapshots and the sorted list of versions (one per publication)."""
    # Grouped by the partition column first, the rows leave the aggregation in the order the writer needs.
    snaps = obs.snapshot(lines.withColumn(VERSION_ID, F.unix_micros("version")), VERSION_ID, lines.count()).select(
        F.timestamp_micros(VERSION_ID).alias("version"), *obs.KEY, *obs.TRACKED, VERSION_ID)
    stored = tables.write(snaps, "observation_snapshots", partition_by=[VERSION_ID])
    # The versions are the partition folders of the stored snapshots; no job is needed.
    folders = list_children(tables.spark, tables.latest_path("observation_snapshots"))
    versions = sorted(from_micros(int(f.split("=", 1)[1])) for f in folders if f.startswith(f"{VERSION_ID}="))
    return stored, versions


def apply_versions(store: HistoryStore, snapshots: DataFrame, versions: list[dt.datetime]) -> DataFrame:
    """Apply snapshots in ascending version order onto the stored history, committing a new
    state after each version. The latest applied version may be replayed; earlier ones are
    rejected.

    On an empty store with several versions (a first load), the history of all of them is
    computed and committed in one pass, so neither joins nor scans grow with their number.
    Otherwise each version is one merge of the open rows with its snapshot, and the store
    appends the rows it closes."""
    todo = sorted(as_utc(x) for x in versions)
    open_rows, applied = store.load(open_only=True)
    if not applied and len(todo) > 1:
        wanted = snapshots.filter(F.col(VERSION_ID).isin([to_micros(v) for v in todo])).drop(VERSION_ID)
        return store.commit(scd2.backfill(wanted, todo, obs.KEY, obs.TRACKED), todo)
    history = None
    for v in todo:
        micros = F.unix_micros(F.lit(v).cast("timestamp"))
        snap = snapshots.filter(F.col(VERSION_ID) == micros).drop(VERSION_ID, "version")
        if scd2.check_version(v, applied):
            continue
        changed = scd2.merge_open_rows(open_rows, snap, v, obs.KEY, obs.TRACKED)
        applied = [*applied, v]
        history = store.commit_changes(changed, applied)
        open_rows = store.load(open_only=True)[0]
    return history if history is not None else store.load()[0]


def snapshot_digests(snapshots: DataFrame) -> dict[int, tuple]:
    """Row count and checksum of every version's snapshot, whatever the order of its rows."""
    checksum = F.sum(F.xxhash64(*obs.KEY, *obs.TRACKED).cast("decimal(38,0)"))
    rows = snapshots.groupBy(VERSION_ID).agg(F.count("*").alias("rows"), checksum.cast("string").alias("checksum")).collect()
    return {r[VERSION_ID]: (r["rows"], r["checksum"]) for r in rows}


def refresh_history(spark: SparkSession, lines: DataFrame, root: str) -> HistoryRun:
    """Bring the history stored under ``root`` up to date with all landed lines. Versions not
    yet applied are added. If lines of an applied version came late or changed, or a whole version
    came after a later one was applied, the history is built anew from all snapshots, so it never
    depends on when lines arrived."""
    tables = TableStore(spark, root)
    before = tables.read("snapshot_digests") if tables.exists("snapshot_digests") else None
    known = {r["version"]: (r["rows"], r["checksum"]) for r in before.collect()} if before is not None else {}
    snapshots, versions = stage_snapshots(lines, tables)
    digests = snapshot_digests(snapshots)
    store = HistoryStore(spark, f"{root}/history")
    applied = [as_utc(v) for v in store.load(open_only=True)[1]]
    covered = {to_micros(v) for v in applied} | {v for v in digests if applied and v < to_micros(max(applied))}
    if any(digests.get(v) != known.get(v) for v in covered):
        history = store.commit(scd2.backfill(snapshots.drop(VERSION_ID), versions, obs.KEY, obs.TRACKED), versions)
    else:
        history = apply_versions(store, snapshots, [v for v in versions if not applied or as_utc(v) >= max(applied)])
    tables.write(spark.createDataFrame([(k, *v) for k, v in digests.items()], "version bigint, rows bigint, checksum string"),
                 "snapshot_digests")
    return HistoryRun(snapshots, versions, history, store)


def current_snapshot(lines: DataFrame) -> DataFrame:
    """The open rows of the history without building it: the snapshot of the latest version
    that has passing lines. Only this version's lines are scanned in full."""
    passing = obs.passing_lines(obs.clean_lines(lines.select("version", *obs.REQUIRED)))
    latest, count = passing.groupBy("version").count().orderBy(F.desc("version")).first() or (None, 0)
    return without_validity(obs.snapshot(lines.filter(F.col("version") == F.lit(latest).cast("timestamp")), count=count))


def _run(spark: SparkSession, base_dir: str, label: str) -> HistoryRun:
    return refresh_history(spark, Tables(spark, base_dir).lines(), new_run_dir(spark, label))


def without_validity(df: DataFrame) -> DataFrame:
    return df.select(*obs.KEY, *obs.TRACKED)


# Jobs of (spark, data folder) -----------------------------------------------------------

def refresh_observation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 history of every key over all published versions."""
    return _run(spark, base_dir, "history").history


def current_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open row of every key: the current state that the gold tables read."""
    return current_snapshot(Tables(spark, base_dir).lines())


def history_as_of_version(spark: SparkSession, base_dir: str,
                          t: dt.datetime = DEFAULT_AS_OF_VERSION) -> DataFrame:
    """Observations as they stood at publication ``t``, read back from the history."""
    return without_validity(scd2.as_of(_run(spark, base_dir, "history").history, t))


def observation_change_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts, updates and deletes of keys at each publication."""
    return scd2.change_feed(_run(spark, base_dir, "history").history, obs.KEY, obs.TRACKED)


def version_revision_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publication: inserted, revised and removed observations and the size of revisions."""
    feed = scd2.change_feed(_run(spark, base_dir, "history").history, obs.KEY, obs.TRACKED)
    return scd2.version_revision_stats(feed)


def revision_by_release_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revisions by the number of publications since a key first appeared."""
    run = _run(spark, base_dir, "history")
    return scd2.revision_by_release_age(run.history, run.versions, obs.KEY)


def revision_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: number of versions, first and latest value and how far it moved."""
    return scd2.revision_summary(_run(spark, base_dir, "history").history, obs.KEY)


def history_invariants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of broken Type 2 invariants of the stored history; all zero when correct."""
    run = _run(spark, base_dir, "history")
    return scd2.invariant_counts(run.history, run.latest_snapshot(), obs.KEY, obs.TRACKED)


def history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole history of all published versions in one pass (first loads and recovery),
    stored as one full state of a history store."""
    root = new_run_dir(spark, "backfill")
    snapshots, versions = stage_snapshots(Tables(spark, base_dir).lines(), TableStore(spark, root))
    rows = scd2.backfill(snapshots.drop(VERSION_ID), versions, obs.KEY, obs.TRACKED)
    return HistoryStore(spark, f"{root}/history").commit(rows, versions)


def restart_history_after_stop(spark: SparkSession, base_dir: str, stop_after: int = 2) -> DataFrame:
    """Apply the first ``stop_after`` versions and stop; then a new run, reading only the
    stored history, applies the remaining versions and replays the latest once more."""
    root = new_run_dir(spark, "restart")
    lines = Tables(spark, base_dir).lines()
    snapshots, versions = stage_snapshots(lines, TableStore(spark, root))
    apply_versions(HistoryStore(spark, f"{root}/history"), snapshots, versions[:stop_after])
    resumed = HistoryStore(spark, f"{root}/history")
    apply_versions(resumed, snapshots, versions[stop_after:])
    history = apply_versions(resumed, snapshots, versions[-1:])
    return history
