"""Change detection against the ingestion manifest and keyed manifest updates.

The manifest holds the current state of every tracked source object, one row per
(source_name, source_object). Updates are computed as DataFrames and applied as a new
state (insert new keys, replace matched ones, keep the rest); nothing is mutated in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.operators.quality import assert_unique

MANIFEST_KEY = ["source_name", "source_object"]
MANIFEST_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType(), False),
    T.StructField("source_object", T.StringType(), False),
    T.StructField("source_url", T.StringType()),
    T.StructField("source_modified_dt", T.TimestampType()),
    T.StructField("source_size", T.LongType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("volume_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("first_seen_dt", T.TimestampType()),
    T.StructField("last_seen_dt", T.TimestampType()),
    T.StructField("ingested_dt", T.TimestampType()),
    T.StructField("landing_dir", T.StringType()),
])
MANIFEST_COLUMNS = MANIFEST_SCHEMA.fieldNames()
DIRECTORY_SOURCE = "px_files"
API_SOURCE = "population_api"
#: Objects of the directory that are landed but never parsed as tables.
NON_TABULAR = ["pr.contacts", "pr.txt"]
FETCH_TYPES = ["new", "reactivated", "changed_candidate"]


def manifest_state(manifest: DataFrame, source_name: str, source_object: str | None = None) -> DataFrame:
    out = manifest.filter(F.col("source_name") == source_name)
    if source_object is not None:
        out = out.filter(F.col("source_object") == source_object)
    return out


def classify_changes(listing: DataFrame, manifest: DataFrame, source_name: str = DIRECTORY_SOURCE) -> DataFrame:
    """Every object of the listing or the manifest with one change type; the first true
    condition wins: new, removed, already_removed, reactivated, changed_candidate, unchanged.

    Only metadata (name, time, size, status) takes part in the full outer join, never content.
    Keeps the listing and stored columns needed downstream."""
    lst = listing.select("source_object", F.col("source_url").alias("l_url"),
                         F.col("source_modified_dt").alias("l_modified"), F.col("source_size").alias("l_size"),
                         F.lit(True).alias("_listed"))
    man = manifest_state(manifest, source_name).select(
        "source_object", F.col("status").alias("m_status"), F.col("source_modified_dt").alias("m_modified"),
        F.col("source_size").alias("m_size"), F.lit(True).alias("_stored"))
    j = lst.join(man, "source_object", "full_outer")
    listed, stored = F.col("_listed").isNotNull(), F.col("_stored").isNotNull()
    differs = ~F.col("l_modified").eqNullSafe(F.col("m_modified")) | ~F.col("l_size").eqNullSafe(F.col("m_size"))
    kind = (F.when(listed & ~stored, "new")
            .when(~listed & (F.col("m_status") == "active"), "removed")
            .when(~listed, "already_removed")
            .when(F.col("m_status") == "removed", "reactivated")
            .when(differs, "changed_candidate")
            .otherwise("unchanged"))
    return j.withColumn("change_type", kind)


def content_changes(fingerprints: DataFrame, manifest: DataFrame, source_name: str = DIRECTORY_SOURCE) -> DataFrame:
    """Adds ``content_changed``: TRUE when the object has no stored hash or the hash differs
    (a left join of hashes on the object name; content itself is not shuffled)."""
    stored = manifest_state(manifest, source_name).select("source_object", F.col("content_hash").alias("_stored_hash"))
    return (fingerprints.join(stored, "source_object", "left")
            .withColumn("content_changed", ~F.col("content_hash").eqNullSafe(F.col("_stored_hash")))
            .drop("_stored_hash"))


def change_summary(changes: DataFrame) -> DataFrame:
    return changes.groupBy("change_type").agg(F.count(F.lit(1)).alias("objects"))


def status_summary(manifest: DataFrame, source_name: str = DIRECTORY_SOURCE) -> DataFrame:
    return manifest_state(manifest, source_name).groupBy("status").agg(F.count(F.lit(1)).alias("objects"))


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str] = MANIFEST_KEY) -> DataFrame:
    """Replace matched rows, insert new ones, keep the rest. A repeated key in the updates
    is rejected; empty updates change nothing."""
    assert_unique(updates, keys, "manifest update set")
    cols = target.columns
    return target.join(updates.select(*keys), list(keys), "left_anti").unionByName(updates.select(*cols))


def upsert_preserving(target: DataFrame, updates: DataFrame, keys: Sequence[str] = MANIFEST_KEY,
                      preserve: Sequence[str] = ("first_seen_dt",)) -> DataFrame:
    """As ``upsert``, but a matched row keeps the stored values of ``preserve``. Presence is
    tracked with flags, so a NULL in the update still overwrites the other columns."""
    assert_unique(updates, keys, "manifest update set")
    cols = target.columns
    t = target.withColumn("_t", F.lit(True)).alias("t")
    u = updates.select(*cols).withColumn("_u", F.lit(True)).alias("u")
    j = t.join(u, [F.col(f"t.{k}") == F.col(f"u.{k}") for k in keys], "full_outer")
    in_u = F.col("u._u").isNotNull()
    in_t = F.col("t._t").isNotNull()
    out = []
    for c in cols:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"u.{c}")).alias(c))
        elif c in preserve:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"u.{c}")).alias(c))
        else:
            out.append(F.when(in_u, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return j.select(*out)


def update_where(target: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on the rows matching ``predicate``; other rows unchanged."""
    return target.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})


def version_stamp(ts: Column, zulu: bool = False) -> Column:
    """``yyyyMMdd'T'HHmmss`` and six digits of microseconds of ``ts`` in UTC, whatever the
    session time zone (the instant is shifted so that the session renders its UTC clock)."""
    from pyspark.sql import SparkSession
    active = SparkSession.getActiveSession()
    session_zone = active.conf.get("spark.sql.session.timeZone") if active is not None else "UTC"
    s = F.date_format(F.to_utc_timestamp(ts, session_zone), "yyyyMMdd'T'HHmmssSSSSSS")
    return F.concat(s, F.lit("Z")) if zulu else s


def versioned_paths(objects: DataFrame, landing_dir: str, run_ts: Column) -> DataFrame:
    """Landing directory, version directory and file path of a new version of each object:
    ``<landing_dir>/<object>/v=<stamp>/<object>``."""
    vdir = F.concat_ws("/", F.lit(landing_dir), F.col("source_object"), F.concat(F.lit("v="), version_stamp(run_ts)))
    return objects.select("source_object", F.lit(landing_dir).alias("landing_dir"), vdir.alias("version_dir"),
                          F.concat_ws("/", vdir, F.col("source_object")).alias("file_path"))


def active_sources(manifest: DataFrame, source_name: str = DIRECTORY_SOURCE,
                   exclude: Sequence[str] = tuple(NON_TABULAR)) -> DataFrame:
    """Latest landed path of every active tabular object."""
    return (manifest_state(manifest, source_name)
            .filter((F.col("status") == "active") & ~F.col("source_object").isin(list(exclude)))
            .select("source_object", "volume_path"))


def bronze_table_names(sources: DataFrame, prefix: str = "px_") -> DataFrame:
    from vintage.functions import slug
    return sources.withColumn("table_name", F.concat(F.lit(prefix), slug("source_object"), F.lit("_raw")))


def manifest_updates_without_download(changes: DataFrame, manifest: DataFrame, run_ts: Column,
                                      source_name: str = DIRECTORY_SOURCE) -> DataFrame:
    """Next manifest rows of the changes that need no download: ``removed`` objects get
    status 'removed' (all else kept); ``unchanged`` ones status 'active', last seen now and
    the listing's URL, time and size."""
    stored = manifest_state(manifest, source_name)
    picked = changes.filter(F.col("change_type").isin("removed", "unchanged")).select(
        "source_object", "change_type", "l_url", "l_modified", "l_size")
    j = stored.join(picked, "source_object")
    unchanged = F.col("change_type") == "unchanged"
    return j.select(
        "source_name", "source_object",
        F.when(unchanged, F.col("l_url")).otherwise(F.col("source_url")).alias("source_url"),
        F.when(unchanged, F.col("l_modified")).otherwise(F.col("source_modified_dt")).alias("source_modified_dt"),
        F.when(unchanged, F.col("l_size")).otherwise(F.col("source_size")).alias("source_size"),
        "content_hash", "volume_path",
        F.when(unchanged, F.lit("active")).otherwise(F.lit("removed")).alias("status"),
        "first_seen_dt",
        F.when(unchanged, run_ts).otherwise(F.col("last_seen_dt")).alias("last_seen_dt"),
        "ingested_dt", "landing_dir")
