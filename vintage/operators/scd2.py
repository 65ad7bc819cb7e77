"""Type 2 history from full snapshots.

History rows carry the key, the tracked columns and a half-open validity interval
``[__START_AT, __END_AT)``; ``__END_AT`` NULL marks the open row of a key.

Applying a snapshot at version ``v`` (``merge_open_rows``) is one full outer join of the
open rows with the snapshot on the key; closed rows are never read, so a store only appends
the rows a version closes and replaces the open set:

* key only in the snapshot: open a row at ``v`` (also for a key that returns);
* key in both, tracked columns equal (NULL-safe, NaN equal to NaN): unchanged;
* key in both, tracked columns differ: close the open row at ``v`` and open a new one;
* key only in the history: close the open row at ``v``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START = "__START_AT"
END = "__END_AT"


class VersionOrderError(ValueError):
    pass


def _same(a: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in a:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of every key."""
    return history.filter(F.col(END).isNull())


def merge_snapshot(history: DataFrame, snapshot: DataFrame, version, keys: Sequence[str],
                   tracked: Sequence[str]) -> DataFrame:
    """The next history after applying ``snapshot`` (one row per key) at ``version``.
    No guards; see ``apply_snapshot``."""
    cols = [*keys, *tracked]
    closed = history.filter(F.col(END).isNotNull()).select(*cols, START, END)
    return closed.unionByName(merge_open_rows(current_rows(history), snapshot, version, keys, tracked))


def merge_open_rows(open_rows: DataFrame, snapshot: DataFrame, version, keys: Sequence[str],
                    tracked: Sequence[str]) -> DataFrame:
    """The rows a snapshot at ``version`` changes: the open rows it closes (with their end)
    and the open rows after it (kept, revised or new). Closed history is not touched, so a
    store can append the newly closed rows and replace only the open ones."""
    cols = [*keys, *tracked]
    ts_type = open_rows.schema[START].dataType
    v = F.lit(version).cast(ts_type)
    opened = open_rows.select(*cols, START).withColumn("_o", F.lit(True)).alias("o")
    # Rows per key, computed on the partitioning and order the join needs anyway, so the
    # repeated-key guard costs no extra shuffle or job.
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    snap = snapshot.select(*cols).withColumn("_s", per_key).alias("s")
    joined = opened.join(snap, [F.col(f"o.{k}") == F.col(f"s.{k}") for k in keys], "full_outer")
    repeated = F.concat(F.lit(f"snapshot of version {version} repeats key "),
                        F.to_json(F.struct(*[F.col(f"s.{k}") for k in keys])))
    joined = joined.filter(F.when(F.col("s._s") > 1, F.raise_error(repeated).cast("boolean"))
                           .otherwise(F.lit(True)))

    in_o = F.col("o._o").isNotNull()
    in_s = F.col("s._s").isNotNull()
    equal = _same(tracked, "o", "s")
    key_cols = [F.coalesce(F.col(f"o.{k}"), F.col(f"s.{k}")).alias(k) for k in keys]

    def row(side: str, start: Column, end: Column) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in tracked],
                        start.alias(START), end.alias(END))

    null_ts = F.lit(None).cast(ts_type)
    keep_open = row("o", F.col(f"o.{START}"), null_ts)
    close_old = row("o", F.col(f"o.{START}"), v)
    open_new = row("s", v, null_ts)
    out_rows = (
        F.when(in_o & in_s & equal, F.array(keep_open))
        .when(in_o & in_s, F.array(close_old, open_new))
        .when(in_o, F.array(close_old))
        .otherwise(F.array(open_new))
    )
    return joined.select(*key_cols, F.explode(out_rows).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in tracked], F.col(f"_r.{START}").alias(START),
        F.col(f"_r.{END}").alias(END))


def check_version(version, applied_versions: Sequence) -> bool:
    """``True`` when ``version`` is the latest applied one (a replay, which changes nothing);
    raises when it is below that."""
    if applied_versions and version == max(applied_versions):
        return True
    if applied_versions and version < max(applied_versions):
        raise VersionOrderError(f"version {version} is not above the latest applied version {max(applied_versions)}")
    return False


def apply_snapshot(history: DataFrame, snapshot: DataFrame, version, keys: Sequence[str],
                   tracked: Sequence[str], applied_versions: Sequence) -> DataFrame | None:
    """Guarded snapshot merge. Returns the next history, or ``None`` when ``version`` was
    already applied: replaying a stored version changes nothing, which makes a resumed run
    idempotent.

    Rejects a version that is not above every applied one here, and a snapshot with a
    repeated key when the merge runs. ``applied_versions`` is the small list of versions
    already in the history."""
    if check_version(version, applied_versions):
        return None
    return merge_snapshot(history, snapshot, version, keys, tracked)


def backfill(snapshots: DataFrame, versions: Sequence, keys: Sequence[str], tracked: Sequence[str],
             version_col: str = "version") -> DataFrame:
    """Type 2 history of many snapshots at once, equal to applying them one by one in
    version order onto an empty history.

    Rows of a key, ordered by version, form runs: a run starts where the key appears after
    an absence (or for the first time) or its tracked columns change. A run's row starts at
    its first version and ends at the version after its last one (open when that is the
    latest version). Everything is a window on the key (a key holds at most one row per
    version, so windows are bounded; a second one fails the job) - one shuffle in total instead of one join per version.
    ``versions`` is the sorted list of all published versions (one per publication)."""
    order = sorted(versions)
    vtype = snapshots.schema[version_col].dataType
    lookup = F.array(*[F.lit(v).cast(vtype) for v in order])
    index = F.array_position(lookup, F.col(version_col)).cast("int")
    by_key = Window.partitionBy(*keys).orderBy("_vi")
    rows = snapshots.select(*keys, *tracked, index.alias("_vi"))
    prev_vi = F.lag("_vi").over(by_key)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_key))
    repeated = F.concat(F.lit("a snapshot repeats key "), F.to_json(F.struct(*keys)))
    begins = (prev_vi.isNull() | (prev_vi != F.col("_vi") - 1) | changed).cast("int")
    latest = F.last("_vi").over(by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    starts = rows.withColumns({"_start": F.when(prev_vi == F.col("_vi"), F.raise_error(repeated).cast("int")).otherwise(begins),
                               "_prev": prev_vi, "_latest": latest})
    # A run ends where the row before the next run's first one stands. Both windows share one sort.
    last_in_run = F.coalesce(F.lead("_prev").over(by_key), F.col("_latest"))
    heads = starts.filter(F.col("_start") == 1).withColumn("_last", last_in_run)
    end = F.when(F.col("_last") < len(order), F.element_at(lookup, F.col("_last") + 1))
    return heads.select(*keys, *tracked, F.element_at(lookup, F.col("_vi")).alias(START), end.alias(END))


def as_of(history: DataFrame, t: dt.datetime | str | Column) -> DataFrame:
    """Rows valid at ``t``: ``__START_AT <= t < __END_AT`` (open rows have no end)."""
    tc = t if isinstance(t, Column) else F.lit(t).cast("timestamp")
    return history.filter((F.col(START) <= tc) & (F.col(END).isNull() | (F.col(END) > tc)))


def rollback(history: DataFrame, before) -> DataFrame:
    """The history as it stood before ``before`` was applied: rows starting at or after it
    are removed and rows it closed are open again."""
    b = F.lit(before).cast(history.schema[START].dataType)
    return (history.filter(F.col(START) < b)
            .withColumn(END, F.when(F.col(END) < b, F.col(END))))


def change_feed(history: DataFrame, keys: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Inserts, updates and deletes per version, derived from interval boundaries: a row
    starting where the key's previous row ended is an update, any other start an insert, and
    an end not followed by a start at the same time a delete. ``lag``/``lead`` over the rows
    of a key ordered by start: one shuffle on the key, windows bounded by the publications."""
    w = Window.partitionBy(*keys).orderBy(START)
    prev_end, next_start = F.lag(END).over(w), F.lead(START).over(w)
    rows = history.select(*keys, *tracked, START, END, prev_end.alias("_prev_end"), next_start.alias("_next"),
                          *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked])
    is_update = F.col("_prev_end").isNotNull() & (F.col("_prev_end") == F.col(START))

    def change(version: Column, kind: Column, old: list[Column], new: list[Column]) -> Column:
        fields = [c for t, o, n in zip(tracked, old, new) for c in (o.alias(f"old_{t}"), n.alias(f"new_{t}"))]
        return F.struct(version.alias("version"), kind.alias("change_type"), *fields)

    nulls = [F.lit(None).cast(history.schema[c].dataType) for c in tracked]
    start_change = change(F.col(START), F.when(is_update, "update").otherwise("insert"),
                          [F.when(is_update, F.col(f"_prev_{c}")) for c in tracked], [F.col(c) for c in tracked])
    delete = change(F.col(END), F.lit("delete"), [F.col(c) for c in tracked], nulls)
    deleted = F.col(END).isNotNull() & (F.col("_next").isNull() | (F.col("_next") != F.col(END)))
    events = F.when(deleted, F.array(start_change, delete)).otherwise(F.array(start_change))
    out = rows.select(*keys, F.explode(events).alias("_c"))
    return out.select(F.col("_c.version").alias("version"), *keys, F.col("_c.change_type").alias("change_type"),
                      *[F.col(f"_c.{p}_{t}").alias(f"{p}_{t}") for t in tracked for p in ("old", "new")])


def version_revision_stats(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Per version of a change feed: inserted, updated and deleted keys, how many updates
    changed the value (not only the footnote), and the mean and largest absolute change of
    the value over updates where both values are finite. One aggregation on the version."""
    old, new = F.col(f"old_{value_col}"), F.col(f"new_{value_col}")
    finite = ~F.isnan(old) & ~F.isnan(new) & (F.abs(old) != float("inf")) & (F.abs(new) != float("inf"))
    is_update = F.col("change_type") == "update"
    moved = F.when(is_update & finite, F.abs(new - old))
    return feed.groupBy("version").agg(
        F.count_if(F.col("change_type") == "insert").cast("bigint").alias("inserts"),
        F.count_if(is_update).cast("bigint").alias("updates"),
        F.count_if(F.col("change_type") == "delete").cast("bigint").alias("deletes"),
        F.count_if(is_update & ~old.eqNullSafe(new)).cast("bigint").alias("value_revisions"),
        F.avg(moved).alias("mean_abs_revision"),
        F.max(moved).alias("max_abs_revision"))


def revision_by_release_age(history: DataFrame, versions: Sequence, keys: Sequence[str],
                            value_col: str = "value") -> DataFrame:
    """How values move with the age of a key, counted in publications since the key first
    appeared: per age of one or more, the history rows started at that age, how many of them
    moved the value away from its first publication, and the mean and largest absolute
    distance from it over finite values. A window per key (bounded by the publications) and
    one aggregation on the age."""
    order = sorted(versions)
    lookup = F.array(*[F.lit(v).cast(history.schema[START].dataType) for v in order])
    by_key = Window.partitionBy(*keys).orderBy(START)
    first_value = F.first(value_col).over(by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first_start = F.min(START).over(Window.partitionBy(*keys))
    aged = history.select(
        (F.array_position(lookup, F.col(START)) - F.array_position(lookup, first_start)).cast("int").alias("age"),
        F.col(value_col).alias("_v"), first_value.alias("_first"))
    v, first = F.col("_v"), F.col("_first")
    finite = ~F.isnan(v) & ~F.isnan(first) & (F.abs(v) != float("inf")) & (F.abs(first) != float("inf"))
    moved = F.when(finite, F.abs(v - first))
    return (aged.filter(F.col("age") >= 1).groupBy("age").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(~v.eqNullSafe(first)).cast("bigint").alias("value_revisions"),
        F.avg(moved).alias("mean_abs_revision"),
        F.max(moved).alias("max_abs_revision")))


def revision_summary(history: DataFrame, keys: Sequence[str], value_col: str = "value") -> DataFrame:
    """Per key: number of history rows, first and latest value, their difference, open or not."""
    return (history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(value_col, START).alias("first_value"),
        F.max_by(value_col, START).alias("latest_value"),
        F.max(F.col(END).isNull()).alias("is_open"))
        .withColumn("revision", F.col("latest_value") - F.col("first_value"))
        .select(*keys, "versions", "first_value", "latest_value", "revision", "is_open"))


def _overlap_counts(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of intersecting pairs of non-empty intervals per key, without forming pairs.

    With the rows of a key ordered by start (position ``r``), the rows whose start lies
    before the end ``e`` of row ``r`` form a prefix of that order, so row ``r`` intersects
    exactly ``#{start < e} - r`` later rows. ``#{start < e}`` is a running count over the
    starts and ends of the key sorted together (ends before starts on equal times)."""
    far = F.lit(dt.datetime(9999, 12, 31)).cast(history.schema[START].dataType)
    nonempty = history.filter(F.col(END).isNull() | (F.col(END) > F.col(START))).select(
        *keys, F.col(START).alias("s"), F.coalesce(F.col(END), far).alias("e"))
    by_key = Window.partitionBy(*keys)
    in_order = by_key.orderBy("s", "e")
    # Few keys, none in a correct history, have a row that starts before an earlier one has ended.
    meets = F.coalesce(F.max("e").over(in_order.rowsBetween(Window.unboundedPreceding, -1)) > F.col("s"), F.lit(False))
    ranked = (nonempty.withColumns({"_r": F.row_number().over(in_order), "_meets": meets})
              .withColumn("_any", F.max("_meets").over(by_key)).filter("_any"))
    points = ranked.select(*keys, F.col("s").alias("t"), F.lit(1).alias("_kind"), F.lit(1).alias("_is_start"),
                           F.lit(None).cast("int").alias("_r")).unionByName(
        ranked.select(*keys, F.col("e").alias("t"), F.lit(0).alias("_kind"), F.lit(0).alias("_is_start"), "_r"))
    running = F.sum("_is_start").over(by_key.orderBy("t", "_kind").rowsBetween(Window.unboundedPreceding, 0))
    probes = points.withColumn("_before", running).filter(F.col("_kind") == 0)
    return probes.groupBy(*keys).agg(F.sum(F.col("_before") - F.col("_r")).alias("_pairs"))


def invariant_counts(history: DataFrame, latest_snapshot: DataFrame, keys: Sequence[str],
                     tracked: Sequence[str]) -> DataFrame:
    """One row of five counts that are all zero for a correct history. Each count is its own
    aggregate; the one-row results are stacked and summed, so no join is needed."""
    names = ["keys_with_several_open", "overlapping_pairs", "empty_intervals",
             "open_rows_not_in_latest", "latest_rows_not_open"]

    def only(**given: Column) -> list[Column]:
        return [given.get(n, F.lit(None)).cast("bigint").alias(n) for n in names]

    several_open = (history.filter(F.col(END).isNull()).groupBy(*keys).count()
                    .agg(*only(keys_with_several_open=F.count_if(F.col("count") > 1))))
    overlaps = _overlap_counts(history, keys).agg(*only(overlapping_pairs=F.sum("_pairs")))
    empty = history.agg(*only(empty_intervals=F.count_if(F.col(END) <= F.col(START))))
    cols = [*keys, *tracked]
    signed = (current_rows(history).select(*cols, F.lit(1).alias("_w"))
              .unionByName(latest_snapshot.select(*cols, F.lit(-1).alias("_w"))))
    diff = signed.groupBy(*cols).agg(F.sum("_w").alias("_d")).agg(*only(
        open_rows_not_in_latest=F.sum(F.greatest(F.col("_d"), F.lit(0))),
        latest_rows_not_open=F.sum(F.greatest(-F.col("_d"), F.lit(0)))))
    stacked = several_open.unionByName(overlaps).unionByName(empty).unionByName(diff)
    return stacked.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in names])
