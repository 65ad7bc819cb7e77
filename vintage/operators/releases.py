"""Comparing publications with each other: moved best years, and keys they have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.functions import sum_from_parts, sum_parts
from vintage.operators.analytics import quarterly_rows
from vintage.operators.scd2 import END, START


def best_year_changes(history: DataFrame) -> DataFrame:
    """Series whose best year at a publication is another than at the one before: ``change`` is
    ``moved``, ``new`` or ``gone``.

    Only changed history rows are read: each adds its value to its year's sum when it starts and
    takes it off when it ends. Sums are exact, so they equal those of a whole snapshot. Of each
    series, the sums of its years are compared only at publications that changed one of them."""
    parts = sum_parts("value")

    def turned(part: Column) -> Column:
        return F.when(F.col("_sign") > 0, part).otherwise(-part)

    ends = F.filter(F.array(F.struct(F.col(START).alias("at"), F.lit(1).alias("sign")), F.struct(F.col(END).alias("at"), F.lit(-1).alias("sign"))),
                    lambda e: e["at"].isNotNull())
    events = quarterly_rows(history).select("series_id", "year", "value", F.inline(ends).alias("_at", "_sign"))
    steps = events.groupBy("series_id", "year", "_at").agg(
        F.sum("_sign").alias("quarters"), *[F.sum(turned(part)).alias(name) for name, part in parts.items()])
    by_year = Window.partitionBy("series_id", "year").orderBy("_at")
    so_far = by_year.rowsBetween(Window.unboundedPreceding, 0)
    total = sum_from_parts({name: F.sum(name).over(so_far) for name in parts})
    sums = steps.select("series_id", "year", F.col("_at").alias("since"), F.lead("_at").over(by_year).alias("until"),
                        F.sum("quarters").over(so_far).alias("quarters"), total.alias("value"))
    series = sums.groupBy("series_id").agg(F.collect_list(F.struct("since", "until", "quarters", "value", "year")).alias("sums"))

    def best(at: Column) -> Column:
        valid = F.filter("sums", lambda s: (s["since"] <= at) & (s["until"].isNull() | (s["until"] > at)) & (s["quarters"] > 0))
        return F.array_max(F.transform(valid, lambda s: F.struct(s["value"].alias("value"), s["year"].alias("year"))))

    moments = F.array_sort(F.array_distinct(F.col("sums.since")))
    bests = F.transform(moments, lambda at: F.struct(at.alias("version"), best(at).alias("best")))
    rows = series.select("series_id", bests.alias("bests")).select("series_id", "bests", F.posexplode("bests").alias("_i", "_now"))
    now, before = F.col("_now.best"), F.when(F.col("_i") > 0, F.get("bests", F.col("_i") - 1)["best"])
    change = F.when(before.isNull(), "new").when(now.isNull(), "gone").otherwise("moved")
    first = history.agg(F.min(START).alias("_first"))  # one row: nothing precedes the first publication
    return rows.join(F.broadcast(first), F.col("_now.version") > F.col("_first")).filter(~now["year"].eqNullSafe(before["year"])).select(
        F.col("_now.version").alias("version"), "series_id", change.alias("change"), before["year"].alias("previous_best_year"),
        before["value"].alias("previous_value"), now["year"].alias("best_year"), now["value"].alias("best_year_value"))


def key_summaries(rows: DataFrame, keys: list[str], size: int = 14) -> DataFrame:
    """One small ``summary`` (a theta sketch) of the keys of every ``version``. Repeated rows
    change nothing, so rows need no deduplication. ``size`` is the power of two of kept hashes;
    14 gives counts within about one percent."""
    return rows.groupBy("version").agg(F.theta_sketch_agg(F.xxhash64(*keys), size).alias("summary"))


def merge_summaries(stored: DataFrame, added: DataFrame, size: int = 14) -> DataFrame:
    """Stored summaries with those of further rows, of new publications or late ones of old."""
    return stored.unionByName(added).groupBy("version").agg(F.theta_union_agg("summary", size).alias("summary"))


def key_overlap(summaries: DataFrame, size: int = 14) -> DataFrame:
    """Estimates for every pair of publications: ``shared_keys``, and ``all_keys`` of either.
    There is one small row per publication, whatever the number of observations."""
    earlier = summaries.select(F.col("version").alias("earlier_version"), F.col("summary").alias("_earlier"))
    later = summaries.select(F.col("version").alias("later_version"), F.col("summary").alias("_later"))
    return earlier.join(later, F.col("earlier_version") < F.col("later_version")).select(
        "earlier_version", "later_version", F.theta_sketch_estimate(F.theta_intersection("_earlier", "_later")).alias("shared_keys"),
        F.theta_sketch_estimate(F.theta_union("_earlier", "_later", size)).alias("all_keys"))
