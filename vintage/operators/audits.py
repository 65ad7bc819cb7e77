"""Audits: row counts from layer to layer, declared against observed years, and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.operators.analytics import quarterly_rows
from vintage.operators.observations import REQUIRED, clean_lines, failed_drop_rules
from vintage.operators.scd2 import END, START


class UnbalancedError(ValueError):
    """A refresh lost or invented rows."""


def line_groups(lines: DataFrame) -> DataFrame:
    """The landed lines of every publication in groups of up to 64 neighbours of a file: how many
    rows they have, how many lines that is without repeats, and on how many a repeat passes the rules.

    A line is a bit of its group's numbers, so the shuffle carries groups and not lines."""
    typed = clean_lines(lines.select("version", "source_file", "line_no", *REQUIRED))
    bit = F.coalesce(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("line_no", F.lit(64)).cast("int")), F.lit(1).cast("bigint"))
    rows = typed.select("version", "source_file", F.shiftright("line_no", 6).alias("group"), bit.alias("line"),
                        F.when(failed_drop_rules(typed).isNull(), bit).otherwise(0).alias("passing"))
    return rows.groupBy("version", "source_file", "group").agg(
        F.count("*").alias("copies"), F.bit_count(F.bit_or("line")).alias("lines"), F.bit_count(F.bit_or("passing")).alias("passes"))


def reconcile(lines: DataFrame, rejected: DataFrame, snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Row counts of every publication in each layer, and whether they add up (``balanced``):
    every landed line is a repeat, rejected, collapsed into another of its key, or a snapshot
    row, and the history holds as many rows at that publication as the snapshot.

    Each layer is counted by itself with one aggregation; only counts are brought together, one
    row per layer and publication."""
    names = ["landed_lines", "distinct_lines", "passing_lines", "rejected_lines", "snapshot_rows", "started", "ended"]

    def counts(rows: DataFrame, version: str, **found: Column) -> DataFrame:
        return rows.groupBy(F.col(version).alias("version")).agg(
            *[found.get(name, F.lit(0)).cast("bigint").alias(name) for name in names])

    layers = [counts(line_groups(lines), "version", landed_lines=F.sum("copies"), distinct_lines=F.sum("lines"), passing_lines=F.sum("passes")),
              counts(rejected, "version", rejected_lines=F.count("*")), counts(snapshots, "version", snapshot_rows=F.count("*")),
              counts(history, START, started=F.count("*")), counts(history.filter(F.col(END).isNotNull()), END, ended=F.count("*"))]
    stacked = layers[0]
    for layer in layers[1:]:
        stacked = stacked.unionByName(layer)
    so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)  # one row per publication
    rows = stacked.groupBy("version").agg(*[F.sum(name).alias(name) for name in names]).withColumn(
        "_valid", F.sum(F.col("started") - F.col("ended")).over(so_far))
    out = rows.select(
        "version", "landed_lines", (F.col("landed_lines") - F.col("distinct_lines")).alias("repeated_lines"), "rejected_lines",
        (F.col("passing_lines") - F.col("snapshot_rows")).alias("collapsed_lines"), "snapshot_rows",
        F.when(F.col("snapshot_rows") == 0, F.lit(0)).otherwise(F.col("_valid")).cast("bigint").alias("history_rows"))
    return out.withColumn("balanced", F.expr("""landed_lines = repeated_lines + rejected_lines + collapsed_lines + snapshot_rows
        AND collapsed_lines >= 0 AND history_rows = snapshot_rows"""))


def assert_balanced(audit: DataFrame) -> None:
    """Fails naming the publications whose counts don't add up."""
    off = audit.filter(~F.col("balanced")).orderBy("version").collect()
    if off:
        raise UnbalancedError("row counts do not balance: " + "; ".join(str(r.asDict()) for r in off))


def metadata_span(series: DataFrame, current: DataFrame) -> DataFrame:
    """Per series of the metadata, how its observed years fit the declared span: the number of
    them before and after it, and of declared years without any. Declared years are counted,
    not listed, so a mistyped span of a billion years costs nothing."""
    years = current.select("series_id", "year").distinct().join(series.select("series_id", "begin_year", "end_year"), "series_id")
    year, begin, end = F.col("year"), F.col("begin_year"), F.col("end_year")
    seen = years.groupBy("series_id").agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year"), F.count_if(year < begin).alias("_before"),
        F.count_if(year > end).alias("_after"), F.count_if(year.between(begin, end)).alias("_inside"))

    def known(count: Column, *bounds: Column) -> Column:
        missing = bounds[0].isNull() if len(bounds) == 1 else bounds[0].isNull() | bounds[1].isNull()
        return F.when(~missing, F.coalesce(count, F.lit(0)).cast("bigint"))

    declared = F.greatest(end.cast("bigint") - begin + 1, F.lit(0))
    return series.select("series_id", "begin_year", "end_year").join(seen, "series_id", "left").select(
        "series_id", "begin_year", "end_year", "first_year", "last_year", known(F.col("_before"), begin).alias("years_before"),
        known(F.col("_after"), end).alias("years_after"), known(declared - F.coalesce("_inside", F.lit(0)), begin, end).alias("years_missing"))


#: Levels of the coverage report: each adds a code to the one before.
COVERAGE_LEVELS = {"total": [], "sector": ["sector_code"], "sector_measure": ["sector_code", "measure_code"],
                   "sector_measure_duration": ["sector_code", "measure_code", "duration_code"]}


def coverage_with_subtotals(series: DataFrame, current: DataFrame) -> DataFrame:
    """Declared series, observed series and observations of every group of codes, with subtotals
    and the total. Observations are counted per series first, so the four levels, found in one
    pass, expand series and not observations. ``level`` tells a subtotal from a missing code."""
    codes = COVERAGE_LEVELS["sector_measure_duration"]
    seen = quarterly_rows(current).groupBy("series_id").agg(
        F.count("*").alias("_rows"), F.min("year").alias("_first"), F.max("year").alias("_last"))
    each = series.select("series_id", *codes, F.lit(1).alias("_declared")).join(seen, "series_id", "full_outer")
    counts = [F.count("_declared").alias("declared_series"), F.count("_rows").alias("observed_series"),
              F.coalesce(F.sum("_rows"), F.lit(0)).alias("observations"), F.min("_first").alias("first_year"), F.max("_last").alias("last_year")]
    # One bit for each code that a level leaves out.
    left_out = {2 ** (len(codes) - len(used)) - 1: level for level, used in COVERAGE_LEVELS.items()}
    level = F.coalesce(*[F.when(F.col("_left_out") == bits, name) for bits, name in left_out.items()])
    grouped = each.groupingSets([[F.col(c) for c in used] for used in COVERAGE_LEVELS.values()], *codes)
    return grouped.agg(F.grouping_id().alias("_left_out"), *counts).select(
        level.alias("level"), *codes, "declared_series", "observed_series", "observations", "first_year", "last_year")
