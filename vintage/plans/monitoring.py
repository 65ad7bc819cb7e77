"""Operational and consistency reports over the current observations and the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import analytics as an
from vintage.operators import observations as obs
from vintage.plans import history as hist
from vintage.plans import reference as ref_plan
from vintage.sources.tables import Tables

#: Relative standard deviation asked of the distinct-count sketches (HyperLogLog++). At
#: 1 % the error stays well inside a 5 % tolerance.
DISTINCT_RSD = 0.01
#: Relative rank error of the quantile sketch: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.current_snapshot(Tables(spark, base_dir).lines())


def series_without_metadata(current: DataFrame, series: DataFrame) -> DataFrame:
    """Series with current observations but no curated metadata row, with their row count."""
    counts = current.groupBy("series_id").agg(F.count(F.lit(1)).alias("observations"))
    return counts.join(series.select("series_id"), "series_id", "left_anti")


def approx_distinct_keys(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per version, sketch estimates of distinct series and distinct keys. The snapshot of a
    version holds one row per distinct key of its passing lines, so the sketches can run
    over the passing lines themselves: no de-duplication shuffle, and the sketches merge
    map-side, so the shuffle carries one small buffer per task and version."""
    key = F.concat_ws("\u0001", "series_id", F.col("year").cast("string"), "period")
    return lines.groupBy("version").agg(
        F.approx_count_distinct("series_id", rsd).cast("bigint").alias("series_estimate"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("key_estimate"))


def approx_quantiles_by_measure(current: DataFrame, series: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of current values per measure (exact row count), leaving out
    rows without a series and NaN values."""
    measured = (current.filter(~F.isnan("value"))
                .join(series.select("series_id", "measure_code"), "series_id"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (measured.groupBy("measure_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("measure_code", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


# Jobs of (spark, data folder) -----------------------------------------------------------

def annual_average_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.annual_average_consistency(_current(spark, base_dir))


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.series_coverage(_current(spark, base_dir))


def latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.latest_values(_current(spark, base_dir))


def series_without_metadata_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_without_metadata(_current(spark, base_dir), ref_plan.series(Tables(spark, base_dir)))


def current_footnote_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    lookups = ref_plan.lookups(Tables(spark, base_dir)).filter(F.col("list") == "footnote")
    return an.footnote_usage(_current(spark, base_dir), lookups)


def approx_distinct_keys_per_version(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = Tables(spark, base_dir).lines().select("version", *obs.REQUIRED)
    return approx_distinct_keys(obs.passing_lines(obs.clean_lines(lines)))


def approx_value_quantiles_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quantiles_by_measure(_current(spark, base_dir), ref_plan.series(Tables(spark, base_dir)))
