"""Reports on the movement of current values: jumps, forecasts, common base year, seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import movements
from vintage.plans import history as hist
from vintage.plans import reference as ref_plan
from vintage.session import new_run_dir
from vintage.sources.store import TableStore
from vintage.sources.tables import Tables

FORECAST_YEAR = 2025
BASE_YEAR = 2017
#: Duration code of index numbers, and seasonal code of series published unadjusted.
INDEX_DURATION, UNADJUSTED = "1", "U"


def suspect_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current quarterly values that jump far outside their series' usual movement."""
    return movements.suspect_observations(hist.current_snapshot(Tables(spark, base_dir).lines()))


def forecast_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of the latest year from the years before, beside the published values."""
    return movements.forecast_quarters(hist.current_snapshot(Tables(spark, base_dir).lines()), FORECAST_YEAR)


def rebased_index_series(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """All index series on one base year, and beside them the table ``not_rebased`` of those for
    which that is impossible, with the reason. Both are read from one stored result."""
    store = store or TableStore(spark, new_run_dir(spark, "rebased"))
    tables = Tables(spark, base_dir)
    index_series = ref_plan.series(tables).filter(F.col("duration_code") == INDEX_DURATION)
    rows = store.write(movements.rebase(hist.current_snapshot(tables.lines()), index_series, BASE_YEAR), "index_series")
    store.write(rows.filter(F.col("reason").isNotNull()).select("series_id", "reason").distinct(), "not_rebased")
    return rows.filter(F.col("reason").isNull()).drop("reason")


def seasonally_adjusted_quarters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series published unadjusted, without their seasonal pattern."""
    tables = Tables(spark, base_dir)
    unadjusted = ref_plan.series(tables).filter(F.col("seasonal_code") == UNADJUSTED)
    return movements.seasonally_adjust(hist.current_snapshot(tables.lines()), unadjusted)
