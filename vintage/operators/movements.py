"""How series move from quarter to quarter: jumps to review, forecasts, a common base year and
seasonal adjustment.

All inputs are current observations, one row per series, year and period. Windows cover one
series and are bounded by its quarters, so no series needs more than one task and a popular
series is no larger than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.functions import exact_sum, is_finite
from vintage.operators.analytics import quarterly_rows

#: A change is suspect when it lies more than so many usual distances from the usual change.
JUMP = 5
#: Forecasts follow the line through the quarters of so many years.
TREND_YEARS = 12
#: A line needs at least so many quarters; with fewer the level stays.
TREND_QUARTERS = 6
#: A quarter's own deviation counts as if so many years without one stood beside it.
SEASON_PRIOR = 3


def _quarter_number() -> Column:
    """Consecutive numbers of quarters across years."""
    return F.col("year").cast("bigint") * 4 + F.substring("period", 2, 2).cast("int") - 1


def suspect_observations(current: DataFrame, jump: int = JUMP) -> DataFrame:
    """Quarterly values whose ``change`` from the quarter before lies more than ``jump`` times
    the series' ``spread`` from its ``median_change``; the spread is the median distance of all
    changes from that median. Values count in whole thousandths, which doubles hold exactly up
    to 10^12, so rounding never flags a steady series."""
    by_series = Window.partitionBy("series_id")
    in_order = by_series.orderBy("_quarter")
    rows = quarterly_rows(current).filter(is_finite("value")).select(
        "series_id", "year", "period", "value", F.round(F.col("value") * 1000).alias("_units"), _quarter_number().alias("_quarter"))
    follows = F.lag("_quarter").over(in_order) == F.col("_quarter") - 1
    rows = rows.withColumn("_change", F.when(follows, F.col("_units") - F.lag("_units").over(in_order)))
    rows = rows.filter(F.col("_change").isNotNull()).withColumn("_usual", F.median("_change").over(by_series))
    rows = rows.withColumn("_distance", F.abs(F.col("_change") - F.col("_usual"))).withColumn("_spread", F.median("_distance").over(by_series))
    return rows.filter(F.col("_distance") > jump * F.col("_spread")).select(
        "series_id", "year", "period", "value", (F.col("_change") / 1000).alias("change"), (F.col("_usual") / 1000).alias("median_change"),
        (F.col("_spread") / 1000).alias("spread"))


def forecast_quarters(current: DataFrame, year: int) -> DataFrame:
    """A ``forecast`` of every quarter of ``year`` that has a value, beside that value
    (``actual``) and the same quarter of the year before (``baseline``), which must exist.

    The forecast is the line through the series' quarters of the years before, plus what the
    quarter usually adds to it. Both are regressions over all series at once. Series with few
    quarters keep their mean level, and deviations seen in few years count less."""
    rows = quarterly_rows(current).filter(is_finite("value")).withColumn("_t", _quarter_number() - 4 * year)
    before = rows.filter(F.col("year").between(year - TREND_YEARS, year - 1))
    slope = F.when(F.count("*") >= TREND_QUARTERS, F.regr_slope("value", F.col("_t").cast("double")))
    lines = before.groupBy("series_id").agg(F.avg("_t").alias("_middle"), F.avg("value").alias("_level"), F.coalesce(slope, F.lit(0.0)).alias("_slope"))

    def line(t: Column) -> Column:
        return F.col("_level") + F.col("_slope") * (t - F.col("_middle"))

    away = F.sum(F.col("value") - line(F.col("_t"))) / (F.count("*") + SEASON_PRIOR)
    last = F.max(F.when(F.col("year") == year - 1, F.col("value")))
    seasons = before.join(lines, "series_id").groupBy("series_id", "period").agg(last.alias("baseline"), away.alias("_away"))
    due = rows.filter(F.col("year") == year).select("series_id", "year", "period", "_t", F.col("value").alias("actual"))
    forecast = line(F.col("_t")) + F.col("_away")
    return due.join(seasons.filter(F.col("baseline").isNotNull()), ["series_id", "period"]).join(lines, "series_id").select(
        "series_id", "year", "period", F.when(is_finite(forecast), forecast).otherwise(F.col("baseline")).alias("forecast"), "baseline", "actual")


def rebase(current: DataFrame, index_series: DataFrame, base_year: int) -> DataFrame:
    """Quarterly values of index series as percent of their mean in ``base_year``
    (``base_mean``, taken exactly). Every index series is in the result: one that can't be
    rebased has no ``rebased_value`` but a ``reason``, and one without observations a single row."""
    rows = quarterly_rows(current).join(index_series.select("series_id"), "series_id", "right")
    base = F.when(F.col("year") == base_year, F.col("value"))
    means = rows.groupBy("series_id").agg(F.count(base).alias("_quarters"), (exact_sum(base) / 4).alias("base_mean"), F.count("period").alias("_rows"))
    reason = (F.when(F.col("_rows") == 0, "no quarterly observations").when(F.col("_quarters") < 4, "base year incomplete")
              .when(F.col("base_mean") == 0, "base year mean is zero"))
    return rows.join(means, "series_id").select(
        "series_id", "year", "period", "value", "base_mean", F.when(reason.isNull(), 100 * F.col("value") / F.col("base_mean")).alias("rebased_value"),
        reason.alias("reason"))


def seasonally_adjust(current: DataFrame, unadjusted_series: DataFrame) -> DataFrame:
    """Quarterly values without their usual seasonal deviation (``adjusted_value``).

    The trend is a centred moving average over a year, defined where the two quarters before
    and after exist. A period's factor is its mean deviation from the trend, less the mean of
    all four, so factors add up to nothing. Series without a deviation in each period are left out.
    Deviations are taken in whole thousandths, so a constant series keeps its values."""
    in_order = Window.partitionBy("series_id").orderBy("_quarter")
    rows = quarterly_rows(current).filter(is_finite("value")).join(unadjusted_series.select("series_id"), "series_id", "left_semi").withColumn(
        "_quarter", _quarter_number())
    whole = (F.lag("_quarter", 2).over(in_order) == F.col("_quarter") - 2) & (F.lead("_quarter", 2).over(in_order) == F.col("_quarter") + 2)
    weights = {-2: 1, -1: 2, 0: 2, 1: 2, 2: 1}
    units = F.round(F.col("value") * 1000)
    trend = sum((F.lead(units, step).over(in_order) * weight for step, weight in weights.items()), F.lit(0.0))
    deviations = rows.withColumn("_away", F.when(whole, units * 8 - trend) / 8000).groupBy("series_id", "period").agg(F.avg("_away").alias("_mean"))
    means = deviations.filter(F.col("_mean").isNotNull()).groupBy("series_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "_mean"))).alias("_means"), F.avg("_mean").alias("_all")).filter(F.size("_means") == 4)
    adjusted = F.col("value") - (F.element_at("_means", F.col("period")) - F.col("_all"))
    return rows.join(means, "series_id").select("series_id", "year", "period", "value", adjusted.alias("adjusted_value"))
