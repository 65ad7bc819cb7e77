"""Gold analytics over the current observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vintage.functions import exact_sum
from vintage.operators.observations import ANNUAL_PERIOD, QUARTERS
from vintage.operators.quality import expect_or_drop, not_null

LABEL_COLUMNS = ["series_label", "sector_name", "measure_text", "class_text"]


def quarterly_rows(current: DataFrame) -> DataFrame:
    """Q01-Q04 only; Q05 is an annual average, not a quarter."""
    return current.filter(F.col("period").isin(QUARTERS))


def yearly_sums(current: DataFrame) -> DataFrame:
    """Per series and year: exact sum of the quarterly values and the number of quarters.

    The current rows hold one row per (series, year, period), so the row count of a group
    is its number of distinct periods; a plain count keeps this a single hash aggregate."""
    return (quarterly_rows(current).groupBy("series_id", "year")
            .agg(exact_sum("value").alias("annual_value"),
                 F.count(F.lit(1)).cast("bigint").alias("quarter_count")))


def seasonal_pairs(current: DataFrame) -> DataFrame:
    """Yearly sums of codes published both seasonally adjusted (``PRS``) and unadjusted
    (``PRU``), and their gap, which is taken exactly: one sum with the second part negated."""
    kind, value = F.substring("series_id", 1, 3), F.col("value")
    adjusted = kind == "PRS"
    rows = quarterly_rows(current).filter(kind.isin("PRS", "PRU"))
    out = rows.groupBy(F.expr("substring(series_id, 4)").alias("code"), "year").agg(
        exact_sum(F.when(adjusted, value)).alias("adjusted_sum"), exact_sum(F.when(~adjusted, value)).alias("unadjusted_sum"),
        exact_sum(F.when(adjusted, value).otherwise(-value)).alias("gap"),
        F.count_if(adjusted).alias("adjusted_quarters"), F.count_if(~adjusted).alias("unadjusted_quarters"))
    return out.filter("adjusted_quarters > 0 and unadjusted_quarters > 0")


def label_yearly(yearly: DataFrame, enriched: DataFrame) -> DataFrame:
    """Adds the label and three texts by series; an unknown series keeps NULL labels."""
    labels = enriched.select("series_id", *LABEL_COLUMNS)
    out = yearly.join(labels, "series_id", "left").select(
        "series_id", "year", *LABEL_COLUMNS, "annual_value", "quarter_count")
    return expect_or_drop(out, [not_null("series_id"), not_null("year"), not_null("annual_value")])


def best_year(yearly: DataFrame) -> DataFrame:
    """One row per series: greatest annual value (NaN above every number), later year on a
    tie. Sums are exact, so equal sums are equal doubles. ``row_number == 1`` lets Spark
    limit each window group on both sides of the shuffle."""
    w = Window.partitionBy("series_id").orderBy(F.col("annual_value").desc(), F.col("year").desc())
    ranked = yearly.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    out = ranked.select("series_id", "series_label", F.col("year").alias("best_year"),
                        F.col("annual_value").alias("best_year_value"), "quarter_count")
    return expect_or_drop(out, [not_null("series_id"), not_null("best_year")])


def year_over_year(yearly: DataFrame) -> DataFrame:
    """Each series' yearly sum against the previous calendar year: the previous sum when that
    year exists, the change and the relative change (NULL when the previous sum is zero or
    missing). ``lag`` over a series ordered by year - a window bounded by the series' years."""
    w = Window.partitionBy("series_id").orderBy("year")
    prev_year, prev_value = F.lag("year").over(w), F.lag("annual_value").over(w)
    previous = F.when(prev_year == F.col("year") - 1, prev_value)
    out = yearly.select("series_id", "year", "annual_value", "quarter_count", previous.alias("previous_value"))
    change = F.col("annual_value") - F.col("previous_value")
    return out.withColumns({
        "change": change,
        "relative_change": F.when(F.col("previous_value") != 0, change / F.abs(F.col("previous_value"))),
    })


def join_population(current: DataFrame, population_yearly: DataFrame) -> DataFrame:
    """Current quarterly observations with the population of their year, NULL when the year
    has none. The population side has one row per year, so it is broadcast and the row
    count of the observations is kept."""
    pop = population_yearly.select("year", "population")
    out = quarterly_rows(current).join(F.broadcast(pop), "year", "left").select(
        "series_id", "year", "period", "value", "population")
    return expect_or_drop(out, [not_null("series_id"), not_null("year"), not_null("period")])


def series_period_slice(analysis: DataFrame, series_id: str, period: str) -> DataFrame:
    return analysis.filter((F.col("series_id") == series_id) & (F.col("period") == period))


def matched_years(slice_df: DataFrame) -> DataFrame:
    return slice_df.filter(F.col("population").isNotNull())


def top_best_years(best: DataFrame, k: int = 10) -> DataFrame:
    """The k series with the largest best-year value (NaN first), then by series id."""
    order = [F.col("best_year_value").desc(), F.col("series_id").asc()]
    top = best.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "series_id", "series_label", "best_year", "best_year_value")


def series_count(best: DataFrame) -> DataFrame:
    return best.agg(F.count_distinct("series_id").cast("bigint").alias("series_count"))


def quarter_audit(yearly: DataFrame) -> DataFrame:
    """Smallest and greatest quarter count and the rows with more than four quarters."""
    return yearly.agg(F.min("quarter_count").cast("bigint").alias("min_quarters"),
                      F.max("quarter_count").cast("bigint").alias("max_quarters"),
                      F.sum(F.when(F.col("quarter_count") > 4, 1).otherwise(0)).cast("bigint")
                      .alias("invalid_rows"))


def join_coverage(slice_df: DataFrame) -> DataFrame:
    """Rows of the slice, and how many found a population and how many did not."""
    return slice_df.agg(
        F.count(F.lit(1)).cast("bigint").alias("q3_rows"),
        F.sum(F.when(F.col("population").isNotNull(), 1).otherwise(0)).cast("bigint").alias("population_matches"),
        F.sum(F.when(F.col("population").isNull(), 1).otherwise(0)).cast("bigint").alias("population_missing"))


def annual_average_consistency(current: DataFrame) -> DataFrame:
    """Published annual average (Q05) against the mean of the four current quarters, for
    series-years that have all five rows. One aggregation on (series, year)."""
    q = F.col("period").isin(QUARTERS)
    g = (current.filter(F.col("period").isin([*QUARTERS, ANNUAL_PERIOD]))
         .groupBy("series_id", "year")
         .agg(F.count_if(q).alias("_nq"), F.count_if(F.col("period") == ANNUAL_PERIOD).alias("_na"),
              F.max(F.when(F.col("period") == ANNUAL_PERIOD, F.col("value"))).alias("q05_value"),
              exact_sum(F.when(q, F.col("value"))).alias("_qsum")))
    return (g.filter((F.col("_nq") == 4) & (F.col("_na") == 1))
            .select("series_id", "year", "q05_value", (F.col("_qsum") / 4).alias("quarter_mean"))
            .withColumn("difference", F.col("q05_value") - F.col("quarter_mean")))


def series_coverage(current: DataFrame) -> DataFrame:
    """Span of quarterly data per series and the quarters missing inside it."""
    return (quarterly_rows(current).groupBy("series_id")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count(F.lit(1)).cast("bigint").alias("quarterly_rows"))
            .withColumn("missing_quarters",
                        (F.lit(4) * (F.col("last_year").cast("bigint") - F.col("first_year") + 1))
                        - F.col("quarterly_rows")))


def latest_values(current: DataFrame) -> DataFrame:
    """Most recent quarterly value of every series: greatest year, then greatest period."""
    best = F.max(F.struct("year", "period", "value", "footnote_codes")).alias("_b")
    return (quarterly_rows(current).groupBy("series_id").agg(best)
            .select("series_id", F.col("_b.year").alias("latest_year"), F.col("_b.period").alias("latest_period"),
                    F.col("_b.value").alias("value"), F.col("_b.footnote_codes").alias("footnote_codes")))


def footnote_usage(current: DataFrame, footnotes: DataFrame) -> DataFrame:
    """Current observations per footnote code (split on ',', trimmed, empty pieces ignored,
    each distinct code once per row), with the code's text."""
    pieces = (current.filter(F.col("footnote_codes").isNotNull())
              .select(F.array_distinct(F.filter(F.transform(F.split("footnote_codes", ","), lambda x: F.trim(x)),
                                                lambda x: x != F.lit(""))).alias("_codes"))
              .select(F.explode("_codes").alias("footnote_code")))
    counts = pieces.groupBy("footnote_code").agg(F.count(F.lit(1)).alias("observations"))
    texts = footnotes.select(F.col("code").alias("footnote_code"), F.col("text").alias("footnote_text"))
    return counts.join(texts, "footnote_code", "left").select("footnote_code", "footnote_text", "observations")
