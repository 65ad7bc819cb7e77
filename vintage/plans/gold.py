"""Gold tables, consumer views and the parity validation of the three questions.

The gold layer reads the open rows of the stored history (a folder of its own per state),
the curated series with their code texts, and the yearly population:

* ``yearly_stats``        - per series and year, exact sum of quarterly values, labelled;
* ``best_year``           - per series, the year with the largest sum (later year on a tie);
* ``us_population_yearly`` - one row per year of the United States population;
* ``population_analysis`` - current quarterly observations with their year's population.

Views: population statistics 2013-2018, the best-year projection and one series slice.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import analytics as an
from vintage.operators import population as pop_ops
from vintage.operators.parity import assert_all_pass, parity
from vintage.plans import history as hist
from vintage.plans import population as pop_plan
from vintage.plans import reference as ref_plan
from vintage.session import new_run_dir
from vintage.sources.store import TableStore
from vintage.sources.tables import Tables

#: The series and quarter of the published slice view.
SLICE_SERIES = "PRS99900000092"
SLICE_PERIOD = "Q01"
#: Inclusive range of years of the population statistics.
STATS_START, STATS_END = 2013, 2018

#: Names of the published consumer views.
BEST_YEAR_VIEW = "v_best_year"
SLICE_VIEW = "v_series_population_slice"

_SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


@dataclass
class GoldInputs:
    history: DataFrame | None
    current: DataFrame
    enriched: DataFrame
    population_yearly: DataFrame


def gold_inputs(spark: SparkSession, base_dir: str, history_label: str | None = None) -> GoldInputs:
    """The silver inputs of gold. Current observations are those of the latest version; the
    history is built, in a new run folder of that label, only for jobs that read it."""
    tables = Tables(spark, base_dir)
    if history_label is None:
        history, current = None, hist.current_snapshot(tables.lines())
    else:
        run = hist.refresh_history(spark, tables.lines(), new_run_dir(spark, history_label))
        history, current = run.history, hist.current_snapshot(tables.lines())
    return GoldInputs(history, current, ref_plan.enriched(tables), pop_plan.us_yearly(tables.payloads()))


def yearly_stats(g: GoldInputs) -> DataFrame:
    return an.label_yearly(an.yearly_sums(g.current), g.enriched)


def population_analysis(g: GoldInputs) -> DataFrame:
    return an.join_population(g.current, g.population_yearly)


def series_slice(g: GoldInputs, series_id: str = SLICE_SERIES, period: str = SLICE_PERIOD) -> DataFrame:
    return an.series_period_slice(population_analysis(g), series_id, period)


def best_year_sql(spark: SparkSession, history: DataFrame) -> DataFrame:
    """Best year per series straight from the open history rows, in SQL."""
    return spark.sql(sql_text("best_year_from_history"), history=history)


def population_stats_sql(spark: SparkSession, yearly: DataFrame, start: int = STATS_START,
                         end: int = STATS_END) -> DataFrame:
    return spark.sql(sql_text("population_stats_from_yearly"), yearly=yearly, start_year=start, end_year=end)


def series_slice_sql(spark: SparkSession, current: DataFrame, yearly: DataFrame,
                     series_id: str = SLICE_SERIES, period: str = SLICE_PERIOD) -> DataFrame:
    return spark.sql(sql_text("series_slice_from_current"), current=current, yearly=yearly,
                     series_id=series_id, period=period)


def validation_results(spark: SparkSession, g: GoldInputs, best: DataFrame | None = None,
                       stats: DataFrame | None = None, slice_df: DataFrame | None = None) -> DataFrame:
    """Published answers of the three questions against independent recomputations."""
    best = best if best is not None else an.best_year(yearly_stats(g))
    stats = stats if stats is not None else pop_ops.population_stats(g.population_yearly, STATS_START, STATS_END)
    slice_df = slice_df if slice_df is not None else series_slice(g)
    q1 = parity("Q1", stats, population_stats_sql(spark, g.population_yearly))
    q2 = parity("Q2", best.select("series_id", "best_year", "best_year_value", "quarter_count"),
                best_year_sql(spark, g.history))
    q3 = parity("Q3", slice_df, series_slice_sql(spark, g.current, g.population_yearly))
    return q1.unionByName(q2).unionByName(q3)


def planted_parity(spark: SparkSession, primary: DataFrame) -> DataFrame:
    """Parity of ``primary`` against a copy with two planted differences: the best year of
    the smallest series raised by one, and the (changed) row of the greatest series repeated.
    Expected: 1 row primary-only, 2 rows alternate-only, FAIL; on empty input PASS."""
    lo, hi = primary.agg(F.min("series_id"), F.max("series_id")).first()
    changed = primary.withColumn(
        "best_year", F.when(F.col("series_id") == F.lit(lo), F.col("best_year") + 1).otherwise(F.col("best_year")))
    alternate = changed.unionByName(changed.filter(F.col("series_id") == F.lit(hi)))
    return parity("planted", primary, alternate)


# Jobs of (spark, data folder) -----------------------------------------------------------

def yearly_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly statistics, written as the yearly gold table."""
    store = TableStore(spark, new_run_dir(spark, "gold"))
    return store.write(yearly_stats(gold_inputs(spark, base_dir)), "yearly_stats")


def best_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best year per series, written as the best-year table and published as a view."""
    store = TableStore(spark, new_run_dir(spark, "gold"))
    yearly = store.write(yearly_stats(gold_inputs(spark, base_dir)), "yearly_stats")
    best = store.write(an.best_year(yearly), "best_year")
    best.createOrReplaceTempView(BEST_YEAR_VIEW)
    return best


def best_year_sql_job(spark: SparkSession, base_dir: str) -> DataFrame:
    run = hist.refresh_history(spark, Tables(spark, base_dir).lines(), new_run_dir(spark, "history"))
    return best_year_sql(spark, run.history)


def population_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations with their year's population, written as the analysis table."""
    store = TableStore(spark, new_run_dir(spark, "gold"))
    return store.write(population_analysis(gold_inputs(spark, base_dir)), "population_analysis")


def series_population_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """One series and quarter across years with population, published as a view."""
    out = series_slice(gold_inputs(spark, base_dir))
    out.createOrReplaceTempView(SLICE_VIEW)
    return out


def matched_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.matched_years(series_slice(gold_inputs(spark, base_dir)))


def top_best_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.top_best_years(an.best_year(yearly_stats(gold_inputs(spark, base_dir))))


def series_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.series_count(an.best_year(yearly_stats(gold_inputs(spark, base_dir))))


def quarter_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.quarter_audit(yearly_stats(gold_inputs(spark, base_dir)))


def join_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.join_coverage(series_slice(gold_inputs(spark, base_dir)))


def run_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """PASS or FAIL per question, stored with the sanity reports (series count, quarter
    audit, join coverage); raises when any question fails."""
    store = TableStore(spark, new_run_dir(spark, "validation"))
    g = gold_inputs(spark, base_dir, "validation")
    yearly = store.write(yearly_stats(g), "yearly_stats")
    best = store.write(an.best_year(yearly), "best_year")
    slice_df = store.write(series_slice(g), "series_population_slice")
    store.write(an.series_count(best), "series_count")
    store.write(an.quarter_audit(yearly), "quarter_audit")
    store.write(an.join_coverage(slice_df), "join_coverage")
    results = store.write(validation_results(spark, g, best=best, slice_df=slice_df), "validation_results")
    assert_all_pass(results)
    return results


def parity_detects_difference(spark: SparkSession, base_dir: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, "parity"))
    return planted_parity(spark, store.write(best_year_sql_job(spark, base_dir), "best_year"))  # read four times


def year_over_year_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly sums of every series against the previous calendar year."""
    return an.year_over_year(yearly_stats(gold_inputs(spark, base_dir)))


def sector_best_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series reaching their best year in each year, per sector."""
    g = gold_inputs(spark, base_dir)
    best = an.best_year(yearly_stats(g))
    sectors = g.enriched.select("series_id", "sector_name")
    return (best.join(sectors, "series_id", "left").groupBy("sector_name", "best_year")
            .agg(F.count(F.lit(1)).alias("series")))


def refresh_gold(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the four gold tables and publish the three consumer views.
    Returns one row per published object with its kind and row count."""
    root = root or new_run_dir(spark, "gold")
    tables = Tables(spark, base_dir)
    run = hist.refresh_history(spark, tables.lines(), new_run_dir(spark, "gold-silver"))
    current = hist.without_validity(run.store.load(open_only=True)[0])
    g = GoldInputs(run.history, current, ref_plan.enriched(tables), pop_plan.us_yearly(tables.payloads()))
    store = TableStore(spark, root)
    us = store.write(g.population_yearly, "us_population_yearly")
    yearly = store.write(yearly_stats(g), "yearly_stats")
    best = store.write(an.best_year(yearly), "best_year")
    analysis = store.write(an.join_population(g.current, us), "population_analysis")
    views = publish_views(us, best, analysis)
    objects = [("us_population_yearly", "table", us), ("yearly_stats", "table", yearly),
               ("best_year", "table", best), ("population_analysis", "table", analysis),
               *[(name, "view", df) for name, df in views.items()]]
    out = None
    for name, kind, df in objects:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("object"), F.lit(kind).alias("kind"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def publish_views(us: DataFrame, best: DataFrame, analysis: DataFrame) -> dict[str, DataFrame]:
    """Consumer views over the stored gold tables, registered as temporary views."""
    views = {
        pop_plan.STATS_VIEW: pop_ops.population_stats(us, STATS_START, STATS_END),
        BEST_YEAR_VIEW: best.select("series_id", "series_label", "best_year", "best_year_value", "quarter_count"),
        SLICE_VIEW: an.series_period_slice(analysis, SLICE_SERIES, SLICE_PERIOD),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def seasonal_pair_gap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both publications of a code are read as one input, so they are of the same version."""
    tables = Tables(spark, base_dir)
    return an.seasonal_pairs(hist.current_snapshot(tables.lines().unionByName(tables("pr_counterpart_lines"))))
