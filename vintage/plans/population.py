"""Population payloads: parsing, curation and the population question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintage.operators import population as pop
from vintage.operators.quality import observe_rules, observed_report
from vintage.sources import payloads as pl
from vintage.session import new_run_dir
from vintage.sources.store import TableStore
from vintage.sources.tables import Tables

#: Name of the published population statistics view.
STATS_VIEW = "v_us_population_stats"


def curated_with_index(payloads: DataFrame) -> DataFrame:
    return pop.curate_population(pop.clean_records(pop.latest_records(payloads)), keep_index=True)


def us_yearly(payloads: DataFrame) -> DataFrame:
    return pop.population_yearly(curated_with_index(payloads))


# Jobs of (spark, data folder) -----------------------------------------------------------

def parse_population_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.parse_records(Tables(spark, base_dir).payloads())


def payload_envelope_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.envelope_check(Tables(spark, base_dir).payloads())


def payload_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.fingerprint(Tables(spark, base_dir).payloads())


def payload_canonical_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.canonical_groups(Tables(spark, base_dir).payloads())


def curate_population(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Cleaned population of the latest payload with data, written as the population table;
    the population rules (drop and warn) are counted while it is written."""
    store = store or TableStore(spark, new_run_dir(spark, "population"))
    records = pop.clean_records(pop.latest_records(Tables(spark, base_dir).payloads()))
    observed, observation = observe_rules(records, pop.population_rules(), "population_rules")
    out = store.write(pop.curate_population(observed), "population")
    store.write(observed_report(spark, observation, pop.population_rules(), "population"), "population_expectations")
    return out


def us_population_yearly(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """United States population per year, written as the yearly population table."""
    store = store or TableStore(spark, new_run_dir(spark, "population"))
    return store.write(us_yearly(Tables(spark, base_dir).payloads()), "us_population_yearly")


def us_population_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample standard deviation 2013-2018, published as a view."""
    stats = pop.population_stats(us_yearly(Tables(spark, base_dir).payloads()))
    stats.createOrReplaceTempView(STATS_VIEW)
    return stats
