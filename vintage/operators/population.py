"""Population curation and the population questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.functions import clean_text, year_of
from vintage.operators.quality import Rule, expect_or_drop, not_null
from vintage.sources.payloads import envelope_check, parse_records

DEFAULT_AS_OF = dt.date(2026, 1, 10)
US_NATION = "united states"


def latest_data_fetch(payloads: DataFrame) -> DataFrame:
    """The one fetch with the greatest ``fetched_at`` (then ``fetch_id``) among those whose
    payload has a ``data`` array: a single-row DataFrame ``fetch_id``."""
    with_data = (envelope_check(payloads).filter(F.col("has_data") & F.col("record_count").isNotNull())
                 .join(payloads.select("fetch_id", "fetched_at"), "fetch_id"))
    best = with_data.agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_b"))
    return best.select(F.col("_b.fetch_id").alias("fetch_id")).filter(F.col("fetch_id").isNotNull())


def latest_records(payloads: DataFrame) -> DataFrame:
    """Typed records of the latest payload that carries data."""
    latest = latest_data_fetch(payloads)
    return parse_records(payloads.join(F.broadcast(latest), "fetch_id"))


def clean_records(records: DataFrame) -> DataFrame:
    return records.withColumns({"nation": clean_text("nation"), "nation_id": clean_text("nation_id")})


def population_rules(as_of: dt.date | str = DEFAULT_AS_OF) -> list[Rule]:
    return [
        not_null("nation"),
        not_null("year"),
        not_null("population"),
        Rule("population_positive", F.col("population") > 0, "drop"),
        Rule("year_in_plausible_range", F.col("year").between(1900, year_of(as_of) + 1), "warn"),
    ]


def curate_population(cleaned_records: DataFrame, keep_index: bool = False) -> DataFrame:
    """One row per exact (nation, year): the surviving record with the smallest index."""
    best = F.min(F.struct("record_index", "nation_id", "population")).alias("_b")
    out = (expect_or_drop(cleaned_records, population_rules())
           .groupBy("nation", "year").agg(best)
           .select("nation", "year", F.col("_b.nation_id").alias("nation_id"),
                   F.col("_b.population").alias("population"),
                   F.col("_b.record_index").alias("record_index")))
    return out if keep_index else out.drop("record_index")


def population_yearly(population_with_index: DataFrame, nation: str = US_NATION) -> DataFrame:
    """One row per year for a nation compared case-insensitively: when several spellings
    survive, the record with the smallest index wins."""
    best = F.min(F.struct("record_index", "nation", "nation_id", "population")).alias("_b")
    return (population_with_index.filter(F.lower("nation") == F.lit(nation.lower()))
            .groupBy("year").agg(best)
            .select(F.col("_b.nation").alias("nation"), F.col("_b.nation_id").alias("nation_id"),
                    "year", F.col("_b.population").alias("population"))
            .filter(F.col("year").isNotNull() & F.col("population").isNotNull()))


def population_stats(yearly: DataFrame, start: int = 2013, end: int = 2018) -> DataFrame:
    """Years present in [start, end], their count, mean and sample standard deviation.
    Always one row; on no rows the count is 0 and the rest NULL."""
    return (yearly.filter(F.col("year").between(start, end))
            .agg(F.min("year").cast("int").alias("start_year"), F.max("year").cast("int").alias("end_year"),
                 F.count(F.lit(1)).cast("bigint").alias("number_of_years"),
                 F.avg(F.col("population").cast("double")).alias("mean_population"),
                 F.stddev_samp(F.col("population").cast("double")).alias("stddev_population")))
