"""Silver code lists, periods and series metadata, and the reports on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators import population as pop_ops
from vintage.operators import reference as ref
from vintage.operators.quality import expectation_report, observe_rules, observed_report
from vintage.session import new_run_dir
from vintage.sources.store import TableStore
from vintage.sources.tables import CODE_LISTS, Tables


def cleaned_code_lists(tables: Tables) -> DataFrame:
    """All six code lists cleaned and stacked as ``list, code, text``."""
    out = None
    for name, (table, code_col, text_col) in CODE_LISTS.items():
        part = ref.clean_code_list(tables(table), name, code_col, text_col)
        out = part if out is None else out.unionByName(part)
    return out


def lookups(tables: Tables) -> DataFrame:
    """Curated code lists: one row per list and code."""
    return ref.curate_code_list(cleaned_code_lists(tables))


def series(tables: Tables) -> DataFrame:
    return ref.curate_series(ref.clean_series(tables.series()))


def enriched(tables: Tables) -> DataFrame:
    return ref.enrich_series(series(tables), lookups(tables))


def orphan_codes(series_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Codes used by series metadata that have no entry in their code list."""
    used = None
    for code_col, list_name, _ in ref.ENRICHMENT:
        part = series_df.select(F.lit(list_name).alias("list"), F.col(code_col).alias("code"), "series_id")
        used = part if used is None else used.unionByName(part)
    # Curated series hold one row per id, so each (list, code) row is a distinct series.
    counts = used.filter(F.col("code").isNotNull()).groupBy("list", "code").agg(
        F.count(F.lit(1)).alias("series"))
    return counts.join(lookups_df.select("list", "code"), ["list", "code"], "left_anti")


def label_collisions(enriched_df: DataFrame) -> DataFrame:
    """Labels shared by two or more series, with the smallest of their ids."""
    return (enriched_df.groupBy("series_label")
            .agg(F.count(F.lit(1)).alias("series"), F.min("series_id").alias("first_series_id"))
            .filter(F.col("series") >= 2))


def reference_expectations(tables: Tables, as_of: dt.date | str = pop_ops.DEFAULT_AS_OF) -> DataFrame:
    """Passes and failures of every rule on the code lists, periods, series and population,
    counted before dropping and deduplication."""
    parts = [expectation_report(ref.clean_periods(tables.periods()), ref.period_rules())
             .select(F.lit("period").alias("dataset"), "*")]
    for name, (table, code_col, text_col) in CODE_LISTS.items():
        cleaned = ref.clean_code_list(tables(table), name, code_col, text_col)
        parts.append(expectation_report(cleaned, ref.code_list_rules(code_col))
                     .select(F.lit(name).alias("dataset"), "*"))
    parts.append(expectation_report(ref.clean_series(tables.series()), ref.series_rules())
                 .select(F.lit("series").alias("dataset"), "*"))
    records = pop_ops.clean_records(pop_ops.latest_records(tables.payloads()))
    parts.append(expectation_report(records, pop_ops.population_rules(as_of))
                 .select(F.lit("population").alias("dataset"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_lookups(store: TableStore, lookups_df: DataFrame) -> dict[str, DataFrame]:
    """One stored table per code list."""
    return {name: store.write(lookups_df.filter(F.col("list") == name).drop("list"), f"lookup_{name}")
            for name in CODE_LISTS}


# Jobs of (spark, data folder) -----------------------------------------------------------

def curate_lookups(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Curated code lists, also written as one stored table per list."""
    store = store or TableStore(spark, new_run_dir(spark, "lookups"))
    out = store.write(lookups(Tables(spark, base_dir)), "lookups")
    write_lookups(store, out)
    return out


def curate_periods(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Curated periods; the three period rules are counted while the table is written."""
    store = store or TableStore(spark, new_run_dir(spark, "periods"))
    cleaned, observation = observe_rules(ref.clean_periods(Tables(spark, base_dir).periods()),
                                         ref.period_rules(), "period_rules")
    out = store.write(ref.curate_periods(cleaned), "periods")
    store.write(observed_report(spark, observation, ref.period_rules(), "period"), "period_expectations")
    return out


def curate_series(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Curated series metadata; the series rules are counted while the table is written."""
    store = store or TableStore(spark, new_run_dir(spark, "series"))
    cleaned, observation = observe_rules(ref.clean_series(Tables(spark, base_dir).series()),
                                         ref.series_rules(), "series_rules")
    out = store.write(ref.curate_series(cleaned), "series")
    store.write(observed_report(spark, observation, ref.series_rules(), "series"), "series_expectations")
    return out


def enriched_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return enriched(Tables(spark, base_dir))


def orphan_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return orphan_codes(series(t), lookups(t))


def series_label_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_collisions(enriched(Tables(spark, base_dir)))


def reference_expectations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reference_expectations(Tables(spark, base_dir))
