"""Gold tables and consumer views under lasting catalog names, for other sessions to query."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.operators.analytics import best_year, join_population
from vintage.plans import gold

SCHEMA = "gold"

#: What each view shows, over the tables of its schema.
VIEWS = {
    "v_us_population_stats_2013_2018": f"""
        SELECT min(year) AS start_year, max(year) AS end_year, count(*) AS number_of_years,
               avg(double(population)) AS mean_population, stddev_samp(double(population)) AS stddev_population
        FROM {SCHEMA}.us_population_yearly WHERE year BETWEEN {gold.STATS_START} AND {gold.STATS_END}""",
    "v_series_best_year": f"SELECT * FROM {SCHEMA}.series_best_year",
    "v_series_q01_population": f"""
        SELECT * FROM {SCHEMA}.series_population_analysis
        WHERE series_id = '{gold.SLICE_SERIES}' AND period = '{gold.SLICE_PERIOD}'""",
}


def publish_table(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Stores the rows in a folder of their own and points the table there. Readers see the old
    rows until then, and the old files stay."""
    spark, full_name, path = rows.sparkSession, f"{SCHEMA}.{name}", f"{folder}/{name}"
    rows.write.parquet(path)
    if spark.catalog.tableExists(full_name):
        spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(full_name)
    else:
        spark.catalog.createTable(full_name, path=path, source="parquet")
    return spark.table(full_name)


def publish_gold(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Publishes four tables and three views; ``root`` is where table folders are kept. Returns
    ``name, kind, rows`` as a reader finds them. A later application finds them too if the
    session has a lasting catalog, such as a Hive metastore."""
    folder = f"{root.rstrip('/')}/{SCHEMA}-{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {SCHEMA}")
    inputs = gold.gold_inputs(spark, base_dir)
    us = publish_table(inputs.population_yearly, "us_population_yearly", folder)
    yearly = publish_table(gold.yearly_stats(inputs), "series_yearly_stats", folder)
    publish_table(best_year(yearly), "series_best_year", folder)
    publish_table(join_population(inputs.current, us), "series_population_analysis", folder)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {SCHEMA}.{name} AS {query}")
    tables = ["us_population_yearly", "series_yearly_stats", "series_best_year", "series_population_analysis"]
    counts = [spark.table(f"{SCHEMA}.{name}").agg(F.lit(name).alias("name"), F.lit(kind).alias("kind"), F.count("*").alias("rows"))
              for kind, names in (("table", tables), ("view", VIEWS)) for name in names]
    out = counts[0]
    for part in counts[1:]:
        out = out.union(part)
    return out


def publish_gold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes into the session's warehouse folder."""
    return publish_gold(spark, base_dir, spark.conf.get("spark.sql.warehouse.dir"))
