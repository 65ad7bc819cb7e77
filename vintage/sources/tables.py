"""Reading the landed input tables.

Every input is one Parquet table named after its content under a base folder
(``<base>/<name>.parquet``). Scans are lazy, so Catalyst pushes projections and
filters of each job into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATION_LINES = "pr_data_lines"
SERIES = "pr_series"
PERIODS = "pr_period"
POPULATION_PAYLOADS = "population_payloads"
INDEX_PAGES = "index_pages"
MANIFEST = "ingest_manifest"

#: The six code lists: list name -> (table, code column, text column).
CODE_LISTS = {
    "sector": ("pr_sector", "sector_code", "sector_name"),
    "measure": ("pr_measure", "measure_code", "measure_text"),
    "class": ("pr_class", "class_code", "class_text"),
    "duration": ("pr_duration", "duration_code", "duration_text"),
    "seasonal": ("pr_seasonal", "seasonal_code", "seasonal_text"),
    "footnote": ("pr_footnote", "footnote_code", "footnote_text"),
}


def with_lineage(df: DataFrame, source_object: str | None = None, source_file: str | None = None) -> DataFrame:
    """Adds ``_source_object`` and ``_source_file``: the given names, or, when a file is not
    named, the path of the file each row was read from."""
    from pyspark.sql import functions as F
    obj = F.lit(source_object) if source_object is not None else F.lit(None).cast("string")
    path = F.lit(source_file) if source_file is not None else F.col("_metadata.file_path")
    return df.withColumns({"_source_object": obj, "_source_file": path})


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one input table."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """The input tables of one data folder, read on demand."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def lines(self) -> DataFrame:
        return self(OBSERVATION_LINES)

    def series(self) -> DataFrame:
        return self(SERIES)

    def periods(self) -> DataFrame:
        return self(PERIODS)

    def payloads(self) -> DataFrame:
        return self(POPULATION_PAYLOADS)

    def pages(self) -> DataFrame:
        return self(INDEX_PAGES)

    def manifest(self) -> DataFrame:
        return self(MANIFEST)

    def code_lists(self) -> dict[str, DataFrame]:
        return {name: self(table) for name, (table, _, _) in CODE_LISTS.items()}
