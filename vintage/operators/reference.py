"""Curation of the code lists, the period list and the series metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.functions import clean_text, clean_upper, parse_int, strict_int
from vintage.operators.quality import Rule, clean_strings, expect_or_drop, not_null, require_columns

SERIES_COLUMNS = [
    "series_id", "sector_code", "class_code", "measure_code", "duration_code", "seasonal_code",
    "base_year", "footnote_codes", "begin_year", "begin_period", "end_year", "end_period",
]
SERIES_RAW_COLUMNS = [
    "series_id", "sector_code", "class_code", "measure_code", "duration_code", "seasonal",
    "base_year", "footnote_codes", "begin_year", "begin_period", "end_year", "end_period",
]


# Code lists ------------------------------------------------------------------------------

def clean_code_list(df: DataFrame, list_name: str, code_col: str, text_col: str) -> DataFrame:
    """``list, code, text`` with spaces stripped and empty text made NULL; not deduplicated."""
    require_columns(df, [code_col, text_col], f"code list '{list_name}'")
    cleaned = clean_strings(df.select(F.col(code_col).alias("code"), F.col(text_col).alias("text")), ["code", "text"])
    return cleaned.select(F.lit(list_name).alias("list"), "code", "text")


def code_list_rules(code_col: str) -> list[Rule]:
    return [Rule(f"{code_col}_not_null", F.col("code").isNotNull(), "drop")]


def curate_code_list(cleaned: DataFrame) -> DataFrame:
    """One row per list and code; NULL codes dropped; the smallest non-NULL text wins."""
    return (cleaned.filter(F.col("code").isNotNull())
            .groupBy("list", "code").agg(F.min("text").alias("text")))


# Periods ---------------------------------------------------------------------------------

def clean_periods(df: DataFrame) -> DataFrame:
    cols = ["period", "period_abbr", "period_name"]
    require_columns(df, cols, "period list")
    return clean_strings(df.select(*cols), cols, upper=["period"])


def period_rules() -> list[Rule]:
    return [
        not_null("period"),
        not_null("period_name"),
        Rule("period_code_well_formed", F.col("period").rlike(r"^[A-Z][0-9]{2}$"), "warn"),
    ]


def curate_periods(cleaned: DataFrame) -> DataFrame:
    """One row per upper-cased period: the smallest (abbr, name) pair, NULL last."""
    best = F.min(F.struct(F.col("period_abbr").isNull().alias("_an"), F.col("period_abbr"),
                          F.col("period_name").isNull().alias("_nn"), F.col("period_name"))).alias("_b")
    return (expect_or_drop(cleaned, period_rules())
            .groupBy("period").agg(best)
            .select("period", F.col("_b.period_abbr").alias("period_abbr"),
                    F.col("_b.period_name").alias("period_name")))


# Series ----------------------------------------------------------------------------------

def clean_series(df: DataFrame) -> DataFrame:
    """Typed series metadata, not yet filtered or deduplicated. An unreadable base year
    (anything but '-', empty or an integer) fails the job."""
    require_columns(df, SERIES_RAW_COLUMNS, "series metadata")
    return df.select(
        clean_text("series_id").alias("series_id"),
        clean_text("sector_code").alias("sector_code"),
        clean_text("class_code").alias("class_code"),
        clean_text("measure_code").alias("measure_code"),
        clean_text("duration_code").alias("duration_code"),
        clean_text("seasonal").alias("seasonal_code"),
        strict_int("base_year", "base_year").alias("base_year"),
        clean_text("footnote_codes").alias("footnote_codes"),
        parse_int(clean_text("begin_year")).alias("begin_year"),
        clean_upper("begin_period").alias("begin_period"),
        parse_int(clean_text("end_year")).alias("end_year"),
        clean_upper("end_period").alias("end_period"),
    )


def series_rules() -> list[Rule]:
    return [
        not_null("series_id"),
        not_null("sector_code"),
        not_null("measure_code"),
        Rule("series_id_looks_like_pr", F.col("series_id").startswith("PR"), "warn"),
    ]


def curate_series(cleaned: DataFrame) -> DataFrame:
    """One row per series id: the greatest end year, then the greatest value of each
    remaining column in output order (NULL lowest)."""
    rest = [c for c in SERIES_COLUMNS if c not in ("series_id", "end_year")]
    best = F.max(F.struct(F.col("end_year"), *[F.col(c) for c in rest])).alias("_b")
    return (expect_or_drop(cleaned, series_rules())
            .groupBy("series_id").agg(best)
            .select("series_id", *[F.col(f"_b.{c}").alias(c) for c in SERIES_COLUMNS[1:]]))


# Enrichment ------------------------------------------------------------------------------

#: Code column of a series -> (code list, text column of the enriched series).
ENRICHMENT = [
    ("sector_code", "sector", "sector_name"),
    ("measure_code", "measure", "measure_text"),
    ("class_code", "class", "class_text"),
    ("duration_code", "duration", "duration_text"),
    ("seasonal_code", "seasonal", "seasonal_text"),
]
ENRICHED_COLUMNS = [
    "series_id", "sector_code", "sector_name", "measure_code", "measure_text", "class_code", "class_text",
    "duration_code", "duration_text", "seasonal_code", "seasonal_text", "series_label",
]


def enrich_series(series: DataFrame, lookups: DataFrame) -> DataFrame:
    """Series with the texts of their five codes (left lookups, exact match) and a label
    joining sector name, measure text and class text with ' | ', skipping NULLs.

    Each lookup is the curated code list, one row per code, so the left joins never
    multiply series rows; adaptive execution broadcasts them once their size is known."""
    out = series
    for code_col, list_name, text_col in ENRICHMENT:
        lk = lookups.filter(F.col("list") == list_name).select(
            F.col("code").alias(code_col), F.col("text").alias(text_col))
        out = out.join(lk, code_col, "left")
    label = F.concat_ws(" | ", "sector_name", "measure_text", "class_text")
    return out.withColumn("series_label", label).select(*ENRICHED_COLUMNS)
