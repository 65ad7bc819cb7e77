"""Cleaning, rules and deduplication of landed observation lines.

A landed line carries raw text: ``series_id`` padded to a fixed width, ``year`` and
``value`` right-aligned, lower-case or padded periods, ``-`` for a missing value.
``clean_lines`` types them; ``snapshot`` turns the lines of every published version
into one row per version and key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.functions import clean_text, clean_upper, parse_double, parse_int, year_of
from vintage.operators.quality import Rule, expect_or_drop, not_null, require_columns

KEY = ["series_id", "year", "period"]
TRACKED = ["value", "footnote_codes"]
REQUIRED = ["series_id", "year", "period", "value", "footnote_codes"]
DEFAULT_AS_OF = dt.date(2026, 1, 10)
QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
ANNUAL_PERIOD = "Q05"
#: Lines that one task sorts, at about 200 bytes each.
LINES_PER_TASK = 500_000


def clean_lines(lines: DataFrame) -> DataFrame:
    """Typed observation lines; every other column of the input is kept as is."""
    require_columns(lines, REQUIRED, "observation lines")
    return lines.withColumns({
        "series_id": clean_text("series_id"),
        "year": parse_int("year"),
        "period": clean_upper("period"),
        "value": parse_double("value"),
        "footnote_codes": clean_text("footnote_codes"),
    })


def drop_rules() -> list[Rule]:
    """Rows failing these never reach the snapshot."""
    return [
        not_null("series_id"),
        not_null("year"),
        not_null("period"),
        Rule("value_is_numeric", F.col("value").isNotNull(), "drop"),
    ]


def warn_rules(as_of: dt.date | str = DEFAULT_AS_OF) -> list[Rule]:
    """Suspicious but kept: odd series prefixes, implausible years, malformed periods."""
    last_year = year_of(as_of) + 2
    return [
        Rule("series_id_looks_like_pr", F.col("series_id").startswith("PR"), "warn"),
        Rule("year_in_plausible_range", F.col("year").between(1900, last_year), "warn"),
        Rule("period_code_well_formed", F.col("period").rlike(r"^Q[0-9]{2}$"), "warn"),
    ]


def all_rules(as_of: dt.date | str = DEFAULT_AS_OF) -> list[Rule]:
    return drop_rules() + warn_rules(as_of)


def passing_lines(clean: DataFrame) -> DataFrame:
    return expect_or_drop(clean, drop_rules())


def dealt_out(lines: DataFrame, count: int, keys: list[str]) -> DataFrame:
    """Brings lines with equal ``keys`` together, in a number of tasks that grows with the
    ``count`` of lines: larger tables make more tasks, not larger ones. What is then grouped by
    these keys is sorted once and not shuffled again. Repeats of a key stay in one task."""
    return lines.repartition(max(1, -(-count // LINES_PER_TASK)), *keys)


def dedup_snapshot(passing: DataFrame, group: list[str]) -> DataFrame:
    """One row per ``group``: the greatest value (NaN above every number), then the
    greatest footnote (NULL lowest). Unless the lines were dealt out before, repeats collapse
    before the shuffle, so a key repeated on every file costs one row per task there."""
    best = F.max(F.struct(F.col("value"), F.col("footnote_codes"))).alias("_best")
    return passing.groupBy(*group).agg(best).select(
        *group, F.col("_best.value").alias("value"), F.col("_best.footnote_codes").alias("footnote_codes"))


def snapshot(lines: DataFrame, version_col: str = "version", count: int | None = None) -> DataFrame:
    """Typed, cleaned, deduplicated snapshot of every version, named by ``version_col``:
    ``version, series_id, year, period, value, footnote_codes``. With the ``count`` of lines,
    the tasks stay of one size however many lines there are."""
    passing = passing_lines(clean_lines(lines.select(version_col, *REQUIRED)))
    if count is not None:
        passing = dealt_out(passing, count, [version_col, *KEY])
    return dedup_snapshot(passing, [version_col, *KEY])


def failed_drop_rules(clean: DataFrame) -> F.Column:
    """Comma-joined names of the failed drop rules, in rule order; NULL when all pass."""
    parts = [F.when(~r.passes(), F.lit(r.name)) for r in drop_rules()]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != F.lit(""), joined)
