"""Landed tab-separated files to all-string columns with normalised names.

Every field is read as text exactly as written: no quoting, no trimming, no type
inference; an empty field reads as NULL. Header names are normalised (trimmed,
lower-cased, runs of other characters than a-z and 0-9 turned into one ``_``, outer
``_`` removed); two names that normalise to one fail the read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def normalize_names(raw_names: Sequence[str]) -> list[str]:
    """The normalised names; fails when two collide."""
    seen: dict[str, str] = {}
    for raw in raw_names:
        norm = normalize_name(raw)
        if norm in seen:
            raise ValueError(f"header names {seen[norm]!r} and {raw!r} both normalise to {norm!r}")
        seen[norm] = raw
    return list(seen)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; fail when two collide."""
    return df.toDF(*normalize_names(df.columns))


def read_tsv(spark: SparkSession, paths: Sequence[str], root: str | None = None,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Read tab-separated files, named or in the given folders at any depth, each with its own
    header line; every other line, blank ones too, is a row. ``_source_file`` names each row's file, relative to ``root`` when given.
    ``columns`` selects the wanted normalised columns (extra ones are ignored; a file that lacks
    one fails the read). Without it, all columns of all files are returned, NULL where a file
    has none."""
    lines = spark.read.option("recursiveFileLookup", True).text(list(paths)).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"))
    # Lines keep their order within a split, so a file's header is the first line of its first split.
    heads = F.broadcast(lines.filter("_start = 0").groupBy("_file").agg(F.min("_row").alias("_head")))
    headers = lines.join(heads, "_file").filter(F.col("_row") == F.col("_head")).select("_file", F.col("value").alias("_header"))
    layouts = {r[0]: normalize_names(r[0].split("\t")) for r in headers.select("_header").distinct().orderBy("_header").collect()}
    wanted = list(columns) if columns is not None else list(dict.fromkeys(c for names in layouts.values() for c in names))
    for names in layouts.values():
        missing = [c for c in wanted if c not in names]
        if missing and columns is not None:
            raise ValueError(f"tab-separated files lack columns {missing}; available {names}")

    src = F.col("_file")
    if root is not None:
        prefix = root.rstrip("/") + "/"
        src = F.regexp_replace(src, "^(file:)?(//)?" + re.escape(prefix.replace("file:", "", 1)), "")
    rows = lines.join(heads, "_file").filter(F.col("_row") != F.col("_head"))
    if len(layouts) > 1:
        rows = rows.join(F.broadcast(headers), "_file")
    fields = F.split("value", "\t")

    def field(name: str) -> Column:
        value = F.lit(None).cast("string")
        for header, names in layouts.items():
            if name in names:
                own = F.nullif(F.get(fields, F.lit(names.index(name))), F.lit(""))
                value = own if len(layouts) == 1 else F.when(F.col("_header") == header, own).otherwise(value)
        return value.alias(name)

    return rows.select(src.alias("_source_file"), *[field(c) for c in wanted])
