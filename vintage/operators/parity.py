"""Multiset comparison of two answers to one question.

Columns are matched by position and NULL equals NULL. Both sides are tagged with a signed
weight and grouped by all columns in one aggregation: a positive net count is a row of the
primary left over after removing one matching alternate row each, a negative one the
reverse. This is one shuffle, where two ``exceptAll`` plans would evaluate both sides twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parity(question: str, primary: DataFrame, alternate: DataFrame) -> DataFrame:
    """``question, primary_minus_alternate, alternate_minus_primary, status``."""
    if len(primary.columns) != len(alternate.columns):
        raise ValueError(f"{question}: {len(primary.columns)} columns against {len(alternate.columns)}")
    names = [f"c{i}" for i in range(len(primary.columns))]
    a = primary.toDF(*names).withColumn("_w", F.lit(1))
    b = alternate.toDF(*names).select(*[F.col(n).cast(a.schema[n].dataType) for n in names]) \
        .withColumn("_w", F.lit(-1))
    net = a.unionByName(b).groupBy(*names).agg(F.sum("_w").alias("_d"))
    counts = net.agg(
        F.coalesce(F.sum(F.greatest(F.col("_d"), F.lit(0))), F.lit(0)).cast("bigint").alias("primary_minus_alternate"),
        F.coalesce(F.sum(F.greatest(-F.col("_d"), F.lit(0))), F.lit(0)).cast("bigint").alias("alternate_minus_primary"))
    status = F.when((F.col("primary_minus_alternate") == 0) & (F.col("alternate_minus_primary") == 0),
                    "PASS").otherwise("FAIL")
    return counts.select(F.lit(question).alias("question"), "primary_minus_alternate",
                         "alternate_minus_primary", status.alias("status"))


class ParityFailure(AssertionError):
    pass


def assert_all_pass(results: DataFrame) -> list:
    """Raise when any question failed; returns the (few) result rows otherwise."""
    rows = results.collect()
    failed = [r["question"] for r in rows if r["status"] != "PASS"]
    if failed:
        raise ParityFailure(f"parity failed for {failed}: {[r.asDict() for r in rows]}")
    return rows
