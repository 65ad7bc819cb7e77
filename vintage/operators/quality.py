"""Declarative data-quality rules.

A rule is a named boolean expression with an action: ``drop`` removes failing rows,
``warn`` keeps them and only counts. A rule whose predicate is NULL counts as failed.
Reports are one aggregation over the data (partial aggregation on the map side, so
the shuffle carries one row per group and rule).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column
    action: str = "drop"  # "drop" or "warn"

    def passes(self) -> Column:
        """TRUE when the row passes; a NULL predicate fails."""
        return F.coalesce(self.predicate, F.lit(False))


def not_null(column: str, name: str | None = None, action: str = "drop") -> Rule:
    return Rule(name or f"{column}_not_null", F.col(column).isNotNull(), action)


def require_columns(df: DataFrame, required: Iterable[str], dataset: str) -> DataFrame:
    """Fail, naming the missing and the available columns, when a required column is
    absent. Matching is case-sensitive. Starts no job."""
    present = set(df.columns)
    missing = sorted(c for c in required if c not in present)
    if missing:
        raise ValueError(
            f"{dataset}: missing required columns {missing}; available columns {sorted(present)}"
        )
    return df


def expect_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove the rows that fail any drop rule; warn rules never remove rows."""
    drops = [r.passes() for r in rules if r.action == "drop"]
    if not drops:
        return df
    cond = drops[0]
    for c in drops[1:]:
        cond = cond & c
    return df.filter(cond)


def expectation_report(df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = (),
                       rule_col: str = "rule") -> DataFrame:
    """Passes and failures of every rule, per group: columns ``group_by..., rule, action,
    passed, failed``. Every row counts, so ``passed + failed`` is the group's row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(r.passes()).alias(f"_p{i}") for i, r in enumerate(rules)]
    counted = df.groupBy(*group_by).agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(r.name).alias(rule_col), F.lit(r.action).alias("action"),
                 F.col(f"_p{i}").alias("passed"))
        for i, r in enumerate(rules)
    ])
    return (
        counted.select(*group_by, "_rows", F.inline(entries))
        .select(*group_by, rule_col, "action",
                F.col("passed").cast("bigint").alias("passed"),
                (F.col("_rows") - F.col("passed")).cast("bigint").alias("failed"))
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Keys that occur on more than one row, with their number of rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .filter(F.col(count_col) > 1))


class DuplicateKeyError(ValueError):
    pass


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when any key occurs twice. Runs one aggregation and fetches at most a few
    offending keys to the driver for the message."""
    dups = duplicate_keys(df, keys).limit(5).collect()
    if dups:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in dups)
        raise DuplicateKeyError(f"{what}: repeated key {list(keys)}: {shown}")


def clean_strings(df: DataFrame, cols: Sequence[str], upper: Sequence[str] = ()) -> DataFrame:
    """Strip spaces and turn empty text into NULL on ``cols``; also upper-case ``upper``."""
    from vintage.functions import clean_text, clean_upper
    return df.withColumns({c: clean_upper(c) if c in upper else clean_text(c) for c in cols})


def safe_cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Trim and cast text columns to ``int``/``bigint``/``double``; malformed text becomes NULL.
    Integers accept an optional sign and digits only."""
    from vintage.functions import parse_double, parse_int
    out = {}
    for c, t in types.items():
        if t in ("int", "integer"):
            out[c] = parse_int(c)
        elif t in ("bigint", "long"):
            trimmed = F.trim(F.col(c))
            out[c] = F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))
        elif t == "double":
            out[c] = parse_double(c)
        else:
            out[c] = F.trim(F.col(c)).try_cast(t)
    return df.withColumns(out)


def dedup_by_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] | None = None) -> DataFrame:
    """One row per key. Without ``prefer`` an arbitrary row survives (``dropDuplicates``);
    with it, the first row in that order (``row_number == 1``), which is deterministic."""
    if not prefer:
        return df.dropDuplicates(list(keys))
    from pyspark.sql.window import Window
    w = Window.partitionBy(*keys).orderBy(*prefer)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def ordered_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending order on ``keys``, for presentation of small reports only."""
    return df.orderBy(*keys)


def observe_rules(df: DataFrame, rules: Sequence[Rule], name: str):
    """Attach pass counts of every rule to ``df`` as observed metrics: they are computed by
    whatever action runs over ``df`` next (typically the write of the cleaned table), in
    the same pass, with no extra job. Returns the observed DataFrame and the observation."""
    from pyspark.sql import Observation
    observation = Observation(name)
    metrics = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(r.passes()).alias(r.name) for r in rules]
    return df.observe(observation, *metrics), observation


def observed_report(spark, observation, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """The observed counts as ``dataset, rule, action, passed, failed`` (one row per rule)."""
    values = observation.get
    rows = [(dataset, r.name, r.action, int(values[r.name]), int(values["_rows"] - values[r.name])) for r in rules]
    return spark.createDataFrame(rows, "dataset string, rule string, action string, passed bigint, failed bigint")
