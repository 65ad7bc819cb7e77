"""Exact aggregation of decimal observations that are stored as doubles.

Observation values are decimal text with a few digits after the point. Summing them as
doubles makes the result depend on summation order (and so on partitioning), which can
flip a "largest year" comparison. The sum is therefore taken in DECIMAL and converted
to double once. What DECIMAL can't hold, huge values and digits beyond its scale, is summed
as double beside it; for published values that part is zero. Non-finite values keep IEEE semantics: any NaN, or +Infinity together
with -Infinity, gives NaN; otherwise an infinity wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Digits kept after the decimal point when summing; the published values carry three.
SUM_SCALE = 6
_INF = float("inf")
#: Larger values have no digits after the point that a double could tell apart.
_DECIMAL_BELOW = 1e15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    v = _col(c)
    return ~F.isnan(v) & (F.abs(v) != F.lit(_INF))


def sum_parts(c: str | Column, scale: int = SUM_SCALE) -> dict[str, Column]:
    """What a double column adds to an exact sum. Parts can be summed in steps, and taken off
    again with their sign turned; ``sum_from_parts`` makes the sum of them."""
    v = _col(c)
    exact = F.when(is_finite(v), F.when(F.abs(v) < _DECIMAL_BELOW, v).otherwise(F.lit(0.0)).cast(f"decimal(28,{scale})"))
    return {"exact": exact, "rest": F.when(is_finite(v), v - exact.cast("double")), "nans": F.isnan(v).cast("int"),
            "infinities": (v == F.lit(_INF)).cast("int"), "negative_infinities": (v == F.lit(-_INF)).cast("int")}


def sum_from_parts(sums: dict[str, Column]) -> Column:
    """The sum as double, from the sums of its parts."""
    nans, pos_inf, neg_inf = sums["nans"], sums["infinities"], sums["negative_infinities"]
    return (
        F.when((nans > 0) | ((pos_inf > 0) & (neg_inf > 0)), F.lit(float("nan")))
        .when(pos_inf > 0, F.lit(_INF))
        .when(neg_inf > 0, F.lit(-_INF))
        .otherwise(sums["exact"].cast("double") + sums["rest"])
    )


def exact_sum(c: str | Column, scale: int = SUM_SCALE) -> Column:
    """Aggregate: the exact decimal sum of a double column, returned as double."""
    return sum_from_parts({name: F.sum(part) for name, part in sum_parts(c, scale).items()})
