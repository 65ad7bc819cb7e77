"""Range join: which points lie in which intervals, as a join on equal keys.

Time is halved again and again into buckets. An interval is put together from the largest
buckets that fit into it, at most two of each size, and a point lies in one bucket of each size.
A point and an interval that contains it share exactly one bucket, so the join finds every pair
once, whether intervals last a moment or for ever, and nothing needs to be compared afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bucket sizes are 1, 2, 4, ... microseconds; the largest holds 584 years.
SIZES = 54
#: Times before the year 1684 or after 2255 count as that year.
_FIRST, _LAST = -(2 ** 53), 2 ** 53


def _micros(time: Column) -> Column:
    inside = F.least(F.greatest(F.unix_micros(time), F.lit(_FIRST)), F.lit(_LAST - 1)) - _FIRST
    return F.when(time.isNotNull(), inside)  # the functions above skip nulls


def join_points(points: DataFrame, at: str, intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Every pair of a point and an interval with ``start <= at < end``; an interval without an
    end never ends. A null time or start joins nothing. Rows of equal intervals should be
    grouped first: the join needs each interval only once."""
    begin, stop = _micros(F.col(start)), F.coalesce(_micros(F.col(end)), F.lit(_LAST - _FIRST))
    covered = intervals.withColumn("_a", begin).withColumn("_b", stop).withColumn("_bucket", F.explode(F.expr(f"""
        flatten(transform(sequence(0, {SIZES}), size -> filter(array(
            struct(size AS size, ((_a + shiftleft(1L, size) - 1) div shiftleft(1L, size)) AS number, 'first' AS side),
            struct(size AS size, (_b div shiftleft(1L, size)) - 1 AS number, 'last' AS side)),
            bucket -> (_a + shiftleft(1L, size) - 1) div shiftleft(1L, size) < _b div shiftleft(1L, size)
                AND bucket.number % 2 = if(bucket.side = 'first', 1, 0))))""")))
    located = points.withColumn("_t", _micros(F.col(at))).withColumn("_size", F.explode(F.sequence(F.lit(0), F.lit(SIZES)))).withColumn(
        "_number", F.expr("_t div shiftleft(1L, _size)"))
    pairs = located.join(covered, (F.col("_size") == F.col("_bucket.size")) & (F.col("_number") == F.col("_bucket.number")))
    return pairs.drop("_a", "_b", "_bucket", "_t", "_size", "_number")
