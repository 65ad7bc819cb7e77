"""Approximate nearest neighbours by inner product, with collision-counting hashing.

Every hash is one random projection, kept as a sorted array. A query looks at a window of
each array with itself in the middle. Windows widen step by step (virtual rehashing) and
count how often each vector falls into them. Vectors with enough collisions are candidates;
once there are enough of them, they are compared by their exact inner product.

For inner products to order like distances, all vectors get one more component that makes
them equally long. Vectors and queries are dealt out in blocks; each pair of blocks is one
piece of work, and the best of each are brought together.

Null and zero vectors, and those with null or non-finite components or another length than
most, take no part. Rows that repeat an id count as one, with the vector that sorts first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of vectors and of a block of queries.
VECTORS, QUERIES = 16_384, 512


def usable(vector: Column) -> Column:
    big = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < big))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(points: np.ndarray, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, projections: int = 128,
            collisions: float = 0.6, share: float = 0.1, least: int = 400, seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every query up to ``k`` points with a large inner product, other than the one with
    id ``own``: numbers of queries, numbers of points, and products. A point is a candidate
    after colliding in the share ``collisions`` of the projections; windows widen until
    ``share`` of all points, and ``least`` of them, are candidates."""
    n = len(points)
    norms = np.linalg.norm(points, axis=1)
    longest = norms.max()
    even = np.hstack([points, np.sqrt(np.maximum(0, longest ** 2 - norms ** 2))[:, None]]) / longest
    flat = np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])
    lines = np.random.default_rng(seed).standard_normal((even.shape[1], projections))
    values, centres = (even @ lines).T, (flat @ lines).T
    order = np.argsort(values, axis=1).astype(np.int32)
    arrays = np.take_along_axis(values, order, axis=1)
    need, wanted = int(np.ceil(collisions * projections)), min(n, max(least, k + 1, int(np.ceil(share * n))))
    # The last window holds everything, so a search always ends.
    reach = np.append(0.2 * 1.15 ** np.arange(40), np.inf)
    low = np.stack([np.searchsorted(a, c[:, None] - reach, "left") for a, c in zip(arrays, centres)])
    high = np.stack([np.searchsorted(a, c[:, None] + reach, "right") for a, c in zip(arrays, centres)])
    out, step = [], 0
    for q in range(len(queries)):
        step = max(0, step - 2)  # most queries need about as wide a window as the last one
        count = np.zeros(n, np.int64)
        begin = end = low[:, q, step]
        while True:
            # Only what newly enters a window at either side is counted.
            wider, further = low[:, q, step], high[:, q, step]
            entered = [part for a, *at in zip(order, wider, begin, end, further) for part in (a[at[0]:at[1]], a[at[2]:at[3]])]
            count += np.bincount(np.concatenate(entered), minlength=n)
            begin, end = wider, further
            candidate = count >= need
            if np.count_nonzero(candidate) >= wanted:
                break
            step += 1
        found = np.flatnonzero(candidate & (ids != own[q]))
        products = points[found] @ queries[q]
        best = np.lexsort((ids[found], -products))[:k]
        out.append((np.full(len(best), q), found[best], products[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query, a row of the same form as the vectors, the ``k`` nearest vectors with
    another id: ``query_id``, ``rank`` from 1, the id and ``score``, the inner product.
    Nearest come first, equal ones by id."""
    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
        return rows.groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("vector"))

    points, asked = clean(vectors), clean(queries)
    lengths = points.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").collect()
    length, n = (lengths[0]["size"], lengths[0]["count"]) if lengths else (0, 0)
    points, asked = (rows.filter(F.size("vector") == length) for rows in (points, asked))
    point_blocks, query_blocks = 1 + n // VECTORS, 1 + asked.count() // QUERIES

    def dealt(rows: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        return rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(own_name),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other_name))

    left = dealt(points, point_blocks, query_blocks, "p", "q").groupBy("p", "q")
    right = dealt(asked, query_blocks, point_blocks, "q", "p").groupBy("p", "q")
    kind = vectors.schema[id_col].dataType.simpleString()

    def pair(some: pa.Table, few: pa.Table) -> pa.Table:
        if not some.num_rows or not few.num_rows:
            return pa.table({"query_id": few.column("id")[:0], "id": some.column("id")[:0], "score": pa.array([], pa.float64())})
        ids, own = some.column("id").to_numpy(), few.column("id").to_numpy()
        query, point, score = nearest(_matrix(some, "vector"), _matrix(few, "vector"), own, ids, k)
        return pa.table({"query_id": own[query], "id": ids[point], "score": score})

    found = left.cogroup(right).applyInArrow(pair, f"query_id {kind}, id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
