"""Mixing sources to target weights with a multivariate-hypergeometric splitting tree.

Every source is cut into blocks of documents by a hash. Its target decides how often each
block is drawn. A tree then halves the output shards again and again, and at each node a
multivariate-hypergeometric draw splits the sources' exact quotas between the halves, as if
all drawn blocks had been shuffled together. Each shard takes its quota from the source's
permuted blocks, disjoint from those of other shards, and is shuffled by itself.

Null text has no words. Documents without a source form a source of their own, the last one.
Rows that repeat an id and text fall into the same block and are drawn alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks per source. The driver plans with one number per source and block, never per document.
#: There are more for many shards, and fewer, but at least 32, for more sources than fit ``PLANNED``.
BLOCKS, PLANNED = 1024, 2_000_000
#: Bytes of text that a shard holds, and the least number of shards.
SHARD_BYTES, SHARDS = 1_000_000_000, 16
#: Up to this many planned rows are sent to every task; more are joined by a shuffle.
BROADCAST_ROWS = 200_000

_PLAN = "_source string, _block int, source_size bigint, target double, shards array<int>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> dict[str | None, float]:
    """Shares all words among the sources by weight. Weights go round in the order of the
    names, null last. A source gets at most ``most`` times its size; what is over is shared
    among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = float(sum(sizes.values())), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in names if s in open_)
        full = [s for s in names if s in open_ and unit * weight[s] > most * sizes[s]]
        for s in full or [s for s in names if s in open_]:
            out[s] = float(most * sizes[s]) if full else unit * weight[s]
            open_.discard(s)
        left -= sum(out[s] for s in full)
    return out


def draw_counts(words: np.ndarray, target: float, most: int, random: np.random.Generator) -> np.ndarray:
    """How often each block is drawn so that the words come near the target: all blocks as
    often as it holds them whole, then permuted blocks that fit into the rest."""
    total = int(words.sum())
    if not total:
        return np.zeros(len(words), np.int64)
    whole = min(most, int(target // total))
    rest, extra = target - whole * total, np.zeros(len(words), np.int64)
    if whole < most:
        for b in random.permutation(len(words)):
            if 0 < words[b] <= rest:
                extra[b], rest = 1, rest - words[b]
        free = np.flatnonzero((extra == 0) & (words > 0))
        if len(free) and abs(words[free] - rest).min() < rest:
            extra[free[abs(words[free] - rest).argmin()]] = 1
    return np.where(words > 0, whole, 0) + extra


def split_quotas(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Splits the sources' quotas among the shards: a matrix of shards by sources, whose
    columns add up to the quotas and whose rows differ by one draw at most."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    take = round(int(quotas.sum()) * left / shards)
    half = random.multivariate_hypergeometric(quotas, take, method="marginals")
    return np.vstack([split_quotas(half, left, random), split_quotas(quotas - half, shards - left, random)])


def shard_count(docs: DataFrame, text_col: str = "text") -> int:
    """How many shards hold the documents' texts."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(SHARDS, size // SHARD_BYTES)


def draws(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, shards: int | None = None, seed: int = 7,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Adds to every document its ``size`` in words, its source's ``source_size`` and
    ``target``, and ``shards``: the output shards that draw it, once for each draw. Without a
    number of shards it follows from the size of all texts."""
    spark = docs.sparkSession
    shards = shards or shard_count(docs, text_col)
    sources = docs.select(F.col(source_col).cast("string")).distinct().count()
    blocks = max(32, min(max(BLOCKS, 4 * shards), PLANNED // max(1, sources)))
    rows = docs.withColumns({
        "size": word_count(F.col(text_col)), "_source": F.col(source_col).cast("string"),
        "_block": F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(blocks)).cast("int")})
    counted = rows.groupBy("_source", "_block").agg(F.sum("size").alias("size")).toPandas()
    words: dict[str | None, np.ndarray] = {}
    for source, block, size in zip(counted["_source"], counted["_block"], counted["size"]):
        words.setdefault(source if isinstance(source, str) else None, np.zeros(blocks, np.int64))[block] = size
    names = sorted(words, key=lambda s: (s is None, s or ""))
    target = source_targets({s: int(words[s].sum()) for s in names}, weights, most)
    random = np.random.default_rng(seed)
    times = {s: draw_counts(words[s], target[s], most, random) for s in names}
    quota = split_quotas(np.array([times[s].sum() for s in names], np.int64), shards, random) if names else None
    plan = []
    for i, s in enumerate(names):
        drawn = random.permutation(np.repeat(np.arange(blocks), times[s]))
        shard = np.repeat(np.arange(shards), quota[:, i])
        by_block = np.split(shard[np.argsort(drawn, kind="stable")], np.cumsum(times[s])[:-1])
        plan += [(s, b, int(words[s].sum()), target[s], x.tolist()) for b, x in enumerate(by_block)]
    table = spark.createDataFrame(pd.DataFrame(plan, columns=["_source", "_block", "source_size", "target", "shards"])
                                  if plan else [], _PLAN).withColumnsRenamed({"_source": "_s", "_block": "_b"})
    if len(plan) <= BROADCAST_ROWS:
        table = F.broadcast(table)
    kept = [c for c in rows.columns if c not in ("source_size", "target", "shards")]
    joined = rows.select(kept).join(table, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
    return joined.drop("_source", "_block", "_s", "_b")


def mix(docs: DataFrame, shards: int | None = None, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
        **options) -> DataFrame:
    """The mixture: a row for every draw of a document, with its ``shard``. Each shard is a
    partition of its own, whose rows are shuffled. Columns ``size``, ``source_size``,
    ``target`` and ``shard`` are added."""
    shards = shards or shard_count(docs, text_col)
    drawn = draws(docs, shards=shards, seed=seed, id_col=id_col, text_col=text_col, **options)
    each = drawn.select(*[c for c in drawn.columns if c not in ("shards", "shard")],
                        F.posexplode("shards").alias("_copy", "shard"))
    order = F.xxhash64(F.lit(seed), F.col(id_col), F.col("_copy"), F.col("shard"))
    return each.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", order).drop("_copy")
