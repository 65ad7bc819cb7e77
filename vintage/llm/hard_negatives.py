"""Hard negatives: rows of another label that are nearly as close to an anchor as a positive is.

Both the closest rows of an anchor's own label and the negatives that lie in a window below each
of them come from a join by threshold. A block of vectors is kept as an inverted index: for
every dimension the vectors that have it, with the strongest dimensions first. A vector's last
dimensions are left out as long as their norm is too small to reach the threshold alone. Anchors
add up partial products along the index; vectors that can't reach the threshold with what is
left of both norms are dropped, the others are completed and compared. If a window is not full,
the threshold is lowered for its anchor.

Vectors and anchors are dealt out in blocks; each pair of blocks is one piece of work, and the
best of each are brought together. Scores are exact: components are scaled and rounded down to
whole numbers first.

Rows with a null id or label, and vectors that are null, have null, non-finite or huge
components or another length than most, take no part. Rows that repeat an id count as one, the
one with the smallest label and vector. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.llm.vectors import finite, of_usual_length, whole_numbers
from vintage.session import checkpoint_root

#: Rows of a block of vectors and of a block of anchors; anchors that are looked up together.
VECTORS, ANCHORS, TOGETHER = 8_192, 4_096, 256
#: Dimensions that are added up in one step.
STEP = 8
#: Thresholds tried one after the other, as shares of the greatest product possible.
SHARES = (0.6, 0.4, 0.25, 0.1, 0.0, -1.0)
#: A window without bounds.
EVERYTHING = 2 ** 62


class Index:
    """A block of vectors by dimension, for finding those with a large product."""

    def __init__(self, points: np.ndarray):
        self.order = np.argsort(-np.square(points.astype(float)).sum(axis=0), kind="stable")
        self.points = points[:, self.order]
        self.rests = _rests(self.points)

    def at_least(self, anchors: np.ndarray, threshold: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of an anchor and a vector whose product reaches the anchor's threshold, and the
        products. Bounds are widened a little, so that rounding never loses a pair."""
        anchors = anchors[:, self.order]
        rests = _rests(anchors)
        wanted = (threshold - 1e-9 * np.abs(threshold) - 1)[:, None]
        # Steps of each vector that the index holds: what is left out can't reach a threshold alone.
        held = (self.rests * rests.max(axis=0) >= wanted.min()).sum(axis=1)
        held = np.minimum(held, self.rests.shape[1] - 1)
        alive = np.argsort(-held, kind="stable")
        sums = np.zeros((len(anchors), len(alive)), self.points.dtype)
        for step in range(held.max(initial=0)):
            listed = np.searchsorted(-held[alive], -step, "left")
            dims = slice(step * STEP, (step + 1) * STEP)
            sums[:, :listed] += anchors[:, dims] @ self.points[alive[:listed], dims].T
            done = np.minimum(held[alive], step + 1)
            keep = ((sums + rests[:, done] * self.rests[alive, done]) >= wanted).any(axis=0)
            if keep.mean() < 0.8:
                alive, sums = alive[keep], sums[:, keep]
        done = held[alive]
        row, column = np.nonzero(sums + rests[:, done] * self.rests[alive, done] >= wanted)
        products, point = sums[row, column], alive[column]
        for step in range(self.rests.shape[1] - 1):
            short = np.flatnonzero(held[point] <= step)
            dims = slice(step * STEP, (step + 1) * STEP)
            products[short] += (anchors[row[short], dims] * self.points[point[short], dims]).sum(axis=1)
        enough = products >= threshold[row]
        return row[enough], point[enough], products[enough].astype(np.int64)


def _rests(rows: np.ndarray) -> np.ndarray:
    """Norms of what is left of every row after each number of steps, from none to all."""
    squares = np.add.reduceat(np.square(rows.astype(float)), np.arange(0, rows.shape[1], STEP), axis=1)
    left = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([left, np.zeros((len(rows), 1))]))


def fill_windows(points: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, own: np.ndarray, own_labels: np.ndarray,
                 low: np.ndarray, high: np.ndarray, k: int, same: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For every anchor and each of its windows from ``low`` to ``high`` (a row of bounds for
    each anchor) the ``k`` greatest products in the window, with rows of the same or of another
    label: anchor, window, points, products."""
    largest = np.abs(points).max(initial=1) * float(np.abs(anchors).max(initial=1)) * points.shape[1]
    kind = float if largest < 2.0 ** 53 else np.int64  # whole numbers that a double holds are exact, and faster
    index, anchors = Index(points.astype(kind)), anchors.astype(kind)
    longest = index.rests[:, 0].max(initial=0)
    for first in range(0, len(anchors), TOGETHER):
        open_ = np.arange(first, min(len(anchors), first + TOGETHER))
        for share in SHARES:
            if not len(open_):
                break
            reach = np.linalg.norm(anchors[open_].astype(float), axis=1) * longest * 1.001 + 1
            lowest = low[open_].min(axis=1)
            threshold = np.maximum(share * np.minimum(reach, high[open_].max(axis=1)) if share > 0 else share * reach, lowest)
            row, point, product = index.at_least(anchors[open_], threshold)
            fits = (ids[point] != own[open_][row]) & ((labels[point] == own_labels[open_][row]) == same)
            row, point, product = row[fits], point[fits], product[fits]
            order = np.lexsort((ids[point], -product, row))
            row, point, product = row[order], point[order], product[order]
            bounds, unfilled = np.searchsorted(row, np.arange(len(open_) + 1)), []
            for i, anchor in enumerate(open_):
                found, scores = point[bounds[i]:bounds[i + 1]], product[bounds[i]:bounds[i + 1]]
                picks = [np.flatnonzero((scores >= a) & (scores <= b))[:k] for a, b in zip(low[anchor], high[anchor])]
                if share == SHARES[-1] or all(len(p) == k or threshold[i] <= a for p, a in zip(picks, low[anchor])):
                    yield from ((anchor, w, found[p], scores[p]) for w, p in enumerate(picks))
                else:
                    unfilled.append(anchor)
            open_ = np.array(unfilled, int)


def closest(rows: DataFrame, anchors: DataFrame, k: int, same: bool, scale: int, kind: str) -> DataFrame:
    """Of every anchor (``id``, ``label``, ``vector`` and ``windows``, an array of bounds) and
    window the ``k`` rows with the greatest products: ``anchor``, ``window``, ``id``, ``score``
    and ``rank``. Equal products go by id."""
    row_blocks, anchor_blocks = 1 + rows.count() // VECTORS, 1 + anchors.count() // ANCHORS

    def dealt(table: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        return table.select(*[F.col(c).alias(c) for c in table.columns],  # two tables of the same origin keep apart
                            F.pmod(F.xxhash64("id"), F.lit(own)).cast("int").alias(own_name),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other_name)).groupBy("p", "q")

    def pair(some: pa.Table, few: pa.Table) -> pa.Table:
        out = {"anchor": [], "window": [], "id": [], "score": []}
        if some.num_rows and few.num_rows:
            ids, own = some.column("id").to_numpy(), few.column("id").to_numpy()
            windows = few.column("windows").combine_chunks()
            low, high = (windows.flatten().field(name).to_numpy() for name in ("low", "high"))
            sizes = np.diff(windows.offsets.to_numpy())
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bounds = np.full((2, len(own), sizes.max(initial=1)), EVERYTHING)  # missing windows hold nothing
            bounds[:, np.repeat(np.arange(len(own)), sizes), place] = low, high
            found = fill_windows(whole_numbers(some.column("vector"), scale), ids, some.column("label").to_numpy(),
                                 whole_numbers(few.column("vector"), scale), own, few.column("label").to_numpy(), *bounds, k, same)
            for anchor, window, points, scores in found:
                for name, values in zip(out, ([own[anchor]] * len(points), [window] * len(points), ids[points], scores)):
                    out[name].extend(values)
        types = (some.schema.field("id").type, pa.int32(), some.schema.field("id").type, pa.int64())
        return pa.table({name: pa.array(values, type_) for (name, values), type_ in zip(out.items(), types)})

    found = dealt(rows, row_blocks, anchor_blocks, "p", "q").cogroup(dealt(anchors, anchor_blocks, row_blocks, "q", "p")).applyInArrow(
        pair, f"anchor {kind}, window int, id {kind}, score bigint")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
         id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor, its closest ``positives`` of the same label, and for each of them the
    closest ``negatives`` of another label that score from ``low`` to ``high`` percent of it:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Ids and labels are whole numbers; ``is_anchor`` tells anchors by ``id``."""
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector"), scale))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows, _ = of_usual_length(rows, "vector")
    anchors = rows.filter(is_anchor)

    def window(least: Column, most: Column) -> Column:
        return F.struct(least.cast("bigint").alias("low"), most.cast("bigint").alias("high"))

    everything = F.array(window(F.lit(-EVERYTHING), F.lit(EVERYTHING)))
    near = closest(rows, anchors.withColumn("windows", everything), positives, True, scale, kind)
    near = near.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score"))).alias("near"))
    # Whole-number bounds of the window below each positive, rounded inwards.
    below = F.transform("near", lambda p: window(F.ceil(p["score"] * low / 100), F.floor(p["score"] * high / 100)))
    checkpoint_root(vectors.sparkSession)
    near = near.withColumn("windows", below).checkpoint()
    found = closest(rows, anchors.join(near.drop("near"), "id"), negatives, False, scale, kind).withColumnRenamed("id", "negative")
    pairs = found.join(near.select(F.col("id").alias("anchor"), "near"), "anchor").withColumn("positive", F.element_at("near", F.col("window") + 1))
    return pairs.select(F.col("anchor").alias("anchor_id"), F.col("positive.positive").alias("positive_id"), "rank",
                        F.col("negative").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
