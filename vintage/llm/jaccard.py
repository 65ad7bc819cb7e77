"""Joining documents whose sets of word runs are alike, with an index of count vectors.

Word runs are hashed into groups, and a document becomes a point: its number of runs in each
group. Two documents share at most the sum, over the groups, of the smaller count, so most
pairs are told apart by their points alone. Points are packed into boxes, as in the leaves
of an R-tree: if a point can't share enough with a box's largest counts, no point in it
needs a look. What passes is verified on the sets themselves.

The search is exact and never compares all documents. A document sends its point only to
places named by its rarest runs, as many as two alike documents can't both miss. How common
runs are is estimated in a first pass; the estimate decides where work is done, not what is
found. Equal sets are one node. Documents are first compared with one leader of each place,
which joins large groups of near copies by as many comparisons as they have members. Those
still apart then try the most similar of other leaders, round by round, for as long as that
finds links. Only pairs of nodes that no link connects by then are looked up in the index,
all of them.

Words are runs of characters other than white space, A-Z counted as a-z. A text with fewer
words than a run is one run. Null texts and texts without words have an empty set and are
alike to none. Rows that share an id are each compared by their own text. Sets are told apart
by a 64-bit hash.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.llm.arrays import mixed, shingle_sets, slices, utf8
from vintage.llm.steps import Scratch, packed

#: Groups of word runs, the number of coordinates of a point.
GROUPS = 64
#: Points in a box of the index.
LEAF = 32
#: The estimate of how common runs are has so many counters.
_COUNTERS = 1 << 22
#: Documents whose sets are needed are marked in so many slots, by a hash of their node.
_SLOTS = 1 << 22
#: A task reports the counters it saw so often, and runs in so many documents are common.
_REPORTED, _COMMON = 4, 16
#: Leaders that a node still apart tries in a round; rounds go on while this share of the tried pairs links.
_TRIED, _WORTH = 8, 0.05
#: Rows of the index that one piece of work looks up, as long as no place has more.
_ROWS = 20_000


def common_runs(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """By the first bits of a run's hash, about the logarithm of its number of documents; 0 for rare ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int32)
        for batch in batches:
            for _, _, data, offsets in slices(*utf8(batch.column(0))):
                runs = np.concatenate([*shingle_sets(data, offsets, width), np.zeros(0, np.uint64)])
                place, n = np.unique((runs >> np.uint64(42)).astype(np.int32), return_counts=True)
                total[place] += n
        seen = np.flatnonzero(total >= _REPORTED)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["place", "n"])

    rows = docs.select(text_col).mapInArrow(count, "place int, n int")
    rows = rows.groupBy("place").agg(F.sum("n").alias("n"))
    return packed(rows.filter(F.col("n") >= _COMMON).select("place", F.floor(F.log2("n")).alias("value")), _COUNTERS)


def node_of(runs: np.ndarray) -> int | None:
    """A hash of a set of runs; none for the empty set."""
    return int(mixed(np.bitwise_xor.reduce(mixed(runs + np.uint64(len(runs))), keepdims=True)).view(np.int64)[0]) if len(runs) else None


def needed(size: np.ndarray, percent: int) -> np.ndarray:
    """How many runs a set of this size must share with any set alike to it."""
    return -(-size * percent // 100)


def points(docs: DataFrame, rank: np.ndarray, percent: int, width: int, id_col: str, text_col: str) -> DataFrame:
    """For every row its id, number of runs ``n``, hash of the set ``node``, ``point`` and the
    hashes of its rarest runs ``places``."""
    shared = docs.sparkSession.sparkContext.broadcast(rank)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(*utf8(batch.column(1))):
                sets = shingle_sets(data, offsets, width)
                nodes, counts, places = [], [], []
                for runs in sets:
                    n = len(runs)
                    nodes.append(node_of(runs))
                    counts.append(np.bincount((runs & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype("<i4").tobytes())
                    order = np.argsort(shared.value[runs >> np.uint64(42)], kind="stable")
                    places.append(runs[order[:n - int(needed(n, percent)) + 1 if n else 0]].view(np.int64))
                ends = pa.array(np.cumsum([0, *(len(x) for x in places)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array([len(x) for x in sets], pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(counts, pa.binary()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(places)))],
                    ["id", "n", "node", "point", "places"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(each, f"id {kind}, n bigint, node bigint, point binary, places array<bigint>")


def close_pairs(point: np.ndarray, part: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of points in different parts that may belong to sets alike, by the index."""
    size = point.sum(1)
    order = np.lexsort((*point.T[:4], size))
    point, part, size = point[order], part[order], size[order]
    heads = np.arange(0, len(point), LEAF)
    largest, top = np.maximum.reduceat(point, heads), np.maximum.reduceat(size, heads)
    out = []
    for leaf, head in enumerate(heads):
        for i in range(head, min(head + LEAF, len(point))):
            # |A and B| >= t |A or B| is the same as |A and B| (1 + t) >= t (|A| + |B|); later sets are no smaller.
            boxes = leaf + np.flatnonzero((100 + percent) * np.minimum(point[i], largest[leaf:]).sum(1) >= 2 * percent * size[i])
            near = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
            near = near[(near > i) & (near < len(point))]
            near = near[(part[near] != part[i]) & (size[near] * percent <= 100 * size[i])]
            shared = np.minimum(point[i], point[near]).sum(1)
            near = near[(100 + percent) * shared >= percent * (size[i] + size[near])]
            out.append(np.stack([np.full(len(near), i), near]))
    both = order[np.concatenate([*out, np.zeros((2, 0), np.int64)], axis=1)]
    return both[0], both[1]


def least_places(a: Column, b: Column, percent: int) -> Column:
    """How many places sets alike of these sizes have in common at least.

    A set's places are its ``n - needed(n) + 1`` first runs in one order of all runs. Up to the
    end of the shorter list, all shared runs are places of both; after it come fewer than
    ``needed(n)``. So the places make up what is missing to the overlap that sets alike have.
    """
    need = lambda n: F.ceil(n * percent / 100)
    return F.ceil((a + b) * percent / (100 + percent)) - F.greatest(need(a), need(b)) + 1


def pairs_by_place(place: np.ndarray, node: np.ndarray, at: np.ndarray, point: np.ndarray, part: np.ndarray, percent: int) -> pa.Table:
    """Pairs of nodes that meet at a place, stand in different parts and may belong to sets
    alike: the smaller node ``a`` and ``b``. Places with many points use the index.

    ``at`` tells how many of its runs a node has before the place, in the one order of all runs.
    If the place is the first that two nodes share, all else they share comes after it. So they
    are left out where less than the needed overlap can follow. Sets alike pass at least at their
    first place; similar ones that are not alike have their own, rarer runs first and rarely do."""
    order = np.argsort(place, kind="stable")
    place, node, at, point, part = place[order], node[order], at[order], point[order], part[order]
    size = point.sum(1)

    def enough_follows(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return (100 + percent) * np.minimum(size[i] - at[i], size[j] - at[j]) >= percent * (size[i] + size[j])

    heads = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    sizes = np.diff(np.append(heads, len(place)))
    large = np.repeat(sizes > LEAF, sizes)
    out = [np.zeros((2, 0), np.int64)]
    for step in range(1, LEAF):
        i = np.flatnonzero((place[:-step] == place[step:]) & (part[:-step] != part[step:]) & ~large[step:])
        i = i[enough_follows(i, i + step)]
        out.append(np.stack([i, i + step]))
    for head, many in zip(heads[sizes > LEAF], sizes[sizes > LEAF]):
        i, j = (head + x for x in close_pairs(point[head:head + many], part[head:head + many], percent))
        out.append(np.stack([i, j])[:, enough_follows(i, j)])
    i, j = np.concatenate(out, axis=1)
    both, first = np.unique(np.sort(np.stack([node[i], node[j]]), axis=0), axis=1, return_index=True)
    i, j = i[first], j[first]
    may_match = (100 + percent) * np.minimum(point[i], point[j]).sum(1) >= percent * (size[i] + size[j])
    return pa.table({"a": both[0], "b": both[1]}).filter(pa.array(may_match))


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For every node of the links ``a`` - ``b`` the smallest node it is connected with:
    ``node`` and ``part``. Nodes take the smallest label around them, and the label's own
    label, until nothing changes; each round is stored."""
    both = scratch.store(links.select("a", "b").union(links.select("b", "a")).distinct(), "both")
    labels = scratch.store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("part")), "labels")
    while True:
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("part").alias("least"))
        lower = labels.join(around, F.col("node") == F.col("a"), "left").select("node", "part", F.least("part", "least").alias("least"))
        # What a node has heard of also goes to the node that was its label.
        told = lower.groupBy(F.col("part").alias("told")).agg(F.min("least").alias("heard"))
        after = lower.join(told, F.col("node") == F.col("told"), "left").select(
            "node", "part", F.least("least", "heard").alias("least"))
        jump = after.select(F.col("node").alias("top"), F.col("least").alias("above"))
        after = scratch.store(after.join(jump, F.col("least") == F.col("top"), "left").select(
            "node", F.least("least", "above").alias("least"), "part"), "round")
        if after.filter(F.col("least") < F.col("part")).isEmpty():
            scratch.drop(both, after)
            return labels
        scratch.drop(labels)
        labels = scratch.store(after.select("node", F.col("least").alias("part")), "labels")
        scratch.drop(after)


def _overlapping(a: Column, b: Column, percent: int) -> Column:
    """Whether two sizes are close enough for sets alike."""
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent)


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_SLOTS))


def verify(pairs: DataFrame, docs: DataFrame, owners: DataFrame, percent: int, width: int, id_col: str, text_col: str,
           scratch: Scratch) -> DataFrame:
    """Those of the pairs of nodes ``a``, ``b`` whose sets are alike, compared run by run.
    ``owners`` has for every ``node`` the ``id`` of a document.

    The texts stay where they are: a bitmap of fixed size says which ids may be asked for, and
    only the sets of these documents are built and moved.
    """
    pairs = scratch.store(pairs, "pairs")
    asked = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    marked = packed(owners.join(asked, "node").select(_slot(F.col("id")).alias("place"), F.lit(1).alias("value")).distinct(), _SLOTS)
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            chosen = batch.column(0).filter(pa.array(wanted[batch.column(1).to_numpy()]))
            for _, _, data, offsets in slices(*utf8(chosen)):
                found = [x for x in shingle_sets(data, offsets, width) if len(x)]
                yield pa.RecordBatch.from_arrays([pa.array([node_of(x) for x in found], pa.int64()),
                                                  pa.array([x.tobytes() for x in found], pa.binary())], ["node", "runs"])

    built = docs.select(text_col, _slot(F.col(id_col)).alias("slot")).mapInArrow(sets, "node bigint, runs binary")
    runs = scratch.store(built.join(asked, "node", "left_semi").dropDuplicates(["node"]), "runs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, other))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = pairs.join(runs.withColumnsRenamed({"node": "a", "runs": "runs_a"}), "a")
    full = first.join(runs.withColumnsRenamed({"node": "b", "runs": "runs_b"}), "b").select("a", "b", "runs_a", "runs_b")
    links = scratch.store(full.mapInArrow(compare, "a bigint, b bigint"), "links")
    scratch.drop(pairs, runs)
    return links


def similar_groups(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, ``n_shingles`` (distinct runs of ``width`` words) and
    ``component_id``: the smallest id among the documents that links connect with it. Two
    documents link when they share ``percent`` of the runs that either has."""
    scratch = Scratch(docs.sparkSession, "similar")
    all_points = scratch.store(points(docs, common_runs(docs, text_col, width), percent, width, id_col, text_col), "points")
    own = scratch.store(all_points.select("id", "n", "node"), "own")
    nodes = scratch.store(all_points.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), *(F.first(name).alias(name) for name in ("n", "point", "places"))), "nodes")
    scratch.drop(all_points)

    # One row per node and place, and only places that several nodes have.
    rows = nodes.select("node", "n", F.posexplode("places").alias("at", "place"))
    place = Window.partitionBy("place")
    met = rows.select("*", F.min(F.struct("n", "node")).over(place).alias("leader"), F.count("*").over(place).alias("nodes"))
    met = scratch.store(met.filter("nodes > 1").select("place", "node", "n", "at", "leader"), "met")
    owners = scratch.store(nodes.select("node", "id", "point"), "owners")
    scratch.drop(nodes)

    point = owners.select("node", "point")
    led = met.filter((F.col("node") != F.col("leader.node")) & _overlapping(F.col("n"), F.col("leader.n"), percent))
    led = led.groupBy(F.col("leader.node").alias("a"), F.col("node").alias("b")).agg(
        F.first("leader.n").alias("n_a"), F.first("n").alias("n_b"), F.count("*").alias("places"))
    # The pair may also meet where another node leads. If it was dropped for that, the index finds it.
    led = scratch.store(led.filter(F.col("places") * 8 >= least_places(F.col("n_a"), F.col("n_b"), percent)).select("a", "b"), "led")
    links = verify(_may_match(led, point, percent).select("a", "b"), docs, owners, percent, width, id_col, text_col, scratch)
    parts = components(links, scratch)
    apart = scratch.store(_still_apart(met.select("place", "node", "n", "at"), parts), "apart")
    scratch.drop(met, parts)
    tried = led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    for trial in itertools.count(1):
        pairs = scratch.store(_likely_pairs(apart, point, percent, trial).join(tried, ["a", "b"], "left_anti"), "tried")
        found = verify(pairs, docs, owners, percent, width, id_col, text_col, scratch)
        links, tried = links.union(found), tried.union(pairs)
        parts, before = components(links, scratch), apart
        apart = scratch.store(_still_apart(before.drop("part"), parts), "apart")
        scratch.drop(before, parts)
        if found.count() <= _WORTH * pairs.count():
            break
    pieces = 1 + apart.count() // _ROWS

    def lookup(table: pa.Table) -> pa.Table:
        place, node, at, part = (table.column(name).to_numpy() for name in ("place", "node", "at", "part"))
        return pairs_by_place(place, node, at, _points(table.column("point")), part, percent)

    more = apart.join(point, "node").groupBy(F.pmod(F.xxhash64("place"), F.lit(pieces)).alias("piece")).applyInArrow(lookup, "a bigint, b bigint")
    more = more.distinct().join(tried, ["a", "b"], "left_anti")
    links = links.union(verify(more, docs, owners, percent, width, id_col, text_col, scratch))
    parts = components(links, scratch)

    named = parts.join(owners, "node").groupBy("part").agg(F.min("id").alias("least"))
    named = parts.join(named, "part").select("node", F.col("least").alias("linked"))
    rows = own.join(owners.select("node", F.col("id").alias("first")), "node", "left")
    groups = scratch.store(rows.join(named, "node", "left").select("id", "n", F.coalesce("linked", "first", "id").alias("component")), "groups")
    scratch.drop_all_but(groups)
    return groups.toDF(id_col, "n_shingles", "component_id")


def _points(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, GROUPS).astype(np.int64)


def _still_apart(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows with the ``part`` of their node, at places where nodes of several parts meet."""
    rows = rows.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    several = rows.groupBy("place").agg(F.min("part").alias("least"), F.max("part").alias("most")).filter("least < most")
    return rows.join(several.select("place"), "place", "left_semi")


def _likely_pairs(apart: DataFrame, point: DataFrame, percent: int, trial: int) -> DataFrame:
    """For every node the most similar leaders from other parts, by their points. Each place has
    a leader drawn by a hash, so a node that has several places meets several leaders."""
    drawn = F.struct(F.xxhash64("place", "node", F.lit(trial)).alias("draw"), "node", "part", "n")
    leaders = apart.groupBy("place").agg(F.min(drawn).alias("leader"))
    pairs = apart.join(leaders, "place").filter((F.col("part") != F.col("leader.part")) & _overlapping(F.col("n"), F.col("leader.n"), percent))
    pairs = _may_match(pairs.select(F.col("leader.node").alias("a"), F.col("node").alias("b")).distinct(), point, percent)
    best = Window.partitionBy("b").orderBy(F.desc("likeness"), "a")
    pairs = pairs.withColumn("order", F.row_number().over(best)).filter(F.col("order") <= _TRIED)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _may_match(pairs: DataFrame, point: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose points allow their sets to be alike, and their ``likeness``: the
    largest share of runs in common that the points allow."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _points(batch.column(2)), _points(batch.column(3))
            shared, sizes = np.minimum(x, y).sum(1), x.sum(1) + y.sum(1)
            rows = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shared / (sizes - shared))], ["a", "b", "likeness"])
            yield rows.filter(pa.array((100 + percent) * shared >= percent * sizes))

    both = pairs.join(point.withColumnsRenamed({"node": "a", "point": "x"}), "a").join(
        point.withColumnsRenamed({"node": "b", "point": "y"}), "b").select("a", "b", "x", "y")
    return both.mapInArrow(bound, "a bigint, b bigint, likeness double")
