"""Scoring documents by cross-entropy difference between two language models.

The target model is learned from documents of the wanted kind, the background model from
all documents. They are matched: one vocabulary, the same smoothing, and counts scaled to the
same amount of text. Tokens are words; a word's loss depends on the word before it. A
document's score is its mean loss under the target model minus that under the background
model: the lower, the more it is like the target.

Every word of either side is in the vocabulary; words of neither count as one unknown word.
The tables of words and of word pairs grow with the text. Words that make up at least one
``VOCABULARY``-th of the background and pairs that make up at least one ``FREQUENT``-th, so at
most that many, go to every task. A document's other words and pairs are joined with the
tables; since none of them is frequent, none makes a hot key.

Words are runs of characters other than white space, A-Z counted as a-z. Null texts and texts
without words have 0 tokens and a null score. Without any target text all scores are 0.
Repeated rows each get a row of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.arrays import mixed, slices, utf8, word_hashes
from vintage.session import new_run_dir

VOCABULARY, FREQUENT = 1 << 16, 1 << 20
#: Ids that are looked for are marked in so many bits, in groups of 64.
_BITS = 1 << 24
#: Pairs count as if this many more tokens had followed the first word, spread like all words.
_PRIOR = 5.0


class Models(NamedTuple):
    """A word's loss is what its first word adds, what it adds itself, and less if the pair was seen."""
    common: np.ndarray  # sorted hashes of common words
    first: np.ndarray  # by model and common word: what it adds to the next word's loss; then any other word, and a text's begin
    second: np.ndarray  # by model and common word: what it adds to its own loss; then any other word
    frequent: np.ndarray  # frequent pairs, sorted
    gains: np.ndarray  # by model and frequent pair
    rare: DataFrame  # of other pairs the gains ``target`` and ``background``; of other words what they add beyond an unknown one


class _Tokens(NamedTuple):
    at: np.ndarray  # where each text's words begin
    number: np.ndarray  # place among the common words, or their number
    before: np.ndarray  # the same of the word before; one more at the begin of a text
    word: np.ndarray  # hash
    last: np.ndarray  # whether the text ends here
    pair: np.ndarray  # hash of the word and the one before


def _tokens(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> _Tokens:
    words, at = word_hashes(data, offsets)
    number = np.searchsorted(common, words)
    number[np.append(common, np.uint64(0))[number] != words] = len(common)
    heads = at[:-1][at[:-1] < at[1:]]
    before, previous, last = np.roll(number, 1), np.roll(mixed(words), 1), np.zeros(len(words), bool)
    before[heads], previous[heads], last[heads - 1] = len(common) + 1, 0, True
    return _Tokens(at, number, before, words, last, mixed(previous + words).view(np.int64))


def _word_key(word: np.ndarray, last: np.ndarray | bool) -> np.ndarray:
    """The key of a word in the table of rare ones. At the end of a text no loss follows."""
    return mixed(word + np.where(last, np.uint64(1), np.uint64(2))).view(np.int64)


def _counted(docs: DataFrame, text_col: str, found, columns: str) -> DataFrame:
    """The rows of bigints that ``found`` makes of each slice of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(*utf8(batch.column(0))):
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found(data, offsets)], columns.split())

    return docs.select(text_col).mapInArrow(count, ", ".join(f"{name} bigint" for name in columns.split()))


def with_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents whose id is among ``ids``. A bitmap of fixed size leaves most others where
    they are. There is no bound on the number of ids, so the rest is joined without a broadcast."""
    slot = F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(_BITS))
    marked = ids.select((slot / 64).cast("int").alias("place"), F.expr("1L").alias("one"), (slot % 64).cast("int").alias("shift"))
    marked = marked.groupBy("place").agg(F.bit_or(F.call_function("shiftleft", "one", "shift")).alias("bits")).toPandas()
    bits = np.zeros(_BITS // 64, np.int64)
    bits[marked["place"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(batch.num_columns - 1).to_numpy()
            yield batch.filter(pa.array((shared.value[slots // 64] >> (slots % 64)) & 1 == 1))

    rows = docs.withColumn("_slot", slot)
    return rows.mapInArrow(likely, rows.schema).drop("_slot").join(ids.select(id_col).hint("merge"), id_col, "left_semi")


def matched_models(target: DataFrame, background: DataFrame, text_col: str = "text", vocabulary: int = VOCABULARY,
                   frequent: int = FREQUENT) -> Models:
    """The target and the background model, learned from all their texts."""
    spark = background.sparkSession
    folder = new_run_dir(spark, "models")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    def summed(found, keys: list[str], counts: list[str]) -> DataFrame:
        """The counts in the target and, after them, in the background."""
        sides = [_counted(docs, text_col, found, " ".join([*keys, *counts])) for docs in (target, background)]
        zeros = [F.lit(0).cast("bigint")] * len(counts)
        names = [f"{name}_{side}" for side in ("target", "background") for name in counts]
        both = sides[0].select(*keys, *counts, *zeros).toDF(*keys, *names).union(sides[1].select(*keys, *zeros, *counts))
        return both.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in names))

    def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        tokens = _tokens(data, offsets, np.zeros(0, np.uint64))
        word, place, n = np.unique(tokens.word, return_inverse=True, return_counts=True)
        return word, n, n - np.bincount(place[tokens.last], minlength=len(word))

    words = stored(summed(words_of, ["word"], ["n", "followed"]), "words")
    counts = ("n_target", "n_background", "followed_target", "followed_background")
    distinct, *totals = words.agg(F.count("*"), *(F.sum(name) for name in counts)).first()
    totals = np.array([n or 0 for n in totals], np.float64).reshape(2, 2)
    sizes, least = totals[0], totals[0].min()
    scale = (least / np.maximum(sizes, 1))[:, None]
    often = F.col("n_background") * vocabulary >= int(sizes[1])
    rows = words.filter(often).toPandas()
    common = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    common, known = common[order], rows[list(counts)].to_numpy(np.float64).T[:, order]

    def second_of(n: np.ndarray) -> np.ndarray:
        return -np.log(_PRIOR * (n * scale + 1) / (least + distinct + 1))

    def first_of(followed: np.ndarray) -> np.ndarray:
        return np.log(followed * scale + _PRIOR)

    none = np.zeros((2, 1))
    second = second_of(np.hstack([known[:2], none]))
    first = first_of(np.hstack([known[2:], none, (totals[0] - totals[1])[:, None]]))

    def weigh_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, *n = (column.to_numpy() for column in batch.columns)
            own = second_of(np.stack(n[:2])) - second_of(none)
            for last, more in ((True, own), (False, own + first_of(np.stack(n[2:])) - first_of(none))):
                yield pa.RecordBatch.from_arrays([pa.array(_word_key(word.view(np.uint64), last)), *(pa.array(x) for x in more)],
                                                 ["key", "target", "background"])

    # A pair's second word is its place among the common words, or its hash.
    def pairs_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        tokens = _tokens(data, offsets, common)
        pair, place, n = np.unique(tokens.pair, return_index=True, return_counts=True)
        number = tokens.number[place]
        return pair, np.where(number < len(common), number, tokens.word[place].view(np.int64)), n

    pairs = stored(summed(pairs_of, ["key", "word"], ["n"]), "pairs")

    def weigh_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, word, *n = (column.to_numpy() for column in batch.columns)
            own = second[:, word] if len(n) == 2 else second_of(np.stack(n[2:]))
            gain = -np.log1p(np.stack(n[:2]) * scale * np.exp(own))
            yield pa.RecordBatch.from_arrays([pa.array(key), *(pa.array(x) for x in gain)], ["key", "target", "background"])

    def gains(rows: DataFrame) -> DataFrame:
        by_place, kind = F.col("word").between(0, len(common) - 1), "key bigint, target double, background double"
        own = words.select("word", F.col("n_target").alias("own_target"), F.col("n_background").alias("own_background"))
        other = rows.filter(~by_place).join(own, "word").select("key", "word", "n_target", "n_background", "own_target", "own_background")
        return rows.filter(by_place).mapInArrow(weigh_pairs, kind).union(other.mapInArrow(weigh_pairs, kind))

    many = F.col("n_background") * frequent >= int(sizes[1])
    rows = gains(pairs.filter(many)).orderBy("key").toPandas()
    rare = gains(pairs.filter(~many)).union(words.filter(~often).select("word", *counts).mapInArrow(
        weigh_words, "key bigint, target double, background double"))
    return Models(common, first, second, rows["key"].to_numpy(np.int64), rows[["target", "background"]].to_numpy(np.float64).T, rare)


def score(docs: DataFrame, models: Models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document ``tokens``, its mean losses and their difference ``score``."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tuple(models[:-1]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, before, own, frequent, gains = shared.value
        for batch in batches:
            for first, last, data, offsets in slices(*utf8(batch.column(1))):
                tokens = _tokens(data, offsets, common)
                at, place = tokens.at, np.searchsorted(frequent, tokens.pair)
                often = np.append(frequent, 0)[place] == tokens.pair
                often &= place < len(frequent)
                loss = before[:, tokens.before] + own[:, tokens.number]
                loss[:, often] += gains[:, place[often]]
                asked = np.stack([~often, tokens.number == len(common)], axis=1)
                rare = np.stack([tokens.pair, _word_key(tokens.word, tokens.last)], axis=1)[asked]
                sums = np.diff(np.concatenate([np.zeros((2, 1)), np.cumsum(loss, axis=1)], axis=1)[:, at], axis=1)
                ends = np.concatenate([[0], np.cumsum(asked.sum(1))])[at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(at)), *(pa.array(x) for x in sums),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare))], ["id", "tokens", "target", "background", "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, text_col).mapInArrow(each, f"id {kind}, tokens bigint, target double, background double, rare array<bigint>")
    # Stored, so that a row keeps its number if a task runs again.
    rows, folder = rows.withColumn("row", F.monotonically_increasing_id()), new_run_dir(spark, "scores")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    more = rows.select("row", F.explode("rare").alias("key")).join(models.rare, "key").select("row", "target", "background")
    summed = rows.drop("rare").unionByName(more, allowMissingColumns=True).groupBy("row").agg(
        F.first("id", ignorenulls=True).alias(id_col), F.max("tokens").alias("tokens"),
        *(F.sum(name).alias(name) for name in ("target", "background")))
    mean = {name: F.when(F.col("tokens") > 0, F.col(name) / F.col("tokens")) for name in ("target", "background")}
    return summed.select(id_col, "tokens", mean["target"].alias("target_loss"), mean["background"].alias("background_loss"),
                         (mean["target"] - mean["background"]).alias("score"))
