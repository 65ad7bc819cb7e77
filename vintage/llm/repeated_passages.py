"""Substring deduplication: passages that stand earlier in the same or another document.

Seeds are winnowed anchors: of every run of ``least`` words, the short run inside it with the
smallest hash. Equal runs have equal anchors at equal places, so documents that share a passage
meet at its anchors. A meeting is extended both ways, to all runs for which the anchor stands.
Places that agree on all these words are repeats of the first of them. Where a passage begins or
ends, words part on one side; there the first places are extended run by run, as far as the words
agree. Overlapping runs join to maximal repeats, of ``least`` words or more, which are cut.

A meeting is kept as the set of places that agree, not as pairs of them, so a passage in a
million documents costs a million rows.

Words are runs of anything but the space and the control characters tab to carriage return.
Earlier means a smaller id, null first, then the smaller checksum of the text if ids repeat, then
an earlier word. Rows that repeat id and text are one document and are cut alike. Null texts
have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.arrays import mixed, slices, utf8, word_hashes
from vintage.llm.steps import spread_join, stored
from vintage.session import new_run_dir

_ROW = ["id", "digest"]
_PLACE = ["id", "digest", "start"]
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


class Runs:
    """Hashes of runs of words in several texts, of any length."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        folded, self.texts = word_hashes(data, offsets)
        upper = np.where((data >= ord("A")) & (data <= ord("Z")), ord("b"), np.where((data == 0x20) | ((data >= 9) & (data <= 13)), 0x20, ord("a")))
        case, _ = word_hashes(upper, offsets)  # the first hashes don't tell upper from lower case
        self.words = mixed(folded * _STEP + case)
        size = len(self.words) + 1
        powers = np.cumprod(np.append(np.uint64(1), np.full(size - 1, _BASE, np.uint64)))
        self._back = np.cumprod(np.append(np.uint64(1), np.full(size - 1, pow(_BASE, -1, 1 << 64), np.uint64)))
        self._sums = np.append(np.uint64(0), np.cumsum(self.words * powers[:-1]))

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[begins]) * self._back[begins])

    def anchors(self, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Groups of neighbouring runs of ``least`` words with one anchor: the text's number,
        the first run's beginning, the number of runs, and the beginning of the anchor."""
        short = anchor_words(least)
        lengths = np.maximum(0, np.diff(self.texts) - least + 1)
        text = np.repeat(np.arange(len(lengths)), lengths)
        if not len(text):
            return (np.zeros(0, np.int64),) * 4
        run = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + self.texts[:-1][text]
        at = np.arange(len(self.words) - short + 1)
        inside = np.lib.stride_tricks.sliding_window_view(self.hashes(at, at + short), least - short + 1)
        anchor = run + inside.argmin(axis=1)[run]
        first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
        return text[first], run[first], np.diff(np.append(first, len(run))), anchor[first]


def anchor_words(least: int) -> int:
    """An anchor has two fifths of the words of a run: 8 of 20."""
    return max(1, least * 2 // 5)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def places(texts: DataFrame, least: int) -> DataFrame:
    """The anchors of all texts: ``anchor``, ``around`` (a hash of all words for which it stands),
    ``id``, ``digest``, and the ``start`` and number (``runs``) of these runs of words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(*utf8(batch.column("text"))):
                runs = Runs(data, offsets)
                text, start, count, anchor = runs.anchors(least)
                around = runs.hashes(start, start + count + least - 1) + (anchor - start).astype(np.uint64) * _STEP
                rows = pa.array(text + first)
                yield pa.record_batch({
                    "anchor": _signed(runs.hashes(anchor, anchor + anchor_words(least))), "around": _signed(mixed(around)),
                    "id": batch.column("id").take(rows), "digest": batch.column("digest").take(rows),
                    "start": pa.array((start - runs.texts[text]).astype(np.int32)), "runs": pa.array(count.astype(np.int32))})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"anchor bigint, around bigint, id {kind}, digest bigint, start int, runs int")


def _single_runs(texts: DataFrame, least: int) -> DataFrame:
    """Every run of words of the groups listed in ``edges``, with its anchor and its own hash."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = batch.column("edges")
            sizes, flat = np.diff(edges.offsets.to_numpy()), edges.flatten()
            anchor, start, count = (flat.field(name).to_numpy() for name in ("anchor", "start", "runs"))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            for first, last, data, offsets in slices(*utf8(batch.column("text"))):
                runs = Runs(data, offsets)
                own = slice(*np.searchsorted(owner, [first, last]))
                each = np.repeat(np.arange(own.start, own.stop), count[own])
                begin = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
                place = runs.texts[owner[each] - first] + begin
                rows = pa.array(owner[each])
                yield pa.record_batch({
                    "anchor": pa.array(anchor[each]), "around": _signed(runs.hashes(place, place + least)),
                    "id": batch.column("id").take(rows), "digest": batch.column("digest").take(rows),
                    "start": pa.array(begin.astype(np.int32)), "runs": pa.array(np.ones(len(each), np.int32))})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"anchor bigint, around bigint, id {kind}, digest bigint, start int, runs int")


def _with_first(found: DataFrame) -> DataFrame:
    """Places whose words stand elsewhere too, and whether they are ``repeated`` from an earlier one."""
    same = found.groupBy("anchor", "around").agg(F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("copies"))
    rated = spread_join(found, same, ["anchor", "around"], _PLACE)
    return rated.withColumn("repeated", F.struct(*_PLACE) > F.col("first")).drop("first", "copies")


def find_repeats(texts: DataFrame, folder: str, least: int) -> DataFrame:
    """Runs of ``least`` words that stand earlier, by ``id``, ``digest``, ``start`` and number."""
    found = places(texts, least)
    shared = found.groupBy("anchor").agg(F.count("*").alias("copies"), (F.min("around") != F.max("around")).alias("parts")).filter("copies > 1")
    met = stored(spread_join(found, stored(shared, f"{folder}/anchors"), ["anchor"], _PLACE).drop("copies"), f"{folder}/met")
    whole = stored(_with_first(met), f"{folder}/extended")
    edges = whole.filter(~F.col("repeated") & F.col("parts")).groupBy(*_ROW).agg(F.collect_list(F.struct("anchor", "start", "runs")).alias("edges"))
    same_row = [F.col(f"t.{c}").eqNullSafe(F.col(f"e.{c}")) for c in _ROW]
    parted = texts.alias("t").join(edges.alias("e"), same_row).select("t.*", "e.edges")
    single = stored(_single_runs(parted, least), f"{folder}/runs")
    repeats = whole.filter("repeated").select(*_PLACE, "runs")
    return repeats.unionByName(_with_first(single).filter("repeated").select(*_PLACE, "runs"))


def cut_repeats(docs: DataFrame, least: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without its words in passages of ``least`` words or more that stand earlier:
    its id, ``words`` (their number before), ``repeats`` (the maximal passages cut, by the places
    of their first word and of the word after the last) and ``text``, the words kept, joined by
    single spaces."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    folder = new_run_dir(docs.sparkSession, "passages")
    repeats = find_repeats(texts, folder, least).groupBy(*_ROW).agg(F.collect_list(F.struct("start", "runs")).alias("found"))
    repeats = stored(repeats, f"{folder}/repeats")
    same_row = [F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in _ROW]
    rows = texts.alias("t").join(repeats.alias("r"), same_row, "left").select("t.id", "t.text", "r.found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"words": [], "repeats": [], "text": []}
            texts_, all_found = batch.column("text").cast(pa.large_binary()), batch.column("found")
            for number in range(batch.num_rows):
                words = (texts_[number].as_py() or b"").split()
                found = all_found[number].as_py() or []
                passages: list[list[int]] = []
                for run in sorted((f["start"], f["runs"]) for f in found):
                    end = run[0] + run[1] + least - 1
                    if passages and run[0] <= passages[-1][1]:
                        passages[-1][1] = max(end, passages[-1][1])
                    else:
                        passages.append([run[0], end])
                out["words"].append(len(words))
                out["repeats"].append([{"begin": a, "end": b} for a, b in passages])
                for begin, end in reversed(passages):
                    del words[begin:end]
                out["text"].append(b" ".join(words))
            kinds = pa.int64(), pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])), pa.binary()
            yield pa.record_batch({"id": batch.column("id")} | {k: pa.array(v, t) for (k, v), t in zip(out.items(), kinds)})

    kind = docs.schema[id_col].dataType.simpleString()
    done = rows.mapInArrow(cut, f"id {kind}, words bigint, repeats array<struct<begin: int, end: int>>, text binary")
    return done.select(F.col("id").alias(id_col), "words", "repeats", F.col("text").cast("string").alias("text"))
