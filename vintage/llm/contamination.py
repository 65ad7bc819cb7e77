"""Finding benchmark passages in documents by q-gram lemma filtering.

If a text holds an item of m characters with at most e edits, the two share at least
m + 1 - q(e + 1) of the item's q-grams, and these lie on close diagonals (place in the text
minus place in the item). So shared q-grams are counted in bands of diagonals that overlap
by e; bands that reach the bound are kept, and an alignment within the band verifies them.

Case of A-Z and kinds of white space don't count as edits. Items under ``GRAM`` bytes have no
q-grams and are found where they stand exactly, not inside a longer word or number of ASCII
letters and digits. Null and blank items are left out. Null and empty documents hold nothing.
Every row is searched by itself, so repeated rows give repeated results. Items are searched
for in blocks of bounded size, each sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.arrays import slices, utf8

GRAM = 8
#: One edit is allowed for so many bytes of an item.
BYTES_PER_EDIT = 12
#: Bytes of items in a block.
BLOCK_BYTES = 4_000_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[0x09:0x0E] = 0x20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BITS = 22
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True


class Index(NamedTuple):
    items: list[tuple[object, bytes]]
    edits: np.ndarray
    seen: np.ndarray  # by the first bits of a hash: whether any q-gram has them
    grams: np.ndarray  # hashes of the items' q-grams, ascending
    item: np.ndarray
    place: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``GRAM`` bytes; each step doubles the length."""
    value, width, factor = data.astype(np.uint64) + np.uint64(1), 1, np.array([_BASE])
    while width < GRAM:
        value = value[:-width] * factor + value[width:] if len(value) > width else value[:0]
        width, factor = 2 * width, factor * factor
    return (value ^ (value >> np.uint64(32))) * _BASE


def _folded(text: str) -> bytes:
    return _FOLD[np.frombuffer(text.encode(), np.uint8)].tobytes()


def build_index(items: list[tuple[object, str]]) -> Index:
    """The index of all items with q-grams."""
    folded = [(key, _folded(text)) for key, text in items]
    folded = [(key, text) for key, text in folded if text.strip() and len(text) >= GRAM]
    sizes = np.array([len(text) for _, text in folded], np.int64)
    edits = np.minimum(sizes // BYTES_PER_EDIT, np.maximum(0, (sizes + 1) // GRAM - 2))
    lists = [_grams(np.frombuffer(text, np.uint8)) for _, text in folded]
    grams = np.concatenate([*lists, np.zeros(0, np.uint64)])
    item = np.repeat(np.arange(len(folded)), [len(x) for x in lists])
    place = np.concatenate([*(np.arange(len(x)) for x in lists), np.zeros(0, np.int64)]).astype(np.int64)
    order, seen = np.argsort(grams, kind="stable"), np.zeros(1 << _BITS, bool)
    seen[grams >> np.uint64(64 - _BITS)] = True
    return Index(folded, edits, seen, grams[order], item[order], place[order])


def align(item: bytes, text: bytes, most: int) -> tuple[int, int, int] | None:
    """The place in ``text`` with the fewest edits from ``item``, as start, end and edits;
    None if it takes more than ``most``. Of equal places, the first."""
    if (at := text.find(item)) >= 0:
        return at, at + len(item), 0
    if not most:
        return None
    # A cell is a diagonal; it holds the edits so far and, in the lower bits, where the match began.
    a, b = np.frombuffer(item, np.uint8), np.frombuffer(text, np.uint8)
    width = max(0, len(b) - len(a)) + 2 * most + 1
    padded = np.zeros(len(a) + width, np.int16) - 1
    padded[most:most + len(b)] = b[:len(padded) - most]
    edit, slots = 1 << 32, np.arange(width, dtype=np.int64)
    cell = np.maximum(0, slots - most) + np.maximum(0, most - slots) * edit
    for i, letter in enumerate(a):
        best = cell + (padded[i:i + width] != letter) * edit
        best[:-1] = np.minimum(best[:-1], cell[1:] + edit)
        cell = np.minimum.accumulate(best - slots * edit) + slots * edit
        if i % 16 == 0 and int(cell.min()) >> 32 > most:
            return None
    k = int((cell >> 32).argmin())
    edits, start, end = int(cell[k] >> 32), int(cell[k] & (edit - 1)), min(len(b), len(a) + k - most)
    return (start, end, edits) if edits <= most else None


def search(index: Index, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Leaks in the texts: row, item, start and end in the row's bytes, and edits."""
    grams = _grams(data)
    at = np.flatnonzero(index.seen[grams >> np.uint64(64 - _BITS)])
    low = np.searchsorted(index.grams, grams[at], "left")
    many = np.searchsorted(index.grams, grams[at], "right") - low
    at, low, many = at[many > 0], low[many > 0], many[many > 0]
    if not len(at):
        return []
    hit = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
    item, diagonal = index.item[hit], np.repeat(at, many) - index.place[hit]
    # Bands are as far apart as they overlap: each diagonal lies in two.
    sizes = np.array([len(text) for _, text in index.items])
    step, shift = index.edits + 1, int(sizes.max())
    band = (diagonal + shift) // step[item]
    span = len(data) + 2 * shift + 2
    keys, counts = np.unique(np.concatenate([item * span + band, item * span + band - 1]), return_counts=True)
    bound = np.maximum(1, sizes + 1 - GRAM * (index.edits + 1))
    keys = keys[counts >= bound[keys // span]]
    found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for i, b in zip((keys // span).tolist(), (keys % span).tolist()):
        e, m = int(index.edits[i]), int(sizes[i])
        begin = b * (e + 1) - shift
        row = int(np.searchsorted(offsets, min(max(0, begin + e + m // 2), len(data) - 1), "right")) - 1
        left = max(int(offsets[row]), begin - e)
        right = min(int(offsets[row + 1]), begin + 3 * e + 2 + m)
        if match := align(index.items[i][1], data[left:right].tobytes(), e):
            shift_by = left - int(offsets[row])
            found.setdefault((row, i), []).append((match[2], match[0] + shift_by, match[1] + shift_by))
    out = []
    for (row, i), matches in found.items():  # two bands may show the same place
        kept: list[tuple[int, int, int]] = []
        for edits, start, end in sorted(matches):
            if all(end <= s or start >= t for _, s, t in kept):
                kept.append((edits, start, end))
        out += [(row, i, start, end, edits) for edits, start, end in kept]
    return sorted(out)


def short_items(items: list[tuple[object, str]]) -> dict[int, dict[int, list[object]]]:
    """Ids of the items without q-grams, by length in bytes and the bytes as a number."""
    out: dict[int, dict[int, list[object]]] = {}
    for key, text in items:
        folded = _folded(text)
        if folded.strip() and len(folded) < GRAM:
            out.setdefault(len(folded), {}).setdefault(int.from_bytes(folded), []).append(key)
    return out


def search_short(items: dict[int, dict[int, list[object]]], data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, object, int, int, int]]:
    """Places of items without q-grams: row, id, start and end in the row's bytes, and no edits."""
    out = []
    for length, known in items.items():
        value = np.zeros(max(0, len(data) - length + 1), np.int64)
        for k in range(length):
            value = value << 8 | data[k:k + len(value)]
        at = np.flatnonzero(np.isin(value, np.array(list(known), np.int64)))
        row = np.searchsorted(offsets, at, "right") - 1
        begin, end = offsets[row], offsets[row + 1]
        before = (at > begin) & _IN_WORD[data[at - 1]] & _IN_WORD[data[at]]
        after = (at + length < end) & _IN_WORD[data[at + length - 1]] & _IN_WORD[data[np.minimum(at + length, len(data) - 1)]]
        fits = (at + length <= end) & ~before & ~after
        free: dict[tuple[int, int], int] = {}
        for i, start, number in zip(row[fits].tolist(), (at - begin)[fits].tolist(), value[at[fits]].tolist()):
            if start >= free.get((i, number), 0):
                free[i, number] = start + length
                out += [(i, key, start, start + length, 0) for key in known[number]]
    return out


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for every place where a document holds an item: the document's id,
    ``item_id``, ``start`` and ``end`` in characters, and the ``edits`` between the two."""
    items = benchmark.filter(F.col(item_text_col).isNotNull()).select(
        F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    kind, item_kind = (docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString())
    schema = f"`{id_col}` {kind}, item_id {item_kind}, start int, end int, edits int"
    sc = docs.sparkSession.sparkContext

    def block(number: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).orderBy("item_id", "text").collect()
        texts = sc.broadcast([(r.item_id, r.text) for r in rows])

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, short = build_index(texts.value), short_items(texts.value)
            for batch in batches:
                found = []
                data, offsets = utf8(batch.column(1))
                for first, _, part, at in slices(_FOLD[data], offsets):
                    places = [(row, known.items[i][0], *place) for row, i, *place in (search(known, part, at) if known.items else ())]
                    # Characters are counted from one place to the next, so that many places in a long text cost little.
                    last, byte, character = -1, 0, 0
                    for row, item, start, end, edits in sorted(places + search_short(short, part, at), key=lambda x: (x[0], x[2])):
                        own = data[offsets[first + row]:offsets[first + row + 1]]
                        byte, character = (byte, character) if row == last else (0, 0)
                        character += _characters(own[byte:start])
                        last, byte = row, start
                        found.append((first + row, item, character, character + _characters(own[start:end]), edits))
                if found:
                    rows, keys, *numbers = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(keys), *(pa.array(x, pa.int32()) for x in numbers)],
                        [id_col, "item_id", "start", "end", "edits"])

        return docs.select(id_col, text_col).mapInArrow(leaks, schema)

    return reduce(DataFrame.unionAll, [block(n) for n in range(blocks)])
