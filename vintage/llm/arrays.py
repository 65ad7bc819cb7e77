"""Text columns of Arrow batches as flat byte arrays, for work on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A slice of a batch holds about this much text, so its temporary arrays stay small.
SLICE_BYTES = 1 << 21

#: Words are separated by the space and the five control characters tab to carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20)
_BYTE_CODE = _random.integers(1, 2**63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODE[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_BYTE_CODE[_IS_SPACE] = 0
_BASE, _STEP, _MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's text as one array of bytes, and the offsets at which the rows begin and
    the last one ends. Null is empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows with about ``SLICE_BYTES`` of text: first row, row after the last, bytes, offsets."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z counted as a-z, and the word offsets of the rows."""
    letter = ~_IS_SPACE[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = letter[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    values = np.add.reduceat(_BYTE_CODE[data[starts[0]:]] * powers[place], starts - starts[0])
    return mixed(values), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Of every row the sorted distinct hashes of its runs of ``width`` words; the whole
    text is the only run of a shorter one, and a text without words has none."""
    words, at = word_hashes(data, offsets)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * _STEP + words[k:k + len(runs)]
    runs = mixed(runs)
    out = []
    for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
        if last - first >= width:
            out.append(np.unique(runs[first:last - width + 1]))
        elif last > first:
            whole = np.array([last - first], np.uint64)
            for place in range(first, last):
                whole = whole * _STEP + words[place]
            out.append(mixed(whole))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
