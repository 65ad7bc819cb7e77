"""Language identification of code-switched text with a linear-chain conditional random field.

Every word gets a label. Its features are its affixes, its character n-grams and the
languages whose frequent words hold it; learned transitions say how likely the language
changes from one word to the next. Forward-backward gives each word's probability of every
language, and a text's language is the one with the largest mean.

Words are runs of letters. Null text and text without letters are ``und`` with score 0, and
so is all text if no labelled row was given. Equal means go to the language first in order.
Rows are independent, so repeated rows get the same result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Weights are kept for this many hashed features.
FEATURES = 1 << 16
#: The model is fitted on at most so many labelled texts of a language, and so many characters of each.
TEXTS_PER_LANGUAGE, CHARACTERS_PER_TEXT = 200, 1500
#: Of a longer text so many pieces are taken, evenly from its begin to its end.
PIECES = 10
#: Words at a time in forward-backward, and word forms remembered in a task.
_WORDS_AT_ONCE, _FORMS_KEPT = 30_000, 150_000

_WORD = re.compile(r"[^\W\d_]+")


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # features by languages
    lexicon: dict[str, tuple[int, ...]]  # frequent word: its languages
    moves: np.ndarray  # probability of each language after each
    start: np.ndarray


def features(word: str, lexicon: dict[str, tuple[int, ...]]) -> list[int]:
    """The numbers of a word's features."""
    marked = f"<{word}>"
    names = [f"w{word}", *(f"p{marked[:k]}" for k in (2, 3, 4)), *(f"s{marked[-k:]}" for k in (2, 3, 4)),
             *(marked[i:i + k] for k in (2, 3) for i in range(len(marked) - k + 1)), *(f"l{x}" for x in lexicon.get(word, ()))]
    return [zlib.crc32(name.encode()) % FEATURES for name in names]


def _chain(emit: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray, before: np.ndarray | None = None,
           after: np.ndarray | None = None):
    """Scaled forward and backward values of all words, and the matrices that lead to each.
    ``before`` and ``after`` are the values at both ends if the words are part of a longer text.

    Texts lie end to end; the matrix into a text's first word forgets what was before. So all
    of them are one chain, which is cut into blocks that are worked on side by side: first
    each block's product, then the values at the blocks' ends, then those inside.
    """
    n, k = emit.shape
    size = max(1, int(np.sqrt(n)))
    blocks = -(-n // size)
    into = np.broadcast_to(np.eye(k), (blocks * size, k, k)).copy()
    into[:n] = np.where(first[:, None, None], start[None, None, :], moves) * emit[:, None, :]
    into = into.reshape(blocks, size, k, k).transpose(1, 0, 2, 3).copy()
    whole = np.broadcast_to(np.eye(k), (blocks, k, k))
    for step in into:
        whole = whole @ step
        whole = whole / whole.sum((1, 2), keepdims=True)
    ahead, behind = np.ones((blocks, k)) / k, np.ones((blocks, k))
    ahead[0], behind[-1] = ahead[0] if before is None else before, behind[-1] if after is None else after
    for b in range(1, blocks):
        ahead[b] = ahead[b - 1] @ whole[b - 1]
        ahead[b] /= ahead[b].sum()
    for b in range(blocks - 1, 0, -1):
        behind[b - 1] = whole[b] @ behind[b]
        behind[b - 1] /= behind[b - 1].sum()
    forward, backward = np.empty((size, blocks, k)), np.empty((size, blocks, k))
    for p in range(size):
        ahead = np.matmul(ahead[:, None, :], into[p])[:, 0]
        ahead /= ahead.sum(1, keepdims=True)
        forward[p] = ahead
    for p in range(size - 1, -1, -1):
        backward[p] = behind
        behind = np.matmul(into[p], behind[:, :, None])[:, :, 0]
        behind /= behind.sum(1, keepdims=True)
    flat = lambda x: x.swapaxes(0, 1).reshape(blocks * size, *x.shape[2:])[:n]
    return flat(forward), flat(backward), flat(into)


def marginals(emit: np.ndarray, first: np.ndarray, moves: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Each word's probability of every language, given its whole text."""
    forward, backward, _ = _chain(emit, first, moves, start)
    both = forward * backward
    return both / both.sum(1, keepdims=True)


def mean_of_long_text(emits: list[Callable[[], np.ndarray]], moves: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The mean probability of every language over a text that comes in pieces. Forward values
    are kept where pieces meet; going back, each piece is worked on again with the values at both
    its ends. So the result is exact, and memory is that of one piece."""
    def heads(emit: np.ndarray, piece: int) -> np.ndarray:
        return (np.arange(len(emit)) == 0) & (piece == 0)

    ahead: list[np.ndarray | None] = [None]
    for piece, emit in enumerate(emits):
        values = emit()
        ahead.append(_chain(values, heads(values, piece), moves, start, ahead[-1])[0][-1])
    total, words, after = np.zeros(len(start)), 0, None
    for piece in range(len(emits) - 1, -1, -1):
        values = emits[piece]()
        forward, backward, into = _chain(values, heads(values, piece), moves, start, ahead[piece], after)
        both = forward * backward
        total, words = total + (both / both.sum(1, keepdims=True)).sum(0), words + len(values)
        after = into[0] @ backward[0]
        after /= after.sum()
    return total / words


def _scaled(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30.0))


def train(texts: list[tuple[str, str]], rounds: int = 25, run_words: int = 30, seed: int = 3) -> Model:
    """Fits the model on (language, text) pairs. Runs of their words, of ``run_words`` on
    average, are put one after the other in random order, so that languages switch."""
    random = np.random.default_rng(seed)
    languages = sorted({language for language, _ in texts})
    runs, frequent = [], {language: Counter() for language in languages}
    for language, text in texts:
        words = _WORD.findall(text.lower())
        frequent[language].update(words)
        cuts = np.cumsum(random.geometric(1 / run_words, len(words) // run_words + 2))
        runs += [(languages.index(language), words[a:b]) for a, b in zip([0, *cuts], [*cuts, len(words)]) if words[a:b]]
    if not runs:
        return Model([], np.zeros((FEATURES, 0), np.float32), {}, np.zeros((0, 0)), np.zeros(0))
    lexicon: dict[str, tuple[int, ...]] = {}
    for i, language in enumerate(languages):
        for word, n in frequent[language].most_common(300):
            if n > 2:
                lexicon[word] = (*lexicon.get(word, ()), i)
    runs = [runs[i] for i in random.permutation(len(runs))]
    gold = np.repeat([k for k, _ in runs], [len(words) for _, words in runs])
    first = np.zeros(len(gold), bool)
    first[np.cumsum([0, *(len(words) for _, words in runs)])[:-1:8]] = True  # eight runs make a text
    number: dict[str, int] = {}
    form = np.array([number.setdefault(w, len(number)) for _, words in runs for w in words])
    lists = [features(w, lexicon) for w in number]
    flat, sizes = np.concatenate(lists), np.array([len(x) for x in lists])
    offsets = np.cumsum([0, *sizes])[:-1]
    k = len(languages)
    one_hot = np.eye(k)[gold]
    pairs = np.zeros((k, k))
    np.add.at(pairs, (gold[:-1][~first[1:]], gold[1:][~first[1:]]), 1)
    starts = one_hot[first].sum(0)
    weights, moves, start = np.zeros((FEATURES, k)), np.zeros((k, k)), np.zeros(k)
    squares = [np.full_like(x, 1e-8) for x in (weights, moves, start)]
    for _ in range(rounds):
        forms = np.add.reduceat(weights[flat], offsets)
        forward, backward, into = _chain(_scaled(forms[form]), first, np.exp(moves), np.exp(start))
        both = forward * backward
        both /= both.sum(1, keepdims=True)
        joint = forward[:-1, :, None] * into[1:] * backward[1:, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        by_form = np.stack([np.bincount(form, (one_hot - both)[:, i], len(sizes)) for i in range(k)], 1)
        slope = np.stack([np.bincount(flat, np.repeat(by_form[:, i], sizes), FEATURES) for i in range(k)], 1)
        slopes = (slope - 0.05 * weights, pairs - joint[~first[1:]].sum(0) - 0.05 * moves, starts - both[first].sum(0) - 0.05 * start)
        for value, square, slope in zip((weights, moves, start), squares, slopes):
            square += slope ** 2
            value += 0.3 * slope / np.sqrt(square)
    return Model(languages, weights.astype(np.float32), lexicon, np.exp(moves), np.exp(start))


def _spread(text: Column) -> Column:
    """The text, or pieces from all over it if it is long, without the words cut at their ends."""
    size = CHARACTERS_PER_TEXT // PIECES
    step = (F.length(text) - size) / (PIECES - 1)
    pieces = [F.regexp_replace(F.substring(text, F.floor(step * k).cast("int") + 1, F.lit(size)), r"^\S*\s|\s\S*$", " ") for k in range(PIECES)]
    return F.when(F.length(text) > CHARACTERS_PER_TEXT, F.concat_ws(" ", *pieces)).otherwise(text)


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fits the model on a bounded sample of rows that have a language: the texts whose ids
    come first by a hash, up to ``TEXTS_PER_LANGUAGE`` of each language."""
    rows = labelled.filter(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TEXTS_PER_LANGUAGE)
    sample = rows.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"]).filter("text is not null")
    sample = sample.groupBy("lang", "id").agg(F.min(_spread(F.col("text"))).alias("text")).orderBy("lang", "id")
    return train([(r.lang, r.text) for r in sample.collect()])


def _words(text: str | None) -> Iterator[str]:
    return (found.group() for found in _WORD.finditer(text.lower())) if text else iter(())


class Labeller:
    """Applies a model to lists of texts; remembers the scores of word forms."""

    def __init__(self, model: Model):
        self.model, self.number, self.scores = model, {}, np.zeros((0, len(model.languages)))

    def _forms(self, words: list[str], keep: bool = False) -> np.ndarray:
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if new and not keep and len(self.number) + len(new) > _FORMS_KEPT:
            self.number, self.scores, new = {}, self.scores[:0], list(dict.fromkeys(words))
        if new:
            lists = [features(w, self.model.lexicon) for w in new]
            offsets = np.cumsum([0, *(len(x) for x in lists)])[:-1]
            rows = _scaled(np.add.reduceat(self.model.weights[np.concatenate(lists)].astype(np.float64), offsets))
            rows[[not any(c.isalpha() for c in w) for w in new]] = 0.0
            self.number.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, rows])
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def label(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, shares = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        first, words, sizes = 0, [], []
        for i, text in enumerate(texts):
            found = list(islice(_words(text), _WORDS_AT_ONCE + 1))
            if len(found) > _WORDS_AT_ONCE:
                self._label_long(text, i, names, shares)
                found = []
            words += found
            sizes.append(len(found))
            if len(words) >= _WORDS_AT_ONCE or i == len(texts) - 1:
                self._label(words, sizes, first, names, shares)
                first, words, sizes = i + 1, [], []
        return names, shares

    def _label_long(self, text: str, at: int, names: list[str], shares: np.ndarray) -> None:
        """Numbers of word forms are kept for the whole text, 4 bytes for each word."""
        if not self.model.languages:
            return
        self.number, self.scores = {}, self.scores[:0]
        left, pieces = _words(text), []
        while piece := list(islice(left, _WORDS_AT_ONCE)):
            forms = self._forms(piece, keep=True).astype(np.int32)
            forms = forms[self.scores[forms].any(1)]
            if len(forms):
                pieces.append(forms)
        if pieces:
            mean = mean_of_long_text([lambda f=f: self.scores[f] for f in pieces], self.model.moves, self.model.start)
            names[at], shares[at] = self.model.languages[mean.argmax()], min(1.0, mean.max())

    def _label(self, words: list[str], sizes: list[int], at: int, names: list[str], shares: np.ndarray) -> None:
        if not words or not self.model.languages:
            return
        forms = self._forms(words)
        emit, text = self.scores[forms], np.repeat(np.arange(len(sizes)), sizes)
        letters = emit.any(1)  # signs that only count as letters in a pattern, such as superscripts, don't
        emit, text = emit[letters], text[letters]
        if not len(text):
            return
        first = np.append(True, text[1:] != text[:-1])
        heads = np.flatnonzero(first)
        means = np.add.reduceat(marginals(emit, first, self.model.moves, self.model.start), heads)
        means /= np.diff(np.append(heads, len(text)))[:, None]
        for i, best, share in zip(text[heads], means.argmax(1), means.max(1)):
            names[at + i], shares[at + i] = self.model.languages[best], min(1.0, share)


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the mean probability of that language over all words."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def label(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = Labeller(Model(*shared.value))
        for series in texts:
            names, shares = labeller.label(series.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": shares})

    found = F.pandas_udf(label, "lang_pred string, score double")(F.col(text_col))
    rows = docs.select(*[c for c in docs.columns if c not in ("lang_pred", "score")], found.alias("_found"))
    return rows.select("*", "_found.lang_pred", "_found.score").drop("_found")
