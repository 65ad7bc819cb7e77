"""Finding credentials in text: known forms, and random strings told from ordinary
identifiers by two character Markov models.

Both models hold the probability of every character after every other, one for random
strings and one for ordinary identifiers, learned from labelled samples. A token whose
characters are likelier as a random string, by a log-likelihood ratio, is a secret.

Everything is built from column functions. Positions are in characters, the end exclusive.
Null text is empty. Rows are independent, so repeated rows get the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of tokens, in the order in which the models number them.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: The known forms: name, pattern, group whose length counts, least length.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 3, 6),
    ("access", r"(AKIA[A-Z0-9]{16,})", 3, 20),
    ("hex", r"([0-9a-f]{24,})", 3, 24),
)
#: Shorter tokens say too little to be judged by their characters.
TOKEN = r"([A-Za-z0-9+/_.=-]{16,})"
#: Spans gathered at a time.
_RUN = 64

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _gathered(items: Column, at: int, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """Goes through the items with a running number that begins with ``at``. For the number
    and an item, ``step`` gives the next number, a span, and whether to keep the span."""
    none = F.lit(None).cast(_SPANS)
    empty = F.coalesce(none, F.array().cast(_SPANS))

    def add(state: Column, item: Column) -> Column:
        following, span, wanted = step(state["at"], item)
        found = F.when(wanted, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(following.alias("at"), found.alias("found"))

    def add_run(state: Column, run: Column) -> Column:
        inner = F.aggregate(run, F.struct(state["at"].alias("at"), empty.alias("found")), add)
        return _once(inner, lambda new: F.struct(new["at"].alias("at"), F.concat(state["found"], F.array(new["found"])).alias("found")))

    # Adding to an array copies it, so spans are gathered in runs and the runs in a list.
    runs = _once(items, lambda all_: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / _RUN).cast("int")),
                                                 lambda i: F.slice(all_, i * _RUN + 1, F.lit(_RUN))))
    lists = F.array().cast(f"array<{_SPANS}>")
    return F.flatten(F.aggregate(runs, F.struct(F.lit(at).alias("at"), lists.alias("found")), add_run, lambda state: state["found"]))


def located(text: Column, pattern: str, kind: str, rank: int, group: int = 3, least: int = 1,
            accept: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Places of all matches, leftmost first and not overlapping, whose ``group`` has at
    least ``least`` characters and is accepted. Groups 1 and 2 are the text before a match
    and the match."""
    whole = F.lit(f"(?s)(.*?)({pattern})|.+")
    parts = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"),
                         F.regexp_extract_all(text, whole, F.lit(2)).alias("hit"),
                         F.regexp_extract_all(text, whole, F.lit(group)).alias("value"))

    def step(at: Column, part: Column) -> tuple[Column, Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        part["value"].alias("value"))
        return end, span, (F.length(part["value"]) >= least) & accept(part["value"])

    return F.when(F.regexp_like(text, F.lit(pattern)), _gathered(parts, 0, step)).otherwise(F.array().cast(_SPANS))


def apart(spans: Column, others: Column) -> Column:
    """The random strings among ``spans`` that overlap none of the known forms ``others``, last first."""
    known = lambda span: span["rank"] < len(FORMS)
    after = lambda at, s: (F.when(known(s), F.greatest(at, s["end"])).otherwise(at), s, known(s) | (s["start"] >= at))
    before = lambda at, s: (F.when(known(s), F.least(at, s["start"])).otherwise(at), s, ~known(s) & (s["end"] <= at))
    return _gathered(F.reverse(_gathered(F.array_sort(F.concat(others, spans)), 0, after)), 2 ** 31 - 1, before)


def known_forms(text: Column) -> Column:
    """Places of the known forms, by start, then in the order of ``FORMS``."""
    return F.array_sort(F.concat(*[located(text, pattern, kind, rank, group, least)
                                   for rank, (kind, pattern, group, least) in enumerate(FORMS)]))


def labelled_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples from the documents themselves: values found by the known forms are ``random``,
    the other long tokens are not."""
    spans = docs.select(F.coalesce(text_col, F.lit("")).alias("_text"))
    known = F.transform(known_forms(F.col("_text")), lambda s: s["value"])
    tokens = F.regexp_extract_all("_text", F.lit(TOKEN), F.lit(1))
    rows = spans.filter(F.regexp_like("_text", F.lit(TOKEN))).select(known.alias("_known"), tokens.alias("_tokens"))
    return rows.select("_known", F.explode("_tokens").alias("token")).select(
        "token", F.exists("_known", lambda v: F.contains(F.col("token"), v)).alias("random"))


def fit(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all pairs of characters, by number, from rows with a
    ``token`` and whether it is ``random``. Without samples of a kind all its pairs are
    equally likely. Rows without token or label are left out."""
    pairs = F.expr("transform(sequence(1, length(token) - 1), i -> substr(token, i, 2))")
    counts = (samples.filter("length(token) > 1 and random is not null").select("random", F.explode(pairs).alias("pair"))
              .groupBy("random", "pair").count().collect())
    size = len(ALPHABET)
    seen = {True: [[0] * size for _ in ALPHABET], False: [[0] * size for _ in ALPHABET]}
    for kind, pair, n in counts:
        if pair[0] in ALPHABET and pair[1] in ALPHABET:
            seen[kind][ALPHABET.index(pair[0])][ALPHABET.index(pair[1])] += n

    def logarithms(pairs: list[list[int]]) -> list[float]:
        # Characters rarely seen after another are taken to be as frequent there as anywhere.
        each = [sum(column) + 0.5 for column in zip(*pairs)]
        return [math.log((n + 5 * each[b] / sum(each)) / (sum(row) + 5)) for row in pairs for b, n in enumerate(row)]

    return [x - y for x, y in zip(logarithms(seen[True]), logarithms(seen[False]))]


def likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """How much likelier the token's characters are in a random string, as a natural logarithm."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    numbers = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

    def add(state: Column, number: Column) -> Column:
        more = F.when(state["last"] < 0, F.lit(0.0)).otherwise(F.get(table, state["last"] * len(ALPHABET) + number))
        return F.struct(number.alias("last"), (state["sum"] + more).alias("sum"))

    return F.aggregate(numbers, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), add, lambda state: state["sum"])


def scan(docs: DataFrame, ratios: list[float], least: float = 10.0, text_col: str = "text") -> DataFrame:
    """Adds ``known`` (places of the known forms) and ``secrets`` (these and the random
    strings outside them, kind ``random``), each by start."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("known", known_forms(text))
    likely = located(text, TOKEN, "random", len(FORMS), accept=lambda token: likelihood_ratio(token, ratios) >= least)
    tokens = F.when(F.size("known") > 0, apart(likely, F.col("known"))).otherwise(likely)
    return rows.withColumn("secrets", F.array_sort(F.concat("known", tokens)))


def digest(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
