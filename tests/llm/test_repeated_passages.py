"""Cutting of repeated passages against a comparison of all runs of words."""

import random

from vintage.llm import repeated_passages


def _expected(rows, least):
    """By id: number of words, and the words kept."""
    first, out = {}, {}
    for doc, text in sorted(rows.items(), key=lambda r: (r[0] is not None, r[0])):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - least + 1):
            if first.setdefault(tuple(words[i:i + least]), (doc, i)) != (doc, i):
                gone.update(range(i, i + least))
        out[doc] = len(words), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return out


def _documents(seed):
    """Made-up texts of few different words that share passages of all lengths."""
    pick = random.Random(seed)
    words = lambda n: [pick.choice(["ab", "Ab", "é", "c,", "dd", "x" * 9, "東京", "q"]) for _ in range(n)]
    shared = [words(n) for n in (19, 20, 21, 45, 90)]
    rows = {}
    for doc in range(120):
        parts = [words(pick.randrange(30)) if pick.random() < 0.5 else pick.choice(shared) for _ in range(pick.randrange(6))]
        text = [w for p in parts for w in p]
        if doc % 7 == 0 and text:
            text[pick.randrange(len(text))] = "changed"
        rows[doc] = pick.choice([" ", "\n", " \t"]).join(text)
    rows |= {200: rows[3], 201: None, 202: "", 203: " \n ", 204: "w " * 500, 205: "a b " * 30, None: rows[5]}
    return rows


def test_against_all_runs(spark):
    for seed in (1, 2):
        rows = _documents(seed)
        docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows.items()] + [(3, rows[3], "y", 2)],
                                     "doc_id bigint, text string, id string, start int")
        got = repeated_passages.cut_repeats(docs).collect()
        want = _expected(rows, 20)
        assert len(got) == len(rows) + 1 and sum(len(r.repeats) for r in got) > 50
        for r in got:
            assert (r.words, r.text) == want[r.doc_id]
            assert r.words - sum(p.end - p.begin for p in r.repeats) == len(r.text.encode().split())
            assert all(a.end < b.begin for a, b in zip(r.repeats, r.repeats[1:]))


def test_texts_that_share_an_id_and_none(spark):
    text = " ".join(str(i) for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text + " more"), (1, text)], "doc_id bigint, text string")
    got = sorted(len(r.text.split()) for r in repeated_passages.cut_repeats(docs).collect())
    assert got in ([0, 0, 41], [1, 40, 40])
    assert repeated_passages.cut_repeats(docs.limit(0)).count() == 0


def test_common_passage_is_spread(spark):
    common = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(i, f"{i} {common} {i}") for i in range(3000)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in repeated_passages.cut_repeats(docs).collect()}
    assert got == {0: f"0 {common} 0"} | {i: f"{i} {i}" for i in range(1, 3000)}
