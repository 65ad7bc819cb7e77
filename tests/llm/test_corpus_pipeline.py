"""Each stage of the pipeline on documents with columns named like those it uses itself.
Texts are made up for the tests."""

import corpus_pipeline as pipeline
import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, _kept int, _leak string, _id int, _copy int, runs int, size int, shard string, row int"


def _words(seed, n):
    return " ".join(f"w{(seed * 7919 + i * 104729) % 9973}" for i in range(n))


@pytest.fixture(scope="module")
def item():
    return "the capital of the made up country is called something else entirely today"


@pytest.fixture
def folder(spark, scratch, item):
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def _docs(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, f"s{i % 2}", 1, "x", 2, 3, 4, 5, "y", 6) for i, t in enumerate(texts)], COLUMNS)


def _kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns[:len(docs.columns)] == docs.columns
    rows = out.collect()
    assert {tuple(r)[4:12] for r in rows} <= {(1, "x", 2, 3, 4, 5, "y", 6)}
    return sorted((r.doc_id, r.text) for r in rows)


def test_texts_without_language_leave(spark, folder):
    docs = _docs(spark, ["some words of a text", None, "", "123 456", "other words of a text"])
    assert [i for i, _ in _kept(pipeline.keep_known_languages, spark, docs, folder)] == [0, 4]


def test_repeated_lines_are_cut(spark, folder):
    passage = _words(1, 60)
    docs = _docs(spark, [f"{passage}\nfirst", f"second\n\t{passage} ", passage, "clean"])
    assert _kept(pipeline.cut_repeated_lines, spark, docs, folder) == [(0, f"{passage}\nfirst"), (1, "second"), (3, "clean")]


def test_one_of_similar_stays(spark, folder):
    docs = _docs(spark, [_words(1, 200), _words(1, 199), _words(2, 100), _words(1, 200)])
    assert [i for i, _ in _kept(pipeline.keep_one_of_similar, spark, docs, folder)] == [0, 2]


def test_texts_of_similar_documents_are_shuffled_once(spark, folder):
    docs = _docs(spark, [_words(1, 200), _words(1, 199), _words(2, 100)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = pipeline.keep_one_of_similar(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2  # the documents, and the ids of those that stay


def test_leaks_leave(spark, folder, item):
    docs = _docs(spark, [f"{_words(3, 30)} {item} {_words(4, 30)}", _words(5, 80), None])
    assert [i for i, _ in _kept(pipeline.drop_benchmark_leaks, spark, docs, folder)] == [1, 2]


def test_sources_are_mixed(spark, folder):
    texts = [_words(i, 50) for i in range(40)]
    kept = _kept(pipeline.mix_sources, spark, _docs(spark, texts), folder)
    assert kept and all(texts[i] == text for i, text in kept)
