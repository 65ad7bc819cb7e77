"""The operations of this package, applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm import (contamination, credentials, hard_negatives, jaccard, language, licenses, line_dedup, lm_scoring, mixing,
                         neighbours, repeated_passages, web_archive, whitening)
from vintage.session import new_run_dir
from vintage.sources.tables import read_table


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, by a checksum of the id, is never learned from."""
    return F.pmod(F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")), F.lit(3)) == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = language.fit(docs.filter(~held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document or line has."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.remove_repeated_runs(docs).select("doc_id", "removed", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document is like those labelled as good than like all documents."""
    docs = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    models = lm_scoring.matched_models(lm_scoring.with_ids(docs.select("doc_id", "text"), good), docs)
    return lm_scoring.score(docs, models)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Places of benchmark items in the documents."""
    return contamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by known forms and by their characters."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = credentials.scan(docs, credentials.fit(credentials.labelled_tokens(docs)))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind, *_ in credentials.FORMS]
    return found.select("doc_id", *counts, F.sha2(credentials.digest(F.col("known")), 256).alias("base_sha256"),
                        credentials.digest(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.filter("vec_id % 20 = 0"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the documents."""
    return jaccard.similar_groups(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licenses.recognise(docs).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all pages into web archives and lists the records read back from them."""
    pages = read_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    records = web_archive.archive_pages(pages, new_run_dir(spark, "archives"))
    return records.select(F.col("name").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").try_cast(kind).alias("refers_to"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    drawn = mixing.draws(read_table(spark, folder, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, with every seventh label set one higher."""
    vectors = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), F.col("id") % 50 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest components of every vector, a row for each."""
    white = whitening.whiten(read_table(spark, folder, "embeddings"))
    parts = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), F.col("rows").alias("n"),
                        F.col("deviation").try_cast("bigint").alias("deviation"), F.col("part.whitened").alias("whitened"),
                        F.col("part.explained").alias("explained"), "identity_error")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Length, number of cut words and checksum of every document without repeated passages."""
    cut = repeated_passages.cut_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["begin"])
    return cut.select("doc_id", F.col("words").alias("n_words"), removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"), "repeats")
