"""From raw documents to a training mixture, in stages.

Each stage is a function of (spark, documents, folder). The folder holds the other tables a
stage may need. All but the last return documents with the columns they came with, and
``run`` stores the result of each before the next one reads it, so a lost executor costs one
stage at most. Null and empty texts leave in the first stage; other columns are never read,
and columns whose names clash with a stage's own are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm import contamination, jaccard, language, line_dedup, mixing
from vintage.session import new_run_dir
from vintage.sources.tables import read_table

#: A text is rejected if no language has at least this share of its words.
LEAST_LANGUAGE_SHARE = 0.4
#: Shorter benchmark items, such as single names, also stand in clean documents.
LEAST_LEAK = 8


def _as_rows(docs: DataFrame, *more: str) -> DataFrame:
    """Whole rows in one column beside those that a stage reads, so that no names clash."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text", *more)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects texts without letters and texts in no one language."""
    model = language.fit(docs)
    rows = language.identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return rows.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that stand in an earlier document; drops texts of which nothing is left."""
    cut = line_dedup.remove_repeated_runs(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    rows = cut.filter((F.size("removed") == 0) | F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")))
    return rows.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps of each group of near copies the document with the smallest id, once if its row repeats."""
    groups = jaccard.similar_groups(docs)
    key = F.struct("doc_id").alias("key")  # null ids are equal as fields
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(key).distinct()
    # Repeated rows meet where the join has brought them, so texts are shuffled once.
    rows = docs.select(F.struct("*").alias("row"), key).join(kept, "key", "left_semi").withColumn("text", F.col("row.text"))
    return rows.dropDuplicates(["key", "text"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item of ``LEAST_LEAK`` bytes or more."""
    items = read_table(spark, folder, "benchmark").filter(F.octet_length("text") >= LEAST_LEAK)
    leaks = contamination.find_leaks(docs, items).select(F.col("doc_id").alias("_leak")).distinct()
    return _as_rows(docs).join(leaks, F.col("doc_id").eqNullSafe(F.col("_leak")), "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws documents so that sources come near their target weights, in shuffled shards. Adds
    the columns of the mixture that the documents don't have themselves."""
    mixed = mixing.mix(_as_rows(docs, "source"))
    return mixed.select("row.*", *[c for c in mixed.columns if c not in ("row", *docs.columns)])


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_repeated_lines),
    ("near-copy removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the folder's documents to the mixture."""
    docs, out = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/stage-{number}")
        docs = spark.read.parquet(f"{out}/stage-{number}")
    return docs
