"""Removing passages that repeat across documents, found by winnowing over line hashes.

A window is the shortest run of lines that begins or ends at a line and holds ``min_words``
words. Those that begin at the lines of a passage cover it but for its last lines, and the one
that ends with the passage covers these, so a match reaches both ends of what is repeated.
The line with the least hash in a window is the window's fingerprint. Two copies of a
passage hold equal windows, and so choose the same fingerprints, wherever they stand: no
repeated passage of ``min_words`` words in whole lines is missed. Fingerprints seen at one
place only end the search there. Around the others the match grows both ways, window by
window, for as long as the lines agree with an earlier place. These runs are cut out.

The earliest place, by document id and line, keeps its lines. Lines are compared without
the white space around them; lines without words never count, and go if they stand within a
cut run. Null and empty texts, and texts under ``min_words`` words, stay as they are. Null
ids come last. Rows with the same id and text are one document and are cut alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of lines that stand at an earlier place too: the document's ``_id`` and ``_copy``
    (a hash of its text), and ``runs``, its runs from first to last line (from 0), in order."""
    lines = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_copy"),
                        F.posexplode(F.split(text_col, "\n")).alias("line", "_text"))
    lines = lines.select("_id", "_copy", "line", F.xxhash64(F.btrim("_text", F.lit(" \t\r"))).alias("hash"),
                         F.regexp_count("_text", F.lit(_WORD)).alias("words")).filter("words > 0")
    # Repeated rows have the same lines; each line counts once.
    lines = lines.groupBy("_id", "_copy").agg(F.collect_set(F.struct("line", "hash", "words")).alias("lines"))
    lines = lines.select("_id", "_copy", F.inline("lines"))
    document = Window.partitionBy("_id", "_copy")
    before = document.orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    lines = lines.withColumn("end", F.col("start") + F.col("words"))

    def window(reach, words):
        run = F.struct(F.min("line").over(reach).alias("first"), F.max("line").over(reach).alias("last"),
                       F.collect_list(F.struct("hash", "line")).over(reach).alias("lines"))
        return F.when(words >= min_words, run)

    ahead = document.orderBy("start").rangeBetween(0, min_words - 1)
    behind = document.orderBy("end").rangeBetween(1 - min_words, 0)
    # A run that is too short without its last line is the window that begins at its first line.
    both = F.array(window(ahead, F.sum("words").over(ahead)), window(behind, F.sum("words").over(behind) - F.col("words")))
    windows = lines.select("_id", "_copy", both.alias("both")).select("_id", "_copy", F.inline(F.array_compact("both"))).select(
        "_id", "_copy", "first", "last", F.xxhash64("lines.hash").alias("content"), F.array_min("lines").alias("mark"))
    windows = windows.select("_id", "_copy", "first", "last", "content", F.col("mark.hash").alias("mark"),
                             F.col("mark.line").alias("mark_line"))

    places = windows.groupBy("_id", "_copy", "mark", "mark_line").agg(F.lit(1).alias("one"))
    again = places.groupBy("mark").agg(F.count("one").alias("places")).filter("places > 1").select("mark")
    found = windows.join(again, "mark", "left_semi")
    place = F.struct(F.col("_id").isNull().alias("none"), "_id", "_copy", "first", "last")
    earliest = found.groupBy("content").agg(F.min(place).alias("origin"), F.count("*").alias("times")).filter("times > 1")
    same = F.col("_id").eqNullSafe(F.col("origin._id")) & (F.col("_copy") == F.col("origin._copy"))
    later = found.join(earliest, "content").filter(~same | (F.col("first") > F.col("origin.last")))

    seen = document.orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    grown = later.withColumn("begins", F.coalesce(F.col("first") > F.max("last").over(seen) + 1, F.lit(True)).cast("int"))
    grown = grown.withColumn("run", F.sum("begins").over(document.orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)))
    runs = grown.groupBy("_id", "_copy", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("_id", "_copy").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their repeated runs, and ``removed``: the runs cut from each,
    from first to last line; empty where nothing was cut."""
    runs = repeated_runs(docs, min_words, id_col, text_col)
    # Rows travel as one column, so no name of theirs can clash.
    rows = docs.drop("removed").select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.col(text_col).alias("body"))
    joined = rows.join(runs, F.col("own_id").eqNullSafe(F.col("_id")) & (F.xxhash64("body") == F.col("_copy")), "left")
    kept = F.expr("""array_join(flatten(transform(sequence(0, size(runs)), k -> slice(split(body, '\\n'),
        if(k = 0, 1, runs[k - 1].last + 2),
        if(k = size(runs), size(split(body, '\\n')), runs[k].first) - if(k = 0, 0, runs[k - 1].last + 1)))), '\\n')""")
    text = F.when(F.col("runs").isNull(), F.col("body")).otherwise(kept)
    removed = F.coalesce("runs", F.expr("cast(array() as array<struct<first:int,last:int>>)"))
    return joined.select(F.col("row").withField(f"`{text_col}`", text).alias("row"), removed.alias("removed")).select("row.*", "removed")
