"""Population API payloads: envelope checks, fingerprints, canonical JSON and records.

A payload is JSON text ``{"data": [records], "source": [...]}``. Everything here is
built-in JSON and hash expressions evaluated per row on the executors; payload text is
never brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of one population record as the API names them.
RECORD_SCHEMA = ("struct<data: array<struct<`Nation ID`: string, Nation: string, "
                 "Year: string, Population: string>>>")

#: JSON text cut into strings, numbers and what stands between them; nothing is left out.
JSON_PIECES = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[0-9-][0-9.eE+-]*+|[^"0-9-]++|"'
#: A JSON number: sign, whole part, fraction, exponent.
_NUMBER = r"^(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?$"
#: Numbers with more digits before or after the point are written with an exponent.
_PLAIN_DIGITS = 40

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _int_text(c: Column, kind: str) -> Column:
    """A JSON number or numeric string read as an integer; NULL when unreadable. A whole
    number written with a fractional part (``316128839.0``) keeps its integer value."""
    t = F.trim(c)
    as_dec = t.try_cast("decimal(38,6)")
    whole = F.when(as_dec.isNotNull() & (as_dec == F.floor(as_dec)), as_dec.try_cast(kind))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(kind)).otherwise(whole)


def has_data_envelope(payload: str | Column, key: str = "data") -> Column:
    """TRUE when the payload is a JSON object with the top-level key (exact case)."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(F.array_contains(F.json_object_keys(p), F.lit(key)), F.lit(False))


def envelope_record_count(payload: str | Column, key: str = "data") -> Column:
    """Number of elements of the top-level array ``key``; NULL when absent or not an array."""
    p = F.col(payload) if isinstance(payload, str) else payload
    value = F.try_variant_get(F.try_parse_json(p), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value).startswith("ARRAY"), F.json_array_length(F.get_json_object(p, f"$.{key}")))


def envelope_check(payloads: DataFrame) -> DataFrame:
    """``fetch_id, has_data, record_count`` for every payload."""
    has = has_data_envelope("payload")
    return payloads.select("fetch_id", has.alias("has_data"),
                           F.when(has, envelope_record_count("payload")).cast("int").alias("record_count"))


def fingerprint(payloads: DataFrame, content_col: str = "payload") -> DataFrame:
    """UTF-8 byte length and lower-case hex SHA-256 of the content exactly as received."""
    raw = F.encode(F.col(content_col), "UTF-8")
    return payloads.select("fetch_id", F.octet_length(raw).cast("bigint").alias("byte_size"),
                           F.sha2(raw, 256).alias("sha256"))


def canonical_number(text: Column) -> Column:
    """One text for all ways to write a number: ``1.50`` and ``15e-1`` give ``1.5``. Only digits
    are moved, so no value is rounded, however large, small or long."""
    whole, fraction = F.regexp_extract(text, _NUMBER, 2), F.regexp_extract(text, _NUMBER, 3)
    exponent = F.coalesce(F.regexp_extract(text, _NUMBER, 4).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(F.concat(whole, fraction), r"^0+", "")
    short = F.regexp_replace(digits, r"0+$", "")
    power = exponent - F.length(fraction) + F.length(digits) - F.length(short)
    padded = F.lpad(short, F.greatest(F.length(short), 1 - power), "0")
    plain = F.when(power >= 0, F.concat(short, F.repeat(F.lit("0"), power))).otherwise(
        F.concat_ws(".", F.left(padded, F.length(padded) + power), F.right(padded, -power)))
    fits = (power < _PLAIN_DIGITS) & (power > -_PLAIN_DIGITS)
    return F.when(short == "", F.lit("0")).otherwise(
        F.concat(F.regexp_extract(text, _NUMBER, 1), F.when(fits, plain).otherwise(F.concat(short, F.lit("E"), power.cast("string")))))


def canonical_json(payload: str | Column) -> Column:
    """Canonical text of a JSON document: keys sorted, no white space, escapes resolved, numbers
    written in one way. Texts are equal if and only if the JSON values are; NULL when the text
    is not valid JSON.

    Goes through the VARIANT type, whose objects keep their keys sorted. It would round some
    numbers, so they pass through it as strings: all strings get a mark in front, ``n`` for a
    number and ``s`` for a string, and lose it again."""
    p = F.col(payload) if isinstance(payload, str) else payload

    def marked(piece: Column) -> Column:
        number = F.concat(F.lit('"n'), canonical_number(piece), F.lit('"'))
        return F.when(piece.rlike('^".*"$'), F.concat(F.lit('"s'), F.substr(piece, F.lit(2)))).when(piece.rlike(_NUMBER), number).otherwise(piece)

    def unmarked(piece: Column) -> Column:
        return F.when(piece.startswith('"n'), F.substr(piece, F.lit(3), F.length(piece) - 3)).when(
            piece.startswith('"s'), F.concat(F.lit('"'), F.substr(piece, F.lit(3)))).otherwise(piece)

    def each(text: Column, change) -> Column:
        return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(JSON_PIECES), F.lit(0)), change), "")

    return each(F.to_json(F.try_parse_json(each(p, marked))), unmarked)


def canonical_fingerprint(payloads: DataFrame, content_col: str = "payload") -> DataFrame:
    """Canonical JSON text, its SHA-256 and UTF-8 size for every payload."""
    canon = canonical_json(content_col)
    return payloads.withColumns({
        "canonical_json": canon,
        "content_hash": F.sha2(F.encode(canon, "UTF-8"), 256),
        "canonical_size": F.octet_length(F.encode(canon, "UTF-8")).cast("bigint"),
    })


def canonical_groups(payloads: DataFrame) -> DataFrame:
    """``fetch_id, canonical_group``: the smallest fetch id with equal JSON content.

    Payloads are grouped on the hash of their canonical text (a fixed-width key), so the
    shuffle moves only ids and hashes. Invalid JSON forms a group of one."""
    keyed = payloads.select("fetch_id", F.sha2(F.encode(canonical_json("payload"), "UTF-8"), 256).alias("_h"))
    groups = (keyed.filter(F.col("_h").isNotNull()).groupBy("_h")
              .agg(F.min("fetch_id").alias("canonical_group")))
    return (keyed.join(groups, "_h", "left")
            .select("fetch_id", F.coalesce("canonical_group", "fetch_id").alias("canonical_group")))


def parse_records(payloads: DataFrame) -> DataFrame:
    """One typed row per element of the ``data`` array of every payload:
    ``fetch_id, record_index, nation, nation_id, year, population``."""
    parsed = F.from_json(F.col("payload"), RECORD_SCHEMA)
    exploded = payloads.select("fetch_id", F.posexplode(parsed.getField("data")).alias("record_index", "r"))
    return exploded.select(
        "fetch_id",
        F.col("record_index").cast("int").alias("record_index"),
        F.col("r.Nation").alias("nation"),
        F.col("r.`Nation ID`").alias("nation_id"),
        _int_text(F.col("r.Year"), "int").alias("year"),
        _int_text(F.col("r.Population"), "bigint").alias("population"),
    )


def fingerprint_content(objects: DataFrame, content_col: str = "content",
                        expected_size_col: str | None = None) -> DataFrame:
    """Byte length and hex SHA-256 of binary content, per row. With ``expected_size_col``,
    a row whose length differs from the expected size fails the job (a truncated download)."""
    size = F.octet_length(F.col(content_col)).cast("bigint")
    out = objects.withColumns({"content_size": size, "content_hash": F.sha2(F.col(content_col), 256)})
    if expected_size_col is not None:
        bad = F.col(expected_size_col).isNotNull() & (F.col("content_size") != F.col(expected_size_col))
        msg = F.concat(F.lit("size differs from the listing for "), F.col("source_object").cast("string"))
        out = out.filter(F.when(bad, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))
    return out


def read_json_records(spark, paths: list[str]) -> DataFrame:
    """Records of landed payload files: each file is one JSON document read whole, one row per
    element of its ``data`` array, with ``_source_file`` naming the file."""
    docs = spark.read.option("wholetext", True).text(paths).select(
        F.col("_metadata.file_path").alias("_source_file"), F.col("value").alias("payload"))
    parsed = F.from_json(F.col("payload"), RECORD_SCHEMA)
    exploded = docs.select("_source_file", F.posexplode(parsed.getField("data")).alias("record_index", "r"))
    return exploded.select(
        "_source_file", F.col("record_index").cast("int").alias("record_index"),
        F.col("r.Nation").alias("nation"), F.col("r.`Nation ID`").alias("nation_id"),
        _int_text(F.col("r.Year"), "int").alias("year"), _int_text(F.col("r.Population"), "bigint").alias("population"))
