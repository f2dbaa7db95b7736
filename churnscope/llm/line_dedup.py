"""Drop lines that an earlier document already has.

Only built-in DataFrame operations are used.  Lines are reduced to 128-bit
hashes, range-partitioned by hash and sorted by document inside a partition,
so the first occurrence of each line is found by streaming over its run.  What
comes back per document is a sparse bitmap of its dropped lines, never text.

A line that a third of all documents hold would put its whole run into one
partition.  So runs are streamed twice: first apart for each of ``SALTS``
groups of documents, which settles all but the first document of each group,
then together for these few.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64
WHITESPACE = " \t\n\x0b\f\r"
LAST_ID = 2**63 - 1

_ROW, _DOC, _BITS = "__row", "__doc", "__dropped"


def lowered_ascii(text: Column) -> Column:
    """A-Z as a-z and all other characters unchanged."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _later_occurrences(lines: DataFrame, *salt: str) -> tuple[DataFrame, DataFrame]:
    """Split lines into those of the first document of their run and those of later ones."""
    run = ["hash_a", "hash_b", *salt]
    order = Window.partitionBy(*run).orderBy(_DOC)
    streamed = lines.repartitionByRange(*run).withColumn("first_doc", F.first(_DOC).over(order))
    return streamed.where(F.col(_DOC) == F.col("first_doc")), streamed.where(F.col(_DOC) > F.col("first_doc"))


def _row_key(id_column: str, text_column: str) -> Column:
    return F.xxhash64(id_column, text_column)


def dropped_line_bitmaps(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10
) -> DataFrame:
    """Bitmaps of the lines that a document with a smaller id already has.

    Lines are compared without white space at their ends and with A-Z in lower
    case; shorter ones than ``min_chars`` code points are never dropped, and
    repeats inside the first document stay.  Rows without an id count
    together as one document after all others.

    Returns a row per document that loses lines: its row key (see
    ``deduplicate_lines``) and ``dropped``, a map from ``position / 64`` to the
    64 bits of these lines.
    """
    lines = documents.select(
        _row_key(id_column, text_column).alias(_ROW),
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias(_DOC),
        F.posexplode(text_lines(F.col(text_column))).alias("position", "line"),
    ).select(_ROW, _DOC, "position", lowered_ascii(F.btrim("line", F.lit(WHITESPACE))).alias("line"))
    hashed = (
        lines.where(F.length("line") >= min_chars)
        .groupBy(
            F.xxhash64("line").alias("hash_a"),
            F.xxhash64(F.lit(1), "line").alias("hash_b"),
            _DOC,
            _ROW,
            F.floor(F.col("position") / 64).cast("int").alias("word"),
        )
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
        .withColumn("salt", F.pmod(F.col(_DOC), F.lit(SALTS)))
    )
    first_of_salt, later_of_salt = _later_occurrences(hashed, "salt")
    _, later = _later_occurrences(first_of_salt)
    return (
        later_of_salt.select(_ROW, "word", "bits")
        .unionByName(later.select(_ROW, "word", "bits"))
        .groupBy(_ROW, "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(_ROW)
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def deduplicate_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10
) -> DataFrame:
    """``documents`` with repeated lines removed from their texts.

    Returns every input row and column; ``text_column`` holds the remaining
    lines (see ``dropped_line_bitmaps``), and ``n_lines`` and ``n_dropped``
    replace or follow the others.  A NULL text counts as one empty line and
    becomes an empty text.
    """
    bitmaps = dropped_line_bitmaps(documents, id_column, text_column, min_chars).withColumnRenamed("dropped", _BITS)
    joined = documents.withColumn(_ROW, _row_key(id_column, text_column)).join(bitmaps, _ROW, "left")
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = text_lines(F.col(text_column))
    words = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int")),
        lambda word: F.coalesce(F.try_element_at(_BITS, word), F.lit(0).cast("long")),
    )
    joined = joined.withColumn("__words", F.when(F.col(_BITS).isNotNull(), words))

    def stays(_, position: Column) -> Column:
        word = F.element_at("__words", (F.floor(position / 64) + 1).cast("int"))
        return F.getbit(word, position % 64) == 0

    kept = F.when(F.col(_BITS).isNull(), text).otherwise(F.array_join(F.filter(lines, stays), "\n"))
    n_dropped = F.aggregate(
        F.coalesce(F.map_values(_BITS), F.array().cast("array<bigint>")),
        F.lit(0).cast("long"),
        lambda total, bits: total + F.bit_count(bits),
    )
    return joined.withColumns(
        {"n_lines": F.size(lines).cast("long"), "n_dropped": n_dropped, text_column: kept}
    ).drop(_ROW, "__words", _BITS)


def repeated_lines_job(spark, data_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of the remaining text, for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return deduplicate_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
