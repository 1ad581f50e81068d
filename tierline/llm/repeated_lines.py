"""Lines that many documents share, dropped from all of them but one, in DataFrame functions only.

Menus, notices and footers repeat from document to document. Every line is
hashed without its case and surrounding white space, the documents that hold
each hash are counted, and what is left of a document is put together again by
the positions of its lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch

_SPACE = " \t\n\x0b\x0c\r"


def _hash(stripped: Column) -> Column:
    """128 bits of a line in which A-Z count as a-z: with so many bits, no two lines of a web corpus meet by chance."""
    return F.unhex(F.md5(F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)))


def _without(text: Column, dropped: Column) -> Column:
    """The lines of ``text`` whose positions are not in ``dropped``, joined again; the text is split once."""

    def rest(lines: Column) -> Column:
        positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
        return F.array_join(F.transform(positions, lambda i: F.get(lines, i)), "\n")

    return F.transform(F.array(F.split(text, "\n", -1)), rest)[0]


def drop_repeated_lines(docs: DataFrame, min_documents: int = 3, min_length: int = 20) -> DataFrame:
    """Drop lines found in ``min_documents`` documents or more, except in the one with the greatest ``doc_id``.

    Lines are compared without white space around them and without the case of
    A-Z; those of fewer than ``min_length`` characters always stay. Needs
    ``doc_id`` and ``text`` and returns both with ``n_lines``, the lines before,
    and ``n_dropped``; other columns are left out.

    Every row is a document, repeated rows too: rows that share the greatest
    ``doc_id`` all keep a line. A NULL ``doc_id`` is smaller than any other. A
    NULL text becomes an empty one, which is one empty line.
    """
    scratch = Scratch(docs.sparkSession, "repeated-lines")
    docs = scratch.keep(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")))

    lines = docs.select("row", "doc_id", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(_SPACE))).where(F.length("line") >= min_length)
    lines = scratch.keep(lines.select("row", "doc_id", "position", _hash(F.col("line")).alias("hash")))

    holders = lines.select("hash", "row", "doc_id").distinct().groupBy("hash")
    frequent = holders.agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper")).where(F.col("documents") >= min_documents)
    frequent = scratch.keep_small(frequent.select("hash", "keeper"))
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    dropped = lines.join(frequent, "hash").where(elsewhere).groupBy("row").agg(F.collect_list("position").alias("dropped"))

    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("dropped")))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    n_dropped = F.coalesce(F.size("dropped"), F.lit(0))
    return docs.join(dropped, "row", "left").select("doc_id", text.alias("text"), n_lines.cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"))


def repeated_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of every document of ``documents``, as counts and a checksum."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = """
WITH d AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
l AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM d),
k AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
f AS (SELECT key, max(doc_id) AS keeper FROM k WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
m AS (SELECT k.*, coalesce(doc_id <> keeper, FALSE) AS dropped FROM k LEFT JOIN f ON k.key = f.key)
SELECT doc_id, count(*) AS n_lines, count_if(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""
