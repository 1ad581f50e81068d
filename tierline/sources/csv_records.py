"""Records of CSV files in which quoted fields may hold line breaks, cut apart by many tasks.

Where a block of a file begins, nothing shows whether that is within a quoted
field. But quotes come in pairs, a doubled one within a field included: a line
begins a record when the number of quotes before it in the file is even. Every
block counts its own quotes, and the sums over the blocks before it tell each
block how it starts.

This needs files that quote as RFC 4180 says: a field with a quote in it is quoted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.operators.joins import broadcast_if_small
from tierline.session import stored


def _odd_quotes(line: Column) -> Column:
    """1 for a line with an odd number of quotes, else 0."""
    return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2


def has_quoted_line_breaks(spark: SparkSession, path: str | Sequence[str], recursive: bool = True) -> bool:
    """Whether some field goes on over a line break, so that lines are not records."""
    lines = spark.read.option("recursiveFileLookup", recursive).text(path if isinstance(path, str) else list(path))
    return bool(lines.agg(F.max(_odd_quotes(F.col("value")))).first()[0])


def csv_records(spark: SparkSession, path: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """All records but the first of each file, as text: ``file_path`` and ``record``. Blank lines are left out.

    A window covers one block of a file, whose lines are then in one task; no
    task needs a whole file.
    """
    lines = spark.read.option("recursiveFileLookup", recursive).option("lineSep", "\n").text(path if isinstance(path, str) else list(path))
    lines = lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        "value",
        _odd_quotes(F.col("value")).alias("odd"),
    )
    place = ["file_path", "block"]
    earlier_blocks = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*place).agg(F.sum("odd").alias("quotes"))
    blocks, _ = broadcast_if_small(blocks.select(*place, F.coalesce(F.sum("quotes").over(earlier_blocks), F.lit(0)).alias("before")))

    earlier_lines = Window.partitionBy(*place).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*place).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = (F.col("before") + F.coalesce(F.sum("odd").over(earlier_lines), F.lit(0))) % 2 == 0
    marked = lines.join(blocks, place).withColumn("begins", begins)
    first = (F.col("block") == 0) & F.lag("at").over(Window.partitionBy(*place).orderBy("at")).isNull()
    record = F.last(F.when(F.col("begins"), F.col("at")), ignorenulls=True).over(so_far)
    marked = stored(marked.select(*place, "at", "value", "odd", "begins", first.alias("header"), record.alias("record")), "csv-lines")

    # The lines before the first record of a block go on with the last record of the blocks before it.
    last = marked.groupBy(*place).agg(F.max("record").alias("last"))
    open_record, _ = broadcast_if_small(last.select(*place, F.last("last", ignorenulls=True).over(earlier_blocks).alias("open_record")))
    whole = F.col("begins") & (F.col("odd") == 0)
    parts = marked.where(~whole).join(open_record, place).withColumn("record", F.coalesce("record", "open_record"))
    in_order = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    joined = parts.groupBy("file_path", "record").agg(F.array_join(F.transform(in_order, lambda x: x["value"]), "\n").alias("value"), F.max("header").alias("header"))
    records = marked.where(whole).select("file_path", "value", "header").union(joined.select("file_path", "value", "header"))
    text = F.regexp_replace("value", "\r\\z", "")
    return records.where(~F.col("header")).select("file_path", text.alias("record")).where(F.trim("record") != "")
