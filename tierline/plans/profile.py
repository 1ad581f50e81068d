"""Column profiles of bronze tables: how complete, clean and varied landed values are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.sources.tables import Lakehouse, overwrite_table

BRONZE_PROFILE = "brz_profile"


def _as_text(field: T.StructField):
    """The value as text that is equal exactly when the values are."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)  # a negative zero equals zero
    return value.cast("string")


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row for each column: rows, NULLs and exact distinct values; for text also blank and padded values and the greatest length.

    Columns that begin with ``_`` and nested ones are left out. Equal values are
    counted together before the shuffle and each distinct value is looked at once,
    however often it occurs. A table without rows still has a row per column.
    """
    fields = [f for f in table.schema.fields if not f.name.startswith("_") and not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))]
    cells = table.select(F.posexplode(F.array(*[_as_text(f) for f in fields])).alias("at", "value"))
    values = cells.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    seed = [(n, f.name, isinstance(f.dataType, T.StringType)) for n, f in enumerate(fields)]
    columns = table.sparkSession.createDataFrame(seed, "at int, column_name string, is_text boolean")  # one row per column
    bare = F.btrim("value", F.lit(" \t"))
    counts = values.groupBy("at").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(bare == "", F.col("n"))).alias("blank_count"),
        F.sum(F.when((bare != "") & (bare != F.col("value")), F.col("n"))).alias("padded_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    text_only = lambda c: F.when(F.col("is_text"), c)
    return columns.join(counts, "at", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        *[number(c) for c in ("row_count", "null_count", "distinct_count")],
        *[text_only(number(c)).alias(c) for c in ("blank_count", "padded_count")],
        text_only(F.col("max_length")).alias("max_length"),
    )


def store_profile(tables: dict[str, DataFrame], lake: Lakehouse) -> DataFrame:
    """Profile the named tables and store the result as one table."""
    first, *others = [profile(table, name) for name, table in tables.items()]
    for other in others:
        first = first.unionByName(other)
    return overwrite_table(first, lake, BRONZE_PROFILE)
