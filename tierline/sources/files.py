"""File readers and writers: CSV, JSON arrays, and named text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.inference import all_misfits, inferred_type
from tierline.session import stored
from tierline.sources.csv_records import csv_records, has_quoted_line_breaks
from tierline.sources.storage import Storage

# A null marker that never occurs in text. Spark's CSV reader then reads an
# unquoted empty field as NULL and a quoted empty field ("") as an empty string.
_NEVER_NULL_TOKEN = "\u0000"

# Standard quoting: a quote within a quoted field is doubled.
_QUOTING = {"escape": '"'}


def csv_scan_declared(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType | str,
    keep_empty_strings: bool = True,
    recursive: bool = True,
    source_path_col: str | None = None,
) -> DataFrame:
    """Read CSV files with a header line, binding the declared schema by position.

    Header names are never consulted; the header line of each file is skipped.
    Values are taken as written: no trimming, and (with ``keep_empty_strings``)
    a quoted empty field stays an empty string while an unquoted one is NULL.
    Quoted fields may hold commas, line breaks and doubled quotes.
    ``source_path_col`` adds the path of each row's file.

    Files of any size are read by many tasks. Only if a field holds a line break
    are the lines first put together to records.
    """
    options = _QUOTING | ({"nullValue": _NEVER_NULL_TOKEN} if keep_empty_strings else {})
    if has_quoted_line_breaks(spark, path, recursive):
        ddl = schema if isinstance(schema, str) else schema.toDDL()
        rows = csv_records(spark, path, recursive).select("file_path", F.from_csv("record", ddl, options | {"multiLine": "true"}).alias("row"))
        return rows.select("row.*", *([F.col("file_path").alias(source_path_col)] if source_path_col else []))
    reader = spark.read.schema(schema).option("header", True).option("enforceSchema", True).options(**options)
    rows = reader.option("recursiveFileLookup", recursive).csv(path if isinstance(path, str) else list(path))
    return file_lineage(rows, name_col=None, path_col=source_path_col)


def csv_scan_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read CSV with names from the header and types from all the data: bigint, double, timestamp or string.

    The files are read once: their text is stored in columns, and which types
    fit all values is observed on the way. All files need the columns of the
    first one, in its order.
    """
    reader = spark.read.options(**_QUOTING, header="true", multiLine="true", recursiveFileLookup="true")
    names = reader.csv(path if isinstance(path, str) else list(path)).columns  # reads one header, no rows
    text = csv_scan_declared(spark, path, T.StructType([T.StructField(n, T.StringType()) for n in names]), keep_empty_strings=False)
    types = Observation()
    text = stored(text.observe(types, *[all_misfits(F.col(f"`{n}`")).alias(f"_{i}") for i, n in enumerate(names)]), "csv-text")
    known = types.get
    return text.select(*[F.col(f"`{n}`").cast(inferred_type(known[f"_{i}"])).alias(n) for i, n in enumerate(names)])


def json_records_scan(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | str | None = None) -> DataFrame:
    """Turn files that each hold one JSON array of objects into one row per object.

    A null or absent field gives NULL; an empty array stays empty.
    """
    reader = spark.read.option("multiLine", True).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path if isinstance(path, str) else list(path))


def file_stream_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    fmt: str = "csv",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream new files found anywhere under ``path`` (nested folders included), with a declared schema.

    Without recursive lookup a file stream would find nothing in per-batch
    sub-folders. CSV files are read with a header line.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", True)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def file_lineage(df: DataFrame, name_col: str | None = "_source_file", path_col: str | None = "_source_path") -> DataFrame:
    """Add each row's source file name and/or full path from the file metadata."""
    cols: dict[str, Column] = {}
    if name_col:
        cols[name_col] = F.col("_metadata.file_name")
    if path_col:
        cols[path_col] = F.col("_metadata.file_path")
    return df.withColumns(cols)


def write_named_text_files(
    df: DataFrame,
    root: str,
    path_col: str,
    line_col: str,
    order_cols: Sequence[str],
    header: str | None = None,
    header_col: str | None = None,
    mtime_col: str | None = None,
) -> DataFrame:
    """Write each group of rows to the file ``root/<path_col>``, lines in order.

    The first line is ``header`` or the greatest ``header_col`` of the group; a
    row with a NULL line only creates the file. ``mtime_col`` (epoch seconds)
    sets the modification time, by which file streams order files.

    Spark's text writer makes one file for each group in a hidden folder, by one
    task each, so files of any size need little memory. Complete files are then
    given their names by the driver, which handles a name for each file and no
    rows. Returns one row per file with its line count.
    """
    spark = df.sparkSession
    first_line = F.lit(header) if header is not None else F.max(header_col) if header_col else F.lit(None)
    mtime = (F.max(mtime_col) * 1000).cast("long") if mtime_col else F.lit(None).cast("long")
    per_file = df.groupBy(F.col(path_col).alias("file")).agg(
        F.count(line_col).alias("lines"), first_line.cast("string").alias("header"), mtime.alias("modified_ms")
    )
    files = stored(per_file.withColumn("number", F.xxhash64("file")), "named-files")

    number = F.xxhash64(path_col).alias("number")
    order = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order_cols)]
    body = df.where(F.col(line_col).isNotNull()).select(number, F.col(line_col).alias("value"), F.lit(1).alias("_part"), *order)
    heads = files.where("header IS NOT NULL OR lines = 0").select(
        "number", F.col("header").alias("value"), F.lit(0).alias("_part"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in body.schema.fields[3:]]
    )
    lines = heads.union(body).repartition("number").sortWithinPartitions("number", "_part", *[f"_order{i}" for i in range(len(order))])
    storage = Storage(spark, root)
    with storage.hidden_folder(root) as hidden:
        lines.select("number", "value").write.partitionBy("number").text(hidden)
        written = {path.rsplit("/", 2)[1]: path for path in storage.matching(f"{hidden}/number=*/part-*")}
        folders = set()
        for row in files.select("file", "number", "modified_ms").toLocalIterator():
            target = f"{root}/{row['file']}"
            if (folder := target.rsplit("/", 1)[0]) not in folders:
                storage.make_folder(folder)
                folders.add(folder)
            storage.put_in_place(written[f"number={row['number']}"], target, row["modified_ms"])
    return files.select("file", "lines")
