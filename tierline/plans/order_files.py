"""Order files: schema-evolving ingestion of landed order CSV batches into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.inference import FORMS, all_misfits, inferred_type_column, misfits
from tierline.operators.joins import broadcast_if_small
from tierline.operators.relational import rekey_and_tag
from tierline.operators.sampling import sample_exact
from tierline.plans.common import new_lakehouse, new_run_dir, read_input, stored
from tierline.plans.orders import (
    DEFAULT_PER_BATCH,
    DEFAULT_SEED,
    ORDER_COLUMNS,
    RELOAD_OFFSET,
    RELOAD_ROWS,
    SCHEMA_CHANGE_CODE,
    SCHEMA_CHANGE_OFFSET,
    SCHEMA_CHANGE_ROWS,
    append_numbered_batch,
    export_sharded_csv,
    shard_export_rows,
)
from tierline.sources.compaction import TARGET_BYTES
from tierline.sources.storage import Storage
from tierline.sources.tables import Lakehouse, overwrite_table, register_external_table, show_query
from tierline.streaming.file_ingest import BATCH_COLUMN, CsvFileIngest, header_names, micro_batch_audit
from tierline.streaming.triggers import AVAILABLE_NOW

BRONZE_ORDERS = "bronze_orders"
# All bronze files, those that a compaction has replaced included.
BRONZE_ORDER_FILES = "bronze_orders_files"
ORDER_SCHEMA = "brz_orders_schema"
SILVER_ORDERS = "slv_orders"
QUARANTINED_ORDERS = "slv_orders_quarantine"

# Types of the order file columns known upstream. A hint only fixes the type:
# a column still joins the schema when a file first brings it. A column outside
# this list gets a type inferred from its first values.
ORDER_FILE_HINTS = {
    "order_details_id": "bigint",
    "order_id": "bigint",
    "item_id": "double",
    "batch_id": "int",
    "source_file": "string",
    "created_at": "timestamp",
    "discount_code": "string",
}


def order_file_ingest(
    spark: SparkSession, landing: str, lake: Lakehouse, state_dir: str, max_files_per_trigger: int = 1000, types: dict[str, str] | None = None
) -> CsvFileIngest:
    """The ingestion of order CSV files under ``landing`` into the bronze orders folder of ``lake``.

    ``types`` of columns, such as those of ``stored_types``, replace the known ones.
    """
    return CsvFileIngest(
        spark,
        landing=landing,
        bronze_path=lake.table_dir(BRONZE_ORDERS),
        checkpoint=f"{state_dir}/checkpoint",
        schema_log=f"{state_dir}/schema",
        audit_path=f"{state_dir}/audit",
        schema_hints=ORDER_FILE_HINTS if types is None else types,
        max_files_per_trigger=max_files_per_trigger,
    )


def _show_bronze(ingest: CsvFileIngest, lake: Lakehouse, partitions: list[int] | None) -> None:
    """Let the bronze table show the ingestion's rows; ``partitions`` are new ones, or None to look for them."""
    register_external_table(lake, BRONZE_ORDER_FILES, ingest.bronze_path, ingest.bronze_schema(), BATCH_COLUMN, partitions)
    columns = ", ".join(ingest.bronze_columns())
    show_query(lake, BRONZE_ORDERS, f"SELECT {columns} FROM {lake.qualified(BRONZE_ORDER_FILES)} WHERE {ingest.folder.live()}")


def run_order_file_ingest(ingest: CsvFileIngest, lake: Lakehouse, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Run the ingestion, register the bronze table over its folder and return the ingested rows."""
    known = lake.exists(BRONZE_ORDERS) and ingest.has_run
    ingest.run(trigger)
    # The first run of an ingestion looks for partitions that an interrupted one may have left unregistered.
    _show_bronze(ingest, lake, ingest.batches_written if known else None)
    return ingest.read_bronze().drop(BATCH_COLUMN)


def compact_order_files(ingest: CsvFileIngest, lake: Lakehouse, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small bronze files and return the bronze rows, each with the ``data_file`` that now holds it.

    Rows, lineage and ingestion times stay as they are, and so does the
    ingestion's checkpoint: the next run goes on where the last one ended.
    """
    if merged := ingest.compact(target_bytes):
        _show_bronze(ingest, lake, merged)
    return with_order_columns(ingest.read_bronze("data_file").drop(BATCH_COLUMN))


def order_batch_ingestion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged order details as sharded CSV batches, let them land, stream them into bronze.

    Batch folders land in batch order, and the stream takes one batch folder
    per micro-batch.
    """
    run = new_run_dir(spark, "order-files")
    landing = f"{run}/landing/orders"
    rows = stored(shard_export_rows(read_input(spark, data_dir, "order_details")), "shards")
    export_sharded_csv(rows, landing)
    lake = new_lakehouse(spark, "orders")
    ingest = order_file_ingest(spark, landing, lake, f"{run}/state", max_files_per_trigger=DEFAULT_PER_BATCH)
    return run_order_file_ingest(ingest, lake)


def with_order_columns(bronze: DataFrame) -> DataFrame:
    """Bronze rows with every known order column, NULL where no file has brought it yet."""
    missing = {c: F.lit(None).cast(t) for c, t in ORDER_FILE_HINTS.items() if c not in bronze.columns}
    others = [c for c in bronze.columns if c not in ORDER_FILE_HINTS]
    return bronze.withColumns(missing).select(*ORDER_FILE_HINTS, *others)


def order_scenario_ingestion_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ingest the exported order files, then a reload batch and a schema-change batch, each as it lands.

    All three runs share one landing folder, checkpoint and bronze table, so
    each run takes only the files that landed since the one before.
    """
    run = new_run_dir(spark, "order-scenarios")
    landing = f"{run}/landing/orders"
    details = read_input(spark, data_dir, "order_details").select(*ORDER_COLUMNS)
    lake = new_lakehouse(spark, "orders")
    ingest = order_file_ingest(spark, landing, lake, f"{run}/state", max_files_per_trigger=DEFAULT_PER_BATCH)
    Storage(spark, landing).make_folder(landing)
    export_sharded_csv(stored(shard_export_rows(details), "shards"), landing)
    run_order_file_ingest(ingest, lake)
    for rows, offset, code in [(RELOAD_ROWS, RELOAD_OFFSET, None), (SCHEMA_CHANGE_ROWS, SCHEMA_CHANGE_OFFSET, SCHEMA_CHANGE_CODE)]:
        drawn = sample_exact(details, rows, ORDER_COLUMNS, seed)
        append_numbered_batch(rekey_and_tag(drawn, "order_details_id", offset, "discount_code", code), landing, "order_details")
        bronze = run_order_file_ingest(ingest, lake)
    return with_order_columns(bronze)


def landed_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every field of the data lines with the column name that its file's header gives it; NULL when empty.

    ``files`` has ``file_path`` and ``header``, ``lines`` has ``file_path`` and
    ``line``. Of columns that a header names twice the first counts, in any case.
    """
    heads = files.select("file_path", header_names(F.col("header")).alias("names"))
    width = heads.agg(F.max(F.size("names"))).first()[0] or 1
    heads, _ = broadcast_if_small(heads)
    parsed = F.from_csv("line", ", ".join(f"_f{i} string" for i in range(width)), {"escape": '"'})
    named = lines.select("file_path", parsed.alias("row")).join(heads, "file_path")
    fields = F.arrays_zip("names", F.array(*[F.col(f"row._f{i}") for i in range(width)]).alias("fields"))
    cells = named.select("names", F.posexplode(fields).alias("at", "field")).select("names", "at", "field.names", F.nullif("field.fields", F.lit("")).alias("value")).toDF("all", "at", "column_name", "value")
    first = F.array_position(F.transform("all", F.lower), F.lower("column_name")) == F.col("at") + 1
    return cells.where((F.col("column_name") != "") & first).select("column_name", "value")


def infer_file_schema(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each column of the landed files: its type, values and files, whatever order the files came in.

    The type is the first of bigint, double, timestamp and text that all values
    fit. ``files`` needs ``file_path``, ``header`` and ``arrived_at``. Names that
    differ only in case are one column.
    """
    key = F.lower("column_name").alias("key")
    values = landed_fields(files, lines).groupBy(key).agg(
        F.count("value").alias("value_count"),
        F.count_if(misfits(F.col("value")) == 2 ** len(FORMS) - 1).alias("text_count"),
        all_misfits(F.col("value")).alias("misfits"),
    )
    named = files.select("file_path", "arrived_at", F.explode(header_names(F.col("header"))).alias("column_name")).where("column_name <> ''")
    columns = named.groupBy(key).agg(
        F.max("column_name").alias("column_name"), F.count_distinct("file_path").alias("file_count"), F.min("arrived_at").alias("first_arrival")
    )
    return columns.join(values, "key", "left").select(
        "column_name",
        inferred_type_column(F.col("misfits")).alias("data_type"),
        F.coalesce("value_count", F.lit(0)).alias("value_count"),
        F.coalesce("text_count", F.lit(0)).alias("text_count"),
        "file_count",
        "first_arrival",
    )


def stored_types(lake: Lakehouse) -> dict[str, str]:
    """The stored column types, as schema hints for an ingestion."""
    return {r["column_name"]: r["data_type"] for r in lake.table(ORDER_SCHEMA).orderBy("column_name").collect()}


def order_files_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of all landed order files and store them for later ingestions."""
    schema = infer_file_schema(read_input(spark, data_dir, "landing_files"), read_input(spark, data_dir, "landed_order_lines"))
    return overwrite_table(schema, new_lakehouse(spark, "orders"), ORDER_SCHEMA)


def conform_order_lines(bronze: DataFrame, lake: Lakehouse) -> DataFrame:
    """Store bronze order rows as distinct silver order lines, and the unreadable ones in a quarantine table.

    A row is unreadable when a value of it was rescued, an order id is missing,
    or its item is not a whole 64-bit number. Both tables are replaced, so a
    rerun leaves them the same. Each silver line counts its rows and files.
    """
    rows = with_order_columns(bronze)
    item = F.col("item_id")
    whole = (F.rint(item) == item) & (item >= -(2.0**63)) & (item < 2.0**63)
    readable = F.col("_rescued_data").isNull() & F.col("order_details_id").isNotNull() & F.col("order_id").isNotNull() & (item.isNull() | whole)
    overwrite_table(rows.filter(~readable), lake, QUARANTINED_ORDERS)
    lines = rows.filter(readable).withColumn("item_id", item.cast("bigint"))
    silver = lines.groupBy("order_details_id", "order_id", "item_id", "discount_code").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct("_source_path").alias("file_count")
    )
    return overwrite_table(silver, lake, SILVER_ORDERS)


def order_files_audit(ingest: CsvFileIngest) -> DataFrame:
    """Rows, files and duration of each micro-batch of an order file ingestion."""
    return micro_batch_audit(ingest).orderBy(F.col("batch_id"))


def rescued_summary(bronze: DataFrame) -> DataFrame:
    """Per landing folder and column: values the ingestion could not read, kept in ``_rescued_data``."""
    folder = F.try_element_at(F.split(F.col("_source_path"), "/"), F.lit(-2))
    rescued = bronze.filter(F.col("_rescued_data").isNotNull()).select(
        folder.alias("folder"), F.explode(F.from_json("_rescued_data", "map<string,string>")).alias("column", "value")
    )
    return rescued.groupBy("folder", "column").agg(F.count(F.lit(1)).cast("bigint").alias("rescued_count"))
