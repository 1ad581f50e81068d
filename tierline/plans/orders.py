"""Restaurant orders: staged order lines to landing batches, topic events and item reports.

The staged order details export feeds three ingestion paths: CSV files cut
into shards and batch folders (for file ingestion), scenario batches that
replay drawn lines with shifted ids (``reload`` and ``schema_change``), and
JSON events published to a topic, either keyed by order id or enriched with
the current menu name and price.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import batch_label, batch_number, encode_events, iso_timestamp_utc
from tierline.operators.joins import lookup_enrich
from tierline.operators.ordering import asc, desc, top_k
from tierline.operators.relational import rekey_and_tag, spread_over_cores, stamp_provenance
from tierline.operators.sampling import sample_exact
from tierline.operators.windows import assign_shards
from tierline.plans.common import new_run_dir, read_input, stored
from tierline.plans.menu import latest_updates
from tierline.sources.files import csv_scan_inferred, write_named_text_files
from tierline.sources.storage import Storage
from tierline.sources.topics import publish_events

ORDER_COLUMNS = ["order_details_id", "order_id", "item_id"]

# Send time used by the event queries when none is given: the end of the feed's
# time span, so reruns produce identical payloads.
DEFAULT_SEND_TIME = datetime(2026, 12, 1, tzinfo=timezone.utc)

# Scenario batches: how many lines are drawn and how far their ids move.
RELOAD_ROWS, RELOAD_OFFSET = 20, 100_000
SCHEMA_CHANGE_ROWS, SCHEMA_CHANGE_OFFSET, SCHEMA_CHANGE_CODE = 10, 200_000, "PROMO10"
DEFAULT_SEED = 42

# Shard export defaults: 1000 files in batches of 100, stamped with the export's source.
DEFAULT_SHARDS, DEFAULT_PER_BATCH = 1000, 100
DEFAULT_SOURCE = "/staging/data/order_details.csv"
EXPORT_HEADER = "order_details_id,order_id,item_id,batch_id,source_file,created_at"

TOPIC_KEYED = "orders-keyed"
TOPIC_ENRICHED = "orders-enriched"


def landing_text(ts: Column) -> Column:
    """Timestamp as landing files write it: ``2026-09-03 10:15:22.123456+00:00``."""
    return F.regexp_replace(iso_timestamp_utc(ts), "T", " ")


# ---------------------------------------------------------------- reports


def lines_by_item_top(order_details: DataFrame, snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items on the most order lines, with distinct orders and current menu name and price.

    Counting runs as a partial aggregate, so the hot item collapses on the map
    side; the distinct order count shuffles by (item, order), which spreads a
    hot item over all tasks. The menu is cut to the ``k`` winners (a broadcast
    of at most ``k`` ids) before their latest rows are picked.
    """
    per_item = (
        order_details.filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("order_id").alias("order_count"))
    )
    # kept, so the order lines are counted once for both uses below (at most k rows)
    top = stored(top_k(per_item, [desc("line_count"), asc("item_id")], k), "top-items")
    wanted = snapshots.join(F.broadcast(top.select(F.col("item_id").alias("menu_item_id"))), "menu_item_id", "left_semi")
    lookup = latest_updates(wanted)
    named = top.join(lookup, top["item_id"] == lookup["menu_item_id"], "left")
    return named.select("position", "item_id", "line_count", "order_count", "item_name", "price")


def order_lines_by_item_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_by_item_top(read_input(spark, data_dir, "order_details"), read_input(spark, data_dir, "menu_snapshots"))


# ---------------------------------------------------------------- events


def enriched_events(order_details: DataFrame, lookup: DataFrame, at: datetime) -> DataFrame:
    """One unkeyed JSON event per order line with an item, carrying menu name and price.

    A lookup miss writes explicit JSON nulls for name and price.
    """
    lines = spread_over_cores(order_details.filter(F.col("item_id").isNotNull()).select("order_id", "item_id"))
    enriched = lookup_enrich(lines, lookup, "item_id", "menu_item_id", ["item_name", "price"])
    stamped = enriched.withColumn("event_timestamp", iso_timestamp_utc(F.lit(at).cast("timestamp")))
    return encode_events(stamped, ["order_id", "item_id", "item_name", "price", "event_timestamp"], explicit_nulls=True).select("value")


def keyed_events(order_details: DataFrame, at: datetime, id_offset: int = 0, discount_code: str | None = None) -> DataFrame:
    """One JSON event per order line with an item, keyed by its (shifted) order id.

    ``discount_code`` is in the payload only when given; otherwise the field is
    left out, not null.
    """
    lines = spread_over_cores(order_details.filter(F.col("item_id").isNotNull()).select("order_id", "item_id"))
    lines = rekey_and_tag(lines, "order_id", id_offset, "discount_code", discount_code)
    if discount_code is None:
        lines = lines.withColumn("discount_code", F.lit(None).cast("string"))
    stamped = lines.withColumn("event_timestamp", iso_timestamp_utc(F.lit(at).cast("timestamp")))
    return encode_events(stamped, ["order_id", "item_id", "event_timestamp"], optional="discount_code", key_col="order_id")


ENRICHED_FIELDS = "order_id bigint, item_id bigint, item_name string, price double, event_timestamp string"
KEYED_FIELDS = "order_id bigint, item_id bigint, event_timestamp string, discount_code string"


def order_events_publish_enriched(spark: SparkSession, data_dir: str, at: datetime = DEFAULT_SEND_TIME) -> DataFrame:
    """Publish enriched events to the enriched topic and return them parsed back from the topic."""
    events = enriched_events(read_input(spark, data_dir, "order_details"), latest_updates(read_input(spark, data_dir, "menu_snapshots")), at)
    topic_dir = new_run_dir(spark, "topic") + "/" + TOPIC_ENRICHED
    publish_events(events, TOPIC_ENRICHED, at, path=topic_dir)
    stored = spark.read.parquet(topic_dir).select(F.col("value").cast("string").alias("value"))
    parsed = stored.select(F.from_json("value", ENRICHED_FIELDS).alias("e"), "value")
    return parsed.select("e.*", "value")


def order_events_publish_keyed(
    spark: SparkSession,
    data_dir: str,
    id_offset: int = 0,
    discount_code: str | None = None,
    at: datetime = DEFAULT_SEND_TIME,
) -> DataFrame:
    """Publish keyed events to the keyed topic and return them parsed back from the topic."""
    events = keyed_events(read_input(spark, data_dir, "order_details"), at, id_offset, discount_code)
    topic_dir = new_run_dir(spark, "topic") + "/" + TOPIC_KEYED
    publish_events(events, TOPIC_KEYED, at, path=topic_dir)
    stored = spark.read.parquet(topic_dir).select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    parsed = stored.select("key", F.from_json("value", KEYED_FIELDS).alias("e"), "value")
    return parsed.select("key", "e.order_id", "e.item_id", "e.event_timestamp", "e.discount_code", "value")


# ---------------------------------------------------------------- landing batches


def shard_export_rows(
    order_details: DataFrame,
    shards: int = DEFAULT_SHARDS,
    per_batch: int = DEFAULT_PER_BATCH,
    source: str = DEFAULT_SOURCE,
    at: datetime = DEFAULT_SEND_TIME,
) -> DataFrame:
    """Order lines cut into contiguous near-equal shards, stamped, with their file names."""
    order = [asc(c) for c in ORDER_COLUMNS]
    sharded = assign_shards(order_details.select(*ORDER_COLUMNS), order, shards, per_batch)
    stamped = stamp_provenance(sharded, F.col("batch_id"), source, at)
    file_name = F.concat(batch_label(F.col("batch_id")), F.lit("/order_details_"), F.format_string("%04d", F.col("shard")), F.lit(".csv"))
    return stamped.select(*ORDER_COLUMNS, "batch_id", "source_file", "created_at", "shard", file_name.alias("file_name"))


def export_sharded_csv(rows: DataFrame, root: str) -> DataFrame:
    """Write one CSV file with header per non-empty shard under its batch folder.

    Files of batch ``b`` get a modification time ``b`` seconds after the
    export time, so a file stream over the folder takes the batches in order.
    Returns one row per written file with its line count.
    """
    line = F.to_csv(
        F.struct(
            *[F.col(c).cast("string") for c in ORDER_COLUMNS],
            F.col("batch_id").cast("string"),
            "source_file",
            landing_text(F.col("created_at")),
        ),
        {"nullValue": ""},
    )
    arrival = (F.unix_seconds(F.col("created_at")) + F.col("batch_id")).alias("_arrival")
    lines = rows.select("file_name", line.alias("line"), arrival, *ORDER_COLUMNS)
    return write_named_text_files(lines, root, "file_name", "line", ORDER_COLUMNS, header=EXPORT_HEADER, mtime_col="_arrival")


def order_shard_export(
    spark: SparkSession,
    data_dir: str,
    shards: int = DEFAULT_SHARDS,
    per_batch: int = DEFAULT_PER_BATCH,
    source: str = DEFAULT_SOURCE,
    at: datetime = DEFAULT_SEND_TIME,
) -> DataFrame:
    """Shard the staged order details, write the CSV files and return the exported rows.

    A shard is one file and one task, so ``shards`` should grow with the data.
    The rows are stored once, so the files and the returned rows come from
    one computation of the shard assignment.
    """
    rows = stored(shard_export_rows(read_input(spark, data_dir, "order_details"), shards, per_batch, source, at), "shards")
    export_sharded_csv(rows, new_run_dir(spark, "landing") + "/orders")
    return rows


def next_batch_number(landing_files: DataFrame) -> Column:
    """1 + the greatest N of folders named ``batch_N`` (N all digits); 1 if none. A scalar subquery."""
    folder = F.try_element_at(F.split(F.col("file_path"), "/"), F.lit(-2))
    return landing_files.agg(F.coalesce(F.max(batch_number(folder)) + 1, F.lit(1))).scalar()


def scenario_batch(
    order_details: DataFrame,
    landing_files: DataFrame,
    rows: int,
    offset: int,
    seed: int,
    discount_code: str | None = None,
) -> DataFrame:
    """Draw ``rows`` lines, shift their detail ids and name the next batch folder."""
    drawn = sample_exact(order_details.select(*ORDER_COLUMNS), rows, ORDER_COLUMNS, seed)
    shifted = rekey_and_tag(drawn, "order_details_id", offset, "discount_code", discount_code)
    return shifted.withColumn("batch_folder", batch_label(next_batch_number(landing_files)))


def write_scenario_batch(batch: DataFrame, root: str, file_stem: str) -> DataFrame:
    """Write the drawn lines as one CSV file with header in their batch folder."""
    cols = [c for c in batch.columns if c != "batch_folder"]
    line = F.to_csv(F.struct(*[F.col(c).cast("string") for c in cols]), {"nullValue": ""})
    files = batch.select(F.concat("batch_folder", F.lit(f"/{file_stem}.csv")).alias("file"), line.alias("line"), *cols)
    return write_named_text_files(files, root, "file", "line", cols, header=",".join(cols))


def append_numbered_batch(batch: DataFrame, root: str, file_stem: str) -> DataFrame:
    """Write rows as one CSV file in the next numbered batch folder under ``root``.

    The folder is ``batch_`` + (1 + the greatest N of existing ``batch_N``
    folders, N all digits), or ``batch_001`` when there is none. Only folder
    names are listed, on the driver. Returns the written rows with their folder.
    """
    spark = batch.sparkSession
    folders = [(f"{name}/",) for name in Storage(spark, root).folder_names(root)]
    existing = spark.createDataFrame(folders, "file_path string")
    numbered = stored(batch.withColumn("batch_folder", batch_label(next_batch_number(existing))), "batch")
    write_scenario_batch(numbered, root, file_stem)
    return numbered


def order_batch_reload(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reload scenario: twenty drawn lines with ids + 100000, written as the next batch."""
    batch = stored(
        scenario_batch(
            read_input(spark, data_dir, "order_details"),
            read_input(spark, data_dir, "landing_files"),
            RELOAD_ROWS,
            RELOAD_OFFSET,
            seed,
        ),
        "batch",
    )
    write_scenario_batch(batch, new_run_dir(spark, "landing") + "/orders", "order_details_reload")
    return batch


def order_batch_schema_change(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Schema-change scenario: ten drawn lines, ids + 200000 and a discount code column."""
    batch = stored(
        scenario_batch(
            read_input(spark, data_dir, "order_details"),
            read_input(spark, data_dir, "landing_files"),
            SCHEMA_CHANGE_ROWS,
            SCHEMA_CHANGE_OFFSET,
            seed,
            SCHEMA_CHANGE_CODE,
        ),
        "batch",
    )
    write_scenario_batch(batch, new_run_dir(spark, "landing") + "/orders", "order_details_schema_change")
    return batch


# ---------------------------------------------------------------- landing checks


def landing_folder(path: Column) -> Column:
    """The folder part of a file path: the text between the last two slashes."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def load_summary(landing_files: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Per landing folder: files, data lines, first and last arrival."""
    files = landing_files.groupBy(landing_folder(F.col("file_path")).alias("folder")).agg(
        F.count(F.lit(1)).alias("file_count"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    lines = landed_lines.groupBy(landing_folder(F.col("file_path")).alias("folder")).agg(F.count(F.lit(1)).alias("line_count"))
    joined = files.join(lines, "folder", "left")
    return joined.select("folder", "file_count", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"), "first_arrival", "last_arrival")


def order_files_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_summary(read_input(spark, data_dir, "landing_files"), read_input(spark, data_dir, "landed_order_lines"))


def load_order_details_csv(spark: SparkSession, path: str) -> DataFrame:
    """Staged order details CSV: names from the header, types inferred from all the data."""
    df = csv_scan_inferred(spark, path)
    return df.select(
        F.col("order_details_id").cast("bigint"), F.col("order_id").cast("bigint"), F.col("item_id").cast("double")
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by tests

ORDER_LINES_BY_ITEM_TOP10_SQL = """
WITH per AS (SELECT item_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count
             FROM order_details WHERE item_id IS NOT NULL GROUP BY item_id),
top AS (SELECT *, row_number() OVER (ORDER BY line_count DESC, item_id) AS position FROM per
        ORDER BY line_count DESC, item_id LIMIT 10),
lk AS (SELECT menu_item_id, item_name, price FROM menu_snapshots WHERE menu_item_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY menu_item_id ORDER BY snapshot_at DESC, source_file DESC, line_no DESC) = 1)
SELECT CAST(position AS INTEGER) AS position, item_id, CAST(line_count AS BIGINT) AS line_count,
       CAST(order_count AS BIGINT) AS order_count, lk.item_name, lk.price
FROM top LEFT JOIN lk ON top.item_id = lk.menu_item_id
"""

ORDER_FILES_LOAD_SUMMARY_SQL = """
WITH f AS (SELECT split_part(file_path, '/', -2) AS folder, count(*) AS file_count,
                  min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
           FROM landing_files GROUP BY 1),
l AS (SELECT split_part(file_path, '/', -2) AS folder, count(*) AS line_count FROM landed_order_lines GROUP BY 1)
SELECT f.folder, CAST(f.file_count AS BIGINT) AS file_count, CAST(coalesce(l.line_count, 0) AS BIGINT) AS line_count,
       f.first_arrival, f.last_arrival
FROM f LEFT JOIN l ON f.folder = l.folder
"""

ORDER_EVENTS_PUBLISH_KEYED_SQL = """
SELECT CAST(order_id AS VARCHAR) AS key, order_id, item_id, '2026-12-01T00:00:00.000000+00:00' AS event_timestamp,
       CAST(NULL AS VARCHAR) AS discount_code,
       '{"order_id":' || order_id || ',"item_id":' || item_id || ',"event_timestamp":"2026-12-01T00:00:00.000000+00:00"}' AS value
FROM order_details WHERE item_id IS NOT NULL
"""

ORDER_SHARD_EXPORT_SQL = """
WITH o AS (SELECT order_details_id, order_id, item_id,
                  row_number() OVER (ORDER BY order_details_id NULLS FIRST, order_id NULLS FIRST, item_id NULLS FIRST) - 1 AS p,
                  count(*) OVER () AS n FROM order_details),
s AS (SELECT *, n // 1000 AS q, n % 1000 AS r FROM o),
t AS (SELECT *, CAST(CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // greatest(q, 1) END AS INTEGER) AS shard FROM s)
SELECT order_details_id, order_id, item_id, CAST(shard // 100 + 1 AS INTEGER) AS batch_id,
       '/staging/data/order_details.csv' AS source_file, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS created_at, shard,
       'batch_' || lpad(CAST(shard // 100 + 1 AS VARCHAR), 3, '0') || '/order_details_' || lpad(CAST(shard AS VARCHAR), 4, '0') || '.csv' AS file_name
FROM t
"""
