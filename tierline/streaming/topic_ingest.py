"""Topic ingestion into bronze tables.

Both ingests are stateless projections of the topic stream appended by
Spark's file sink, which records each micro-batch's files in its own log: with
the checkpoint, every record is stored once across stops and restarts, and a
rerun with nothing new adds nothing.

- ``raw``: the payload kept as text with topic, partition, offset and broker
  time, so payload changes need no table change.
- ``typed``: the payload parsed against a fixed struct; the envelope is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierline.functions import decode_payload, parse_json_fields
from tierline.sources.tables import Lakehouse, ensure_database
from tierline.streaming.triggers import AVAILABLE_NOW, run_with_trigger

RAW_TABLE = "brz_order_details"
TYPED_TABLE = "brz_event_orders"

# Fields of an enriched order event; ids are 64-bit.
ENRICHED_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("event_timestamp", T.StringType()),
    ]
)


def raw_records(stream: DataFrame) -> DataFrame:
    """Payload text with its envelope and the micro-batch time."""
    return stream.select(
        decode_payload("value").alias("raw_json"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.current_timestamp().alias("_ingestion_timestamp"),
    )


def typed_records(stream: DataFrame, schema: T.StructType = ENRICHED_EVENT_SCHEMA) -> DataFrame:
    """Parsed payload fields and the micro-batch time; a bad payload gives a row of NULLs."""
    parsed = stream.select(parse_json_fields(decode_payload("value"), schema).alias("_e"))
    return parsed.select(*[F.col(f"_e.`{f.name}`").alias(f.name) for f in schema.fields], F.current_timestamp().alias("_ingest_timestamp"))


def stream_append_table(
    rows: DataFrame,
    lake: Lakehouse,
    table: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a stream to a Parquet table through the file sink.

    The table is created over the sink folder with the stream's schema if it
    does not exist yet, so it can be queried while the stream runs.
    """
    path = lake.table_dir(table)
    ensure_database(lake)
    if not lake.exists(table):
        lake.spark.catalog.createTable(f"{lake.database}.{table}", path=path, source="parquet", schema=rows.schema)
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", path)
    query = run_with_trigger(writer, trigger)
    lake.refresh(table)
    return query


def ingest_topic_raw(stream: DataFrame, lake: Lakehouse, checkpoint: str, trigger: str = AVAILABLE_NOW, table: str = RAW_TABLE) -> StreamingQuery:
    """Stream topic records into the raw bronze table."""
    return stream_append_table(raw_records(stream), lake, table, checkpoint, trigger)


def ingest_topic_typed(
    stream: DataFrame,
    lake: Lakehouse,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    table: str = TYPED_TABLE,
    schema: T.StructType = ENRICHED_EVENT_SCHEMA,
) -> StreamingQuery:
    """Stream topic records, parsed, into the typed bronze table."""
    return stream_append_table(typed_records(stream, schema), lake, table, checkpoint, trigger)
