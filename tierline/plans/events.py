"""Order events: topic ingestion into bronze, and the publish-then-ingest jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions import decode_payload, event_instant, parse_json_fields
from tierline.plans.common import new_lakehouse, new_run_dir, read_input
from tierline.plans.menu import MENU_HISTORY_REPLAY_SQL, history, latest_updates, with_menu_version
from tierline.plans.orders import DEFAULT_SEND_TIME, TOPIC_ENRICHED, TOPIC_KEYED, enriched_events, keyed_events
from tierline.sources.tables import Lakehouse, overwrite_table
from tierline.sources.topics import publish_events, topic_stream_scan
from tierline.streaming.topic_ingest import ENRICHED_EVENT_SCHEMA, RAW_TABLE, TYPED_TABLE, ingest_topic_raw, ingest_topic_typed, stream_append_table
from tierline.streaming.triggers import AVAILABLE_NOW

# The recorded topic feed of a data folder: envelope rows in the table of this name.
RECORDED_FEED = "order_events"

SALES_TABLE = "slv_event_sales"
SILVER_EVENTS = "slv_order_events"
QUARANTINED_EVENTS = "slv_order_events_quarantine"


def recorded_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Stream one topic of a data folder's recorded feed, from the earliest offset.

    The path is a pattern, which a file stream reads whether the table is one
    file or a folder of part files.
    """
    return topic_stream_scan(spark, topic, path=f"{data_dir.rstrip('/')}/{RECORDED_FEED}.parque[t]")


def order_events_raw_ingest(spark: SparkSession, data_dir: str, topic: str = TOPIC_KEYED, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Stream one topic into the raw bronze table (payload text and envelope) and return the table."""
    lake = new_lakehouse(spark, "events")
    run = new_run_dir(spark, "raw-ingest")
    ingest_topic_raw(recorded_topic(spark, data_dir, topic), lake, f"{run}/checkpoint", trigger)
    return lake.table(RAW_TABLE)


def order_events_typed_ingest(spark: SparkSession, data_dir: str, topic: str = TOPIC_ENRICHED, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Stream the enriched topic into the typed bronze table and return the table."""
    lake = new_lakehouse(spark, "events")
    run = new_run_dir(spark, "typed-ingest")
    ingest_topic_typed(recorded_topic(spark, data_dir, topic), lake, f"{run}/checkpoint", trigger)
    return lake.table(TYPED_TABLE)


def timed_sales(records: DataFrame) -> DataFrame:
    """Events with an item and a readable event time: message, item, price and the UTC hour of the event."""
    event = parse_json_fields(decode_payload("value"), ENRICHED_EVENT_SCHEMA)
    seconds = F.unix_seconds(event_instant("e.event_timestamp"))
    return (
        records.select("key", "value", event.alias("e"))
        .select("key", "value", "e.item_id", "e.price", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start"))
        .filter(F.col("item_id").isNotNull() & F.col("hour_start").isNotNull())
    )


def order_events_keyed_job(
    spark: SparkSession,
    data_dir: str,
    id_offset: int = 0,
    discount_code: str | None = None,
    at: datetime = DEFAULT_SEND_TIME,
) -> DataFrame:
    """Publish keyed order events to a topic, then stream the raw payloads into bronze."""
    run = new_run_dir(spark, "keyed-job")
    topic_dir = f"{run}/topics/{TOPIC_KEYED}"
    publish_events(keyed_events(read_input(spark, data_dir, "order_details"), at, id_offset, discount_code), TOPIC_KEYED, at, path=topic_dir)
    lake = new_lakehouse(spark, "events")
    ingest_topic_raw(topic_stream_scan(spark, TOPIC_KEYED, path=topic_dir), lake, f"{run}/checkpoint")
    return lake.table(RAW_TABLE)


def order_events_enriched_job(spark: SparkSession, data_dir: str, at: datetime = DEFAULT_SEND_TIME) -> DataFrame:
    """Publish menu-enriched order events to a topic, then stream them into the typed bronze table."""
    run = new_run_dir(spark, "enriched-job")
    topic_dir = f"{run}/topics/{TOPIC_ENRICHED}"
    events = enriched_events(read_input(spark, data_dir, "order_details"), latest_updates(read_input(spark, data_dir, "menu_snapshots")), at)
    publish_events(events, TOPIC_ENRICHED, at, path=topic_dir)
    lake = new_lakehouse(spark, "events")
    ingest_topic_typed(topic_stream_scan(spark, TOPIC_ENRICHED, path=topic_dir), lake, f"{run}/checkpoint")
    return lake.table(TYPED_TABLE)


def hourly_sales(events: DataFrame) -> DataFrame:
    """Lines and revenue per UTC hour of the event time and item; a re-delivered event counts once."""
    once = events.groupBy("key", "value", "hour_start", "item_id").agg(F.first("price").alias("price"))
    return once.groupBy("hour_start", "item_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("price").alias("revenue"))


def order_sales_hourly_stream(spark: SparkSession, data_dir: str, topic: str = TOPIC_ENRICHED, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Stream order events into a table of timed sales and sum it up by hour.

    Deliveries are told apart in the stored table, not in stream state: an
    event may be delivered again, or arrive late, after any time.
    """
    lake = new_lakehouse(spark, "events")
    sales = timed_sales(recorded_topic(spark, data_dir, topic))
    stream_append_table(sales, lake, SALES_TABLE, f"{new_run_dir(spark, 'hourly-sales')}/checkpoint", trigger)
    return hourly_sales(lake.table(SALES_TABLE))


def conform_order_events(raw: DataFrame, menu_history: DataFrame, lake: Lakehouse) -> DataFrame:
    """Store raw event records as distinct silver events with their menu name and price, and the unreadable ones apart.

    A record is unreadable without an order id, an item id or a readable event
    time; it goes unchanged to the quarantine table. Each silver event counts its
    deliveries. Both tables are replaced, so a rerun leaves them the same.
    """
    schema = T.StructType([*ENRICHED_EVENT_SCHEMA.fields, T.StructField("discount_code", T.StringType())])
    parsed = raw.withColumn("_event", parse_json_fields("raw_json", schema)).withColumn("_at", event_instant("_event.event_timestamp"))
    readable = F.col("_event.order_id").isNotNull() & F.col("_event.item_id").isNotNull() & F.col("_at").isNotNull()
    overwrite_table(parsed.filter(~readable).select(*raw.columns), lake, QUARANTINED_EVENTS)
    key = ["order_id", "item_id", "event_at", "discount_code"]
    events = parsed.filter(readable).select("_event.order_id", "_event.item_id", F.col("_at").alias("event_at"), "_event.discount_code")
    distinct = events.groupBy(*key).agg(F.count(F.lit(1)).alias("deliveries"))
    return overwrite_table(with_menu_version(distinct, menu_history, "event_at").select(*key, "item_name", "price", "deliveries"), lake, SILVER_EVENTS)


def order_events_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream keyed order events into raw bronze, then conform the stored payloads into silver."""
    lake = new_lakehouse(spark, "events")
    ingest_topic_raw(recorded_topic(spark, data_dir, TOPIC_KEYED), lake, f"{new_run_dir(spark, 'silver-events')}/checkpoint")
    return conform_order_events(lake.table(RAW_TABLE), history(read_input(spark, data_dir, "menu_snapshots")), lake)


def price_audit(records: DataFrame, menu_history: DataFrame) -> DataFrame:
    """Per item: events sold above and below the menu price valid at their time, and by how much in all.

    A re-delivered event counts once. Events without a finite price on both
    sides are counted as unchecked.
    """
    event = parse_json_fields(decode_payload("value"), ENRICHED_EVENT_SCHEMA)
    once = records.select("key", "value").distinct().select(event.alias("e"))
    events = once.select("e.item_id", F.col("e.price").alias("paid"), event_instant("e.event_timestamp").alias("event_at"))
    events = with_menu_version(events.filter(F.col("item_id").isNotNull() & F.col("event_at").isNotNull()), menu_history, "event_at")
    finite = lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))
    checked = finite("paid") & finite("price")
    more = F.when(checked, F.col("paid") - F.col("price"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return events.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(~checked).alias("unchecked_count"),
        F.count_if(more > 0).alias("over_count"),
        F.count_if(more < 0).alias("under_count"),
        total(F.when(more > 0, more)).alias("overcharged"),
        total(F.when(more < 0, -more)).alias("undercharged"),
    )


def order_event_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched order events of the recorded feed checked against the menu history."""
    records = read_input(spark, data_dir, RECORDED_FEED).filter(F.col("topic") == TOPIC_ENRICHED)
    return price_audit(records, history(read_input(spark, data_dir, "menu_snapshots")))


# ---------------------------------------------------------------- expected results as DuckDB SQL, used by tests
# Ingestion time is the wall-clock micro-batch time, so it is left out of the comparison.

ORDER_EVENTS_RAW_INGEST_SQL = """
SELECT decode(value) AS raw_json, topic, "partition", "offset", "timestamp"
FROM order_events WHERE topic = 'orders-keyed'
"""

# Typed parse of the enriched topic: a field of the wrong JSON type is NULL, a
# value that is not a JSON object gives a row of NULLs.
ORDER_EVENTS_TYPED_INGEST_SQL = """
WITH v AS (
  SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM order_events WHERE topic = 'orders-enriched')
SELECT
  CASE WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'order_id' AS BIGINT) END AS order_id,
  CASE WHEN json_type(j, '$.item_id') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'item_id' AS BIGINT) END AS item_id,
  CASE WHEN json_type(j, '$.item_name') = 'VARCHAR' THEN j->>'item_name' END AS item_name,
  CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j->>'price' AS DOUBLE) END AS price,
  CASE WHEN json_type(j, '$.event_timestamp') = 'VARCHAR' THEN j->>'event_timestamp' END AS event_timestamp
FROM v
"""


# ---------------------------------------------------------------- feed quality reports


def redeliveries(records: DataFrame) -> DataFrame:
    """Per topic: records, distinct (key, value) payloads, and records that repeat an earlier payload.

    A re-delivery carries the same key and value as an earlier record of its
    topic. Counting runs as a partial aggregate per payload, so a payload sent
    many times is combined on the map side.
    """
    per_payload = records.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_payload.groupBy("topic").agg(
        F.sum("_n").cast("bigint").alias("record_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_payloads"),
        F.sum(F.col("_n") - 1).cast("bigint").alias("redelivered_count"),
    )


def order_events_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered records per topic of the recorded feed, to size downstream de-duplication."""
    return redeliveries(read_input(spark, data_dir, RECORDED_FEED))


# Lateness bands reported for event times behind broker times, in seconds.
LATE_HOUR, LATE_DAY = 3600, 86400


def lateness(records: DataFrame) -> DataFrame:
    """Per topic: how far event times (from the payload) lag broker times.

    Records whose payload has no readable event time are counted apart.
    """
    event_time = F.try_to_timestamp(F.get_json_object(F.col("value").cast("string"), "$.event_timestamp"))
    lag = F.unix_micros("timestamp") - F.unix_micros(event_time)
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count"),
        F.count_if(event_time.isNull()).cast("bigint").alias("without_event_time"),
        F.count_if(lag > LATE_HOUR * 1_000_000).cast("bigint").alias("later_than_hour"),
        F.count_if(lag > LATE_DAY * 1_000_000).cast("bigint").alias("later_than_day"),
        (F.max(lag) / 1e6).alias("max_lag_seconds"),
    )


def order_events_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time lag behind broker time per topic of the recorded feed, to choose a watermark."""
    return lateness(read_input(spark, data_dir, RECORDED_FEED))


ORDER_EVENTS_REDELIVERIES_SQL = """
WITH p AS (SELECT topic, key, value, count(*) AS n FROM order_events GROUP BY topic, key, value)
SELECT topic, CAST(sum(n) AS BIGINT) AS record_count, CAST(count(*) AS BIGINT) AS distinct_payloads,
       CAST(sum(n - 1) AS BIGINT) AS redelivered_count
FROM p GROUP BY topic
"""

ORDER_EVENTS_LATENESS_SQL = """
WITH e AS (
  SELECT topic, "timestamp" AS broker,
         TRY_CAST(json_extract_string(TRY_CAST(decode(value) AS JSON), '$.event_timestamp') AS TIMESTAMPTZ) AS ev
  FROM order_events),
l AS (SELECT topic, ev, epoch_us(broker) - epoch_us(ev) AS lag FROM e)
SELECT topic, CAST(count(*) AS BIGINT) AS record_count, CAST(count_if(ev IS NULL) AS BIGINT) AS without_event_time,
       CAST(count_if(lag > 3600000000) AS BIGINT) AS later_than_hour,
       CAST(count_if(lag > 86400000000) AS BIGINT) AS later_than_day,
       max(lag) / 1e6 AS max_lag_seconds
FROM l GROUP BY topic
"""

ORDER_SALES_HOURLY_SQL = f"""
WITH once AS (SELECT DISTINCT key, value FROM order_events WHERE topic = 'orders-enriched'),
e AS ({ORDER_EVENTS_TYPED_INGEST_SQL.replace("FROM order_events WHERE topic = 'orders-enriched'", "FROM once")})
SELECT date_trunc('hour', CAST(event_timestamp AS TIMESTAMPTZ)) AS hour_start, item_id, count(*) AS line_count, sum(price) AS revenue
FROM e WHERE item_id IS NOT NULL
  AND regexp_full_match(event_timestamp, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d([.]\\d+)?(Z|[+-]\\d\\d(:?\\d\\d)?)')
GROUP BY ALL
"""

_EVENT_TIME_FORM = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d([.]\d+)?(Z|[+-]\d\d(:?\d\d)?)"

ORDER_EVENTS_SILVER_SQL = f"""
WITH e AS ({ORDER_EVENTS_TYPED_INGEST_SQL.replace("orders-enriched", "orders-keyed").replace("AS event_timestamp", "AS event_timestamp, CASE WHEN json_type(j, '$.discount_code') = 'VARCHAR' THEN j->>'discount_code' END AS discount_code")}),
g AS (SELECT order_id, item_id, CAST(event_timestamp AS TIMESTAMPTZ) AS event_at, discount_code, count(*) AS deliveries
      FROM e WHERE order_id IS NOT NULL AND item_id IS NOT NULL AND regexp_full_match(event_timestamp, '{_EVENT_TIME_FORM}') GROUP BY ALL)
SELECT g.*, h.item_name, h.price FROM g LEFT JOIN ({MENU_HISTORY_REPLAY_SQL}) h
  ON h.menu_item_id = g.item_id AND h.valid_from <= event_at AND (h.valid_to IS NULL OR event_at < h.valid_to)
"""

ORDER_EVENT_PRICE_AUDIT_SQL = f"""
WITH once AS (SELECT DISTINCT key, value FROM order_events WHERE topic = 'orders-enriched'),
e AS ({ORDER_EVENTS_TYPED_INGEST_SQL.replace("FROM order_events WHERE topic = 'orders-enriched'", "FROM once")}),
t AS (SELECT item_id, price AS paid, CAST(event_timestamp AS TIMESTAMPTZ) AS event_at
      FROM e WHERE item_id IS NOT NULL AND regexp_full_match(event_timestamp, '{_EVENT_TIME_FORM}')),
d AS (SELECT t.item_id, CASE WHEN isfinite(paid) AND isfinite(h.price) THEN paid - h.price END AS more
      FROM t LEFT JOIN ({MENU_HISTORY_REPLAY_SQL}) h ON h.menu_item_id = t.item_id AND h.valid_from <= event_at AND (h.valid_to IS NULL OR event_at < h.valid_to))
SELECT item_id, count(*) AS event_count, count_if(more IS NULL) AS unchecked_count,
       count(*) FILTER (more > 0) AS over_count, count(*) FILTER (more < 0) AS under_count,
       coalesce(sum(more) FILTER (more > 0), 0) AS overcharged, coalesce(sum(-more) FILTER (more < 0), 0) AS undercharged
FROM d GROUP BY item_id
"""
