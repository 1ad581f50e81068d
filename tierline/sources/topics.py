"""Topics: publishing records and reading them back as a stream.

Records carry the broker envelope: ``key``, ``value`` (both binary),
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
With ``format="kafka"`` the reader and writer use Spark's Kafka connector and
the caller's options. With a file format (``parquet``) a folder of envelope
files stands in for the topic: publishing appends files, and the streaming
reader takes each new file once, tracked by its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

ENVELOPE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
)

# Create-time stamps, as a producer sets them.
CREATE_TIME = 0


def publish_events(
    records: DataFrame,
    topic: str,
    at,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    partitions: int = 8,
) -> None:
    """Publish ``records`` (columns ``value`` and optional ``key``, as text or binary) to ``topic``.

    Keyed records go to partition ``hash(key) mod partitions``; unkeyed ones
    spread over partitions by writing task. Offsets are unique and rising
    within a partition (gaps allowed), starting after the topic's highest
    offset. With ``fmt="kafka"`` the broker assigns partitions and offsets.
    """
    key = records["key"].cast("binary") if "key" in records.columns else F.lit(None).cast("binary")
    value = records["value"].cast("binary")
    if fmt == "kafka":
        out = records.select(key.alias("key"), value.alias("value"))
        out.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return
    spark = records.sparkSession
    base = next_offset(spark, path, fmt)
    part = F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(partitions))).otherwise(
        F.pmod(F.spark_partition_id(), F.lit(partitions))
    )
    envelope = records.select(
        key.alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.lit(at).cast("timestamp").alias("timestamp"),
        F.lit(CREATE_TIME).alias("timestampType"),
    )
    envelope.write.mode("append").format(fmt).save(path)


def next_offset(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    """One past the highest offset stored in a topic folder; 0 for a new topic.

    This reads the offset column of the whole folder, which suits the offline
    stand-in for a topic; with ``format="kafka"`` the broker assigns offsets.
    """
    try:
        top = spark.read.format(fmt).schema(ENVELOPE_SCHEMA).load(path).agg(F.max("offset")).first()[0]
    except AnalysisException:
        return 0
    return 0 if top is None else int(top) + 1


def topic_stream_scan(
    spark: SparkSession,
    topic: str,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the records of one topic from the earliest offset, envelope columns included."""
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        return reader.options(**(options or {})).load()
    reader = spark.readStream.format(fmt).schema(ENVELOPE_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).filter(F.col("topic") == F.lit(topic))


def key_text(c: Column | str = "key") -> Column:
    """Message key decoded as UTF-8 text."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")
