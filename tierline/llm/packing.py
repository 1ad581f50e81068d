"""Concatenate tokenised documents and cut them into sequences of a fixed length.

A first pass encodes every document and keeps the ids with the number of ids
before them in their partition. The partitions' totals, summed up in order, give
every document its place in the concatenation. Cutting is then arithmetic: a
document is split where its place crosses a multiple of the sequence length.
Only the last sequence can have padding, and no ids are shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch
from tierline.llm.tokens import encoder, read_tokenizer
from tierline.llm.words import in_slices

SEQUENCE_TOKENS = 2048


def _encoded(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, spaces_matter: bool) -> Iterator[pa.RecordBatch]:
    encode, start, shard = encoder(definition, end_id, spaces_matter).encode_column, 0, TaskContext.get().partitionId()
    for batch in in_slices(batches, "text"):
        ids = encode(batch.column("text"))
        sizes = pc.binary_length(ids).to_numpy() // 4
        starts = start + np.cumsum(sizes) - sizes
        start += int(sizes.sum())
        columns = [batch.column("doc_id"), pa.array([shard] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
        yield pa.record_batch([*columns, ids.cast(pa.binary())], names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])


def shard_offsets(encoded: DataFrame) -> DataFrame:
    """For each ``shard`` the number of tokens in the shards before it.

    The window sees one row per partition of the encoded table.
    """
    totals = encoded.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_offset"))


def pack(docs: DataFrame, definition: str, end_id: int = 1, spaces_matter: bool = True, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens.

    Needs ``doc_id`` and ``text``. ``definition`` is a tokenizer as text (see
    ``tokens.read_tokenizer``); ``end_id`` ends every document, so a NULL or
    empty text is that one id. Repeated rows are packed as often as they occur.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    encode = functools.partial(_encoded, definition=definition, end_id=end_id, spaces_matter=spaces_matter)
    schema = "doc_id long, shard int, shard_start long, n_tokens long, ids binary"
    encoded = scratch.keep(docs.select("doc_id", "text").mapInArrow(encode, schema))
    placed = encoded.join(F.broadcast(shard_offsets(encoded)), "shard").withColumn("place", F.col("shard_offset") + F.col("shard_start"))

    def window(place: Column) -> Column:
        return F.floor(place / length)

    cut = placed.withColumn("sequence_id", F.explode(F.sequence(window(F.col("place")), window(F.col("place") + F.col("n_tokens") - 1))))
    first = F.greatest(F.col("sequence_id") * length - F.col("place"), F.lit(0))
    last = F.least((F.col("sequence_id") + 1) * length - F.col("place"), F.col("n_tokens"))
    pieces = cut.withColumn("start", first).withColumn("length", last - first)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (F.col("place") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
    )


def sequences(pieces: DataFrame, pad_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and ``n_tokens`` without padding.

    A sequence that is not full is padded to ``length``, except where its own
    length is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    whole = pieces.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("n_tokens"))
    padded = F.rpad("ids", 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    is_power = F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0
    return whole.select("sequence_id", F.when(is_power, F.col("ids")).otherwise(padded).alias("ids"), "n_tokens")


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
