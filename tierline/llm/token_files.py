"""Token ids of a corpus as ORC files in document order.

ORC stores the ids run-length encoded in stripes, with a row index and a Bloom
filter on ``doc_id``, so a reader can work on stripes in parallel and skip those
that cannot hold a document it looks for.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.packing import shard_offsets
from tierline.llm.tokens import encoder, read_tokenizer
from tierline.llm.words import in_slices
from tierline.session import new_run_dir

_ORC = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"


def _encoded(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, spaces_matter: bool) -> Iterator[pa.RecordBatch]:
    encode, start, shard = encoder(definition, end_id, spaces_matter).encode_column, 0, TaskContext.get().partitionId()
    for batch in in_slices(batches, "text"):
        ids = encode(batch.column("text"))
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64) // 4
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(data, np.int32, bounds[-1])))
        starts, sizes = start + bounds[:-1], np.diff(bounds)
        start += int(bounds[-1])
        columns = [batch.column("doc_id"), pa.array([shard] * len(ids), pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())]
        yield pa.record_batch([*columns, lists], names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 1, spaces_matter: bool = False) -> None:
    """Encode every document and write the ids to ORC files under ``path``, which must not exist.

    Rows are in ascending ``doc_id`` order within and across files (``shard``
    numbers the files in that order): NULL first, repeated ids by text.
    ``end_id`` ends every document; a NULL or empty text is that one id.
    ``shard_start`` counts the tokens before a document in its file.
    """
    by_id = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*by_id).sortWithinPartitions(*by_id)
    encode = functools.partial(_encoded, definition=definition, end_id=end_id, spaces_matter=spaces_matter)
    ordered.mapInArrow(encode, SCHEMA).write.options(**_ORC).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files`` with ``start``, the tokens of all documents before."""
    stored = spark.read.schema(SCHEMA).orc(path)
    offsets = F.broadcast(shard_offsets(stored))  # a row for each file
    return stored.join(offsets, "shard").select("doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids, bounds = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = pa.array(np.diff(bounds), pa.int64())
        yield pa.record_batch([batch.column("doc_id"), batch.column("start"), sizes, pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents``, read the files back and return each document's place and checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_tokenizer("word_bpe_49k.json"))
    stored = read_token_files(spark, path).select("doc_id", "start", "ids")
    return stored.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
