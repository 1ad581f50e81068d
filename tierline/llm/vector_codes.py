"""Vectors compressed to one byte for each part, by codebooks found with few distance evaluations.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry of a codebook. The distances from every part to a few fixed pivots
are computed once. In each round the entries' distances to the same pivots
change, and their differences to a part's distances bound from below how far it
is from each entry. Entries are tried in the order of these bounds, until a bound
exceeds the best distance found. The bounds only save work: distances are compared
as integers, so every part gets its nearest entry.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch
from tierline.llm.vector_search import quantised

PIVOTS = 4
#: Stored distances to pivots are rounded to 32 bits; bounds are lowered by more than that error.
_ROUNDING = 1e-6
_ROWS = 4096
_STORED = "vec_id long, label_key string, vector array<long>, pivot_distances array<float>"


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of every point to every other."""
    return np.sqrt(((points[:, None, :] - others[None, :, :]) ** 2).sum(axis=2))


def choose_pivots(entries: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Entries far from each other: each is the one farthest from all before it."""
    chosen = [0]
    nearest = distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(pivots, len(entries)):
        chosen.append(int(np.argmax(nearest)))
        nearest = np.minimum(nearest, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest entry of every part (the first, if several are), its squared distance, and the distances evaluated."""
    entry_to_pivots = distances(entries, pivots)
    bound = np.abs(to_pivots[:, None, :] - entry_to_pivots[None, :, :]).max(axis=2)
    bound -= _ROUNDING * (1 + to_pivots.max(axis=1, keepdims=True) + entry_to_pivots.max())
    order = np.argsort(bound, axis=1)
    squared_bound = np.maximum(np.take_along_axis(bound, order, axis=1), 0) ** 2

    chosen = np.zeros(len(parts), np.int64)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    searching, evaluated = np.arange(len(parts)), 0
    for rank in range(len(entries)):
        searching = searching[squared_bound[searching, rank] <= best[searching]]
        if not len(searching):
            break
        evaluated += len(searching)
        entry = order[searching, rank]
        found = ((parts[searching] - entries[entry]) ** 2).sum(axis=1)
        closer = (found < best[searching]) | ((found == best[searching]) & (entry < chosen[searching]))
        best[searching[closer]], chosen[searching[closer]] = found[closer], entry[closer]
    return chosen, best, evaluated


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry]`` are integer vectors; ``pivots[part]`` stay as they are while the entries move."""

    entries: np.ndarray
    pivots: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, written in decimals with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def cut(self, vectors: pa.Array) -> np.ndarray:
        parts, _, width = self.entries.shape
        return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, parts, width)

    def assigned(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of a batch of stored vectors, the nearest entry of each, and its squared distance."""
        vectors = self.cut(batch.column("vector"))
        to_pivots = pc.list_flatten(batch.column("pivot_distances")).to_numpy(zero_copy_only=False).reshape(*vectors.shape[:2], -1)
        found = [nearest_entries(vectors[:, p], to_pivots[:, p].astype(float), self.entries[p], self.pivots[p])[:2] for p in range(vectors.shape[1])]
        return vectors, np.stack([chosen for chosen, _ in found], axis=1), np.stack([best for _, best in found], axis=1)


def _in_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def _with_pivot_distances(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch in _in_rows(batches):
        vectors = books.cut(batch.column("vector"))
        to_pivots = np.stack([distances(vectors[:, p], pivots) for p, pivots in enumerate(books.pivots)], axis=1).astype(np.float32)
        row = to_pivots.shape[1] * to_pivots.shape[2]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * row, pa.int32()), pa.array(to_pivots.ravel()))
        yield pa.record_batch([*batch.columns, lists], names=[*batch.schema.names, "pivot_distances"])


def _sums(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """One row for each component of each entry: how many parts of this task it is nearest to, and their sum."""
    parts, entries, width = books.entries.shape
    counts, sums = np.zeros((parts, entries), np.int64), np.zeros(books.entries.shape, np.int64)
    for batch in _in_rows(batches):
        vectors, chosen, _ = books.assigned(batch)
        for p in range(parts):
            counts[p] += np.bincount(chosen[:, p], minlength=entries)
            np.add.at(sums[p], chosen[:, p], vectors[:, p])
    places = pa.array(np.arange(sums.size))
    yield pa.record_batch([places, pa.array(np.repeat(counts.ravel(), width)), pa.array(sums.ravel())], names=["place", "parts", "total"])


def _codes(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch in _in_rows(batches):
        _, chosen, best = books.assigned(batch)
        codes = [bytes(row).hex() for row in chosen.astype(np.uint8)]
        columns = [batch.column("vec_id"), batch.column("label_key"), pa.array(codes, pa.string()), pa.array(best.sum(axis=1))]
        yield pa.record_batch(columns, names=["vec_id", "label_key", "code", "error"])


def _updated(stored: DataFrame, books: Codebooks) -> Codebooks:
    """Move every entry to the mean, rounded down, of the parts nearest to it; one without parts stays."""
    sums = stored.select("vector", "pivot_distances").mapInArrow(functools.partial(_sums, books=books), "place long, parts long, total long")
    entries = books.entries.copy()
    flat = entries.reshape(-1)
    for place, parts, total in sums.groupBy("place").agg(F.sum("parts"), F.sum("total")).collect():  # a row for each component of the codebooks
        if parts:
            flat[place] = total // parts
    return Codebooks(entries, books.pivots)


def compress(vectors: DataFrame, label: Column | None = None, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks to read them with.

    ``vectors`` has ``vec_id`` and ``embedding``, whose components become
    floor(256 * x). The codebooks start as the parts of the vectors with the
    smallest ids (``entries`` of them, at most 256) and are fitted to all vectors
    in ``rounds``. The result has ``vec_id``, ``label_key`` (``label`` as text),
    ``code`` (two hex digits for each part) and ``error``, the squared distance
    between the vector and what its code stands for.

    Vectors without an id or with a NULL or non-finite component take no part,
    nor do those whose length differs from that of the vector with the smallest
    id. Repeated rows count and return as often as they occur; where such ids
    differ in their vectors, the smaller vector comes first. Without any usable
    vector the result and the codebooks are empty. Other columns are left out.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so a codebook has at most 256 entries")
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    key = (F.lit(None) if label is None else label).cast("string").alias("label_key")
    usable = vectors.select("vec_id", key, quantised(F.col("embedding")).alias("vector")).where("vec_id IS NOT NULL AND vector IS NOT NULL")
    by_id = usable.select("vec_id", "vector").orderBy("vec_id", "vector")
    first = by_id.first()
    length = len(first["vector"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == length)
    start = [row["vector"] for row in by_id.where(F.size("vector") == length).limit(entries).collect()]
    books = np.array(start, np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    books = Codebooks(books, np.stack([choose_pivots(b) for b in books]) if start else books)

    empty = vectors.sparkSession.createDataFrame([], "vec_id long, label_key string, code string, error long")
    if not start:
        return empty, books
    stored = scratch.keep(usable.mapInArrow(functools.partial(_with_pivot_distances, books=books), _STORED))
    for _ in range(rounds):
        books = _updated(stored, books)
    return scratch.keep(stored.mapInArrow(functools.partial(_codes, books=books), empty.schema)), books


def vector_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all ``embeddings``, with the error of each label's vectors together."""
    codes, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("label"))
    by_label = codes.groupBy(F.col("label_key").alias("key")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(by_label, F.col("label_key").eqNullSafe(F.col("key")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
