"""Passages that occur in several documents, by a sparse suffix array.

A full suffix array sorts the text from every word on. This one keeps only the
suffixes that start at a minimiser: of every 26 successive groups of 25 words the
one with the smallest hash. The choice depends on the words alone, so a passage of
50 words keeps the same suffix wherever it stands. Suffixes whose first 25 words
occur in one document only are left out; the rest are sorted by what follows, and
once more by what stands before. Neighbours are compared to the right and to the
left of those words.

The two orders also tell how far any other document can agree on either side. Where
that leaves room for a passage that no neighbour has shown, every group of 50 words
around that key is hashed and looked up in all documents with the key.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch
from tierline.llm.words import hash_words, in_slices, mix, odd_numbers, shingle_hashes

_SUFFIX = "key long, right binary, left binary, doc_id long, position int"
_MATCH = "doc_id long, start int, stop int, other_id long, other_start int"
_UNDECIDED = "key long, position int, reach int, beside int"


def minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the smallest of some ``window`` successive hashes, the first one on a tie."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.concatenate([views[i : i + 8192].argmin(1) + np.arange(i, min(i + 8192, len(views))) for i in range(0, len(views), 8192)]))


def _selected(batches: Iterator[pa.RecordBatch], half: int, window: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        words = hash_words(batch.column("text"))
        groups = shingle_hashes(words, half)
        keys, places, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            own = groups[a : max(a, b - half + 1)]
            at = minimisers(own, window)
            keys.append(own[at])
            places.append(at)
            owners.append(np.full(len(at), i))
        ids = batch.column("doc_id").take(pa.array(np.concatenate(owners)))
        yield pa.record_batch(
            [pa.array(np.concatenate(keys).view(np.int64)), ids, pa.array(np.concatenate(places), pa.int32())], names=["key", "doc_id", "position"]
        )


def _suffixes(batches: Iterator[pa.RecordBatch], half: int) -> Iterator[pa.RecordBatch]:
    """The words on both sides of each position, nearest first, as 32-bit hashes; 0 beyond the text."""
    for batch in in_slices(batches, "text"):
        words = hash_words(batch.column("text"))
        groups = shingle_hashes(words, half)
        short = (words.hashes >> np.uint64(32)).astype(">u4") | np.uint32(1)
        rows: list[tuple] = []
        for i, (doc_id, positions) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("positions").to_pylist())):
            a, b = words.bounds[i], words.bounds[i + 1]
            padded = np.concatenate([np.zeros(half, ">u4"), short[a:b], np.zeros(half, ">u4")])
            for p in positions:
                right, left = padded[p + 2 * half : p + 3 * half], padded[p : p + half][::-1]
                rows.append((int(groups[a + p].view(np.int64)), right.tobytes(), left.tobytes(), doc_id, p))
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int32()]
        yield pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["key", "right", "left", "doc_id", "position"])


def _side_words(suffixes: pa.Table | pa.RecordBatch, half: int) -> list[np.ndarray]:
    """The words to the right and to the left, a row for each suffix."""
    return [np.frombuffer(b"".join(suffixes.column(c).to_pylist()), ">u4").reshape(-1, half) for c in ("right", "left")]


def _run_starts(suffixes: pa.Table) -> np.ndarray:
    """Where the suffixes of another key or document begin."""
    key, doc = (suffixes.column(c).to_numpy() for c in ("key", "doc_id"))
    return np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])])


def _compared(suffixes: pa.Table, half: int, along: int, first: int, last: int) -> pa.Table:
    """Compare each suffix from ``first`` to before ``last`` with the nearest one of another document before and after it.

    ``along`` is the side by which they are sorted: 0 right, 1 left. Besides the
    matches, the result has a row for each suffix that may have more: ``reach``
    is the most words that any other document shares on the sorted side, and
    ``beside`` what the neighbour with that many shares on the other side. A
    neighbour in another partition is not seen; it may share all words.
    """
    key, doc = (suffixes.column(c).to_numpy() for c in ("key", "doc_id"))
    position, n = suffixes.column("position").to_numpy(), len(suffixes)
    sides = _side_words(suffixes, half)
    room = [np.count_nonzero(words, axis=1) for words in sides]
    starts, own = _run_starts(suffixes), np.arange(first, last)
    run = np.searchsorted(starts, np.arange(n), "right")
    before, after = starts[run - 1] - 1, np.r_[starts, n][run]
    found, reach, beside = [], np.full(n, -1), np.full(n, -1)
    for other in (before, after):
        inside = (other >= 0) & (other < n)
        i = own[inside[own]]
        i = i[key[i] == key[other[i]]]
        j, shared = other[i], []
        for words in sides:
            differs = (words[i] != words[j]) | (words[i] == 0)
            shared.append(np.where(differs.any(1), differs.argmax(1), half))
        far, near = np.where(inside, -1, room[along]), np.full(n, -1)
        far[i], near[i] = shared[along], shared[1 - along]
        better = (far > reach) | ((far == reach) & (near > beside))
        reach, beside = np.where(better, far, reach), np.where(better, near, beside)
        long = sum(shared) >= half
        i, j, right, left = i[long], j[long], shared[0][long], shared[1][long]
        found.append((doc[i], position[i] - left, position[i] + half + right, doc[j], position[j] - left))
    matches = pa.table([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*found), _COLUMNS)], names=_COLUMNS.names[:5])
    more = own[((reach + room[1 - along] >= half) & (beside < room[1 - along]))[own]]
    undecided = [pa.array(c[more], _COLUMNS.field(name).type) for name, c in (("doc_id", doc), ("key", key), ("position", position), ("reach", reach), ("beside", beside))]
    return pa.concat_tables([matches, pa.table(undecided, names=["doc_id", *_COLUMNS.names[5:]])], promote_options="default")


def _neighbours(batches: Iterator[pa.RecordBatch], half: int, along: int) -> Iterator[pa.RecordBatch]:
    """Compare sorted suffixes as they come in.

    Only the last run, the suffixes of one key and document, waits for the row
    after it, together with the row before it. So memory does not grow with the partition.
    """
    waiting: list[pa.RecordBatch] = []
    first = 0  # 1 when the row before the waiting run is kept too
    for batch in batches:
        if not batch.num_rows:
            continue
        before = [waiting[-1].slice(waiting[-1].num_rows - 1)] if waiting else []
        waiting.append(batch)
        if before and len(_run_starts(pa.Table.from_batches([*before, batch]))) == 1:
            continue  # the waiting run goes on
        suffixes = pa.Table.from_batches(waiting)
        last = int(_run_starts(suffixes)[-1])
        if last > first:
            yield from _compared(suffixes.slice(0, last + 1), half, along, first, last).combine_chunks().to_batches()
            first = 1
        waiting = suffixes.slice(max(last - 1, 0)).combine_chunks().to_batches()
    if waiting:
        suffixes = pa.Table.from_batches(waiting)
        yield from _compared(suffixes, half, along, first, len(suffixes)).combine_chunks().to_batches()


_COLUMNS = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int32()), ("stop", pa.int32()), ("other_id", pa.int64()), ("other_start", pa.int32())]
    + [("key", pa.int64()), ("position", pa.int32()), ("reach", pa.int32()), ("beside", pa.int32())]
)


def _windows(batches: Iterator[pa.RecordBatch], half: int) -> Iterator[pa.RecordBatch]:
    """A hash of each group of ``2 * half`` words that contains the words of the key."""
    weights = odd_numbers(half, 23), odd_numbers(half, 29)
    taken = np.arange(half + 1)  # words from the left; the others come from the right
    for batch in batches:
        if not batch.num_rows:
            continue
        sides = _side_words(batch, half)
        right, left = (np.pad(np.cumsum(words * w, axis=1, dtype=np.uint64), ((0, 0), (1, 0))) for words, w in zip(sides, weights))
        room = [np.count_nonzero(words, axis=1)[:, None] for words in sides]
        key = batch.column("key").to_numpy().view(np.uint64)[:, None]
        hashes = mix(mix(left + key) + right[:, ::-1] + taken.astype(np.uint64))
        i, o = np.nonzero((taken <= room[1]) & (half - taken <= room[0]))
        start = batch.column("position").to_numpy()[i] - o
        yield pa.record_batch(
            [pa.array(hashes[i, o].view(np.int64)), batch.column("doc_id").take(pa.array(i)), pa.array(start, pa.int32())], names=["window", "doc_id", "start"]
        )


def _hidden_matches(suffixes: DataFrame, by_right: DataFrame, by_left: DataFrame, half: int, scratch: Scratch) -> DataFrame:
    """Matches of exactly ``2 * half`` words for all keys where the neighbours leave some undecided."""
    place = ["key", "doc_id", "position"]
    right, left = (
        side.where("key IS NOT NULL").select(*place, F.col("reach").alias(name), F.col("beside").alias(f"{name}_beside"))
        for side, name in ((by_right, "right"), (by_left, "left"))
    )
    # The best neighbour of each order shows a range of windows; together they may show all that are possible.
    shown = f"right + right_beside >= {half} AND left + left_beside >= {half} AND right_beside + left_beside >= {half - 1}"
    undecided = right.join(left, place).where(f"right + left >= {half} AND NOT ({shown})")
    keys = scratch.keep_small(undecided.select("key").distinct())
    windows = suffixes.join(keys, "key", "left_semi").mapInArrow(functools.partial(_windows, half=half), "window long, doc_id long, start int")
    place = F.struct("doc_id", "start")
    shared = scratch.keep(windows.groupBy("window").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low.doc_id <> high.doc_id"))
    other = F.when(F.col("doc_id") == F.col("low.doc_id"), F.col("high")).otherwise(F.col("low"))
    found = windows.join(shared, "window").select("doc_id", "start", (F.col("start") + 2 * half).alias("stop"), other.alias("other"))
    return found.select("doc_id", "start", "stop", F.col("other.doc_id").alias("other_id"), F.col("other.start").alias("other_start"))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every passage of at least ``min_words`` words that another document has too.

    Words are split at white space, A-Z and a-z are the same. Returns
    ``doc_id``, ``start_word``, ``n_words``, and one of the documents that share
    it (``other_id``, ``other_start``). Overlapping passages of a document are
    joined. Each document with such a passage has a row, the first one
    included. Rows without an id or text take no part, and rows that repeat an
    id are one document, compared with others only. ``min_words`` must be even.
    """
    if min_words % 2:
        raise ValueError("min_words must be even: a passage is found by one half of its words")
    half = min_words // 2
    scratch = Scratch(docs.sparkSession, "repeated-passages")
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    select = functools.partial(_selected, half=half, window=min_words - half + 1)
    chosen = scratch.keep(texts.mapInArrow(select, "key long, doc_id long, position int"))
    shared = chosen.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high").select("key")
    # Kept, so that the join has a shuffle of its own, in which Spark splits a very frequent key over several tasks.
    shared = scratch.keep(shared)
    places = chosen.join(shared, "key").groupBy("doc_id").agg(F.collect_set("position").alias("positions"))
    places = scratch.keep(places)

    suffixes = texts.join(places, "doc_id").mapInArrow(functools.partial(_suffixes, half=half), _SUFFIX)
    suffixes = scratch.keep(suffixes)
    compared = []
    for along, order in enumerate((["key", "right", "left", "doc_id", "position"], ["key", "left", "right", "doc_id", "position"])):
        compare = functools.partial(_neighbours, half=half, along=along)
        compared.append(scratch.keep(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, f"{_MATCH}, {_UNDECIDED}")))
    shown = compared[0].union(compared[1]).where("key IS NULL").select("doc_id", "start", "stop", "other_id", "other_start")
    matches = shown.union(_hidden_matches(suffixes, *compared, half, scratch))

    in_order = Window.partitionBy("doc_id").orderBy("start", "stop", "other_id", "other_start")
    reach = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = matches.withColumn("new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    passages = opened.withColumn("passage", F.sum("new").over(in_order)).groupBy("doc_id", "passage")
    joined = passages.agg(F.min("start").alias("start_word"), F.max("stop").alias("stop"), F.min(F.struct("start", "other_id", "other_start")).alias("first"))
    return joined.select("doc_id", "start_word", (F.col("stop") - F.col("start_word")).alias("n_words"), "first.other_id", "first.other_start")


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several ``documents`` share."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
