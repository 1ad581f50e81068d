"""What document filters remove, in every order in which they could be applied.

A filter that runs first takes the blame for documents that a later one would
remove as well. Documents are therefore counted by the set of filters that they
fail. These few cells give the survivors of every set of active filters, and the
differences between such sets what each filter removes at any step of any order.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch
from tierline.llm.words import in_slices

#: A: fewer than 200 words. B: under half of the words are distinct. C: over 2% of the characters are A-Z.
#: D: holds one of #$%&*|. E: the text of a document with a smaller id.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")

_UPPER = string.ascii_uppercase.encode()
_SYMBOLS = b"#$%&*|"
#: Bytes of a UTF-8 text that do not start a character.
_CONTINUATION = bytes(range(0x80, 0xC0))

_COUNTS = ["documents", "good", "toxic"]
_RESULT = "part string, filter_order string, step int, " + ", ".join(
    f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
)


def failed_by_text(text: bytes) -> int:
    """The filters among A to D that a text fails, as bits."""
    words = text.split()  # at ASCII white space
    capitals = len(text) - len(text.translate(None, _UPPER))
    fails = [
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 2 * len(text.translate(None, _CONTINUATION)),
        len(text.translate(None, _SYMBOLS)) < len(text),
    ]
    return sum(failed << bit for bit, failed in enumerate(fails))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
        fails = pa.array([failed_by_text(t) for t in texts], pa.int32())
        hashes = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        yield pa.record_batch([batch.column("doc_id"), batch.column("part"), fails, hashes], names=["doc_id", "part", "fails", "hash"])


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their source) and ``fails``, the set of filters they fail as bits in the order of ``FILTERS``.

    Returns ``documents`` and how many of them ``labels`` marks as ``good``
    (quality 1) and as ``toxic``. A NULL source is the part of the empty one, and
    a NULL text an empty text. Of documents with equal texts the one with the
    smallest ``doc_id`` (NULL before all others) is the original. Repeated rows
    are copies of the first. A document labelled more than once has every label
    that it got.
    """
    scratch = Scratch(docs.sparkSession, "filter-audit")
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(_judged, "doc_id long, part string, fails int, hash binary")
    marks = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    marked = judged.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")})
    marked = scratch.keep(marked)

    # All but the originals are copies. So the copies are counted without telling each document whether it is one.
    original = F.min(F.struct("doc_id", "part", "fails", "good", "toxic")).alias("first")
    originals = marked.groupBy("hash").agg(original).select("first.*")

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part", "fails").agg(F.count(F.lit(1)).alias("documents"), *[F.sum(c).alias(c) for c in ("good", "toxic")])

    first = scratch.keep(counted(originals))
    copy = F.col("fails").bitwiseOR(F.lit(_COPY)).alias("fails")
    not_copies = first.select("part", copy, *[(-F.col(c)).alias(c) for c in _COUNTS])
    cells = counted(marked).select("part", copy, *_COUNTS).union(not_copies).union(first.select("part", "fails", *_COUNTS))
    return cells.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def survivors(fails: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What survives each set of active filters; row ``s`` is for the filters that are the bits of ``s``.

    ``fails`` and ``counts`` are the cells. The sets follow each other in Gray
    code, so that one filter changes at a time: only the cells that fail it are
    looked at, and each keeps count of the active filters that it fails.
    """
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    active, active_failures, left = 0, np.zeros(len(fails), int), counts.sum(axis=0)
    states[0] = left
    for step in range(1, 1 << filters):
        toggled = step & -step
        active ^= toggled
        affected = fails & toggled != 0
        if active & toggled:
            left = left - counts[affected & (active_failures == 0)].sum(axis=0)
            active_failures[affected] += 1
        else:
            active_failures[affected] -= 1
            left = left + counts[affected & (active_failures == 0)].sum(axis=0)
        states[active] = left
    return states


def _every_order(cells: pd.DataFrame, filters: str) -> pd.DataFrame:
    states = survivors(cells["fails"].to_numpy(), cells[_COUNTS].to_numpy(), len(filters))
    everything = len(states) - 1
    rows, removed_in_all = [], dict.fromkeys(range(len(filters)), 0)
    for order in itertools.permutations(range(len(filters))):
        active = 0
        for step, f in enumerate(order, 1):
            bit = 1 << f
            before, after = states[active], states[active | bit]
            active |= bit
            removed, good, toxic = before - after
            removed_in_all[f] += removed
            redundant = states[0][0] - states[bit][0] - removed
            unique = states[everything ^ bit][0] - states[everything][0]
            rows.append(("".join(filters[i] for i in order), step, after[0], removed, redundant, unique, good, toxic))
    table = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    table["shapley"] = [removed_in_all[filters.index(order[step - 1])] for order, step in zip(table["filter_order"], table["step"])]
    table.insert(0, "part", cells["part"].iloc[0])
    return table


def audit(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of ``filters`` in every part, from the cells of ``failure_cells``.

    ``kept`` documents are left after a step, which ``removed`` others; of those
    that fail its filter, ``redundant`` ones were gone before and
    ``unique_fails`` fail no other. ``good_lost`` and ``toxic_lost`` are those
    removed with such a label. ``shapley`` sums up what the filter removes in all
    orders: divided by their number, it is the filter's fair share.

    The table grows with the factorial of the number of filters. A part is one
    small group: it has at most two cells to the power of that number.
    """
    return cells.groupBy("part").applyInPandas(functools.partial(_every_order, filters=filters), _RESULT)


def filter_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of all five filters in every source of ``documents``."""
    return audit(failure_cells(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))))
