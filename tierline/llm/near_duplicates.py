"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Every permutation of the shingle hashes gives two signature values, its minimum
and its maximum, so 64 permutations give 128 values. Bands of four values find
candidates; two documents with a similarity of 0.75 share a band except in about
5 of a million cases. Every link is then confirmed on the full sets.

Copies cost little: documents with equal sets are collapsed before any pair is
made, and documents that are already known to belong together are never compared.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.components import connected_components
from tierline.llm.scratch import Scratch
from tierline.llm.words import Words, hash_words, in_slices, mix, odd_numbers, shingle_hashes

SHINGLE_WORDS = 5
PERMUTATIONS = 64
BAND_VALUES = 4
_CHUNK = 2048
_BLOCK_DOCUMENTS = 1500


def shingle_sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted.

    A text with fewer than ``k`` words has its whole sequence as the only
    shingle; a text without words has none.
    """
    shingles = shingle_hashes(words, k)
    weights = odd_numbers(k, 13)
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= k:
            yield np.unique(shingles[a : b - k + 1])
        elif b > a:
            yield mix(np.array([(words.hashes[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)]))
        else:
            yield np.empty(0, np.uint64)


def min_max_signature(shingles: np.ndarray, multipliers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest value of a non-empty set under each permutation."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(multipliers), np.uint64)
    for i in range(0, len(shingles), _CHUNK):
        values = multipliers[:, None] * shingles[None, i : i + _CHUNK]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return low, high


def band_keys(low: np.ndarray, high: np.ndarray, band_values: int) -> np.ndarray:
    """One key for each band: half of its values are minima, half maxima of other permutations."""
    half = band_values // 2
    values = np.concatenate([low.reshape(-1, half), np.roll(high, half).reshape(-1, half)], axis=1)
    bands = np.arange(len(values), dtype=np.uint64)
    return mix((mix(values) * odd_numbers(band_values, 17)).sum(axis=1, dtype=np.uint64) + bands)


def _signatures(batches: Iterator[pa.RecordBatch], k: int, permutations: int, band_values: int) -> Iterator[pa.RecordBatch]:
    multipliers = odd_numbers(permutations, 19)
    for batch in in_slices(batches, "text"):
        sizes, sums, checks, keys = [], [], [], []
        for s in shingle_sets(hash_words(batch.column("text")), k):
            sizes.append(len(s))
            sums.append(s.sum(dtype=np.uint64))
            checks.append(mix(s + np.uint64(1)).sum(dtype=np.uint64))
            keys.append(band_keys(*min_max_signature(s, multipliers), band_values).view(np.int64) if len(s) else None)
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(sums, np.uint64).view(np.int64)),
                pa.array(np.array(checks, np.uint64).view(np.int64)),
                pa.array(keys, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_sum", "set_check", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        sets = [s.view(np.int64) for s in shingle_sets(hash_words(batch.column("text")), k)]
        yield pa.record_batch([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = SHINGLE_WORDS,
    permutations: int = PERMUTATIONS,
    band_values: int = BAND_VALUES,
) -> DataFrame:
    """Group the documents whose shingle sets have at least ``similarity`` in common.

    Needs columns ``doc_id`` and ``text``; others are ignored. Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links
    lead to, itself included) and ``kept`` (true for that document) for every row.

    A text without words is linked with nothing. Rows that repeat a ``doc_id``
    are one document: what one of them is linked with, all are. A row with a
    NULL ``doc_id`` cannot be named by a link; it stands alone, with a NULL
    ``component_id``, and is kept.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    signatures = scratch.keep(
        docs.select("doc_id", "text").mapInArrow(
            functools.partial(_signatures, k=shingle_words, permutations=permutations, band_values=band_values),
            "doc_id long, n_shingles long, set_sum long, set_check long, bands array<long>",
        )
    )
    same_set = ["n_shingles", "set_sum", "set_check"]
    linkable = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    first = scratch.keep(linkable.groupBy(same_set).agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(*same_set, "first.*"))
    copies = linkable.select("doc_id", *same_set).join(first.select(F.col("doc_id").alias("of"), *same_set), same_set).where("doc_id <> of")
    links = scratch.keep(copies.select(F.col("doc_id").alias("a"), F.col("of").alias("b")))

    in_band = first.select("doc_id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("doc_id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = scratch.keep(in_band.join(shared.select("band", "centre"), "band"))
    involved = scratch.keep_small(members.select("doc_id").distinct())
    sets = scratch.keep(
        docs.select("doc_id", "text")
        .join(involved, "doc_id", "left_semi")
        .mapInArrow(functools.partial(_full_sets, k=shingle_words), "doc_id long, shingles array<long>")
    )

    # First each document against the centre that it shares most bands with: this joins up
    # nearly all of a group of copies at one comparison each.
    votes = members.where("doc_id <> centre").groupBy("doc_id", "centre").agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("doc_id").agg(F.max(F.struct("n", (-F.col("centre")).alias("c"))).alias("best"))
    tried = best.select(F.col("doc_id").alias("a"), (-F.col("best.c")).alias("b"))
    links = links.union(scratch.keep(_confirmed(tried, sets, similarity)))
    labels = connected_components(links, scratch)

    # Then all that still share a band across components.
    more = scratch.keep(_links_across(members, labels, sets, similarity, scratch))
    if not more.isEmpty():
        labels = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more), scratch)

    component = F.coalesce("component", "doc_id")
    return signatures.join(labels, signatures.doc_id == labels.node, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps: one document of each group."""
    dropped = Scratch(docs.sparkSession, "near-duplicates").keep_small(groups.where("NOT kept").select("doc_id").distinct())
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the one with the smallest ``doc_id``.

    Rows are told apart by a stored key, so a group whose rows repeat a
    ``doc_id`` or have none also keeps a single row.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.keep(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("doc_id")))
    own_ids = rows.select("doc_id", F.col("document.doc_id").alias("own_id"))
    texts = rows.select("doc_id", F.col("document.text").alias("text"))
    groups = scratch.keep(near_duplicates(texts).select("doc_id", "component_id").join(own_ids, "doc_id"))
    smallest = groups.groupBy("component_id").agg(F.min(F.struct(F.col("own_id").isNull().alias("unnamed"), "own_id", "doc_id")).alias("first"))
    marked = groups.join(smallest.select("first.doc_id", F.lit(True).alias("first")), "doc_id", "left")
    left = drop_near_duplicates(rows, marked.select("doc_id", F.col("first").isNotNull().alias("kept")))
    return left.select("document.*")


def _links_across(members: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Links ``a``, ``b`` between components, at least one for each two that documents sharing a band connect.

    Many documents can share a band only because they hold the same passage. Most
    of those drop out first: a document with too many shingles that no other
    open document has cannot be similar enough to any. The rest are compared
    in clusters, large ones in blocks, by the shingles they have in common.
    """
    labelled = members.join(labels, members.doc_id == labels.node, "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    open_members = scratch.keep(labelled.join(mixed.select("band"), "band"))
    open_ids = scratch.keep_small(open_members.select("doc_id", "component").distinct())
    open_sets = sets.join(open_ids, "doc_id")

    owners = open_sets.select("doc_id", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    alone = owners.where("n = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone"))
    able = F.size("shingles") - F.coalesce("alone", F.lit(0)) >= F.size("shingles") * F.lit(similarity)
    able_sets = scratch.keep(open_sets.join(alone, "doc_id", "left").where(able).select("doc_id", "component", "shingles"))

    near = open_members.select("band", "doc_id").join(scratch.keep_small(able_sets.select("doc_id").distinct()), "doc_id")
    centres = near.groupBy("band").agg(F.min("doc_id").alias("b")).join(near, "band").select(F.col("doc_id").alias("a"), "b")
    clusters = connected_components(centres, scratch).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / _BLOCK_DOCUMENTS).cast("int").alias("blocks")).join(clusters, "cluster")
    placed = able_sets.join(sizes, "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    compare = functools.partial(_linked_components, similarity=similarity)
    return cells.select("cluster", "low", "high", "doc_id", "component", "shingles").groupBy("cluster", "low", "high").applyInPandas(compare, "a long, b long")


def _linked_components(documents: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Similar documents of different components, one pair for any two components at most.

    Similar sets share one of their rarest shingles, so only documents that do
    are compared in full.
    """
    ids, sets = documents["doc_id"].to_numpy(), list(documents["shingles"])
    component = np.unique(documents["component"].to_numpy(), return_inverse=True)[1]
    links = []
    if component.any():
        sizes = np.array([len(s) for s in sets])
        codes, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
        holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
        ends = np.cumsum(spread)
        own = np.split(codes, np.cumsum(sizes)[:-1])
        for i in np.flatnonzero(component != np.bincount(component).argmax()):
            rare = own[i][np.argsort(spread[own[i]], kind="stable")][: sizes[i] - math.ceil(similarity * sizes[i] - 1e-9) + 1]
            rare = rare[spread[rare] > 1]
            near = np.unique(np.concatenate([holders[ends[c] - spread[c] : ends[c]] for c in rare])) if len(rare) else rare
            near = near[component[near] != component[i]]
            if len(near):
                common = np.bincount(np.concatenate([holders[ends[c] - spread[c] : ends[c]] for c in own[i]]), minlength=len(sets))[near]
                for j in near[common >= similarity * (sizes[near] + sizes[i] - common) - 1e-9]:
                    if component[j] != component[i]:
                        links.append((ids[i], ids[j]))
                        component[component == component[j]] = component[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    both = F.size("left") + F.size("right") - common
    percent = math.ceil(similarity * 10_000) / 100
    return pairs.join(left, "a").join(right, "b").where(100 * common >= percent * both).select("a", "b")


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
