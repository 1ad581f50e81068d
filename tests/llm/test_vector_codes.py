"""Vector codes against codebooks fitted without any shortcut, and the bounds that save evaluations."""

import hashlib
import math

import numpy as np
import pytest

from pyspark.sql import functions as F
from tierline.llm import vector_codes
from tierline.llm.vector_codes import choose_pivots, distances, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def brute_force(rows, parts, entries, rounds):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort()
    cut = np.array([v for _, v in usable]).reshape(len(usable), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def assign():
        squared = ((cut[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return squared.argmin(axis=2), squared.min(axis=2).sum(axis=1)  # argmin takes the first of equals

    for _ in range(rounds):
        chosen, _ = assign()
        for p in range(parts):
            for e in set(chosen[:, p]):
                mine = cut[chosen[:, p] == e, p]
                books[p, e] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    chosen, errors = assign()
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return sorted((i, "".join(f"{c:02x}" for c in row), int(e)) for (i, _), row, e in zip(usable, chosen, errors)), digest


def test_codes_equal_brute_force(spark):
    r = np.random.default_rng(5)
    vectors = r.normal(0, 0.1, (700, 16)).round(2)  # rounded, so that distances tie
    rows = [(int(i), v.tolist(), int(i) % 3, "", "") for i, v in zip(r.permutation(700) - 30, vectors)]
    rows += [(900 + i, vectors[5].tolist(), None, "", "") for i in range(300)]
    rows += [(-99, None, 1, "", ""), (-98, [None] * 16, 1, "", ""), (-97, [math.nan] * 16, 1, "", ""), (-96, [math.inf] * 16, 1, "", "")]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("label"), parts=4, entries=32)
    want, digest = brute_force(rows, 4, 32, 2)
    assert sorted((c.vec_id, c.code, c.error) for c in codes.collect()) == want and books.digest() == digest


def test_bounds_save_evaluations_and_ties_go_to_the_first_entry():
    r = np.random.default_rng(2)
    parts, entries = r.integers(-60, 60, (2000, 4)), r.integers(-60, 60, (64, 4))
    entries[40] = entries[7]
    pivots = choose_pivots(entries)
    chosen, best, evaluated = nearest_entries(parts, distances(parts, pivots), entries, pivots)
    squared = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (chosen == squared.argmin(axis=1)).all() and (best == squared.min(axis=1)).all()
    assert evaluated < squared.size / 5


def test_few_vectors_repeated_ids_and_other_lengths(spark):
    rows = [(1, [0.5] * 4, 1, "", ""), (1, [0.5] * 4, 1, "", ""), (None, [0.1] * 4, 1, "", ""), (2, [0.25] * 8, 1, "", "")]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=4)
    assert [tuple(c) for c in codes.collect()] == [(1, None, "00000000", 0)] * 2 and books.entries.shape == (4, 2, 1)
    codes, books = vector_codes.compress(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.digest() == hashlib.sha256(b"").hexdigest()
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 6, 1, "", "")], SCHEMA), parts=4)
