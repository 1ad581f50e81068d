"""Exact, reproducible sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_exact(df: DataFrame, n: int, keys: Sequence[str], seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, the same for the same seed.

    Rows are ranked by a seeded 64-bit hash of ``keys`` (then by the keys, so
    hash collisions still give one order) and the first ``n`` are kept. That is
    a per-task top-``n`` and a merge of at most ``n`` rows per task; nothing is
    fully sorted. Equal rows are counted and numbered first, so each is a draw of
    its own. ``df.sample`` would not give an exact count.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    single = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
    rank = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("_copy"))
    return single.orderBy(rank, *[F.col(k).asc_nulls_first() for k in keys], "_copy").limit(n).select(*columns)
