"""Per-key selection and contiguous sharding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.operators.ordering import with_positions


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """The row with the greatest ``order_by`` tuple for each key.

    ``order_by`` must make rows of a key distinct (a tie-breaker is required).
    Select only the needed columns first: every other column is carried.
    Written as an aggregate (``max_by`` over a struct), so a key with many
    rows is reduced on the map side before the shuffle rather than sorted in
    one task as a window would.
    """
    data = df.dropna(subset=list(keys)) if drop_null_keys else df
    others = [c for c in df.columns if c not in keys]
    picked = data.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order_by)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.`{c}`").alias(c) for c in others])


def shard_of(position: Column, n: Column, k: int) -> Column:
    """Zero-based shard of zero-based ``position`` when ``n`` rows are cut into ``k`` near-equal shards.

    With ``q = n div k`` and ``r = n mod k`` the first ``r`` shards hold
    ``q + 1`` rows and the others ``q``.
    """
    q = F.floor(n / F.lit(k)).cast("bigint")
    r = (n % F.lit(k)).cast("bigint")
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1))).otherwise(r + F.floor((position - big) / F.greatest(q, F.lit(1)))).cast("int")


def assign_shards(df: DataFrame, order_by: Sequence[Column], shards: int, per_batch: int) -> DataFrame:
    """Cut rows, in ``order_by`` order, into contiguous near-equal shards grouped into batches.

    Adds ``shard`` (0-based) and ``batch_id`` (``shard div per_batch + 1``).
    Positions come from a distributed global numbering, never from a
    single-partition window.
    """
    numbered = with_positions(df, order_by, "_pos")
    # total row count as a scalar subquery: one small aggregate, no join
    n = numbered.agg(F.count(F.lit(1))).scalar()
    shard = shard_of(F.col("_pos") - 1, n, shards)
    return numbered.withColumn("shard", shard).withColumn("batch_id", (F.floor(F.col("shard") / per_batch) + 1).cast("int")).drop("_pos")
