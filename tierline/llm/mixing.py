"""Mix sources to target weights by entropy balancing.

Of all ways to give each document a rate so that every source reaches its
target number of words, entropy balancing picks the one closest to the corpus
as it is. The rates are exponentials of a dual variable for each source, found
by Newton steps on the convex dual. Rates are then rounded to whole copies so
that the words taken from a source stay near its target.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch
from tierline.operators.ordering import with_positions

_NEWTON_STEPS = 80
_ROUNDED_TOGETHER = 20_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(sources: DataFrame, total: Column, max_repeats: float, scratch: Scratch) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The total is shared by weight. Where a share exceeds ``max_repeats`` times
    the source's size it stops there, and the excess goes to the others by
    weight, until no share is above. Every round is one small aggregate.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    budget = float(sources.agg(total.cast("double")).first()[0] or 0)
    shared = sources.withColumn("full", F.lit(False))
    while True:
        left = shared.agg(
            F.coalesce(F.sum(F.when(F.col("full"), cap)), F.lit(0.0)).alias("given"),
            F.sum(F.when(~F.col("full"), F.col("weight"))).alias("weight"),
        ).first()
        level = (budget - left["given"]) / left["weight"] if left["weight"] else 0.0
        above = F.col("full") | (F.col("weight") * F.lit(level) > cap)
        if shared.where(above & ~F.col("full")).isEmpty():
            return shared.withColumn("target", F.when(F.col("full"), cap).otherwise(F.col("weight") * F.lit(level))).drop("full")
        shared = scratch.keep(shared.withColumn("full", above))


def balanced_rate(size: Column, target: Column) -> Column:
    """The rate exp(x) at which ``size`` words give ``target``, by Newton steps on the dual.

    The dual of one source is size * exp(x) - target * x. Its Newton step is
    x + target / (size * exp(x)) - 1; steps upwards are cut to 1, so it converges
    from 0 for every ratio.
    """

    def step(x: Column, _: Column) -> Column:
        return x + F.least(target / (size * F.exp(x)) - 1, F.lit(1.0))

    solved = F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)), F.lit(0.0), step))
    return F.when((size > 0) & (target > 0), solved).otherwise(0.0)


def _rounded(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the documents of one group, largest first, each rounded towards what is still owed."""
    group = group.sort_values(["size", "order"], ascending=[False, True], kind="stable")
    owed, copies = 0.0, []
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
        low = int(rate)
        owed += (rate - low) * size
        extra = rate > low and size > 0 and owed >= size / 2
        owed -= size * extra
        copies.append(low + extra)
    return group.assign(copies=copies)[["row", "copies"]]


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), volume: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Decide how often each document enters the mix.

    Needs ``doc_id``, ``text`` and ``source``. Sources in code-point order, a
    NULL source last, get ``weights`` in turn and share ``volume`` times the
    words of all documents; a source is repeated at most ``max_repeats`` times.

    Returns for every row ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's), ``copies`` and ``taken`` (words,
    repeats counted). The choice depends on ids and sizes only, so reruns
    agree. A document without words counts as size 0 and has no copies.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = scratch.keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    per_source = scratch.keep(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")))
    placed = with_positions(per_source, [F.col("source").asc_nulls_last()], "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = scratch.keep(placed.withColumn("weight", F.element_at(cycle, ((F.col("place") - 1) % len(weights) + 1).cast("int"))))
    shares = capped_shares(weighted, F.sum("source_size") * F.lit(float(volume)), max_repeats, scratch)
    exact = balanced_rate(F.col("source_size").cast("double"), F.col("target"))
    near = F.round(exact)  # a whole rate, but for the last bits
    rates = scratch.keep_small(
        shares.select(
            F.col("source").alias("of"),
            "source_size",
            "target",
            F.when(F.abs(exact - near) < 1e-9, near).otherwise(exact).alias("rate"),
            F.ceil(F.col("rows") / _ROUNDED_TOGETHER).alias("groups"),
        )
    )
    order = F.xxhash64("doc_id", "size")
    rated = sized.join(rates, sized.source.eqNullSafe(rates.of)).drop("of")
    rated = scratch.keep(rated.withColumn("order", order).withColumn("row", F.monotonically_increasing_id()))
    # A large source is rounded in many groups, none of which gets much larger than the others.
    to_round = rated.select("row", "size", "rate", "order", F.col("source").alias("s"), F.pmod("order", "groups").alias("part"))
    copies = to_round.groupBy("s", "part").applyInPandas(_rounded, "row long, copies int")
    return rated.join(copies, "row").select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Every row of ``docs`` as often as ``mix_sources`` decided.

    Rows that repeat an id share its copies evenly, rounded up.
    """
    share = F.ceil(F.sum("copies") / F.count(F.lit(1))).cast("int").alias("copies")
    copies = Scratch(docs.sparkSession, "mixing").keep_small(mix.groupBy(F.col("doc_id").alias("of")).agg(share).where("copies > 0"))
    rows = docs.select(F.struct("*").alias("document"))  # apart from the columns needed here, whatever they are called
    repeated = rows.join(copies, F.col("document.doc_id").eqNullSafe(F.col("of")))
    return repeated.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``: sources weigh 3, 1 and 2 in turn and share 150% of all words."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )
