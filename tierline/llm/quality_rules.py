"""Quality rules in a short-circuit cascade, in DataFrame functions only.

Some rules compare counts that are there for every document; others search its
text. The cost of each rule and the share of documents it rejects are measured on a
sample. Rules then run in the order of rejections per cost, and a document that one
of them rejects is not searched by the rest.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch

_WORD, _SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words between ASCII white space, as an array."""
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_replace(line, _SPACE, "") != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a window of ``window`` words found twice or more, the first one included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def equal(x: Column, other: Column) -> Column:
            return F.coalesce(x["h"] == other["h"], F.lit(False))

        def again(s: Column) -> Column:
            return F.filter(s, lambda x, k: equal(x, F.get(s, k - 1)) | equal(x, F.get(s, k + 1)))

        starts = _let(placed, lambda s: F.sort_array(F.transform(again(s), lambda x: x["i"])))
        nothing = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
        add = lambda a, i: F.struct((a["n"] + F.least(F.lit(window), i - a["last"])).alias("n"), i.alias("last"))
        return F.aggregate(starts, nothing, add, lambda a: a["n"])

    def counted(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - window)
        hashes = F.transform(at, lambda i: F.xxhash64(*[w[i + j] for j in range(window)]))
        repeats = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
        return F.when(F.size(w) > window, repeats).otherwise(0)

    return _let(words, counted).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document: its text, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        text.alias("text"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, _SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_words(words(text)).alias("n_repeat_words"),
    )


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a document to leave out; it may use any column of the documents."""

    name: str
    rejects: Column


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Sort rules by rejections per second on ``sample``.

    The order changes how long the cascade takes, never what it keeps.
    """
    value = {}
    for rule in rules:
        share = sample.agg(F.avg(F.coalesce(rule.rejects, F.lit(False)).cast("int")).alias("share"))
        share.first()  # compiles the code, so that the second run shows the rule's own cost
        start = time.perf_counter()
        rejected = share.first()["share"] or 0.0
        value[rule.name] = rejected / (time.perf_counter() - start)
    return sorted(rules, key=lambda r: (-value[r.name], r.name))


def passes(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects; a rule is evaluated only if all before it let the document pass."""
    verdict = F.when(F.coalesce(rules[0].rejects, F.lit(False)), False)
    for rule in rules[1:]:
        verdict = verdict.when(F.coalesce(rule.rejects, F.lit(False)), False)
    return verdict.otherwise(True)


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _lines(pattern: str = "") -> Column:
    """Lines of the text with a word in them that start with ``pattern``."""
    return F.regexp_count("text", F.lit(rf"(?m)^{pattern}[^\n]*?[^\x20\x09-\x0D][^\n]*"))


#: Rules on the counts. Besides the base ones: symbols instead of prose, mostly repeated lines, words of implausible length.
COUNT_RULES = {
    "too short": lambda: F.col("n_words") < 50,
    "repeats itself": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated lines": lambda: F.col("n_dup_lines") * 20 > F.col("n_words"),
    "word length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
}

#: Rules that search the text: a fifth of the words without any letter, over 90% of the lines list items, over 30% of
#: the lines cut off with dots.
TEXT_RULES = {
    "no letters": lambda: 100 * F.regexp_count("text", F.lit(r"\p{L}[^\x20\x09-\x0D]*")) < 80 * F.col("n_words"),
    "only a list": lambda: 100 * _lines(r"[ \t]*[-*\u2022][ \t]") > 90 * _lines(),
    "cut off": lambda: 100 * F.regexp_count("text", F.lit(r"(?m)([.]{3}|\u2026)[ \t\r]*$")) > 30 * _lines(),
}


def judge(docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """The counts of every document with ``base_failed`` and ``kept``, the verdict of the cascade.

    Needs ``doc_id`` and ``text``; other columns are left out. A NULL text has no
    words and fails. Repeated rows are judged one by one. The order of the rules
    comes from ``sample_rows`` documents, chosen by a hash of their id.
    """
    counts = text_counts(docs)
    scratch = Scratch(docs.sparkSession, "quality-rules")
    chosen = scratch.keep_small(docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(sample_rows).distinct())  # no texts go to one task
    sample = scratch.keep(text_counts(docs.join(chosen, "doc_id", "left_semi")))
    rules = order_rules(sample, [Rule(name, rejects()) for name, rejects in (COUNT_RULES | TEXT_RULES).items()])
    return counts.withColumn("base_failed", base_failed()).withColumn("kept", passes(rules)).drop("text")


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all ``documents``."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
