"""License notices in texts, also with small errors.

A notice that occurs with at most k edits holds at least one of any k + 1 parts
of it unchanged. So each notice is cut into k + 1 seeds, plain searches for the
seeds find all places where it can stand, and a regular expression with bounded
errors decides there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tierline.llm.words import in_slices


@dataclass(frozen=True)
class Notice:
    """Words of a notice, in lower case with single spaces; ``errors`` is the number of edits allowed."""

    label: str
    words: str
    errors: int
    base: bool = False


NOTICES = (
    Notice("mit", "under the mit license", 1, base=True),
    Notice("apache-2", "apache license version 2", 2, base=True),
    Notice("cc-by-nc", "cc by nc", 0, base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("gpl", "gnu general public license", 2),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
    Notice("mpl", "mozilla public license", 2),
    Notice("cc-by-nc", "creative commons attribution noncommercial", 3),
    Notice("all-rights-reserved", "all rights reserved", 1),
)

#: Another number names another version, so numbers take no edits.
_NUMBER = regex.compile(rb"[0-9]+")

_CODES = np.arange(256)
_IN_WORD = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)
_LOWER = np.where((_CODES >= 0x41) & (_CODES <= 0x5A), _CODES + 32, _CODES)
#: Lower-cases A-Z and turns every byte outside of words into a space.
_TO_WORDS = np.where(_IN_WORD[_LOWER], _LOWER, 0x20).astype(np.uint8).tobytes()


def seeds(notice: Notice) -> list[tuple[int, bytes]]:
    """The notice cut into one part more than it may have errors, with each part's place."""
    text, parts = notice.words.encode(), notice.errors + 1
    cuts = [len(text) * i // parts for i in range(parts + 1)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeFinder:
    """Finds notices in texts given as words between single spaces."""

    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self._notices = [(n, n.words.encode(), seeds(n), self._pattern(n)) for n in notices]

    @staticmethod
    def _pattern(notice: Notice) -> regex.Pattern:
        return regex.compile(rb"(?b)(?<= )(?:%b){e<=%d}(?= )" % (notice.words.encode(), notice.errors))

    def find(self, text: bytes) -> list[tuple[int, int, int, Notice]]:
        """All finds as (start, end, errors, notice); ``text`` begins and ends with a space."""
        found = {}
        for notice, words, parts, pattern in self._notices:
            looked_to = -1
            for place in sorted({at - offset for offset, seed in parts for at in _places(text, seed)}):
                a, b = place, place + len(words)
                if text[a:b] == words and text[a - 1 : a] == text[b : b + 1] == b" ":
                    found[a, notice] = (b, 0)
                elif notice.errors and place > looked_to:
                    slack = notice.errors + 1
                    for m in pattern.finditer(text, max(0, a - slack), min(len(text), b + 2 * slack)):
                        if _NUMBER.findall(m.group()) == _NUMBER.findall(words):
                            found.setdefault((m.start(), notice), (m.end(), sum(m.fuzzy_counts)))
                    looked_to = place + notice.errors
        return sorted(((a, b, errors, notice) for (a, notice), (b, errors) in found.items()), key=lambda f: (f[0], f[1], f[3].label))


def _places(text: bytes, seed: bytes) -> Iterator[int]:
    at = text.find(seed)
    while at >= 0:
        yield at
        at = text.find(seed, at + 1)


_SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, spans array<struct<label:string,first_word:long,n_words:long,errors:int>>"
)
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int32())]))


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = NoticeFinder()
    for batch in in_slices(batches, "text"):
        rows = []
        for text in batch.column("text").to_pylist():
            words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
            joined = b" " + b" ".join(words) + b" "
            found = [(joined.count(b" ", 0, a) - 1, joined.count(b" ", a, b) + 1, e, n) for a, b, e, n in finder.find(joined)]
            base = [f for f in found if f[3].base and f[2] == 0]
            rows.append(
                (
                    len(words),
                    len(base),
                    min((f[0] for f in base), default=None),
                    max((f[0] for f in base), default=None),
                    ",".join(sorted({f[3].label for f in base})),
                    ",".join(sorted({f[3].label for f in found})),
                    max((1 - f[2] / (2 * f[3].errors + 1) for f in found), default=0.0),
                    [{"label": f[3].label, "first_word": f[0], "n_words": f[1], "errors": f[2]} for f in found],
                )
            )
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _SPANS]
        columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
        yield pa.record_batch([batch.column("doc_id"), *columns], names=names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices of every document (``doc_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters. Returns
    ``n_words``; of the exact base notices their number ``n_base``, the smallest
    and largest word they start at (NULL without any) and ``base_labels``;
    ``labels`` of all finds, ``score`` (1 for an exact find, less with errors, 0
    for none) and the finds as ``spans``. A NULL text has no words, and repeated
    rows are scanned one by one.
    """
    return docs.select("doc_id", "text").mapInArrow(_scanned, _SCHEMA)


def licenses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("spans")
