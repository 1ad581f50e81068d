"""Secrets in texts: fixed patterns, and a character network for what they miss.

The patterns find assigned passwords and tokens, access keys and long hex
strings. Other secrets are random runs of key characters behind names that no list
foresees. A small convolutional network tells them from words, dates and numbers: it
reads every such run with the text around it. It learns from the patterns' finds
and the other runs of the documents, and from secrets and ordinary runs generated
in varied surroundings, so it also knows what the documents hold too few of. The
threshold finds a stated share of the secrets that the network has not seen.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch
from tierline.llm.words import in_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run of hex digits counts from 32 on; shorter runs need not be looked at one by one.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "model")
#: Runs of 8 key characters or more with a digit among them, and any of 16 or more.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?:(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{8,}|[A-Za-z0-9+/_=-]{16,})")

_BEFORE, _INSIDE, _AFTER = 24, 48, 12
_WINDOW = _BEFORE + _INSIDE + _AFTER
_WIDTH, _FILTERS, _CHARACTERS = 5, 24, 8
_BINS, _RANGE = 400, 20.0
_ASCII = 128
_OUTSIDE = np.r_[0:_BEFORE, _BEFORE + _INSIDE : _WINDOW]

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, as (start, index in KINDS, end), sorted."""
    spans = []
    lower = text.lower()
    if any(w in lower for w in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, known: list[Span]) -> Iterator[tuple[int, int, bool]]:
    """Every run of key characters that could be a secret, and whether it overlaps a known span."""
    for m in CANDIDATE.finditer(text):
        yield m.start(), m.end(), any(a < m.end() and m.start() < b for a, _, b in known)


def windows(text: str, start: int, end: int) -> list[str]:
    """A candidate with its surroundings, in as many windows of equal length as it needs."""
    out = []
    for a in range(start, end, _INSIDE):
        b = min(a + _INSIDE, end)
        out.append(text[max(0, a - _BEFORE) : a].rjust(_BEFORE) + text[a:b].ljust(_INSIDE) + text[b : b + _AFTER].ljust(_AFTER))
    return out


#: What may stand before a secret that the patterns do not know.
_NAMES = ("pwd: ", "pwd=", "passphrase: ", "key ", "auth ", "bearer ", "credentials: ", "login with ", "pin = ", "")
_ALPHABETS = (string.ascii_lowercase + string.digits, string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/_-", "0123456789abcdef")


def made_up_examples(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Windows around generated runs of key characters, and which are secrets: every other one.

    Secrets are random characters. The others are what texts hold anyway: dates,
    phone and other numbers, long words, and names with numbers, also in capitals.
    """
    r = random.Random(seed)
    word = lambda: "".join(r.choice("bcdfghklmnprstvw") + r.choice("aeiou") + r.choice(["", "", "n", "r", "s"]) for _ in range(r.randint(1, 4)))
    number = lambda digits: str(r.randrange(10 ** (digits - 1), 10**digits))
    ordinary = (
        lambda: f"{r.randint(1900, 2099)}-{r.randint(1, 12):02}-{r.randint(1, 28):02}",
        lambda: f"+{r.randint(1, 99)}-{number(3)}-{number(r.randint(5, 7))}",
        lambda: number(r.randint(8, 20)),
        lambda: r.choice("-_/").join(word() for _ in range(r.randint(3, 6))),
        lambda: word() + word() + r.choice(["", "-", "_"]) + number(r.randint(1, 5)),
        lambda: f"{word()}/{word()}/{word()}{r.randint(1, 99)}",
        lambda: "".join(word() for _ in range(5)),
        lambda: word() + "".join(word().capitalize() for _ in range(r.randint(1, 3))) + number(r.randint(1, 3)),
    )

    def run(secret: bool) -> str:
        while True:
            made = "".join(r.choices(r.choice(_ALPHABETS), k=r.randint(8, 44))) if secret else r.choice(ordinary)()
            if CANDIDATE.fullmatch(made):
                return made

    texts: list[str] = []
    labels = np.arange(n) % 2 == 1
    for secret in labels:
        # Other runs may stand close by, of either kind.
        before, after = (" ".join(run(r.random() < 0.5) if r.random() < 0.1 else word() for _ in range(r.randint(0, 6))) for _ in range(2))
        before, found = f"{before} {r.choice(_NAMES) if r.random() < 0.5 else ''}".lstrip(), run(secret)
        if r.random() < 0.2:
            before, found, after = before.upper(), found if secret else found.upper(), after.upper()
        texts += windows(f"{before}{found} {after}", len(before), len(before) + len(found))[:1]
    return texts, labels


@dataclass
class SecretNetwork:
    """One convolution over embedded characters, the largest response of each filter, a logistic output."""

    characters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> SecretNetwork:
        r = np.random.default_rng(seed)
        sizes = [((2 * _ASCII, _CHARACTERS), 0.5), ((_WIDTH * _CHARACTERS, _FILTERS), 0.2), (_FILTERS, 0.0), (_FILTERS, 0.3), (1, 0.0)]
        return cls(*(r.normal(0, scale, size).astype(np.float32) for size, scale in sizes))

    def _responses(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = self.characters[codes]
        n = codes.shape[1] - _WIDTH + 1
        x = np.concatenate([x[:, j : j + n] for j in range(_WIDTH)], axis=2)
        return x, x @ self.filters

    def logits(self, texts: list[str]) -> np.ndarray:
        out = [np.empty(0, np.float32)]
        for i in range(0, len(texts), 512):
            _, found = self._responses(_codes(texts[i : i + 512]))
            out.append(np.maximum(found.max(1) + self.bias, 0) @ self.output + self.offset)
        return np.concatenate(out)

    def train(self, texts: list[str], labels: np.ndarray, epochs: int, seed: int, rate: float = 0.03) -> None:
        """Adagrad on the logistic loss, both labels weighing the same."""
        r = np.random.default_rng(seed)
        codes, share = _codes(texts), labels.mean()
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        weights = (self.characters, self.filters, self.bias, self.output, self.offset)
        past = [np.full(w.shape, 1e-3, np.float32) for w in weights]
        for _ in range(epochs):
            for some in np.array_split(r.permutation(len(codes)), -(-len(codes) // 32)):
                c = codes[some]
                blank = r.random(len(some)) < 0.5
                c[np.ix_(blank, _OUTSIDE)] = _ASCII + 32
                x, found = self._responses(c)
                top = found.argmax(1)
                pooled = np.take_along_axis(found, top[:, None], 1)[:, 0] + self.bias
                active = np.maximum(pooled, 0)
                error = (1 / (1 + np.exp(-np.clip(active @ self.output + self.offset, -30, 30))) - labels[some]) * weight[some] / len(some)
                back = error[:, None] * self.output * (pooled > 0)
                at = x[np.arange(len(some))[:, None], top]
                to_characters = np.zeros_like(self.characters)
                slope = (back[:, :, None] * self.filters.T[None]).reshape(len(some), _FILTERS, _WIDTH, _CHARACTERS)
                np.add.at(to_characters, c[np.arange(len(some))[:, None, None], top[:, :, None] + np.arange(_WIDTH)], slope)
                changes = (to_characters, np.einsum("nf,nfe->ef", back, at), back.sum(0), error @ active, error.sum(keepdims=True))
                for w, p, change in zip(weights, past, changes):
                    p += change**2
                    w -= rate * change / np.sqrt(p)


def _codes(texts: list[str]) -> np.ndarray:
    """Character codes of windows of equal length; any character beyond ASCII is code 1.

    The surroundings have codes of their own, so that a secret beside a
    candidate does not count as one within it.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(texts), _WINDOW)
    codes = np.where(points < _ASCII, points, 1).astype(np.int64)
    codes[:, _OUTSIDE] += _ASCII
    return codes


@dataclass
class SecretDetector:
    """The patterns with a network and its threshold."""

    network: SecretNetwork
    threshold: float

    def spans(self, texts: list[str | None]) -> list[list[Span]]:
        """All secrets of each text; the network adds runs that no pattern has found."""
        found, more, owners = [], [], []
        for i, text in enumerate(texts):
            found.append(pattern_spans(text or ""))
            for start, end, known in candidates(text or "", found[i]):
                if not known:
                    parts = windows(text, start, end)
                    more += parts
                    owners += [(i, start, end)] * len(parts)
        if more:
            hits = {o for o, x in zip(owners, self.network.logits(more)) if x >= self.threshold}
            for i, start, end in hits:
                found[i].append((start, KINDS.index("model"), end))
        return [sorted(spans) for spans in found]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        rows = []
        for text in batch.column("text").to_pylist():
            if text:
                for start, end, known in candidates(text, pattern_spans(text)):
                    rows += [(w, known) for w in windows(text, start, end)]
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.bool_())], names=["window", "secret"])


def _bin(logits: np.ndarray) -> np.ndarray:
    return np.clip((logits / _RANGE + 1) * _BINS / 2, 0, _BINS - 1).astype(np.int32)


def _bins(batches: Iterator[pa.RecordBatch], network: SecretNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array(_bin(network.logits(batch.column("window").to_pylist())))], names=["bin"])


def train_detector(docs: DataFrame, max_examples: int = 4000, recall: float = 0.95, epochs: int = 12, seed: int = 1) -> SecretDetector:
    """Learn what secrets look like from the patterns' finds in ``docs`` and from generated examples.

    The network is fitted on ``max_examples`` generated examples and at most as
    many different runs of the documents, half of them known secrets if there are
    enough, chosen by a hash. A quarter of the runs never take part in that. Of the
    thresholds that find ``recall`` of the known secrets among these, and of newly
    generated ones, the highest is taken, which finds the least besides. This is so
    for tables of any size, empty ones included. Other columns are not looked at,
    repeated rows count once, and a NULL text is an empty one.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    order = F.xxhash64("window")
    found = docs.select("text").mapInArrow(_examples, "window string, secret boolean").groupBy("window").agg(F.max("secret").alias("secret"))
    found = scratch.keep(found.withColumn("unseen", F.pmod(order, F.lit(4)) == 0))
    texts, labels = made_up_examples(max_examples, seed)
    for secret in (False, True):
        rows = found.where((F.col("secret") == secret) & ~F.col("unseen")).orderBy(order, "window").limit(max_examples // 2).collect()
        texts, labels = texts + [r["window"] for r in rows], np.r_[labels, [secret] * len(rows)]
    network = SecretNetwork.untrained(seed)
    network.train(texts, labels.astype(np.float32), epochs, seed)

    new, secret = made_up_examples(max_examples, seed + 1)
    counts = [np.bincount(_bin(network.logits(new))[secret], minlength=_BINS), np.zeros(_BINS, np.int64)]
    for r in found.where("unseen AND secret").mapInArrow(functools.partial(_bins, network=network), "bin int").groupBy("bin").count().collect():
        counts[1][r["bin"]] = r["count"]
    highest = min(int(np.flatnonzero(c[::-1].cumsum()[::-1] >= recall * c.sum()).max()) for c in counts)
    return SecretDetector(network, (highest / _BINS * 2 - 1) * _RANGE)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _found(batches: Iterator[pa.RecordBatch], detector: SecretDetector) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        columns: list[list] = [[] for _ in range(5)]
        for spans in detector.spans(batch.column("text").to_pylist()):
            base = [s for s in spans if KINDS[s[1]] != "model"]
            values = [sum(s[1] == k for s in base) for k in range(3)] + [hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)]
            for column, value in zip(columns, values):
                column.append(value)
        arrays = [pa.array(c, pa.int64() if k < 3 else pa.string()) for k, c in enumerate(columns)]
        yield pa.record_batch([batch.column("doc_id"), *arrays], names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def find_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """The secrets of every document.

    Returns ``doc_id``, the number of finds of each pattern (``n_assign``,
    ``n_access``, ``n_hex``), a SHA-256 of their list (``base_sha256``) and
    ``spans``: all finds as kind:start:end in code points, in order. A NULL text
    is empty and has no finds. Repeated rows are searched one by one.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(functools.partial(_found, detector=detector), schema)


def _without(text: str | None, spans: list[Span], mark: str) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _redacted(batches: Iterator[pa.RecordBatch], detector: SecretDetector, mark: str) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        texts, at = batch.column("text").to_pylist(), batch.schema.get_field_index("text")
        clean = [_without(t, s, mark) for t, s in zip(texts, detector.spans(texts))]
        yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))


def redact_secrets(docs: DataFrame, detector: SecretDetector, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``mark``."""
    return docs.mapInArrow(functools.partial(_redacted, detector=detector, mark=mark), docs.schema)


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_secrets(docs, train_detector(docs))
