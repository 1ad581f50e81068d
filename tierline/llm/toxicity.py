"""Toxic documents by a small convolutional text classifier, trained in numpy.

A word is embedded as the sum of hashed embeddings of the word and of its first
bytes, so an unseen ending of a known insult still counts. Filters of one, two
and three words slide over the whole text; the largest response of each filter
feeds a logistic output. Scores are then shifted so that 0.5 is the best
threshold for the language that the text's function words point to.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.scratch import Scratch
from tierline.llm.words import LETTERS, Words, hash_words, in_slices

#: First bytes of a word that are embedded besides the word.
PREFIX_BYTES = (4, 6, 8)
BUCKETS = 1 << 18
DIMENSIONS = 16
FILTERS = 16
WIDTHS = (1, 2, 3)
_PADDING = max(WIDTHS) - 1
_CHUNK_WORDS = 1 << 15

#: Frequent function words, by which a text's language is told.
FUNCTION_WORDS = (
    "the and of to in is that it was for with as on be at by this from are or",
    "der die und das den ist von zu mit sich des auf für nicht ein eine im dem auch es",
    "le les et des est une du dans que pour qui sur pas avec un au ce il sont plus",
    "el los las que y una por con del se su para no al lo como más o sus pero",
)
_LOGIT_BINS, _LOGIT_RANGE = 400, 20.0


@functools.cache
def _languages() -> np.ndarray:
    """For each bucket of whole words: the language it votes for from 1, or 0."""
    table = np.zeros(BUCKETS, np.uint8)
    for k, words in enumerate(FUNCTION_WORDS, 1):
        table[(hash_words(pa.array([words])).hashes % np.uint64(BUCKETS)).astype(np.int64)] = k
    return table


def _buckets(words: Words) -> np.ndarray:
    """Embedding rows of each word: of the word itself, then of its prefixes."""
    return (np.column_stack([words.hashes, words.prefixes]) % np.uint64(BUCKETS)).astype(np.int32)


def language_of(buckets: np.ndarray) -> int:
    """The language with most function words, from 1; 0 if a text has none."""
    votes = np.bincount(_languages()[buckets[:, 0]], minlength=len(FUNCTION_WORDS) + 1)
    return int(votes[1:].argmax()) + 1 if votes[1:].any() else 0


def _laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts below one another, each followed by empty rows that no filter can see across."""
    gap = np.full((_PADDING, 1 + len(PREFIX_BYTES)), BUCKETS, np.int32)
    sizes = [len(t) + _PADDING for t in texts]
    return np.concatenate([x for t in texts for x in (t, gap)]), np.cumsum([0, *sizes])


@dataclass
class TextClassifier:
    """Weights of the classifier; the last embedding row is zero and stands for no word."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float

    @classmethod
    def untrained(cls, seed: int) -> TextClassifier:
        r = np.random.default_rng(seed)
        table = r.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        table[-1] = 0
        filters = [r.normal(0, 0.4 / w, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        output = r.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        return cls(table, filters, np.zeros(len(WIDTHS) * FILTERS, np.float32), output, 0.0)

    def _responses(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The embedded words, and the response of every filter at every word."""
        x = self.embeddings[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            x += self.embeddings[rows[:, k]]
        found = []
        for f in self.filters:
            y = x @ f[0]
            for j in range(1, len(f)):
                y[:-j] += x[j:] @ f[j]
            found.append(y)
        return x, found

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """The logit of each text, given as embedding rows of its words."""
        out, group, size = [], [], 0
        for t in texts:
            group.append(t)
            size += len(t)
            if size >= _CHUNK_WORDS:
                out.append(self._group_logits(group))
                group, size = [], 0
        return np.concatenate([*out, self._group_logits(group)]) if group or not out else np.concatenate(out)

    def _group_logits(self, texts: list[np.ndarray]) -> np.ndarray:
        if not texts:
            return np.empty(0, np.float32)
        if len(texts) == 1 and len(texts[0]) > 2 * _CHUNK_WORDS:  # a very long text, in overlapping parts
            t = texts[0]
            parts = [self._pooled(*_laid_out([t[i : i + _CHUNK_WORDS + _PADDING]])) for i in range(0, len(t), _CHUNK_WORDS)]
            pooled = np.max(parts, axis=0)
        else:
            pooled = self._pooled(*_laid_out(texts))
        return np.maximum(pooled + self.bias, 0) @ self.output + self.offset

    def _pooled(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        _, found = self._responses(rows)
        return np.concatenate([np.maximum.reduceat(y, bounds[:-1]) for y in found], axis=1)

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int, seed: int, rate: float = 0.05, dropout: float = 0.5, batch: int = 32) -> None:
        """Adagrad on the logistic loss, both labels weighing the same."""
        r = np.random.default_rng(seed)
        weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)).astype(np.float32)
        spread = np.zeros(BUCKETS + 1, np.int64)
        for t in texts:
            spread[np.unique(t)] += 1
        common = spread >= max(3, len(texts) // 1000)
        common[-1] = False
        texts = [np.where(common[t], t, BUCKETS) for t in texts]
        past = {id(a): np.full(a.shape, 1e-2, np.float32) for a in (*self.filters, self.bias, self.output)}
        past_rows, past_offset = np.full(BUCKETS + 1, 1e-2, np.float32), 1e-2
        for _ in range(epochs):
            for some in np.array_split(r.permutation(len(texts)), -(-len(texts) // batch)):
                rows, bounds = _laid_out([texts[i] for i in some])
                rows = np.where(r.random(rows.shape) < dropout, BUCKETS, rows)  # so that each part of a word is learnt by itself
                x, found = self._responses(rows)
                top = [np.array([y[a:b].argmax(0) + a for a, b in zip(bounds[:-1], bounds[1:])]) for y in found]
                pooled = np.concatenate([np.take_along_axis(y, t, 0) for y, t in zip(found, top)], axis=1) + self.bias
                active = np.maximum(pooled, 0)
                error = (1 / (1 + np.exp(-np.clip(active @ self.output + self.offset, -30, 30))) - labels[some]) * weight[some] / len(some)
                back = error[:, None] * self.output * (pooled > 0)
                changes = [(self.output, error @ active), (self.bias, back.sum(0))]
                touched, slopes = [], []
                for k, f in enumerate(self.filters):
                    g, change = back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(f)
                    for j in range(len(f)):
                        at = np.minimum(top[k] + j, len(x) - 1)
                        change[j] = np.einsum("df,dfe->ef", g, x[at])
                        touched.append(rows[at].reshape(-1, rows.shape[1]))
                        slopes.append((g[:, :, None] * f[j].T[None]).reshape(-1, DIMENSIONS))
                    changes.append((f, change))
                for a, change in changes:
                    past[id(a)] += change**2
                    a -= rate * change / np.sqrt(past[id(a)])
                past_offset += float(error.sum()) ** 2
                self.offset -= rate * float(error.sum()) / past_offset**0.5
                which, slope = np.concatenate(touched), np.concatenate(slopes)
                unique, at = np.unique(which, return_inverse=True)
                total = np.zeros((len(unique), DIMENSIONS), np.float32)
                np.add.at(total, at.reshape(which.shape).T.ravel(), np.tile(slope, (which.shape[1], 1)))
                past_rows[unique] += (total**2).mean(1)
                self.embeddings[unique] -= rate * total / np.sqrt(past_rows[unique])[:, None]
                self.embeddings[-1] = 0
        self.embeddings[~common] = 0  # words of hardly any example say nothing


@dataclass
class ToxicityDetector:
    """A classifier, if there were labels to train it, and the threshold of each language."""

    classifier: TextClassifier | None
    thresholds: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        if self.classifier is None:
            return np.zeros(batch.num_rows)
        texts = _text_rows(batch)
        shifted = self.classifier.logits(texts).astype(np.float64) - self.thresholds[[language_of(t) for t in texts]]
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _text_rows(batch: pa.RecordBatch) -> list[np.ndarray]:
    words = hash_words(pc.utf8_lower(batch.column("text")), LETTERS, PREFIX_BYTES)
    rows = _buckets(words)
    return [rows[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        rows = [t.tobytes() for t in _text_rows(batch)]
        yield pa.record_batch([batch.column("doc_id"), batch.column("toxic"), pa.array(rows, pa.binary())], names=["doc_id", "toxic", "words"])


def _labelled_logits(batches: Iterator[pa.RecordBatch], model: TextClassifier) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        texts = _text_rows(batch)
        bins = np.clip((model.logits(texts) / _LOGIT_RANGE + 1) * _LOGIT_BINS / 2, 0, _LOGIT_BINS - 1).astype(np.int32)
        languages = np.array([language_of(t) for t in texts], np.int32)
        yield pa.record_batch([batch.column("toxic"), pa.array(languages), pa.array(bins)], names=["toxic", "language", "bin"])


def _scored(batches: Iterator[pa.RecordBatch], detector: ToxicityDetector) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        yield pa.record_batch([batch.column("doc_id"), pa.array(detector.scores(batch))], names=["doc_id", "score"])


def _not_toxic(batches: Iterator[pa.RecordBatch], detector: ToxicityDetector) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        yield batch.filter(pa.array(detector.scores(batch) < 0.5))


def best_thresholds(counts: list, languages: int) -> np.ndarray:
    """For each language, the logit that separates the labels with the highest F1.

    ``counts`` has rows of (toxic, language, bin, number of documents). Of
    equally good cuts the middle is taken. A language with fewer than 20 toxic
    or clean documents takes the cut of all languages together.
    """
    table = np.zeros((languages, 2, _LOGIT_BINS))
    for toxic, language, at, n in counts:
        table[language, toxic, at] += n

    def cut(clean: np.ndarray, toxic: np.ndarray) -> float:
        hits, false = toxic[::-1].cumsum()[::-1], clean[::-1].cumsum()[::-1]
        f1 = 2 * hits / np.maximum(hits + false + toxic.sum(), 1)
        best = np.flatnonzero(f1 >= f1.max() - 1e-12)
        run = best[: 1 + int(np.argmax(np.diff(best, append=_LOGIT_BINS * 2) > 1))]
        return float((run.mean() / _LOGIT_BINS * 2 - 1) * _LOGIT_RANGE)

    shared = cut(*table.sum(0))
    return np.array([cut(*t) if t.sum(1).min() >= 20 else shared for t in table])


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, told by their id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def train_detector(docs: DataFrame, labels: DataFrame, max_examples: int = 6000, epochs: int = 8, folds: int = 4, seed: int = 1) -> ToxicityDetector:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that have a label.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values and rows with
    a NULL are passed over; of several labels of a document the larger counts).
    The classifier is fitted on at most ``max_examples`` labelled documents,
    half of them toxic if there are enough, chosen by a hash of their id; each
    has at most 200,000 characters. The thresholds come from all labelled
    documents: these are dealt into ``folds`` parts, and each part is scored by a
    classifier fitted without it. Held-out documents take part in neither.
    Without labels of both kinds there is no classifier, and every document
    scores 0.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    known = scratch.keep_small(known.withColumn("fold", F.pmod(order, F.lit(folds)).cast("int")))
    texts = docs.select("doc_id", "text")

    chosen = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(max_examples // 2) for k in (0, 1)]
    chosen = F.broadcast(scratch.keep(chosen[0].union(chosen[1])))
    sample = texts.where(F.length("text") <= 200_000).join(chosen, "doc_id").select("doc_id", "toxic", "text")
    examples = sample.mapInArrow(_examples, "doc_id long, toxic int, words binary").withColumn("fold", F.pmod(order, F.lit(folds)))
    examples = examples.orderBy(order, "doc_id").limit(max_examples).collect()
    words = [np.frombuffer(r.words, np.int32).reshape(-1, 1 + len(PREFIX_BYTES)) for r in examples]
    toxic, fold = np.array([r.toxic for r in examples], np.float32), np.array([r.fold for r in examples])

    def fitted(use: np.ndarray) -> TextClassifier | None:
        if not 0 < toxic[use].sum() < len(use):
            return None
        model = TextClassifier.untrained(seed)
        model.train([words[i] for i in use], toxic[use], epochs, seed)
        return model

    model, counts = fitted(np.arange(len(examples))), []
    for k in range(folds if model else 0):
        if without := fitted(np.flatnonzero(fold != k)):
            unseen = texts.join(known.where(F.col("fold") == k), "doc_id").select("toxic", "text")
            logits = unseen.mapInArrow(functools.partial(_labelled_logits, model=without), "toxic int, language int, bin int")
            counts += logits.groupBy("toxic", "language", "bin").count().collect()
    return ToxicityDetector(model, best_thresholds(counts, len(FUNCTION_WORDS) + 1) if counts else np.zeros(len(FUNCTION_WORDS) + 1))


def score_toxicity(docs: DataFrame, detector: ToxicityDetector) -> DataFrame:
    """``doc_id`` and ``score`` of every document: 0 to 1, at least 0.5 for toxic ones.

    Only the text is scored. A NULL or empty text gets the score of a text
    without words.
    """
    return docs.select("doc_id", "text").mapInArrow(functools.partial(_scored, detector=detector), "doc_id long, score double")


def drop_toxic(docs: DataFrame, detector: ToxicityDetector) -> DataFrame:
    """The rows, with all columns, whose text is not toxic."""
    return docs.mapInArrow(functools.partial(_not_toxic, detector=detector), docs.schema)


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the ``labels`` table."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, train_detector(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
