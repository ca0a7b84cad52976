"""Toxicity by multiple-instance learning.

Labels say which documents are toxic, not where. Each sentence gets a score from
its words, and a document is toxic unless all its sentences are clean:
``1 - product(1 - score)``, a noisy-or. Training this against document labels
teaches the sentence scores, which then point out the offending sentence.

A document's own score is that of its worst sentence. The noisy-or would add up the
small doubts about clean sentences until every long enough document is toxic.

The features are words and beginnings of words: those whose presence tells most
about the labels. All this is learnt from about ``SAMPLE_DOCS`` documents of either
label; their labels are drawn first, so that no other text has to move.

A text without words, or a null one, scores 0. If either label is missing, no text
scores high.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import exp, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.llm.common import read_documents

SAMPLE_DOCS = 5000
VOCABULARY = 2000
# A feature has to occur in so many documents to be learnt from.
LEAST_DOCS = 5
# Its log-odds have to be so many standard errors from none, or it is noise.
LEAST_EVIDENCE = 3.0
ROUNDS = 400
PREFIXES = range(3, 9)
# Log-odds of a sentence without a known feature. It is fixed, as fitting it would
# blame the length of long documents for labels that no feature explains.
BIAS = -8.0
CACHED_WORDS = 500_000
_SENTENCE_END = re.compile(r"(?<=[.!?\n])\s+")
_WORD = re.compile(r"\w+")


def _features(word: str) -> list[str]:
    """The whole word, marked by a space, and its beginnings, which inflected
    forms and compounds share."""
    return [word + " ", *(word[:n] for n in PREFIXES if n <= len(word))]


def _sentences(text: str | None) -> Iterator[tuple[str, set[str]]]:
    """Each sentence that has words, with its words."""
    for sentence in _SENTENCE_END.split(text or ""):
        if words := set(_WORD.findall(sentence.lower())):
            yield sentence, words


class _WordWeights(dict):
    """Weights by word, worked out when first asked for; emptied when full."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.features = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = weight = sum(self.features.get(f, 0.0) for f in _features(word))
        return weight


class SentenceModel:
    """Logistic sentence scores from weights by feature."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self._words = _WordWeights(weights)

    def __reduce__(self):
        return SentenceModel, (self.weights,)

    def score(self, text: str | None) -> tuple[float, str | None]:
        """The score of a document's worst sentence, and that sentence if it is
        likelier toxic than not."""
        worst, most = None, -inf
        for sentence, words in _sentences(text):
            logit = BIAS + sum(map(self._words.__getitem__, words))
            if logit > most:
                worst, most = sentence, logit
        chance = exp(min(0.0, most)) / (1 + exp(-abs(most)))
        return chance, worst if chance >= 0.5 else None


def _fit(docs: np.ndarray, sentences: np.ndarray, features: np.ndarray, labels: np.ndarray,
         size: int) -> np.ndarray:
    """Weights of the noisy-or by gradient descent (Adam).

    ``sentences[i]`` has the feature ``features[i]``; ``docs`` says whose each sentence
    is. Sentences without a known feature are left out, as they tell nothing but a
    document's length. Both labels weigh the same.
    """
    params = np.zeros(size)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    for step in range(1, ROUNDS + 1):
        logits = BIAS + np.bincount(sentences, params[features], len(docs))
        clean = -np.bincount(docs, np.logaddexp(0, logits), len(labels))
        # d loss / d log P(clean): 1 for clean ones, -P(clean) / P(toxic) for toxic ones.
        slope = share * np.where(labels == 1, -np.exp(clean) / np.maximum(1e-9, -np.expm1(clean)), 1)
        chance = 1 / (1 + np.exp(-logits))
        by_sentence = slope[docs] * chance
        grad = np.bincount(features, by_sentence[sentences], size) + 1e-5 * params
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        params -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return params


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers of documents by feature, for rows of (text, toxic)."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for feature in {f for w in set(_WORD.findall(text.lower())) for f in _features(w)}:
                counts.setdefault(feature, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array([c[0] for c in counts.values()], pa.int64()),
             pa.array([c[1] for c in counts.values()], pa.int64())], ["feature", "clean", "toxic"])


def sample_labels(labels: DataFrame) -> DataFrame:
    """About ``SAMPLE_DOCS`` rows of either label, for rows of (doc_id, toxic)."""
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    numbers = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, SAMPLE_DOCS / numbers.get(1, 1))).otherwise(
        min(1.0, SAMPLE_DOCS / numbers.get(0, 1)))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)


def train(docs: DataFrame) -> SentenceModel:
    """Learn from the columns ``text`` and ``toxic`` (0 or 1) of a bounded sample; rows
    that lack one are left out."""
    labelled = docs.where("text is not null and toxic in (0, 1)").select("text", "toxic")
    numbers = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(numbers) < 2:
        return SentenceModel({})
    clean, toxic = ((F.col(k) + 0.5) / (numbers[i] + 1) for i, k in enumerate(("clean", "toxic")))
    # Log-odds in units of their standard error.
    told = F.log(toxic / clean) / F.sqrt(1 / (F.col("clean") + 0.5) + 1 / (F.col("toxic") + 0.5))
    chosen = (labelled.mapInArrow(_count_features, "feature string, clean long, toxic long")
             .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where((F.col("clean") + F.col("toxic") >= LEAST_DOCS) & (F.abs(told) >= LEAST_EVIDENCE))
             .orderBy(F.abs(told).desc(), "feature").limit(VOCABULARY))
    places = {r["feature"]: i for i, r in enumerate(chosen.select("feature").collect())}

    def known_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                known = [[places[f] for w in words for f in _features(w) if f in places]
                         for _, words in _sentences(text)]
                found.append([k for k in known if k])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(found, pa.list_(pa.list_(pa.int32())))], ["toxic", "found"])

    sample = labelled.mapInArrow(known_features, "toxic int, found array<array<int>>").collect()
    sentences = [(d, s) for d, row in enumerate(sample) for s in row["found"]]
    weights = _fit(
        np.array([d for d, _ in sentences], np.int64),
        np.repeat(np.arange(len(sentences)), [len(s) for _, s in sentences]),
        np.array([w for _, s in sentences for w in s], np.int64),
        np.array([r["toxic"] for r in sample]), len(places))
    return SentenceModel({w: float(weights[i]) for w, i in places.items()})


def score(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """doc_id, score and worst_sentence of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in scores], pa.float64()),
                 pa.array([w for _, w in scores], pa.string())], ["doc_id", "score", "worst_sentence"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        rate, "doc_id long, score double, worst_sentence string")


def held_out(id_col: str = "doc_id") -> Column:
    """Documents kept for testing: a fifth, by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document with its worst sentence, by a model that
    hasn't seen the labels of the held-out fifth."""
    docs = read_documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    learnt = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = train(docs.select("doc_id", "text").join(F.broadcast(sample_labels(learnt)), "doc_id"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_sentence")
