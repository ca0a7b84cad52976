"""Language identification with language-bitmask n-gram filters.

One Bloom filter serves all languages: each of its slots holds a bitmask with a
bit per language. Looking up an n-gram and-ing its slots gives, in one step, all
languages whose profile contains it. A document's language is the one whose
profile contains most of its n-grams, after correction for false positives: a
language whose bits fill more of the filter matches more foreign n-grams.

An n-gram belongs to the profile of every language in which it is about as
frequent as in the language that uses it most. N-grams are lower-cased letters
of one word, with the word's edges.

Profiles are learnt from about ``SAMPLE_DOCS`` documents of each language, chosen
by a hash of the text. Null texts and texts without a letter have the language
``und`` and the score 0. So has every text if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.llm.common import read_documents, sparing

UNDETERMINED = "und"
SAMPLE_DOCS = 2000
# N-grams kept in the profiles together, the most frequent ones.
PROFILE_NGRAMS = 200_000
SIZES = (2, 3, 4)
SLOT_BITS = 20
PROBES = 2
# Share of the highest frequency from which a language counts as using an n-gram.
USES = 0.5
# Characters handled at once, which bounds a task's memory; longer texts are cut
# for counting only.
CHUNK = 1 << 17
_SPACE = 32


@cache
def _letters() -> np.ndarray:
    """By code point: whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _chunks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Characters of several texts, each between spaces, and the row of each
    character. Texts over ``CHUNK`` are cut where the next piece repeats the last
    characters, so that no n-gram is lost; the three shortest at a cut count twice."""
    parts, rows, size = [], [], 0
    for row, text in enumerate(texts):
        text = f" {text or ''} ".lower()
        overlap = max(SIZES) - 1
        for start in range(0, max(1, len(text) - overlap), CHUNK):
            piece = text[start:start + CHUNK + overlap]
            parts.append(piece)
            rows.append(row)
            size += len(piece)
            if size >= CHUNK:
                yield _joined(parts, rows)
                parts, rows, size = [], [], 0
    if parts:
        yield _joined(parts, rows)


def _joined(parts: list[str], rows: list[int]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
    return codes, np.repeat(np.array(rows), np.fromiter(map(len, parts), np.int64, len(parts)))


def _ngrams(codes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the hashes of the n-grams and the row of each."""
    letter = _letters()[codes]
    codes = np.where(letter, codes, _SPACE).astype(np.uint64)
    base, rolled, inner = np.uint64(0x9E3779B97F4A7C15), codes, np.ones(len(codes), bool)
    for size in range(2, max(SIZES) + 1):
        if len(codes) < size:
            return
        rolled = rolled[:-1] * base + codes[size - 1:]
        # All but the first and the last character have to be letters.
        inner = inner[:-1] & letter[size - 2:-1] if size > 2 else inner[:-1]
        if size in SIZES:
            valid = inner & (letter[:len(rolled)] | letter[size - 1:]) & (
                rows[:len(rolled)] == rows[size - 1:])
            hashes = rolled[valid] * np.uint64(0xD6E8FEB86659FD93) + np.uint64(size)
            yield hashes ^ (hashes >> np.uint64(32)), rows[:len(rolled)][valid]


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return [((hashes >> np.uint64(i * SLOT_BITS)) & mask).astype(np.int64) for i in range(PROBES)]


@dataclass(frozen=True)
class LanguageFilter:
    """``slots``: bitmasks, 64 languages to a column. ``chance``: how often each
    language seems to contain an n-gram that it doesn't."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @staticmethod
    def build(languages: list[str], ngrams: np.ndarray, uses: np.ndarray) -> LanguageFilter:
        """``uses[n, l]``: whether language l contains n-gram n."""
        slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 64)), np.uint64)
        for place in _slots(ngrams):
            for i in range(len(languages)):
                slots[place[uses[:, i]], i // 64] |= np.uint64(1 << i % 64)
        filled = [((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean()
                  for i in range(len(languages))]
        return LanguageFilter(languages, slots, np.array(filled) ** PROBES)

    def counts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """N-grams of each text, and how many each language contains, corrected."""
        total, found = np.zeros(len(texts)), np.zeros((len(texts), len(self.languages)))
        for codes, rows in _chunks(texts):
            for hashes, row in _ngrams(codes, rows):
                total += np.bincount(row, minlength=len(texts))
                first, *others = _slots(hashes)
                masks = self.slots[first]
                for place in others:
                    masks &= self.slots[place]
                for i in range(len(self.languages)):
                    has = ((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).astype(bool)
                    found[:, i] += np.bincount(row[has], minlength=len(texts))
        return total, np.maximum(0, (found - total[:, None] * self.chance) / (1 - self.chance))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the winner's share of its n-grams."""
        total, found = self.counts(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = found.argmax(axis=1)
        score = np.minimum(1, found[np.arange(len(texts)), best] / np.maximum(total, 1))
        return [self.languages[b] if t else UNDETERMINED for b, t in zip(best, total)], score


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams with their numbers by language, for rows of (text, lang)."""
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
        for lang in set(langs):
            for codes, rows in _chunks([t for t, own in zip(texts, langs) if own == lang]):
                for hashes, _ in _ngrams(codes, rows):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ngrams.view(np.int64)), pa.array([lang] * len(ngrams), pa.string()),
                         pa.array(counts)], ["ngram", "lang", "n"])


def train(docs: DataFrame) -> LanguageFilter:
    """Learn from the columns ``text`` and ``lang``; rows that lack one are left out."""
    labelled = docs.where("text is not null and lang is not null")
    # One row per language.
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageFilter([], np.zeros((1 << SLOT_BITS, 1), np.uint64), np.zeros(0))
    share = F.coalesce(*[F.when(F.col("lang") == k, min(1.0, SAMPLE_DOCS / n))
                         for k, n in counts.items()])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    profile = (sample.select("text", "lang").mapInArrow(_count_ngrams, "ngram long, lang string, n long")
               .groupBy("ngram").pivot("lang", languages).agg(F.sum("n")).na.fill(0))
    every = sum(F.col(f"`{k}`") for k in languages)
    rows = profile.orderBy(every.desc(), "ngram").limit(PROFILE_NGRAMS).toPandas()
    used = rows[languages].to_numpy(np.float64)
    used /= np.maximum(1, used.sum(axis=0))
    return LanguageFilter.build(languages, rows["ngram"].to_numpy().view(np.uint64),
                                used >= USES * used.max(axis=1, keepdims=True))


def predict(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            languages, scores = shared.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(
        label, "doc_id long, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """Documents kept for testing: a quarter, by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def keep_known_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` without those in no language: null texts and those without a letter.
    Where the column ``lang`` is null, it gets the predicted language; a model that had
    nothing to learn from leaves it null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def language(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """Null for a text in no language, and empty for one in an unknown language."""
        found = shared.value
        for texts in sparing(parts):
            texts = texts.tolist()
            if found.languages:
                named = [None if k == UNDETERMINED else k for k in found.predict(texts)[0]]
            else:
                named = ["" if n else None for n in found.counts(texts)[0]]
            yield pd.Series(named, dtype=object)

    # Else Spark would predict once for the filter and again for the column.
    language = language.asNondeterministic()
    return (docs.withColumn("__lang", language("text")).where("__lang is not null")
            .withColumn("lang", F.coalesce("lang", F.nullif("__lang", F.lit("")))).select(*docs.columns))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, predicted from its text, by a model that
    hasn't seen the held-out quarter."""
    docs = read_documents(spark, root)
    model = train(docs.where(~held_out()))
    return predict(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
