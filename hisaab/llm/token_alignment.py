"""Aligning the tokens of two tokenizers, with corpus-wide counts of linked pairs.

The byte offsets at which tokens of both tokenizers end cut a text into groups. Two
tokens are linked if they share a group. A link is the better supported, the more
documents link the same two ids.

Counts take two passes over the texts:

1. Each task counts the documents of its pairs. The distinct pairs get a minimal
   perfect hash, so a task's counts become a dense vector without keys, and these
   vectors are added up in a tree.
2. Documents are aligned again, and the links' counts are looked up by hash. The
   key stored at that place proves that it's the pair's own.

So all tasks share a table of a few bytes for each pair. There are hardly more pairs
than tokens, as texts grow, but nothing forbids it: beyond ``MOST_PAIRS`` the counts
are joined to the links by Spark instead, with the same result.

Neither tokenizer has a token that continues over a single space or line end between
words. Texts are cut there, and each process aligns a word once and keeps the result.

Texts that are null, empty, or changed by a tokenizer have no tokens. Repeated rows
count as documents of their own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.llm.common import (byte_letters, id_and_text, join_per_key, read_documents, stored,
                               text_chunks)
from hisaab.llm.packing import Tokenizer, Vocabulary, read_vocabulary

# The first vocabulary (byte-level BPE) and the second one (sentencepiece).
VOCABULARIES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
MOST_PAIRS = 1 << 22
# Counts of a vector that travel together, and vectors added up by one task.
BLOCK = 1 << 16
FAN_IN = 64
# Bytes of text aligned at once, and characters of words that a process keeps with their links.
CHUNK = 1 << 21
KEPT = 1 << 22
# With the white space first, the search goes from one to the next.
_BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")
_BETWEEN_LINES = re.compile(r"\n(?<=\S\n)(?=\S)")
_SPACE = "▁"
# Bits of a token's id; a pair has two of them, and a batch's document goes before these.
_SHIFT = 20
_PAIR = (1 << 2 * _SHIFT) - 1
SUMS = ["n_a", "n_b", "n_groups", "n_links"]


def total(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values`` by ``index``, as exact integers."""
    out = np.zeros(size, np.int64)
    np.add.at(out, index, values)
    return out


def _scattered(keys: np.ndarray, level: int) -> np.ndarray:
    """Different pseudo-random 64-bit numbers for each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Different numbers from 0 to n - 1 for n distinct keys.

    Keys that have a slot for themselves get its number. The others try again in a
    smaller table, and so on.
    """

    def __init__(self, keys: np.ndarray):
        self.tables, self.keys, given = [], np.empty(len(keys), np.int64), 0
        while len(keys):
            slots = (_scattered(keys, len(self.tables)) % np.uint64(2 * len(keys))).astype(np.int64)
            alone = np.bincount(slots, minlength=2 * len(keys))[slots] == 1
            table = np.full(2 * len(keys), -1, np.int32)
            table[slots[alone]] = np.arange(given, given + alone.sum())
            self.keys[given:given + alone.sum()] = keys[alone]
            self.tables.append(table)
            given, keys = given + int(alone.sum()), keys[~alone]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of known keys; another key is an error."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, table in enumerate(self.tables):
            out[left] = table[(_scattered(keys[left], level) % np.uint64(len(table))).astype(np.int64)]
            left = left[out[left] < 0]
        if len(left) or (self.keys[out] != keys).any():
            raise KeyError("a pair that was not counted")
        return out


def split_words(text: str) -> list[str]:
    """A text cut at single spaces and line ends between words; other white space stays.

    The space before a word is left out, unless white space follows it. A line end is
    kept at the start of its word.
    """
    if text[0].isspace():
        text = " " + text
    if " ".join(text.split()) == text.replace("\n", " "):
        return text.replace("\n", " \n").split(" ")
    first, *lines = _BETWEEN_LINES.split(text)
    return [*chain.from_iterable(map(_BETWEEN_WORDS.split, [first, *("\n" + line for line in lines)]))]


def _runs(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each run, one run after another."""
    return np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)


class Aligner:
    """Aligns texts by their words, and keeps the words it has aligned.

    ``sizes`` has a row for each of ``SUMS`` and a column for each word. The distinct links
    of word i are those from ``first[i]`` to ``first[i + 1]``: ``pair`` has their ids,
    ``times`` how often they occur in the word. ``texts``: a word's groups.
    """

    def __init__(self, vocabulary: Vocabulary, model: bytes):
        import sentencepiece

        letters = byte_letters()
        # Strings of added tokens are ordinary text here.
        self.tokenizer = Tokenizer(Vocabulary(vocabulary.tokens, [])).encoding
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in pieces):
            raise ValueError("a token of the second vocabulary continues over a space or line end")
        self.pieces = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace(_SPACE, " ").encode()
                       for i, p in enumerate(pieces)]
        self.first_bytes = np.zeros(max(vocabulary.tokens.values()) + 1, np.int64)
        for token, i in vocabulary.tokens.items():
            self.first_bytes[i] = sum(c in letters for c in token)
        self.second_bytes = np.array([*map(len, self.pieces)])
        if max(len(self.first_bytes), len(pieces)) > 1 << _SHIFT:
            raise ValueError(f"a vocabulary has more than {1 << _SHIFT} tokens")
        # Each id with what may follow it in a group's text.
        self.shown = [f"{i}{c}" for i in range(max(len(self.first_bytes), len(pieces))) for c in ",|;"]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.kept = 0
        self.sizes = np.zeros((len(SUMS), 0), np.int64)
        self.first = np.zeros(1, np.int64)
        self.pair = self.times = np.empty(0, np.int64)
        self.texts: list[str] = []

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Document and word of every word in the texts, but for documents without tokens."""
        if self.kept > KEPT:
            self._forget()
        cut = [split_words(t) if t else [] for t in texts]
        self._learn([w for w in set().union(*cut) if w not in self.number])
        document = np.repeat(np.arange(len(texts)), [*map(len, cut)])
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cut)), np.int64, len(document))
        # One changed word leaves its document without tokens.
        whole = np.ones(len(texts), bool)
        whole[document[self.sizes[0][word] == 0]] = False
        return document[whole[document]], word[whole[document]]

    def links(self, document: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Links of documents: ``document << 2 * _SHIFT | pair``, which may repeat, and how
        many each stands for."""
        both, occurrences = np.unique(document * len(self.number) + word, return_counts=True)
        document, word = np.divmod(both, max(1, len(self.number)))
        own = np.diff(self.first)[word]
        link = _runs(self.first[word], own)
        return (np.repeat(document << 2 * _SHIFT, own) | self.pair[link],
                np.repeat(occurrences, own) * self.times[link])

    def _learn(self, words: list[str]) -> None:
        # Words beside other white space, or with the sign for a space, need a text of their own.
        alone = {w for w in words if w[0] == " " or w[-1].isspace() or _SPACE in w}
        for group in ([w for w in words if w not in alone], *([w] for w in alone)):
            if group and not self._learn_together(group):
                for word in group:
                    if len(group) == 1 or not self._learn_together([word]):
                        self._keep([word], *[np.empty(0, np.int64)] * 2, *[np.zeros(1, np.int64)] * 2)

    def _learn_together(self, words: list[str]) -> bool:
        """Tokenize and align words in one go; false if that changes any of them."""
        parts = [w if w[0].isspace() else " " + w for w in words]
        text = "".join(parts)
        # The second tokenizer begins each text with a space of its own, a token before a line end.
        found = self.second.encode([w[w[0] == " ":] for w in words], num_threads=1)
        b = np.array([*chain.from_iterable(i[w[0] == "\n":] for w, i in zip(words, found))], np.int64)
        if b"".join(map(self.pieces.__getitem__, b.tolist())) != text.encode():
            return False
        a = np.array(self.tokenizer.encode_ordinary(text), np.int64)
        ends = np.cumsum([len(p.encode()) for p in parts])
        self._keep(words, a, b, *(
            np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends, "right"), prepend=0)
            for ids, sizes in ((a, self.first_bytes), (b, self.second_bytes))))
        return True

    def _keep(self, words: list[str], a: np.ndarray, b: np.ndarray, tokens_a: np.ndarray,
              tokens_b: np.ndarray) -> None:
        """Align the ids of words, given how many each word has, and keep the result."""
        ends_a, ends_b = np.cumsum(self.first_bytes[a]), np.cumsum(self.second_bytes[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        group_word = np.zeros(len(cuts), np.int64)
        group_word[group_a] = np.repeat(np.arange(len(words)), tokens_a)
        # Each group's distinct ids, as a long group may repeat few of them very often.
        (own_a, times_a), (own_b, times_b) = (
            np.unique(g << _SHIFT | i, return_counts=True) for g, i in ((group_a, a), (group_b, b)))
        first = np.searchsorted(own_b >> _SHIFT, np.arange(len(cuts) + 1))
        group = own_a >> _SHIFT
        partners = np.diff(first)[group]
        at_a, at_b = np.repeat(np.arange(len(own_a)), partners), _runs(first[group], partners)
        low, times = (1 << _SHIFT) - 1, times_a[at_a] * times_b[at_b]
        link_word = group_word[group[at_a]]

        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.kept += sum(map(len, words))
        self.sizes = np.hstack([self.sizes, [tokens_a, tokens_b, np.bincount(group_word, minlength=len(words)),
                                             total(link_word, times, len(words))]])
        self.first = np.append(self.first, self.first[-1] + np.cumsum(np.bincount(link_word, minlength=len(words))))
        self.pair = np.append(self.pair, (own_a[at_a] & low) << _SHIFT | (own_b[at_b] & low))
        self.times = np.append(self.times, times)
        self.texts += self._texts(a, b, group_a, group_b, tokens_a + tokens_b)

    def _texts(self, a, b, group_a, group_b, tokens) -> list[str]:
        """Each word's groups as text; every group ends with a semicolon."""
        shown = np.empty(len(a) + len(b), np.int64)
        # What follows a token: a comma, or a group's next side or end.
        for ids, group, end, before in ((a, group_a, 1, np.searchsorted(group_b, group_a)),
                                        (b, group_b, 2, np.searchsorted(group_a, group_b, "right"))):
            last = np.append(group[1:] != group[:-1], True)[:len(group)]
            shown[np.arange(len(ids)) + before] = 3 * ids + end * last
        parts = [*map(self.shown.__getitem__, shown.tolist())]
        stops = np.cumsum(tokens).tolist()
        return ["".join(parts[i:j]) for i, j in zip([0, *stops], stops)]


# Python processes outlive a job, so only the last job's tokenizers are kept.
@lru_cache(maxsize=1)
def _aligner(tokenizers) -> Aligner:
    return Aligner(*tokenizers.value)


def count_pairs(docs: DataFrame, tokenizers) -> DataFrame:
    """pair, documents: how many of its documents each task found the pair in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in text_chunks(batches, CHUNK):
            aligner = _aligner(tokenizers)
            links, _ = aligner.links(*aligner.align(batch.column(1).to_pylist()))
            more, number = np.unique(np.unique(links) & _PAIR, return_counts=True)
            found, place = np.unique(np.append(pairs, more), return_inverse=True)
            documents = total(place, np.append(documents, number), len(found))
            pairs = found
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], ["pair", "documents"])

    return docs.mapInArrow(count, "pair long, documents long")


def summed_counts(counts: DataFrame, hashed) -> np.ndarray:
    """Sums of ``documents`` at each pair's number in the broadcast hash."""
    size = len(hashed.value.keys)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(vector, hashed.value.numbers(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        yield from blocks({i: vector[i * BLOCK:(i + 1) * BLOCK] for i in range(-(-size // BLOCK))})

    def blocks(vectors: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        branch = TaskContext.get().partitionId() // FAN_IN
        for block, vector in vectors.items():
            if vector.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([branch]), pa.array([vector.tobytes()], pa.binary())],
                    ["block", "branch", "vector"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, vector in zip(batch.column(0).to_pylist(), batch.column(2)):
                sums[block] = sums.get(block, 0) + np.frombuffer(vector.as_buffer(), np.int64)
        yield from blocks(sums)

    schema = "block long, branch long, vector binary"
    vectors = counts.mapInArrow(dense, schema)
    # Two levels: a task adds up one block of FAN_IN vectors, then one of all branches.
    for keys in (["block", "branch"], ["block"]):
        vectors = vectors.repartition(*keys).mapInArrow(add, schema)
    out = np.zeros(size, np.int64)
    for row in vectors.collect():
        part = np.frombuffer(row["vector"], np.int64)
        out[row["block"] * BLOCK:row["block"] * BLOCK + len(part)] += part
    return out


def _best(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether a pair has the highest count of its first id."""
    highest = np.zeros(int(pairs.max(initial=0) >> _SHIFT) + 1, np.int64)
    np.maximum.at(highest, pairs >> _SHIFT, counts)
    return counts == highest[pairs >> _SHIFT]


def _align_again(docs: DataFrame, tokenizers, table=None) -> DataFrame:
    """doc_id, the columns in ``SUMS`` and groups; with a ``table`` of counts also n_best
    and count_sum, else each document's pairs and their numbers of links."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, CHUNK):
            n, aligner = batch.num_rows, _aligner(tokenizers)
            document, word = aligner.align(batch.column(1).to_pylist())
            by_word = [*aligner.sizes]
            if table is not None:
                hashed, counts, best = table.value
                used = np.flatnonzero(np.bincount(word))
                own = np.diff(aligner.first)[used]
                link = _runs(aligner.first[used], own)
                number = hashed.numbers(aligner.pair[link])
                by_word += [total(np.repeat(used, own), aligner.times[link] * x[number], len(aligner.texts))
                            for x in (best, counts)]
            columns = [pa.array(total(document, x[word], n)) for x in by_word]
            ends = np.searchsorted(document, np.arange(n + 1)).tolist()
            texts = [*map(aligner.texts.__getitem__, word.tolist())]
            columns.append(pa.array(["".join(texts[i:j])[:-1] for i, j in zip(ends, ends[1:])], pa.string()))
            names = [*SUMS, *(["n_best", "count_sum"] if table is not None else []), "groups"]
            if table is None:
                links, times = aligner.links(document, word)
                links, place = np.unique(links, return_inverse=True)
                ends = pa.array(np.searchsorted(links >> 2 * _SHIFT, np.arange(n + 1)), pa.int32())
                columns += [pa.ListArray.from_arrays(ends, pa.array(x))
                            for x in (links & _PAIR, total(place, times, len(links)))]
                names += ["pairs", "times"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    sums = "".join(f", {c} long" for c in SUMS)
    return docs.mapInArrow(align, f"doc_id long{sums}, " + (
        "groups string, pairs array<long>, times array<long>" if table is None
        else "n_best long, count_sum long, groups string"))


def _joined_counts(docs: DataFrame, tokenizers, counts: DataFrame) -> DataFrame:
    """The result of ``align_documents`` by joins, for any number of pairs."""
    counts = stored(counts.groupBy("pair").agg(F.sum("documents").alias("documents")))
    first = F.shiftright("pair", _SHIFT)
    highest = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("highest"))
    counts = counts.withColumn("first", first).join(highest, "first").select(
        "pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))
    aligned = stored(_align_again(docs, tokenizers)).withColumn("row", F.monotonically_increasing_id())
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = join_per_key(links, counts, ["pair"], "documents").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select(
        "doc_id", *SUMS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups")


def align_documents(docs: DataFrame, folder: str | None = None, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """(doc_id, text) to doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    n_best: links whose pair has the highest count of all pairs with its first id. groups:
    the ids of either side, as in ``1,2|3;4|5,6``. ``folder`` has the vocabulary files.
    """
    first, second = (os.path.join(folder or os.environ["TOKENIZER_DIR"], name) for name in VOCABULARIES)
    with open(second, "rb") as file:
        model = file.read()
    context = docs.sparkSession.sparkContext
    tokenizers = context.broadcast((read_vocabulary(first), model))
    counts = stored(count_pairs(docs, tokenizers))
    pairs = counts.select("pair").distinct()
    if pairs.count() > most_pairs:
        return _joined_counts(docs, tokenizers, counts)
    hashed = PerfectHash(pairs.toArrow().column(0).to_numpy())
    documents = summed_counts(counts, context.broadcast(hashed))
    table = context.broadcast((hashed, documents, _best(hashed.keys, documents)))
    return _align_again(docs, tokenizers, table)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies meet in every document."""
    aligned = align_documents(id_and_text(read_documents(spark, root)))
    return aligned.select("doc_id", *SUMS, "n_best", "count_sum", F.when(
        F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
