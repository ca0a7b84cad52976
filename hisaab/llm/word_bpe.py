"""Encoding and decoding texts with a byte-pair vocabulary that marks word ends.

All new words of a batch of texts are merged together. An index maps each pair of
neighbouring tokens that the vocabulary merges to all its positions, whichever word
they are in. The ranks in the index are applied in ascending order: each merge is
made at all its positions at once, and the pairs that it makes join the index. A
merge never makes a pair of a lower rank (``read_vocabulary`` makes sure of it), so
every word gets the merges that it would get alone, in the same order.

Words are found in pieces between white space. Pieces and words met lately are looked up,
so a word is merged once, whatever signs are next to it.
Normalisation and word patterns are those of the vocabulary file, as the tokenizers
library applies them; so are the tokens that are looked for in the text before all
others.

Null texts count as empty and have no ids. Repeated rows are encoded as often as they
occur.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.llm.common import byte_letters, id_and_text, read_documents, text_chunks

VOCABULARY = "word_bpe_49k.json"
# Length of the pieces that a process keeps with their ids before it drops older ones, and
# that of the words.
KEPT = 3 << 20
# What Python's split() takes for white space although it is none.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PIECE = re.compile(r"(?:[\x1c-\x1f]|\S)+")
# Printable characters that normalisation only lower-cases, and that all Unicode versions know.
_LATIN = re.compile("[!-~\u00a1-\u024f]+")


class Vocabulary(NamedTuple):
    """``tokens``: ids; ``merges``: pairs of tokens, by rank; ``added``: ids of tokens that
    are looked for first; ``word``: the pattern of a word; ``rules``: the file without its
    tokens."""

    tokens: dict[str, int]
    merges: list[tuple[str, str]]
    word_end: str
    added: dict[str, int]
    word: str
    rules: str


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, added = content["model"], content["added_tokens"]
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    used = {}
    for rank, pair in enumerate(merges):
        for token in pair:
            used.setdefault(token, rank)
    if any(used.get(a + b, rank) < rank for rank, (a, b) in enumerate(merges)):
        raise ValueError(f"{path!r} merges tokens before it makes them")
    steps = [s["type"] for s in (content["normalizer"] or {}).get("normalizers", [])]
    if (not model["end_of_word_suffix"] or content["decoder"] or steps != ["NFC", "Replace", "Lowercase"]
            or not added or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added)):
        raise ValueError(f"{path!r} is no plain vocabulary with word ends")
    rules = content | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
    return Vocabulary(model["vocab"], merges, model["end_of_word_suffix"],
                      {t["content"]: t["id"] for t in added},
                      content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], json.dumps(rules))


class Lately:
    """The ids of keys met lately. Once new ones have ``KEPT`` characters, those not met since
    the last time go."""

    def __init__(self):
        self.ids, self.older, self.kept = {}, {}, 0

    def unknown(self, keys: set) -> list:
        """The keys without ids; ``ids`` has all others until the next call."""
        if self.kept > KEPT:
            self.ids, self.older, self.kept = {}, self.ids, 0
        keys = keys.difference(self.ids)
        again = keys.intersection(self.older)
        self.ids.update((k, self.older.pop(k)) for k in again)
        self.kept += sum(map(len, keys))
        return list(keys - again)


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        import regex
        import tokenizers

        self.rules = tokenizers.Tokenizer.from_str(vocabulary.rules)
        self.word = regex.compile(vocabulary.word)
        self.added = vocabulary.added
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        ids, self.letters = vocabulary.tokens, byte_letters()
        # Tokens of single bytes, inside a word and at its end.
        self.inner, self.last = (np.array([ids[c + end] for c in sorted(self.letters, key=self.letters.get)])
                                 for end in ("", vocabulary.word_end))
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in vocabulary.merges]
        # Rank by first and second token. Token -1 ends a word, and -2 has gone.
        self.ranks = [{} for _ in range(max(ids.values()) + 3)]
        for rank, (a, b, _) in enumerate(self.merges):
            self.ranks[a][b] = rank
        self.names = {i: t for t, i in (ids | self.added).items()}
        self.pieces, self.merged = Lately(), Lately()
        self.added_ids = {i: np.array([i], "<u4").tobytes() for i in self.added.values()}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids as unsigned 32-bit integers."""
        if not words:
            return []
        letters = np.frombuffer(b"".join(w + b"\0" for w in words), np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        tokens = self.inner[letters]
        tokens[ends - 1] = self.last[letters[ends - 1]]
        tokens[ends] = -1
        symbols, ranks, merges = tokens.tolist(), self.ranks, self.merges
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        positions = defaultdict(list)
        for at, (left, right) in enumerate(zip(symbols, symbols[1:])):
            if right in ranks[left]:
                positions[ranks[left][right]].append(at)
        active = list(positions)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            first, second, merged = merges[rank]
            of_merged, found = ranks[merged], positions.pop(rank)
            for at in sorted(found) if first == second else found:
                gone = after[at]
                # Another merge may have used either token.
                if symbols[at] != first or symbols[gone] != second:
                    continue
                symbols[at], symbols[gone] = merged, -2
                after[at] = following = after[gone]
                before[following] = at
                left = before[at]
                new = ranks[symbols[left]].get(merged)
                if new is not None:
                    if new not in positions:
                        heapq.heappush(active, new)
                    positions[new].append(left)
                new = of_merged.get(symbols[following])
                if new is not None:
                    if new not in positions:
                        heapq.heappush(active, new)
                    positions[new].append(at)
        tokens = np.array(symbols)
        ids = tokens[tokens >= 0].astype("<u4").tobytes()
        stops = (4 * np.cumsum(tokens >= 0)[ends]).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def words(self, piece: str) -> list[bytes | int]:
        """The words of a piece of text without white space; of an added token, its id."""
        if _LATIN.fullmatch(piece) and not self.cut.search(piece):
            return [w.encode() for w in self.word.findall(piece.lower())]
        found = []
        for number, text in enumerate(self.cut.split(piece)):
            if number % 2:
                found.append(self.added[text])
            elif text:
                for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text)):
                    found.append(bytes(map(self.letters.__getitem__, word)))
        return found

    def learn(self, pieces: set[str]) -> None:
        """Find the ids of pieces of text without white space."""
        new = {p: self.words(p) for p in self.pieces.unknown(pieces)}
        words = self.merged.unknown({w for found in new.values() for w in found if isinstance(w, bytes)})
        ids = self.merged.ids
        ids.update(zip(words, self.merge(words)))
        ids.update(self.added_ids)
        self.pieces.ids.update((p, b"".join(map(ids.__getitem__, found))) for p, found in new.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as unsigned 32-bit integers."""
        pieces = [_PIECE.findall(t) if _SEPARATORS.search(t) else t.split() for t in texts]
        self.learn(set().union(*pieces))
        return [b"".join(map(self.pieces.ids.__getitem__, p)) for p in pieces]

    def decode(self, ids: bytes) -> str:
        """The tokens, word ends included, with spaces between them."""
        return " ".join(map(self.names.__getitem__, memoryview(ids).cast("I")))


# Python processes outlive a job, so only the last job's encoder is kept.
@lru_cache(maxsize=1)
def _encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary.value)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text) to doc_id, ids (unsigned 32-bit integers, little-endian) and decoded,
    the text that they stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in text_chunks(batches):
            ids = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.mapInArrow(encode, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and digest of the decoded text."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_documents(id_and_text(read_documents(spark, root)), read_vocabulary(path))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
