"""Best-fit packing of tokenized documents into training sequences.

Documents longer than a sequence are cut into full sequences, with the rest as the
first piece. A full piece is a sequence. The others are packed in rounds, the longest
first. In a round all pieces of one length are placed at once: they are matched to
the gaps in order of size, beginning with the smallest that holds them; pieces with
equal claims go by rank; the gaps shrink; what found no gap opens new sequences.

Pieces of equal length are interchangeable, and so are equal gaps. So the rounds work
on lengths with their numbers of pieces, of which there are no more than a sequence
has tokens, however many documents there are. Spark counts the pieces, ranks them
within their length, and joins each to its place.

Null texts count as empty; every document has its end token at least. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hisaab.llm.common import byte_letters, id_and_text, read_documents, sparing, stored

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
CACHED_WORDS = 400_000
# Pieces of one length are ranked in so many groups, so that no length is one task.
RANK_GROUPS = 64
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACES = re.compile(r"\s*")


class Vocabulary(NamedTuple):
    """``added``: tokens that are looked for in the text before all others, each with
    its ``content``, ``id`` and how it treats its surroundings."""

    tokens: dict[str, int]
    added: list[dict]


class Tokenizer:
    """Token ids of a byte-level BPE vocabulary file (JSON), as bytes of unsigned
    32-bit integers.

    Texts are cut at added tokens, and then before single spaces, where no token
    continues. The ids of each such word are kept for the next time.
    """

    def __init__(self, vocabulary: Vocabulary):
        import tiktoken

        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.tokens.items()
                 if all(c in letters for c in token)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.words: dict[str, bytes] = {}
        self.added = {t["content"]: t for t in vocabulary.added}
        # Of those that begin at one place, the longest counts.
        self.any_added = re.compile("|".join(
            rf"(?<!\w){re.escape(c)}(?!\w)" if self.added[c].get("single_word") else re.escape(c)
            for c in sorted(self.added, key=len, reverse=True)))

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if not any(content in text for content in self.added):
            return self._ids_between(text)
        out, at = [], 0
        for match in self.any_added.finditer(text):
            token, before = self.added[match[0]], text[at:match.start()]
            out.append(self._ids_between(before.rstrip() if token.get("lstrip") else before))
            out.append(np.array([token["id"]], "<u4").tobytes())
            at = _SPACES.match(text, match.end()).end() if token.get("rstrip") else match.end()
        return b"".join(out) + self._ids_between(text[at:])

    def _ids_between(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        first, *rest = text.split(" ")
        if first[-1:].isspace():
            return self._encode(text)
        known, out = self.words, [self._encode(first)]
        for word in rest:
            found = known.get(word)
            if found is None:
                # Next to other white space, the words are not independent.
                if not word or word[0].isspace() or word[-1].isspace():
                    return self._encode(text)
                found = self._encode(" " + word)
                if len(known) >= CACHED_WORDS:
                    known.clear()
                if len(word) < 64:
                    known[word] = found
            out.append(found)
        return b"".join(out)


# Python processes outlive a job, so only the last job's tokenizer is kept.
@lru_cache(maxsize=1)
def _tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer(vocabulary.value)


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    return Vocabulary(content["model"]["vocab"], content.get("added_tokens") or [])


def cut_lengths(tokens: int, most: int) -> list[int]:
    """Lengths of a document's pieces: the rest first, then full ones."""
    return [tokens % most] * bool(tokens % most) + [most] * (tokens // most)


def tokenized_pieces(docs: DataFrame, vocabulary: Vocabulary, most: int = SEQUENCE_TOKENS,
                     end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """(doc_id, text) to doc_id, piece, start, length, ids_crc32 and, if asked for,
    the ids themselves."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_token], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(shared)
        for batch in sparing(batches):
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for number, text in enumerate(batch.column(1).to_pylist()):
                tokens, at = encoder.ids(text or "") + end, 0
                for i, size in enumerate(cut_lengths(len(tokens) // 4, most)):
                    own = tokens[4 * at:4 * (at + size)]
                    row.append(number), piece.append(i), start.append(at), length.append(size)
                    crc.append(zlib.crc32(own))
                    if with_ids:
                        ids.append(np.frombuffer(own, "<i4"))
                    at += size
            columns = {"doc_id": batch.column(0).take(pa.array(row, pa.int64())),
                       "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                       "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64())}
            if with_ids:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
                           + ", ids array<int>" * with_ids)


def best_fit(counts: dict[int, int], most: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset) for ``counts`` pieces
    by length: the ranks go to consecutive sequences, each at that offset."""
    places, gaps, sequences = [], [], 0  # gaps: (free tokens, first sequence, number)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                free, first, number = gaps.pop(at)
            else:
                # Each new sequence holds as many of these as fit.
                free, first, number = most, sequences, -(-left // (most // length))
                sequences += number
            used = min(left, number)
            places.append((length, rank, rank + used - 1, first, most - free))
            if free > length:
                insort(gaps, (free - length, first, used))
            if used < number:
                insort(gaps, (free, first + used, number - used))
            rank, left = rank + used, left - used
    return places


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to stored rows with a ``length`` of up to ``most``."""
    # Full pieces need no plan: their sequences have negative numbers.
    full = pieces.where(F.col("length") == most).select(
        *pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < most)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    pieces = pieces.withColumn("rank_group", group)
    # At most ``most * RANK_GROUPS`` rows, whatever the number of pieces.
    numbers = pieces.groupBy("length", "rank_group").count().toPandas().sort_values(
        ["length", "rank_group"])
    numbers["ranks_before"] = numbers.groupby("length")["count"].cumsum() - numbers["count"]
    places = pd.DataFrame(best_fit(numbers.groupby("length")["count"].sum().to_dict(), most),
                          columns=["length", "from", "to", "sequence", "offset"])
    # Each group's ranks, cut where the place changes.
    joined = numbers.merge(places, on="length")
    joined["first"] = joined[["ranks_before", "from"]].max(axis=1)
    joined["last"] = np.minimum(joined["ranks_before"] + joined["count"] - 1, joined["to"])
    joined = joined[joined["first"] <= joined["last"]]
    plan = pieces.sparkSession.createDataFrame(pd.DataFrame({
        "length": joined["length"], "rank_group": joined["rank_group"],
        "first": joined["first"] - joined["ranks_before"], "last": joined["last"] - joined["ranks_before"],
        "sequence": joined["sequence"] + joined["first"] - joined["from"], "offset": joined["offset"]}),
        "length long, rank_group int, first long, last long, sequence long, offset long")
    order = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("rank", F.row_number().over(order) - 1)
    placed = ranked.join(F.broadcast(plan), ["length", "rank_group"]).where(
        F.col("rank").between(F.col("first"), F.col("last"))).select(
        *[c for c in pieces.columns if c != "rank_group"],
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
    return full.unionByName(placed)


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None,
                   most: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(stored(tokenized_pieces(id_and_text(docs), read_vocabulary(path), most)), most)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in sequences of 1024 tokens."""
    return pack_documents(read_documents(spark, root))
