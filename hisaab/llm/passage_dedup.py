"""Repeated passages, found with suffix arrays.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Strings are judged on the input, and never cross documents.

A suffix array over all text would need every pair of shards compared. So the text is
first cut up by content. Every string has an anchor: its 24 bytes with the smallest
hash. Neighbouring strings mostly have the same one. Equal strings have equal anchors,
so strings whose anchor occurs in one document only are done with. The others are gathered
by anchor, now a shorter one.

There, each shard of bounded size gets a suffix array by Larsson-Sadakane refinement:
suffixes are sorted by eight bytes, then groups that are still equal are sorted by the
rank of what follows. Neighbours that share ``LENGTH`` bytes are the repeats. Kasai's
pass for common prefixes goes byte by byte; as only one length matters, neighbours are
compared at that length instead, eight bytes at a time. An anchor too frequent for one
shard goes through several, each searched in the sorted strings of those before.

Null texts count as empty. Rows that repeat an id don't count as smaller than each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.llm.common import read_documents, release_shuffles, stored

LENGTH = 50
# Bytes of an anchor, multiples of 4: longer to tell texts apart, shorter to gather more
# strings around each.
GRAM, GATHERING_GRAM = 24, 12
# Bytes hashed at once; a place among them has to fit into PLACE_BITS.
PLACE_BITS = 20
SHARD_BYTES = 1 << 21
ROWS = 1 << 18
_SPAN_BITS = 6
_NO_ID = -(1 << 63)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    low = values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    return np.minimum(low[:len(low) - (width - size)], low[width - size:])


def anchors(text: np.ndarray, left: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first string and last string of each anchor. ``left`` has the bytes from each
    place to its document's end."""
    if len(text) < LENGTH:
        return (np.empty(0, np.int64),) * 3
    mix = np.uint64(0x9E3779B97F4A7C15)
    four = text.astype(np.uint64) + np.uint64(1)
    for size in (1, 2):
        four = four[:-size] * mix + four[size:]
    hashed = four[:len(text) - gram + 1]
    for at in range(4, gram, 4):
        hashed = hashed * mix + four[at:at + len(hashed)]
        hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    places = np.arange(len(hashed), dtype=np.uint64)
    # The smallest hash, of equal ones the first.
    low = _window_minimum(hashed >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places,
                          LENGTH - gram + 1)
    starts = np.flatnonzero(left[:len(low)] >= LENGTH)
    low = low[starts]
    begins = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (np.diff(starts) != 1)]) if len(low) else []
    ends = np.r_[begins[1:], len(low)].astype(np.int64) - 1 if len(low) else []
    begins = np.asarray(begins, np.int64)
    return (low[begins] >> np.uint64(PLACE_BITS)).astype(np.int64), starts[begins], starts[ends] if len(low) else begins


def _anchored(pieces: Iterator[tuple[int, int, bytes]], gram: int):
    """Anchors of pieces of text, given as (row, place in its text, bytes): for each, its row,
    the place of its first string, its number of strings less 1, the key and the bytes of all
    its strings."""
    parts, size = [], 0

    def found():
        rows, offsets, texts = zip(*parts)
        lengths = np.array([len(t) for t in texts])
        ends, joined = np.cumsum(lengths), b"".join(texts)
        key, first, last = anchors(np.frombuffer(joined, np.uint8),
                                   np.repeat(ends, lengths) - np.arange(ends[-1]), gram)
        part = np.searchsorted(ends, first, "right")
        place = first - (ends - lengths)[part] + np.array(offsets)[part]
        return np.array(rows)[part], place, last - first, key, joined, first

    most = 1 << PLACE_BITS
    for row, offset, text in pieces:
        for at in range(0, len(text) - LENGTH + 1, most - LENGTH + 1):
            piece = text[at:at + most]
            if size + len(piece) > most:
                yield found()
                parts, size = [], 0
            parts.append((row, offset + at, piece))
            size += len(piece)
    if parts:
        yield found()


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = ((i, 0, t) for i, t in enumerate(batch.column(1).to_pylist()))
        for row, place, more, key, *_ in _anchored(texts, GRAM):
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), batch.column(0).take(pa.array(row)), pa.array(place << _SPAN_BITS | more)],
                ["key", "doc_id", "span"])


def _in_several_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and doc_id, those whose key several documents have. Rows of a key
    with very many are all kept, which costs time but changes nothing."""
    held, passed_on = None, None

    def repeated(table: pa.Table) -> list[pa.RecordBatch]:
        key, doc = table["key"].to_numpy(), table["doc_id"].to_numpy()
        begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        ends = np.r_[begins[1:], len(key)]
        several = (doc[begins] != doc[ends - 1]) | (ends - begins >= ROWS) | (key[begins] == passed_on)
        return table.filter(pa.array(np.repeat(several, ends - begins))).select(
            ["doc_id", "span"]).combine_chunks().to_batches()

    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables(
            [held, pa.Table.from_batches([batch])])
        if len(held) >= 2 * ROWS:
            key = held["key"].to_numpy()
            end = int(np.searchsorted(key, key[-1]))
            large = len(held) - end >= ROWS
            end = len(held) if large else end
            yield from repeated(held.slice(0, end))
            passed_on = key[-1] if large else passed_on
            held = held.slice(end)
    if held is not None and len(held):
        yield from repeated(held)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (doc_id, spans), the spans joined where strings follow each other: first string
    and end of the last."""
    for batch in batches:
        out = []
        for spans in batch.column(1):
            span = np.unique(spans.values.to_numpy())
            first = span >> _SPAN_BITS
            last = first + (span & (1 << _SPAN_BITS) - 1)
            begins = np.flatnonzero(np.r_[True, first[1:] > np.maximum.accumulate(last)[:-1] + 1])
            ends = np.maximum.reduceat(last, begins) + LENGTH
            out.append(np.stack([first[begins], ends], axis=1).ravel())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.int64()))],
                                         ["doc_id", "stretches"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (doc_id, text_key, text, stretches), the strings around each anchor."""
    for batch in batches:
        pieces = ((i, a, text[a:b]) for i, (text, ends) in enumerate(zip(
            batch.column(2).to_pylist(), batch.column(3).to_pylist())) for a, b in zip(ends[::2], ends[1::2]))
        for row, place, more, key, joined, first in _anchored(pieces, GATHERING_GRAM):
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(place), pa.array([joined[a:b] for a, b in zip(
                     first.tolist(), (first + more + LENGTH).tolist())], pa.binary())],
                ["key", "doc_id", "text_key", "first", "context"])


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one integer; the text ends in seven spare bytes."""
    return np.ndarray((len(text) - 7,), ">u8", text, strides=(1,)).astype(np.uint64)


def suffix_order(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Places with ``LENGTH`` bytes left, sorted by those bytes."""
    words = _words(text)
    rank = np.zeros(len(text), np.int64)
    places, size = np.flatnonzero(left >= 8), 8
    _, same, counts = np.unique(words[places], return_inverse=True, return_counts=True)
    rank[places] = (np.cumsum(counts) - counts)[same]
    open_places = places[counts[same] > 1]
    for size, step in ((16, 8), (32, 16), (LENGTH, LENGTH - 32)):
        # Only groups that are still equal are sorted on, by what follows them.
        open_places = open_places[left[open_places] >= size]
        old = rank[open_places]
        pair, same, counts = np.unique(old << 32 | rank[open_places + step], return_inverse=True,
                                       return_counts=True)
        starts, group = np.cumsum(counts) - counts, pair >> 32
        base = starts[np.searchsorted(group, group)]
        refined = rank.copy()
        refined[open_places] = old + (starts - base)[same]
        rank, open_places = refined, open_places[counts[same] > 1]
    whole = np.flatnonzero(left >= LENGTH)
    return whole[np.argsort(rank[whole], kind="stable")]


def _share_length(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the strings at places ``a`` and ``b`` are equal over ``LENGTH`` bytes."""
    equal = np.ones(len(a), bool)
    for at in [*range(0, LENGTH - 7, 8), LENGTH - 8]:
        equal &= words[a + at] == words[b + at]
    return equal


class _Shards:
    """Finds, shard by shard, the smallest document of every string."""

    def __init__(self):
        self.key, self.before = None, []

    def search(self, key: np.ndarray, doc: np.ndarray, contexts: list[bytes]):
        """(row, first string, end) of each run of strings that a smaller document has."""
        # Equal contexts are searched once, for their smallest document.
        distinct = dict.fromkeys(contexts)
        number = {c: i for i, c in enumerate(distinct)}
        own = np.fromiter(map(number.__getitem__, contexts), np.int64, len(contexts))
        smallest = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(smallest, own, doc)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        ends = np.cumsum(lengths)
        text = np.frombuffer(b"".join(distinct) + bytes(8), np.uint8)
        left = np.append(np.repeat(ends, lengths) - np.arange(ends[-1]), np.zeros(8, np.int64))
        order = suffix_order(text, left)
        begins = np.flatnonzero(np.r_[True, ~_share_length(_words(text), order[1:], order[:-1])])
        context_of = np.repeat(np.arange(len(lengths)), lengths)
        least = np.minimum.reduceat(smallest[context_of[order]], begins)
        if key[0] == self.key or key[0] == key[-1]:
            least = self._merged(key, text, order[begins], least)
        found = np.empty(len(text), np.int64)
        found[order] = np.repeat(least, np.diff(np.r_[begins, len(order)]))
        # For each row, its context's strings against its own document.
        strings = lengths[own] - LENGTH + 1
        row = np.repeat(np.arange(len(own)), strings)
        place = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        hit = np.flatnonzero(found[(ends - lengths)[own][row] + place] < doc[row])
        if not len(hit):
            return hit, hit, hit
        runs = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)])
        last = np.r_[runs[1:], len(hit)] - 1
        return row[hit[runs]], place[hit[runs]], place[hit[last]] + LENGTH

    def _merged(self, key, text, starts, least):
        """The smallest documents, those of the key's earlier shards included."""
        strings = np.ndarray((len(text) - LENGTH + 1,), f"S{LENGTH}", text, strides=(1,))[starts]
        if key[0] == self.key:
            for known, documents in self.before:
                at = np.minimum(np.searchsorted(known, strings), len(known) - 1)
                least = np.where(known[at] == strings, np.minimum(least, documents[at]), least)
        if key[-1] != self.key:
            self.before = []
        self.key = key[-1]
        order = np.argsort(strings)
        self.before.append((strings[order], least[order]))
        return least


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed ranges, from contexts sorted by key and doc_id."""
    shards, held, size = _Shards(), [], 0

    def out(rows: pa.Table):
        doc = rows["doc_id"].to_numpy()
        row, first, stop = shards.search(rows["key"].to_numpy(), doc, rows["context"].to_pylist())
        at = rows["first"].to_numpy()[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(rows["text_key"].to_numpy()[row]), pa.array(at + first),
             pa.array(at + stop)], ["doc_id", "text_key", "first", "stop"])

    for batch in batches:
        for at in range(0, batch.num_rows, ROWS // 16):
            part = batch.slice(at, ROWS // 16)
            held.append(part)
            size += part.column(4).nbytes
            if size >= SHARD_BYTES:
                rows = pa.Table.from_batches(held)
                key = rows["key"].to_numpy()
                end = int(np.searchsorted(key, key[-1])) or len(rows)
                yield out(rows.slice(0, end))
                held = rows.slice(end).combine_chunks().to_batches()
                size = sum(b.column(4).nbytes for b in held)
    if held:
        yield out(pa.Table.from_batches(held))


def merged_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, stop in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((first, stop))
    return out


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (doc_id, text_key, text, ranges), what stays."""
    for batch in batches:
        rows = []
        for key, text, ranges in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            removed = merged_ranges([(r["first"], r["stop"]) for r in ranges or () if r["text_key"] == key])
            kept, at = hashlib.sha256(), 0
            for first, stop in removed:
                kept.update(text[at:first])
                at = stop
            kept.update(text[at:])
            rows.append((len(text), removed, kept.hexdigest()))
        sizes, removed, digests = zip(*rows) if rows else ((), (), ())
        kind = pa.struct([("first", pa.int64()), ("stop", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()),
             pa.array([[{"first": a, "stop": b} for a, b in r] for r in removed], pa.list_(kind)),
             pa.array(digests, pa.string())], ["doc_id", "n_bytes", "removed", "kept_sha256"])


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, removed (ranges of bytes that repeat a smaller document) and kept_sha256
    (of the other bytes) for every row."""
    # Null ids count as the smallest number.
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                        F.xxhash64(text).alias("text_key"), text.alias("text"))
    spans = (texts.select("doc_id", "text").mapInArrow(_anchor_rows, "key long, doc_id long, span long")
             .repartition("key").sortWithinPartitions("key", "doc_id")
             .mapInArrow(_in_several_documents, "doc_id long, span long")
             .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))
    stretches = stored(spans.mapInArrow(_stretches, "doc_id long, stretches array<long>"))
    del spans
    release_shuffles(docs.sparkSession)
    contexts = texts.join(stretches.hint("merge"), "doc_id").select(
        "doc_id", "text_key", "text", "stretches").mapInArrow(
        _contexts, "key long, doc_id long, text_key long, first long, context binary")
    ranges = (contexts.repartition("key").sortWithinPartitions("key", "doc_id")
              .mapInArrow(_repeats, "doc_id long, text_key long, first long, stop long")
              .groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "first", "stop")).alias("ranges")))
    return texts.join(ranges.hint("merge"), "doc_id", "left").select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text_key", "text", "ranges").mapInArrow(
        _kept, "doc_id long, n_bytes long, removed array<struct<first: long, stop: long>>, kept_sha256 string")


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats documents with smaller ids."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["first"])
    return repeated_passages(read_documents(spark, root)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        "kept_sha256")
