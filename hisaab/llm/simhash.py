"""Near-duplicates by SimHash, searched with a Golay code.

A document's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all word shingles. Near-duplicates differ in few bits.

To find fingerprints that differ in at most four bits without comparing all, each
is cut into three segments. Two of the segments then hold at most two of the
differing bits. The (23, 12) Golay code is perfect: every 23-bit word lies within
three bits of exactly one codeword. Decoding two segments, as they are and with
any one bit changed, gives some ten keys (pairs of codeword numbers). Two
fingerprints that differ in two bits there meet halfway, so they share a key.
Fingerprints that share a key are compared bit by bit.

Keys that very many fingerprints share are split into tiles, and each pair of tiles
is compared by itself, so that no task holds such a key's fingerprints together.

Texts are lower-cased (A-Z only). Fewer words than a shingle make one shingle; no
words, and null texts, give the fingerprint 0. Each row gets a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.llm.common import id_and_text, join_per_key, read_documents, sparing, stored
from hisaab.llm.components import connected_components, stars

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
SEGMENTS = (22, 21, 21)
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
GOLAY_POLYNOMIAL = 0b101011100011
# Fingerprints of one key compared at once.
TILE = 4096
CHUNK = 1 << 18


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:len(words) - size + 1], ends[size - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
            starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())], np.uint64)
        # Eight bits are counted in the bytes of one integer, 255 hashes at a time.
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text) to (doc_id, fingerprint as a signed long)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sparing(batches):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.mapInArrow(digest, "doc_id long, fingerprint long")


@cache
def _golay_errors() -> np.ndarray:
    """By remainder, the up to three flipped bits that lead to it."""
    table = np.zeros(1 << 11, np.int64)
    for size in range(1, 4):
        for bits in combinations(range(23), size):
            flipped = sum(1 << b for b in bits)
            table[_remainder(np.array([flipped]))[0]] = flipped
    return table


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, as polynomials over two elements."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return words


def codeword_numbers(words: np.ndarray) -> np.ndarray:
    """The number (0 to 4095) of the codeword nearest to each 23-bit word."""
    return (words ^ _golay_errors()[_remainder(words)]) >> 11


def search_keys(prints: np.ndarray) -> np.ndarray:
    """A row of keys for each fingerprint. Two fingerprints that differ in up to
    four bits share one; repeats in a row are -1."""
    own, near, shift = [], [], 0
    for width in SEGMENTS:
        segment = ((prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)
        own.append(codeword_numbers(segment)[:, None])
        near.append(np.stack([codeword_numbers(segment ^ (1 << b)) for b in range(width)], axis=1))
        shift += width
    keys = []
    for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        both = [own[i] << 12 | own[j], near[i] << 12 | own[j], own[i] << 12 | near[j]]
        keys.append(np.concatenate(both, axis=1) | number << 24)
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return keys


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        keys = search_keys(prints.view(np.uint64))
        row, column = np.nonzero(keys >= 0)
        yield pa.RecordBatch.from_arrays([pa.array(keys[row, column]), pa.array(prints[row])],
                                         ["key", "fingerprint"])


def _links(keys: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars of the linked fingerprints of each run of equal keys."""
    end, bits = np.searchsorted(keys, keys, "right"), prints.view(np.uint64)
    at, step = np.arange(len(keys)), 0
    found, size = [(np.empty(0, np.int64),) * 2], 0
    while True:
        step += 1
        at = at[at + step < end[at]]
        if not len(at):
            break
        close = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= most_bits]
        found.append((prints[close], prints[close + step]))
        size += len(close)
        if size > CHUNK:
            found, size = [stars(*map(np.concatenate, zip(*found)))], 0
    return stars(*map(np.concatenate, zip(*found)))


def _compare(most_bits: int, tile: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of rows (key, fingerprint) sorted by key. Keys with more than
        ``tile`` rows are passed on: their rows come out with the key."""
        keys, prints, passing = np.empty(0, np.int64), np.empty(0, np.int64), None

        def out(key, node, root):
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(node), pa.array(root)],
                                              ["key", "node", "root"])

        def settled(end: int):
            starts = np.flatnonzero(np.r_[True, keys[1:end] != keys[:end - 1]]) if end else []
            sizes = np.diff(np.r_[starts, end]).astype(np.int64)
            large = np.repeat((sizes > tile) | (keys[starts] == passing), sizes) if end else []
            large = np.asarray(large, bool)
            node, root = _links(keys[:end][~large], prints[:end][~large], most_bits)
            yield out(np.full(len(node), -1), node, root)
            yield out(keys[:end][large], prints[:end][large], prints[:end][large])

        for batch in batches:
            keys = np.append(keys, batch.column(0).to_numpy())
            prints = np.append(prints, batch.column(1).to_numpy())
            if len(keys) >= CHUNK:
                end = int(np.searchsorted(keys, keys[-1]))
                if len(keys) - end > tile:
                    yield from settled(len(keys))
                    end, passing = len(keys), keys[-1]
                else:
                    yield from settled(end)
                keys, prints = keys[end:], prints[end:]
        yield from settled(len(keys))

    return compare


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, tile: int = TILE) -> DataFrame:
    """Links (node, root) that connect all ``fingerprint`` values, each given once,
    that differ in up to ``most_bits`` bits."""
    if most_bits > MOST_BITS:
        raise ValueError(f"the search keys find up to {MOST_BITS} differing bits")
    keyed = prints.mapInArrow(_with_keys, "key long, fingerprint long")
    found = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        _compare(most_bits, tile), "key long, node long, root long"))
    links = found.where("key < 0").select("node", "root")
    large = found.where("key >= 0").select("key", F.col("node").alias("fingerprint"))
    counts = large.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    if counts.isEmpty():
        return links
    # Tiles of half the size; each pair of tiles is a group of its own.
    tiles = F.ceil(F.col("n") * 4 / tile)
    own = F.pmod(F.xxhash64("fingerprint"), tiles)
    tiled = join_per_key(large, counts, ["key"], "n").select(
        "key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    pairs = tiled.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
                         .alias("key"), "fingerprint")
    more = pairs.repartition("key").sortWithinPartitions("key").mapInArrow(
        _compare(most_bits, 1 << 62), "key long, node long, root long")
    return links.union(more.select("node", "root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id: the smallest id that
    links lead to. Equal fingerprints are linked too."""
    rows = stored(fingerprints(id_and_text(docs, id_col, text_col), shingle_words))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"),
                                                    F.count(F.lit(1)).alias("n")))
    roots = connected_components(near_links(prints.select("fingerprint"), most_bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", "n", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"),
                                          F.count(F.lit(1)).alias("prints"))
    classes = join_per_key(rooted, smallest, ["root"], "prints").select("fingerprint", "n", "component_id")
    return join_per_key(rows, classes, ["fingerprint"], "n").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with only the document of the smallest id of each component."""
    dropped = near_duplicates(docs, shingle_words, most_bits).where(
        "not doc_id <=> component_id").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, docs["doc_id"].cast("long").eqNullSafe(dropped["__dropped"]), "left_anti")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and its group of near-duplicates."""
    return near_duplicates(read_documents(spark, root)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
