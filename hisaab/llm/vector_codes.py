"""Compressing vectors to short codes (product quantisation).

Vectors are cut into equal consecutive parts. Each part position has a codebook of
typical parts, and a vector's code names the nearest entry for each of its parts.
Codebooks begin with the vectors of the smallest ids and are moved to the middle of
their parts in each round, as in k-means.

The nearest entry is found by equal-average search: entries are sorted by the sum of
their components, and a part looks at them outward from its own sum. Two points
whose sums differ by g are at least g / sqrt(components) apart, so the search ends
where that exceeds the best distance so far. The result is exact.

Components are turned into floor(scale * x), and all that follows are integers: the
result doesn't depend on how rows are dealt. Tasks sum up their own parts, and only
one row per codebook component reaches the driver.

Vectors that are null or hold a null, infinite or undefined component take no part.
Vectors that are shorter than the longest count as ending in zeros, also to make
the parts equal. Components too large for exact sums are held to the largest value
that allows them (beyond 2**18 for 64 components). Rows that repeat an id are vectors
of their own; of equal ids, the smaller vector (by the first component that differs)
comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.llm.common import join_per_key, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Components worked on at once.
CHUNK = 1 << 20


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each point's nearest entry, the lower one if several are, and the
    squared distance. Both arguments hold one integer vector a row."""
    own, sums = points.sum(axis=1), entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, last = sums[order], len(entries) - 1
    above = np.searchsorted(sums, own)
    below = above - 1
    index = np.full(len(points), len(entries))
    best = np.full(len(points), np.iinfo(np.int64).max)
    at = np.arange(len(points))
    while True:
        at = at[(below[at] >= 0) | (above[at] <= last)]
        to_below = own[at] - sums[below[at]]
        to_above = sums[np.minimum(above[at], last)] - own[at]
        down = (above[at] > last) | ((below[at] >= 0) & (to_below <= to_above))
        gap = np.where(down, to_below, to_above)
        # Rounded up, the quotient exceeds an integer exactly when it does itself.
        near = -(-gap * gap // points.shape[1]) <= best[at]
        at, down = at[near], down[near]
        if not len(at):
            return index, best
        entry = order[np.where(down, below[at], above[at])]
        below[at] -= down
        above[at] += ~down
        distance = ((points[at] - entries[entry]) ** 2).sum(axis=1)
        closer = (distance < best[at]) | ((distance == best[at]) & (entry < index[at]))
        index[at[closer]], best[at[closer]] = entry[closer], distance[closer]


def whole_vectors(vectors: pa.ListArray, width: int, parts: int, scale: int) -> np.ndarray:
    """Usable vectors as integers, by vector, part and place in the part."""
    size = max(1, ceil(width / parts))
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), parts * size))
    if (lengths == out.shape[1]).all():
        out = values.reshape(out.shape)
    else:
        row = np.repeat(np.arange(len(vectors)), lengths)
        out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    # Squared distances of vectors and squared sums of parts then fit into a long.
    most = (1 << 30) // max(size, ceil(sqrt(out.shape[1])))
    return np.clip(np.floor(out * scale), -most, most).astype(np.int64).reshape(-1, parts, size)


def _by_part(batch: pa.RecordBatch, codebooks: np.ndarray, width: int, scale: int):
    """Slices of a batch: the first row, the vectors, their codes and distances by part."""
    parts = len(codebooks)
    step = max(1, CHUNK // max(1, width))
    for first in range(0, batch.num_rows, step):
        vectors = whole_vectors(batch.column("vector").slice(first, step), width, parts, scale)
        found = [nearest(vectors[:, p], codebooks[p]) for p in range(parts)]
        yield first, vectors, *(np.stack(x, axis=1) for x in zip(*found))


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   keep: list[str] | None = None) -> DataFrame:
    """vec_id and vector of the rows whose vector can be compressed, and the columns in ``keep``."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), *(keep or []))


def train_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Integer codebooks, by part, entry and place in the part, from usable vectors of up to
    ``width`` components. Fewer vectors than ``entries`` give as many entries."""
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).toArrow()
    column = first.column("vector").combine_chunks()
    codebooks = whole_vectors(column, width, parts, scale).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codebooks = _moved(vectors, codebooks, width, scale)
    return codebooks


def _moved(vectors: DataFrame, codebooks: np.ndarray, width: int, scale: int) -> np.ndarray:
    """Every entry moved to the mean of the parts nearest to it, rounded down."""
    parts, entries, size = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the components, and in a last place the number of parts."""
        sums = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            for _, own, codes, _ in _by_part(batch, codebooks, width, scale):
                for p in range(parts):
                    np.add.at(sums[p, :, :size], codes[:, p], own[:, p])
                    sums[p, :, size] += np.bincount(codes[:, p], minlength=entries)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "total"])

    totals = np.zeros(parts * entries * (size + 1), object)
    summed = vectors.select("vector").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(
        F.sum(F.col("total").cast("decimal(19,0)")).alias("total"))
    for row in summed.collect():
        totals[row["cell"]] = int(row["total"])
    totals = totals.reshape(parts, entries, size + 1)
    used = totals[:, :, size] > 0
    moved = codebooks.copy()
    moved[used] = (totals[used][:, :size] // totals[used][:, size:]).astype(np.int64)
    return moved


def encode(vectors: DataFrame, codebooks: np.ndarray, width: int, scale: int = SCALE) -> DataFrame:
    """Usable vectors with ``code`` (a byte for each part) and ``error``, the squared
    distance to what the code stands for, in place of the vector."""
    carried = [c for c in vectors.columns if c != "vector"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, own, codes, errors in _by_part(batch, codebooks, width, scale):
                rows = batch.slice(first, len(own))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in carried]
                    + [pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                       pa.array(errors.sum(axis=1))], [*carried, "code", "error"])

    schema = vectors.select(*carried).withColumns(
        {"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema
    return vectors.mapInArrow(assign, schema)


def decode(codes: np.ndarray, codebooks: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vectors that codes (one byte for each part, a code a row) stand for."""
    entries = codebooks[np.arange(len(codebooks)), codes]
    return (entries.reshape(len(codes), -1) + 0.5) / scale


def compress(df: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding",
             keep: list[str] | None = None) -> tuple[DataFrame, np.ndarray]:
    """vec_id, the columns in ``keep``, code and error of every usable vector; and the codebooks."""
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, for up to 256 entries")
    vectors = usable_vectors(df, id_col, vector_col, keep)
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    codebooks = train_codebooks(vectors, width, parts, entries, rounds, scale)
    return encode(vectors, codebooks, width, scale), codebooks


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's code and error, and the summed error of the vectors of its label."""
    table = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    codes, codebooks = compress(table, keep=["label"])
    # In an array, a missing label equals another one.
    codes = stored(codes.withColumn("label", F.array("label")))
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_per_key(codes, by_label, ["label"], "n").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
