"""Exact search for the largest inner products, by length.

Vectors are sorted by length into buckets. A query's tenth-best score so far is its
threshold. Divided by the lengths of query and bucket it becomes a threshold for
the cosine, which differs from bucket to bucket:

* above 1, no vector of the bucket can reach it, nor any of a later, shorter one;
* if it is high, only vectors whose coordinate at the query's largest coordinate
  lies in a narrow range can reach it, and the others are skipped;
* else, vectors are skipped by length alone.

What is left is verified with exact products of integers. The longest vectors of
all give each query a first threshold before the others are read.

Components are turned into floor(scale * x). Vectors that are null or hold a null,
infinite or undefined component take no part. Shorter vectors count as ending in
zeros. A score outside the range of a long becomes the nearest long.

A repeated id counts once: as a query with the greatest of its vectors (by the first
component that differs), as a neighbour with its best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hisaab.llm.common import stored

SCALE = 1024
BEST = 10
BUCKET = 1024
# Queries sent to all tasks at once; there is a pass for each block of them.
QUERY_BLOCK = 4096
# Cosine from which a bucket is searched by coordinate.
BY_COORDINATE = 0.7
_LONG = 1 << 63


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of integers held as doubles, exact and as longs."""
    largest = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * max(1, len(query))
    if largest < 1 << 53:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([min(_LONG - 1, max(-_LONG, sum(int(a) * b for a, b in zip(v, whole))))
                     for v in vectors], np.int64)


class _Best:
    """The best scores of one query: (score, vec_id), ties to the smaller id, each id once."""

    def __init__(self, threshold: float):
        self.threshold, self.ids, self.scores = threshold, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray, size: int) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, ~scores))
        if len(set(ids[order[:size]].tolist())) < min(size, len(order)):
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        order = order[:size]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == size:
            self.threshold = max(self.threshold, float(self.scores[-1]))


def _search_bucket(ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, query_ids: np.ndarray,
                   queries: np.ndarray, best: list[_Best], size: int) -> None:
    """Search vectors sorted by falling length for all queries."""
    units = vectors / np.maximum(lengths, 1)[:, None]
    norms = np.linalg.norm(queries, axis=1)
    for number, query in enumerate(queries):
        mine, norm = best[number], norms[number] * (1 + 1e-9)
        reach = mine.threshold / norm if norm else 0.0
        if lengths[0] < reach:
            continue
        # Lengths fall, so those that can reach the threshold come first.
        end = int(np.searchsorted(-lengths, -reach, "right")) if reach > 0 else len(ids)
        picked = np.arange(end)
        cosine = min(1.0, reach / lengths[0]) if lengths[0] else 0.0
        if cosine >= BY_COORDINATE:
            # The angles to an axis differ by no more than the angle between them.
            focus = int(np.abs(query).argmax())
            own, most = np.arccos(np.clip(query[focus] / norm, -1, 1)), np.arccos(cosine) + 1e-6
            at_focus = units[:end, focus]
            picked = np.flatnonzero((at_focus >= np.cos(min(np.pi, own + most)) - 1e-9)
                                    & (at_focus <= np.cos(max(0.0, own - most)) + 1e-9))
        picked = picked[ids[picked] != query_ids[number]]
        if len(picked):
            mine.add(ids[picked], products(vectors[picked], query), size)


def _search(queries, size: int):
    """Each task's best for each query, from rows sorted by falling length."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vectors, thresholds = queries.value
        best = [_Best(t) for t in thresholds]
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                part = batch.slice(at, BUCKET)
                rows = [np.asarray(v, np.float64) for v in part.column(1).to_pylist()]
                width = max(vectors.shape[1], *map(len, rows))
                padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
                _search_bucket(part.column(0).to_numpy(), _matrix(rows, width),
                               part.column(2).to_numpy(), query_ids, padded, best, size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, [len(b.ids) for b in best])),
             pa.array(np.concatenate([np.empty(0, np.int64), *(b.ids for b in best)])),
             pa.array(np.concatenate([np.empty(0, np.int64), *(b.scores for b in best)]))],
            ["query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, is_query: Column, size: int = BEST, scale: int = SCALE,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for each row where ``is_query``, the
    other rows with the largest inner products."""
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector"), is_query.alias("query"))
    rows = rows.withColumn("length", F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x)))
    rows = stored(rows.repartitionByRange(F.desc("length"), "vec_id")
                  .sortWithinPartitions(F.desc("length"), "vec_id"))
    longest = list({r["vec_id"]: r["vector"] for r in
                    rows.orderBy(F.desc("length"), "vec_id").limit(BUCKET).collect()}.items())
    found, after = None, None
    while True:
        more = rows.where("query" if after is None else F.col("query") & (F.col("vec_id") > after))
        block = more.groupBy("vec_id").agg(F.max("vector").alias("vector")).orderBy("vec_id").limit(
            QUERY_BLOCK).collect()
        if found is not None and not block:
            return found
        part = _top_of_block(rows, block, longest, size)
        found = part if found is None else found.unionByName(part)
        if len(block) < QUERY_BLOCK:
            return found
        after = block[-1]["vec_id"]


def _top_of_block(rows: DataFrame, block: list, longest: list, size: int) -> DataFrame:
    width = max([1, *(len(r["vector"]) for r in block), *(len(v) for _, v in longest)])
    ids = np.array([r["vec_id"] for r in block], np.int64)
    queries = _matrix([np.asarray(r["vector"]) for r in block], width)
    first = _matrix([np.asarray(v) for _, v in longest], width)
    first_ids = np.array([i for i, _ in longest], np.int64)
    thresholds = []
    for own, query in zip(ids, queries):
        scores = np.sort(products(first[first_ids != own], query))[::-1]
        thresholds.append(float(scores[size - 1]) if len(scores) >= size else float("-inf"))
    shared = rows.sparkSession.sparkContext.broadcast((ids, queries, thresholds))
    best = rows.select("vec_id", "vector", "length").mapInArrow(
        _search(shared, size), "query_id long, vec_id long, score long")
    # Copies of an id may have been found by different tasks.
    best = best.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the largest products for every hundredth vector."""
    return top_products(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"),
                        F.col("vec_id") % 100 == 0)
