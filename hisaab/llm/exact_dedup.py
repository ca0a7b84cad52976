"""Exact duplicates, found by naming blocks of text.

Texts are compared after lower-casing A-Z only. Each text is cut into blocks of
fixed size. Sorting all blocks gives equal blocks the same integer name. Then
adjacent names are paired and the pairs named in the same way, again and again,
until each document has one name. Two documents have the same name after the
same number of rounds exactly when their texts are equal; no hash decides it.

Rows equal in id and text count as one document. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.llm.common import id_and_text, join_per_key, read_documents, stored
from hisaab.llm.naming import with_names

BLOCK_BYTES = 4096


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.ascii_lower(pc.fill_null(batch.column(1), "")).cast(pa.binary()).to_pylist()
        counts = [max(1, -(-len(t) // BLOCK_BYTES)) for t in texts]
        row = pa.array(np.repeat(np.arange(len(texts)), counts))
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), digests.take(row),
             pa.array([i for n in counts for i in range(n)], pa.int32()),
             pa.array([t[i * BLOCK_BYTES:(i + 1) * BLOCK_BYTES]
                       for t, n in zip(texts, counts) for i in range(n)], pa.binary())],
            ["doc_id", "digest", "place", "block"])


def _sequences(named: DataFrame) -> DataFrame:
    """Each document's names in order."""
    return named.groupBy("doc_id", "digest").agg(
        F.array_sort(F.collect_set(F.struct("place", "name")))["name"].alias("names"))


def text_names(docs: DataFrame) -> DataFrame:
    """doc_id, digest (SHA-256 of the text as compared) and the document's
    identity: ``rounds`` and ``name``."""
    blocks = docs.mapInArrow(_blocks, "doc_id long, digest binary, place int, block binary")
    rest = stored(_sequences(with_names(blocks, ["block"], ["doc_id", "place"])))
    done, rounds = [], 0
    while True:
        done.append(rest.where(F.size("names") == 1)
                    .select("doc_id", "digest", F.lit(rounds).alias("rounds"),
                            F.col("names")[0].alias("name")))
        rest = rest.where(F.size("names") > 1)
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
        rounds += 1
        place = F.explode(F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2).cast("int")))
        pairs = rest.select("doc_id", "digest", "names", place.alias("place")).select(
            "doc_id", "digest", "place", F.get("names", F.col("place") * 2).alias("left"),
            F.coalesce(F.get("names", F.col("place") * 2 + 1), F.lit(-1)).alias("right"))
        rest = stored(_sequences(with_names(pairs, ["left", "right"], ["doc_id", "place"])))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, digest, keep_id (the largest id with that
    text), group_size and kept."""
    named = stored(text_names(id_and_text(docs, id_col, text_col)))
    groups = named.groupBy("rounds", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return join_per_key(named, groups, ["rounds", "name"], "group_size").select(
        "doc_id", "digest", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: that of the largest id."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("__id"), F.col("digest").alias("__digest"))
    lowered = F.translate(F.coalesce(text_col, F.lit("")), ascii_uppercase, ascii_lowercase)
    keyed = docs.withColumns({"__key": F.col(id_col).cast("long"),
                              "__text": F.unhex(F.sha2(lowered, 256))})
    return (keyed.join(kept.hint("merge"), F.col("__key").eqNullSafe(F.col("__id"))
                       & (F.col("__text") == F.col("__digest")), "left_semi")
            .dropDuplicates(["__key", "__text"]).drop("__key", "__text"))


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which copy of its text stays and how many there are."""
    return exact_duplicates(read_documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
