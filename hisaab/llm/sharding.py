"""Shards of nearly equal size, cut at sampled splitters.

Documents are ordered by a hash of their text, so equal texts are neighbours. A
sample of the documents, each drawn with a chance in proportion to its size, gives
splitters at even quantiles. They cut the order into many more ranges than shards;
a splitter itself is a range, so a text with very many copies has its own. Ranges
that exceed a shard are subdivided by id. Then the exact sizes of all ranges are
known, and the largest range left always goes to the emptiest shard.

Equal texts share a shard unless together they exceed one.

A document's size is its UTF-8 bytes plus 1; a null text has none. Rows equal in id
and text get places of their own.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hisaab.llm.common import read_documents, stored

SHARDS = 8
# Ranges for each shard, and sampled documents for each range.
RANGES = 256
SAMPLES = 16


def _splitters(rows: DataFrame, total: int, shards: int) -> np.ndarray:
    """Keys at even quantiles of a size-weighted sample of about
    ``shards * RANGES * SAMPLES`` documents."""
    chance = F.col("size") * (shards * RANGES * SAMPLES / total)
    drawn = F.pmod(F.xxhash64("key", "doc_id"), F.lit(1 << 40)) / float(1 << 40) < chance
    # A document over the sampling distance stands for several draws.
    sample = rows.where(drawn).select("key", F.greatest(F.lit(1.0), chance).alias("weight")).toPandas()
    if sample.empty:
        return np.empty(0, np.int64)
    sample = sample.sort_values("key")
    until = sample["weight"].cumsum().to_numpy()
    picked = np.searchsorted(until, np.arange(1, shards * RANGES) * until[-1] / (shards * RANGES))
    return np.unique(sample["key"].to_numpy()[np.minimum(picked, len(sample) - 1)])


def _assign(pieces: pd.DataFrame, shards: int, most: float) -> pd.DataFrame:
    """Give each piece (range, part, size, rows) a shard and its first slot. Parts
    of a range stay together unless the range exceeds ``most``."""
    whole = pieces.groupby("range")["size"].transform("sum") <= most
    pieces["unit"] = np.where(whole, -1, pieces["part"])
    units = pieces.groupby(["range", "unit"], as_index=False)["size"].sum().sort_values(
        ["size", "range", "unit"], ascending=[False, True, True])
    loads = [(0, s) for s in range(shards)]
    heapify(loads)
    given = []
    for size in units["size"].tolist():
        load, shard = loads[0]
        given.append(shard)
        heapreplace(loads, (load + size, shard))
    pieces = pieces.merge(units.assign(shard=given)[["range", "unit", "shard"]], on=["range", "unit"])
    pieces = pieces.sort_values(["range", "part"])
    pieces["first_slot"] = pieces.groupby("shard")["rows"].cumsum() - pieces["rows"]
    return pieces[["range", "part", "shard", "first_slot"]]


def shard(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (its place in the shard, from 0)."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")))
    sums = rows.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).first()
    total, count = sums["size"] or 1, sums["rows"]
    splitters = _splitters(rows, total, shards)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        """Odd for a splitter, even for what lies between two."""
        place = np.searchsorted(splitters, key)
        return pd.Series(2 * place + np.isin(key, splitters)).astype("int32")

    ranged = rows.withColumn("range", range_of("key"))
    # At most two ranges for each splitter, and one.
    sizes = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    parts = F.ceil(F.greatest(F.col("size") / total, F.col("rows") / max(1, count))
                   * (shards * RANGES / 4)).cast("int")
    parts = sizes.select("range", parts.alias("parts"))
    cut = stored(ranged.join(F.broadcast(parts), "range").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).drop("parts", "key"))
    pieces = cut.groupBy("range", "part").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).toPandas()
    plan = docs.sparkSession.createDataFrame(
        _assign(pieces, shards, total / shards), "range int, part int, shard int, first_slot long")
    order = Window.partitionBy("range", "part").orderBy("doc_id", "text_crc32")
    return (cut.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(plan), ["range", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return shard(read_documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
