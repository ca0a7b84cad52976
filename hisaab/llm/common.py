"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.session import shared_dir

# Keys joined by broadcast because they have the most rows; every other key
# then has at most this fraction of the rows.
HEAVY_KEYS = 1000
# Bytes of text that a task works on at once, except for longer single texts.
TEXT_CHUNK = 1 << 20


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just the two columns an operator reads, as ``doc_id`` and ``text``."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def text_chunks(batches: Iterator[pa.RecordBatch], size: int = TEXT_CHUNK) -> Iterator[pa.RecordBatch]:
    """Rows (id, text) in batches of about ``size`` bytes of text."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy()) // size
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def sparing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; the memory that Arrow and the C library keep for later goes back
    after each one.

    Python processes outlive their task, and would hold it through the steps that follow.
    """
    # Only some C libraries have this function.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder, so that
    a lost executor costs no recomputation and plans stay short."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished, unreferenced steps now.

    It does so once the driver has collected their objects, which can take long; a job
    calls this between two steps that each shuffle much.
    """
    for _ in range(2):
        gc.collect()
        time.sleep(0.5)  # Python's references are dropped in the background
        spark.sparkContext._jvm.System.gc()


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Join ``rows`` to ``per_key``, which has one row per key and its number of
    rows in ``count``.

    The keys with the most rows are joined by broadcast (``HEAVY_KEYS`` rows at
    most), the others by a shuffle, so that no key sends a large share of the
    rows to one task. Ties in the count go by key: both parts of the join choose
    the heavy keys anew and must agree on them.
    """
    heavy = F.broadcast(per_key.orderBy(F.desc(count), *keys).limit(HEAVY_KEYS))
    return (rows.join(heavy, keys)
            .unionByName(rows.join(heavy.select(*keys), keys, "left_anti").join(per_key, keys)))
