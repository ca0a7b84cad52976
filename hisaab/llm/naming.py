"""Integer names for equal keys, by one distributed sort.

Rows are range-partitioned by a hash of their key and then by further columns,
so that a key with very many rows spreads over several tasks. Inside a sorted
partition each run of equal keys gets the next integer. A run that crosses into
the next partition keeps the name it began with; for this, each partition
reports the digests of its first and last key, and only those go to the driver.

Inside a batch keys are compared in full, elsewhere by SHA-256, so different keys never
share a name. A key that spreads over partitions could get two names if another key had
the same 64-bit sorting hash and lay between its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from hisaab.llm.common import stored

# A name is the partition's number, shifted, plus the run's number in it.
SHIFT = 40


def _key(columns: list[pa.Array], row: int) -> bytes:
    """The SHA-256 of a row's key, for comparisons across the edge of a partition or batch."""
    return hashlib.sha256(repr([c[row].as_py() for c in columns]).encode()).digest()


def _number_runs(keys: list[str], carried: list[str]):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << SHIFT
        first, last, run, schema = None, None, -1, None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            columns = [batch.column(k) for k in keys]
            begins = np.zeros(n, bool)
            for c in columns:
                begins[1:] |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
            key = _key(columns, 0)
            begins[0] = key != last
            first = key if first is None else first
            names = run + np.cumsum(begins)
            run, last = int(names[-1]), _key(columns, n - 1)
            out = pa.RecordBatch.from_arrays(
                [batch.column(c) for c in carried]
                + [pa.array(base + names), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())],
                [*carried, "name", "first_key", "last_key"])
            schema = out.schema
            yield out
        if schema is not None:
            ends = [pa.array([base + run]), pa.array([first]), pa.array([last])]
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, schema.field(c).type) for c in carried] + ends, schema.names)

    return number


def _continued(ends: list) -> list[tuple[int, int]]:
    """(name, earlier name) of each partition's first run that began in a
    partition before it."""
    renamed, last_key, last_name = {}, None, None
    for end in sorted(ends, key=lambda e: e["name"]):
        if end["first_key"] == last_key:
            renamed[end["name"] >> SHIFT << SHIFT] = last_name
        last_key, last_name = end["last_key"], renamed.get(end["name"], end["name"])
    return list(renamed.items())


def with_names(df: DataFrame, keys: list[str], spread: list[str]) -> DataFrame:
    """Replace the non-null ``keys`` of each row by one long ``name``: equal for
    equal keys, different for different ones.

    ``spread`` are columns in which rows of one key differ. The result is
    stored.
    """
    carried = [c for c in df.columns if c not in keys]
    fields = [StructField(f.name, f.dataType) for f in df.schema if f.name in carried]
    schema = StructType([*fields, StructField("name", LongType()),
                         StructField("first_key", BinaryType()), StructField("last_key", BinaryType())])
    named = stored(
        df.withColumn("key_hash", F.xxhash64(*keys)).repartitionByRange("key_hash", *spread)
        .sortWithinPartitions("key_hash", *keys).mapInArrow(_number_runs(keys, carried), schema))
    renamed = _continued(named.where("first_key is not null")
                         .select("name", "first_key", "last_key").collect())
    names = named.where("first_key is null").drop("first_key", "last_key")
    if not renamed:
        return names
    # One row for each partition at most.
    earlier = df.sparkSession.createDataFrame(renamed, "name long, earlier long")
    return (names.join(F.broadcast(earlier), "name", "left")
            .select(*carried, F.coalesce("earlier", "name").alias("name")))
