"""Consecutive positions over a whole (sorted) DataFrame without one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Instead the rows are range-partitioned and sorted, each partition
is counted, and a running sum over those counts (one row per partition, a
bounded table) gives each partition's starting offset. A row's position is
its partition offset plus its index inside the sorted partition. Range bounds come
from a sample, which differs between runs, so the dealt rows are stored once in the
shared folder, and both the counts and the result read them there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hisaab.session import fresh_dir

# A partition's rows get ids ``(partition << 33) + index`` from
# monotonically_increasing_id; masking the low 33 bits recovers the index.
_INDEX_MASK = (1 << 33) - 1


def global_positions(df: DataFrame, order: list[Column | str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3 ... in ascending ``order`` (nulls last) over the
    whole DataFrame."""
    cols = [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in order]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_index", F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_MASK))))
    dealt = fresh_dir(df.sparkSession, "positions")
    ranged.write.parquet(dealt)
    ranged = df.sparkSession.read.schema(ranged.schema).parquet(dealt)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a bounded side, so it is broadcast.
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_index") + 1)
                        .cast("int"))
            .drop("_part", "_index", "_offset"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a small input round-robin, or by ``keys``, into
    ``spark.sql.shuffle.partitions`` parts before it is expanded (``explode`` of day
    ranges).

    Adaptive execution sizes partitions by their input, so a few thousand
    aggregated rows would land in one task, which would then expand them into
    millions of rows alone (and keep that single partition through later
    operators keyed the same way). An exchange with an explicit count is
    not coalesced.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, *keys)
