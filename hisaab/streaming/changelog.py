"""Tables kept current by streams, merged by key when they are read.

Each micro-batch stores just the rows it changed, in a folder of its own that a
replay writes anew, so a restart never duplicates a batch. A reader takes the latest
row of each key or, for a table of sums, adds a key's rows up. After every ``MERGE_EVERY`` batches the rows are merged into a new
version of the table, and readers go on from there: what they read stays in
proportion to the table, however long the stream has run. Older versions and
batches are no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.sources import latest_version, read_if_exists

BATCH_COL = "batch_id"
MERGE_EVERY = 20


def merged_path(table: str) -> str:
    """Folder of the merged versions; version N holds all before batch N * ``MERGE_EVERY``."""
    return f"{table}/merged"


def store_batch(rows: DataFrame, batch_id: int, table: str, keys: list[str],
                values: list[str], sums: bool = False) -> None:
    """Store the rows that micro-batch ``batch_id`` changed, or what it adds to a table of
    ``sums``, merging first when due."""
    spark, number = rows.sparkSession, batch_id // MERGE_EVERY
    version = f"{merged_path(table)}/version={number}"
    if number and latest_version(spark, merged_path(table)) != version:
        current_values(spark, table, keys, values, sums=sums).write.mode("overwrite").parquet(version)
    rows.write.mode("overwrite").parquet(f"{table}/since={number}/{BATCH_COL}={batch_id}")


def current_values(spark: SparkSession, table: str, keys: list[str], values: list[str],
                   before: int | None = None, sums: bool = False) -> DataFrame:
    """Latest row of each key (a partial ``max_by`` aggregate), or its ``sums``, of the
    batches below ``before`` when given."""
    version = latest_version(spark, merged_path(table))
    number = 0 if version is None else int(version.rpartition("=")[2])
    rows = read_if_exists(spark, f"{table}/since={number}")
    if rows is not None and before is not None:
        rows = rows.filter(F.col(BATCH_COL) < before)
    if version is not None:
        merged = spark.read.parquet(version).withColumn(BATCH_COL, F.lit(-1))
        rows = merged if rows is None else merged.unionByName(rows)
    if rows is None:
        raise FileNotFoundError(f"no batch is stored in {table!r} yet")
    if sums:
        return rows.groupBy(*keys).agg(*[
            F.sum(v).cast(rows.schema[v].dataType).alias(v) for v in values])
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL))
    return (rows.groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))
