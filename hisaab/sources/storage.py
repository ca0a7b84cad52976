"""Writing tables.

Plain Parquet folders have no MERGE, and overwriting a folder that the same
plan reads destroys it. Writers here therefore either write a new snapshot
folder (refusing a target that is one of the inputs), or append only rows
whose key is not yet stored, which makes reruns and restarts idempotent. A
table that is replaced as a whole is a folder of numbered snapshots.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


VERSION = "version="


def _norm(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


def check_not_input(target: str, inputs: list[str]) -> None:
    """Refuse a target that is, contains or lies inside one of the inputs."""
    t = _norm(target)
    for source in inputs:
        s = _norm(source)
        if t == s or t.startswith(s + os.sep) or s.startswith(t + os.sep):
            raise ValueError(f"refusing to write {target!r}: it is an input of the job ({source!r})")


def write_snapshot(df: DataFrame, target: str, inputs: list[str],
                   partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot folder; an existing target is an error."""
    check_not_input(target, inputs)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def file_system(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system Spark reads it from."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _versions(spark: SparkSession, table: str) -> dict[int, object]:
    folder, files = file_system(spark, table)
    if not files.exists(folder):
        return {}
    paths = [status.getPath() for status in files.listStatus(folder)]
    return {int(p.getName()[len(VERSION):]): p for p in paths if p.getName().startswith(VERSION)}


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Folder of the newest version of ``table`` (below ``before`` when given)
    whose write finished, or ``None``."""
    _, files = file_system(spark, table)
    for number, path in sorted(_versions(spark, table).items(), reverse=True):
        done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
        if (before is None or number < before) and files.exists(done):
            return f"{table}/{VERSION}{number}"
    return None


def next_version(spark: SparkSession, table: str) -> str:
    """Unused folder for a new version of ``table``. Readers keep to the version
    they opened, and see the new one once it is complete."""
    return f"{table}/{VERSION}{max(_versions(spark, table), default=0) + 1}"


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if (err.getCondition() or "") == "PATH_NOT_FOUND" or "Path does not exist" in str(err):
            return None
        raise


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a job has written; one that got no rows yet is empty."""
    stored = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def append_new_rows(spark: SparkSession, rows: DataFrame, target: str, key: list[str],
                    partition_by: list[str] | None = None, order_col: str = "seq") -> int:
    """Append the rows whose ``key`` is not stored in ``target`` yet.

    The stored side is read only within the ``order_col`` range of the new
    rows, a filter Parquet statistics turn into file and row-group skipping,
    so the check touches recent files rather than the whole table. Returns the
    number of rows appended.
    """
    rows = rows.dropDuplicates(key)
    existing = read_if_exists(spark, target)
    if existing is not None:
        if missing := set(key) - set(existing.columns):
            raise ValueError(f"{target!r} lacks the key columns {sorted(missing)}")
        bounds = rows.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return 0
        stored = (existing.filter(F.col(order_col).between(bounds["lo"], bounds["hi"]))
                  .select(*key))
        rows = rows.join(stored, on=key, how="left_anti")
    rows = rows.persist()
    try:
        count = rows.count()
        if count:
            writer = rows.write.mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(target)
        return count
    finally:
        rows.unpersist()
