"""Reading stored tables by name.

A table ``name`` under a root folder is ``<root>/<name>.parquet`` (one file or
a folder of files) or, for ``fmt="csv"``, ``<root>/<name>.csv`` with a
header. Columns are bound by header name and cast to the declared schema, so
reordered columns never swap values. A missing table reads as its declared
empty table; any other read error fails the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hisaab.sources.schemas import TABLES
from hisaab.sources.storage import file_system


# A table missing one of these columns is replaced by its declared empty
# table: without them its rows cannot be used at all.
REQUIRED_COLUMNS = {
    "ledger_entries": ["txn_date"],
    "split_entries": ["debtor"],
    "card_wallet": ["card_name"],
}
# What Spark says of a folder without any Parquet file in it.
NO_FILES = "UNABLE_TO_INFER_SCHEMA"


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _is_missing(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """The declared empty table for ``name``."""
    return spark.createDataFrame([], TABLES[name])


def conform(df: DataFrame, schema: StructType, blank_text: bool = False) -> DataFrame:
    """Select the declared columns by name and cast them; absent columns are null.

    With ``blank_text`` (text formats, where a blank cell and a missing value
    look the same) text columns read blank cells as ``''`` rather than null,
    so a blank category or payer stays a group of its own.
    """
    present = set(df.columns)

    def column(f):
        if f.name not in present:
            return F.lit(None).cast(f.dataType)
        c = F.col(f"`{f.name}`").cast(f.dataType)
        if blank_text and isinstance(f.dataType, StringType):
            c = F.coalesce(c, F.lit(""))
        return c

    return df.select([column(f).alias(f.name) for f in schema.fields])


def conform_table(spark: SparkSession, df: DataFrame, name: str,
                  blank_text: bool = False) -> DataFrame:
    """Conform ``df`` to the declared schema of ``name``; a table lacking a
    required column becomes the declared empty table."""
    if any(c not in df.columns for c in REQUIRED_COLUMNS.get(name, [])):
        return empty_table(spark, name)
    return conform(df, TABLES[name], blank_text)


def stored_columns(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> list[str]:
    """Names of the columns that a stored table has; a missing table has those declared."""
    try:
        return spark.read.option("header", True).format(fmt).load(table_path(root, name, fmt)).columns
    except AnalysisException as err:
        if _is_missing(err) or err.getCondition() == NO_FILES:
            return TABLES[name].names
        raise


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               multi_line: bool = False) -> DataFrame:
    """Read one stored table with its declared schema (see module doc).

    CSV files are split among tasks unless ``multi_line`` says that quoted cells
    may hold line breaks; then one task reads each file.
    """
    schema = TABLES[name]
    path = table_path(root, name, fmt)
    try:
        if fmt == "parquet":
            required = REQUIRED_COLUMNS.get(name)
            if required and not set(required) <= set(stored_columns(spark, root, name)):
                return empty_table(spark, name)
            return spark.read.schema(schema).parquet(path)
        if fmt == "csv":
            raw = (spark.read.option("header", True).option("multiLine", multi_line)
                   .option("escape", '"').csv(path))
            return conform_table(spark, raw, name, blank_text=True)
        raise ValueError(f"unsupported format {fmt!r}")
    except AnalysisException as err:
        if _is_missing(err):
            return empty_table(spark, name)
        raise


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system Spark reads it from."""
    jvm_path, files = file_system(spark, path)
    return files.exists(jvm_path) and files.getFileStatus(jvm_path).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored Parquet table as a file stream, with its declared schema.

    A table stored as one file is watched through its folder with a file-name
    filter; a table stored as a folder is watched directly, so new files
    landing in it become new micro-batches.
    """
    schema = TABLES[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    folder, _, file = path.rpartition("/")
    return reader.option("pathGlobFilter", file).parquet(folder)
