"""A corpus from raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept, and is written as
Parquet before the next one reads it, so a lost executor never costs more than a
stage. A stage's table is deleted once the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hisaab.llm import exact_dedup, language_id, mixing, packing, simhash
from hisaab.llm.common import read_documents
from hisaab.session import fresh_dir
from hisaab.sources.storage import file_system


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents in no language: those without a letter. Others get their language,
    where it is missing."""
    return language_id.keep_known_languages(docs, language_id.train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents until the sources have their target weights."""
    return mixing.mix_documents(docs, mixing.label_weights(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_copies),
    ("near-deduplication", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    folder = fresh_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            done, files = file_system(spark, f"{folder}/{number - 1}")
            files.delete(done, True)
    return docs
