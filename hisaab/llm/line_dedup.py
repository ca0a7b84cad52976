"""Repeated runs of lines, found in a suffix array over line numbers.

Every distinct line gets an integer name. Prefix doubling then names runs of 2, 4,
8, ... lines from the names of their halves, keeping only runs that occur more than
once. Any run is told by its length and the names of the two doubled runs that cover
it from either end, so runs with the same prefix of that length fall together.

A line is deleted if it lies in a run of at least ``LEAST_WORDS`` words that occurred
before: in a smaller doc_id, or earlier in the same document, with its end before the
later run begins. Every such run is a
union of shortest ones that have enough words, counted from its first line onward or
from its last line back, so only those are looked up.

Lines end with a line feed. Null texts have one empty line. Rows equal in id and
text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hisaab.llm.common import id_and_text, join_per_key, read_documents, stored
from hisaab.llm.naming import with_names

LEAST_WORDS = 20
_PLACE = ["doc_id", "text_key", "place"]


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [(t or "").split("\n") for t in batch.column(2).to_pylist()]
        row = pa.array([i for i, own in enumerate(lines) for _ in own], pa.int64())
        flat = [x for own in lines for x in own]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(row), batch.column(1).take(row),
             pa.array([i for own in lines for i in range(len(own))], pa.int32()),
             pa.array([len(x.split()) for x in flat], pa.int32()), pa.array(flat, pa.string())],
            [*_PLACE, "words", "line"])


def shortest_runs(places: list[int], words: list[int], least: int) -> set[tuple[int, int]]:
    """(first line, length) of the shortest runs of adjacent ``places`` with at least
    ``least`` words, from each line onward and from each line back."""
    found, first, total = set(), 0, 0
    for last, place in enumerate(places):
        if last and place != places[last - 1] + 1:
            first, total = last, 0
        total += words[last]
        ended = False
        while total >= least:
            # The run from ``first`` to here is the shortest one from its first line.
            ended = True
            found.add((places[first], last - first + 1))
            total -= words[first]
            first += 1
        if not ended and first and places[first] == places[first - 1] + 1:
            # Going back from here takes in lines already passed.
            start, have = first, total
            while have < least and start and places[start] == places[start - 1] + 1:
                start -= 1
                have += words[start]
            if have >= least:
                found.add((places[start], last - start + 1))
    return found


def _runs(least: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(shortest_runs([x["place"] for x in own], [x["words"] for x in own], least))
                     for own in batch.column(2).to_pylist()]
            row = pa.array([i for i, own in enumerate(found) for _ in own], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(row), batch.column(1).take(row),
                 pa.array([p for own in found for p, _ in own], pa.int32()),
                 pa.array([n for own in found for _, n in own], pa.int32())], [*_PLACE, "length"])

    return runs


def _repeated(named: DataFrame) -> DataFrame:
    """Rows whose name occurs more than once."""
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return join_per_key(named, counts, ["name"], "n").drop("n")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """doc_id, text_key (hash of the text) and removed: the numbers of the lines to
    delete, for each document that has any."""
    texts = id_and_text(docs, id_col, text_col).select(
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    lines = texts.mapInArrow(
        _split_lines, "doc_id long, text_key long, place int, words int, line string")
    shared = stored(_repeated(with_names(lines, ["line"], ["doc_id", "place"])).distinct())
    by_document = shared.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("place", "words"))).alias("lines"))
    runs = stored(by_document.mapInArrow(
        _runs(least_words), "doc_id long, text_key long, place int, length int"))
    longest = runs.agg(F.max("length")).first()[0] or 0
    names, size, told = shared.select(*_PLACE, "name"), 1, []
    while size <= longest:
        fitting = runs.where(F.col("length").between(size, 2 * size - 1))
        ends = names.select("doc_id", "text_key", F.col("place").alias("end"), F.col("name").alias("to"))
        told.append(fitting.join(names, _PLACE).withColumn("end", F.col("place") + F.col("length") - size)
                    .join(ends, ["doc_id", "text_key", "end"]))
        after = names.select("doc_id", "text_key", (F.col("place") - size).alias("place"),
                             F.col("name").alias("right"))
        size *= 2
        if size <= longest:
            pairs = names.withColumnRenamed("name", "left").join(after, _PLACE)
            names = stored(_repeated(with_names(pairs, ["left", "right"], ["doc_id", "place"])))
    if not told:
        return runs.select("doc_id", "text_key", F.array("place").alias("removed"))
    # Both are read several times below, and would repeat the joins of all lengths each time.
    told = stored(reduce(DataFrame.unionByName, told).select(*_PLACE, "length", "name", "to"))
    first = stored(told.groupBy("length", "name", "to").agg(
        F.min(F.struct(*_PLACE)).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    # A run that overlaps the first copy in its own document is part of it.
    apart = (F.struct("doc_id", "text_key") != F.struct("first.doc_id", "first.text_key")) | (
        F.col("place") >= F.col("first.place") + F.col("length"))
    later = join_per_key(told, first, ["length", "name", "to"], "n").where(
        (F.struct(*_PLACE) > F.col("first")) & apart)
    removed = F.explode(F.sequence("place", F.col("place") + F.col("length") - 1))
    return later.select("doc_id", "text_key", removed.alias("line")).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set("line")).alias("removed"))


def delete_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines."""
    removed = repeated_lines(docs, least_words).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__text"), F.col("removed").alias("__removed"))
    kept = F.array_join(F.filter(F.split("text", "\n", -1),
                                 lambda _, i: ~F.array_contains("__removed", i)), "\n")
    return (docs.join(removed, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__text")), "left")
            .withColumn("text", F.when(F.col("__removed").isNull(), F.col("text")).otherwise(kept))
            .select(*docs.columns))


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its number of lines and those that repeat earlier runs."""
    docs = read_documents(spark, root)
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return lines.join(repeated_lines(docs), ["doc_id", "text_key"], "left").select(
        "doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines"))
