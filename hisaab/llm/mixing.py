"""Mixing sources to target weights.

Sources, in order of their names (by code point, null last), have the weights
5, 2, 1, 5, 2, 1, ... and share the corpus's words in that proportion. No target
exceeds three times its source's words; what that frees is shared again by
weight.

A target takes as many complete epochs of its source as fit. The rest is sampled
without replacement (Efraimidis and Spirakis): each document draws an
exponential key, divided by its quality weight, and the smallest keys are taken
until the budget is spent. The draw is a hash of id and text, so reruns agree.

The running sum never sorts a whole source in one task. Keys fall into fine
buckets whose sums decide all but the bucket in which the budget ends; only that
bucket's documents are sorted. If it is still large, it holds equal keys.

A document of no words takes no part. Null texts have no words. Rows equal in id
and text have equal keys and are taken in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hisaab.llm.common import join_per_key, read_documents, stored

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
BUCKETS = 1 << 16


def word_count(text: Column) -> Column:
    """Words: runs of anything but space and the control characters tab to
    carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """A source's name as a value that is never null and sorts null last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_key, source_size, target: words to take from each source.

    Sources reach their limit in the order of limit by weight. Those at their
    limit get it; the others share what is left by weight.
    """
    # Windows without a partition: their table has one row per source.
    by_source = (sizes.groupBy("source", _key(F.col("source")).alias("source_key")).agg(F.sum("size").alias("source_size"))
                 .withColumn("place", F.row_number().over(
                     Window.orderBy("source_key")) - 1)
                 .withColumn("weight", F.element_at(
                     F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int")))
                 .withColumn("most", F.col("source_size") * MOST_EPOCHS))
    order = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before, onward = (order.rowsBetween(Window.unboundedPreceding, -1),
                      order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onward))
    levels = by_source.withColumn("level", level).withColumn(
        "free", F.col("level") * F.col("weight") < F.col("most"))
    shared = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    return levels.select("source", "source_key", "source_size", F.when(
        F.col("free"), F.least(shared * F.col("weight"), F.col("most").cast("double")))
        .otherwise(F.col("most").cast("double")).alias("target"))


def mix(docs: DataFrame, quality: DataFrame | None = None, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """doc_id, text_key (hash of the text), size, source, source_size, target and
    epochs: how many times the mix takes each document.

    ``quality`` has one row per doc_id at most, with a positive ``weight``;
    other documents weigh 1.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(text_col).alias("text_key"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    weight = F.lit(1.0)
    if quality is not None:
        rows = rows.join(quality.select("doc_id", "weight"), "doc_id", "left")
        weight = F.coalesce("weight", F.lit(1.0))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text_key"), 11) + 0.5) / float(1 << 53)
    # exp(-key) is uniform for weight 1, which spreads the keys over the buckets.
    rows = stored(rows.withColumn("key", -F.log(chance) / weight)
                  .withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * BUCKETS))
                  .select("doc_id", "text_key", "source", "size", "key", "bucket"))
    rows = rows.withColumn("source_key", _key(F.col("source")))
    targets = source_targets(rows).drop("source").withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(0)).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    running = Window.partitionBy("source_key").orderBy("bucket")
    buckets = (rows.groupBy("source_key", "bucket").agg(F.sum("size").alias("bucket_size"))
               .withColumn("until", F.sum("bucket_size").over(running)))
    # The budget ends in one bucket of each source.
    before = F.col("until") - F.col("bucket_size")
    last = buckets.join(targets, "source_key").where(
        (F.col("bucket_size") > 0) & (before <= F.col("budget")) & (F.col("budget") < F.col("until"))
    ).select("source_key", F.col("bucket").alias("last_bucket"), (F.col("budget") - before).alias("left"))
    placed = join_per_key(rows, targets.join(last, "source_key", "left"), ["source_key"], "source_size")
    columns = ["doc_id", "text_key", "size", "source", "source_size", "target"]
    inside = F.coalesce(F.col("bucket") < F.col("last_bucket"), F.lit(True)) & (F.col("budget") > 0)
    whole = placed.where(~F.col("bucket").eqNullSafe(F.col("last_bucket"))).select(
        *columns, (F.col("whole") + inside.cast("long")).alias("epochs"))
    # A document is taken if that brings the sum nearer to the budget.
    taken = F.sum("size").over(Window.partitionBy("source_key").orderBy("key", "doc_id", "text_key")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ending = placed.where(F.col("bucket") == F.col("last_bucket")).select(
        *columns, (F.col("whole") + (taken - F.col("size") / 2 <= F.col("left")).cast("long"))
        .alias("epochs"))
    return whole.unionByName(ending).withColumn(
        "epochs", F.when(F.col("size") > 0, F.col("epochs")).otherwise(0))


def label_weights(spark: SparkSession, root: str) -> DataFrame:
    """Quality weights from the labelled documents: good ones count double, bad
    ones half."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0))
        .alias("weight"))


def mix_documents(docs: DataFrame, quality: DataFrame | None = None) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it has epochs."""
    epochs = mix(docs, quality).where("epochs > 0").groupBy("doc_id", "text_key").agg(
        F.max("epochs").alias("__epochs")).select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__text"), "__epochs")
    return (docs.join(epochs, F.col("doc_id").cast("long").eqNullSafe(F.col("__id"))
                      & (F.xxhash64("text") == F.col("__text")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__epochs").cast("int"))))
            .select(*docs.columns))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    return mix(read_documents(spark, root), label_weights(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"))
