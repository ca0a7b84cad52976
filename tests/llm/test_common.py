"""Joins that deal the most frequent keys apart from the others, and components of links."""

import random

import pytest
from pyspark.sql import functions as F

from hisaab.llm import common
from hisaab.llm.components import connected_components


def test_each_row_joins_once_when_counts_tie(spark, monkeypatch):
    monkeypatch.setattr(common, "HEAVY_KEYS", 10)
    rows = spark.range(0, 6000, numPartitions=40).select((F.col("id") % 2000).alias("k"), "id")
    per_key = rows.repartition(30).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    joined = common.join_per_key(rows, per_key, ["k"], "n")
    heavy = [line for line in joined._jdf.queryExecution().optimizedPlan().toString().splitlines()
             if "Sort [" in line]
    assert len(heavy) == 2 and all("k#" in line and "n#" in line for line in heavy)
    assert joined.count() == joined.select("id").distinct().count() == 6000


@pytest.mark.parametrize("partitions", [1, 8])
def test_large_components_are_found_whole(spark, partitions):
    rng = random.Random(4)
    # A star, a chain and random links, each link several times.
    links = [(0, i) for i in range(1, 500)] + [(i, i + 1) for i in range(1000, 1200)] \
        + [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(300)]
    part = {i: i for link in links for i in link}
    while any(part[a] != part[b] for a, b in links):
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    df = spark.createDataFrame(links * 3, "node long, root long").repartition(partitions)
    roots = connected_components(df).collect()
    assert len(roots) == len({r["node"] for r in roots})
    assert {r["node"]: r["root"] for r in roots} == {i: p for i, p in part.items() if i != p}
