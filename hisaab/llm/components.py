"""Connected components of links, found by tasks that each see some of them.

Every link points from a larger node to a smaller one. In each round, links are
gathered by their larger node, each task joins what its links connect and points
every node to the smallest it knows, and then each link skips to where its target
points. Links get shorter until every node points to its component's smallest.

Links are never gathered by their smaller node, of which a huge component has one
for all its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hisaab.llm.common import stored

CHUNK_LINKS = 1 << 20


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link per node, to the smallest one."""
    nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = place[:len(left)], place[len(left):]
    root = np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        a, b = a[apart := root[a] != root[b]], b[apart]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stars of links sorted by ``node``, which has all its links in one chunk."""
    node, root = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        node = np.append(node, batch.column(0).to_numpy())
        root = np.append(root, batch.column(1).to_numpy())
        if len(node) >= CHUNK_LINKS and node[0] != node[-1]:
            end = int(np.searchsorted(node, node[-1]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, stars(node[:end], root[:end]))],
                                             ["node", "root"])
            node, root = node[end:], root[end:]
    yield pa.RecordBatch.from_arrays([*map(pa.array, stars(node, root))], ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """For links (node, root) of longs: each linked node but a component's
    smallest, with the smallest as its root."""
    links = links.where("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    while True:
        short = stored(links.repartition("node").sortWithinPartitions("node")
                       .mapInArrow(_contract, "node long, root long"))
        # Several tasks may have met a node. One row for each keeps the join from multiplying links.
        onward = short.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("next"))
        links = stored(short.join(onward, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        state = links.agg(F.count(F.lit(1)).alias("links"), F.count_distinct("node").alias("nodes"),
                          F.count_if("moved").alias("moved")).first()
        links = links.drop("moved")
        if state["links"] == state["nodes"] and not state["moved"]:
            return links
