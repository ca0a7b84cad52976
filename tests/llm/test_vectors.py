"""Exact vector search against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hisaab.llm import vector_search
from hisaab.llm.vector_search import top_products


@pytest.mark.parametrize("bucket,block", [(1024, 4096), (32, 4)])
def test_top_products(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(vector_search, "BUCKET", bucket)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6) * rng.choice([0.1, 1, 5])]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf")]), (304, rows[7][1]), (305, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in top_products(table, F.col("vec_id") % 50 == 0, size=4).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: np.floor(1024 * np.resize(np.append(v, np.zeros(6)), 6)).astype(int) for i, v in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    assert sorted(got) == [0, 50, 100, 150, 200, 250]
    for q, found in got.items():
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:4]
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_repeated_ids_count_once(spark):
    rows = [(i, [float(i % 17), float(i % 5)]) for i in range(40)]
    top = lambda rows: sorted(top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                           F.col("vec_id") % 20 == 0, size=10).collect())
    assert top(rows + rows + rows[16:17] * 20) == top(rows)
    # Other vectors of an id: the greatest one searches, the best one is found.
    assert top(rows + [(20, [0.0, 9.0]), (7, [0.5, 0.5])]) == top(rows)


def test_no_vectors(spark):
    assert top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
