"""Vector codes against an exhaustive search for the nearest entries."""

import hashlib

import numpy as np
import pytest

from hisaab.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code int"


def plain_codes(vectors, parts, entries, rounds, scale=256):
    """(codes, errors, codebooks) by comparing every part with every entry."""
    width = -(-max(map(len, vectors), default=0) // parts) * parts
    whole = np.array([[int(np.floor(scale * x)) for x in v] + [0] * (width - len(v)) for v in vectors])
    cut = whole.reshape(len(vectors), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]
    for turn in range(rounds + 1):
        distances = [((cut[:, p, None] - books[p]) ** 2).sum(-1) for p in range(parts)]
        codes = [d.argmin(1) for d in distances]
        if turn < rounds:
            for book, code, p in zip(books, codes, range(parts)):
                for e in set(code.tolist()):
                    book[e] = cut[code == e, p].sum(0) // (code == e).sum()
    return np.stack(codes, 1), sum(d.min(1) for d in distances), np.array(books)


@pytest.mark.parametrize("spread", [1, 30])
def test_nearest_entries(spread):
    rng = np.random.default_rng(spread)
    points, entries = rng.integers(-spread, spread + 1, (500, 3)), rng.integers(-spread, spread + 1, (40, 3))
    index, distance = vector_codes.nearest(points, entries)
    every = ((points[:, None] - entries) ** 2).sum(-1)
    assert (index == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_codes(spark):
    rng = np.random.default_rng(2)
    good = [list(map(float, np.round(rng.normal(size=8), 2))) for _ in range(300)]
    good[20:40] = good[:20]
    good[50] = good[50][:5]
    rows = [(i, v, None if i % 5 == 0 else i % 3, 1) for i, v in enumerate(good)]
    odd = [(-3, None, 1, 1), (-2, [1.0, None], 1, 1), (-1, [float("nan")] * 20, 1, 1), (301, [float("-inf")], 1, 1)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), parts=4,
                                         entries=16, keep=["label"])
    expected_codes, expected_errors, expected_books = plain_codes(good, 4, 16, 2)
    assert (books == expected_books).all()
    got = {r["vec_id"]: r for r in codes.collect()}
    assert sorted(got) == list(range(300))
    for i, (code, error) in enumerate(zip(expected_codes, expected_errors)):
        assert (list(got[i]["code"]), got[i]["error"], got[i]["label"]) == (code.tolist(), error, rows[i][2])
    restored = vector_codes.decode(expected_codes, books)
    assert np.abs(restored[60] - good[60]).max() < 2


def test_huge_components_and_empty_vectors(spark):
    rows = [(1, [1e300, -1e300], 1, 1), (2, [-1e300, 1e300], 1, 1), (3, [], 1, 1)]
    codes, _ = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2, entries=1, rounds=0)
    errors = {r["vec_id"]: r["error"] for r in codes.collect()}
    assert errors[1] == 0 < errors[3] < errors[2]


def test_report(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, list(map(float, rng.normal(size=32))), None if i % 4 == 0 else i % 3, 1) for i in range(100)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = plain_codes([r[1] for r in rows], 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = {}
    for r, e in zip(rows, errors):
        by_label[r[2]] = by_label.get(r[2], 0) + int(e)
    got = sorted(vector_codes.compressed_vectors(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in got] == [(r[0], bytes(c.tolist()).hex(), e, by_label[r[2]], digest)
                                       for r, c, e in zip(rows, codes, errors)]


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1, 1)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    report = vector_codes.compressed_vectors(spark, str(tmp_path))
    assert report.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and report.count() == 0
