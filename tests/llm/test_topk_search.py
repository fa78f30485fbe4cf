"""Top-k search against a plain comparison of all pairs."""

from __future__ import annotations

import math

from headliner.llm import topk_search


def _brute(rows, k):
    good = {}
    for vec_id, vector in rows:
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            good[vec_id] = [math.floor(1024 * x) for x in vector]
    out = set()
    for q, a in good.items():
        if q % 100:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in good.items()
                        if v != q and len(b) == len(a))[:k]
        out |= {(q, i + 1, v, -s) for i, (s, v) in enumerate(scored)}
    return out


def test_topk_equals_all_pairs(spark, monkeypatch):
    """Several blocks and tiles, ties, bad vectors, a huge component, a lone width and repeated rows."""
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 60)
    rows = [(i, [((i * 7 + j * j) % 11 - 5) / 7 for j in range(4)]) for i in range(400)]
    rows += [(1000, None), (1100, [1.0, None, 0.0, 0.0]), (1200, [math.nan] * 4), (1300, [math.inf, 0.0, 0.0, 0.0]),
             (1400, []), (1500, [1.0]), (1600, [3.0e5, 1.0, 1.0, 1.0]), rows[5], rows[100]]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, rank int, id string")
    got = topk_search.exact_topk(df.where("vec_id % 100 = 0"), df, k=5).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == _brute(rows, 5)


def test_repeated_rows_take_no_places(spark):
    """One tile, in which queries and near neighbours are repeated, and a query's id has other vectors too."""
    rows = [(i, [((i * 7 + j * j) % 11 - 5) / 7 for j in range(4)]) for i in range(201)]
    best = [v for q, _, v, _ in _brute(rows, 5) if q == 100]
    df = spark.createDataFrame(rows + [rows[i] for i in (0, 100, 100, *best, *best)], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in topk_search.exact_topk(df.where("vec_id % 100 = 0"), df, k=5).collect()} == _brute(rows, 5)
    others = spark.createDataFrame([(100, [9.0 + i] * 4) for i in range(3)], df.schema)
    query = spark.createDataFrame([(100, [1.0] * 4)], df.schema)
    got = topk_search.exact_topk(query, df.where("vec_id <> 100").union(others), k=5).collect()
    assert len(got) == 5 and all(r.vec_id != 100 for r in got)


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk_search.exact_topk(df, df, k=3).count() == 0
