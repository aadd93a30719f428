"""Exact top-k search against a full comparison of made-up vectors."""

import numpy as np

from fleetpulse.llm import top_k


def test_matches_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES", 20)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(700, 8)).round(1)
    vectors[100:140] = vectors[0]  # ties
    rows = [(i, [float(x) for x in v], "mine") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1010, [1.0, None] * 4, "x"), (1020, [float("nan")] * 8, "x"), (None, [1.0] * 8, "x")]
    items = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, vector array<double>, score string")
    got = {}
    for r in top_k.exact_top_k(items, "vec_id % 10 = 0", k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(1024 * vectors).astype(int)
    for i in range(0, 700, 10):
        score = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(700), -score)) if j != i][:5]
        assert got[i] == [(j, score[j]) for j in best]
    assert len(got) == 70


def test_few_or_no_items(spark):
    items = spark.createDataFrame([(0, [1.0]), (1, [2.0, 1.0])], "vec_id long, vector array<float>")
    assert [tuple(r) for r in top_k.exact_top_k(items, "vec_id = 0").collect()] == [(0, 1, 1, 2048 * 1024)]
    assert top_k.exact_top_k(items.limit(0), "vec_id = 0").isEmpty()
