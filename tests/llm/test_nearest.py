"""The blocked join against all cosines computed at once."""

from __future__ import annotations

import numpy as np

from tripmart.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def test_nearest_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tripmart.llm.nearest._CANDIDATE_BLOCK", 150)
    monkeypatch.setattr("tripmart.llm.nearest._QUERY_BLOCK", 20)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 16)).astype(np.float32)
    vectors[50:120] = vectors[0]  # many copies, a query among them
    vectors[200] *= 100
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(500, None, "x"), (510, [0.0] * 16, "x"), (520, [float("nan")] * 16, "x"), (530, [], "x"),
           (540, [None] * 16, "x"), (None, [1.0] * 16, "x"), (550, [float("inf")] * 16, "x"), (560, [1.0, 2.0], "x")]
    df = spark.createDataFrame(rows + odd + rows[:3], SCHEMA)
    found = {}
    for r in nearest_vectors(df.where("vec_id % 10 = 0"), df, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    v = vectors.astype(np.float64)
    for q in range(0, 400, 10):
        scores = (v * v[q]).sum(axis=1) / (np.linalg.norm(v, axis=1) * np.linalg.norm(v[q]))
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [i for i, _ in found.pop(q)] == best
    assert not found


def test_few_or_no_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [1.0, 1.0], None)], SCHEMA)
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_vectors(df.where("vec_id = 0"), df).collect()] == [(0, 1, 1)]
    empty = df.where("vec_id > 5")
    assert nearest_vectors(empty, df).count() == 0 and nearest_vectors(df, empty).count() == 0
