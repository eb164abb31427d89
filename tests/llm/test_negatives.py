"""Hard negatives against all scores computed at once, and segment bounds against exact products."""

from __future__ import annotations

import numpy as np

from tripmart.llm.negatives import LEVELS, coarser, hard_negatives, segment_summary

SCHEMA = "vec_id long, embedding array<float>, label int, range string, x string"


def plain(vectors: np.ndarray, labels: list[int], anchors: range) -> set[tuple]:
    x = np.floor(256 * vectors.astype(np.float32).astype(np.float64)).astype(int)
    found = set()
    for a in anchors:
        scores = [(-int(s), i) for i, s in enumerate(x @ x[a]) if i != a]
        for p, positive in sorted((s, i) for s, i in scores if labels[i] == labels[a])[:5]:
            fits = sorted((s, i) for s, i in scores if labels[i] != labels[a] and -30 * p <= -100 * s <= -90 * p)
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:10], 1)}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tripmart.llm.negatives._ROW_BLOCK", 150)
    monkeypatch.setattr("tripmart.llm.negatives._ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(5)
    vectors = np.round(rng.normal(size=(500, 20)) * 0.2 + rng.normal(size=(500, 1)) * 0.1, 2)
    vectors[50:200] = vectors[0]  # one very common vector, an anchor among its copies
    vectors[210] = 0
    labels = [0 if i < 250 else int(rng.integers(1, 6)) for i in range(498)] + [7, 8]  # two labels with a single row
    rows = [(i, v.tolist(), label, "x", "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(600, None, 1, "x", "x"), (610, vectors[1].tolist(), None, "x", "x"), (620, [float("nan")] * 20, 1, "x", "x"),
           (630, [], 1, "x", "x"), (None, vectors[1].tolist(), 1, "x", "x"), (640, [1.0] * 3, 1, "x", "x")]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    anchors = df.where("vec_id % 10 = 0 OR vec_id = 499")
    found = [tuple(r) for r in hard_negatives(anchors, df).collect()]
    expected = plain(vectors, labels, [*range(0, 500, 10), 499])
    assert len(found) == len(expected) and set(found) == expected


def test_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1, None, None)], SCHEMA)
    assert hard_negatives(df, df).count() == 0
    assert hard_negatives(df.where("vec_id > 5"), df).count() == 0


def test_segment_bounds_hold_at_every_level():
    rng = np.random.default_rng(6)
    for size in (1, 7, 16, 50):
        x = np.floor(rng.normal(size=(30, size)) * 100 + 40)
        means, deviations = segment_summary(x)
        for segments in LEVELS:
            m, d = coarser(means, deviations, size, segments)
            assert (abs(x @ x.T - m @ m.T) <= d @ d.T + 1e-6).all()
