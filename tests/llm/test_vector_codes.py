"""Vector codes against Lloyd's rounds written plainly, with every distance computed anew."""

from __future__ import annotations

import math

import numpy as np

from tripmart.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, x string"


def plain(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    ints = {i: [math.floor(4096 * float(np.float32(x))) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(ints.values()))) // parts
    books = [[v[p * width:(p + 1) * width] for v in list(ints.values())[:entries]] for p in range(parts)]

    def nearest(v, p):
        part = v[p * width:(p + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        own = {i: [nearest(v, p)[1] for p in range(parts)] for i, v in ints.items()}
        for p in range(parts):
            for e in range(len(books[p])):
                used = [ints[i][p * width:(p + 1) * width] for i in ints if own[i][p] == e]
                if used:
                    books[p][e] = [sum(c) // len(used) for c in zip(*used)]
    last = {i: [nearest(v, p) for p in range(parts)] for i, v in ints.items()}
    return {i: ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)) for i, found in last.items()}, books


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(300, 8)), 2)  # rounding makes ties
    vectors[40:90] = vectors[0]
    vectors[5] = vectors[2]
    given = {i: v.tolist() for i, v in enumerate(vectors)}
    odd = [(900, None, 1, "c", "x"), (901, [], 1, "c", "x"), (902, [float("nan")] * 8, 1, "c", "x"),
           (903, [None] * 8, 1, "c", "x"), (None, [1.0] * 8, 1, "c", "x"), (904, [1.0] * 7, 4, "c", "x")]
    rows = [(i, v, i % 3, "c", "x") for i, v in given.items()]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    for rounds in (0, 6):
        codes, books = compress_vectors(df, ("label",), parts=4, entries=5, rounds=rounds)
        expected, expected_books = plain(given, 4, 5, rounds)
        assert books.tolist() == expected_books
        found = {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()}
        assert found.pop(904) == (None, None, 4)
        assert found == {i: (*expected[i], i % 3) for i in given}


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(3, [1.0, 2.0], None, None, None)] * 2, SCHEMA)
    codes, books = compress_vectors(df, parts=2)
    assert [tuple(r) for r in codes.collect()] == [(3, "0000", 0)] * 2 and books.shape == (2, 2, 1)
    codes, books = compress_vectors(df.where("vec_id > 5"))
    assert codes.count() == 0 and not books.size
