"""The n-gram join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tripmart.llm.ngram_join import ngram_links

SCHEMA = "doc_id long, text string, n_shingles string"


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    ids = sorted(sets)
    links = {i: {j for j in ids if i != j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])}
             for i in ids}
    out = {}
    for i in ids:
        seen, front = {i}, [i]
        while front:
            new = links[front.pop()] - seen
            seen |= new
            front += new
        out[i] = (len(sets[i]), min(seen), len(links[i]))
    return out


def near_copies(rng, count):
    """Made-up texts: some alone, some in groups that differ by a few words."""
    vocabulary = ["w%d" % i for i in range(300)]
    rows = []
    while len(rows) < count:
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 4, 30, 90]))]
        for _ in range(rng.choice([1, 1, 2, 9])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\t", " \n "]).join(text), "x"))
    return rows


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_links_equal_brute_force(spark, words, percent):
    rows = near_copies(random.Random(words), 250)
    rows += [(1000, None, "x"), (1001, "", None), (1002, " \n\t", "x"), (1003, "ONE Two", "x"), (1004, "one two", None),
             (1005, "é ü É", "x"), (1006, "é ü É", "x"), (1007, "a" * 5000 + " b c d", "x"), (1008, "a" * 5000 + " b c d", "x")]
    found = ngram_links(spark.createDataFrame(rows, SCHEMA), words, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(rows, words, percent)


def test_large_clusters_are_cut_into_tiles(spark, monkeypatch):
    rng = random.Random(7)
    base = [str(i) for i in range(120)]
    rows = []
    for i in range(150):
        text = list(base[:rng.choice([120, 118, 100])])
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = "x%d" % rng.randrange(50)
        rows.append((i, " ".join(text), "x"))
    monkeypatch.setattr("tripmart.llm.ngram_join._TILE_DOCS", 20)
    found = ngram_links(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(rows, 3, 90)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    rows = [(None, "a b c d e", "x"), (1, "a b c d e", "x"), (1, "a b c d e", "x"), (2, "a b c d e", "x")]
    found = ngram_links(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert sorted(map(tuple, found)) == [(1, 3, 1, 1), (2, 3, 1, 1)]
    assert ngram_links(spark.createDataFrame([], SCHEMA), 3, 90).count() == 0
