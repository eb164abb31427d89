"""Removal of recurring passages from made-up documents."""

from __future__ import annotations

import random

from tripmart.llm.line_chunks import drop_repeated_chunks

SCHEMA = "doc_id long, text string, n_chars long, lines string"


def lines(rng, count, words=12):
    return [" ".join("w%d" % rng.randrange(10**6) for _ in range(words)) for _ in range(count)]


def test_shared_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(1)
    passage, paragraph = lines(rng, 30), lines(rng, 1, 60)
    own = {i: lines(rng, 5 + i) for i in range(8)}
    texts = {i: own[i][:3 + i % 3] + (passage if i < 6 else paragraph) + own[i][3 + i % 3:] for i in own}
    rows = [(i, "\n".join(t), 0, "x") for i, t in texts.items()]
    rows += [(100, None, None, "x"), (101, "", 0, None), (None, rows[0][1], 7, "x"), (102, "a\nb", 3, "x"), (103, "a\nb", 3, "x")]
    found = {r.doc_id: r for r in drop_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].text == rows[0][1] and found[6].text == rows[6][1] and found[None].text == rows[0][1]
    assert found[100].text is None and found[101].text == "" and found[103].text == "a\nb"
    for i in (1, 2, 3, 4, 5, 7):
        left = found[i].text.split("\n")
        assert [x for x in left if x in own[i]] == own[i] and found[i].n_chars == len(found[i].text)
        assert len(left) <= len(own[i]) + 10 and found[i].removed_chunks > 0
    assert found[7].text.split("\n") == own[7]


def test_copies_become_empty_and_clean_documents_stay(spark):
    rng = random.Random(2)
    texts = ["\n".join(lines(rng, 9)) for _ in range(20)]
    df = spark.createDataFrame([(i, t, 1, None) for i, t in enumerate(texts)] + [(50, texts[3], 1, None), (50, texts[3], 1, None)], SCHEMA)
    found = drop_repeated_chunks(df).collect()
    assert len(found) == 22
    assert all(r.text == texts[r.doc_id] and r.n_chars == 1 for r in found if r.doc_id < 20)
    assert all(len(r.text.split("\n")) < 5 for r in found if r.doc_id == 50)
    assert drop_repeated_chunks(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_passages_go_however_their_lines_are_cut(spark):
    rng = random.Random(3)
    shapes = [(2, 30), (4, 15), (6, 10), (30, 12), (1, 60), (3, 40)]
    rows, own = [], {}
    for i, (count, words) in enumerate(shapes * 5):
        passage = lines(rng, count, words)
        for doc_id in (2 * i, 2 * i + 1):
            own[doc_id] = lines(rng, 4, 7)
            rows.append((doc_id, "\n".join(own[doc_id][:2] + passage + [""] * (doc_id % 2) + own[doc_id][2:]), 0, "x"))
    short = lines(rng, 3, 16)  # 48 words are no passage
    rows += [(i, "\n".join(short + lines(rng, 1, 70)), 0, "x") for i in (900, 901)]
    given = {r[0]: r[1] for r in rows}
    for r in drop_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect():
        if r.doc_id < 900 and r.doc_id % 2:
            assert r.text.split("\n") == own[r.doc_id] and r.removed_chunks == 1
        else:
            assert r.text == given[r.doc_id] and r.removed_chunks == 0


def without_repeats(texts, least_words=50):
    """What is left of each text's lines if every run that an earlier text holds too is taken out, told by comparing all runs."""
    seen, left = set(), {}
    for doc_id in sorted(texts):
        rows = texts[doc_id]
        runs = [(i, j) for i in range(len(rows)) for j in range(i + 1, len(rows) + 1)
                if sum(len(r.split()) for r in rows[i:j]) >= least_words]
        gone = {k for i, j in runs if tuple(rows[i:j]) in seen for k in range(i, j)}
        left[doc_id] = [r for k, r in enumerate(rows) if k not in gone]
        seen |= {tuple(rows[i:j]) for i, j in runs}
    return left


def test_equals_a_comparison_of_all_runs_of_lines(spark):
    rng = random.Random(4)
    pool = [lines(rng, 1, rng.choice([1, 3, 8, 17, 24, 25, 26, 49, 50, 70]))[0] for _ in range(60)]
    texts = {}
    for doc_id in range(150):
        texts[doc_id] = []
        while len(texts[doc_id]) < 14:
            at = rng.randrange(len(pool))
            texts[doc_id] += pool[at:at + rng.randrange(1, 7)] if rng.random() < 0.5 else lines(rng, 1, rng.randrange(1, 40))
    rows = [(i, "\n".join(t), 0, "x") for i, t in texts.items()]
    found = {r.doc_id: r for r in drop_repeated_chunks(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    expected = without_repeats(texts)
    assert {i: r.text for i, r in found.items()} == {i: "\n".join(t) for i, t in expected.items()}
    assert sum(r.removed_chunks > 0 for r in found.values()) > 50


def test_clashing_columns_and_a_very_long_text(spark):
    rng = random.Random(5)
    long = lines(rng, 20_000, 9)
    rows = [(1, "\n".join(long[5_000:5_100]), 1, 2, 3), (2, "\n".join(long), 4, 5, 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lines int, `of` int, removed_chunks int")
    found = {r.doc_id: r for r in drop_repeated_chunks(df).collect()}
    assert found[2].text.split("\n") == long[:5_000] + long[5_100:]
    assert (found[2].lines, found[2].of, found[2].removed_chunks) == (4, 5, 1) and found[1].text == rows[0][1]
