"""Packing plans on made-up lengths, and a round trip of packed documents."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tripmart.llm.packing import pack_documents, plan_packing

SCHEMA = "doc_id long, text string, length string"


def test_plans_use_every_piece_once_and_fill_gaps_exactly():
    assert sorted(plan_packing({60: 2, 40: 2, 50: 1, 30: 1, 20: 1}, 100)) == [((50, 30, 20), 1), ((60, 40), 2)]
    assert sorted(plan_packing({70: 1, 10: 3}, 100)) == [((70, 10, 10, 10), 1)]
    rng = random.Random(1)
    for size in (1, 7, 64, 300):
        for _ in range(30):
            counts = {rng.randint(1, size): rng.randint(1, 50) for _ in range(rng.randint(0, 40))}
            used, sequences = Counter(), 0
            for pattern, times in plan_packing(counts, size):
                assert times > 0 and sum(pattern) <= size
                sequences += times
                for n in pattern:
                    used[n] += times
            assert used == Counter(counts)
            total = sum(n * c for n, c in counts.items())
            assert sequences <= 11 / 9 * max(-(-total // size), sum(c for n, c in counts.items() if 2 * n > size)) + 2


def test_packed_documents_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["the", "Éa", "12", "\n\n  x", "don't", "漢字"]) for _ in range(rng.randrange(60))) for _ in range(80)]
    texts += [None, "", "a <|endoftext|> b", "word " * 500]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "a", None)], SCHEMA)
    size, full = 64, Tokenizer.from_file(path)
    rows = pack_documents(df, path, size).collect()
    for i, text in enumerate(texts):
        ids = np.array(full.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        pieces = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i})
        assert [p for p, *_ in pieces] == list(range(-(-len(ids) // size)))
        assert sum(n for _, _, n, _ in pieces) == len(ids)
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == crc for _, a, n, crc in pieces)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    assert pack_documents(spark.createDataFrame([], SCHEMA), path).count() == 0
