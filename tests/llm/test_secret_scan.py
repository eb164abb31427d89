"""Known forms against plain rules, and random strings among written ones. All credentials here are made up."""

from __future__ import annotations

import base64
import random

from tripmart.llm.secret_scan import evidence, find_secrets, infer_alphabet, known_forms, runs_off, serial_off, uniformity

SCHEMA = "doc_id long, text string, secrets string, known string"


def test_known_forms():
    def found(text):
        return [(kind, text[start:end]) for start, kind, end in known_forms(text)]

    assert found('the Api_Key" : "abcd1234" x') == [(0, 'Api_Key" : "abcd1234')]
    assert found("password: token: abcdefgh12") == []  # the short first match takes the second name
    assert found("pasſword=abcdefgh1 Åen=") == []  # letters that only fold to ASCII ones
    assert found("é AKIAABCDEFGHIJKL AKIA12") == [(1, "AKIAABCDEFGHIJKL")]
    digits = "0123456789abcdef" * 2
    assert found(digits[1:]) == [] and found(f"x{digits}G") == [(2, digits)]
    assert found(f"secret={digits}") == [(0, f"secret={digits}"), (2, digits)]


def test_each_test_of_the_battery_tells_a_pattern_from_chance():
    import numpy as np

    rng = np.random.default_rng(1)
    chance = rng.integers(0, 64, 200)
    assert uniformity(chance, 64) < 110 and runs_off(chance, 64) < 3.3 and serial_off(chance) < 3.3
    assert uniformity(chance // 8, 64) > 500
    assert runs_off(np.tile([1, 60], 100), 64) > 10
    assert serial_off(np.arange(200) % 64) > 5
    assert evidence("abcdefghijklmnopqrstuvwxyz0123456789") == 0 and evidence("a" * 40) == 0
    assert infer_alphabet("ab12") == "0123456789abcdef" and "+" in infer_alphabet("aZ+-")


def test_random_strings_are_found_and_written_ones_are_not(spark):
    rng = random.Random(2)
    keys = {i: base64.b64encode(rng.randbytes(rng.choice([24, 33, 48]))).decode().rstrip("=") for i in range(60)}
    words = [w + "".join(rng.choice(["Request", "handler", "Internal", "factory", "Bean", "service"]) for _ in range(4))
             for w in ("abstract", "simple", "reload", "documentation", "_under_score_", "path/to/some/")]
    rows = [(i, f"é see {key} there", "x", "x") for i, key in keys.items()]
    rows += [(100 + i, f"call {rng.choice(words)} {rng.choice(words)}", "x", "x") for i in range(300)]
    rows += [(500, None, "x", "x"), (501, "", "x", "x"), (None, "password=abcdefgh", "x", "x"),
             (502, "word " * 200_000 + "secret=" + "k" * 300_000, "x", "x")]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    assert found[500] == found[501] == [] and found[None] == [("assign", 0, 17)]
    assert found[502] == [("assign", 1_000_000, 1_300_007)]
    caught = sum(found[i] == [("random", 6, 6 + len(key))] for i, key in keys.items())
    assert caught >= 54, caught
    assert sum(bool(found[100 + i]) for i in range(300)) <= 1
    assert find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
