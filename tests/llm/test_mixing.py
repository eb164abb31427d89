"""Mixing of made-up documents to target shares."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripmart.llm.mixing import mix_documents, mixing_rates

SCHEMA = "doc_id long, text string, domain string"


def test_expected_shares_meet_targets_and_domains_are_told_apart(spark):
    rng = random.Random(1)
    names = {"a": ["sun", "sea"], "b": ["tax", "law"]}
    rows = []
    for i in range(600):
        d = "a" if i % 3 else "b"
        rows.append((i, " ".join(rng.choice(names[d] + ["x%d" % rng.randrange(500)] * 2) for _ in range(rng.randrange(20, 60))), "x"))
    rows += [(1000, None, None), (1001, "", None), (None, "sun sea", None)] + rows[:2]
    labels = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(300)] + [(None, "a"), (5000, "b"), (7, None)],
                                   "doc_id long, domain string")
    found = mix_documents(spark.createDataFrame(rows, SCHEMA), labels, {"a": 0.25, "b": 0.75}).collect()
    assert len(found) == len(rows) and all(r.rate >= 0 for r in found)
    held_out = [r for r in found if r.doc_id is not None and 300 <= r.doc_id < 600]
    assert all(r.domain == ("a" if r.doc_id % 3 else "b") for r in held_out)
    mass = [sum(r.tokens * r.rate * r.posteriors[k] for r in found) for k in (0, 1)]
    assert abs(mass[0] / sum(mass) - 0.25) < 1e-4


def test_no_labels_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert [r.rate for r in mix_documents(docs, none, {"a": 1.0}).collect()] == [1.0]
    labels = spark.createDataFrame([(1, "a")], "doc_id long, domain string")
    assert mix_documents(docs.where("doc_id > 9"), labels, {"a": 1.0}).count() == 0


def mixed_shares(spark, rows, shares):
    found = mixing_rates(spark.createDataFrame(rows, "tokens long, posteriors array<double>"), shares).collect()
    mass = [sum(r.tokens * r.rate * r.posteriors[k] for r in found) for k in range(len(shares))]
    assert all(r.rate >= 0 for r in found)
    return [m / sum(mass) for m in mass]


def test_a_scarce_domain_gets_its_share(spark):
    rows = [(100, [1.0, 0.0])] * 990 + [(100, [0.0, 1.0])] * 10
    assert mixed_shares(spark, rows, [0.7, 0.3]) == pytest.approx([0.7, 0.3], abs=1e-4)


def test_targets_out_of_reach_are_reported(spark):
    with pytest.warns(UserWarning, match="no rates meet"):
        mixed_shares(spark, [(100, [0.6, 0.4]), (50, [0.9, 0.1])], [0.2, 0.8])


def test_reachable_targets_are_met_when_steps_overshoot(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(300):
        odds = [rng.random() ** 3 + 0.02 for _ in range(3)]
        rows.append((rng.randrange(5, 2000), [x / sum(odds) for x in odds]))
    assert mixed_shares(spark, rows, [0.9, 0.05, 0.05]) == pytest.approx([0.9, 0.05, 0.05], abs=1e-4)


@pytest.mark.filterwarnings("ignore:no rates meet")
@pytest.mark.parametrize("shares", [[0.5, 0.3, 0.2], [0.7, 0.28, 0.02], [0.05, 0.05, 0.9]])
def test_totals_come_as_near_as_by_plain_gradient_descent(spark, shares):
    rng = np.random.default_rng(4)
    tokens, parts = rng.integers(0, 900, 200), rng.dirichlet([2, 2, 1], 200)
    rows = list(zip(tokens.tolist(), parts.tolist()))
    found = mixing_rates(spark.createDataFrame(rows, "tokens long, posteriors array<double>"), shares).collect()
    held = (parts * tokens[:, None]).T
    main = int(np.argmax(shares))
    wanted = np.array(shares) * held[main].sum() / shares[main]
    plain = np.ones(200)
    for _ in range(20_000):
        plain = np.maximum(0, plain - parts @ (held @ plain - wanted) / np.linalg.eigvalsh(held @ parts)[-1])

    def distance(rates):
        return np.linalg.norm(held @ rates - wanted) / wanted.sum()

    mixed = {(r.tokens, tuple(r.posteriors)): r.rate for r in found}
    rates = np.array([mixed[t, tuple(p)] for t, p in rows])
    assert rates.min() >= 0 and distance(rates) <= 1.01 * distance(plain) + 1e-4
