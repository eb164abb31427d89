"""Trips cancelled by reversals, against cancelling them one by one."""

from __future__ import annotations

from collections import Counter

from tests.helpers import rows
from tripmart.operators import silver
from tripmart.plans.inputs import TripInputs
from tripmart.schemas import MONEY_COLUMNS, RAW_TRIP_COLUMNS, REVERSED_CHARGE


def test_each_reversal_cancels_one_equal_trip(spark, sf_small):
    src = TripInputs(spark, sf_small)
    some = src.bronze_trips.where("PULocationID < 60")
    negated = [f"-{c} AS {c}" if c in MONEY_COLUMNS else c for c in RAW_TRIP_COLUMNS]
    valid = src.classified.where("error_type IS NULL AND fare_amount > 0 AND total_amount > 0 AND PULocationID < 20").drop("error_type")
    twice = valid.where("DOLocationID < 100")
    # Made up for the test: more reversals than trips for some, more trips than reversals for others.
    given = (some.unionByName(valid.selectExpr(*negated)).unionByName(twice.selectExpr(*negated))
             .unionByName(valid.where("DOLocationID > 150")).unionByName(valid.where("DOLocationID > 200")))
    classified = silver.classify_issues(given, src.bronze_zones)
    before = rows(classified)
    reversals = Counter(tuple(-v if c in MONEY_COLUMNS and v is not None else v for c, v in zip(RAW_TRIP_COLUMNS, r))
                        for r in before if (r[10] or 0) < 0 and (r[16] or 0) < 0)
    expected = Counter()
    for *record, issue in before:
        if issue is None and reversals[tuple(record)]:
            reversals[tuple(record)] -= 1
            issue = REVERSED_CHARGE
        expected[(*record, issue)] += 1
    assert Counter(rows(silver.cancel_reversed(classified))) == expected
    cancelled = {r[:-1] for r in expected if r[-1] == REVERSED_CHARGE}
    assert cancelled & {r[:-1] for r in expected if r[-1] is None}  # some equal trips stay
