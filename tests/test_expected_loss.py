"""Default probabilities against a plain least-squares fit, and expected losses of odd applications."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from loanlens.plans import expected_loss
from loanlens.plans.expected_loss import fit_default_rates, price_applications

LOANS = "interest double, is_default int"
APPLICATIONS = "loan_id long, interest double, total_loan double"


def _plain_fit(pairs):
    """The best rising fit at each distinct x: the largest, over starts up to it, of the smallest mean from there on."""
    xs = sorted({x for x, _ in pairs})
    at = {x: i for i, x in enumerate(xs)}
    ones, rows = np.zeros(len(xs) + 1), np.zeros(len(xs) + 1)
    for x, y in pairs:
        ones[at[x] + 1] += y
        rows[at[x] + 1] += 1
    ones, rows = ones.cumsum(), rows.cumsum()
    best = np.full(len(xs), -1.0)
    for a in range(len(xs)):
        means = (ones[a + 1:] - ones[a]) / (rows[a + 1:] - rows[a])
        best[a:] = np.maximum(best[a:], np.minimum.accumulate(means[::-1])[::-1])
    return xs, best


def test_small_fit_and_odd_applications(spark, scratch):
    loans = spark.createDataFrame([(5.0, 0), (6.0, 1), (7.0, 0), (8.0, 1), (None, 1), (math.nan, 1), (1.0, None)], LOANS)
    model = fit_default_rates(loans)
    rows = [(1, 5.0, 100.0), (2, 5.5, 100.0), (3, 6.0, None), (4, 7.0, math.nan), (5, 9.0, 10.0), (6, None, 10.0), (7, math.inf, 1.0)]
    want = {1: (0.0, 0.0), 2: (0.25, 25.0), 3: (0.5, None), 4: (0.5, None), 5: (1.0, 10.0), 6: (None, None), 7: (None, None)}
    applications = spark.createDataFrame(rows, APPLICATIONS)
    assert {r[0]: (r[1], r[2]) for r in price_applications(model, applications).collect()} == want
    with pytest.raises(ValueError):
        fit_default_rates(loans.where("interest IS NULL"))


def test_probabilities_match_plain_fit(spark, odd):
    pairs = [(r.interest, float(r.is_default == 1)) for r in spark.read.parquet(f"{odd}/loan_records.parquet")
             .where("is_default IS NOT NULL").collect() if math.isfinite(r.interest)]
    xs, best = _plain_fit(pairs)
    interests = {r.loan_id: r.interest for r in spark.read.parquet(f"{odd}/loan_applications.parquet").collect()}
    found = expected_loss.application_expected_loss(spark, odd).collect()
    assert len(found) == len(interests)
    for r in found:
        if math.isfinite(interests[r.loan_id]):
            assert r.default_probability == pytest.approx(np.interp(interests[r.loan_id], xs, best), abs=1e-9)


def test_job_keeps_the_fitted_function(spark, sf0001, scratch):
    out, kept = os.path.join(scratch, "losses"), os.path.join(scratch, "rates")
    applications = f"{sf0001}/loan_applications.parquet"
    expected_loss.expected_loss_job(spark, f"{sf0001}/loan_records.parquet", applications, out, kept)
    again = price_applications(expected_loss.IsotonicRegressionModel.load(kept), spark.read.parquet(applications))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
