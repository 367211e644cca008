"""Randomized checks of core operators against plain-Python brute force."""

from __future__ import annotations

import math
import random

import pytest

from loanlens.functions.columns import tenure_years
from loanlens.operators import curves
from loanlens.operators.distributions import rank_by_count, value_counts
from loanlens.plans import reports

SEED = 20270110


def test_histogram_buckets_match_python_floor(spark):
    rng = random.Random(SEED)
    values = [rng.choice([rng.uniform(-5e4, 9e4), float(rng.randint(-50, 90) * 1000), rng.uniform(-1, 1)])
              for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "total_loan double")
    got = {r.lo: r.loans for r in reports.amount_histogram_of(df).collect()}
    want = {}
    for v in values:
        lo = math.floor(v / 1000.0) * 1000
        want[lo] = want.get(lo, 0) + 1
    assert got == want


def test_auc_matches_pair_counting_with_ties(spark):
    rng = random.Random(SEED + 1)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    neg_sorted = sorted(neg)
    import bisect

    wins = 0.0
    for p in pos:
        below = bisect.bisect_left(neg_sorted, p)
        ties = bisect.bisect_right(neg_sorted, p) - below
        wins += below + 0.5 * ties
    got = curves.roc_auc(df, "score", "label").first()
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_ranking_follows_code_point_order(spark):
    rng = random.Random(SEED + 2)
    # Made-up category texts mixing cases, accents, spaces and characters beyond the BMP.
    pieces = ["a", "B", "é", "é", " ", "Z", "\U0001F600", "ß", "z", "&"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 3))) for _ in range(2000)]
    values += [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "industry string")
    got = [(r.position, r.industry, r.loans) for r in rank_by_count(value_counts(df, ["industry"]), "industry").collect()]
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    order = sorted(counts, key=lambda v: (-counts[v], v is None, v or ""))
    assert sorted(got) == [(i + 1, v, counts[v]) for i, v in enumerate(order)]


def test_tenure_numbers_match_python(spark):
    import re

    rng = random.Random(SEED + 3)
    # Made-up tenure spellings, including stray spaces, words and no digits at all.
    parts = ["<", " ", "1", "0", "5", "+", "years", "year", "n/a", "7", "15", ""]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 4))) for _ in range(1000)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "work_year string")
    got = [r.y for r in df.select(tenure_years("work_year").alias("y")).collect()]
    for text, years in zip(texts, got):
        m = re.search("[0-9]+", text) if text is not None else None
        want = int(m.group(0)) if m and int(m.group(0)) < 2**31 else None
        assert years == want, text


def test_weighted_f_measure_matches_brute_force(spark):
    rng = random.Random(SEED + 4)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.25)) for _ in range(800)]
    df = spark.createDataFrame(rows, "score double, label int")
    n = len(rows)
    p = sum(y for _, y in rows)
    r = (n - p) / n
    weights = {1: r, 0: 1 - r}
    total_pos = r * p
    got = {x.threshold: x.f_measure for x in curves.f_measure_curve(df, "score", "label").collect()}
    assert set(got) == {s for s, _ in rows}
    for t, f in got.items():
        tp = sum(weights[1] for s, y in rows if y == 1 and s >= t)
        fp = sum(weights[0] for s, y in rows if y != 1 and s >= t)
        assert f == pytest.approx(2 * tp / (tp + fp + total_pos), rel=1e-9)
    best = curves.best_threshold(curves.f_measure_curve(df, "score", "label")).first()
    top = max(got.values())
    assert best.f_measure == top and best.threshold == max(t for t, f in got.items() if f == top)
