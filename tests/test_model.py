"""The default-risk model: objective, scoring laws, persistence and held-out evaluation."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.operators import features as feats
from loanlens.operators import model as mdl
from loanlens.plans import modeling as M

LN2 = math.log(2.0)


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    loans = spark.read.parquet(f"{sf001}/loan_records.parquet")
    model, prepared = mdl.fit_default_model(loans, keep_prepared=True)
    low, _ = mdl.fit_default_model(loans, reg_param=0.01, keep_prepared=True)
    yield model, low, prepared
    prepared.release()


def _objective(model, prepared, reg, mix=0.8):
    """Weighted mean log-loss plus the elastic-net penalty on standardized coefficients."""
    from pyspark.ml.functions import vector_to_array

    pdf = prepared.rows.select(vector_to_array("vec").alias("features"), "label", "weight").toPandas()
    x = np.array(pdf["features"].tolist())
    y, w = pdf["label"].to_numpy(), pdf["weight"].to_numpy()
    beta = np.array(model.coefficients)
    margin = model.intercept + x @ beta
    loss = np.sum(w * (np.logaddexp(0, margin) - y * margin)) / np.sum(w)
    mean = np.sum(w[:, None] * x, axis=0) / np.sum(w)
    var = np.sum(w[:, None] * (x - mean) ** 2, axis=0) / (np.sum(w) - 1)
    std_beta = beta * np.sqrt(var)
    return loss + reg * (mix * np.sum(np.abs(std_beta)) + (1 - mix) / 2 * np.sum(std_beta ** 2))


def test_default_penalty_zeroes_the_model(fitted):
    model, _, prepared = fitted
    assert model.nonzero_coefficients() == 0
    assert model.objective_history[0] == pytest.approx(LN2, abs=1e-9)
    assert _objective(model, prepared, 0.3) <= LN2 + 1e-9


def test_objective_matches_numpy_at_low_penalty(fitted):
    _, low, prepared = fitted
    assert low.nonzero_coefficients() > 0
    history = low.objective_history
    assert all(b <= a + 1e-12 for a, b in zip(history, history[1:]))
    assert len(history) - 1 <= 10
    assert _objective(low, prepared, 0.01) == pytest.approx(history[-1], rel=1e-4)


def test_scores_follow_coefficients_and_threshold(spark, fitted, sf001):
    model, low, _ = fitted
    apps = spark.read.parquet(f"{sf001}/loan_applications.parquet")
    for m in (model, low):
        m.threshold = m.threshold if m.threshold is not None else 0.5
        rows = m.predict(apps).collect()
        assert sorted(r.loan_id for r in rows) == sorted(r.loan_id for r in apps.select("loan_id").collect())
        assert all(0.0 <= r.score <= 1.0 for r in rows)
        assert all(r.prediction == int(r.score >= m.threshold) for r in rows)
    assert {r.prediction for r in model.predict(apps).collect()} == {1}


def test_model_round_trip(spark, fitted, sf001, scratch):
    _, low, _ = fitted
    path = os.path.join(scratch, "model")
    low.threshold = 0.5
    low.save(path)
    again = mdl.DefaultRiskModel.load(spark, path)
    apps = spark.read.parquet(f"{sf001}/loan_applications.parquet")
    a = sorted(map(tuple, low.predict(apps).collect()))
    b = sorted(map(tuple, again.predict(apps).collect()))
    assert a == b


def test_training_summary_laws(spark, sf0001):
    row = M.model_training_summary(spark, sf0001).first()
    labelled = spark.read.parquet(f"{sf0001}/loan_records.parquet").where("is_default IS NOT NULL").count()
    assert row.training_rows == labelled and row.iterations <= 10
    if row.nonzero_coefficients == 0:
        assert row.auc == 0.5 and row.best_f_measure == 2 / 3


def test_regularization_path(spark, sf0001):
    rows = {r.reg_param: r for r in M.regularization_path(spark, sf0001).collect()}
    assert set(rows) == {0.3, 0.21, 0.18, 0.01}
    for r in rows.values():
        assert 0 <= r.nonzero_coefficients <= 26
        if r.nonzero_coefficients == 0:
            assert r.training_auc == 0.5 and r.best_f_measure == 2 / 3


def test_feature_vector_slots(spark, sf0001):
    rows = M.feature_vector(spark, sf0001).collect()
    assert all(len(r.features) == 26 for r in rows)
    assert all(v is not None and not math.isnan(v) for r in rows for v in r.features)
    labelled = spark.read.parquet(f"{sf0001}/loan_records.parquet").where("is_default IS NOT NULL").count()
    assert len(rows) == labelled


def test_holdout_split_and_counts(spark, sf001):
    row = M.holdout_accuracy(spark, sf001).first()
    assert row.tp + row.fp + row.tn + row.fn == row.held_out_rows
    total = row.training_rows + row.held_out_rows
    assert 0.18 * total <= row.held_out_rows <= 0.22 * total
    training, held = M.holdout_split(spark.read.parquet(f"{sf001}/loan_records.parquet"))
    assert training.select("loan_id").intersect(held.select("loan_id")).count() == 0


def test_application_outcome_accuracy_counts(spark, sf0001):
    row = M.application_outcome_accuracy(spark, sf0001).first()
    apps = spark.read.parquet(f"{sf0001}/loan_applications.parquet").select("loan_id")
    outcomes = spark.read.parquet(f"{sf0001}/application_outcomes.parquet").select("loan_id").distinct()
    assert row.scored == apps.join(outcomes, "loan_id").count()
    assert row.tp + row.fp + row.tn + row.fn == row.scored


def test_application_risk_by_industry_totals(spark, sf0001):
    rows = M.application_risk_by_industry(spark, sf0001).collect()
    assert sum(r.applications for r in rows) == spark.read.parquet(f"{sf0001}/loan_applications.parquet").count()
    assert all(0 <= r.mean_score <= 1 for r in rows)


def test_feature_class_separation(spark, sf0001):
    rows = {r.column_name: r for r in M.feature_class_separation(spark, sf0001).collect()}
    assert set(rows) == set(feats.FILLED_COLUMNS)
    pdf = spark.read.parquet(f"{sf0001}/loan_records.parquet").where("is_default IS NOT NULL") \
        .select("interest", "is_default").toPandas()
    r = rows["interest"]
    assert r.n == len(pdf)
    assert r.stddev == pytest.approx(pdf.interest.std(ddof=1), rel=1e-9)
    gap = (pdf[pdf.is_default == 1].interest.mean() - pdf[pdf.is_default != 1].interest.mean()) / pdf.interest.std()
    assert r.gap == pytest.approx(gap, rel=1e-9)


def test_feature_vector_uses_all_row_fills_and_codes(spark, sf001):
    fills = {r.column_name: r.fill_value for r in M.mode_impute(spark, sf001).collect()}
    codes = {(r.column_name, r.value): r.code for r in M.category_index(spark, sf001).collect()}
    loans = spark.read.parquet(f"{sf001}/loan_records.parquet").where("is_default IS NOT NULL")
    raw = {r.loan_id: r for r in loans.select("loan_id", "monthly_payment", "industry").collect()}
    slot_payment = feats.FEATURE_NAMES.index("monthly_payment")
    slot_industry = feats.FEATURE_NAMES.index("industry_index")
    null_code = sum(1 for (c, v) in codes if c == "industry" and v is not None)
    for r in M.feature_vector(spark, sf001).collect():
        src = raw[r.loan_id]
        if src.monthly_payment is None or src.monthly_payment != src.monthly_payment:
            assert r.features[slot_payment] == fills["monthly_payment"]
        want = codes.get(("industry", src.industry), null_code) if src.industry is not None else null_code
        assert r.features[slot_industry] == want
