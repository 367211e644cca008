"""Score metrics, model inputs and outcome state against SQL and hand-checked examples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from loanlens.operators import curves, ordering
from loanlens.operators import features as feats
from loanlens.plans import modeling as M
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (M.roc_auc, M.ROC_AUC_SQL),
    (M.roc_curve, M.ROC_CURVE_SQL),
    (M.category_index, M.CATEGORY_INDEX_SQL),
    (M.class_weights, M.CLASS_WEIGHTS_SQL),
    (M.current_outcomes, M.CURRENT_OUTCOMES_SQL),
    (M.segment_auc, M.SEGMENT_AUC_SQL),
    (M.mode_impute, M.MODE_IMPUTE_SQL),
    (M.feature_class_separation, M.FEATURE_CLASS_SEPARATION_SQL),
    (M.feature_vector, M.FEATURE_VECTOR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), duckdb_rows(root, sql))


# Made-up scores and labels with a tie at 0.8.
EXAMPLE = [(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 0)]


@pytest.fixture()
def example(spark):
    return spark.createDataFrame(EXAMPLE, "score double, label int")


def test_auc_example(example):
    row = curves.roc_auc(example, "score", "label").first()
    assert row.auc == pytest.approx(11 / 12, abs=1e-15)
    assert (row.positives, row.negatives) == (2, 3)


def test_roc_curve_example(example):
    got = {r.threshold: (r.fpr, r.tpr) for r in curves.roc_curve(example, "score", "label").collect()}
    assert got == {None: (0.0, 0.0), 0.9: (0.0, 0.5), 0.8: (1 / 3, 1.0), 0.3: (2 / 3, 1.0), 0.1: (1.0, 1.0)}


def test_f_measure_unweighted_example(spark):
    # Equal class sizes make the class weights equal, so weighted F equals plain F.
    rows = EXAMPLE + [(0.05, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    curve = {r.threshold: r.f_measure for r in curves.f_measure_curve(df, "score", "label").collect()}
    # tp/fp counts at each threshold with P = 3.
    for t, (tp, fp) in {0.9: (1, 0), 0.8: (2, 1), 0.3: (2, 2), 0.1: (2, 3), 0.05: (3, 3)}.items():
        assert curve[t] == pytest.approx(2 * tp / (tp + fp + 3), abs=1e-12)
    best = curves.best_threshold(curves.f_measure_curve(df, "score", "label")).first()
    assert best.threshold == 0.8


def test_f_measure_smallest_threshold_is_two_thirds(spark, sf001):
    curve = M.f_measure_curve(spark, sf001).orderBy("threshold").first()
    assert curve.f_measure == 2 / 3


def test_missing_class_fails(spark):
    df = spark.createDataFrame([(0.5, 0), (0.7, 0)], "score double, label int")
    with pytest.raises(curves.MissingClassError):
        curves.roc_auc(df, "score", "label")


def test_exact_auc_matches_mllib_exact(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    loans = spark.read.parquet(f"{sf001}/loan_records.parquet").where("is_default IS NOT NULL")
    data = loans.select(F.col("interest").alias("raw"), (F.col("is_default") == 1).cast("double").alias("label"))
    exact = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(data)
    ours = M.roc_auc(spark, sf001).first().auc
    assert ours == pytest.approx(exact, abs=1e-12)
    binned = M.binned_roc_auc(spark, sf001).first().auc
    assert abs(binned - ours) <= 0.002


def test_segment_auc_matches_brute_force(spark, sf001):
    loans = spark.read.parquet(f"{sf001}/loan_records.parquet").where(
        "is_default IS NOT NULL AND interest IS NOT NULL AND NOT isnan(interest)")
    pdf = loans.select("industry", "interest", "is_default").toPandas()
    got = {r.industry: r for r in M.segment_auc(spark, sf001).collect()}
    for industry, grp in pdf.groupby("industry", dropna=False):
        key = None if (isinstance(industry, float) and math.isnan(industry)) else industry
        pos = grp[grp.is_default == 1].interest.tolist()
        neg = grp[grp.is_default != 1].interest.tolist()
        row = got[key]
        assert row.loans == len(grp) and row.defaults == len(pos)
        if not pos or not neg:
            assert row.auc is None
            continue
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert row.auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_category_codes_example(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", None, "z"]], "industry string")
    got = {r.value: r.code for r in feats.category_index(df, columns=("industry",)).collect()}
    assert got == {"c": 0, "a": 1, "b": 2, "z": 3, None: 4}


def test_mode_example_and_empty_column(spark):
    df = spark.createDataFrame([(v,) for v in [2.0, 1.0, 2.0, 1.0, None, float("nan")]], "f0 double")
    row = feats.mode_impute(df, columns=("f0",)).first()
    assert (row.fill_value, row.missing) == (1.0, 2)
    empty = spark.createDataFrame([(None,), (None,)], "f0 double")
    with pytest.raises(feats.NoValueError):
        feats.fit_fill_values(empty, columns=("f0",))


def test_class_weights_example(spark):
    df = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0), (5, None)], "loan_id long, is_default int")
    got = {r.loan_id: r.weight for r in feats.class_weights(df).collect()}
    assert got == {1: 0.75, 2: 0.25, 3: 0.25, 4: 0.25}


def test_class_weights_balance(spark, odd):
    rows = M.class_weights(spark, odd)
    sums = {r.pos: r.w for r in rows.groupBy((F.col("is_default") == 1).alias("pos"))
            .agg(F.sum("weight").alias("w")).collect()}
    assert sums[True] == pytest.approx(sums[False], rel=1e-9)


def test_undersample_keeps_minority_and_is_repeatable(spark, sf001):
    kept = M.undersample_majority(spark, sf001)
    again = M.undersample_majority(spark, sf001).repartition(5)
    a = sorted(map(tuple, kept.collect()))
    assert a == sorted(map(tuple, again.collect()))
    loans = spark.read.parquet(f"{sf001}/loan_records.parquet").where("is_default IS NOT NULL")
    m = loans.where("is_default = 1").count()
    assert kept.where("is_default = 1").count() == m
    majority_kept = kept.where("is_default <> 1").count()
    assert abs(majority_kept - m) <= 0.05 * m


def test_scores_cut_into_many_ranges_give_the_same_figures(spark, odd, monkeypatch):
    loans = spark.read.parquet(f"{odd}/loan_records.parquet")
    whole = curves.summarize_scores(loans, "interest", "is_default")
    segments = sorted(map(str, curves.segment_auc(loans, "interest", "is_default", "class").collect()))
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 20)
    cut = curves.summarize_scores(loans, "interest", "is_default")
    assert (cut.auc, cut.best_f_measure, cut.best_threshold) == pytest.approx(
        (whole.auc, whole.best_f_measure, whole.best_threshold), rel=1e-12)
    assert sorted(map(str, curves.segment_auc(loans, "interest", "is_default", "class").collect())) == segments


def test_each_score_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def risk(n):
        computed.add(1)
        return None if n == 3 else float("nan") if n == 4 else n / 2.0

    rows = spark.range(40).select(risk("id").alias("score"), (F.col("id") % 2).cast("int").alias("label"))
    assert curves.summarize_scores(rows, "score", "label").positives == 19
    assert computed.value == 40
