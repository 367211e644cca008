"""Plan checks: no Python evaluation in any job, pruned scans, and results independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.operators import curves
from loanlens.operators import features as feats
from loanlens.plans import ingest, modeling, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

QUERIES = [
    reports.industry_ranking, reports.amount_histogram, reports.employer_share, reports.interest_owed,
    reports.long_tenure, reports.segment_default_rates, reports.loan_column_profile,
    reports.loan_quality_report, ingest.loan_csv_ingest, ingest.csv_file_audit,
    ingest.csv_amount_histogram, modeling.roc_curve, modeling.roc_auc, modeling.f_measure_curve,
    modeling.segment_auc, modeling.category_index, modeling.feature_vector, modeling.class_weights,
    modeling.default_scoring, modeling.current_outcomes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(reports.long_tenure(spark, sf0001))
    assert "ReadSchema: struct<user_id:bigint,work_year:string,censor_status:int>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    loans = spark.read.parquet(f"{sf001}/loan_records.parquet")
    spread = loans.repartition(13, "user_id")
    assert curves.roc_auc(loans, "interest", "is_default").first() == \
        curves.roc_auc(spread, "interest", "is_default").first()
    a = sorted(map(tuple, feats.category_index(loans).collect()), key=str)
    b = sorted(map(tuple, feats.category_index(spread).collect()), key=str)
    assert a == b
    ranked_a = sorted(map(tuple, reports.rank_industries(loans).collect()), key=str)
    ranked_b = sorted(map(tuple, reports.rank_industries(spread.repartition(3)).collect()), key=str)
    assert ranked_a == ranked_b


def test_running_sums_with_many_ranges_match_brute_force(spark):
    from loanlens.operators.ordering import positions, running_totals

    # Made-up keys with ties, spread over more ranges than one lookup chunk holds.
    rows = [(float((i * 7919) % 1000) / 10.0, i % 3) for i in range(5000)]
    df = spark.createDataFrame(rows, "k double, v long")
    got = running_totals(df, "k", ["v"], descending=True, buckets=512, tiebreak=[F.asc("v")])
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    want, acc = {}, 0
    for k, v in ordered:
        acc += v
        want.setdefault((k, v), []).append(acc)
    have = {}
    for r in got.collect():
        have.setdefault((r.k, r.v), []).append(r.cum_v)
    assert {k: sorted(v) for k, v in have.items()} == {k: sorted(v) for k, v in want.items()}
    pos = positions(df.dropDuplicates(["k"]), "k", descending=False, buckets=300)
    keys = sorted({r[0] for r in rows})
    assert sorted((r.position, r.k) for r in pos.collect()) == list(enumerate(keys, start=1))


def test_ranking_with_a_huge_tie_group_spread_over_ranges(spark):
    from loanlens.operators.distributions import rank_by_count

    # Made-up counts: most values share the count 1, as rare free-text values do.
    rows = [(f"v{i:05d}", 1) for i in range(3000)] + [(None, 1), ("big", 50), ("mid", 7), ("mid2", 7)]
    counts = spark.createDataFrame(rows, "industry string, loans long")
    got = [(r.position, r.industry) for r in rank_by_count(counts, "industry").collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(want)]
    forced = rank_by_count(counts, "industry").collect()
    assert len(forced) == len(rows)
    from loanlens.operators.ordering import positions
    spread = positions(counts, "loans", tiebreak=[F.asc_nulls_last("industry")], buckets=16)
    assert sorted((r.position, r.industry) for r in spread.collect()) == [(i + 1, r[0]) for i, r in enumerate(want)]
