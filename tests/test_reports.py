"""Reports against SQL run in DuckDB, plus the laws each report promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.plans import reports as R
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (R.industry_ranking, R.INDUSTRY_RANKING_SQL),
    (R.industry_token_counts, R.INDUSTRY_TOKEN_COUNTS_SQL),
    (R.distinct_industries, R.DISTINCT_INDUSTRIES_SQL),
    (R.industry_ranking_by_issue_year, R.INDUSTRY_RANKING_BY_ISSUE_YEAR_SQL),
    (R.amount_histogram, R.AMOUNT_HISTOGRAM_SQL),
    (R.amount_histogram_by_industry, R.AMOUNT_HISTOGRAM_BY_INDUSTRY_SQL),
    (R.default_rate_by_amount_bucket, R.DEFAULT_RATE_BY_AMOUNT_BUCKET_SQL),
    (R.employer_share, R.EMPLOYER_SHARE_SQL),
    (R.employer_share_by_industry, R.EMPLOYER_SHARE_BY_INDUSTRY_SQL),
    (R.interest_owed, R.INTEREST_OWED_SQL),
    (R.interest_owed_per_user, R.INTEREST_OWED_PER_USER_SQL),
    (R.top_borrowers_by_interest, R.TOP_BORROWERS_BY_INTEREST_SQL),
    (R.interest_owed_by_grade, R.INTEREST_OWED_BY_GRADE_SQL),
    (R.long_tenure, R.LONG_TENURE_SQL),
    (R.long_tenure_sql, R.LONG_TENURE_SQL),
    (R.tenure_status_share, R.TENURE_STATUS_SHARE_SQL),
    (R.tenure_distribution, R.TENURE_DISTRIBUTION_SQL),
    (R.default_rate, R.DEFAULT_RATE_SQL),
    (R.issue_month_volume, R.ISSUE_MONTH_VOLUME_SQL),
    (R.segment_default_rates, R.SEGMENT_DEFAULT_RATES_SQL),
    (R.borrower_loan_counts, R.BORROWER_LOAN_COUNTS_SQL),
    (R.grade_default_trend, R.GRADE_DEFAULT_TREND_SQL),
    (R.loan_quality_report, R.LOAN_QUALITY_REPORT_SQL),
    (R.early_repayment_by_grade, R.EARLY_REPAYMENT_BY_GRADE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root), duckdb_rows(root, sql))


def test_ranking_positions_are_a_permutation(spark, odd):
    rows = R.industry_ranking(spark, odd).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    loans = [r.loans for r in rows]
    assert loans == sorted(loans, reverse=True)
    total = spark.read.parquet(f"{odd}/loan_records.parquet").count()
    assert sum(loans) == total


def test_histogram_edges(spark):
    # Made-up principals around the bucket edges.
    values = [0.0, 999.99, 1000.0, -0.01, 40000.0, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "total_loan double")
    got = {r.lo: (r.hi, r.loans) for r in R.amount_histogram_of(df).collect()}
    assert got == {-1000: (0, 1), 0: (1000, 2), 1000: (2000, 1), 40000: (41000, 1)}


def test_shares_with_null_group(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "employer_type string")
    got = {r.employer_type: r.fraction for r in R.employer_shares(df).collect()}
    assert got == {"a": 0.5, "b": 0.25, None: 0.25}


def test_token_split(spark):
    df = spark.createDataFrame([("a  b\ta",), ("",), ("甲、乙",), (None,)], "industry string")
    got = {r.token: r.occurrences for r in R.count_industry_tokens(df).collect()}
    assert got == {"a": 2, "b": 1, "甲、乙": 1}


def test_interest_owed_examples(spark):
    df = spark.createDataFrame([(1, 3, 100.5, 3000.0), (2, 1, 10.0, 500.0), (3, 3, None, 1.0)],
                               "user_id long, year_of_loan int, monthly_payment double, total_loan double")
    got = {r.user_id: r.total_money for r in R.interest_owed_rows(df).collect()}
    assert got == {1: 618.0, 2: -380.0, 3: None}


def test_long_tenure_spellings(spark):
    spellings = ["< 1 year", "5 years", "6 years", "10 years", "10+ years", "15 years", "n/a", None, "", " 3 years"]
    df = spark.createDataFrame([(i, 0, s) for i, s in enumerate(spellings)],
                               "user_id long, censor_status int, work_year string")
    got = sorted(r.work_year for r in R.long_tenure_rows(df).collect())
    assert got == sorted(["6", "10+", "10+", "15"])


def test_quantiles_within_rank_error(spark, sf001):
    rows = R.approx_amount_quantiles(spark, sf001).orderBy("probability").collect()
    values = sorted(r.total_loan for r in spark.read.parquet(f"{sf001}/loan_records.parquet")
                    .where("total_loan IS NOT NULL AND NOT isnan(total_loan)").collect())
    n = len(values)
    last = None
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.total_loan]
        assert ranks and min(abs(i - r.probability * n) for i in ranks) <= 0.01 * n + 1
        assert last is None or r.total_loan >= last
        last = r.total_loan


def test_approx_distinct_within_tolerance(spark, odd):
    exact = {r.industry: r.n for r in spark.read.parquet(f"{odd}/loan_records.parquet")
             .groupBy("industry").agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in R.approx_distinct_borrowers(spark, odd).collect():
        e = exact[r.industry]
        assert abs(r.borrowers - e) <= max(1, 0.1 * e)


def test_column_profile_matches_pandas(spark, odd):
    import math

    import pyarrow.parquet as pq

    table = pq.read_table(f"{odd}/loan_records.parquet")
    got = {r.column_name: r for r in R.loan_column_profile(spark, odd).collect()}
    assert set(got) == set(table.column_names)
    for name in table.column_names:
        arrow_type = str(table.schema.field(name).type)
        values = table.column(name).to_pylist()
        present = [v for v in values if v is not None]
        row = got[name]
        assert row.records == len(values)
        assert row.nulls == len(values) - len(present)
        is_double = arrow_type == "double"
        nans = sum(1 for v in present if is_double and math.isnan(v))
        assert row.nans == nans
        distinct = {("nan" if is_double and math.isnan(v) else (0.0 if is_double and v == 0 else v)) for v in present}
        assert row.distinct_values == len(distinct), name
        numeric = arrow_type in ("int32", "int64", "double")
        clean = [v for v in present if not (is_double and math.isnan(v))]
        if numeric and clean:
            assert (row.min_value, row.max_value) == (float(min(clean)), float(max(clean)))
        else:
            assert row.min_value is None and row.max_value is None


def test_quality_report_matches_pandas(spark, odd):
    import pandas as pd

    pdf = pd.read_parquet(f"{odd}/loan_records.parquet")
    got = {r.rule: r.records for r in R.loan_quality_report(spark, odd).collect()}
    ids = pdf.loan_id.value_counts()
    assert got["repeated_loan_id"] == int(ids[ids > 1].sum())
    assert got["exact_repeat"] == len(pdf) - len(pdf.astype(str).drop_duplicates())
    assert got["missing_label"] == int(pdf.is_default.isna().sum())
    assert got["missing_principal"] == int(pdf.total_loan.isna().sum())
    text = pdf[["class", "sub_class", "work_type", "employer_type", "industry", "work_year"]]
    untrimmed = text.apply(lambda s: s.str.contains(r"^[ \t\n\r]|[ \t\n\r]$", regex=True, na=False)).any(axis=1)
    assert got["untrimmed_text"] == int(untrimmed.sum())
    tenure = pdf.work_year
    assert got["unparsed_tenure"] == int((tenure.notna() & ~tenure.str.contains("[0-9]", na=False)).sum())


def test_approximate_profile_close_to_exact(spark, sf001):
    loans = spark.read.parquet(f"{sf001}/loan_records.parquet")
    exact = {r.column_name: r for r in R.profile_columns(loans).collect()}
    for r in R.approximate_profile(loans).collect():
        e = exact[r.column_name]
        assert (r.records, r.nulls, r.nans, r.min_value, r.max_value) == \
            (e.records, e.nulls, e.nans, e.min_value, e.max_value)
        assert abs(r.distinct_values - e.distinct_values) <= max(1, 0.1 * e.distinct_values)


def test_segment_of_a_very_long_tenure_number(spark, odd, scratch):
    # Made up for the test: a tenure of 45 digits behind two zeros, and one of zeros only.
    row = spark.read.parquet(f"{odd}/loan_records.parquet").where("is_default IS NOT NULL").limit(1)
    rows = row.withColumn("work_year", F.explode(F.array(F.lit("00" + "9" * 45 + " years"), F.lit("000"))))
    rows.write.parquet(f"{scratch}/loan_records.parquet")
    found = R.segment_default_rates(spark, scratch).where("dimension = 'work_year_number'").collect()
    assert sorted(r.value for r in found) == ["0", "9" * 45]
