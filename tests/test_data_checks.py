"""Clean categories, first-credit months and drift, against SQL and small cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlens.plans import data_checks
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("report, sql", [
    (data_checks.clean_loan_records, data_checks.CLEAN_LOAN_RECORDS_SQL),
    (data_checks.application_drift, data_checks.APPLICATION_DRIFT_SQL),
], ids=["clean_loan_records", "application_drift"])
def test_report_equals_sql(spark, odd, report, sql):
    assert_same_rows(report(spark, odd), duckdb_rows(odd, sql))


def test_most_frequent_spelling_wins(spark):
    values = ["Café", "Café ", "café", "café", "B", "b", " \t", None, "x", "X", "X"]
    loans = spark.createDataFrame([(i, v, v, v, None, None) for i, v in enumerate(values)],
                                  "loan_id long, work_type string, employer_type string, industry string, "
                                  "earlies_credit_mon string, received_at timestamp")
    found = {r["loan_id"]: r["industry"] for r in data_checks.clean_loans(loans).collect()}
    assert [found[i] for i in range(len(values))] == ["Café"] * 4 + ["B", "B", None, None, "X", "X", "X"]


def test_months_of_first_credit(spark):
    cases = [("Aug-2006", 2006, 8), ("aUG-1950", 1950, 8), ("6-Aug", 2006, 8), ("06-AUG", 2006, 8), ("20-Mar", 2020, 3),
             ("20-Apr", 1920, 4), ("21-Jan", 1921, 1), ("0-Dec", 2000, 12), *[(t, None, None) for t in (
                 None, "", "Aug", "Aug-06", "6-August", "106-Aug", " 6-Aug", "6-Aug\n", "Abc-2006", "6-Abc")]]
    rows = spark.createDataFrame([(t, dt.datetime(2020, 3, 1)) for t, _, _ in cases], "t string, at timestamp")
    found = [r[0] for r in rows.select(data_checks.credit_month(F.col("t"), F.col("at"))).collect()]
    assert found == [y and dt.date(y, m, 1) for _, y, m in cases]
