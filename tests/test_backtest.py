"""The yearly backtest: counts against SQL, and no influence of rows received later."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.plans import backtest
from loanlens.plans.loan_book import CURRENT_LOAN_RECORDS_SQL, current_versions, delivered_loans
from tests.compare import duckdb_rows

COUNTS_SQL = f"""
WITH deliveries AS (SELECT * FROM loan_records UNION ALL BY NAME SELECT * FROM loan_updates),
current AS ({CURRENT_LOAN_RECORDS_SQL}),
years AS (
  SELECT year(issue_date) AS y, count(*) AS loans, count(*) FILTER (WHERE is_default = 1) AS defaults
  FROM current WHERE is_default IS NOT NULL AND issue_date IS NOT NULL GROUP BY 1
), training AS (
  SELECT y, count(*) AS n, count(*) FILTER (WHERE is_default = 1) AS p
  FROM years JOIN deliveries ON received_at < make_date(y, 1, 1) AND issue_date < make_date(y, 1, 1)
  WHERE is_default IS NOT NULL GROUP BY y
)
SELECT y, n, loans, defaults FROM years JOIN training USING (y)
WHERE defaults > 0 AND defaults < loans AND p > 0 AND p < n ORDER BY y
"""


def test_backtest_counts_and_later_rows(spark, odd):
    found = backtest.default_model_backtest(spark, odd).orderBy("issue_year").collect()
    assert [tuple(r)[:4] for r in found] == duckdb_rows(odd, COUNTS_SQL)[1]
    assert len(found) > 1 and all(0 <= r.auc <= 1 and 0 <= r.interest_auc <= 1 for r in found)

    deliveries = delivered_loans(spark, odd)
    last = found[-1].issue_year
    early = deliveries.where(F.year("received_at") < last)
    again = backtest.backtest(early, current_versions(deliveries).where(F.year("issue_date") == last)).collect()
    assert [tuple(r)[:4] for r in again] == [tuple(found[-1])[:4]]
    assert again[0].auc == pytest.approx(found[-1].auc, abs=1e-6)


def test_backtest_without_a_testable_year(spark, sf0001):
    loans = spark.read.parquet(f"{sf0001}/loan_records.parquet").where("is_default = 0")
    assert backtest.backtest(loans, loans).collect() == []
