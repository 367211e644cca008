"""The current loan book and the reports on it, against SQL and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from loanlens.plans import borrowers, jobs, loan_book
from loanlens.sources.keyed_tables import read_latest
from loanlens.sources.tables import loan_applications, loan_records, loan_updates
from tests.compare import assert_same_rows, duckdb_rows

REPORTS = [
    (loan_book.current_loan_records, loan_book.CURRENT_LOAN_RECORDS_SQL),
    (loan_book.repayment_calendar, loan_book.REPAYMENT_CALENDAR_SQL),
    (loan_book.vintage_default_curve, loan_book.VINTAGE_DEFAULT_CURVE_SQL),
    (borrowers.applicant_history, borrowers.APPLICANT_HISTORY_SQL),
    (borrowers.borrower_peak_exposure, borrowers.BORROWER_PEAK_EXPOSURE_SQL),
]


@pytest.mark.parametrize("report, sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_equals_sql(spark, odd, report, sql):
    assert_same_rows(report(spark, odd), duckdb_rows(odd, sql))


def time(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def test_greatest_row_wins_at_equal_times(spark):
    rows = [(1, 5.0, "a", time(1)), (1, float("nan"), None, time(2)), (1, 9e9, "z", time(2)), (1, None, "z", time(2)),
            (2, 1.0, "Z", time(1)), (2, 1.0, "a", time(1)), (2, 1.0, None, time(1))]
    loans = spark.createDataFrame(rows, "loan_id long, f0 double, title string, received_at timestamp")
    found = {r["loan_id"]: (str(r["f0"]), r["title"]) for r in loan_book.current_versions(loans).collect()}
    assert found == {1: ("nan", None), 2: ("1.0", "a")}


def test_merging_again_in_parts_or_reversed_changes_nothing(spark, sf0001, scratch):
    first, second = (f"{sf0001}/{t}.parquet" for t in ("loan_records", "loan_updates"))
    table = f"{scratch}/loans"
    assert jobs.merge_loans(spark, first, table) == 0
    assert jobs.merge_loans(spark, second, table) == 1
    wanted = {tuple(map(str, r)) for r in read_latest(spark, table).collect()}
    updates = loan_updates(spark, sf0001)
    for part in (updates.where("loan_id % 2 = 1"), updates):
        loan_book.merge_delivery(part, table)
    assert {tuple(map(str, r)) for r in read_latest(spark, table).collect()} == wanted
    loan_book.merge_delivery(updates, f"{scratch}/reversed")
    loan_book.merge_delivery(loan_records(spark, sf0001), f"{scratch}/reversed")
    assert {tuple(map(str, r)) for r in read_latest(spark, f"{scratch}/reversed").collect()} == wanted


def test_history_never_gathers_an_account_in_one_task(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(borrowers, "running_totals", lambda rows, *_, **__: plans.append(rows) or rows.withColumns(
        {"cum_loans": F.lit(0), "cum_defaults": F.lit(0)}))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.createDataFrame([(1, 7, time(1), 0)], "loan_id long, user_id long, received_at timestamp, is_default int")
        borrowers.attach_history(rows, rows)
        plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(user_id" in plan and not re.search(r"hashpartitioning\(user_id#\d+L?, \d+\)", plan)


def test_history_counts_only_what_was_known(spark):
    records = [(7, 1, time(1), 0), (7, 1, time(3), 1), (7, 1, time(5), None), (7, 1, time(7), 0), (7, 2, time(4), None),
               (7, 3, time(6), 1), (7, 3, time(6), 0), (8, 4, time(1), 1)]
    records = spark.createDataFrame(records + records[:3], "user_id long, loan_id long, received_at timestamp, is_default int")
    asked = [(100 + d, 7, time(d)) for d in range(1, 9)] + [(200, 9, time(8))]
    asked = spark.createDataFrame(asked, "loan_id long, user_id long, received_at timestamp")
    found = {r["loan_id"]: (r["earlier_loans"], r["earlier_defaults"]) for r in borrowers.attach_history(asked, records).collect()}
    assert found == {101: (0, 0), 102: (1, 0), 103: (1, 0), 104: (1, 1), 105: (2, 1), 106: (2, 1), 107: (3, 2), 108: (3, 1),
                     200: (0, 0)}


def test_history_of_an_account_split_over_ranges(spark, odd, monkeypatch):
    from loanlens.operators import ordering

    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 200)
    found = borrowers.attach_history(loan_applications(spark, odd), loan_records(spark, odd))
    assert_same_rows(found, duckdb_rows(odd, borrowers.APPLICANT_HISTORY_SQL))


def test_schedule_starts_after_the_issue_month(spark):
    loans = [(3, dt.date(2018, 1, 31), 10.0, 1), (0, dt.date(2018, 1, 1), 5.0, 0), (3, None, 5.0, 0),
             (3, dt.date(2018, 1, 1), float("inf"), 0), (1, dt.date(2018, 1, 5), 2.5, None)]
    loans = spark.createDataFrame(loans, "year_of_loan int, issue_date date, monthly_payment double, is_default int")
    found = sorted(tuple(r) for r in loan_book.instalments(loans).collect())
    assert (found[0], found[-1], len(found)) == (
        (dt.date(2018, 2, 1), 2, 12.5, 10.0), (dt.date(2021, 1, 1), 1, 10.0, 10.0), 36)


def test_last_instalment_and_next_loan_share_a_month(spark):
    loans = [(1, 1000.0, dt.date(2015, 5, 20), 3), (1, 500.0, dt.date(2018, 5, 2), 3), (2, 0.1, dt.date(2015, 1, 1), 1),
             (2, 0.2, dt.date(2015, 3, 1), 1), (2, 0.3, dt.date(2016, 6, 1), 1)]
    loans = spark.createDataFrame(loans, "user_id long, total_loan double, issue_date date, year_of_loan int")
    assert sorted(tuple(r) for r in borrowers.peak_exposure(loans).collect()) == [
        (1, 1500.0, dt.date(2018, 5, 1), 2), (2, 0.3, dt.date(2015, 3, 1), 2)]
