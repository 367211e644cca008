"""The loan book: one current row per loan, and what follows from it.

A loan arrives several times, as exact re-sends, corrections and late copies. Its current version is
the row received last, taken whole. The reports on the book (instalments due, defaults by age, open
principal) start from these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import is_finite, is_positive, utc_date
from loanlens.session import fresh_folder
from loanlens.sources.keyed_tables import read_latest, write_version
from loanlens.sources.tables import loan_records, loan_updates

# ---------------------------------------------------------------- the current version of every loan


def current_versions(rows: DataFrame, **more: Column) -> DataFrame:
    """The latest row of each loan, whole; ``more`` aggregates over all of the loan's rows.

    Of different rows received at the same time the greatest wins, column by column in table order:
    null is lowest, NaN above all numbers, text by code point. The order of arrival and repeated rows
    therefore change nothing. Rows are combined before the shuffle.
    """
    latest = F.max(F.struct("received_at", F.struct(*rows.columns).alias("row"))).alias("latest")
    found = rows.groupBy("loan_id").agg(latest, *[agg.alias(name) for name, agg in more.items()])
    return found.select("latest.row.*", *more)


def merge_delivery(delivery: DataFrame, table_path: str) -> int:
    """Merge loan records into the table keyed by loan_id; returns the new version number.

    A delivered row replaces the stored one only if it is later, so a delivery may come again, in
    parts or in another order.
    """
    stored = read_latest(delivery.sparkSession, table_path)
    return write_version(current_versions(delivery if stored is None else stored.unionByName(delivery)), table_path)


def current_loan_records(spark: SparkSession, root: str) -> DataFrame:
    """Loan records stored as a keyed table, with the later delivery merged in."""
    table = fresh_folder(spark, "current_loans")
    merge_delivery(loan_records(spark, root), table)
    merge_delivery(loan_updates(spark, root), table)
    return read_latest(spark, table)


def delivered_loans(spark: SparkSession, root: str) -> DataFrame:
    """All rows of both deliveries."""
    return loan_records(spark, root).unionByName(loan_updates(spark, root))


LOAN_COLUMNS = (
    "loan_id user_id total_loan year_of_loan interest monthly_payment class sub_class work_type employer_type "
    "industry work_year house_exist house_loan_status censor_status marriage offsprings issue_date use post_code "
    "region debt_loan_ratio del_in_18month scoring_low scoring_high pub_dero_bankrup early_return "
    "early_return_amount early_return_amount_3mon recircle_b recircle_u initial_list_status earlies_credit_mon "
    "title policy_code f0 f1 f2 f3 f4 f5 is_default received_at"
).split()

CURRENT_LOAN_RECORDS_SQL = f"""
SELECT {", ".join(LOAN_COLUMNS)}
FROM (SELECT * FROM loan_records UNION ALL BY NAME SELECT * FROM loan_updates) AS rows
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC,
  {", ".join(f"{c} DESC NULLS LAST" for c in LOAN_COLUMNS)}) = 1
"""

# ---------------------------------------------------------------- instalments due


def instalments(loans: DataFrame) -> DataFrame:
    """Instalments due per calendar month: due_month, instalments, amount_due, defaulted_due.

    A loan pays ``monthly_payment`` in each of ``year_of_loan * 12`` months, from the month after its
    issue. Loans without an issue date or a finite payment are left out. Loans of one month, term
    and label share a schedule, so only these few groups are expanded.
    """
    payment = F.col("monthly_payment")
    groups = (
        loans.where(F.col("issue_date").isNotNull() & is_finite(payment) & (F.col("year_of_loan") > 0))
        .groupBy(F.trunc("issue_date", "month").alias("issued"), "year_of_loan",
                 F.coalesce(is_positive("is_default"), F.lit(False)).alias("defaulted"))
        .agg(F.count(F.lit(1)).alias("loans"), F.sum(payment).alias("payment"))
    )
    months = F.explode(F.sequence(F.lit(1), F.col("year_of_loan") * 12))
    due = groups.select("*", months.alias("month")).withColumn("due_month", F.add_months("issued", F.col("month")))
    return due.groupBy("due_month").agg(
        F.sum("loans").alias("instalments"), F.sum("payment").alias("amount_due"),
        F.sum(F.when(F.col("defaulted"), F.col("payment")).otherwise(0.0)).alias("defaulted_due"))


def repayment_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Cash flow of the whole loan book, month by month."""
    return instalments(current_versions(delivered_loans(spark, root)))


REPAYMENT_CALENDAR_SQL = f"""
WITH loans AS ({CURRENT_LOAN_RECORDS_SQL}),
due AS (
  SELECT CAST(date_trunc('month', issue_date) + to_months(CAST(k AS INTEGER)) AS DATE) AS due_month, monthly_payment, is_default
  FROM (SELECT *, unnest(generate_series(1, year_of_loan * 12)) AS k FROM loans
        WHERE issue_date IS NOT NULL AND isfinite(monthly_payment)) AS months
)
SELECT due_month, count(*) AS instalments, sum(monthly_payment) AS amount_due,
       coalesce(sum(monthly_payment) FILTER (WHERE is_default = 1), 0) AS defaulted_due
FROM due GROUP BY due_month
"""

# ---------------------------------------------------------------- defaults as loans age


def default_curve(rows: DataFrame) -> DataFrame:
    """Share of each issue quarter's loans that had defaulted by each month of age.

    ``rows`` holds every arrival of the loans. A loan defaults when a row first says so, and stays
    defaulted. Its age counts calendar months from its issue month, 0 if the report came before.
    Columns: issue_quarter, age (from 0 to the last default, without gaps), loans, new_defaults,
    default_share.
    """
    defaulted = F.min(F.when(is_positive("is_default"), F.col("received_at")))
    loans = current_versions(rows, defaulted_at=defaulted).where("issue_date IS NOT NULL")
    months = F.months_between(F.trunc(utc_date("defaulted_at"), "month"), F.trunc("issue_date", "month")).cast("int")
    counts = loans.groupBy(F.trunc("issue_date", "quarter").alias("issue_quarter"),
                           F.greatest(months, F.when(months.isNotNull(), F.lit(0))).alias("age")
                           ).agg(F.count(F.lit(1)).alias("n"))
    # From here on there is one row per quarter and age.
    quarters = counts.groupBy("issue_quarter").agg(
        F.sum("n").alias("loans"), F.explode(F.sequence(F.lit(0), F.coalesce(F.max("age"), F.lit(0)))).alias("age"))
    aged = quarters.join(counts, ["issue_quarter", "age"], "left").withColumn("new_defaults", F.coalesce("n", F.lit(0)))
    so_far = F.sum("new_defaults").over(Window.partitionBy("issue_quarter").orderBy("age"))
    return aged.select("issue_quarter", "age", "loans", "new_defaults", (so_far / F.col("loans")).alias("default_share"))


def vintage_default_curve(spark: SparkSession, root: str) -> DataFrame:
    """How defaults build up in each quarter's loans as they age."""
    return default_curve(delivered_loans(spark, root))


VINTAGE_DEFAULT_CURVE_SQL = f"""
WITH firsts AS (
  SELECT loan_id, min(received_at) AS seen FROM (SELECT loan_id, received_at, is_default FROM loan_records
    UNION ALL SELECT loan_id, received_at, is_default FROM loan_updates) AS r WHERE is_default = 1 GROUP BY loan_id
), loans AS (
  SELECT date_trunc('quarter', issue_date) AS quarter,
         greatest(0, (year(seen) - year(issue_date)) * 12 + month(seen) - month(issue_date)) AS age, seen IS NOT NULL AS defaulted
  FROM ({CURRENT_LOAN_RECORDS_SQL}) AS c LEFT JOIN firsts USING (loan_id) WHERE issue_date IS NOT NULL
), ages AS (
  SELECT quarter, count(*) AS loans, unnest(generate_series(0, coalesce(max(age) FILTER (WHERE defaulted), 0))) AS age
  FROM loans GROUP BY quarter
)
SELECT CAST(a.quarter AS DATE) AS issue_quarter, CAST(a.age AS INTEGER) AS age, a.loans,
       count(*) FILTER (WHERE l.age = a.age) AS new_defaults, CAST(count(l.age) AS DOUBLE) / a.loans AS default_share
FROM ages a LEFT JOIN loans l ON l.quarter = a.quarter AND l.defaulted AND l.age <= a.age
GROUP BY a.quarter, a.age, a.loans
"""
