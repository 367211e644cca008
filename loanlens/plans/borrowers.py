"""What each borrower owed, and what was known of them, at a given time.

Both reports turn loan records into dated changes per borrower and add them up in order of time. An
account that holds a large share of all loans is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import is_finite, is_positive
from loanlens.operators.ordering import running_totals
from loanlens.plans.loan_book import CURRENT_LOAN_RECORDS_SQL, current_versions, delivered_loans
from loanlens.sources.tables import loan_applications, loan_records

# ---------------------------------------------------------------- history of applicants


def history_changes(records: DataFrame) -> DataFrame:
    """(user_id, at, loans, defaults): by how much a borrower's known loans and defaults change at a time.

    A loan counts from its first record on. Whether it is in default follows its latest label; of
    several labels at one time, a 1 prevails, and records without a label leave it as it was.
    """
    moments = records.groupBy("user_id", "loan_id", F.unix_micros("received_at").alias("at")).agg(
        F.max(is_positive("is_default").cast("int")).alias("state"))
    earlier = Window.partitionBy("user_id", "loan_id").orderBy("at")
    before = F.coalesce(F.last("state", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    changes = moments.select("user_id", "at", (F.row_number().over(earlier) == 1).cast("int").alias("loans"),
                             (F.coalesce("state", before) - before).alias("defaults"))
    return changes.where("loans <> 0 OR defaults <> 0").groupBy("user_id", "at").agg(
        F.sum("loans").alias("loans"), F.sum("defaults").alias("defaults"))


def attach_history(applications: DataFrame, records: DataFrame) -> DataFrame:
    """Each application with the borrower's loans and defaults known before it was received.

    Columns: loan_id, user_id, earlier_loans, earlier_defaults. Records received at the same time or
    later don't count; unknown borrowers get zeros.
    """
    # Records of other borrowers stay in: to filter them by borrower would gather each account in one task.
    changes = history_changes(records)
    questions = applications.select("user_id", F.unix_micros("received_at").alias("at"), F.lit(0).alias("loans"),
                                    F.lit(0).alias("defaults"), "loan_id")
    # At equal times the application comes first, so it doesn't see those changes.
    both = changes.unionByName(questions.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    summed = running_totals(both, "at", ["loans", "defaults"], descending=False, groups=["user_id"],
                            tiebreak=[F.asc_nulls_last("asked"), F.asc("loan_id")])
    return summed.where("asked").select("loan_id", "user_id", F.col("cum_loans").alias("earlier_loans"),
                                        F.col("cum_defaults").alias("earlier_defaults"))


def applicant_history(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each applicant at the moment of the application."""
    return attach_history(loan_applications(spark, root), loan_records(spark, root))


APPLICANT_HISTORY_SQL = """
WITH known AS (
  SELECT a.loan_id AS application, r.loan_id, r.received_at, r.is_default
  FROM loan_applications a JOIN loan_records r ON r.user_id = a.user_id AND r.received_at < a.received_at
), latest AS (
  SELECT application, loan_id, max(received_at) FILTER (WHERE is_default IS NOT NULL) AS at FROM known GROUP BY ALL
), loans AS (
  SELECT l.application, l.loan_id, coalesce(bool_or(k.is_default = 1), false) AS bad
  FROM latest l LEFT JOIN known k ON k.application = l.application AND k.loan_id = l.loan_id AND k.received_at = l.at
  GROUP BY ALL
)
SELECT a.loan_id, a.user_id, count(l.loan_id) AS earlier_loans, count(*) FILTER (WHERE l.bad) AS earlier_defaults
FROM loan_applications a LEFT JOIN loans l ON l.application = a.loan_id GROUP BY a.loan_id, a.user_id
"""

# ---------------------------------------------------------------- open principal


def peak_exposure(loans: DataFrame) -> DataFrame:
    """Per borrower: the highest principal open in one month, the first such month and its open loans.

    ``loans`` has one row per loan. A loan is open from its issue month to the month of its last
    instalment, with its whole principal in cents. Loans without an issue date, a finite principal
    or a term are left out. Columns: user_id, peak_amount, peak_month, open_loans.
    """
    month = F.trunc("issue_date", "month")
    cents = F.round(F.round("total_loan", 2) * 100).cast("long")
    used = loans.where(F.col("issue_date").isNotNull() & is_finite("total_loan") & (F.col("year_of_loan") > 0))
    closed = F.add_months(month, F.col("year_of_loan") * 12 + 1)
    turns = used.select("user_id", F.inline(F.array(*[
        F.struct(at.alias("month"), (cents * sign).alias("amount"), F.lit(sign).alias("loans"))
        for at, sign in ((month, 1), (closed, -1))])))
    # One row per borrower and month: few enough for one task, whatever the borrower's loans.
    monthly = turns.groupBy("user_id", "month").agg(F.sum("amount").alias("amount"), F.sum("loans").alias("loans"))
    so_far = Window.partitionBy("user_id").orderBy("month")
    held = monthly.select("user_id", "month", F.sum("amount").over(so_far).alias("amount"), F.sum("loans").over(so_far).alias("loans"))
    peak = F.min(F.struct((-F.col("amount")).alias("least"), "month", "loans")).alias("peak")
    return held.where("loans > 0").groupBy("user_id").agg(peak).select(
        "user_id", (-F.col("peak.least") / 100).alias("peak_amount"), F.col("peak.month").alias("peak_month"),
        F.col("peak.loans").alias("open_loans"))


def borrower_peak_exposure(spark: SparkSession, root: str) -> DataFrame:
    """The most principal each borrower had open at the same time, and when."""
    return peak_exposure(current_versions(delivered_loans(spark, root)))


BORROWER_PEAK_EXPOSURE_SQL = f"""
WITH loans AS (
  SELECT user_id, date_trunc('month', issue_date) AS first, round(total_loan, 2) AS amount,
         date_trunc('month', issue_date) + to_months(year_of_loan * 12) AS last
  FROM ({CURRENT_LOAN_RECORDS_SQL}) AS c WHERE issue_date IS NOT NULL AND isfinite(total_loan) AND year_of_loan > 0
), starts AS (SELECT DISTINCT user_id, first AS month FROM loans), held AS (
  SELECT s.user_id, s.month, round(sum(l.amount), 2) AS amount, count(*) AS open_loans
  FROM starts s JOIN loans l ON l.user_id = s.user_id AND s.month BETWEEN l.first AND l.last GROUP BY ALL
)
SELECT user_id, amount AS peak_amount, CAST(month AS DATE) AS peak_month, open_loans FROM held
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY amount DESC, month) = 1
"""
