"""Command line: ``python -m loanlens <job> <paths...>``.

Jobs:
  industry_ranking IN OUT        industry<TAB>loans text, largest first
  token_counts TEXT OUT          token<TAB>occurrences of text files, largest first
  amount_histogram IN OUT        ((lo,hi),loans) text lines, ascending
  employer_share IN OUT          employer_type,fraction CSV, largest first
  interest_owed IN OUT           user_id,total_money CSV
  long_tenure IN OUT             user_id,censor_status,work_year CSV
  csv_amount_histogram IN OUT    histogram of raw export files by field position
  loan_csv_ingest LINES LOANS QUARANTINE
  export_reports FOLDER OUT      all reports of a folder of CSV export files, plain or compressed
  expected_loss RECORDS APPLICATIONS OUT [RATES]
  default_model IN [MODEL]       fit, print the training report, optionally save
  default_scoring RECORDS APPLICATIONS SCORES [MODEL]
  upsert_outcomes REPORTS TABLE
  merge_loans DELIVERY TABLE     keep one current row per loan

Streaming jobs (run until the source has no new files, then stop; rerun to resume):
  stream_industry_counts SOURCE TABLE CHECKPOINT
  stream_amount_histogram SOURCE TABLE CHECKPOINT
  stream_issue_month_counts SOURCE TABLE CHECKPOINT
  stream_current_outcomes SOURCE TABLE CHECKPOINT
  stream_csv_ingest SOURCE OUT_DIR CHECKPOINT
  stream_default_scoring MODEL_DIR SOURCE TABLE CHECKPOINT

IN is a Parquet table, or a header CSV file or folder of such files.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loanlens.operators.model import DefaultRiskModel
from loanlens.plans import expected_loss, export_reports, jobs
from loanlens.streaming import feeds

PATH_JOBS = {
    "industry_ranking": jobs.industry_ranking_job,
    "token_counts": jobs.token_counts_job,
    "amount_histogram": jobs.amount_histogram_job,
    "employer_share": jobs.employer_share_job,
    "interest_owed": jobs.interest_owed_job,
    "long_tenure": jobs.long_tenure_job,
    "csv_amount_histogram": jobs.csv_amount_histogram_job,
    "loan_csv_ingest": jobs.loan_csv_ingest_job,
    "export_reports": export_reports.export_folder_job,
    "expected_loss": expected_loss.expected_loss_job,
    "default_scoring": jobs.default_scoring_job,
    "upsert_outcomes": jobs.upsert_outcomes,
    "merge_loans": jobs.merge_loans,
    "stream_industry_counts": feeds.run_industry_counts,
    "stream_amount_histogram": feeds.run_amount_histogram,
    "stream_issue_month_counts": feeds.run_issue_month_counts,
    "stream_current_outcomes": feeds.run_current_outcomes,
    "stream_csv_ingest": feeds.run_csv_ingest,
}


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 2
    name, args = argv[0], argv[1:]
    spark = SparkSession.builder.appName(f"loanlens-{name}").getOrCreate()
    if name == "default_model":
        report = jobs.default_model_job(spark, *args)
        print("objective history:", report.model.objective_history)
        print(f"areaUnderROC={report.auc} maxFMeasure={report.best_f_measure} bestThreshold={report.best_threshold}")
        report.coefficients.show(30, truncate=False)
        report.thresholds.orderBy(F.desc("best"), "tpr", "fpr").show(truncate=False)
        return 0
    if name == "stream_default_scoring":
        model_dir, *paths = args
        feeds.run_default_scoring(spark, DefaultRiskModel.load(spark, model_dir), *paths)
        return 0
    if name not in PATH_JOBS:
        print(__doc__)
        return 2
    PATH_JOBS[name](spark, *args)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
