"""All loan reports of a folder of CSV export files, from one load of its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import bucket_lower, first_digit_run, is_finite, number_exceeds
from loanlens.plans import ingest
from loanlens.plans.reports import HISTOGRAM_WIDTH, TENURE_CUTOFF, interest_owed_rows
from loanlens.session import materialize
from loanlens.sources.sinks import claim_folder, write_headerless_csv
from loanlens.sources.text_files import numbered_lines


def _entry(report: str, item: str | Column) -> Column:
    return F.struct(F.lit(report).alias("report"), (F.col(item) if isinstance(item, str) else item).cast("string").alias("item"))


def loan_reports(loans: DataFrame) -> DataFrame:
    """Loans and their share per report and item, from a single pass over ``loans``.

    The reports are industry, employer_type, total_loan (lower bounds of its buckets) and long_tenure
    (censor status of loans whose job tenure is over five years). A null value is an item of its own.
    """
    entries = F.array(
        _entry("industry", "industry"),
        _entry("employer_type", "employer_type"),
        F.when(is_finite("total_loan"), _entry("total_loan", bucket_lower("total_loan", HISTOGRAM_WIDTH))),
        F.when(number_exceeds(first_digit_run("work_year"), TENURE_CUTOFF), _entry("long_tenure", "censor_status")),
    )
    rows = loans.select(F.inline(F.array_compact(entries)))
    counts = materialize(rows.groupBy("report", "item").agg(F.count(F.lit(1)).alias("loans")))
    totals = counts.groupBy("report").agg(F.sum("loans").alias("total"))  # one row per report
    return counts.join(F.broadcast(totals), "report").select(
        "report", "item", "loans", (F.col("loans") / F.col("total")).alias("fraction"))


def export_folder_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Load the CSV export files under ``input_path``, plain or compressed, and report on their loans.

    The new folder ``output_path`` gets ``loans`` and ``quarantine`` (typed rows and rejected lines),
    ``reports`` (see :func:`loan_reports`), all Parquet, and ``interest_owed`` as headerless CSV.
    """
    claim_folder(spark, output_path)
    rows, quarantine = ingest.ingest(numbered_lines(spark, input_path))
    rows.write.parquet(f"{output_path}/loans")
    quarantine.write.parquet(f"{output_path}/quarantine")
    loans = spark.read.parquet(f"{output_path}/loans")
    write_headerless_csv(interest_owed_rows(loans), f"{output_path}/interest_owed")
    loan_reports(loans).write.parquet(f"{output_path}/reports")
