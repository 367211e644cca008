"""Readers for the loan tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOAN_RECORDS = "loan_records"
LOAN_UPDATES = "loan_updates"
LOAN_CSV_LINES = "loan_csv_lines"
LOAN_APPLICATIONS = "loan_applications"
APPLICATION_OUTCOMES = "application_outcomes"
RUN_FOLDERS = "run_folders"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def loan_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOAN_RECORDS)


def loan_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOAN_UPDATES)


def loan_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOAN_CSV_LINES)


def loan_applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOAN_APPLICATIONS)


def application_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, APPLICATION_OUTCOMES)


def run_folders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RUN_FOLDERS)
