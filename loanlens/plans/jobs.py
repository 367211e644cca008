"""Batch jobs with input and output paths, as run from the command line.

Each job reads its input, builds the report with the same functions as the
queries, and writes to an output path that must not exist yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import curves
from loanlens.operators import model as mdl
from loanlens.plans import ingest, loan_book, modeling, reports
from loanlens.session import materialize
from loanlens.sources.keyed_tables import read_latest, write_version
from loanlens.sources.loan_csv import read_loans
from loanlens.sources.sinks import write_headerless_csv, write_histogram_text, write_ranking_text


def industry_ranking_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """One text file of industry<TAB>loans lines, largest first."""
    write_ranking_text(reports.rank_industries(read_loans(spark, input_path)), output_path)


def token_counts_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """token<TAB>occurrences lines of the text files at ``input_path``, in ranking order across the part files.

    Returns the ranking: token, occurrences, position.
    """
    ranking = materialize(reports.rank_tokens(spark.read.text(input_path), "value"))
    lines = ranking.orderBy("position").select(F.concat_ws("\t", "token", "occurrences"))
    lines.write.mode("errorifexists").text(output_path)
    return ranking


def amount_histogram_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """((lo,hi),loans) lines ascending by lo across the part files."""
    write_histogram_text(reports.amount_histogram_of(read_loans(spark, input_path)), output_path)


def employer_share_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Headerless employer_type,fraction lines, largest first, ties by type, null last."""
    shares = reports.employer_shares(read_loans(spark, input_path))
    write_headerless_csv(shares, output_path, order=[F.desc("fraction"), F.asc_nulls_last("employer_type")])


def interest_owed_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_headerless_csv(reports.interest_owed_rows(read_loans(spark, input_path)), output_path)


def long_tenure_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    write_headerless_csv(reports.long_tenure_rows(read_loans(spark, input_path)), output_path)


def csv_amount_histogram_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Histogram of field 2 of raw CSV export files read as text lines.

    Header lines are dropped wherever they occur.
    """
    write_histogram_text(ingest.positional_amount_histogram(spark.read.text(input_path)), output_path)


def loan_csv_ingest_job(spark: SparkSession, lines_path: str, loans_path: str, quarantine_path: str) -> None:
    """Typed loan rows to one table, rejected lines (file_name, line_no, value) to another."""
    rows, quarantine = ingest.ingest(spark.read.parquet(lines_path))
    rows.write.mode("errorifexists").parquet(loans_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)


@dataclass
class TrainingReport:
    """A fitted model with its training-set report."""

    model: mdl.DefaultRiskModel
    coefficients: DataFrame
    objective_history: DataFrame
    thresholds: DataFrame
    auc: float
    best_f_measure: float
    best_threshold: float


def default_model_job(spark: SparkSession, input_path: str, model_path: str | None = None) -> TrainingReport:
    """Fit the default-risk model on the labelled rows at ``input_path`` and report on it.

    Rows with a null label are dropped before weighting. The dictionaries, fill
    values, coefficients and threshold are kept together as one model, saved to
    ``model_path`` when given.
    """
    model, prepared = mdl.fit_default_model(read_loans(spark, input_path), keep_prepared=True)
    try:
        thresholds = curves.threshold_report(mdl.training_scores(model, prepared), "score", mdl.LABEL)
        auc, best_f, best_t = modeling.training_report(model, prepared)
    finally:
        prepared.rows.unpersist()
    history = spark.createDataFrame(
        [(i, v) for i, v in enumerate(model.objective_history)], "iteration int, loss double"
    )
    if model_path:
        model.save(model_path)
    return TrainingReport(model, model.coefficient_rows(spark), history, thresholds, auc, best_f, best_t)


def default_scoring_job(spark: SparkSession, records_path: str, applications_path: str, scores_path: str,
                        model_path: str | None = None) -> mdl.DefaultRiskModel:
    """Fit on loan records only, keep the model, and write application scores keyed by loan_id."""
    model = mdl.fit_default_model(read_loans(spark, records_path))
    if model_path:
        model.save(model_path)
    scores = model.predict(read_loans(spark, applications_path))
    scores.write.mode("errorifexists").parquet(scores_path)
    return model


def score_with_saved_model(spark: SparkSession, model_path: str, applications_path: str, scores_path: str) -> None:
    """Score applications with a model saved earlier, unchanged."""
    model = mdl.DefaultRiskModel.load(spark, model_path)
    model.predict(read_loans(spark, applications_path)).write.mode("errorifexists").parquet(scores_path)


# ---------------------------------------------------------------- keyed outcome table


def read_outcome_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest complete version of a keyed outcome table, or None before the first upsert."""
    return read_latest(spark, table_path)


def upsert_outcomes(spark: SparkSession, reports_path: str, table_path: str) -> int:
    """Merge outcome reports into the table keyed by loan_id; a later report replaces
    an earlier one. Each upsert writes a new complete version next to the old ones,
    so readers never see a half-written table. Returns the new version number."""
    incoming = modeling.outcome_state(spark.read.parquet(reports_path))
    current = read_outcome_table(spark, table_path)
    merged = incoming if current is None else modeling.merge_outcome_states(current, incoming)
    return write_version(merged, table_path)


# ---------------------------------------------------------------- keyed loan table


def merge_loans(spark: SparkSession, delivery_path: str, table_path: str) -> int:
    """Merge a delivery of loan records into the table keyed by loan_id; returns the new version number."""
    return loan_book.merge_delivery(read_loans(spark, delivery_path), table_path)
