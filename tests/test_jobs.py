"""Path-based jobs: output formats, order across files and refusal to overwrite."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from loanlens.plans import ingest, jobs, modeling, reports
from loanlens.sources.loan_csv import read_loans
from loanlens.sources.sinks import read_headerless_csv


def _lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_industry_ranking_text(spark, sf001, scratch):
    out = os.path.join(scratch, "ranking")
    jobs.industry_ranking_job(spark, f"{sf001}/loan_records.parquet", out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    expected = reports.industry_ranking(spark, sf001).orderBy("position").collect()
    want = [f"{r.industry if r.industry is not None else ''}\t{r.loans}" for r in expected]
    assert _lines(out) == want
    with pytest.raises(Exception):
        jobs.industry_ranking_job(spark, f"{sf001}/loan_records.parquet", out)


def test_token_counts_of_text_files(spark, scratch):
    source, out = os.path.join(scratch, "words"), os.path.join(scratch, "tokens")
    spark.createDataFrame([("b a  b",), ("",), ("c\ta b",)], "value string").write.text(source)
    ranking = jobs.token_counts_job(spark, source, out)
    assert _lines(out) == ["b\t3", "a\t2", "c\t1"]
    assert sorted(map(tuple, ranking.collect())) == [("a", 2, 2), ("b", 3, 1), ("c", 1, 3)]
    with pytest.raises(Exception, match="already exists"):
        jobs.token_counts_job(spark, source, out)


def test_csv_loads_from_folders_and_compressed_files(spark, sf001, scratch):
    loans = spark.read.parquet(f"{sf001}/loan_records.parquet").select("loan_id", "total_loan", "industry")
    want = sorted(map(tuple, loans.collect()), key=str)
    folder = os.path.join(scratch, "export")
    exact = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    loans.repartition(3).write.options(header="true", compression="gzip", **exact).csv(folder)
    assert sorted(map(tuple, read_loans(spark, folder).collect()), key=str) == want
    parts = [read_loans(spark, part) for part in glob.glob(os.path.join(folder, "*.csv.gz"))]
    assert len(parts) == 3 and sum(part.count() for part in parts) == len(want)


def test_histogram_text_ordered_across_files(spark, sf001, scratch):
    out = os.path.join(scratch, "hist")
    jobs.amount_histogram_job(spark, f"{sf001}/loan_records.parquet", out)
    expected = reports.amount_histogram(spark, sf001).orderBy("lo").collect()
    assert _lines(out) == [f"(({r.lo},{r.hi}),{r.loans})" for r in expected]


def test_employer_share_csv_round_trip(spark, odd, scratch):
    out = os.path.join(scratch, "shares")
    jobs.employer_share_job(spark, f"{odd}/loan_records.parquet", out)
    back = read_headerless_csv(spark, out, "employer_type string, fraction double").collect()
    expected = reports.employer_share(spark, odd).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, expected), key=str)
    fractions = [r.fraction for r in back]
    assert fractions == sorted(fractions, reverse=True)
    # Text with spaces survives the round trip untrimmed.
    assert {r.employer_type for r in back} == {r.employer_type for r in expected}


def test_interest_owed_and_tenure_csv(spark, sf001, scratch):
    out = os.path.join(scratch, "owed")
    jobs.interest_owed_job(spark, f"{sf001}/loan_records.parquet", out)
    back = read_headerless_csv(spark, out, "user_id long, total_money double")
    assert back.count() == spark.read.parquet(f"{sf001}/loan_records.parquet").count()
    out2 = os.path.join(scratch, "tenure")
    jobs.long_tenure_job(spark, f"{sf001}/loan_records.parquet", out2)
    back2 = read_headerless_csv(spark, out2, "user_id long, censor_status int, work_year string")
    assert sorted(map(tuple, back2.collect()), key=str) == sorted(
        map(tuple, reports.long_tenure(spark, sf001).collect()), key=str)


def test_csv_histogram_job_reads_raw_files(spark, odd, scratch):
    # Write each export file's lines back out as a real text file, in line order.
    src = os.path.join(scratch, "exports")
    os.makedirs(src)
    rows = spark.read.parquet(f"{odd}/loan_csv_lines.parquet").orderBy("file_name", "line_no").collect()
    for name in sorted({r.file_name for r in rows}):
        with open(os.path.join(src, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(r.value for r in rows if r.file_name == name) + "\n")
    out = os.path.join(scratch, "csv_hist")
    jobs.csv_amount_histogram_job(spark, src, out)
    expected = ingest.csv_amount_histogram(spark, odd).orderBy("lo").collect()
    assert _lines(out) == [f"(({r.lo},{r.hi}),{r.loans})" for r in expected]


def test_upsert_outcomes_versions(spark, sf001, scratch):
    table = os.path.join(scratch, "outcomes")
    reports_path = f"{sf001}/application_outcomes.parquet"
    half = os.path.join(scratch, "half")
    rest = os.path.join(scratch, "rest")
    allrows = spark.read.parquet(reports_path)
    allrows.where(F.col("observed_at") < "2022-06-01").write.parquet(half)
    allrows.where(F.col("observed_at") >= "2022-06-01").write.parquet(rest)
    assert jobs.upsert_outcomes(spark, half, table) == 0
    assert jobs.upsert_outcomes(spark, rest, table) == 1
    got = sorted(map(tuple, jobs.read_outcome_table(spark, table).collect()))
    want = sorted(map(tuple, modeling.current_outcomes(spark, sf001).collect()))
    assert got == want


def test_csv_round_trip_is_exact(spark, odd):
    back = ingest.csv_round_trip(spark, odd)
    original = spark.read.parquet(f"{odd}/loan_records.parquet")
    assert back.schema == original.schema
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_ingest_job_writes_rows_and_quarantine(spark, odd, scratch):
    loans, quarantine = os.path.join(scratch, "loans"), os.path.join(scratch, "quarantine")
    jobs.loan_csv_ingest_job(spark, f"{odd}/loan_csv_lines.parquet", loans, quarantine)
    audit = ingest.csv_file_audit(spark, odd).collect()
    assert spark.read.parquet(loans).count() == sum(r.loaded for r in audit)
    assert spark.read.parquet(quarantine).count() == sum(r.rejected for r in audit)
    assert spark.read.parquet(quarantine).columns == ["file_name", "line_no", "value"]


def test_scoring_job_keeps_the_fitted_model(spark, sf0001, scratch):
    scores, model_dir = os.path.join(scratch, "scores"), os.path.join(scratch, "model")
    model = jobs.default_scoring_job(spark, f"{sf0001}/loan_records.parquet",
                                     f"{sf0001}/loan_applications.parquet", scores, model_dir)
    again = os.path.join(scratch, "again")
    jobs.score_with_saved_model(spark, model_dir, f"{sf0001}/loan_applications.parquet", again)
    a = sorted(map(tuple, spark.read.parquet(scores).collect()))
    b = sorted(map(tuple, spark.read.parquet(again).collect()))
    assert a == b and len(a) == spark.read.parquet(f"{sf0001}/loan_applications.parquet").count()
    assert model.threshold is not None


def test_model_job_reports(spark, sf0001):
    report = jobs.default_model_job(spark, f"{sf0001}/loan_records.parquet")
    assert report.coefficients.count() == 27
    assert report.objective_history.count() == len(report.model.objective_history) >= 1
    assert [(r.threshold, r.f_measure) for r in report.thresholds.where("best").collect()] == [
        (report.best_threshold, report.best_f_measure)]
    roc = report.thresholds.where("threshold IS NOT NULL").orderBy("threshold").first()
    assert (roc.fpr, roc.tpr) == (1.0, 1.0)
    assert 0.0 <= report.auc <= 1.0


def test_command_line(spark, sf0001, scratch):
    from loanlens.__main__ import main

    out = os.path.join(scratch, "cli_ranking")
    assert main(["industry_ranking", f"{sf0001}/loan_records.parquet", out]) == 0
    assert len(_lines(out)) == reports.industry_ranking(spark, sf0001).count()
    assert main(["no_such_job", "x"]) == 2


def test_jobs_read_header_csv_input(spark, sf0001, scratch):
    from loanlens.plans.ingest import LOAN_COLUMNS

    src = os.path.join(scratch, "loans.csv")
    records = spark.read.parquet(f"{sf0001}/loan_records.parquet")
    # The export holds the loan columns only, as text with a header line.
    records.select(*[c for c, _ in LOAN_COLUMNS]).write.option("header", "true").option("escape", '"').csv(src)
    out = os.path.join(scratch, "shares_from_csv")
    jobs.employer_share_job(spark, src, out)
    back = read_headerless_csv(spark, out, "employer_type string, fraction double").collect()
    want = reports.employer_share(spark, sf0001).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, want), key=str)
