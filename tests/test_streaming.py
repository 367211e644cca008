"""Streaming jobs: results equal the batch queries for any batch split and across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanlens.plans import ingest, modeling, reports
from loanlens.operators import model as mdl
from loanlens.streaming import feeds


def _split(spark, source: str, target: str, parts: int, order: list[str]) -> None:
    """Write a table as ``parts`` files, appended one after another in stored order."""
    df = spark.read.parquet(source).withColumn("_i", F.monotonically_increasing_id())
    bounds = df.select("_i").orderBy("_i").collect()
    cut = [bounds[(len(bounds) * k) // parts]["_i"] for k in range(parts)] + [None]
    for k in range(parts):
        piece = df.where(F.col("_i") >= cut[k])
        if cut[k + 1] is not None:
            piece = piece.where(F.col("_i") < cut[k + 1])
        piece.drop("_i").coalesce(1).write.mode("append").parquet(target)


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_industry_counts_over_batches_and_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    first = os.path.join(scratch, "first")
    _split(spark, f"{sf001}/loan_records.parquet", first, 5, ["received_at"])
    files = sorted(f for f in os.listdir(first) if f.endswith(".parquet"))
    os.makedirs(src)
    # First run sees two files; the restart picks up the rest from the checkpoint.
    for name in files[:2]:
        os.link(os.path.join(first, name), os.path.join(src, name))
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    feeds.run_industry_counts(spark, src, table, ckpt, files_per_trigger=1)
    for name in files[2:]:
        os.link(os.path.join(first, name), os.path.join(src, name))
    feeds.run_industry_counts(spark, src, table, ckpt, files_per_trigger=2)
    got = _rows(feeds.industry_counts_table(spark, table), ["industry", "loans"])
    assert got == _rows(reports.industry_ranking(spark, sf001), ["industry", "loans"])
    # Running again with nothing new changes nothing.
    feeds.run_industry_counts(spark, src, table, ckpt)
    assert _rows(feeds.industry_counts_table(spark, table), ["industry", "loans"]) == got


def test_amount_histogram_stream(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    _split(spark, f"{odd}/loan_records.parquet", src, 3, ["received_at"])
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    feeds.run_amount_histogram(spark, src, table, ckpt, files_per_trigger=1)
    cols = ["lo", "hi", "loans"]
    assert _rows(feeds.amount_histogram_table(spark, table), cols) == _rows(reports.amount_histogram(spark, odd), cols)


def test_amount_histogram_stops_and_restarts(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    _split(spark, f"{odd}/loan_records.parquet", src, 4, ["received_at"])
    rows = feeds.restarted_amount_histogram(spark, src, 2).collect()
    want = {r.lo: (r.hi, r.loans) for r in reports.amount_histogram(spark, odd).collect()}
    assert {r.lo: (r.hi, r.loans) for r in rows} == want
    assert all(0 <= r.loans_at_stop <= r.loans for r in rows)
    assert 0 < sum(r.loans_at_stop for r in rows) < sum(r.loans for r in rows)


def test_current_outcomes_stream(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    _split(spark, f"{odd}/application_outcomes.parquet", src, 4, ["observed_at"])
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    feeds.run_current_outcomes(spark, src, table, ckpt, files_per_trigger=1)
    cols = ["loan_id", "is_default", "observed_at", "reports"]
    assert _rows(feeds.current_outcomes_table(spark, table), cols) == _rows(modeling.current_outcomes(spark, odd), cols)


def test_csv_ingest_stream_binds_headers_from_earlier_batches(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    _split(spark, f"{odd}/loan_csv_lines.parquet", src, 4, ["file_name", "line_no"])
    base = os.path.join(scratch, "out")
    feeds.run_csv_ingest(spark, src, base, os.path.join(scratch, "ckpt"), files_per_trigger=1)
    rows, quarantine = ingest.ingest(spark.read.parquet(f"{odd}/loan_csv_lines.parquet"))
    got = feeds.ingested_loans(spark, base)
    assert got.count() == rows.count()
    assert got.exceptAll(rows).count() == 0 and rows.exceptAll(got).count() == 0
    q = feeds.quarantined_lines(spark, base)
    assert _rows(q, ["file_name", "line_no", "value"]) == _rows(quarantine, ["file_name", "line_no", "value"])


def test_streaming_scores_equal_batch_scores(spark, sf0001, scratch):
    model = mdl.fit_default_model(spark.read.parquet(f"{sf0001}/loan_records.parquet"))
    src = os.path.join(scratch, "src")
    _split(spark, f"{sf0001}/loan_applications.parquet", src, 3, ["received_at"])
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    feeds.run_default_scoring(spark, model, src, table, ckpt, files_per_trigger=1)
    got = spark.read.parquet(table)
    batch = model.predict(spark.read.parquet(f"{sf0001}/loan_applications.parquet"))
    cols = ["loan_id", "score", "prediction"]
    assert _rows(got, cols) == _rows(batch, cols)
    assert got.count() == got.select("loan_id").distinct().count()


def test_issue_month_counts_close_with_watermark(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    _split(spark, f"{sf001}/loan_records.parquet", src, 6, ["received_at"])
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    feeds.run_issue_month_counts(spark, src, table, ckpt, files_per_trigger=1)
    streamed = {r.issue_month_start.date(): r.loans for r in spark.read.parquet(table).collect()}
    batch = {r.issue_month: r.loans for r in reports.issue_month_volume(spark, sf001).collect()}
    assert streamed
    for month, loans in streamed.items():
        # Late records are dropped, so a closed month never counts more than the batch view.
        assert 0 < loans <= batch[month]


def test_issue_months_add_up_to_the_feed(spark, odd, scratch):
    loans = spark.read.parquet(f"{odd}/loan_records.parquet")
    months = feeds.streaming_issue_month_counts(spark, odd).collect()
    assert sum(r.loans for r in months) == loans.count()
    assert [(r.loans, r.closed) for r in months if r.issue_month is None] == [(loans.where("issue_date IS NULL").count(), False)]
    # The closed months are those that the watermark lets go.
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    feeds.run_issue_month_counts(spark, f"{odd}/loan_records.parquet", table, ckpt)
    let_go = {(r.issue_month_start.date(), r.loans) for r in spark.read.parquet(table).collect()}
    assert {(r.issue_month, r.loans) for r in months if r.closed} == let_go


def test_issue_months_count_late_records(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    _split(spark, f"{sf001}/loan_records.parquet", src, 4, ["received_at"])
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    feeds.run_issue_month_totals(spark, src, table, ckpt, files_per_trigger=1)
    counted = {r.issue_month: r.loans for r in feeds.issue_months_table(spark, table).collect()}
    assert counted == {r.issue_month: r.loans for r in reports.issue_month_volume(spark, sf001).collect()}


def test_streaming_from_the_command_line(spark, sf0001, scratch):
    from loanlens.__main__ import main

    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    assert main(["stream_industry_counts", f"{sf0001}/loan_records.parquet", table, ckpt]) == 0
    cols = ["industry", "loans"]
    assert _rows(feeds.industry_counts_table(spark, table), cols) == _rows(reports.industry_ranking(spark, sf0001), cols)


def test_lines_without_a_header_are_quarantined_when_the_feed_ends(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/loan_csv_lines.parquet")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    # The input lacks one file's header line, so that file's data lines can never be bound.
    headless = lines.where(~((F.col("file_name") == files[0]) & (F.col("line_no") == 1)))
    table = os.path.join(scratch, "lines")
    headless.write.parquet(table)
    src = os.path.join(scratch, "src")
    _split(spark, table, src, 3, ["file_name", "line_no"])
    base = os.path.join(scratch, "out")
    feeds.run_csv_ingest(spark, src, base, os.path.join(scratch, "ckpt"), files_per_trigger=1)
    held = feeds.quarantine_held_lines(spark, base)
    rows, quarantine = ingest.ingest(headless)
    assert held == lines.where(F.col("file_name") == files[0]).count() - 1
    cols = ["file_name", "line_no", "value"]
    assert _rows(feeds.quarantined_lines(spark, base), cols) == _rows(quarantine, cols)
    got = feeds.ingested_loans(spark, base)
    assert got.exceptAll(rows).count() == 0 and rows.exceptAll(got).count() == 0
