"""Reports of a folder of export files: plain and compressed files, several splits, and refusal to overwrite."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest

from loanlens.plans import export_reports, ingest, reports
from loanlens.sources.sinks import read_headerless_csv
from loanlens.sources.text_files import numbered_lines


def _write_files(rows, folder: str) -> None:
    os.makedirs(folder)
    for k, name in enumerate(sorted({r.file_name for r in rows})):
        text = "".join(r.value + "\n" for r in rows if r.file_name == name).encode()
        with (gzip.open if k % 2 else open)(os.path.join(folder, name + ".gz" * (k % 2)), "wb") as fh:
            fh.write(text)


def test_lines_are_numbered_across_splits(spark, scratch):
    folder = os.path.join(scratch, "texts")
    os.makedirs(folder)
    lines = {"a.txt": [f"line {i}" for i in range(3000)], "b.txt.gz": ["", "x\r", "", "x\r"]}
    for name, own in lines.items():
        with (gzip.open if name.endswith(".gz") else open)(os.path.join(folder, name), "wb") as fh:
            fh.write("\n".join(own).encode())
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = numbered_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in found)
    assert got == sorted((name, i + 1, v) for name, own in lines.items() for i, v in enumerate(own))


def test_folder_reports(spark, odd, scratch):
    rows = spark.read.parquet(f"{odd}/loan_csv_lines.parquet").dropDuplicates().orderBy("file_name", "line_no").collect()
    folder, out = os.path.join(scratch, "files"), os.path.join(scratch, "out")
    _write_files(rows, folder)
    export_reports.export_folder_job(spark, folder, out)

    loans = ingest.loan_csv_ingest(spark, odd)
    table = loans.collect()
    want = Counter(("industry", r.industry) for r in table) + Counter(("employer_type", r.employer_type) for r in table)
    want += Counter({("total_loan", str(r.lo)): r.loans for r in reports.amount_histogram_of(loans).collect()})
    want += Counter(("long_tenure", None if r.censor_status is None else str(r.censor_status))
                    for r in reports.long_tenure_rows(loans).collect())
    found = spark.read.parquet(f"{out}/reports").collect()
    assert {(r.report, r.item): r.loans for r in found} == want and len(found) == len(want)
    totals = Counter()
    for r in found:
        totals[r.report] += r.loans
    assert all(r.fraction == r.loans / totals[r.report] for r in found)

    _, rejected = ingest.ingest(spark.createDataFrame(rows))
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert sorted((os.path.basename(r.file_name).removesuffix(".gz"), r.line_no, r.value) for r in quarantine) == sorted(
        map(tuple, rejected.collect()))
    assert read_headerless_csv(spark, f"{out}/interest_owed", "user_id long, total_money double").count() == len(table)
    with pytest.raises(FileExistsError):
        export_reports.export_folder_job(spark, folder, out)
