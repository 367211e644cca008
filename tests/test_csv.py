"""CSV line splitting, typed parsing and line classification on small built inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.functions.csv import parse_field, split_fields, strip_carriage_return
from loanlens.plans import ingest


def _fields(spark, line):
    df = spark.createDataFrame([(line,)], "value string")
    return df.select(split_fields(strip_carriage_return("value")).alias("f")).first()["f"]


def test_quoted_commas_doubled_quotes_and_empty_fields(spark):
    # Made-up export line with a quoted comma, escaped quotes and an empty field.
    line = 'x,"a,b","say ""hi"", ok",,z\r'
    assert _fields(spark, line) == ["x", "a,b", 'say "hi", ok', None, "z"]


def test_blank_and_trailing_empty(spark):
    assert _fields(spark, "") == [None]
    assert _fields(spark, "a,") == ["a", None]


@pytest.mark.parametrize(
    "text,kind,expected",
    [("4600", "double", 4600.0), ("NaN", "double", "nan"), ("n/a", "double", None),
     ("2.6", "int", None), ("12", "int", 12), ("2018-01-18", "date", "2018-01-18"),
     ("2018-1-5", "date", None), ("2018", "date", None), ("", "string", "")],
)
def test_typed_parsing(spark, text, kind, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_field(F.col("t"), kind).alias("v")).first()["v"]
    if expected == "nan":
        assert got != got
    elif kind == "date" and expected is not None:
        assert got.isoformat() == expected
    else:
        assert got == expected


def test_classification_and_binding_by_header_names(spark):
    # Two made-up export files: one in an older layout with the columns in another order.
    rows = [
        ("new.csv", 1, "loan_id,user_id,total_loan,f4"),
        ("new.csv", 2, "1,10,500,3"),
        ("new.csv", 3, ""),
        ("new.csv", 4, "loan_id,user_id,total_loan,f4"),
        ("new.csv", 5, "2,20,n/a"),
        ("old.csv", 1, "user_id,loan_id,total_loan\r"),
        ("old.csv", 2, "30,3,700\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    kinds = {(r.file_name, r.line_no): r.kind for r in ingest.classified_lines(lines).collect()}
    assert kinds == {("new.csv", 1): "header", ("new.csv", 2): "loaded", ("new.csv", 3): "blank",
                     ("new.csv", 4): "header", ("new.csv", 5): "rejected", ("old.csv", 1): "header",
                     ("old.csv", 2): "loaded"}
    loaded, quarantine = ingest.ingest(lines)
    got = {r.loan_id: (r.user_id, r.total_loan, r.f4) for r in loaded.collect()}
    assert got == {1: (10, 500.0, 3.0), 3: (30, 700.0, None)}
    assert [(r.file_name, r.line_no) for r in quarantine.collect()] == [("new.csv", 5)]


def test_positional_histogram_skips_repeated_headers(spark):
    # Made-up lines: a header repeated mid-file and a blank line.
    rows = [("f.csv", i + 1, v) for i, v in enumerate(
        ["a,b,total_loan", "1,2,999.99", "1,2,1000", "a,b,total_loan", "", "1,2,-0.01", "1,2,NaN", "1,2"])]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = {r.lo: r.loans for r in ingest.positional_amount_histogram(lines).collect()}
    assert got == {0: 1, 1000: 1, -1000: 1}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_file_audit_matches_sql(spark, request, folder):
    from tests.compare import assert_same_rows, duckdb_rows

    root = request.getfixturevalue(folder)
    assert_same_rows(ingest.csv_file_audit(spark, root), duckdb_rows(root, ingest.CSV_FILE_AUDIT_SQL))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_positional_histogram_matches_sql(spark, request, folder):
    from tests.compare import assert_same_rows, duckdb_rows

    root = request.getfixturevalue(folder)
    assert_same_rows(ingest.csv_amount_histogram(spark, root), duckdb_rows(root, ingest.CSV_AMOUNT_HISTOGRAM_SQL))


def test_split_matches_python_csv_writer_on_random_lines(spark):
    import csv
    import io
    import random

    rng = random.Random(20270110)
    alphabet = ['a', 'b', ' ', ',', '"', 'é', '1', '.']
    lines, expected = [], []
    for _ in range(400):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 6))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append((buf.getvalue(),))
        expected.append([f if f != "" else None for f in fields])
    df = spark.createDataFrame(lines, "value string")
    got = [r.f for r in df.select(split_fields("value").alias("f")).collect()]
    for line, want, have in zip(lines, expected, got):
        if want == [None]:
            continue
        assert have == want, line
