"""Rules for raw input: quotes anywhere in a line, long numbers, clean feeds, rare categories."""

import random

from pyspark.sql import functions as F

from loanlens.functions.csv import parse_field, split_fields, strip_carriage_return
from loanlens.operators import features
from loanlens.plans import ingest, reports
from loanlens.streaming import feeds


def plain_split(line):
    """Cut at commas outside double quotes, one character after another."""
    fields, quoted = [""], False
    for c in line:
        if c == "," and not quoted:
            fields.append("")
        else:
            quoted ^= c == '"'
            fields[-1] += c
    out = []
    for f in fields:
        f = f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == f[-1] == '"' else f
        out.append(f or None)
    return out


def test_lines_split_like_a_plain_splitter(spark):
    rng = random.Random(9)
    lines = ['x"a,b"c,d', '"open, x', '"abc"def', ""] + ["".join(rng.choices('ab,,""', k=rng.randint(0, 14))) for _ in range(2000)]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, v string").select("i", split_fields("v").alias("f"))
    assert [r["f"] for r in rows.orderBy("i").collect()] == [plain_split(v) for v in lines]


def test_text_rules(spark):
    row = spark.range(1).select(
        strip_carriage_return(F.lit("a\r\r")).alias("cr"),
        *[parse_field(F.lit(v), "double").alias(f"n{i}") for i, v in enumerate(["5d", "5f", "4600", "1.5E3", "NaN"])]).first()
    assert row["cr"] == "a\r" and list(row)[1:5] == [None, None, 4600.0, 1500.0] and row["n4"] != row["n4"]


def test_a_number_on_line_one_hides_no_other(spark):
    lines = spark.createDataFrame([("a", 1, "1,2,5000"), ("a", 2, "1,2,5000"), ("b", 1, "loan_id,user_id,total_loan"), ("b", 2, "1,2,5000")],
                                  "file_name string, line_no long, value string")
    assert [tuple(r) for r in ingest.positional_amount_histogram(lines).collect()] == [(5000, 6000, 3)]


def test_long_tenure_numbers_count(spark):
    loans = spark.createDataFrame([(1, 0, "9" * 20 + " years"), (2, 0, "005"), (3, 0, "010"), (4, 0, "6"), (5, 0, "n/a"), (6, 0, None)],
                                  "user_id long, censor_status int, work_year string")
    assert {r["user_id"]: r["work_year"] for r in reports.long_tenure_rows(loans).collect()} == {1: "9" * 20, 3: "010+", 4: "6"}


def test_profile_tells_large_ids_apart(spark):
    ids = spark.range(2**60, 2**60 + 10)
    assert reports.profile_columns(ids).first()["distinct_values"] == 10


def test_clean_feed_has_no_quarantine(spark, scratch):
    lines = [("f.csv", 1, "loan_id,total_loan"), ("f.csv", 2, "7,1000")]
    spark.createDataFrame(lines, "file_name string, line_no long, value string").write.parquet(f"{scratch}/lines")
    feeds.run_csv_ingest(spark, f"{scratch}/lines", f"{scratch}/out", f"{scratch}/checkpoint")
    assert feeds.quarantined_lines(spark, f"{scratch}/out").count() == 0
    assert [r["loan_id"] for r in feeds.ingested_loans(spark, f"{scratch}/out").collect()] == [7]


def test_rare_categories_get_the_same_codes(spark, monkeypatch):
    values = [None, *"aaaabbbccd", "unseen"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, class string")
    dictionary = features.category_index(rows.where("class IS NULL OR class != 'unseen'"), ("class",)).persist()
    codes, _ = features.dictionary_summary(dictionary, ("class",))

    def coded():
        return sorted(map(tuple, features.apply_dictionary(rows, dictionary, codes, ("class",)).collect()))

    whole = coded()
    monkeypatch.setattr(features, "FREQUENT_VALUES", 2)
    assert coded() == whole
