"""Loading raw CSV export lines: typed loan rows, quarantine, file audit and a positional histogram.

Export files arrive as text lines (file_name, line_no, value). Line 1 of each
file is its header and names its fields, so older layouts without some columns
bind correctly. Each line is classified once against its file's header:
``header`` (equal to line 1), ``blank``, ``rejected`` (field count differs from
the header's) or ``loaded``. The header table has one row per file and is
broadcast when its size allows, so classifying never shuffles the lines, even
when one file holds most of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import bucket_lower, is_finite
from loanlens.functions.csv import parse_field, split_fields, strip_carriage_return
from loanlens.session import fresh_folder
from loanlens.sources.loan_csv import cast_by_name, read_csv_text
from loanlens.sources.sinks import NULL_TEXT, write_header_csv
from loanlens.sources.tables import loan_csv_lines, loan_records

# Typed columns of a loaded loan row, in output order, with their Spark types.
LOAN_COLUMNS = (
    ("loan_id", "bigint"), ("user_id", "bigint"), ("total_loan", "double"), ("year_of_loan", "int"),
    ("interest", "double"), ("monthly_payment", "double"), ("class", "string"), ("sub_class", "string"),
    ("work_type", "string"), ("employer_type", "string"), ("industry", "string"), ("work_year", "string"),
    ("house_exist", "int"), ("house_loan_status", "int"), ("censor_status", "int"), ("marriage", "int"),
    ("offsprings", "int"), ("issue_date", "date"), ("use", "int"), ("post_code", "int"), ("region", "int"),
    ("debt_loan_ratio", "double"), ("del_in_18month", "int"), ("scoring_low", "double"),
    ("scoring_high", "double"), ("pub_dero_bankrup", "int"), ("early_return", "int"),
    ("early_return_amount", "double"), ("early_return_amount_3mon", "double"), ("recircle_b", "double"),
    ("recircle_u", "double"), ("initial_list_status", "int"), ("earlies_credit_mon", "string"),
    ("title", "int"), ("policy_code", "int"), ("f0", "double"), ("f1", "double"), ("f2", "double"),
    ("f3", "double"), ("f4", "double"), ("f5", "double"), ("is_default", "int"),
)
LOAN_SCHEMA = "file_name string, line_no bigint, " + ", ".join(f"{c} {t}" for c, t in LOAN_COLUMNS)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, value string"
# Header tables up to this many files (a few KB each) are broadcast to the line tasks.
BROADCAST_HEADER_ROWS = 20_000
AMOUNT_FIELD = 2
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
HISTOGRAM_WIDTH = 1000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``text`` (without a trailing CR), ``fields`` and ``n_fields``."""
    text = strip_carriage_return("value")
    return lines.withColumn("text", text).withColumn("fields", split_fields("text")).withColumn(
        "n_fields", F.size("fields")
    )


def file_headers(parsed: DataFrame) -> DataFrame:
    """One row per file: its line 1 as text, as fields, its field count, and the
    0-based field position of each loan column (-1 when the header lacks it).

    Positions are resolved here, once per file, so binding a data line is plain
    array access."""
    positions = F.array(*[
        (F.array_position("fields", F.lit(name)) - 1).cast("int") for name, _ in LOAN_COLUMNS
    ])
    return parsed.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_h_file"),
        F.col("text").alias("header_text"),
        F.col("fields").alias("header_fields"),
        F.col("n_fields").alias("header_count"),
        positions.alias("header_positions"),
    )


def sized_for_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after counting that the table is small enough."""
    return F.broadcast(df) if df.count() <= max_rows else df


def classify(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``kind``: header, blank, rejected or loaded, against the file's own header."""
    joined = parsed.join(headers, parsed["file_name"] == headers["_h_file"], "left").drop("_h_file")
    kind = (
        F.when(F.col("header_text").isNull(), F.lit("rejected"))
        .when(F.col("text") == F.col("header_text"), F.lit("header"))
        .when(F.col("text") == "", F.lit("blank"))
        .when(F.col("n_fields") != F.col("header_count"), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return joined.withColumn("kind", kind)


def classified_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines)
    headers = sized_for_broadcast(file_headers(parsed), BROADCAST_HEADER_ROWS)
    return classify(parsed, headers)


def bind_fields(loaded: DataFrame) -> DataFrame:
    """Typed loan rows: each column takes the field its file's header names, or null."""
    cols = []
    for i, (name, spark_type) in enumerate(LOAN_COLUMNS):
        text = F.get(F.col("fields"), F.col("header_positions")[i])
        cols.append(parse_field(text, spark_type).alias(name))
    return loaded.select("file_name", "line_no", *cols)


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed loan rows, quarantined lines) from raw export lines."""
    kinds = classified_lines(lines)
    rows = bind_fields(kinds.where(F.col("kind") == "loaded"))
    quarantine = kinds.where(F.col("kind") == "rejected").select("file_name", "line_no", "value")
    return rows, quarantine


def loan_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed loan rows loaded from raw export lines."""
    rows, _ = ingest(loan_csv_lines(spark, root))
    return rows


def csv_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: its lines counted by kind, and whether it uses the older layout."""
    kinds = classified_lines(loan_csv_lines(spark, root))
    return kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("headers"),
        F.count_if(F.col("kind") == "blank").alias("blanks"),
        F.count_if(F.col("kind") == "rejected").alias("rejected"),
        F.count_if(F.col("kind") == "loaded").alias("loaded"),
        F.coalesce(~F.max(F.array_contains("header_fields", "f4")), F.lit(True)).alias("legacy"),
    )


def positional_amount_histogram(lines: DataFrame, field: int = AMOUNT_FIELD, width: int = HISTOGRAM_WIDTH) -> DataFrame:
    """Histogram of field ``field`` of every line of ``value`` text, read by position.

    Blank and short lines and amounts that are not finite decimal numbers are dropped. That
    includes every header, wherever it occurs, because a column's name is no number.
    """
    parsed = lines.withColumn("text", strip_carriage_return("value")).withColumn("fields", split_fields("text"))
    amount_text = F.get(F.col("fields"), field)
    usable = parsed.where((F.col("text") != "") & (F.size("fields") > field) & amount_text.isNotNull())
    # A finite decimal number: digits with an optional fraction, nothing else.
    amount = F.when(amount_text.rlike(DECIMAL_TEXT), amount_text.try_cast("double"))
    usable = usable.withColumn("_amount", amount).where(is_finite("_amount"))
    lo = bucket_lower("_amount", width)
    return (
        usable.groupBy(lo.alias("lo"))
        .agg(F.count(F.lit(1)).alias("loans"))
        .select("lo", (F.col("lo") + F.lit(width)).alias("hi"), "loans")
    )


def csv_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The principal histogram read by field position from raw export lines."""
    return positional_amount_histogram(loan_csv_lines(spark, root))


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export loan_records as header CSV to a fresh folder in shared storage and load it
    back, binding columns by header name and casting each by its table type."""
    loans = loan_records(spark, root)
    folder = fresh_folder(spark, "loan_records_csv")
    write_header_csv(loans, folder)
    types = {f.name: f.dataType.simpleString() for f in loans.schema.fields}
    return cast_by_name(read_csv_text(spark, folder, null_text=NULL_TEXT), types).select(*loans.columns)


CSV_FILE_AUDIT_SQL = """
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(value, '\\r$', '') AS text FROM loan_csv_lines
), parsed AS (
  SELECT file_name, line_no, text,
         regexp_extract_all(',' || text, ',((?:[^",]|"[^"]*(?:"|$))*)', 1) AS fields
  FROM lines
), headers AS (
  SELECT file_name, text AS header_text, len(fields) AS header_count,
         list_contains(fields, 'f4') AS has_f4
  FROM parsed WHERE line_no = 1
), kinds AS (
  SELECT p.file_name, h.has_f4,
         CASE WHEN h.header_text IS NULL THEN 'rejected'
              WHEN p.text = h.header_text THEN 'header'
              WHEN p.text = '' THEN 'blank'
              WHEN len(p.fields) <> h.header_count THEN 'rejected'
              ELSE 'loaded' END AS kind
  FROM parsed p LEFT JOIN headers h ON p.file_name = h.file_name
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'blank') AS blanks,
       count(*) FILTER (WHERE kind = 'rejected') AS rejected,
       count(*) FILTER (WHERE kind = 'loaded') AS loaded,
       coalesce(NOT bool_or(has_f4), true) AS legacy
FROM kinds GROUP BY file_name
"""


CSV_AMOUNT_HISTOGRAM_SQL = """
WITH parsed AS (
  SELECT line_no, text, regexp_extract_all(',' || text, ',((?:[^",]|"[^"]*(?:"|$))*)', 1) AS fields
  FROM (SELECT line_no, regexp_replace(value, '\\r$', '') AS text FROM loan_csv_lines) AS l
), amounts AS (
  SELECT line_no, CASE WHEN f LIKE '"%"' AND length(f) >= 2
                       THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END AS a
  FROM (SELECT line_no, fields[3] AS f FROM parsed WHERE text <> '' AND len(fields) >= 3) AS t
), usable AS (
  SELECT TRY_CAST(a AS DOUBLE) AS x FROM amounts
  WHERE regexp_full_match(a, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
)
SELECT CAST(floor(x / 1000.0) * 1000 AS BIGINT) AS lo, CAST(floor(x / 1000.0) * 1000 AS BIGINT) + 1000 AS hi,
       count(*) AS loans
FROM usable WHERE NOT isinf(x) AND NOT isnan(x)
GROUP BY 1, 2
"""
