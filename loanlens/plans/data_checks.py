"""Clean category values of the loan book, and drift between loans and new applications."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanlens.functions.columns import is_missing, utc_date
from loanlens.operators.features import CATEGORY_COLUMNS, FILLED_COLUMNS, filled_source
from loanlens.operators.ordering import running_totals
from loanlens.plans.loan_book import CURRENT_LOAN_RECORDS_SQL, current_versions, delivered_loans
from loanlens.plans.modeling import filled_value_sql
from loanlens.session import fresh_folder, materialize
from loanlens.sources.tables import loan_applications, loan_records

# ---------------------------------------------------------------- one spelling per category

SPELLED_COLUMNS = ("work_type", "employer_type", "industry")
OUTER_BLANKS = " \t\n\r"
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def composed(text: str) -> Column:
    """Text in Unicode form NFC, for which Spark has no function of its own."""

    # Defined here, the function travels to executors that lack this package.
    def normalize(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")

    return F.pandas_udf(normalize, StringType())(text)


def spellings(loans: DataFrame, columns=SPELLED_COLUMNS) -> DataFrame:
    """(column_name, value, spelling) for every stored value that is spelled otherwise than its category.

    Values that agree but for case, outer blanks and Unicode form are one category, written in its most
    frequent form. Only distinct values pass through Python.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = loans.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    forms = materialize(counts.withColumn("form", F.btrim(composed("value"), F.lit(OUTER_BLANKS))).withColumn(
        "category", F.lower("form")))
    usual = forms.groupBy("column_name", "category", "form").agg(F.sum("n").alias("n")).groupBy(
        "column_name", "category").agg(F.min(F.struct((-F.col("n")).alias("rank"), "form")).alias("usual"))
    found = forms.join(usual, ["column_name", "category"]).select(
        "column_name", "value", F.when(F.col("usual.form") != "", F.col("usual.form")).alias("spelling"))
    return found.where(~F.col("value").eqNullSafe(F.col("spelling")))


def credit_month(text: Column, received_at: Column) -> Column:
    """The month in a text such as ``Aug-2006``, or ``6-Aug`` for the latest August of a year ending in 06.

    That August must not start after ``received_at``. Any other text gives null.
    """
    names = "|".join(MONTHS)
    in_full = F.regexp_extract(text, f"(?i)^({names})-([0-9]{{4}})\\z", 1)
    mangled = F.regexp_extract(text, f"(?i)^([0-9]{{1,2}})-({names})\\z", 2)
    month = F.array_position(F.lit(MONTHS), F.lower(F.when(in_full != "", in_full).otherwise(mangled))).cast("int")
    digits = F.regexp_extract(text, "[0-9]+", 0).try_cast("int")
    received = utc_date(received_at)
    latest = F.year(received) - (month > F.month(received)).cast("int")
    year = F.when(in_full != "", digits).otherwise(latest - F.pmod(latest - digits, F.lit(100)))
    return F.when(month > 0, F.make_date(year, month, F.lit(1)))


def clean_loans(loans: DataFrame) -> DataFrame:
    """loan_id, the categories in one spelling each, and first_credit_month as a date.

    Values without text become null.
    """
    folder = fresh_folder(loans.sparkSession, "clean_loans")
    rows = loans.select("loan_id", *SPELLED_COLUMNS, credit_month(F.col("earlies_credit_mon"), F.col("received_at"))
                        .alias("first_credit_month"))
    # Both are read several times; written, their sizes are known when the joins are planned.
    rows.write.parquet(f"{folder}/rows")
    rows = loans.sparkSession.read.parquet(f"{folder}/rows")
    spellings(rows).write.parquet(f"{folder}/spellings")
    found = loans.sparkSession.read.parquet(f"{folder}/spellings")
    for c in SPELLED_COLUMNS:
        own = found.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        rows = rows.join(own, F.col(c) == F.col("_value"), "left").withColumn(
            c, F.when(F.col("_value").isNotNull(), F.col("_spelling")).otherwise(F.col(c))).drop("_value", "_spelling")
    return rows.select("loan_id", *SPELLED_COLUMNS, "first_credit_month")


def clean_loan_records(spark: SparkSession, root: str) -> DataFrame:
    """The current loan records with clean categories and first-credit months."""
    return clean_loans(current_versions(delivered_loans(spark, root)))


def _spelling_sql(column: str) -> str:
    return f"""
{column}_forms AS (SELECT *, lower(form) AS category FROM (
  SELECT loan_id, nullif(trim(nfc_normalize({column}), E' \\t\\n\\r'), '') AS form FROM loans) AS f),
{column}_usual AS (
  SELECT category, form AS spelling FROM (SELECT category, form, count(*) AS n FROM {column}_forms GROUP BY ALL) AS c
  QUALIFY row_number() OVER (PARTITION BY category ORDER BY n DESC, form) = 1)"""


CLEAN_LOAN_RECORDS_SQL = f"""
WITH loans AS ({CURRENT_LOAN_RECORDS_SQL}),{",".join(_spelling_sql(c) for c in SPELLED_COLUMNS)},
credit AS (
  SELECT loan_id, CAST(received_at AS DATE) AS received, earlies_credit_mon AS t,
         list_position({MONTHS}, lower(regexp_extract(earlies_credit_mon, '[A-Za-z]+'))) AS m FROM loans
), months AS (
  SELECT loan_id, CASE
    WHEN regexp_full_match(t, '[A-Za-z]{{3}}-[0-9]{{4}}') AND m > 0 THEN make_date(CAST(right(t, 4) AS INTEGER), m, 1)
    WHEN regexp_full_match(t, '[0-9]{{1,2}}-[A-Za-z]{{3}}') AND m > 0 THEN (
      SELECT max(make_date(y, m, 1)) FROM unnest(generate_series(1800, 2100)) AS u(y)
      WHERE y % 100 = TRY_CAST(split_part(t, '-', 1) AS INTEGER) AND make_date(y, m, 1) <= received)
    END AS first_credit_month FROM credit
)
SELECT loan_id, {", ".join(f"{c}_usual.spelling AS {c}" for c in SPELLED_COLUMNS)}, first_credit_month FROM months
{" ".join(f"JOIN {c}_forms USING (loan_id) LEFT JOIN {c}_usual ON {c}_usual.category = {c}_forms.category" for c in SPELLED_COLUMNS)}
"""

# ---------------------------------------------------------------- drift of the model's inputs


def input_drift(records: DataFrame, applications: DataFrame) -> DataFrame:
    """How far each model input of the applications has moved from the loan records.

    Columns: column_name, records_missing and applications_missing (share of null or NaN), distance.
    The distance is the largest gap between the two distribution functions of a number, and half the
    summed differences between the shares of a text's values; null if a table has no value.
    All columns are counted in one scan of each table.
    """
    def values(df: DataFrame, records: int) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), filled_source(c).alias("number"))
                 for c in FILLED_COLUMNS]
        pairs += [F.struct(F.lit(c), F.col(c), F.lit(None).cast("double")) for c in CATEGORY_COLUMNS]
        named = [p.cast("struct<column_name: string, text: string, number: double>") for p in pairs]
        return df.select(F.inline(F.array(*named))).groupBy("column_name", "text", "number").agg(
            (F.count(F.lit(1)) * records).alias("r"), (F.count(F.lit(1)) * (1 - records)).alias("a"))

    counts = materialize(values(records, 1).unionByName(values(applications, 0)).groupBy(
        "column_name", "text", "number").agg(F.sum("r").alias("r"), F.sum("a").alias("a")))
    missing = F.col("text").isNull() & is_missing("number")
    totals = counts.groupBy("column_name").agg(*[
        F.sum(F.when(missing == gap, F.col(side)).otherwise(0)).alias(f"{side}_{name}")
        for side in "ra" for gap, name in ((True, "missing"), (False, "present"))])
    totals = materialize(totals)  # one row per model input
    present = counts.where(~missing)
    summed = running_totals(present.where("number IS NOT NULL").drop("text"), "number", ["r", "a"], descending=False,
                            groups=["column_name"])

    def gap(r: str, a: str) -> Column:
        return F.abs(F.try_divide(F.col(r), F.col("r_present")) - F.try_divide(F.col(a), F.col("a_present")))

    shared = F.broadcast(totals)
    numbers = summed.join(shared, "column_name").groupBy("column_name").agg(F.max(gap("cum_r", "cum_a")).alias("distance"))
    texts = present.where("text IS NOT NULL").join(shared, "column_name").groupBy("column_name").agg(
        (F.sum(gap("r", "a")) / 2).alias("distance"))
    shares = [F.try_divide(F.col(f"{s}_missing"), F.col(f"{s}_missing") + F.col(f"{s}_present")).alias(f"{name}_missing")
              for s, name in (("r", "records"), ("a", "applications"))]
    return totals.join(numbers.unionByName(texts), "column_name", "left").select("column_name", *shares, "distance")


def application_drift(spark: SparkSession, root: str) -> DataFrame:
    """Whether applications still resemble the loans that the default model learned from."""
    return input_drift(loan_records(spark, root), loan_applications(spark, root))


def _drift_values_sql(table: str, side: str) -> str:
    numbers = [f"SELECT '{c}' AS column_name, '{side}' AS side, {filled_value_sql(c)} AS number, NULL AS text FROM {table}"
               for c in FILLED_COLUMNS]
    texts = [f"SELECT '{c}', '{side}', NULL, {c} FROM {table}" for c in CATEGORY_COLUMNS]
    return "\n  UNION ALL ".join(numbers + texts)


APPLICATION_DRIFT_SQL = f"""
WITH rows AS (
  {_drift_values_sql("loan_records", "r")}
  UNION ALL {_drift_values_sql("loan_applications", "a")}
), used AS (SELECT * FROM rows WHERE text IS NOT NULL OR (number IS NOT NULL AND NOT isnan(number))),
totals AS (
  SELECT column_name, count(*) FILTER (WHERE side = 'r') AS r, count(*) FILTER (WHERE side = 'a') AS a FROM used GROUP BY 1
), counts AS (
  SELECT column_name, number, text, count(*) FILTER (WHERE side = 'r') AS r, count(*) FILTER (WHERE side = 'a') AS a
  FROM used GROUP BY ALL
), gaps AS (
  SELECT column_name, text, abs(c.r / t.r - c.a / t.a) AS gap,
         abs(sum(c.r) OVER upto / t.r - sum(c.a) OVER upto / t.a) AS reach
  FROM counts c JOIN totals t USING (column_name) WINDOW upto AS (PARTITION BY column_name ORDER BY number)
), missing AS (
  SELECT column_name, avg(CAST(text IS NULL AND (number IS NULL OR isnan(number)) AS INTEGER)) FILTER (WHERE side = 'r') AS r,
         avg(CAST(text IS NULL AND (number IS NULL OR isnan(number)) AS INTEGER)) FILTER (WHERE side = 'a') AS a
  FROM rows GROUP BY column_name
)
SELECT column_name, m.r AS records_missing, m.a AS applications_missing,
       CASE WHEN count(text) > 0 THEN sum(gap) / 2 ELSE max(reach) END AS distance
FROM missing m LEFT JOIN gaps USING (column_name) GROUP BY column_name, m.r, m.a
"""
