"""Loan reports: rankings, shares, histograms, interest owed and job tenure.

Each report is a function of the loan-records DataFrame (``*_report`` style
builders) plus a query function of ``(spark, root)`` that reads
``<root>/loan_records.parquet``. Where plain SQL states the result, the SQL is
kept beside the query as a constant; the tests run it in DuckDB over the same
tables and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import (
    first_digit_run, number_exceeds,
    interest_owed as interest_owed_expr,
    is_finite,
    is_missing,
)
from loanlens.operators.distributions import (
    histogram,
    rank_by_count,
    shares,
    token_counts,
    value_counts,
)
from loanlens.sources.tables import loan_records

HISTOGRAM_WIDTH = 1000
TENURE_CUTOFF = 5

# ---------------------------------------------------------------- industry ranking


def rank_industries(loans: DataFrame) -> DataFrame:
    """Loans per industry value, largest first; ties by value, null last."""
    ranked = rank_by_count(value_counts(loans, ["industry"]), "industry")
    return ranked.select("industry", "loans", "position")


def industry_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Loans per industry value with 1-based positions, largest first."""
    return rank_industries(loan_records(spark, root))


INDUSTRY_RANKING_SQL = """
SELECT industry, loans,
       CAST(row_number() OVER (ORDER BY loans DESC, industry ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT industry, count(*) AS loans FROM loan_records GROUP BY industry) AS t
"""


def count_industry_tokens(loans: DataFrame) -> DataFrame:
    """Word count over the industry column: tokens cut at whitespace runs."""
    return token_counts(loans, "industry")


def industry_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each whitespace-separated token over all industry values."""
    return count_industry_tokens(loan_records(spark, root))


INDUSTRY_TOKEN_COUNTS_SQL = """
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(industry, '[ \\t\\n\\r\\f]+')) AS token
      FROM loan_records WHERE industry IS NOT NULL) AS t
WHERE token <> ''
GROUP BY token
"""


def rank_tokens(df: DataFrame, text: str) -> DataFrame:
    """Occurrences of each token with 1-based positions, most frequent first, ties by token."""
    ranked = rank_by_count(token_counts(df, text), "token", "occurrences")
    return ranked.select("token", "occurrences", F.col("position").cast("long").alias("position"))


def distinct_industries(spark: SparkSession, root: str) -> DataFrame:
    """The distinct industry values, null included once if present."""
    return loan_records(spark, root).select("industry").distinct()


DISTINCT_INDUSTRIES_SQL = "SELECT DISTINCT industry FROM loan_records"


def rank_industries_by_issue_year(loans: DataFrame) -> DataFrame:
    """Industry ranking within each issue year (null issue date is a year group)."""
    years = loans.withColumn("issue_year", F.year("issue_date").cast("int"))
    counts = value_counts(years, ["issue_year", "industry"])
    # Ranked within each year over ranges of the whole order, so a year with many
    # rare values is not ranked in a single task.
    ranked = rank_by_count(counts, "industry", groups=["issue_year"])
    return ranked.select("issue_year", "industry", "loans", "position")


def industry_ranking_by_issue_year(spark: SparkSession, root: str) -> DataFrame:
    """The industry ranking within each issue year."""
    return rank_industries_by_issue_year(loan_records(spark, root))


INDUSTRY_RANKING_BY_ISSUE_YEAR_SQL = """
SELECT CAST(issue_year AS INTEGER) AS issue_year, industry, loans,
       CAST(row_number() OVER (PARTITION BY issue_year ORDER BY loans DESC, industry ASC NULLS LAST) AS INTEGER)
         AS position
FROM (SELECT year(issue_date) AS issue_year, industry, count(*) AS loans
      FROM loan_records GROUP BY 1, 2) AS t
"""

# ---------------------------------------------------------------- amount histograms


def amount_histogram_of(loans: DataFrame, width: int = HISTOGRAM_WIDTH) -> DataFrame:
    return histogram(loans, "total_loan", width)


def amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Loans per 1,000-wide principal bucket."""
    return amount_histogram_of(loan_records(spark, root))


AMOUNT_HISTOGRAM_SQL = """
SELECT CAST(floor(total_loan / 1000.0) * 1000 AS BIGINT) AS lo,
       CAST(floor(total_loan / 1000.0) * 1000 AS BIGINT) + 1000 AS hi,
       count(*) AS loans
FROM loan_records
WHERE total_loan IS NOT NULL AND NOT isnan(total_loan) AND NOT isinf(total_loan)
GROUP BY 1, 2
"""


def amount_histogram_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """The principal histogram per industry value."""
    hist = histogram(loan_records(spark, root), "total_loan", HISTOGRAM_WIDTH, keys=["industry"])
    return hist.select("industry", "lo", "hi", "loans")


AMOUNT_HISTOGRAM_BY_INDUSTRY_SQL = """
SELECT industry,
       CAST(floor(total_loan / 1000.0) * 1000 AS BIGINT) AS lo,
       CAST(floor(total_loan / 1000.0) * 1000 AS BIGINT) + 1000 AS hi,
       count(*) AS loans
FROM loan_records
WHERE total_loan IS NOT NULL AND NOT isnan(total_loan) AND NOT isinf(total_loan)
GROUP BY 1, 2, 3
"""


def default_rate_by_amount_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Loans, defaults and default rate per principal bucket, labelled rows only."""
    labelled = loan_records(spark, root).where(F.col("is_default").isNotNull() & is_finite("total_loan"))
    lo = (F.floor(F.col("total_loan") / F.lit(float(HISTOGRAM_WIDTH))) * F.lit(HISTOGRAM_WIDTH)).cast("long")
    agg = labelled.groupBy(lo.alias("lo")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("is_default") == 1).alias("defaults")
    )
    return agg.select(
        "lo",
        (F.col("lo") + F.lit(HISTOGRAM_WIDTH)).alias("hi"),
        "loans",
        "defaults",
        (F.col("defaults") / F.col("loans")).alias("default_rate"),
    )


DEFAULT_RATE_BY_AMOUNT_BUCKET_SQL = """
SELECT lo, lo + 1000 AS hi, loans, defaults, CAST(defaults AS DOUBLE) / loans AS default_rate
FROM (SELECT CAST(floor(total_loan / 1000.0) * 1000 AS BIGINT) AS lo, count(*) AS loans,
             count(*) FILTER (WHERE is_default = 1) AS defaults
      FROM loan_records
      WHERE is_default IS NOT NULL AND total_loan IS NOT NULL AND NOT isnan(total_loan) AND NOT isinf(total_loan)
      GROUP BY 1) AS t
"""

# ---------------------------------------------------------------- employer shares


def employer_shares(loans: DataFrame) -> DataFrame:
    """Fraction of all rows per employer type (the window runs over the few groups)."""
    return shares(value_counts(loans, ["employer_type"])).select("employer_type", "fraction")


def employer_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of all loan records per employer type."""
    return employer_shares(loan_records(spark, root))


EMPLOYER_SHARE_SQL = """
SELECT employer_type, CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS fraction
FROM loan_records GROUP BY employer_type
"""


def employer_share_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Share of each employer type within its industry."""
    counts = value_counts(loan_records(spark, root), ["industry", "employer_type"])
    return shares(counts, within=["industry"]).select("industry", "employer_type", "loans", "fraction")


EMPLOYER_SHARE_BY_INDUSTRY_SQL = """
SELECT industry, employer_type, count(*) AS loans,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER (PARTITION BY industry) AS DOUBLE) AS fraction
FROM loan_records GROUP BY industry, employer_type
"""

# ---------------------------------------------------------------- interest owed


def interest_owed_rows(loans: DataFrame) -> DataFrame:
    """One row per loan record: user_id and years * payment * 12 - principal."""
    return loans.select("user_id", interest_owed_expr().alias("total_money"))


def interest_owed(spark: SparkSession, root: str) -> DataFrame:
    """Interest owed per loan record, keyed by borrower."""
    return interest_owed_rows(loan_records(spark, root))


INTEREST_OWED_SQL = """
SELECT user_id, year_of_loan * monthly_payment * 12 - total_loan AS total_money FROM loan_records
"""


def interest_owed_per_user_of(loans: DataFrame) -> DataFrame:
    """Total interest owed per borrower; partial sums run before the shuffle, so a
    borrower holding a large share of the rows does not overload one task."""
    return (
        interest_owed_rows(loans)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.sum("total_money").alias("total_money"))
    )


def interest_owed_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Loans and total interest owed per borrower."""
    return interest_owed_per_user_of(loan_records(spark, root))


INTEREST_OWED_PER_USER_SQL = """
SELECT user_id, count(*) AS loans, sum(year_of_loan * monthly_payment * 12 - total_loan) AS total_money
FROM loan_records GROUP BY user_id
"""

TOP_BORROWERS = 100


def top_borrowers_by_interest(spark: SparkSession, root: str, top: int = TOP_BORROWERS) -> DataFrame:
    """The borrowers owing the most interest (a top-k report: the limit is the feature)."""
    per_user = interest_owed_per_user_of(loan_records(spark, root)).where(~is_missing("total_money"))
    leaders = per_user.orderBy(F.desc("total_money"), F.asc("user_id")).limit(top)
    # The window runs over at most `top` rows.
    order = Window.orderBy(F.desc("total_money"), F.asc("user_id"))
    return leaders.select(F.row_number().over(order).cast("int").alias("position"), "user_id", "loans", "total_money")


TOP_BORROWERS_BY_INTEREST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_money DESC, user_id ASC) AS INTEGER) AS position,
       user_id, loans, total_money
FROM (SELECT user_id, count(*) AS loans, sum(year_of_loan * monthly_payment * 12 - total_loan) AS total_money
      FROM loan_records GROUP BY user_id) AS t
WHERE total_money IS NOT NULL AND NOT isnan(total_money)
ORDER BY total_money DESC, user_id ASC
LIMIT 100
"""


def interest_owed_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Count, priced count, total and mean interest owed per grade and term."""
    rows = loan_records(spark, root).select("class", "year_of_loan", interest_owed_expr().alias("m"))
    priced = ~is_missing("m")
    agg = rows.groupBy("class", "year_of_loan").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(priced).alias("priced"),
        F.sum(F.when(priced, F.col("m"))).alias("total_money"),
    )
    return agg.select(
        "class", "year_of_loan", "loans", "priced", "total_money",
        F.when(F.col("priced") > 0, F.col("total_money") / F.col("priced")).alias("mean_money"),
    )


INTEREST_OWED_BY_GRADE_SQL = """
SELECT class, year_of_loan, loans, priced, total_money,
       CASE WHEN priced > 0 THEN total_money / priced END AS mean_money
FROM (SELECT class, year_of_loan, count(*) AS loans,
             count(*) FILTER (WHERE m IS NOT NULL AND NOT isnan(m)) AS priced,
             sum(m) FILTER (WHERE m IS NOT NULL AND NOT isnan(m)) AS total_money
      FROM (SELECT class, year_of_loan, year_of_loan * monthly_payment * 12 - total_loan AS m
            FROM loan_records) AS r
      GROUP BY class, year_of_loan) AS t
"""

# ---------------------------------------------------------------- job tenure


def long_tenures(loans: DataFrame, cutoff: int) -> DataFrame:
    """Rows whose tenure number is over ``cutoff``, with its digits as ``_digits``."""
    return loans.withColumn("_digits", first_digit_run("work_year")).where(number_exceeds("_digits", cutoff))


def long_tenure_rows(loans: DataFrame, cutoff: int = TENURE_CUTOFF) -> DataFrame:
    """Rows whose first tenure number is over ``cutoff``; exactly 10 is shown as ``10+``."""
    t = long_tenures(loans, cutoff)
    shown = F.when(F.col("_digits").rlike("^0*10$"), F.concat(F.col("_digits"), F.lit("+"))).otherwise(F.col("_digits"))
    return t.select("user_id", "censor_status", shown.alias("work_year"))


def long_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Records whose first tenure number is over five years."""
    return long_tenure_rows(loan_records(spark, root))


LONG_TENURE_SQL = """
SELECT user_id, censor_status,
       CASE WHEN regexp_full_match(d, '0*10') THEN d || '+' ELSE d END AS work_year
FROM (SELECT user_id, censor_status, regexp_extract(work_year, '[0-9]+', 0) AS d FROM loan_records) AS t
WHERE regexp_full_match(d, '0*([6-9]|[1-9][0-9]+)')
"""

# The same job written against a registered view, as a SQL user would run it.
LONG_TENURE_VIEW_SQL = """
SELECT user_id, censor_status,
       CASE WHEN d RLIKE '^0*10$' THEN concat(d, '+') ELSE d END AS work_year
FROM (SELECT user_id, censor_status, regexp_extract(work_year, '[0-9]+', 0) AS d
      FROM {view} WHERE work_year IS NOT NULL) AS t
WHERE d RLIKE '^0*([6-9]|[1-9][0-9]+)$'
"""


def long_tenure_sql(spark: SparkSession, root: str) -> DataFrame:
    """long_tenure through a temporary view and Spark SQL."""
    view = "loan_records_for_tenure"
    loan_records(spark, root).createOrReplaceTempView(view)
    return spark.sql(LONG_TENURE_VIEW_SQL.format(view=view))


def tenure_status_shares(loans: DataFrame, cutoff: int = TENURE_CUTOFF) -> DataFrame:
    return shares(value_counts(long_tenures(loans, cutoff), ["censor_status"])).select("censor_status", "loans", "fraction")


def tenure_status_share(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each censor status among long-tenure records."""
    return tenure_status_shares(loan_records(spark, root))


TENURE_STATUS_SHARE_SQL = """
SELECT censor_status, count(*) AS loans,
       CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS fraction
FROM loan_records
WHERE TRY_CAST(regexp_extract(work_year, '[0-9]+', 0) AS BIGINT) > 5
GROUP BY censor_status
"""


def tenure_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Each tenure spelling with the number read from it and whether it counts as long."""
    counts = value_counts(loan_records(spark, root), ["work_year"])
    years = first_digit_run("work_year").try_cast("int")
    return counts.select(
        "work_year",
        years.alias("years"),
        F.coalesce(number_exceeds(first_digit_run("work_year"), TENURE_CUTOFF), F.lit(False)).alias("long_tenure"),
        "loans",
    )


TENURE_DISTRIBUTION_SQL = """
SELECT work_year, y AS years, coalesce(y > 5, false) AS long_tenure, loans
FROM (SELECT work_year, TRY_CAST(NULLIF(regexp_extract(work_year, '[0-9]+', 0), '') AS INTEGER) AS y,
             count(*) AS loans
      FROM loan_records GROUP BY work_year) AS t
"""

# ---------------------------------------------------------------- default rates and volume


def default_rate(spark: SparkSession, root: str) -> DataFrame:
    """Records, labelled records, defaults and the overall default rate."""
    agg = loan_records(spark, root).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("is_default").alias("labelled"),
        F.count_if(F.col("is_default") == 1).alias("defaults"),
    )
    return agg.select(
        "records", "labelled", "defaults",
        F.when(F.col("labelled") > 0, F.col("defaults") / F.col("labelled")).alias("default_rate"),
    )


DEFAULT_RATE_SQL = """
SELECT records, labelled, defaults,
       CASE WHEN labelled > 0 THEN CAST(defaults AS DOUBLE) / labelled END AS default_rate
FROM (SELECT count(*) AS records, count(is_default) AS labelled,
             count(*) FILTER (WHERE is_default = 1) AS defaults FROM loan_records) AS t
"""


def issue_month_volume(spark: SparkSession, root: str) -> DataFrame:
    """Loans, principal, labelled rows, defaults and default rate per issue month."""
    loans = loan_records(spark, root)
    agg = loans.groupBy(F.trunc("issue_date", "month").alias("issue_month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.when(is_finite("total_loan"), F.col("total_loan"))).alias("principal"),
        F.count("is_default").alias("labelled"),
        F.count_if(F.col("is_default") == 1).alias("defaults"),
    )
    return agg.withColumn(
        "default_rate", F.when(F.col("labelled") > 0, F.col("defaults") / F.col("labelled"))
    )


ISSUE_MONTH_VOLUME_SQL = """
SELECT issue_month, loans, principal, labelled, defaults,
       CASE WHEN labelled > 0 THEN CAST(defaults AS DOUBLE) / labelled END AS default_rate
FROM (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, count(*) AS loans,
             sum(total_loan) FILTER (WHERE total_loan IS NOT NULL AND NOT isnan(total_loan)
                                     AND NOT isinf(total_loan)) AS principal,
             count(is_default) AS labelled, count(*) FILTER (WHERE is_default = 1) AS defaults
      FROM loan_records GROUP BY 1) AS t
"""

SEGMENT_DIMENSIONS = ("class", "sub_class", "work_type", "employer_type", "industry", "year_of_loan", "work_year_number")


def segment_default_rates(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per value of each segment dimension, in one scan: each labelled
    row is fanned out to its (dimension, value) pairs and partially aggregated."""
    labelled = loan_records(spark, root).where(F.col("is_default").isNotNull())
    value_of = {
        "year_of_loan": F.col("year_of_loan").cast("string"),
        "work_year_number": F.regexp_replace(first_digit_run("work_year"), "^0+([0-9])", "$1"),
    }
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), value_of.get(d, F.col(d)).cast("string").alias("value"))
        for d in SEGMENT_DIMENSIONS
    ])
    fanned = labelled.select(F.inline(pairs), "is_default")
    agg = fanned.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("is_default") == 1).alias("defaults")
    )
    return agg.withColumn("default_rate", F.col("defaults") / F.col("loans"))


SEGMENT_DEFAULT_RATES_SQL = """
WITH labelled AS (SELECT * FROM loan_records WHERE is_default IS NOT NULL),
pairs AS (
  SELECT 'class' AS dimension, class AS value, is_default FROM labelled
  UNION ALL SELECT 'sub_class', sub_class, is_default FROM labelled
  UNION ALL SELECT 'work_type', work_type, is_default FROM labelled
  UNION ALL SELECT 'employer_type', employer_type, is_default FROM labelled
  UNION ALL SELECT 'industry', industry, is_default FROM labelled
  UNION ALL SELECT 'year_of_loan', CAST(year_of_loan AS VARCHAR), is_default FROM labelled
  UNION ALL SELECT 'work_year_number',
     regexp_replace(NULLIF(regexp_extract(work_year, '[0-9]+', 0), ''), '^0+([0-9])', '\\1'), is_default
     FROM labelled
)
SELECT dimension, value, count(*) AS loans, count(*) FILTER (WHERE is_default = 1) AS defaults,
       CAST(count(*) FILTER (WHERE is_default = 1) AS DOUBLE) / count(*) AS default_rate
FROM pairs GROUP BY dimension, value
"""

# ---------------------------------------------------------------- borrowers


def borrower_loan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers by number of distinct loans. The first grouping is keyed by
    (user_id, loan_id), so a pooled account with many loans is spread out;
    the per-user count then combines map-side."""
    pairs = loan_records(spark, root).select("user_id", "loan_id").distinct()
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("loans_per_borrower"))
    return per_user.groupBy("loans_per_borrower").agg(F.count(F.lit(1)).alias("borrowers"))


BORROWER_LOAN_COUNTS_SQL = """
SELECT loans_per_borrower, count(*) AS borrowers
FROM (SELECT user_id, count(DISTINCT loan_id) AS loans_per_borrower FROM loan_records GROUP BY user_id) AS t
GROUP BY loans_per_borrower
"""

APPROX_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of principal (Greenwald-Khanna sketch, rank error 1/accuracy)."""
    finite = loan_records(spark, root).where(is_finite("total_loan"))
    probs = F.lit(list(APPROX_PROBABILITIES))
    q = finite.agg(F.percentile_approx("total_loan", probs, accuracy).alias("q"))
    rows = q.select(
        F.inline(F.transform(probs, lambda p, i: F.struct(p.alias("probability"), F.get("q", i).alias("total_loan"))))
    )
    return rows


def approx_distinct_borrowers(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowers per industry value."""
    return (
        loan_records(spark, root)
        .groupBy("industry")
        .agg(F.approx_count_distinct("user_id", rsd).alias("borrowers"))
    )

# ---------------------------------------------------------------- profile and quality

NUMERIC_TYPES = ("int", "bigint", "double")


def approximate_profile(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """The column profile with HyperLogLog distinct counts, in one pass and no shuffle of
    values: the cheap variant for a whole feed, where exact distinct counts would
    move every distinct value of every column."""
    aggs = [F.count(F.lit(1)).alias("records")]
    structs = []
    for i, field in enumerate(df.schema.fields):
        c, t = F.col(f"`{field.name}`"), field.dataType.simpleString()
        is_double = t == "double"
        clean = F.when(~F.isnan(c), c) if is_double else c
        numeric = t in NUMERIC_TYPES
        key = F.when(c == 0.0, F.lit(0.0)).otherwise(c) if is_double else c
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(F.isnan(c)) if is_double else F.lit(0).cast("long")).alias(f"x{i}"),
            F.approx_count_distinct(key, rsd).alias(f"d{i}"),
            (F.min(clean).cast("double") if numeric else F.lit(None).cast("double")).alias(f"lo{i}"),
            (F.max(clean).cast("double") if numeric else F.lit(None).cast("double")).alias(f"hi{i}"),
        ]
        structs.append(F.struct(
            F.lit(field.name).alias("column_name"), F.col("records"), F.col(f"n{i}").alias("nulls"),
            F.col(f"x{i}").alias("nans"), F.col(f"d{i}").alias("distinct_values"),
            F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: records, nulls, NaNs, distinct non-null values and numeric range.

    One scan fans each row out to (column, value) pairs. Fractions are keyed as
    doubles (0.0 and -0.0 are one value, NaN one value), whole numbers, dates and
    timestamps as 64-bit integers, text as itself. The
    first grouping collapses repeated values map-side; the second summarises each
    column from its distinct values only.
    """
    numeric_columns = []
    pairs = []
    for field in df.schema.fields:
        c, t = F.col(f"`{field.name}`"), field.dataType.simpleString()
        text = F.lit(None).cast("string")
        whole = F.lit(None).cast("long")
        if t in ("double", "float"):
            number = F.when(c == 0.0, F.lit(0.0)).otherwise(c).cast("double")
        elif t in ("tinyint", "smallint", "int", "bigint"):
            number, whole = c.cast("double"), c.cast("long")
        elif t in NUMERIC_TYPES:
            # Decimals may differ beyond a double's digits, so their text tells them apart.
            number, text = c.cast("double"), c.cast("string")
        elif t == "date":
            number, whole = F.lit(None).cast("double"), F.unix_date(c).cast("long")
        elif t == "timestamp":
            number, whole = F.lit(None).cast("double"), F.unix_micros(c)
        else:
            number, text = F.lit(None).cast("double"), c.cast("string")
        if t in NUMERIC_TYPES:
            numeric_columns.append(field.name)
        pairs.append(F.struct(F.lit(field.name).alias("column_name"), text.alias("text"), number.alias("num"),
                              whole.alias("whole")))
    fanned = df.select(F.inline(F.array(*pairs)))
    values = fanned.groupBy("column_name", "text", "num", "whole").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("text").isNotNull() | F.col("num").isNotNull() | F.col("whole").isNotNull()
    clean = F.when(~F.isnan("num"), F.col("num"))
    summary = values.groupBy("column_name").agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.isnan("num"), F.col("n"))), F.lit(0)).alias("nans"),
        F.count_if(present).alias("distinct_values"),
        F.min(clean).alias("min_value"),
        F.max(clean).alias("max_value"),
    )
    is_numeric = F.col("column_name").isin(*numeric_columns)
    return summary.select(
        "column_name", "records", "nulls", "nans", "distinct_values",
        F.when(is_numeric, F.col("min_value")).alias("min_value"),
        F.when(is_numeric, F.col("max_value")).alias("max_value"),
    )


def loan_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the loan records: nulls, NaNs, distinct values and numeric range."""
    return profile_columns(loan_records(spark, root))


TEXT_COLUMNS = ("class", "sub_class", "work_type", "employer_type", "industry", "work_year")
PRINCIPAL_LIMIT = 41000.0
LATE_DAYS = 180
MICROS_PER_DAY = 86_400_000_000


def quality_rule_counts(loans: DataFrame) -> DataFrame:
    """rule, records, share for each data-quality rule, every rule listed.

    One grouping by the whole row counts exact repeats; a second, by loan_id
    over those distinct rows, counts repeated ids. Row rules ride along as
    counts weighted by each distinct row's multiplicity, so a single final
    aggregation yields every rule without joins.
    """
    tl, label = F.col("total_loan"), F.col("is_default")
    untrimmed = None
    for c in TEXT_COLUMNS:
        hit = F.col(c).rlike(r"^[ \t\n\r]|[ \t\n\r]$")
        untrimmed = hit if untrimmed is None else (untrimmed | hit)
    late = (F.unix_micros("received_at") > (F.unix_date("issue_date") + F.lit(LATE_DAYS)).cast("long")
            * F.lit(MICROS_PER_DAY))
    flags = {
        "missing_principal": is_missing(tl),
        "principal_out_of_range": is_finite(tl) & ((tl < 0) | (tl >= PRINCIPAL_LIMIT)),
        "missing_label": label.isNull(),
        "non_binary_label": label.isNotNull() & ~label.isin(0, 1),
        "unparsed_tenure": F.col("work_year").isNotNull() & ~F.col("work_year").rlike("[0-9]"),
        "late_arrival": F.coalesce(late, F.lit(False)),
        "untrimmed_text": F.coalesce(untrimmed, F.lit(False)),
    }
    distinct_rows = loans.groupBy(*[F.col(f"`{c}`") for c in loans.columns]).agg(F.count(F.lit(1)).alias("_n"))
    weighted = {k: F.sum(F.when(v, F.col("_n")).otherwise(F.lit(0))).alias(k) for k, v in flags.items()}
    per_loan = distinct_rows.groupBy("loan_id").agg(
        F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_repeats"), *weighted.values()
    )
    totals = per_loan.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("all_rows"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).alias("repeated_loan_id"),
        F.coalesce(F.sum("_repeats"), F.lit(0)).alias("exact_repeat"),
        *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in flags],
    )
    names = ["repeated_loan_id", "exact_repeat", *flags]
    rows = totals.select(
        "all_rows",
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("records")) for n in names])),
    )
    return rows.select(
        "rule", F.col("records").cast("long").alias("records"),
        F.when(F.col("all_rows") > 0, F.col("records") / F.col("all_rows")).alias("share"),
    )


def loan_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Loan records breaking each data-quality rule."""
    return quality_rule_counts(loan_records(spark, root))


def grade_default_trend(spark: SparkSession, root: str) -> DataFrame:
    """Default rate per grade and issue year, to follow how each grade's risk moves.

    Labelled rows only; grade exact as stored and null grade or issue year are groups.
    """
    labelled = loan_records(spark, root).where(F.col("is_default").isNotNull())
    agg = labelled.groupBy("class", F.year("issue_date").cast("int").alias("issue_year")).agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("is_default") == 1).alias("defaults")
    )
    return agg.withColumn("default_rate", F.col("defaults") / F.col("loans"))


GRADE_DEFAULT_TREND_SQL = """
SELECT class, CAST(year(issue_date) AS INTEGER) AS issue_year, count(*) AS loans,
       count(*) FILTER (WHERE is_default = 1) AS defaults,
       CAST(count(*) FILTER (WHERE is_default = 1) AS DOUBLE) / count(*) AS default_rate
FROM loan_records WHERE is_default IS NOT NULL
GROUP BY 1, 2
"""


LOAN_QUALITY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS all_rows FROM loan_records),
ids AS (SELECT loan_id, count(*) AS c FROM loan_records GROUP BY loan_id),
rules AS (
  SELECT 'repeated_loan_id' AS rule, coalesce((SELECT sum(c) FROM ids WHERE c > 1), 0) AS records
  UNION ALL SELECT 'exact_repeat',
         (SELECT count(*) FROM loan_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_records) AS d)
  UNION ALL SELECT 'missing_principal', count(*) FILTER (WHERE total_loan IS NULL OR isnan(total_loan))
         FROM loan_records
  UNION ALL SELECT 'principal_out_of_range', count(*) FILTER (WHERE NOT isnan(total_loan) AND NOT isinf(total_loan)
         AND (total_loan < 0 OR total_loan >= 41000)) FROM loan_records
  UNION ALL SELECT 'missing_label', count(*) FILTER (WHERE is_default IS NULL) FROM loan_records
  UNION ALL SELECT 'non_binary_label', count(*) FILTER (WHERE is_default NOT IN (0, 1)) FROM loan_records
  UNION ALL SELECT 'unparsed_tenure', count(*) FILTER (WHERE work_year IS NOT NULL
         AND NOT regexp_matches(work_year, '[0-9]')) FROM loan_records
  UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE epoch_us(received_at)
         > (CAST(issue_date - DATE '1970-01-01' AS BIGINT) + 180) * 86400000000) FROM loan_records
  UNION ALL SELECT 'untrimmed_text', count(*) FILTER (WHERE
         regexp_matches(class, '^[ \\t\\n\\r]|[ \\t\\n\\r]$') OR regexp_matches(sub_class, '^[ \\t\\n\\r]|[ \\t\\n\\r]$')
         OR regexp_matches(work_type, '^[ \\t\\n\\r]|[ \\t\\n\\r]$')
         OR regexp_matches(employer_type, '^[ \\t\\n\\r]|[ \\t\\n\\r]$')
         OR regexp_matches(industry, '^[ \\t\\n\\r]|[ \\t\\n\\r]$')
         OR regexp_matches(work_year, '^[ \\t\\n\\r]|[ \\t\\n\\r]$')) FROM loan_records
)
SELECT rule, CAST(records AS BIGINT) AS records,
       CASE WHEN all_rows > 0 THEN CAST(records AS DOUBLE) / all_rows END AS share
FROM rules, t
"""


def early_repayment_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Per grade: loans repaid early at least once, their share, and the amounts repaid
    early (in total and in the last three months), to see which grades prepay."""
    loans = loan_records(spark, root)
    early = F.col("early_return") > 0
    agg = loans.groupBy("class").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(early).alias("early_repaid"),
        F.sum(F.when(is_finite("early_return_amount"), F.col("early_return_amount"))).alias("early_amount"),
        F.sum(F.when(is_finite("early_return_amount_3mon"), F.col("early_return_amount_3mon"))).alias(
            "early_amount_3mon"
        ),
    )
    return agg.select(
        "class", "loans", "early_repaid", (F.col("early_repaid") / F.col("loans")).alias("early_share"),
        "early_amount", "early_amount_3mon",
    )


EARLY_REPAYMENT_BY_GRADE_SQL = """
SELECT class, count(*) AS loans, count(*) FILTER (WHERE early_return > 0) AS early_repaid,
       CAST(count(*) FILTER (WHERE early_return > 0) AS DOUBLE) / count(*) AS early_share,
       sum(early_return_amount) FILTER (WHERE NOT isnan(early_return_amount) AND NOT isinf(early_return_amount))
         AS early_amount,
       sum(early_return_amount_3mon) FILTER (WHERE NOT isnan(early_return_amount_3mon)
         AND NOT isinf(early_return_amount_3mon)) AS early_amount_3mon
FROM loan_records GROUP BY class
"""
