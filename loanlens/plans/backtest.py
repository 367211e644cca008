"""Would the default model have worked in past years? Train on what was known then, rank that year's loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import is_positive, utc_date
from loanlens.operators import curves
from loanlens.operators import features as feats
from loanlens.operators import model as mdl
from loanlens.plans.loan_book import current_versions, delivered_loans
from loanlens.plans.model_selection import Candidate, fit_candidate
from loanlens.session import fresh_folder

# A weak penalty keeps the inputs that the default one removes; the fit doesn't depend on the rows' order.
LEARNER = Candidate("weak_penalty", "logistic", lambda: mdl.logistic_regression(reg_param=0.01))
RESULT_SCHEMA = "issue_year int, training_rows long, loans long, defaults long, auc double, interest_auc double"


def rows_known_before(deliveries: DataFrame) -> DataFrame:
    """The labelled rows with ``known_year``, the last year that has to be over before they may train a model."""
    rows = feats.labelled(deliveries).where(F.col("issue_date").isNotNull() & F.col("received_at").isNotNull())
    return rows.withColumn("known_year", F.greatest(F.year("issue_date"), F.year(utc_date("received_at"))))


def class_counts_by_year(rows: DataFrame, year: str) -> dict[int, tuple[int, int]]:
    """(rows, defaults) per year; one row per calendar year reaches the driver."""
    counts = rows.groupBy(year).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_positive(mdl.LABEL)).alias("p"))
    return {r[year]: (r["n"], r["p"]) for r in counts.collect()}


def backtest(deliveries: DataFrame, current: DataFrame, learner: Candidate = LEARNER) -> DataFrame:
    """Per issue year, how well a model trained before it ranks the defaults among its loans.

    ``deliveries`` are all versions of the loans as they were received; a year's model, with its dictionaries,
    fill values and weights, sees only those received, and of loans issued, before that year. ``current`` has
    one row per loan with its final label. Years in which either side lacks a class are left out.
    interest_auc is the area of the interest rate alone.
    """
    spark = deliveries.sparkSession
    known = rows_known_before(deliveries)
    scored = feats.labelled(current).where(F.col("issue_date").isNotNull()).withColumn("issue_year", F.year("issue_date"))
    folder = fresh_folder(spark, "backtest")
    scored.write.partitionBy("issue_year").parquet(f"{folder}/loans")
    loans = spark.read.parquet(f"{folder}/loans")
    training = class_counts_by_year(known, "known_year")
    tested = {}
    for year, (n, p) in sorted(class_counts_by_year(loans, "issue_year").items()):
        before = [c for known_year, c in training.items() if known_year < year]
        rows, defaults = sum(c[0] for c in before), sum(c[1] for c in before)
        if not (0 < p < n and 0 < defaults < rows):
            continue
        prepared = mdl.prepare(known.where(F.col("known_year") < year).drop("known_year"))
        try:
            ranked = fit_candidate(learner, prepared).score(loans.where(F.col("issue_year") == year))
            ranked.select("issue_year", "score", "interest", mdl.LABEL).write.mode("append").parquet(f"{folder}/scores")
        finally:
            prepared.release()
        tested[year] = rows
    if not tested:
        return spark.createDataFrame([], RESULT_SCHEMA)
    scores = spark.read.parquet(f"{folder}/scores")
    by_interest = curves.segment_auc(scores, "interest", mdl.LABEL, "issue_year")
    areas = curves.segment_auc(scores, "score", mdl.LABEL, "issue_year").join(
        by_interest.select("issue_year", F.col("auc").alias("interest_auc")), "issue_year", "left")
    sizes = spark.createDataFrame(sorted(tested.items()), "issue_year int, training_rows long")
    return areas.join(F.broadcast(sizes), "issue_year").select(
        "issue_year", "training_rows", "loans", "defaults", "auc", "interest_auc")


def default_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The default model tested on every issue year of the loan book."""
    deliveries = delivered_loans(spark, root)
    return backtest(deliveries, current_versions(deliveries))
