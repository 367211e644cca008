"""Default probabilities that match observed default rates, and the loss to expect from new loans.

The probability is a function of the interest rate that never falls and fits the observed defaults
best by least squares. Between two observed rates it is a straight line.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import is_finite, is_positive
from loanlens.sources.loan_csv import read_loans
from loanlens.sources.tables import loan_applications, loan_records


def fit_default_rates(loans: DataFrame) -> IsotonicRegressionModel:
    """Fit on the labelled rows with a finite interest; fails when there are none.

    Rows are first reduced to one per distinct interest, so the solver's last step, which takes place
    in one task, grows with the number of rates on offer and not with the loans.
    """
    rows = loans.where(F.col("is_default").isNotNull() & is_finite("interest"))
    rates = rows.groupBy(F.col("interest").cast("double").alias("interest")).agg(
        F.avg(is_positive("is_default").cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("loans"))
    if rates.isEmpty():
        raise ValueError("no labelled loan has a finite interest")
    return IsotonicRegression(featuresCol="interest", labelCol="rate", weightCol="loans",
                              predictionCol="default_probability").fit(rates)


def price_applications(model: IsotonicRegressionModel, applications: DataFrame) -> DataFrame:
    """loan_id, default_probability (null without a finite interest) and expected_loss of each application."""
    rows = applications.select("loan_id", F.col("total_loan").cast("double").alias("total_loan"),
                               F.when(is_finite("interest"), F.col("interest").cast("double")).alias("interest"))
    # The model takes no nulls; what it says of the stand-in is dropped.
    scored = model.transform(rows.withColumn("known", F.col("interest").isNotNull()).fillna(0.0, ["interest"]))
    probability = F.when(F.col("known"), F.col("default_probability"))
    return scored.select("loan_id", probability.alias("default_probability"),
                         F.when(is_finite("total_loan"), probability * F.col("total_loan")).alias("expected_loss"))


def application_expected_loss(spark: SparkSession, root: str) -> DataFrame:
    """Default probability and expected loss of every application, by the rates of the loan records."""
    return price_applications(fit_default_rates(loan_records(spark, root)), loan_applications(spark, root))


def expected_loss_job(spark: SparkSession, records_path: str, applications_path: str, output_path: str,
                      model_path: str | None = None) -> None:
    """Price applications and keep the fitted function at ``model_path``, when given, for later ones."""
    model = fit_default_rates(read_loans(spark, records_path))
    if model_path:
        model.save(model_path)
    price_applications(model, read_loans(spark, applications_path)).write.mode("errorifexists").parquet(output_path)
