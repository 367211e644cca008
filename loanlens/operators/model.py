"""The class-weighted default-risk logistic model.

Fitting prepares the labelled rows once (dictionary codes, fill values and class
weights), persists them, and hands them to MLlib's LogisticRegression, which
runs the solver on the driver and the gradient passes on the executors.
Scoring is a plain Spark expression over the 26 inputs, so training scores,
application scores and streaming scores are computed identically.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import is_positive
from loanlens.operators import curves
from loanlens.operators.features import (
    CATEGORY_COLUMNS,
    FEATURE_NAMES,
    LABEL,
    apply_dictionary,
    balance_ratio,
    dictionary_summary,
    feature_slots,
    filled_features,
    fitted_state,
    labelled,
    with_class_weights,
)

# Default settings: 10 iterations, penalty 0.3, elastic-net mixing 0.8.
MAX_ITER = 10
REG_PARAM = 0.3
ELASTIC_NET = 0.8


def spread(df: DataFrame, source: DataFrame) -> DataFrame:
    """Rows that the solver passes over many times, on at least one partition per core.

    Large inputs already have more partitions than cores and are left as they are;
    the count comes from the plain ``source`` scan, which plans without running anything.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if source.rdd.getNumPartitions() < cores else df


@dataclass
class PreparedRows:
    """Labelled rows with their 26 inputs, label and class weight, plus the fitted
    dictionaries and fill values they were built with."""

    rows: DataFrame
    dictionary: DataFrame
    codes_for_null: dict[str, int]
    dictionary_rows: int
    fills: dict[str, float]
    n: int
    positives: int

    def release(self) -> None:
        self.rows.unpersist()
        self.dictionary.unpersist()


def prepare(loans: DataFrame, keep: tuple[str, ...] = ("loan_id",)) -> PreparedRows:
    """Fit dictionaries and fill values on every row of ``loans`` and build the
    inputs, label and class weight of its labelled rows."""
    train = labelled(loans)
    n, p, dictionary, fills = fitted_state(loans)
    if p == 0 or p == n:
        raise curves.MissingClassError(f"both classes are needed: {p} positives of {n} labelled rows")
    dictionary = dictionary.persist(StorageLevel.MEMORY_AND_DISK)
    codes, size = dictionary_summary(dictionary)
    built = apply_dictionary(filled_features(train, fills), dictionary, codes)
    built = with_class_weights(built, balance_ratio(n, p))
    rows = built.select(
        *keep,
        F.col(LABEL),
        is_positive(LABEL).cast("double").alias("label"),
        "weight",
        array_to_vector(F.array(*feature_slots())).alias("vec"),
    )
    # Persisted in the solver's vector form and handed to it as is, so MLlib does not
    # cache a second copy of the training rows.
    rows = spread(rows, loans).persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedRows(rows, dictionary, codes, size, fills, n, p)


def margin_expr(coefficients: list[float], intercept: float, features: str = "features") -> F.Column:
    m = F.lit(float(intercept))
    for i, c in enumerate(coefficients):
        m = m + F.lit(float(c)) * F.col(features)[i]
    return m


def score_expr(coefficients: list[float], intercept: float, features: str = "features") -> F.Column:
    """1 / (1 + exp(-(intercept + coefficients . features)))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin_expr(coefficients, intercept, features)))


@dataclass
class DefaultRiskModel:
    """Fitted state: dictionaries, fill values, coefficients, intercept and threshold."""

    dictionary: DataFrame
    codes_for_null: dict[str, int]
    dictionary_rows: int
    fills: dict[str, float]
    coefficients: list[float]
    intercept: float
    threshold: float | None = None
    iterations: int = 0
    objective_history: list[float] = field(default_factory=list)
    training_rows: int = 0
    reg_param: float = REG_PARAM
    training_auc: float | None = None
    training_best_f_measure: float | None = None

    # -------------------------------------------------------------- scoring

    def features(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` array of the 26 inputs to any loan-shaped DataFrame."""
        built = apply_dictionary(filled_features(df, self.fills), self.dictionary, self.codes_for_null)
        return built.withColumn("features", F.array(*feature_slots()))

    def score_features(self, df: DataFrame, features: str = "features") -> DataFrame:
        return df.withColumn("score", score_expr(self.coefficients, self.intercept, features))

    def predict(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """loan_id, score, prediction (score >= threshold) and any ``keep`` columns."""
        if self.threshold is None:
            raise ValueError("the model has no decision threshold")
        scored = self.score_features(self.features(df))
        return scored.select(
            "loan_id", "score",
            (F.col("score") >= F.lit(self.threshold)).cast("int").alias("prediction"),
            *keep,
        )

    def nonzero_coefficients(self) -> int:
        return sum(1 for c in self.coefficients if c != 0.0)

    def coefficient_rows(self, spark: SparkSession) -> DataFrame:
        rows = [(name, i, float(c)) for i, (name, c) in enumerate(zip(FEATURE_NAMES, self.coefficients))]
        rows.append(("intercept", -1, float(self.intercept)))
        return spark.createDataFrame(rows, "feature string, position int, coefficient double")

    # -------------------------------------------------------------- persistence

    def save(self, path: str) -> None:
        """Write the dictionaries as Parquet and the rest as one JSON record."""
        spark = self.dictionary.sparkSession
        self.dictionary.write.mode("errorifexists").parquet(f"{path}/dictionary")
        state = {
            "codes_for_null": self.codes_for_null, "dictionary_rows": self.dictionary_rows,
            "fills": self.fills, "coefficients": self.coefficients, "intercept": self.intercept,
            "threshold": self.threshold, "iterations": self.iterations,
            "objective_history": self.objective_history, "training_rows": self.training_rows,
            "reg_param": self.reg_param, "training_auc": self.training_auc,
            "training_best_f_measure": self.training_best_f_measure,
        }
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{path}/state")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DefaultRiskModel":
        state = json.loads(spark.read.text(f"{path}/state").first()[0])
        dictionary = spark.read.parquet(f"{path}/dictionary")
        return cls(dictionary=dictionary, **state)


def logistic_regression(reg_param: float = REG_PARAM, elastic_net: float = ELASTIC_NET,
                        max_iter: int = MAX_ITER) -> LogisticRegression:
    """Weighted logistic regression with intercept and standardized features, for prepared rows."""
    return LogisticRegression(
        featuresCol="vec", labelCol="label", weightCol="weight", maxIter=max_iter, regParam=reg_param,
        elasticNetParam=elastic_net, standardization=True, fitIntercept=True, family="binomial",
    )


def fit_prepared(prepared: PreparedRows, reg_param: float = REG_PARAM, elastic_net: float = ELASTIC_NET,
                 max_iter: int = MAX_ITER) -> DefaultRiskModel:
    """Fit the logistic regression on prepared rows."""
    fitted = logistic_regression(reg_param, elastic_net, max_iter).fit(prepared.rows)
    summary = fitted.summary
    return DefaultRiskModel(
        dictionary=prepared.dictionary,
        codes_for_null=prepared.codes_for_null,
        dictionary_rows=prepared.dictionary_rows,
        fills=prepared.fills,
        coefficients=[float(c) for c in fitted.coefficients.toArray()],
        intercept=float(fitted.intercept),
        iterations=int(summary.totalIterations),
        objective_history=[float(v) for v in summary.objectiveHistory],
        training_rows=prepared.n,
        reg_param=reg_param,
    )


def training_scores(model: DefaultRiskModel, prepared: PreparedRows) -> DataFrame:
    return model.score_features(prepared.rows.withColumn("features", vector_to_array("vec")))


def evaluate_training(model: DefaultRiskModel, prepared: PreparedRows) -> curves.ScoreSummary:
    """Set the best-F threshold, training AUC and best F-measure from the model's own
    scores on its training rows, all from one pass of cumulative counts."""
    summary = curves.summarize_scores(training_scores(model, prepared), "score", LABEL)
    model.threshold = summary.best_threshold
    model.training_auc = summary.auc
    model.training_best_f_measure = summary.best_f_measure
    return summary


def fit_default_model(loans: DataFrame, reg_param: float = REG_PARAM, keep_prepared: bool = False):
    """Fit on ``loans`` (dictionaries and fill values from all its rows, the solver on
    its labelled rows) and set the best-F threshold.

    Returns the model, or (model, prepared rows) when ``keep_prepared``; the caller
    then releases the prepared rows.
    """
    prepared = prepare(loans)
    model = fit_prepared(prepared, reg_param=reg_param)
    evaluate_training(model, prepared)
    if keep_prepared:
        return model, prepared
    prepared.rows.unpersist()
    return model


__all__ = [
    "CATEGORY_COLUMNS", "DefaultRiskModel", "PreparedRows", "evaluate_training", "fit_default_model",
    "fit_prepared", "prepare", "score_expr", "training_scores",
]
