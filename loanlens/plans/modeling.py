"""Score evaluation, model inputs, the default-risk model and its evaluations.

Query functions take ``(spark, root)`` and read the loan tables under ``root``.
The metric queries use the interest rate as the score, which makes them
checkable without a model; the model queries apply the same metrics to the
model's own scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import is_positive, uniform_hash
from loanlens.operators import curves
from loanlens.operators import features as feats
from loanlens.operators import model as mdl
from loanlens.session import materialize
from loanlens.sources.tables import application_outcomes, loan_applications, loan_records

SCORE = "interest"
LABEL = feats.LABEL
HOLDOUT_SHARE = 0.2
HOLDOUT_SEED = 1_000_003
REGULARIZATION_PATH = (0.3, 0.21, 0.18, 0.01)

# ---------------------------------------------------------------- interest rate as a score


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC curve of interest rate as a default score."""
    return curves.roc_curve(loan_records(spark, root), SCORE, LABEL)


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve of interest rate as a default score."""
    return curves.roc_auc(loan_records(spark, root), SCORE, LABEL)


# Share of (positive, negative) pairs ranked correctly, ties counting one half.
ROC_AUC_SQL = """
WITH rows AS (
  SELECT interest AS s, is_default = 1 AS pos FROM loan_records
  WHERE is_default IS NOT NULL AND interest IS NOT NULL AND NOT isnan(interest)
), pts AS (
  SELECT s, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM rows GROUP BY s
), cum AS (
  SELECT s, p, n, sum(n) OVER (ORDER BY s ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM pts
)
SELECT sum(p * (coalesce(below, 0) + 0.5 * n)) / (sum(p) * sum(n)) AS auc,
       CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives
FROM cum
"""

ROC_CURVE_SQL = """
WITH rows AS (
  SELECT interest AS s, is_default = 1 AS pos FROM loan_records
  WHERE is_default IS NOT NULL AND interest IS NOT NULL AND NOT isnan(interest)
), pts AS (
  SELECT s, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM rows GROUP BY s
), cum AS (
  SELECT s, sum(p) OVER (ORDER BY s DESC) AS cp, sum(n) OVER (ORDER BY s DESC) AS cn,
         sum(p) OVER () AS tp, sum(n) OVER () AS tn FROM pts
)
SELECT CAST(s AS DOUBLE) AS threshold, CAST(cn AS DOUBLE) / tn AS fpr, CAST(cp AS DOUBLE) / tp AS tpr FROM cum
UNION ALL SELECT NULL, 0.0, 0.0
"""


def f_measure_curve(spark: SparkSession, root: str) -> DataFrame:
    """Class-weighted F-measure at every distinct interest rate."""
    return curves.f_measure_curve(loan_records(spark, root), SCORE, LABEL)


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The interest-rate threshold with the best class-weighted F-measure."""
    return curves.best_threshold(curves.f_measure_curve(loan_records(spark, root), SCORE, LABEL))


def binned_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under a ROC curve of at most 1,000 score bins."""
    auc = curves.binned_auc(loan_records(spark, root), SCORE, LABEL, bins=1000)
    return curves.scalar_frame(spark, "auc double", (auc,))


# Per industry: share of (positive, negative) pairs ranked correctly, ties one half.
SEGMENT_AUC_SQL = """
WITH rows AS (
  SELECT industry, interest AS s, is_default = 1 AS pos FROM loan_records
  WHERE is_default IS NOT NULL AND interest IS NOT NULL AND NOT isnan(interest)
), pts AS (
  SELECT industry, s, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n
  FROM rows GROUP BY industry, s
), cum AS (
  SELECT industry, s, p, n,
         sum(n) OVER (PARTITION BY industry ORDER BY s ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
  FROM pts
)
SELECT industry, CAST(sum(p) + sum(n) AS BIGINT) AS loans, CAST(sum(p) AS BIGINT) AS defaults,
       CASE WHEN sum(p) > 0 AND sum(n) > 0
            THEN sum(p * (coalesce(below, 0) + 0.5 * n)) / (CAST(sum(p) AS DOUBLE) * sum(n)) END AS auc
FROM cum GROUP BY industry
"""


def segment_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area of interest rate within each industry."""
    return curves.segment_auc(loan_records(spark, root), SCORE, LABEL, "industry")


# ---------------------------------------------------------------- model inputs


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered codes for the four categorical model inputs."""
    return feats.category_index(loan_records(spark, root))


CATEGORY_INDEX_SQL = """
WITH pairs AS (
  SELECT 'work_type' AS column_name, work_type AS value FROM loan_records
  UNION ALL SELECT 'class', class FROM loan_records
  UNION ALL SELECT 'employer_type', employer_type FROM loan_records
  UNION ALL SELECT 'industry', industry FROM loan_records
), counts AS (
  SELECT column_name, value, count(*) AS loans FROM pairs GROUP BY column_name, value
)
SELECT column_name, value, loans,
       CAST(CASE WHEN value IS NULL
                 THEN (SELECT count(*) FROM counts c2 WHERE c2.column_name = counts.column_name
                       AND c2.value IS NOT NULL)
                 ELSE row_number() OVER (PARTITION BY column_name, value IS NULL
                                         ORDER BY loans DESC, value ASC) - 1 END AS INTEGER) AS code
FROM counts
"""


def mode_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill values; fails when a column has no usable value at all."""
    modes = materialize(feats.mode_impute(loan_records(spark, root)))
    feats.fills_from_modes(modes)
    return modes


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class-balancing weight of every labelled loan record."""
    return feats.class_weights(loan_records(spark, root))


CLASS_WEIGHTS_SQL = """
WITH l AS (SELECT loan_id, is_default FROM loan_records WHERE is_default IS NOT NULL),
r AS (SELECT CAST(count(*) - count(*) FILTER (WHERE is_default = 1) AS DOUBLE) / count(*) AS r FROM l)
SELECT loan_id, is_default, CASE WHEN is_default = 1 THEN r.r ELSE 1.0 - r.r END AS weight FROM l, r
"""


def feature_vector(spark: SparkSession, root: str) -> DataFrame:
    """The 26 inputs of each labelled row, with codes and fill values fitted on all rows."""
    loans = loan_records(spark, root)
    train = feats.labelled(loans)
    _, _, dictionary, fills = feats.fitted_state(loans)
    dictionary = materialize(dictionary)  # read once for each category column
    codes, _ = feats.dictionary_summary(dictionary)
    built = feats.apply_dictionary(feats.filled_features(train, fills), dictionary, codes)
    return built.select("loan_id", LABEL, F.array(*feats.feature_slots()).alias("features"))


def undersample_majority(spark: SparkSession, root: str) -> DataFrame:
    """All minority-class rows and an id-hashed share of the majority."""
    return feats.undersample_majority(loan_records(spark, root))


def feature_class_separation(spark: SparkSession, root: str) -> DataFrame:
    """Class-mean gap in standard deviations per model input, in one aggregation."""
    rows = feats.labelled(loan_records(spark, root))
    positive = is_positive(LABEL)
    aggs, names = [], []
    for i, c in enumerate(feats.FILLED_COLUMNS):
        v = feats.filled_source(c)
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [
            F.count_if(ok).alias(f"n{i}"),
            F.avg(F.when(ok & positive, v)).alias(f"d{i}"),
            F.avg(F.when(ok & ~positive, v)).alias(f"o{i}"),
            F.stddev_samp(F.when(ok, v)).alias(f"s{i}"),
        ]
        names.append(c)
    one = rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"d{i}").alias("mean_default"),
            F.col(f"o{i}").alias("mean_other"), F.col(f"s{i}").alias("stddev"),
        )
        for i, c in enumerate(names)
    ]
    flat = one.select(F.inline(F.array(*structs)))
    gap = F.when(F.col("stddev") != 0, (F.col("mean_default") - F.col("mean_other")) / F.col("stddev"))
    return flat.withColumn("gap", gap)


# ---------------------------------------------------------------- the model


def default_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the class-weighted default-risk model."""
    model = mdl.fit_default_model(loan_records(spark, root))
    return model.coefficient_rows(spark)


def objective_history(spark: SparkSession, root: str) -> DataFrame:
    """Training loss of the default-risk model per solver iteration."""
    model = mdl.fit_default_model(loan_records(spark, root))
    rows = [(i, float(v)) for i, v in enumerate(model.objective_history)]
    return spark.createDataFrame(rows, "iteration int, loss double")


def training_report(model: mdl.DefaultRiskModel, prepared: mdl.PreparedRows) -> tuple:
    """(AUC, best F-measure, its threshold) of the model's scores on its training rows."""
    if model.training_auc is None:
        mdl.evaluate_training(model, prepared)
    return model.training_auc, model.training_best_f_measure, model.threshold


def model_training_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, iterations, non-zero coefficients, AUC and best F-measure of the training fit."""
    model, prepared = mdl.fit_default_model(loan_records(spark, root), keep_prepared=True)
    try:
        auc, f, t = training_report(model, prepared)
    finally:
        prepared.release()
    return spark.createDataFrame(
        [(model.training_rows, model.iterations, model.nonzero_coefficients(), auc, f, t)],
        "training_rows long, iterations int, nonzero_coefficients int, auc double, best_f_measure double, "
        "best_threshold double",
    )


def model_threshold_report(spark: SparkSession, root: str) -> DataFrame:
    """ROC point and F-measure at every threshold of the model's scores on its training rows."""
    model, prepared = mdl.fit_default_model(loan_records(spark, root), keep_prepared=True)
    try:
        return curves.threshold_report(mdl.training_scores(model, prepared), "score", LABEL)
    finally:
        prepared.release()


def regularization_path(spark: SparkSession, root: str, reg_params=REGULARIZATION_PATH) -> DataFrame:
    """Refit at each penalty on the same prepared rows (prepared once, persisted)."""
    prepared = mdl.prepare(loan_records(spark, root))
    out = []
    try:
        for reg in reg_params:
            model = mdl.fit_prepared(prepared, reg_param=reg)
            auc, f, _ = training_report(model, prepared)
            out.append((float(reg), model.nonzero_coefficients(), auc, f))
    finally:
        prepared.release()
    return spark.createDataFrame(
        out, "reg_param double, nonzero_coefficients int, training_auc double, best_f_measure double"
    )


def fitted_model(spark: SparkSession, root: str) -> mdl.DefaultRiskModel:
    """The default-risk model fitted on the loan records under ``root``."""
    return mdl.fit_default_model(loan_records(spark, root))


def default_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score and prediction of every loan application from the model fitted on loan records."""
    model = fitted_model(spark, root)
    return model.predict(loan_applications(spark, root))


def holdout_split(loans: DataFrame, share: float = HOLDOUT_SHARE, seed: int = HOLDOUT_SEED):
    """(training rows, held-out rows): a loan goes wholly to one side by a hash of its id."""
    held = uniform_hash("loan_id", seed) < F.lit(share)
    rows = feats.labelled(loans)
    return rows.where(~held), rows.where(held)


def confusion(scored: DataFrame, label: str) -> DataFrame:
    """scored, tp, fp, tn, fn and accuracy of ``prediction`` against ``label``."""
    pos, pred = is_positive(label), F.col("prediction") == 1
    agg = scored.agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"),
    )
    return agg.withColumn(
        "accuracy", F.when(F.col("scored") > 0, (F.col("tp") + F.col("tn")) / F.col("scored"))
    )


def holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, accuracy and AUC on loans held out from training."""
    training, held_out = holdout_split(loan_records(spark, root))
    model = mdl.fit_default_model(training)
    scored = model.predict(held_out, keep=(LABEL,))
    counts = confusion(scored, LABEL).first()
    auc = curves.auc_value(scored, "score", LABEL)
    return spark.createDataFrame(
        [(model.training_rows, counts["scored"], counts["tp"], counts["fp"], counts["tn"], counts["fn"],
          counts["accuracy"], auc)],
        "training_rows long, held_out_rows long, tp long, fp long, tn long, fn long, accuracy double, auc double",
    )


# ---------------------------------------------------------------- outcomes of applications


def outcome_state(reports: DataFrame) -> DataFrame:
    """Per loan: the latest report (label 1 wins at equal times) and the number of reports."""
    return reports.groupBy("loan_id").agg(
        F.max(F.struct("observed_at", "is_default")).alias("_latest"), F.count(F.lit(1)).alias("reports")
    ).select("loan_id", F.col("_latest.is_default").alias("is_default"),
             F.col("_latest.observed_at").alias("observed_at"), "reports")


def merge_outcome_states(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: a later report replaces an earlier one; report counts add up."""
    both = current.select("loan_id", "is_default", "observed_at", "reports").unionByName(
        incoming.select("loan_id", "is_default", "observed_at", "reports")
    )
    return both.groupBy("loan_id").agg(
        F.max(F.struct("observed_at", "is_default")).alias("_latest"), F.sum("reports").alias("reports")
    ).select("loan_id", F.col("_latest.is_default").alias("is_default"),
             F.col("_latest.observed_at").alias("observed_at"), F.col("reports").cast("long").alias("reports"))


def current_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The latest reported outcome per application loan."""
    return outcome_state(application_outcomes(spark, root))


CURRENT_OUTCOMES_SQL = """
SELECT loan_id, CAST(max(is_default) FILTER (WHERE observed_at = latest) AS INTEGER) AS is_default,
       latest AS observed_at, reports
FROM (SELECT loan_id, is_default, observed_at, max(observed_at) OVER (PARTITION BY loan_id) AS latest,
             count(*) OVER (PARTITION BY loan_id) AS reports FROM application_outcomes) AS t
GROUP BY loan_id, latest, reports
"""


def application_outcome_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Application predictions checked against outcomes reported later."""
    predictions = default_scoring(spark, root)
    truth = current_outcomes(spark, root).select("loan_id", F.col("is_default").alias("outcome"))
    joined = predictions.join(truth, "loan_id", "inner")
    counts = confusion(joined, "outcome").first()
    auc = curves.auc_value(joined, "score", "outcome")
    return spark.createDataFrame(
        [(counts["scored"], counts["tp"], counts["fp"], counts["tn"], counts["fn"], counts["accuracy"], auc)],
        "scored long, tp long, fp long, tn long, fn long, accuracy double, auc double",
    )


def application_risk_by_industry(spark: SparkSession, root: str) -> DataFrame:
    """Predicted default share and mean score of applications per industry."""
    model = fitted_model(spark, root)
    scored = model.predict(loan_applications(spark, root), keep=("industry",))
    agg = scored.groupBy("industry").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("prediction") == 1).alias("predicted_defaults"),
        F.avg("score").alias("mean_score"),
    )
    return agg.select(
        "industry", "applications", "predicted_defaults",
        (F.col("predicted_defaults") / F.col("applications")).alias("predicted_share"), "mean_score",
    )


def filled_value_sql(column: str) -> str:
    if column == feats.TENURE_NUMBER:
        return "TRY_CAST(NULLIF(regexp_extract(work_year, '[0-9]+', 0), '') AS DOUBLE)"
    return f"CAST({column} AS DOUBLE)"


# Most frequent 32-bit-rounded value per model input (ties to the smallest), and missing counts.
MODE_IMPUTE_SQL = (
    "WITH pairs AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(CAST({filled_value_sql(c)} AS FLOAT) AS DOUBLE) AS v FROM loan_records"
        for c in feats.FILLED_COLUMNS
    )
    + """
), counts AS (
  SELECT column_name, v, count(*) AS n, v IS NULL OR isnan(v) AS gap FROM pairs GROUP BY column_name, v
), ranked AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v ASC) AS k
  FROM counts WHERE NOT gap
)
SELECT c.column_name, r.v AS fill_value, CAST(coalesce(sum(c.n) FILTER (WHERE c.gap), 0) AS BIGINT) AS missing
FROM counts c LEFT JOIN ranked r ON c.column_name = r.column_name AND r.k = 1
GROUP BY c.column_name, r.v
"""
)

# Class-mean gap per model input, in double precision and unfilled, over labelled rows.
FEATURE_CLASS_SEPARATION_SQL = (
    "WITH pairs AS (\n"
    + "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {filled_value_sql(c)} AS v, is_default = 1 AS pos "
        "FROM loan_records WHERE is_default IS NOT NULL"
        for c in feats.FILLED_COLUMNS
    )
    + """
), used AS (SELECT * FROM pairs WHERE v IS NOT NULL AND NOT isnan(v))
SELECT column_name, n, mean_default, mean_other, stddev,
       CASE WHEN stddev <> 0 THEN (mean_default - mean_other) / stddev END AS gap
FROM (SELECT column_name, count(*) AS n, avg(v) FILTER (WHERE pos) AS mean_default,
             avg(v) FILTER (WHERE NOT pos) AS mean_other, stddev_samp(v) AS stddev
      FROM used GROUP BY column_name) AS s
"""
)


def _slot_sql(name: str) -> str:
    if name.endswith("_index"):
        column = name[: -len("_index")]
        return (f"CAST(coalesce((SELECT code FROM codes WHERE column_name = '{column}' AND value = l.{column}), "
                f"(SELECT c FROM null_codes WHERE column_name = '{column}')) AS DOUBLE)")
    source = filled_value_sql(name).replace("work_year", "l.work_year") if name == feats.TENURE_NUMBER \
        else f"CAST(l.{name} AS DOUBLE)"
    value = f"CAST(CAST({source} AS FLOAT) AS DOUBLE)"
    return (f"CASE WHEN {value} IS NULL OR isnan({value}) "
            f"THEN (SELECT fill_value FROM fills WHERE column_name = '{name}') ELSE {value} END")


# The 26 inputs of each labelled row, with codes and fill values fitted on all rows.
FEATURE_VECTOR_SQL = (
    f"WITH codes AS ({CATEGORY_INDEX_SQL}), fills AS ({MODE_IMPUTE_SQL}),\n"
    "null_codes AS (SELECT column_name, count(*) FILTER (WHERE value IS NOT NULL) AS c FROM codes GROUP BY 1)\n"
    "SELECT l.loan_id, l.is_default, [\n  "
    + ",\n  ".join(_slot_sql(n) for n in feats.FEATURE_NAMES)
    + "\n] AS features\nFROM loan_records l WHERE l.is_default IS NOT NULL\n"
)
