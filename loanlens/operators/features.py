"""Model inputs: category dictionaries, mode fill values, class weights and the feature vector.

All fitting is aggregation on the executors. What reaches the driver is fitted
state of bounded size: one fill value per numeric column and two class counts.
Category dictionaries stay DataFrames and are applied with joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import first_digit_run, float32, is_missing, is_positive, uniform_hash
from loanlens.operators.ordering import positions
from loanlens.session import materialize

# The model's numeric inputs, in vector order.
NUMERIC_FEATURES = (
    "total_loan", "year_of_loan", "interest", "monthly_payment", "house_exist", "house_loan_status",
    "marriage", "offsprings", "use", "region", "debt_loan_ratio", "del_in_18month", "scoring_low",
    "recircle_b", "recircle_u", "f0", "f1", "f2", "f3", "f4", "f5",
)
# Categorical inputs, replaced by their dictionary codes.
CATEGORY_COLUMNS = ("work_type", "class", "employer_type", "industry")
TENURE_NUMBER = "work_year_number"
# Columns that get a mode fill value: the numeric inputs and the tenure number.
FILLED_COLUMNS = NUMERIC_FEATURES + (TENURE_NUMBER,)
# The 26 slots of the feature vector, in order.
FEATURE_NAMES = NUMERIC_FEATURES + tuple(f"{c}_index" for c in CATEGORY_COLUMNS) + (TENURE_NUMBER,)

LABEL = "is_default"
# Each column's most frequent values, up to this many, are broadcast. Only rows with a rarer value
# are shuffled, and no rare value is a hot key.
FREQUENT_VALUES = 10_000


class NoValueError(ValueError):
    """A column to be filled has no usable value."""


def labelled(loans: DataFrame) -> DataFrame:
    return loans.where(F.col(LABEL).isNotNull())


def tenure_number(c: str = "work_year") -> F.Column:
    return first_digit_run(c).try_cast("double")


def filled_source(name: str) -> F.Column:
    """The raw value of a fill column, in double precision."""
    return tenure_number() if name == TENURE_NUMBER else F.col(name).cast("double")


# ---------------------------------------------------------------- category dictionaries


def category_counts(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """column_name, value, loans for every value (null included) of each column, in one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("loans"))


def category_index(df: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """column_name, value, loans, code: codes 0.. by loans descending, then value in
    code-point order; null gets the number of non-null values of its column."""
    # One row per distinct value, read by the three branches below: computed once.
    return index_counts(materialize(category_counts(df, columns)))


def index_counts(counts: DataFrame) -> DataFrame:
    """Dictionary codes from materialized (column_name, value, loans) counts."""
    present = counts.where(F.col("value").isNotNull())
    coded = positions(present, "loans", descending=True, tiebreak=[F.asc("value")], groups=["column_name"],
                      materialized=True)
    coded = coded.select("column_name", "value", "loans", (F.col("position") - 1).cast("int").alias("code"))
    sizes = present.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("code"))
    nulls = counts.where(F.col("value").isNull()).join(sizes, "column_name", "left").select(
        "column_name", "value", "loans", F.coalesce("code", F.lit(0)).cast("int").alias("code")
    )
    return coded.unionByName(nulls)


def dictionary_summary(dictionary: DataFrame, columns=CATEGORY_COLUMNS) -> tuple[dict[str, int], int]:
    """(code of null and unseen values per column, total dictionary entries), in one pass.

    A column's null code is its number of non-null values.
    """
    rows = dictionary.groupBy("column_name").agg(
        F.count("value").alias("present"), F.count(F.lit(1)).alias("entries")
    ).collect()
    sizes = {r["column_name"]: int(r["present"]) for r in rows}
    return {c: sizes.get(c, 0) for c in columns}, sum(int(r["entries"]) for r in rows)


def apply_dictionary(df: DataFrame, dictionary: DataFrame, codes_for_null: dict[str, int],
                     columns=CATEGORY_COLUMNS) -> DataFrame:
    """Add ``<column>_index`` codes by joining each column with its dictionary.

    Codes follow the frequency, so a column's first FREQUENT_VALUES codes are its most frequent
    values; ``codes_for_null`` says how many values each column has.
    """
    out = df
    for c in columns:
        entries = dictionary.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}")
        ).where(F.col(f"_v_{c}").isNotNull())
        frequent = F.broadcast(entries.where(F.col(f"_code_{c}") < FREQUENT_VALUES))
        rows, value = out, F.col(c).cast("string")
        out = rows.join(frequent, value == F.col(f"_v_{c}"), "left")
        if codes_for_null[c] > FREQUENT_VALUES:
            is_rare = F.col(f"_code_{c}").isNull() & F.col(c).isNotNull()
            rare = out.where(is_rare).select(*rows.columns).join(
                entries.where(F.col(f"_code_{c}") >= FREQUENT_VALUES), value == F.col(f"_v_{c}"), "left")
            out = out.where(~is_rare).unionByName(rare)
        out = out.withColumn(
            f"{c}_index", F.coalesce(F.col(f"_code_{c}"), F.lit(codes_for_null[c])).cast("double")
        ).drop(f"_v_{c}", f"_code_{c}")
    return out


# ---------------------------------------------------------------- mode fill values


def mode_impute(df: DataFrame, columns=FILLED_COLUMNS) -> DataFrame:
    """column_name, fill_value, missing: the most frequent 32-bit-rounded value of each
    column (ties to the smallest) and the count of null or NaN values.

    One scan fans each row out to (column, value) pairs; the per-value counts
    combine map-side, so no task holds more than its share of distinct values.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), float32(filled_source(c)).alias("value")) for c in columns])
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return modes_of_counts(counts)


def modes_of_counts(counts: DataFrame) -> DataFrame:
    """column_name, fill_value, missing from (column_name, value, n) value counts."""
    missing = is_missing("value")
    best = F.max(F.when(~missing, F.struct(F.col("n").alias("n"), (-F.col("value")).alias("neg"))))
    agg = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("missing"), best.alias("best")
    )
    return agg.select("column_name", (-F.col("best.neg")).alias("fill_value"), "missing")


def fit_fill_values(df: DataFrame, columns=FILLED_COLUMNS) -> dict[str, float]:
    return fills_from_modes(mode_impute(df, columns), columns)


def fills_from_modes(modes: DataFrame, columns=FILLED_COLUMNS) -> dict[str, float]:
    """The fill values as numbers; fails when a column has no usable value."""
    rows = {r["column_name"]: r["fill_value"] for r in modes.collect()}
    empty = [c for c in columns if rows.get(c) is None]
    if empty:
        raise NoValueError(f"no value to fill with in column(s) {', '.join(empty)}")
    return {c: float(rows[c]) for c in columns}


# ---------------------------------------------------------------- all fitted state in one scan

_LABEL_KEY = "__label__"


def fitting_counts(df: DataFrame) -> DataFrame:
    """column_name, text, num, n: value counts of the category columns (text), the
    32-bit-rounded fill columns (num) and the label, from a single scan.

    The result has one row per distinct value, bounded by the columns' value
    domains rather than by the number of rows.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"),
                      F.lit(None).cast("double").alias("num")) for c in CATEGORY_COLUMNS]
    pairs += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"),
                       float32(filled_source(c)).alias("num")) for c in FILLED_COLUMNS]
    pairs.append(F.struct(F.lit(_LABEL_KEY).alias("column_name"), F.col(LABEL).cast("string").alias("text"),
                          F.lit(None).cast("double").alias("num")))
    return df.select(F.inline(F.array(*pairs))).groupBy("column_name", "text", "num").agg(
        F.count(F.lit(1)).alias("n")
    )


def fitted_state(df: DataFrame):
    """(labelled rows, positives, dictionary, fill values) of ``df``, in one scan.

    Dictionaries and fill values count every row; the class counts count the
    labelled ones."""
    counts = materialize(fitting_counts(df))
    labels = counts.where(F.col("column_name") == _LABEL_KEY).agg(
        F.sum(F.when(F.col("text").isNotNull(), F.col("n"))).alias("n"),
        F.sum(F.when(F.col("text") == "1", F.col("n"))).alias("p"),
    ).first()
    n, p = int(labels["n"] or 0), int(labels["p"] or 0)
    categories = counts.where(F.col("column_name").isin(*CATEGORY_COLUMNS)).select(
        "column_name", F.col("text").alias("value"), F.col("n").alias("loans")
    )
    dictionary = index_counts(categories)
    numbers = counts.where(F.col("column_name").isin(*FILLED_COLUMNS)).select(
        "column_name", F.col("num").alias("value"), "n"
    )
    fills = fills_from_modes(modes_of_counts(numbers))
    return n, p, dictionary, fills


# ---------------------------------------------------------------- class weights


def class_counts(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(labelled rows, rows with label 1)."""
    row = df.agg(F.count(label).alias("n"), F.count_if(is_positive(label)).alias("p")).first()
    return int(row["n"]), int(row["p"])


def balance_ratio(n: int, p: int) -> float | None:
    """r = (n - p) / n: the weight of a positive; negatives weigh 1 - r."""
    return (n - p) / n if n else None


def with_class_weights(df: DataFrame, ratio: float | None, label: str = LABEL, name: str = "weight") -> DataFrame:
    r = F.lit(ratio).cast("double")
    return df.withColumn(
        name, F.when(is_positive(label), r).when(F.col(label).isNotNull(), F.lit(1.0) - r)
    )


def class_weights(loans: DataFrame, label: str = LABEL) -> DataFrame:
    """loan_id, is_default, weight for every labelled row."""
    rows = labelled(loans)
    n, p = class_counts(rows, label)
    return with_class_weights(rows, balance_ratio(n, p), label).select("loan_id", label, "weight")


# ---------------------------------------------------------------- feature vector


def filled_features(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Add the filled, 32-bit-rounded numeric inputs and the tenure number as doubles."""
    cols = {}
    for c in FILLED_COLUMNS:
        v = float32(filled_source(c))
        cols[f"_x_{c}"] = F.when(is_missing(v), F.lit(fills[c])).otherwise(v)
    return df.withColumns(cols)


def feature_slots() -> list[F.Column]:
    """The 26 feature columns in vector order (after filled_features and apply_dictionary)."""
    slots = []
    for name in FEATURE_NAMES:
        slots.append(F.col(name) if name.endswith("_index") else F.col(f"_x_{name}"))
    return slots


def undersample_majority(loans: DataFrame, seed: int = 7477, label: str = LABEL) -> DataFrame:
    """Every minority-class row plus majority rows whose loan_id hash falls under m / M.

    The choice depends on loan_id alone, so all rows of a loan go together and
    reruns or other partitionings keep the same rows.
    """
    rows = labelled(loans)
    n, p = class_counts(rows, label)
    negatives = n - p
    minority_is_positive = p <= negatives
    m, big_m = (p, negatives) if minority_is_positive else (negatives, p)
    rate = m / big_m if big_m else 0.0
    positive = is_positive(label)
    in_minority = positive if minority_is_positive else ~positive
    kept = rows.where(in_minority | (uniform_hash("loan_id", seed) < F.lit(rate)))
    return kept.select("loan_id", "received_at", label)
