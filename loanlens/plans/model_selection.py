"""Choose a default model: compare learners on loans they have not seen, and refit the best.

The default penalty of the logistic model can remove every input, which ranks loans no better than
chance. Candidates are therefore compared by cross-validation, each fold with its own dictionaries, fill
values and class weights, so nothing of a held-out loan reaches the training.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import uniform_hash
from loanlens.operators import curves
from loanlens.operators import features as feats
from loanlens.operators import model as mdl
from loanlens.session import fresh_folder
from loanlens.sources.tables import loan_records

FOLDS = 3
FOLD_SEED = 2_000_003


@dataclass(frozen=True)
class Candidate:
    """A learner with its settings; ``estimator`` makes one that fits prepared rows."""

    name: str
    learner: str
    estimator: Callable[[], Estimator]


def random_forest() -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="vec", labelCol="label", weightCol="weight", numTrees=20, maxDepth=5, seed=11)


CANDIDATES = (
    Candidate("reference", "logistic", mdl.logistic_regression),
    Candidate("weak_penalty", "logistic", lambda: mdl.logistic_regression(reg_param=0.01)),
    Candidate("forest", "random_forest", random_forest),
)


@dataclass
class FittedCandidate:
    """A fitted learner with the dictionaries and fill values that its inputs are built with."""

    name: str
    fitted: PipelineModel
    dictionary: DataFrame
    codes_for_null: dict[str, int]
    fills: dict[str, float]

    def inputs(self, loans: DataFrame) -> DataFrame:
        """``loans`` with the learner's inputs as ``vec``."""
        built = feats.apply_dictionary(feats.filled_features(loans, self.fills), self.dictionary, self.codes_for_null)
        return built.select(*loans.columns, array_to_vector(F.array(*feats.feature_slots())).alias("vec"))

    def with_score(self, inputs: DataFrame, name: str = "score") -> DataFrame:
        """``inputs`` (with ``vec``) and the default probability of each as ``name``."""
        return self.fitted.transform(inputs).select(*inputs.columns, vector_to_array("probability")[1].alias(name))

    def score(self, loans: DataFrame) -> DataFrame:
        """``loans`` with the default probability of each as ``score``."""
        return self.with_score(self.inputs(loans)).drop("vec")

    def save(self, path: str) -> None:
        spark = self.dictionary.sparkSession
        self.dictionary.write.mode("errorifexists").parquet(f"{path}/dictionary")
        self.fitted.save(f"{path}/learner")
        state = json.dumps({"name": self.name, "codes_for_null": self.codes_for_null, "fills": self.fills})
        spark.createDataFrame([(state,)], "state string").coalesce(1).write.mode("errorifexists").text(f"{path}/state")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedCandidate:
        state = json.loads(spark.read.text(f"{path}/state").first()[0])
        return cls(fitted=PipelineModel.load(f"{path}/learner"), dictionary=spark.read.parquet(f"{path}/dictionary"), **state)


def fit_candidate(candidate: Candidate, prepared: mdl.PreparedRows) -> FittedCandidate:
    fitted = PipelineModel(stages=[candidate.estimator().fit(prepared.rows)])
    return FittedCandidate(candidate.name, fitted, prepared.dictionary, prepared.codes_for_null, prepared.fills)


def fold_of(loan_id: str = "loan_id", folds: int = FOLDS) -> F.Column:
    """The fold of a loan, by a hash of its id: all records of a loan are held out together."""
    return F.floor(uniform_hash(loan_id, FOLD_SEED) * folds).cast("int")


def cross_validated_auc(loans: DataFrame, candidates: Sequence[Candidate] = CANDIDATES, folds: int = FOLDS) -> dict[str, float]:
    """Mean ROC area of each candidate over the folds, each scored by a model trained on the others.

    Folds that lack defaulted or repaid loans are left out of the mean.
    """
    folder = fresh_folder(loans.sparkSession, "model_selection")
    for fold in range(folds):
        prepared = mdl.prepare(loans.where(fold_of(folds=folds) != fold))
        try:
            fitted = [fit_candidate(candidate, prepared) for candidate in candidates]
            # The candidates of a fold share their inputs, so these are built once for all.
            scored = fitted[0].inputs(loans.where(fold_of(folds=folds) == fold)).select(mdl.LABEL, "vec")
            for i, one in enumerate(fitted):
                scored = one.with_score(scored, f"score_{i}")
            runs = [F.struct(F.lit(f"{fold} {one.name}").alias("run"), F.col(f"score_{i}").alias("score"))
                    for i, one in enumerate(fitted)]
            scored.select(mdl.LABEL, F.inline(F.array(*runs))).write.mode("append").parquet(f"{folder}/scores")
        finally:
            prepared.release()
    # One row per fold and candidate.
    areas = curves.segment_auc(loans.sparkSession.read.parquet(f"{folder}/scores"), "score", mdl.LABEL, "run").collect()
    found = {c.name: [r["auc"] for r in areas if r["run"].split(" ", 1)[1] == c.name and r["auc"] is not None] for c in candidates}
    return {name: sum(sorted(own)) / len(own) for name, own in found.items() if own}


def select_model(loans: DataFrame, model_path: str, candidates: Sequence[Candidate] = CANDIDATES) -> DataFrame:
    """Compare the candidates on the labelled rows and save the best, refitted on all of them, to ``model_path``.

    Returns candidate, learner, mean_auc, chosen. Of equal areas the smallest name is chosen.
    """
    rows = feats.labelled(loans)
    areas = cross_validated_auc(rows, candidates)
    if not areas:
        raise curves.MissingClassError("no fold holds both defaulted and repaid loans")
    best = min(areas, key=lambda name: (-areas[name], name))
    prepared = mdl.prepare(rows)
    try:
        fit_candidate(next(c for c in candidates if c.name == best), prepared).save(model_path)
    finally:
        prepared.release()
    return loans.sparkSession.createDataFrame(
        [(c.name, c.learner, areas.get(c.name), c.name == best) for c in candidates],
        "candidate string, learner string, mean_auc double, chosen boolean")


def default_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Penalties and learners compared on held-out loans; the refitted best is kept in shared storage."""
    return select_model(loan_records(spark, root), fresh_folder(spark, "selected_model"))
