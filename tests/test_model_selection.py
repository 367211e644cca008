"""Cross-validated choice of the default model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.operators import curves
from loanlens.operators import model as mdl
from loanlens.plans import model_selection as selection
from loanlens.sources.tables import loan_applications, loan_records


def test_best_candidate_beats_chance_and_is_kept(spark, odd, scratch):
    loans = loan_records(spark, odd)
    rows = selection.select_model(loans, f"{scratch}/model").collect()
    areas = {r["candidate"]: r["mean_auc"] for r in rows}
    chosen = [r["candidate"] for r in rows if r["chosen"]]
    assert areas["reference"] == pytest.approx(0.5)  # its penalty removes every input
    assert chosen == [min(areas, key=lambda c: (-areas[c], c))]
    assert areas[chosen[0]] >= curves.auc_value(loans, "interest", "is_default") - 0.02

    model = selection.FittedCandidate.load(spark, f"{scratch}/model")
    assert model.name == chosen[0]
    applications = loan_applications(spark, odd)
    scores = model.score(applications)
    assert scores.columns == [*applications.columns, "score"]
    assert scores.agg(F.count_if(F.col("score").between(0, 1))).first()[0] == applications.count()


def test_held_out_loans_are_not_trained_on(spark, odd, monkeypatch):
    seen = []
    prepare = mdl.prepare
    monkeypatch.setattr(mdl, "prepare", lambda loans: seen.append(loans) or prepare(loans))
    loans = loan_records(spark, odd).where("is_default IS NOT NULL")
    areas = selection.cross_validated_auc(loans, selection.CANDIDATES[1:2])
    folds = [{r[0] for r in part.select("loan_id").distinct().collect()} for part in seen]
    everything = set().union(*folds)
    held_out = [everything - f for f in folds]
    assert sum(map(len, held_out)) == len(everything) and not held_out[0] & held_out[1]

    # The same folds again, scored by the default model.
    area = []
    for fold, training in enumerate(seen):
        model = mdl.fit_prepared(prepare(training), reg_param=0.01)
        scored = model.score_features(model.features(loans.where(selection.fold_of() == fold)))
        area.append(curves.auc_value(scored, "score", "is_default"))
    assert areas["weak_penalty"] == pytest.approx(sum(area) / 3)


def test_candidates_of_a_fold_share_the_held_out_inputs(spark, odd, monkeypatch):
    built = []
    apply = selection.feats.apply_dictionary
    monkeypatch.setattr(selection.feats, "apply_dictionary", lambda *given: built.append(given) or apply(*given))
    loans = loan_records(spark, odd).where("is_default IS NOT NULL")
    areas = selection.cross_validated_auc(loans, selection.CANDIDATES[:2])
    assert sorted(areas) == ["reference", "weak_penalty"] and len(built) == selection.FOLDS
