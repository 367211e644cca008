"""Quality scores agree with labels that the model never saw."""

import numpy as np

from loanlens.llm import quality
from loanlens.llm.quality import HEURISTICS, document_quality, fit_label_model, fit_scorer, score_quality


def test_agrees_with_labels(spark, sf001):
    scores = {r["doc_id"]: r["keep"] for r in document_quality(spark, sf001).collect()}
    labels = spark.read.parquet(f"{sf001}/labels.parquet").collect()
    for quality in (0, 1):
        right = [scores[r["doc_id"]] == bool(quality) for r in labels if r["quality"] == quality]
        assert np.mean(right) > 0.93


def test_label_model_recovers_accuracies():
    rng = np.random.default_rng(3)
    truth = rng.random(50_000) < 0.8
    pattern = np.zeros(len(truth), np.int64)
    for j in range(len(HEURISTICS)):
        right, silent = rng.random(len(truth)) < 0.65 + 0.05 * j, rng.random(len(truth)) < 0.3
        pattern = pattern * 3 + np.where(silent, 1, np.where(right == truth, 2, 0))
    patterns, counts = np.unique(pattern, return_counts=True)
    good = fit_label_model(patterns, counts)[pattern] > 0.5
    assert (good == truth).mean() > 0.9


def test_odd_rows(spark):
    weights = fit_scorer([])
    rows = [(1, None), (None, "word"), (2, ""), (2, "a " * 100_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    assert [r["score"] for r in score_quality(docs, weights).collect()] == [0.0, 0.5, 0.0, 0.5]
    assert score_quality(docs.limit(0), weights).count() == 0


def test_no_group_fills_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_DOCUMENTS", 60)
    monkeypatch.setattr(quality, "fit_scorer", lambda rows: rows)
    blank = [None, "", " \u3000\x1f\xa0"]
    rows = [(i, blank[i % 3]) for i in range(300)] + [(i, "one text in many documents") for i in range(300, 600)]
    rows += [(i, f"text number {'x' * (i - 599)}") for i in range(600, 900)] + [(900, "one row many times")] * 300
    sample = quality.learn_quality(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert len(sample) == 60 and all(len(at) for _, at, _ in sample)
    copies = sum(np.array_equal(at, quality_features("one text in many documents")) for _, at, _ in sample)
    assert 15 < copies < 45


def quality_features(text):
    return np.flatnonzero(quality.examine([text], quality.WordTraits())[1][0])


def test_distinct_words_of_the_whole_text():
    start = " ".join(f"word{i}" for i in range(1000))
    texts = [start, start + " the same line again" * 5000, "the same line again " * 5000]
    votes = quality.examine(texts, quality.WordTraits())[0] % 3  # the last heuristic's
    assert HEURISTICS[-1][0] == "distinct" and votes.tolist() == [quality.GOOD, quality.BAD, quality.BAD]
