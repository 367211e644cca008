"""Score text quality without hand-made labels.

Simple heuristics vote good, bad or nothing on every document. Expectation-maximisation estimates how
each heuristic votes on good and on bad text from the way the votes coincide over the whole
corpus. The resulting probabilities train a linear scorer on hashed word features, which then
rates every document, also where the heuristics are silent.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import Numbering, documents, map_batches, slices

FEATURES = 4096
# Documents that the scorer learns from, at most this many; the vote counts cover all.
TRAINING_DOCUMENTS = 10_000
# Finds the first character of a word, with blanks as in str.split.
WORD_START = r"(?U)[^\s\x1c-\x1f]"
# Distinct words are counted in runs of this many words, which keeps texts of any length comparable.
RUN = 1000
BAD, SILENT, GOOD = 0, 1, 2

SCORES_SCHEMA = "doc_id long, score double, keep boolean"

# Each heuristic: the measure, below which value it votes bad or good, above which the opposite.
# (measure, bad beyond, good within, whether large values are bad)
HEURISTICS = (
    ("symbols", 0.10, 0.03, True),     # words with a character that prose does not use
    ("repeats", 0.10, 0.03, True),     # words equal to the word before
    ("plain", 0.60, 0.85, False),      # words of letters, with at most one mark at their end
    ("marks", 0.20, 0.08, True),       # words without any letter
    ("length", 12.0, 9.0, True),       # mean characters per word
    ("distinct", 0.10, 0.30, False),   # distinct words within each RUN words, among all
)
SYMBOL = re.compile(r"[#$%&*|<>{}\[\]\\^~=@_+]")
PLAIN = re.compile(r"[\"'(]?[^\W\d_]+(?:['’-][^\W\d_]+)*[.,;:!?\"')]?")


class WordTraits:
    """Traits of distinct words, worked out once per task; emptied when ``limit`` words are held."""

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self._clear()

    def _clear(self) -> None:
        self.numbers = Numbering()
        self.traits = np.empty((0, 6), np.int32)

    @staticmethod
    def _traits(word: str) -> tuple[int, ...]:
        shape = "".join("a" if c.isalpha() else "0" if c.isdigit() else c for c in word[:40])
        shape = re.sub(r"(.)\1+", r"\1", shape)
        half = FEATURES // 2
        return (bool(SYMBOL.search(word)), PLAIN.fullmatch(word) is not None, not any(map(str.isalpha, word)), len(word),
                zlib.crc32(word.lower().encode("utf-8", "replace")) % half,
                half + 1 + zlib.crc32(shape.encode("utf-8", "replace")) % (half - 1))

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(number of each word, traits of each word)."""
        if len(self.numbers) > self.limit:
            self._clear()
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = list(self.numbers)[len(self.traits):]
        if new:
            self.traits = np.concatenate([self.traits, np.array([self._traits(w) for w in new], np.int32)])
        return at, self.traits[at]


def examine(texts: list[str], traits: WordTraits) -> tuple[np.ndarray, np.ndarray]:
    """(vote pattern, hashed features) of each text. Without words, all are silent and the features 0."""
    lists = [t.split() for t in texts]
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    owner = np.repeat(np.arange(len(texts)), sizes)
    numbers, found = traits([w for ws in lists for w in ws])
    same = np.zeros(len(owner), bool)
    same[1:] = (numbers[1:] == numbers[:-1]) & (owner[1:] == owner[:-1])
    total = np.maximum(sizes, 1)

    def share(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, minlength=len(texts)) / total

    measures = {
        "symbols": share(found[:, 0]), "plain": share(found[:, 1]), "marks": share(found[:, 2]), "length": share(found[:, 3]),
        "repeats": share(same),
        "distinct": np.array([sum(len(set(ws[k:k + RUN])) for k in range(0, len(ws), RUN)) for ws in lists]) / total,
    }
    pattern = np.zeros(len(texts), np.int64)
    for name, bad, good, high in HEURISTICS:
        value = measures[name]
        vote = np.where(value > bad, BAD, np.where(value <= good, GOOD, SILENT)) if high else np.where(
            value < bad, BAD, np.where(value >= good, GOOD, SILENT))
        pattern = pattern * 3 + np.where(sizes > 0, vote, SILENT)

    counts = np.bincount(np.concatenate([owner * FEATURES + found[:, 4], owner * FEATURES + found[:, 5],
                                         owner[same] * FEATURES + FEATURES // 2]), minlength=len(texts) * FEATURES)
    features = np.sqrt(counts.reshape(len(texts), FEATURES) / total[:, None]).astype(np.float32)
    return pattern, features


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document is good, for each possible vote pattern.

    ``patterns`` and ``counts`` say how often each pattern occurs. The votes are taken to be
    independent given the quality. To start with, each bad vote counts strongly: a document may
    fail in one way and be fine in all others.
    """
    m = len(HEURISTICS)
    every = np.arange(3 ** m)
    votes = every[:, None] // 3 ** np.arange(m - 1, -1, -1) % 3
    weight = np.bincount(patterns, counts, minlength=3 ** m)
    good = 0.95 * 0.25 ** (votes == BAD).sum(axis=1)
    if not weight.sum():
        return good
    for _ in range(rounds):
        logs = []
        for p in (1 - good, good):
            own = weight * p
            chance = np.array([np.bincount(votes[:, j], own, minlength=3) + 0.5 for j in range(m)])
            chance /= chance.sum(axis=1, keepdims=True)
            logs.append(np.log(own.sum() + 1) + np.log(chance[np.arange(m), votes]).sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return good


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        for a, b in slices([len(t) for t in texts], 1_000_000):
            # Few enough rows that their features fit in memory.
            for c in range(a, b, 1000):
                yield batch.slice(c, min(b, c + 1000) - c), texts[c:min(b, c + 1000)]


def learn_quality(docs: DataFrame) -> np.ndarray:
    """Weights of the linear scorer (the last one is the constant), learned from ``docs`` (doc_id, text).

    Texts without words teach nothing. The scorer learns from the TRAINING_DOCUMENTS rows with the
    smallest hashes of id and text, where equal rows count as one.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits, counts = WordTraits(), np.zeros(3 ** len(HEURISTICS), np.int64)
        for _, texts in _texts(batches, 0):
            counts += np.bincount(examine(texts, traits)[0], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pattern": seen, "n": counts[seen]})

    docs = docs.where(F.col("text").rlike(WORD_START))
    texts = docs.select("text")
    # At most one row per pattern reaches the driver.
    votes = map_batches(texts, vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    patterns, counts = (np.array([r[k] for r in votes], np.int64) for k in (0, 1))
    good = fit_label_model(patterns, counts)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = WordTraits()
        for part, texts in _texts(batches, 1):
            pattern, features = examine(texts, traits)
            at = [np.flatnonzero(f) for f in features]
            yield pa.RecordBatch.from_pydict({
                "hash": part.column(0), "target": pa.array(good[pattern]), "at": pa.array([a.astype(np.int16).tobytes() for a in at], pa.binary()),
                "value": pa.array([f[a].tobytes() for f, a in zip(features, at)], pa.binary())})

    hashed = docs.select(F.xxhash64("doc_id", "text").alias("hash"), "text")
    smallest = hashed.select("hash").distinct().orderBy("hash").limit(TRAINING_DOCUMENTS).collect()
    chosen = hashed.where(F.col("hash") <= (smallest[-1]["hash"] if smallest else None))
    rows = map_batches(chosen, sample, "hash long, target double, at binary, value binary").dropDuplicates(["hash"]).collect()
    rows.sort(key=lambda r: r["hash"])
    return fit_scorer([(r["target"], np.frombuffer(r["at"], np.int16), np.frombuffer(r["value"], np.float32)) for r in rows])


def fit_scorer(rows: list[tuple[float, np.ndarray, np.ndarray]], rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on sparse rows (target from 0 to 1, feature numbers, values), both classes weighing alike."""
    weights = np.zeros(FEATURES + 1)
    if not rows:
        return weights
    target = np.array([r[0] for r in rows])
    owner = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    at, value = np.concatenate([r[1] for r in rows]).astype(np.int64), np.concatenate([r[2] for r in rows]).astype(float)
    balance = target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        score = np.bincount(owner, weights[at] * value, minlength=len(rows)) + weights[-1]
        error = balance * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target)
        step = np.append(np.bincount(at, error[owner] * value, minlength=FEATURES), error.sum())
        step[:-1] += penalty * weights[:-1]
        speed = 0.9 * speed - step
        weights = weights + speed
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Quality of every row of ``docs`` (doc_id, text) from 0 to 1, and whether to keep it (0.5 or more).

    A text without words, or null, scores 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits = WordTraits()
        for part, texts in _texts(batches, 1):
            features = examine(texts, traits)[1]
            score = 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -50, 50)))
            score = np.where(features.any(axis=1), score, 0.0)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score), pa.array(score >= 0.5)], names=["doc_id", "score", "keep"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, SCORES_SCHEMA)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Learn from all documents' votes and score every document."""
    docs = documents(spark, root)
    return score_quality(docs, learn_quality(docs))
