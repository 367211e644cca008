"""Identify languages with hyperdimensional profiles.

Every letter of every script has its own random vector of +1 and -1. A trigram's vector binds its
letters: the first rotated by two places, the second by one, multiplied element by element. The sum of a
text's trigram vectors is its profile, the sum over all training texts of a language is the prototype,
and a text belongs to the prototype with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import documents, map_batches, slices

# One dimension for each bit of a 64-byte digest.
DIMENSIONS = 512
# A letter's number: 0 is everything that is no letter, 1 to 26 are a-z, the others follow by code point.
# Trigrams of numbers below PLAIN are counted in a table, the others one by one.
PLAIN = 27
PLAIN_GRAMS = PLAIN ** 3
LETTER_BITS = 21
UNDETERMINED = "und"
# Texts per matrix product, and trigrams with other letters per matrix product: bounds their tables.
ROWS, OTHER_GRAMS = 64, 4096

# Unrelated texts have cosines of about 0.04. A long text must resemble its language at least this much;
# short ones hold few trigrams, so that the least score falls with the length: half of it at HALF_CHARS.
LEAST_SCORE, HALF_CHARS = 0.2, 200

PREDICTED_SCHEMA = "doc_id long, held_out boolean, lang_pred string, score double"


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The random vector of each letter number, the same in every task."""
    digests = b"".join(blake2b(int(n).to_bytes(4, "little")).digest() for n in letters)
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, DIMENSIONS)
    return bits.astype(np.int8) * 2 - 1


def gram_vectors(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """The bound vectors of trigrams, given the numbers of their letters."""
    letters, at = np.unique(np.concatenate([first, second, third]), return_inverse=True)
    vectors = letter_vectors(letters)
    at = at.reshape(3, -1)
    bound = np.roll(vectors, 2, axis=1)[at[0]]
    bound *= np.roll(vectors, 1, axis=1)[at[1]]
    bound *= vectors[at[2]]
    return bound.astype(np.float32)


def plain_vectors() -> np.ndarray:
    """The vectors of all trigrams of a-z and gaps; the trigram of three gaps has none.

    The table is large and quickly made: each task makes its own, so a worker is rid of it afterwards.
    """
    grams = np.arange(PLAIN_GRAMS)
    vectors = gram_vectors(grams // PLAIN ** 2, grams // PLAIN % PLAIN, grams % PLAIN)
    vectors[0] = 0
    return vectors


def gram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigrams of each text, letters in lower case, runs of other characters as one gap.

    Returns the counts of plain trigrams by text, and the text and the packed letters of each other trigram.
    """
    texts = [t.lower() for t in texts]
    flat = "  ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(flat, np.uint32)
    letters = np.where(is_letter()[points], points.astype(np.int64) - (ord("a") - 1), 0)
    sizes = np.array([len(t) + 2 for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    owner = np.concatenate([owner, np.full(len(letters) - len(owner), len(texts) - 1)])
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0)
    letters, owner = letters[keep], owner[keep]
    first, second, third = letters[:-2], letters[1:-1], letters[2:]
    # A trigram that spans a gap between texts belongs to neither: its middle is the gap.
    inside = (owner[:-2] == owner[2:]) | (second > 0)
    other = letters >= PLAIN
    other = other[:-2] | other[1:-1] | other[2:]
    plain = inside & ~other
    grams = (owner[1:-1] * PLAIN_GRAMS + (first * PLAIN + second) * PLAIN + third)[plain]
    counts = np.bincount(grams, minlength=len(texts) * PLAIN_GRAMS).reshape(len(texts), PLAIN_GRAMS)
    counts[:, 0] = 0
    other &= inside
    packed = (first[other] << 2 * LETTER_BITS) | (second[other] << LETTER_BITS) | third[other]
    return counts, owner[1:-1][other], packed


def other_profiles(rows: int, owner: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Sum of the vectors of each text's trigrams that hold a letter beyond a-z."""
    total = np.zeros((rows, DIMENSIONS), np.float32)
    grams, at = np.unique(packed, return_inverse=True)
    mask = (1 << LETTER_BITS) - 1
    for a in range(0, len(grams), OTHER_GRAMS):
        some = grams[a:a + OTHER_GRAMS]
        own = (at >= a) & (at < a + len(some))
        counts = np.bincount(owner[own] * len(some) + at[own] - a, minlength=rows * len(some))
        vectors = gram_vectors(some >> 2 * LETTER_BITS, some >> LETTER_BITS & mask, some & mask)
        total += counts.reshape(rows, len(some)).astype(np.float32) @ vectors
    return total


def profiles(texts: list[str], plain: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(index of the first text, vectors) for groups of texts."""
    for a in range(0, len(texts), ROWS):
        counts, owner, packed = gram_counts(texts[a:a + ROWS])
        yield a, counts.astype(np.float32) @ plain + other_profiles(len(counts), owner, packed)


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of each language in ``labelled`` (text, lang); rows with a null in either are left out.

    Partial sums leave the tasks; the driver receives one vector per language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        others: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            texts = batch.column(0).to_pylist()
            for lang in set(langs.tolist()):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                total = sums.setdefault(lang, np.zeros(PLAIN_GRAMS, np.int64))
                other = others.setdefault(lang, np.zeros(DIMENSIONS))
                for a, b in slices([len(t) for t in own]):
                    for c in range(a, b, ROWS):
                        counts, owner, packed = gram_counts(own[c:min(b, c + ROWS)])
                        total += counts.sum(axis=0)
                        other += other_profiles(1, np.zeros_like(owner), packed)[0]
        plain = plain_vectors()
        for lang, total in sums.items():
            vector = total.astype(np.float64) @ plain + others[lang]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * DIMENSIONS, pa.string()), "at": pa.array(np.arange(DIMENSIONS, dtype=np.int32)),
                "value": pa.array(vector.astype(np.int64))})

    rows = labelled.select("text", F.col("lang").cast("string")).dropna()
    sums = map_batches(rows, run, "lang string, at int, value long").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    prototypes: dict[str, np.ndarray] = {}
    for r in sums.collect():
        prototypes.setdefault(r["lang"], np.zeros(DIMENSIONS))[r["at"]] = r["value"]
    return {lang: v / np.linalg.norm(v) for lang, v in prototypes.items() if v.any()}


class Identifier:
    """Names the language of texts by the learned prototypes."""

    def __init__(self, prototypes: dict[str, np.ndarray]):
        self.names, self.plain = sorted(prototypes), plain_vectors()
        self.vectors = np.array([prototypes[n] for n in self.names], np.float32).reshape(-1, DIMENSIONS)

    def __call__(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """(language, cosine from 0 to 1) per text; ``und`` and 0 without a letter or a prototype."""
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.names:
            return langs, scores
        held = [t or "" for t in texts]
        for a, b in slices([len(t) for t in held]):
            for first, vectors in profiles(held[a:b], self.plain):
                norms = np.linalg.norm(vectors, axis=1)
                cosines = vectors @ self.vectors.T / np.maximum(norms, 1e-9)[:, None]
                best = cosines.argmax(axis=1)
                for i in np.flatnonzero(norms > 0):
                    langs[a + first + i] = self.names[best[i]]
                    scores[a + first + i] = min(1.0, max(0.0, float(cosines[i, best[i]])))
        return langs, scores


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, chosen by their id, is never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Predict the language of every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identify = Identifier(prototypes)
        for batch in batches:
            langs, scores = identify(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(langs, pa.string()), pa.array(scores)],
                names=["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text")
    return map_batches(rows, run, PREDICTED_SCHEMA)


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is in one of the learned languages, with all their columns.

    Rejected are texts without a letter, null texts, and texts that resemble none of them enough for their length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identify = Identifier(prototypes)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            langs, scores = identify(texts)
            yield batch.filter(pa.array([
                lang != UNDETERMINED and score >= LEAST_SCORE * len(text) / (len(text) + HALF_CHARS)
                for text, lang, score in zip(texts, langs, scores)], pa.bool_()))

    return map_batches(docs, run, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Learn from four fifths of the labelled documents and predict the language of all."""
    docs = documents(spark, root)
    return identify_languages(docs, learn_languages(docs.where(~held_out())))
