"""Ranked word search: the documents that match each item's words best.

Items and documents become matrices: what each of an item's terms is worth, and how strongly each
document speaks of it. Their product holds all scores. It is taken tile by tile with dense double
arithmetic, over the vocabulary of a few items at a time. All factors are whole numbers, and no
partial sum reaches 2**53, so the scores are exact and equal ones are true ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.batches import documents, map_batches
from loanlens.session import fresh_folder

# ASCII letters and digits, and every byte of a character beyond ASCII, belong to a term.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Bytes of a text cut into terms at once.
PIECE = 4_000_000
# Distinct terms of the items searched in one pass; they travel with the tasks.
BLOCK_TERMS = 500_000
ITEM_TILE = 64
CELLS = 4_000_000
# An impact stays below this, so weights of up to WEIGHTS in total keep a sum below 2**53.
IMPACTS = 1_000_000
WEIGHTS = (1 << 53) // IMPACTS


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded stretch at a time."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, n): how often each item names each term.

    Rows that share an ``item_id`` are one item; repeated rows count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1).cast(pa.binary()).to_pylist()):
                for words in _pieces(text):
                    terms, n = np.unique(np.array(words, object), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item.as_py()] * len(n), pa.int64()), pa.array(terms, pa.binary()), pa.array(n)],
                        names=["item_id", "term", "n"])

    rows = items.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    found = map_batches(rows, run, "item_id long, term binary, n long")
    return found.groupBy("item_id", "term").agg(F.sum("n").alias("n"))


class Queries:
    """A bounded block of items with their shared vocabulary."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["item_id"].combine_chunks().unique()
        self.items = rows["item_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        coded = rows["term"].combine_chunks().dictionary_encode()
        self.terms, self.vocabulary = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        self.counts = rows["n"].to_numpy()

    def tiles(self, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """(items, their terms, matrices of the terms' weights) for a few items at a time.

        The matrices of a tile add up to its weights; each row of one has at most ``WEIGHTS`` in total.
        """
        found = []
        for start in range(0, len(self.ids), ITEM_TILE):
            own = (self.items >= start) & (self.items < start + ITEM_TILE)
            terms, columns = np.unique(self.terms[own], return_inverse=True)
            matrix = np.zeros((min(ITEM_TILE, len(self.ids) - start), len(terms)), np.int64)
            matrix[self.items[own] - start, columns] = self.counts[own] * weights[self.terms[own]]
            sums = matrix.cumsum(axis=1)
            parts = [np.diff(sums.clip(low, low + WEIGHTS), axis=1, prepend=low).astype(np.float64)
                     for low in range(0, int(sums.max(initial=0)), WEIGHTS)]
            found.append((np.arange(start, start + len(matrix)), terms, parts))
        return found


def _counted(batches: Iterable[pa.RecordBatch], vocabulary: list[bytes]
             ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, terms per document, then document, term and occurrences of each vocabulary term found)."""
    numbers = {term: i for i, term in enumerate(vocabulary)}
    step = max(1, CELLS // max(1, len(vocabulary)))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            sizes, cells = np.zeros(part.num_rows, np.int64), []
            for i, text in enumerate(part.column(1).cast(pa.binary())):
                for words in _pieces(text.as_py() or b""):
                    codes = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
                    sizes[i] += len(words)
                    cells.append(codes[codes >= 0] + i * len(vocabulary))
            found, n = np.unique(np.concatenate([np.zeros(0, np.int64), *cells]), return_counts=True)
            yield part.column(0), sizes, *np.divmod(found, max(1, len(vocabulary))), n


def _statistics(docs: DataFrame, vocabulary: list[bytes]) -> tuple[int, int, np.ndarray]:
    """(documents with a term, terms of all documents, documents per vocabulary term)."""
    size = len(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for _, sizes, _, terms, _ in _counted(batches, vocabulary):
            totals[:size] += np.bincount(terms, minlength=size)
            totals[size:] += (sizes > 0).sum(), sizes.sum()
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": totals[cells]})

    sums = map_batches(docs, run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size + 2, np.int64)
    totals[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return int(totals[size]), int(totals[size + 1]), totals[:size]


class Best:
    """The ``k`` best documents of every item so far, equal scores by the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.items, self.ids, self.scores = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per item and a column per document."""
        rows, columns = np.nonzero(scores >= self.least[items][:, None])
        if not len(rows):
            return
        owners = np.concatenate([self.items, items[rows]])
        found = np.concatenate([self.ids, ids[columns]])
        scores = np.concatenate([self.scores, scores[rows, columns]])
        order = np.lexsort((found, -scores, owners))
        owners, found, scores = owners[order], found[order], scores[order]
        place = np.arange(len(owners)) - np.searchsorted(owners, owners)
        # A later document with the k-th best score may still have the smaller id.
        self.least[owners[place == self.k - 1]] = scores[place == self.k - 1]
        kept = place < self.k
        self.items, self.ids, self.scores = owners[kept], found[kept], scores[kept]


def _ranked(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best documents of every task for every item."""
    number, length, holders = _statistics(docs, queries.vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * number + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, best = queries.tiles(weights), Best(len(queries.ids), k)
        for ids, sizes, rows, terms, n in _counted(batches, queries.vocabulary):
            # Python's integers: these products can pass 64 bits in a very large corpus.
            norms = np.array([25 + 75 * int(size) * number // max(length, 1) for size in sizes], np.int64)
            impacts = np.zeros((len(queries.vocabulary), len(sizes)))
            impacts[terms, rows] = 1_000_000_000 * n // (1000 * n + 8 * norms[rows])
            named = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False))
            ids = ids.fill_null(0).to_numpy()[named]
            for items, own, parts in tiles:
                tile = impacts[own][:, named]
                scores = sum(((part @ tile).astype(np.int64) for part in parts), np.zeros((len(items), len(ids)), np.int64))
                best.add(items, ids, scores)
        yield pa.RecordBatch.from_arrays(
            [queries.ids.take(pa.array(best.items)), pa.array(best.ids), pa.array(best.scores)],
            names=["item_id", "doc_id", "score"])

    return map_batches(docs, run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text. A term is a run of ASCII letters and
    digits and of characters beyond ASCII; A-Z equal a-z. Rare terms weigh more, repeated ones add
    less each time, and long documents count for less. Equal scores go to the smaller doc_id.
    Only scores above 0 are returned, so an item without known terms has no rows. Documents without
    an id count towards the statistics but are not ranked; repeated rows are ranked each. Any number
    of items is served, a bounded block at a time.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    folder = fresh_folder(spark, "lexical-search")
    item_terms(items).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    schema = "item_id long, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found")
    blocks = -(-terms.count() // BLOCK_TERMS)
    for b in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).orderBy("item_id", "term").toArrow()
        if own.num_rows:
            _ranked(rows, Queries(own), k).write.mode("append").parquet(f"{folder}/found")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = spark.read.schema(schema).parquet(f"{folder}/found").withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return search(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
