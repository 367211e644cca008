"""Small helpers shared by the corpus operators that work on Arrow batches."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import loanlens

# Characters handled at once: bounds the numpy arrays a task holds, whatever the batch size. Arrays of this
# size also stay near the processor: larger ones take more time for each character.
SLICE_CHARS = 500_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that it need not be installed there."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        _shipped.add(sc.applicationId)
        package = os.path.dirname(os.path.abspath(loanlens.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="loanlens-package-"), "loanlens")
        sc.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def map_batches(
    df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``df.mapInArrow``, with this package at hand in the tasks."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def slices(sizes: Sequence[int], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive runs of at most ``limit`` in total; a larger item stands alone."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class Numbering(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class WordCodes:
    """Token ids of distinct words, encoded once per task and reused for every occurrence.

    ``encode`` turns a list of words into (ids, ids per word). The store is emptied when it holds
    ``limit`` words, so its memory is bounded for any vocabulary.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.numbers = Numbering()
        self.ids = np.empty(1 << 16, np.int32)
        self.starts = np.empty(1 << 14, np.int64)
        self.counts = np.empty(1 << 14, np.int64)
        self.used = 0

    def _store(self, name: str, at: int, values: np.ndarray) -> None:
        held = getattr(self, name)
        if at + len(values) > len(held):
            grown = np.empty(max(2 * len(held), at + len(values)), held.dtype)
            grown[:at] = held[:at]
            setattr(self, name, grown)
            held = grown
        held[at:at + len(values)] = values

    def lookup(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, ids per word)."""
        if len(self.numbers) > self.limit:
            self._clear()
        known = len(self.numbers)
        at = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        new = list(islice(self.numbers, known, None))
        if new:
            ids, counts = self.encode(new)
            self._store("starts", known, self.used + np.cumsum(counts) - counts)
            self._store("counts", known, counts)
            self._store("ids", self.used, ids)
            self.used += len(ids)
        counts = self.counts[at]
        return self.ids[ranges(self.starts[at], counts)], counts
