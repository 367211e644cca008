"""Exact top-k search by distributed histogram selection.

All candidates are scored against a block of queries. Histograms of the scores, summed over the
cluster, close in on each query's k-th best score, round by round, until it is known exactly. A last
pass keeps the scores that reach it and breaks ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.batches import map_batches
from loanlens.session import fresh_folder

SCALE = 1024
BINS = 1024
# Queries per pass, held by the driver and by every task.
QUERY_BLOCK = 1024
CELLS = 4_000_000
# Scores beyond this count as this: the search needs differences of two scores to fit 64 bits.
LIMIT = (1 << 62) - 4096
RESULT_SCHEMA = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, values) with each component x as floor(1024 * x).

    Left out are rows whose id or vector is null, and vectors with a null, infinite or NaN component.
    Components too large for 64 bits take the largest value that fits.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~bad).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.greatest(F.floor(v * SCALE), F.lit(1 - (1 << 63)))).alias("values"))


class QueryBlock:
    """A bounded block of queries as matrices, one per vector length."""

    def __init__(self, rows: list):
        self.ids = np.array([r["vec_id"] for r in rows], np.int64)
        by_size: dict[int, list[int]] = {}
        for i, r in enumerate(rows):
            by_size.setdefault(len(r["values"]), []).append(i)
        self.parts = {size: (np.array(own), np.array([rows[i]["values"] for i in own], np.int64).reshape(len(own), size))
                      for size, own in by_size.items()}
        self.norms = np.array([sum(abs(v) for v in r["values"]) for r in rows], object)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(queries, candidate ids, scores, whether it counts) for candidates of the queries' length."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            sizes = np.array([len(v) for v in batch.column(1)], np.int64)
            flat = batch.column(1).flatten().to_numpy()
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                if size not in self.parts:
                    continue
                queries, matrix = self.parts[size]
                rows = np.flatnonzero(sizes == size)
                step = max(1, CELLS // len(queries))
                for a in range(0, len(rows), step):
                    own = rows[a:a + step]
                    values = flat[starts[own][:, None] + np.arange(size)]
                    bound = int(size) * int(np.abs(values).max(initial=0)) * int(np.abs(matrix).max(initial=0))
                    # Doubles hold whole numbers below 2**53 exactly and multiply much faster.
                    kind = np.float64 if bound < 1 << 53 else np.int64
                    scores = (matrix.astype(kind) @ values.T.astype(kind)).astype(np.int64)
                    if bound > LIMIT:
                        # Whole numbers wrap around, which is harmless as long as the sum itself fits.
                        rough = matrix.astype(np.float64) @ values.T.astype(np.float64)
                        scores = np.where(np.abs(rough) < LIMIT, scores.clip(-LIMIT, LIMIT), np.where(rough > 0, LIMIT, -LIMIT))
                    yield queries, ids[own], scores, self.ids[queries][:, None] != ids[own][None]


def _histogram(candidates: DataFrame, block: QueryBlock, low: np.ndarray, high: np.ndarray, width: np.ndarray) -> list:
    """Counts per query and bin of ``width`` scores, for scores from ``low`` to below ``high``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(block.ids) * BINS, np.int64)
        for queries, _, scores, counted in block.scores(batches):
            bins = (scores - low[queries][:, None]) // width[queries][:, None]
            counted = counted & (bins >= 0) & (scores < high[queries][:, None])
            counts += np.bincount((queries[:, None] * BINS + bins)[counted], minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": counts[cells]})

    return map_batches(candidates, run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()


def kth_scores(candidates: DataFrame, block: QueryBlock, k: int, largest: int) -> np.ndarray:
    """Each query's k-th best score, or a value below all scores if it has fewer candidates."""
    reach = np.array([min(int(n) * largest, LIMIT) for n in block.norms], np.int64)
    low, high, width = -reach, reach + 1, (2 * reach + BINS) // BINS
    wanted, short = np.full(len(reach), k), np.zeros(len(reach), bool)
    while True:
        counts = np.zeros((len(reach), BINS), np.int64)
        for r in _histogram(candidates, block, low, high, width):
            counts[r["cell"] // BINS, r["cell"] % BINS] = r["n"]
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        short |= above[:, 0] < wanted
        # The k-th best lies in the highest bin at or above which enough scores lie.
        bins = np.maximum((above >= wanted[:, None]).sum(axis=1) - 1, 0)
        wanted = wanted - np.where(bins + 1 < BINS, above[np.arange(len(bins)), np.minimum(bins + 1, BINS - 1)], 0)
        low = low + bins * width
        high = np.minimum(high, low + width)
        if (width == 1).all():
            return np.where(short, -reach - 1, low)
        width = np.maximum(1, -(-width // BINS))


def _reaching(candidates: DataFrame, block: QueryBlock, limits: np.ndarray, k: int) -> DataFrame:
    """Scores at or above each query's limit, at most the k best of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, ids, scores, counted in block.scores(batches):
            q, c = np.nonzero(counted & (scores >= limits[queries][:, None]))
            found = scores[q, c]
            order = np.lexsort((ids[c], -found, q))
            q, c, found = q[order], c[order], found[order]
            first = np.searchsorted(q, q)
            best = np.arange(len(q)) - first < k
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids[queries[q[best]]]), pa.array(ids[c[best]]), pa.array(found[best])],
                names=["query_id", "vec_id", "score"])

    return map_batches(candidates, run, RESULT_SCHEMA)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query row, the ``k`` rows with the highest inner product: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; only vectors of the query's length are compared, and rows
    with the query's own id are not. Queries are taken in blocks, so any number of them is served.
    Scores are exact up to ``LIMIT`` and end there.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors)
    queries = rows.where(is_query)
    folder = fresh_folder(spark, "top-scores")
    spark.createDataFrame([], RESULT_SCHEMA).write.parquet(folder)
    number, largest = queries.count(), rows.agg(F.max(F.array_max(F.transform("values", F.abs)))).first()[0] or 0
    blocks = -(-number // (QUERY_BLOCK // 2))
    for b in range(blocks):
        # Blocks by hash are nearly even; half the block size leaves room for the difference.
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).dropDuplicates(["vec_id"]).collect()
        if own:
            block = QueryBlock(own)
            limits = kth_scores(rows, block, k, int(largest))
            _reaching(rows, block, limits, k).write.mode("append").parquet(folder)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = spark.read.schema(RESULT_SCHEMA).parquet(folder).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_k(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
