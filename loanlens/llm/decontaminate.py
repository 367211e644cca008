"""Find benchmark passages in documents, with a bounded share of edits.

Both sides are reduced to lower-case letters and digits with single spaces. By the q-gram lemma, a
copy with k edits still shares at least m - q + 1 - k * q of a passage's q-grams, all on nearly the
same diagonal (place in the text minus place in the passage). Shared q-grams are counted in
overlapping bands of diagonals; only regions that reach the bound are aligned, within their band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import documents, map_batches, ranges, slices
from loanlens.llm.word_hashes import hash_windows

GRAM = 12
# Edits allowed per character of a passage.
EDITS = 0.06
# Benchmark text held by every task at once; a larger benchmark is searched in blocks.
BLOCK_CHARS = 20_000_000
FILTER_BITS = 22

LEAKS_SCHEMA = "doc_id long, item_id long, start long, end long, edits int"


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """The lower-case form of each letter and digit; a space for all other characters."""
    def fold(c: str) -> int:
        low = c.lower()
        return ord(low) if c.isalnum() and len(low) == 1 else ord(c) if c.isalnum() else 32

    return np.fromiter((fold(chr(i)) for i in range(0x110000)), np.int32, 0x110000)


def reduce_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(reduced characters of all texts in a row, characters per text, each one's place in its text)."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = _folded()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), sizes)
    keep = codes != 32
    # The first of several blanks stays, but not at the start of a text.
    keep[1:] |= (codes[:-1] != 32) & (owner[1:] == owner[:-1])
    kept = np.flatnonzero(keep)
    return codes[kept], np.bincount(owner[kept], minlength=len(texts)), kept - (np.cumsum(sizes) - sizes)[owner[kept]]


def banded_costs(item: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(fewest edits that turn ``item`` into a stretch of ``text``, where the stretch ends), for every diagonal it may end on.

    The stretch starts on a diagonal from ``low`` to ``high`` and the alignment stays on them.
    """
    diagonals = np.arange(low, high + 1)
    steps = np.arange(len(diagonals))
    cost = np.zeros(len(diagonals), np.int64)
    padded = np.concatenate([np.full(max(0, -low), -1), text, np.full(max(0, len(item) + high + 1 - len(text)), -1)])
    shift = max(0, -low)
    for i, c in enumerate(item):
        same = padded[i + low + shift:i + high + shift + 1] == c
        gap = np.append(cost[1:], len(item)) + 1
        cost = np.minimum(cost + ~same, gap)
        cost = np.minimum.accumulate(cost - steps) + steps
    return cost, diagonals + len(item)


class Benchmark:
    """A block of benchmark items, indexed by their q-grams."""

    def __init__(self, items: list[tuple[int | None, str]]):
        values, sizes, _ = reduce_texts([t for _, t in items])
        # A trailing blank is no part of a passage.
        parts = [p[:-1] if len(p) and p[-1] == 32 else p for p in np.split(values, np.cumsum(sizes)[:-1])]
        held = [(i, p) for (i, _), p in zip(items, parts) if len(p) >= GRAM]
        self.ids, self.texts = [i for i, _ in held], [p for _, p in held]
        self.sizes = np.array([len(p) for p in self.texts], np.int64)
        # Short items may have fewer edits, so that at least one q-gram must be shared.
        self.edits = np.minimum((self.sizes * EDITS).astype(np.int64), (self.sizes - GRAM) // GRAM)
        self.least = self.sizes - GRAM + 1 - self.edits * GRAM
        if held:
            flat = np.concatenate(self.texts).astype(np.uint64)
            grams, starts = hash_windows(flat, self.sizes, GRAM)
            item = np.searchsorted(np.cumsum(self.sizes), starts, side="right")
            place = starts - (np.cumsum(self.sizes) - self.sizes)[item]
            order = np.lexsort((place, item, grams))
            grams, item, place = grams[order], item[order], place[order]
            # One entry for each q-gram of an item, with the first and the last place where it has it.
            new = np.append(True, (grams[1:] != grams[:-1]) | (item[1:] != item[:-1]))
            self.item, self.low, self.high = item[new], place[new], place[np.append(new[1:], True)]
            self.grams, self.first, self.count = np.unique(grams[new], return_index=True, return_counts=True)
            self.seen = np.zeros(1 << FILTER_BITS, bool)
            self.seen[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def leaks(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(index of the text, index of the item, start, end, edits) of every passage found.

        Copies of an item that overlap or adjoin are one passage.
        """
        if not self.texts:
            return
        flat, sizes, places = reduce_texts(texts)
        grams, starts = hash_windows(flat.astype(np.uint64), sizes, GRAM)
        likely = np.flatnonzero(self.seen[grams >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.grams, grams[likely]), len(self.grams) - 1)
        hit = self.grams[at] == grams[likely]
        at, starts = at[hit], starts[likely[hit]]
        if not len(at):
            return
        found = ranges(self.first[at], self.count[at])
        item = self.item[found]
        ends = np.cumsum(sizes)
        owner = np.searchsorted(ends, starts, side="right")
        # Diagonals within the text, shifted to be positive.
        place = np.repeat(starts - (ends - sizes)[owner], self.count[at]) + self.sizes[item]
        pairs, pair = np.unique(np.repeat(owner, self.count[at]) * len(self.texts) + item, return_inverse=True)
        # Band b holds two strips of diagonals, b - 1 and b, so that each band overlaps the next by half.
        # A q-gram that the item repeats counts in all bands between its first and last diagonal: this
        # may add regions to align but loses none, and repetitive texts take no longer than others.
        half = self.edits[item] + 1
        first, last = (place - self.high[found]) // half, (place - self.low[found]) // half + 2
        span = int(last.max()) + 1
        keys, at_key = np.unique(np.concatenate([pair * span + first, pair * span + last]), return_inverse=True)
        shared = np.cumsum(np.bincount(at_key[:len(first)], minlength=len(keys)) - np.bincount(at_key[len(first):], minlength=len(keys)))
        enough = shared >= self.least[pairs[keys // span] % len(self.texts)]
        # Regions of neighbouring bands with enough shared q-grams; those whose alignments would meet are one.
        opened = np.flatnonzero(enough & ~np.append(False, enough[:-1]))
        closed = np.flatnonzero(~enough & np.append(False, enough[:-1]))
        begin, stop = keys[opened], keys[closed]
        apart = (begin[1:] // span != begin[:-1] // span) | (begin[1:] - stop[:-1] >= 3)
        begin, stop = begin[np.append(True, apart)[:len(begin)]], stop[np.append(apart, True)[:len(stop)]]
        for low, high in zip(begin.tolist(), stop.tolist()):
            o, i = divmod(int(pairs[low // span]), len(self.texts))
            yield from self._align(flat[ends[o] - sizes[o]:ends[o]], places[ends[o] - sizes[o]:ends[o]], o, i, low % span, high % span)

    def _align(self, text: np.ndarray, places: np.ndarray, o: int, i: int, first: int, stop: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Passages of item ``i`` in a reduced text whose diagonals lie in the bands ``first`` to ``stop - 1``."""
        size, edits = int(self.sizes[i]), int(self.edits[i])
        low, high = (first - 1) * (edits + 1) - size - edits, stop * (edits + 1) - size + edits
        shift = max(0, low)
        costs, ends = banded_costs(self.texts[i], text[shift:max(0, high + size)], low - shift, high - shift)
        near = np.flatnonzero(costs <= edits)
        for part in np.split(near, np.flatnonzero(np.diff(near) > size) + 1) if len(near) else ():
            best = part[costs[part] == costs[part].min()]
            # Ties within the budget are the same copy; further apart, they are copies that overlap.
            last = best[-1] if best[-1] - best[0] > edits else best[0]
            start, end = (min(int(ends[k]) + shift, len(text)) for k in (best[0], last))
            yield o, i, int(places[max(0, start - size)]), int(places[end - 1]) + 1, int(costs[best[0]])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The items (item_id, text) in blocks of bounded size; items without text are left out."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_CHARS))
    for b in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark passage in ``docs`` (doc_id, text): doc_id, item_id, start, end and edits.

    Offsets count the text's characters, end exclusive; with edits, the start is exact to within them.
    Items of fewer than GRAM reduced characters are too short to be told from chance and are not searched.
    """
    def search(items: list[tuple[int | None, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(items)
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
                for a, b in slices([len(t) for t in texts]):
                    rows = [(ids[a + o], index.ids[i], start, end, edits) for o, i, start, end, edits in index.leaks(texts[a:b])]
                    columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([r[4] for r in rows], pa.int32())],
                                                     names=["doc_id", "item_id", "start", "end", "edits"])

        return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, LEAKS_SCHEMA)

    found = [search(items) for items in benchmark_blocks(benchmark)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark passage, with all their columns."""
    for items in benchmark_blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = Benchmark(items)
            for batch in batches:
                texts = [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
                clean = np.ones(len(texts), bool)
                for a, b in slices([len(t) for t in texts]):
                    clean[[a + leak[0] for leak in index.leaks(texts[a:b])]] = False
                yield batch.filter(pa.array(clean))

        docs = map_batches(docs, run, docs.schema)
    return docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
