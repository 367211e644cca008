"""Remove passages that repeat, word for word, from an earlier document.

Each document is cut into fixed blocks of half a passage's length: any repeat of a passage holds at
least one of them whole. The blocks are the anchors. Every rolling window of a block's length
is probed for them, and around each hit the text is extended to the full extent of the exact repeat.
Only these neighbourhoods are compared passage by passage.

Window hashes travel packed: one row per batch and part of the hash space. What a batch can settle
by itself stays there, so a passage in a third of all documents sends one entry per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import documents, map_batches, ranges, slices
from loanlens.llm.word_hashes import hash_windows, hash_words

PASSAGE = 50
BLOCK = PASSAGE // 2
# Characters per part of the hash space: bounds the windows that meet in one task.
PART_CHARS = 8_000_000
# A window that occurs this often within one batch counts as a hit, whoever holds its block.
OFTEN = 64

ENTRIES_SCHEMA = "part int, ids binary, places binary, hashes binary, marks binary"
FOUND_SCHEMA = "part int, ids binary, places binary"
RUNS_SCHEMA = "doc_id long, starts array<int>, lengths array<int>"
CUT_SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte: first all low bytes, then the next; slow changes compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _packed(parts: int, ids: np.ndarray, places: np.ndarray, hashes: np.ndarray, marks: np.ndarray, sent: int = 8) -> pa.RecordBatch:
    """One row per part: document ids as differences, places, the upper ``sent`` bytes of the hashes, marks."""
    part = ((hashes & np.uint64(0xFFFFFF)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    used, at = np.unique(part[order], return_index=True)
    rows: dict[str, list] = {name: [] for name in ("ids", "places", "hashes", "marks")}
    for own in np.split(order, at[1:]) if len(used) else []:
        rows["ids"].append(_planes(np.diff(ids[own], prepend=0)))
        rows["places"].append(_planes(places[own].astype(np.int32)))
        rows["hashes"].append(_planes(hashes[own])[(8 - sent) * len(own):])
        rows["marks"].append(np.packbits(marks[own]).tobytes())
    return pa.RecordBatch.from_pydict({"part": pa.array(used, pa.int32()), **{k: pa.array(v, pa.binary()) for k, v in rows.items()}})


def _entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(ids, places, hashes, marks) of all packed rows of one part."""
    ids, places, hashes, marks = [], [], [], []
    for r in table.to_pylist():
        ids.append(np.cumsum(_numbers(r["ids"], "<i8")))
        places.append(_numbers(r["places"], "<i4"))
        n = len(places[-1])
        hashes.append(_numbers(bytes(8 * n - len(r["hashes"])) + r["hashes"], "<u8"))
        marks.append(np.unpackbits(np.frombuffer(r["marks"], np.uint8), count=n).astype(bool))
    return np.concatenate(ids), np.concatenate(places), np.concatenate(hashes), np.concatenate(marks)


class Groups:
    """Entries in groups of equal hashes, ordered by document id within each group."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray):
        self.order = np.lexsort((ids, hashes))
        ordered = hashes[self.order]
        first = np.ones(len(ordered), bool)
        first[1:] = ordered[1:] != ordered[:-1]
        self.starts = np.flatnonzero(first)
        self.sizes = np.diff(np.append(self.starts, len(ordered)))
        self.smallest = np.repeat(ids[self.order][self.starts], self.sizes)
        self.later = ids[self.order] > self.smallest

    def spread(self, combine: np.ufunc, values: np.ndarray) -> np.ndarray:
        """``combine`` over each group's values, given to each of its entries in group order."""
        return np.repeat(combine.reduceat(values[self.order], self.starts), self.sizes) if len(values) else values


def _found(parts: int, ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Settled places as packed rows, one for each part of the documents."""
    order = np.lexsort((places, ids, ids % parts))
    ids, places = ids[order], places[order].astype(np.int32)
    used, at = np.unique(ids % parts, return_index=True)
    ends = np.append(at[1:], len(ids))
    return pa.RecordBatch.from_pydict({
        "part": pa.array(used, pa.int32()),
        "ids": pa.array([_planes(np.diff(ids[a:b], prepend=0)) for a, b in zip(at, ends)], pa.binary()),
        "places": pa.array([_planes(places[a:b]) for a, b in zip(at, ends)], pa.binary())})


def _settled_rows(parts: int, ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """The same among rows with hashes, where these have none."""
    found = _found(parts, ids, places)
    none = pa.array([None] * found.num_rows, pa.binary())
    return pa.RecordBatch.from_arrays([*found.columns, none, none], names=["part", "ids", "places", "hashes", "marks"])


def _runs(table: pa.Table) -> pa.Table:
    """Each document's places as runs of consecutive words."""
    ids = np.concatenate([np.cumsum(_numbers(i.as_py(), "<i8")) for i in table["ids"]])
    places = np.concatenate([_numbers(p.as_py(), "<i4") for p in table["places"]])
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + 1)
    starts = np.flatnonzero(new)
    lengths = places[np.append(starts[1:], len(ids)) - 1] - places[starts] + 1
    docs, at = np.unique(ids[starts], return_index=True)
    offsets = np.append(at, len(starts)).astype(np.int32)
    return pa.table({"doc_id": docs, "starts": pa.ListArray.from_arrays(offsets, places[starts]),
                     "lengths": pa.ListArray.from_arrays(offsets, lengths)})


def _windows(texts: list[str], ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document id, place of the first word, hash) of every window of ``size`` words."""
    words, counts = hash_words(texts)
    hashes, starts = hash_windows(words, counts, size)
    owner = np.searchsorted(np.cumsum(counts), starts, side="right")
    return ids[owner], starts - (np.cumsum(counts) - counts)[owner], hashes


def _exchange(entries: DataFrame, parts: int, settle: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Bring the packed entries of each part together, settle them, and gather all places by document."""

    def run(table: pa.Table) -> pa.Table:
        found = [table.filter(table["hashes"].is_null()).select(["part", "ids", "places"])]
        open_rows = table.filter(table["hashes"].is_valid())
        if open_rows.num_rows:
            found.append(pa.Table.from_batches([_found(parts, *settle(*_entries(open_rows)))]))
        return pa.concat_tables(found)

    return entries.groupBy("part").applyInArrow(run, FOUND_SCHEMA).groupBy("part").applyInArrow(_runs, RUNS_SCHEMA)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[str]]]:
    """(part of a batch, document ids, texts); the first two columns are the id and the text."""
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in slices([len(t) for t in texts]):
            part = batch.slice(a, b - a)
            yield part, part.column(0).to_numpy(), texts[a:b]


def anchor_hits(docs: DataFrame, parts: int) -> DataFrame:
    """Places where a window of BLOCK words equals a fixed block of another document, or is such a block.

    ``docs`` has id and text.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, texts in _batches(batches):
            ids, places, hashes = _windows(texts, ids, BLOCK)
            if not len(ids):
                continue
            block = places % BLOCK == 0
            groups = Groups(hashes, ids)
            shared = groups.spread(np.maximum, ids) > groups.smallest
            hit = shared & (groups.spread(np.logical_or, block) | (np.repeat(groups.sizes, groups.sizes) >= OFTEN))
            settled = groups.order[hit]
            # One entry of a settled group still speaks for the batch.
            first = np.zeros(len(ids), bool)
            first[groups.starts] = True
            sent = np.sort(groups.order[~hit | first])
            marks = np.zeros(len(ids), bool)
            marks[groups.order] = groups.spread(np.logical_or, block)
            # Short hashes do here: a false anchor only makes more passages worth comparing.
            yield _packed(parts, ids[sent], places[sent], hashes[sent], np.where(np.isin(sent, settled), marks[sent], block[sent]), 5)
            if len(settled):
                yield _settled_rows(parts, ids[settled], places[settled])

    def settle(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        groups = Groups(hashes, ids)
        hit = (groups.spread(np.maximum, ids) > groups.smallest) & groups.spread(np.logical_or, block)
        return ids[groups.order[hit]], places[groups.order[hit]]

    return _exchange(map_batches(docs, probe, ENTRIES_SCHEMA), parts, settle)


def repeated_passages(anchored: DataFrame, parts: int) -> DataFrame:
    """Places of the passages of PASSAGE words that also start in a document with a smaller id.

    ``anchored`` has id, text and the runs of anchor hits (starts, lengths).
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, own_ids, texts in _batches(batches):
            words, counts = hash_words(texts)
            hashes, starts = hash_windows(words, counts, PASSAGE)
            # Passages that hold an anchor whole.
            runs = np.array([len(r) for r in part.column(2)], np.int64)
            anchors = part.column(2).flatten().to_numpy() + np.repeat(np.cumsum(counts) - counts, runs)
            marked = np.zeros(len(words) + 1, np.int64)
            np.add.at(marked, np.maximum(anchors - BLOCK, 0), 1)
            np.add.at(marked, anchors + part.column(3).flatten().to_numpy(), -1)
            near = np.cumsum(marked)[starts] > 0
            hashes, starts = hashes[near], starts[near]
            if not len(starts):
                continue
            owner = np.searchsorted(np.cumsum(counts), starts, side="right")
            ids, places = own_ids[owner], starts - (np.cumsum(counts) - counts)[owner]
            groups = Groups(hashes, ids)
            settled = groups.order[groups.later]
            sent = np.sort(groups.order[~groups.later])
            yield _packed(parts, ids[sent], places[sent], hashes[sent], np.zeros(len(sent), bool))
            if len(settled):
                yield _settled_rows(parts, ids[settled], places[settled])

    def settle(ids: np.ndarray, places: np.ndarray, hashes: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        groups = Groups(hashes, ids)
        return ids[groups.order[groups.later]], places[groups.order[groups.later]]

    return _exchange(map_batches(anchored, extend, ENTRIES_SCHEMA), parts, settle)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blanks = str.maketrans(dict.fromkeys("\t\n\v\f\r", " "))
    for batch in batches:
        out = []
        for text, starts, lengths in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
            words = [w for w in text.translate(blanks).split(" ") if w]
            kept = words
            if starts.is_valid:
                gone = np.zeros(len(words), bool)
                covered = ranges(starts.values.to_numpy(), lengths.values.to_numpy().astype(np.int64) + PASSAGE - 1)
                gone[covered[covered < len(words)]] = True
                kept = [words[i] for i in np.flatnonzero(~gone)]
            out.append((len(words), len(words) - len(kept), " ".join(kept)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()),
             pa.array([o[2] for o in out], pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without repeated passages: doc_id, n_words, n_removed and the kept words.

    A word goes if a passage of PASSAGE words around it also starts in a document with a smaller id,
    judged on the input. Kept words are joined by single spaces. A null text has no words. Rows
    without a doc_id are neither searched nor cut. Rows that repeat a doc_id are taken as
    copies of one document, and a passage cut at a place of one is cut there in all.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    named, unnamed = docs.where("id IS NOT NULL"), docs.where("id IS NULL")
    total = named.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // PART_CHARS))

    def join(places: DataFrame, how: str) -> DataFrame:
        own = places.hint("shuffle_hash")
        # Both joins read the same rows and columns, so the texts are shuffled once.
        return named.join(own, F.col("id") == F.col("doc_id"), how).select("id", "text", "starts", "lengths")

    repeated = repeated_passages(join(anchor_hits(named, parts), "inner"), parts)
    none = F.lit(None).cast("array<int>")
    whole = unnamed.select("id", "text", none.alias("starts"), none.alias("lengths"))
    return map_batches(join(repeated, "left").union(whole), _cut, CUT_SCHEMA)


def cut_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words before and after the cut, and a digest of what is left."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
