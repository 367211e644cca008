"""Token ids of a corpus in binary files, coded word-aligned with Simple-8b.

The ids of all documents form one stream in ascending document order. Each 64-bit word holds a
4-bit selector and as many ids as fit at the selector's width; an id wider than 30 bits escapes
into a word of its own. Ids are coded in blocks whose word counts are stored, so all blocks
of a record are packed and unpacked side by side.

The store is a folder of Parquet files, one per range of document ids, written by Spark's own
committer: a lost executor's files never appear twice. A record holds whole documents: their ids,
lengths, packed words, and the position of its first token in the file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import WordCodes, documents, map_batches, slices
from loanlens.session import fresh_folder

# Ids per word and bits per id, by selector. The last selector is the escape for wide ids.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 1024

RECORD_SCHEMA = ("shard int, first_token long, doc_id array<long>, n_tokens array<int>, "
                 "block_words array<int>, words binary")
POSITION_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
IDS_SCHEMA = "doc_id long, start long, ids array<long>"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of non-negative ids below 2**60, and the number of words in each block."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    if ids.min() < 0 or ids.max() >= 1 << 60:
        raise ValueError("ids must lie between 0 and 2**60 - 1")
    row = BLOCK + COUNTS[0]
    padded = np.zeros((blocks, row), np.uint64)  # the zeros behind each block fit any width
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:len(ids)] = ids
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    values = padded.reshape(-1)

    # For each position the first selector whose ids all fit: running maxima over its count.
    selector = np.full(len(values), len(COUNTS) - 1, np.int8)
    peaks = {1: values}
    size = 1
    while 2 * size <= COUNTS[0]:
        peaks[2 * size] = np.maximum(peaks[size], np.append(peaks[size][size:], np.zeros(size, np.uint64)))
        size *= 2
    for s in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[s])
        half = 1 << (count.bit_length() - 1)
        shift = count - half
        peak = peaks[half]
        if shift:
            peak = np.maximum(peak, np.append(peak[shift:], np.zeros(shift, np.uint64)))
        selector[peak < np.uint64(1 << int(WIDTHS[s]))] = s

    # Walk all blocks in step: one word of each per turn.
    ends = np.minimum(BLOCK, len(ids) - BLOCK * np.arange(blocks))
    at, active = np.zeros(blocks, np.int64), np.arange(blocks)
    starts, owners = [], []
    while len(active):
        place = active * row + at[active]
        starts.append(place)
        owners.append(active)
        at[active] += COUNTS[selector[place]]
        active = active[at[active] < ends[active]]
    starts, owners = np.concatenate(starts), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    starts, owners = starts[order], owners[order]
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s]):
            words[own] |= values[starts[own] + k] << np.uint64(k * WIDTHS[s])
    return words, np.bincount(owners, minlength=blocks).astype(np.int32)


def unpack(words: np.ndarray, block_words: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids that :func:`pack` coded."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    owner = np.repeat(np.arange(len(block_words)), block_words)
    before = np.cumsum(counts) - counts
    first = np.cumsum(block_words) - block_words
    # A word's place follows from its block's first word, because blocks are full but for the last.
    start = before - np.repeat(before[first], block_words) + owner * BLOCK if len(words) else before
    out = np.zeros(len(block_words) * BLOCK + int(COUNTS[0]), np.int64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            place = start[own] + k
            inside = place < (owner[own] + 1) * BLOCK
            out[place[inside]] = (words[own[inside]] >> np.uint64(k * WIDTHS[s])) & mask
    return out[:total]


class WordTokenizer:
    """Word-wise encoding with a tokenizers file whose pieces never reach across white space.

    Marks at a word's end have tokens of their own, so ``end`` and ``end.`` share their letters' ids.
    Words of letters are encoded side by side in one text and told apart by the word-end suffix.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.last = np.zeros(self.library.get_vocab_size(), bool)
        for piece, i in self.library.get_vocab().items():
            self.last[i] = piece.endswith("</w>")
        self.parts = WordCodes(self._encode)

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = []
        for word in words:
            # The tokenizer ignores case; with ASCII, lower() does as it does.
            word = word.lower() if word.isascii() and word.isalnum() else word
            letters = word.rstrip(punctuation)
            # Some letters are no letters alone once they are in lower case.
            parts += (letters, word[len(letters):]) if letters.lower().isalpha() else (word, "")
        ids, counts = self.parts.lookup(parts)
        return ids, counts.reshape(-1, 2).sum(axis=1)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter((w.lower().isalpha() for w in words), bool, len(words))
        letters = [w for w, p in zip(words, plain) if p]
        joined = np.array(self.library.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(self.last[joined]) + 1
        if len(ends) != len(letters):  # a letter that falls apart when normalised
            return self._each(words)
        ids, counts = self._each([w for w, p in zip(words, plain) if not p])
        sizes = np.empty(len(words), np.int64)
        sizes[plain], sizes[~plain] = np.diff(ends, prepend=0), counts
        out, own = np.empty(int(sizes.sum()), np.int32), np.repeat(plain, sizes)
        out[own], out[~own] = joined, ids
        return out, sizes

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [e.ids for e in self.library.encode_batch_fast(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        return np.fromiter((i for ids in coded for i in ids), np.int32, int(counts.sum())), counts


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer definition from ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def write_tokens(docs: DataFrame, definition: str, end_id: int, folder: str) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to the new folder ``folder``.

    Documents are stored by ascending doc_id, null ids first, repeated ids by their text's hash;
    ``end_id`` closes each document. A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCodes(WordTokenizer(definition))
        shard, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices([len(t) for t in texts]):
                lists = [t.replace("\n", " ").split(" ") for t in texts[a:b]]
                ids, per_word = words.lookup([w for ws in lists for w in ws])
                ends = np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))
                counts = np.diff(np.concatenate([[0], np.cumsum(per_word)])[ends], prepend=0)
                last = np.cumsum(counts + 1) - 1
                stream = np.full(len(ids) + len(counts), end_id, np.int64)
                inner = np.ones(len(stream), bool)
                inner[last] = False
                stream[inner] = ids
                packed, block_words = pack(stream)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()),
                    "first_token": pa.array([first], pa.int64()),
                    "doc_id": pa.array([batch.column(0).slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                    "n_tokens": pa.array([(counts + 1).astype(np.int32)], pa.list_(pa.int32())),
                    "block_words": pa.array([block_words], pa.list_(pa.int32())),
                    "words": pa.array([packed.astype("<u8").tobytes()], pa.binary()),
                })
                first += len(stream)

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    map_batches(ordered.select("doc_id", "text"), run, RECORD_SCHEMA).write.parquet(folder)


def _records(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[int, int]]:
    """The stored records, and for each file the number of tokens before it."""
    records = spark.read.parquet(folder)
    # One number per file reaches the driver.
    sizes = (records.select("shard", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
             .groupBy("shard").agg(F.sum("n").alias("n")).collect())
    before, total = {}, 0
    for r in sorted(sizes):
        before[r["shard"]] = total
        total += r["n"]
    return records, before


def _stored(batch: pa.RecordBatch, before: dict[int, int]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """(doc ids, start of each, ids per document, all ids) of every record of a batch."""
    for r in batch.to_pylist():
        counts = np.array(r["n_tokens"], np.int64)
        ids = unpack(np.frombuffer(r["words"], "<u8"), np.array(r["block_words"], np.int64), int(counts.sum()))
        start = before[r["shard"]] + r["first_token"] + np.cumsum(counts) - counts
        yield r["doc_id"], start, counts, ids


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token store: doc_id, position of the first id in the whole stream, ids."""
    records, before = _records(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, start, counts, ids in _stored(batch, before):
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start), pa.ListArray.from_arrays(offsets, ids)],
                    names=["doc_id", "start", "ids"])

    return map_batches(records, run, IDS_SCHEMA)


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document's position, length and the CRC-32 of its ids as 32-bit integers."""
    records, before = _records(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, start, counts, ids in _stored(batch, before):
                raw = memoryview(ids.astype("<u4").tobytes())
                ends = 4 * np.cumsum(counts)
                sums = [zlib.crc32(raw[e - 4 * n:e]) for e, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(records, run, POSITION_SCHEMA)


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize every document into a new token store and read the positions back from its files."""
    folder = fresh_folder(spark, "tokens")
    write_tokens(documents(spark, root), read_tokenizer(), 2, folder)
    return token_positions(spark, folder)
