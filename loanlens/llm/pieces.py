"""Encode and decode text with a SentencePiece BPE model, by merge rounds over flat arrays.

The distinct words of a batch lie side by side in one array of symbols. Each round finds every
word's best-ranked pair, merges all its occurrences at once (leftmost first where they overlap)
and compacts the array, until no pair remains. The ids equal those of the sentencepiece library.

Supported are BPE models with byte fallback whose normaliser leaves characters as they are and
adds a space in front of the text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import WordCodes, documents, map_batches, ranges, slices

SPACE = "▁"
NO_RANK = np.iinfo(np.int32).max

SLOT_BITS = 19
SPREAD = np.uint64(0x9E3779B97F4A7C15)

CODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class PairIndex:
    """Finds the position of symbol pairs in a sorted array of pair keys."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        slots = self._slots(keys)
        self.first = np.zeros(1 << SLOT_BITS, np.int32)
        self.first[slots[::-1]] = np.arange(len(keys), dtype=np.int32)[::-1]
        self.shared = np.bincount(slots, minlength=1 << SLOT_BITS) > 1

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * SPREAD) >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, whether the pair is there)."""
        pairs = (left << 32) | right
        slots = self._slots(pairs)
        at = self.first[slots]
        found = self.keys[at] == pairs
        # Few slots hold several keys; those are searched.
        again = np.flatnonzero(self.shared[slots] & ~found)
        if len(again):
            at[again] = np.minimum(np.searchsorted(self.keys, pairs[again]), len(self.keys) - 1)
            found[again] = self.keys[at[again]] == pairs[again]
        return at, found


class PieceCodec:
    """A model's pieces as lookup tables."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        proto = ModelProto.FromString(model)
        trainer, normal = proto.trainer_spec, proto.normalizer_spec
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or normal.precompiled_charsmap
                or normal.remove_extra_whitespaces or not normal.add_dummy_prefix):
            raise ValueError("only BPE models with byte fallback and an identity normaliser are supported")
        library = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.vocabulary = len(proto.pieces)
        kinds = ModelProto.SentencePiece
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        surface: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                surface.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == kinds.NORMAL:
                surface.append(p.piece.replace(SPACE, " ").encode())
            else:
                surface.append(trainer.unk_surface.encode() if p.type == kinds.UNKNOWN else b"")
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_len = np.array([len(s) for s in surface], np.int64)
        self.surface_start = np.cumsum(self.surface_len) - self.surface_len

        # Symbols: the model's pieces, then characters that occur only inside longer pieces.
        symbols = dict(ids)
        for c in sorted({c for p in ids for c in p} - ids.keys()):
            symbols[c] = self.vocabulary + len(symbols) - len(ids)
        self.char_symbol = np.full(0x110000, -1, np.int32)
        for s, i in symbols.items():
            if len(s) == 1:
                self.char_symbol[ord(s)] = i

        # Runs of spaces merge last; they are settled apart (see _space_run).
        self.space = ids[SPACE]
        self.space_runs = {len(s): i for s, i in ids.items() if not s.strip(SPACE)}
        scores = sorted({proto.pieces[i].score for i in ids.values()}, reverse=True)
        rank_of = {s: r for r, s in enumerate(scores)}
        pairs, joined, glued = [], [], set()
        for s, i in ids.items():
            if not s.strip(SPACE):
                continue
            for k in range(1, len(s)):
                glued.add((symbols[s[k - 1]], symbols[s[k]]))
                if s[:k] in symbols and s[k:] in symbols:
                    pairs.append((symbols[s[:k]], symbols[s[k:]]))
                    joined.append(i)
        rank = np.full(len(symbols) + self.vocabulary, -1, np.int32)
        for s, i in ids.items():
            rank[i] = rank_of[proto.pieces[i].score]
        pairs, joined = np.array(pairs, np.int64), np.array(joined, np.int32)
        keys = (pairs[:, 0] << 32) | pairs[:, 1]
        order = np.argsort(keys)
        self.pairs, self.pair_piece, self.pair_rank = PairIndex(keys[order]), joined[order], rank[joined[order]]
        self.glued = PairIndex(np.sort(np.array([(a << 32) | b for a, b in glued], np.int64)))
        # A piece that can take part in a better-ranked merge must be made one at a time.
        self.single = np.zeros(len(rank), bool)
        for side in (0, 1):
            part = pairs[:, side]
            self.single[part[rank[joined] <= rank[part]]] = True
        made = np.bincount(rank[rank >= 0])
        self.single[(rank >= 0) & (made[np.maximum(rank, 0)] > 1)] = True

    def _space_run(self, n: int) -> list[int]:
        """Ids of ``n`` spaces in a row. All their merges rank alike, so the leftmost always goes first."""
        longest = max(self.space_runs)
        if n > 4 * longest:
            first = self._space_run(3 * longest)[0]
            size = next(k for k, i in self.space_runs.items() if i == first)
            whole = n // size - 3
            return [first] * whole + self._space_run(n - whole * size)
        sizes, at = [1] * n, 0
        while at + 1 < len(sizes):
            if sizes[at] + sizes[at + 1] in self.space_runs:
                sizes[at:at + 2] = [sizes[at] + sizes[at + 1]]
                at = max(at - 1, 0)
            else:
                at += 1
        return [self.space_runs[k] for k in sizes]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word with a space in front: (all ids, ids per word)."""
        flat = (SPACE + SPACE.join(words)).encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(flat, np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        owner = np.repeat(np.arange(len(words)), lengths)
        symbols = self.char_symbol[codes].astype(np.int64)
        symbols = np.where(symbols < 0, -1 - codes, symbols)

        # Cut words where no piece holds the two neighbouring characters: no merge crosses the cut.
        _, glued = self.glued.find(symbols[:-1], symbols[1:])
        cut = ~glued | (symbols[:-1] < 0) | (symbols[1:] < 0) | (owner[1:] != owner[:-1])
        part = np.concatenate([[0], np.cumsum(cut)])

        place = np.arange(len(symbols))
        done_place, done_symbol = [], []
        while len(symbols):
            same = part[1:] == part[:-1]
            at, found = self.pairs.find(symbols[:-1], symbols[1:])
            rank = np.where(same & found, self.pair_rank[at], NO_RANK)
            rank = np.append(rank, np.int32(NO_RANK))
            starts = np.flatnonzero(np.concatenate([[True], ~same]))
            sizes = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(rank, starts)
            open_parts = best < NO_RANK
            active = np.repeat(open_parts, sizes)
            done_place.append(place[~active])
            done_symbol.append(symbols[~active])
            if not open_parts.any():
                break
            hits = np.flatnonzero(active & (rank == np.repeat(best, sizes)))
            piece = self.pair_piece[at[hits]]
            first = np.concatenate([[True], part[hits][1:] != part[hits][:-1]])
            # Overlapping occurrences: every other one of a run, from the left.
            run = np.concatenate([[True], np.diff(hits) != 1]) | first
            since = np.arange(len(hits)) - np.maximum.accumulate(np.where(run, np.arange(len(hits)), 0))
            chosen = np.where(self.single[piece], first, since % 2 == 0)
            hits, piece = hits[chosen], piece[chosen]
            symbols[hits] = piece
            keep = active
            keep[hits + 1] = False
            symbols, part, place = symbols[keep], part[keep], place[keep]

        place, symbols = np.concatenate(done_place), np.concatenate(done_symbol)
        order = np.argsort(place)
        symbols, owner = symbols[order], owner[place[order]]
        plain = (symbols >= 0) & (symbols < self.vocabulary)
        if not plain.all():
            symbols, owner = self._with_bytes(symbols, owner, plain)
        return symbols.astype(np.int32), np.bincount(owner, minlength=len(words))

    def _with_bytes(self, symbols: np.ndarray, owner: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as the pieces of their UTF-8 bytes."""
        odd = np.flatnonzero(~plain)
        chars = {c: i for i, c in enumerate(np.unique(symbols[odd]))}
        names = {int(i): chr(c) for c, i in enumerate(self.char_symbol) if i >= self.vocabulary} if (
            symbols[odd] >= 0).any() else {}
        coded = [self.byte_ids[list((chr(-1 - int(c)) if c < 0 else names[int(c)]).encode("utf-8", "replace"))]
                 for c in chars]
        which = np.fromiter((chars[c] for c in symbols[odd]), np.int64, len(odd))
        counts = np.ones(len(symbols), np.int64)
        counts[odd] = np.array([len(c) for c in coded])[which]
        out = np.repeat(symbols, counts)
        out[np.repeat(~plain, counts)] = np.concatenate([coded[w] for w in which])
        return out, np.repeat(owner, counts)

    def encode_all(self, texts: list[str], words: WordCodes) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text with begin and end ids: (all ids, ids per text)."""
        lists = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        ids, per_word = words.lookup([w for ws in lists for w in ws])
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        ends = np.concatenate([[0], np.cumsum(per_word)])[np.cumsum(sizes)]
        counts = np.diff(ends, prepend=0)
        ids, counts = self._join_spaces(ids, counts)
        out = np.empty(len(ids) + 2 * len(texts), np.uint32)
        ends = np.cumsum(counts + 2)
        inner = np.ones(len(out), bool)
        inner[ends - 1] = inner[ends - counts - 2] = False
        out[inner], out[ends - counts - 2], out[ends - 1] = ids, self.begin, self.end
        return out, counts + 2

    def _join_spaces(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace runs of single-space ids within a text by the pieces for longer runs."""
        owner = np.repeat(np.arange(len(counts)), counts)
        lone = ids == self.space
        linked = lone[1:] & lone[:-1] & (owner[1:] == owner[:-1])
        if not linked.any():
            return ids, counts
        starts = np.flatnonzero(np.append(linked, False) & ~np.concatenate([[False], linked]))
        ends = np.flatnonzero(np.concatenate([[False], linked]) & ~np.append(linked, False)) + 1
        ids, keep = ids.copy(), np.ones(len(ids), bool)
        for n in np.unique(ends - starts):
            at = starts[ends - starts == n]
            pieces = self._space_run(int(n))
            for k in range(int(n)):
                if k < len(pieces):
                    ids[at + k] = pieces[k]
                else:
                    keep[at + k] = False
        return ids[keep], np.bincount(owner[keep], minlength=len(counts))

    def decode_all(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The text of each run of ids in UTF-8, as the library's ``decode`` gives it."""
        sizes = self.surface_len[ids]
        flat = self.surface[ranges(self.surface_start[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        texts, start = [], 0
        for end in ends.tolist():
            # The space that encoding put in front is taken off again.
            texts.append(flat[start + (flat[start:start + 1] == b" " and end > start):end])
            start = end
        try:
            flat.decode()
            return texts
        except UnicodeDecodeError:
            return [_valid(t) for t in texts]


def _valid(text: bytes) -> bytes:
    """Each byte that is not part of valid UTF-8 becomes U+FFFD."""
    out = []
    while text:
        try:
            out.append(text.decode())
            break
        except UnicodeDecodeError as e:
            out.append(text[:e.start].decode() + "�")
            text = text[e.start + 1:]
    return "".join(out).encode()


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file from ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(df: DataFrame, model: bytes, text: str = "text", to: str = "ids") -> DataFrame:
    """Add column ``to``: the ids of ``text`` with begin and end ids. A null text counts as empty.

    All other columns pass through unchanged; a column already called ``to`` is replaced.
    """
    kept = df.drop(to)
    schema = kept.select("*", F.array(F.lit(0)).alias(to)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        words = WordCodes(codec.merge)
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            for a, b in slices([len(t) for t in texts]):
                ids, counts = codec.encode_all(texts[a:b], words)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                column = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, to])

    return map_batches(kept, run, schema)


def decode(df: DataFrame, model: bytes, ids: str = "ids", to: str = "text") -> DataFrame:
    """Add column ``to``: the text of the ids in ``ids``; null ids give an empty text."""
    kept = df.drop(to)
    schema = kept.select("*", F.lit("").alias(to)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            counts = np.array([len(x) if x is not None else 0 for x in lists], np.int64)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            texts = pa.array([t.decode() for t in codec.decode_all(flat, counts)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, to])

    return map_batches(kept, run, schema)


def round_trip_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every text: token count and digests of the ids and of the decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        words = WordCodes(codec.merge)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in slices([len(t) for t in texts]):
                ids, counts = codec.encode_all(texts[a:b], words)
                ends = np.cumsum(counts)
                raw = memoryview(ids.astype("<u4").tobytes())
                coded = [hashlib.sha256(raw[4 * (e - n):4 * e]).hexdigest()
                         for e, n in zip(ends.tolist(), counts.tolist())]
                decoded = [hashlib.sha256(t).hexdigest() for t in codec.decode_all(ids, counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(counts, pa.int64()), pa.array(coded, pa.string()),
                     pa.array(decoded, pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, CODED_SCHEMA)


def coded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of every document through the 32k piece model."""
    return round_trip_digests(documents(spark, root), read_model())
