"""Group near-duplicate documents by weighted min-wise sampling.

A document is its set of five-word shingles. Two weightings are used side by side: term frequency
alone, and term frequency times the inverse document frequency of every shingle. Consistent weighted
sampling draws samples from the set so that two documents agree on a sample with the probability of
their weighted Jaccard similarity. Documents that agree on a whole band of samples are candidates;
their similarity over all shingles decides, by the weighting under which they are closer. So texts that
differ in widespread passages only are linked, and a large group of near copies holds together although
the text it shares is widespread. Linked documents form classes. Exact copies are grouped by content
first, so only different texts are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import documents, map_batches, slices
from loanlens.llm.word_hashes import hash_windows, hash_words, mix
from loanlens.session import fresh_folder, materialize

SHINGLE = 5
SIMILARITY = 0.8
# Two documents at the threshold share a band of a weighting with probability 0.9998.
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS
# Sampling rounds the logarithm of a weight to a multiple of STEP, at most LEVELS of them from 0.
STEP, LEVELS = 0.1, 40
# In buckets of more members, each is compared with the bucket's hubs instead of with every other.
PAIRED_MEMBERS = 12
HUBS = 16
# Counters of the documents that hold a shingle, shared by all shingles of the same remainder, and how many are sent at once.
SLOTS = 1 << 21
PIECE = 1 << 14
# Documents that a shingle's holders meet in one group of a join; more are spread over several.
MET_AT_ONCE = 256

SIGNED_SCHEMA = "doc_id long, content binary, bands array<long>"
SHINGLES_SCHEMA = "doc_id long, shingles binary"


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct shingles of each text in ascending order, their counts, shingles per text).

    A text of one to four words is one shingle; a text without words has none.
    """
    words, counts = hash_words(texts)
    values, starts = hash_windows(words, counts, SHINGLE)
    owner = np.searchsorted(np.cumsum(counts), starts, side="right")
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        first = (np.cumsum(counts) - counts)[short]
        whole = np.array([mix(np.add.reduce(words[a:a + n] * np.arange(3, 2 * n + 3, 2, dtype=np.uint64), keepdims=True))[0]
                          for a, n in zip(first, counts[short])], np.uint64)
        values, owner = np.concatenate([values, whole]), np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return values[at], np.diff(np.append(at, len(values))), np.bincount(owner[at], minlength=len(texts))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of batches that hold a bounded amount of text; the text is the last column, null is empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
        for a, b in slices([len(t) for t in texts]):
            yield batch.slice(a, b - a), texts[a:b]


def slot_counts(held: DataFrame, slots: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How many sets hold a shingle of each slot; ``slots`` gives those of a batch, one for each distinct shingle of a set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.uint32)
        for batch in batches:
            for found in slots(batch):
                np.add.at(counts, found, 1)
        pieces = counts.reshape(-1, PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_pydict({"piece": used.astype(np.int32), "counts": pa.array([pieces[i].tobytes() for i in used], pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(PIECE, np.int64)
        for batch in rows.to_batches():
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_py(), np.uint32)
        return pa.table({"piece": rows["piece"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    found = map_batches(held, count, "piece int, counts binary").groupBy("piece").applyInArrow(add, "piece int, counts binary").toArrow()
    result = np.zeros((SLOTS // PIECE, PIECE), np.int64)
    for piece, counts in zip(found["piece"].to_pylist(), found["counts"].to_pylist()):
        result[piece] = np.frombuffer(counts, np.int64)
    return result.reshape(-1)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each slot occur, at least 1.

    A shingle's count includes the others of its slot. What these add on average is taken off again, so
    that in a large corpus the rare ones still differ from those in many documents.
    """

    def slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in _texts([batch]):
            yield (shingles(texts)[0] >> np.uint64(32)) % np.uint64(SLOTS)

    counts = slot_counts(docs.select("text"), slots)
    return np.maximum(counts - counts.sum() // SLOTS, 1)


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of the shingles of each slot, as a share of that of a shingle in one document."""
    total = max(docs.count(), 1)
    return (np.log1p(total / document_frequencies(docs)) / np.log1p(total)).astype(np.float32)


def weights(values: np.ndarray, counts: np.ndarray, idf: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weight of each shingle: (1 + ln count) times its factor in ``idf`` (shingles ascending, factors), or 1."""
    result = 1 + np.log(counts)
    keys, factors = idf
    if len(keys):
        at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
        result *= np.where(keys[at] == values, factors[at], 1)
    return result


@lru_cache(maxsize=1)
def _draws() -> np.ndarray:
    """Random draws of weighted sampling for every rounded weight, 65,536 each.

    The upper half of a draw is its key, the smallest of which is the sample; the lower half goes into the sample's name.
    """
    rng = np.random.default_rng(5)
    r, c, beta = rng.gamma(2, 1, 1 << 16), np.log(rng.gamma(2, 1, 1 << 16)), rng.random(1 << 16)
    draws = np.empty((2 * LEVELS + 1, 1 << 16), np.uint64)
    for row, level in zip(draws, range(-LEVELS, LEVELS + 1)):
        t = np.floor(STEP * level / r + beta)
        key = np.exp(c - r * (t - beta) - r).astype(np.float32).view(np.uint32).astype(np.uint64)
        row[:] = key << np.uint64(32) | t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)
    return draws.reshape(-1)


def samples(values: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SAMPLES consistent weighted samples of each set; set i begins at starts[i]."""
    draws = _draws()
    level = np.clip(np.rint(np.log(weight) / STEP), -LEVELS, LEVELS).astype(np.int64) + LEVELS << 16
    out = np.empty((len(starts), SAMPLES), np.uint64)
    for k in range(SAMPLES):
        h = values * (mix(np.array([k + 1], np.uint64))[0] | np.uint64(1))
        name = (h >> np.uint64(16)) & np.uint64(0xFFFFFFFF)
        drawn = draws.take(level | (h >> np.uint64(48)).view(np.int64), mode="clip")  # all are within bounds
        out[:, k] = np.minimum.reduceat(drawn ^ name, starts)
    return out


def sign(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Content digest and band hashes of every document, BANDS for each weighting; without words it has no bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _texts(batches):
            values, counts, sizes = shingles(texts)
            bands = np.empty((0, 2 * BANDS), np.uint64)
            if len(values):
                starts = (np.cumsum(sizes) - sizes)[sizes > 0]
                plain = 1 + np.log(counts)
                rare = plain * idf[(values >> np.uint64(32)) % np.uint64(SLOTS)]
                drawn = np.concatenate([samples(values, w, starts) for w in (plain, rare)], axis=1).reshape(-1, 2 * BANDS, ROWS)
                factors = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64)).reshape(2 * BANDS, ROWS) | np.uint64(1)
                bands = mix((mix(drawn) * factors).sum(axis=2, dtype=np.uint64))
            offsets = np.concatenate([[0], np.cumsum((sizes > 0) * 2 * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.ListArray.from_arrays(offsets, bands.reshape(-1).view(np.int64))],
                names=["doc_id", "content", "bands"])

    rows = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("content"), "text")
    return map_batches(rows, run, SIGNED_SCHEMA)


def shared_buckets(signed: DataFrame) -> DataFrame:
    """(bucket, doc_id, size) of every band hash that several documents have."""
    members = signed.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(sizes, "bucket")


def candidate_pairs(crowded: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of documents to compare first, from the shared buckets.

    Small buckets give all their pairs. In a large one, every member is paired with the hubs: of each
    of HUBS random parts of the bucket, the member that meets the most documents over all its
    buckets, which is the text that the others derive from. The pairs grow with the members only.
    """
    small = crowded.where(F.col("size") <= PAIRED_MEMBERS).groupBy("bucket").agg(
        F.sort_array(F.collect_list("doc_id")).alias("ids"))
    paired = small.select(F.explode("ids").alias("a"), "ids").select("a", F.explode("ids").alias("b")).where("a < b")

    large = crowded.where(F.col("size") > PAIRED_MEMBERS)
    met = large.groupBy("doc_id").agg(F.sum("size").alias("met"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))
    hubs = (large.join(met, "doc_id").groupBy("bucket", part.alias("part"))
            .agg(F.max(F.struct("met", "doc_id")).alias("hub"))
            .groupBy("bucket").agg(F.sort_array(F.collect_list("hub.doc_id")).alias("hubs")))
    # A document meets the same hubs in most of its buckets: gather them before making pairs.
    partners = large.join(hubs, "bucket").groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("hubs"))).alias("hubs"))
    linked = partners.select("doc_id", F.explode("hubs").alias("hub")).where("doc_id != hub").select(
        F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))
    return paired.union(linked).distinct()


def weighted_jaccard(a: np.ndarray, b: np.ndarray, idf: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two lists of shingles, each repeated as often as it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    sides = []
    for own in (place[:len(a)], place[len(a):]):
        n = np.bincount(own, minlength=len(values))
        sides.append(np.where(n > 0, weights(values, np.maximum(n, 1), idf), 0))
    return float(np.minimum(*sides).sum() / max(np.maximum(*sides).sum(), 1e-12))


def shingle_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingles of every document that occurs in ``pairs``, written to shared storage."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _texts(batches):
            values, counts, sizes = shingles(texts)
            flat = np.repeat(values, counts)
            ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)]
            # Half of each hash is enough to tell the shingles of two documents apart.
            raw = memoryview((flat >> np.uint64(32)).astype("<u4").tobytes())
            held = [bytes(raw[4 * a:4 * b]) for a, b in zip([0, *ends.tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(held, pa.binary())], names=["doc_id", "shingles"])

    involved = pairs.select(F.explode(F.array("a", "b")).alias("involved")).distinct()
    texts = docs.join(involved.hint("shuffle_hash"), F.col("doc_id") == F.col("involved"), "left_semi")
    folder = fresh_folder(docs.sparkSession, "shingles")
    map_batches(texts.select("doc_id", "text"), cut, SHINGLES_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def similarity(a: np.ndarray, b: np.ndarray, idf: np.ndarray) -> float:
    """Similarity by term frequency or, where that is below SIMILARITY, with ``idf`` (by slot) if this is more."""
    plain = weighted_jaccard(a, b, (a[:0], idf[:0]))
    if plain >= SIMILARITY:
        return plain
    keys = np.union1d(a, b)
    return max(plain, weighted_jaccard(a, b, (keys, idf[keys % SLOTS])))


def compared(sets: DataFrame, pairs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``pairs`` (a, b) with their similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [similarity(np.frombuffer(x.as_py(), "<u4"), np.frombuffer(y.as_py(), "<u4"), idf)
                       for x, y in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(similar, pa.float64())], names=["a", "b", "similarity"])

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    return map_batches(pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b"), compare,
                       "a long, b long, similarity double")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; the root is the smallest node of its component.

    Each round points every node's neighbours at the smallest node among them, first the larger
    neighbours, then the smaller, until nothing changes. A node's many neighbours are never gathered.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u"), F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.union(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def rare_shingles(sets: DataFrame, idf: np.ndarray) -> DataFrame:
    """(doc_id, shingle, before, total, idf_before, idf_total): shingles that could be the first a near copy has in common.

    All sets are put in one order, rare shingles first. ``before`` is the weight of a set's shingles
    ahead of this one. Where it exceeds 1 - SIMILARITY of the total by both weightings, too little is left to share.
    """
    counts = slot_counts(sets.select("shingles"), lambda batch: (
        np.unique(np.frombuffer(x.as_py(), "<u4")) % SLOTS for x in batch.column(0)))
    columns = ("before", "total", "idf_before", "idf_total")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, held in zip(batch.column(0).to_pylist(), batch.column(1)):
                values, n = np.unique(np.frombuffer(held.as_py(), "<u4"), return_counts=True)
                order = np.lexsort((values, counts[values % SLOTS]))
                values, plain = values[order], 1 + np.log(n[order])
                near, figures = np.zeros(len(values), bool), []
                for weight in (plain, plain * idf[values % SLOTS]):
                    before, total = np.cumsum(weight) - weight, weight.sum()
                    near |= before <= (1 - SIMILARITY + 1e-6) * total
                    figures += [before, np.full(len(values), total)]
                # A shingle alone in its slot is in no other set.
                kept = near & (counts[values % SLOTS] > 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.full(kept.sum(), doc), "shingle": values[kept].astype(np.int64),
                    **{c: x[kept] for c, x in zip(columns, figures)}})

    return map_batches(sets.select("doc_id", "shingles"), cut, "doc_id long, shingle long, " + ", ".join(f"{c} double" for c in columns))


def settle_buckets(crowded: DataFrame, first: DataFrame, roots: DataFrame, sets: DataFrame, idf: np.ndarray) -> DataFrame:
    """``roots`` (node, root) after the links that the hubs of large buckets left unseen.

    A large bucket is open while its members lie in several components. Members of open buckets meet
    again wherever they hold the same rare shingle, but for those of the shingle's largest component
    among themselves. If that is the first shingle two sets have in common, they share at most
    what follows it, so a pair is compared only if this suffices for SIMILARITY: no link is missed.
    """
    placed = crowded.where(F.col("size") > PAIRED_MEMBERS).join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    still_open = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    involved = materialize(placed.join(still_open, "bucket").select("doc_id", "root").distinct())
    rare = materialize(rare_shingles(sets.join(involved, "doc_id", "left_semi"), idf).join(involved, "doc_id"))

    largest = (rare.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most"))
               .where("n > most").select("shingle", "main", F.ceil((F.col("n") - F.col("most")) / MET_AT_ONCE).alias("parts")))
    holders = rare.join(largest, "shingle")
    left = holders.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("x")
    right = holders.where("root != main").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).alias("y")
    enough = " OR ".join(
        f"least(x.{w}total - x.{w}before, y.{w}total - y.{w}before) >= {SIMILARITY / (1 + SIMILARITY) - 1e-6} * (x.{w}total + y.{w}total)"
        for w in ("", "idf_"))
    met = left.join(right, F.expr(f"x.shingle = y.shingle AND x.part = y.part AND x.root != y.root AND ({enough})"))
    pairs = materialize(met.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
                        .distinct().join(first.select("a", "b"), ["a", "b"], "left_anti"))
    near = materialize(compared(sets, pairs, idf).where(F.col("similarity") >= SIMILARITY))
    return roots if near.isEmpty() else components(near.select("a", "b").union(roots))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document in ``docs`` (doc_id, text): doc_id and class_id, its smallest member.

    Documents are linked if their texts are equal or reach SIMILARITY. A text without words, or null,
    is alone in its class. Rows without a doc_id are left out; rows that repeat a doc_id count as
    one document with several texts, and yield one row.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    idf = inverse_frequencies(docs)
    folder = fresh_folder(docs.sparkSession, "signatures")
    sign(docs, idf).write.parquet(folder)
    signed = docs.sparkSession.read.parquet(folder)
    worded = signed.where(F.size("bands") > 0)
    # Equal texts have equal bands, so any copy's bands serve for all.
    contents = worded.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = worded.join(contents, "content")
    distinct = copies.where("doc_id = first").select("doc_id", "bands")
    crowded = materialize(shared_buckets(distinct))
    pairs = materialize(candidate_pairs(crowded))
    sets = shingle_sets(docs, pairs)
    first = materialize(compared(sets, pairs, idf))
    near = first.where(F.col("similarity") >= SIMILARITY).select("a", "b")
    same = copies.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    roots = settle_buckets(crowded, first, components(near.union(same)), sets, idf)
    ids = signed.select("doc_id").distinct()
    return ids.join(roots, ids["doc_id"] == roots["node"], "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(documents(spark, root))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every class of near copies: the one with the smallest id.

    A row without a doc_id stays. Of rows that repeat a doc_id one stays.
    """
    classes = duplicate_classes(docs)
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    first = classes.where("doc_id = class_id").join(repeated, "doc_id", "left").select(
        F.col("doc_id").alias("_kept"), F.col("rows").isNotNull().alias("_repeated"))
    kept = docs.join(first.hint("shuffle_hash"), F.col("doc_id").cast("long") == F.col("_kept"), "left")
    single = kept.where("doc_id IS NULL OR NOT _repeated").select(*[F.col(f"`{c}`") for c in docs.columns])
    several = kept.where("_repeated").dropDuplicates(["doc_id"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    return single.union(several)
