"""Ranked word search against scores computed one document at a time."""

import math
import random
import re
from collections import Counter

import pytest

from loanlens.llm import lexical_search
from loanlens.llm.lexical_search import benchmark_matches, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k=10):
    counts = [(i, Counter(split(t))) for i, t in docs]
    number = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        scored = []
        for doc, own in counts:
            m = 25 + 75 * own.total() * number // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m)) for t in split(text) if own[t])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return found


def test_equals_scores_of_single_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE", 50)
    monkeypatch.setattr(lexical_search, "CELLS", 2000)
    monkeypatch.setattr(lexical_search, "ITEM_TILE", 3)
    rng = random.Random(4)
    words = ["Été", "ÉTÉ", "a", "B2", "b2", "x_y", "naïve", "東京", "don't", "\x7f", *map(str, range(60))]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(150)]
    texts += texts[:30] + [None, "", "...", "a " * 3000]
    docs = [*zip(rng.sample(range(1000), len(texts)), texts), (None, texts[0])]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(8)] + [(90, None), (91, "unknown"), (92, "a " * 40)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = search(frame, spark.createDataFrame(items + items[:1], "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == brute_force(docs, items)


def test_sums_stay_exact_for_heavy_items(spark, monkeypatch):
    # With this bound, every item's weights are split over several matrices.
    monkeypatch.setattr(lexical_search, "WEIGHTS", 700)
    docs = [(i, f"a{i % 7} b{i % 3} c" + " d" * (i % 5)) for i in range(60)]
    items = [(1, "a1 a2 b1 c d d"), (2, "a3 " * 500)]
    found = search(spark.createDataFrame(docs, "doc_id long, text string"),
                   spark.createDataFrame(items, "item_id long, text string"), 4)
    assert {tuple(r) for r in found.collect()} == brute_force(docs, items, 4)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("block", [500_000, 400])
def test_whole_tables(spark, odd, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").distinct().collect()]
    assert {tuple(r) for r in benchmark_matches(spark, odd).collect()} == brute_force(docs, items)
