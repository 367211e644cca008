"""Removed passages against a search through every window of every document."""

import random
import re

import pytest

from loanlens.llm import repeats
from loanlens.llm.repeats import without_repeats


def brute_force(rows):
    first = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - 49):
            if first[tuple(own[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def invented(rng, n):
    return [f"w{rng.randrange(900)}é" for _ in range(n)]


@pytest.mark.parametrize("part_chars", [10**9, 20_000])
def test_equals_search_of_all_windows(spark, monkeypatch, part_chars):
    monkeypatch.setattr(repeats, "PART_CHARS", part_chars)
    rng = random.Random(part_chars)
    passages = [invented(rng, n) for n in (49, 50, 51, 74, 75, 130)]
    texts = [None, "", " \n", " ".join(["same"] * 300), " ".join(["same"] * 120)]
    for _ in range(250):
        words = invented(rng, rng.randint(0, 60))
        for passage in rng.sample(passages, rng.randint(0, 3)):
            words += passage + invented(rng, rng.randint(0, 9))
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += texts[20:60]
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, places string").repartition(3)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in without_repeats(docs).collect()}
    assert found == brute_force(rows)


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (9, text)], "doc_id long, text string")
    found = sorted(((r["doc_id"], r["n_removed"]) for r in without_repeats(docs).collect()), key=str)
    assert found == [(5, 0), (5, 0), (9, 60), (None, 0)]
    assert without_repeats(docs.limit(0)).count() == 0


def test_passages_with_similar_hashes_are_no_repeats(spark):
    # The hashes of these two passages agree in their upper 40 bits; the third text makes both worth comparing.
    one, other = ([f"w{i}" for i in range(k, k + 50)] for k in (6237, 11929))
    texts = [one, other, one[:25] + other[:25]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert {r["doc_id"]: r["n_removed"] for r in without_repeats(docs).collect()} == {0: 0, 1: 0, 2: 0}
