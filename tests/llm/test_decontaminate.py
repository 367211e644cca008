"""Benchmark passages: planted copies are found within the edit budget, and nothing else."""

import random
import time

import numpy as np

from loanlens.llm import decontaminate
from loanlens.llm.decontaminate import Benchmark, banded_costs, find_leaks, reduce_texts, without_leaks


def plain_distance(item, text):
    """Edits between ``item`` and its best stretch of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def reduced(text):
    return reduce_texts([text])[0].tolist()


def edit(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "q"]) + text[at + 1:]
    return text


def sentence(rng, n):
    return " ".join("".join(rng.choices("aeinrst", k=rng.randint(2, 9))) for _ in range(n))


def test_banded_costs_equal_the_full_table():
    rng = random.Random(1)
    for _ in range(150):
        item = "".join(rng.choices("abcd", k=rng.randint(1, 30)))
        text = "".join(rng.choices("abcd", k=rng.randint(0, 12))) + edit(rng, item, rng.randint(0, 3)) + "ab"
        costs, _ = banded_costs(np.array([*map(ord, item)]), np.array([*map(ord, text)]), -len(item), len(text))
        assert costs.min() == plain_distance(item, text)


def test_finds_what_the_full_table_finds():
    rng = random.Random(2)
    items = [sentence(rng, rng.randint(4, 60)) for _ in range(12)]
    texts = []
    for k in range(60):
        item = rng.choice(items)
        budget = int(len(item) * 0.06)
        texts.append(sentence(rng, rng.randint(0, 20)) + " " + edit(rng, item, rng.randint(0, budget + 3)) + ". " + sentence(rng, rng.randint(0, 20)))
    index = Benchmark(list(enumerate(items)))
    found = {(o, index.ids[i]) for o, i, *_ in index.leaks(texts)}
    wanted = {(o, index.ids[i]) for o, t in enumerate(texts) for i in range(len(index.ids))
              if plain_distance(index.texts[i].tolist(), reduced(t)) <= index.edits[i]}
    assert found == wanted and len(wanted) > 25


def test_repetitive_texts_are_one_passage_and_take_seconds():
    index = Benchmark([(0, "ha " * 100), (1, "a passage that is only here once")])
    text = "Well: " + "ha " * 330_000 + "and a passage that is only here once."
    begun = time.monotonic()
    found = sorted(index.leaks([text, "ha " * 90]))
    assert time.monotonic() - begun < 30
    first, second = found
    assert first == (0, 0, 6, 6 + 3 * 330_000 - 1, 0)
    assert second[:2] == (0, 1) and text[second[2]:second[3]] == "a passage that is only here once"


def test_rows_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 60)
    passage = "The quick brown fox jumps over the lazy dog, and then it sleeps."
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, ""), (None, "another passage that is long enough"), (4, "short")],
                                      "item_id long, text string")
    rows = [(1, "x " * 30 + passage.upper().replace(",", " --") + " y"), (2, "clean and short"), (None, passage), (3, None), (4, ""),
            (4, "So another passage that is long enough!")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    leaks = find_leaks(docs, benchmark).collect()
    assert sorted(((r["doc_id"], r["item_id"]) for r in leaks), key=str) == [(1, 1), (4, None), (None, 1)]
    first = next(r for r in leaks if r["doc_id"] == 1)
    assert rows[0][1][first["start"]:first["end"]] == passage.upper().replace(",", " --")[:-1]
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect())) == [2, 3, 4]
    assert without_leaks(docs, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(docs.limit(0), benchmark).count() == 0
