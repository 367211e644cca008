"""Near-copy classes against exact similarities of all pairs."""

import random

import numpy as np

from loanlens.llm.near_copies import (
    SAMPLES, SLOTS, document_frequencies, duplicate_classes, keep_one_of_each, samples, shingles, weighted_jaccard,
)
from loanlens.llm.word_hashes import hash_windows, hash_words

NONE = (np.empty(0, np.uint64), np.empty(0))


def sets_of(text):
    values, counts, _ = shingles([text])
    return np.repeat(values, counts)


def invented(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return words


def test_windows_depend_on_their_words_only():
    words, counts = hash_words(["a b c d", "", "x\ta  b\nc d\r", "a b"])
    assert counts.tolist() == [4, 0, 5, 2]
    values, starts = hash_windows(words, counts, 3)
    assert starts.tolist() == [0, 1, 4, 5, 6]
    assert values[0] == values[3] and values[1] == values[4] and len(set(values.tolist())) == 3


def test_samples_agree_as_often_as_the_sets_are_similar():
    rng = random.Random(2)
    for edits in (2, 8, 20):
        a = invented(rng, 400)
        texts = [" ".join(a), " ".join(edited(rng, a, edits) + a[:60])]
        values, counts, sizes = shingles(texts)
        drawn = samples(values, 1 + np.log(counts), np.cumsum(sizes) - sizes)
        similar = weighted_jaccard(sets_of(texts[0]), sets_of(texts[1]), NONE)
        assert abs((drawn[0] == drawn[1]).mean() - similar) < 4 * (similar * (1 - similar) / SAMPLES) ** 0.5 + 0.02


def classes_of_all_pairs(texts):
    """The smallest member of each text's class, from the similarities of all pairs."""
    sets, root = [sets_of(t or "") for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i]) and len(sets[j]) and weighted_jaccard(sets[i], sets[j], NONE) >= 0.8:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in range(len(texts))}


def test_classes_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "one", "one", "one two", "same words here"]
    for _ in range(40):
        words = invented(rng, rng.randint(20, 300))
        texts += [" ".join(edited(rng, words, k * len(words) // 60)) for k in range(rng.randint(1, 5))]
    hot = invented(rng, 200)
    texts += [" ".join(hot)] * 30 + [" ".join(edited(rng, hot, 3)) for _ in range(40)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, texts[i], "x") for i in order]
    found = dict(map(tuple, duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, class_id string")).collect()))
    assert found == classes_of_all_pairs(texts)


def test_links_apart_from_all_hubs_are_found(spark):
    # Texts of one template are 0.71 similar, so they share large buckets; only each text and its neighbour reach 0.82.
    rng = random.Random(6)
    template, texts = invented(rng, 150), []
    for i in range(300):
        own = [f"own{i}x{k}" for k in range(47)]
        texts += [" ".join(template + own[:30]), " ".join(template + own[:13] + own[30:])]
    # Other texts, so that the template's shingles are not frequent in the whole table.
    texts += [f"other{i} text" for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = {i: i - i % 2 if i < 600 else i for i in range(1200)}
    assert dict(map(tuple, duplicate_classes(docs).collect())) == wanted


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(3, text, "a"), (1, text + " end", "b"), (1, text + " end", "b"), (None, text, "c"), (7, None, "d"), (8, "", None), (9, "other", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, text + " end", "b"), (None, text, "c"), (7, None, "d"), (8, "", None), (9, "other", "e")], key=str)
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_widespread_passages_weigh_less(spark):
    # Each article stands in two templates that half of all texts share: 0.6 similar by words, 0.84 if common ones weigh less.
    rng = random.Random(8)
    templates = [invented(rng, 60), invented(rng, 60)]
    texts = [" ".join(template + article) for article in ([f"a{i}x{k}" for k in range(200)] for i in range(100)) for template in templates]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(map(tuple, duplicate_classes(docs).collect())) == {i: i - i % 2 for i in range(200)}
    assert sorted(r["doc_id"] for r in keep_one_of_each(docs).collect()) == list(range(0, 200, 2))


def test_every_shingle_has_its_document_frequency(spark):
    texts = ["a b c d e f", "a b c d e x", "a b c d e f a b c d e", None, "y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = document_frequencies(docs)
    slots = [(shingles([t])[0] >> np.uint64(32)) % np.uint64(SLOTS) for t in ("a b c d e", "b c d e f", "b c d e x", "y")]
    assert [found[s].tolist() for s in slots] == [[3], [2], [1], [1]]
