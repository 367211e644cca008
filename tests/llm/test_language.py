"""Language identification: held-out accuracy, and the defined results of odd rows."""

import numpy as np

from loanlens.llm.language import (
    document_languages, identify_languages, keep_identified, learn_languages, letter_vectors, plain_vectors, profiles,
)


def test_held_out_accuracy(spark, sf001):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).where("held_out").collect()
    assert len(rows) > 150
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in rows]) > 0.97


def plain_profile(text):
    """The sum of bound trigram vectors, letter by letter."""
    numbers = [0]
    for c in text.lower() + " ":
        n = ord(c) - ord("a") + 1 if c.isalpha() else 0
        if n or numbers[-1]:
            numbers.append(n)
    vectors = dict(zip(numbers, letter_vectors(np.array(numbers)).astype(int)))
    grams = zip(numbers, numbers[1:], numbers[2:])
    return sum((np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c] for a, b, c in grams), np.zeros(512, int))


def test_profiles_equal_those_made_letter_by_letter():
    texts = ["ab c", "", "É9é", "x" * 50, "Der Größte!\n\nÜber alles", "Привет, мир", "a", "语言识别 ok", "\U00020000a 7"]
    (_, found), = profiles(texts, plain_vectors())
    for text, vector in zip(texts, found):
        assert np.array_equal(vector, plain_profile(text)), text


def test_many_different_letters():
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 9000)))
    (_, found), = profiles([text], plain_vectors())
    assert np.array_equal(found[0], plain_profile(text))


def test_scripts_without_a_common_letter_do_not_resemble_each_other(spark):
    russian, greek = "Это предложение написано по-русски", "Αυτή είναι μια ελληνική πρόταση"
    (_, (a, b)), = profiles([russian, greek], plain_vectors())
    assert abs(a @ b) / np.linalg.norm(a) / np.linalg.norm(b) < 0.2
    learned = learn_languages(spark.createDataFrame([(russian, "ru"), (greek, "el")], "text string, lang string"))
    docs = spark.createDataFrame([(1, "написано"), (2, "ελληνική"), (3, "the quick brown fox " * 100), (4, russian * 9)],
                                 "doc_id long, text string")
    assert [r["lang_pred"] for r in identify_languages(docs, learned).collect()][:2] == ["ru", "el"]
    assert [r["doc_id"] for r in keep_identified(docs, learned).collect()] == [1, 2, 4]


def test_odd_rows(spark):
    learned = learn_languages(spark.createDataFrame(
        [("the cat and the dog", "en"), ("le chat et les chiens", "fr"), (None, "de"), ("x", None), ("123", "zz")],
        "text string, lang string"))
    assert sorted(learned) == ["en", "fr"]
    rows = [(1, None), (1, ""), (None, "the dog"), (2, "123 !?"), (3, "les chats " * 30000), (3, "le")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    found = identify_languages(docs, learned).collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "en", "und", "fr", "fr"]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert identify_languages(docs.limit(0), learned).count() == 0
    assert identify_languages(docs, {}).where("lang_pred != 'und'").count() == 0
