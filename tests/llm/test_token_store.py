"""Simple-8b coding and the token store return exactly what went in."""

import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm.token_store import pack, read_tokenizer, read_tokens, token_positions, unpack, write_tokens


@pytest.mark.parametrize("top", [1, 2, 50, 49408, 1 << 20, 1 << 31, (1 << 60) - 1])
def test_pack_round_trip(top):
    rng = np.random.default_rng(top % 97)
    for n in (0, 1, 59, 1023, 1024, 1025, 5000):
        ids = (rng.random(n) ** 4 * top).astype(np.int64)
        words, block_words = pack(ids)
        assert len(words) == block_words.sum()
        assert np.array_equal(unpack(words, block_words, n), ids)


def test_pack_rejects_ids_without_a_code():
    with pytest.raises(ValueError):
        pack(np.array([1 << 60]))


def test_store_equals_the_library(spark):
    definition = read_tokenizer()
    library = Tokenizer.from_str(definition)
    rng = random.Random(3)
    letters = "abc ABC's 12 .,!\n\té́Σσς İ中　<|endoftext|>"
    texts = ["", None, "<|endoftext|>x <|startoftext|>", "It's  1234 ΑΣ ΑΣ.", "\u0301 a\n\u0301b"]
    texts += ["".join(rng.choices(letters, k=rng.randint(0, 90))) for _ in range(300)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    docs = spark.createDataFrame([*zip(ids, texts, texts), (None, "no id", "x")], "doc_id long, text string, start string")
    folder = tempfile.mkdtemp(prefix="loanlens-tokens-") + "/store"
    write_tokens(docs.repartition(4), definition, 2, folder)

    expected, start = {}, 0
    for doc_id, text in [(None, "no id"), *sorted(zip(ids, texts))]:
        coded = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected[doc_id] = (start, coded)
        start += len(coded)
    assert {r["doc_id"]: (r["start"], r["ids"]) for r in read_tokens(spark, folder).collect()} == expected
    sums = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_positions(spark, folder).collect()}
    assert sums == {d: (s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for d, (s, i) in expected.items()}


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="loanlens-tokens-") + "/store"
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), read_tokenizer(), 2, folder)
    assert token_positions(spark, folder).count() == 0
