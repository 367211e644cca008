"""The piece codec agrees with the sentencepiece library, id by id."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from loanlens.llm.batches import WordCodes, slices
from loanlens.llm.pieces import PieceCodec, decode, encode, read_model, round_trip_digests

ODD_TEXTS = [
    "", " ", "   x", "x   ", " " * 15, "a" + " " * 15 + "b", " " * 31 + "\n", " " * 47 + "zz", " " * 1000, "▁a ▁▁ b",
    "  Hello  world\n\tfoo ￼ ① ﬁ 　x é é 中🎉 \0 <s> </s> <unk> <0x41>", "a" * 500, "ab" * 300 + "c", "的我们中国人民" * 80,
    "0123456789" * 9, "\n\n\n   \n  x",
]


@pytest.fixture(scope="module")
def model():
    return read_model()


def random_texts(library, seed=1, n=1500):
    rng = random.Random(seed)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    letters = "abctheing ,.▁\n0éß中 \t<>=_- "
    return ["".join(rng.choices(source, k=rng.randint(1, 40))) for _ in range(n) for source in (pieces, letters, "aenrst ")]


def test_ids_and_texts_equal_the_library(model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = PieceCodec(model)
    words = WordCodes(codec.merge, limit=500)  # a small store is emptied along the way
    texts = ODD_TEXTS + random_texts(library)
    for a, b in slices([len(t) for t in texts], 3000):
        ids, counts = codec.encode_all(texts[a:b], words)
        parts = np.split(ids, np.cumsum(counts)[:-1])
        wanted = library.encode(texts[a:b], add_bos=True, add_eos=True)
        assert [p.tolist() for p in parts] == wanted
        assert [t.decode() for t in codec.decode_all(ids, counts)] == [library.decode(w) for w in wanted]


def test_digests_of_odd_rows(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(1, None), (None, "a b"), (1, "a b"), (1, "a b"), *[(10 + i, t) for i, t in enumerate(ODD_TEXTS)]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_tokens string")
    found = sorted(map(tuple, round_trip_digests(docs, model).collect()), key=str)
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert found == sorted(expected, key=str)
    assert round_trip_digests(docs.limit(0), model).count() == 0


def test_round_trip_keeps_other_columns(spark, model):
    docs = spark.createDataFrame([(1, "Hello  world", "old"), (2, None, None)], "doc_id long, text string, ids string")
    coded = encode(docs, model)
    assert coded.columns == ["doc_id", "text", "ids"]
    back = decode(coded, model, to="decoded").orderBy("doc_id").collect()
    assert [r["decoded"] for r in back] == ["Hello  world", ""]
