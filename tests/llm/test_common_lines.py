"""Removed lines against a count over all documents, one line at a time."""

import hashlib
import random
from collections import Counter

from loanlens.llm.common_lines import cleaned_documents, without_common_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def brute_force(docs, min_documents=10, min_chars=1):
    holders = Counter(k for text in {(i, t): t for i, t in docs}.values() for k in {key(x) for x in (text or "").split("\n")})
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or holders[key(x)] < min_documents]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_equals_count_of_all_lines(spark):
    rng = random.Random(9)
    shared = ["Home", " HOME\t", "home\r", "É", "é", "", " ", " Home", "Straße", "a\x0bb", "Terms of use", "x" * 5000]
    texts = [None, "", "\n", "\n\n", "Home", "home\nhome"]
    texts += ["\n".join(rng.choice(shared) if rng.random() < 0.6 else f"line {rng.randrange(60)}"
                        for _ in range(rng.randint(0, 12))) for _ in range(120)]
    docs = [*zip(rng.sample(range(1000), len(texts)), texts), (None, "Home\nown"), (None, None)]
    docs += docs[20:24]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, keep string, digest int")
    for limits in ((10, 1), (3, 5)):
        found = without_common_lines(frame.repartition(4), *limits)
        assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(docs, *limits)
    assert without_common_lines(frame.limit(0)).count() == 0


def test_whole_table(spark, odd):
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    found = cleaned_documents(spark, odd)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(
        [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in brute_force(docs)], key=str)
    assert not any("Python" in line or "Arrow" in line for line in found._jdf.queryExecution().toString().splitlines())
