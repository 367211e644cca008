"""Hash trees against trees built level by level in one list."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm.manifest import COLUMNS, layout, proof_digest, prove_rows


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(leaves):
    """(root, siblings of every leaf)"""
    proofs, level, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for proof, at in zip(proofs, places):
            proof += level[at ^ 1:(at ^ 1) + 1]
        level = [digest("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
        places = [at // 2 for at in places]
    return level[0], proofs


def brute_force(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(r) for r in groups[g]]) for g in names}
    root, upper = climb([trees[g][0] for g in names])
    return sorted(((r[0], leaf(r), trees[g][0], root, digest("".join(proof + above)))
                   for g, above in zip(names, upper) for r, proof in zip(groups[g], trees[g][1])), key=str)


def documents(sizes, seed=1):
    rng = random.Random(seed)
    ids = iter(rng.sample(range(100_000), sum(sizes.values())))
    return [(next(ids), rng.choice([None, "web", "Bücher"]), lang, rng.choice([None, 7, 120]), rng.choice([None, "", "né\n" * 9]))
            for lang, size in sizes.items() for _ in range(size)]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("height", [1, 2, 10])
def test_equals_trees_built_in_one_list(spark, height):
    rows = documents({None: 5, "": 1, "de": 2, "en": 70, "z": 16, "é": 17, "Z": 3})
    rows += rows[:2] + [(None, "web", "en", 1, "a"), (None, None, "en", None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", digest string").repartition(3)
    received = F.struct(*[F.expr("if(n_chars = 7, 8, n_chars)").alias(c) if c == "n_chars" else F.col(c) for c in COLUMNS])
    found = prove_rows(docs.withColumn("copy", received), "copy", height).withColumn("proof", proof_digest(F.col("path"))).collect()
    assert sorted(((r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found), key=str) == brute_force(rows)
    changed = {leaf(r) for r in rows if r[3] == 7}
    assert all(r["verified"] == (r["leaf"] not in changed) == (r["folded_root"] == r["root"]) for r in found)


def test_trees_of_several_blocks(spark):
    rows = documents({"en": 3000, "fr": 1025})
    found = prove_rows(spark.createDataFrame(rows, SCHEMA)).withColumn("proof", proof_digest(F.col("path")))
    found = found.select("doc_id", "leaf", "subroot", "root", "proof").collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(rows)


def test_single_row_and_no_rows(spark):
    rows = documents({"en": 1})
    docs = spark.createDataFrame(rows, SCHEMA)
    found = prove_rows(docs.withColumn("copy", F.struct(*COLUMNS)), "copy").collect()
    assert [(r["leaf"], r["subroot"], r["root"], r["path"], r["verified"]) for r in found] == [(leaf(rows[0]),) * 3 + ("", True)]
    assert prove_rows(docs.limit(0)).count() == 0


def test_subtrees_are_stored_together():
    assert layout(4).tolist() == [0, 1, 2, 3, 6, 9, 12, 4, 5, 7, 8, 10, 11, 13, 14]
    assert all(np.array_equal(np.sort(layout(n)), np.arange(2**n - 1)) for n in range(1, 12))
