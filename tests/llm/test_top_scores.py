"""Top-k search against scoring and sorting everything."""

import math
import random

from pyspark.sql import functions as F

from loanlens.llm import top_scores
from loanlens.llm.top_scores import LIMIT, top_k


def brute_force(rows, k):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in whole:
        if i % 100 == 0:
            scored = [(-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i and len(w) == len(v)]
            out += [(i, r, j, -s) for r, (s, j) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def random_rows(n):
    rng = random.Random(11)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(4)]) for i in range(n)]
    same = rows[7][1]
    rows = [(i, same if i % 3 == 0 else v) for i, v in rows]  # a third of all vectors are equal
    rows[5], rows[6], rows[8] = (5, None), (6, [1.0, None, 0.0, 0.0]), (8, [float("nan"), 0.0, 0.0, 0.0])
    return [*rows, (None, [1.0] * 4), (n, [float("inf")] * 4), (n + 1, [1.0, 2.0]), (100 * n, [3.0, 1.0])]


def test_equals_brute_force_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "QUERY_BLOCK", 8)
    rows = random_rows(900)
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int").repartition(5)
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    assert sorted(map(tuple, top_k(df, F.col("vec_id") % 100 == 0).collect())) == brute_force(rows, 10)


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [-3.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_k(df, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 2 << 20), (0, 2, 2, -3 << 20)]
    assert top_k(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert top_k(df.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0


def test_huge_components_leave_other_scores_exact(spark):
    vectors = {0: [1.0, 0.0], 1: [2.0, 1.0], 2: [0.0, 1e14], 3: [-3.0, 1e300], 4: [0.5, -1e300], 100: [0.0, 1e12]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {i: [max(min(math.floor(1024 * x), 2**63 - 1), 1 - 2**63) for x in v] for i, v in vectors.items()}
    wanted = set()
    for q in (0, 100):
        scores = {i: sum(a * b for a, b in zip(whole[q], v)) for i, v in whole.items() if i != q}
        scores = {i: max(min(s, LIMIT), -LIMIT) for i, s in scores.items()}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:3]
        wanted |= {(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in top_k(frame, F.col("vec_id") % 100 == 0, 3).collect()} == wanted
