"""The corpus pipeline: every stage on rows made for it, and the whole on the sample tables."""

import sentencepiece

import corpus_pipeline
from corpus_pipeline import STAGES, run
from loanlens.llm.pieces import read_model


def test_whole_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = run(spark, sf001)
    assert out.columns == [*docs.columns, "ids", "n_tokens"]
    before = {r["doc_id"]: r for r in docs.collect()}
    rows = out.collect()
    assert 0.8 * len(before) < len(rows) < len(before)
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    texts = [r["text"] for r in rows]
    assert len(set(texts)) == len(texts)
    for r in rows:
        assert library.decode(r["ids"]) == r["text"] and r["n_tokens"] == len(r["ids"])
        assert r["text"] == before[r["doc_id"]]["text"] or "[REDACTED]" in r["text"]
    passages = [r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert not any(p in t for p in passages for t in texts)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1 AND toxic = 0").collect()
    kept = {r["doc_id"] for r in rows}
    assert sum(r["doc_id"] in kept for r in labels) > 0.85 * len(labels)


def test_stages_take_odd_rows(spark, sf001):
    long = "The cat sat on the mat and looked at the other cats in the garden of the house. " * 3000
    rows = [(1, "The cat sat on the mat.", "en", None, 5), (None, "The dogs are in the garden.", "en", "s", None),
            (2, None, None, None, None), (3, "", "en", "s", 0), (4, long, "en", "s", 1), (4, long, "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for name, stage in STAGES:
            out = stage(spark, table, sf001)
            rows = out.count()
            assert rows == 0 if not table.head(1) else rows >= 3
            if name != STAGES[-1][0]:
                assert out.columns == table.columns


def test_stage_names():
    assert len({name for name, _ in corpus_pipeline.STAGES}) == 5
