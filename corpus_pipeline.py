"""Prepare a document corpus for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame. Its result is written to
shared storage as Parquet and read again as the next stage's ``docs``, so a lost executor never sends
the work back beyond the stage before, and the stage's own input is dropped. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import decontaminate, language, near_copies, pieces, secret_scan
from loanlens.session import WorkTables, fresh_folder


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach."""
    return language.keep_identified(docs, language.learn_languages(docs.where(~language.held_out())))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of exact or near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secret_scan.redact(docs, secret_scan.new_ledger(spark, fresh_folder(spark, "secret-ledger")))


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's piece ids and their number."""
    return pieces.encode(docs, pieces.read_model()).withColumn("n_tokens", F.size("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    tables, before = WorkTables(spark, "corpus"), None
    for name, stage in STAGES:
        docs = tables.write(stage(spark, docs, root), name)
        if before:
            tables.drop(before)
        before = name
    return docs
