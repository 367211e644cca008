"""Remove lines that many documents share, such as menus, notices and licence text.

Each line is known by a hash of its key: the line without outer white space, A-Z in lower case. The
hashes are range-partitioned together with their documents and sorted by hash, document and
position, so that even a line found everywhere is spread over many tasks. Streaming over that order,
the first occurrence in each document counts the document. What comes back per document is not its
text but a bitmap of the lines it keeps, compressed to its runs of ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import documents
from loanlens.session import fresh_folder

BLANK = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["h1", "h2"]
# Rows that agree in id and text are one document.
DOCUMENT = ["doc", "digest"]


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc, digest, n_lines, line, h1, h2) of every line whose key has ``min_chars`` characters or more."""
    lines = (
        docs.select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("digest"),
                    text_lines(F.translate("text", UPPER, LOWER)).alias("lines"))
        .withColumn("n_lines", F.size("lines"))
        .select(*DOCUMENT, "n_lines", F.posexplode("lines").alias("line", "text"))
        .withColumn("key", F.btrim("text", F.lit(BLANK)))
        .where(F.length("key") >= min_chars)
    )
    # The seed is hashed first, so the two hashes are independent: 128 bits in all.
    return lines.select(*DOCUMENT, "n_lines", "line", *[F.xxhash64(F.lit(h), F.col("key")).alias(h) for h in KEY])


def common_keys(places: DataFrame, min_documents: int) -> DataFrame:
    """(h1, h2) of the keys found in at least ``min_documents`` documents."""
    order = [*KEY, *DOCUMENT]
    ranged = places.select(*order, "line").repartitionByRange(*order).sortWithinPartitions(*order, "line")
    # A document's equal lines lie side by side: grouping streams over the ranges without another shuffle.
    firsts = ranged.groupBy(*order).agg(F.first("line").alias("line"))
    counts = firsts.groupBy(*KEY).agg(F.count("line").alias("documents"))
    return counts.where(F.col("documents") >= min_documents).select(*KEY)


def keep_bitmaps(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """For every document that loses lines: doc, digest, n_dropped and ``keep``, the runs of lines it keeps.

    A run is (first line from 1, number of lines). Documents without a row keep every line.
    """
    folder = fresh_folder(docs.sparkSession, "common-lines")
    read = docs.sparkSession.read.parquet
    line_places(docs, min_chars).write.parquet(f"{folder}/places")
    # Written, so that its size is known when the join below is planned.
    common_keys(read(f"{folder}/places"), min_documents).write.parquet(f"{folder}/keys")
    dropped = read(f"{folder}/places").join(read(f"{folder}/keys"), KEY).groupBy(*DOCUMENT, "n_lines").agg(
        F.sort_array(F.collect_set("line")).alias("lines"))
    # Between two dropped lines lies a run of kept ones.
    gaps = F.zip_with(F.concat(F.array(F.lit(-1)), "lines"), F.concat("lines", F.array("n_lines")),
                      lambda a, b: F.struct((a + 2).alias("first"), (b - a - 1).alias("size")))
    dropped.select(*DOCUMENT, F.size("lines").alias("n_dropped"), F.filter(gaps, lambda g: g["size"] > 0).alias("keep")
                   ).write.parquet(f"{folder}/bitmaps")
    return read(f"{folder}/bitmaps")


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap ``keep`` holds; the whole text where it is null."""
    lines = text_lines(text)
    kept = F.flatten(F.transform(keep, lambda run: F.slice(lines, run["first"], run["size"])))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(kept, "\n"))


def without_common_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """doc_id, n_lines, n_dropped and ``kept``, the text without lines found in ``min_documents`` documents.

    ``docs`` has doc_id and text. Lines are compared without outer white space and with A-Z as a-z;
    those left with fewer than ``min_chars`` characters always stay. A null or empty text is one
    empty line. Rows that agree in id and text count as one document, and each is returned; rows
    without an id are told apart by their text.
    """
    bitmaps = keep_bitmaps(docs, min_documents, min_chars)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("own"))
    same = texts["doc_id"].eqNullSafe(bitmaps["doc"]) & (texts["own"] == bitmaps["digest"])
    return texts.join(bitmaps, same, "left").select(
        "doc_id", F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        kept_text(F.col("text"), F.col("keep")).alias("kept"))


def cleaned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's lines, those dropped as common, and a digest of the rest."""
    return without_common_lines(documents(spark, root)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
