"""Reading folders of text files, with each line's file and number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.session import fresh_folder

# Splits, of up to 128 MB of text each, whose first line numbers are broadcast to the line tasks.
BROADCAST_SPLITS = 100_000


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files at or below ``path``: file_name (its full path), line_no from 1, value.

    Files may be plain or compressed. Large plain files are read in several splits, so a line's number is
    its place in the split plus the lines of the splits before. The lines are written to shared storage
    once: compressed files are unpacked a single time, and places cannot change between two reads.
    """
    staged = fresh_folder(spark, "numbered-lines")
    (
        spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("place"), "value")
        .write.parquet(staged)
    )
    lines = spark.read.parquet(staged)
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("file_name", "split",
                           (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    if splits.count() <= BROADCAST_SPLITS:
        shifts = F.broadcast(shifts)
    return lines.join(shifts, ["file_name", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "value")
