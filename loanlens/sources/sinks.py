"""Report sinks. Every writer fails when the output folder already exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def claim_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` for a job with several outputs; fails when it already exists."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder):
        raise FileExistsError(path)
    fs.mkdirs(folder)


def write_ranking_text(ranking: DataFrame, path: str, key: str = "industry", count: str = "loans",
                       order: str = "position") -> None:
    """One text file of ``key<TAB>count`` lines in ranking order; null keys as empty text.

    A ranking has one row per distinct key, so a single output task is fine.
    """
    line = F.concat_ws("\t", F.coalesce(F.col(key), F.lit("")), F.col(count).cast("string")).alias("value")
    (
        ranking.repartition(1)
        .sortWithinPartitions(order)
        .select(line)
        .write.mode("errorifexists")
        .text(path)
    )


def write_histogram_text(hist: DataFrame, path: str, count: str = "loans") -> None:
    """``((lo,hi),count)`` lines, ascending by lo across the part files (range-sorted)."""
    line = F.format_string("((%d,%d),%d)", F.col("lo"), F.col("hi"), F.col(count)).alias("value")
    hist.orderBy("lo").select(line).write.mode("errorifexists").text(path)


def write_headerless_csv(df: DataFrame, path: str, order: Sequence[Column] = ()) -> None:
    """Headerless CSV; text is written exactly (no trimming), RFC quoting for commas and quotes."""
    out = df.orderBy(*order) if order else df
    (
        out.write.mode("errorifexists")
        .option("header", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# Timestamps keep their microseconds and offset in text form.
TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Null as written in exports, so that an empty text stays distinct from a missing one.
NULL_TEXT = "\\N"


def write_header_csv(df: DataFrame, path: str, null_text: str = NULL_TEXT) -> None:
    """CSV with a header line, text written exactly and timestamps to the microsecond."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("nullValue", null_text)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", TIMESTAMP_TEXT)
        .csv(path)
    )


def read_headerless_csv(spark, path: str, schema: str) -> DataFrame:
    """Read back what :func:`write_headerless_csv` wrote."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
