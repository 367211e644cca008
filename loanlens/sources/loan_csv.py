"""Reading loan tables exported as CSV files with a header line.

The files are read with every column as text and each known column is then cast
by name, so files whose column order differs still load, and text that does not
parse becomes null instead of failing the job. Numbers are parsed explicitly;
nothing relies on implicit string-to-number coercion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.csv import parse_field


def read_csv_text(spark: SparkSession, path: str, header: bool = True, multiline: bool = False,
                  null_text: str = "") -> DataFrame:
    """All columns as strings; quoted commas kept and doubled quotes unescaped.

    ``null_text`` is the spelling of a missing value; with the default, empty
    fields are null.
    """
    return (
        spark.read.option("header", str(header).lower())
        .option("nullValue", null_text)
        .option("escape", '"')
        .option("multiLine", str(multiline).lower())
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def cast_by_name(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named string columns to their types in one projection; others pass through."""
    return df.select(*[
        parse_field(F.col(f"`{c}`"), types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns
    ])


def read_loans(spark: SparkSession, path: str, types: dict[str, str] | None = None) -> DataFrame:
    """A loan table from Parquet, or from header CSV where no file at ``path`` ends in .parquet.

    A CSV path may name a file, compressed or not, or a folder of files with one header each.
    """
    # Only lists the files; their content is not read.
    files = spark.read.format("binaryFile").load(path).inputFiles()
    if any(name.lower().endswith(".parquet") for name in files):
        return spark.read.parquet(path)
    from loanlens.plans.ingest import LOAN_COLUMNS

    return cast_by_name(read_csv_text(spark, path), types or dict(LOAN_COLUMNS))
