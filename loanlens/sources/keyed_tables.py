"""Tables with one current row per key, stored as complete versions side by side.

Every merge writes a new version next to the old ones, so readers never see a half-written table, and a
merge that dies leaves the latest version as it was. Old versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_versions(spark: SparkSession, table_path: str, complete_only: bool = True) -> list[int]:
    """Version numbers under a keyed table; complete ones carry a _SUCCESS marker."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("version="):
            continue
        if complete_only and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest complete version, or None before the first merge."""
    versions = table_versions(spark, table_path)
    return spark.read.parquet(f"{table_path}/version={versions[-1]}") if versions else None


def write_version(rows: DataFrame, table_path: str) -> int:
    """Write ``rows`` as the next version and return its number.

    It comes after every version folder, complete or not: one that a dead merge left behind stays
    unread and in place, and nothing is ever written into it.
    """
    versions = table_versions(rows.sparkSession, table_path, complete_only=False)
    version = (versions[-1] + 1) if versions else 0
    rows.write.mode("errorifexists").parquet(f"{table_path}/version={version}")
    return version
