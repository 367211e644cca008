"""Which folders the runs of past jobs have left behind, and which of them are still needed.

Jobs report the folders that they use: intermediate tables, checkpoints, and versions of keyed tables.
The report only lists them. Whoever owns the storage removes what it marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.tables import run_folders


def folder_needs(reports: DataFrame) -> DataFrame:
    """One row per folder: folder_id, unfinished_runs, current, removable.

    A run is finished if all its latest reports say so. A folder is needed by every unfinished run that
    names it, and as the current version of a keyed table: the latest version reported by a finished run,
    or all of them at equal times. What nobody needs is removable. Repeated reports change nothing.
    """
    # A run has one row per time here, so that one with very many folders weighs no more than others.
    moments = reports.groupBy("run_id", "reported_at").agg(F.min(F.col("status") == "finished").alias("finished"))
    runs = moments.groupBy("run_id").agg(F.max(F.struct("reported_at", "finished"))["finished"].alias("finished"))
    uses = reports.groupBy("run_id", "folder_id", "table_id").agg(
        F.max(F.when(F.col("kind") == "version", F.col("reported_at"))).alias("version_at")).join(runs, "run_id")

    versions = uses.where("finished AND version_at IS NOT NULL")
    latest = versions.groupBy("table_id").agg(F.max("version_at").alias("version_at"))
    current = versions.join(latest, ["table_id", "version_at"]).select("folder_id").distinct()

    needs = uses.groupBy("folder_id").agg(
        F.count_distinct(F.when(~F.col("finished"), F.col("run_id"))).alias("unfinished_runs"))
    found = needs.join(current.withColumn("current", F.lit(True)), "folder_id", "left").select(
        "folder_id", "unfinished_runs", F.coalesce("current", F.lit(False)).alias("current"))
    return found.withColumn("removable", (F.col("unfinished_runs") == 0) & ~F.col("current"))


def leftover_folders(spark: SparkSession, root: str) -> DataFrame:
    """Every folder that runs have reported, and whether it may go."""
    return folder_needs(run_folders(spark, root))


LEFTOVER_FOLDERS_SQL = """
WITH open_runs AS (
    SELECT DISTINCT run_id FROM run_folders r
    WHERE status <> 'finished' AND reported_at = (SELECT max(reported_at) FROM run_folders o WHERE o.run_id = r.run_id)
), versions AS (
    SELECT folder_id, rank() OVER (PARTITION BY table_id ORDER BY reported_at DESC) AS place
    FROM run_folders WHERE kind = 'version' AND run_id NOT IN (SELECT run_id FROM open_runs)
), needs AS (
    SELECT folder_id, count(DISTINCT o.run_id) AS unfinished_runs,
           folder_id IN (SELECT folder_id FROM versions WHERE place = 1) AS current
    FROM run_folders LEFT JOIN open_runs o USING (run_id) GROUP BY folder_id
)
SELECT *, unfinished_runs = 0 AND NOT current AS removable FROM needs
"""
