"""The report on folders left behind by runs."""

import datetime as dt

from loanlens.plans.leftovers import LEFTOVER_FOLDERS_SQL, folder_needs, leftover_folders
from tests.compare import assert_same_rows, duckdb_rows

SCHEMA = "run_id long, table_id long, folder_id long, kind string, status string, reported_at timestamp"


def found(reports):
    return {r["folder_id"]: (r["unfinished_runs"], r["current"], r["removable"]) for r in folder_needs(reports).collect()}


def test_report_equals_sql(spark, odd):
    assert_same_rows(leftover_folders(spark, odd), duckdb_rows(odd, LEFTOVER_FOLDERS_SQL))


def test_what_is_needed(spark):
    at = [dt.datetime(2024, 1, day) for day in range(1, 6)]
    rows = [
        (1, 1, 10, "version", "started", at[0]), (1, 1, 10, "version", "finished", at[1]),  # replaced by run 2
        (2, 1, 11, "version", "finished", at[2]), (2, 1, 12, "version", "finished", at[2]),  # both current
        (2, 1, 13, "stage", "finished", at[2]),
        (3, 1, 14, "version", "finished", at[3]), (3, 1, 13, "base", "failed", at[3]),  # one of its last reports failed
        (4, 1, 13, "base", "finished", at[0]), (4, 1, 13, "base", "started", at[4]),  # started again
        (5, 2, 15, "checkpoint", "finished", at[0]),
    ]
    reports = spark.createDataFrame(rows, SCHEMA)
    wanted = {10: (0, False, True), 11: (0, True, False), 12: (0, True, False), 13: (2, False, False),
              14: (1, False, False), 15: (0, False, True)}
    assert found(reports) == wanted
    assert found(reports.union(reports).orderBy("folder_id", "reported_at")) == wanted
    assert found(reports.limit(0)) == {}
