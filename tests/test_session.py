"""The shared storage folder comes from the session's checkpoint setting."""

from __future__ import annotations

import os

import pytest

from loanlens.session import WorkTables, fresh_folder, materialize, storage_root


def test_storage_root_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert storage_root(spark) == configured.rstrip("/")
    a, b = fresh_folder(spark, "scratch"), fresh_folder(spark, "scratch")
    assert a != b and a.startswith(configured.rstrip("/") + "/scratch-")


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    kept = materialize(df)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, df.collect()))
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()


def test_work_tables_drop_only_what_they_wrote(spark):
    tables, others = WorkTables(spark, "work"), WorkTables(spark, "work")
    first = tables.write(spark.range(5), "first")
    second = tables.write(first.selectExpr("id * 2 AS id"), "second")
    kept = others.write(spark.range(3), "first")
    path = first.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    tables.drop("first")
    assert not os.path.exists(os.path.dirname(path))
    assert second.count() == 5 and kept.count() == 3
    for name in ("first", "third", "../work", ""):
        with pytest.raises(KeyError):
            tables.drop(name)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        tables.write(spark.range(1), "second")
    assert second.count() == 5
