"""Work per task: what one task sorts doesn't grow with the files it is given."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sensorflow import session
from sensorflow.operators import keyed
from sensorflow.operators.keyed import latest_rows
from sensorflow.operators.series import collect_series
from sensorflow.streaming import ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_rows_are_dealt_out_before_they_are_sorted(spark):
    # One key has nearly all rows.
    rows = spark.range(0, 5000, numPartitions=3).select(
        F.when(F.col("id") < 4990, "busy").otherwise(F.col("id").cast("string")).alias("name"),
        F.lit(0).alias("time"), (F.col("id") * 7 % 5000).alias("seq"))
    latest = latest_rows(rows, ["seq"])
    plan = _plan(latest)
    # The plan is printed from the result down to the input.
    assert plan.rindex("Exchange") > plan.rindex("Sort")
    found = {r.name: r.seq for r in latest.collect()}
    assert len(found) == 11 and found["busy"] == max(i * 7 % 5000 for i in range(4990))


def test_more_tasks_compare_the_rows_of_a_larger_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rows")
    spark.range(0, 20_000).select((F.col("id") % 5000).cast("string").alias("name"), F.lit(0).alias("time"),
                                  F.col("id").alias("seq")).write.parquet(path)
    monkeypatch.setattr(keyed, "COMPARED_BYTES", 1000)
    latest = latest_rows(spark.read.parquet(path), ["seq"])
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", _plan(latest))]
    assert len(tasks) == 2 and min(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert latest.count() == 5000 and latest.agg(F.min("seq")).first()[0] == 15_000


def test_a_large_batch_is_dealt_to_more_tasks_without_a_sort(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 100)
    lines = spark.range(0, 60_000, numPartitions=1).select(F.col("id").cast("string").alias("line"), F.col("id").alias("seq"))
    dealt = ingest.spread(lines)
    assert dealt.rdd.getNumPartitions() == 600 and "RoundRobin" not in _plan(dealt)
    assert dealt.distinct().count() == 60_000


def test_a_batch_of_files_is_not_read_to_count_its_lines(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "lines")
    spark.range(0, 60_000, numPartitions=1).select(F.col("id").cast("string").alias("line"), F.col("id").alias("seq")).write.parquet(path)
    lines = spark.read.parquet(path)
    with monkeypatch.context() as patch:
        patch.setattr(type(lines), "count", None)
        patch.setattr(ingest, "ROWS_PER_FILE", 1000)
        dealt = ingest.spread(lines)
    assert dealt.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and dealt.distinct().count() == 60_000
    # An input without files has no size.
    assert ingest.lines_in(spark.sparkContext.parallelize([(1,), (None,), (1,)]).toDF("seq long")) == 3


def test_more_tasks_build_the_series_of_a_larger_table(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rows")
    spark.range(0, 20_000).select((F.col("id") % 500).cast("string").alias("name"), F.timestamp_seconds("id").alias("time"),
                                  F.col("id").cast("double").alias("value")).write.parquet(path)
    monkeypatch.setattr(session, "TARGET_PARTITION_BYTES", 1000)
    series = collect_series(spark.read.parquet(path), F.date_trunc("hour", "time"), "hour")
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", _plan(series))]
    assert len(tasks) == 1 and tasks[0] > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert series.agg(F.sum(F.size("values"))).first()[0] == 20_000


def test_a_task_that_clusters_rows_sorts_no_more_than_one_that_compares_them():
    assert session.TARGET_PARTITION_BYTES <= keyed.COMPARED_BYTES
