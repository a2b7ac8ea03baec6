"""Session settings, partition sizing from input bytes and the partitions of ingest batches."""

from __future__ import annotations

import os

from sensorflow.session import (
    SESSION_DEFAULTS, STATE_STORE_SETTINGS, UNSORTED_WRITE, apply_runtime_defaults, partitions_for, settings,
)
from sensorflow.streaming import ingest


def _parquet_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder)
               for f in files if f.endswith(".parquet"))


def test_partitions_grow_with_input_bytes(spark, tmp_path):
    folder = str(tmp_path / "t")
    spark.range(0, 200_000, numPartitions=2).selectExpr("id", "uuid() AS u").write.parquet(folder)
    df = spark.read.parquet(folder)
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partitions_for(df) == floor
    size = _parquet_bytes(folder)
    assert partitions_for(df, target_bytes=size // 40) >= 40
    # A plan without files keeps the session's shuffle partitions.
    assert partitions_for(spark.range(10)) == floor


def test_partitions_of_a_table_in_many_folders(spark, tmp_path):
    folder = str(tmp_path / "p")
    spark.range(0, 3000).selectExpr("id", "id % 80 AS part").write.partitionBy("part").parquet(folder)
    size = _parquet_bytes(folder)
    assert 40 <= partitions_for(spark.read.parquet(folder), target_bytes=size // 40) <= 60


def test_spread_follows_the_rows_of_a_batch(spark, monkeypatch):
    monkeypatch.setattr(ingest, "ROWS_PER_FILE", 100)
    slots = spark.sparkContext.defaultParallelism
    assert ingest.spread(spark.range(0, 1000, numPartitions=1)).rdd.getNumPartitions() == slots
    assert ingest.spread(spark.range(0, 40, numPartitions=4)).rdd.getNumPartitions() == 1
    large = spark.range(0, 10_000, numPartitions=slots * 2)
    assert ingest.spread(large) is large
    assert sorted(r.id for r in ingest.spread(spark.range(0, 1000, numPartitions=1)).collect()) == list(range(1000))


def test_sessions_built_elsewhere_get_the_state_store(spark):
    other = spark.newSession()
    for key in STATE_STORE_SETTINGS:
        other.conf.unset(key)
    apply_runtime_defaults(other)
    assert all(other.conf.get(key) == SESSION_DEFAULTS[key] for key in STATE_STORE_SETTINGS)


def test_a_chosen_state_store_stays(spark):
    other = spark.newSession()
    own = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    other.conf.set(STATE_STORE_SETTINGS[0], own)
    apply_runtime_defaults(other)
    assert other.conf.get(STATE_STORE_SETTINGS[0]) == own


def test_a_task_need_not_sort_its_rows_by_folder(spark, tmp_path):
    spark.sql(f"CREATE TABLE unsorted_write (id LONG, kind STRING) USING parquet PARTITIONED BY (kind) LOCATION '{tmp_path}/t'")
    before = {key: spark.conf.get(key, None) for key in UNSORTED_WRITE}
    with settings(spark, UNSORTED_WRITE):
        plan = spark.sql("EXPLAIN INSERT OVERWRITE unsorted_write SELECT id, string(id % 2) FROM range(10)").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
    assert {key: spark.conf.get(key, None) for key in UNSORTED_WRITE} == before
