"""Several writers of one readings table, late files, compaction and odd lines."""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from sensorflow.operators.parse import judge_lines
from sensorflow.plans import log
from sensorflow.plans.ingest import new_table, replay_into
from sensorflow.store import ReadingsTable
from sensorflow.streaming.ingest import ingest_batch, ingest_stream, run_to_end

T0 = dt.datetime(2026, 3, 2, 8, 0)
LINES = "line string, arrived timestamp, src string, seq long"


def lines(spark, *rows):
    """Made-up wire lines for the test: (line, capture, position), a second apart."""
    return spark.createDataFrame([(line, T0 + dt.timedelta(seconds=seq), src, seq) for line, src, seq in rows], LINES)


def stream(spark, folder):
    return spark.readStream.schema(LINES).parquet(folder)


def readings(table):
    return sorted((r.name, r.value) for r in table.readings().collect())


def test_bulk_load_between_two_runs_of_a_stream_stays(spark, tmp_path):
    folder, table = str(tmp_path / "in"), new_table(spark, "writers").ensure()
    lines(spark, ("first,1", "a", 0)).write.parquet(folder)
    run_to_end(ingest_stream(stream(spark, folder), table, available_now=True))
    ingest_batch(lines(spark, ("bulk,2", "b", 0)), table)
    lines(spark, ("second,3", "a", 1)).write.mode("append").parquet(folder)
    run_to_end(ingest_stream(stream(spark, folder), table, available_now=True))
    assert readings(table) == [("bulk", 2.0), ("first", 1.0), ("second", 3.0)]


def test_stream_reads_a_late_old_file(spark, tmp_path):
    folder, table = tmp_path / "recorded", new_table(spark, "late").ensure()
    folder.mkdir()
    (folder / "new.csv").write_text("new,1\n")
    run_to_end(replay_into(spark, str(folder), table))
    (folder / "old.csv").write_text("old,2\n")
    os.utime(folder / "old.csv", (time.time() - 10 * 86400,) * 2)
    run_to_end(replay_into(spark, str(folder), table))
    assert [name for name, _ in readings(table)] == ["new", "old"]


@pytest.mark.parametrize("decimal", [False, True])
@pytest.mark.parametrize("compact_between", [False, True])
def test_compaction_changes_no_winner_and_keeps_rejected_lines(spark, decimal, compact_between):
    table = new_table(spark, "compacted", decimal=decimal).ensure()
    # The same sensor and arrival: the later load replaces what the earlier one stored.
    ingest_batch(lines(spark, ("s,1", "z", 0), ("broken", "z", 1)), table)
    if compact_between:
        table.compact()
    ingest_batch(lines(spark, ("s,2", "a", 0), ("tie,5", "a", 2), ("tie,NaN", "a", 2)), table)
    table.compact()
    found = {r.name: r.value for r in table.readings().collect()}
    assert found["s"] == 2
    assert found["tie"] is None if decimal else found["tie"] != found["tie"]
    assert [(r.line, r.reason) for r in table.quarantine().collect()] == [("broken", "missing_value")]


def test_number_followed_by_junk_is_rejected_in_linear_time(spark):
    start = time.time()
    judged = judge_lines(lines(spark, ("s," + "1" * 300_000 + "x", "a", 0), ("s,1.", "a", 1), ("s,.5", "a", 2), ("s,.", "a", 3)))
    assert [r.ok for r in judged.orderBy("seq").collect()] == [False, True, True, False]
    assert time.time() - start < 20


def test_clustered_tables_of_two_calls_are_separate(spark, root, sf001):
    first = log.cluster_by_sensor(spark, os.path.join(root, "sf0.001"))
    n = first.count()
    assert log.cluster_by_sensor(spark, sf001).count() != n
    assert first.count() == n


def test_table_opened_again_keeps_its_clustered_rows(spark, tmp_path):
    name = f"again_{uuid.uuid4().hex[:8]}"
    table = ReadingsTable(spark, str(tmp_path), name=name).ensure()
    rows = lines(spark, ("s,1", "a", 0)).select(F.lit("s").alias("name"), F.col("arrived").alias("time"), F.lit(1.0).alias("value"))
    table.write_clustered(rows, f"{table.state_path}/clustered")
    table.set_base(f"{table.state_path}/clustered")
    spark.sql(f"DROP TABLE {table.qualified}")
    assert ReadingsTable(spark, str(tmp_path), name=name).ensure().base().count() == 1


def test_small_batch_writes_one_file_per_kind(spark):
    table = new_table(spark, "small").ensure()
    folder = f"{table.root}/in"
    lines(spark, *((f"s{i},{i}" if i % 4 else "bad", "a", i) for i in range(40))).repartition(4).write.parquet(folder)
    run_to_end(ingest_stream(stream(spark, folder), table, available_now=True))
    files = {r.f for r in spark.read.parquet(table.log_path).select(F.input_file_name().alias("f")).distinct().collect()}
    assert len(files) == 2
