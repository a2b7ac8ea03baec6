"""Running views over the line stream against DuckDB statements of their final result,
with the input in one file and cut into several micro-batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sensorflow.plans import streams
from sensorflow.schemas import WIRE_LINE
from sensorflow.streaming import sinks
from sensorflow.streaming import views as V
from tests.compare import assert_same, duck

CASES = [
    (streams.stream_count_per_sensor, streams.STREAM_COUNT_PER_SENSOR_SQL),
    (streams.stream_latest_value, streams.STREAM_LATEST_VALUE_SQL),
    (streams.stream_minute_stats, streams.STREAM_MINUTE_STATS_SQL),
    (streams.stream_sliding_averages, streams.STREAM_SLIDING_AVERAGES_SQL),
    (streams.stream_quarantine_counts, streams.STREAM_QUARANTINE_COUNTS_SQL),
    (streams.stream_dedupe_deliveries, streams.STREAM_DEDUPE_DELIVERIES_SQL),
    (streams.stream_sessions, streams.STREAM_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, root, folder, job, sql):
    path = os.path.join(root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    assert_same(job(spark, path), duck(path), sql)


VIEWS = [
    (V.count_per_sensor, ["name"], streams.STREAM_COUNT_PER_SENSOR_SQL),
    (V.minute_stats, ["name", "window_start"], streams.STREAM_MINUTE_STATS_SQL),
    (V.latest_value, ["name"], streams.STREAM_LATEST_VALUE_SQL),
]


@pytest.mark.parametrize("view,key,sql", VIEWS, ids=[v[0].__name__ for v in VIEWS])
def test_view_is_independent_of_batches(spark, sf001, tmp_path, view, key, sql):
    folder = str(tmp_path / "lines")
    spark.read.parquet(os.path.join(sf001, "wire_lines.parquet")).repartition(4).write.parquet(folder)
    source = (spark.readStream.schema("line string, arrived timestamp, src string, seq long")
              .option("maxFilesPerTrigger", 1).parquet(folder))
    result = streams.run_view(spark, source, view, key, "test", work=str(tmp_path / "work"))
    batches = [n for n in os.listdir(tmp_path / "work" / "out") if n.startswith("batch_id=")]
    assert len(batches) >= 4
    assert_same(result, duck(sf001), sql)


def test_sessions_are_independent_of_batches(spark, sf001, tmp_path, monkeypatch):
    folder = str(tmp_path / "lines")
    spark.read.parquet(os.path.join(sf001, "wire_lines.parquet")).repartition(5).write.parquet(folder)
    source = (spark.readStream.schema("line string, arrived timestamp, src string, seq long")
              .option("maxFilesPerTrigger", 1).parquet(folder))
    monkeypatch.setattr(sinks, "FOLD_EVERY", 2)
    slots = streams.run_view(spark, source, V.session_slots, ["name", "slot"], "test", work=str(tmp_path / "work"))
    # Five batches: the first four are folded, and a read starts from there.
    assert sorted(os.listdir(tmp_path / "work" / "out-latest")) == ["upto=1", "upto=3"]
    assert_same(V.merge_sessions(slots), duck(sf001), streams.STREAM_SESSIONS_SQL)


def test_sliding_averages_are_independent_of_batches(spark, sf001, tmp_path):
    folder = str(tmp_path / "lines")
    spark.read.parquet(os.path.join(sf001, "wire_lines.parquet")).repartition(4).write.parquet(folder)
    source = spark.readStream.schema(WIRE_LINE).option("maxFilesPerTrigger", 1).parquet(folder)
    sums = streams.run_view(spark, source, V.slide_sums, ["name", "start"], "test", work=str(tmp_path / "work"))
    assert_same(V.sliding_averages(sums), duck(sf001), streams.STREAM_SLIDING_AVERAGES_SQL)


def test_sliding_averages_hold_each_line_once(spark):
    def at(minute, second=0):
        return dt.datetime(2026, 3, 2, 12, minute, second)

    # Repeated deliveries count; values that are not finite count but have no mean; lines without a time are left out,
    # and a line that is null counts for a sensor without a name.
    rows = [("s,1", at(5), "g", 0), ("s,1", at(5), "g", 0), ("s,4", at(9, 59), "g", 1), ("s,NaN", at(10), "g", 2),
            ("s,9", None, "g", 3), ("bad", at(5), "g", 4), (None, at(5), "g", 5)]
    sums = V.slide_sums(spark.createDataFrame(rows, WIRE_LINE))
    assert "Expand" not in sums._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.start, r.n) for r in sums.collect()) == [(at(5), 1), (at(5), 3), (at(10), 1)]
    found = sorted((r.name or "", r.window_start, r.window_end, r.n, r.avg_value) for r in V.sliding_averages(sums).collect())
    assert found == [("", at(0), at(10), 1, None), ("", at(5), at(15), 1, None), ("s", at(0), at(10), 3, 2.0),
                     ("s", at(5), at(15), 4, 2.0), ("s", at(10), at(20), 1, None)]
    assert V.sliding_averages(V.slide_sums(spark.createDataFrame([], WIRE_LINE))).count() == 0
