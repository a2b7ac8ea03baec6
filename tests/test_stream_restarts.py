"""Streams stopped and restarted on the same checkpoint, late lines and replayed files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sensorflow.plans import streams
from sensorflow.schemas import WIRE_LINE
from sensorflow.session import work_dir
from sensorflow.store import ReadingsTable
from sensorflow.streaming import views as V
from sensorflow.streaming.ingest import ingest_stream, run_to_end

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _write(spark, rows, folder):
    spark.createDataFrame(rows, WIRE_LINE).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder):
    return spark.readStream.schema(WIRE_LINE).option("maxFilesPerTrigger", 1).parquet(folder)


def test_dedupe_across_restart(spark, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    # Made-up deliveries for the test; the second file repeats two positions of the first.
    first = [("s1,1", T0, "cap", 0), ("s1,2", T0 + dt.timedelta(seconds=1), "cap", 1)]
    second = [("s1,1", T0, "cap", 0), ("s1,2", T0 + dt.timedelta(seconds=1), "cap", 1),
              ("s1,3", T0 + dt.timedelta(seconds=2), "cap", 2)]
    _write(spark, first, folder)
    streams.run_view(spark, _stream(spark, folder), V.distinct_deliveries, ["src", "seq"], "t", work=work)
    _write(spark, second, folder)
    result = streams.run_view(spark, _stream(spark, folder), V.distinct_deliveries, ["src", "seq"], "t", work=work)
    rows = sorted((r.src, r.seq, r.line) for r in result.collect())
    assert rows == [("cap", 0, "s1,1"), ("cap", 1, "s1,2"), ("cap", 2, "s1,3")]
    assert len([n for n in os.listdir(os.path.join(work, "out")) if n.startswith("batch_id=")]) == 2


def test_watermark_drops_late_lines(spark, tmp_path):
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    _write(spark, [("s1,1", T0, "cap", 0), ("s1,2", T0 + dt.timedelta(minutes=30), "cap", 1)], folder)
    streams.run_view(spark, _stream(spark, folder), V.watermark_windows, None, "w", output_mode="append", work=work)
    # A line stamped 29 minutes behind the latest one arrives after the watermark moved on.
    _write(spark, [("s1,3", T0 + dt.timedelta(minutes=1), "cap", 2),
                   ("s1,4", T0 + dt.timedelta(minutes=60), "cap", 3)], folder)
    out = streams.run_view(spark, _stream(spark, folder), V.watermark_windows, None, "w", output_mode="append",
                           work=work)
    windows = {r.window_start: r.n for r in out.collect()}
    assert windows.get(T0) == 1
    assert T0 + dt.timedelta(minutes=1) not in windows
    assert windows.get(T0 + dt.timedelta(minutes=30)) == 1


def _recorded(tmp_path):
    root = tmp_path / "recorded"
    files = {"a/one.csv": ["s1,1", "s1,2", "bad"], "a/two.csv": ["s1,5", "s2,3.5"], "b/three.csv": ["s1,9"],
             "b/empty.csv": []}
    stamp = dt.datetime(2026, 3, 3, 8, 0, 0, tzinfo=dt.timezone.utc).timestamp()
    for i, (name, lines) in enumerate(sorted(files.items())):
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines))
        # Two files share a modification time, as files written back to back can.
        os.utime(path, (stamp + min(i, 1), stamp + min(i, 1)))
    return str(root)


def test_fail_fast_stream_stops(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write(spark, [("s1,1", T0, "cap", 0), ("s1", T0, "cap", 1)], folder)
    table = ReadingsTable(spark, work_dir(spark, "ff"), name="ff_t").ensure()
    with pytest.raises(Exception, match="missing_value"):
        run_to_end(ingest_stream(_stream(spark, folder), table, on_error="fail", available_now=True))
    assert table.readings().count() == 0


def test_ingest_resumes_after_compaction(spark, tmp_path):
    folder = str(tmp_path / "in")
    table = ReadingsTable(spark, work_dir(spark, "compact-resume"), name="compact_resume").reset()
    # Made-up lines for the test: two readings, then a third delivered after the compaction.
    _write(spark, [("s1,1", T0, "cap", 0), ("s1,2", T0 + dt.timedelta(seconds=1), "cap", 1)], folder)
    run_to_end(ingest_stream(_stream(spark, folder), table, available_now=True))
    checkpoint = table.checkpoint_path
    table.compact()
    assert table.checkpoint_path == checkpoint
    assert table.batch_ids() == []
    _write(spark, [("s1,3", T0 + dt.timedelta(seconds=2), "cap", 2)], folder)
    run_to_end(ingest_stream(_stream(spark, folder), table, available_now=True))
    # Only the new file is read: the compacted lines are not ingested again.
    assert table.log().count() == 1
    assert sorted(r.value for r in table.readings().collect()) == [1.0, 2.0, 3.0]
