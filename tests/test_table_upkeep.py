"""Withdrawing, archiving, compacting and replacing readings, with jobs stopped at every step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow import fsutil
from sensorflow.operators import keyed
from sensorflow.plans.ingest import new_table
from sensorflow.plans.upkeep import archive_old, faulty_keys
from sensorflow.store import ReadingsTable
from sensorflow.streaming.ingest import CheckpointMismatch, ingest_batch, ingest_stream, run_to_end

T0 = dt.datetime(2026, 3, 2, 8, 0)
LINES = "line string, arrived timestamp, src string, seq long"


def lines(spark, *rows):
    """Made-up wire lines for the test: (line, capture, hour of arrival)."""
    return spark.createDataFrame([(line, T0 + dt.timedelta(hours=hour), src, hour) for line, src, hour in rows], LINES)


def keys(spark, *rows):
    return spark.createDataFrame([(name, T0 + dt.timedelta(hours=hour)) for name, hour in rows], "name string, time timestamp")


def values(df):
    return sorted((r.name, r.value) for r in df.collect())


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture(params=[False, True], ids=["double", "decimal"])
def table(spark, request):
    return new_table(spark, "upkeep", decimal=request.param).ensure()


@pytest.mark.parametrize("compact", [False, True])
def test_later_ingest_replaces_stored_readings_of_a_greater_capture(spark, table, compact):
    ingest_batch(lines(spark, ("s,1", "z", 0)), table)
    if compact:
        table.compact()
    ingest_batch(lines(spark, ("s,2", "a", 0)), table)
    assert values(table.readings()) == [("s", 2)]
    table.compact()
    assert values(table.readings()) == [("s", 2)]


def test_stream_keeps_its_winners_for_any_cut_and_replaces_what_another_ingest_wrote(spark, tmp_path):
    folder, table = str(tmp_path / "in"), new_table(spark, "resumed").ensure()

    def deliver(*rows):
        lines(spark, *rows).coalesce(1).write.mode("append").parquet(folder)
        run_to_end(ingest_stream(spark.readStream.schema(LINES).parquet(folder), table, available_now=True))

    deliver(("s,1", "z", 0))
    deliver(("s,2", "a", 0))
    assert values(table.readings()) == [("s", 1)]
    table.compact()
    deliver(("s,3", "b", 0))
    assert values(table.readings()) == [("s", 1)]
    ingest_batch(lines(spark, ("s,4", "c", 0)), table)
    deliver(("s,5", "a", 0))
    assert values(table.readings()) == [("s", 5)]


def test_new_checkpoint_is_refused_after_a_compaction_too(spark, tmp_path):
    folder, table = str(tmp_path / "in"), new_table(spark, "guarded").ensure()
    lines(spark, ("s,1", "a", 0), ("bad", "a", 1)).write.parquet(folder)
    source = spark.readStream.schema(LINES).parquet(folder)
    run_to_end(ingest_stream(source, table, available_now=True))
    table.compact()
    with pytest.raises(CheckpointMismatch):
        ingest_stream(source, table, checkpoint=str(tmp_path / "fresh"), available_now=True)
    assert table.quarantine().count() == 1


def test_reading_the_table_does_not_shuffle_its_base(spark, monkeypatch):
    table = new_table(spark, "scanned").ensure()
    ingest_batch(lines(spark, *((f"s{i},{i}", "a", i) for i in range(40))), table)
    table.compact()
    assert exchanges(table.readings()) == 0
    ingest_batch(lines(spark, ("s1,100", "b", 1), ("new,1", "b", 2)), table)
    small = table.readings()
    # Only the rows of the log's keys are grouped.
    assert exchanges(small) == 1 and "LeftAnti, BuildRight" in small._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 1)
    assert values(table.readings()) == values(small) and ("s1", 100) in values(small) and small.count() == 41


def test_withdrawn_readings_come_back(spark, table):
    ingest_batch(lines(spark, ("a,1", "x", 0), ("b,2", "x", 1), ("c,3", "x", 2)), table)
    table.withdraw(keys(spark, ("a", 0), ("b", 1), ("b", 1), ("none", 5)))
    assert (values(table.readings()), values(table.withdrawn())) == ([("c", 3)], [("a", 1), ("b", 2)])
    table.compact()
    ingest_batch(lines(spark, ("b,20", "x", 1)), table)      # arrives again while withdrawn
    assert (values(table.readings()), values(table.withdrawn())) == ([("c", 3)], [("a", 1), ("b", 2)])
    table.withdraw(keys(spark, ("c", 2)))
    assert (values(table.readings()), values(table.withdrawn())) == ([("a", 1), ("b", 20)], [("c", 3)])
    table.compact()
    table.withdraw(keys(spark))
    assert (values(table.readings()), values(table.withdrawn())) == ([("a", 1), ("b", 20), ("c", 3)], [])


def test_the_latest_judgement_counts(spark):
    judged = [("a", 0, 1, True), ("a", 0, 2, False), ("b", 0, 1, False), ("b", 0, 2, True), ("c", 0, 1, True), ("c", 0, 1, False)]
    labels = spark.createDataFrame([(n, T0, T0 + dt.timedelta(hours=h), f) for n, _, h, f in judged],
                                   "name string, time timestamp, labelled_at timestamp, faulty boolean")
    assert sorted(r.name for r in faulty_keys(labels.union(labels)).collect()) == ["b", "c"]


def test_archive_keeps_earlier_readings_and_takes_late_ones(spark, table):
    week = dt.timedelta(hours=168)
    ingest_batch(lines(spark, ("a,1", "x", 0), ("b,2", "x", 1), ("c,3", "x", 168)), table)
    archive_old(table, week)
    assert (values(table.readings()), values(table.archived())) == ([("a", 1), ("b", 2), ("c", 3)], [])
    ingest_batch(lines(spark, ("d,4", "x", 169), ("bad", "x", 170)), table)
    archive_old(table, week)
    for _ in range(2):    # a further run moves nothing
        assert (values(table.readings()), values(table.archived())) == ([("b", 2), ("c", 3), ("d", 4)], [("a", 1)])
        archive_old(table, week)
    # Late lines: one replaces an archived reading, one is new there.
    ingest_batch(lines(spark, ("a,10", "x", 0), ("late,5", "x", 0), ("e,6", "x", 400)), table)
    archive_old(table, week)
    assert values(table.readings()) == [("e", 6)]
    assert values(table.archived()) == [("a", 10), ("b", 2), ("c", 3), ("d", 4), ("late", 5)]
    assert table.quarantine().count() == 1


@pytest.mark.parametrize("job", ["withdraw", "archive", "compact"])
def test_job_stopped_at_any_step_may_be_run_again(spark, monkeypatch, job):
    table = new_table(spark, "stopped").ensure()
    ingest_batch(lines(spark, ("a,1", "x", 0), ("b,2", "x", 1), ("c,3", "x", 200), ("bad", "x", 3)), table)
    table.withdraw(keys(spark, ("b", 1)))
    run = {"withdraw": lambda t: t.withdraw(keys(spark, ("c", 200))), "archive": archive_old, "compact": ReadingsTable.compact}[job]

    def state(t):
        return values(t.readings()), values(t.withdrawn()), values(t.archived()), t.quarantine().count()

    class Stopped(Exception):
        """Raised on purpose, in place of a step."""

    before = state(table)
    for owner, step in ((ReadingsTable, "_new_folder"), (ReadingsTable, "_converted"), (ReadingsTable, "_new_state_folder"),
                        (fsutil, "replace_text"), (ReadingsTable, "_register")):
        with monkeypatch.context() as patch:
            def stop(*args, **kwargs):
                raise Stopped

            patch.setattr(owner, step, stop)
            try:
                run(table)
                stopped = False      # a step that this job does without
            except Stopped:
                stopped = step != "_register"
        table = ReadingsTable(spark, table.root, table.namespace, table.name).ensure()
        found = state(table)
        assert sum(map(len, found[:3])) == 3 and found[3] == 1
        assert found == before or not stopped
        before = found
    run(table)
    once = state(table)
    run(table)
    assert state(table) == once == {
        "withdraw": ([("a", 1), ("b", 2)], [("c", 3)], [], 1), "archive": ([("c", 3)], [("b", 2)], [("a", 1)], 1),
        "compact": ([("a", 1), ("c", 3)], [("b", 2)], [], 1)}[job]


def test_replaced_folders_do_not_pile_up(spark, tmp_path):
    table = new_table(spark, "tidy").ensure()
    counts = []
    for i in range(4):
        ingest_batch(lines(spark, (f"s{i},{i}", "x", i)), table)
        table.compact()
        counts.append(len(fsutil.child_names(spark, table.folder)))
    assert counts[1] == counts[3] and table.readings().count() == 4
    made_elsewhere = f"{table.folder}/base-of-another-process"
    lines(spark, ("x,1", "x", 0)).select(F.lit(1).alias("v")).write.parquet(made_elsewhere)
    assert table.vacuum() == [made_elsewhere] and table.readings().count() == 4
