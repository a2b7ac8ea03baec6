"""Small hand-built inputs with known answers: float32 rounding, edge lines, typed lines,
a ramp, a burst, a spiky series, walk steps, a restarted ingest and a reset."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.lines import float32_value
from sensorflow.operators import keyed as K
from sensorflow.operators import parse as P
from sensorflow.operators import scans as S
from sensorflow.operators import series as Z
from sensorflow.plans.readings import wire_lines_of
from sensorflow.plans.walk import cadence, with_index, with_level
from sensorflow.schemas import WIRE_LINE
from sensorflow.session import work_dir
from sensorflow.store import IngestError, ReadingsTable
from sensorflow.streaming.ingest import ingest_batch, ingest_stream, run_to_end

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def raw(spark, lines, step=dt.timedelta(seconds=1), src="cap-0", start=T0, per=1):
    """Rows of made-up received lines: ``per`` lines share each arrival stamp."""
    rows = [(line, start + step * (i // per), src, i) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, WIRE_LINE)


FLOAT32 = [
    ("0.9714263278601847", 0.9714263081550598),
    ("3.9639281226659615", 3.96392822265625),
    ("5.161374045313633", 5.161374092102051),
    ("0.1", 0.10000000149011612),
    ("16777217", 16777216.0),
    ("1.00000005960464477539062500001", 1.0000001192092896),
]


def test_float32_rounding(spark):
    df = spark.createDataFrame([(t,) for t, _ in FLOAT32], "t string")
    got = dict(df.select("t", float32_value("t").alias("v")).collect())
    for text, expected in FLOAT32:
        assert got[text] == expected, text


# Made-up lines for the test, many of them deliberately malformed.
EDGE = [
    ("a,1,x", 1.0), ("a,1,", 1.0), (",5", 5.0), ("a , 2.5 ", 2.5), ("a,1e3", 1000.0),
    ("a,NaN", "nan"), ("a,Infinity", math.inf), ("a,1e39", math.inf), ("a,-Infinity", -math.inf),
    ("a,1e-50", 0.0), ("a,1.5f", 1.5), ("a,0x1p3", 8.0), ("a,+7", 7.0), ("a,.5", 0.5), ("a,5.", 5.0),
    ("a,nan", "bad_number"), ("a,inf", "bad_number"), ("a,1_000", "bad_number"), ("a,x", "bad_number"),
    ("a,,3", "bad_number"), ('"a,b",1', "bad_number"), ("a,\r", "bad_number"), ("a,1,5", 1.0),
    ("a", "missing_value"), ("a,", "missing_value"), (",", "missing_value"), ("", "missing_value"),
    (",,", "missing_value"), (" ", "missing_value"), ("a,\t2.5\r", 2.5), ("a, 2.5", "bad_number"),
]


def test_edge_lines(spark):
    judged = P.judge_lines(raw(spark, [line for line, _ in EDGE]))
    parsed = {r.seq: r for r in P.readings_from_good(judged.filter("ok")).collect()}
    reasons = {r.seq: r.reason for r in judged.collect()}
    for i, (line, expected) in enumerate(EDGE):
        if isinstance(expected, str) and expected != "nan":
            assert reasons[i] == expected, line
            assert i not in parsed, line
        else:
            assert reasons[i] is None, line
            value = parsed[i].value
            assert (math.isnan(value) if expected == "nan" else value == expected), (line, value)
    assert parsed[1].name == "a" and parsed[2].name == "" and parsed[3].name == "a "


def test_good_plus_rejected_is_input(spark):
    df = raw(spark, [line for line, _ in EDGE] * 3)
    assert P.parse_readings(df).count() + P.rejected_lines(df).count() == df.count()


def test_typed(spark):
    df = raw(spark, ["1,2", "1,3", "1,4", "1,999"])
    out = K.latest_per_key(P.parse_readings(df), ["src", "seq"]).collect()
    assert len(out) == 4 and {r.name for r in out} == {"1"}
    assert sorted(r.value for r in out) == [2.0, 3.0, 4.0, 999.0]


def test_ramp_and_cadence(spark):
    lines = [f"p100,{i}" for i in range(1, 151)]
    readings = P.parse_readings(raw(spark, lines))
    view = K.latest_per_key(readings, ["src", "seq"])
    assert view.count() == 150 and view.agg(F.sum("value")).first()[0] == 11325
    steps = readings.select("name", "seq", "value")
    indexed = with_index(steps).withColumn("time", cadence(start="2026-03-02 00:00:00", interval_ms=1000))
    for r in indexed.collect():
        assert r.i == r.value and r.time == T0 + dt.timedelta(seconds=r.i - 1)


def burst_lines(spark, offset=0, src="cap-0"):
    lines = [f"p100,{i + offset}" for i in range(1, 151)]
    return raw(spark, lines, step=dt.timedelta(milliseconds=1), per=4, src=src)


def test_spiky_chart_points(spark):
    values = [0.5 + (i % 7) * 0.1 for i in range(150)]
    values[40], values[90] = 146.46, 0.018
    lines = [f"p100,{v}" for v in values] + ["100,3.2"]
    readings = K.latest_per_key(P.parse_readings(raw(spark, lines)), ["src", "seq"])
    points = Z.chart_points(readings, 8).collect()
    assert {r.name for r in points} == {"p100", "100"}
    p100 = [r for r in points if r.name == "p100"]
    assert max(r.v_max for r in p100) == pytest.approx(146.46, rel=1e-6)
    assert min(r.v_min for r in p100) == pytest.approx(0.018, rel=1e-6)
    assert len(p100) == 8


def test_steps_and_wire_format(spark):
    df = spark.createDataFrame([("w", i, s) for i, s in enumerate([0.75, 0.25, 0.0, 0.875])],
                               "name string, seq long, step double")
    levels = [r.level for r in with_level(df).orderBy("seq").collect()]
    assert levels == [0.25, 0.0, -0.5, -0.125]
    readings = spark.createDataFrame([("w", T0, 0.25), ("v", T0, -0.125), ("n", T0, float("nan")),
                                      ("i", T0, float("-inf")), ("z", T0, 0.10000000149011612)],
                                     "name string, time timestamp, value double")
    lines = wire_lines_of(readings)
    back = P.parse_readings(lines.select("line", F.col("time").alias("arrived"), F.lit("x").alias("src"),
                                         F.lit(0).cast("long").alias("seq")))
    got = {r.name: r.value for r in back.collect()}
    for r in readings.collect():
        assert (math.isnan(got[r.name]) if math.isnan(r.value) else got[r.name] == r.value)


def _table(spark, purpose):
    return ReadingsTable(spark, work_dir(spark, purpose), name=purpose.replace("-", "_")).ensure()


def test_restart_overwrites_same_keys(spark):
    table = _table(spark, "restart-fixture")
    ingest_batch(burst_lines(spark), table)
    ingest_batch(burst_lines(spark, offset=1000, src="cap-1"), table)
    assert table.log().count() == 300
    view = table.readings().collect()
    assert len(view) == 38 and sum(r.value for r in view) == 40962


def test_replayed_batch_adds_nothing(spark):
    table = _table(spark, "replay-fixture")
    df = burst_lines(spark)
    table.write_batch(df, 0)
    table.write_batch(df, 0)
    assert table.log().count() == 150 and table.readings().count() == 38


def test_reset_fixture(spark):
    table = _table(spark, "reset-fixture")
    ingest_batch(burst_lines(spark), table)
    table.ensure()
    assert table.readings().count() == 38
    table.reset()
    assert table.readings().count() == 0 and table.log().count() == 0


def test_fail_fast_leaves_table_empty(spark):
    table = _table(spark, "fail-fixture")
    with pytest.raises(IngestError) as err:
        ingest_batch(raw(spark, ["p1,1", "p1", "p1,2"]), table, on_error="fail")
    assert err.value.reason == "missing_value" and err.value.line == "p1"
    assert table.readings().count() == 0


def test_stream_equals_batch(spark, tmp_path):
    folder = str(tmp_path / "in")
    burst_lines(spark).repartition(3).write.parquet(folder)
    table = _table(spark, "stream-fixture")
    source = spark.readStream.schema(WIRE_LINE).option("maxFilesPerTrigger", 1).parquet(folder)
    run_to_end(ingest_stream(source, table, available_now=True))
    assert len(table.batch_ids()) == 3
    batch = K.latest_per_key(P.parse_readings(burst_lines(spark)), ["src", "seq"])
    assert sorted(table.readings().collect()) == sorted(batch.collect())


def test_explode_tokens(spark):
    df = spark.createDataFrame([("f", 0, "a,1,"), ("f", 1, "a,,3"), ("f", 2, ",,,"), ("f", 3, ""),
                                ("f", 4, "a,1\r")], "src string, seq long, line string")
    got = {}
    for r in P.explode_tokens(df).collect():
        got.setdefault(r.seq, []).append((r.pos, r.token))
    assert got[0] == [(0, "a"), (1, "1")] and got[1] == [(0, "a"), (1, ""), (2, "3")]
    assert 2 not in got and got[3] == [(0, "")] and got[4] == [(0, "a"), (1, "1\r")]


def test_merge_is_idempotent(spark, sf001):
    from sensorflow.plans.log import LOG_ORDER, merge_log_into_readings, reading_log
    merged = merge_log_into_readings(spark, sf001)
    again = K.upsert(merged, reading_log(spark, sf001), LOG_ORDER)
    assert merged.exceptAll(again).count() == 0 and again.exceptAll(merged).count() == 0


def test_clustered_table_reads_back_in_time_order(spark, sf001):
    from sensorflow.plans.log import cluster_by_sensor
    table = cluster_by_sensor(spark, sf001)
    hot = [r.time for r in table.filter(F.col("name") == "plant1/boiler-01/temp").collect()]
    assert hot == sorted(hot) and len(hot) > 0


def test_compact_keeps_readings(spark):
    table = _table(spark, "compact-fixture")
    ingest_batch(burst_lines(spark), table)
    ingest_batch(burst_lines(spark, offset=1000, src="cap-1"), table)
    before = sorted(table.readings().collect())
    table.compact(clustered=True)
    assert table.log().count() == 0
    assert sorted(table.readings().collect()) == before
    ingest_batch(burst_lines(spark, offset=2000, src="cap-2"), table)
    assert sum(r.value for r in table.readings().collect()) == 2962 + 38 * 2000
