"""Audit, unified names, time-weighted means and range alerts on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import names
from sensorflow.operators.audit import differing_ranges, lost_or_outdated
from sensorflow.operators.keyed import latest_per_key
from sensorflow.schemas import READING, WIRE_LINE
from sensorflow.streaming import alerts

T0 = dt.datetime(2026, 3, 2, 22, 0)
LOG = "name string, time timestamp, value double, src string, seq long, batch_id long"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# -- audit --

def test_audit_opens_only_ranges_that_differ(spark):
    held = [("a", at(0), 1.0), ("a", at(1), math.nan), ("a", at(2), 0.0), ("b", at(0), 2.0), ("b", at(1500), 3.0), ("c", at(0), 4.0)]
    expected = [("a", at(0), 1.0), ("a", at(1), math.nan), ("a", at(2), -0.0), ("b", at(0), 5.0), ("b", at(1500), 3.0),
                ("d", at(0), math.inf)]
    e, h = (spark.createDataFrame(rows, READING) for rows in (expected, held))
    ranges = differing_ranges(e, h)
    assert sorted((r.name, r._day) for r in ranges.collect()) == [("b", T0.date()), ("d", T0.date())]
    found = lost_or_outdated(e, h, ranges).select("name", "time", "problem", "expected", "stored")
    assert sorted(map(tuple, found.collect())) == [("b", at(0), "differs", 5.0, 2.0), ("d", at(0), "missing", math.inf, None)]
    assert differing_ranges(e, e).count() == 0


# -- names --


# -- time-weighted means --

def plain_means(rows):
    series, held = {}, {}
    for name, time, value in sorted(rows, key=lambda r: r[:2]):
        if math.isfinite(value):
            series.setdefault(name, []).append((time, value))
    for name, points in series.items():
        for (start, value), (end, _) in zip(points, points[1:]):
            while start < end:
                midnight = dt.datetime.combine(start.date() + dt.timedelta(days=1), dt.time())
                stop = min(end, midnight)
                held.setdefault((name, start.date()), []).append(((stop - start).total_seconds(), value))
                start = stop
    return {k: (sum(s for s, _ in v), sum(s * x for s, x in v) / sum(s for s, _ in v)) for k, v in held.items()}


# -- alerts --

def test_alerts_are_raised_once_across_batches_and_restarts(spark, tmp_path, monkeypatch):
    stored = spark.createDataFrame([("a", at(0), 1.0), ("a", at(1), 5.0), ("a", at(2), math.inf), ("b", at(0), math.nan)], READING)
    first = [("a,0.5", at(0), "g", 0), ("a,3", at(1), "g", 1), ("a,NaN", at(2), "g", 2), ("b,9", at(3), "g", 3), ("A,9", at(3), "g", 4),
             ("a,bad", at(3), "g", 5), ("a,Infinity", at(4), "g", 6)]
    again = [first[0], first[2], ("a,6", at(-5000), "g", 7), ("a,0.5", at(1), "g", 0)]
    expected = [(0, at(0), 0.5), (0, at(1), 0.5), (2, at(2), "nan"), (6, at(4), math.inf), (7, at(-5000), 6.0)]

    def run(deliveries, work):
        folder = f"{work}/in"
        for lines in deliveries:
            spark.createDataFrame(lines, WIRE_LINE).coalesce(1).write.mode("append").parquet(folder)
            source = spark.readStream.schema(WIRE_LINE).option("maxFilesPerTrigger", 1).parquet(folder)
            found = alerts.raise_alerts(spark, source, stored, work)
        assert {(r.low, r.high) for r in found.collect()} == {(1.0, 5.0)}
        return sorted(((r.seq, r.time, "nan" if r.value != r.value else r.value) for r in found.collect()), key=lambda r: r[:2])

    assert run([first, again], str(tmp_path / "restarted")) == expected
    monkeypatch.setattr(alerts, "BROADCAST_ROWS", 0)
    assert run([first + again], str(tmp_path / "at-once")) == expected


def test_ranges_stay_as_they_were_at_the_first_start(spark, tmp_path):
    one, two = (spark.createDataFrame([("a", at(0), v)], READING) for v in (1.0, 2.0))
    path = str(tmp_path / "ranges")
    alerts.saved_ranges(spark, one, path)
    assert alerts.saved_ranges(spark, two, path).select(F.max("high")).first()[0] == 1.0
