"""Undone batches, the change feed, backfilled outages, repaired clocks and as-of pairs against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import changes, clocks, keyed
from sensorflow.operators.asof import correlations, with_latest_reference
from sensorflow.operators.outages import in_outage
from sensorflow.plans.ingest import new_table
from sensorflow.plans.upkeep import backfill, read_change_feed, write_change_feed
from sensorflow.schemas import READING, WIRE_LINE
from sensorflow.session import settings

T0 = dt.datetime(2026, 3, 2, 22, 0)
LOG = "name string, time timestamp, value double, src string, seq long, batch_id long"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def random_log(spark, rng, n=300):
    rows = [(rng.choice("abc"), at(rng.randrange(20)), rng.choice([0.0, -0.0, 1.0, math.nan, 2.0]), "x", i, rng.randrange(12))
            for i in range(n)]
    return rows, spark.createDataFrame(rows + rows[:50], LOG)


def value_key(v):
    return "nan" if v is not None and v != v else v


def test_change_feed_replays_to_the_table_and_resumes(spark, tmp_path):
    rows, log = random_log(spark, random.Random(1))
    write_change_feed(log, str(tmp_path / "feed"))
    table, expected = {}, []
    for batch in range(12):
        before = dict(table)
        for name, time, value, *_ in sorted((r for r in rows if r[5] == batch), key=lambda r: r[4]):
            table[name, time] = value
        for key, value in table.items():
            if key not in before or value_key(before[key]) != value_key(value):
                expected.append((batch, *key, "update" if key in before else "insert", value_key(value), value_key(before.get(key))))
    found = [(r.batch_id, r.name, r.time, r.change, value_key(r.value), value_key(r.old_value))
             for r in read_change_feed(spark, str(tmp_path / "feed")).collect()]
    assert sorted(found, key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])
    assert read_change_feed(spark, str(tmp_path / "feed"), after=7).count() == len([r for r in expected if r[0] > 7])


def test_undone_batches_stay_undone(spark):
    rows, log = random_log(spark, random.Random(2), n=60)
    stored = [("a", at(i), 9.0) for i in range(0, 20, 3)] + [("z", at(0), math.inf)]
    ranges = ((0, 3), (8, 9))

    def merged(kept):
        table = {(n, t): v for n, t, v in stored}
        for r in sorted((r for r in rows if kept(r[5])), key=lambda r: (r[5], r[4])):
            table[r[0], r[1]] = r[2]
        return table

    gone = lambda b: b <= 3 or 8 <= b <= 9
    whole, left = merged(lambda b: True), merged(lambda b: not gone(b))
    last = {(r[0], r[1]): r[5] for r in sorted(rows, key=lambda r: (r[5], r[4]))}
    report = changes.undone(spark.createDataFrame(stored, READING), log, ranges).collect()
    assert {(r.name, r.time): (r.outcome, value_key(r.value)) for r in report} == {
        k: ("kept" if k not in last or not gone(last[k]) else "restored" if k in left else "removed", value_key(left.get(k)))
        for k in whole}
    table = new_table(spark, "undo-test").ensure()
    table.rebuild(spark.createDataFrame([(r.name, r.time, r.value) for r in report if r.outcome != "removed"], READING), ranges)
    for _ in range(2):
        assert {(r.name, r.time): value_key(r.value) for r in table.readings().collect()} == {k: value_key(v) for k, v in left.items()}
        table.merge_log(log)


def test_backfill_adds_only_in_outages_and_only_once(spark):
    table = new_table(spark, "backfill-test").ensure()
    table.rebuild(spark.createDataFrame([("s", at(0), 1.0), ("s", at(200), math.nan)], READING))
    # Made-up recorded lines: at the edge of an outage, just inside it, and of a sensor not seen before.
    recorded = spark.createDataFrame(
        [("s,2", at(30), "f", 0), ("s,3", at(30) + dt.timedelta(milliseconds=1), "f", 1), ("s,4", at(31), "f", 2), ("s,5", at(170), "f", 3),
         ("s,6", at(-31), "f", 4), ("new,7", at(0), "f", 5), ("bad", at(100), "f", 6)], WIRE_LINE)
    for _ in range(2):
        backfill(table, recorded)
        assert sorted(value_key(r.value) for r in table.readings().filter("name = 's'").collect() if r.value == r.value) == [1, 3, 4, 6]
        assert table.readings().count() == 6
    assert {r.reason for r in table.quarantine().collect()} == {"missing_value"}


def test_outages_equal_a_plain_search(spark):
    rng = random.Random(6)
    stored, rows = ([(rng.choice("ab"), at(rng.randrange(3000)), 0.0) for _ in range(n)] for n in (40, 300))
    found = in_outage(spark.createDataFrame(rows, READING), spark.createDataFrame(stored, READING), 1_800_000_000)
    expected = [r for r in rows if not any(s[0] == r[0] and abs(s[1] - r[1]) <= dt.timedelta(minutes=30) for s in stored)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and 0 < len(expected) < 300


def plain_repair(rows):
    out, first = [], {}
    for line, arrived, src, seq in rows:
        first[src, seq] = min(first.get((src, seq), (arrived, line)), (arrived, line))
    for src in {s for s, _ in first}:
        series = sorted((seq, *first[s, seq]) for s, seq in first if s == src)
        kept = [i for i, r in enumerate(series) if all(r[1] >= p[1] for p in series[:i])]
        for i, (seq, arrived, line) in enumerate(series):
            if i not in kept:
                low, high = max(k for k in kept if k < i), min((k for k in kept if k > i), default=None)
                a = series[low][1]
                gap = dt.timedelta(milliseconds=i - low) if high is None else (series[high][1] - a) * (i - low) // (high - low)
                arrived = a + gap
            out.append((src, seq, line, arrived))
    return sorted(out)


@pytest.mark.parametrize("few", [0, 100_000])
def test_repaired_clocks_equal_a_plain_loop(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", few)
    rng, rows = random.Random(7), []
    for src in "gh":
        clock = 0.0
        for i in range(150):
            clock += rng.random() * 3
            back = rng.choice([0, 0, 0, 40]) if i % 20 < 8 else 0
            # Positions far apart, so that a capture has several chunks.
            rows.append((f"s,{i}", at(clock - back), src, i * 9000))
    rows += [(line + "0", arrived - dt.timedelta(minutes=9), src, seq) for line, arrived, src, seq in rng.sample(rows, 20)] + rows[:9]
    clocks.kept_and_set_back(spark.createDataFrame(rows, WIRE_LINE)).write.parquet(str(tmp_path / "flagged"))
    found = clocks.repaired_arrivals(spark.read.parquet(str(tmp_path / "flagged")))
    assert sorted((r.src, r.seq, r.line, r.arrived) for r in found.collect()) == plain_repair(rows)


def test_lines_are_read_once_to_find_set_back_clocks(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.createDataFrame([("s,1", at(0), "g", 0)], WIRE_LINE).write.parquet(path)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = clocks.kept_and_set_back(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_clock_repair_of_lines_without_stamp_or_position(spark):
    rows = [("s,1", at(0), "g", 0), ("s,2", None, "g", 1), ("s,3", at(-5), "g", 2), ("s,4", at(9), "g", 3), ("s,5", at(3), "g", 4),
            ("s,6", at(1), None, 5), ("s,7", at(1), "g", None), (None, at(10), "g", 6)]
    found = clocks.repaired_arrivals(clocks.kept_and_set_back(spark.createDataFrame(rows, WIRE_LINE)))
    # Lines without a position count as earlier ones: the first line is set back and has no kept line before it.
    # A line without a stamp keeps its place, and set-back ones after it have no stamp to start from.
    assert sorted((r.seq, r.line, r.arrived) for r in found.collect()) == [
        (1, "s,2", None), (2, "s,3", None), (3, "s,4", at(9)), (4, "s,5", at(9.5)), (6, None, at(10))]
    assert clocks.repaired_arrivals(clocks.kept_and_set_back(spark.createDataFrame([], WIRE_LINE))).count() == 0


def test_pairs_with_the_latest_reference(spark):
    rng = random.Random(8)
    times = [at(rng.randrange(2000)) for _ in range(400)]
    rows = list({(n, t): (n, t, rng.choice([rng.gauss(0, 1), math.nan])) for t in times for n in [rng.choice(["ref", "a", "b"])]}.values())
    rows += [("ref", at(-60), 5.0), ("early", at(-61), 1.0), ("flat", at(1), 2.0), ("flat", at(1900), 2.0), ("late", at(90_000), 1.0)]
    df = spark.createDataFrame(rows, READING)
    known = sorted((t, v) for n, t, v in rows if n == "ref" and v == v)
    expected = sorted((n, v, [x for s, x in known if s <= t][-1]) for n, t, v in rows if n not in ("ref", "early") and v == v)
    pairs = with_latest_reference(df, "ref")
    assert sorted(map(tuple, pairs.collect())) == expected
    mirrored = with_latest_reference(df.withColumn("value", F.when(F.col("name") == "a", -F.col("value")).otherwise(F.col("value"))), "ref")
    one, two = ({r.name: r.corr for r in correlations(p).collect()} for p in (pairs, mirrored))
    assert one["flat"] is None and one["a"] == pytest.approx(-two["a"]) and one["b"] == pytest.approx(two["b"])
