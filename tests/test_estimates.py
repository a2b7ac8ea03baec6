"""Approximate, sampled, decimal and model-based jobs against exact counts, brute-force
computations and held-out checks."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F
from sensorflow.plans import decimals, lines, readings
from sensorflow.sources.tables import read_table

T0 = dt.datetime(2026, 3, 2)


def test_approx_distinct_within_five_percent(spark, root):
    for folder in ("sf0.01", "sf0.1"):
        path = os.path.join(root, folder)
        estimate = lines.approx_distinct_sensors(spark, path).first().n_sensors
        exact = lines.good_readings(spark, path).select("name").distinct().count()
        assert abs(estimate - exact) <= 0.05 * exact


def test_quantile_ranks(spark, sf001):
    got = {r.name: r for r in readings.approx_value_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""SELECT name, list(value ORDER BY value) FILTER (WHERE isfinite(value))
        FROM read_parquet('{sf001}/stored_readings.parquet') GROUP BY name""").fetchall()
    assert len(rows) == len(got)
    for name, values in rows:
        values = values or []
        r = got[name]
        if not values:
            assert r.p50 is None and r.p95 is None and r.p99 is None
            continue
        n = len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (name, q)


def test_sample_is_repeatable_and_fair(spark, sf001):
    a = readings.sample_readings(spark, sf001)
    total = read_table(spark, sf001, "stored_readings").count()
    n = a.count()
    assert abs(n - 0.01 * total) <= 5 * math.sqrt(total * 0.01 * 0.99)
    shuffled = readings.bernoulli_sample(read_table(spark, sf001, "stored_readings").repartition(5),
                                         0.01, 42, ["name", "time"])
    assert sorted(a.collect()) == sorted(shuffled.collect())


def _py_decimal(v):
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    d = Decimal(repr(v))
    if abs(d) >= Decimal("1e20"):
        return None
    return d.quantize(Decimal("1e-18"), rounding=ROUND_HALF_UP, context=Context(prec=60))


def test_decimal_value_is_shortest_text_half_up(spark, sf001):
    for r in readings.decimal_value(spark, sf001).collect():
        assert r.dec == _py_decimal(r.value), r
    odd = spark.createDataFrame([(2.82879384806159e17,), (1e23,), (1e-20,), (5e-19,), (-0.0,), (99999999999999.98,)],
                                "value double")
    from sensorflow.functions.values import decimal_value
    for r in odd.select("value", decimal_value("value").alias("d")).collect():
        assert r.d == _py_decimal(r.value), r


def test_decimal_as_double_is_nearest(spark, sf001):
    src = {(r.name, r.time): r.value for r in read_table(spark, sf001, "decimal_readings").collect()}
    for r in decimals.decimal_as_double(spark, sf001).collect():
        d = src[(r.name, r.time)]
        assert r.value == (None if d is None else float(d))


def _synthetic(spark, shapes, hours=48, per_hour=20, seed=3):
    """Made-up readings for the test: one series per shape function."""
    rng = random.Random(seed)
    rows = []
    for name, fn in shapes.items():
        for h in range(hours):
            for j in range(per_hour):
                t = T0 + dt.timedelta(hours=h, minutes=3 * j)
                rows.append((name, t, float(fn(h, j, rng))))
    return spark.createDataFrame(rows, "name string, time timestamp, value double")


def test_chart_read_reports_its_row_count(spark, sf001, capsys):
    n = readings.chart_viewer_read(spark, sf001).count()
    assert f"{n} rows" in capsys.readouterr().out


def test_export_round_trip(spark, sf001):
    from sensorflow.operators import parse as P
    exported = readings.export_wire_lines(spark, sf001)
    raw = exported.select("line", F.col("time").alias("arrived"), F.lit("export").alias("src"),
                          F.lit(0).cast("long").alias("seq"))
    back = P.parse_readings(raw)
    stored = read_table(spark, sf001, "stored_readings").filter(~F.col("name").contains(","))
    pairs = stored.join(back.select("name", "time", F.col("value").alias("back")), ["name", "time"])
    assert pairs.count() == stored.count()
    assert pairs.filter(~F.col("value").eqNullSafe(F.col("back")) & ~(F.isnan("value") & F.isnan("back"))).count() == 0


def test_ewma_on_stored_readings(spark, sf001):
    from tests.test_scans import sequential_ewma
    got = readings.ewma_smoothing(spark, sf001).collect()
    per = {}
    for r in sorted(got, key=lambda r: (r.name, r.time)):
        per.setdefault(r.name, []).append(r)
    for rows in per.values():
        for r, e in zip(rows, sequential_ewma([r.value for r in rows], 0.2)):
            assert (r.smooth is None) if e is None else r.smooth == pytest.approx(e, rel=1e-9, abs=1e-12)
