"""Chunked per-key scans against plain sequential loops, with one key spread over many
chunks (the shape a very large sensor takes) and odd values (NaN, infinities, spikes)."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import scans as S

T0 = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def series(spark):
    # Made-up series for the test, with NaN, infinities and spikes mixed in.
    rng = random.Random(7)
    rows = []
    for name, n, gap_ms in (("hot", 3000, 37), ("mid", 200, 4000), ("one", 1, 10), ("tiny", 3, 1)):
        t = 0
        for i in range(n):
            t += rng.randint(1, gap_ms)
            v = rng.gauss(10, 2)
            if rng.random() < 0.03:
                v = rng.choice([float("nan"), float("inf"), float("-inf"), 1e30, -1e30])
            rows.append((name, T0 + dt.timedelta(milliseconds=t), float(v), i * 3 + rng.randint(0, 2)))
    return spark.createDataFrame(rows, "name string, time timestamp, value double, seq long")


def by_key(rows, order):
    out = {}
    for r in sorted(rows, key=lambda r: (r["name"], r[order])):
        out.setdefault(r["name"], []).append(r)
    return out


def test_number_within_and_running_sum(series):
    chunk = S.seq_chunk("seq", 64)
    numbered = S.number_within(series, ["name"], ["seq"], chunk, out="i").collect()
    summed = S.running_sum(series, ["name"], ["seq"], chunk, F.lit(1.0), "s").collect()
    for rows in by_key(numbered, "seq").values():
        assert [r.i for r in rows] == list(range(1, len(rows) + 1))
    for rows in by_key(summed, "seq").values():
        assert [r.s for r in rows] == [float(k) for k in range(1, len(rows) + 1)]


def test_previous_row(series):
    out = S.previous_row(series, ["name"], ["time"], S.time_chunk("time", 1000), ["time", "value"]).collect()
    for rows in by_key(out, "time").values():
        assert rows[0].prev_time is None
        for a, b in zip(rows, rows[1:]):
            assert b.prev_time == a.time
            assert (math.isnan(b.prev_value) and math.isnan(a.value)) or b.prev_value == a.value


def test_global_positions(series):
    out = S.global_positions(series.repartition(7), ["name", "time"]).collect()
    ranked = sorted(out, key=lambda r: (r.name.encode(), r.time))
    assert [r.pos for r in ranked] == list(range(1, len(out) + 1))


def sequential_ewma(values, alpha):
    s, out = None, []
    for v in values:
        if math.isfinite(v):
            s = v if s is None else alpha * v + (1 - alpha) * s
        out.append(s)
    return out


def test_ewma_matches_sequential(series):
    out = S.ewma(series, ["name"], "time", "value", 0.2).collect()
    for rows in by_key(out, "time").values():
        expected = sequential_ewma([r.value for r in rows], 0.2)
        for r, e in zip(rows, expected):
            if e is None:
                assert r.smooth is None
            else:
                assert r.smooth == pytest.approx(e, rel=1e-9, abs=1e-9 * max(1.0, abs(e)))


def test_ewma_dense_second(spark):
    rows = [("d", T0 + dt.timedelta(milliseconds=i), float(i % 13) * 1e6) for i in range(1000)]
    df = spark.createDataFrame(rows, "name string, time timestamp, value double")
    got = [r.smooth for r in S.ewma(df, ["name"], "time", "value", 0.2).orderBy("time").collect()]
    for g, e in zip(got, sequential_ewma([v for _, _, v in rows], 0.2)):
        assert g == pytest.approx(e, rel=1e-9)


@pytest.mark.parametrize("alpha", [0.5, 0.9, 0.99])
def test_ewma_dense_second_heavy_weights(spark, alpha):
    rows = [("d", T0 + dt.timedelta(milliseconds=i), float(i % 13) * 1e6) for i in range(1000)]
    df = spark.createDataFrame(rows, "name string, time timestamp, value double")
    got = [r.smooth for r in S.ewma(df, ["name"], "time", "value", alpha).orderBy("time").collect()]
    for g, e in zip(got, sequential_ewma([v for _, _, v in rows], alpha)):
        assert g == pytest.approx(e, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("alpha,block_chunks", [(0.2, 1), (0.2, 3), (0.9, 2)])
def test_ewma_over_many_blocks_matches_sequential(series, alpha, block_chunks):
    out = S.ewma(series, ["name"], "time", "value", alpha, block_chunks=block_chunks).collect()
    for rows in by_key(out, "time").values():
        expected = sequential_ewma([r.value for r in rows], alpha)
        for r, e in zip(rows, expected):
            if e is None:
                assert r.smooth is None
            else:
                assert r.smooth == pytest.approx(e, rel=1e-9, abs=1e-9 * max(1.0, abs(e)))


def test_ewma_random_series_and_blocks_match_sequential(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    value = st.one_of(st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([float("nan"), float("inf")]))
    series_st = st.lists(st.tuples(st.integers(1, 2500), value), min_size=1, max_size=60)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(series_st, st.integers(1, 4), st.sampled_from([0.2, 0.7]))
    def check(steps, block_chunks, alpha):
        # Made-up series: millisecond gaps and values, non-finite ones mixed in.
        t, rows = 0, []
        for gap, v in steps:
            t += gap
            rows.append(("k", T0 + dt.timedelta(milliseconds=t), v))
        df = spark.createDataFrame(rows, "name string, time timestamp, value double")
        got = [r.smooth for r in S.ewma(df, ["name"], "time", "value", alpha, block_chunks=block_chunks)
               .orderBy("time").collect()]
        for g, e in zip(got, sequential_ewma([v for _, _, v in rows], alpha)):
            if e is None:
                assert g is None
            else:
                assert g == pytest.approx(e, rel=1e-9, abs=1e-6)

    check()


@pytest.mark.parametrize("rows_per_chunk", [1, 5, 1 << 16])
def test_running_sum_of_values_matches_prefix_sums(series, rows_per_chunk):
    chunk = S.seq_chunk("seq", rows_per_chunk)
    out = S.running_sum(series, ["name"], ["seq"], chunk, F.col("seq") * 2 - 1, "s").collect()
    for rows in by_key(out, "seq").values():
        total, expected = 0, []
        for r in rows:
            total += r.seq * 2 - 1
            expected.append(total)
        assert [r.s for r in rows] == expected
