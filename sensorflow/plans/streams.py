"""Jobs that read the wire lines as a stream and keep running views up to date.

Each job runs its query with ``availableNow`` until every row has been read
and returns the final result from the sink.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import parse as P
from sensorflow.plans.oracle import good_lines_cte, judged_lines_cte
from sensorflow.session import work_dir
from sensorflow.sources.tables import read_table, stream_table
from sensorflow.streaming import views as V
from sensorflow.streaming.alerts import raise_alerts
from sensorflow.streaming.ingest import run_to_end
from sensorflow.streaming.sinks import all_rows, latest_rows, start_update_sink


def run_view(spark: SparkSession, source: DataFrame, view: Callable[[DataFrame], DataFrame],
             key: Sequence[str] | None, purpose: str, output_mode: str = "update",
             work: str | None = None) -> DataFrame:
    """Run ``view`` over ``source`` to the end; return the latest row per ``key``
    (or every emitted row when ``key`` is None)."""
    work = work or work_dir(spark, purpose)
    agg = view(source)
    run_to_end(start_update_sink(agg, f"{work}/out", f"{work}/checkpoint", output_mode=output_mode, key=key))
    if key is None:
        return all_rows(spark, f"{work}/out", agg.schema)
    return latest_rows(spark, f"{work}/out", key, agg.schema)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "wire_lines")


def stream_count_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of good lines per sensor."""
    return run_view(spark, _lines(spark, folder), V.count_per_sensor, ["name"], "count")


def stream_latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's latest reading, kept current."""
    return run_view(spark, _lines(spark, folder), V.latest_value, ["name"], "latest")


def stream_minute_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute of arrival: count and range, late lines included."""
    return run_view(spark, _lines(spark, folder), V.minute_stats, ["name", "window_start"], "minute")


def stream_sliding_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, ten-minute averages recomputed every five minutes."""
    return V.sliding_averages(run_view(spark, _lines(spark, folder), V.slide_sums, ["name", "start"], "sliding"))


def stream_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of rejected lines per reason."""
    return run_view(spark, _lines(spark, folder), V.quarantine_counts, ["reason"], "rejects")


def stream_dedupe_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each source position once, across restarts too."""
    return run_view(spark, _lines(spark, folder), V.distinct_deliveries, ["src", "seq"], "dedupe")


def stream_watermark_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and minute, counts emitted once final; lines behind the watermark dropped."""
    return run_view(spark, _lines(spark, folder), V.watermark_windows, None, "watermark", output_mode="append")


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per sensor, separated by five minutes of silence."""
    return V.merge_sessions(run_view(spark, _lines(spark, folder), V.session_slots, ["name", "slot"], "sessions"))


def stream_range_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """An alert for every streamed reading outside the range its sensor has stored so far, each raised once."""
    stored = read_table(spark, folder, "stored_readings", ["name", "value"])
    return raise_alerts(spark, _lines(spark, folder), stored, work_dir(spark, "alerts"))


# -- DuckDB statements of the results above, compared with the jobs in tests --


_FINITE = "FILTER (WHERE isfinite(value))"

STREAM_COUNT_PER_SENSOR_SQL = f"""WITH {good_lines_cte()}
SELECT name, count(*) AS n_lines FROM good GROUP BY name"""

STREAM_LATEST_VALUE_SQL = f"""WITH {good_lines_cte()}
SELECT name, time, value FROM (
  SELECT name, time, value,
         row_number() OVER (PARTITION BY name ORDER BY time DESC, src DESC, seq DESC, value DESC) AS rn
  FROM good)
WHERE rn = 1"""

STREAM_MINUTE_STATS_SQL = f"""WITH {good_lines_cte()}
SELECT name, date_trunc('minute', arrived) AS window_start,
       date_trunc('minute', arrived) + INTERVAL 1 MINUTE AS window_end, count(*) AS n,
       min(value) {_FINITE} AS min_value, max(value) {_FINITE} AS max_value, avg(value) {_FINITE} AS avg_value
FROM good GROUP BY name, date_trunc('minute', arrived)"""

STREAM_SLIDING_AVERAGES_SQL = f"""WITH {good_lines_cte()},
w AS (SELECT name, value, time_bucket(INTERVAL 5 MINUTE, arrived) - INTERVAL 5 MINUTE * k AS window_start
      FROM good, (VALUES (0), (1)) AS shifts(k))
SELECT name, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS n,
       avg(value) {_FINITE} AS avg_value
FROM w GROUP BY name, window_start"""

STREAM_QUARANTINE_COUNTS_SQL = f"""WITH {judged_lines_cte()}
SELECT reason, count(*) AS n FROM judged WHERE reason IS NOT NULL GROUP BY reason"""

STREAM_DEDUPE_DELIVERIES_SQL = """
SELECT src, seq, line, arrived FROM (
  SELECT *, row_number() OVER (PARTITION BY src, seq ORDER BY arrived, line) AS rn FROM wire_lines)
WHERE rn = 1"""

STREAM_SESSIONS_SQL = f"""WITH {good_lines_cte()},
p AS (SELECT name, arrived, lag(arrived) OVER (PARTITION BY name ORDER BY arrived) AS prev FROM good),
f AS (SELECT name, arrived,
             CASE WHEN prev IS NULL OR epoch_us(arrived) - epoch_us(prev) >= {V.SESSION_GAP_US} THEN 1 ELSE 0 END
               AS new FROM p),
g AS (SELECT name, arrived, sum(new) OVER (PARTITION BY name ORDER BY arrived ROWS UNBOUNDED PRECEDING) AS gid
      FROM f)
SELECT name, min(arrived) AS session_start, max(arrived) + INTERVAL 5 MINUTE AS session_end, count(*) AS n_lines
FROM g GROUP BY name, gid"""

STREAM_RANGE_ALERTS_SQL = f"""WITH {good_lines_cte()},
ranges AS (SELECT name, min(value) AS low, max(value) AS high FROM stored_readings WHERE isfinite(value) GROUP BY name)
SELECT DISTINCT g.src, g.seq, g.name, g.time, g.value, r.low, r.high
FROM good g JOIN ranges r ON g.name = r.name WHERE g.value < r.low OR g.value > r.high OR isnan(g.value)"""
