"""Jobs over the shared ``events`` table rendered as sensor lines.

Each event becomes a wire line ``p<user_id>,<value>`` (the value's shortest
decimal text) arriving at ``ts``, with ``event_id`` as its write position, and
goes through the same parse as received lines.  An event without a user, a
time or a value cannot form a complete line and renders none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.values import shortest_text
from sensorflow.operators import keyed as K
from sensorflow.operators import parse as P
from sensorflow.operators import scans as S
from sensorflow.operators import series as Z
from sensorflow.sources.tables import read_table

EVENT_CHART_WIDTH = 8


def stand_in_lines(events: DataFrame) -> DataFrame:
    """Events as raw lines: ``line, arrived, src, seq`` with ``seq`` the event id."""
    line = F.concat(F.lit("p"), F.col("user_id").cast("string"), F.lit(","), shortest_text("value"))
    complete = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
    return complete.select(line.alias("line"), F.col("ts").cast("timestamp").alias("arrived"),
                         F.lit("events").alias("src"), F.col("event_id").alias("seq"))


def event_readings(spark: SparkSession, folder: str) -> DataFrame:
    events = read_table(spark, folder, "events", ["event_id", "ts", "user_id", "value"])
    return P.parse_readings(stand_in_lines(events)).withColumnRenamed("seq", "event_id")


def _ntz(c: str):
    return F.col(c).cast("timestamp_ntz")


def events_stored_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The events ingested keyed by sensor and millisecond, numbered by name then time."""
    view = K.latest_per_key(event_readings(spark, folder), ["event_id"])
    return S.global_positions(view, ["name", "time"]).select("pos", "name", _ntz("time").alias("time"), "value")


def events_hourly_last_write(spark: SparkSession, folder: str) -> DataFrame:
    """The latest written reading per sensor and hour."""
    hourly = event_readings(spark, folder).withColumn("time", F.date_trunc("hour", "arrived"))
    view = K.latest_per_key(hourly, ["event_id"])
    return view.select("name", _ntz("time").alias("hour"), "value")


def events_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day, every value in ascending time, then event id."""
    readings = event_readings(spark, folder).withColumn("time", F.col("arrived"))
    return Z.collect_series(readings, F.to_date("arrived"), "day", order=("time", "event_id"), times=False)


def events_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """M4 chart points of width 8 per sensor."""
    return Z.chart_points(event_readings(spark, folder), EVENT_CHART_WIDTH, tie=("event_id",))


# -- DuckDB statements of the results above, compared with the jobs in tests --

EVENT_READINGS_CTE = """raw AS (
  SELECT 'p' || user_id || ',' || CAST(value AS VARCHAR) AS line, ts AS arrived, event_id AS seq FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
r AS (
  SELECT split_part(line, ',', 1) AS name, date_trunc('millisecond', arrived) AS time, arrived,
         CAST(TRY_CAST(split_part(line, ',', 2) AS FLOAT) AS DOUBLE) AS value, seq
  FROM raw)"""

EVENTS_STORED_PER_SENSOR_SQL = f"""WITH {EVENT_READINGS_CTE},
l AS (SELECT name, time, arg_max(value, seq) AS value FROM r GROUP BY name, time)
SELECT row_number() OVER (ORDER BY name, time) AS pos, name, time, value FROM l"""

EVENTS_HOURLY_LAST_WRITE_SQL = f"""WITH {EVENT_READINGS_CTE}
SELECT name, date_trunc('hour', arrived) AS hour, arg_max(value, seq) AS value
FROM r GROUP BY name, date_trunc('hour', arrived)"""

EVENTS_DAILY_SERIES_SQL = f"""WITH {EVENT_READINGS_CTE}
SELECT name, CAST(arrived AS DATE) AS day, list(value ORDER BY arrived, seq) AS "values"
FROM r GROUP BY name, CAST(arrived AS DATE)"""

EVENTS_CHART_POINTS_SQL = f"""WITH {EVENT_READINGS_CTE},
t AS (SELECT name, value, epoch_ms(time) AS t, (epoch_ms(time), seq) AS o FROM r),
b AS (SELECT name, min(t) AS t0, max(t) AS t1 FROM t GROUP BY name),
x AS (SELECT t.*, CAST((t.t - b.t0) * {EVENT_CHART_WIDTH} // (b.t1 - b.t0 + 1) AS INTEGER) AS bucket
      FROM t JOIN b ON t.name = b.name)
SELECT name, bucket, arg_min(value, o) AS v_first, arg_max(value, o) AS v_last,
       min(value) AS v_min, max(value) AS v_max
FROM x GROUP BY name, bucket"""
