"""Jobs over the stored readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.values import decimal_value as to_decimal
from sensorflow.functions.values import is_finite, wire_value_text
from sensorflow.operators import reports as R
from sensorflow.operators import scans as S
from sensorflow.operators import series as Z
from sensorflow.operators.asof import correlations, with_latest_reference
from sensorflow.session import work_dir
from sensorflow.sources.tables import read_table

HOUR_US = 3_600_000_000
BOILER = SENSOR_RANGE_NAME = "plant1/boiler-01/temp"
SENSOR_RANGE_START = "2026-03-05 00:00:00"
SENSOR_RANGE_END = "2026-03-06 00:00:00"
ROLLUP_RESOLUTIONS = ("hour", "day")
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42
EWMA_WEIGHT = 0.2
CHART_WIDTH = 800
STALE_HOURS = 24


def stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_readings", ["name", "time", "value"])


def scan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading with all its columns."""
    return stored(spark, folder)


def project_series(spark: SparkSession, folder: str) -> DataFrame:
    """Time and value of every stored reading, all sensors mixed."""
    return read_table(spark, folder, "stored_readings", ["time", "value"])


def chart_viewer_read(spark: SparkSession, folder: str) -> DataFrame:
    """A chart read: report the table's row count, then return the mixed series of all sensors."""
    readings = read_table(spark, folder, "stored_readings", ["time", "value"])
    print(f"readings: {readings.count()} rows")
    return readings


def ordered_series(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings numbered in order of name (code point order), then time."""
    return S.global_positions(stored(spark, folder), ["name", "time"]).select("pos", "name", "time", "value")


def read_sensor_range(readings: DataFrame, name: str, start: str, end: str) -> DataFrame:
    """One sensor's readings in ``[start, end)``, numbered in time order.

    The filter is on plain columns, so it reaches the Parquet scan and skips
    row groups (and, on a clustered table, whole files) of other sensors.
    """
    window = readings.filter((F.col("name") == F.lit(name))
                             & (F.col("time") >= F.to_timestamp(F.lit(start)))
                             & (F.col("time") < F.to_timestamp(F.lit(end))))
    return (S.number_within(window, ["name"], ["time"], S.time_chunk("time", 3_600_000), out="pos")
            .select("pos", "time", "value"))


def sensor_range_read(spark: SparkSession, folder: str) -> DataFrame:
    """The hot sensor's readings over one day, in time order."""
    return read_sensor_range(stored(spark, folder), SENSOR_RANGE_NAME, SENSOR_RANGE_START, SENSOR_RANGE_END)


def collect_series_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day, aligned arrays of times and values in time order."""
    return Z.collect_series(stored(spark, folder), F.to_date("time"), "day")


def chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """M4 points of an 800-pixel chart per sensor."""
    return Z.chart_points(stored(spark, folder), CHART_WIDTH)


def sensor_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day: counts, and min, max and mean of the finite values."""
    return R.daily_stats(stored(spark, folder))


def sensor_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, hourly and daily summaries of the stored readings in one table, the
    zoom levels a chart of long periods reads instead of the raw series."""
    return R.rollups(stored(spark, folder), ROLLUP_RESOLUTIONS)


def sensor_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and day: readings, hours with at least one reading, first and last time;
    days with few covered hours point at sensors or links that drop out."""
    return R.daily_coverage(read_table(spark, folder, "stored_readings", ["name", "time"]))


def latest_reading_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's reading with the greatest time."""
    return (stored(spark, folder).groupBy("name")
            .agg(F.max("time").alias("time"), F.max_by("value", "time").alias("value")))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of an hour or more between consecutive readings of a sensor."""
    readings = read_table(spark, folder, "stored_readings", ["name", "time"])
    with_prev = S.previous_row(readings, ["name"], ["time"], S.time_chunk("time", 3_600_000), ["time"])
    gap_us = F.unix_micros("time") - F.unix_micros("prev_time")
    return (with_prev.filter(F.col("prev_time").isNotNull() & (gap_us >= HOUR_US))
                     .select("name", F.col("prev_time").alias("gap_start"), F.col("time").alias("gap_end"),
                             F.floor(gap_us / 1000).cast("long").alias("gap_ms")))


def time_weighted_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's daily mean, weighted by how long each value held, so that bursts do not outweigh quiet hours."""
    return R.time_weighted_means(stored(spark, folder))


def sensors_moving_with_boiler(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each sensor's values follow the boiler temperature: what a boiler fault would affect."""
    return correlations(with_latest_reference(stored(spark, folder), BOILER))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 of each sensor's finite values (rank error 1e-4 * n)."""
    finite_value = F.when(is_finite("value"), F.col("value"))
    q = F.percentile_approx(finite_value, [0.5, 0.95, 0.99], 10_000)
    return (stored(spark, folder).groupBy("name").agg(q.alias("_q"))
            .select("name", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's key, so the same seed and
    data give the same sample whatever the partitioning or row order.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(1_000_000))
    return df.filter(draw < F.lit(int(round(fraction * 1_000_000))))


def sample_readings(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable one-percent sample of stored readings."""
    return bernoulli_sample(stored(spark, folder), SAMPLE_FRACTION, SAMPLE_SEED, ["name", "time"])


def decimal_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored reading with the decimal(38,18) value the decimal table keeps."""
    return stored(spark, folder).withColumn("dec", to_decimal("value"))


def wire_lines_of(readings: DataFrame) -> DataFrame:
    """Each reading as a wire line ``name,value`` that parses back to the same value."""
    return readings.select("name", "time",
                           F.concat(F.col("name"), F.lit(","), wire_value_text("value")).alias("line"))


def export_wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the readings as a folder of text lines and return them with their keys."""
    lines = wire_lines_of(stored(spark, folder))
    lines.select("line").write.text(work_dir(spark, "export"))
    return lines


def stale_sensors_of(readings: DataFrame, silence_hours: float) -> DataFrame:
    """Sensors whose latest reading is at least ``silence_hours`` before the table's latest
    reading, with how long they have been silent."""
    # One row per sensor, computed once; the table's latest reading is the latest of these.
    latest = readings.groupBy("name").agg(F.max("time").alias("last_time")).checkpoint()
    table_end = latest.agg(F.max("last_time")).scalar()
    silent_us = F.unix_micros(table_end) - F.unix_micros("last_time")
    return (latest.withColumn("silent_ms", F.floor(silent_us / 1000).cast("long"))
                  .filter(silent_us >= F.lit(int(silence_hours * HOUR_US))))


def stale_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors silent for a day or more before the table's latest reading."""
    return stale_sensors_of(read_table(spark, folder, "stored_readings", ["name", "time"]), STALE_HOURS)


def ewma_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's series smoothed by an EWMA of weight 0.2 in time order."""
    return S.ewma(stored(spark, folder), ["name"], "time", "value", EWMA_WEIGHT).select(
        "name", "time", "value", "smooth")


# -- DuckDB statements of the results above, compared with the jobs in tests --

SCAN_READINGS_SQL = "SELECT name, time, value FROM stored_readings"

PROJECT_SERIES_SQL = "SELECT time, value FROM stored_readings"

CHART_VIEWER_READ_SQL = PROJECT_SERIES_SQL

ORDERED_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY name, time) AS pos, name, time, value FROM stored_readings"""

SENSOR_RANGE_READ_SQL = f"""
SELECT row_number() OVER (ORDER BY time) AS pos, time, value FROM stored_readings
WHERE name = '{SENSOR_RANGE_NAME}'
  AND time >= TIMESTAMPTZ '{SENSOR_RANGE_START}+00' AND time < TIMESTAMPTZ '{SENSOR_RANGE_END}+00'"""

COLLECT_SERIES_DAILY_SQL = """
SELECT name, CAST(time AS DATE) AS day, list(time ORDER BY time) AS times, list(value ORDER BY time) AS "values"
FROM stored_readings GROUP BY name, CAST(time AS DATE)"""


def chart_points_sql(table: str, width: int, time: str = "time", tie: str | None = None) -> str:
    order = f"(epoch_ms({time}), {tie})" if tie else f"epoch_ms({time})"
    return f"""
WITH t AS (SELECT name, value, epoch_ms({time}) AS t, {order} AS o FROM {table}),
b AS (SELECT name, min(t) AS t0, max(t) AS t1 FROM t GROUP BY name),
x AS (SELECT t.*, CAST((t.t - b.t0) * {width} // (b.t1 - b.t0 + 1) AS INTEGER) AS bucket
      FROM t JOIN b ON t.name = b.name)
SELECT name, bucket, arg_min(value, o) AS v_first, arg_max(value, o) AS v_last,
       min(value) AS v_min, max(value) AS v_max
FROM x GROUP BY name, bucket"""


CHART_POINTS_SQL = chart_points_sql("stored_readings", CHART_WIDTH)

SENSOR_DAILY_STATS_SQL = """
SELECT name, CAST(time AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE isfinite(value)) AS n_finite,
       min(value) FILTER (WHERE isfinite(value)) AS min_value,
       max(value) FILTER (WHERE isfinite(value)) AS max_value,
       avg(value) FILTER (WHERE isfinite(value)) AS mean_value
FROM stored_readings GROUP BY name, CAST(time AS DATE)"""

LATEST_READING_PER_SENSOR_SQL = """
SELECT name, max(time) AS time, arg_max(value, time) AS value FROM stored_readings GROUP BY name"""

READING_GAPS_SQL = """
WITH p AS (SELECT name, time, lag(time) OVER (PARTITION BY name ORDER BY time) AS prev FROM stored_readings)
SELECT name, prev AS gap_start, time AS gap_end, (epoch_us(time) - epoch_us(prev)) // 1000 AS gap_ms
FROM p WHERE prev IS NOT NULL AND epoch_us(time) - epoch_us(prev) >= 3600000000"""

DECIMAL_VALUE_SQL = """
SELECT name, time, value, TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18)) AS dec FROM stored_readings"""

STALE_SENSORS_SQL = f"""
WITH l AS (SELECT name, max(time) AS last_time FROM stored_readings GROUP BY name)
SELECT name, last_time, (epoch_us((SELECT max(time) FROM stored_readings)) - epoch_us(last_time)) // 1000 AS silent_ms
FROM l WHERE epoch_us((SELECT max(time) FROM stored_readings)) - epoch_us(last_time) >= {STALE_HOURS} * 3600000000"""

SENSOR_ROLLUPS_SQL = " UNION ALL ".join(f"""
SELECT name, '{r}' AS resolution, date_trunc('{r}', time) AS period_start, count(*) AS n_rows,
       count(*) FILTER (WHERE isfinite(value)) AS n_finite,
       min(value) FILTER (WHERE isfinite(value)) AS min_value,
       max(value) FILTER (WHERE isfinite(value)) AS max_value,
       avg(value) FILTER (WHERE isfinite(value)) AS mean_value
FROM stored_readings GROUP BY name, date_trunc('{r}', time)""" for r in ROLLUP_RESOLUTIONS)

SENSOR_DAILY_COVERAGE_SQL = """
SELECT name, CAST(time AS DATE) AS day, count(*) AS n_readings,
       CAST(count(DISTINCT date_trunc('hour', time)) AS INTEGER) AS hours_covered,
       min(time) AS first_time, max(time) AS last_time
FROM stored_readings GROUP BY name, CAST(time AS DATE)"""

EWMA_SMOOTHING_SQL = f"""
WITH RECURSIVE o AS (
  SELECT name, time, value, row_number() OVER (PARTITION BY name ORDER BY time) AS rn FROM stored_readings),
s(name, rn, time, value, smooth) AS (
  SELECT name, rn, time, value, CASE WHEN isfinite(value) THEN value END FROM o WHERE rn = 1
  UNION ALL
  SELECT o.name, o.rn, o.time, o.value,
         CASE WHEN NOT isfinite(o.value) THEN s.smooth
              WHEN s.smooth IS NULL THEN o.value
              ELSE {EWMA_WEIGHT} * o.value + {1 - EWMA_WEIGHT} * s.smooth END
  FROM s JOIN o ON o.name = s.name AND o.rn = s.rn + 1)
SELECT name, time, value, smooth FROM s"""

TIME_WEIGHTED_DAILY_MEANS_SQL = """
WITH spans AS (
  SELECT name, value, time, lead(time) OVER (PARTITION BY name ORDER BY time) AS until
  FROM stored_readings WHERE isfinite(value)),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', time), until - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM spans WHERE until IS NOT NULL),
held AS (
  SELECT name, CAST(day AS DATE) AS day, value,
         epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(time, day)) AS us
  FROM days)
SELECT name, day, sum(us) / 1e6 AS covered_s, sum(value * (us / 86400e6)) / sum(us / 86400e6) AS mean_value
FROM held GROUP BY name, day"""

SENSORS_MOVING_WITH_BOILER_SQL = f"""
WITH r AS (SELECT time, value FROM stored_readings WHERE name = '{BOILER}' AND isfinite(value)),
p AS (SELECT s.name, s.value, r.value AS reference
      FROM (SELECT * FROM stored_readings WHERE name <> '{BOILER}' AND isfinite(value)) s ASOF JOIN r ON s.time >= r.time)
SELECT name, count(*) AS n_pairs,
       CASE WHEN min(value) < max(value) AND min(reference) < max(reference) THEN corr(value, reference) END AS corr
FROM p GROUP BY name"""
