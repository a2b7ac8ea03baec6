"""Alerts for streamed readings outside the range their sensor has stored so far.

The ranges are taken once, when the stream first starts, and kept beside its checkpoint: a restarted stream
judges by the same ones.  Alerts raised are remembered in the streaming state, so a line delivered again
raises none, however late; the state grows with the alerts, not with the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow import fsutil
from sensorflow.functions.values import is_finite
from sensorflow.operators.keyed import BROADCAST_ROWS
from sensorflow.operators.parse import parse_readings
from sensorflow.streaming.ingest import run_to_end
from sensorflow.streaming.sinks import all_rows, start_update_sink

# A sensor's lines are dealt to so many tasks where the ranges are too many to broadcast.
SALTS = 16


def sensor_ranges(readings: DataFrame) -> DataFrame:
    """``name, low, high``: the least and greatest finite value of each sensor that has one."""
    return (readings.filter(is_finite("value")).groupBy("name")
            .agg(F.min("value").alias("low"), F.max("value").alias("high")))


def saved_ranges(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """The sensor ranges in ``path``, written there from ``readings`` unless an earlier start has."""
    ranges = sensor_ranges(readings)
    if not fsutil.exists(spark, f"{path}/_SUCCESS"):
        ranges.write.mode("overwrite").parquet(path)
    return spark.read.schema(ranges.schema).parquet(path)


def out_of_range(good: DataFrame, ranges: DataFrame) -> DataFrame:
    """The readings below or above their sensor's range, or NaN, with that range."""
    if ranges.count() <= BROADCAST_ROWS:
        judged = good.join(F.broadcast(ranges), "name")
    else:
        salted = ranges.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        judged = (good.withColumn("_salt", F.pmod(F.xxhash64("src", "seq"), F.lit(SALTS)).cast("int"))
                  .join(salted, ["name", "_salt"]))
    # In Spark's order NaN is above every other value.
    outside = judged.filter((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
    # Adding 0.0 makes one value of 0.0 and -0.0.
    return outside.select("src", "seq", "name", "time", (F.col("value") + 0.0).alias("value"), "low", "high")


def range_alerts(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """One alert per distinct source position, sensor, time and value outside the sensor's range."""
    return out_of_range(parse_readings(lines), ranges).dropDuplicates(["src", "seq", "name", "time", "value"])


def raise_alerts(spark: SparkSession, lines: DataFrame, readings: DataFrame, work: str) -> DataFrame:
    """Read the stream of lines to its end, or on from where an earlier run in the folder ``work`` stopped.

    Returns all alerts raised so far.  Each batch adds its alerts as a partition of their table, where
    a process that sends them on finds them.
    """
    alerts = range_alerts(lines, saved_ranges(spark, readings, f"{work}/ranges"))
    run_to_end(start_update_sink(alerts, f"{work}/alerts", f"{work}/checkpoint", output_mode="append"))
    return all_rows(spark, f"{work}/alerts", alerts.schema)
