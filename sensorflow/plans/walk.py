"""Jobs over random-walk simulator draws: number, accumulate, space in time, round.

Each sensor's draws are scanned in emission order with the chunked scans of
:mod:`sensorflow.operators.scans`, so a sensor holding most of the draws is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import scans as S
from sensorflow.sources.tables import read_table

CENTRE = 0.5
CADENCE_START = "2026-03-02 00:00:00"
CADENCE_MS = 500


def walk_steps(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "walk_steps", ["name", "seq", "step"])


def with_index(steps: DataFrame) -> DataFrame:
    return S.number_within(steps, ["name"], ["seq"], S.seq_chunk("seq"), out="i")


def with_level(steps: DataFrame, centre: float = CENTRE) -> DataFrame:
    return S.running_sum(steps, ["name"], ["seq"], S.seq_chunk("seq"),
                         F.col("step") - F.lit(centre), out="level")


def cadence(i: str = "i", start: str = CADENCE_START, interval_ms: int = CADENCE_MS):
    start_ms = F.unix_millis(F.to_timestamp(F.lit(start)))
    return F.timestamp_millis(start_ms + (F.col(i) - 1) * F.lit(interval_ms))


def sample_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's draws numbered 1, 2, 3 ... in emission order."""
    return with_index(walk_steps(spark, folder)).select("name", "seq", "step", "i")


def running_level(spark: SparkSession, folder: str) -> DataFrame:
    """The walk level: the running sum of centred steps per sensor."""
    return with_level(walk_steps(spark, folder)).select("name", "seq", "level")


def cadence_times(spark: SparkSession, folder: str) -> DataFrame:
    """Untimed samples spaced 500 ms apart from a fixed start."""
    return with_index(walk_steps(spark, folder)).select("name", "seq", cadence().alias("time"))


def walk_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Draws as the timed, float32-rounded readings the ingest would store."""
    d = S.running_sums(walk_steps(spark, folder), ["name"], ["seq"], S.seq_chunk("seq"),
                       {"i": F.lit(1), "level": F.col("step") - F.lit(CENTRE)})
    return d.select("name", cadence().alias("time"), F.col("level").cast("float").cast("double").alias("value"))


# -- DuckDB statements of the results above, compared with the jobs in tests --

SAMPLE_INDEX_SQL = """
SELECT name, seq, step, row_number() OVER (PARTITION BY name ORDER BY seq) AS i FROM walk_steps"""

_LEVEL = ("CAST(sum(CAST(step AS DECIMAL(38,18)) - 0.5) OVER "
          "(PARTITION BY name ORDER BY seq ROWS UNBOUNDED PRECEDING) AS DOUBLE)")
_TIME = (f"TIMESTAMPTZ '{CADENCE_START}+00' + to_milliseconds("
         f"(row_number() OVER (PARTITION BY name ORDER BY seq) - 1) * {CADENCE_MS})")

RUNNING_LEVEL_SQL = f"SELECT name, seq, {_LEVEL} AS level FROM walk_steps"

CADENCE_TIMES_SQL = f"SELECT name, seq, {_TIME} AS time FROM walk_steps"

WALK_READINGS_SQL = f"SELECT name, {_TIME} AS time, CAST(CAST({_LEVEL} AS FLOAT) AS DOUBLE) AS value FROM walk_steps"
