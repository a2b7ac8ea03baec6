"""Running views over the line stream.

Each view is a streaming DataFrame (stateful aggregations keep their state in
the checkpoint) plus, where needed, a read of the sink that gives the final
result.  The results do not depend on how the input is cut into
micro-batches: aggregations run without a watermark so late lines still
update their group, and sessions are merged at read time across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.values import is_finite
from sensorflow.operators import parse as P

SESSION_GAP = "5 minutes"
SESSION_GAP_US = 5 * 60 * 1_000_000
# Sliding windows start this far apart and last twice as long.
SLIDE = "5 minutes"


def _finite(col: str = "value"):
    return F.when(is_finite(col), F.col(col))


def count_per_sensor(lines: DataFrame) -> DataFrame:
    """Good lines per sensor, repeated deliveries included."""
    return P.parse_readings(lines).groupBy("name").agg(F.count(F.lit(1)).alias("n_lines"))


def latest_value(lines: DataFrame) -> DataFrame:
    """Per sensor, the good reading with the greatest time (then src, seq, value)."""
    latest = F.max(F.struct("time", "src", "seq", "value")).alias("_l")
    return (P.parse_readings(lines).groupBy("name").agg(latest)
            .select("name", F.col("_l.time").alias("time"), F.col("_l.value").alias("value")))


def minute_stats(lines: DataFrame) -> DataFrame:
    """Per sensor and whole UTC minute of arrival: count and range of finite values."""
    return (P.parse_readings(lines)
            .groupBy("name", F.window("arrived", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(_finite()).alias("min_value"),
                 F.max(_finite()).alias("max_value"), F.avg(_finite()).alias("avg_value"))
            .select("name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n", "min_value", "max_value", "avg_value"))


def slide_sums(lines: DataFrame) -> DataFrame:
    """Per sensor and five minutes: ``name, start, n, finite, total``, the lines, the finite values and their sum.

    Each line counts once here, not in every sliding window that holds it, so tasks and the streaming state hold
    half as many groups.  :func:`sliding_averages` makes the windows of them.
    """
    return (P.parse_readings(lines).groupBy("name", F.window("arrived", SLIDE).alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(_finite()).alias("finite"), F.sum(_finite()).alias("total"))
            .select("name", F.col("w.start").alias("start"), "n", "finite", "total"))


def sliding_averages(sums: DataFrame) -> DataFrame:
    """Per sensor, ten-minute windows starting every five minutes: count and finite mean, from :func:`slide_sums`."""
    slide = F.expr(f"INTERVAL {SLIDE}")
    return (sums.withColumn("window_start", F.explode(F.array("start", F.col("start") - slide)))
            .groupBy("name", "window_start")
            .agg(F.sum("n").alias("n"), F.try_divide(F.sum("total"), F.sum("finite")).alias("avg_value"))
            .select("name", "window_start", (F.col("window_start") + slide * 2).alias("window_end"), "n", "avg_value"))


def quarantine_counts(lines: DataFrame) -> DataFrame:
    """Rejected lines per reason."""
    return P.rejected_lines(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def distinct_deliveries(lines: DataFrame) -> DataFrame:
    """One delivery per (src, seq): the earliest arrival, then the smallest line.

    Seen positions and their chosen delivery are kept in the checkpointed
    aggregation state, so a redelivery after a restart is recognised too and
    the choice does not depend on which delivery came first.  There is no
    watermark, because a redelivery may come any time later: the state holds
    every position seen (use the RocksDB state store at scale).
    """
    first = F.min(F.struct("arrived", "line")).alias("_d")
    return (lines.groupBy("src", "seq").agg(first)
            .select("src", "seq", F.col("_d.line").alias("line"), F.col("_d.arrived").alias("arrived")))


def watermark_windows(lines: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per sensor and minute window, good-line counts emitted once the watermark passes
    the window's end; lines older than the watermark when they arrive are dropped."""
    return (P.parse_readings(lines)
            .withWatermark("arrived", delay)
            .groupBy("name", F.window("arrived", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def session_slots(lines: DataFrame) -> DataFrame:
    """Good lines per sensor and five-minute slot: ``name, slot, start, last, n``.

    Lines of one slot are less than five minutes apart, so they always belong to one session.  The slots are kept
    up to date as batches arrive, and their number follows the time a sensor is active, not its lines.
    """
    slot = F.floor(F.unix_micros("arrived") / F.lit(SESSION_GAP_US)).cast("long")
    return (P.parse_readings(lines).groupBy("name", slot.alias("slot"))
            .agg(F.min("arrived").alias("start"), F.max("arrived").alias("last"), F.count(F.lit(1)).alias("n")))


def merge_sessions(partials: DataFrame) -> DataFrame:
    """Merge partial sessions (``name, start, last, n``) into final sessions.

    A partial covers ``[start, last + gap)``; partials of a sensor whose spans
    overlap belong to one session, which is exactly the session the rows
    would form together.
    """
    end_us = F.unix_micros("last") + F.lit(SESSION_GAP_US)
    w = Window.partitionBy("name").orderBy("start", "last").rowsBetween(Window.unboundedPreceding, -1)
    flagged = partials.withColumn("_reach", F.max(end_us).over(w)).withColumn(
        "_new", (F.col("_reach").isNull() | (F.unix_micros("start") >= F.col("_reach"))).cast("long"))
    grouped = flagged.withColumn("_gid", F.sum("_new").over(
        Window.partitionBy("name").orderBy("start", "last").rowsBetween(Window.unboundedPreceding, 0)))
    return (grouped.groupBy("name", "_gid")
                   .agg(F.min("start").alias("session_start"),
                        F.timestamp_micros(F.max(F.unix_micros("last")) + F.lit(SESSION_GAP_US))
                        .alias("session_end"),
                        F.sum("n").alias("n_lines"))
                   .drop("_gid"))
