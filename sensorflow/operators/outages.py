"""Readings from periods in which their sensor has stored none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_outage(rows: DataFrame, stored: DataFrame, reach_us: int) -> DataFrame:
    """The rows (``name``, ``time``) without a stored reading of their sensor within ``reach_us`` before or after, both
    ends included.

    Time is cut into slots of ``reach_us``.  A stored reading in a row's own slot is always near enough; of the slot
    before only the latest can be, and of the next only the earliest.  So each row is joined with one summary of three
    slots, not with all readings around it.
    """
    us = F.unix_micros("time")
    slots = (stored.groupBy("name", F.floor(us / reach_us).cast("long").alias("_slot"))
             .agg(F.min(us).alias("_first"), F.max(us).alias("_last")))
    seen_from = F.explode(F.array(*[F.struct(F.lit(d).alias("by"), (F.col("_slot") + d).alias("slot")) for d in (-1, 0, 1)]))
    near = (slots.withColumn("_seen", seen_from).groupBy("name", F.col("_seen.slot").alias("_slot"))
            .agg(F.max(F.col("_seen.by") == 0).alias("_here"),
                 F.max(F.when(F.col("_seen.by") == 1, F.col("_last"))).alias("_before"),
                 F.min(F.when(F.col("_seen.by") == -1, F.col("_first"))).alias("_after")))
    covered = F.col("_here") | (us - F.col("_before") <= reach_us) | (F.col("_after") - us <= reach_us)
    return (rows.withColumn("_slot", F.floor(us / reach_us).cast("long")).join(near, ["name", "_slot"], "left")
            .filter(~F.coalesce(covered, F.lit(False))).select(*rows.columns))
