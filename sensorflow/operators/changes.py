"""What single batches of the ingest log changed, and what would be without them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.keyed import KEY


def change_feed(log: DataFrame) -> DataFrame:
    """``batch_id, name, time, change, value, old_value``: the keys that each batch added or gave another value.

    The table starts empty and takes the batches in order; within a batch the greatest ``(src, seq)`` wins.
    """
    # One shuffle on the key serves both the winner of each batch and the batch before.
    winners = (log.repartition(*KEY).groupBy(*KEY, "batch_id")
               .agg(F.max_by("value", F.struct("src", "seq")).alias("value")))
    before = Window.partitionBy(*KEY).orderBy("batch_id")
    rows = winners.withColumns({"old_value": F.lag("value").over(before), "_first": F.row_number().over(before) == 1})
    return (rows.filter(F.col("_first") | ~F.col("value").eqNullSafe(F.col("old_value")))
            .select("batch_id", *KEY, F.when(F.col("_first"), "insert").otherwise("update").alias("change"), "value", "old_value"))


def in_batches(ranges: Sequence[tuple[int, int]]) -> Column:
    """True for log rows of batches in ``ranges``, first and last included."""
    found = F.lit(False)
    for first, last in ranges:
        found = found | F.col("batch_id").between(first, last)
    return F.coalesce(found, F.lit(False))


def undone(stored: DataFrame, log: DataFrame, ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """``name, time, value, outcome`` of every key of ``stored`` with ``log`` merged into it, once the batches in ``ranges`` are undone.

    ``kept``: the reading held came from elsewhere.  ``restored``: what it had overwritten is back.
    ``removed``: it had overwritten nothing, and ``value`` is null.
    """
    none = {c: F.lit(None).cast(t) for c, t in (("batch_id", "long"), ("src", "string"), ("seq", "long"))}
    # A stored value gives way to every row of the log.
    rows = stored.select(*KEY, "value", F.lit(0).alias("_log")).withColumns(none).unionByName(
        log.select(*KEY, "value", F.lit(1).alias("_log"), *none))
    write, gone = ["_log", "batch_id", "src", "seq", "value"], in_batches(ranges)
    last = rows.groupBy(*KEY).agg(F.max(F.struct(*write, gone.alias("gone"))).alias("_held"),
                                  F.max(F.when(~gone, F.struct(*write))).alias("_left"))
    outcome = F.when(~F.col("_held.gone"), "kept").when(F.col("_left").isNull(), "removed").otherwise("restored")
    return last.select(*KEY, F.col("_left.value").alias("value"), outcome.alias("outcome"))

