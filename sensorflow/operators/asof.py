"""Readings paired with the latest reading of one reference sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.values import is_finite
from sensorflow.operators.scans import CHUNK, time_chunk

CHUNK_MS = 600_000


def with_latest_reference(readings: DataFrame, reference: str) -> DataFrame:
    """``name, value, reference``: each finite reading of another sensor with the reference's latest finite value
    at or before its time, however old.  Readings before the reference's first are left out.

    Time is cut into chunks of ten minutes, scanned in parallel; what a chunk starts with comes from a table with
    one row per chunk.
    """
    own = F.col("name") == reference
    rows = (readings.filter(is_finite("value"))
            .select("name", "time", "value", F.when(own, F.col("value")).alias("_ref"))
            .withColumn(CHUNK, time_chunk("time", CHUNK_MS)))
    last = rows.groupBy(CHUNK).agg(F.max_by("_ref", F.when(F.col("_ref").isNotNull(), F.col("time"))).alias("_last"))
    carried = last.select(CHUNK, F.last("_last", ignorenulls=True).over(
        Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    # At equal times the reference comes first.
    so_far = Window.partitionBy(CHUNK).orderBy("time", F.col("_ref").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(carried, CHUNK)
            .withColumn("reference", F.coalesce(F.last("_ref", ignorenulls=True).over(so_far), "_carried"))
            .filter(~own & F.col("reference").isNotNull()).select("name", "value", "reference"))


def correlations(pairs: DataFrame) -> DataFrame:
    """``name, n_pairs, corr``: Pearson's correlation with the reference, null where either side never changes."""
    varies = (F.min("value") < F.max("value")) & (F.min("reference") < F.max("reference"))
    # Spark's own corr() fails on a side that never changes.
    corr = F.try_divide(F.covar_pop("value", "reference"), F.stddev_pop("value") * F.stddev_pop("reference"))
    return pairs.groupBy("name").agg(F.count(F.lit(1)).alias("n_pairs"),
                                     F.when(varies, F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0))).alias("corr"))
