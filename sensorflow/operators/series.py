"""Series for charts: aligned arrays per sensor and period, and M4 chart points.

Chart points follow M4 (Jugel et al., PVLDB 7(10), 2014): per pixel column a
line chart needs only the first, last, least and greatest value, so a series
of any length reduces to at most four values per column, computed by one
grouped aggregate that folds partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.values import epoch_ms
from sensorflow.session import partitions_for


def collect_series(readings: DataFrame, period: Column, period_name: str,
                   order: Sequence[str] = ("time",), times: bool = True) -> DataFrame:
    """One row per sensor and period with its values (and times) in ascending ``order``.

    The period bounds each array: a sensor's arrays never span more than one
    period, however long its history.  A larger table is dealt to more tasks, so that the arrays
    one task builds do not grow with it.
    """
    item = F.struct(*[F.col(c) for c in order], F.col("value"))
    grouped = (readings.withColumn(period_name, period)
               .repartition(partitions_for(readings), "name", period_name)
               .groupBy("name", period_name)
               .agg(F.sort_array(F.collect_list(item)).alias("_s")))
    cols = ["name", period_name]
    if times:
        cols.append(F.col("_s.time").alias("times"))
    cols.append(F.col("_s.value").alias("values"))
    return grouped.select(*cols)


def chart_points(readings: DataFrame, width: int, tie: Sequence[str] = (),
                 ts: str = "time") -> DataFrame:
    """Per sensor and pixel column, ``v_first, v_last, v_min, v_max``.

    With ``t0, t1`` a sensor's first and last epoch millisecond, a row at ``t``
    falls in column ``(t - t0) * width div (t1 - t0 + 1)``.  First and last are
    taken by time, ties broken by the ``tie`` columns.  NaN counts as greater
    than every number, as Spark orders doubles.
    """
    t = epoch_ms(F.col(ts).cast("timestamp"))
    with_t = readings.withColumn("_t", t)
    bounds = with_t.groupBy("name").agg(F.min("_t").alias("_t0"), F.max("_t").alias("_t1"))
    bucket = F.expr(f"(_t - _t0) * {int(width)} div (_t1 - _t0 + 1)").cast("int")
    order = F.struct(F.col("_t"), *[F.col(c) for c in tie]) if tie else F.col("_t")
    return (with_t.join(bounds, "name")
                  .withColumn("bucket", bucket)
                  .groupBy("name", "bucket")
                  .agg(F.min_by("value", order).alias("v_first"),
                       F.max_by("value", order).alias("v_last"),
                       F.min("value").alias("v_min"),
                       F.max("value").alias("v_max")))
