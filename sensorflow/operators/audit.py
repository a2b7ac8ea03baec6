"""Comparison of two keyed tables that looks closely only where they differ.

Both tables are reduced to one digest per range of keys (a sensor and UTC day).  Ranges with equal digests
hold the same rows and are left alone; only the others are joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.keyed import KEY, with_keys

RANGE = ("name", "_day")


def _ranged(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_day", F.to_date("time"))


def range_digests(rows: DataFrame) -> DataFrame:
    """Per sensor and UTC day, the number of rows and a digest of their times and values.

    NaN equals NaN and 0.0 equals -0.0.  No key may come twice.
    """
    value = F.when(F.col("value") == 0, 0.0).otherwise(F.col("value"))
    return _ranged(rows).groupBy(*RANGE).agg(
        F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("time", value))).alias("digest"))


def differing_ranges(expected: DataFrame, held: DataFrame) -> DataFrame:
    """The ranges of ``expected`` whose rows are not exactly those of ``held``."""
    found = range_digests(held).withColumnRenamed("digest", "held")
    return (range_digests(expected).join(found, list(RANGE), "left")
            .filter(~F.col("digest").eqNullSafe(F.col("held"))).select(*RANGE))


def lost_or_outdated(expected: DataFrame, held: DataFrame, ranges: DataFrame) -> DataFrame:
    """The rows of ``expected`` in ``ranges`` that ``held`` lacks (``missing``) or has with another value (``differs``).

    Adds ``problem`` and ``stored``, the value held, to the rows; ``value`` becomes ``expected``.
    """
    right = (with_keys(_ranged(held), ranges, RANGE)
             .select(*KEY, F.col("value").alias("stored"), F.lit(True).alias("_held")))
    return (with_keys(_ranged(expected), ranges, RANGE).drop("_day").withColumnRenamed("value", "expected")
            .join(right, list(KEY), "left")
            .withColumn("problem", F.when(F.col("_held").isNull(), "missing")
                        .when(~F.col("expected").eqNullSafe(F.col("stored")), "differs"))
            .filter(F.col("problem").isNotNull()).drop("_held"))
