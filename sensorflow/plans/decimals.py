"""Jobs over the decimal readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.values import decimal_as_double as to_double
from sensorflow.schemas import DECIMAL_TYPE
from sensorflow.sources.tables import read_table


def decimal_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "decimal_readings", ["name", "time", "value"])


def decimal_as_double(spark: SparkSession, folder: str) -> DataFrame:
    """The decimal readings read back as the nearest doubles."""
    return decimal_readings(spark, folder).withColumn("value", to_double("value"))


def decimal_daily_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Exact daily totals per sensor (decimal arithmetic, no rounding)."""
    return (decimal_readings(spark, folder)
            .groupBy("name", F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_values"),
                 F.try_sum("value").cast(DECIMAL_TYPE).alias("total")))


# -- DuckDB statements of the results above, compared with the jobs in tests --

DECIMAL_AS_DOUBLE_SQL = """
SELECT name, time, CAST(CAST(value AS VARCHAR) AS DOUBLE) AS value FROM decimal_readings"""

DECIMAL_DAILY_SUMS_SQL = """
SELECT name, CAST(time AS DATE) AS day, count(*) AS n_rows, count(value) AS n_values,
       CAST(sum(value) AS DECIMAL(38,18)) AS total
FROM decimal_readings GROUP BY name, CAST(time AS DATE)"""
