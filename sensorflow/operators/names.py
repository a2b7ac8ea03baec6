"""One name for each sensor that is spelt in several ways.

Spellings that differ only in case, surrounding white space or Unicode form belong to one sensor; see
:func:`sensorflow.operators.reports.normal_name`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.keyed import if_few, with_keys
from sensorflow.operators.reports import normal_name_udf


def spelling_variants(rows: DataFrame) -> DataFrame:
    """``name, norm`` of the names that share their norm with another name."""
    names = rows.select("name").distinct().withColumn("norm", normal_name_udf("name"))
    shared = names.groupBy("norm").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return names.join(shared.select("norm"), "norm", "left_semi").select("name", "norm")


def elected_names(rows: DataFrame, delivery: Sequence[str]) -> DataFrame:
    """``name, kept``: for each name to be replaced, the spelling that its sensor keeps.

    That is the one with the most rows, of equal ones the smallest in byte order.  Rows equal in ``name``
    and ``delivery`` count once.  Rows of sensors with a single spelling, nearly all, are not counted.
    """
    variants = spelling_variants(rows).checkpoint()
    sizes = (with_keys(rows.select("name", *delivery), variants, ["name"]).distinct()
             .groupBy("name").agg(F.count(F.lit(1)).alias("_n")))
    elected = (variants.join(sizes, "name").groupBy("norm")
               .agg(F.min(F.struct(-F.col("_n"), "name")).alias("_best")).select("norm", F.col("_best.name").alias("kept")))
    return variants.join(elected, "norm").filter("name != kept").select("name", "kept").checkpoint()


def renamed(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` with each name in ``names`` (``name, kept``) replaced by the kept one.

    Few names are broadcast; many are joined by a shuffle, in which adaptive execution splits large sensors.
    """
    return (rows.join(if_few(names), "name", "left")
            .withColumn("name", F.coalesce("kept", "name")).drop("kept"))
