"""Judge, parse and split raw wire lines.

The same functions serve batch tables and streams: they are plain projections
and filters, so on a stream they run inside each micro-batch with no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.lines import (
    arrival_time, field_count, float32_value, line_field, line_tokens, reject_reason, sensor_name,
    value_text,
)


def judge_lines(raw: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a good line) and ``ok`` to every line."""
    return (raw.withColumn("reason", reject_reason("line"))
               .withColumn("ok", F.col("reason").isNull()))


def readings_from_good(judged: DataFrame) -> DataFrame:
    """Parse lines already known to be good into name, time and value, keeping the rest."""
    return judged.select(
        sensor_name("line").alias("name"),
        arrival_time("arrived").alias("time"),
        float32_value(value_text("line")).alias("value"),
        *[c for c in judged.columns if c not in ("line", "reason", "ok")])


def parse_readings(raw: DataFrame) -> DataFrame:
    """One reading per good line: name, arrival millisecond and float32-rounded value.

    Other input columns (``src``, ``seq``, ``arrived`` ...) are carried along.
    """
    return readings_from_good(judge_lines(raw).filter("ok"))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """The lines that cannot become readings, unchanged, with their reason."""
    return judge_lines(raw).filter(~F.col("ok")).drop("ok")


def split_fields(raw: DataFrame) -> DataFrame:
    """Field 0, field 1 (null without a comma) and the number of pieces, nothing trimmed."""
    return raw.select("src", "seq",
                      line_field("line", 0).alias("field0"),
                      line_field("line", 1).alias("field1"),
                      field_count("line").alias("n_fields"))


def explode_tokens(raw: DataFrame) -> DataFrame:
    """One row per token with its 0-based position; trailing empty tokens are dropped."""
    return raw.select("src", "seq", F.posexplode(line_tokens("line")).alias("pos", "token"))


def distinct_value_texts(raw: DataFrame) -> DataFrame:
    """Each distinct field-1 text of the lines with a comma, with the value it stores."""
    texts = (raw.filter(F.col("line").contains(","))
                .select(value_text("line").alias("text"))
                .distinct())
    return texts.select("text", float32_value("text").alias("value"))
