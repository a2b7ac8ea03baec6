"""Declared schemas of the frames and tables this package reads and writes."""

from pyspark.sql import types as T

# A received line: the text, when the gateway received it, the capture it came
# in and its 0-based position there.
WIRE_LINE = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("arrived", T.TimestampType()),
    T.StructField("src", T.StringType()),
    T.StructField("seq", T.LongType()),
])

# One row of the keyed readings table; (name, time) is the key.
READING = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

DECIMAL_TYPE = T.DecimalType(38, 18)

DECIMAL_READING = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("value", DECIMAL_TYPE),
])

# A line that could not become a reading, with why.
REJECTED = T.StructType(WIRE_LINE.fields + [T.StructField("reason", T.StringType())])

# Reject reasons.
MISSING_VALUE = "missing_value"
BAD_NUMBER = "bad_number"


def log_schema(value_type: T.DataType = T.DoubleType()) -> T.StructType:
    """The append log: every good reading with where it came from and the batch that wrote it."""
    return T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("value", value_type),
        T.StructField("src", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("arrived", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ])


def quarantine_schema() -> T.StructType:
    return T.StructType(REJECTED.fields + [T.StructField("batch_id", T.LongType())])
