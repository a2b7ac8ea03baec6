"""Value conversions: finiteness, epoch milliseconds, shortest decimal text, decimals."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.schemas import DECIMAL_TYPE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(value) -> Column:
    """True for numbers that are neither NaN nor infinite (null stays null)."""
    value = _col(value)
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def epoch_ms(ts) -> Column:
    """Milliseconds since the epoch, rounded down."""
    return F.unix_millis(_col(ts))


def _shortest(v: float) -> str | None:
    if v is None:
        return None
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    return repr(v)


@F.pandas_udf(T.StringType())
def _shortest_text_udf(values: pd.Series) -> pd.Series:
    return pd.Series([_shortest(v) for v in values.tolist()], index=values.index, dtype=object)


def shortest_text(value) -> Column:
    """The shortest decimal text that reads back to the same double.

    The JVM of this runtime does not always print the shortest digits (its
    ``Double.toString`` can add one), so the digits come from Python's
    shortest round-trip formatting in an Arrow-batched helper.  NaN is spelt
    ``NaN`` and infinities ``Infinity``/``-Infinity``.
    """
    value = _col(value)
    return F.when(value.isNotNull(), _shortest_text_udf(value))


def decimal_value(value) -> Column:
    """The double as decimal(38,18): its shortest text rounded half-up to 18 places.

    Null for NaN, infinities and magnitudes of 1e20 or more (they do not fit);
    magnitudes below 5e-19 round to zero.
    """
    return shortest_text(value).try_cast(DECIMAL_TYPE)


def decimal_as_double(value) -> Column:
    """The double nearest the decimal; null stays null."""
    return _col(value).cast("double")


def wire_value_text(value) -> Column:
    """A value text that parses back, under the float32 grammar, to exactly this double.

    A float32-representable double is written with the float's own digits,
    which are shorter; other doubles fall back to the double's digits.
    """
    value = _col(value)
    as_float = value.cast("float")
    return (F.when(as_float.cast("double").eqNullSafe(value) | F.isnan(value), as_float.cast("string"))
            .otherwise(value.cast("string")))
