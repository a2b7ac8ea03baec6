"""Expressions over raw wire lines.

A line is split at every comma with no trimming, quoting or case folding.  The
sensor name is the first piece; the value is the second piece read as a
float32 number.  Which texts count as numbers follows the grammar of the JVM's
``Float.parseFloat``, so a line is accepted or rejected exactly as a JVM
ingest accepts it; Spark's own cast also accepts ``nan``, ``inf`` and
friends, which this grammar rules out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorflow.schemas import BAD_NUMBER, MISSING_VALUE

SEPARATOR = ","

# The accepted number texts: optional characters up to U+0020 around the text,
# an optional sign, then NaN, Infinity, a decimal number (digits with an
# optional point, or a point and digits, then an optional exponent) or a
# hexadecimal float (0x, hex digits with an optional point, a binary exponent).
# Decimal and hexadecimal numbers may end in one of f, F, d, D.
NUMBER_PATTERN = (
    r"^[\x00-\x20]*[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r")[\x00-\x20]*\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_field(line, i: int) -> Column:
    """Piece ``i`` (0-based) of the line split at commas, or null when it has fewer pieces."""
    return F.get(F.split(_col(line), SEPARATOR), i)


def field_count(line) -> Column:
    """Number of comma-separated pieces, empty ones kept (the empty line has one)."""
    return F.size(F.split(_col(line), SEPARATOR, -1))


def has_value_field(line) -> Column:
    """True when a second field survives once trailing empty pieces are dropped.

    That is the case exactly when the line, stripped of trailing commas, still
    holds a comma: ``a,1`` and ``,5`` and ``a,,3`` do; ``a``, ``a,``, ``,`` and
    the empty line do not.
    """
    return F.rtrim(_col(line), F.lit(SEPARATOR)).contains(SEPARATOR)


def sensor_name(line) -> Column:
    """Field 0, kept exactly as received."""
    return F.substring_index(_col(line), SEPARATOR, 1)


def value_text(line) -> Column:
    """Field 1, the value text, or null when the line has no comma."""
    return line_field(line, 1)


def is_number(text) -> Column:
    """True when the text is a number in the accepted grammar."""
    return _col(text).rlike(NUMBER_PATTERN)


def float32_value(text) -> Column:
    """The float32 nearest the number the text spells, widened to double; null for non-numbers.

    The text goes straight to float: going through double first rounds twice
    and can land on the neighbouring float.
    """
    text = _col(text)
    return F.when(is_number(text), text.try_cast("float").cast("double"))


def reject_reason(line) -> Column:
    """``missing_value`` when there is no second field, ``bad_number`` when it is not a
    number, null for a good line."""
    return (F.when(~has_value_field(line), F.lit(MISSING_VALUE))
            .when(~is_number(value_text(line)), F.lit(BAD_NUMBER)))


def arrival_time(arrived) -> Column:
    """The arrival stamp truncated down to its millisecond; every row keeps its own."""
    return F.date_trunc("millisecond", _col(arrived))


def line_tokens(line) -> Column:
    """The comma-separated tokens with trailing empty pieces dropped.

    ``a,1,`` gives two tokens, ``a,,3`` three, a line of only commas none and
    the empty line one empty token.
    """
    line = _col(line)
    kept = F.rtrim(line, F.lit(SEPARATOR))
    return (F.when((kept == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(kept, SEPARATOR, -1)))
