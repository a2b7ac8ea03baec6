"""Bitmaps of limited size that mark hashes, such as those occurring more than once.

A hash that is marked by chance costs its user some work; one that should be is never missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27


def repeated_hashes(hashes: DataFrame) -> np.ndarray:
    """The bitmap of the values of column ``hash`` (long) that more than one row has."""
    return present_hashes(hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))


def present_hashes(hashes: DataFrame) -> np.ndarray:
    """The bitmap of all values of column ``hash`` (long)."""
    bit = F.col("hash").bitwiseAND((1 << BITS) - 1)
    filled = (hashes.groupBy(F.shiftright(bit, 5).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 31 as int))")).alias("bits"))).toArrow()
    bitmap = np.zeros(1 << (BITS - 5), np.uint32)
    bitmap[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return bitmap


def dealt_hashes(hashes: np.ndarray, slice_bits: int, bits: int = BITS) -> pa.RecordBatch:
    """Unsigned ``hashes`` packed into one row for each slice of a bitmap of ``2 ** bits`` bits, of which there
    are ``2 ** slice_bits``: ``slice, hashes``.  A hash that comes more than twice is kept twice."""
    # With the bits that the bitmap goes by in front, sorting brings each slice together.
    turned = np.sort((hashes << np.uint64(64 - bits)) | (hashes >> np.uint64(bits)))
    needed = np.ones(len(turned), bool)
    needed[2:] = turned[2:] != turned[:-2]
    turned = turned[needed]
    slices = (turned >> np.uint64(63 - slice_bits) >> np.uint64(1)).astype(np.int32)
    values = (turned >> np.uint64(32 - slice_bits)).astype(np.uint32)
    starts = np.flatnonzero(np.diff(slices, prepend=-1))
    packed = [values[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(values)])]
    return pa.RecordBatch.from_arrays([pa.array(slices[starts]), pa.array(packed, pa.binary())], names=["slice", "hashes"])


def repeated_dealt(dealt: DataFrame, slice_bits: int, bits: int = BITS) -> np.ndarray:
    """The bitmap of the hashes that come more than once among the rows of ``dealt_hashes``."""
    def fill(table: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate([np.frombuffer(v, np.uint32) for v in table["hashes"].to_pylist()]))
        marks = np.zeros(1 << (bits - slice_bits), np.uint8)
        marks[values[1:][values[1:] == values[:-1]] >> np.uint32(32 - bits + slice_bits)] = 1
        return pa.table({"slice": table["slice"][:1], "bits": pa.array([np.packbits(marks, bitorder="little").tobytes()])})

    filled = dealt.groupBy("slice").applyInArrow(fill, "slice int, bits binary").toArrow()
    bitmap = np.zeros((1 << slice_bits, 1 << (bits - slice_bits - 3)), np.uint8)
    for at, marks in zip(filled["slice"].to_pylist(), filled["bits"]):
        bitmap[at] = np.frombuffer(marks.as_buffer(), np.uint8)
    return bitmap.reshape(-1).view(np.uint32)


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` are set in ``bitmap``."""
    low = hashes & np.uint64(32 * len(bitmap) - 1)
    return (bitmap[low >> np.uint64(5)] >> (low & np.uint64(31)).astype(np.uint32)) & 1 == 1
