"""Arrival times of lines whose gateway's clock was set back for a while.

Within a capture, a line is *set back* if it is stamped earlier than any line before it.  All other lines
keep their stamp, so kept stamps never fall, and the latest stamp so far is that of the last kept line.
Captures are scanned in chunks of positions, so a large one is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.operators.keyed import if_few
from sensorflow.operators.scans import CHUNK, running_sums, seq_chunk


def kept_and_set_back(lines: DataFrame) -> DataFrame:
    """``line, src, seq, us, kept, i, block`` of one delivery per position.

    Where a position was delivered several times, the earliest arrival and then the smallest line counts.  ``us`` is the
    arrival in microseconds, ``i`` numbers a capture's lines and ``block`` its kept ones: the set-back lines
    after a kept line have its block.
    """
    first = F.min(F.struct("arrived", "line")).alias("_d")
    # Lines without a position come before all others and are left out at the end.  With a chunk for them too,
    # the joins need no filter on it, and all passes over the rows read the same shuffle.
    chunk = F.coalesce(seq_chunk("seq"), F.lit(-1 << 63))
    rows = (lines.select("line", "arrived", "src", "seq").withColumn(CHUNK, chunk).repartition("src", CHUNK)
            .groupBy("src", CHUNK, "seq").agg(first)
            .select("src", CHUNK, "seq", F.col("_d.line").alias("line"), F.unix_micros("_d.arrived").alias("us")))
    earlier = Window.partitionBy("src").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("src", CHUNK).agg(F.max("us").alias("_us"))
               .select("src", CHUNK, F.max("_us").over(earlier).alias("_carried")))
    before = Window.partitionBy("src", CHUNK).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("_carried", F.max("us").over(before))
    flagged = rows.join(carried, ["src", CHUNK]).withColumn("kept", F.coalesce(F.col("us") >= latest, F.lit(True)))
    return (running_sums(flagged, ["src"], ["seq"], CHUNK, {"i": F.lit(1), "block": F.col("kept").cast("int")})
            .filter("seq IS NOT NULL").select("line", "src", "seq", "us", "kept", "i", "block"))


def repaired_arrivals(flagged: DataFrame) -> DataFrame:
    """``line, arrived, src, seq`` with set-back lines spread evenly between the kept stamps around them.

    Those after a capture's last kept line follow it a millisecond apart.  ``flagged`` is a stored result of
    :func:`kept_and_set_back`; only set-back lines and their neighbours are joined.
    """
    kept, back = flagged.filter("kept"), flagged.filter("not kept")
    # The kept lines around the set-back ones of a block are its own and that of the next block.
    ends = (if_few(back.select("src", F.col("block").alias("_of")).distinct().checkpoint())
            .withColumn("block", F.explode(F.array("_of", F.col("_of") + 1))))
    before = F.col("block") == F.col("_of")
    around = (kept.join(ends, ["src", "block"]).groupBy("src", F.col("_of").alias("block"))
              .agg(F.max(F.when(before, F.col("us"))).alias("_a"), F.max(F.when(before, F.col("i"))).alias("_ia"),
                   F.max(F.when(~before, F.col("us"))).alias("_b"), F.max(F.when(~before, F.col("i"))).alias("_ib")))
    around = if_few(around.filter("_ia IS NOT NULL").checkpoint())
    moved = F.coalesce(F.expr("_a + (_b - _a) * (i - _ia) div (_ib - _ia)"), F.expr("_a + (i - _ia) * 1000"))
    spread = back.join(around, ["src", "block"]).withColumn("us", moved)
    columns = ["line", F.timestamp_micros("us").alias("arrived"), "src", "seq"]
    return kept.select(*columns).unionByName(spread.select(*columns))
