"""Shards whose mixture of sources matches that of the whole table.

Rows are put in a seeded random order within each source.  A row's rank divided by its source's size
spreads every source evenly over 0 to 1, from a random offset so that small sources don't meet; sorting all rows by that fraction interleaves the sources in
proportion, and cutting the sorted rows into equal runs gives shards of one mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import stored
from sensorflow.operators.scans import number_within
from sensorflow.sources.tables import read_table

# Rows that one task ranks at a time; a source of any size is ranked in runs of about so many.
RUN_ROWS = 1 << 15
_HASHES = 2.0**64


def interleave(docs: DataFrame, shards: int, seed: int = 0, source: str = "source") -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text`` and the ``source`` column) into a shard.

    Returns one row per input row: ``doc_id, source, size, text_crc32, shard, slot``.  Row counts of the
    shards differ by at most one, and ``slot`` numbers a shard's rows from 0 in their mixed order.
    ``size`` is the text's UTF-8 bytes plus 1.  Null texts count as empty, null sources are a source of
    their own, repeated rows are rows like any other; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = stored(docs.select("doc_id", F.col(source).alias("source"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"))
                  .withColumn("_stratum", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
                  .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")), "shard-rows")
    total = rows.count()
    runs = -(-total // RUN_ROWS) + 1
    order = ["_order", "doc_id", "text_crc32", "size"]
    run_of = F.floor((F.col("_order") / F.lit(_HASHES) + 0.5) * runs).cast("long")
    ranked = number_within(rows, ["_stratum"], order, run_of, out="_rank")
    sizes = rows.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_size"))
    offset = F.xxhash64(F.lit(seed), "_stratum") / F.lit(_HASHES) + 0.5
    placed = stored(ranked.join(sizes, "_stratum").withColumn("_fraction", (F.col("_rank") - offset) / F.col("_size"))
                    .drop("_size"), "shard-ranks")
    mixed = number_within(placed.withColumn("_all", F.lit(0)), ["_all"], ["_fraction", "_stratum", "_rank"],
                          F.floor(F.col("_fraction") * runs).cast("long"), out="_place")
    place = F.col("_place") - 1
    shard = F.expr(f"((_place - 1) * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (mixed.withColumn("shard", shard.cast("int")).withColumn("slot", (place - first).cast("long"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts and equal mixture of sources."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text", "source"])
    return interleave(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
