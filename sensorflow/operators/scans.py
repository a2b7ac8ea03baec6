"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a sensor or capture holding a third of all rows would be sorted
and scanned by a single core.  The scans here split each key's rows into
chunks of the ordering column (``chunk`` must be a non-decreasing function of
the order, such as ``floor(seq / 65536)`` or the second of a timestamp), work
on ``(key, chunk)`` groups, and carry what each chunk needs from the chunks
before it through a small per-chunk summary:

1. a grouped aggregate per ``(key, chunk)`` (count, sum, last row ...), which
   aggregates map-side and has at most one row per chunk;
2. a window over that summary per key, ordered by chunk (a key has at most as
   many summary rows as it has non-empty chunks);
3. a join of the carries back to the rows and a window per ``(key, chunk)``;
   the join and that window share one hash partitioning, so the big side is
   shuffled once.

``global_positions`` numbers all rows in one total order without a
single-partition window: range partitioning sorts the rows across tasks and
per-partition counts give each partition its offset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.functions.values import is_finite
from sensorflow.session import partitions_for

CHUNK = "_chunk"
SEQ_CHUNK_ROWS = 1 << 16
MINUTE_MS = 60_000


def seq_chunk(seq: str | Column, rows: int = SEQ_CHUNK_ROWS) -> Column:
    """Chunk of a unique integer position: at most ``rows`` positions per chunk."""
    seq = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(seq / F.lit(rows)).cast("long")


def time_chunk(ts: str | Column, width_ms: int = MINUTE_MS) -> Column:
    """Chunk of a millisecond timestamp: with unique millisecond keys, at most
    ``width_ms`` rows per key and chunk."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_millis(ts) / F.lit(width_ms)).cast("long")


def _chunked(df: DataFrame, chunk: Column | str) -> DataFrame:
    """Add the chunk column, or use it as it is when ``chunk`` names the column already there
    (so that a partitioning on it, set up by the caller, is reused)."""
    if isinstance(chunk, str):
        return df if chunk == CHUNK else df.withColumnRenamed(chunk, CHUNK)
    return df.withColumn(CHUNK, chunk)


def _before(key: Sequence[str]) -> Window:
    return Window.partitionBy(*key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)


def number_within(df: DataFrame, key: Sequence[str], order: Sequence[str | Column], chunk: Column | str,
                  out: str = "i") -> DataFrame:
    """Add ``out``: the 1-based position of each row among the rows of its key, by ``order``."""
    d = _chunked(df, chunk)
    sizes = d.groupBy(*key, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(*key, CHUNK, F.coalesce(F.sum("_n").over(_before(key)), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*key, CHUNK).orderBy(*order)
    return (d.join(offsets, [*key, CHUNK])
             .withColumn(out, (F.row_number().over(within) + F.col("_off")).cast("long"))
             .drop(CHUNK, "_off"))


def running_sums(df: DataFrame, key: Sequence[str], order: Sequence[str | Column], chunk: Column | str,
                 values: dict[str, Column]) -> DataFrame:
    """Add a column for each of ``values``: its sum over the rows of the key up to and including this one.

    All sums come from the same scan; the sum of ``lit(1)`` numbers the rows.
    """
    d = _chunked(df, chunk).withColumns({f"_v_{out}": value for out, value in values.items()})
    sums = d.groupBy(*key, CHUNK).agg(*[F.sum(f"_v_{out}").alias(f"_s_{out}") for out in values])
    offsets = sums.select(*key, CHUNK, *[
        F.coalesce(F.sum(f"_s_{out}").over(_before(key)), F.lit(0).cast(sums.schema[f"_s_{out}"].dataType))
        .alias(f"_off_{out}") for out in values])
    within = (Window.partitionBy(*key, CHUNK).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (d.join(offsets, [*key, CHUNK])
             .withColumns({out: F.sum(f"_v_{out}").over(within) + F.col(f"_off_{out}") for out in values})
             .drop(CHUNK, *[f"{part}_{out}" for part in ("_v", "_off") for out in values]))


def running_sum(df: DataFrame, key: Sequence[str], order: Sequence[str | Column], chunk: Column | str,
                value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the key up to and including this one."""
    return running_sums(df, key, order, chunk, {out: value})


def previous_row(df: DataFrame, key: Sequence[str], order: Sequence[str], chunk: Column | str,
                 cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value in the previous row of the key by
    ``order`` (null on the key's first row).  ``order`` must be unique within a key."""
    d = _chunked(df, chunk)
    rank = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    # One max_by per column keeps fixed-width payloads in a hash aggregate.
    last = d.groupBy(*key, CHUNK).agg(
        *[(F.max(c) if len(order) == 1 and c == order[0] else F.max_by(c, rank)).alias(f"_last_{c}")
          for c in cols])
    last = last.select(*key, CHUNK, F.struct(*[F.col(f"_last_{c}").alias(c) for c in cols]).alias("_last"))
    carried = last.select(*key, CHUNK,
                          F.lag("_last").over(Window.partitionBy(*key).orderBy(CHUNK)).alias("_prev"))
    within = Window.partitionBy(*key, CHUNK).orderBy(*order)
    out = d.join(carried, [*key, CHUNK]).withColumn("_first", F.row_number().over(within) == 1)
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_first"), F.col("_prev")[c])
                             .otherwise(F.lag(c).over(within)))
    return out.drop(CHUNK, "_prev", "_first")


def global_positions(df: DataFrame, order: Sequence[str], out: str = "pos") -> DataFrame:
    """Add ``out``: the 1-based position of each row in the total order ``order``.

    The rows are range-partitioned and sorted, then written to the checkpoint
    folder so that both passes below see the same partitions; each row's
    position is its partition's offset plus its index within the partition.
    ``order`` must be unique per row for the numbering to be repeatable.
    """
    ordered = (df.repartitionByRange(partitions_for(df), *order).sortWithinPartitions(*order)
               .checkpoint())
    pid = F.spark_partition_id()
    indexed = ordered.select("*", pid.alias("_pid"),
                             (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_row"))
    sizes = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = sizes.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (indexed.join(F.broadcast(offsets), "_pid")
                   .withColumn(out, (F.col("_off") + F.col("_row") + 1).cast("long"))
                   .drop("_pid", "_row", "_off"))


# Largest power of ten the closed form of the EWMA may scale values by.
EWMA_SCALE_DIGITS = 200


def ewma_chunk_ms(alpha: float) -> int:
    """Chunk width in milliseconds for an EWMA of weight ``alpha``: at most one second,
    and small enough that ``(1 - alpha)^-width`` stays below ``10^EWMA_SCALE_DIGITS``."""
    digits_per_row = -math.log10(1.0 - alpha)
    return max(1, min(1000, int(EWMA_SCALE_DIGITS / digits_per_row)))


def _ewma_carries(summary: DataFrame, schema: T.StructType, key: Sequence[str], decay: float,
                  block_chunks: int) -> DataFrame:
    """The average carried into each chunk (``_c``, null before the key's first finite
    value) and whether the key's series starts at or after it (``_start``).

    Chunk ``i`` maps the carry ``x`` to ``d^m (x + acc)`` (``m`` finite values,
    ``acc`` its closing sum), or, when nothing is carried yet, starts from its
    first finite value.  These maps compose, so

    1. each block of ``block_chunks`` consecutive chunks of a key is composed into
       one map ``x -> d^M x + b`` (and the value ``s`` it reaches from nothing)
       by an ``aggregate`` over its sorted chunk summaries;
    2. the block maps are folded in order per key (one row per block) to give the
       carry into every block;
    3. the chunks of each block are folded from that carry, block by block in
       parallel.
    """
    blocked = summary.withColumn("_block", F.floor(F.col(CHUNK) / F.lit(block_chunks)).cast("long"))
    d = F.lit(decay)
    item = F.struct(F.col(CHUNK).alias("c"), F.col("_m").alias("m"), F.col("_acc_end").alias("acc"),
                    F.col("_first").alias("first"))
    start = F.struct(F.lit(0.0).alias("b"), F.lit(None).cast("double").alias("s"), F.lit(0).cast("long").alias("n"))

    def step(acc, e):
        scale = F.pow(d, e["m"])
        moved = e["m"] > 0
        return F.struct(F.when(moved, scale * (acc["b"] + e["acc"])).otherwise(acc["b"]).alias("b"),
                        F.when(moved, scale * (F.coalesce(acc["s"], e["first"]) + e["acc"]))
                        .otherwise(acc["s"]).alias("s"),
                        (acc["n"] + e["m"]).alias("n"))

    composed = F.aggregate(F.sort_array(F.collect_list(item)), start, step)
    blocks = (blocked.groupBy(*key, "_block").agg(composed.alias("_f"))
              .select(*key, "_block", F.col("_f.n").alias("_n"), F.col("_f.b").alias("_b"),
                      F.col("_f.s").alias("_s")))

    key_fields = [schema[k] for k in key]
    block_schema = T.StructType(key_fields + [T.StructField("_block", T.LongType()),
                                              T.StructField("_cin", T.DoubleType())])

    def nothing(v) -> bool:
        # pandas turns nulls of a double column into NaN; a carry is never NaN itself.
        return v is None or v != v

    def fold_blocks(batches):
        # Partitions arrive sorted by key, then block; nothing is carried into a key's first block.
        last_key, carry = None, None
        for pdf in batches:
            keys = list(zip(*(pdf[k].tolist() for k in key)))
            cins = []
            for k, n, b, s_ in zip(keys, pdf["_n"].tolist(), pdf["_b"].tolist(), pdf["_s"].tolist()):
                if k != last_key:
                    last_key, carry = k, None
                cins.append(carry)
                if carry is None:
                    carry = None if nothing(s_) else float(s_)
                else:
                    carry = decay ** n * carry + b
            out = pdf[[*key, "_block"]].copy()
            out["_cin"] = pd.Series(cins, index=pdf.index, dtype="float64")
            yield out

    block_carries = (blocks.repartition(*key).sortWithinPartitions(*key, "_block")
                     .mapInPandas(fold_blocks, block_schema))

    carry_schema = T.StructType(key_fields + [
        T.StructField(CHUNK, T.LongType()), T.StructField("_c", T.DoubleType()),
        T.StructField("_start", T.BooleanType())])

    def fold_chunks(batches):
        # Partitions arrive sorted by key, block, then chunk; each block starts from its carry.
        last_block, carry = None, None
        for pdf in batches:
            blocks_of = list(zip(*(pdf[k].tolist() for k in [*key, "_block"])))
            cs, starts = [], []
            for kb, m, acc_end, first, cin in zip(blocks_of, pdf["_m"].tolist(), pdf["_acc_end"].tolist(),
                                                  pdf["_first"].tolist(), pdf["_cin"].tolist()):
                if kb != last_block:
                    last_block, carry = kb, (None if nothing(cin) else float(cin))
                if carry is None:
                    c_eff = None if nothing(first) else float(first)
                    starts.append(True)
                else:
                    c_eff = carry
                    starts.append(False)
                cs.append(c_eff)
                if c_eff is not None and m > 0:
                    carry = decay ** m * (c_eff + acc_end)
            out = pdf[[*key, CHUNK]].copy()
            out["_c"] = pd.Series(cs, index=pdf.index, dtype="float64")
            out["_start"] = starts
            yield out

    return (blocked.join(block_carries, [*key, "_block"])
            .repartition(*key, "_block").sortWithinPartitions(*key, "_block", CHUNK)
            .select(*key, "_block", CHUNK, "_m", "_acc_end", "_first", "_cin")
            .mapInPandas(fold_chunks, carry_schema))


def ewma(df: DataFrame, key: Sequence[str], time_col: str, value_col: str, alpha: float,
         out: str = "smooth", block_chunks: int = 3600) -> DataFrame:
    """Exponentially weighted moving average per key in time order.

    At a key's first finite value the average equals that value; each later
    finite value ``v`` gives ``alpha * v + (1 - alpha) * previous``; NaN and
    infinite values leave it unchanged, and rows before the first finite value
    get null.  ``(key, time)`` must be unique at millisecond resolution.

    Rows are chunked per key and time span of ``w`` milliseconds (at most ``w``
    rows).  Within a chunk the average has the closed form
    ``d^r * (c + sum_{j<=r} alpha * d^-j * v_j)`` with ``d = 1 - alpha``, ``r``
    the count of finite values so far in the chunk and ``c`` the carry into the
    chunk.  ``w`` is one second, or less for heavy weights, so that ``d^-w``
    stays below 1e200 and the scaled values inside double range.  The carries
    into the chunks come from :func:`_ewma_carries`, in three levels, so that
    no task folds more than ``block_chunks`` chunk summaries or one summary per
    block of a key.
    """
    if not 0.0 < alpha < 1.0:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    decay = 1.0 - alpha
    width_ms = ewma_chunk_ms(alpha)
    fin = is_finite(F.col(value_col))
    d = (df.withColumn(CHUNK, time_chunk(time_col, width_ms))
           .withColumn("_fin", fin))
    upto = (Window.partitionBy(*key, CHUNK).orderBy(time_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = (d.withColumn("_r", F.sum(F.col("_fin").cast("int")).over(upto))
          .withColumn("_acc", F.coalesce(
              F.sum(F.when(F.col("_fin"), F.lit(alpha) * F.pow(F.lit(1.0 / decay), F.col("_r"))
                           * F.col(value_col))).over(upto), F.lit(0.0))))
    summary = d.groupBy(*key, CHUNK).agg(
        F.max("_r").alias("_m"),
        F.max_by("_acc", time_col).alias("_acc_end"),
        F.max(F.when(F.col("_fin") & (F.col("_r") == 1), F.col(value_col))).alias("_first"))
    # The chunk summaries (at most one row per key and chunk) feed both the block maps and
    # the chunk folds: compute them once, so the rows are scanned twice rather than three times.
    summary = summary.checkpoint()

    carries = _ewma_carries(summary, df.schema, key, decay, block_chunks)
    smooth = (F.when(F.col("_c").isNull(), F.lit(None).cast("double"))
              .when(F.col("_start") & (F.col("_r") == 0), F.lit(None).cast("double"))
              .otherwise(F.pow(F.lit(decay), F.col("_r")) * (F.col("_c") + F.col("_acc"))))
    return (d.join(carries, [*key, CHUNK])
             .withColumn(out, smooth)
             .drop(CHUNK, "_fin", "_r", "_acc", "_c", "_start"))
