"""The keyed view: one row per (name, time), the latest write winning.

Which write is the latest is given by an ordering over columns of the log
(for example ``batch_id, src, seq``).  The winner is picked with ``max_by``
over a struct of those columns, which aggregates partially on the map side
before the shuffle on the key, so a key repeated millions of times (a hot
burst or a batch written twice) is folded locally and never lands whole in one
task.  Because the ordering is total and the winner is a function of the set
of rows, the result does not depend on row order or partitioning, and
applying it again to its own output changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import partitions_for

KEY = ("name", "time")
# Rows that may be broadcast: with names of several hundred characters, some 50 MB.
BROADCAST_ROWS = 100_000
# Tasks over which the rows of one key are dealt before they are compared.
SHARES = 16
# Bytes of input files to a task that compares rows: it sorts them, which takes some times as much memory.
COMPARED_BYTES = 16 * 1024 * 1024


def latest_per_key(df: DataFrame, order: Sequence[str | Column], key: Sequence[str] = KEY,
                   values: Sequence[str] = ("value",)) -> DataFrame:
    """Keep, per key, the value columns of the row with the greatest ``order``."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # A single ordering column is used as it is: with a fixed-width ordering and
    # value the aggregate runs as a hash aggregate instead of a sort aggregate.
    rank = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    aggs = [F.max_by(F.col(v), rank).alias(v) for v in values]
    return df.groupBy(*key).agg(*aggs)


def latest_rows(df: DataFrame, order: Sequence[str], key: Sequence[str] = KEY, few: bool = False) -> DataFrame:
    """Keep, per key, the row with the greatest ``order``, which must name all other columns.

    Comparing rows sorts them in memory, task by task.  They are therefore dealt out first, to as many tasks
    as their files call for, so that what a task sorts does not grow with the table.  A key with very many rows
    goes to several tasks, each of which passes on one row to the second turn.  Rows known to be ``few`` are
    compared in one turn.
    """
    tasks = None if few else partitions_for(df, COMPARED_BYTES)
    last = df.select(*key, F.struct(*order).alias("_last"), F.pmod(F.hash(*order), F.lit(SHARES)).alias("_share"))
    for by in (key,) if few else ((*key, "_share"), key):
        last = (last if few else last.repartition(tasks, *by)).groupBy(*by).agg(F.max("_last").alias("_last"))
    return last.select(*[c if c in key else F.col("_last")[c].alias(c) for c in df.columns])


def if_few(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if its rows are counted to be few enough."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def with_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The rows whose key is in ``keys``; the rows are not shuffled for few keys."""
    return rows.join(if_few(keys.select(*key)), list(key), "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The rows whose key is not in ``keys``; the rows are not shuffled for few keys."""
    return rows.join(if_few(keys.select(*key)), list(key), "left_anti")


def overlay(base: DataFrame, newer: DataFrame, order: Sequence[str], key: Sequence[str] = KEY) -> DataFrame:
    """The latest row per key of both frames, where ``base`` holds no key twice.

    With few newer rows only the base rows of their keys are compared with them, and all others pass
    through without a shuffle; with many, everything is grouped once.
    """
    if newer.limit(BROADCAST_ROWS + 1).count() > BROADCAST_ROWS:
        return latest_rows(base.unionByName(newer), order, key)
    keys = F.broadcast(newer.select(*key))
    touched = base.join(keys, list(key), "left_semi").unionByName(newer)
    return base.join(keys, list(key), "left_anti").unionByName(latest_rows(touched, order, key, few=True))


def last_write_wins(log: DataFrame, resolution: str | None = None,
                    order: Sequence[str] = ("batch_id", "src", "seq")) -> DataFrame:
    """The keyed view of a log of readings.

    ``resolution`` truncates times first (``"second"``, ``"hour"`` ...); the
    default keeps the log's millisecond key.  Later writes win by ``order``,
    regardless of the time within the truncated period.
    """
    if resolution:
        log = log.withColumn("time", F.date_trunc(resolution, "time"))
    return latest_per_key(log, order)


def upsert(stored: DataFrame, log: DataFrame, order: Sequence[str]) -> DataFrame:
    """Stored readings overlaid with a log: a key present in the log takes its latest
    log value, other keys keep their stored value.  Idempotent.

    Written as ``stored`` without the log's keys, plus the log's keyed view:
    when the log is small next to the stored table (the usual case for an
    incremental ingest), adaptive execution broadcasts the log's keys and the
    stored table is only scanned, never shuffled; a large log gives a
    sort-merge anti join instead.
    """
    latest = latest_per_key(log, order)
    kept = stored.select(*KEY, "value").join(latest.select(*KEY), list(KEY), "left_anti")
    return kept.unionByName(latest.select(*KEY, "value"))


def count_keys(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row ``n``: the number of distinct keys."""
    return df.select(*key).distinct().agg(F.count(F.lit(1)).alias("n"))
