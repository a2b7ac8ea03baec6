"""Work tables, key filters and Arrow batches shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow.session import ship_package, work_dir

# A side of a join is broadcast only when its counted rows fit in this; beyond it, the join shuffles.
BROADCAST_BYTES = 32 << 20
# Bytes of one Arrow batch.  A task holds several copies of it, in the JVM and in its Python worker.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a new table in the shared work folder and read it back, which cuts its lineage:
    a lost executor costs a re-read, not the work before it."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_with(df: DataFrame, purpose: str, total: Column | None = None) -> tuple[DataFrame, Any]:
    """``stored``, and the aggregate ``total`` of its rows (by default their number), taken while they are written.

    Every job costs the driver memory for its plan, threads and broadcasts, however few rows it reads.
    """
    seen = Observation()
    table = stored(df.observe(seen, (F.count(F.lit(1)) if total is None else total).alias("total")), purpose)
    return table, seen.get["total"]


def sized(df: DataFrame, row_bytes: int = 64, rows: int | None = None) -> DataFrame:
    """``df``, a stored table, with a broadcast hint if its rows are proven to fit in ``BROADCAST_BYTES``.

    They are counted unless their number is given as ``rows``."""
    return F.broadcast(df) if (df.count() if rows is None else rows) * row_bytes <= BROADCAST_BYTES else df


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that clashes with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def filter_by_keys(df: DataFrame, keys: DataFrame, on: dict[str, Column], keep: bool, rows: int | None = None) -> DataFrame:
    """The rows of ``df`` whose key is (``keep``) or isn't in ``keys``, a stored table.

    ``on`` gives, for each column of ``keys``, the expression over ``df`` it must equal; nulls are equal.
    ``rows`` is the number of ``keys``, if known.
    """
    if rows == 0 and not keep:
        return df
    names = {c: fresh_name(df, f"_key_{c}") for c in on}
    left = df.withColumns({names[c]: e for c, e in on.items()})
    right = sized(keys.select(*[F.col(c).alias(f"{n}_") for c, n in names.items()]), rows=rows)
    same = F.lit(True)
    for n in names.values():
        same = same & left[n].eqNullSafe(right[f"{n}_"])
    return left.join(right, same, "left_semi" if keep else "left_anti").drop(*names.values())


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
                schema: str | T.StructType) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; it yields batches of ``schema``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return map_partitions(df, run, schema)


def map_partitions(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                   schema: str | T.StructType) -> DataFrame:
    """Apply ``function`` to the Arrow batches of each partition of ``df``; it yields batches of ``schema``."""
    ship_package(df.sparkSession)
    # A batch of very long texts must not outgrow a task's memory.
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batch for batch in batches if batch.num_rows)

    return df.mapInArrow(run, schema)
