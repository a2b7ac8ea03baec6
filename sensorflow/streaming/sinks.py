"""A restartable sink for running aggregates.

Stateful streaming aggregates in ``update`` mode emit, per micro-batch, the
rows whose aggregate changed.  The sink writes them to the batch's own
Parquet partition (a replayed batch overwrites it), and the current result is
the latest emitted row per key.  Spark keeps the aggregation state itself in
the checkpoint, so counts continue across restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorflow import fsutil


# So many batches are folded into one table of the latest rows, so that a read does not follow the age of the stream.
FOLD_EVERY = 50


def start_update_sink(agg: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                      available_now: bool = True, trigger: str = "1 second",
                      key: Sequence[str] | None = None) -> StreamingQuery:
    """Write each micro-batch's emitted rows to ``path/batch_id=N``.

    With ``key``, every ``FOLD_EVERY`` batches the latest row per key is written to ``path-latest/upto=N``,
    from which :func:`latest_rows` goes on.
    """
    schema = agg.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if key and (batch_id + 1) % FOLD_EVERY == 0:
            rows = _latest(batch.sparkSession, path, key, schema, before=batch_id)
            rows.write.mode("overwrite").parquet(f"{path}-latest/upto={batch_id}")

    writer = (agg.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def _latest(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType, before: int | None = None) -> DataFrame:
    """Per key, the row emitted by the latest batch, with that batch; ``before`` leaves out tables folded at or after it."""
    folded = [int(n.split("=")[1]) for n in fsutil.child_names(spark, f"{path}-latest")
              if fsutil.exists(spark, f"{path}-latest/{n}/_SUCCESS")]
    folded = [n for n in folded if before is None or n < before]
    rows = spark.read.schema(_with_batch(schema)).parquet(path)
    if folded:
        upto = max(folded)
        rows = rows.filter(F.col("batch_id") > upto).unionByName(
            spark.read.schema(_with_batch(schema)).parquet(f"{path}-latest/upto={upto}"))
    values = [c for c in rows.columns if c not in (*key, "batch_id")]
    return (rows.groupBy(*key)
                .agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
                .select(*key, *[F.col("_v")[c].alias(c) for c in (*values, "batch_id")]))


def latest_rows(spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType) -> DataFrame:
    """Per key, the row emitted by the latest batch."""
    return _latest(spark, path, key, schema).drop("batch_id")


def all_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row the sink received, without the batch column."""
    return spark.read.schema(_with_batch(schema)).parquet(path).drop("batch_id")
