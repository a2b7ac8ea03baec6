"""The line ingest: source -> validate -> parse -> upsert, in micro-batches until stopped.

Each micro-batch is handed to :meth:`ReadingsTable.write_batch`, which writes
the batch's good readings to its own log partition and its bad lines to the
quarantine.  The streaming checkpoint records which input each batch covered;
after a stop or a crash the query resumes from it, and a batch that was
written but not committed is run again and overwrites its own partition, so
the log holds every input row once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorflow import fsutil
from sensorflow.session import input_bytes
from sensorflow.sources.files import number_batch, stamp_lines
from sensorflow.store import ReadingsTable


# Lines per file of the log, about 10 MB of them.
ROWS_PER_FILE = 50_000
# The most lines that one task is dealt of a large batch, about 100 MB of them.
ROWS_PER_TASK = 1_000_000
# Bytes of input files that count as one line, so that a task is dealt up to 16 MB of files.
BYTES_PER_LINE = 16


class CheckpointMismatch(RuntimeError):
    """A fresh checkpoint was given for a table that a stream has written to."""


def _is_fresh(table: ReadingsTable, checkpoint: str) -> bool:
    return not fsutil.child_names(table.spark, f"{checkpoint}/offsets")


def guard_checkpoint(table: ReadingsTable, checkpoint: str) -> None:
    """Refuse a new checkpoint on a table that a stream has written to, before a compaction too: the source
    would be read again from its start.  Bulk loads before the first stream are fine."""
    if _is_fresh(table, checkpoint) and table.streams():
        raise CheckpointMismatch(
            f"checkpoint {checkpoint} is new but a stream has written to {table.qualified} already; "
            f"resume with the table's checkpoint or reset the table")


def lines_in(batch: DataFrame) -> int:
    """About how many lines the batch has, by what Spark knows of its inputs: their rows, or else the size of
    their files.  Only a batch from a source that tells neither is read to count them."""
    leaves = batch._jdf.queryExecution().optimizedPlan().collectLeaves()
    rows = [leaves.apply(i).stats().rowCount() for i in range(leaves.size())]
    if all(known.isDefined() for known in rows):
        return sum(known.get() for known in rows)
    return -(-input_bytes(batch) // BYTES_PER_LINE) or batch.count()


def spread(batch: DataFrame) -> DataFrame:
    """The batch in as many partitions as its rows call for.

    A large batch read from few files (or row groups) is spread over the task slots, so
    that it isn't judged and written by a few cores; a small one is put together, so that
    frequent small batches don't leave many tiny files.  Lines are dealt out by what they hold: dealing
    them in turn would first sort all that a task reads, in memory.
    """
    slots = batch.sparkSession.sparkContext.defaultParallelism
    now, rows = batch.rdd.getNumPartitions(), lines_in(batch)
    wanted = -(-rows // ROWS_PER_FILE) or 1
    if now > wanted:
        return batch.coalesce(wanted)
    if now >= min(slots, wanted):
        return batch
    return batch.repartition(max(min(slots, wanted), -(-rows // ROWS_PER_TASK)), *batch.columns)


def ingest_stream(source: DataFrame, table: ReadingsTable, checkpoint: str | None = None,
                  trigger: str = "1 second", on_error: str = "quarantine",
                  available_now: bool = False, numbered: bool = True,
                  query_name: str | None = None) -> StreamingQuery:
    """Start the ingest of a stream of ``line, arrived, src, seq`` rows into ``table``.

    ``trigger`` is the processing-time interval (one second by default);
    ``available_now`` instead processes what is there and stops.
    ``on_error`` is ``"quarantine"`` (bad lines are set aside and the stream
    goes on) or ``"fail"`` (the first bad line stops the query before its batch
    is written).  ``numbered=False`` marks a stream of file rows from
    :func:`sensorflow.sources.files.replay_lines`, which are numbered and
    stamped per batch.
    """
    checkpoint = checkpoint or table.checkpoint_path
    guard_checkpoint(table, checkpoint)
    run = table.stream_run(checkpoint)
    generation = table.begin_ingest(run)

    def write(batch: DataFrame, batch_id: int) -> None:
        raw = spread(batch) if numbered else stamp_lines(number_batch(batch))
        table.write_batch(raw, batch_id, on_error, run, generation)

    writer = source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def ingest_batch(raw: DataFrame, table: ReadingsTable, on_error: str = "quarantine") -> int:
    """Ingest a whole table of raw lines as one batch; returns the batch id it used."""
    batch_id = table.next_batch_id()
    table.write_batch(raw, batch_id, on_error, run=f"bulk-{uuid.uuid4().hex[:12]}")
    return batch_id
