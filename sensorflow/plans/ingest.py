"""Ingest jobs: wire lines into a keyed readings table, in its several start-up modes."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import series as Z
from sensorflow.plans.lines import wire_lines
from sensorflow.plans.oracle import good_lines_cte
from sensorflow.session import work_dir
from sensorflow.sources.files import load_lines, replay_lines
from sensorflow.sources.tables import FILES_PER_TRIGGER, stream_table, table_path
from sensorflow.store import IngestError, ReadingsTable
from sensorflow.streaming.ingest import ingest_batch, ingest_stream, run_to_end

log = logging.getLogger(__name__)

NAMESPACE = "sensordata"


def new_table(spark: SparkSession, purpose: str, decimal: bool = False) -> ReadingsTable:
    """A readings table with a fresh name in a new work folder."""
    return ReadingsTable(spark, work_dir(spark, purpose), namespace=NAMESPACE,
                         name=f"readings_{uuid.uuid4().hex[:8]}", decimal=decimal)


def stream_wire_lines(spark: SparkSession, folder: str, table: ReadingsTable,
                      files_per_trigger: int | None = FILES_PER_TRIGGER, checkpoint: str | None = None) -> None:
    """Run the line ingest over the ``wire_lines`` table until all of it is read."""
    source = stream_table(spark, folder, "wire_lines", files_per_trigger=files_per_trigger)
    run_to_end(ingest_stream(source, table, checkpoint=checkpoint, available_now=True))


def ingest_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the wire lines into an empty readings table; return the table."""
    table = new_table(spark, "ingest").ensure()
    stream_wire_lines(spark, folder, table)
    return table.readings()


def ingest_into_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the wire lines into the existing readings table, keeping what it holds."""
    table = new_table(spark, "existing").ensure(location=table_path(folder, "stored_readings"))
    table.ensure()
    stream_wire_lines(spark, folder, table)
    return table.readings()


def compact_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the wire lines into the existing readings table, then fold the ingest log into
    a new base clustered by sensor and time and start an empty log; return the new base.

    Compaction bounds what every read of the table must merge (the log grows with
    each batch) and gives sensor reads a clustered layout; the readings are the
    same before and after.  It runs while no ingest writes to the table.
    """
    table = new_table(spark, "compact").ensure(location=table_path(folder, "stored_readings"))
    stream_wire_lines(spark, folder, table)
    table.compact()
    return table.base()


def ensure_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the namespace and table if absent; the existing table stays as it is."""
    table = new_table(spark, "ensure").ensure(location=table_path(folder, "stored_readings"))
    table.ensure()
    table.ensure()
    return table.base()


def ingest_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest in fail-fast mode: any bad line stops the job and nothing is stored."""
    table = new_table(spark, "failfast").ensure()
    try:
        ingest_batch(wire_lines(spark, folder), table, on_error="fail")
    except IngestError as error:
        log.error("ingest stopped: %s", error)
    return table.readings()


def decimal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The decimal variant: values stored as decimal(38,18), table clustered by sensor and time."""
    table = new_table(spark, "decimal", decimal=True).ensure()
    stream_wire_lines(spark, folder, table)
    table.compact(clustered=True)
    return table.base()


def bulk_load_into(spark: SparkSession, root: str, table: ReadingsTable) -> DataFrame:
    """Load every recorded line file under ``root`` into ``table`` in one batch."""
    ingest_batch(load_lines(spark, root), table)
    return table.readings()


def replay_into(spark: SparkSession, root: str, table: ReadingsTable, files_per_trigger: int = 1,
                available_now: bool = True):
    """Stream the recorded files under ``root`` into ``table``, ``files_per_trigger`` per batch.

    The stream's checkpoint lists the files already read, so each file is
    read once, also across restarts.  Returns the started query.
    """
    return ingest_stream(replay_lines(spark, root, files_per_trigger), table,
                         available_now=available_now, numbered=False)


def reset_and_ingest(spark: SparkSession, folder: str, table: ReadingsTable) -> DataFrame:
    """Start-up from scratch: create the namespace if absent, drop and recreate the
    table with a new log, quarantine and checkpoint, then stream the wire lines in."""
    table.ensure_namespace()
    table.reset()
    stream_wire_lines(spark, folder, table)
    return table.readings()


def ingested_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the wire lines, then build each sensor's hourly arrays of times and values."""
    table = new_table(spark, "hourly").ensure()
    stream_wire_lines(spark, folder, table)
    return Z.collect_series(table.readings(), F.date_trunc("hour", "time"), "hour")


# -- DuckDB statements of the results above, compared with the jobs in tests --


INGEST_RESULT_CTE = good_lines_cte() + """,
ingested AS (
  SELECT name, time, value FROM (
    SELECT name, time, value,
           row_number() OVER (PARTITION BY name, time ORDER BY src DESC, seq DESC, arrived DESC, value DESC) AS rn
    FROM good)
  WHERE rn = 1)"""

INGEST_LINE_STREAM_SQL = f"WITH {INGEST_RESULT_CTE}\nSELECT name, time, value FROM ingested"

COMPACT_READINGS_TABLE_SQL = INGEST_INTO_EXISTING_SQL = f"""WITH {INGEST_RESULT_CTE}
SELECT name, time, value FROM ingested
UNION ALL
SELECT s.name, s.time, s.value FROM stored_readings s
WHERE NOT EXISTS (SELECT 1 FROM ingested i WHERE i.name = s.name AND i.time = s.time)"""

ENSURE_READINGS_TABLE_SQL = "SELECT name, time, value FROM stored_readings"

INGEST_FAIL_FAST_SQL = f"""WITH {INGEST_RESULT_CTE}
SELECT name, time, value FROM ingested
WHERE NOT EXISTS (SELECT 1 FROM judged WHERE reason IS NOT NULL)"""

DECIMAL_INGEST_SQL = f"""WITH {INGEST_RESULT_CTE}
SELECT name, time, TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(38,18)) AS value FROM ingested"""

INGESTED_HOURLY_SERIES_SQL = f"""WITH {INGEST_RESULT_CTE}
SELECT name, date_trunc('hour', time) AS hour, list(time ORDER BY time) AS times,
       list(value ORDER BY time) AS "values"
FROM ingested GROUP BY name, date_trunc('hour', time)"""
