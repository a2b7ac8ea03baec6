"""Input tables, one Parquet dataset per table under a folder.

Reading sets the session time zone to UTC: stamps are truncated and grouped
into hours and days in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorflow import fsutil
from sensorflow.schemas import WIRE_LINE
from sensorflow.session import apply_runtime_defaults, ship_package


# Files per micro-batch when streaming a table stored as many files: bounds
# the size of one batch, and so of one log partition.
FILES_PER_TRIGGER = 1000
# A stream ignores files this much older than the newest it has seen; a file may be delivered late.
ANY_AGE = "36500d"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; ``columns`` prunes the scan to what a job needs."""
    ship_package(spark)
    apply_runtime_defaults(spark)
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType = WIRE_LINE,
                 files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Read table ``name`` as a stream with a declared schema.

    A table stored as a folder of files is streamed file by file, at most
    ``files_per_trigger`` files per micro-batch; a table stored as one file
    is picked out of its folder by name, so files of other tables in the
    folder are never read.
    """
    ship_package(spark)
    apply_runtime_defaults(spark)
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fsutil.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
