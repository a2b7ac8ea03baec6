"""Jobs over the ingest log of earlier runs (``reading_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.operators import keyed as K
from sensorflow.session import work_dir
from sensorflow.sources.tables import read_table
from sensorflow.store import ReadingsTable

# Write order of the log: later batches were written later; within a batch
# the greater source capture, then position.
LOG_ORDER = ("batch_id", "src", "seq")


def reading_log(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "reading_log",
                      columns or ["name", "time", "value", "src", "seq", "batch_id"])


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per sensor and millisecond, the latest written winning."""
    return K.last_write_wins(reading_log(spark, folder), order=LOG_ORDER)


def last_write_wins_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per sensor and second, the latest written winning."""
    return K.last_write_wins(reading_log(spark, folder), resolution="second", order=LOG_ORDER)


def count_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The number of distinct (name, time) keys held."""
    return K.count_keys(reading_log(spark, folder, ["name", "time"]))


def merge_log_into_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the log into the stored readings and write the merged table."""
    stored = read_table(spark, folder, "stored_readings", ["name", "time", "value"])
    merged = K.upsert(stored, reading_log(spark, folder), LOG_ORDER)
    path = work_dir(spark, "merged")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def cluster_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Write the keyed view of the log clustered by sensor and time; return the table."""
    view = K.last_write_wins(reading_log(spark, folder), order=LOG_ORDER)
    root = work_dir(spark, "clustered")
    table = ReadingsTable(spark, root, name=f"readings_clustered_{root.rpartition('-')[2]}").ensure()
    path = f"{table.state_path}/clustered"
    table.write_clustered(view, path)
    table.set_base(path)
    return table.base()


def log_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: rows, distinct deliveries, repeats, distinct keys and overwrites."""
    audit = reading_log(spark, folder).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("src", "seq").alias("n_deliveries"),
        F.count_distinct("name", "time").alias("n_keys"))
    return audit.select(
        "batch_id", "n_rows", "n_deliveries",
        (F.col("n_rows") - F.col("n_deliveries")).alias("n_repeated"), "n_keys",
        (F.col("n_deliveries") - F.col("n_keys")).alias("n_overwritten"))


def nonfinite_values_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor with any, the held readings that are NaN, +Infinity or -Infinity."""
    view = K.last_write_wins(reading_log(spark, folder), order=LOG_ORDER)
    v = F.col("value")
    counts = view.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.isnan(v), 1)).alias("n_nan"),
        F.count(F.when(v == F.lit(float("inf")), 1)).alias("n_pos_inf"),
        F.count(F.when(v == F.lit(float("-inf")), 1)).alias("n_neg_inf"))
    return counts.filter(F.col("n_nan") + F.col("n_pos_inf") + F.col("n_neg_inf") > 0)


# -- DuckDB statements of the results above, compared with the jobs in tests --


def last_write_wins_sql(time: str = "time") -> str:
    return f"""
SELECT name, time, value FROM (
  SELECT name, {time} AS time, value,
         row_number() OVER (PARTITION BY name, {time} ORDER BY batch_id DESC, src DESC, seq DESC) AS rn
  FROM reading_log)
WHERE rn = 1"""


LAST_WRITE_WINS_SQL = last_write_wins_sql()

LAST_WRITE_WINS_PER_SECOND_SQL = last_write_wins_sql("date_trunc('second', time)")

COUNT_READINGS_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT name, time FROM reading_log)"

MERGE_LOG_INTO_READINGS_SQL = f"""
WITH l AS ({LAST_WRITE_WINS_SQL})
SELECT name, time, value FROM l
UNION ALL
SELECT s.name, s.time, s.value FROM stored_readings s
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.name = s.name AND l.time = s.time)"""

CLUSTER_BY_SENSOR_SQL = LAST_WRITE_WINS_SQL

LOG_BATCH_AUDIT_SQL = """
SELECT batch_id, count(*) AS n_rows, count(DISTINCT (src, seq)) AS n_deliveries,
       count(*) - count(DISTINCT (src, seq)) AS n_repeated, count(DISTINCT (name, time)) AS n_keys,
       count(DISTINCT (src, seq)) - count(DISTINCT (name, time)) AS n_overwritten
FROM reading_log GROUP BY batch_id"""

NONFINITE_VALUES_BY_SENSOR_SQL = f"""
WITH l AS ({LAST_WRITE_WINS_SQL})
SELECT name, count(*) AS n_keys, count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE value = CAST('Infinity' AS DOUBLE)) AS n_pos_inf,
       count(*) FILTER (WHERE value = CAST('-Infinity' AS DOUBLE)) AS n_neg_inf
FROM l GROUP BY name HAVING count(*) FILTER (WHERE NOT isfinite(value)) > 0"""
