"""Upkeep of the readings table: withdrawing, archiving, auditing, renaming, filling and repairing what it holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.lines import arrival_time, sensor_name
from sensorflow.operators.audit import differing_ranges, lost_or_outdated
from sensorflow.operators.changes import change_feed, undone
from sensorflow.operators.clocks import kept_and_set_back, repaired_arrivals
from sensorflow.operators.keyed import KEY, if_few, latest_per_key, with_keys, without_keys
from sensorflow.operators.names import elected_names, renamed
from sensorflow.operators.outages import in_outage
from sensorflow.operators.parse import judge_lines
from sensorflow.plans.ingest import new_table
from sensorflow.plans.lines import WHITE_SPACE_SQL, wire_lines
from sensorflow.plans.log import LOG_ORDER, reading_log
from sensorflow.plans.oracle import good_lines_cte
from sensorflow.session import UNSORTED_WRITE, partitions_for, settings, work_dir
from sensorflow.sources.files import stamp_lines
from sensorflow.sources.tables import read_table, table_path
from sensorflow.store import EPOCH, ReadingsTable
from sensorflow.streaming.ingest import ingest_batch

RETENTION = dt.timedelta(days=7)
OUTAGE_REACH = dt.timedelta(minutes=30)
# First and last batch of each faulty ingest run.
FAULTY_BATCHES = ((4320, 5759),)


def stored_table(spark: SparkSession, folder: str, purpose: str) -> ReadingsTable:
    """A readings table whose base are the stored readings; their files are never changed."""
    return new_table(spark, purpose).ensure(location=table_path(folder, "stored_readings"))


def faulty_keys(labels: DataFrame) -> DataFrame:
    """The readings (``name, time``) whose latest judgement is faulty; a judgement made at the same time as a sound one counts."""
    return (labels.groupBy("name", "time").agg(F.max(F.struct("labelled_at", "faulty")).alias("_last"))
            .filter("_last.faulty").select("name", "time"))


def withdraw_faulty_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Take the readings judged faulty out of the table and show where each reading is now.

    They are kept in a table of their own, from which the next run returns those judged sound since.
    """
    table = stored_table(spark, folder, "withdraw")
    table.withdraw(faulty_keys(read_table(spark, folder, "fault_labels", ["name", "time", "labelled_at", "faulty"])))
    return (table.readings().withColumn("withdrawn", F.lit(False))
            .unionByName(table.withdrawn().withColumn("withdrawn", F.lit(True))))


def archive_old(table: ReadingsTable, retention: dt.timedelta = RETENTION) -> None:
    """Move the readings older than the newest one by more than ``retention`` to the table's archive."""
    newest = table.readings().agg(F.unix_micros(F.max("time"))).first()[0]
    if newest is not None:
        table.archive_before(EPOCH + dt.timedelta(microseconds=newest) - retention)


def archive_old_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Move readings over a week older than the newest into the archive and show where each reading is now."""
    table = stored_table(spark, folder, "archive")
    archive_old(table)
    return (table.readings().withColumn("place", F.lit("live"))
            .unionByName(table.archived().withColumn("place", F.lit("archive"))))


def audit_readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading of the ingest log that the stored readings lack or hold with an outdated value.

    ``batch_id`` names the batch to run again.  Readings without a log row are no problem.
    """
    path = work_dir(spark, "expected")
    # Read by the digests and by the comparison, so it is computed once.
    latest_per_key(reading_log(spark, folder), LOG_ORDER, values=("value", "batch_id")).write.parquet(path)
    expected, held = spark.read.parquet(path), read_table(spark, folder, "stored_readings", ["name", "time", "value"])
    ranges = differing_ranges(expected, held).checkpoint()
    return lost_or_outdated(expected, held, ranges).select("name", "time", "problem", "expected", "stored", "batch_id")


def unify_sensor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the readings table from the ingest log with one name for all spellings of a sensor."""
    table, log = new_table(spark, "unified").ensure(), reading_log(spark, folder)
    names = elected_names(log, ("batch_id", "src", "seq"))
    path = f"{table.state_path}/unified"
    table.write_clustered(latest_per_key(renamed(log, names), LOG_ORDER), path)
    table.set_base(path)
    return table.readings()


def recorded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of recorded files, each stamped from its file's time and its position."""
    files = if_few(read_table(spark, folder, "line_files", ["src", "modified_at"]))
    return stamp_lines(read_table(spark, folder, "untimed_lines", ["src", "seq", "line"]).join(files, "src"))


def backfill(table: ReadingsTable, lines: DataFrame, reach: dt.timedelta = OUTAGE_REACH) -> None:
    """Ingest those of ``lines`` whose sensor has no reading in the table within ``reach`` before or after.

    Bad lines go to the table's quarantine.  Only readings held before the run count; another run adds nothing.
    """
    judged = (judge_lines(lines).withColumns({"name": sensor_name("line"), "time": arrival_time("arrived")}))
    wanted = in_outage(judged.filter("ok"), table.readings(), reach // dt.timedelta(microseconds=1))
    ingest_batch(wanted.unionByName(judged.filter("not ok")).select("line", "arrived", "src", "seq"), table)


def backfill_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Fill outages of the stored readings from recorded files and mark what was added."""
    table = stored_table(spark, folder, "backfill")
    backfill(table, recorded_lines(spark, folder))
    added, held = table.log().select("name", "time"), table.readings()
    return (without_keys(held, added).withColumn("backfilled", F.lit(False))
            .unionByName(with_keys(held, added).withColumn("backfilled", F.lit(True))))


def undo_ingest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Undo the batches of a faulty run in the readings table and tell what became of each reading.

    The table is rebuilt without them, and later merges of the log leave them out.
    """
    table, path = new_table(spark, "undo").ensure(), work_dir(spark, "undone")
    stored = read_table(spark, folder, "stored_readings", ["name", "time", "value"])
    undone(stored, reading_log(spark, folder), FAULTY_BATCHES).write.parquet(path)
    report = spark.read.parquet(path)
    table.rebuild(report.filter("outcome != 'removed'"), FAULTY_BATCHES)
    return report


def write_change_feed(log: DataFrame, path: str) -> None:
    """Write the changes of every batch in order of batches, so that a reader skips the files of those it knows."""
    feed = change_feed(log)
    (feed.repartitionByRange(partitions_for(log), "batch_id", *KEY).sortWithinPartitions("batch_id", *KEY).write.parquet(path))


def read_change_feed(spark: SparkSession, path: str, after: int | None = None) -> DataFrame:
    """The changes in ``path``, all or those of batches later than ``after``."""
    feed = spark.read.parquet(path)
    return feed if after is None else feed.filter(F.col("batch_id") > after)


def readings_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each batch of the ingest log changed in the readings table, for caches and copies that follow it."""
    path = work_dir(spark, "change-feed")
    write_change_feed(reading_log(spark, folder), path)
    return read_change_feed(spark, path)


def repair_clock_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Build the readings table from the wire lines with the stamps of set-back gateway clocks corrected."""
    table, path = new_table(spark, "repaired").ensure(), work_dir(spark, "judged-stamps")
    flagged = kept_and_set_back(wire_lines(spark, folder))
    # Set-back lines lie in a folder of their own, so that neither they nor the kept ones are read for the others.
    with settings(spark, UNSORTED_WRITE):
        flagged.write.partitionBy("kept").parquet(path)
    ingest_batch(repaired_arrivals(spark.read.schema(flagged.schema).parquet(path)), table)
    return table.readings()


# -- DuckDB statements of the results above, compared with the jobs in tests --

WITHDRAW_FAULTY_READINGS_SQL = """
WITH judged AS (
  SELECT name, time, arg_max(faulty, (labelled_at, faulty)) AS faulty FROM fault_labels GROUP BY name, time)
SELECT s.name, s.time, s.value, coalesce(j.faulty, false) AS withdrawn
FROM stored_readings s LEFT JOIN judged j ON s.name = j.name AND s.time = j.time"""

ARCHIVE_OLD_READINGS_SQL = """
SELECT name, time, value,
       CASE WHEN time < (SELECT max(time) FROM stored_readings) - INTERVAL 168 HOUR THEN 'archive' ELSE 'live' END AS place
FROM stored_readings"""

AUDIT_READINGS_TABLE_SQL = """
WITH l AS (SELECT name, time, value, batch_id FROM reading_log
           QUALIFY row_number() OVER (PARTITION BY name, time ORDER BY batch_id DESC, src DESC, seq DESC) = 1)
SELECT l.name, l.time, CASE WHEN s.name IS NULL THEN 'missing' ELSE 'differs' END AS problem,
       l.value AS expected, s.value AS stored, l.batch_id
FROM l LEFT JOIN stored_readings s ON l.name = s.name AND l.time = s.time
WHERE s.name IS NULL OR l.value <> s.value"""

UNIFY_SENSOR_NAMES_SQL = f"""
WITH n AS (SELECT name, lower(trim(nfc_normalize(name), {WHITE_SPACE_SQL})) AS norm,
                  count(DISTINCT (batch_id, src, seq)) AS n FROM reading_log GROUP BY name),
k AS (SELECT name, first_value(name) OVER (PARTITION BY norm ORDER BY n DESC, name) AS kept FROM n)
SELECT k.kept AS name, l.time, l.value FROM reading_log l JOIN k ON l.name = k.name
QUALIFY row_number() OVER (PARTITION BY k.kept, l.time ORDER BY batch_id DESC, src DESC, seq DESC) = 1"""

BACKFILL_OUTAGES_SQL = "WITH timed AS (" + """
  SELECT u.line, date_trunc('millisecond', f.modified_at) + to_seconds(u.seq) AS arrived, u.src, u.seq
  FROM untimed_lines u JOIN line_files f ON u.src = f.src),
""" + good_lines_cte("timed") + """,
recorded AS (SELECT name, time, value FROM good
             QUALIFY row_number() OVER (PARTITION BY name, time ORDER BY src DESC, seq DESC, value DESC) = 1)
SELECT name, time, value, false AS backfilled FROM stored_readings
UNION ALL
SELECT name, time, value, true FROM recorded r
WHERE NOT EXISTS (SELECT 1 FROM stored_readings s WHERE s.name = r.name
                  AND s.time BETWEEN r.time - INTERVAL 30 MINUTE AND r.time + INTERVAL 30 MINUTE)"""

UNDO_INGEST_BATCHES_SQL = """
WITH a AS (
  SELECT name, time, value, 0 AS logged, NULL AS batch_id, NULL AS src, NULL AS seq, false AS gone FROM stored_readings
  UNION ALL
  SELECT name, time, value, 1, batch_id, src, seq, batch_id BETWEEN 4320 AND 5759 FROM reading_log),
held AS (SELECT * FROM a QUALIFY row_number() OVER (
  PARTITION BY name, time ORDER BY logged DESC, batch_id DESC, src DESC, seq DESC) = 1),
remaining AS (SELECT * FROM a WHERE NOT gone QUALIFY row_number() OVER (
  PARTITION BY name, time ORDER BY logged DESC, batch_id DESC, src DESC, seq DESC) = 1)
SELECT h.name, h.time, l.value,
       CASE WHEN NOT h.gone THEN 'kept' WHEN l.name IS NULL THEN 'removed' ELSE 'restored' END AS outcome
FROM held h LEFT JOIN remaining l ON h.name = l.name AND h.time = l.time"""

READINGS_CHANGE_FEED_SQL = """
WITH w AS (SELECT DISTINCT batch_id, name, time, value, src, seq FROM reading_log
           QUALIFY row_number() OVER (PARTITION BY batch_id, name, time ORDER BY src DESC, seq DESC) = 1),
b AS (SELECT *, lag(value) OVER k AS old_value, row_number() OVER k AS i FROM w
      WINDOW k AS (PARTITION BY name, time ORDER BY batch_id))
SELECT batch_id, name, time, CASE WHEN i = 1 THEN 'insert' ELSE 'update' END AS change, value, old_value
FROM b WHERE i = 1 OR value <> old_value"""

REPAIR_CLOCK_JUMPS_SQL = """WITH d AS (
  SELECT src, seq, line, arrived FROM wire_lines
  QUALIFY row_number() OVER (PARTITION BY src, seq ORDER BY arrived, line) = 1),
k AS (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY seq) AS i,
         coalesce(arrived >= max(arrived) OVER (PARTITION BY src ORDER BY seq
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS kept
  FROM d),
n AS (
  SELECT *, epoch_us(max(arrived) FILTER (WHERE kept) OVER earlier) AS a, max(i) FILTER (WHERE kept) OVER earlier AS ia,
         epoch_us(min(arrived) FILTER (WHERE kept) OVER later) AS b, min(i) FILTER (WHERE kept) OVER later AS ib
  FROM k WINDOW earlier AS (PARTITION BY src ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                later AS (PARTITION BY src ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
repaired AS (
  SELECT line, src, seq, CASE WHEN kept THEN arrived
                              ELSE arrived + to_microseconds(coalesce(a + (b - a) * (i - ia) // (ib - ia), a + (i - ia) * 1000)
                                                             - epoch_us(arrived)) END AS arrived
  FROM n),
""" + good_lines_cte("repaired") + """
SELECT name, time, value FROM good
QUALIFY row_number() OVER (PARTITION BY name, time ORDER BY src DESC, seq DESC, arrived DESC, value DESC) = 1"""
