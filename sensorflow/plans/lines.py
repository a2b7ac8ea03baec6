"""Jobs over received wire lines and recorded untimed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.lines import arrival_time as arrival_ms
from sensorflow.operators import parse as P
from sensorflow.operators import reports as R
from sensorflow.plans.oracle import good_lines_cte, judged_lines_cte
from sensorflow.schemas import BAD_NUMBER, MISSING_VALUE
from sensorflow.session import work_dir
from sensorflow.sources.tables import read_table

WIRE_COLUMNS = ["line", "arrived", "src", "seq"]


def wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wire_lines", WIRE_COLUMNS)


def good_readings(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_readings(wire_lines(spark, folder))


def line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Field 0, field 1 and the piece count of every line, nothing trimmed."""
    return P.split_fields(read_table(spark, folder, "wire_lines", ["line", "src", "seq"]))


def validate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its verdict: ``ok`` and, for bad lines, the reason."""
    return P.judge_lines(wire_lines(spark, folder)).select("src", "seq", "line", "arrived", "ok", "reason")


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every good line as a reading, repeated deliveries included."""
    return good_readings(spark, folder).select("name", "time", "value", "src", "seq")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every bad line with its reason to a quarantine table and return that table."""
    path = work_dir(spark, "quarantine")
    P.rejected_lines(wire_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path).select("line", "arrived", "src", "seq", "reason")


def float32_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct value text of the lines with a comma and the double the ingest stores."""
    return P.distinct_value_texts(read_table(spark, folder, "wire_lines", ["line"]))


def arrival_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's own millisecond stamp."""
    lines = read_table(spark, folder, "wire_lines", ["src", "seq", "arrived"])
    return lines.select("src", "seq", "arrived", arrival_ms("arrived").alias("time"))


def explode_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of each recorded line."""
    return P.explode_tokens(read_table(spark, folder, "untimed_lines", ["src", "seq", "line"]))


def dedupe_replayed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One delivery per (src, seq): the earliest arrival, then the smallest line."""
    first = F.min(F.struct("arrived", "line")).alias("_d")
    return (read_table(spark, folder, "wire_lines", ["src", "seq", "line", "arrived"])
            .groupBy("src", "seq").agg(first)
            .select("src", "seq", F.col("_d.line").alias("line"), F.col("_d.arrived").alias("arrived")))


def clock_jump_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture, lines stamped earlier than the line before them."""
    return R.clock_jumps(wire_lines(spark, folder))


def reject_reasons_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per capture and reason."""
    return (P.rejected_lines(wire_lines(spark, folder))
            .groupBy("src", "reason").agg(F.count(F.lit(1)).alias("n")))


def _good_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_readings(wire_lines(spark, folder).distinct())


def reconcile_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: good lines received, readings stored, readings lost to overwrites."""
    return R.received_per_key(_good_without_repeats(spark, folder))


def burst_loss_by_sensor_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: good lines received, stored and overwritten."""
    good = _good_without_repeats(spark, folder).withColumn("day", F.to_date("time"))
    return R.received_per_key(good, ("day",)).select("name", "day", "received", "stored", "overwritten")


def top_sensors_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sensors with the most good lines received."""
    received = R.received_per_key(_good_without_repeats(spark, folder)).select("name", "received")
    return R.top_by(received, "received", 10)


def name_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors whose name arrives in several spellings."""
    return R.name_variants(good_readings(spark, folder))


def approx_distinct_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """An estimate of the number of distinct sensors sending good lines (HyperLogLog++)."""
    return good_readings(spark, folder).agg(
        F.approx_count_distinct("name", rsd=0.01).cast("long").alias("n_sensors"))


def approx_top_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors sending at least 1% of all good lines, with their line counts.

    Per-name counting is a map-side-combined aggregate whose output has one
    row per sensor, so the counts are exact at the cost of a sketch; the
    threshold comes from the same counts.
    """
    # One row per sensor, computed once for both the total and the filter.
    counts = good_readings(spark, folder).groupBy("name").agg(F.count(F.lit(1)).alias("n_est")).checkpoint()
    total = counts.agg(F.sum("n_est")).scalar()
    return counts.filter(F.col("n_est") >= F.lit(0.01) * total)


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture with repeated deliveries: positions delivered more than once, the extra
    deliveries, and positions whose deliveries differ in line or arrival."""
    per_position = (read_table(spark, folder, "wire_lines", ["src", "seq", "line", "arrived"])
                    .groupBy("src", "seq")
                    .agg(F.count(F.lit(1)).alias("_n"),
                         F.count_distinct("line", "arrived").alias("_variants")))
    return (per_position.filter(F.col("_n") > 1)
            .groupBy("src")
            .agg(F.count(F.lit(1)).alias("n_positions"),
                 F.sum(F.col("_n") - 1).alias("n_extra"),
                 F.count(F.when(F.col("_variants") > 1, 1)).alias("n_differing")))


def file_ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per recorded file: lines, good lines and rejects by reason; empty files get zeros."""
    judged = P.judge_lines(read_table(spark, folder, "untimed_lines", ["src", "line"]))
    per_file = judged.groupBy("src").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("ok"), 1)).alias("n_good"),
        F.count(F.when(F.col("reason") == MISSING_VALUE, 1)).alias("n_missing_value"),
        F.count(F.when(F.col("reason") == BAD_NUMBER, 1)).alias("n_bad_number"))
    files = read_table(spark, folder, "line_files", ["src", "modified_at"])
    counts = ["n_lines", "n_good", "n_missing_value", "n_bad_number"]
    return (files.join(per_file, "src", "left")
                 .select("src", "modified_at", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                 for c in counts]))


# -- DuckDB statements of the results above, compared with the jobs in tests --


LINE_FIELDS_SQL = """
SELECT src, seq, split_part(line, ',', 1) AS field0,
       CASE WHEN strpos(line, ',') > 0 THEN split_part(line, ',', 2) END AS field1,
       CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields
FROM wire_lines"""

VALIDATE_LINES_SQL = f"""WITH {judged_lines_cte()}
SELECT src, seq, line, arrived, reason IS NULL AS ok, reason FROM judged"""

PARSE_READINGS_SQL = f"""WITH {good_lines_cte()}
SELECT name, time, value, src, seq FROM good"""

QUARANTINE_BAD_LINES_SQL = f"""WITH {judged_lines_cte()}
SELECT line, arrived, src, seq, reason FROM judged WHERE reason IS NOT NULL"""

FLOAT32_VALUE_SQL = f"""WITH {judged_lines_cte(columns="line", timed=False)}
SELECT DISTINCT split_part(line, ',', 2) AS text, value
FROM judged WHERE strpos(line, ',') > 0"""

ARRIVAL_TIME_SQL = """
SELECT src, seq, arrived, date_trunc('millisecond', arrived) AS time FROM wire_lines"""

EXPLODE_TOKENS_SQL = """
WITH t AS (
  SELECT src, seq,
         CASE WHEN rtrim(line, ',') = '' AND line <> '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ','), ',') END AS toks
  FROM untimed_lines)
SELECT src, seq, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM t"""

DEDUPE_REPLAYED_DELIVERIES_SQL = """
SELECT src, seq, line, arrived FROM (
  SELECT *, row_number() OVER (PARTITION BY src, seq ORDER BY arrived, line) AS rn FROM wire_lines)
WHERE rn = 1"""

CLOCK_JUMP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT line, arrived, src, seq FROM wire_lines),
p AS (SELECT src, seq, lag(max(arrived)) OVER (PARTITION BY src ORDER BY seq) AS prev FROM d GROUP BY src, seq)
SELECT d.src, count(*) AS n_lines, count(*) FILTER (WHERE arrived < prev) AS n_back,
       max(CASE WHEN arrived < prev THEN (epoch_us(prev) - epoch_us(arrived)) // 1000 END) AS max_back_ms
FROM d JOIN p ON d.src = p.src AND d.seq = p.seq GROUP BY d.src HAVING count(*) FILTER (WHERE arrived < prev) > 0"""

REJECT_REASONS_BY_SOURCE_SQL = f"""WITH {judged_lines_cte()}
SELECT src, reason, count(*) AS n FROM judged WHERE reason IS NOT NULL GROUP BY src, reason"""

_DISTINCT_GOOD = "dedup AS (SELECT DISTINCT line, arrived, src, seq FROM wire_lines),\n" + good_lines_cte("dedup")

RECONCILE_INGEST_SQL = f"""WITH {_DISTINCT_GOOD}
SELECT name, count(*) AS received, count(DISTINCT time) AS stored,
       count(*) - count(DISTINCT time) AS overwritten
FROM good GROUP BY name"""

BURST_LOSS_BY_SENSOR_DAY_SQL = f"""WITH {_DISTINCT_GOOD}
SELECT name, CAST(time AS DATE) AS day, count(*) AS received, count(DISTINCT time) AS stored,
       count(*) - count(DISTINCT time) AS overwritten
FROM good GROUP BY name, CAST(time AS DATE)"""

TOP_SENSORS_BY_LINES_SQL = f"""WITH {_DISTINCT_GOOD},
r AS (SELECT name, count(*) AS received FROM good GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY received DESC, name) AS INTEGER) AS rank, name, received
FROM r ORDER BY received DESC, name LIMIT 10"""

WHITE_SPACE_SQL = " || ".join(f"chr({c})" for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004,
    0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))

NAME_VARIANT_REPORT_SQL = f"""WITH {good_lines_cte()},
c AS (SELECT name, count(*) AS n FROM good GROUP BY name),
n AS (SELECT name, n, lower(trim(nfc_normalize(name), {WHITE_SPACE_SQL})) AS norm_name FROM c)
SELECT norm_name, list(name ORDER BY name) AS spellings, CAST(sum(n) AS BIGINT) AS n_lines
FROM n GROUP BY norm_name HAVING count(*) >= 2"""

APPROX_TOP_SENSORS_SQL = f"""WITH {good_lines_cte()}
SELECT name, count(*) AS n_est FROM good GROUP BY name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM good)"""

FILE_INGEST_REPORT_SQL = f"""WITH {judged_lines_cte("untimed_lines", "src, seq, line", timed=False)}
SELECT f.src, f.modified_at, count(j.line) AS n_lines,
       count(j.line) FILTER (WHERE j.reason IS NULL) AS n_good,
       count(j.line) FILTER (WHERE j.reason = 'missing_value') AS n_missing_value,
       count(j.line) FILTER (WHERE j.reason = 'bad_number') AS n_bad_number
FROM line_files f LEFT JOIN judged j ON f.src = j.src GROUP BY f.src, f.modified_at"""

REDELIVERY_REPORT_SQL = """
WITH p AS (SELECT src, seq, count(*) AS n, count(DISTINCT (line, arrived)) AS variants
           FROM wire_lines GROUP BY src, seq)
SELECT src, count(*) AS n_positions, CAST(sum(n - 1) AS BIGINT) AS n_extra,
       count(*) FILTER (WHERE variants > 1) AS n_differing
FROM p WHERE n > 1 GROUP BY src"""
