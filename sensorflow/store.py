"""The keyed readings table.

A readings table has one row per ``(name, time)``.  Parquet tables have no
primary key and no ``MERGE``, so the table is kept in parts:

* a **base** with one row per key, the catalog table itself (``namespace.name``);
* an **append log** of batches, one Parquet partition ``run=R/batch_id=N`` per
  batch of a writer ``R`` (a stream, known by its checkpoint, or one bulk load), so
  writers never replace each other's batches.  A partition holds the batch's good
  readings (``kind=reading``) and its rejected lines, the **quarantine**
  (``kind=rejected``), judged and written in one pass;
* readings **withdrawn** from the table, which can come back;
* an **archive** of old readings, which the table no longer scans.

A small file, ``<root>/<namespace>/<name>/CURRENT``, names the parts: the table's
:class:`Version`.  Every change writes new folders first and then replaces this file
in one rename, so a job stopped at any step leaves the old table whole and may simply
be run again.  Folders of replaced versions are removed by :meth:`ReadingsTable.vacuum`
if this process made them, and listed for the operator otherwise.

Of several writes to a key the one of the latest ingest wins, and within an ingest the
greatest ``(src, seq, arrived, value)``, whatever its batch.  Every ingest has its own
number, the ``generation``.  A stream keeps its number when it resumes, unless another
ingest began in between.  The base keeps these columns, so a compaction changes no winner.

Reading a table without a log is a plain scan of its base.  A small log is broadcast: only
rows of its keys are compared, and the rest of the base is passed through without a shuffle.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorflow import fsutil
from sensorflow.functions.lines import arrival_time, float32_value, sensor_name, value_text
from sensorflow.functions.values import decimal_value
from sensorflow.operators.changes import in_batches
from sensorflow.operators.keyed import KEY, latest_rows, overlay, upsert, with_keys, without_keys
from sensorflow.operators.parse import judge_lines
from sensorflow.schemas import DECIMAL_TYPE, log_schema, quarantine_schema
from sensorflow.session import UNSORTED_WRITE, partitions_for, settings

TABLE_COMMENT = "sensorflow readings table"
READING = "reading"
REJECTED = "rejected"
STREAM_RUN = "stream-"
# The order in which writes of one key win.  ``written`` is the value as parsed; a decimal table
# converts it only for the winning rows.
WRITE_ORDER = ("generation", "src", "seq", "arrived", "written")
ORDER_COLUMNS = "generation BIGINT, src STRING, seq BIGINT, arrived TIMESTAMP, written DOUBLE"
# Where an archiving run puts a row.
LIVE, ARCHIVED, LATE = "live", "archived", "late"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class Version:
    """The folders a table consists of, and what its next writers must know."""

    base: str
    state: str                        # the log and the quarantine
    checkpoint: str
    generation: int = 0               # of the latest ingest
    writer: str = ""                  # the run that has this generation
    streams: tuple[str, ...] = ()     # streams whose batches are no longer in the log
    withdrawn: str | None = None
    returned: tuple[str, ...] = ()    # once withdrawn, back in the table
    archive: tuple[str, ...] = ()     # no key twice
    late: tuple[str, ...] = ()        # came when their time was archived already; may replace archived rows
    archived_before: int | None = None
    undone: tuple = ()                # first and last number of batches that merges of a log leave out

    def folders(self) -> set[str]:
        return {p for p in (self.base, self.state, self.checkpoint, self.withdrawn, *self.returned, *self.archive, *self.late) if p}


class IngestError(RuntimeError):
    """A bad line stopped an ingest running with ``on_error="fail"``."""

    def __init__(self, reason: str, line: str, src: str | None, seq: int | None):
        self.reason, self.line, self.src, self.seq = reason, line, src, seq
        super().__init__(f"bad line ({reason}) at {src}:{seq}: {line!r}")


class ReadingsTable:
    """A keyed readings table in the catalog, with its log, quarantine and checkpoint."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "sensordata",
                 name: str = "readings", decimal: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.name = name
        self.value_type = DECIMAL_TYPE if decimal else T.DoubleType()

    # -- catalog -----------------------------------------------------------
    @property
    def qualified(self) -> str:
        return f"`{self.namespace}`.`{self.name}`"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{self.name}")

    def ensure_namespace(self) -> None:
        location = f"{self.root}/{self.namespace}.db"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{location}'")

    def ensure(self, location: str | None = None) -> "ReadingsTable":
        """Create the namespace and the table if absent; an existing table is left untouched.

        ``location`` registers existing readings files as the table's base
        instead of a new, empty folder; they must hold no key twice.  A table known from an
        earlier run under the same root is registered again.
        """
        self.ensure_namespace()
        text = fsutil.read_text(self.spark, self._pointer)
        if text is None and self.exists():
            raise RuntimeError(f"{self.qualified} is not a readings table under {self.root}")
        if text is None:
            state = self._new_state_folder()
            self._commit(Version(location or fsutil.mkdirs(self.spark, f"{state}/base"), state, f"{state}/checkpoint"))
        else:
            self._register(self.version.base)
        return self

    def _register(self, base: str) -> None:
        """Make the catalog's table read ``base``."""
        if not self.exists():
            vtype = self.value_type.simpleString()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified} (name STRING, time TIMESTAMP, value {vtype}, {ORDER_COLUMNS}) "
                f"USING parquet LOCATION '{base}' COMMENT '{TABLE_COMMENT}'")
        elif self.location != base:
            self.spark.sql(f"ALTER TABLE {self.qualified} SET LOCATION '{base}'")
        self.spark.catalog.refreshTable(self.qualified)

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.namespace}/{self.name}"

    @property
    def _pointer(self) -> str:
        return f"{self.folder}/CURRENT"

    @property
    def version(self) -> Version:
        text = fsutil.read_text(self.spark, self._pointer)
        if text is None:
            raise RuntimeError(f"{self.qualified} is not a readings table under {self.root}")
        return Version(**{k: tuple(v) if isinstance(v, list) else v for k, v in json.loads(text).items()})

    def _commit(self, version: Version) -> None:
        """Make ``version`` the table, in one step.  The catalog follows; if this is cut short, the next
        ``ensure`` repairs it."""
        old = fsutil.read_text(self.spark, self._pointer)
        fsutil.replace_text(self.spark, self._pointer, json.dumps(asdict(version)))
        if old is None or json.loads(old)["base"] != version.base:
            self._register(version.base)

    def _new_folder(self, purpose: str) -> str:
        return fsutil.mkdirs(self.spark, f"{self.folder}/{purpose}-{uuid.uuid4().hex[:12]}")

    def _new_state_folder(self) -> str:
        """A new state folder with an empty log and quarantine."""
        state = self._new_folder("state")
        fsutil.mkdirs(self.spark, f"{state}/log")
        return state

    def reset(self) -> "ReadingsTable":
        """Drop the table with its files, log, quarantine, withdrawn readings and checkpoint, then create
        it empty.  The archive stays."""
        self.ensure()
        old = self.version
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified}")
        state = self._new_state_folder()
        self._commit(Version(fsutil.mkdirs(self.spark, f"{state}/base"), state, f"{state}/checkpoint",
                             archive=old.archive, late=old.late, archived_before=old.archived_before))
        for path in (old.base, old.state):
            fsutil.remove_made(self.spark, path)
        return self

    def vacuum(self) -> list[str]:
        """Remove the folders that replaced versions of the table have left, as far as this process made
        them, and return the others.  Frames read from those versions fail afterwards."""
        used, left = self.version.folders(), []
        for name in fsutil.child_names(self.spark, self.folder):
            path = f"{self.folder}/{name}"
            # Of what an archiving run has written, the archived part outlives the live one.
            parts = [f"{path}/{n}" for n in fsutil.child_names(self.spark, path) if n.startswith("place=")] if name.startswith("split-") else []
            left += parts or [path] * (not name.startswith(("CURRENT", ".CURRENT")))
        unused = [p for p in left if not any(u == p or u.startswith(p + "/") for u in used)]
        return [p for p in unused if not fsutil.remove_made(self.spark, p)]

    @property
    def state_path(self) -> str:
        return self.version.state

    @property
    def location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    @property
    def log_path(self) -> str:
        return f"{self.state_path}/log"

    @property
    def checkpoint_path(self) -> str:
        """The ingest stream's checkpoint: new with every reset, kept across compactions."""
        return self.version.checkpoint

    # -- reads ---------------------------------------------------------------
    def base(self) -> DataFrame:
        return self._rows(self.version.base).select("name", "time", "value")

    def _rows(self, *paths: str) -> DataFrame:
        """Rows of the table's own files, with the columns that decide between writes (null in files from elsewhere)."""
        columns = f"name STRING, time TIMESTAMP, value {self.value_type.simpleString()}, {ORDER_COLUMNS}"
        return self.spark.read.schema(columns).parquet(*paths) if paths else self.spark.createDataFrame([], columns)

    def _intake(self) -> DataFrame:
        schema = T.StructType(
            [f for f in log_schema(T.DoubleType()).fields if f.name != "batch_id"]
            + [T.StructField("generation", T.LongType()), T.StructField("run", T.StringType()), T.StructField("line", T.StringType()),
               T.StructField("reason", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("kind", T.StringType())])
        return self.spark.read.schema(schema).parquet(self.log_path)

    def log(self) -> DataFrame:
        """Every good reading written so far, with ``src, seq, arrived, batch_id``."""
        return (self._intake().filter(F.col("kind") == READING).withColumn("value", self._stored_value(F.col("value")))
                .select(*log_schema(self.value_type).names))

    def _stored_value(self, value: Column) -> Column:
        return decimal_value(value) if isinstance(self.value_type, T.DecimalType) else value

    def quarantine(self) -> DataFrame:
        """Every rejected line, with its reason and ``batch_id``."""
        rejected = self._intake().filter(F.col("kind") == REJECTED).select(*quarantine_schema().names)
        kept = self._kept_quarantine(self.state_path)
        if not fsutil.exists(self.spark, kept):
            return rejected
        return rejected.unionByName(self.spark.read.schema(quarantine_schema()).parquet(kept))

    @staticmethod
    def _kept_quarantine(state: str) -> str:
        """Where the lines rejected before the last compaction are."""
        return f"{state}/rejected"

    def batch_ids(self) -> list[int]:
        return sorted({int(n.split("=", 1)[1]) for run in self.runs()
                       for n in fsutil.child_names(self.spark, f"{self.log_path}/run={run}") if n.startswith("batch_id=")})

    def runs(self) -> list[str]:
        """The writers whose batches are in the log."""
        return [n.split("=", 1)[1] for n in fsutil.child_names(self.spark, self.log_path) if n.startswith("run=")]

    def streams(self) -> set[str]:
        """The streams that have written to the table since its last reset, before compactions too."""
        return {*self.version.streams, *(run for run in self.runs() if run.startswith(STREAM_RUN))}

    @staticmethod
    def stream_run(checkpoint: str) -> str:
        """The name under which a stream writes: the same whenever it resumes from ``checkpoint``."""
        return f"{STREAM_RUN}{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}"

    def readings(self) -> DataFrame:
        """The table as it stands: one row per key, the latest write winning."""
        return self._live().select("name", "time", "value")

    def withdrawn(self) -> DataFrame:
        """The readings taken out of the table by :meth:`withdraw`."""
        return self._set_aside().select("name", "time", "value")

    def archived(self) -> DataFrame:
        """The readings moved to the archive, one row per key."""
        version = self.version
        rows = self._rows(*version.archive)
        if version.late:
            rows = overlay(rows, self._rows(*version.late), (*WRITE_ORDER, "value"))
        return rows.select("name", "time", "value")

    def _newer(self) -> DataFrame | None:
        """What was written since the base, or None."""
        parts, version = [], self.version
        if self.runs():
            parts.append(self._intake().filter(F.col("kind") == READING).select(
                "name", "time", F.lit(None).cast(self.value_type).alias("value"), "generation", "src", "seq", "arrived",
                F.col("value").alias("written")))
        if version.returned:
            parts.append(self._rows(*version.returned))
        return parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0] if parts else None

    def _set_aside(self) -> DataFrame:
        withdrawn = self.version.withdrawn
        return self._rows(*[withdrawn] if withdrawn else [])

    def _converted(self, rows: DataFrame) -> DataFrame:
        """Rows of the log have their value as parsed only; give them the one the table stores."""
        parsed = F.col("value").isNull() & F.col("written").isNotNull()
        return rows.withColumn("value", F.when(parsed, self._stored_value(F.col("written"))).otherwise(F.col("value")))

    def _live(self) -> DataFrame:
        """The latest row per key, with its order columns, without withdrawn keys."""
        rows, newer = self._rows(self.version.base), self._newer()
        if newer is not None:
            order = (*WRITE_ORDER, "value")
            filled = any(not n.startswith(("_", ".")) for n in fsutil.child_names(self.spark, self.version.base))
            rows = self._converted(overlay(rows, newer, order) if filled else latest_rows(newer, order))
        return without_keys(rows, self._set_aside()) if self.version.withdrawn else rows

    # -- writes --------------------------------------------------------------
    def begin_ingest(self, run: str) -> int:
        """The generation under which ``run`` writes: a new one, unless the latest ingest is this run's own."""
        version = self.version
        if version.writer != run:
            version = replace(version, generation=version.generation + 1, writer=run)
            self._commit(version)
        return version.generation

    def write_batch(self, raw: DataFrame, batch_id: int, on_error: str = "quarantine",
                    run: str | None = None, generation: int | None = None) -> None:
        """Judge one batch of raw lines and write it to the log partition ``batch_id`` of the
        writer ``run`` (by default the stream with the table's own checkpoint):
        good readings under ``kind=reading``, bad lines with their reason under
        ``kind=rejected``.  Rewriting a batch replaces what an earlier attempt wrote.

        With ``on_error="fail"`` the batch is checked first and a bad line
        raises :class:`IngestError` before anything is written.
        """
        judged = judge_lines(raw)
        if on_error == "fail":
            first_bad = (judged.filter(~F.col("ok")).orderBy("src", "seq")
                         .select("reason", "line", "src", "seq").limit(1).collect())
            if first_bad:
                raise IngestError(*first_bad[0])
        value = float32_value(value_text("line"))
        run = run or self.stream_run(self.checkpoint_path)
        if generation is None:
            generation = self.begin_ingest(run)
        ok = F.col("ok")
        rows = judged.select(
            F.when(ok, sensor_name("line")).alias("name"),
            F.when(ok, arrival_time("arrived")).alias("time"),
            F.when(ok, value).alias("value"),
            "src", "seq", "arrived", F.lit(generation).cast("long").alias("generation"),
            F.when(~ok, F.col("line")).alias("line"),
            "reason",
            F.when(ok, F.lit(READING)).otherwise(F.lit(REJECTED)).alias("kind"))
        # Static overwrite: the whole batch folder is replaced, whatever an earlier attempt left.
        with settings(rows.sparkSession, UNSORTED_WRITE):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kind")
                 .parquet(f"{self.log_path}/run={run}/batch_id={batch_id}"))

    def next_batch_id(self) -> int:
        ids = self.batch_ids()
        return ids[-1] + 1 if ids else 0

    def write_clustered(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` so that each sensor's rows lie together in ascending time.

        Rows are range-partitioned on ``(name, time)`` and sorted within each
        file: a sensor's rows form one contiguous run across consecutive files,
        a very large sensor is split over several files instead of filling one
        bucket, and Parquet min/max statistics on ``name`` and ``time`` let a
        read of one sensor and period skip all other files and row groups.
        """
        (rows.repartitionByRange(partitions_for(rows), "name", "time").sortWithinPartitions("name", "time")
             .write.mode("overwrite").parquet(path))

    def set_base(self, path: str) -> None:
        """Point the table at the base in ``path``, also for processes that open it later."""
        self._commit(replace(self.version, base=path))

    def rebuild(self, rows: DataFrame, undone: tuple = ()) -> None:
        """Make ``rows`` (``name, time, value``, no key twice) the table's base, clustered.  From now on
        :meth:`merge_log` leaves out the batches in ``undone``, each a first and last number."""
        base = self._new_folder("base")
        self.write_clustered(rows.select(*KEY, "value"), base)
        version = self.version
        self._commit(replace(version, base=base, undone=(*version.undone, *undone)))

    def merge_log(self, log: DataFrame) -> None:
        """Merge readings logged elsewhere (with ``batch_id, src, seq``, the order of writing) into the table."""
        log = log.filter(~in_batches(self.version.undone))
        self.rebuild(upsert(self.readings(), log, ("batch_id", "src", "seq")))

    def _without_log(self) -> dict:
        """The fields of a version whose base holds all that the log held; the quarantine is kept."""
        state = self._new_state_folder()
        self.quarantine().write.parquet(self._kept_quarantine(state))
        return {"state": state, "returned": (), "streams": tuple(sorted(self.streams()))}

    def compact(self, clustered: bool = True) -> None:
        """Write the readings as they stand as the new base, and begin an empty log.

        Withdrawn readings leave the base and stay withdrawn.  The quarantine and the ingest
        checkpoint are kept, so a restarted ingest goes on where it stopped.  The version before
        stays for jobs that read it, until the next compaction.  Run it while no ingest writes to the table.
        """
        self.vacuum()
        base, rows = self._new_folder("base"), self._live()
        if clustered:
            self.write_clustered(rows, base)
        else:
            rows.write.mode("overwrite").parquet(base)
        self._commit(replace(self.version, base=base, **self._without_log()))

    def withdraw(self, keys: DataFrame) -> None:
        """Withdraw the readings whose ``name`` and ``time`` are in ``keys``, and no others.

        Readings withdrawn earlier whose key is no longer in ``keys`` return to the table.  Keys without a reading
        have no effect.  A later write to a withdrawn key stays hidden until the key is lifted and then
        competes with what was withdrawn.  Only readings of the keys are written; the base stays as it is.
        """
        version, newer, before = self.version, self._newer(), self._set_aside()
        rows = self._rows(version.base).unionByName(before)
        if newer is not None:
            rows = rows.unionByName(newer)
        found = self._converted(latest_rows(with_keys(rows, keys), (*WRITE_ORDER, "value")))
        aside, returned = self._new_folder("withdrawn"), version.returned
        found.write.mode("overwrite").parquet(aside)
        if version.withdrawn:
            back = self._new_folder("returned")
            without_keys(before, keys).write.mode("overwrite").parquet(back)
            returned = (*returned, back)
        self._commit(replace(version, withdrawn=aside, returned=returned))

    def archive_before(self, cutoff: dt.datetime) -> None:
        """Move the readings before ``cutoff`` (UTC, if it names no zone) to the archive, which keeps what it holds.

        The remaining readings become the table's new base, clustered, with an empty log: what is archived
        is not read again by later runs.  Readings that arrive late, for a time archived earlier, are
        kept apart in the archive and replace archived ones by the usual order.  Without readings
        before ``cutoff`` nothing is written.  Run it while no ingest writes to the table.
        """
        version, rows = self.version, self._live()
        micros = (cutoff.replace(tzinfo=cutoff.tzinfo or dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
        old = F.col("time") < F.timestamp_micros(F.lit(micros))
        if rows.filter(old).isEmpty():
            return
        place = F.when(~old, LIVE).otherwise(ARCHIVED)
        if version.archived_before is not None:
            place = F.when(F.unix_micros("time") < version.archived_before, LATE).otherwise(place)
        split = self._new_folder("split")
        for name in (LIVE, ARCHIVED, LATE):
            fsutil.mkdirs(self.spark, f"{split}/place={name}")
        (rows.withColumn("place", place).repartitionByRange(partitions_for(rows), *KEY).sortWithinPartitions("place", *KEY)
             .write.mode("append").partitionBy("place").parquet(split))
        late = [f"{split}/place={LATE}"] if fsutil.child_names(self.spark, f"{split}/place={LATE}") else []
        self._commit(replace(version, base=f"{split}/place={LIVE}", archive=(*version.archive, f"{split}/place={ARCHIVED}"),
                             late=(*version.late, *late),
                             archived_before=max(micros, version.archived_before or micros), **self._without_log()))
