"""Session construction and the shared work folder used for lineage cuts and tables."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every session of this package relies on: UTC times (millisecond
# stamps and day boundaries are UTC), adaptive execution for runtime
# re-planning (partition coalescing, skew-join splitting, broadcast decisions
# taken on measured sizes), Arrow for the few pandas helpers, and the RocksDB
# state store for streaming aggregations, whose state (one entry per sensor or
# window) then lives on executor disks rather than in the JVM heap, with only
# changes written to the checkpoint per batch.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Per-sensor tables (bounds, levels, carries) joined back to the readings are
    # broadcast when their measured size at run time is under this, so the readings
    # are not shuffled for the join; larger ones keep a shuffle join with skew splitting.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "sensorflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session configured for this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


# Settings that a session built elsewhere gets as well, unless it has its own.
STATE_STORE_SETTINGS = (
    "spark.sql.streaming.stateStore.providerClass",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
)


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Set what jobs rely on in any session: UTC times, and the RocksDB state store where none is chosen.

    A stream that goes on from a checkpoint keeps the state store it was started with.
    """
    spark.conf.set("spark.sql.session.timeZone", SESSION_DEFAULTS["spark.sql.session.timeZone"])
    if spark.conf.get(STATE_STORE_SETTINGS[0], None) is None:
        for key in STATE_STORE_SETTINGS:
            spark.conf.set(key, SESSION_DEFAULTS[key])


# With this, a task that writes to several folders keeps a file open in each, instead of first
# sorting all its rows by folder, which takes memory in proportion to them.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Have ``values`` in the session for a while; its own settings return afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    taken and registered as the session's checkpoint folder.  On a cluster the
    setting is required, because executors must all see the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="sensorflow-")
        log.warning("spark.checkpoint.dir is unset; using %s on this local session", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/sensorflow/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The pandas helpers run in Python workers on the executors, which import
    this package by name.  The package is zipped once per application into
    the checkpoint root and added with ``addPyFile``, which Spark distributes
    to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import importlib.util
    import os
    import zipfile

    if importlib.util.find_spec("sensorflow") is None:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = work_dir(spark, "pyfiles")
    local = target if "://" not in target and not target.startswith("file:") else None
    if local is None:
        local = tempfile.mkdtemp(prefix="sensorflow-pyfiles-")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "sensorflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


# Bytes of input (compressed Parquet) per partition of a repartition whose tasks
# sort or collect their rows; decoded, these take some times as much memory.
TARGET_PARTITION_BYTES = 16 * 1024 * 1024


def input_bytes(df) -> int:
    """Bytes of the files that ``df`` is read from, by Spark's own statistics of the plan's inputs."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    # Spark gives inputs of unknown size an enormous one.
    return sum(s for s in sizes if s < 1 << 60)


def partitions_for(df, target_bytes: int | None = None) -> int:
    """Partitions for repartitioning ``df`` so each holds about ``target_bytes`` of its input
    (by default ``TARGET_PARTITION_BYTES``).

    Sized from Spark's own statistics of the plan's inputs (an upper bound of what it holds after
    filters), never below the session's shuffle partitions; adaptive execution
    may still merge small ones.
    """
    floor = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(floor, -(-input_bytes(df) // (target_bytes or TARGET_PARTITION_BYTES)))
