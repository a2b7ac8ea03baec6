"""File-system helpers over the Hadoop FileSystem API, so paths work on any cluster store.

Folders are only ever removed if this process created them (see ``made``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_MADE: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents); a folder created here may later be removed by this process."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)
        _MADE.add(path.rstrip("/"))
    return path


def made(path: str) -> bool:
    """True when this process created ``path`` or a folder holding it."""
    path = path.rstrip("/")
    return any(path == m or path.startswith(m + "/") for m in _MADE)


def remove_made(spark: SparkSession, path: str) -> bool:
    """Remove ``path`` recursively if, and only if, this process created it."""
    if not path or not made(path):
        return False
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
    return True


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, or replace it in one rename: readers see the old or the new text, never a part."""
    new = f"{path.rpartition('/')[0]}/.{path.rpartition('/')[2]}-{uuid.uuid4().hex[:8]}"
    fs, p = _fs(spark, new)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(p.toUri(), spark._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(p), fs.makeQualified(hadoop.Path(path)), overwrite)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
