"""Compression of vectors to short codes by product quantization.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in the codebook of
its position.  The codebooks are trained by Lloyd's rounds over resident members: the parts lie in files
dealt out by position, entry and salt, whose tasks own those entries.  A round judges every part where it
lies.  Parts that keep their entry stay in place, only those that change it are shuffled to their new owner,
and then each owner sums up its members, so that only sums travel for the new codebooks.

All arithmetic is in whole numbers, so the result does not depend on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import map_batches, sized, stored
from sensorflow.session import work_dir
from sensorflow.sources.tables import read_table

POSITIONS, ENTRIES, ROUNDS = 16, 64, 2
UNITS = 256                 # whole numbers to 1.0
LARGEST = 1 << 26           # components beyond this many units count as this many
# Salts follow the number of vectors, so that an entry which takes all parts of a position has several owners.
MEMBERS_OF_OWNER = 4096
MEMBER = "position int, entry int, salt int, part array<int>"


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``components``, their vector in whole units rounded down.

    Rows whose vector is null or empty, or holds null, NaN or infinite components, are left out, and so are
    vectors of another length than the one with the smallest ``vec_id``.
    """
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    units = F.transform(vector, lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * UNITS), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    kept = stored(rows.filter(F.size(vector) > 0).filter(~odd).withColumn("components", units), "whole-vectors")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "components").select(F.size("components")).first()
    return kept.filter(F.size("components") == (first[0] if first else 0))


def first_codebooks(vectors: DataFrame, positions: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ``vec_id``: an array of position, entry and component."""
    rows = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components").select("components").limit(entries).collect()
    found = np.array([r["components"] for r in rows], np.int64)
    if found.shape[1] % positions:
        raise ValueError(f"vectors of {found.shape[1]} components can't be cut into {positions} equal parts")
    return found.reshape(len(rows), positions, -1).transpose(1, 0, 2).copy()


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower one of equals, and its squared distance."""
    distance = np.zeros((len(parts), len(codebook)), np.int64)
    for k in range(codebook.shape[1]):
        distance += (parts[:, k, None] - codebook[None, :, k]) ** 2
    entry = distance.argmin(axis=1)
    return entry, distance[np.arange(len(parts)), entry]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _judge(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The members with their nearest entry, and ``moves`` if that is a new one."""
    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        position, entry = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
        parts, new = _matrix(batch.column(3), codebooks.shape[2]), np.zeros(len(entry), np.int32)
        for p in np.unique(position):
            of = np.flatnonzero(position == p)
            new[of] = nearest(parts[of], codebooks[p])[0]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(new), batch.column(2), batch.column(3),
                                          pa.array(new != entry)], names=["position", "entry", "salt", "part", "moves"])

    return map_batches(members, judge, f"{MEMBER}, moves boolean")


def reassign(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Give every member its nearest entry: those that keep theirs are written where they lie, and only the
    others are shuffled to their new owners."""
    spark, path = members.sparkSession, work_dir(members.sparkSession, "judged-parts")
    _judge(members, codebooks).write.partitionBy("moves").parquet(path)
    judged = spark.read.schema(f"{MEMBER}, moves boolean").parquet(path)
    moved = judged.filter("moves").drop("moves").repartition("position", "entry", "salt")
    return judged.filter("not moves").drop("moves").unionByName(stored(moved, "moved-parts"))


def update(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its members, rounded down; an entry without members stays.

    The result has one row per entry of the codebooks at most, whatever the number of members.
    """
    width, out = codebooks.shape[2], codebooks.copy()
    sums = [F.sum(F.get("part", F.lit(k)).cast("long")).alias(f"sum_{k}") for k in range(width)]
    for row in members.groupBy("position", "entry").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        out[row["position"], row["entry"]] = [row[f"sum_{k}"] // row["n"] for k in range(width)]
    return out


def train_codebooks(vectors: DataFrame, positions: int = POSITIONS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the ``components`` of ``vectors``, as an array of position, entry and component."""
    codebooks = first_codebooks(vectors, positions, entries)
    width, salts = codebooks.shape[2], -(-vectors.count() // MEMBERS_OF_OWNER)
    cut = F.array(*[F.slice("components", 1 + p * width, width) for p in range(positions)])
    members = vectors.select(
        F.pmod(F.xxhash64("vec_id", "components"), F.lit(salts)).cast("int").alias("salt"),
        F.posexplode(cut).alias("position", "part")).select("position", F.lit(-1).alias("entry"), "salt", "part")
    for _ in range(rounds):
        members = reassign(members, codebooks)
        codebooks = update(members, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, carry: Sequence[str] = ("vec_id",)) -> DataFrame:
    """Columns ``carry``, ``code`` (two hex digits per part) and ``error``, the sum of squared distances."""
    positions, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError(f"two hex digits hold 256 entries, not {entries}")

    def code(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = _matrix(batch.column(len(carry)), positions * width).reshape(-1, positions, width)
        codes, error = np.zeros((len(parts), positions), np.uint8), np.zeros(len(parts), np.int64)
        for p in range(positions):
            codes[:, p], distance = nearest(parts[:, p], codebooks[p])
            error += distance
        yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], pa.array([c.tobytes().hex() for c in codes]),
                                          pa.array(error)], names=[*carry, "code", "error"])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*carry).schema]
    return map_batches(vectors.select(*carry, "components"), code, ", ".join([*kept, "code string", "error long"]))


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 (hex) of all components as decimal text joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(rows: DataFrame, positions: int = POSITIONS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> DataFrame:
    """Train codebooks on ``rows`` (``vec_id``, ``embedding``, ``label``) and encode every vector.

    Returns ``vec_id, code, error``, the ``label_error`` (the error of all vectors of the same label, null
    labels together) and ``codebooks_sha256``.  :func:`whole_vectors` says which rows are left out.  Repeated
    rows and repeated ids are vectors like any other; null ids come last when the codebooks are begun.  With
    fewer vectors than entries the codebooks are shorter.  Other columns are ignored; no usable rows give none.
    """
    vectors = whole_vectors(rows.select("vec_id", "label", "embedding")).drop("embedding")
    if vectors.isEmpty():
        kind = rows.schema["vec_id"].dataType.simpleString()
        return rows.sparkSession.createDataFrame(
            [], f"vec_id {kind}, code string, error long, label_error long, codebooks_sha256 string")
    codebooks = train_codebooks(vectors, positions, entries, rounds)
    codes = stored(encode(vectors, codebooks, ("vec_id", "label")), "vector-codes")
    totals = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    same: Column = F.col("label").eqNullSafe(F.col("of"))
    return codes.join(sized(totals), same).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as a code of 16 bytes."""
    return compress_vectors(read_table(spark, folder, "embeddings", ["vec_id", "embedding", "label"]))
