"""Importance resampling of documents towards a target.

Two generative models over hashed word n-grams are estimated, one from target texts and one from all
raw texts.  A document's log importance weight is its log-likelihood ratio under the two; adding Gumbel
noise and keeping the largest keys draws a sample without replacement in proportion to the weights.

The number of hash buckets follows the amount of raw text, so that an n-gram shares its weight with about
as many others in a large corpus as in a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import filter_by_keys, map_batches, map_partitions, sized, stored
from sensorflow.llm.words import Words, text_blocks
from sensorflow.operators.scans import global_positions
from sensorflow.session import checkpoint_root
from sensorflow.sources.tables import read_table

# Raw text to a bucket, which holds some hundred n-grams: with many more, unlike n-grams share a weight;
# with a few, the model only knows the target texts themselves again.
BUCKET_BYTES = 2048
LEAST_BUCKETS = 10_000
NGRAMS = (1, 2)
SHARE = 0.8
# Weights are added up as whole multiples of 1 / UNIT, so their sum does not depend on the order.
UNIT = 1 << 30
BATCH_ROWS = 1 << 20
# Text to a task that counts n-grams, where there is more than the tasks that can run at a time take.
COUNTED_BYTES = 1 << 30


def bucket_count(texts: DataFrame) -> int:
    """How many buckets the n-grams of all of ``text`` are hashed to."""
    size = texts.agg(F.sum(F.octet_length("text")).alias("size")).first()["size"] or 0
    return max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))


def _buckets(words: Words, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket, and position of the first word, of every n-gram."""
    grams, at = map(np.concatenate, zip(*(words.grams(n) for n in NGRAMS)))
    return (grams % np.uint64(buckets)).astype(np.int64), at


def ngram_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket, n``: how often the n-grams of each bucket occur in all of ``text``.

    A task passes on each bucket once, and there are few tasks, each of many file splits: with a task per split,
    both the tasks and the buckets of each would grow with the text.  A task holds 8 bytes a bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in text_blocks(batch.column(0), punctuation=True):
                np.add.at(total, _buckets(words, buckets)[0], 1)
        found = np.flatnonzero(total)
        for at in range(0, len(found), BATCH_ROWS):
            part = found[at:at + BATCH_ROWS]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["bucket", "n"])

    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, buckets * BUCKET_BYTES // COUNTED_BYTES)
    return (map_partitions(texts.select("text").coalesce(tasks), count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def text_ngrams(docs: DataFrame, buckets: int) -> DataFrame:
    """``row, doc_id, bucket, n``: how often the n-grams of each bucket occur in each row's text.

    A text without n-grams has one row, of a negative bucket.
    """
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in text_blocks(batch.column(2), punctuation=True):
            found, at = _buckets(words, buckets)
            keys, n = np.unique(words.text_of()[at] * buckets + found, return_counts=True)
            text, bucket = np.divmod(keys, buckets)
            blank = np.flatnonzero(np.diff(words.bounds) == 0)
            of = pa.array(np.concatenate([text, blank]) + words.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(of), batch.column(1).take(of), pa.array(np.concatenate([bucket, -1 - blank])),
                 pa.array(np.concatenate([n, np.zeros(len(blank), np.int64)]))], names=["row", "doc_id", "bucket", "n"])

    return map_batches(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"),
                       count, "row long, doc_id long, bucket long, n long")


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, log_weight`` of every row of ``docs``; a null or empty text has the weight 0."""
    buckets = bucket_count(docs)
    none = F.lit(0).cast("long")
    counts = stored(ngram_counts(docs, buckets).select("bucket", F.col("n").alias("raw"), none.alias("wanted"))
                    .unionByName(ngram_counts(target, buckets).select("bucket", none.alias("raw"), F.col("n").alias("wanted")))
                    .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted")), "ngram-counts")
    total = counts.agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted")).first()
    ratio = (F.log((F.col("wanted") + 1) / F.lit(float((total["wanted"] or 0) + buckets)))
             - F.log((F.col("raw") + 1) / F.lit(float((total["raw"] or 0) + buckets))))
    ratios = sized(counts).select("bucket", F.round(ratio * UNIT).cast("long").alias("ratio"))
    weight = F.sum(F.col("n") * F.coalesce("ratio", none)) / F.lit(float(UNIT))
    return (text_ngrams(docs, buckets).join(ratios, "bucket", "left").groupBy("row", "doc_id")
            .agg(weight.alias("log_weight")).select("doc_id", "log_weight"))


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE, seed: int = 0) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` (``doc_id``, ``text``) towards the texts of ``target``.

    Returns the drawn rows: ``doc_id, log_weight, key, place``, where ``place`` is 1 for the largest key.
    The noise depends on seed, ``doc_id`` and weight, so repeated rows are drawn or left together, but for
    ties at the cut.  Without target texts all words weigh about the same.  No rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    uniform = (F.xxhash64(F.lit(seed), "doc_id", "log_weight") / F.lit(2.0**64) + 0.5).cast("double")
    noise = -F.log(-F.log(F.greatest(F.least(uniform, F.lit(1 - 1e-15)), F.lit(1e-300))))
    keyed = stored(importance_weights(docs, target).withColumn("key", F.col("log_weight") + noise)
                   .withColumn("_down", -F.col("key")), "importance-keys")
    drawn = int(round(share * keyed.count()))
    return (global_positions(keyed, ["_down", "doc_id"], out="place").filter(F.col("place") <= drawn)
            .select("doc_id", "log_weight", "key", "place"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Four fifths of all documents, drawn towards those labelled as of good quality."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    good = stored(read_table(spark, folder, "labels", ["doc_id", "quality"]).filter("quality = 1")
                  .select("doc_id").distinct(), "good-labels")
    return resample(docs, filter_by_keys(docs, good, {"doc_id": F.col("doc_id")}, keep=True))
