"""Importance resampling of documents towards the n-grams of target texts.

The texts of a batch are joined with a separator between them, so that one pass of a pattern finds all
words of all texts.  Where a text begins is looked up for each word, and n-grams that reach into the next
text are masked out before the rest is counted.  Counting takes the sizes of hashed buckets over all
documents and all target texts; scoring gives each document the mean gain of its n-grams' buckets, plus
Gumbel noise from its id, and the highest scores are drawn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import map_batches, stored
from sensorflow.operators.scans import global_positions
from sensorflow.session import checkpoint_root
from sensorflow.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1                  # words in the longest n-gram
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
# Digits, letters and all bytes of non-ASCII characters; texts are lower-cased first.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
BLOCK_BYTES = 4 << 20
BLOCK_WORDS = 1 << 20


def joined_texts(texts: pa.Array) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """The number of the first text, several texts joined in lower case (A-Z only), and where each begins.

    A text longer than a block comes alone; null counts as empty.
    """
    size, first = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while first < len(texts):
        before = size[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(size, before + BLOCK_BYTES, "right")))
        block = [t or b"" for t in texts.slice(first, end - first).cast(pa.binary()).to_pylist()]
        starts = np.cumsum([0] + [len(t) + len(SEPARATOR) for t in block[:-1]])
        yield first, SEPARATOR.join(block).lower(), starts
        first = end


def text_features(data: bytes, starts: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The n-grams of joined texts, a limited number of words at a time: their length, text number and CRC-32.

    An n-gram is its words joined by one space; ``longest`` is the greatest number of words.
    """
    matches, carried = WORD.finditer(data), []
    while found := list(islice(matches, BLOCK_WORDS)):
        found = carried + found
        text = np.searchsorted(starts, np.array([m.start() for m in found]), "right") - 1
        words = [m.group() for m in found]
        hashes = list(map(crc32, words))
        for n in range(1, longest + 1):
            if n > 1:
                hashes = [crc32(w, crc32(b" ", h)) for w, h in zip(words[n - 1:], hashes)]
            if len(hashes) > 0:
                # What ended before this block was counted there; what spans two texts is no n-gram.
                whole = text[:len(hashes)] == text[n - 1:]
                whole[:max(0, len(carried) - n + 1)] = False
                yield n, text[:len(hashes)][whole], np.array(hashes, np.int64)[whole]
        carried = found[max(0, len(found) - longest + 1):]


def bucket_sizes(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many n-grams of all of ``text`` fall into each bucket."""
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, data, starts in joined_texts(batch.column(0)):
            for _, _, hashes in text_features(data, starts, longest):
                total += np.bincount(hashes % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    sizes = np.zeros(buckets, np.int64)
    # One row per bucket, whatever the size of the corpus.
    for row in map_batches(texts.select("text"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sizes[row["bucket"]] = row["n"]
    return sizes


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the corpus: thousandths of the logarithm, rounded down."""
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def mean_gains(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row: the mean gain of its n-grams, rounded down, 0 without any."""
    buckets = len(gains)

    def weigh(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        for first, data, starts in joined_texts(batch.column(1)):
            block = slice(first, first + len(starts))
            for n, text, hashes in text_features(data, starts, longest):
                counts = np.bincount(text, minlength=len(starts))
                features[block] += counts
                words[block] += counts * (n == 1)
                # Sums of whole numbers stay exact as doubles up to 2**53.
                total[block] += np.bincount(text, gains[hashes % buckets], len(starts)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, total // np.maximum(features, 1)))],
                                         names=["doc_id", "n_words", "n_features", "weight"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), weigh,
                       "doc_id long, n_words long, n_features long, weight long")


def draw_towards(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                 seed: int = SEED, buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) against ``target`` (``text``) and draw the best.

    Returns ``doc_id, n_features, weight, score, rank`` for every row.  Of the rows with ``least_words`` words
    or more, ``percent`` in a hundred (rounded down) are drawn and ranked from 1; the others have a null rank.
    Null and empty texts have no n-grams and the weight 0.  Ties go to the smaller ``doc_id``; of repeated rows
    any may come first.  A null ``doc_id`` takes its noise from an empty id and comes before other ids of
    its score.  Texts are read whole, a limited number of words at a time.  Without target texts all buckets
    count as equally likely there.  Other columns are ignored; no rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_sizes(docs, buckets, longest), bucket_sizes(target, buckets, longest))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform))).cast("long")
    scored = stored(mean_gains(docs, gains, longest).withColumn("score", F.col("weight") + noise)
                    .withColumns({"_short": F.col("n_words") < least_words, "_down": -F.col("score")}), "target-scores")
    wanted = percent * scored.filter("not _short").count() // 100
    return global_positions(scored, ["_short", "_down", "doc_id"]).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("pos") <= wanted, F.col("pos")).alias("rank"))


def documents_near_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn towards the words of the benchmark texts."""
    return draw_towards(read_table(spark, folder, "documents", ["doc_id", "text"]),
                        read_table(spark, folder, "benchmark", ["text"]))
