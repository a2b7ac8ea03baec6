"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of documents is reduced to one row per
distinct text, joined with the index by a sort-merge anti-join (the index side is read in its buckets,
without a shuffle), and the texts not seen before are appended.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import filter_by_keys, fresh_name, stored
from sensorflow.session import work_dir
from sensorflow.sources.tables import read_table

BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with A-Z in lower case; a null text counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowered.cast("binary"), 256))


class DigestIndex:
    """The digests of all texts added so far, each with the document that stays for it.

    ``name`` is the table's catalog name and ``location`` its folder; opening an index again with the
    same location and bucket count continues it.
    """

    def __init__(self, spark: SparkSession, name: str, location: str, buckets: int = BUCKETS):
        self.spark, self.name, self.location, self.buckets = spark, name, location, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, group_size BIGINT, "
                  f"batch STRING) USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
                  f"LOCATION '{location}'")

    def add(self, docs: DataFrame) -> DataFrame:
        """Judge the documents (columns ``doc_id`` and ``text``) and index their new texts.

        Returns one row per document: ``doc_id, keep_id, group_size, kept, text_sha256, n_rows``.
        Of equal texts the largest ``doc_id`` of the batch that brought the text first stays, and
        ``group_size`` counts that batch's documents.  Null and empty texts are equal.  A row repeated
        with the same ``doc_id`` and text is one document (``n_rows`` says how often it came); one
        ``doc_id`` with two texts is two documents.  A null ``doc_id`` stays only if all of its group
        are null.  Other columns are ignored; no rows give no rows.
        """
        batch = uuid.uuid4().hex
        rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"))
                      .groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("n_rows")), "digests")
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        new = groups.join(self.spark.table(self.name).select("digest").hint("merge"), "digest", "left_anti")
        # One task per bucket writes one file per bucket, sorted by digest.
        (new.withColumn("batch", F.lit(batch)).repartition(self.buckets, "digest")
            .write.insertInto(self.name))
        # Read as plain files, both sides of this join are shuffled, so adaptive execution can split
        # the partition of a text that a large part of all documents share.
        index = self.spark.read.schema(self.spark.table(self.name).schema).parquet(self.location)
        return rows.join(index, "digest").select(
            "doc_id", "keep_id", "group_size",
            ((F.col("batch") == batch) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"), "n_rows")


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new folder of the shared work area."""
    location = work_dir(spark, "digest-index")
    return DigestIndex(spark, f"text_digests_{location.rpartition('-')[2]}", location)


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns; a repeated row stays once."""
    verdicts = stored(index.add(docs).select("doc_id", F.unhex("text_sha256").alias("digest"), "kept", "n_rows"),
                      "verdicts")
    key = {"doc_id": F.col("doc_id"), "digest": text_digest(F.col("text"))}
    left = filter_by_keys(docs, verdicts.filter(~F.col("kept")).select(*key), key, keep=False)
    repeated = verdicts.filter(F.col("kept") & (F.col("n_rows") > 1)).select(*key)
    if repeated.isEmpty():
        return left
    digest = fresh_name(docs, "_digest")
    once = filter_by_keys(left, repeated, key, keep=True).withColumn(digest, key["digest"])
    return (filter_by_keys(left, repeated, key, keep=False)
            .unionByName(once.dropDuplicates(["doc_id", digest]).drop(digest)))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, judged against an empty index."""
    return new_index(spark).add(read_table(spark, folder, "documents", ["doc_id", "text"])).drop("n_rows")


EXACT_DUPLICATES_SQL = """
WITH t AS (SELECT DISTINCT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER g AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
