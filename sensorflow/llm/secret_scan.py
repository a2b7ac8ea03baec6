"""Secret scanning with a ledger of what has been scanned.

A text is addressed by its SHA-256, so a text that many paths or versions share is one blob.  The
ledger keeps the findings of every (blob, rule version) pair; a scan reads only texts whose pair is
missing, appends their findings, and joins all findings back to the documents that hold the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow import fsutil
from sensorflow.llm.tables import filter_by_keys, map_batches, stored
from sensorflow.session import work_dir
from sensorflow.sources.tables import read_table

# Kind, pattern, and the group whose length must reach the minimum.  Matches are leftmost and do not
# overlap within a kind; an assignment of too short a value is dropped only afterwards, so it still uses
# up its characters.
RULES = (
    ("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")
RULE_VERSION = "2026-03"
IGNORE_CASE = ("assign",)

FINDINGS = "blob binary, version string, spans array<struct<kind:string,start:int,end:int>>"


def find_spans(text: str, rules=RULES) -> list[tuple[str, int, int]]:
    """Spans of secrets in code points (end exclusive), by start and then in the order of the rules."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(rules):
        flags = re.ASCII | (re.IGNORECASE if kind in IGNORE_CASE else 0)
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text, flags)
                  if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


class SecretLedger:
    """Findings of every scanned (blob, rule version) pair, in the folder ``location``."""

    def __init__(self, spark: SparkSession, location: str, rules=RULES, version: str = RULE_VERSION):
        self.spark, self.location, self.rules, self.version = spark, location, rules, version

    def findings(self) -> DataFrame:
        if not fsutil.exists(self.spark, self.location):
            return self.spark.createDataFrame([], FINDINGS)
        return self.spark.read.schema(FINDINGS).parquet(self.location)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Scan the texts of ``docs`` (``doc_id``, ``text``) not yet scanned under this rule version.

        Returns ``doc_id, blob, spans`` for every row.  Null texts are empty and have no findings;
        repeated rows and shared texts are scanned once and reported for each row; other columns are
        ignored; no rows give no rows.
        """
        blob = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
        rows = stored(docs.select("doc_id", blob.alias("blob")), "blobs")
        done = self.findings().filter(F.col("version") == self.version).select("blob")
        # One document stands for each unseen blob; rows that hold the same blob again are skipped.
        unseen = rows.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(done, "blob", "left_anti")
        skipped = stored(rows.join(unseen.withColumn("first", F.lit(True)).withColumnRenamed("doc_id", "first_id"), "blob", "left")
                         .filter(F.col("first").isNull() | ~F.col("doc_id").eqNullSafe(F.col("first_id")))
                         .select("doc_id", "blob").distinct(), "skipped-blobs")
        texts = filter_by_keys(docs.select("doc_id", "text"), skipped,
                               {"doc_id": F.col("doc_id"), "blob": blob}, keep=False)
        rules, version = self.rules, self.version

        def scan_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t or "", rules)]
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(spans)),
                 pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))],
                names=["blob", "version", "spans"])

        map_batches(texts.select(blob.alias("blob"), "text"), scan_batch, FINDINGS).write.mode("append").parquet(self.location)
        known = self.findings().filter(F.col("version") == self.version).select("blob", "spans")
        # Rows repeated with one doc_id and text were scanned as often as they came.
        return rows.join(known.dropDuplicates(["blob"]), "blob").select("doc_id", "blob", "spans")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    found = SecretLedger(spark, work_dir(spark, "secret-ledger")).scan(
        read_table(spark, folder, "documents", ["doc_id", "text"]))
    kinds = ", ".join(f"'{k}'" for k in BASE_KINDS)
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    return found.withColumn("base", F.expr(f"filter(spans, s -> s.kind IN ({kinds}))")).select(
        "doc_id", *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.expr(listed.format("base")).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))
