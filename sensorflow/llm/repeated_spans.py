"""Removing passages that occur earlier in the corpus.

Every sequence of ``WINDOW`` words is an edge of a de Bruijn graph of the corpus.  An edge that several
places share is a repetition, and the first of these places is its source.  Where consecutive words of a
document keep following one source, their edges form a path without branches; such a path is compacted
into one span with the coordinates of its source, and all but the source lose the span's words.

Most edges occur once.  They are told apart before any edge is shuffled: each window is marked by the
smallest hash among its ``MARK``-word sequences, equal windows have equal marks, and neighbouring windows
mostly share theirs, so only one row per seven words is counted.  Marks that repeat are put into a bitmap
of fixed size; a mark that is set there by chance costs work but changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.bitmaps import marked, present_hashes, repeated_hashes
from sensorflow.llm.tables import filter_by_keys, map_batches, stored
from sensorflow.llm.words import Words, mix, text_blocks
from sensorflow.sources.tables import read_table

WINDOW = 20
MARK = 8
LAST_ID = 2**63 - 1

RESULT = "doc_id long, n_words long, n_removed long, text string, kept_sha256 string"


def window_marks(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word, mark, and first word of the mark of every window."""
    edges, at = words.grams(WINDOW)
    if not len(edges):
        return edges, at, edges, at
    inner, first = words.grams(MARK)
    order = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    order[first] = inner
    marked = at + np.lib.stride_tricks.sliding_window_view(order, WINDOW - MARK + 1).argmin(1)[at]
    return edges, at, order[marked], marked


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"),
                       F.xxhash64("text").alias("digest"), "text")


def marks(texts: DataFrame) -> DataFrame:
    """The mark of every window, once for neighbouring windows that share it: ``hash``."""
    def collect(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in text_blocks(batch.column(0)):
            _, _, found, marked_at = window_marks(words)
            new = np.ones(len(found), bool)
            new[1:] = marked_at[1:] != marked_at[:-1]
            if new.any():
                yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64))], names=["hash"])

    return map_batches(texts.select("text"), collect, "hash long")


def candidate_edges(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """Windows whose mark repeats: ``edge, doc, digest, place``.

    ``place`` holds the first word in its upper half and an independent hash of the window in its lower.
    """
    held = texts.sparkSession.sparkContext.broadcast(bitmap)

    def emit(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in text_blocks(batch.column(2)):
            edges, at, found, _ = window_marks(words)
            likely = marked(held.value, found)
            edges, at = edges[likely], at[likely]
            if len(at):
                text = words.text_of()[at]
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes * np.uint64(3)))])
                check = mix(sums[at + WINDOW] - sums[at]) >> np.uint64(32)
                place = ((at - words.bounds[text]) << 32) | check.astype(np.int64)
                rows = pa.array(text + words.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edges.view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place)],
                    names=["edge", "doc", "digest", "place"])

    return map_batches(texts, emit, "edge long, doc long, digest long, place long")


def repeated_spans(edges: DataFrame) -> DataFrame:
    """Compact repeated edges into ``doc, digest, start, end, source_doc, source_start`` (words, end exclusive)."""
    sources = (edges.groupBy("edge").agg(F.min(F.struct("doc", "place", "digest")).alias("source"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1").select("edge", "source"))
    check = 2**32 - 1
    later = (edges.join(sources, "edge")
             .filter(~F.struct("doc", "place", "digest").eqNullSafe(F.col("source"))
                     & (F.col("place").bitwiseAND(check) == F.col("source.place").bitwiseAND(check)))
             .select("doc", "digest", F.shiftright("place", 32).alias("start"), F.col("source.doc").alias("source_doc"),
                     F.shiftright("source.place", 32).alias("source_start")))
    text = Window.partitionBy("doc", "digest").orderBy("start")
    follows = ((F.lag("start").over(text) == F.col("start") - 1) & (F.lag("source_doc").over(text) == F.col("source_doc"))
               & (F.lag("source_start").over(text) == F.col("source_start") - 1))
    paths = later.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_path", F.sum("_new").over(text))
    return paths.groupBy("doc", "digest", "_path").agg(
        F.min("start").alias("start"), (F.max("start") + WINDOW).alias("end"),
        F.min_by("source_doc", "start").alias("source_doc"), F.min("source_start").alias("source_start")).drop("_path")


def _is_marked(hashes: Column, bitmap: Broadcast) -> Column:
    """Whether ``bitmap`` has the hash.  Only hashes are sent to Python, no texts."""
    @F.arrow_udf("boolean")
    def is_marked(hashes: pa.Array) -> pa.Array:
        return pa.array(marked(bitmap.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return is_marked(hashes)


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Remove from every text of ``docs`` (``doc_id``, ``text``) the words of windows that start earlier too.

    Earlier means a smaller ``doc_id`` (null: last), or an earlier word of the same document.  Returns one
    row per input row: ``doc_id, n_words, n_removed, text, kept_sha256``, the text being the words left,
    joined by single spaces.  Texts under ``WINDOW`` words, blank and null ones lose nothing.  A row repeated
    with the same ``doc_id`` and text is one document and comes out alike each time.  Other columns are
    ignored; no rows give no rows.
    """
    texts = _texts(docs)
    # Of equal texts only the first can be a source; the others repeat it from end to end.
    rows = stored(texts.select("doc", "digest"), "text-digests")
    first = rows.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = stored(rows.join(first, "digest").filter("doc <> first").select("doc", "digest").distinct(), "text-copies")
    key = {"doc": F.col("doc"), "digest": F.col("digest")}
    single = filter_by_keys(texts, copies, key, keep=False)
    edges = stored(candidate_edges(single, repeated_hashes(marks(single))), "repeated-edges")
    spans = repeated_spans(edges).groupBy("doc", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(LAST_ID).alias("end")))
    spans = stored(spans.unionByName(copies.withColumn("spans", whole)), "removed-spans")
    # Texts that lose nothing are told by their hash and stay where they are; only the others meet their spans.
    name = F.xxhash64("doc", "digest")
    losing = present_hashes(spans.select(name.alias("hash")))
    held = texts.sparkSession.sparkContext.broadcast(losing)
    joined = texts.filter(_is_marked(name, held)).join(spans, ["doc", "digest"], "left").select("doc", "text", "spans")

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in text_blocks(batch.column(1)):
            part = batch.slice(words.first, words.n_texts)
            out = []
            for i, (doc, spans) in enumerate(zip(part.column(0).to_pylist(), part.column(2).to_pylist())):
                low, high = words.bounds[i], words.bounds[i + 1]
                gone = np.zeros(high - low, bool)
                for span in (spans or ()) if high - low >= WINDOW else ():
                    gone[span["start"]:span["end"]] = True
                left = low + np.flatnonzero(~gone)
                kept = b" ".join([words.data[a:b].tobytes() for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist())])
                out.append((None if doc == LAST_ID else doc, len(gone), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["doc_id", "n_words", "n_removed", "text", "kept_sha256"])

    def pass_on(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        whole = ~marked(held.value, batch.column(2).to_numpy().view(np.uint64))
        if whole.any():
            kept = batch.select([0, 1]).filter(pa.array(whole))
            yield from cut(kept.append_column("spans", pa.nulls(kept.num_rows)))

    return map_batches(joined, cut, RESULT).unionByName(map_batches(texts.select("doc", "text", name), pass_on, RESULT))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to earlier passages, and a digest of what is left."""
    return remove_repeated_spans(read_table(spark, folder, "documents", ["doc_id", "text"])).drop("text")
