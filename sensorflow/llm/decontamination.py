"""Finding benchmark items inside documents, edited or not.

An item matches a document where a stretch of the document differs from it by at most a fifth of its
words (inserted, deleted or replaced; A-Z and a-z are equal).  Edit distance is expensive, so windows of
an item's size are first compared by an embedding: a random walk copies the words of a sequence to a
string of fixed length, staying on a word or moving on by a coin that depends on step and word.  Two
sequences at a small edit distance soon walk in step again, so their strings agree in most places.  Each
repetition draws a new walk and samples a few places; a window that agrees with the item in all of them,
in any repetition, is verified exactly.  Walks drift apart over a long item, so it is embedded in parts: of an
item edited in a fifth of its words, some part is edited in no more than a fifth of its own.

Windows are opened only where document and item share runs of three words, as many as an item keeps when
a fifth of its words are edited (an edit breaks three runs at most), which loses nothing.  Items of five
words, where one edit can break all runs of three, are looked up by runs of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import filter_by_keys, map_batches, stored
from sensorflow.llm.words import Words, mix, text_blocks
from sensorflow.sources.tables import read_table

MOST_EDITED = 0.2
RUN = 3
# With these, items of any length edited in a fifth of their words are found in over 99 of 100 cases.
REPETITIONS = 72
SAMPLED = 2
# Longer items are embedded in parts of so many words at most.
PART = 32
# Items searched for in one pass over the documents.
BLOCK_ITEMS = 20_000

MATCHES = "doc_id long, item_id long, start long, edits int"


def most_edits(n_words: int) -> int:
    return int(n_words * MOST_EDITED)


def run_length(n_words: int) -> int:
    """Words to a run: ``RUN``, or one less where the most edits could leave no run of ``RUN`` whole."""
    return min(n_words, RUN - (n_words - RUN + 1 <= RUN * most_edits(n_words)))


def walk(rows: np.ndarray, seed: int, places: np.ndarray) -> np.ndarray:
    """The embedded strings of ``rows`` (word hashes, 0 after the end), at the sorted ``places`` only."""
    at, everywhere = np.zeros(len(rows), np.int64), np.arange(len(rows))
    out = np.zeros((len(rows), len(places)), np.uint64)
    for step in range(int(places[-1]) + 1):
        words = rows[everywhere, np.minimum(at, rows.shape[1] - 1)]
        words[at >= rows.shape[1]] = 0
        out[:, places == step] = words[:, None]
        at += (mix(words + np.uint64(seed * 100_003 + step + 1)) & np.uint64(1)).astype(np.int64)
    return out


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The fewest word edits between ``item`` and any stretch of ``text``, and where that stretch ends."""
    costs = np.arange(len(item) + 1)
    steps = np.arange(len(item) + 1)
    best, best_end = int(costs[-1]), 0
    for end, word in enumerate(text, 1):
        new = np.minimum(costs + 1, np.concatenate(([0], costs[:-1] + (item != word))))
        costs = np.minimum.accumulate(new - steps) + steps      # words of the item left out
        if costs[-1] < best:
            best, best_end = int(costs[-1]), end
    return best, best_end


@dataclass
class ItemSet:
    """Items as word hashes, with an index of their runs of words."""

    ids: list[int]
    words: list[np.ndarray]

    def __post_init__(self):
        runs: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for i, text in enumerate(self.texts()):
            n = run_length(len(self.words[i]))
            if n:
                grams, at = text.grams(n)
                runs.setdefault(n, []).append((grams, np.full(len(at), i), at))
        sizes = [len(w) for w in self.words]
        self.sizes = np.array(sizes, np.int64)
        self.least_shared = np.array([n - run_length(n) + 1 - run_length(n) * most_edits(n) for n in sizes])
        self.runs = {}
        for n, parts in runs.items():
            grams, items, at = map(np.concatenate, zip(*parts))
            order = np.argsort(grams, kind="stable")
            present = np.zeros(1 << 20, bool)
            present[grams & np.uint64((1 << 20) - 1)] = True
            self.runs[n] = grams[order], items[order], at[order], present

    def texts(self) -> Iterator[Words]:
        for words in self.words:
            empty = np.zeros(0, np.int64)
            yield Words(0, np.array([0, len(words)]), words, empty, empty, empty)

    def part_size(self, items: np.ndarray) -> np.ndarray:
        """Words to each of the equal parts (but the last) in which the items are embedded."""
        sizes = np.maximum(self.sizes[items], 1)
        return -(-sizes // -(-sizes // PART))

    def candidates(self, block: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (text of the block, item, word at which the item would start, part of the item with a shared run)."""
        found = []
        for n, (grams, items, offsets, present) in self.runs.items():
            runs, at = block.grams(n)
            likely = present[runs & np.uint64((1 << 20) - 1)]
            runs, at = runs[likely], at[likely]
            low, high = np.searchsorted(grams, runs, "left"), np.searchsorted(grams, runs, "right")
            which = np.repeat(np.arange(len(runs)), high - low)
            entry = np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]
            found.append(np.stack([at[which], items[entry], at[which] - offsets[entry],
                                   offsets[entry] // self.part_size(items[entry])], 1))
        rows = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
        text = np.searchsorted(block.bounds, rows[:, 0], "right") - 1
        _, pair, shared = np.unique(text * len(self.words) + rows[:, 1], return_inverse=True, return_counts=True)
        enough = shared[pair] >= self.least_shared[rows[:, 1]]
        rows, text = rows[enough], text[enough]
        return tuple(np.unique(np.stack([text, *rows[:, 1:].T], 1), axis=0).T) if len(rows) else (text,) * 4

    def matches(self, block: Words) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, edits) of the best match of each item in each text of the block."""
        texts, items, starts, parts = self.candidates(block)
        if not len(texts):
            return
        close, size = np.zeros(len(texts), bool), self.part_size(items)
        for width in np.unique(size):
            rows = np.flatnonzero(size == width)
            offset = parts[rows, None] * width + np.arange(width)
            at = starts[rows, None] + offset
            inside = (offset < self.sizes[items[rows], None]) & (at >= block.bounds[texts[rows], None]) & (at < block.bounds[texts[rows] + 1, None])
            windows = np.where(inside, block.hashes[np.clip(at, 0, len(block.hashes) - 1)], np.uint64(0))
            wanted = np.zeros(windows.shape, np.uint64)
            for row, (item, part) in enumerate(zip(items[rows].tolist(), parts[rows].tolist())):
                words = self.words[item][part * width:(part + 1) * width]
                wanted[row, :len(words)] = words
            for seed in range(REPETITIONS):
                places = np.sort(np.random.default_rng(seed).choice(max(2 * width, SAMPLED), SAMPLED, replace=False))
                left = np.flatnonzero(~close[rows])
                if not len(left):
                    break
                same = walk(windows[left], seed, places) == walk(wanted[left], seed, places)
                close[rows[left[same.all(1)]]] = True
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, near in self._places(texts[close], items[close], starts[close]):
            words, spare = self.words[item], most_edits(len(self.words[item]))
            first = max(int(block.bounds[text]), near[0] - spare)
            edits, end = edit_distance(words, block.hashes[first:min(int(block.bounds[text + 1]), near[-1] + len(words) + spare)])
            start = max(int(block.bounds[text]), min(near, key=lambda s: abs(s - (first + end - len(words)))))
            if edits <= spare and (edits, start) < best.get((text, item), (spare + 1, 0)):
                best[text, item] = edits, start
        for (text, item), (edits, start) in best.items():
            yield text, item, start - int(block.bounds[text]), edits

    def _places(self, texts: np.ndarray, items: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """(text, item, possible first words) with starts that edits may have moved apart taken together."""
        rows = sorted(set(zip(texts.tolist(), items.tolist(), starts.tolist())))
        near: list[int] = []
        for row, following in zip(rows, [*rows[1:], None]):
            near.append(row[2])
            if following is None or following[:2] != row[:2] or following[2] - row[2] > most_edits(len(self.words[row[1]])):
                yield row[0], row[1], near
                near = []


def _item_blocks(items: DataFrame) -> Iterator[ItemSet]:
    """The items, at most ``BLOCK_ITEMS`` at a time."""
    ids: list[int] = []
    texts: list[str] = []

    def block() -> ItemSet:
        words = [w for b in text_blocks(pa.array(texts, pa.string()), lower=True)
                 for w in np.split(b.hashes, b.bounds[1:-1])]
        return ItemSet(ids, words)

    for item_id, text in items.select("item_id", "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text or "")
        if len(ids) == BLOCK_ITEMS:
            yield block()
            ids, texts = [], []
    if ids:
        yield block()


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of a document (``doc_id``, ``text``) and an item (``item_id``, ``text``) that it holds.

    Returns ``doc_id, item_id, start, edits``: the word of the document where the best match is placed and
    its word edits.  Items of under five words match unchanged only; null, empty and blank texts match
    nothing.  Repeated documents or items give repeated rows; other columns are ignored.
    """
    found = None
    for block in _item_blocks(items):
        held = docs.sparkSession.sparkContext.broadcast(block)

        def search(batch: pa.RecordBatch, held=held) -> Iterator[pa.RecordBatch]:
            ids = batch.column(0).to_pylist()
            rows = [(ids[words.first + text], held.value.ids[item], start, edits)
                    for words in text_blocks(batch.column(1), lower=True)
                    for text, item, start, edits in held.value.matches(words)]
            if rows:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "item_id", "start", "edits"])

        rows = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), search, MATCHES)
        found = rows if found is None else found.unionByName(rows)
    return docs.sparkSession.createDataFrame([], MATCHES) if found is None else found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, with their own columns."""
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = stored(find_items(texts, items).select(F.col("doc_id").alias("digest")).distinct(), "contaminated")
    return filter_by_keys(docs, leaks, {"digest": F.xxhash64("text")}, keep=False)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_items(read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "benchmark"))
