"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Two documents are linked when their shingle sets are at a distance of at most 1 - 0.8; a document's
component is what links reach.  The distance is a metric, so a pivot narrows the search: two documents
within 0.2 of each other differ by at most 0.2 in their distance to any pivot.

1. Documents with equal sets are one node, represented by one text.  A set can only be linked if four
   fifths of its shingles are in other sets as well; all other nodes are left out from here on.
2. Unrelated documents are all at distance 1, where no pivot can tell them apart.  So the first regions
   are opened around single shingles: taken from the rarest up, linked sets share a shingle among their
   first fifth, and differ in size by a fifth at most.  They are opened in two turns: first around the
   rarest shared shingle of each node only, which links most near copies.  Of the others, only those that
   still hold several components are searched.
3. Regions of up to ``REGION_NODES`` nodes are searched as they are.  Larger ones are cut: their most
   central node is the pivot, whose distance to the others is computed exactly, which links the near ones,
   and cuts the region into rings as wide as the threshold.  A node is put into its own ring and the next
   one out, so that linked nodes meet in some ring.  Rings are regions again, and are cut in the same way.
4. A search compares sketches: bitmaps of which hash remainders occur an odd number of times.  Two
   sketches differ in no more bits than their sets differ in shingles, so they rule out most pairs and
   never a linked one.  This distance is a metric as well: nodes are sorted by that to a pivot, and each is
   compared with those in its window only.
5. The pairs left are compared by their whole texts, each node's nearest first: once those have joined
   components, most other pairs lie within one and need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.bitmaps import BITS, dealt_hashes, marked, repeated_dealt
from sensorflow.llm.components import merge_components
from sensorflow.llm.tables import filter_by_keys, map_batches, sized, stored, stored_with
from sensorflow.llm.words import Words, mix, text_blocks
from sensorflow.session import ship_package
from sensorflow.sources.tables import read_table

SHINGLE_WORDS = 5
# Links need 100 * shared >= PERCENT * union.
PERCENT = 80
SKETCH_BITS = 18
REGION_NODES = 4096
PIVOT_ROUNDS = 6
PAIRS_AT_ONCE = 200
# Candidates tried of each node in the first search of a region; every later search tries eight times as many.
FIRST_CANDIDATES = 4
SEARCH_BYTES = 8 << 20
# Shared shingles of each node around which regions are opened, turn by turn; at last around all.
TURNS = (1, None)
HASHES_AT_ONCE = 4 << 20


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text: text numbers and hashes.

    A text of fewer than ``SHINGLE_WORDS`` words has its whole sequence as one shingle.
    """
    hashes, at = words.grams(SHINGLE_WORDS)
    text = words.text_of()[at]
    sizes = np.diff(words.bounds)
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == n)
        if len(short):
            grams, first = words.grams(n)
            hashes = np.concatenate([hashes, grams[np.searchsorted(first, words.bounds[short])]])
            text = np.concatenate([text, short])
            order = np.argsort(text, kind="stable")
            hashes, text = hashes[order], text[order]
    bounds = np.searchsorted(text, np.arange(words.n_texts + 1)).tolist()
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return text[new], hashes[new]


def _nodes(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit identity of each text's set."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0x5BD1E995)), out=sums[1:])
    bounds = np.searchsorted(text, np.arange(n_texts + 1))
    return np.diff(bounds), mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def _sketches(text: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each text, one bit per hash remainder: set if an odd number of its shingles have it.

    A sketch has at least as many bits as the set has shingles, a power of two from 64 up.
    """
    widths = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
    starts = np.cumsum(widths) - widths
    at = starts[text] + (hashes & (widths[text] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(at, minlength=int(widths.sum())) & 1, bitorder="little").tobytes()
    return [odd[start // 8:(start + width) // 8] for start, width in zip(starts.tolist(), widths.tolist())]


def _with_digest(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), "text")


def set_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, node, n_shingles`` per row; equal sets are one node, empty sets have none."""
    def summarise(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in text_blocks(batch.column(2), lower=True):
            text, hashes = shingles(words)
            sizes, nodes = _nodes(text, hashes, words.n_texts)
            part = batch.slice(words.first, words.n_texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(nodes, mask=sizes == 0), pa.array(sizes)],
                names=["doc_id", "digest", "node", "n_shingles"])

    return map_batches(_with_digest(docs), summarise, "doc_id long, digest long, node long, n_shingles long")


def repeated_shingles(texts: DataFrame, n_shingles: int) -> np.ndarray:
    """The bitmap of the shingles that several of ``texts`` have; there are about ``n_shingles`` in all."""
    ship_package(texts.sparkSession)
    slice_bits = min(20, max(6, (n_shingles // HASHES_AT_ONCE).bit_length()))
    bits = min(BITS, max(20, (8 * n_shingles).bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for words in text_blocks(batch.column(0), lower=True):
                held.append(shingles(words)[1])
                n += len(held[-1])
                if n >= HASHES_AT_ONCE:
                    yield dealt_hashes(np.concatenate(held), slice_bits, bits)
                    held, n = [], 0
        if n:
            yield dealt_hashes(np.concatenate(held), slice_bits, bits)

    return repeated_dealt(texts.select("text").mapInArrow(deal, "slice int, hashes binary"), slice_bits, bits)


def linkable_texts(texts: DataFrame, held: Broadcast) -> DataFrame:
    """``node, n, sketch, text`` of the texts of whose shingles enough are in the bitmap ``held`` for a link."""
    def pick(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for words in text_blocks(batch.column(0), lower=True):
            text, hashes = shingles(words)
            sizes, nodes = _nodes(text, hashes, words.n_texts)
            shared = np.bincount(text[marked(held.value, hashes)], minlength=words.n_texts)
            near = (sizes > 0) & (100 * shared >= PERCENT * sizes)
            at = np.flatnonzero(near)
            if len(at):
                of_near = near[text]
                sketches = _sketches((np.cumsum(near) - 1)[text[of_near]], hashes[of_near], sizes[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[at]), pa.array(sizes[at].astype(np.int32)), pa.array(sketches, pa.binary()),
                     batch.column(0).take(pa.array(at + words.first))], names=["node", "n", "sketch", "text"])

    return map_batches(texts.select("text"), pick, "node long, n int, sketch binary, text string")


def shingle_levels(texts: DataFrame) -> np.ndarray:
    """How common shingles are, on a logarithmic scale, by the first ``SKETCH_BITS`` bits of their hash."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for words in text_blocks(batch.column(0), lower=True):
                hashes = shingles(words)[1]
                total += np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bin", "n"])

    counts = (texts.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))).toArrow()
    out = np.zeros(1 << SKETCH_BITS)
    out[counts["bin"].to_numpy()] = counts["n"].to_numpy()
    usual = max(1.0, float(np.median(out)))
    return np.clip(4 * np.log2(np.maximum(out, 1) / usual), 0, 127).astype(np.int8)


def rare_shingles(texts: DataFrame, held: Broadcast) -> DataFrame:
    """For each text, those of its rarest shingles of which linked sets share one, without the ones that no
    other text has: ``hash, node, place, n``.  ``place`` counts the shingles of a text from the rarest up.
    ``held`` has the levels of shingles and the bitmap of the shared ones."""
    def pick(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        levels, repeated = held.value
        for words in text_blocks(batch.column(0), lower=True):
            text, hashes = shingles(words)
            sizes, nodes = _nodes(text, hashes, words.n_texts)
            shared = marked(repeated, hashes)
            level = np.where(shared, levels[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], -1)
            order = np.lexsort((hashes, level, text))
            alone = np.bincount(text[~shared], minlength=words.n_texts)
            first = np.cumsum(sizes) - sizes
            place = np.arange(len(text)) - first[text]
            taken = (place >= alone[text]) & (place < (sizes - (PERCENT * sizes + 99) // 100 + 1)[text])
            hashes, text, place = hashes[order][taken], text[taken], (place - alone[text])[taken]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(nodes[text]), pa.array(place.astype(np.int32)),
                 pa.array(sizes[text].astype(np.int32))], names=["hash", "node", "place", "n"])

    return map_batches(texts.select("text"), pick, "hash long, node long, place int, n int")


def _compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Distances of the pairs of texts in the last two columns, a few pairs at a time."""
    for start in range(0, batch.num_rows, PAIRS_AT_ONCE):
        part = batch.slice(start, PAIRS_AT_ONCE)
        rows, hashes = [], []
        for column in part.columns[2:]:
            for words in text_blocks(column, lower=True):
                text, found = shingles(words)
                rows.append(text + words.first)
                hashes.append(found)
        row, hash_ = np.concatenate(rows), np.concatenate(hashes)
        order = np.lexsort((hash_, row))
        row, hash_ = row[order], hash_[order]
        both = (row[1:] == row[:-1]) & (hash_[1:] == hash_[:-1])
        shared = np.bincount(row[1:][both], minlength=part.num_rows)
        union = np.bincount(row, minlength=part.num_rows) - shared
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), pa.array(1 - shared / np.maximum(union, 1)),
             pa.array(100 * shared >= PERCENT * union)], names=["a", "b", "distance", "linked"])


def _distances(pairs: DataFrame, rows: int, texts: DataFrame) -> tuple[DataFrame, int]:
    """``a, b, distance, linked`` of distinct pairs of nodes (a stored table of ``rows``), from their whole
    texts, and how many are linked.

    Texts are shuffled rather than shingles: they take less than half the bytes.
    """
    right = texts.join(sized(pairs.select(F.col("b").alias("node")), rows=rows), "node", "left_semi")
    joined = (texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")).join(sized(pairs, rows=rows), "a")
              .join(right.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
              .select("a", "b", "text_a", "text_b"))
    return stored_with(map_batches(joined, _compare, "a long, b long, distance double, linked boolean")
                       .dropDuplicates(["a", "b"]), "distances", F.count_if("linked"))


def _pairs(left: F.Column, right: F.Column) -> list[F.Column]:
    return [F.least(left, right).alias("a"), F.greatest(left, right).alias("b")]


def _unsolved(placed: DataFrame) -> tuple[DataFrame, int]:
    """The rows of the regions that hold more than one ``component``, with the region's ``size``, and the
    largest size (0 without any).

    Near copies share many shingles, which open regions of the same nodes; one of them is enough.
    """
    open_, n_open = stored_with(
        placed.groupBy("region").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("node")).alias("_nodes"),
                                     F.min("component").alias("_low"), F.max("component").alias("_high"))
        .filter("_low <> _high").groupBy("_nodes", "size").agg(F.min("region").alias("region")).select("region", "size"),
        "open-regions")
    regions, largest = stored_with(placed.join(sized(open_, rows=n_open), "region"), "regions", F.max("size"))
    return regions, largest or 0


def _cut_regions(regions: DataFrame, largest: int, labels: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regions (``region, node, n``) of about ``REGION_NODES`` nodes at most in which all linked nodes of
    different components meet, and the components after the links found on the way."""
    if largest <= REGION_NODES:
        return regions.select("region", "node", "n"), labels
    few = F.col("size") <= REGION_NODES
    done, many = regions.filter(few).select("region", "node", "n"), regions.filter(~few)
    ring = (100 - PERCENT) / 100
    for _ in range(PIVOT_ROUNDS):
        pivots = many.groupBy("region").agg(F.min(F.struct("place", "node", "n")).alias("_first")).select(
            "region", F.col("_first.node").alias("pivot"), F.col("_first.n").alias("pivot_n"))
        others = stored(many.join(pivots, "region").filter("node <> pivot"), "pivoted")
        # Sets that differ more in size than linked ones can are not compared: their distance is only
        # known to be at least what the sizes say, so they are put into all rings from there on.
        sizes = F.least("n", "pivot_n") / F.greatest("n", "pivot_n")
        near = others.filter(sizes >= PERCENT / 100 - 1e-9).select(*_pairs(F.col("node"), F.col("pivot"))).distinct()
        measured, linked = _distances(*stored_with(near, "pairs"), texts)
        if linked:
            labels = merge_components(labels, measured.filter("linked"))
        inner = F.floor(F.col("distance") / ring + 1e-9)
        rings = (others.withColumns({"a": F.least("node", "pivot"), "b": F.greatest("node", "pivot")}).join(measured, ["a", "b"], "left")
                 .withColumn("_ring", F.explode(F.when(F.col("distance").isNotNull(), F.array(inner, inner + 1)).otherwise(
                     F.sequence(F.floor((1 - sizes) / ring), F.lit(int(1 / ring + 1e-9) + 1).cast("long")))))
                 .select(F.xxhash64("region", "pivot", "_ring").alias("region"), "node", "place", "n"))
        regions, largest = _unsolved(rings.join(labels, "node"))
        done, many = done.unionByName(regions.filter(few).select("region", "node", "n")), regions.filter(~few)
        if largest <= REGION_NODES:
            return done, labels
    # What pivots can't cut is dealt into blocks, and each two blocks are a region.
    blocks = F.ceil(F.col("size") * 2 / REGION_NODES)
    own = F.pmod(F.xxhash64("node"), blocks)
    return done.unionByName(
        many.withColumns({"_own": own, "_other": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))})
        .select(F.xxhash64("region", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("region"), "node", "n")), labels


def _search(region: pa.RecordBatch, tried: int) -> dict[str, np.ndarray] | None:
    """The ``tried`` nearest candidates of each node of a region, from behind its ``after`` on.

    Candidates are of other components, and their sketches allow a link.  A node whose ``after`` is null
    looks for none.
    """
    node, n, component = (region.column(c).to_numpy() for c in ("node", "n", "component"))
    if component.min() == component.max():
        return None
    sketches = region.column("sketch").to_pylist()
    width = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0) for s in sketches])
    from_pivot = np.bitwise_count(bits ^ bits[0]).sum(axis=1, dtype=np.int64)
    order = np.argsort(from_pivot, kind="stable")
    bits, node, n, component, from_pivot = bits[order], node[order], n[order].astype(np.int64), component[order], from_pivot[order]
    after = region.column("after").fill_null(2**31 - 1).to_numpy()[order]
    after_node = region.column("after_node").fill_null(0).to_numpy()[order]
    reach = (100 - PERCENT) * 2 * int(n.max()) // (100 + PERCENT)
    found = []
    step = max(1, SEARCH_BYTES // (len(node) * width))
    for start in range(0, len(node), step):
        rows = slice(start, start + step)
        low = np.searchsorted(from_pivot, from_pivot[start] - reach)
        high = np.searchsorted(from_pivot, from_pivot[rows][-1] + reach, "right")
        apart = np.bitwise_count(bits[rows, None] ^ bits[None, low:high]).sum(axis=2, dtype=np.int64)
        late = (apart > after[rows, None]) | ((apart == after[rows, None]) & (node[None, low:high] > after_node[rows, None]))
        a, b = np.nonzero(late & (component[rows, None] != component[None, low:high])
                          & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n[rows, None] + n[None, low:high])))
        if len(a):
            found.append((a + start, b + low, apart[a, b]))
    if not found:
        return None
    a, b, apart = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((node[b], apart, a))
    a, b, apart = a[order], b[order], apart[order]
    nearest = np.arange(len(a)) - np.searchsorted(a, a) < tried
    a, b, apart = a[nearest], b[nearest], apart[nearest]
    return {"region": np.full(len(a), region.column("region")[0].as_py()), "a": node[a], "b": node[b], "apart": apart}


def candidates(regions: DataFrame, tried: int) -> DataFrame:
    """``region, a, b, apart``: what ``_search`` finds in each region."""
    ship_package(regions.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found_in(parts: list[pa.RecordBatch]) -> dict[str, np.ndarray] | None:
            return _search(parts[0] if len(parts) == 1 else pa.concat_batches(parts), tried)

        open_: list[pa.RecordBatch] = []      # the last region so far, which the next batch may go on with
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("region").to_numpy()
            cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
            results = []
            for start, end in zip(cuts, cuts[1:]):
                if open_ and open_[0].column("region")[0].as_py() != ids[start]:
                    results.append(found_in(open_))
                    open_ = []
                open_.append(batch.slice(start, end - start))
            results = [r for r in results if r]
            if results:
                yield pa.RecordBatch.from_pydict({c: np.concatenate([r[c] for r in results]) for c in results[0]})
        last = found_in(open_) if open_ else None
        if last:
            yield pa.RecordBatch.from_pydict(last)

    return (regions.select("region", "node", "n", "component", "sketch", "after", "after_node")
            .repartition("region").sortWithinPartitions("region")
            .mapInArrow(search, "region long, a long, b long, apart long"))


def join_regions(regions: DataFrame, largest: int, labels: DataFrame, nodes: DataFrame,
                 known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Components (``node, component``) after linking all near nodes within ``regions``, as ``_unsolved``
    returns them with the ``largest`` size, and all pairs (``a, b``) compared so far, ``known`` ones included.

    ``nodes`` has the ``sketch`` and ``text`` of each node.
    """
    if not largest:
        return labels, known
    texts = nodes.select("node", "text")
    regions, labels = _cut_regions(regions, largest, labels, texts)
    regions = stored(regions.join(nodes.select("node", "sketch"), "node"), "sketched-regions")
    searched = regions.withColumns({"after": F.lit(-1).cast("long"), "after_node": F.lit(0).cast("long")})
    tried = FIRST_CANDIDATES
    while True:
        found, n_found = stored_with(candidates(searched.join(labels, "node"), tried), "candidates")
        if not n_found:
            return labels, known
        pairs, n_pairs = stored_with(
            found.select(*_pairs(F.col("a"), F.col("b"))).distinct().join(known, ["a", "b"], "left_anti"), "pairs")
        if n_pairs:
            known = known.unionByName(pairs)
            measured, linked = _distances(pairs, n_pairs, texts)
            if linked:
                labels = merge_components(labels, measured.filter("linked"))
        # A node with fewer candidates than were asked for has no others.
        more, n_more = stored_with(
            found.groupBy("region", F.col("a").alias("node"))
            .agg(F.count(F.lit(1)).alias("_found"), F.max(F.struct("apart", "b")).alias("_last"))
            .filter(F.col("_found") == tried)
            .select("region", "node", F.col("_last.apart").alias("after"), F.col("_last.b").alias("after_node")), "unfinished")
        if not n_more:
            return labels, known
        # Regions whose nodes have all come into one component are done.
        open_, n_open = stored_with(
            regions.join(more.select("region").distinct(), "region", "left_semi").join(labels, "node")
            .groupBy("region").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
            .filter("_low <> _high").select("region"), "open-regions")
        if not n_open:
            return labels, known
        searched = (regions.join(sized(open_, rows=n_open), "region", "left_semi")
                    .join(more, ["region", "node"], "left"))
        tried *= 8


def _components(texts: DataFrame, n_shingles: int) -> DataFrame:
    """Components (``node, component``) of those of ``texts``, one per node, that may be linked."""
    context = texts.sparkSession.sparkContext
    held = context.broadcast(repeated_shingles(texts, n_shingles))
    nodes = stored(linkable_texts(texts, held), "linkable-texts")
    held.destroy()
    # Counted anew among the nodes left, fewer shingles are shared.
    held = context.broadcast((shingle_levels(nodes), repeated_shingles(nodes, n_shingles)))
    picked = rare_shingles(nodes, held)
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / PERCENT)) + 1e-9)
    placed = stored(picked.withColumn("_band", F.explode(F.array(band, band + 1)))
                    .select(F.xxhash64("hash", "_band").alias("region"), "node", "place", "n"), "shared-shingles")
    held.destroy()
    labels = stored(nodes.select("node", F.col("node").alias("component")), "components")
    known = labels.select(F.col("node").alias("a"), F.col("node").alias("b")).filter(F.lit(False))
    for turn in TURNS:
        opened = placed if turn is None else placed.filter(F.col("place") < turn)
        labels, known = join_regions(*_unsolved(opened.join(labels, "node")), labels, nodes, known)
    return labels


def similarity_components(docs: DataFrame) -> DataFrame:
    """Link near copies among ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id, digest, n_shingles, component_id, stays``.  ``component_id`` is
    the smallest ``doc_id`` of the component; ``stays`` is true for one text of each component.  Null,
    empty and blank texts have no shingles and are linked with nothing, not even each other.  Repeated rows
    are in one component.  Other columns are ignored; no rows give no rows.
    """
    rows, total = stored_with(set_sizes(docs), "shingle-sets", F.sum("n_shingles"))
    first = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("doc_id", "digest")).alias("_first"))
    # Texts whose set another text represents already are left out from here on.
    copies, n_copies = stored_with(rows.join(first, "node").filter(~F.struct("doc_id", "digest").eqNullSafe(F.col("_first")))
                                   .select("doc_id", "digest").distinct(), "set-copies")
    key = {"doc_id": F.col("doc_id"), "digest": F.col("digest")}
    texts = filter_by_keys(_with_digest(docs), copies, key, keep=False, rows=n_copies)
    # A row that comes several times would be as many members of each of its regions, so it is kept once.
    repeated, n_repeated = stored_with(rows.filter("node IS NOT NULL").groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("n"))
                                       .filter("n > 1").select("doc_id", "digest"), "repeated-rows")
    if n_repeated:
        once = stored(filter_by_keys(texts, repeated, key, keep=True, rows=n_repeated).dropDuplicates(["doc_id", "digest"]), "single-texts")
        texts = filter_by_keys(texts, repeated, key, keep=False, rows=n_repeated).unionByName(once)

    labels = _components(texts, total or 0)

    grouped = stored(rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped")
    heads = grouped.filter("node IS NOT NULL").groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "digest")).alias("_head"))
    is_head = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "digest") == F.col("_head")
    return (grouped.filter("node IS NOT NULL").join(heads, "component")
            .select("doc_id", "digest", "n_shingles", "component_id", is_head.alias("stays"))
            .unionByName(grouped.filter("node IS NULL").select(
                "doc_id", "digest", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("stays"))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text stays for its component, with their own columns."""
    gone, n_gone = stored_with(similarity_components(docs).filter("NOT stays").select("doc_id", "digest").distinct(),
                               "near-duplicates")
    return filter_by_keys(docs, gone, {"doc_id": F.col("doc_id").cast("long"), "digest": F.xxhash64("text")}, keep=False, rows=n_gone)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near copies it belongs to."""
    return similarity_components(read_table(spark, folder, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_shingles", "component_id")
