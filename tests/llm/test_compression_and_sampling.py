"""License scans, vector codes and target sampling against plain loops, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorflow.llm import license_scan, target_sampling, vector_codes

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def by_id(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r))


# -- licenses --

NOTICES = [
    (1, "Released under the MIT license."), (2, "licensed under CC BY-NC 4.0; under\nthe mit   license"),
    (3, "apache license version 2 apache license version 2"), (4, None), (5, ""), (6, " .-"), (7, "mit license under the"),
    (8, "This work is licensed under the GNU General Public License, version 3."), (9, "ünder the mit license"),
    (10, "cc by cc by nc nc " * 300), (None, "under the mit license"), (1, "Released under the MIT license."),
    (11, "under the under the mit license the mit"), (12, "x " * 50_000 + "under the mit license"),
    (13, "under the Kit license"),   # a Kelvin sign is no k
]


def plain_notices(text):
    words, found = WORD.findall(lowered(text)), []
    for t in license_scan.KEY_PHRASES:
        phrase = t.phrase.split()
        found += [(i, t.label) for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
    at = [i for i, _ in found]
    return (len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found})))


def test_licenses_equal_a_plain_search(spark):
    docs = spark.createDataFrame(NOTICES, DOCS).withColumn("words", F.lit(1)).withColumn("places_0", F.lit("x"))
    found = license_scan.scan_licenses(docs)
    expected = sorted(((i, *plain_notices(text)) for i, text in NOTICES), key=lambda r: (r[0] is None, r))
    assert by_id(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")) == expected
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[8].labels == "gpl-3" and rows[8].base_labels == "" and rows[8].score == pytest.approx(1)
    assert rows[1].score == pytest.approx(1) and rows[4].score == 0 and 0 < rows[11].score < 1


def test_licenses_of_no_rows(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], DOCS)).count() == 0


# -- vector codes --

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, positions, entries, rounds):
    kept = sorted((i, [math.floor(256 * x) for x in np.array(v, np.float32).astype(float)], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // positions
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(v, p) for _, v, _ in kept[:entries]] for p in range(positions)]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v, _ in kept:
                members.setdefault(near(part(v, p), book)[1], []).append(part(v, p))
            for k, found in members.items():
                book[k] = [sum(c) // len(found) for c in zip(*found)]
    final = {i: [near(part(v, p), books[p]) for p in range(positions)] for i, v, _ in kept}
    error = {i: sum(d for d, _ in found) for i, found in final.items()}
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return [(i, "".join(f"{k:02x}" for _, k in final[i]), error[i], sum(error[j] for j, _, x in kept if x == label), digest)
            for i, _, label in kept]


@pytest.mark.parametrize("same", [0, 60])
def test_codes_equal_a_plain_loop(spark, monkeypatch, same):
    monkeypatch.setattr(vector_codes, "MEMBERS_OF_OWNER", 16)   # several owners of one entry
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8)], int(i % 3) if i % 5 else None) for i in range(90)]
    rows += [(1000 + i, [0.5, -0.25] * 4, 1) for i in range(same)]
    rows += [(-1, None, 1), (-2, [0.1, None] * 4, 1), (-3, [float("nan")] * 8, 1), (-4, [float("inf")] * 8, None), (-5, [], 0)]
    df = spark.createDataFrame(rows, VECTORS).withColumn("components", F.lit(1)).withColumn("code", F.lit(1))
    assert by_id(vector_codes.compress_vectors(df, positions=4, entries=7, rounds=3)) == plain_codes(rows, 4, 7, 3)


def test_codes_of_few_long_and_no_vectors(spark):
    few = spark.createDataFrame([(2, [1e30, 0.0], None), (1, [0.0, 0.0], None), (3, [1.0], 4), (None, [0.0, 1.0], 2)], VECTORS)
    found = by_id(vector_codes.compress_vectors(few, positions=2))
    assert [r[:3] for r in found] == [(1, "0000", 0), (2, "0100", 0), (None, "0002", 0)]
    assert vector_codes.compress_vectors(few.filter("vec_id > 9")).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(few, positions=3)


# -- target sampling --


def plain_draw(docs, target, longest, percent=30, least=3, buckets=50):
    def grams(text):
        words = WORD.findall(lowered(text))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
                for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = ([sum(g == b for text in texts for g in grams(text)) for b in range(buckets)] for texts in ([d for _, d in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        found = grams(text)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[g] for g in found) // len(found) if found else 0
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                     len(WORD.findall(lowered(text)))))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    rank = {r[0]: k for k, r in enumerate(able[:percent * len(able) // 100], 1)}
    return sorted(((*r[:4], rank.get(r[0])) for r in rows), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_loop(spark, longest):
    rng = np.random.default_rng(3)
    docs = [(i, " ".join(rng.choice(["Red", "blue", "grün", "4", "x-y", "tea\n"], rng.integers(0, 12)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (None, "red red blue"), (103, "red " * 2000)]
    target = ["red tea", None, "Red grün red"]
    df = spark.createDataFrame(docs, DOCS).withColumn("weight", F.lit("x")).withColumn("pos", F.lit("x"))
    found = target_sampling.draw_towards(df, spark.createDataFrame([(t,) for t in target], "text string"), percent=30,
                                         least_words=3, buckets=50, longest=longest)
    assert by_id(found) == plain_draw(docs, target, longest)


def test_features_do_not_depend_on_the_size_of_blocks(monkeypatch):
    texts = pa.array(["a b c d e f g", None, "", "h", "i j k l", "m n " * 40])

    def counted(longest):
        return sorted((n, first + int(t), int(h)) for first, data, starts in target_sampling.joined_texts(texts)
                      for n, text, hashes in target_sampling.text_features(data, starts, longest) for t, h in zip(text, hashes))

    whole = {n: counted(n) for n in (1, 2, 4)}
    monkeypatch.setattr(target_sampling, "BLOCK_BYTES", 9)
    for words in (1, 2, 3, 7):
        monkeypatch.setattr(target_sampling, "BLOCK_WORDS", words)
        assert {n: counted(n) for n in whole} == whole


def test_draw_from_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    assert target_sampling.draw_towards(none, none).count() == 0
