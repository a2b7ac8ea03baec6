"""Benchmark items of any length are found after edits; texts and items are made up for the test."""

from __future__ import annotations

import random

import pytest

from sensorflow.llm.decontamination import find_items

VOCABULARY = [f"w{i}" for i in range(5000)]


def edited(words, kind, rng):
    """``words`` with a fifth of them replaced, left out or followed by a new one."""
    out = list(words)
    for at in sorted(rng.sample(range(len(out)), len(out) // 5), reverse=True):
        out[at:at + (kind != "add")] = [] if kind == "leave out" else [f"new{rng.randrange(10**6)}"]
    return out


@pytest.mark.parametrize("kind", ["replace", "leave out", "add"])
def test_nearly_all_edited_items_are_found(spark, kind):
    rng, items, docs = random.Random(3), [], []
    for size in (5, 12, 30, 59, 100, 200, 400):
        for _ in range(40):
            words = rng.choices(VOCABULARY, k=size)
            items.append((len(items), " ".join(words)))
            docs.append((len(docs), " ".join(rng.choices(VOCABULARY, k=60) + edited(words, kind, rng) + rng.choices(VOCABULARY, k=60))))
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = [(r.doc_id, r.item_id) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) and all(d == i for d, i in pairs)
    assert len(pairs) >= 0.99 * len(docs)
