"""Every stage of the corpus pipeline on a small corpus made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from sensorflow.llm import exact_dedup


def test_each_stage_keeps_the_right_documents(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = [f"word{i}" for i in range(3000)]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    texts = {i: " ".join(prose(80)) for i in range(40)}                                            # clean
    toxic = {100 + i: " ".join([*prose(20), ". I will kill you .", *prose(20)]) for i in range(40)}   # made-up threats
    copies = {200 + i: texts[i].upper() if i % 2 else texts[i] for i in range(5)}                  # the largest id stays
    near = {300 + i: " ".join([*texts[10 + i].split()[:-1], "changed"]) for i in range(5)}
    item = " ".join(prose(25))
    leaks = {400 + i: " ".join([*prose(30), item, *prose(30)]) for i in range(3)}
    odd = {500: None, 501: ""}
    docs = texts | toxic | copies | near | leaks | odd
    folder = str(tmp_path)
    rows = [(i, t, "en", "src", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in [*texts, *toxic]], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    left, frame = set(docs), spark.read.parquet(f"{folder}/documents.parquet")
    columns = frame.columns
    gone = {"toxicity": set(toxic), "exact_dedup": {*range(5), 500}, "decontamination": set(leaks), "encoding": set()}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, frame, folder)
        found = {r.doc_id for r in kept.select("doc_id").collect()}
        if name == "near_duplicates":
            assert left - found <= {*range(10, 15), *near} and all((10 + i in found) != (300 + i in found) for i in range(5))
        else:
            assert left - found == gone[name], name
        left = found
        if name != "encoding":
            assert kept.columns == columns
            path = f"{folder}/{name}"
            kept.write.parquet(path)
            frame = spark.read.parquet(path)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == left


def test_exact_dedup_keeps_the_columns_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "doc_id long, text string").withColumn("_digest", F.lit("own"))
    kept = exact_dedup.drop_exact_duplicates(docs, exact_dedup.new_index(spark))
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [(1, "a", "own"), (2, "b", "own")]
