"""Toxicity by a weighted grammar over clauses.

A text is cut into clauses.  Each word of a clause is a symbol (an insult, a threat, a person spoken of, a
negation, reported speech, or any other word), and the symbols pass through composed finite-state
transducers, one per rule of ``GRAMMAR``.  The insults and threats that come out are judged by what the rules
have marked at the end of the clause; a logistic model weighs how often each occurs in each context.
Isolated words have no weight of their own.  A new rule is an entry of ``LEXICON`` and ``GRAMMAR``.

Insults differ by language and topic, so their stems are learned from labelled texts: a stem counts
once per pair of neighbouring words, so copies of one toxic text cannot make its harmless words insults.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.tables import filter_by_keys, map_batches, stored
from sensorflow.llm.transducers import Composition, seen, within_reach
from sensorflow.sources.tables import read_table

# Words of each symbol in English, German, French and Spanish; threats are given by their stems.
THREATS = ("kill", "murder", "strangle", "töten", "umbring", "ermord", "égorg", "tuerai", "matar", "asesin")
LEXICON = {
    "person": "you your he she they them him her du dich dein ihr euch tu toi vous ton él ella usted vosotros",
    "negation": "not never no isn't aren't nicht kein nie niemals pas jamais aucun nunca jamás ni",
    "report": "said says quoted wrote sagte sagt schrieb zitierte dit disait écrit dijo dice escribió",
}
# What a clause can do, and the contexts that change what it means: of several, the last one counts.
ACTS = ("insult", "threat")
CONTEXTS = ("plain", "aimed", "negated", "reported")
NEGATION_REACH = 3
# Applied in this order: what a rule rewrites reaches the later ones as rewritten.
GRAMMAR = (
    within_reach("negation", NEGATION_REACH, {act: f"negated {act}" for act in ACTS}),
    seen("person", "aimed"),
    seen("report", "reported"),
)

STEM_LENGTHS = (4, 5)
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[^.!?;:,\n]+")
# Labelled texts read, which bounds the stems that can be learned.
SAMPLE_ROWS = 20_000
# Pairs of neighbouring words in toxic texts between which a stem must be seen.
LEAST_CONTEXTS = 4
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    insults: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


def act_features(marks: frozenset[str]) -> dict[str, int]:
    """The feature (an act in a context) that each act adds to in a clause with these marks."""
    found = {}
    for i, act in enumerate(ACTS):
        for symbol, contexts in ((act, {"plain"}), (f"negated {act}", {"plain", "negated"})):
            found[symbol] = i * len(CONTEXTS) + max(k for k, c in enumerate(CONTEXTS) if c in contexts | marks)
    return found


class ClauseGrammar:
    """The composed rules, with the insults learned from labelled texts."""

    def __init__(self, insults: tuple[str, ...]):
        self.insults, self.terminals = frozenset(insults), _terminals(insults)
        self.symbols = {word: symbol for symbol, words in LEXICON.items() for word in words.split()}
        self.rules = Composition(GRAMMAR, [*ACTS, *LEXICON, "word"])
        self.features = [act_features(marks) for marks in self.rules.marks]

    def symbol(self, word: str) -> str:
        if any(word[:n] in self.insults for n in STEM_LENGTHS):
            return "insult"
        return "threat" if word.startswith(THREATS) else self.symbols.get(word, "word")

    def counts(self, text: str) -> list[float]:
        """For each act, log(1 + occurrences) in each of ``CONTEXTS``."""
        counts = [0] * (len(ACTS) * len(CONTEXTS))
        for clause in CLAUSE.finditer(text.lower()):
            if self.terminals.search(clause[0]):
                state, symbols = self.rules.read(map(self.symbol, WORD.findall(clause[0])))
                for symbol in symbols:
                    if symbol in self.features[state]:
                        counts[self.features[state][symbol]] += 1
        return [math.log1p(c) for c in counts]


def _terminals(insults: tuple[str, ...]) -> re.Pattern:
    return re.compile(r"(?<![^\W\d_])(?:" + "|".join(map(re.escape, sorted({*insults, *THREATS}))) + ")")


def _with_counts(docs: DataFrame, insults: tuple[str, ...], keep: str) -> DataFrame:
    """``keep``, the first column, and ``counts`` of the text in the second."""
    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(insults)
        counts = [grammar.counts(t or "") for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.list_(pa.float64()))],
                                         names=[keep.split()[0], "counts"])

    return map_batches(docs, count, f"{keep}, counts array<double>")


def _score(model: ToxicityModel) -> F.Column:
    z = F.lit(model.bias)
    for i, weight in enumerate(model.weights):
        z = z + F.lit(weight) * F.col("counts")[i]
    return 1 / (1 + F.exp(-z))


def insult_stems(labelled: DataFrame) -> tuple[str, ...]:
    """Word stems that mark toxic texts (``text``, ``toxic``), the most frequent first."""
    def stems(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows: set[tuple[str, int, int]] = set()
        for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
            words = ["", *WORD.findall((text or "").lower()), ""]
            for before, word, after in zip(words, words[1:], words[2:]):
                context = crc32(f"{before} {after}".encode()) if len(word) >= STEM_LENGTHS[0] else 0
                rows.update((word[:n], context, toxic) for n in STEM_LENGTHS if len(word) >= n)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["stem", "context", "toxic"])

    seen = map_batches(labelled.select("text", F.col("toxic").cast("long")), stems, "stem string, context long, toxic long")
    counts = stored(seen.distinct().groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")),
                    "toxic-stems")
    total = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    if not total["bad"]:
        return ()
    share = (F.col("bad") + 0.5) / total["bad"] / ((F.col("good") + 0.5) / ((total["good"] or 0) + 1))
    return tuple(r["stem"] for r in counts.filter((F.col("bad") >= LEAST_CONTEXTS) & (share >= 30))
                 .orderBy(F.desc("bad"), "stem").collect())


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled texts, chosen by a hash of their ``doc_id``.

    Labels with a null ``doc_id`` or ``toxic`` are left out; with labels of one kind only, every text gets
    the score 0.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "toxicity-labels")
    texts = filter_by_keys(docs.select("doc_id", "text"), sample.select("doc_id"), {"doc_id": F.col("doc_id")}, keep=True)
    labelled = stored(texts.join(sample, "doc_id").select("text", "toxic"), "toxicity-sample")
    insults = insult_stems(labelled)
    rows = stored(_with_counts(labelled.select(F.col("toxic").cast("double"), "text"), insults, "label double")
                  .select("label", array_to_vector("counts").alias("features")), "toxicity-counts")
    if rows.select("label").distinct().count() < 2:
        return ToxicityModel(insults, (0.0,) * len(ACTS) * len(CONTEXTS), -500.0)
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(rows)
    return ToxicityModel(insults, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; null and empty texts match nothing and score lowest.

    Repeated rows are scored each; other columns are ignored; no rows give no rows.
    """
    counted = _with_counts(docs.select(F.col("doc_id").cast("long"), "text"), model.insults, "doc_id long")
    return counted.select("doc_id", _score(model).alias("score"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with their own columns."""
    # Equal texts have equal scores, so a text's digest is all that has to be remembered of it.
    counted = _with_counts(docs.select(F.xxhash64("text").alias("digest"), "text"), model.insults, "digest long")
    rejected = stored(counted.filter(_score(model) >= threshold).select("digest").distinct(), "toxic-texts")
    return filter_by_keys(docs, rejected, {"digest": F.xxhash64("text")}, keep=False)


def held_out() -> F.Column:
    """Documents whose labels are never learned from: a quarter, by the checksum of their ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of documents not held out."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).filter(~held_out())
    return score_texts(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
