"""License notices in texts, found through a positional index of rare words.

Each template is a license's usual notice with a mandatory key phrase in it.  The index lists, for every
key phrase, where its rarest words stand.  These words are looked up in each text; where they agree on the
place at which the phrase would begin, the whole phrase is compared, and the words of the notice around it
are weighed.  How rare a word is comes from all texts.

A text that holds a key phrase holds its rarest words too, so no phrase is missed.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.sources.tables import read_table

# Everything in ASCII but digits and lower-case letters; texts are lower-cased first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 2


class Template(NamedTuple):
    label: str
    phrase: str   # must stand in the text, word for word
    notice: str   # the usual wording, with the phrase in it


# The phrases that decide on their own which license a text names.
KEY_PHRASES = (
    Template("mit", "under the mit license", "released under the mit license"),
    Template("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    Template("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
)
NOTICES = (
    Template("gpl-3", "gnu general public license version 3",
             "this work is licensed under the gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2",
             "this work is licensed under the gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license",
             "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Template("agpl-3", "gnu affero general public license",
             "under the terms of the gnu affero general public license as published by the free software foundation"),
    Template("mpl-2", "mozilla public license v 2",
             "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification",
             "redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met"),
    Template("cc-by", "creative commons attribution 4 0",
             "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("unlicense", "released into the public domain",
             "this is free and unencumbered software released into the public domain"),
)


def split_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case: runs of digits, letters and all non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _tokens(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def word_rarity(docs: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """The inverse document frequency of each word of ``vocabulary`` over all of ``text``."""
    known = F.array_intersect("words", F.array(*[F.lit(w) for w in vocabulary]))
    # The empty string, which is no word, counts the texts; there is a row for each word of the templates at most.
    counts = (docs.select(split_words(F.col("text")).alias("words"))
              .select(F.explode(F.concat(F.array(F.lit("")), known)).alias("word")).groupBy("word").count())
    found = {r["word"]: r["count"] for r in counts.collect()}
    return {w: math.log(1 + found.get("", 0) / (1 + found.get(w, 0))) for w in vocabulary}


def _offset(phrase: list[str], notice: list[str]) -> int:
    """Where the phrase begins in its notice."""
    for i in range(len(notice) - len(phrase) + 1):
        if notice[i:i + len(phrase)] == phrase:
            return i
    raise ValueError(f"the notice {' '.join(notice)!r} lacks its key phrase {' '.join(phrase)!r}")


def _places(template: Template, rarity: dict[str, float], words: Column, rare_at: Column) -> Column:
    """Where the template's key phrase stands, each with the share of the notice found around it."""
    phrase, notice = _tokens(template.phrase), _tokens(template.notice)
    rarest = sorted(dict.fromkeys(phrase), key=lambda w: (-rarity[w], w))[:RARE_WORDS]

    def begins(word: str) -> Column:
        """Where the phrase would begin, going by each place of ``word``."""
        at = phrase.index(word)
        return F.transform(F.filter(rare_at, lambda i: F.get(words, i) == word), lambda i: i - at)

    starts = begins(rarest[0])
    for word in rarest[1:]:
        starts = F.array_intersect(starts, begins(word))
    if len(phrase) > len(rarest):
        wanted = F.array(*[F.lit(w) for w in phrase])
        starts = F.filter(starts, lambda s: F.when(s >= 0, F.slice(words, s + 1, len(phrase)) == wanted).otherwise(False))
    first, whole = _offset(phrase, notice), sum(rarity[w] for w in notice)

    def share(start: Column) -> Column:
        found = [F.when(F.get(words, start + (k - first)) == w, rarity[w]).otherwise(0.0) for k, w in enumerate(notice)]
        return F.least(sum(found, F.lit(0.0)) / F.lit(whole or 1.0), F.lit(1.0))

    return F.transform(starts, lambda s: F.struct(F.lit(template.label).alias("label"), s.alias("at"), share(s).alias("share")))


def find_notices(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """``doc_id, n_words`` and, for each template by its number, ``places_N``: an array of ``label, at, share``.

    ``at`` is the number of the phrase's first word, from 0, and ``share`` the part of the notice, weighed by
    rarity, that stands around it.  One row per row of ``docs`` (``doc_id``, ``text``): repeated rows repeat, a
    null ``doc_id`` stays null, other columns are ignored.  A null, empty or wordless text has no places.  A
    text is read whole within its row, whatever its length.  No rows give no rows.
    """
    vocabulary = sorted({w for t in templates for w in _tokens(t.notice)})
    rarity = word_rarity(docs, vocabulary)
    rare = sorted({w for t in templates
                   for w in sorted(dict.fromkeys(_tokens(t.phrase)), key=lambda w: (-rarity[w], w))[:RARE_WORDS]})
    rows = docs.select("doc_id", split_words(F.col("text")).alias("words"))
    rows = rows.withColumn("rare_at", F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull()))
    return rows.select("doc_id", F.size("words").cast("long").alias("n_words"),
                       *[_places(t, rarity, F.col("words"), F.col("rare_at")).alias(f"places_{n}")
                         for n, t in enumerate(templates)])


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def scan_licenses(docs: DataFrame, deciding: Sequence[Template] = KEY_PHRASES,
                  others: Sequence[Template] = NOTICES) -> DataFrame:
    """The licenses each text names, one row per row of ``docs``; see :func:`find_notices` for odd rows.

    Returns ``doc_id, n_words``; ``n_base``, all places of the deciding phrases; ``first_word`` and
    ``last_word``, the first and last of them (null without any); ``base_labels`` and ``labels``, the licenses of
    the deciding and of all templates, sorted and joined by commas; and ``score``, the best share of a notice.
    """
    found = find_notices(docs, [*deciding, *others])
    base = F.concat(*[F.col(f"places_{n}") for n in range(len(deciding))])
    more = [F.col(f"places_{len(deciding) + n}") for n in range(len(others))]
    found = found.select("doc_id", "n_words", base.alias("base"), F.concat(base, *more).alias("places"))
    starts = F.transform("base", lambda p: p["at"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        _labels(F.col("base")).alias("base_labels"), _labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licenses that its text names."""
    return scan_licenses(read_table(spark, folder, "documents", ["doc_id", "text"]))
