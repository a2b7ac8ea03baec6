"""The rules of the toxicity grammar, one by one.  "grobian" and "zarkle" are invented words that stand for insults."""

from __future__ import annotations

import pytest

from sensorflow.llm import toxicity
from sensorflow.llm.transducers import Composition, seen, within_reach

GRAMMAR = toxicity.ClauseGrammar(("grob", "zark"))


def contexts(text, grammar=GRAMMAR):
    """The acts found in ``text``, with their contexts."""
    names = [f"{act} {context}" for act in toxicity.ACTS for context in toxicity.CONTEXTS]
    return {name: round(2.718281828459045 ** c - 1) for name, c in zip(names, grammar.counts(text)) if c}


@pytest.mark.parametrize("text,found", [
    ("A grobian.", {"insult plain": 1}),
    ("You grobian, you zarkle!", {"insult aimed": 2}),
    ("A grobian and a zarkle like you", {"insult aimed": 2}),
    ("That is not a grobian", {"insult negated": 1}),
    ("It was not as good as the grobian", {"insult plain": 1}),       # out of the negation's reach
    ("Not a grobian but you zarkle", {"insult negated": 1, "insult aimed": 1}),
    ("She said you are not a grobian", {"insult reported": 1}),
    ("She said so. You grobian", {"insult aimed": 1}),                # another clause
    ("I will kill you", {"threat aimed": 1}),
    ("I will never kill you; you grobian", {"threat negated": 1, "insult aimed": 1}),
    ("You are kind, not late", {}), ("", {}), ("!?,.", {}), ("grobian " * 5000, {"insult plain": 5000}),
])
def test_contexts_of_acts(text, found):
    assert contexts(text) == found


def test_a_new_rule_is_data():
    rules = Composition([within_reach("joke", 2, {"insult": "joking insult"}), seen("joking insult", "joking")],
                        ["joke", "insult", "word"])
    for symbols, out, marks in ((["joke", "word", "insult"], "joking insult", {"joking"}), (["joke", "word", "word", "insult"], "insult", set()),
                                (["insult", "joke"], "joke", set())):
        state, found = rules.read(symbols)
        assert found[-1] == out and rules.marks[state] == marks
