"""Small finite-state transducers over the words of a clause, composed into one table.

A transducer reads symbols and passes them on, possibly rewritten, to the next one.  Its states carry
marks, which say what it has seen.  Composing transducers once gives a table of joint states, so that a
clause is judged by one look-up per word, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

START = "start"
ANY = "*"


@dataclass(frozen=True)
class Transducer:
    """``arcs`` lead from a state and a symbol (or ``ANY`` other) to a state, and to a symbol if that is rewritten.

    Without an arc the state stays and the symbol is passed on.  ``marks`` names what a state stands for.
    """

    arcs: dict[tuple[str, str], tuple[str, ...]]
    marks: dict[str, str] = field(default_factory=dict)

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        state, *rewritten = self.arcs.get((state, symbol)) or self.arcs.get((state, ANY)) or (state,)
        return state, (*rewritten, symbol)[0]


def seen(symbol: str, mark: str) -> Transducer:
    """Marks a clause in which ``symbol`` occurs."""
    return Transducer({(START, symbol): (mark,)}, {mark: mark})


def within_reach(opener: str, reach: int, rewritten: dict[str, str]) -> Transducer:
    """Rewrites symbols that follow ``opener`` by ``reach`` words at most."""
    states = [START, *(f"{n} left" for n in range(1, reach + 1))]
    arcs: dict[tuple[str, str], tuple[str, ...]] = {(s, opener): (states[-1],) for s in states}
    for state, after in zip(states[1:], states):
        arcs[state, ANY] = (after,)
        arcs |= {(state, symbol): (after, new) for symbol, new in rewritten.items()}
    return Transducer(arcs)


class Composition:
    """Transducers applied one after the other, as a table over the states that ``symbols`` can reach."""

    def __init__(self, transducers: Sequence[Transducer], symbols: Iterable[str]):
        symbols, first = list(symbols), (START,) * len(transducers)
        number, self.table, self.marks = {first: 0}, [], []
        for states in (todo := [first]):
            row = {}
            for symbol in symbols:
                out, after = symbol, []
                for transducer, state in zip(transducers, states):
                    state, out = transducer.step(state, out)
                    after.append(state)
                if tuple(after) not in number:
                    number[tuple(after)] = len(number)
                    todo.append(tuple(after))
                row[symbol] = number[tuple(after)], out
            self.table.append(row)
            self.marks.append(frozenset(t.marks[s] for t, s in zip(transducers, states) if s in t.marks))

    def read(self, symbols: Iterable[str]) -> tuple[int, list[str]]:
        """The joint state after ``symbols``, an index of ``marks``, and the symbols that came out."""
        state, out = 0, []
        for symbol in symbols:
            state, rewritten = self.table[state][symbol]
            out.append(rewritten)
        return state, out
