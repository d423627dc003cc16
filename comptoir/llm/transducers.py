"""Sequential weighted finite-state transducers over one-letter symbols, and their composition.

A transducer reads a symbol in a state, moves to the next state, writes one symbol and adds a weight.  In a
composition the second transducer reads what the first one writes, and weights add up.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

PLAIN, END = "-", "."


@dataclass(frozen=True)
class Transducer:
    """``move(state, symbol)`` gives the next state, the symbol written and the weight added."""

    start: Hashable
    move: Callable[[Hashable, str], tuple[Hashable, str, float]]


def rewrite_after(opener: str, gap: int, read: str, write: str) -> Transducer:
    """Rewrites the first ``read`` that follows ``opener`` with at most ``gap`` plain words between."""

    def move(since: int | None, symbol: str) -> tuple[int | None, str, float]:
        if symbol == opener:
            return 0, symbol, 0.0
        if since is not None and symbol == read:
            return None, write, 0.0
        return (since + 1 if symbol == PLAIN and since is not None and since < gap else None), symbol, 0.0

    return Transducer(None, move)


def rewrite_rest(opener: str, read: str, write: str) -> Transducer:
    """Rewrites every ``read`` from ``opener`` to the clause's end."""

    def move(opened: bool, symbol: str) -> tuple[bool, str, float]:
        return symbol != END and (opened or symbol == opener), write if opened and symbol == read else symbol, 0.0

    return Transducer(False, move)


def weigh_near(read: str, partner: str, gap: int, alone: float, paired: float, others: dict[str, float]) -> Transducer:
    """Weighs each ``read``, more if an unused ``partner`` stands before or after it with at most ``gap`` plain words between.

    ``others`` are the weights of further symbols.
    """

    def move(state: tuple[str, int], symbol: str) -> tuple[tuple[str, int], str, float]:
        waiting, since = state
        if symbol in (read, partner):
            met = waiting not in ("", symbol)
            # A partner that comes second adds what the symbol before it lacks.
            weight = (paired if met else alone) if symbol == read else (paired - alone if met else 0.0)
            return ("", 0) if met else (symbol, 0), symbol, weight
        if symbol == PLAIN and waiting and since < gap:
            return (waiting, since + 1), symbol, 0.0
        return ("", 0), symbol, others.get(symbol, 0.0)

    return Transducer(("", 0), move)


def compose(*transducers: Transducer) -> Transducer:
    """One transducer that does the work of all, in this order."""

    def pair(first: Transducer, second: Transducer) -> Transducer:
        def move(states: tuple, symbol: str) -> tuple[tuple, str, float]:
            left, between, weight = first.move(states[0], symbol)
            right, written, more = second.move(states[1], between)
            return (left, right), written, weight + more

        return Transducer((first.start, second.start), move)

    return reduce(pair, transducers)


def compiled(transducer: Transducer, symbols: str) -> list[dict[int, tuple[int, float]]]:
    """The weights as a table: for each state that ``symbols`` can reach, the next state and the weight by the symbol's byte.

    The start is state 0.
    """
    numbers, table = {transducer.start: 0}, []
    states = [transducer.start]
    for state in states:  # grows as new states are met
        row = {}
        for symbol in symbols:
            following, _, weight = transducer.move(state, symbol)
            if following not in numbers:
                numbers[following] = len(states)
                states.append(following)
            row[ord(symbol)] = (numbers[following], weight)
        table.append(row)
    return table
