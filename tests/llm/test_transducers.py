"""The composed grammar against string rewriting, and the parts by hand."""

from __future__ import annotations

import random
import re

import pytest

from comptoir.llm import toxicity
from comptoir.llm.transducers import compiled, compose, rewrite_after, rewrite_rest, weigh_near


def _rewritten_weight(text: str) -> float:
    total = 0.0
    for clause in text.split("."):
        clause = re.sub("t-{0,3}y", "k", clause)
        clause = re.sub("n(-{0,2})i", r"n\1j", clause)
        clause = re.sub("r.*", lambda m: m[0].replace("i", "q"), clause)
        clause = re.sub("y-{0,3}i|i-{0,3}y", "a", clause)
        total += sum({"i": 1.0, "a": 1.25, "j": 0.4, "q": 0.6, "k": 1.5}.get(symbol, 0.0) for symbol in clause)
    return total


def test_grammar_equals_rewriting():
    pick = random.Random(7)
    for _ in range(20_000):
        text = "".join(pick.choices(toxicity.SYMBOLS, [1, 2, 3, 2, 3, 8, 1], k=pick.randint(0, 14)))
        assert toxicity.clause_weight(text.encode()) == pytest.approx(_rewritten_weight(text)), text


def test_composition_passes_on_what_is_written():
    def total(machine, text: str) -> float:
        table, state, weights = compiled(machine, "abc-."), 0, 0.0
        for symbol in text:
            state, weight = table[state][ord(symbol)]
            weights += weight
        return weights

    weigh = weigh_near("b", "z", 0, 1.0, 5.0, {"c": 10.0})
    assert total(weigh, "abc") == 11
    assert total(compose(rewrite_after("a", 1, "b", "c"), weigh), "a-bb") == 11
    assert total(compose(rewrite_after("a", 1, "b", "c"), weigh), "a--b") == 1
    assert total(compose(rewrite_rest("a", "b", "z"), weigh), "bab.b") == 2
