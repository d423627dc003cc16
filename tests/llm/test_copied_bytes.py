"""Removal of repeated byte strings, against a search through all strings, and the suffix arrays behind it."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from comptoir.llm import copied_bytes
from comptoir.llm.suffix_arrays import common_prefixes, suffix_array


def test_suffix_arrays_match_sorted_suffixes():
    pick = np.random.default_rng(1)
    for size, letters, low in [(1, 1, 0), (40, 1, 7), (200, 2, 254), (300, 3, 0), (400, 200, 50)] * 20:
        text = (pick.integers(0, letters, size) + low).astype(np.uint8)
        data = text.tobytes()
        order = suffix_array(text)
        assert order.tolist() == sorted(range(size), key=lambda i: data[i:])
        shared = common_prefixes(text, order, 30)
        assert shared[order[0]] == 0
        for a, b in zip(order[:-1], order[1:]):
            same = next((i for i, (x, y) in enumerate(zip(data[a:], data[b:])) if x != y), size - max(a, b))
            assert shared[b] == min(same, 30)


def plain_removal(texts: list[bytes], length: int) -> list[tuple]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    rows = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
    return rows


SCHEMA = "doc_id bigint, text string, pack int, landmark string, first int, hits string"


@pytest.mark.parametrize("shard_stretches", [4096, 1])
def test_removal_matches_a_search_through_all_strings(spark, shard_stretches):
    # Made-up texts: passages quoted between different words, near and exact copies, runs of one letter, accents, a null.
    pick = random.Random(4)
    quoted = ["".join(pick.choices("abcdé ", k=60)) for _ in range(4)]
    texts: list[str | None] = [None, "", "short", "=" * 100, "x" + "=" * 50, "ab" * 40, "é" * 40]
    for i in range(60):
        own = "".join(pick.choices("abcdefgh ", k=pick.randint(0, 80)))
        near = quoted[1][:30] + str(i % 7) + quoted[1][31:]
        texts.append(own + quoted[i % 4] + pick.choice(["", own[::-1], near]))
    texts += texts[-5:]
    rows = [(None if i % 11 == 0 else i // 2, t, 1, "x", i, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = copied_bytes.remove_copied_bytes(docs, 20, 8, shard_stretches)
    plain = plain_removal([(t or "").encode() for t in texts], 20)
    def key(row):
        return row[0] is not None, *row

    assert sorted(map(tuple, found.collect()), key=key) == sorted(((r[0], *p) for r, p in zip(rows, plain)), key=key)


def test_removal_of_long_texts_and_an_empty_table(spark):
    pick = random.Random(5)
    passage = "".join(pick.choices("abcdefgh ", k=250))
    long = "".join(pick.choices("abcdefgh ", k=3_000_000))
    docs = spark.createDataFrame([(1, long[:2_000_000] + passage + long[2_000_000:]), (2, passage), (3, passage[:199])], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in copied_bytes.remove_copied_bytes(docs).collect()}
    assert (found[1]["n_removed"], found[1]["n_spans"], found[1]["kept"].decode()) == (250, 1, long)
    assert (found[2]["n_removed"], found[3]["n_removed"]) == (250, 0)
    assert copied_bytes.remove_copied_bytes(docs.limit(0)).collect() == []
